"""Test sketch estimates against exact counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postpulse.operators import sketches
from postpulse.plans import estimates
from postpulse.plans import sql_parts as sql
from postpulse.plans.series_sql import FILL_SERIES_GAPS
from postpulse.plans.words_sql import COUNT_WORDS
from postpulse.runtime import create_local_dataframe
from postpulse.sources.word_lists import word_list
from tests.support import at, rows, run_sql


def daily_counts(table):
    counts_by_day = defaultdict(Counter)
    for day, word, n in rows(table):
        counts_by_day[day][word] += n
    return counts_by_day


def generate_posts_df(spark, num_rows, text_col):
    return spark.range(num_rows).select(
        F.col("id").alias("user_id"),
        F.lit(at("2020-02-03")).alias("created_at"),
        text_col.alias("text"),
    )


def test_approx_topic_reach_matches_exact_counts(spark, data_dir):
    exact_sql = f"""
        WITH {sql.HOURLY_TOPIC_COUNTS}
        SELECT label, post_day, list(user_id)
        FROM topic_posts WHERE user_id IS NOT NULL GROUP BY ALL"""
    seen_authors = defaultdict(set)
    actual = rows(estimates.approx_topic_reach(spark, data_dir))
    for row, (label, day, authors) in zip(
        actual, rows(run_sql(data_dir, exact_sql)), strict=True
    ):
        seen_authors[label].update(authors)
        assert row == (
            label,
            day,
            len(authors),
            len(set(authors)),
            len(seen_authors[label]),
        )


def test_reach_above_sketch_capacity_is_within_tolerance_and_ignores_duplicates(spark):
    posts_df = generate_posts_df(spark, 100_000, F.lit("#a"))
    tags_df = create_local_dataframe(spark, [("a", "#a")], "label STRING, tag STRING")
    baseline, duplicated = (
        sketches.estimate_topic_reach(sketches.author_sketches(df, tags_df)).first()
        for df in (posts_df.coalesce(1), posts_df.union(posts_df))
    )
    assert (
        baseline.authors
        == duplicated.authors
        == duplicated.authors_so_far
        == pytest.approx(100_000, rel=0.03)
    )


def test_approx_heavy_words_meets_error_bounds(spark, data_dir):
    exact_sql = (
        f"WITH {sql.STOP_WORDS} FROM ({COUNT_WORDS}) WHERE {sql.IS_CONTENT_WORD}"
    )
    counts_by_day = daily_counts(run_sql(data_dir, exact_sql))
    actual = rows(estimates.approx_heavy_words(spark, data_dir))
    totals = {day: counts.total() for day, counts in counts_by_day.items()}
    for day, word, estimate, total in actual:
        assert total == totals[day] and counts_by_day[day][word] >= 0.004 * total
        assert abs(estimate - counts_by_day[day][word]) <= 0.001 * total
    heavy_hitters = {
        (day, word)
        for day in counts_by_day
        for word, n in counts_by_day[day].items()
        if 200 * n >= totals[day]
    }
    assert heavy_hitters <= {row[:2] for row in actual}


def test_finds_heavy_hitters_when_vocabulary_far_exceeds_counters(spark):
    bucket = F.col("id") % 1000
    text_col = (
        F.when(bucket < 5, "heavy")
        .when(bucket < 8, "light")
        .otherwise(F.col("id").cast("string"))
    )
    (actual,) = sketches.find_heavy_hitters(
        generate_posts_df(spark, 300_000, text_col), word_list(spark, [])
    ).collect()
    assert actual.word == "heavy" and abs(actual.n_estimate - 1500) <= 300


def test_approx_word_timelines_meets_error_bounds(spark, data_dir):
    counts_by_day = daily_counts(
        run_sql(data_dir, f"SELECT post_day, lower(word), n FROM ({COUNT_WORDS})")
    )
    tracked_sql = (
        f"SELECT DISTINCT unnest({sql.words('lower(phrase)')}) FROM track_phrases"
    )
    actual = rows(estimates.approx_word_timelines(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (w, day)
        for (w,) in rows(run_sql(data_dir, tracked_sql))
        for day in counts_by_day
    ]
    for word, day, estimate, total in actual:
        assert total == counts_by_day[day].total()
        assert 0 <= estimate - counts_by_day[day][word] <= math.ceil(total / 10_000)


def test_count_min_sketch_size_is_bounded_for_large_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(sketches, "COUNT_MIN_WIDTH", 64)
    sketch_df = sketches.word_sketches(
        generate_posts_df(spark, 6400, F.col("id").cast("string"))
    )
    assert sketch_df.count() == 64 * sketches.COUNT_MIN_DEPTH
    actual = sketches.estimate_word_counts(sketch_df, word_list(spark, ["7"])).first()
    assert 1 <= actual.n_estimate < 130


def test_approx_count_quantiles_meets_rank_error_bounds(spark, data_dir):
    counts_by_hour = defaultdict(list)
    for _, bin_start, _, _, n, _ in rows(run_sql(data_dir, FILL_SERIES_GAPS)):
        counts_by_hour[bin_start.hour].append(n)
    actual = rows(estimates.approx_count_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (hour, len(counts)) for hour, counts in counts_by_hour.items()
    )
    for hour, size, *quantiles in actual:
        ranked = list(enumerate(sorted(counts_by_hour[hour]), start=1))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in [
                n
                for rank, n in ranked
                if abs(rank - probability * size) <= size / 1000 + 1
            ]
