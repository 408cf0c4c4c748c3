"""Test the physical plan properties that scalability depends on."""

import re

import pytest

from postpulse.plans.catalog import all_queries


@pytest.fixture
def plan_of(spark, awkward, capsys):
    """Return a function that renders a query's physical plan as text."""

    def explain(query_name: str, mode: str = "simple") -> str:
        all_queries()[query_name](spark, awkward).explain(mode)
        return capsys.readouterr().out

    return explain


# Shuffles on these keys involve static lookup tables, so they do not grow with post volume.
LOOKUP_KEY_PATTERN = r"_groupingexpression#\d+, 8|opening#|phrase#\d+, 8"

MAX_SHUFFLES = {
    "describe_posts": 0,
    "parse_posts": 0,
    "split_post_sentences": 0,
    "filter_track": 0,
    "sliding_word_counts": 1,
    "daily_hashtag_counts": 1,
    "entity_mentions": 1,
    "sentence_sentiment": 1,
    "post_sentiment": 1,
    "approx_heavy_words": 1,
    "local_night_words": 2,
    "flag_series_bursts": 2,
    "series_silhouette": 2,
    "burst_episodes": 2,
    "burst_state_segments": 2,
    "forecast_hourly_counts": 2,
    "rising_words": 3,
}


@pytest.mark.parametrize(("name", "most"), MAX_SHUFFLES.items())
def test_plan_is_jvm_only_and_within_shuffle_limit(plan_of, name, most):
    plan = plan_of(name)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert (
        len(re.findall(rf"Exchange \w+partitioning\((?!{LOOKUP_KEY_PATTERN})", plan))
        <= most
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("daily_hashtag_counts", "formatted")
    assert "ReadSchema: struct<created_at:timestamp,text:string>" in plan
    assert "StringContains(text,#)" in plan


def test_each_line_is_parsed_once(plan_of):
    assert plan_of("parse_posts").count("from_json(ArrayType") == 1


def test_rank_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan_of("local_night_words"))


@pytest.mark.parametrize(
    "name", ["vocabulary_ranking", "arrival_lateness_profile", "assign_archive_batches"]
)
def test_global_ordering_avoids_single_partition(plan_of, name):
    assert not re.search(r"SinglePartition|hashpartitioning\(_chunk", plan_of(name))


def test_mention_sentiment_uses_one_scan_and_one_shuffle(spark, standard, capsys):
    result_df = all_queries()["mention_sentiment"](spark, standard)
    result_df.collect()
    result_df.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[arrival_id", plan)) == 1
    assert len(re.findall(r"- Exchange hashpartitioning\(arrival_id", plan)) == 1


@pytest.mark.parametrize("name", ["cluster_count_series", "topic_entities"])
def test_replay_range_partitions_once_and_stays_within_job_limit(
    spark, standard, monkeypatch, name
):
    df_class = type(spark.range(0))
    partition_cols = []
    original_repartition = df_class.repartitionByRange
    monkeypatch.setattr(
        df_class,
        "repartitionByRange",
        lambda df, *cols: partition_cols.extend(cols)
        or original_repartition(df, *cols),
    )
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    all_queries()[name](spark, standard).toArrow()
    assert [*map(str, partition_cols)].count("line_id") == 1
    assert scheduler.numTotalJobs() - jobs_before <= 40
