"""Test row numbering, running totals and ranking across multiple partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from postpulse.operators import ordering, ranking, words
from postpulse.runtime import create_local_dataframe, settings
from tests.support import assert_rows, rows


@pytest.fixture(autouse=True)
def many_chunks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def test_running_totals_continue_across_partitions(spark):
    values = random.Random(1).choices(range(-1000, 1000), k=500)
    df = create_local_dataframe(spark, enumerate(values), "place INT, value INT")
    sums_df, totals = ordering.running_sums(df, ["place"], so_far=F.col("value"))
    maxima_df, _ = ordering.running_maxima(df, [F.desc("place")], so_far=F.col("value"))
    assert [row[-1] for row in rows(sums_df)] == list(accumulate(values))
    assert totals == {"so_far": sum(values)}
    assert [row[-1] for row in reversed(rows(maxima_df))] == list(
        accumulate(reversed(values), max)
    )


def test_line_numbers_restart_per_source_with_skewed_data(spark):
    sizes = {"a": 3, "b": 400, "c": 1}
    lines = [
        (source, -index) for source, size in sizes.items() for index in range(size)
    ]
    df = create_local_dataframe(spark, lines, "source STRING, id INT")
    expected = [
        (source, line_id, "abc".index(source), line_id + sizes[source], seq)
        for seq, (source, line_id) in enumerate(sorted(lines), start=1)
    ]
    assert_rows(ordering.number_rows(df, ["id"], "source").rows, expected)


@pytest.mark.parametrize(
    ("options", "batches"),
    [
        ({"first_short": False}, [0, 0, 0, 1, 1, 1, 2]),
        ({"first_short": True}, [0, 0, 1, 1, 1, 2, 2]),
        ({"first_short": True, "drop_tail": True}, [0, 0, 1, 1, 1]),
    ],
)
def test_batch_boundaries(spark, options, batches):
    batched_df = ordering.assign_batches(
        ordering.number_rows(spark.range(7), ["id"]), 3, **options
    )
    assert_rows(batched_df.select("id", "batch_id"), enumerate(batches))


@pytest.mark.parametrize(("length", "slide"), [(3, 2), (1, 1), (5, 2)])
def test_sliding_windows_cover_batches_before_window_end(spark, length, slide):
    tokens_df = create_local_dataframe(
        spark, ((batch, str(batch)) for batch in range(7)), "batch_id INT, word STRING"
    )
    expected = [
        (window, str(batch), 1)
        for window in range(1, 12)
        for batch in range(7)
        if window * slide - length <= batch < window * slide
    ]
    assert_rows(words.count_in_batch_windows(tokens_df, length, slide), expected)


def test_ranking_breaks_ties_by_code_point(spark):
    expected = [("z", 2), ("Z", 1), ("a", 1), ("é", 1), ("ｚ", 1), ("🔥", 1)]
    counts_df = create_local_dataframe(
        spark, reversed(expected), "word STRING, n BIGINT"
    )
    assert [
        tuple(row) for row in ranking.sort_by_count(counts_df).collect()
    ] == expected
    assert_rows(
        ranking.top_k(counts_df, 5),
        [(*row, rank) for rank, row in enumerate(expected[:5], 1)],
    )
