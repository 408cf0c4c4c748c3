"""Tests for scratch storage, checkpointing and broadcast handling."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from postpulse import runtime
from postpulse.plans.catalog import all_queries, all_statements
from tests.support import assert_same_table, run_sql


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.scratch_folder(spark, "a").startswith(f"{checkpoint_dir}/a-")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = runtime.materialize(spark.range(5))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5


def test_cluster_requires_checkpoint_dir():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        runtime.get_shared_folder(session)


def test_fits_broadcast_checks_row_and_byte_limits(spark):
    assert runtime.fits_broadcast(spark.range(0))
    assert runtime.fits_broadcast(spark.range(1000))
    assert not runtime.fits_broadcast(spark.range(10**12))
    assert not runtime.fits_broadcast(
        spark.range(100).select(F.repeat(F.lit("x"), 10**6))
    )


def test_skew_join_splits_hot_key_when_totals_cannot_be_broadcast(spark, capsys):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(100_000, numPartitions=8).withColumn("key", join_key)
    totals_df = runtime.broadcast_if(False, skewed_df.groupBy("key").count())
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with runtime.settings(spark, low_threshold_conf):
        result_df = skewed_df.join(totals_df, "key").agg(
            F.max(F.col("id") + F.col("count"))
        )
        result_df.collect()
        result_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["burst_top_words", "mention_sentiment", "track_phrase_posts"]
)
def test_results_match_when_lookup_tables_exceed_broadcast_limit(
    spark, awkward, name, monkeypatch, capsys
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    with runtime.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = all_queries()[name](spark, awkward)
        assert_same_table(result_df, run_sql(awkward, all_statements()[name]))
        result_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
