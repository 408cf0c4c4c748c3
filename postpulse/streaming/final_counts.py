"""Append-only hourly counts, emitted once when each window closes and never updated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.defaults import TOPIC_LABEL, TOPIC_TAGS
from postpulse.functions import clock
from postpulse.functions.text import count_tags
from postpulse.operators.posts import dated
from postpulse.runtime import create_local_dataframe
from postpulse.sources import files
from postpulse.streaming import runner

_TAG_COUNTS_SCHEMA = "created_at TIMESTAMP, n INT"


def aggregate_finalized_hours(
    tag_counts: DataFrame, label: str, lateness_s: int
) -> DataFrame:
    """Sum ``n`` over hourly ``created_at`` windows, emitting each once the watermark passes it.

    This happens when the stream has seen an event time ``lateness_s`` past the end of the window.
    """
    return (
        tag_counts.withWatermark("created_at", f"{lateness_s} seconds")
        .groupBy(F.window("created_at", "1 hour"))
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > 0)
        .select(
            F.lit(label).alias("label"),
            F.col("window.start").alias("bin_start"),
            F.lit(clock.HOUR).cast("long").alias("duration_s"),
            "n",
        )
    )


def publish_hourly_counts(
    posts: DataFrame,
    output: str,
    tags: Sequence[str] = TOPIC_TAGS,
    label: str = TOPIC_LABEL,
    lateness_s: int = 2 * clock.HOUR,
    input_ends: bool = False,
    interval: str | None = None,
) -> DataFrame:
    """Append a topic's finalized hourly counts to ``output/hours`` and return that table.

    Posts on any topic advance the watermark, so windows close even while this topic is inactive.
    With ``input_ends``, windows still open after the last post are flushed as well.
    """
    spark = posts.sparkSession
    # Windows close only on event time, so end of input is signaled with a heartbeat: a synthetic
    # event that advances the watermark, read from a second source under the same checkpoint.
    heartbeats_path = f"{output}/ticks"
    hours_path = f"{output}/hours"
    files.make_folder(spark, heartbeats_path)
    heartbeats = spark.readStream.schema(_TAG_COUNTS_SCHEMA).parquet(heartbeats_path)
    tag_counts = dated(posts).select("created_at", count_tags("text", tags).alias("n"))
    hourly_counts = aggregate_finalized_hours(
        tag_counts.union(heartbeats), label, lateness_s
    )
    writer = hourly_counts.writeStream.format("parquet").option("path", hours_path)

    runner.run_stream(writer, output, interval)
    last_window_end = (
        _get_latest_open_window_end(spark, runner.get_checkpoint_path(output))
        if input_ends
        else None
    )
    if last_window_end is not None:
        heartbeat = create_local_dataframe(
            spark, [(last_window_end + lateness_s, 0)], "created_at BIGINT, n INT"
        )
        heartbeat = heartbeat.withColumn(
            "created_at", F.timestamp_seconds("created_at")
        )
        heartbeat.write.mode("append").parquet(heartbeats_path)
        runner.run_stream(writer, output)
    return spark.read.schema(hourly_counts.schema).parquet(hours_path)


def _get_latest_open_window_end(
    spark: SparkSession, checkpoint_path: str
) -> int | None:
    """Return the end (epoch seconds) of the state store's latest window with a positive count."""
    if not files.list_names(spark, f"{checkpoint_path}/commits"):
        return None
    state = (
        spark.read.format("statestore")
        .load(checkpoint_path)
        .select("key.window.end", "value.*")
    )
    nonzero_windows = state.toDF("end", "n").where(F.col("n") > 0)
    return nonzero_windows.agg(F.max(F.unix_seconds("end"))).first()[0]
