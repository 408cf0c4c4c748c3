"""Replay the archive to find when each of a topic's bursts could first have been detected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import defaults
from postpulse.functions import clock
from postpulse.functions.text import count_tags
from postpulse.operators.bursts import detect_burst_flag_changes
from postpulse.runtime import create_local_dataframe, materialize
from postpulse.sources.text_files import Paths
from postpulse.streaming.batch_reports import (
    ArchiveStep,
    process_archive_stream,
    read_report,
)
from postpulse.streaming.runner import TriggerConfig

ONE_FILE_PER_TRIGGER = TriggerConfig(files_per_trigger=1)

_SCHEMA = (
    "batch_id BIGINT, bin_start TIMESTAMP, file_day DATE, is_burst BOOLEAN, n BIGINT"
)


def replay_bursts(
    spark: SparkSession,
    day_files: Paths,
    output: str,
    tags: Sequence[str] = defaults.TOPIC_TAGS,
    batch_size: int = defaults.TIMELINE_BATCH_SIZE,
    pace: TriggerConfig = ONE_FILE_PER_TRIGGER,
) -> DataFrame:
    """Report the hours whose burst flag changes after each batch of lines.

    Bursts are detected from the topic's cumulative tag counts up to that batch. Each row has the
    hour's new flag, its running count, and the ``file_day`` of the batch's last line. Only hourly
    totals are carried over between steps.
    """

    def aggregate_counts(df: DataFrame) -> DataFrame:
        agg_exprs = F.sum("n").alias("n"), F.max("file_day").alias("file_day")
        return df.groupBy("batch_id", "bin_start").agg(*agg_exprs)

    def write_step(step: ArchiveStep) -> None:
        # Non-matching lines get a null hour. They are only needed to find each batch's last day.
        hour_col = F.when(F.col("text").isNotNull(), clock.floor_time("created_at"))
        tag_counts = step.lines.withColumns(
            {"bin_start": hour_col, "n": count_tags("text", tags)}
        )
        subtotals = materialize(step.with_carry(aggregate_counts(tag_counts)))
        collapsed_batch_id = F.greatest("batch_id", F.lit(step.now_open - 1))
        step.carry(
            aggregate_counts(subtotals.withColumn("batch_id", collapsed_batch_id))
        )
        batch_end_days = subtotals.groupBy("batch_id").agg(
            F.max("file_day").alias("file_day")
        )
        flag_changes = detect_burst_flag_changes(
            subtotals.dropna(subset="bin_start"), step.now_open
        )
        columns = ("batch_id", "bin_start", "file_day", "is_burst", "n")
        step.publish(
            flag_changes.join(batch_end_days, "batch_id").select(*columns),
            F.col("batch_id"),
        )

    is_tagged = count_tags("text", tags) > 0
    versioned_output = process_archive_stream(
        spark, day_files, output, batch_size, is_tagged, write_step, pace
    )
    return (
        read_report(spark, output)
        if versioned_output.versions
        else create_local_dataframe(spark, [], _SCHEMA)
    )
