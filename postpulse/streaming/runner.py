"""Helpers for running streaming queries, checkpointed under their output directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postpulse.runtime import SHUFFLE_PARTITIONS, create_local_dataframe
from postpulse.sources.sinks import preview
from postpulse.sources.versions import VersionedTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_trigger: maximum number of files per trigger; defaults to all new files. Batch
            reports read whole days in archive order; other streams read files by modification time.
        interval: processing-time trigger interval, such as ``"9 seconds"``. By default the job
            processes all available input and stops, and a later run resumes from that point.
    """

    files_per_trigger: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def get_checkpoint_path(output: str) -> str:
    """Return the checkpoint location of the stream that writes to ``output``."""
    return f"{output}/_checkpoint"


def session_with_state_stores(spark: SparkSession, n_stores: int) -> SparkSession:
    """Return a copy of the session whose streams use ``n_stores`` state store partitions.

    Every micro-batch commits one state store per shuffle partition. A few are enough when a
    watermark keeps the state small, even on a large cluster.
    """
    session = spark.newSession()
    for key, value in (spark.conf.getAll | {SHUFFLE_PARTITIONS: n_stores}).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def run_stream(
    writer: DataStreamWriter, output: str, interval: str | None = None
) -> None:
    """Run a stream until all available input is processed or, with ``interval``, until stopped."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", get_checkpoint_path(output))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None = None,
) -> None:
    """Call ``process_batch(batch_df, micro_batch_id)`` on each micro-batch's new or updated rows.

    On restart, Spark replays the last micro-batch unless it was committed to the checkpoint.
    """
    run_stream(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        output,
        interval,
    )


def is_new_batch(micro_batch_id: int, metadata: dict) -> bool:
    """Return whether this micro-batch is newer than the last one recorded in ``metadata``."""
    return micro_batch_id > metadata.get("micro_batch", -1)


def print_each_batch(
    stream: DataFrame,
    query: Callable[[DataFrame], DataFrame],
    output: str,
    interval: str | None = None,
) -> None:
    """Run a batch query on each micro-batch independently and print the first result rows."""
    run_foreach_batch(
        stream, lambda batch_df, _: preview(query(batch_df)), output, interval
    )


def append_each_batch(
    stream: DataFrame,
    query: Callable[[DataFrame], DataFrame],
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Run a batch query on each micro-batch independently and append the results to one table."""
    spark = stream.sparkSession
    result_ddl = (
        query(create_local_dataframe(spark, [], stream.schema.toDDL()))
        .schema.toNullable()
        .toDDL()
    )
    table = VersionedTable(spark, output, f"micro_batch BIGINT, {result_ddl}")

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        if is_new_batch(micro_batch_id, table.notes):
            result = query(batch_df).withColumn(
                "micro_batch", F.lit(micro_batch_id).cast("long")
            )
            table.write(result, micro_batch=micro_batch_id)

    run_foreach_batch(stream, process_batch, output, interval)
    return table.read()
