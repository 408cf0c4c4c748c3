"""Streaming ingestion and queries over the archive's day files."""

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import clock
from postpulse.runtime import broadcast_if_small, create_local_dataframe, materialize
from postpulse.sources.archive import (
    day_in_name,
    scan_lines,
    stream_day_files,
    stream_lines,
)
from postpulse.sources.post_json import (
    classify_lines,
    is_post,
    parse_posts,
    rejected_line,
)
from postpulse.sources.text_files import SPLIT_COLUMNS, Paths
from postpulse.sources.versions import VersionedTable
from postpulse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    is_new_batch,
    run_foreach_batch,
)

_POSTS_SCHEMA = "post_id BIGINT, created_at TIMESTAMP, text STRING, post_day DATE"


def stream_posts(
    spark: SparkSession, day_files: Paths, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream parsed posts, with their ``file_day``, from day files as they arrive."""
    lines = stream_lines(spark, day_files, files_per_trigger=files_per_trigger)
    return parse_posts(lines.drop(*SPLIT_COLUMNS))


def ingest_posts(
    spark: SparkSession,
    day_files: Paths,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append posts, deduplicated by ID, time and text, to a day-partitioned table and return it.

    Duplicates can arrive arbitrarily late, so no watermark could bound the deduplication state.
    Instead, new posts are anti-joined against existing posts with matching days and IDs. Lines that
    are not valid posts or have no ID go to each version's ``quarantine``.
    """
    table = VersionedTable(spark, output, _POSTS_SCHEMA, partition=F.col("post_day"))

    def process_batch(lines: DataFrame, micro_batch_id: int) -> None:
        if not is_new_batch(micro_batch_id, table.notes):
            return
        parsed = materialize(
            classify_lines(lines, require_id=True).select(
                "file_path", "reason", rejected_line(), "post_id", "created_at", "text"
            )
        )
        posts = parsed.where(is_post()).select(
            "post_id",
            "created_at",
            "text",
            clock.to_local_date("created_at").alias("post_day"),
        )
        new_posts = posts.distinct()
        if table.partitions:
            post_ids = broadcast_if_small(posts.select("post_id"))
            existing_posts = table.read(table.partitions_of(posts)).join(
                post_ids, "post_id", "semi"
            )
            new_posts = new_posts.join(existing_posts, posts.columns, "anti")
        table.write(
            new_posts,
            quarantine=parsed.where(~is_post()).select("file_path", "reason", "line"),
            micro_batch=micro_batch_id,
        )

    lines = stream_lines(spark, day_files, files_per_trigger=pace.files_per_trigger)
    run_foreach_batch(lines, process_batch, output, pace.interval)
    return table.read()


def query_each_day(
    spark: SparkSession,
    day_files: Paths,
    query: Callable[[DataFrame], DataFrame],
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Run a batch query independently on the posts of each day file as it arrives.

    New days are processed one at a time, in order, however many part files they have. Each day's
    result is committed as its own partition, with a ``file_day`` column. If a part file arrives
    late, the whole day is reprocessed and its partition overwritten.
    """
    empty_posts = parse_posts(create_local_dataframe(spark, [], "line STRING"))
    schema = f"file_day DATE, {query(empty_posts).schema.toNullable().toDDL()}"
    table = VersionedTable(spark, output, schema, partition=F.col("file_day"))

    def process_batch(new_files: DataFrame, micro_batch_id: int) -> None:
        for day, parts in groupby(
            sorted(new_files.collect()), lambda file: file.file_day
        ):
            paths_by_day = table.notes.get("day_files", {})
            paths = sorted(
                {
                    *paths_by_day.get(str(day), []),
                    *(_resolve_day_file(part.path) for part in parts),
                }
            )
            result = query(parse_posts(scan_lines(spark, paths).select("line")))
            table.write(
                result.withColumn("file_day", F.lit(day)),
                replace=[str(day)],
                day_files=paths_by_day | {str(day): paths},
            )

    run_foreach_batch(
        stream_day_files(spark, day_files), process_batch, output, interval
    )
    return table.read()


def _resolve_day_file(path: str) -> str:
    return path if day_in_name(path) else path.rpartition("/")[0]
