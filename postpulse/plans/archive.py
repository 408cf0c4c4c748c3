"""Queries for reading, validating and ingesting the raw archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.defaults import TIMELINE_BATCH_SIZE, TRENDING_BATCH_SIZE
from postpulse.jobs import archive as jobs
from postpulse.operators import ordering, reposts
from postpulse.operators.posts import dated
from postpulse.operators.quality import lateness_profile
from postpulse.plans import inputs
from postpulse.runtime import scratch_folder
from postpulse.sources import archive, post_json
from postpulse.sources.tables import read_repartitioned, read_table


def ingest_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archived posts into a typed table partitioned by day and read them back."""
    with inputs.day_files(spark, data_dir, keep_ids=True) as day_files:
        posts = jobs.ingest_archive(
            spark, day_files.folder, scratch_folder(spark, "posts")
        )
        return day_files.with_stored_ids(posts)


def merge_archive_into_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored posts with the archive's inserts, updates and deletes applied."""
    with inputs.day_files(spark, data_dir, compress=True) as day_files:
        return jobs.merge_archive(
            spark,
            day_files.folder,
            scratch_folder(spark, "merged-posts"),
            posts=read_table(spark, data_dir, "posts"),
        )


def archive_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, malformed, late and duplicate lines per daily file, and flag missing days."""
    with inputs.day_files(spark, data_dir) as day_files:
        return jobs.report_quality(
            spark, day_files.folder, scratch_folder(spark, "quality")
        )


def assign_archive_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line a per-file line number, a global sequence number and two batch IDs.

    ``full_batch_id`` starts with a full batch; ``batch_id`` starts with a batch one row short.
    """
    lines = read_table(spark, data_dir, "post_lines").drop("line")
    numbered = ordering.number_rows(lines, ["line_id"], source="file_day")
    full_batch_id = ordering.seq_to_batch_id(
        "seq", TIMELINE_BATCH_SIZE, first_short=False
    )
    return (
        ordering.assign_batches(numbered, TIMELINE_BATCH_SIZE)
        .withColumn("full_batch_id", full_batch_id)
        .select(
            "line_id",
            "source_no",
            "line_no",
            "seq",
            "full_batch_id",
            "batch_id",
            "is_tail",
        )
    )


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of late-arriving posts for each of six lateness thresholds."""
    return lateness_profile(read_table(spark, data_dir, "posts"))


def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reach and speed of each repost cascade in the archive."""
    return reposts.summarize_cascades(
        post_json.parse_reposts(read_repartitioned(spark, data_dir, "post_lines"))
    )


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines of the daily files with their per-file line numbers."""
    with inputs.day_files(spark, data_dir) as day_files:
        lines = archive.scan_lines(spark, day_files.folder)
        return archive.number_lines(lines).rows.select("file_day", "line_no", "line")


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed post records from the stored raw lines."""
    return post_json.parse_posts(read_repartitioned(spark, data_dir, "post_lines"))


def parse_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw timestamp string and its parsed value (null if parsing fails)."""
    lines = post_json.classify_lines(read_repartitioned(spark, data_dir, "post_lines"))
    return lines.select("line_id", "written_time", "created_at")


def union_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per source and day. Source 0 is the raw archive and 1 is the ``posts`` table."""
    columns = ("created_at", "text")
    posts = ordering.union_archives(
        parse_posts(spark, data_dir).select(*columns),
        read_table(spark, data_dir, "posts").select(*columns),
    )
    return (
        dated(posts).groupBy("source_no", "post_day").agg(F.count("*").alias("n_posts"))
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign posts to batches of 300 in arrival order, starting with a full batch."""
    arrivals = read_table(spark, data_dir, "posts").select("arrival_id")
    numbered = ordering.number_rows(arrivals, ["arrival_id"])
    batches = ordering.assign_batches(numbered, TRENDING_BATCH_SIZE, first_short=False)
    return batches.select("arrival_id", "seq", "batch_id", "is_tail")
