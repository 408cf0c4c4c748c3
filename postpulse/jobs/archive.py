"""Jobs that ingest day files into post tables and report on data quality."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import clock
from postpulse.operators.posts import project_posts
from postpulse.operators.quality import archive_quality
from postpulse.operators.words import tokenize
from postpulse.runtime import materialize
from postpulse.sources.archive import (
    day_in_name,
    find_day_files,
    number_lines,
    scan_lines,
)
from postpulse.sources.post_json import (
    POST_COLUMNS,
    classify_lines,
    is_malformed,
    is_post,
    rejected_line,
)
from postpulse.sources.text_files import Paths, as_list, read_skipping_unreadable
from postpulse.sources.versions import VersionedOutput, VersionedTable, read_current

log = logging.getLogger(__name__)

_QUARANTINE_COLUMNS = ("line_id", "file_day", "line_no", "reason", "line")

# Record versions are ordered by file_day (null for the initial load), then position. Deleted
# posts are kept as ID-only tombstones, so that a later record cannot reinsert them.
_MERGED_SCHEMA = """
    post_id BIGINT, created_at TIMESTAMP, user_id BIGINT, user_name STRING, text STRING,
    file_day DATE, position BIGINT, was_stored BOOLEAN, is_deleted BOOLEAN
"""
# IDs increase over time, so a day touches few partitions. Partition numbers wrap at the maximum.
_FIRST_ID_RANGES, _MAX_ID_RANGES = 64, 4096
# Maximum size of the duplicate-ID bitmap in 64-bit words, regardless of the number of IDs.
_BITMAP_WORDS = 2**19


class MalformedArchiveError(ValueError):
    """Raised in strict mode for a non-blank line that is neither a post nor a notice."""


def _read_numbered_lines(
    spark: SparkSession, day_files: Paths, require_id: bool = False
) -> DataFrame:
    classified = classify_lines(scan_lines(spark, day_files), require_id)
    numbered, _ = number_lines(
        classified.drop("written_time").withColumn("line", rejected_line())
    )
    return numbered.withColumnRenamed("seq", "line_id")


def ingest_archive(
    spark: SparkSession, day_files: Paths, output: str, strict: bool = False
) -> DataFrame:
    """Ingest day files into a typed post table partitioned by day, and quarantine non-post lines.

    Publishes ``posts`` and ``quarantine``, which together have one row per line. ``line_id`` is the
    archive-wide line number. Missing and unreadable day files are skipped and listed in
    ``skipped_files``. With ``strict``, such a file or a malformed line fails the job instead.
    """
    read_lines = partial(_read_numbered_lines, spark)
    lines, skipped = (
        (read_lines(day_files), {})
        if strict
        else read_skipping_unreadable(spark, day_files, read_lines)
    )
    if strict and (bad_row := lines.where(is_malformed()).orderBy("line_id").first()):
        raise MalformedArchiveError(
            f"line {bad_row.line_no} of {bad_row.file_day}: {bad_row.reason}"
        )
    posts = lines.where(is_post()).withColumn(
        "post_day", clock.to_local_date("created_at")
    )
    # Most posts match their file's date and are written without a shuffle. Rebalance only the
    # rest; otherwise every task would write small files to other days' partitions.
    has_date_mismatch = F.col("post_day") != F.col("file_day")
    posts = (
        posts.where(~has_date_mismatch)
        .union(posts.where(has_date_mismatch).hint("rebalance", "post_day"))
        .select(
            "line_id",
            "post_id",
            "created_at",
            "post_day",
            "user_id",
            "user_name",
            "text",
        )
    )
    rejected = lines.where(~is_post()).select(*_QUARANTINE_COLUMNS)
    return VersionedOutput(spark, output).publish(
        "posts", posts, "post_day", quarantine=rejected, **skipped
    )


def report_quality(spark: SparkSession, day_files: Paths, output: str) -> DataFrame:
    """Count valid, malformed, late and duplicate lines per day file, and report missing days.

    Missing and unreadable files are excluded from the counts and listed in ``skipped_files``.
    """
    expected_days = [day for day in map(day_in_name, as_list(day_files)) if day]
    expected_days += map(
        day_in_name, find_day_files(spark, day_files, skip_missing=True)
    )
    counts, skipped = read_skipping_unreadable(
        spark,
        day_files,
        lambda paths: archive_quality(
            classify_lines(scan_lines(spark, paths)), expected_days
        ),
    )
    report = VersionedOutput(spark, output).publish("quality", counts, **skipped)
    for (day,) in sorted(report.where("is_missing").select("file_day").collect()):
        log.warning("the archive has no lines for %s", day)
    return report


def build_token_table(
    posts: DataFrame, output: str, zone: str = clock.UTC
) -> DataFrame:
    """Write one row per token of each post, with its position and the post's hour."""
    tokens = tokenize(project_posts(posts, zone))
    columns = ("arrival_id", "pos", "post_id", "word", "hour_key")
    return VersionedOutput(posts.sparkSession, output).publish(
        "tokens", tokens.select(*columns)
    )


def merge_archive(
    spark: SparkSession,
    day_files: Paths,
    output: str,
    posts: DataFrame | None = None,
    id_range: int | None = None,
) -> DataFrame:
    """Merge day files into a post table, applying upserts and deletes.

    A new table is seeded from ``posts``. The latest version of each post wins and deletes are
    permanent, so merges are idempotent and days can be applied in any order, across multiple runs.

    The table is partitioned into ranges of ``id_range`` IDs, and a merge rewrites only affected
    partitions. The width is fixed at table creation; by default the initial IDs span 64 ranges.
    """
    lines = _read_numbered_lines(spark, day_files, require_id=True)
    metadata = VersionedOutput(spark, output).notes
    if metadata and id_range not in (None, metadata["id_range"]):
        raise ValueError(
            f"{output} was started with ranges of {metadata['id_range']} ids"
        )
    id_range = (
        metadata.get("id_range") or id_range or _estimate_id_range_width(lines, posts)
    )
    partition = F.pmod(
        F.call_function("div", "post_id", F.lit(id_range)), F.lit(_MAX_ID_RANGES)
    )
    table = VersionedTable(spark, output, _MERGED_SCHEMA, partition)

    upserts = lines.where(is_post()).select(
        *POST_COLUMNS, "file_day", F.col("line_no").alias("position")
    )
    tombstones = lines.where(F.col("deleted_id").isNotNull()).select(
        F.col("deleted_id").alias("post_id"), F.lit(True).alias("is_deleted")
    )
    changes = upserts.unionByName(tombstones, allowMissingColumns=True)
    if posts is not None and not metadata:
        initial_posts = posts.select(
            *POST_COLUMNS,
            F.col("arrival_id").alias("position"),
            F.lit(True).alias("was_stored"),
        )
        table.merge(initial_posts, _deduplicate_by_id, id_range=id_range)
    rejected = lines.where(~is_post() & ~F.col("is_notice")).select(
        *_QUARANTINE_COLUMNS
    )
    table.merge(changes, _deduplicate_by_id, quarantine=rejected, id_range=id_range)
    return read_merged_posts(spark, output)


def read_merged_posts(spark: SparkSession, output: str) -> DataFrame:
    """Read non-deleted :func:`merge_archive` posts. ``origin`` is stored, inserted or updated."""
    origin = (
        F.when(F.col("file_day").isNull(), "stored")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    posts = read_current(spark, output).where(~F.col("is_deleted"))
    return posts.select(*POST_COLUMNS, origin.alias("origin"))


def _estimate_id_range_width(lines: DataFrame, posts: DataFrame | None) -> int:
    """Estimate a range width that spreads IDs across many partitions, ignoring outliers."""
    ids = lines.select("post_id")
    ids = ids if posts is None else ids.union(posts.select("post_id"))
    low, high = ids.agg(F.percentile_approx("post_id", [0.01, 0.99])).first()[0] or (
        0,
        0,
    )
    return (high - low) // _FIRST_ID_RANGES + 1


def _deduplicate_by_id(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Deduplicate by post ID, using an aggregation to avoid skew from heavily duplicated posts.

    Rows whose ID is known to be unique pass through without a sort or shuffle.
    """
    value_columns = [name for name in POST_COLUMNS if name != "post_id"]
    rows = stored.unionByName(changes, allowMissingColumns=True).fillna(False)
    flagged = _flag_possible_duplicates(rows)
    deduplicated = (
        flagged.where("may_repeat")
        .groupBy("post_id")
        .agg(
            F.max(F.struct("file_day", "position", *value_columns)).alias("last"),
            F.bool_or("was_stored").alias("was_stored"),
            F.bool_or("is_deleted").alias("is_deleted"),
        )
        .withColumn("last", F.when(~F.col("is_deleted"), F.col("last")))
        .select("post_id", "last.*", "was_stored", "is_deleted")
    )
    return (
        flagged.where(~F.col("may_repeat")).drop("may_repeat").unionByName(deduplicated)
    )


def _flag_possible_duplicates(rows: DataFrame) -> DataFrame:
    """Flag all duplicate IDs in ``may_repeat``. Hash collisions can cause false positives.

    Only the IDs are shuffled. Duplicate IDs are broadcast as a bitmap of bounded size.
    """
    id_hash = F.xxhash64("post_id")
    word_index = F.pmod(id_hash, F.lit(_BITMAP_WORDS))
    bit_index = F.shiftrightunsigned(id_hash, 58).cast("int")
    bitmap = materialize(
        rows.groupBy("post_id")
        .count()
        .where(F.col("count") > 1)
        .groupBy(word_index.alias("word"))
        .agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            ).alias("bits")
        )
    )
    is_possible_duplicate = (
        F.bit_get("bits", bit_index).eqNullSafe(1).alias("may_repeat")
    )
    joined = rows.withColumn("word", word_index).join(
        F.broadcast(bitmap), "word", "left"
    )
    return joined.select(*rows.columns, is_possible_duplicate)
