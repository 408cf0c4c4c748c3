"""Jobs that build, store and maintain count series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.defaults import TOPIC_LABEL, TOPIC_TAGS
from postpulse.functions import clock
from postpulse.functions.text import count_tags, words
from postpulse.operators.bursts import flag_bursts
from postpulse.operators.posts import dated
from postpulse.operators.series import fill_gaps, rebin
from postpulse.operators.topics import match_topics, tag_timeline, topic_series
from postpulse.runtime import broadcast_if_small, materialize
from postpulse.sources import libsvm
from postpulse.sources.archive import find_day_files, scan_lines
from postpulse.sources.post_json import classify_lines, is_post, rejected_line
from postpulse.sources.reports import parse_timeline_lines
from postpulse.sources.text_files import (
    Paths,
    list_input_files,
    scan_text,
    read_skipping_unreadable,
)
from postpulse.sources.versions import VersionedOutput, VersionedTable, sum_by_key

_BIN_KEY = ("label", "bin_start")


def _parse_posts_with_quarantine(
    lines: DataFrame, predicate: Column
) -> tuple[DataFrame, DataFrame]:
    """Parse lines once and return the matching posts (created_at, text) and quarantined lines."""
    parsed = materialize(
        classify_lines(lines)
        .where(~is_post() | predicate)
        .select("file_path", "reason", rejected_line(), "created_at", "text")
    )
    return (
        parsed.where(is_post()).select("created_at", "text"),
        parsed.where(~is_post()).select("file_path", "reason", "line"),
    )


def detect_bursts(
    spark: SparkSession,
    day_files: Paths,
    output: str,
    tags: Sequence[str] = TOPIC_TAGS,
    label: str = TOPIC_LABEL,
) -> DataFrame:
    """Build a topic's zero-filled hourly series from day files and flag its burst hours.

    Publishes ``bursts``, the series in LIBSVM format as ``libsvm``, and ``quarantine``. Missing and
    unreadable day files are skipped and listed in ``skipped_files``.
    """
    is_tagged = count_tags("text", tags) > 0
    (posts, quarantine), skipped = read_skipping_unreadable(
        spark,
        day_files,
        lambda paths: _parse_posts_with_quarantine(scan_lines(spark, paths), is_tagged),
    )
    dense_series = fill_gaps(materialize(tag_timeline(posts, tags, label)))
    flagged = flag_bursts(dense_series).select(
        *_BIN_KEY, "bin_index", "n", "is_burst", "center"
    )
    versioned_output = VersionedOutput(spark, output)
    with versioned_output.draft() as draft:
        libsvm.write_series(dense_series, f"{draft.folder}/libsvm")
        for name, table in {
            "bursts": flagged,
            "quarantine": quarantine,
            **skipped,
        }.items():
            table.write.parquet(f"{draft.folder}/{name}")
    return versioned_output.read("bursts", like=flagged)


def export_topic_series(
    posts: DataFrame, topic_tags: DataFrame, output: str
) -> DataFrame:
    """Write each tracked topic's dense hourly series in LIBSVM format and read it back."""
    dense_series = materialize(
        fill_gaps(topic_series(match_topics(dated(posts), topic_tags)))
    )
    versioned_output = VersionedOutput(posts.sparkSession, output)
    with versioned_output.draft() as draft:
        libsvm.write_series(dense_series, f"{draft.folder}/libsvm")
    return libsvm.read_series(posts.sparkSession, versioned_output.latest("libsvm"))


def consolidate_reports(
    spark: SparkSession, report_files: Paths, output: str
) -> DataFrame:
    """Aggregate the subtotals in plain-text timeline reports into one row per label and hour.

    Publishes ``series``, and malformed lines as ``quarantine``.
    """
    lines = parse_timeline_lines(scan_text(spark, report_files))
    series = (
        lines.where("is_valid")
        .groupBy(*_BIN_KEY)
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_lines"))
    )
    quarantine = lines.where(~F.col("is_valid")).select("file_path", "line")
    return VersionedOutput(spark, output).publish(
        "series", series, quarantine=quarantine
    )


def upsert_topic_series(
    spark: SparkSession,
    day_files: Paths,
    topic_tags: DataFrame,
    output: str,
    series_counts: DataFrame | None = None,
    files_per_step: int = 31,
) -> DataFrame:
    """Merge tag counts from unprocessed day files into a stored hourly series.

    A new table is initialized from the subtotals in ``series_counts``. Each batch commits its
    counts together with the full paths of its files, so every file is counted exactly once, even
    with resubmitted files, late-arriving part files or an interrupted job. Returns n_stored,
    n_added and their sum n.
    """
    schema = "label STRING, bin_start TIMESTAMP, n_stored BIGINT, n_added BIGINT"
    table = VersionedTable(
        spark, output, schema, F.trunc(clock.to_local_date("bin_start"), "month")
    )
    if series_counts is not None and not table.notes:
        initial_counts = rebin(series_counts).withColumnRenamed("n", "n_stored")
        table.merge(
            initial_counts.withColumn("n_added", F.lit(0)), sum_by_key(_BIN_KEY)
        )

    applied_files = set(table.notes.get("applied_files", []))
    input_paths = find_day_files(spark, day_files, skip_missing=True)
    for offset in range(0, len(input_paths), files_per_step):
        pending_files = (
            set(list_input_files(spark, input_paths[offset : offset + files_per_step]))
            - applied_files
        )
        if pending_files:
            # An unreadable file must fail the batch, or it would be recorded as applied.
            new_counts, quarantine = _count_tags_with_quarantine(
                scan_lines(spark, sorted(pending_files)), topic_tags
            )
            applied_files |= pending_files
            table.merge(
                new_counts,
                sum_by_key(_BIN_KEY),
                quarantine=quarantine,
                applied_files=sorted(applied_files),
            )
    return table.read().withColumn("n", F.col("n_stored") + F.col("n_added"))


def _count_tags_with_quarantine(
    lines: DataFrame, topic_tags: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse lines once and return the tag counts per label and hour, and the quarantined lines."""
    tags = topic_tags.select("label", F.lower("tag").alias("word")).distinct()
    word = F.explode_outer(F.when(is_post(), words(F.lower("text")))).alias("word")
    parsed = materialize(
        classify_lines(lines)
        .select("file_path", "reason", rejected_line(), "created_at", word)
        .join(broadcast_if_small(tags), "word", "left")
        .where(~is_post() | F.col("label").isNotNull())
    )
    tag_counts = (
        parsed.where(is_post())
        .groupBy("label", clock.floor_time("created_at").alias("bin_start"))
        .agg(F.lit(0).alias("n_stored"), F.count("*").alias("n_added"))
    )
    return tag_counts, parsed.where(~is_post()).select("file_path", "reason", "line")
