"""Reports on fixed-size batches of archive lines.

A *batch* is defined only by line numbers and is unrelated to Spark's micro-batches: one
micro-batch may contain millions of batches, which are all computed in parallel.

The stream discovers new files, and the job processes them in archive order, either in one *step*
or a few days per step. Each step commits one version of the output directory, containing:

- ``report``: the report lines of the batches closed by this step, as sorted text;
- ``open_report``: the report lines of batches still open, superseded by the next version;
- ``rows``: both of the above as a table;
- ``quarantine``: lines that are not valid posts, with the rejection reason;
- ``carry``: the posts of open batches, carried over so the next step can complete them;
- ``skipped_files``: files that could not be read, if any.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.ordering import CumulativeResult, seq_to_batch_id
from postpulse.runtime import create_local_dataframe
from postpulse.sources.archive import number_lines, scan_lines, stream_day_files
from postpulse.sources.post_json import classify_lines, is_post, rejected_line
from postpulse.sources.sinks import write_results
from postpulse.sources.text_files import Paths, read_skipping_unreadable
from postpulse.sources.versions import VersionedOutput
from postpulse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    is_new_batch,
    run_foreach_batch,
)

_POSTS_SCHEMA = "line_id BIGINT, batch_id BIGINT, created_at TIMESTAMP, text STRING"
_QUARANTINE_COLUMNS = ("line_id", "file_day", "line_no", "reason", "line")


@dataclass(frozen=True)
class BatchReport:
    """Definition of a per-batch report.

    Attributes:
        batch_size: lines per batch, including non-posts. Line n (1-based) is in batch
            ``n // batch_size``.
        selects: predicate on ``text`` and ``created_at`` that selects the report's input posts.
        build: transforms those posts (line_id, batch_id, created_at, text) into rows with a
            ``report_line`` column. ``line_id`` is the global line number in the archive.
        order_by: sort columns for the text output.
        last_batch: expression for the ID of the last batch that a row depends on.
        span: maximum number of consecutive batches that a row may depend on.
    """

    batch_size: int
    selects: Column
    build: Callable[[DataFrame], DataFrame]
    order_by: Sequence[str]
    last_batch: Column
    span: int = 1


@dataclass(frozen=True)
class ArchiveStep:
    """The input lines and draft output version of one processing step.

    ``lines`` has line_id, batch_id, file_day, created_at and ``text`` (null except for selected
    posts). ``was_open`` and ``now_open`` are the last batch IDs before and after the step.
    """

    lines: DataFrame
    was_open: int
    now_open: int
    earlier: VersionedOutput
    folder: str

    def with_carry(self, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the rows carried over from the previous step."""
        if not self.earlier.versions:
            return rows
        return rows.union(self.earlier.read("carry", like=rows))

    def carry(self, rows: DataFrame) -> None:
        """Write the rows to carry over to the next step."""
        rows.write.parquet(f"{self.folder}/carry")

    def publish(self, rows: DataFrame, last_batch: Column) -> DataFrame:
        """Write the rows not finalized by an earlier step, with an ``is_closed`` flag.

        ``last_batch`` is the ID of the last batch that each row depends on.
        """
        unpublished = rows.where(last_batch >= self.was_open)
        flagged = unpublished.withColumn("is_closed", last_batch < self.now_open)
        return write_results(flagged, f"{self.folder}/rows")


def run_report(
    spark: SparkSession,
    report: BatchReport,
    day_files: Paths,
    output: str,
    skip_missing: bool = True,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run a report over a stream of day files and return all its rows, including open batches."""

    def write_step(step: ArchiveStep) -> None:
        posts = step.with_carry(step.lines.drop("file_day").dropna(subset="text"))
        step.carry(posts.where(F.col("batch_id") > step.now_open - report.span))
        rows = step.publish(report.build(posts), report.last_batch)
        for subdir, is_closed in (("report", True), ("open_report", False)):
            sorted_rows = rows.where(F.col("is_closed") == is_closed).orderBy(
                *report.order_by
            )
            sorted_rows.select("report_line").write.text(f"{step.folder}/{subdir}")

    versioned_output = process_archive_stream(
        spark,
        day_files,
        output,
        report.batch_size,
        report.selects,
        write_step,
        pace,
        skip_missing,
    )
    if not versioned_output.versions:
        return report.build(create_local_dataframe(spark, [], _POSTS_SCHEMA))
    return read_report(spark, output)


def read_report(
    spark: SparkSession, output: str, include_open: bool = True
) -> DataFrame:
    """Read a report's committed rows, optionally including those of open batches."""
    versioned_output = VersionedOutput(spark, output)
    rows = versioned_output.read_all("rows")
    result = rows.where("is_closed")
    if include_open:
        result = result.union(
            versioned_output.read("rows", like=rows).where(~F.col("is_closed"))
        )
    return result.drop("is_closed")


def process_archive_stream(
    spark: SparkSession,
    day_files: Paths,
    output: str,
    batch_size: int,
    selects: Column,
    write_step: Callable[[ArchiveStep], None],
    pace: TriggerConfig = AVAILABLE_NOW,
    skip_missing: bool = True,
) -> VersionedOutput:
    """Number the lines of new day files in archive order and commit one version per step.

    A file that arrives out of order raises an error, because it would shift the batches of every
    later file already numbered. Remove it from the archive to continue, or rerun with a new output
    directory to include it.
    """
    versioned_output = VersionedOutput(spark, output)
    if versioned_output.notes.get("batch_size", batch_size) != batch_size:
        raise ValueError(
            f"{output} was started with batches of {versioned_output.notes['batch_size']}"
        )

    def process_step(paths: list[str], **metadata: int | str) -> None:
        line_offset = versioned_output.notes.get("n_lines", 0)
        read_lines = partial(_read_numbered_lines, spark, selects, line_offset + 1)
        (lines, n_new_lines), skipped = (
            read_skipping_unreadable(spark, paths, read_lines)
            if skip_missing
            else (read_lines(paths), {})
        )
        rejected = lines.where(~is_post()).select(*_QUARANTINE_COLUMNS)
        batch_id_col = seq_to_batch_id("line_id", batch_size).alias("batch_id")
        batched_lines = lines.select(
            "line_id", batch_id_col, "file_day", "created_at", "text"
        )
        with versioned_output.draft() as draft:
            for name, df in {"quarantine": rejected, **skipped}.items():
                df.write.parquet(f"{draft.folder}/{name}")
            open_batch_ids = (
                line_offset // batch_size,
                (line_offset + n_new_lines) // batch_size,
            )
            write_step(
                ArchiveStep(
                    batched_lines, *open_batch_ids, versioned_output, draft.folder
                )
            )
            draft.notes.update(
                metadata, n_lines=line_offset + n_new_lines, batch_size=batch_size
            )

    def process_batch(new_files: DataFrame, micro_batch_id: int) -> None:
        sorted_files = sorted(new_files.collect())
        pending_files = [
            file
            for file in sorted_files
            if file.place > versioned_output.notes.get("last_file", "")
        ]
        if pending_files != sorted_files and is_new_batch(
            micro_batch_id, versioned_output.notes
        ):
            raise ValueError(
                f"{sorted_files[0].path} belongs before files that are already numbered"
            )
        files_by_day = [
            list(parts)
            for _, parts in groupby(pending_files, lambda file: file.file_day)
        ]
        while files_by_day:
            step_files = [
                file
                for parts in files_by_day[: pace.files_per_trigger]
                for file in parts
            ]
            del files_by_day[: pace.files_per_trigger]
            paths = [file.path for file in step_files]
            process_step(
                paths, micro_batch=micro_batch_id, last_file=step_files[-1].place
            )

    run_foreach_batch(
        stream_day_files(spark, day_files, skip_missing),
        process_batch,
        output,
        pace.interval,
    )
    return versioned_output


def _read_numbered_lines(
    spark: SparkSession, selects: Column, first: int, paths: list[str]
) -> CumulativeResult:
    """Number all lines from ``first``, keeping text only for rejected lines and selected posts."""
    lines = scan_lines(spark, paths)
    projected = classify_lines(lines).select(
        *lines.drop("line").columns,
        "reason",
        rejected_line(),
        "created_at",
        F.when(is_post() & selects, F.col("text")).alias("text"),
    )
    numbered, n_lines = number_lines(projected, first)
    return CumulativeResult(numbered.withColumnRenamed("seq", "line_id"), n_lines)
