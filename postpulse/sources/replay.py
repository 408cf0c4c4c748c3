"""Replay stored tables in their original file layout.

The end-to-end jobs read files. These functions write a table's rows unchanged to files in the
shared scratch folder, so that the same jobs can run on historical data. Copies of large tables
are deleted when the ``with`` block exits.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.ordering import number_chunks, sort_into_chunks
from postpulse.runtime import materialize, scratch_folder, get_shared_folder
from postpulse.sources import files
from postpulse.sources.text_files import write_sorted_text


class Replay(NamedTuple):
    """A ``folder`` of replayed text files and the table's remaining columns, in line order."""

    folder: str
    stored: DataFrame | None

    def with_stored_ids(self, result_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Replace the job-assigned line numbers in ``line_id`` with the source table's IDs.

        ``extra_cols`` lists additional source columns to include.
        """
        numbered_df, _ = number_chunks(self.stored, ["_chunk"], [F.lit(0)])
        id_mapping_df = numbered_df.select("seq", "line_id", *extra_cols).hint(
            "shuffle_hash"
        )
        return id_mapping_df.join(
            result_df.withColumnRenamed("line_id", "seq"), "seq"
        ).drop("seq")


def as_day_files(
    post_lines_df: DataFrame, keep_ids: bool = False, compress: bool = False
) -> AbstractContextManager[Replay]:
    """Replay archive lines as one day file per ``file_day``.

    :meth:`Replay.with_stored_ids` requires ``keep_ids``. Use ``compress`` for jobs that read all
    days at once: it makes the copy much smaller but reduces read parallelism within a single day.
    """
    order = ["file_day", "line_id"]
    return _replay_as_files(
        post_lines_df, "archive", order, ["file_day"], keep_ids, compress
    )


def as_series_files(series_lines_df: DataFrame) -> AbstractContextManager[Replay]:
    """Replay LIBSVM lines, compacting many short series into a few large files."""
    return _replay_as_files(
        series_lines_df, "series", ["file_name", "line_id"], [], keep_ids=True
    )


@contextmanager
def _replay_as_files(
    lines: DataFrame,
    name: str,
    order: list[str],
    folder_by: list[str],
    keep_ids: bool,
    compress: bool = False,
) -> Iterator[Replay]:
    sorted_df = sort_into_chunks(lines, order)
    materialized_df = materialize(sorted_df) if keep_ids else None
    with _temp_replay_path(lines, name) as folder:
        output_df = (
            materialized_df.sortWithinPartitions(*order) if keep_ids else sorted_df
        )
        write_sorted_text(output_df, folder, folder_by, compress)
        yield Replay(folder, materialized_df.drop("line") if keep_ids else None)


def as_text_files(lines: DataFrame) -> str:
    """Write the ``line`` column to a scratch folder in arbitrary order and return its path."""
    folder = scratch_folder(lines.sparkSession, "text")
    lines.select("line").write.text(folder)
    return folder


@contextmanager
def _temp_replay_path(table: DataFrame, name: str) -> Iterator[str]:
    spark = table.sparkSession
    with files.temporary_folder(spark, get_shared_folder(spark), "replay") as folder:
        yield f"{folder}/{name}"
