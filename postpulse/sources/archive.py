"""Read and write the raw archive of day files in JSON Lines format.

A day file has its date in its name, as in ``2020-02-03`` or ``2020-02-03.json.gz``. A day too
large for one file is stored as a folder with that name, containing part files ordered by name.
"""

import datetime
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.ordering import (
    CumulativeResult,
    natural_sort_key,
    number_chunks,
    sort_into_chunks,
)
from postpulse.sources import files
from postpulse.sources.text_files import (
    SPLIT_COLUMNS,
    Paths,
    existing_paths,
    scan_text,
    stream_file_arrivals,
    stream_text,
    write_sorted_text,
)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_LAST_DATE_PATTERN = rf"({_DATE_PATTERN})(?!.*{_DATE_PATTERN})"
_MISSING_DATE_MESSAGE = "a day file needs its date in its name: "


def day_in_name(path: str) -> datetime.date | None:
    """Parse the date from a day file's name, or return None if the name has no date."""
    match = re.search(_LAST_DATE_PATTERN, files.basename(path))
    return datetime.date.fromisoformat(match[1]) if match else None


def find_day_files(
    spark: SparkSession, paths: Paths, skip_missing: bool = False
) -> list[str]:
    """Return the qualified paths of the day files at or under ``paths``, sorted by date.

    A date may have multiple files.
    """
    root_paths = existing_paths(spark, paths, skip_missing)
    day_files = {path for root in root_paths for path in _walk_day_files(spark, root)}
    return sorted(day_files, key=lambda path: (day_in_name(path), path))


def _walk_day_files(spark: SparkSession, path: str) -> Iterator[str]:
    if day_in_name(path):
        yield path
    elif files.is_folder(spark, path):
        for name in files.list_names(spark, path):
            yield from _walk_day_files(spark, f"{path}/{name}")
    else:
        raise ValueError(f"{_MISSING_DATE_MESSAGE}{path}")


def scan_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the day files at or under ``paths`` as one row per line, adding ``file_day``."""
    return scan_text(spark, paths).select("*", _file_day())


def stream_lines(
    spark: SparkSession, paths: Paths, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream lines from day files as they arrive, with the same schema as :func:`scan_lines`."""
    return stream_text(spark, paths, files_per_trigger).select("*", _file_day())


def stream_day_files(
    spark: SparkSession, paths: Paths, skip_missing: bool = False
) -> DataFrame:
    """Stream one row per new file, with columns ``place``, ``file_day`` and ``path``.

    ``place`` is a string sort key that matches the file order used by :func:`number_lines`.
    """
    sort_key = F.concat_ws(" ", _file_day(), natural_sort_key("file_path")).alias(
        "place"
    )
    return stream_file_arrivals(spark, paths, skip_missing).select(
        sort_key, _file_day(), "path"
    )


def number_lines(lines_df: DataFrame, first_seq: int = 1) -> CumulativeResult:
    """Number scanned lines in archive order, without sorting or shuffling them.

    Adds source_no, line_no and seq via :func:`number_chunks`, treating each day as a source. The
    input may have extra columns, but its rows must not be filtered, reordered or repartitioned.
    """
    # Parsing the date from the path is slow, so do it once per split instead of once per line.
    undated_df = lines_df.drop("file_day")
    sort_keys = ["file_day", natural_sort_key("file_path")]
    return number_chunks(
        undated_df, SPLIT_COLUMNS, sort_keys, first_seq, file_day=_file_day()
    )


def write_day_files(lines_df: DataFrame, folder: str) -> None:
    """Write a table of archive lines (line_id, file_day, line) back out as day files."""
    write_sorted_text(
        sort_into_chunks(lines_df, ["file_day", "line_id"]), folder, ["file_day"]
    )


def _file_day() -> Column:
    """Extract the date from ``file_path``, failing the query if it is missing or invalid."""
    date_str = F.regexp_extract(
        F.substring_index("file_path", "/", -2), _LAST_DATE_PATTERN, 1
    )
    error_message = F.concat(F.lit(_MISSING_DATE_MESSAGE), "file_path")
    return F.coalesce(date_str.try_cast("date"), F.raise_error(error_message)).alias(
        "file_day"
    )
