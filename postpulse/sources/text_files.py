"""Read and write text files, tracking file and split metadata so line order can be restored."""

import logging
import posixpath
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import compress
from typing import TypeVar
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from postpulse.runtime import create_local_dataframe
from postpulse.sources import files

# Composite key of a file split: a contiguous range of lines that one task reads sequentially.
SPLIT_COLUMNS = ("file_path", "split_start")

Paths = str | Sequence[str]
Result = TypeVar("Result")

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
# Maximum number of files checked for readability concurrently.
_MAX_PROBES = 256
# Compressed text files are not splittable, so cap the number of records per file.
_COMPRESSED = {"compression": "snappy", "maxRecordsPerFile": 100_000}

log = logging.getLogger(__name__)


def as_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def existing_paths(spark: SparkSession, paths: Paths, skip_missing: bool) -> list[str]:
    """Return the ``paths`` that exist, fully qualified and deduplicated.

    Missing paths are logged and skipped if ``skip_missing`` is set, and raise an error otherwise.
    """
    valid_paths = []
    for path in dict.fromkeys(
        files.qualify_path(spark, path) for path in as_list(paths)
    ):
        if files.exists(spark, path):
            valid_paths.append(path)
        elif skip_missing:
            log.warning("skipping missing file %s", path)
        else:
            raise FileNotFoundError(path)
    # Drop paths nested under another input path to avoid reading them twice.
    folders = set(valid_paths)
    return [path for path in valid_paths if folders.isdisjoint(_parent_paths(path))]


def _parent_paths(path: str) -> list[str]:
    return [path[:index] for index, char in enumerate(path) if char == "/"]


def scan_text(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the files at or under ``paths`` as one row per line: file_path, split_start and line."""
    reader = spark.read.format("text").option("recursiveFileLookup", True)
    input_paths = existing_paths(spark, paths, skip_missing=False)
    return _with_file_metadata(
        reader.load([files.escape_glob(path) for path in input_paths])
    )


def list_input_files(spark: SparkSession, paths: Paths) -> list[str]:
    """Return the sorted, fully qualified paths of the files that :func:`scan_text` reads."""
    file_uris = scan_text(spark, paths).inputFiles()
    return sorted(files.qualify_path(spark, unquote(uri)) for uri in file_uris)


def read_skipping_unreadable(
    spark: SparkSession, paths: Paths, read_fn: Callable[[list[str]], Result]
) -> tuple[Result, dict[str, DataFrame]]:
    """Apply ``read_fn``, which must read eagerly, to the fully readable files in ``paths``.

    Missing or unreadable files, if any, are logged and returned in a ``skipped_files`` table to
    publish. Partially readable files are skipped entirely, whereas Spark's ``ignoreCorruptFiles``
    would keep their first lines and would not retry tasks after transient failures. If all files
    are readable, they are read only once.
    """
    input_paths = existing_paths(spark, paths, skip_missing=True)
    skipped_paths = {files.qualify_path(spark, path) for path in as_list(paths)} - set(
        input_paths
    )
    try:
        return read_fn(input_paths), _skipped_files_table(spark, skipped_paths)
    except (PySparkException, Py4JJavaError) as error:
        _raise_unless_unreadable(error)
    input_files = list_input_files(spark, input_paths)
    with ThreadPoolExecutor(
        min(spark.sparkContext.defaultParallelism, _MAX_PROBES)
    ) as pool:
        readable_files = list(
            compress(
                input_files,
                pool.map(lambda path: _is_readable(spark, path), input_files),
            )
        )
    return read_fn(readable_files), _skipped_files_table(
        spark, skipped_paths | (set(input_files) - set(readable_files))
    )


def _skipped_files_table(spark: SparkSession, paths: set[str]) -> dict[str, DataFrame]:
    if not paths:
        return {}
    return {
        "skipped_files": create_local_dataframe(
            spark, ([path] for path in paths), "path STRING"
        )
    }


def _is_readable(spark: SparkSession, path: str) -> bool:
    try:
        scan_text(spark, path).count()
    except (PySparkException, Py4JJavaError) as error:
        _raise_unless_unreadable(error)
        log.warning("skipping unreadable file %s", path)
        return False
    return True


def _raise_unless_unreadable(error: Exception) -> None:
    if "FAILED_READ_FILE" not in str(error):
        raise error


def stream_text(
    spark: SparkSession, paths: Paths, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream lines from existing and new files, with the same schema as :func:`scan_text`."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", True)
    input_paths = existing_paths(spark, paths, skip_missing=False)
    return _with_file_metadata(
        open_file_stream(spark, reader, input_paths, files_per_trigger)
    )


def stream_file_arrivals(
    spark: SparkSession, paths: Paths, skip_missing: bool = False
) -> DataFrame:
    """Stream one row per new file, with its ``path`` and the ``file_path`` from its metadata.

    File contents are not read, so the caller can process the files in any order.
    """
    if not existing_paths(spark, paths, skip_missing):
        raise FileNotFoundError(f"none of {as_list(paths)} exists")
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files_df = open_file_stream(
        spark, reader.option("recursiveFileLookup", True), as_list(paths)
    )
    return files_df.select("path", F.col("_metadata.file_path").alias("file_path"))


def open_file_stream(
    spark: SparkSession,
    reader: DataStreamReader,
    paths: Sequence[str],
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Open a single file stream over multiple files and folders.

    A file stream accepts only one folder or glob, so the paths are combined into a ``{a,b}`` glob.
    With ``files_per_trigger``, files are processed in order of modification time.
    """
    qualified_paths = sorted({files.qualify_path(spark, path) for path in paths})
    parent = posixpath.commonprefix(qualified_paths).rpartition("/")[0]
    alternatives = ",".join(
        files.escape_glob(path[len(parent) + 1 :]) for path in qualified_paths
    )
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # By default Spark ignores files over a week older than the newest, which would skip backfills.
    reader = reader.option("maxFileAge", "36500d")
    return reader.load(f"{files.escape_glob(parent)}/{{{alternatives}}}")


def write_sorted_text(
    lines_df: DataFrame,
    folder: str,
    partition_cols: Sequence[str] = (),
    compress: bool = False,
) -> None:
    """Write the ``line`` column of sorted rows as part files whose name order preserves row order.

    The rows must be sorted by ``partition_cols`` first. Embedded line breaks are replaced with
    tabs so that each row produces exactly one line.
    """
    line = F.replace(
        F.replace("line", F.lit("\r"), F.lit("\t")), F.lit("\n"), F.lit("\t")
    )
    options = _COMPRESSED if compress else {}
    lines_df.select(*partition_cols, line).write.options(**options).partitionBy(
        *partition_cols
    ).text(folder)


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )
