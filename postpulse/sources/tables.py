"""Schemas and readers for the standard Parquet tables.

Each table is a file or folder named ``NAME.parquet`` in the data folder.
"""

from pyspark.sql import DataFrame, SparkSession

from postpulse.sources import files
from postpulse.sources.text_files import open_file_stream

SCHEMAS = {
    "posts": (
        "arrival_id BIGINT, post_id BIGINT, created_at TIMESTAMP, user_id BIGINT,"
        " user_name STRING, text STRING"
    ),
    "post_lines": "line_id BIGINT, file_day DATE, line STRING",
    "series_counts": "label STRING, bin_start TIMESTAMP, duration_s BIGINT, n BIGINT",
    "series_lines": "line_id BIGINT, file_name STRING, line STRING",
    "labelled_sentences": (
        "sentence_id BIGINT, fold STRING, sentence STRING, sentiment_class INT,"
        " mentions ARRAY<STRUCT<pos: INT, n_words: INT, entity_type: STRING>>"
    ),
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "stop_words": "line STRING",
    "topic_tags": "label STRING, tag STRING",
    "track_phrases": "phrase STRING",
    "gazetteer": "entity STRING, entity_type STRING",
    "lexicon": "word STRING, weight INT",
}

# Typical size of a Parquet row group, the smallest unit a task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024
# Minimum amount of compressed text that justifies the overhead of a separate task.
_MIN_TASK_BYTES = 256 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of the standard table ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, repartitioning it if needed to parallelize expensive per-row processing.

    A table with too few row groups to use the available cores is repartitioned by its first
    column, which must be unique. Larger tables keep their input partitioning.
    """
    path = table_path(data_dir, table_name)
    return _repartition_if_needed(
        read_with_schema(spark, path, table_name), path, table_name
    )


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the posts table using :func:`read_repartitioned`."""
    return read_repartitioned(spark, data_dir, "posts")


def stream_post_table(
    spark: SparkSession, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream posts from a Parquet file or a folder of incoming Parquet files."""
    reader = spark.readStream.format("parquet").schema(SCHEMAS["posts"])
    return _repartition_if_needed(
        open_file_stream(spark, reader, [path], files_per_trigger), path, "posts"
    )


def _repartition_if_needed(df: DataFrame, path: str, table_name: str) -> DataFrame:
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_files = len(read_with_schema(spark, path, table_name).inputFiles())
    if n_files >= n_cores:
        return df
    size_bytes = files.total_bytes(spark, path)
    n_read_tasks = max(n_files, size_bytes // ROW_GROUP_BYTES, 1)
    n_partitions = min(n_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(n_partitions, df.columns[0])
        if n_partitions > 2 * n_read_tasks
        else df
    )
