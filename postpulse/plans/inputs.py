"""Shared query inputs derived from the standard tables."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from postpulse.learning.levels import build_histogram
from postpulse.operators.series import to_dense_hourly
from postpulse.sources import replay
from postpulse.sources.libsvm import parse_points
from postpulse.sources.tables import read_table, stream_post_table, table_path
from postpulse.sources.word_lists import parse_word_list, with_noise_tokens


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the stop word list."""
    return parse_word_list(read_table(spark, data_dir, "stop_words"))


def read_stop_words_with_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stop word list and add the noise tokens."""
    return with_noise_tokens(stop_words(spark, data_dir))


def stop_word_file(spark: SparkSession, data_dir: str) -> str:
    """Export the stop words as text and return the path."""
    return replay.as_text_files(read_table(spark, data_dir, "stop_words"))


def day_files(
    spark: SparkSession, data_dir: str, keep_ids: bool = False, compress: bool = False
) -> AbstractContextManager[replay.Replay]:
    """Return a context manager that exposes the stored archive as temporary daily files."""
    return replay.as_day_files(
        read_table(spark, data_dir, "post_lines"), keep_ids, compress
    )


def read_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored posts as a streaming DataFrame."""
    return stream_post_table(spark, table_path(data_dir, "posts"))


def read_dense_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored subtotals as gap-filled hourly series."""
    return to_dense_hourly(read_table(spark, data_dir, "series_counts"))


def read_series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data points of all stored LIBSVM series."""
    return parse_points(read_table(spark, data_dir, "series_lines"))


def read_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct counts across all stored LIBSVM series, weighted by frequency."""
    return build_histogram(read_series_points(spark, data_dir))
