"""Queries that build, store and score count time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import clock
from postpulse.jobs import series as jobs
from postpulse.learning.forecast import forecast_last_hours
from postpulse.operators import series
from postpulse.operators.topics import tag_timeline
from postpulse.plans import inputs
from postpulse.runtime import materialize, scratch_folder
from postpulse.sources import libsvm, replay
from postpulse.sources.tables import read_posts, read_table
from postpulse.sources.text_files import scan_text


def _read_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_counts")


def rebin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each label's subtotals into hourly bins."""
    return series.rebin(_read_subtotals(spark, data_dir))


def rebin_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each label's subtotals into hourly, six-hour and daily bins."""
    return series.rebin_widths(
        _read_subtotals(spark, data_dir), [clock.HOUR, 6 * clock.HOUR, clock.DAY]
    )


def rebin_local_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each label's subtotals by Europe/Paris calendar day, handling DST transitions."""
    return series.rebin_local_days(_read_subtotals(spark, data_dir), "Europe/Paris")


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill gaps in each label's hourly series and add a sequential bin index."""
    return inputs.read_dense_series(spark, data_dir)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the topic's hourly series from the stored posts and zero-fill the gaps."""
    return series.fill_gaps(tag_timeline(read_posts(spark, data_dir)))


def export_topic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each tracked topic's dense hourly series in LIBSVM format and read it back."""
    return jobs.export_topic_series(
        read_posts(spark, data_dir),
        read_table(spark, data_dir, "topic_tags"),
        scratch_folder(spark, "topic-series"),
    )


def write_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic's dense hourly series in LIBSVM format and return the output lines."""
    output_dir = scratch_folder(spark, "libsvm")
    libsvm.write_series(materialize(fill_gaps(spark, data_dir)), output_dir)
    return scan_text(spark, libsvm.points_path(output_dir)).select("line")


def read_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed stored lines into bin indices and counts with Spark's LIBSVM reader."""
    lines = read_table(spark, data_dir, "series_lines")
    input_dir = replay.as_text_files(
        lines.where(F.col("line").rlike(libsvm.POINT_PATTERN))
    )
    vectors = libsvm.read_libsvm(spark, input_dir, num_features=1)
    return vectors.select(
        F.col("label").alias("bin_index"), F.col("features")[0].alias("n")
    )


def upsert_topic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily file's tag counts into the stored hourly series, adding to existing counts."""
    with inputs.day_files(spark, data_dir) as archive:
        return jobs.upsert_topic_series(
            spark,
            archive.folder,
            read_table(spark, data_dir, "topic_tags"),
            scratch_folder(spark, "hourly-series"),
            series_counts=_read_subtotals(spark, data_dir),
        )


def trailing_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour against a trailing 24-hour baseline to detect bursts without lookahead."""
    return series.trailing_scores(inputs.read_dense_series(spark, data_dir))


def seasonal_baseline_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours with unusually high counts relative to their hour-of-day baseline."""
    return series.detect_seasonal_outliers(inputs.read_dense_series(spark, data_dir))


def forecast_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each label's last day with a forecast from its prior level and daily seasonality."""
    return forecast_last_hours(inputs.read_dense_series(spark, data_dir))
