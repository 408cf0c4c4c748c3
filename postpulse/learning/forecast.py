"""Hourly count forecasts based on each label's daily seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import clock


def forecast_last_hours(
    dense_series: DataFrame,
    horizon: int = 24,
    min_hours: int = 72,
    window_radius: int = 2,
) -> DataFrame:
    """Add a ``forecast`` to the last ``horizon`` hours of each series with at least ``min_hours``.

    The forecast is the log-scale median of the historical counts within ``window_radius`` hours of
    the same hour of day. The median is robust to past bursts, so it reflects baseline activity, and
    including neighbouring hours stabilizes it for series with only a few days of history.
    """
    series_length = F.col("length")
    # Replicate each historical row to every hour of day it contributes to, within the same label.
    offsets = F.when(F.col("is_target"), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(-window_radius), F.lit(window_radius))
    )
    target_hour = F.pmod(clock.hour_of_day("bin_start") + F.col("offset"), F.lit(24))
    median_log_count = F.median(F.when(~F.col("is_target"), F.log1p("n")))
    return (
        dense_series.withColumn(
            "length", F.count("*").over(Window.partitionBy("label"))
        )
        .where(series_length >= max(min_hours, horizon + 24))
        .withColumn("is_target", F.col("bin_index") >= series_length - horizon)
        .withColumn("offset", F.explode(offsets))
        .withColumn(
            "forecast",
            F.expm1(median_log_count.over(Window.partitionBy("label", target_hour))),
        )
        .where("is_target")
        .select("label", "bin_start", "n", "forecast")
    )
