"""Clustering of labels by their hour-of-day activity profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import clock
from postpulse.learning import kmeans
from postpulse.runtime import materialize

# Initial centers for night, morning, afternoon and evening, each uniform over its six hours.
QUARTER_DAY_CENTERS = [
    tuple((hour // 6 == quarter) / 6 for hour in range(24)) for quarter in range(4)
]

# A flat profile is equidistant from all initial centers; rounding error must not break the tie.
_TIE_TOLERANCE = 1e-12


def build_daily_profiles(series: DataFrame) -> DataFrame:
    """Return each label's activity share by UTC hour of day (``features``) and ``peak_hour``."""
    hours = F.sequence(F.lit(0), F.lit(23))
    hourly_counts = F.transform(
        hours, lambda hour: F.coalesce(F.col("totals")[hour], F.lit(0))
    )
    peak_hour = F.array_position("by_hour", F.array_max("by_hour")) - 1
    return (
        series.where(F.col("n") > 0)
        .groupBy("label", clock.hour_of_day("bin_start").alias("hour"))
        .agg(F.sum("n").alias("n"))
        .groupBy("label")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("totals"),
            F.sum("n").alias("n"),
        )
        .withColumn("by_hour", hourly_counts)
        .select(
            "label",
            F.transform("by_hour", lambda n: n / F.col("n")).alias("features"),
            peak_hour.cast("int").alias("peak_hour"),
        )
    )


def cluster_daily_profiles(series: DataFrame, max_iterations: int = 30) -> DataFrame:
    """Cluster the daily profiles with k-means, initialized from :data:`QUARTER_DAY_CENTERS`.

    Returns label, cluster, cluster_size and peak_hour.
    """
    profiles = materialize(build_daily_profiles(series).withColumn("weight", F.lit(1)))
    clusters = kmeans.run_lloyd(
        profiles, QUARTER_DAY_CENTERS, max_iterations, tie=_TIE_TOLERANCE
    )
    sizes = F.lit([cluster.size for cluster in clusters]).cast("array<bigint>")
    return kmeans.assign(profiles, kmeans.get_centers(clusters), _TIE_TOLERANCE).select(
        "label", "cluster", F.get(sizes, "cluster").alias("cluster_size"), "peak_hour"
    )
