"""Classify hours as burst or calm across any number of hourly series.

The main detector splits each series' counts into a low and a high cluster. This is k-means with
k = 2, but in one dimension the optimal split can be found exactly by evaluating every threshold,
so it needs no random seed and avoids local optima.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import clock
from postpulse.operators.series import label_time_window, repeat_rows

# Gains within this relative tolerance of the best count as ties, to absorb floating-point error.
GAIN_TOLERANCE = 1e-14


def split_gain(
    high_size: Column, high_sum: Column, size: Column, total: Column
) -> Column:
    """Compute a split's scaled reduction in squared error, or null if either side is empty.

    Decimal sums keep the subtraction exact, so cancellation error cannot hide ties between splits.
    """
    diff = (high_sum * size - total * high_size).cast("double")
    return F.try_divide(diff * diff, high_size.cast("double") * (size - high_size))


def flag_bursts(
    series: DataFrame, n_bins: Column | None = None, seconds: int = clock.HOUR
) -> DataFrame:
    """Flag bins above the optimal split of each label's counts; ties use the higher threshold.

    Adds is_burst, low_center, high_center (null for a constant series) and the ``center`` of the
    bin's own cluster. Zero-count bins may be omitted: each series has ``n_bins`` bins, which
    defaults to the span from its first row to its last.
    """
    by_label = Window.partitionBy("label")
    by_count_desc = by_label.orderBy(F.desc("n"))
    if n_bins is None:
        bounds = F.min("bin_start").over(by_label), F.max("bin_start").over(by_label)
        n_bins = clock.bins_between(*bounds, seconds) + 1
    n = F.col("n")
    decimal_n = F.col("n").cast("decimal(20,0)")
    split_stats = {
        "high_size": F.count("*").over(by_count_desc),
        "high_sum": F.sum(decimal_n).over(by_count_desc),
        "size": n_bins,
        "total": F.sum(decimal_n).over(by_label),
    }
    is_best = F.col("gain") >= F.col("best_gain") * (1 - GAIN_TOLERANCE)
    best_split = F.col("cut")
    low_sum = F.col("total") - F.coalesce(best_split["high_sum"], F.lit(0))
    low_size = F.col("size") - F.coalesce(best_split["high_size"], F.lit(0))
    return (
        series.withColumns(split_stats)
        .withColumn("gain", F.when(n > 0, split_gain(*map(F.col, split_stats))))
        .withColumn("best_gain", F.max("gain").over(by_label))
        .withColumn(
            "cut",
            F.max(F.when(is_best, F.struct(n, "high_size", "high_sum"))).over(by_label),
        )
        .select(
            *series.columns,
            F.coalesce(n >= best_split["n"], F.lit(False)).alias("is_burst"),
            (low_sum.cast("double") / low_size).alias("low_center"),
            (best_split["high_sum"].cast("double") / best_split["high_size"]).alias(
                "high_center"
            ),
        )
        .withColumn("center", _select_by_level("high_center", "low_center"))
    )


def detect_burst_flag_changes(subtotals: DataFrame, last_batch: int) -> DataFrame:
    """Return one row per change in an hour's burst flag as a single series grows across batches.

    Rebuilds a snapshot of the series after each batch from the subtotals ``n`` per ``batch_id``
    and ``bin_start``, then flags all snapshots in parallel. Flags are initially false.
    """
    by_bin = Window.partitionBy("bin_start").orderBy("batch_id")
    batch_counts = subtotals.groupBy("bin_start", "batch_id").agg(F.sum("n").alias("n"))
    running_totals = batch_counts.select(
        "bin_start",
        "batch_id",
        F.sum("n").over(by_bin).alias("n"),
        (F.lead("batch_id", 1, last_batch + 1).over(by_bin) - F.col("batch_id")).alias(
            "lasts"
        ),
    )
    snapshot_label = (F.col("batch_id") + F.col("step")).alias("label")
    return (
        flag_bursts(
            repeat_rows(running_totals, "lasts").select(
                snapshot_label, "bin_start", "n"
            )
        )
        .select(F.col("label").alias("batch_id"), "bin_start", "is_burst", "n")
        .withColumn("was_burst", F.lag("is_burst", 1, False).over(by_bin))
        .where(F.col("is_burst") != F.col("was_burst"))
        .drop("was_burst")
    )


def _select_by_level(burst_col: str, calm_col: str) -> Column:
    return F.when(F.col("is_burst"), F.col(burst_col)).otherwise(F.col(calm_col))


def level_silhouettes(dense_series: DataFrame) -> DataFrame:
    """Compute each label's two cluster centers and its silhouette score under squared distance.

    The mean squared distance to a cluster is derived from the cluster's mean and variance, which
    avoids pairwise comparisons between hours.
    """
    by_label = Window.partitionBy("label")
    n = F.col("n")
    is_burst = F.col("is_burst")
    cluster_stats = flag_bursts(dense_series).withColumns(
        {
            "high_size": F.count_if(is_burst).over(by_label),
            "low_size": F.count_if(~is_burst).over(by_label),
            "high_variance": F.var_pop(F.when(is_burst, n)).over(by_label),
            "low_variance": F.var_pop(F.when(~is_burst, n)).over(by_label),
        }
    )
    distances = cluster_stats.withColumns(
        {
            f"to_{level}": (n - F.col(f"{level}_center")) ** 2
            + F.col(f"{level}_variance")
            for level in ("high", "low")
        }
    )
    score = silhouette_score(
        _select_by_level("to_high", "to_low"),
        _select_by_level("high_size", "low_size"),
        _select_by_level("to_low", "to_high"),
    )
    return distances.groupBy("label").agg(
        F.count("*").alias("n_hours"),
        F.count_if(is_burst).alias("n_burst_hours"),
        F.max("low_center").alias("low_center"),
        F.max("high_center").alias("high_center"),
        F.avg(score).alias("silhouette"),
    )


def silhouette_score(
    intra_dist: Column, cluster_size: Column, inter_dist: Column
) -> Column:
    """Compute a point's silhouette: 0 in a singleton cluster, null if there is no other cluster.

    ``intra_dist`` is the point's mean distance to its own cluster, including itself.
    ``inter_dist`` is its mean distance to the nearest other cluster.
    """
    peer_dist = intra_dist * cluster_size / (cluster_size - 1)
    return (
        F.when(inter_dist.isNull(), None)
        .when(cluster_size == 1, 0.0)
        .otherwise((inter_dist - peer_dist) / F.greatest(peer_dist, inter_dist))
    )


def mark_episodes(flagged: DataFrame) -> DataFrame:
    """Assign each burst hour the ``episode_start`` of its run of consecutive burst hours."""
    is_burst = F.col("is_burst")
    window = label_time_window()
    prev_burst_hour = F.lag(F.when(is_burst, F.col("bin_start"))).over(window)
    continues_episode = prev_burst_hour.eqNullSafe(
        clock.add_seconds("bin_start", -clock.HOUR)
    )
    return flagged.withColumn(
        "episode_start", F.when(is_burst & ~continues_episode, F.col("bin_start"))
    ).withColumn("episode_start", F.when(is_burst, F.max("episode_start").over(window)))


def peak_aggregates() -> list[Column]:
    """Return aggregates for the maximum count ``peak_n`` and its earliest hour ``peak_start``."""
    return [
        F.max("n").alias("peak_n"),
        F.min(F.struct(-F.col("n"), "bin_start"))["bin_start"].alias("peak_start"),
    ]


def burst_episodes(hourly_counts: DataFrame) -> DataFrame:
    """Return one row per burst episode with its time range, peak and excess over the calm mean."""
    episodes = (
        mark_episodes(flag_bursts(hourly_counts).where("is_burst"))
        .groupBy("label", "episode_start")
        .agg(
            clock.add_seconds(F.max("bin_start"), clock.HOUR).alias("episode_end"),
            F.sum("n").alias("n"),
            *peak_aggregates(),
            (F.sum("n") - F.count("*") * F.max("low_center")).alias("excess"),
        )
    )
    episode_no = F.row_number().over(
        Window.partitionBy("label").orderBy("episode_start")
    )
    return episodes.select(
        "label", episode_no.alias("episode_no"), *episodes.columns[1:]
    )
