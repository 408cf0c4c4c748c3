"""Activity levels: k-means on counts.

Counts are one-dimensional, so every cluster is an interval and the optimal clustering can be
searched for directly, without seeds or local optima. All functions operate on a *histogram*: the
distinct counts as weighted points, which has far fewer rows than the bins it summarizes.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.learning import kmeans
from postpulse.operators.bursts import GAIN_TOLERANCE, split_gain
from postpulse.operators.ordering import running_sums
from postpulse.runtime import create_local_dataframe

# Number of rank-based buckets, and of equal-width buckets, in the multi-level search.
_GRID_SIZE = 1000
# Number of top splits to check for ties masked by rounding error.
_MAX_TIED_CUTS = 100


def with_features(bins: DataFrame) -> DataFrame:
    """Add the count ``n`` as the only feature."""
    return bins.withColumn("features", F.array(F.col("n").cast("double")))


def build_histogram(bins: DataFrame) -> DataFrame:
    """Return the distinct counts ``n`` in ``bins`` as weighted points."""
    return kmeans.to_weighted_points(with_features(bins)).withColumn(
        "n", F.col("features")[0]
    )


def assign_levels(bins: DataFrame, centers: Sequence[kmeans.Vector]) -> DataFrame:
    """Add each bin's nearest ``cluster`` and its ``center``. Empty ``centers`` yields no rows."""
    assigned = kmeans.assign(with_features(bins.where(F.lit(bool(centers)))), centers)
    return assigned.select(*bins.columns, "cluster", F.col("center")[0].alias("center"))


def find_optimal_two_centers(histogram: DataFrame) -> list[kmeans.Vector]:
    """Return the means on both sides of the optimal split, preferring the higher split on ties.

    If there is only one distinct count, it is the only center.
    """
    weight = F.col("weight")
    weighted_count = F.col("n").cast("decimal(30,6)") * weight
    splits, totals = running_sums(
        histogram, [F.desc("n")], high_size=weight, high_sum=weighted_count
    )
    if totals["high_size"] is None:
        return []
    gain = split_gain(
        F.col("high_size"),
        F.col("high_sum"),
        F.lit(totals["high_size"]),
        F.lit(totals["high_sum"]),
    )
    ranked_splits = (
        splits.select("n", gain.alias("gain"))
        .dropna()
        .orderBy(F.desc("gain"), F.desc("n"))
    )
    top_splits = ranked_splits.take(_MAX_TIED_CUTS)
    tied_thresholds = (
        split.n
        for split in top_splits
        if split.gain >= top_splits[0].gain * (1 - GAIN_TOLERANCE)
    )
    threshold = max(tied_thresholds, default=None)
    means = histogram.groupBy(F.col("n") >= F.lit(threshold)).agg(
        (F.sum(F.col("n") * weight) / F.sum(weight)).alias("mean")
    )
    return sorted((row.mean,) for row in means.collect())


def find_optimal_centers_by_k(
    histogram: DataFrame, max_k: int
) -> dict[int, list[kmeans.Vector]]:
    """Return the best centers for each k up to ``max_k``, capped at the number of distinct counts.

    Spark aggregates the histogram into buckets with boundaries evenly spaced by rank and by value.
    Dynamic programming then finds the optimal splits between buckets (Wang and Song, 2011). The
    result initializes :func:`kmeans.run_lloyd`, which can move a split inside a bucket if that
    lowers the cost.
    """
    n, weight = F.col("n"), F.col("weight")
    n_distinct, min_n, max_n = histogram.agg(F.count("*"), F.min(n), F.max(n)).first()
    if not n_distinct:
        return {}
    ranked, _ = running_sums(histogram.select(n, weight), ["n"], rank=F.lit(1))
    buckets = (
        ranked.groupBy(
            F.floor(F.col("rank") * _GRID_SIZE / n_distinct),
            F.floor(F.try_divide(n - min_n, F.lit(max_n - min_n)) * _GRID_SIZE),
        )
        .agg(
            (F.sum(n * weight) / F.sum(weight)).alias("n"),
            F.sum(weight).alias("weight"),
        )
        .select(n, weight)
    )
    means, weights = np.array(sorted(buckets.collect()), dtype=float).T
    return _optimal_interval_means(means, weights, min(max_k, len(means)))


def _optimal_interval_means(
    values: np.ndarray, weights: np.ndarray, max_k: int
) -> dict[int, list[kmeans.Vector]]:
    """Optimally split sorted weighted values into 1 to ``max_k`` intervals and return the means."""
    n_values = len(values)
    cost = np.full((max_k + 1, n_values + 1), np.inf)
    cost[0, 0] = 0.0
    last_start = np.zeros((max_k + 1, n_values + 1), dtype=int)
    # Entry i covers the interval from value i to the current one. Welford's algorithm keeps the
    # updates numerically stable.
    interval_weight = np.zeros(n_values)
    interval_mean = values.copy()
    interval_cost = np.zeros(n_values)
    for end, (value, weight) in enumerate(zip(values, weights, strict=True), start=1):
        delta = value - interval_mean[:end]
        weight_ratio = weight / (interval_weight[:end] + weight)
        interval_cost[:end] += delta * delta * interval_weight[:end] * weight_ratio
        interval_mean[:end] += delta * weight_ratio
        interval_weight[:end] += weight
        candidate_costs = cost[:-1, :end] + interval_cost[:end]
        cost[1:, end], last_start[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)

    def backtrack_means(k: int, end: int) -> list[kmeans.Vector]:
        if k == 0:
            return []
        start = last_start[k, end]
        last_mean = float(np.average(values[start:end], weights=weights[start:end]))
        return [*backtrack_means(k - 1, start), (last_mean,)]

    return {k: backtrack_means(k, n_values) for k in range(1, max_k + 1)}


def fit_levels(histogram: DataFrame, k: int = 2, seed: int = 1) -> list[kmeans.Cluster]:
    """Fit seeded k-means to counts, guarding against poor local optima.

    Counts are so skewed that k-means often converges far from the optimal split. Its result is
    used only if it has a lower cost than the direct search.
    """
    candidates = (
        [find_optimal_two_centers(histogram)]
        if k == 2
        else find_optimal_centers_by_k(histogram, k).values()
    )
    initial_centers = max(candidates, key=len, default=[])
    search_clusters = (
        kmeans.run_lloyd(histogram, initial_centers) if initial_centers else []
    )
    if len(initial_centers) > 1:
        seeded_centers, cost = kmeans.fit_seeded_centers(
            histogram, len(initial_centers), seed
        )
        if cost < kmeans.cost_of(search_clusters):
            return min(
                search_clusters,
                kmeans.run_lloyd(histogram, seeded_centers),
                key=kmeans.cost_of,
            )
    return search_clusters


def fit_level_centers(
    histogram: DataFrame, k: int = 2, seed: int = 1
) -> list[kmeans.Vector]:
    """Return the :func:`fit_levels` centers. k=2 is solved exactly, so it needs no seeded run."""
    return (
        find_optimal_two_centers(histogram)
        if k == 2
        else kmeans.get_centers(fit_levels(histogram, k, seed))
    )


def fit_levels_uniform_init(
    histogram: DataFrame, k: int = 4, max_iterations: int = 50
) -> DataFrame:
    """Fit k-means from centers evenly spaced over the range of counts, so no seed is needed.

    Returns one row per cluster: its final center, and n_points, min_n and max_n from the last
    assignment.
    """
    min_n, max_n = histogram.agg(F.min("n"), F.max("n")).first()
    cluster_ids = range(0 if min_n is None else k)
    initial_centers = [
        (min_n + (max_n - min_n) * (2 * i + 1) / (2 * k),) for i in cluster_ids
    ]
    clusters = kmeans.run_lloyd(histogram, initial_centers, max_iterations)
    rows = (
        (cluster_id, cluster.mean[0], cluster.size)
        for cluster_id, cluster in enumerate(clusters)
    )
    cluster_bounds = (
        assign_levels(histogram.select("n"), kmeans.get_centers(clusters))
        .groupBy("cluster")
        .agg(F.min("n").alias("min_n"), F.max("n").alias("max_n"))
    )
    summary = create_local_dataframe(
        histogram.sparkSession, rows, "cluster INT, center DOUBLE, n_points BIGINT"
    )
    return summary.join(cluster_bounds, "cluster", "left")


def evaluate_k_values(histogram: DataFrame, max_k: int = 6) -> DataFrame:
    """Return the centers, cost, silhouette and ``is_best`` flag for each k from 2 to ``max_k``."""
    results = []
    for k, initial_centers in find_optimal_centers_by_k(histogram, max_k).items():
        if k > 1:
            clusters = kmeans.run_lloyd(histogram, initial_centers, min_gain=1e-6)
            centers = [center for (center,) in kmeans.get_centers(clusters)]
            results.append(
                (
                    k,
                    centers,
                    kmeans.cost_of(clusters),
                    kmeans.silhouette(histogram, clusters),
                )
            )
    best_result = max(results, key=lambda result: result[-1], default=None)
    return create_local_dataframe(
        histogram.sparkSession,
        ((*result, result is best_result) for result in results),
        "k INT, centers ARRAY<DOUBLE>, cost DOUBLE, silhouette DOUBLE, is_best BOOLEAN",
    )
