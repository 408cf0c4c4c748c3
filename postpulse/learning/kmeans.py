"""K-means over DataFrames with a ``features`` array column.

Fitting operates on *points*: rows that also have a ``weight``, their number of occurrences.
A model is a list of centers. Only centers and per-cluster aggregates are collected to the driver.
"""

import json
import math
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.bursts import silhouette_score
from postpulse.runtime import create_local_dataframe, materialize

Vector = tuple[float, ...]

CENTERS_SCHEMA = "cluster INT, dim INT, value DOUBLE"

# A relative gain this small is floating-point noise caused by summation order.
_GAIN_EPSILON = 1e-24


class Cluster(NamedTuple):
    """Mean, count and sum of squared distances of the points assigned to ``center``."""

    center: Vector
    mean: Vector
    size: int
    cost: float

    @property
    def gain(self) -> float:
        """The cost reduction from moving the center to the mean."""
        return self.size * math.dist(self.center, self.mean) ** 2


def get_centers(clusters: Sequence[Cluster]) -> list[Vector]:
    """Return the centers that the clusters' points were assigned to."""
    return [cluster.center for cluster in clusters]


def cost_of(clusters: Sequence[Cluster]) -> float:
    """Return the sum of squared distances from all points to their centers."""
    return sum(cluster.cost for cluster in clusters)


def to_weighted_points(df: DataFrame) -> DataFrame:
    """Deduplicate vectors into weighted points, materialized for reuse across iterations."""
    return materialize(df.groupBy("features").agg(F.count("*").alias("weight")))


def _vectors_literal(vectors: Sequence[Vector]) -> Column:
    return F.from_json(F.lit(json.dumps(vectors)), "ARRAY<ARRAY<DOUBLE>>")


def _with_distances(df: DataFrame, vectors: Sequence[Vector]) -> DataFrame:
    """Add squared distances to ``vectors``, unrolling the sum to avoid an array per center."""
    n_dims = max(map(len, vectors), default=1)
    sum_terms = [f"pow(features[{dim}] - v[{dim}], 2)" for dim in range(n_dims)]
    # Parenthesized groups keep the expression tree shallow for high-dimensional vectors.
    while len(sum_terms) > 1:
        sum_terms = [
            f"({' + '.join(sum_terms[i : i + 8])})" for i in range(0, len(sum_terms), 8)
        ]
    distances = F.expr(f"transform(_vectors, v -> {sum_terms[0]})")
    return df.withColumn("_vectors", _vectors_literal(vectors)).withColumn(
        "_distances", distances
    )


def assign(df: DataFrame, centers: Sequence[Vector], tie: float = 0.0) -> DataFrame:
    """Add each row's nearest ``cluster``, its ``center`` and the squared ``distance`` to it.

    Distances within ``tie`` of the minimum count as ties, which go to the lowest cluster index.
    """
    nearest_position = F.array_position(
        F.transform("_distances", lambda d: d <= F.col("distance") + tie), True
    )
    return (
        _with_distances(df, centers)
        .withColumn("distance", F.array_min("_distances"))
        .withColumn("cluster", (nearest_position - 1).cast("int"))
        .withColumn("center", F.get("_vectors", "cluster"))
        .drop("_vectors", "_distances")
    )


def compute_cluster_stats(
    points: DataFrame, centers: Sequence[Vector], tie: float = 0.0
) -> list[Cluster]:
    """Assign points to ``centers`` and aggregate by cluster. Empty clusters keep their center."""
    weight = F.col("weight")
    stats = (
        assign(points, centers, tie)
        .select(
            "cluster",
            "distance",
            weight,
            F.posexplode("features").alias("dim", "value"),
        )
        .groupBy("cluster", "dim")
        .agg(
            F.sum(weight).alias("size"),
            F.sum(weight * F.col("value")).alias("total"),
            F.sum(weight * F.col("distance")).alias("cost"),
        )
        .collect()
    )
    clusters = [Cluster(center, center, 0, 0.0) for center in centers]
    for cluster_id, rows in groupby(sorted(stats), key=lambda row: row.cluster):
        dim_stats = list(rows)
        mean = tuple(dim.total / dim.size for dim in dim_stats)
        clusters[cluster_id] = Cluster(
            centers[cluster_id], mean, dim_stats[0].size, dim_stats[0].cost
        )
    return clusters


def run_lloyd(
    points: DataFrame,
    centers: Sequence[Vector],
    max_iterations: int = 50,
    min_gain: float = _GAIN_EPSILON,
    tie: float = 0.0,
) -> list[Cluster]:
    """Run Lloyd's algorithm from the given centers and return the last assignment's clusters.

    MLlib does not accept initial centers. The algorithm converges once no update would reduce a
    cluster's cost by more than the fraction ``min_gain``.
    """
    clusters = compute_cluster_stats(points, centers, tie)
    for _ in range(max_iterations - 1):
        if all(cluster.gain <= min_gain * cluster.cost for cluster in clusters):
            break
        clusters = compute_cluster_stats(
            points, [cluster.mean for cluster in clusters], tie
        )
    return clusters


def fit_seeded_centers(
    points: DataFrame, k: int, seed: int, restarts: int = 1
) -> tuple[list[Vector], float]:
    """Return the sorted centers and cost of the best of ``restarts`` seeded MLlib k-means runs."""
    vectors = points.select(array_to_vector("features").alias("features"), "weight")
    models = (
        KMeans(k=k, seed=seed + i, weightCol="weight").fit(vectors)
        for i in range(restarts)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centers = sorted(tuple(center.tolist()) for center in best_model.clusterCenters())
    return centers, best_model.summary.trainingCost


def fit(
    points: DataFrame,
    k: int = 2,
    seed: int = 1,
    restarts: int = 1,
    min_gain: float = _GAIN_EPSILON,
) -> list[Cluster]:
    """Fit ``k`` clusters to :func:`to_weighted_points` output, or one per point if there are fewer.

    The best of ``restarts`` seeded MLlib k-means runs is refined with Lloyd's algorithm. The
    returned clusters are non-empty and sorted by center.
    """
    k = min(k, points.count())
    if k > 1:
        centers, _ = fit_seeded_centers(points, k, seed, restarts)
    else:
        centers = [tuple(row.features) for row in points.take(k)]
    while centers:
        clusters = run_lloyd(points, sorted(centers), min_gain=min_gain)
        centers = [cluster.center for cluster in clusters if cluster.size]
        if len(centers) < k:
            farthest_point = (
                assign(points, centers).orderBy(F.desc("distance"), "features").first()
            )
            centers.append(tuple(farthest_point.features))
        elif centers == sorted(centers):
            return clusters
    return []


def silhouette(points: DataFrame, clusters: Sequence[Cluster]) -> float | None:
    """Return the mean silhouette score using squared distance, or None for fewer than two clusters.

    A point's mean squared distance to a cluster equals its squared distance to the cluster mean
    plus the cluster variance, so this takes one pass with no pairwise comparisons. All clusters
    must be non-empty.
    """
    if len(clusters) < 2:
        return None
    variances = F.lit(
        [max(cluster.cost - cluster.gain, 0.0) / cluster.size for cluster in clusters]
    )
    sizes = F.lit([float(cluster.size) for cluster in clusters])
    other_distances = F.filter(
        "to_clusters", lambda _, cluster_id: cluster_id != F.col("cluster")
    )
    score = silhouette_score(
        F.get("to_clusters", "cluster"),
        F.get(sizes, "cluster"),
        F.array_min(other_distances),
    )
    return (
        _with_distances(
            assign(points, get_centers(clusters)),
            [cluster.mean for cluster in clusters],
        )
        .withColumn(
            "to_clusters", F.zip_with("_distances", variances, lambda a, b: a + b)
        )
        .agg(F.sum(score * F.col("weight")) / F.sum("weight"))
        .first()[0]
    )


def centers_to_dataframe(spark: SparkSession, centers: Sequence[Vector]) -> DataFrame:
    """Convert centers to (cluster, dim, value) rows, the format in which models are saved."""
    rows = (
        (cluster_id, dim, value)
        for cluster_id, center in enumerate(centers)
        for dim, value in enumerate(center)
    )
    return create_local_dataframe(spark, rows, CENTERS_SCHEMA)


def load_centers(spark: SparkSession, path: str) -> list[Vector]:
    """Load centers from :func:`centers_to_dataframe` output saved as Parquet."""
    rows = sorted(spark.read.schema(CENTERS_SCHEMA).parquet(path).collect())
    return [
        tuple(row.value for row in dims)
        for _, dims in groupby(rows, lambda row: row.cluster)
    ]
