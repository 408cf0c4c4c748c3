"""Iterative algorithms on undirected graphs, given as edge lists with columns ``a`` and ``b``.

Adjacency lists are never collected. Neighbours are reduced with partial aggregation and joined
back, so the cost of a high-degree node is proportional to its edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.runtime import broadcast_if, fits_broadcast, materialize

_ITERATIONS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``node`` and ``neighbour``, keeping other columns."""
    endpoints = F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    return edges.select("*", endpoints).drop("a", "b")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Assign each connected ``node`` to a ``component``, identified by its minimum node ID.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). A path of n nodes
    converges in about log n iterations, compared with n for label propagation.
    """
    edges = materialize(
        input_edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    # Neither step adds edges, so one broadcast size check covers all iterations.
    can_broadcast = fits_broadcast(edges)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, can_broadcast), can_broadcast)
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select("b").distinct().select("b", "b"))


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node's higher-ID neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
    joined = edges.join(broadcast_if(can_broadcast, min_neighbours), "b", "left")
    return materialize(joined.select("a", F.coalesce("least", "b").alias("b")))


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its lower-ID neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("least"))
    member = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
    joined = edges.join(broadcast_if(can_broadcast, min_neighbours), "a")
    return materialize(
        joined.select(member.alias("a"), F.col("least").alias("b")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower-ID neighbour has exactly one neighbour."""
    return (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.bool_or(F.col("neighbour") < F.col("node")).alias("has_lesser"),
            F.count("*").alias("n"),
        )
        .where(F.col("has_lesser") & (F.col("n") > 1))
        .isEmpty()
    )


def weighted_pagerank(
    edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank ``score`` and ``strength`` (total edge ``weight``) of each ``node``.

    Scores start from a uniform distribution and always sum to 1.
    """
    directed_edges = symmetrize_edges(materialize(edges))
    nodes = materialize(
        directed_edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    )
    n_nodes = max(nodes.count(), 1)
    scores = nodes.withColumn("score", F.lit(1 / n_nodes))
    # The scores table has a constant size, so one broadcast size check covers all iterations.
    can_broadcast = fits_broadcast(scores)
    contrib_cols = [
        F.col("node").alias("neighbour"),
        (F.col("score") / F.col("strength")).alias("offer"),
    ]
    contrib_sum = F.sum(F.col("offer") * F.col("weight"))
    agg_exprs = [
        F.sum("weight").alias("strength"),
        ((1 - damping) / n_nodes + damping * contrib_sum).alias("score"),
    ]
    for iteration in range(1, iterations + 1):
        contribs = broadcast_if(can_broadcast, scores.select(*contrib_cols))
        scores = (
            directed_edges.join(contribs, "neighbour").groupBy("node").agg(*agg_exprs)
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores
