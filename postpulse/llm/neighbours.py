"""Approximate nearest neighbour search by inner product, on a k-NN graph built with NN-descent.

Based on Dong, Charikar and Li (2011): a neighbour's neighbour is likely to be a neighbour. Indexing
and search both run as iterative joins, so each task holds only a partition of the graph.
"""

import operator
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm import neighbour_lists as lists
from postpulse.llm.documents import checkpoint_frame
from postpulse.llm.neighbour_lists import LIST_SCHEMA
from postpulse.runtime import ship_package

_N_ENTRY_POINTS = 1024
_ENTRY_POINTS_PER_QUERY = 4
_PROPOSALS_PER_PIVOT = 4


class GraphIndex(NamedTuple):
    """k-NN graph index. Identical vectors share a node, so duplicates cannot dominate the graph.

    ``points`` maps each ``vec_id`` to its ``node`` and ``vector``. ``neighbourhoods`` stores the
    adjacent ``members`` and their ``codes`` for each node (``pivot``), so each search step needs
    only one join.
    """

    points: DataFrame
    neighbourhoods: DataFrame
    entry_points: pa.Table
    width: int


def build_index(
    vectors: DataFrame,
    degree: int = 40,
    max_iterations: int = 20,
    min_new_fraction: float = 0.4,
) -> GraphIndex:
    """Index all valid ``vec_id`` and ``embedding`` rows, linking each to ``degree`` neighbours.

    Iteration stops when the fraction of new links falls below ``min_new_fraction``. Beyond that
    point, widening the search beam is a cheaper way to improve recall.

    Rows with a null id are skipped, as are vectors that are null, all zeros, or contain a null or
    non-finite value. Shorter vectors are zero-padded.
    """
    ship_package(vectors.sparkSession)
    points = _prepare_points(vectors)
    width = _max_dimension(points)
    graph = checkpoint_frame(
        _encode_nodes(points, width).select(
            "*",
            F.array().cast("ARRAY<BIGINT>").alias("neighbours"),
            F.array().cast("ARRAY<DOUBLE>").alias("scores"),
            F.array().cast("ARRAY<BOOLEAN>").alias("fresh"),
        )
    )
    graph = _refine_graph(
        graph, _assign_random_groups(graph, degree), width, degree, per_pivot=degree
    )
    for iteration in range(max_iterations):
        groups = _build_neighbourhoods(
            graph, degree, F.xxhash64("node", "neighbour", F.lit(iteration))
        )
        graph = _refine_graph(graph, groups, width, degree, _PROPOSALS_PER_PIVOT)
        if _new_link_fraction(graph) < min_new_fraction:
            break
    # Node ids are hashes, so taking the smallest gives a uniform sample.
    entry_points = (
        graph.select("node", "code").orderBy("node").limit(_N_ENTRY_POINTS).toArrow()
    )
    return GraphIndex(points, _with_codes_inline(graph, degree), entry_points, width)


def search(
    index: GraphIndex, queries: DataFrame, k: int = 20, beam: int = 192
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Beam search keeps the top ``beam`` nodes per query and greedily expands their neighbours until
    the beam stops improving. Scores are computed on the full vectors in double precision. Ties
    go to the smaller id, and a query's own id is excluded.

    Queries have the same schema as the indexed rows; invalid queries return no results. A query
    or indexed id with several vectors counts once, with its highest score.
    """
    query_points = _prepare_points(queries)
    width = index.width
    beam = max(beam, k + 1)
    if _max_dimension(query_points) > width and len(index.entry_points):
        raise ValueError(f"a query has more than the index's {width} components")
    init_beams = partial(
        lists.enter,
        width=width,
        entries=index.entry_points,
        limit=_ENTRY_POINTS_PER_QUERY,
    )
    beams = checkpoint_frame(
        _encode_nodes(query_points, width).mapInArrow(init_beams, LIST_SCHEMA)
    )
    while _new_link_fraction(beams) > 0:
        unexplored = F.filter("neighbours", lambda _, i: F.col("fresh")[i])
        frontier = beams.select(
            "node", "code", _score_threshold(beam), F.explode(unexplored).alias("pivot")
        )
        candidates = frontier.join(index.neighbourhoods, "pivot")
        beams = _update_neighbour_lists(
            beams, candidates, partial(lists.expand, width=width), beam
        )
    return _rank_exactly(query_points, beams, index.points, k)


def _prepare_points(vectors: DataFrame) -> DataFrame:
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < float("inf"))
        & F.exists("embedding", lambda x: x != 0)
    )
    valid_df = vectors.where(is_valid).select(
        "vec_id", F.col("embedding").alias("vector")
    )
    return checkpoint_frame(
        valid_df.distinct().withColumn("node", F.xxhash64("vector"))
    )


def _max_dimension(points: DataFrame) -> int:
    return points.agg(F.max(F.array_size("vector"))).first()[0] or 1


def _encode_nodes(points: DataFrame, width: int) -> DataFrame:
    @F.arrow_udf("BINARY")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        return lists.encode(vectors, width)

    vector = F.slice("vector", 1, width)
    return points.dropDuplicates(["node"]).select(
        "node", encode_vectors(vector).alias("code")
    )


def _score_threshold(limit: int) -> Column:
    """Return the score a candidate must exceed to enter a neighbour list."""
    return F.coalesce(F.get("scores", limit - 1), F.lit("-inf").cast("double")).alias(
        "floor"
    )


def _new_link_fraction(graph: DataFrame) -> float:
    n_fresh = F.sum(F.array_size(F.array_remove("fresh", False)))
    return (
        graph.agg(F.try_divide(n_fresh, F.sum(F.array_size("fresh")))).first()[0] or 0.0
    )


def _select_members(graph: DataFrame, degree: int) -> DataFrame:
    return graph.select(F.col("node").alias("member"), "code", _score_threshold(degree))


def _assign_random_groups(graph: DataFrame, degree: int) -> DataFrame:
    """Hash the nodes into small groups twice, independently, to seed the initial links."""
    n_groups = max(graph.count() // (2 * degree), 1)
    group_ids = (
        2 * F.pmod(F.xxhash64("member", F.lit(salt)), F.lit(n_groups)) + salt
        for salt in (0, 1)
    )
    pivot = F.explode(F.array(*group_ids)).alias("pivot")
    return _select_members(graph, degree).select("*", pivot, F.lit(True).alias("fresh"))


def _build_neighbourhoods(graph: DataFrame, degree: int, priority: Column) -> DataFrame:
    """Return the forward neighbours and up to ``degree`` reverse neighbours of each ``pivot``.

    A hub's incoming links are pruned by ``priority`` map-side, before the shuffle.
    """
    link = F.inline(F.arrays_zip("neighbours", "scores", "fresh"))
    links = graph.select("node", link.alias("neighbour", "score", "fresh"))
    rank = F.row_number().over(
        Window.partitionBy("neighbour").orderBy(priority, "node")
    )
    incoming = links.withColumn("place", rank).where(F.col("place") <= degree)
    return (
        links.select("node", "neighbour", "fresh")
        .union(incoming.select("neighbour", "node", "fresh"))
        .toDF("pivot", "member", "fresh")
        .join(_select_members(graph, degree).hint("shuffle_hash"), "member")
    )


def _refine_graph(
    graph: DataFrame, groups: DataFrame, width: int, degree: int, per_pivot: int
) -> DataFrame:
    """Compare the members of each group pairwise and keep each node's top neighbours."""
    local_join = partial(lists.introduce, width=width, per_pivot=per_pivot)
    partitioned = groups.repartition("pivot").sortWithinPartitions(
        "pivot", "member", F.desc("fresh")
    )
    return _update_neighbour_lists(graph, partitioned, local_join, degree)


def _update_neighbour_lists(
    current: DataFrame, df: DataFrame, find_candidates: Callable, limit: int
) -> DataFrame:
    """Run ``find_candidates`` on ``df`` and merge the results into the current neighbour lists."""
    candidates = df.mapInArrow(
        partial(lists.propose, find_candidates, limit), LIST_SCHEMA
    )
    explored = current.withColumn(
        "fresh", F.array_repeat(F.lit(False), F.array_size("fresh"))
    )
    partitioned = (
        explored.union(candidates).repartition("node").sortWithinPartitions("node")
    )
    return checkpoint_frame(
        partitioned.mapInArrow(partial(lists.merge, limit=limit), LIST_SCHEMA)
    )


def _with_codes_inline(graph: DataFrame, degree: int) -> DataFrame:
    groups = _build_neighbourhoods(graph, degree, F.desc("score")).select(
        "pivot", "member", "code"
    )
    partitioned = groups.repartition("pivot").sortWithinPartitions("pivot", "member")
    return checkpoint_frame(
        partitioned.mapInArrow(
            lists.bundle, "pivot BIGINT, members ARRAY<BIGINT>, codes BINARY"
        )
    )


def _rank_exactly(
    query_points: DataFrame, beams: DataFrame, points: DataFrame, k: int
) -> DataFrame:
    # Among identical vectors only the k smallest ids can rank; keep one extra for the query's own.
    duplicate_rank = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    candidates = points.withColumn("copy_no", duplicate_rank).where(
        F.col("copy_no") <= k + 1
    )
    products = F.zip_with(
        "query", "vector", lambda a, b: F.coalesce(a.cast("double") * b, F.lit(0.0))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        query_points.join(beams, "node")
        .select("vec_id", "vector", F.explode("neighbours"))
        .toDF("query_id", "query", "node")
        .join(checkpoint_frame(candidates), "node")
        .where(F.col("query_id") != F.col("vec_id"))
        .groupBy("query_id", "vec_id")
        .agg(F.max(F.aggregate(products, F.lit(0.0), operator.add)).alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )
