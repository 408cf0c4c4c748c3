"""Cluster near-duplicate documents using MinHash LSH with tensored banding.

1. Collapse documents with identical shingle sets into one *node*.
2. Hash nodes into *buckets*, each keyed by a pair of half-keys.
3. Compare each node with the most representative node in any of its buckets. This resolves
   even a very large near-duplicate cluster with one comparison per member.
4. In buckets that still span several components, prune candidates by shared shingle count.
5. Compare the remaining candidates pairwise, in tiles of bounded size.

Every edge is verified on the full sets, no bucket is capped, and no step materializes all pairs
in a cluster.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm import arrays
from postpulse.llm.arrays import Ragged
from postpulse.llm.documents import (
    select_with_key,
    checkpoint_frame,
    uniform,
    unpack_row,
)
from postpulse.llm.minhash import (
    Banding,
    is_similar,
    shingle_sets,
    cluster_similar_sets,
)
from postpulse.operators.graphs import connected_components
from postpulse.runtime import materialize_lookup_table, ship_package

# When sizing blocks, each set counts as at least this many shingles, bounding sets per block too.
_MIN_LOAD = 512


def find_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_miss_rate: float = 1e-5,
    block_sets: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``key`` for each row.

    Two documents match if the Jaccard similarity of their shingle sets (see
    :func:`~postpulse.llm.minhash.shingle_sets`) is at least ``threshold``. ``max_miss_rate`` bounds
    the false negative rate at the threshold; more similar pairs are missed far less often.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    Text that is null or has no words never matches. Rows with a null id never match either, and
    are kept. Rows with the same id and text count as one document. Different texts with the same
    id are separate documents; if they match, one is kept.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    ship_package(docs.sparkSession)
    banding = Banding.for_threshold(threshold, max_miss_rate)
    sketches = checkpoint_frame(_compute_sketches(docs, shingle_words, banding))
    nodes = checkpoint_frame(
        sketches.dropna(subset="node")
        .groupBy("node")
        .agg(F.min("key").alias("key"), F.first("halves").alias("halves"))
    )
    buckets = _find_candidate_buckets(nodes, banding)
    sets = _compute_shingle_sets(
        docs, nodes.join(buckets.select("node").distinct(), "node"), shingle_words
    )

    components = connected_components(_link_to_leaders(buckets, sets, threshold))
    unresolved = _get_unresolved_sets(buckets, components, sets)
    if not unresolved.isEmpty():
        edges = _find_links_in_tiles(
            _assign_tiles(_prune_candidates(unresolved, threshold), block_sets),
            threshold,
        )
        components = connected_components(edges.union(components))
    return _assign_component_ids(sketches.drop("halves"), components)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one unchanged row per cluster. ``options`` are passed to :func:`find_groups`."""
    dropped_keys = checkpoint_frame(
        find_groups(docs, **options).where(~F.col("kept")).select("key").distinct()
    )
    # Exact duplicates are removed map-side, before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("choice"))
    tiebreaker = F.xxhash64(F.to_json(F.col("row").dropFields("text"))).alias("choice")
    keyed_df = select_with_key(docs, F.struct("*").alias("row")).select("*", tiebreaker)
    deduped_df = keyed_df.withColumn("repeat_no", row_number).where(
        F.col("repeat_no") == 1
    )
    drop_flags = dropped_keys.withColumn("is_dropped", F.lit(True)).hint("shuffle_hash")
    return unpack_row(
        deduped_df.join(drop_flags, "key", "left").where(F.col("is_dropped").isNull())
    )


def _compute_sketches(
    docs: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Compute each row's ``halves`` and ``node`` (shingle set hash, or null if it cannot match)."""

    def sketch_texts(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        keys = banding.half_keys(sets)
        half_keys = Ragged.of_sizes(keys.ravel(), np.full(len(keys), keys.shape[1]))
        return arrays.to_struct_array(
            n_shingles=sets.sizes,
            node=sets.signed().sums(),
            halves=half_keys.signed().to_arrow(),
        )

    sketch_udf = arrays.make_text_udf(
        sketch_texts, "n_shingles BIGINT, node BIGINT, halves ARRAY<BIGINT>"
    )
    can_match = (F.col("n_shingles") > 0) & F.col("key.doc_id").isNotNull()
    return (
        select_with_key(docs, "text")
        .select("key", sketch_udf("text").alias("sketch"))
        .select("key", "sketch.*")
        .withColumn("node", F.when(can_match, F.col("node")))
    )


def _find_candidate_buckets(nodes: DataFrame, banding: Banding) -> DataFrame:
    """Return the nodes of each multi-node ``bucket``, with its ``leader`` and ``typicality``.

    Nodes collide only if both half-keys match, so buckets are built from shared half-keys alone.
    The leader is the node with the most frequent half-keys: the original, among edited copies.
    """
    half_keys = nodes.select("node", F.posexplode("halves").alias("no", "half"))
    shared_keys = checkpoint_frame(
        half_keys.groupBy("half").count().where(F.col("count") > 1)
    )
    in_first_collection = F.col("no") < banding.n_halves
    keys_by_node = checkpoint_frame(
        half_keys.join(shared_keys, "half")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(in_first_collection, F.col("half"))).alias("firsts"),
            F.collect_list(F.when(~in_first_collection, F.col("half"))).alias(
                "seconds"
            ),
            (F.sum("count") + uniform(0, "node")).alias("typicality"),
        )
    )
    entries = (
        keys_by_node.withColumn("first", F.explode("firsts"))
        .withColumn("second", F.explode("seconds"))
        .select("node", "typicality", F.xxhash64("first", "second").alias("bucket"))
    )
    leaders = (
        entries.groupBy("bucket")
        .agg(
            F.max_by("node", "typicality").alias("leader"),
            F.max("typicality").alias("typicality"),
            F.count("*").alias("size"),
        )
        .where(F.col("size") > 1)
    )
    return checkpoint_frame(
        entries.drop("typicality").join(
            checkpoint_frame(leaders.drop("size")), "bucket"
        )
    )


def _compute_shingle_sets(
    docs: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``shingles`` for the candidate nodes, using one document per node."""
    shingle_udf = arrays.make_text_udf(
        lambda texts: shingle_sets(texts, shingle_words).signed().to_arrow(),
        "ARRAY<BIGINT>",
    )
    texts = select_with_key(docs, "text").join(
        materialize_lookup_table(candidates.select("key", "node")), "key"
    )
    distinct_texts = texts.select("node", "text").distinct()
    return checkpoint_frame(
        distinct_texts.select("node", shingle_udf("text").alias("shingles"))
    )


def _link_to_leaders(
    buckets: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    pairs = (
        buckets.where(F.col("node") != F.col("leader"))
        .groupBy(F.col("node").alias("a"))
        .agg(F.max_by("leader", "typicality").alias("b"))
    )
    sizes = (
        F.array_size(shingles).cast("long")
        for shingles in (F.array_intersect("of_a", "of_b"), "of_a", "of_b")
    )
    return (
        pairs.join(sets.toDF("a", "of_a"), "a")
        .join(sets.toDF("b", "of_b"), "b")
        .where(is_similar(*sizes, threshold))
        .select("a", "b")
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(materialize_lookup_table(components), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _filter_multi_component(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` value occurs in more than one component."""
    spans_components = (F.min("component") < F.max("component")).alias("differ")
    shared_values = (
        df.groupBy(column).agg(spans_components).where("differ").select(column)
    )
    return df.join(checkpoint_frame(shared_values), column, "left_semi")


def _get_unresolved_sets(
    buckets: DataFrame, components: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return the shingle sets in multi-component buckets, with those buckets' ``leaders``.

    Downstream steps merge buckets with the same leader. These mostly hold the same nodes, so
    their sets are shuffled once instead of once per hash table.
    """
    members = _filter_multi_component(_with_components(buckets, components), "bucket")
    by_node = members.groupBy("node").agg(
        F.min("component").alias("component"), F.collect_set("leader").alias("leaders")
    )
    n_shingles = F.array_size("shingles").cast("long")
    return checkpoint_frame(
        by_node.join(sets, "node").withColumn("n_shingles", n_shingles)
    )


def _prune_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Drop nodes that provably cannot match a node in another component.

    Shared boilerplate puts many dissimilar documents in one bucket. A node can only match another
    component if enough of its shingles occur outside its own, which can be checked with one
    count instead of pairwise comparisons.
    """
    exploded = sets.select("node", "component", F.explode("shingles").alias("shingle"))
    shared_counts = _filter_multi_component(exploded, "shingle").groupBy("node").count()
    can_match = is_similar(
        F.col("count"), F.col("count"), F.col("n_shingles"), threshold
    )
    return checkpoint_frame(
        sets.join(shared_counts, "node").where(can_match).drop("count")
    )


def _assign_tiles(sets: DataFrame, block_sets: int) -> DataFrame:
    """Hash-partition each leader's sets into blocks and replicate each set to all of its tiles.

    A ``tile`` is a pair of blocks. The largest component gets its own blocks, with negative ids,
    which need not be compared with each other.
    """
    members = sets.withColumn("leader", F.explode("leaders"))
    load = F.greatest("n_shingles", F.lit(_MIN_LOAD)) / (block_sets * _MIN_LOAD)
    block_counts = (
        members.groupBy("leader", "component")
        .agg(F.sum(load).alias("load"))
        .groupBy("leader")
        .agg(
            F.max_by("component", "load").alias("largest"),
            F.ceil(F.max("load")).alias("n_own"),
            F.ceil(F.sum("load") - F.max("load")).alias("n_other"),
        )
        .where(F.col("n_other") > 0)
    )
    in_largest = F.col("component") == F.col("largest")
    block_id = F.when(in_largest, -1 - F.pmod("node", "n_own")).otherwise(
        F.pmod("node", "n_other")
    )
    paired_blocks = F.sequence(
        F.when(in_largest, 0).otherwise(-F.col("n_own")), F.col("n_other") - 1
    )
    tile_id = F.xxhash64(
        "leader", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        members.join(checkpoint_frame(block_counts), "leader")
        .select("*", block_id.alias("block"), F.explode(paired_blocks).alias("partner"))
        .where(F.col("block") != F.col("partner"))
        .select(tile_id.alias("tile"), "component", "shingles")
    )


def _find_links_in_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Compare each tile's sets pairwise and emit one edge per set to connect similar components."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in arrays.rebatch_by_key(batches, "tile"):
            shingles, components = (
                Ragged.from_arrow(batch["shingles"]),
                batch["component"],
            )
            roots = [
                start + cluster_similar_sets(shingles.rows(start, end), threshold)
                for start, end in pairwise(bounds)
            ]
            yield pa.record_batch(
                {"a": components, "b": components.take(np.concatenate(roots))}
            )

    partitioned = tiles.repartition("tile").sortWithinPartitions("tile")
    return partitioned.mapInArrow(find_edges, "a BIGINT, b BIGINT")


def _assign_component_ids(sketches: DataFrame, components: DataFrame) -> DataFrame:
    labelled_df = checkpoint_frame(_with_components(sketches, components))
    min_keys = (
        labelled_df.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("key").alias("first"))
    )
    canonical_key = F.coalesce("first", "key")
    return labelled_df.join(checkpoint_frame(min_keys), "component", "left").select(
        "key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (F.col("key") == canonical_key).alias("kept"),
        "key",
    )
