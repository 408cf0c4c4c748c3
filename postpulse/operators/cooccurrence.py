"""Count co-occurrences of items, such as hashtags or entities, within posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.runtime import materialize_lookup_table, materialize, shuffle_partitions

# Baskets with more items than this are *wide* and are split across tasks in blocks of this size.
_BLOCK_SIZE = 64


def distinct_baskets(itemsets: DataFrame) -> DataFrame:
    """Deduplicate ``items`` arrays into one ``basket`` each, with the row count as ``weight``.

    A post is then processed only once, no matter how often it is reposted.
    """
    return materialize(
        itemsets.groupBy(F.sort_array("items").alias("items"))
        .agg(F.count("*").alias("weight"))
        .withColumn("basket", F.monotonically_increasing_id())
    )


def pair_counts(itemsets: DataFrame, min_support: int = 1) -> DataFrame:
    """Return pairs ``a`` < ``b`` found in at least ``min_support`` rows, with n_both, n_a and n_b.

    ``items`` holds the distinct items of one post. Pairs are generated only within a post, so the
    cost does not grow with an item's frequency.

    Wide baskets whose weight is below ``min_support`` are pruned to avoid generating all their
    pairs. Each item is removed from the widest such basket that contains it (its ``home``). Any
    qualifying pair must still co-occur in another basket, and a lookup join then restores the
    pruned weight.
    """
    size = F.size("items")
    is_prunable = (size > _BLOCK_SIZE) & (F.col("weight") < min_support)
    basket_items = distinct_baskets(itemsets).select(
        "basket",
        "weight",
        F.when(is_prunable, F.struct(size, "basket")).alias("wide"),
        F.explode("items").alias("item"),
    )
    totals = basket_items.groupBy("item").agg(
        F.sum("weight").alias("n"), F.max("wide").alias("home")
    )
    pruned_baskets = (
        basket_items.join(
            materialize_lookup_table(totals.where(F.col("n") >= min_support)), "item"
        )
        .where(F.col("wide").isNull() | (F.col("wide") != F.col("home")))
        .groupBy("basket", "weight")
        .agg(F.sort_array(F.collect_list(F.struct("item", "n", "home"))).alias("items"))
    )

    # Pruning drops at most one shared basket per pair: the narrower of its two ``home`` baskets.
    a, b = F.col("a"), F.col("b")
    lookup_item = F.when(a["home"] < b["home"], b["item"]).when(
        a["home"] >= b["home"], a["item"]
    )
    was_pruned = (F.col("wide") == F.least(a["home"], b["home"])) & (
        F.col("item") == lookup_item
    )
    wide_items = materialize_lookup_table(
        basket_items.select("wide", "item", "weight").dropna()
    )
    return (
        _sum_pair_weights(pruned_baskets)
        .join(wide_items, was_pruned, "left")
        .select(
            a["item"].alias("a"),
            b["item"].alias("b"),
            (F.col("n_both") + F.coalesce("weight", F.lit(0))).alias("n_both"),
            a["n"].alias("n_a"),
            b["n"].alias("n_b"),
        )
        .where(F.col("n_both") >= min_support)
    )


def _sum_pair_weights(baskets: DataFrame) -> DataFrame:
    """Sum basket weights into ``n_both`` for each pair where item ``a`` precedes item ``b``."""
    size = F.size("items")
    block_starts = F.sequence(F.lit(1), size - 1, F.lit(_BLOCK_SIZE))
    return (
        baskets.where(size > 1)
        .withColumn("start", F.explode(block_starts))
        .withColumn("items", F.slice("items", "start", size))
        # Blocks are small but compute-heavy, so pin the partition count to prevent AQE coalescing.
        .repartition(shuffle_partitions(baskets.sparkSession), "basket", "start")
        .select("*", F.posexplode(F.slice("items", 1, _BLOCK_SIZE)).alias("pos", "a"))
        .withColumn("b", F.explode(F.slice("items", F.col("pos") + 2, size)))
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("n_both"))
    )
