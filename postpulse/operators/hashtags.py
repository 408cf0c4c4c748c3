"""Hashtag counts, co-occurrence, communities, topic expansion and sessionization."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import clock, text
from postpulse.operators.cooccurrence import distinct_baskets, pair_counts
from postpulse.operators.graphs import symmetrize_edges, connected_components
from postpulse.operators.posts import dated
from postpulse.operators.ranking import top_k
from postpulse.operators.words import drop_words
from postpulse.runtime import broadcast_if_small, materialize_lookup_table, materialize


def _filter_tagged_posts(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("text").contains("#"))


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """Return one row per hashtag occurrence, replacing ``text`` with the lowercased ``hashtag``."""
    hashtag = F.explode(text.hashtags(F.lower("text")))
    return _filter_tagged_posts(posts).withColumn("hashtag", hashtag).drop("text")


def hashtag_sets(posts: DataFrame) -> DataFrame:
    """Return each tagged post's distinct lowercased hashtags as the array ``items``."""
    return _filter_tagged_posts(posts).select(
        F.array_distinct(text.hashtags(F.lower("text"))).alias("items")
    )


def daily_hashtag_counts(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count occurrences (``n``) and posts (``n_posts``) per day and case-sensitive hashtag."""
    # Sorting makes duplicate tags adjacent, so they can be detected without grouping by post.
    is_duplicate = F.col("hashtag").eqNullSafe(F.get("tags", F.col("pos") - 1))
    counts = (
        dated(_filter_tagged_posts(posts))
        .select("post_day", F.sort_array(text.hashtags("text")).alias("tags"))
        .select("*", F.posexplode_outer("tags").alias("pos", "hashtag"))
        .where(F.col("hashtag").isNotNull())
        .groupBy("post_day", "hashtag")
        .agg(F.count("*").alias("n"), F.count_if(~is_duplicate).alias("n_posts"))
    )
    return drop_words(counts, stop_words, "hashtag")


def hashtag_pairs(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Return hashtags ``a`` and ``b`` sharing at least ``min_posts`` posts, with ``jaccard``."""
    union_size = F.col("n_a") + F.col("n_b") - F.col("n_both")
    pairs = pair_counts(hashtag_sets(posts), min_posts)
    return pairs.withColumn("jaccard", F.col("n_both") / union_size)


def hashtag_communities(
    posts: DataFrame, min_posts: int = 2, min_jaccard: float = 0.1
) -> DataFrame:
    """Group hashtags into connected components of the thresholded co-occurrence graph."""
    pairs = hashtag_pairs(posts, min_posts)
    edges = materialize(pairs.where(F.col("jaccard") >= min_jaccard).select("a", "b"))
    members = connected_components(edges)
    sizes = members.groupBy("component").agg(F.count("*").alias("community_size"))
    degrees = symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("n_links"))
    return (
        members.join(degrees, "node")
        .join(materialize_lookup_table(sizes), "component")
        .select(
            F.col("node").alias("hashtag"),
            F.col("component").alias("community"),
            "community_size",
            "n_links",
        )
    )


def expand_topic_tags(
    posts: DataFrame, topic_tags: DataFrame, min_posts: int = 3, min_share: float = 0.25
) -> DataFrame:
    """Iteratively add co-occurring hashtags to each topic until no more qualify.

    A hashtag is added when at least ``min_posts`` of its posts, and at least ``min_share`` of them,
    contain one of the topic's current tags. ``round_no`` is the iteration in which it was added,
    or 0 for a seed tag.
    """
    basket_tags = distinct_baskets(hashtag_sets(posts)).withColumn(
        "tag", F.explode("items")
    )
    totals = materialize(basket_tags.groupBy("tag").agg(F.sum("weight").alias("n_all")))
    known_tags = (
        topic_tags.select("label", F.lower("tag").alias("tag"))
        .dropna()
        .distinct()
        .withColumns({"round_no": F.lit(0), "n_shared": F.lit(None).cast("long")})
    )
    n_shared = F.col("n_shared")
    for round_no in count(1):
        # Shuffle only baskets that contain a known tag, deduplicated to one row per basket and label.
        matched_baskets = (
            basket_tags.where(F.size("items") > 1)
            .join(broadcast_if_small(known_tags.select("label", "tag")), "tag")
            .drop("tag")
            .distinct()
        )
        new_tags = (
            matched_baskets.withColumn("tag", F.explode("items"))
            .groupBy("label", "tag")
            .agg(F.sum("weight").alias("n_shared"))
            .join(totals, "tag")
            .where((n_shared >= min_posts) & (n_shared / F.col("n_all") >= min_share))
            .join(known_tags, ["label", "tag"], "anti")
            .select("label", "tag", F.lit(round_no).alias("round_no"), "n_shared")
        )
        known_tags = materialize(known_tags.unionByName(new_tags).hint("rebalance"))
        if known_tags.where(F.col("round_no") == round_no).isEmpty():
            return known_tags


def build_session_fragments(posts: DataFrame, gap_s: int) -> DataFrame:
    """Aggregate each hashtag into ``gap_s``-second time buckets, with first_at, last_at and n.

    Occurrences in the same bucket always belong to the same session. Pre-aggregating limits each
    hashtag to one row per bucket, even for hot keys.
    """
    return (
        explode_hashtags(dated(posts))
        .groupBy("hashtag", clock.floor_time("created_at", gap_s).alias("slot"))
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            F.count("*").alias("n"),
        )
        .drop("slot")
    )


def merge_sessions(fragments: DataFrame, gap_s: int) -> DataFrame:
    """Merge each hashtag's fragments or sessions that overlap or are within ``gap_s`` seconds."""
    window = Window.partitionBy("hashtag").orderBy("first_at", "last_at")
    max_prev_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_at") > clock.add_seconds(max_prev_end, gap_s)
    return (
        fragments.withColumn("follows_silence", is_new_session)
        .withColumn("spell", F.count_if("follows_silence").over(window))
        .groupBy("hashtag", "spell")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n").alias("n"),
        )
        .drop("spell")
    )


def get_latest_sessions(session_versions: DataFrame) -> DataFrame:
    """Return the latest version of each session.

    Sessions only grow, so the latest version's time range contains all earlier ones.
    """
    window = Window.partitionBy("hashtag").orderBy("first_at", F.desc("n"))
    max_prev_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_latest = F.coalesce(F.col("last_at") > max_prev_end, F.lit(True))
    return session_versions.withColumn("_keep", is_latest).where("_keep").drop("_keep")


def find_adjacent_sessions(
    sessions: DataFrame, fragments: DataFrame, gap_s: int
) -> DataFrame:
    """Return sessions within ``gap_s`` seconds of a fragment with the same hashtag."""
    padded_ranges = fragments.select(
        F.col("hashtag").alias("used"),
        clock.add_seconds("first_at", -gap_s).alias("since"),
        clock.add_seconds("last_at", gap_s).alias("until"),
    )
    overlaps = F.expr("hashtag = used AND since <= last_at AND first_at <= until")
    return sessions.join(padded_ranges, overlaps, "semi")


def earliest_authors(tag_uses: DataFrame, n_authors: int) -> DataFrame:
    """Return the first use (hashtag, user_id, created_at) by each hashtag's earliest authors.

    This can be applied incrementally: running it on its previous output plus new rows matches a
    full recomputation, so a streaming job only needs to keep the output as state.
    """
    first_uses = tag_uses.groupBy("hashtag", "user_id").agg(
        F.min("created_at").alias("created_at")
    )
    return top_k(first_uses, n_authors, ["hashtag"], ["created_at", "user_id"]).drop(
        "rank"
    )


def time_to_reach(first_uses: DataFrame, n_authors: int) -> DataFrame:
    """Compute each hashtag's time to reach ``n_authors`` from :func:`earliest_authors` output."""
    return (
        first_uses.groupBy("hashtag")
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("reached_at"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") == n_authors)
        .withColumn(
            "seconds_to_reach", F.floor(clock.seconds_between("first_at", "reached_at"))
        )
        .drop("n")
    )
