"""Detect events from hashtag bursts and their co-occurrence, without a predefined tag list."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import clock
from postpulse.operators.bursts import flag_bursts, mark_episodes, peak_aggregates
from postpulse.operators.cooccurrence import pair_counts
from postpulse.operators.graphs import connected_components
from postpulse.operators.hashtags import explode_hashtags
from postpulse.operators.posts import dated
from postpulse.operators.series import hour_span
from postpulse.runtime import broadcast_if_small, materialize


def hashtag_burst_hours(posts: DataFrame, min_count: int) -> DataFrame:
    """Return the burst hours of each hashtag (``label``) with total ``n_all`` >= ``min_count``.

    Each hashtag's series covers the full time range of the posts. Most series are sparse, so
    zero-count hours are included in the statistics but never generated as rows.
    """
    posts = dated(posts)
    n_hours = hour_span(posts).select(clock.bins_between("first", "last") + 1).scalar()
    hourly_counts = (
        explode_hashtags(posts)
        .groupBy(F.col("hashtag").alias("label"), "bin_start")
        .agg(F.count("*").alias("n"))
        .withColumns(
            {"n_all": F.sum("n").over(Window.partitionBy("label")), "n_hours": n_hours}
        )
        .where(F.col("n_all") >= min_count)
    )
    flagged = flag_bursts(hourly_counts, n_bins=F.col("n_hours"))
    return flagged.where("is_burst").select(
        "label", "bin_start", "n", "n_all", "is_burst"
    )


def scan_hashtags(posts: DataFrame, min_count: int = 10) -> DataFrame:
    """Summarise each bursting hashtag: burst hour count, burst share, first burst and peak."""
    return (
        hashtag_burst_hours(posts, min_count)
        .groupBy("label", "n_all")
        .agg(
            F.count("*").alias("n_burst_hours"),
            (F.sum("n") / F.col("n_all")).alias("burst_share"),
            F.min("bin_start").alias("first_burst"),
            *peak_aggregates(),
        )
        .withColumnsRenamed({"label": "hashtag", "n_all": "n"})
    )


def discover_events(
    posts: DataFrame, min_count: int = 10, min_posts: int = 2
) -> DataFrame:
    """Cluster the burst episodes of different hashtags into events.

    One event can trigger bursts in many hashtags. Two episodes are linked if they share at least
    ``min_posts`` posts, and each connected component is an event.

    Returns one row per event with at least ``min_count`` occurrences ``n``: event_start,
    event_end, the ``hashtag`` of its largest episode, and n_hashtags.
    """
    episode_node = F.struct("label", "episode_start").alias("node")
    # Exclude a bare '#', which appears in posts on any subject and would merge unrelated events.
    burst_hours = hashtag_burst_hours(posts, min_count).where(F.col("label") != "#")
    episode_hours = materialize(
        mark_episodes(burst_hours).select(
            F.col("label").alias("hashtag"), "bin_start", "n", episode_node
        )
    )
    episodes_per_post = (
        explode_hashtags(dated(posts))
        .join(broadcast_if_small(episode_hours), ["hashtag", "bin_start"])
        .groupBy("arrival_id")
        .agg(F.collect_set("node").alias("items"))
    )
    components = connected_components(pair_counts(episodes_per_post, min_posts))
    return (
        episode_hours.groupBy("hashtag", "node")
        .agg(F.sum("n").alias("n"), F.max("bin_start").alias("last_hour"))
        .join(components, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("event"))
        .agg(
            F.min("node.episode_start").alias("event_start"),
            clock.add_seconds(F.max("last_hour"), clock.HOUR).alias("event_end"),
            F.min(F.struct(-F.col("n"), "hashtag"))["hashtag"].alias("hashtag"),
            F.count_distinct("hashtag").alias("n_hashtags"),
            F.sum("n").alias("n"),
        )
        .where(F.col("n") >= min_count)
        .drop("event")
    )
