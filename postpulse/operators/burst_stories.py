"""Summarise bursts in tracked topics by words, entities, texts, authors and sentiment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.bursts import flag_bursts, mark_episodes
from postpulse.operators.entities import entity_mentions
from postpulse.operators.posts import dated
from postpulse.operators.ranking import top_k
from postpulse.operators.sentiment import post_sentiment
from postpulse.operators.topics import match_topics, topic_series
from postpulse.operators.words import count_words, explode_words, filter_hashtags
from postpulse.runtime import materialize_lookup_table, materialize

EPISODE_KEY = ("label", "episode_start")
_TOPIC_POST_KEY = ("arrival_id", "label", "is_burst")


def assign_posts_to_bursts(posts: DataFrame, topic_tags: DataFrame) -> DataFrame:
    """Join each tracked topic's posts to the ``is_burst`` and ``episode_start`` of their hour.

    The result is the input to the other functions in this module. Posts are matched to topics once
    and materialized with all of their input columns.
    """
    matched = materialize(match_topics(dated(posts), topic_tags))
    hourly_flags = mark_episodes(flag_bursts(topic_series(matched)))
    hourly_flags = hourly_flags.select(
        "label", "bin_start", "is_burst", "episode_start"
    )
    return matched.join(materialize_lookup_table(hourly_flags), ["label", "bin_start"])


def top_words(topic_posts: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words per episode, excluding hashtags."""
    counts = count_words(explode_words(topic_posts.where("is_burst")), EPISODE_KEY)
    ranked = top_k(filter_hashtags(counts, stop_words, invert=True), k, EPISODE_KEY)
    return ranked.select(*EPISODE_KEY, "rank", "word", "n")


def top_texts(topic_posts: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` texts per episode by distinct post count, earliest first on ties."""
    text_counts = (
        topic_posts.where("is_burst")
        .groupBy(*EPISODE_KEY, "text")
        .agg(
            F.count_distinct("post_id").alias("n_posts"),
            F.min("created_at").alias("first_at"),
        )
    )
    ranked = top_k(text_counts, k, EPISODE_KEY, [F.desc("n_posts"), "first_at", "text"])
    return ranked.select(*EPISODE_KEY, "rank", "text", "n_posts", "first_at")


def author_concentration(topic_posts: DataFrame) -> DataFrame:
    """Compute each episode's author count and its most active author's share of posts."""
    sort_key = F.struct((-F.col("count")).alias("fewer_posts"), "user_id")
    top_author = F.min(F.when(F.col("user_id").isNotNull(), sort_key))
    return (
        topic_posts.where("is_burst")
        .groupBy(*EPISODE_KEY, "user_id")
        .count()
        .groupBy(*EPISODE_KEY)
        .agg(
            F.sum("count").alias("n_posts"),
            F.count("user_id").alias("n_authors"),
            top_author["user_id"].alias("top_user_id"),
            (-top_author["fewer_posts"] / F.sum("count")).alias("top_share"),
        )
    )


def entity_shift(topic_posts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Count mentions per topic and entity, separately for burst and calm hours."""
    is_burst = F.col("is_burst")
    return (
        entity_mentions(topic_posts, gazetteer, _TOPIC_POST_KEY)
        .groupBy("label", "entity", "entity_type")
        .agg(
            F.count_if(is_burst).alias("n_burst"), F.count_if(~is_burst).alias("n_calm")
        )
    )


def sentiment_shift(topic_posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute mean post sentiment per topic, separately for burst and calm hours."""
    return (
        post_sentiment(topic_posts, lexicon, _TOPIC_POST_KEY)
        .groupBy("label", "is_burst")
        .agg(F.count("*").alias("n_posts"), F.avg("sentiment").alias("mean_sentiment"))
    )
