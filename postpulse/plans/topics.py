"""Queries for tracked topics and hashtags."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import hashtags, series, topics
from postpulse.operators.posts import dated
from postpulse.plans import inputs
from postpulse.sources.tables import read_posts, read_table


def _read_posts_and_tags(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_posts(spark, data_dir), read_table(spark, data_dir, "topic_tags")


def count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's hashtag occurrences by hour in the stored posts."""
    return topics.tag_timeline(read_posts(spark, data_dir))


def multi_topic_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly timeline for each tracked topic, including its share of each hour's posts."""
    return topics.topic_shares(*_read_posts_and_tags(spark, data_dir))


def tag_keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily overlap between posts matched by the topic's tags and by its keyword."""
    return topics.tag_keyword_coverage(read_posts(spark, data_dir))


def topic_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked topic's top 20 words by lift relative to all other posts."""
    stop_words = inputs.read_stop_words_with_noise(spark, data_dir)
    return topics.distinctive_words(*_read_posts_and_tags(spark, data_dir), stop_words)


def topic_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate the tracked topics' hourly counts at lags of up to six hours."""
    posts, topic_tags = _read_posts_and_tags(spark, data_dir)
    hourly_counts = topics.topic_series(topics.match_topics(dated(posts), topic_tags))
    return series.lagged_correlations(hourly_counts, series.hour_span(dated(posts)))


def sample_topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to five posts per tracked topic and hour."""
    return topics.sample_topic_posts(*_read_posts_and_tags(spark, data_dir))


def daily_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and posts per hashtag and day."""
    stop_words = inputs.stop_words(spark, data_dir)
    return hashtags.daily_hashtag_counts(read_posts(spark, data_dir), stop_words)


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag pairs that co-occur in at least two posts, with their Jaccard similarity."""
    pairs = hashtags.hashtag_pairs(read_posts(spark, data_dir))
    return pairs.withColumnsRenamed({"a": "tag_a", "b": "tag_b"})


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics as connected components of frequently co-occurring hashtags."""
    return hashtags.hashtag_communities(read_posts(spark, data_dir))


def expand_topic_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each tracked topic's tag list with hashtags that frequently co-occur with its tags."""
    return hashtags.expand_topic_tags(*_read_posts_and_tags(spark, data_dir))
