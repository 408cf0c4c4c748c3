"""Queries for burst detection and analysis."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.jobs import series as jobs
from postpulse.operators import burst_stories, bursts, events, series
from postpulse.operators.burst_states import detect_burst_segments
from postpulse.operators.topics import tag_timeline
from postpulse.plans import inputs
from postpulse.runtime import scratch_folder
from postpulse.sources.tables import read_posts, read_table


def _read_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rebin(read_table(spark, data_dir, "series_counts"))


def _read_posts_with_bursts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    posts = read_posts(spark, data_dir).select("created_at", "text", *columns)
    return burst_stories.assign_posts_to_bursts(
        posts, read_table(spark, data_dir, "topic_tags")
    )


def detect_topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from daily files to the topic's hourly series with burst flags."""
    with inputs.day_files(spark, data_dir) as day_files:
        return jobs.detect_bursts(
            spark, day_files.folder, scratch_folder(spark, "bursts")
        )


def detect_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the topic's hourly series from the stored posts and flag burst hours."""
    flagged = bursts.flag_bursts(
        series.fill_gaps(tag_timeline(read_posts(spark, data_dir)))
    )
    return flagged.select("label", "bin_start", "bin_index", "n", "is_burst", "center")


def flag_series_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hour of each series with its burst flag and cluster center."""
    flagged = bursts.flag_bursts(inputs.read_dense_series(spark, data_dir))
    return flagged.select("label", "bin_start", "n", "is_burst", "center")


def flag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' burst hours with its low and high centers, without gap filling."""
    flagged = bursts.flag_bursts(_read_hourly_series(spark, data_dir))
    return flagged.where("is_burst").select(
        "label", "bin_start", "n", "low_center", "high_center"
    )


def series_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-cluster silhouette score and cluster centers for each series."""
    return bursts.level_silhouettes(inputs.read_dense_series(spark, data_dir))


def burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive burst hours into episodes with a start, end, peak and total count."""
    return bursts.burst_episodes(_read_hourly_series(spark, data_dir))


def burst_state_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect burst segments in each series using a state model that tolerates short dips."""
    return detect_burst_segments(inputs.read_dense_series(spark, data_dir))


def hashtag_burst_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run burst detection on every hashtag to find events without a predefined tag list."""
    return events.scan_hashtags(read_posts(spark, data_dir))


def discover_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags into events when they burst simultaneously and co-occur in posts."""
    return events.discover_events(read_posts(spark, data_dir))


def burst_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each burst of a tracked topic."""
    stop_words = inputs.read_stop_words_with_noise(spark, data_dir)
    return burst_stories.top_words(_read_posts_with_bursts(spark, data_dir), stop_words)


def burst_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare entity mention counts in burst and non-burst hours for each tracked topic."""
    gazetteer = read_table(spark, data_dir, "gazetteer")
    return burst_stories.entity_shift(
        _read_posts_with_bursts(spark, data_dir, "arrival_id"), gazetteer
    )


def burst_top_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most repeated post texts in each burst, which are often its trigger."""
    return burst_stories.top_texts(_read_posts_with_bursts(spark, data_dir, "post_id"))


def burst_author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each burst's distinct author count and its top author's share of posts."""
    return burst_stories.author_concentration(
        _read_posts_with_bursts(spark, data_dir, "user_id")
    )


def burst_sentiment_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean sentiment in burst and non-burst hours for each tracked topic."""
    lexicon = read_table(spark, data_dir, "lexicon")
    return burst_stories.sentiment_shift(
        _read_posts_with_bursts(spark, data_dir, "arrival_id"), lexicon
    )
