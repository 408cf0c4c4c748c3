"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.jobs import summaries
from postpulse.operators import sketches
from postpulse.operators.words import explode_words
from postpulse.plans import inputs
from postpulse.runtime import scratch_folder
from postpulse.sources.tables import read_posts, read_table


def approx_topic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct author counts for each tracked topic."""
    author_sketches = summaries.summarize_authors(
        read_posts(spark, data_dir),
        read_table(spark, data_dir, "topic_tags"),
        scratch_folder(spark, "author-sketches"),
    )
    return sketches.estimate_topic_reach(author_sketches)


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (at least 0.5% of a day's words) without counting the full vocabulary."""
    stop_words = inputs.read_stop_words_with_noise(spark, data_dir)
    return sketches.find_heavy_hitters(read_posts(spark, data_dir), stop_words)


def approx_word_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily counts of the words in tracked phrases using only stored sketches."""
    posts = read_posts(spark, data_dir)
    word_sketches = summaries.summarize_words(
        posts, scratch_folder(spark, "word-sketches")
    )
    phrases = read_table(spark, data_dir, "track_phrases").toDF("text")
    return sketches.estimate_word_counts(word_sketches, explode_words(phrases))


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 hourly counts by hour of day, for setting alert thresholds."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.hourly_quantiles(
        inputs.read_dense_series(spark, data_dir), quantiles
    )
