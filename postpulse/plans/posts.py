"""Queries for filtering, tokenizing and formatting posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text
from postpulse.jobs.archive import build_token_table
from postpulse.operators import posts, topics, words
from postpulse.runtime import scratch_folder
from postpulse.sources import sinks
from postpulse.sources.tables import read_posts, read_table


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the token table, with each token's position and its post's hour key."""
    return build_token_table(
        read_posts(spark, data_dir), scratch_folder(spark, "tokens")
    )


def describe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each post as one human-readable line with its author, timestamp and text."""
    descriptions = posts.describe_posts(read_posts(spark, data_dir))
    return descriptions.select("arrival_id", "post_id", "description")


def track_phrase_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts that contain every word of at least one tracked phrase."""
    candidates = read_posts(spark, data_dir).select(
        "arrival_id", "post_id", "created_at", "text"
    )
    return topics.filter_track(candidates, read_table(spark, data_dir, "track_phrases"))


def filter_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post and matching tracked phrase."""
    phrases = read_table(spark, data_dir, "track_phrases")
    return topics.match_phrases(read_posts(spark, data_dir), phrases).select(
        "arrival_id", "phrase"
    )


def project_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's single-line text and its hour key in the Europe/Paris time zone."""
    projected = posts.project_posts(
        read_table(spark, data_dir, "posts"), "Europe/Paris"
    )
    return projected.select("arrival_id", "text", "hour_key")


def filter_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts created during UTC hours 0 to 4, inclusive."""
    return posts.filter_hours(read_table(spark, data_dir, "posts"))


def filter_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts that contain the topic keyword as a case-insensitive substring."""
    return posts.filter_keyword(read_table(spark, data_dir, "posts"))


def flatten_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of multiline posts with newlines replaced by spaces."""
    multiline_posts = read_table(spark, data_dir, "posts").where(
        F.col("text").contains("\n")
    )
    return multiline_posts.select(
        "arrival_id", text.flatten_newlines("text").alias("text")
    )


def hour_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per UTC hour key. Posts without a timestamp have a null key."""
    projected = posts.project_posts(read_table(spark, data_dir, "posts"))
    return projected.groupBy("hour_key").agg(F.count("*").alias("n_posts"))


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts grouped by their number of tokens."""
    n_tokens = F.size(text.split_words("text")).alias("n_tokens")
    posts_with_text = posts.filter_non_null_text(read_posts(spark, data_dir))
    return posts_with_text.groupBy(n_tokens).agg(F.count("*").alias("n_posts"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, with its position and its post's timestamp."""
    tokens = words.tokenize(read_posts(spark, data_dir))
    return tokens.select("arrival_id", "pos", "word", "created_at")


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all posts as JSON Lines and read them back."""
    return sinks.write_results(
        read_posts(spark, data_dir), scratch_folder(spark, "export"), "json"
    )
