"""Streaming jobs, run over the stored tables until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.jobs.reports import topic_words_per_day
from postpulse.operators.series import rebin
from postpulse.operators.topics import tag_timeline
from postpulse.plans import inputs
from postpulse.runtime import scratch_folder
from postpulse.sources.tables import read_table
from postpulse.streaming import (
    burst_replay,
    day_files,
    final_counts,
    live_tables,
    runner,
)


def stream_ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the post stream into a table, deduplicating redelivered posts."""
    with inputs.day_files(spark, data_dir) as archive:
        return day_files.ingest_posts(
            spark, archive.folder, scratch_folder(spark, "posts")
        )


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one final count of the topic's tags per hour, with a two-hour watermark for late posts."""
    output_dir = scratch_folder(spark, "hourly-counts")
    posts = inputs.read_post_stream(
        runner.session_with_state_stores(spark, 4), data_dir
    )
    return final_counts.publish_hourly_counts(posts, output_dir, input_ends=True)


def stream_topic_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live timeline of each tracked topic in 10-minute bins from raw lines."""
    with inputs.day_files(spark, data_dir) as archive:
        return live_tables.topic_timelines(
            day_files.stream_posts(spark, archive.folder),
            read_table(spark, data_dir, "topic_tags"),
            scratch_folder(spark, "timelines"),
        )


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 nighttime words per 30-minute event-time window, sliding every 20 minutes."""
    return live_tables.trending_words(
        inputs.read_post_stream(spark, data_dir),
        inputs.read_stop_words_with_noise(spark, data_dir),
        scratch_folder(spark, "trending"),
    )


def stream_topic_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic-word report independently on each daily file as it arrives."""
    with inputs.day_files(spark, data_dir) as archive:
        return topic_words_per_day(
            spark,
            archive.folder,
            scratch_folder(spark, "words-per-day"),
            stop_word_file=inputs.stop_word_file(spark, data_dir),
        )


def stream_entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of entities in the topic's posts and their running mean sentiment."""
    return live_tables.entity_sentiment(
        inputs.read_post_stream(spark, data_dir),
        read_table(spark, data_dir, "gazetteer"),
        read_table(spark, data_dir, "lexicon"),
        scratch_folder(spark, "entity-sentiment"),
    )


def stream_track_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of hourly post counts for each tracked phrase."""
    return live_tables.phrase_counts(
        inputs.read_post_stream(spark, data_dir),
        read_table(spark, data_dir, "track_phrases"),
        scratch_folder(spark, "phrase-counts"),
    )


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for hours when a tracked topic spikes relative to the prior 24 hours."""
    return live_tables.burst_alerts(
        inputs.read_post_stream(spark, data_dir),
        read_table(spark, data_dir, "topic_tags"),
        scratch_folder(spark, "alerts"),
    )


def stream_hashtag_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each hashtag's activity into session windows with a 30-minute inactivity gap."""
    posts = inputs.read_post_stream(spark, data_dir)
    return live_tables.hashtag_spells(posts, scratch_folder(spark, "spells"))


def stream_emerging_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each hashtag reached 10 distinct authors and the time elapsed since first use."""
    posts = inputs.read_post_stream(spark, data_dir)
    return live_tables.emerging_hashtags(posts, scratch_folder(spark, "emerging"))


def replay_topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive day by day and return the batches in which an hour's burst flag changes."""
    with inputs.day_files(spark, data_dir) as archive:
        return burst_replay.replay_bursts(
            spark, archive.folder, scratch_folder(spark, "burst-replay")
        )


def stream_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and count the posts read from each daily file."""
    with inputs.day_files(spark, data_dir) as archive:
        posts = day_files.stream_posts(spark, archive.folder)
        batch_counts = runner.append_each_batch(
            posts,
            lambda batch_df: batch_df.groupBy("file_day").count(),
            scratch_folder(spark, "arrivals"),
        )
    return batch_counts.groupBy("file_day").agg(F.sum("count").alias("n_posts"))


def per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the topic's timeline by summing the partial counts from each micro-batch."""
    posts = inputs.read_post_stream(spark, data_dir)
    return rebin(
        runner.append_each_batch(
            posts, tag_timeline, scratch_folder(spark, "subtotals")
        )
    )
