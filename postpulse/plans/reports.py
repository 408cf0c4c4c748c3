"""Batch reports, run as end-to-end streaming jobs over the stored archive."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.jobs import models, reports
from postpulse.plans import inputs
from postpulse.runtime import scratch_folder
from postpulse.sources.tables import read_repartitioned, read_table


def night_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 nighttime words per sliding window of three 300-line batches."""
    with inputs.day_files(spark, data_dir) as archive:
        return reports.night_trending_words(
            spark,
            archive.folder,
            scratch_folder(spark, "trending"),
            stop_word_file=inputs.stop_word_file(spark, data_dir),
        )


def topic_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's hashtag occurrences by hour in each 1,000-line batch."""
    with inputs.day_files(spark, data_dir) as archive:
        return reports.topic_timeline(
            spark, archive.folder, scratch_folder(spark, "timeline")
        )


def topic_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 words in the topic's posts for each 1,000-line batch."""
    with inputs.day_files(spark, data_dir) as archive:
        return reports.topic_top_words(
            spark,
            archive.folder,
            scratch_folder(spark, "top-words"),
            stop_word_file=inputs.stop_word_file(spark, data_dir),
        )


def topic_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract gazetteer entity mentions from the topic's posts in 200-line batches."""
    with inputs.day_files(spark, data_dir, keep_ids=True) as archive:
        mentions = reports.topic_entities(
            spark,
            archive.folder,
            scratch_folder(spark, "entities"),
            read_table(spark, data_dir, "gazetteer"),
        )
        return archive.with_stored_ids(mentions)


def topic_entities_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract named entities and post-level sentiment from the topic's posts using trained models.

    Both models are trained on the labelled sentences and saved before the report loads them.
    """
    training_data = read_repartitioned(spark, data_dir, "labelled_sentences")
    tagger_path = scratch_folder(spark, "tagger")
    sentiment_path = scratch_folder(spark, "sentiment")
    models.train_tagger(training_data, tagger_path)
    models.train_sentiment(training_data, sentiment_path)
    output_dir = scratch_folder(spark, "entities")
    with inputs.day_files(spark, data_dir, keep_ids=True) as archive:
        mentions = reports.topic_entities_by_model(
            spark, archive.folder, output_dir, tagger_path, sentiment_path
        )
        return archive.with_stored_ids(mentions)
