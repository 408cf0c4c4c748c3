"""Queries for named entity extraction, sentence splitting and sentiment analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import annotate as text_models
from postpulse.operators import entities, sentiment
from postpulse.operators.posts import dated, filter_keyword
from postpulse.sources.tables import read_posts, read_table


def _read_posts_and_table(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    return read_posts(spark, data_dir), read_table(spark, data_dir, table)


def annotate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sequences of capitalised terms from each post using the default text model."""
    return text_models.annotate(
        read_posts(spark, data_dir),
        text_models.capitalised_names,
        text_models.CAPITALISED_NAME_SCHEMA,
    )


def annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count capitalised names missing from the gazetteer, as candidates for new entries."""
    name_counts = (
        annotate_posts(spark, data_dir).groupBy("surface").agg(F.count("*").alias("n"))
    )
    gazetteer = read_table(spark, data_dir, "gazetteer")
    return name_counts.join(gazetteer, F.lower("surface") == F.lower("entity"), "anti")


def split_post_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each post into one row per sentence."""
    sentences = sentiment.split_sentences(read_posts(spark, data_dir))
    return sentences.select("arrival_id", "sentence_no", "post_id", "sentence")


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily sentence count and mean sentence length in characters."""
    return (
        sentiment.split_sentences(dated(read_posts(spark, data_dir)))
        .groupBy("post_day")
        .agg(
            F.count("*").alias("n_sentences"),
            F.avg(F.length("sentence")).alias("mean_length"),
        )
    )


def sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sentence a lexicon-based sentiment class from 0 to 4."""
    posts, lexicon = _read_posts_and_table(spark, data_dir, "lexicon")
    return sentiment.sentence_sentiment(sentiment.split_sentences(posts), lexicon)


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sentiment class of each post's sentences."""
    posts, lexicon = _read_posts_and_table(spark, data_dir, "lexicon")
    scores = sentiment.post_sentiment(posts, lexicon, ["arrival_id", "post_id"])
    n_sentences = F.col("n_sentences")
    return scores.where(n_sentences > 0).withColumn(
        "n_sentences", n_sentences.cast("int")
    )


def mean_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sentiment class of each author's sentences."""
    posts, lexicon = _read_posts_and_table(spark, data_dir, "lexicon")
    sentences = sentiment.split_sentences(posts.where(F.col("user_id").isNotNull()))
    classified = sentiment.sentence_sentiment(
        sentences, lexicon, ["arrival_id", "user_id"]
    )
    return sentiment.mean_sentiment(classified, ["user_id"])


def topic_sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by hour for posts that contain the topic keyword."""
    posts, lexicon = _read_posts_and_table(spark, data_dir, "lexicon")
    return sentiment.hourly_sentiment(filter_keyword(posts), lexicon)


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mention of a gazetteer entity with its surface form and canonical name."""
    return entities.entity_mentions(
        *_read_posts_and_table(spark, data_dir, "gazetteer")
    )


def mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity mention with the sentiment score of its post."""
    posts, gazetteer = _read_posts_and_table(spark, data_dir, "gazetteer")
    lexicon = read_table(spark, data_dir, "lexicon")
    return entities.scored_mentions(posts, gazetteer, lexicon).drop("surface")


def daily_top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned entities per day and entity type."""
    return entities.daily_top_entities(
        *_read_posts_and_table(spark, data_dir, "gazetteer")
    )


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entity pairs that co-occur in posts containing the topic keyword."""
    posts, gazetteer = _read_posts_and_table(spark, data_dir, "gazetteer")
    pairs = entities.entity_pairs(filter_keyword(posts), gazetteer)
    return pairs.withColumnsRenamed({"a": "entity_a", "b": "entity_b"})
