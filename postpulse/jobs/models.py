"""Training and scoring jobs for text models.

A training job publishes the ``model`` together with its ``metrics`` on held-out rows, and returns
those metrics. A scoring job loads the model from the training job's output directory.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from postpulse.defaults import TOPIC_KEYWORD, TOPIC_TAGS
from postpulse.learning import sentiment, tagger, topic_classifier
from postpulse.sources.sinks import metrics_table
from postpulse.sources.versions import VersionedOutput

log = logging.getLogger(__name__)


def publish_model(
    spark: SparkSession,
    model: PipelineModel,
    metrics: Mapping[str, float | None],
    output: str,
) -> DataFrame:
    """Save a model and its metrics as a single version."""
    log.info("model for %s: %s", output, metrics)
    versioned_output = VersionedOutput(spark, output)
    metrics_df = metrics_table(spark, metrics)
    with versioned_output.draft() as draft:
        model.save(f"{draft.folder}/model")
        metrics_df.write.parquet(f"{draft.folder}/metrics")
    return metrics_df


def load_model(spark: SparkSession, output: str) -> PipelineModel:
    """Load the latest model published by a training job."""
    return PipelineModel.load(VersionedOutput(spark, output).latest("model"))


def train_sentiment(labelled_sentences: DataFrame, output: str) -> DataFrame:
    """Train a five-class sentiment classifier on labelled sentences."""
    model = sentiment.train(labelled_sentences)
    metrics = sentiment.evaluate(model, labelled_sentences)
    return publish_model(labelled_sentences.sparkSession, model, metrics, output)


def train_tagger(labelled_sentences: DataFrame, output: str) -> DataFrame:
    """Train a named entity recognition (NER) tagger on annotated sentences."""
    model = tagger.train(labelled_sentences)
    metrics = tagger.evaluate(model, labelled_sentences)
    return publish_model(labelled_sentences.sparkSession, model, metrics, output)


def train_topic_classifier(
    posts: DataFrame,
    output: str,
    tags: Sequence[str] = TOPIC_TAGS,
    keyword: str = TOPIC_KEYWORD,
) -> DataFrame:
    """Train a binary topic classifier, using topic tags as labels and plain words as features."""
    labelled = topic_classifier.label_posts(posts, tags, keyword)
    model = topic_classifier.train(labelled)
    metrics = topic_classifier.evaluate(topic_classifier.score(model, labelled))
    return publish_model(posts.sparkSession, model, metrics, output)


def score_sentiment(posts: DataFrame, model: str, output: str) -> DataFrame:
    """Write each post's sentence classes and sentiment score using a published model."""
    spark = posts.sparkSession
    scores = sentiment.score_posts(
        load_model(spark, model), posts, ["arrival_id", "post_id"]
    )
    return VersionedOutput(spark, output).publish("scores", scores)


def score_topic(
    posts: DataFrame,
    model: str,
    output: str,
    tags: Sequence[str] = TOPIC_TAGS,
    keyword: str = TOPIC_KEYWORD,
) -> DataFrame:
    """Write each post's topic probability using a published topic classifier."""
    spark = posts.sparkSession
    labelled = topic_classifier.label_posts(posts, tags, keyword)
    scores = topic_classifier.score(load_model(spark, model), labelled)
    columns = ("arrival_id", "is_tagged", "is_held_out", "score")
    return VersionedOutput(spark, output).publish("scores", scores.select(*columns))
