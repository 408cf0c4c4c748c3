"""Sentence-level sentiment model trained on ratings.

The five classes are ordinal, so one sparse linear regression on term counts covers all of them. It
needs far less training data than a classifier that ignores their order.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import terms
from postpulse.learning.pipelines import constant_model, feature_stages
from postpulse.operators.sentiment import (
    HIGHEST_CLASS,
    LOWEST_CLASS,
    NEUTRAL_CLASS,
    split_sentences,
    to_sentiment_class,
)

# Ratings saturate at both ends and regularization shrinks the weights, so predictions for adjacent
# classes are less than 1 apart.
_CLASS_STEP = 0.75


def _with_term_features(sentences: DataFrame) -> DataFrame:
    return sentences.withColumn("cues", terms(F.lower("sentence")))


def _filter_rated_sentences(sentences: DataFrame, fold: str) -> DataFrame:
    is_rated = F.col("sentiment_class").between(LOWEST_CLASS, HIGHEST_CLASS)
    return sentences.where((F.col("fold") == fold) & is_rated)


def train(labelled_sentences: DataFrame) -> PipelineModel:
    """Fit a model to the rated sentences in the 'train' fold."""
    examples = _with_term_features(
        _filter_rated_sentences(labelled_sentences, "train")
    ).where(F.size("cues") > 0)
    n_examples = examples.count()
    if not n_examples:
        return constant_model("prediction", f"{NEUTRAL_CLASS}D")
    # Regularization corresponds to a fixed prior, so it weakens as the training set grows.
    regression = LinearRegression(
        labelCol="sentiment_class",
        regParam=1.2 / n_examples,
        elasticNetParam=0.8,
        standardization=False,
        solver="l-bfgs",
        maxIter=30,
    )
    return Pipeline(stages=[*feature_stages(), regression]).fit(examples)


def classify(model: PipelineModel, sentences: DataFrame) -> DataFrame:
    """Add the ``predicted_class`` of each ``sentence``."""
    class_offset = F.round((F.col("prediction") - NEUTRAL_CLASS) / _CLASS_STEP)
    return model.transform(_with_term_features(sentences)).select(
        *sentences.columns,
        to_sentiment_class(NEUTRAL_CLASS + class_offset).alias("predicted_class"),
    )


def evaluate(
    model: PipelineModel, labelled_sentences: DataFrame
) -> dict[str, float | None]:
    """Return the 'test' fold mean absolute error of the model and of an always-neutral baseline."""
    rating = F.col("sentiment_class")
    metrics = classify(model, _filter_rated_sentences(labelled_sentences, "test")).agg(
        F.avg(F.abs(rating - F.col("predicted_class"))).alias("mean_absolute_error"),
        F.avg(F.abs(rating - NEUTRAL_CLASS)).alias("neutral_error"),
    )
    return metrics.first().asDict()


def score_posts(
    model: PipelineModel, posts: DataFrame, key: Sequence[str] = ("arrival_id",)
) -> DataFrame:
    """Return n_sentences, ``classes`` and mean ``sentiment`` for each post that has a sentence."""
    sorted_predictions = F.sort_array(
        F.collect_list(F.struct("sentence_no", "predicted_class"))
    )
    return (
        classify(model, split_sentences(posts.select(*key, "text")))
        .groupBy(*key)
        .agg(
            F.count("*").cast("int").alias("n_sentences"),
            sorted_predictions["predicted_class"].alias("classes"),
            F.avg("predicted_class").alias("sentiment"),
        )
    )
