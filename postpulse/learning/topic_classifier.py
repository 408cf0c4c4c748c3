"""A classifier trained on a topic's tagged posts to find untagged posts about the same topic."""

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.defaults import TOPIC_KEYWORD, TOPIC_TAGS
from postpulse.functions import text
from postpulse.learning.pipelines import constant_model
from postpulse.operators.posts import filter_non_null_text
from postpulse.runtime import materialize


def label_posts(
    posts: DataFrame,
    tags: Iterable[str] = TOPIC_TAGS,
    keyword: str = TOPIC_KEYWORD,
    hold_out_one_in: int = 5,
) -> DataFrame:
    """Add ``is_tagged``, ``is_held_out`` and the model's input terms, ``cues``.

    Hashtags and words containing the keyword are excluded to prevent label leakage. The holdout
    split is by post id, so duplicates of a post cannot end up in both the train and test sets.
    """
    feature_words = F.filter(
        text.words(F.lower("text")),
        lambda word: ~word.startswith("#") & ~word.contains(keyword.lower()),
    )
    return filter_non_null_text(posts).withColumns(
        {
            "is_tagged": text.count_tags("text", tags) > 0,
            "is_held_out": F.col("post_id") % hold_out_one_in == 0,
            "cues": text.terms(F.array_join(feature_words, " ")),
        }
    )


def _with_label(posts: DataFrame) -> DataFrame:
    return posts.withColumn("label", F.col("is_tagged").cast("double"))


def _has_both_classes(posts: DataFrame) -> bool:
    return not any(
        posts.where(F.col("is_tagged") == label).isEmpty() for label in (True, False)
    )


def train(labelled_posts: DataFrame) -> PipelineModel:
    """Fit naive Bayes on hashed words in a single pass, excluding held-out posts."""
    examples = labelled_posts.where(~F.col("is_held_out"))
    if not _has_both_classes(examples):
        return constant_model("score", "0.5D")
    hashing_tf = HashingTF(inputCol="cues", outputCol="features", binary=True)
    # Most hash buckets are empty, so the default smoothing of 1 each would dominate the counts.
    return Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=0.03)]).fit(
        _with_label(examples)
    )


def score(model: PipelineModel, labelled_posts: DataFrame) -> DataFrame:
    """Add each post's ``score``, the probability (0 to 1) that it is about the topic."""
    scored_posts = model.transform(labelled_posts)
    if "score" not in scored_posts.columns:
        scored_posts = scored_posts.withColumn(
            "score", vector_to_array("probability")[1]
        )
    return scored_posts.select(*labelled_posts.drop("cues").columns, "score")


def evaluate(scored_posts: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC on the held-out posts. The value is None unless both classes are present."""
    test_posts = materialize(
        scored_posts.where("is_held_out").select("is_tagged", "score")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = (
        evaluator.evaluate(_with_label(test_posts))
        if _has_both_classes(test_posts)
        else None
    )
    return {"area_under_roc": auc}
