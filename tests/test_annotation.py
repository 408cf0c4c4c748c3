"""Tests for entity matching, sentiment scoring and text models on synthetic posts."""

import os
import uuid

from pyspark.sql import functions as F

from postpulse.operators import annotate, sentiment
from postpulse.operators.entities import entity_mentions
from postpulse.runtime import create_local_dataframe
from tests.support import assert_rows, rows


def make_posts_df(spark, *texts):
    return create_local_dataframe(
        spark, enumerate(texts), "arrival_id BIGINT, text STRING"
    )


def test_match_is_dropped_when_longer_or_earlier_match_overlaps(spark):
    entities = [
        ("a b", "X"),
        ("b c", "X"),
        ("c d", "X"),
        ("d", "X"),
        ("b c d e f", "Y"),
    ]
    gazetteer = create_local_dataframe(
        spark, entities, "entity STRING, entity_type STRING"
    )
    mentions = entity_mentions(
        make_posts_df(spark, "A-B c d, D", "a b c d e f", "b", None), gazetteer
    )
    assert_rows(
        mentions,
        [
            (0, 0, "A B", "a b", "X"),
            (0, 4, "D", "d", "X"),
            (1, 1, "b c d e f", "b c d e f", "Y"),
        ],
    )


def test_sentence_scores_are_clamped_before_averaging(spark):
    weights = [("bravo", 1), ("superbe", 2), ("horrible", -2)]
    lexicon = create_local_dataframe(spark, weights, "word STRING, weight INT")
    posts = make_posts_df(
        spark, "bravo, Superbe match.", "horrible horrible. superbe fin !", "oui", "?"
    )
    assert_rows(
        sentiment.post_sentiment(posts, lexicon),
        [(0, 1, 4.0), (1, 2, 2.0), (2, 1, 2.0), (3, 0, None)],
    )


def test_annotate_supports_custom_output_schema(spark):
    def load_model():
        return lambda text: [(word, [len(word)]) for word in text.split(" ") if word]

    posts = make_posts_df(spark, "a\nbc", "", None)
    annotations = annotate.annotate(posts, load_model, "word STRING, sizes ARRAY<INT>")
    assert_rows(annotations, [(0, "a", [1]), (0, "bc", [2])])


def test_model_is_loaded_once_per_worker(spark):
    def load_model():
        instance_id = uuid.uuid4().hex
        return lambda text: [(os.getpid(), instance_id)]

    n_tasks = 4 * spark.sparkContext.defaultParallelism
    posts = spark.range(n_tasks * 3, numPartitions=n_tasks).withColumn(
        "text", F.lit("a")
    )
    annotations = annotate.annotate(
        posts, load_model, "worker INT, instance STRING", key=["id"]
    )
    worker_instances = rows(annotations.select("worker", "instance").distinct())
    assert len(worker_instances) == len(dict(worker_instances)) < n_tasks
