"""Evaluate trained models on held-out data."""

import random

import numpy as np
import pytest
import regex
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from postpulse.jobs import models as jobs
from postpulse.learning import sentiment, tagger, topic_classifier
from postpulse.plans import sql_parts as sql
from postpulse.plans.annotation_sql import SPLIT_POST_SENTENCES
from postpulse.plans.reports import topic_entities_by_model
from postpulse.plans.reports_sql import TOPIC_ENTITIES
from postpulse.runtime import create_local_dataframe
from postpulse.sources.tables import SCHEMAS, read_table
from postpulse.sources.versions import VersionedOutput
from postpulse.sources.word_lists import word_list
from tests.support import assert_rows, at, rows, run_sql, get_data_dir


def labelled_sentences(spark, data_dir):
    return read_table(spark, data_dir, "labelled_sentences")


def test_default_class_step_minimizes_validation_error(spark, monkeypatch):
    train_df = labelled_sentences(spark, get_data_dir("sf0.1")).where("fold = 'train'")
    split_df = train_df.withColumn(
        "fold", F.expr("if(xxhash64(sentence) % 4 = 0, 'test', 'train')")
    )
    model = sentiment.train(split_df)
    default_step = sentiment._CLASS_STEP
    errors = {}
    for step in (0.5, 0.625, 0.75, 0.875, 1.0):
        monkeypatch.setattr(sentiment, "_CLASS_STEP", step)
        errors[step] = sentiment.evaluate(model, split_df)["mean_absolute_error"]
    assert errors[default_step] == min(errors.values()), errors


def test_sentiment_classifies_edge_cases_and_ignores_held_out_labels(spark, awkward):
    labelled_df = labelled_sentences(spark, awkward)
    masked_label = F.when(F.col("fold") == "train", F.col("sentiment_class")).otherwise(
        0
    )
    predictions, masked_predictions = (
        rows(
            sentiment.classify(
                sentiment.train(df), labelled_df.select("sentence")
            ).distinct()
        )
        for df in (labelled_df, labelled_df.withColumn("sentiment_class", masked_label))
    )
    assert predictions == masked_predictions and len(predictions) == len(
        dict(predictions)
    )
    assert set(dict(predictions).values()) <= {0, 1, 2, 3, 4}
    assert (
        dict(predictions)["bravo Marie Dupont"]
        > dict(predictions)["horrible soir à Kansas"]
    )


def test_tagger_ignores_invalid_mentions_and_reports_metrics(spark, awkward, tmp_path):
    labelled_df = labelled_sentences(spark, awkward)
    jobs.train_tagger(labelled_df, str(tmp_path))
    model = jobs.load_model(spark, str(tmp_path))
    mentions_df = tagger.find_mentions(model, labelled_df, "sentence", ["sentence_id"])
    assert_rows(
        mentions_df.drop("sentence_id").distinct(),
        [(1, 2, "Marie Dupont", "PER"), (3, 1, "Kansas", "LOC")],
    )
    metrics_df = VersionedOutput(spark, str(tmp_path)).read("metrics")
    assert_rows(metrics_df, [("precision", 1.0), ("recall", 1.0), ("f1", 1.0)])


def test_model_report_finds_most_gazetteer_entities(spark, standard):
    actual = rows(topic_entities_by_model(spark, standard))
    gazetteer_matches = {row[:4] for row in rows(run_sql(standard, TOPIC_ENTITIES))}
    assert len(gazetteer_matches & {row[:4] for row in actual}) >= 0.7 * len(
        gazetteer_matches
    )
    for *_, entity, entity_type, sentiment_score, line in actual:
        assert (
            0 <= sentiment_score <= 4
            and line == f"{entity}, {entity_type} {sentiment_score}"
        )


def get_partition_sizes(df):
    return [
        n for _, n in rows(df.groupBy(F.spark_partition_id().alias("task")).count())
    ]


def test_tagger_merges_small_partitions_before_fitting(spark, monkeypatch):
    partition_sizes = []
    original_fit = LogisticRegression.fit
    # These sentences are synthetic test data.
    sentences = [
        (sentence_id, "train", "voici Zorba", 2, [(1, 1, "PER")])
        for sentence_id in range(60)
    ]
    labelled_df = create_local_dataframe(
        spark, sentences, SCHEMAS["labelled_sentences"]
    ).repartition(20)

    def fit_spy(estimator, features_df):
        partition_sizes.extend(get_partition_sizes(features_df))
        return original_fit(estimator, features_df)

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    mentions_df = tagger.find_mentions(
        tagger.train(labelled_df), labelled_df, "sentence", ["sentence_id"]
    )
    assert_rows(
        mentions_df, [(sentence_id, 1, 1, "Zorba", "PER") for sentence_id in range(60)]
    )
    assert partition_sizes == [120]


def test_topic_classifier_has_no_leakage_from_tags_or_held_out_posts(spark, awkward):
    posts_df = read_table(spark, awkward, "posts")
    altered_text = F.when(F.col("post_id") % 5 == 0, "fou #SuperBowl").otherwise(
        F.col("text")
    )
    samples = [(1, "fou"), (2, "#SuperBowl fou\nleSUPERBOWL #pluie"), (3, "")]
    samples = topic_classifier.label_posts(
        create_local_dataframe(spark, samples, "post_id BIGINT, text STRING")
    )
    scores, altered_scores = (
        [
            row[-1]
            for row in rows(
                topic_classifier.score(topic_classifier.train(labelled_df), samples)
            )
        ]
        for labelled_df in map(
            topic_classifier.label_posts,
            (posts_df, posts_df.withColumn("text", altered_text)),
        )
    )
    assert scores == altered_scores and scores[0] == scores[1] != scores[2]
