"""Test soft-membership data mixing on synthetic languages with disjoint alphabets."""

from collections import Counter

import numpy as np
import pytest

from postpulse.llm import mixing, queries
from postpulse.runtime import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    stored,
    split_words,
)
from tests.support import rows


def make_memberships(spark, token_counts, posteriors):
    records = zip(
        range(len(token_counts)), token_counts, posteriors.tolist(), strict=True
    )
    df = create_local_dataframe(
        spark, records, "key BIGINT, n_tokens BIGINT, posteriors ARRAY<DOUBLE>"
    )
    return mixing.Memberships(list("abc")[: posteriors.shape[1]], df.repartition(3))


def totals(rates_df, rate_col="rate"):
    records = rows(rates_df.select(rate_col, "n_tokens", "posteriors"))
    return sum(
        rate * n_tokens * np.array(posteriors) for rate, n_tokens, posteriors in records
    )


def test_meets_token_targets_with_active_nonnegativity_constraint(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(0, 500, 4000)
    posteriors = rng.dirichlet([2, 0.7, 0.3], 4000)
    unconstrained_rates = posteriors @ np.linalg.solve(
        posteriors.T * token_counts @ posteriors, [3, 3, 4]
    )
    assert (unconstrained_rates < 0).sum() > 100
    memberships = make_memberships(spark, token_counts, posteriors)
    rates_df = mixing.fit_rates(
        memberships, {"a": 3, "b": 3, "c": 4}, total_tokens=500_000
    )
    assert totals(rates_df) == pytest.approx([150_000, 150_000, 200_000], abs=50)
    assert totals(rates_df, "n_copies") == pytest.approx(
        [150_000, 150_000, 200_000], rel=0.04
    )
    assert rates_df.groupBy().min("rate").first()[0] == 0


def test_infeasible_targets_yield_least_squares_mix(spark):
    memberships = make_memberships(
        spark, [100, 100], np.array([[0.8, 0.2], [0.2, 0.8]])
    )
    with pytest.warns(UserWarning, match="misses a target"):
        rates_df = mixing.fit_rates(memberships, {"a": 1})
    least_squares_rate = 200 * 80 / (80**2 + 20**2)
    assert [rate for _, rate in rows(rates_df.select("key", "rate"))] == pytest.approx(
        [least_squares_rate, 0], abs=1e-3
    )
    with pytest.raises(ValueError, match="'z'"):
        mixing.fit_rates(memberships, {"z": 1})


def test_classifies_and_resamples_corpus_with_edge_cases(spark):
    alphabets = {"big": "abcdefghijklmnop", "small": "qrstuvwxyz"}
    languages = ["big", "big", "big", "small"] * 50
    records = [
        (doc_id, generate_text(doc_id, 40, alphabets[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    bilingual_record = (
        500,
        f"{generate_text(0, 4, alphabets['big'])} {generate_text(0, 4, alphabets['small'])}",
    )
    docs_df = documents(spark, [*records, bilingual_record, *EDGE_CASE_TEXTS])
    memberships = mixing.predict_memberships(
        docs_df, mixing.fit_classifier(docs_df, "lang")
    )
    predictions = rows(memberships.rows.select("key.doc_id", "n_tokens", "posteriors"))
    assert Counter(row[:2] for row in predictions) == Counter(
        (row[0], len(split_words(row[1])))
        for row in [*records, bilingual_record, *EDGE_CASE_TEXTS]
    )
    posteriors = {doc_id: probs for doc_id, _, probs in predictions}
    assert posteriors[900] == posteriors[901] == pytest.approx([0.75, 0.25])
    assert posteriors[3][1] > 0.99 and 0.1 < posteriors[500][0] < 0.9

    rates_df = mixing.fit_rates(
        memberships, {"big": 1, "small": 1}, total_tokens=12_000
    )
    resampled_df = mixing.apply_rates(docs_df, rates_df)
    assert (
        resampled_df.columns == docs_df.columns
        and "Python" not in get_physical_plan(resampled_df)
    )
    expected_counts = rows(
        rates_df.where("n_copies > 0").groupBy("key.doc_id").sum("n_copies")
    )
    assert rows(resampled_df.groupBy("doc_id").count()) == expected_counts
    assert resampled_df.where("lang = 'small'").count() == pytest.approx(150, abs=5)


def test_classifies_unlabelled_documents_and_rebalances_languages(spark, standard):
    rates_df = queries.mixing_rates(spark, standard)
    labels = dict(stored(standard, "labels", "doc_id", "quality"))
    true_langs = dict(stored(standard, "documents", "doc_id", "lang"))
    predictions = rows(rates_df.select("doc_id", "domain"))
    assert (
        np.mean(
            [
                true_langs[doc_id] == lang
                for doc_id, lang in predictions
                if doc_id not in labels
            ]
        )
        > 0.93
    )
    original_totals = totals(rates_df.selectExpr("*", "1 AS once"), "once")
    target_totals = (
        original_totals**0.7 / (original_totals**0.7).sum() * original_totals.sum()
    )
    assert totals(rates_df) == pytest.approx(target_totals, rel=1e-3)
