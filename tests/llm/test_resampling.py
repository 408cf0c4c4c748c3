"""Tests for importance resampling: weights, sampling and accuracy on held-out labels."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from postpulse.llm import queries
from postpulse.llm.documents import read_corpus_table
from postpulse.llm.resampling import N_BUCKETS, fit_log_ratios, gumbel_top_k
from tests.llm.support import EDGE_CASE_TEXTS, documents, stored, split_words
from tests.support import assert_rows, rows, get_data_dir


def ngrams(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    bigrams = zip([None, *tokens[:-1]], tokens, strict=True)
    return [*tokens, *("<doubled>" if a == b else (a, b) for a, b in bigrams)]


def test_weights_match_target_to_raw_likelihood_ratio(spark):
    target = ["the cat sat.", "the dog sat, été"]
    raw = [*target, "buy buy now!!", "the the cat"]
    target_counts, raw_counts = (
        Counter(g for t in texts for g in ngrams(t)) for texts in (target, raw)
    )
    scale = raw_counts.total() / target_counts.total()
    expected = [
        sum(
            math.log((target_counts[g] * scale + 1) / (raw_counts[g] + 1))
            for g in ngrams(text)
        )
        for text in raw
    ]
    docs = documents(spark, enumerate(raw))
    sample = gumbel_top_k(
        docs, fit_log_ratios(documents(spark, enumerate(target)), docs, 1)
    )
    assert [
        w for _, w in rows(docs.select("doc_id", sample.log_weight))
    ] == pytest.approx(expected)


def test_sample_distribution_matches_weights(spark):
    docs = documents(spark, [(i, "ab"[i % 2]) for i in range(20_000)], clashing=False)
    target = documents(spark, enumerate("aaab"))
    sample = gumbel_top_k(docs, fit_log_ratios(target, docs, 1e-6), k=1000)
    ranked_rows = rows(docs.select(sample.priority, sample.kept, "text"))
    assert [kept for _, kept, _ in ranked_rows] == [False] * 19_000 + [True] * 1000
    # A single-word text has two n-grams, so the weight ratio is 3^2 to 1.
    assert sum(text == "a" for _, _, text in ranked_rows[-1000:]) == pytest.approx(
        896, abs=35
    )


def test_rows_without_words_are_never_sampled(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert not fit_log_ratios(docs.limit(0), docs).any()
    sampled_df = docs.where(gumbel_top_k(docs, np.zeros(N_BUCKETS)).kept)
    assert_rows(
        sampled_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_TEXTS if split_words(row[1])],
    )


def test_predicts_held_out_labels(spark, tmp_path):
    data_dir = get_data_dir("sf0.1")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    labels = read_corpus_table(spark, data_dir, "labels")
    labels.where("doc_id % 3 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    kept_by_id = dict(
        rows(queries.quality_verdicts(spark, str(tmp_path)).select("doc_id", "kept"))
    )
    held_out = [
        row
        for row in stored(data_dir, "labels", "doc_id", "quality")
        if row[0] % 3 == 0
    ]
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, is_good in held_out if is_good]) > 0.98
    )
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, is_good in held_out if not is_good])
        < 0.1
    )


@pytest.mark.parametrize(
    "mix", ["clean", "short junk copies", "long junk copies", "good copies"]
)
def test_sample_size_depends_on_input_not_label_distribution(
    spark, standard, tmp_path, mix
):
    (tmp_path / "documents.parquet").symlink_to(f"{standard}/documents.parquet")
    labels = read_corpus_table(spark, standard, "labels")
    labels.where("doc_id % 3 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    texts = dict(stored(standard, "documents", "doc_id", "text"))
    quality = dict(stored(standard, "labels", "doc_id", "quality"))
    held_out = sorted(
        (doc_id for doc_id in quality if doc_id % 3 == 0),
        key=lambda doc_id: len(texts[doc_id]),
    )
    good_ids, bad_ids = (
        [doc_id for doc_id in held_out if quality[doc_id] == label] for label in (1, 0)
    )
    duplicate_ids = range(10_000, 10_000 + len(texts) // 2)
    source_ids = {
        "short junk copies": bad_ids[0],
        "long junk copies": bad_ids[-1],
        "good copies": good_ids[50],
    }
    if mix == "clean":
        texts = {doc_id: text for doc_id, text in texts.items() if quality.get(doc_id)}
    else:
        texts |= dict.fromkeys(duplicate_ids, texts[source_ids[mix]])

    docs = documents(spark, texts.items())
    sampled_df = docs.where(queries.quality_sample(docs, str(tmp_path)).kept)
    sampled_ids = [doc_id for (doc_id,) in rows(sampled_df.select("doc_id"))]
    good_rate, bad_rate, duplicate_rate = (
        np.isin(ids, sampled_ids).mean() for ids in (good_ids, bad_ids, duplicate_ids)
    )
    assert good_rate > 0.98
    assert bad_rate < 0.1
    assert "junk" not in mix or duplicate_rate < 0.01
