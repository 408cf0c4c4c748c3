"""Tests for quality metrics against a Python reference, and verdicts on synthetic hosts."""

from collections import Counter

import numpy as np
import pytest

from postpulse.llm import queries
from postpulse.llm.quality_rules import (
    METRIC_COLUMNS,
    fit_beta_prior,
    extract_host,
    evaluate_quality_by_host,
)
from postpulse.runtime import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    split_words,
)
from tests.support import assert_rows, rows


def compute_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_python_reference(spark, standard, tmp_path):
    words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        words,
        words[1:],
        ["a"] * 25 + words[:25],
        ["a"] * 26 + words[:25],
    ]
    texts = [*stored(standard, "documents", "doc_id", "text"), *EDGE_CASE_TEXTS]
    texts += enumerate(map(" ".join, boundary_cases))
    texts += enumerate(["a a a", "x\n\n\nx\nx \n \n \nX", "a b c A b c <é>"])
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    verdicts = queries.host_quality_verdicts(spark, str(tmp_path))
    assert_rows(
        verdicts.select("doc_id", *METRIC_COLUMNS, "base_failed"),
        [compute_quality_metrics(*row) for row in texts],
    )
    assert verdicts.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_verdicts_agree_with_quality_labels(spark, standard):
    verdicts = queries.host_quality_verdicts(spark, standard).where("NOT base_failed")
    kept_by_id = dict(rows(verdicts.select("doc_id", "kept")))
    labels = stored(standard, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, kept_by_id[doc_id]) for doc_id, label in labels if doc_id in kept_by_id
    )
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]


def test_host_is_blocked_only_with_sufficient_evidence(spark):
    host_counts = {f"fine{i}": (4 + i % 9, 60) for i in range(40)}
    host_counts |= {
        "farm": (90, 100),
        "tiny": (2, 3),
        "huge": (150, 1500),
        None: (90, 100),
    }
    good_text = generate_text(0)
    texts = [
        (
            i,
            "too short" if i < n_failed else good_text,
            None,
            host and f"https://WWW.{host}.test/{i}",
        )
        for host, (n_failed, n) in host_counts.items()
        for i in range(n)
    ]
    verdicts = evaluate_quality_by_host(documents(spark, texts), extract_host("source"))
    passing_df = verdicts.where("size(failed_rules) = 0").select(
        "host", "kept", "host_failure_rate"
    )
    hosts = {host: (kept, rate) for host, kept, rate in rows(passing_df.distinct())}
    assert [host for host, (kept, _) in hosts.items() if not kept] == ["farm.test"]
    assert hosts["tiny.test"][1] < 0.4 and hosts["farm.test"][1] > 0.8
    assert hosts["huge.test"][1] == pytest.approx(0.1, abs=0.001)
    assert hosts[None] == (True, None)


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 30, 20_000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts = create_local_dataframe(
        spark, zip(doc_counts, failure_counts, strict=True), "n BIGINT, n_failed BIGINT"
    )
    assert fit_beta_prior(hosts) == pytest.approx((0.2, 10), rel=0.07)
