"""Evaluate documents against heuristic quality rules, and block hosts with high failure rates."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm import arrays
from postpulse.llm.arrays import Ragged
from postpulse.llm.documents import checkpoint_frame
from postpulse.runtime import broadcast_if_small, ship_package

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 3
# Bounds on the prior strength, as an effective number of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e6


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates: its mean and effective sample size in documents."""

    mean: float
    strength: float


def default_rules() -> dict[str, Column]:
    """Return failure conditions over ``METRIC_COLUMNS``, keyed by rule name."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = map(
        F.col, METRIC_COLUMNS
    )
    return {
        "short": n_words < 50,
        "repetitive": 2 * n_repeat_words > n_words,
        "symbols": 10 * n_symbols > n_words,
        "word_length": ~word_chars.between(2 * n_words, 15 * n_words),
        "repeated_lines": 10 * n_dup_lines > n_words,
    }


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without ``www.``, or null if it has none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def evaluate_quality_by_host(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, Column] | None = None,
    min_relative_pass_rate: float = 0.5,
) -> DataFrame:
    """Flag each row as ``kept`` if it fails no rule and its host is not blocked.

    Each host's failure rate is shrunk towards a beta prior fitted to all hosts, so a few bad pages
    do not block a small host. A host is blocked if its smoothed pass rate is below
    ``min_relative_pass_rate`` times the prior mean pass rate.

    Also returns ``doc_id``, the metrics from :func:`measure_texts`, ``failed_rules``, ``host``,
    ``host_failure_rate`` and ``host_blocked``. A null text has zero words. Rows without a host are
    evaluated on the rules alone. Duplicate rows are counted separately.
    """
    ship_package(docs.sparkSession)
    metrics_udf = arrays.make_text_udf(
        measure_texts, ", ".join(f"{name} BIGINT" for name in METRIC_COLUMNS)
    )
    failures = (
        F.when(condition, name)
        for name, condition in (rules or default_rules()).items()
    )
    doc_metrics = checkpoint_frame(
        docs.select("doc_id", metrics_udf("text"), host)
        .toDF("doc_id", "measures", "host")
        .select("doc_id", "measures.*", "host")
        .withColumn("failed_rules", F.array_compact(F.array(*failures)))
    )
    has_failures = F.array_size("failed_rules") > 0
    host_counts = checkpoint_frame(
        doc_metrics.dropna(subset="host")
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.count_if(has_failures).alias("n_failed"))
    )
    prior = fit_beta_prior(host_counts)
    failure_rate = (F.col("n_failed") + prior.mean * prior.strength) / (
        F.col("n") + prior.strength
    )
    host_status = host_counts.select(
        "host",
        failure_rate.alias("host_failure_rate"),
        (1 - failure_rate < min_relative_pass_rate * (1 - prior.mean)).alias(
            "host_blocked"
        ),
    )
    return (
        doc_metrics.join(broadcast_if_small(host_status), "host", "left")
        .fillna({"host_blocked": False})
        .select("doc_id", *METRIC_COLUMNS, "failed_rules", *host_status.columns)
        .withColumn("kept", ~has_failures & ~F.col("host_blocked"))
    )


def fit_beta_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior by the method of moments, given ``n`` and ``n_failed`` for each host.

    The expected sampling variance is subtracted first. Hosts are weighted equally, so a very
    large one does not dominate the prior.
    """
    rate = F.col("n_failed") / F.col("n")
    mean, variance, mean_inv_n = host_counts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n"))
    ).first()
    if not variance or mean_inv_n == 1:
        return BetaPrior(mean or 0.0, _MAX_STRENGTH)
    correlation = (variance / (mean * (1 - mean)) - mean_inv_n) / (1 - mean_inv_n)
    strength = 1 / correlation - 1 if correlation > 0 else _MAX_STRENGTH
    return BetaPrior(mean, min(max(strength, _MIN_STRENGTH), _MAX_STRENGTH))


def measure_texts(texts: pa.Array) -> pa.Array:
    """Compute case-sensitive counts for each text:

    - ``n_words`` and ``word_chars``: words and the code points in them;
    - ``n_symbols``: characters among ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in any three-word shingle that occurs more than once in the text.
    """
    text_bytes = arrays.texts_to_bytes(texts)
    is_word_byte = arrays.is_non_whitespace(text_bytes.values)
    word_starts, word_ends = arrays.find_runs(text_bytes, is_word_byte)
    word_hashes = arrays.hash_spans(text_bytes, word_starts, word_ends)
    line_starts, line_ends = arrays.find_runs(
        text_bytes, text_bytes.values != ord("\n")
    )
    has_word = np.searchsorted(word_starts, line_ends) > np.searchsorted(
        word_starts, line_starts
    )
    line_hashes = arrays.hash_spans(
        text_bytes, line_starts[has_word], line_ends[has_word]
    )
    is_continuation_byte = text_bytes.values & 0xC0 == 0x80
    return arrays.to_struct_array(
        n_words=word_hashes.sizes,
        word_chars=text_bytes.sizes
        - text_bytes.count(~is_word_byte | is_continuation_byte),
        n_symbols=text_bytes.count(_IS_SYMBOL[text_bytes.values]),
        n_dup_lines=line_hashes.sizes - line_hashes.distinct().sizes,
        n_repeat_words=word_hashes.count(_in_repeated_window(word_hashes)),
    )


def _in_repeated_window(word_hashes: Ragged) -> np.ndarray:
    starts = np.flatnonzero(arrays.count_remaining_words(word_hashes) >= _REPEAT_WINDOW)
    shingle_keys = arrays.shingles(
        word_hashes, _REPEAT_WINDOW
    ).values + word_hashes.owners.view(np.uint64)
    _, inverse, counts = np.unique(
        shingle_keys[starts], return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(word_hashes.values), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(_REPEAT_WINDOW)] = True
    return is_repeated
