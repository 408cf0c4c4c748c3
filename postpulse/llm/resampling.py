"""Select documents that resemble a target corpus using importance resampling.

Based on Xie et al. (2023), "Data Selection for Language Models via Importance Resampling".
N-gram counting and scoring run within each partition, so texts are never shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm import arrays
from postpulse.llm.arrays import Ragged
from postpulse.llm.documents import document_key, checkpoint_frame, uniform
from postpulse.operators.ordering import running_sums
from postpulse.runtime import ship_package

N_BUCKETS = 2**20

# Log ratios are summed as integers, so that a text gets exactly the same weight in every pass.
_FIXED_POINT = 2**24
_PRIOR_COUNT = 400
# Maximum fraction of positive examples that a threshold may reject. This matters when the weights
# separate the classes poorly, such as on a corpus with no low-quality text.
_MAX_GOOD_REJECTED = 0.02
# 0 for whitespace, 1 for alphanumeric and non-ASCII bytes, 2 for punctuation.
_BYTE_KINDS = np.uint8(
    [1 if byte > 127 or chr(byte).isalnum() else 2 for byte in range(256)]
)
_BYTE_KINDS[list(b" \t\n\v\f\r")] = 0


class Sample(NamedTuple):
    """Column expressions over ``doc_id`` and ``text``, for use in a select or filter."""

    log_weight: Column
    priority: Column
    kept: Column


def fit_log_ratios(
    target_docs: DataFrame, raw_docs: DataFrame, prior_count: float = _PRIOR_COUNT
) -> np.ndarray:
    """Return log(target probability / raw probability) for each n-gram hash bucket.

    Each corpus is modelled as a bag of unigrams and bigrams. Both models are smoothed equally
    towards the uniform distribution, by the equivalent of ``prior_count`` raw n-grams per bucket,
    which limits the penalty for a rare n-gram that is missing from the target by chance. Returns
    all zeros if either corpus is empty.
    """
    return _log_ratios(
        _count_buckets(target_docs), _count_buckets(raw_docs), prior_count
    )


def fit_with_threshold(
    positives: DataFrame,
    negatives: DataFrame,
    raw_docs: DataFrame,
    prior_count: float = _PRIOR_COUNT,
) -> tuple[np.ndarray, float]:
    """Fit the log ratios of ``positives`` to ``raw_docs``, and a decision threshold.

    The threshold is the mean log ratio that separates ``positives`` from ``negatives``. It is
    refitted for each corpus, because frequent content in ``raw_docs`` shifts the ratios of all
    other texts. Examples are split into two folds, each scored by a model of the other fold's
    positives, and one score per example is collected. The returned ratios use both folds.
    """
    in_fold1 = F.xxhash64("text") % 2 == 0
    fold1_counts, fold2_counts = (
        _count_buckets(positives.where(in_fold)) for in_fold in (in_fold1, ~in_fold1)
    )
    raw_counts = _count_buckets(raw_docs)
    examples = positives.select("text", F.lit(True).alias("good"))
    examples = examples.union(negatives.select("text", F.lit(False)))

    def score_fold(in_fold: Column, train_counts: np.ndarray) -> DataFrame:
        weights = _importance_weights(
            raw_docs, _log_ratios(train_counts, raw_counts, prior_count)
        )
        mean_log_ratio = F.try_divide(weights["log_weight"], weights["n_ngrams"])
        return examples.where(in_fold).select(mean_log_ratio.alias("mean"), "good")

    scored = (
        score_fold(in_fold1, fold2_counts)
        .union(score_fold(~in_fold1, fold1_counts))
        .toArrow()
        .drop_null()
    )
    threshold = _find_best_threshold(
        scored["mean"].to_numpy(), scored["good"].to_numpy()
    )
    return _log_ratios(fold1_counts + fold2_counts, raw_counts, prior_count), threshold


def gumbel_top_k(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int | None = None,
    cut: float = 0.0,
    seed: int = 0,
) -> Sample:
    """Sample ``k`` rows without replacement, in proportion to their importance weights.

    Each weight is normalized by that of an equally long text whose mean log ratio is ``cut``.
    Priority is the log of this relative weight plus Gumbel noise, and the top ``k`` rows by
    priority are selected. By default ``k`` is the sum of the relative weights, each capped at 1,
    which estimates the number of rows that resemble the target corpus.

    A null or blank text has a null weight and is never kept. Rows with the same id and text tie,
    and are kept or dropped together.
    """
    weights = _importance_weights(docs, log_ratios)
    log_weight = weights["log_weight"]
    margin = log_weight - cut * weights["n_ngrams"]
    priority = margin - F.log(-F.log(uniform(seed, F.lit("gumbel"), document_key())))
    priority_counts = checkpoint_frame(
        docs.select(priority.alias("priority"), margin.alias("margin"))
        .groupBy("priority")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.exp(F.least("margin", F.lit(0)))).alias("alike"),
        )
    ).dropna()
    if k is None:
        k = priority_counts.agg(F.round(F.sum("alike"))).first()[0]
    ranked = running_sums(priority_counts, [F.desc("priority")], rank=F.col("n")).rows
    min_priority = (
        ranked.where(F.col("rank") - F.col("n") < k).agg(F.min("priority")).first()[0]
    )
    return Sample(
        log_weight, priority, F.coalesce(priority >= min_priority, F.lit(False))
    )


def hashed_ngrams(texts: pa.Array) -> Ragged:
    """Hash each text's unigrams and bigrams into buckets; punctuation is tokenized separately.

    A bigram is hashed by the difference of its token hashes. All immediately repeated words
    therefore share one bucket, so word repetition can be learned from few examples.
    """
    text_bytes = arrays.texts_to_bytes(texts)
    tokens = arrays.hash_spans(
        text_bytes, *arrays.find_runs(text_bytes, _BYTE_KINDS[text_bytes.values])
    )
    prev_hashes = np.roll(tokens.values, 1)
    prev_hashes[tokens.bounds[:-1][tokens.sizes > 0]] = 0
    hashes = np.stack(
        [tokens.values, arrays.mix(tokens.values - prev_hashes)], axis=1
    ).ravel()
    return Ragged(hashes & (N_BUCKETS - 1), 2 * tokens.bounds).signed()


def _count_buckets(docs: DataFrame) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(N_BUCKETS, np.int64)
        for batch in batches:
            for row_slice in arrays.iter_slices(batch["text"]):
                np.add.at(counts, hashed_ngrams(batch["text"][row_slice]).values, 1)
        return counts

    ship_package(docs.sparkSession)
    return arrays.sum_over_partitions(docs.select("text"), count_ngrams, N_BUCKETS)


def _log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, prior_count: float
) -> np.ndarray:
    if not (target_counts.any() and raw_counts.any()):
        return np.zeros(N_BUCKETS)
    scaled_counts = target_counts * (raw_counts.sum() / target_counts.sum())
    return np.log((scaled_counts + prior_count) / (raw_counts + prior_count))


def _find_best_threshold(scores: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the lowest threshold with the fewest errors, subject to ``_MAX_GOOD_REJECTED``.

    Candidates are the minimum score and the midpoints between consecutive distinct scores.
    """
    pos_scores = np.sort(scores[is_positive])
    neg_scores = np.sort(scores[~is_positive])
    unique_scores = np.unique(scores)
    if not len(pos_scores):
        return 0.0
    thresholds = np.append(
        unique_scores[0], (unique_scores[:-1] + unique_scores[1:]) / 2
    )
    false_neg = np.searchsorted(pos_scores, thresholds)
    false_pos = len(neg_scores) - np.searchsorted(neg_scores, thresholds)
    errors = np.where(
        false_neg <= _MAX_GOOD_REJECTED * len(pos_scores), false_neg + false_pos, np.inf
    )
    return float(thresholds[errors.argmin()])


def _importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> Column:
    ship_package(docs.sparkSession)
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(
        np.rint(log_ratios * _FIXED_POINT).astype(np.int64)
    )

    def compute_weights(texts: pa.Array) -> pa.Array:
        buckets = hashed_ngrams(texts)
        sums = Ragged(broadcast_ratios.value[buckets.values], buckets.bounds).sums()
        log_weight = pa.array(sums / _FIXED_POINT, mask=buckets.sizes == 0)
        return arrays.to_struct_array(log_weight=log_weight, n_ngrams=buckets.sizes)

    return arrays.make_text_udf(compute_weights, "log_weight DOUBLE, n_ngrams BIGINT")(
        "text"
    )
