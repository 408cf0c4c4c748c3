"""A word-unigram baseline for language-model scores, built from full corpus counts.

Words are represented as 64-bit hashes. Counts for the most frequent words are broadcast to avoid
join skew on hot keys. All other counts are looked up with a shuffle join.
"""

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm import arrays
from postpulse.llm.arrays import Ragged
from postpulse.llm.documents import select_with_key, checkpoint_frame
from postpulse.runtime import ship_package

PSEUDO_COUNT = 0.1

_SLICES_PER_COUNT = 64


def score_words(
    docs: DataFrame, train_docs: DataFrame, max_broadcast_words: int = 2**20
) -> DataFrame:
    """Score each row of ``docs`` using token counts from ``train_docs``.

    Tokens are the ASCII-lowercased words plus an end-of-text token; a null text has only the
    end-of-text token. A token with count c has probability (c + 0.1) / (N + 0.1 (V + 1)), where N
    is the number of training tokens and V is the vocabulary size. Rows are not deduplicated.

    Returns ``key``, ``n_tokens``, ``n_known`` (tokens with c > 0), ``train_tokens`` (N) and
    ``base_score``, the sum of the log10 probabilities.
    """
    ship_package(docs.sparkSession)
    partial_counts = train_docs.select("text").mapInArrow(
        _count_words, "word BIGINT, n BIGINT"
    )
    counts = checkpoint_frame(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    bucket_stats = (
        counts.groupBy(_frequency_bucket()).agg(F.count("*"), F.sum("n")).collect()
    )
    n_end_tokens = train_docs.count()
    n_tokens = n_end_tokens + sum(occurrences for _, _, occurrences in bucket_stats)
    vocab_size = min(n_end_tokens, 1) + sum(n_words for _, n_words, _ in bucket_stats)

    is_common = _frequency_bucket().isin(
        _select_common_buckets(bucket_stats, max_broadcast_words)
    )
    common_scores = checkpoint_frame(
        select_with_key(docs, "text")
        .select(
            "key", _common_word_scorer(counts.where(is_common))("text").alias("common")
        )
        .select("key", "common.*", F.monotonically_increasing_id().alias("row_no"))
    )
    rare_scores = (
        common_scores.select("row_no", F.explode("others").alias("word"))
        .join(counts.where(~is_common), "word")
        .groupBy("row_no")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + PSEUDO_COUNT)).alias("rare"),
        )
    )
    n_known_words = F.col("n_common") + F.col("n_rare")
    log_counts = (
        F.col("common")
        + F.col("rare")
        + (F.col("n_words") - n_known_words) * math.log10(PSEUDO_COUNT)
        + math.log10(n_end_tokens + PSEUDO_COUNT)
    )
    log_total = math.log10(n_tokens + PSEUDO_COUNT * (vocab_size + 1))
    return (
        common_scores.join(rare_scores, "row_no", "left")
        .fillna({"n_rare": 0, "rare": 0.0})
        .select(
            "key",
            (F.col("n_words") + 1).alias("n_tokens"),
            (n_known_words + min(n_end_tokens, 1)).alias("n_known"),
            F.lit(n_tokens).cast("long").alias("train_tokens"),
            (log_counts - (F.col("n_words") + 1) * log_total).alias("base_score"),
        )
    )


def _frequency_bucket() -> Column:
    """Return the frequency bucket of count ``n``, defined as its bit length."""
    return F.length(F.bin("n"))


def _select_common_buckets(bucket_stats: list, max_words: int) -> list[int]:
    """Select the highest buckets totalling at most ``max_words`` words, excluding singletons."""
    selected = []
    for bucket, n_words, _ in sorted(bucket_stats, reverse=True):
        max_words -= n_words
        if max_words >= 0 and bucket > 1:
            selected.append(bucket)
    return selected


def _words(texts: pa.Array) -> Ragged:
    return arrays.hash_words(arrays.texts_to_bytes(pc.ascii_lower(texts))).signed()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        batch["text"][part]
        for batch in batches
        for part in arrays.iter_slices(batch["text"])
    )
    while hashes := [
        _words(texts).values for texts in islice(parts, _SLICES_PER_COUNT)
    ]:
        words, counts = np.unique(np.concatenate(hashes), return_counts=True)
        yield pa.record_batch({"word": words, "n": counts})


def _common_word_scorer(counts: DataFrame) -> Callable[[str], Column]:
    """Build a UDF that sums broadcast log counts and returns unmatched words as ``others``."""
    table = counts.toArrow()
    log_counts = counts.sparkSession.sparkContext.broadcast(
        pd.Series(
            np.log10(table["n"].to_numpy() + PSEUDO_COUNT), table["word"].to_numpy()
        )
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        indices = log_counts.value.index.get_indexer(words.values)
        matched = Ragged(indices, words.bounds).keep(indices >= 0)
        sums = np.bincount(
            matched.owners, log_counts.value.to_numpy()[matched.values], len(texts)
        )
        return arrays.to_struct_array(
            n_words=words.sizes,
            n_common=matched.sizes,
            common=sums.astype(np.float64),
            others=words.keep(indices < 0).to_arrow(),
        )

    return arrays.make_text_udf(
        score_texts,
        "n_words BIGINT, n_common BIGINT, common DOUBLE, others ARRAY<BIGINT>",
    )
