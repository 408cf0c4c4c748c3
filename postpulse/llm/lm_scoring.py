"""Score documents with a self-attention language model trained on the corpus itself.

Call :func:`encode_documents` once and pass the result to :func:`train` and :func:`score`.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm import arrays
from postpulse.llm.arrays import Ragged
from postpulse.llm.attention import Model, ModelConfig, Trainer
from postpulse.llm.documents import select_with_key, checkpoint_frame, uniform
from postpulse.llm.subwords import (
    ENCODER_SLICE_BYTES,
    default_tokenizer_file,
    load_encoder,
)
from postpulse.runtime import ship_package

# Maps the cumulative fraction of documents at the end of each round to that round's learning rate.
# Per-task models are averaged after each round. They diverge fastest early, so rounds start short.
LEARNING_RATE_SCHEDULE = {0.03: 0.04, 0.15: 0.03, 0.45: 0.02, 1.0: 0.008}


class Encoded(NamedTuple):
    """Tokenized corpus. ``rows`` holds ``key`` and token ``ids``, which index ``spellings``."""

    rows: DataFrame
    spellings: list[str]

    def where(self, condition: Column) -> "Encoded":
        return self._replace(rows=self.rows.where(condition))


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> Encoded:
    """Tokenize each row into subword ids, lowercasing ASCII and appending an EOS token.

    The default vocabulary is multilingual. Null text is treated as empty and encodes to just
    the EOS token.
    """
    ship_package(docs.sparkSession)
    tokenizer_file = tokenizer_file or default_tokenizer_file(
        "byte_bpe_multi_50k.tiktoken"
    )
    vocab = [*load_encoder(tokenizer_file).tokens, ""]
    vocab_size = len(vocab)

    def encode(texts: pa.Array) -> pa.Array:
        ids = load_encoder(tokenizer_file).encode(pc.ascii_lower(texts))
        return (
            Ragged(ids.values.astype(_id_dtype(vocab_size)), ids.bounds)
            .append(vocab_size - 1)
            .to_binary()
        )

    ids = arrays.make_text_udf(encode, "BINARY", ENCODER_SLICE_BYTES)("text")
    return Encoded(
        checkpoint_frame(select_with_key(docs, "text").select("key", ids.alias("ids"))),
        vocab,
    )


def train(corpus: Encoded, config: ModelConfig | None = None, epochs: int = 1) -> Model:
    """Train a language model with local SGD, visiting every token once per epoch.

    Each task trains a copy of the model on its partition, and the copies are averaged, weighted by
    token count. An empty corpus yields a uniform distribution over the vocabulary.
    """
    vocab_size = len(corpus.spellings)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        chunks = (
            batch["ids"][span]
            for batch in batches
            for span in arrays.iter_slices(batch["ids"])
        )
        counts = (
            np.bincount(_decode(chunk, vocab_size).values, minlength=vocab_size)
            for chunk in chunks
        )
        return sum(counts, np.zeros(vocab_size))

    token_counts = arrays.sum_over_partitions(
        corpus.rows.select("ids"), count_tokens, vocab_size
    )
    model = Model.untrained(config or ModelConfig(), token_counts, corpus.spellings)
    for epoch in range(epochs):
        random_value = uniform(epoch, F.lit("training"), "key")
        for start, end in pairwise([0, *LEARNING_RATE_SCHEDULE]):
            round_df = corpus.rows.where((start <= random_value) & (random_value < end))
            model = _train_round(
                model, round_df.select("ids"), LEARNING_RATE_SCHEDULE[end] / (epoch + 1)
            )
    return model


def _train_round(model: Model, df: DataFrame, learning_rate: float) -> Model:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        trainer = Trainer(model, learning_rate)
        n_tokens = 0
        for batch in batches:
            ids = _decode(batch["ids"], len(model.class_of))
            trainer.learn(ids)
            n_tokens += len(ids.values)
        # Return deltas: embeddings this task never read are then zero, and zeros are not shuffled.
        return n_tokens * np.append(trainer.model.parameters - model.parameters, 1.0)

    sums = arrays.sum_over_partitions(df, train_partition, len(model.parameters) + 1)
    if sums[-1] == 0:
        return model
    return model._replace(
        parameters=(model.parameters + sums[:-1] / sums[-1]).astype(np.float32)
    )


def score(corpus: Encoded, model: Model) -> DataFrame:
    """Return ``key``, ``n_subwords``, ``score`` (log10 probability) and ``perplexity`` per row.

    Overlapping windows handle texts of any length, and each token is scored exactly once.
    """

    def score_texts(packed_ids: pa.Array) -> pa.Array:
        ids = _decode(packed_ids, len(model.class_of))
        doc_log_probs = np.add.reduceat(model.log_probabilities(ids), ids.bounds[:-1])
        return arrays.to_struct_array(
            n_subwords=ids.sizes, score=doc_log_probs / np.log(10)
        )

    score_struct = arrays.make_text_udf(score_texts, "n_subwords BIGINT, score DOUBLE")(
        "ids"
    )
    return (
        corpus.rows.select("key", score_struct.alias("scored"))
        .select("key", "scored.*")
        .withColumn(
            "perplexity", F.pow(F.lit(10), -F.col("score") / F.col("n_subwords"))
        )
    )


def _id_dtype(vocab_size: int) -> np.dtype:
    return np.min_scalar_type(vocab_size - 1)


def _decode(packed_ids: pa.Array, vocab_size: int) -> Ragged:
    data = arrays.texts_to_bytes(packed_ids)
    dtype = _id_dtype(vocab_size)
    return Ragged(data.values.view(dtype), data.bounds // dtype.itemsize)
