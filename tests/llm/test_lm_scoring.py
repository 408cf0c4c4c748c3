"""Test the attention model against a reference, and attention and unigram scoring on a corpus."""

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from postpulse.llm import lm_scoring, queries, unigram
from postpulse.llm.arrays import Ragged
from postpulse.llm.attention import (
    Model,
    ModelConfig,
    Trainer,
    Windows,
    accumulate_gradients,
    prepare_weights,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    stored,
    split_words,
)
from tests.support import assert_rows, rows

MODEL_SHAPE = ModelConfig(window=5, overlap=2, width=4, n_classes=3, n_embeddings=7)
END = 8


@pytest.fixture
def model():
    untrained_model = Model.untrained(
        MODEL_SHAPE, np.arange(END + 1), list("abcdefghi")
    )
    return untrained_model._replace(
        parameters=np.random.default_rng(0).normal(0, 0.7, MODEL_SHAPE.n_parameters)
    )


def as_ragged(sequences):
    return Ragged.of_sizes(np.concatenate(sequences), np.array([*map(len, sequences)]))


def compute_next_token_probs(model, context):
    """Compute next-token probabilities for a single position, without masking or batching."""
    weights = model.shape.matrices(model.parameters)
    embeddings = weights["embedding"][model.embedding_of[context]]
    query = embeddings[-1] @ weights["query_key"] / model.shape.width
    scores = embeddings @ query + weights["distance"][0, : len(embeddings)][::-1]
    attention_output = np.exp2(scores) / np.exp2(scores).sum() @ embeddings
    exp_logits = np.exp2(
        (attention_output @ weights["value"] + embeddings[-1]) @ weights["output"]
    )
    return (exp_logits / exp_logits.sum())[model.class_of] * np.exp(model.log_share)


def test_overlapping_windows_score_each_token_once(model):
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(END, size=length), END] for length in (*range(13), 4000)
    ]
    expected = []
    for sequence in sequences:
        for pos, token in enumerate(sequence):
            window_start = max(pos - MODEL_SHAPE.overlap, 0) // 3 * 3
            probs = compute_next_token_probs(
                model, [END, *sequence[:pos]][window_start:]
            )
            assert probs.sum() == pytest.approx(1)
            expected.append(math.log(probs[token]))
    assert model.log_probabilities(as_ragged(sequences)) == pytest.approx(expected)


def test_gradient_matches_finite_differences(model):
    ids = as_ragged([[1, 5, 5, 7, 0, 2, 6, END], [3, END]])
    gradient = np.zeros(MODEL_SHAPE.n_parameters)
    for batch in model.batches(
        ids, Windows.over(ids, MODEL_SHAPE.window, MODEL_SHAPE.overlap)
    ):
        accumulate_gradients(
            MODEL_SHAPE.matrices(gradient),
            prepare_weights(MODEL_SHAPE.matrices(model.parameters)),
            *batch,
        )

    def compute_loss(delta):
        perturbed_model = model._replace(parameters=model.parameters + delta)
        return -perturbed_model.log_probabilities(ids).sum() / math.log(2)

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_attention_learns_to_copy_token_three_positions_back():
    tokens = np.random.default_rng(2).integers(4, size=60_000)
    ids = as_ragged([[token, 4, 5, token, 6] for token in tokens])
    config = ModelConfig(window=5, overlap=0, n_classes=32, n_embeddings=40)
    trainer = Trainer(
        Model.untrained(config, np.bincount(ids.values), list("abcdefg")), 0.02
    )
    for _ in range(3):
        trainer.learn(ids)
    probs = np.exp(trainer.model.log_probabilities(ids.rows(0, 100))).reshape(-1, 5)
    assert (
        probs[:, 0].mean() == pytest.approx(0.25, abs=0.03) and probs[:, 3].min() > 0.9
    )


def test_model_conditions_on_every_token_in_large_vocabulary():
    rng = np.random.default_rng(3)
    n_words = 6000
    next_tokens = n_words + rng.integers(2, size=n_words)
    words = rng.permutation(np.tile(np.arange(n_words), 20))
    ids = as_ragged([[word, next_tokens[word], n_words + 2] for word in words])
    vocabulary = [*(f"b{i}" for i in range(n_words)), "a", "c", "d"]
    untrained_model = Model.untrained(
        ModelConfig(window=3, overlap=0), np.bincount(ids.values), vocabulary
    )
    trainer = Trainer(untrained_model, 0.02)
    for _ in range(3):
        trainer.learn(ids)
    probs = np.exp(trainer.model.log_probabilities(ids)).reshape(-1, 3)
    assert (probs[:, 1] > 0.7).mean() > 0.99


def baseline(records, training_records):
    def tokenize(text):
        return [*split_words(ascii_lower(text)), None]

    counts = Counter(token for _, text in training_records for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in records:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), np.count_nonzero(
            token_counts
        ), counts.total(), score


@pytest.mark.parametrize(
    ("max_broadcast_words", "n_training"), [(0, 12), (50, 12), (50, 0)]
)
def test_unigram_scores_are_independent_of_broadcast_limit(
    spark, max_broadcast_words, n_training
):
    records = [
        (1, generate_text(1, 500).upper()),
        (2, generate_text(2, letters="xyz")),
        *EDGE_CASE_TEXTS,
    ][::-1]
    docs_df = documents(spark, records)
    training_df = documents(spark, records[:n_training])
    scored_df = unigram.score_words(docs_df, training_df, max_broadcast_words)
    assert_rows(
        scored_df.select("key.doc_id", "*").drop("key"),
        baseline(records, records[:n_training]),
    )


def is_held_out(doc_id):
    return doc_id is None or crc32(str(doc_id).encode()) % 10 == 0


def test_scores_corpus_with_edge_cases(spark, standard, tmp_path):
    records = stored(standard, "documents", "doc_id", "text")
    probes = [
        text for doc_id, text in records if is_held_out(doc_id) and len(text) > 500
    ][:30]
    probe_ids = [doc_id for doc_id in range(10_000, 11_000) if is_held_out(doc_id)][:60]
    records += [
        *zip(probe_ids, [*probes, *(text[::-1] for text in probes)], strict=True),
        *EDGE_CASE_TEXTS,
    ]
    documents(spark, records).write.parquet(str(tmp_path / "documents.parquet"))

    scores = queries.language_model_scores(spark, str(tmp_path)).toArrow()
    expected = baseline(records, [row for row in records if not is_held_out(row[0])])
    assert_rows(
        scores.select(
            ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "held_out"]
        ),
        [(*row, is_held_out(row[0])) for row in expected],
    )
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())
    perplexity = dict(rows(scores.select(["doc_id", "perplexity"])))
    original_ppl, reversed_ppl = np.reshape(
        [perplexity[doc_id] for doc_id in probe_ids], (2, -1)
    )
    assert (original_ppl < reversed_ppl).all()


def test_model_outperforms_subword_unigram_on_held_out_texts(spark, standard):
    docs_df = documents(spark, stored(standard, "documents", "doc_id", "text"))
    encoded = lm_scoring.encode_documents(docs_df)
    training, held_out = (
        encoded.where(f"key.doc_id % 7 {op} 0") for op in "> =".split()
    )
    training_tokens, held_out_tokens = (
        np.frombuffer(b"".join(row.ids for row in split.rows.collect()), np.uint16)
        for split in (training, held_out)
    )
    counts = np.bincount(training_tokens, minlength=len(encoded.spellings)) + 0.1
    scored_df = lm_scoring.score(held_out, lm_scoring.train(training))
    n_subwords, score = scored_df.groupBy().sum("n_subwords", "score").first()
    assert n_subwords == len(held_out_tokens)
    assert score > 0.9 * np.log10(counts / counts.sum())[held_out_tokens].sum()
