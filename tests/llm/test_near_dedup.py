"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from postpulse.llm import queries
from postpulse.llm.minhash import Banding, shingle_sets
from postpulse.llm.near_dedup import drop_near_duplicates, find_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    stored,
    split_words,
)
from tests.support import assert_rows


def brute_force_deduplicate(records, shingle_size, threshold):
    doc_shingles = []
    for _, text in records:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        doc_shingles.append(
            {hash(tuple(words[start : start + shingle_size])) for start in starts}
        )
    groups = [{i} for i in range(len(records))]
    eligible_indices = [
        i
        for i, (doc_id, _) in enumerate(records)
        if doc_shingles[i] and doc_id is not None
    ]
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    for a, b in combinations(
        sorted(eligible_indices, key=lambda i: len(doc_shingles[i])), 2
    ):
        if (
            len(doc_shingles[a]) * denominator >= len(doc_shingles[b]) * numerator
            and b not in groups[a]
        ):
            if (
                len(doc_shingles[a] & doc_shingles[b]) * denominator
                >= len(doc_shingles[a] | doc_shingles[b]) * numerator
            ):
                for member in (merged_group := groups[a] | groups[b]):
                    groups[member] = merged_group
    canonical_ids = [min(records[i][0] for i in group) for group in groups]
    return [
        (doc_id, len(shingles), canonical_id, doc_id == canonical_id)
        for (doc_id, _), shingles, canonical_id in zip(
            records, doc_shingles, canonical_ids, strict=True
        )
    ]


def make_word_sequence(start, stop, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def edited(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Build (doc_id, text) records for near-duplicate detection.

    Covers transitive chains, pairs at and just below the similarity threshold, loosely connected
    clusters, and documents that share a passage.
    """
    shared_passage = make_word_sequence(0, 70, "common")
    texts = [
        *(make_word_sequence(6 * step, 100 + 6 * step) for step in range(12)),
        *(
            make_word_sequence(0, 102, "at"),
            make_word_sequence(0, 87, "at"),
            make_word_sequence(0, 102, "no"),
            make_word_sequence(0, 86, "no"),
        ),
        *(
            edited(make_word_sequence(0, 100, "crowd"), 1 + seed % 5, seed)
            for seed in range(120)
        ),
        *(
            f"{shared_passage} {generate_text(seed // 2, 6 + seed // 2)} {seed}"
            for seed in range(80)
        ),
        *[
            "Two Words",
            "two\nwords",
            "words two",
            "É a",
            "é a",
            "",
            generate_text("copy"),
        ]
        * 3,
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_TEXTS, (None, generate_text("copy"))]


@pytest.mark.parametrize(
    ("size", "threshold", "block_sets"), [(3, 0.85, 8), (5, 0.8, 512)]
)
def test_groups_match_brute_force(spark, size, threshold, block_sets):
    records = make_near_duplicate_texts()
    groups_df = find_groups(
        documents(spark, records), size, threshold, block_sets=block_sets
    )
    assert_rows(
        groups_df.drop("key"), brute_force_deduplicate(records, size, threshold)
    )


def test_groups_match_brute_force_on_standard_corpus(spark, standard):
    expected = brute_force_deduplicate(
        stored(standard, "documents", "doc_id", "text"), 3, 0.85
    )
    assert_rows(queries.near_duplicate_groups(spark, standard), expected)


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    records = [
        (5, text),
        (3, f"{text} more"),
        (7, other_text),
        (7, other_text),
        (7, f"{other_text} more"),
    ]
    docs_df = documents(spark, [*records, (8, None), (9, None), (None, text)])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "key"),
        [(doc_id, "extra") for doc_id in (3, 7, 8, 9, None)],
    )


def test_half_key_collision_rate_matches_theory():
    banding = Banding.for_threshold(0.8, 1e-5)
    texts = [
        make_word_sequence(shift, 90 + shift, f"p{pair}w")
        for pair in range(600)
        for shift in (0, 10)
    ]
    keys = banding.half_keys(shingle_sets(pa.array(texts), 1))
    collision_counts = (keys[::2] == keys[1::2]).sum(axis=1)
    collision_prob = 0.8**banding.hashes_per_half
    assert 2 * (1 - collision_prob) ** banding.n_halves <= 1e-5
    assert np.mean(collision_counts) == pytest.approx(
        keys.shape[1] * collision_prob, rel=0.03
    )
    assert np.var(collision_counts) == pytest.approx(
        keys.shape[1] * collision_prob * (1 - collision_prob), rel=0.2
    )
