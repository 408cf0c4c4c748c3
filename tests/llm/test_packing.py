"""Test that sequence packing round-trips exactly and its linear program reaches known optima."""

from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postpulse.llm import packing, queries
from postpulse.llm.cutting_stock import find_best_patterns, plan_bins
from postpulse.llm.subwords import default_tokenizer_file
from postpulse.runtime import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, stored
from tests.support import assert_rows, rows


def tokenize_and_chunk(records, chunk_size):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), chunk_size):
            yield doc_id, start, len(ids), np.array(
                ids[start : start + chunk_size], "<u4"
            ).tobytes()


def test_sequences_contain_every_token_exactly_once(spark):
    records = [
        *((i, generate_text(i, i)) for i in range(60)),
        (60, "a" + " a" * 126),
        *EDGE_CASE_TEXTS,
    ]
    chunks_df = packing.chunk_documents(documents(spark, records), sequence_length=128)
    sequences = packing.assemble_sequences(
        packing.assign_chunks_to_sequences(chunks_df, 128), 128
    ).collect()
    chunk_counts = Counter()
    for _, ids, n_tokens, doc_ids, offsets in sequences:
        assert len(ids) == 4 * (n_tokens if n_tokens.bit_count() == 1 else 128)
        assert n_tokens <= 128 and not any(ids[4 * n_tokens :])
        for doc_id, start, end in zip(
            doc_ids, offsets, [*offsets[1:], n_tokens], strict=True
        ):
            chunk_counts[doc_id, bytes(ids[4 * start : 4 * end])] += 1
    assert chunk_counts == Counter(
        (doc_id, ids) for doc_id, _, _, ids in tokenize_and_chunk(records, 128)
    )
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))


def test_packs_standard_corpus_with_high_utilization(spark, standard):
    assignments = queries.packed_pieces(spark, standard).toArrow()
    expected_chunks = tokenize_and_chunk(
        stored(standard, "documents", "doc_id", "text"), 2048
    )
    assert_rows(
        assignments.select(["doc_id", "start", "doc_tokens", "length", "ids_crc32"]),
        [(*metadata, len(ids) // 4, crc32(ids)) for *metadata, ids in expected_chunks],
    )
    sequence_lengths = Counter()
    for sequence_id, offset, length in rows(
        assignments.select(["sequence_id", "offset", "length"])
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_handles_skewed_lengths_and_column_name_collisions(spark):
    records = [(3, 7, 7, 7)] * 900 + [(1, 7, 7, 7)] * 300
    chunks_df = create_local_dataframe(
        spark, records, "length INT, piece INT, row INT, offset INT"
    )
    assignments_df = packing.assign_chunks_to_sequences(chunks_df.repartition(4), 10)
    assert_rows(
        assignments_df.groupBy("sequence_id").sum("length"),
        [(i, 10) for i in range(300)],
    )
    assert_rows(
        assignments_df.select("piece", "row", "offset").distinct(),
        product([7], [7], [0, 3, 6, 9]),
    )


def test_column_generation_outperforms_greedy_packing():
    # On this input, first-fit decreasing uses 11 bins for every 9 in the optimal packing.
    plan = plan_bins({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100)
    assert plan.times.sum() == 9000


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**11), min_size=1
    ),
    st.integers(1, 30),
)
def test_bin_plan_meets_demand_exactly(histogram, max_sizes):
    sizes, patterns, pattern_counts = plan_bins(histogram, 60, max_sizes)
    demand = np.zeros(len(sizes), int)
    np.add.at(demand, np.searchsorted(sizes, list(histogram)), list(histogram.values()))
    assert (pattern_counts @ patterns == demand).all() and (pattern_counts > 0).all()
    assert (patterns @ sizes <= 60).all()


@settings(deadline=None)
@given(st.dictionaries(st.integers(2, 20), st.floats(-0.2, 1), min_size=1, max_size=4))
def test_knapsack_matches_brute_force(price_by_size):
    sizes, prices = (
        np.array(column) for column in zip(*sorted(price_by_size.items()), strict=True)
    )
    candidates = np.array(list(product(*(range(20 // size + 1) for size in sizes))))
    feasible = candidates[candidates @ sizes <= 20]
    patterns = find_best_patterns(sizes, prices, 20)
    assert (patterns @ sizes <= 20).all()
    optimal_values = [
        (feasible[feasible[:, item] > 0] @ prices).max() for item in range(len(sizes))
    ]
    assert patterns @ prices == pytest.approx(optimal_values)
