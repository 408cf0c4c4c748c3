"""Test line deduplication against hand-computed results and a sequential reference."""

import random

from postpulse.llm import queries
from postpulse.llm.line_dedup import dedup_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    stored,
    split_words,
)
from tests.support import assert_rows


def deduplicate_lines_sequentially(records):
    seen_windows, results = set(), {}
    for doc_id, text in sorted(
        set(records), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        for indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:], strict=False
        ):
            window = tuple(lines[i] for i in indices)
            if window in seen_windows:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen_windows.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (doc_id, text and deduped_text, len(removed_indices))
    return [results[row] for row in records]


def test_merges_and_removes_duplicate_windows(spark):
    texts = [
        "a b c d",
        "x a b c d y b c d",
        "a b",
        "a b c d",
        "a  b c z",
        "p q r p q r",
        "A b c",
    ]
    docs_df = documents(
        spark, [(doc_id, text.replace(" ", "\n")) for doc_id, text in enumerate(texts)]
    )
    results = dedup_lines(docs_df).orderBy("doc_id").collect()
    assert [(row.text.replace("\n", " "), row.removed_spans) for row in results] == [
        ("a b c d", []),
        ("x y", [(1, 5), (6, 9)]),
        ("a b", []),
        ("", [(0, 4)]),
        ("z", [(0, 4)]),
        ("p q r", [(3, 6)]),
        ("A b c", []),
    ]
    assert {(row.key, row.row, row.start) for row in results} == {("extra",) * 3}
    assert results[1].n_lines == 9


def test_handles_edge_cases_and_high_frequency_windows(spark):
    rng = random.Random(0)
    lines = ["a", "a", "b", "c", "d", "e", "", " "]
    records = [
        (doc_id, "\n".join(rng.choices(lines, k=doc_id % 15))) for doc_id in range(200)
    ] + EDGE_CASE_TEXTS
    result_df = dedup_lines(documents(spark, records))
    assert_rows(
        result_df.select("doc_id", "text", "n_removed_lines"),
        deduplicate_lines_sequentially(records),
    )


def test_matches_sequential_reference_on_standard_corpus(spark, standard):
    result_df = queries.deduplicated_lines(spark, standard)
    expected = deduplicate_lines_sequentially(
        stored(standard, "documents", "doc_id", "text")
    )
    assert_rows(result_df.select("doc_id", "text", "n_removed_lines"), expected)
    assert "Python" not in get_physical_plan(result_df)
