"""Deduplicate spans of consecutive lines across the corpus, keeping the first occurrence.

Implements the three-line rule of Raffel et al. (2020) using only DataFrame functions. Duplicates
are found by shuffling hashes; the texts are shuffled once, to join them with the spans to remove.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.documents import (
    WORD,
    join_findings,
    select_with_key,
    checkpoint_frame,
    unpack_row,
)


def dedup_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove from ``text`` every span of ``window_size`` lines that duplicates an earlier one.

    Lines are split on line feeds and matched exactly using 64-bit hashes. Blank lines do not count
    towards a window and are removed only when inside a duplicate one. Occurrences are ordered by
    document id (nulls first, ties broken by a hash of the text), then by position within the
    document.

    Every row is returned, with ``n_lines`` (the original count), ``n_removed_lines`` and
    ``removed_spans`` (zero-based line numbers, end exclusive) added or replaced. Null texts and
    texts with too few lines are unchanged. A full duplicate of an earlier text becomes empty. Rows
    with the same id and text count as one document and are not deduplicated against each other.
    """
    if window_size < 1:
        raise ValueError("a window holds at least one line")
    spans = _merge_overlapping_spans(
        _find_duplicate_windows(_hash_line_windows(docs, window_size))
    )
    empty_array = F.array().cast("ARRAY<INT>")
    joined = join_findings(docs, spans).select(
        "row",
        F.split("row.text", "\n").alias("lines"),
        F.coalesce("starts", empty_array).alias("start"),
        F.coalesce("ends", empty_array).alias("end"),
    )
    retained_segments = F.zip_with(
        F.array_prepend("end", 0),
        F.array_append("start", F.array_size("lines")),
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    removed = F.arrays_zip("start", "end")
    return unpack_row(
        joined,
        text=F.when(F.array_size("start") == 0, F.col("row.text")).otherwise(
            F.array_join(F.flatten(retained_segments), "\n")
        ),
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)),
        n_removed_lines=F.aggregate(
            removed, F.lit(0), lambda n, span: n + span.end - span.start
        ),
        removed_spans=removed,
    )


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return one row per sliding window with its ``hash`` and ``place`` (key, start, end)."""
    line_hashes = F.transform(
        F.split("text", "\n"),
        lambda line, idx: F.when(
            line.rlike(WORD),
            F.named_struct(F.lit("no"), idx, F.lit("hash"), F.xxhash64(line)),
        ),
    )
    n_windows = F.greatest(F.array_size("lines") - window_size + 1, F.lit(0))
    names = [f"line_{idx}" for idx in range(window_size)]
    shifted = (
        F.slice("lines", idx + 1, n_windows).alias(name)
        for idx, name in enumerate(names)
    )
    lines = [F.col(name) for name in names]
    span = F.struct(
        "key", lines[0]["no"].alias("start"), (lines[-1]["no"] + 1).alias("end")
    )
    return (
        select_with_key(docs, F.array_compact(line_hashes).alias("lines"))
        .select("key", F.inline(F.arrays_zip(*shifted)).alias(*names))
        .select(
            F.xxhash64(*(line["hash"] for line in lines)).alias("hash"),
            span.alias("place"),
        )
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return the location of every window except the first occurrence of each hash.

    A skewed hash is partially aggregated within each task to find its first occurrence, and is
    split across multiple tasks when that result is joined back.
    """
    windows = checkpoint_frame(windows)
    repeated = (
        windows.groupBy("hash")
        .agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )
    dupes = windows.join(checkpoint_frame(repeated), "hash").where(
        F.col("place") > F.col("first")
    )
    return dupes.select("place.*")


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into ``starts`` and ``ends`` arrays."""
    spans_by_doc = spans.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("windows")
    )

    def has_gap_before(idx: Column) -> Column:
        gap = F.get("windows", idx)["start"] > F.get("windows", idx - 1)["end"]
        return F.coalesce(gap, F.lit(True))

    return spans_by_doc.select(
        "key",
        F.filter("windows", lambda _, idx: has_gap_before(idx))["start"].alias(
            "starts"
        ),
        F.filter("windows", lambda _, idx: has_gap_before(idx + 1))["end"].alias(
            "ends"
        ),
    )
