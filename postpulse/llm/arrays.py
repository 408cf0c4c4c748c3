"""Vectorized utilities that process text batches as flat numpy arrays within a Spark task."""

from collections.abc import Callable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sized so that the arrays derived from one slice of text fit in a CPU core's cache.
SLICE_BYTES = 512 * 1024

_BLOCK = 8
_BLOCK_MASKS = np.array([256**n - 1 for n in range(_BLOCK + 1)], np.uint64)
# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Ragged(NamedTuple):
    """An array of variable-length rows, where row i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> "Ragged":
        return cls.of_sizes(
            np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        return spans_as_binary(
            self.values.view(np.uint8), self.bounds * self.values.itemsize
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def signed(self) -> "Ragged":
        """Reinterpret hashes as signed 64-bit integers, which is how Spark stores them."""
        return Ragged(self.values.view(np.int64), self.bounds)

    def rows(self, start: int, end: int) -> "Ragged":
        bounds = self.bounds[start : end + 1]
        return Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def append(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to each row."""
        return Ragged.of_sizes(
            np.insert(self.values, self.bounds[1:], value), self.sizes + 1
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def keep(self, mask: np.ndarray) -> "Ragged":
        return Ragged.of_sizes(self.values[mask], self.count(mask))

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Values must be 64-bit integers."""
        prefix_sums = np.concatenate(
            [np.zeros(1, self.values.dtype), np.cumsum(self.values)]
        )
        return np.diff(prefix_sums[self.bounds])

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values in each row."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        return Ragged(values, self.bounds).keep(is_first[:-1])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def texts_to_bytes(texts: pa.Array) -> Ragged:
    """Convert texts to a ragged byte array. Nulls become empty rows."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def spans_as_binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap the spans of ``data`` between consecutive bounds in a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def find_runs(text: Ragged, byte_classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of same-class byte runs. Class 0 is only a separator."""
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[text.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    return boundaries[runs], boundaries[runs + 1]


def hash_spans(text: Ragged, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Return a 64-bit hash per span, grouped by text. Spans must be sorted and non-empty."""
    padded = np.concatenate([text.values, np.zeros(_BLOCK, np.uint8)])
    blocks = np.ndarray(len(text.values), "<u8", padded, strides=(1,))

    def hash_blocks(offset: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - offset
        block = blocks[offset] & _BLOCK_MASKS[np.minimum(remaining, _BLOCK)]
        return mix(block + remaining.view(np.uint64) * _GOLDEN)

    hashes = hash_blocks(starts, ends)
    long_spans = np.flatnonzero(ends - starts > _BLOCK)
    n_extra = (ends[long_spans] - starts[long_spans] - 1) // _BLOCK
    span = np.repeat(long_spans, n_extra)
    extra = hash_blocks(
        starts[span] + _BLOCK * (positions_within_runs(n_extra) + 1), ends[span]
    )
    hashes[long_spans] += Ragged.of_sizes(extra, n_extra).sums()
    return Ragged(hashes, np.searchsorted(starts, text.bounds))


def hash_words(text: Ragged) -> Ragged:
    """Hash the whitespace-delimited words of each text."""
    return hash_spans(text, *find_runs(text, is_non_whitespace(text.values)))


def shingles(words: Ragged, size: int) -> Ragged:
    """Hash the ``size``-word shingle starting at each word, truncated at the end of its text."""
    remaining = count_remaining_words(words)
    hashes = words.values.copy()
    for offset in range(1, size):
        hashes *= _GOLDEN
        hashes[:-offset] += words.values[offset:] * (remaining[:-offset] > offset)
    return Ragged(mix(hashes), words.bounds)


def count_remaining_words(words: Ragged) -> np.ndarray:
    """Count the words from each word (inclusive) to the end of its text."""
    return np.repeat(words.bounds[1:], words.sizes) - np.arange(len(words.values))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of roughly ``max_bytes``."""
    ends = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)))
    split_points = np.flatnonzero(np.diff(ends // max_bytes)) + 1
    return starmap(slice, pairwise([0, *split_points.tolist(), len(texts)]))


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, min_bytes: int = 16 * 1024 * 1024
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by ``key`` without splitting groups, yielding (batch, group bounds)."""

    def concat_with_bounds(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.concat_batches(parts)
        keys = np.asarray(rows[key])
        return rows, np.concatenate(
            [[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]
        )

    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= min_bytes:
            rows, bounds = concat_with_bounds(buffered)
            buffered = [rows[bounds[-2] :]]
            if bounds[-2]:
                yield rows[: bounds[-2]], bounds[:-1]
    if buffered:
        yield concat_with_bounds(buffered)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column one slice at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[part]) for part in iter_slices(texts, max_bytes)]
        )

    return F.arrow_udf(apply, return_type)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def sum_over_partitions(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply ``partition_func`` to each partition and sum the resulting vectors.

    The vectors are aggregated by index in a shuffle, so at most ``size`` values are collected.
    """

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = partition_func(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"at": indices, "value": vector[indices].astype(np.float64)}
        )

    partial_sums = df.mapInArrow(emit_nonzero_entries, "at BIGINT, value DOUBLE")
    sums = partial_sums.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["at"].to_numpy()] = sums["value"].to_numpy()
    return total
