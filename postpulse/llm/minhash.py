"""Task-local shingling, MinHash half-key computation and exact Jaccard comparison."""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postpulse.llm import arrays
from postpulse.llm.arrays import Ragged

_COLUMNS_PER_PRODUCT = 2048


class Banding(NamedTuple):
    """Tensored LSH: two collections of ``n_halves`` half-keys of ``hashes_per_half`` minhashes.

    Each pair of half-keys, one from each collection, keys a hash table (Andoni and Indyk, 2006;
    Christiani, 2019), so m^2 tables need only as many minhashes as m standard bands.
    """

    n_halves: int
    hashes_per_half: int

    @classmethod
    def for_threshold(
        cls, threshold: float, max_miss_rate: float, hashes_per_half: int = 4
    ) -> "Banding":
        """Return the smallest banding that meets the false negative bound at ``threshold``."""
        mismatch_prob = max(1 - threshold**hashes_per_half, max_miss_rate / 2)
        return cls(
            math.ceil(math.log(max_miss_rate / 2, mismatch_prob)), hashes_per_half
        )

    def half_keys(self, sets: Ragged) -> np.ndarray:
        """Return each set's half-keys as a row, ordered by collection. Invalid for empty sets."""
        shape = (2 * self.n_halves, self.hashes_per_half)
        multipliers = _to_odd_uint32(
            arrays.mix(np.arange(1, math.prod(shape) + 1, dtype=np.uint64))
        )
        elements = _to_odd_uint32(sets.values)
        permuted = np.zeros(len(elements) + 1, np.uint32)
        keys = np.empty((shape[0], len(sets.sizes)), np.uint64)
        for half_idx, factors in enumerate(multipliers.reshape(shape)):
            keys[half_idx] = half_idx << 32
            for factor in factors:
                np.multiply(elements, factor, out=permuted[:-1])
                minhashes = np.minimum.reduceat(permuted, sets.bounds)[:-1]
                keys[half_idx] = arrays.mix(keys[half_idx] + minhashes)
        return keys.T


def _to_odd_uint32(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32) | 1


def shingle_sets(texts: pa.Array, size: int) -> Ragged:
    """Return the distinct hashes of each text's ``size``-word shingles, after lowercasing ASCII.

    A shorter text yields a single shingle of all its words. A text with no words yields none.
    """
    words = arrays.hash_words(arrays.texts_to_bytes(pc.ascii_lower(texts)))
    is_shingle_start = arrays.count_remaining_words(words) >= size
    is_shingle_start[words.bounds[:-1][words.sizes > 0]] = True
    return arrays.shingles(words, size).keep(is_shingle_start).distinct()


def is_similar(n_shared, size_a, size_b, threshold: float):
    """Check Jaccard similarity >= ``threshold`` with integer arithmetic, on arrays or columns."""
    ratio = Fraction(threshold).limit_denominator(10_000)
    return (
        n_shared * ratio.denominator >= (size_a + size_b - n_shared) * ratio.numerator
    )


def cluster_similar_sets(sets: Ragged, threshold: float) -> np.ndarray:
    """Label each set with the smallest index in its connected component of similar sets."""
    adjacency = is_similar(
        _intersection_sizes(sets), sets.sizes[:, None], sets.sizes, threshold
    )
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes as a blockwise product of the incidence matrix."""
    order = np.argsort(sets.values)
    elements = sets.values[order]
    is_repeat = np.concatenate([[False], elements[1:] == elements[:-1], [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    rows = sets.owners[order[is_shared]]
    columns = np.cumsum(~is_repeat[:-1][is_shared])
    n_sets = len(sets.sizes)
    sizes = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, columns.max(initial=0) + 1, _COLUMNS_PER_PRODUCT):
        span = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_PRODUCT]))
        block = np.zeros((n_sets, _COLUMNS_PER_PRODUCT), np.float32)
        block[rows[span], columns[span] - start] = 1
        sizes += (block @ block.T).astype(np.int64)
    return sizes
