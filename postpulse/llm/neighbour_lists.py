"""NumPy kernels for NN-descent and graph search, applied to each partition's Arrow batches.

Vectors are serialized as *codes*: their raw float32 bytes. Scores use double precision because
near-duplicates differ only in the last digits. A *neighbour list* is a ``LIST_SCHEMA`` row holding
a node's best known neighbours by descending score. A neighbour is *fresh* until its own neighbours
have been explored.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from postpulse.llm import arrays
from postpulse.llm.arrays import Ragged

LIST_SCHEMA = "node BIGINT, code BINARY, neighbours ARRAY<BIGINT>, scores ARRAY<DOUBLE>, fresh ARRAY<BOOLEAN>"

Batches = Iterator[pa.RecordBatch]
# Parallel arrays of (node, candidate neighbour, score).
CandidateLinks = tuple[np.ndarray, np.ndarray, np.ndarray]

_CELLS_PER_PRODUCT = 2**18
_MAX_BUFFERED_LINKS = 1_500_000


class Links(NamedTuple):
    """Scored edges. ``owner`` is the source node's index in a separate node array."""

    owner: np.ndarray
    neighbour: np.ndarray
    score: np.ndarray
    fresh: np.ndarray

    @classmethod
    def found(
        cls, owner: np.ndarray, neighbour: np.ndarray, score: np.ndarray
    ) -> "Links":
        return cls(owner, neighbour, score, np.ones(len(owner), bool))

    def take(self, selector: np.ndarray) -> "Links":
        return Links(*(column[selector] for column in self))

    def best(self, limit: int) -> "Links":
        """Return each owner's top distinct neighbours by score, preferring non-fresh duplicates."""
        pair_key = (
            arrays.mix(self.neighbour.view(np.uint64)) + self.owner.view(np.uint64)
        ) << 1
        order = np.argsort(pair_key | self.fresh)
        links = self.take(order[np.diff(pair_key[order], prepend=np.uint64(1)) != 0])
        # Pack owner and score rank into one integer, which sorts faster than two keys.
        by_score = np.argsort(-links.score)
        ranks = (
            np.sort(links.owner[by_score] << 32 | np.arange(len(by_score))) & 0xFFFFFFFF
        )
        links = links.take(by_score[ranks])
        return links.take(
            arrays.positions_within_runs(np.bincount(links.owner)) < limit
        )

    def as_lists(
        self, nodes: np.ndarray, codes: pa.Array | None = None
    ) -> pa.RecordBatch:
        """Convert to ``LIST_SCHEMA`` rows. Without codes, return only non-empty candidate lists."""
        sizes = np.bincount(self.owner, minlength=len(nodes))
        list_columns = [
            Ragged.of_sizes(column, sizes).to_arrow() for column in self[1:]
        ]
        batch = pa.record_batch(
            [
                nodes,
                pa.nulls(len(nodes), pa.binary()) if codes is None else codes,
                *list_columns,
            ],
            ["node", "code", "neighbours", "scores", "fresh"],
        )
        return batch.filter(sizes > 0) if codes is None else batch


def encode(vectors: pa.Array, width: int) -> pa.Array:
    """Serialize vectors as float32 bytes, zero-padded to ``width`` dimensions."""
    ragged = Ragged.from_arrow(vectors)
    matrix = np.zeros((len(vectors), width), np.float32)
    matrix[ragged.owners, arrays.positions_within_runs(ragged.sizes)] = ragged.values
    return Ragged.of_sizes(matrix.ravel(), np.full(len(vectors), width)).to_binary()


def decode(codes: pa.Array, width: int) -> np.ndarray:
    return (
        arrays.texts_to_bytes(codes)
        .values.view(np.float32)
        .astype(np.float64)
        .reshape(-1, width)
    )


def propose(
    find: Callable[[Batches], Iterator[CandidateLinks]], limit: int, batches: Batches
) -> Batches:
    """Combine candidates map-side into per-node lists to reduce shuffle skew on hub nodes."""
    chunks = find(batches)
    for first_chunk in chunks:
        buffer = [first_chunk]
        n_links = len(first_chunk[0])
        while n_links < _MAX_BUFFERED_LINKS and (chunk := next(chunks, None)):
            buffer.append(chunk)
            n_links += len(chunk[0])
        node, neighbour, score = _concat_links(buffer)
        buffer.clear()
        owners = pa.array(node).dictionary_encode()
        links = Links.found(np.asarray(owners.indices, np.int64), neighbour, score)
        yield links.best(limit).as_lists(np.asarray(owners.dictionary))


def _concat_links(chunks: list[CandidateLinks]) -> CandidateLinks:
    return tuple(map(np.concatenate, zip(*chunks, strict=True)))


def introduce(batches: Batches, width: int, per_pivot: int) -> Iterator[CandidateLinks]:
    """Run the local join: find the top candidates for each ``member`` within its ``pivot`` group.

    A candidate must score above the member's ``floor``, and at least one of them must be ``fresh``.
    """
    for batch, bounds in arrays.rebatch_by_key(batches, "pivot"):
        members, thresholds, fresh = (
            np.asarray(batch[name]) for name in ("member", "floor", "fresh")
        )
        vectors = decode(batch["code"], width)
        groups = _distinct_members(batch, bounds)
        padded_indices = np.full((len(groups.sizes), groups.sizes.max()), -1)
        padded_indices[groups.owners, arrays.positions_within_runs(groups.sizes)] = (
            groups.values
        )
        size = padded_indices.shape[1]

        for idx in np.array_split(
            padded_indices, padded_indices.size * size // _CELLS_PER_PRODUCT + 1
        ):
            scores = vectors[idx] @ vectors[idx].mT
            is_eligible = (fresh[idx][:, :, None] | fresh[idx][:, None, :]) & ~np.eye(
                size, dtype=bool
            )
            is_eligible &= (idx >= 0)[:, :, None] & (idx >= 0)[:, None, :]
            scores = np.where(is_eligible, scores, -np.inf)
            cutoff = np.sort(scores, axis=2)[:, :, -min(per_pivot, size), None]
            selected = np.flatnonzero(
                (scores >= cutoff) & (scores > thresholds[idx][:, :, None])
            )
            group, src, dst = np.unravel_index(selected, scores.shape)
            yield members[idx[group, src]], members[idx[group, dst]], scores.take(
                selected
            )


def bundle(batches: Batches) -> Batches:
    """Aggregate to one row per ``pivot``, with its ``members`` and their concatenated ``codes``."""
    for batch, bounds in arrays.rebatch_by_key(batches, "pivot"):
        groups = _distinct_members(batch, bounds)
        members = Ragged(
            np.asarray(batch["member"])[groups.values], groups.bounds
        ).to_arrow()
        data, code_bounds = arrays.texts_to_bytes(batch["code"].take(groups.values))
        codes = arrays.spans_as_binary(data, code_bounds[groups.bounds])
        pivots = batch["pivot"].take(bounds[:-1])
        yield pa.record_batch({"pivot": pivots, "members": members, "codes": codes})


def _distinct_members(batch: pa.RecordBatch, bounds: np.ndarray) -> Ragged:
    """Return the first row index of each member, per pivot. Members must already be sorted."""
    is_first = np.diff(np.asarray(batch["member"]), prepend=0) != 0
    is_first[bounds[:-1]] = True
    return Ragged(np.arange(len(batch)), bounds).keep(is_first)


def merge(batches: Batches, limit: int) -> Batches:
    """Merge candidates into the current list of each ``node`` (its only row with a code)."""
    for batch, bounds in arrays.rebatch_by_key(
        batches, "node", min_bytes=4 * 1024 * 1024
    ):
        list_columns = [
            Ragged.from_arrow(batch[name]) for name in ("neighbours", "scores", "fresh")
        ]
        owner = np.repeat(
            np.arange(len(bounds) - 1), np.diff(list_columns[0].bounds[bounds])
        )
        links = Links(owner, *(column.values for column in list_columns)).best(limit)
        yield links.as_lists(
            np.asarray(batch["node"])[bounds[:-1]], batch["code"].drop_null()
        )


def enter(batches: Batches, width: int, entries: pa.Table, limit: int) -> Batches:
    """Seed each query's list with its top entry points and itself, in case it is indexed."""
    entry_nodes = entries["node"].to_numpy()
    entry_vectors = decode(entries["code"].combine_chunks(), width)
    for batch in batches:
        for span in arrays.iter_slices(batch["code"], 64 * 1024):
            nodes = np.asarray(batch["node"][span])
            codes = batch["code"][span]
            vectors = decode(codes, width)
            query_indices = np.arange(len(nodes))
            scores = vectors @ entry_vectors.T
            top_entries = np.argsort(-scores, axis=1)[:, :limit]
            owner = np.repeat(query_indices, top_entries.shape[1])
            entry_idx = top_entries.ravel()
            self_links = (query_indices, nodes, np.vecdot(vectors, vectors))
            entry_links = (owner, entry_nodes[entry_idx], scores[owner, entry_idx])
            links = Links.found(*_concat_links([self_links, entry_links]))
            yield links.best(limit + 1).as_lists(nodes, codes)


def expand(batches: Batches, width: int) -> Iterator[CandidateLinks]:
    """Yield the neighbourhood ``members`` that score above each query's ``floor``."""
    for batch in batches:
        for span in arrays.iter_slices(batch["codes"]):
            chunk = batch[span]
            members = Ragged.from_arrow(chunk["members"])
            row_idx = members.owners
            scores = np.vecdot(
                decode(chunk["codes"], width), decode(chunk["code"], width)[row_idx]
            )
            is_better = scores > np.asarray(chunk["floor"])[row_idx]
            yield np.asarray(chunk["node"])[row_idx[is_better]], members.values[
                is_better
            ], scores[is_better]
