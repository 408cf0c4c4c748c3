"""A small causal self-attention language model, as tasks train and apply it with numpy.

It has one head, with a learned bias for each distance, and a residual connection. The softmax is
factored (Goodman, 2001): the network predicts the next id's class, and counts give the id in it.
Both softmaxes take powers of two, which numpy computes faster than those of e.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import islice
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from postpulse.llm.arrays import Ragged, positions_within_runs

# Few enough that BLAS multiplies a batch without repacking it.
_TOKENS_PER_BATCH = 1920
_BATCHES_PREPARED = 8
# A trainer starts with one batch per step, and takes one more after every so many steps.
_STEPS_PER_GROWTH, _MAX_BATCHES_PER_STEP = 100, 6
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999
_MAX_EXPONENT = 40
_PSEUDO_COUNT = 0.1

Matrices = dict[str, np.ndarray]


class ModelConfig(NamedTuple):
    """The sizes of a model. When scoring, each window repeats ``overlap`` ids of the one before.

    Unless ``n_embeddings`` is given, :meth:`Model.untrained` fits it to the ids seen in training.
    """

    window: int = 16
    overlap: int = 4
    width: int = 16
    n_classes: int = 32
    n_embeddings: int | None = None

    @property
    def layout(self) -> dict[str, tuple[int, int]]:
        return {
            "embedding": (self.n_embeddings, self.width),
            "query_key": (self.width, self.width),
            "distance": (1, self.window),
            "value": (self.width, self.width),
            "output": (self.width, self.n_classes),
        }

    @property
    def n_parameters(self) -> int:
        return sum(rows * columns for rows, columns in self.layout.values())

    def matrices(self, vector: np.ndarray) -> Matrices:
        """Named views of a vector of parameters."""
        ends = np.cumsum([rows * columns for rows, columns in self.layout.values()])
        parts = zip(self.layout.items(), np.split(vector, ends[:-1]), strict=True)
        return {name: part.reshape(size) for (name, size), part in parts}


class Windows(NamedTuple):
    """Stretches of a flat array of ids. Each predicts its positions from ``first`` to ``end``."""

    start: np.ndarray
    first: np.ndarray
    end: np.ndarray

    @classmethod
    def over(cls, ids: Ragged, size: int, overlap: int) -> "Windows":
        """Windows that predict every id of every text exactly once."""
        stride = size - overlap
        counts = np.maximum(-((overlap - ids.sizes) // stride), 1)
        offset = positions_within_runs(counts) * stride
        start = np.repeat(ids.bounds[:-1], counts) + offset
        return cls(
            start,
            np.minimum(offset, 1) * overlap,
            np.repeat(ids.sizes, counts) - offset,
        )


class Model(NamedTuple):
    """``parameters``, and for each id its embedding, its class and its log share of that class.

    The last id ends every text, and also stands before its first id.
    """

    shape: ModelConfig
    parameters: np.ndarray
    embedding_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray

    @classmethod
    def untrained(
        cls, shape: ModelConfig, counts: np.ndarray, spellings: Sequence[str]
    ) -> "Model":
        """A model that finds all classes equally likely.

        Classes are runs of the alphabetical order with about equal mass, so ids that begin alike
        go together. Every id that was counted has its own embedding, or the most frequent if the
        shape limits them; the rest share their class's.
        """
        if shape.n_embeddings is None:
            shape = shape._replace(
                n_embeddings=shape.n_classes + int(np.count_nonzero(counts))
            )
        if (
            not 0 <= shape.overlap < shape.window
            or shape.n_embeddings < shape.n_classes
        ):
            raise ValueError(f"impossible sizes: {shape}")
        if shape.width % 2:
            raise ValueError("the width must be even")
        mass = (counts + _PSEUDO_COUNT) / (counts + _PSEUDO_COUNT).sum()
        order = sorted(range(len(mass)), key=spellings.__getitem__)
        steps = np.minimum(mass[order], 1 / shape.n_classes)
        class_of = np.empty(len(mass), np.intp)
        class_of[order] = (np.cumsum(steps) - steps / 2) / steps.sum() * shape.n_classes
        class_mass = np.bincount(class_of, mass, shape.n_classes)

        embedding_of = class_of.copy()
        frequent = np.argsort(-counts, kind="stable")[
            : shape.n_embeddings - shape.n_classes
        ]
        embedding_of[frequent] = shape.n_classes + np.arange(len(frequent))

        parameters = (
            np.random.default_rng(0)
            .normal(0, 0.2, shape.n_parameters)
            .astype(np.float32)
        )
        weights = shape.matrices(parameters)
        # The residual connection brings a position its own id, so attention starts on those before.
        weights["distance"][:] = [-8, *-np.log2(np.arange(1, shape.window))]
        weights["output"][:] = 0
        return cls(
            shape,
            parameters,
            embedding_of,
            class_of,
            np.log(mass / class_mass[class_of]),
        )

    def log_probabilities(self, ids: Ragged) -> np.ndarray:
        """The natural logarithm of each id's probability, given the ids before it in its window."""
        windows = Windows.over(ids, self.shape.window, self.shape.overlap)
        weights = prepare_weights(self.shape.matrices(self.parameters))
        chances = []
        for inputs, classes, counted in self.batches(ids, windows):
            step = _forward(weights, inputs)
            chosen = step.odds.take(_flat_index(classes, self.shape.n_classes))
            chances.append((chosen / step.total_odds).compress(counted))
        return np.log(np.concatenate(chances)) + self.log_share.take(ids.values)

    def batches(
        self, ids: Ragged, windows: Windows
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For some windows at a time: what they read, the classes to predict, and which count."""
        size = self.shape.window
        end_id = len(self.class_of) - 1
        padded = np.pad(ids.values, (1, size), constant_values=end_id)
        stretches = sliding_window_view(padded, size + 1)
        is_before = np.tri(size + 1, size, -1, bool)
        per_batch = max(_TOKENS_PER_BATCH // size, 1)
        for start, first, end in _iter_batches(windows, per_batch * _BATCHES_PREPARED):
            seen = stretches[start].astype(np.intp)
            counted = is_before.take(end, axis=0, mode="clip") > is_before.take(
                first, axis=0
            )
            inputs = self.embedding_of.take(seen)[:, :-1]
            classes = self.class_of.take(seen)[:, 1:]
            for batch in _iter_batches(
                (inputs.copy(), classes.copy(), counted), per_batch
            ):
                yield batch[0], batch[1].ravel(), batch[2].ravel()


class Trainer:
    """Adam (Kingma and Ba, 2015) on a copy of a model's parameters.

    A step updates only the embeddings that it reads, so a wide vocabulary adds little to its cost.
    """

    def __init__(self, model: Model, learning_rate: float):
        self.model = model._replace(parameters=model.parameters.copy())
        self._learning_rate = learning_rate
        self._mean, self._square = np.zeros((2, len(model.parameters)), np.float32)
        self._n_steps = 0

    def _batches_per_step(self) -> int:
        return min(1 + self._n_steps // _STEPS_PER_GROWTH, _MAX_BATCHES_PER_STEP)

    def learn(self, ids: Ragged) -> None:
        """Go once over all ids, by windows in random order."""
        windows = Windows.over(ids, self.model.shape.window, overlap=0)
        order = np.random.default_rng(self._n_steps).permutation(len(windows.start))
        batches = self.model.batches(
            ids, Windows(*(column[order] for column in windows))
        )
        while step := [*islice(batches, self._batches_per_step())]:
            self._step(step)

    def _step(self, batches: list[tuple[np.ndarray, ...]]) -> None:
        shape = self.model.shape
        is_read = np.zeros(shape.n_embeddings, bool)
        for inputs, _, _ in batches:
            is_read[inputs] = True
        read = np.flatnonzero(is_read)
        place = np.empty(shape.n_embeddings, np.intp)
        place[read] = np.arange(len(read))

        # The step works on a smaller model: the embeddings read, and then all other parameters.
        vectors = (self.model.parameters, self._mean, self._square)
        n_whole = shape.n_embeddings * shape.width
        n_read = len(read) * shape.width
        stored = [
            (one[:n_whole].reshape(-1, shape.width), one[n_whole:]) for one in vectors
        ]
        parts = [
            np.append(table.take(read, axis=0), others) for table, others in stored
        ]
        parameters, mean, square = parts
        smaller = shape._replace(n_embeddings=len(read))

        # Not quite zero, or the moments of unused parameters decay into slow subnormal numbers.
        slope = np.full_like(parameters, 1e-12)
        slopes = smaller.matrices(slope)
        weights = prepare_weights(smaller.matrices(parameters))
        for inputs, classes, counted in batches:
            accumulate_gradients(slopes, weights, place.take(inputs), classes, counted)
        self._n_steps += 1
        mean += (1 - _MEAN_DECAY) * (slope - mean)
        square += (1 - _SQUARE_DECAY) * (slope * slope - square)
        unbias = (1 - _SQUARE_DECAY**self._n_steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._n_steps
        )
        parameters -= self._learning_rate * unbias * mean / (np.sqrt(square) + 1e-2)

        for (table, others), part in zip(stored, parts, strict=True):
            table[read], others[:] = (
                part[:n_read].reshape(-1, shape.width),
                part[n_read:],
            )


def prepare_weights(matrices: Matrices) -> Matrices:
    """Add to the parameters what every batch derives from them in the same way."""
    size = matrices["distance"].size
    # Scaled by only the root of the width, attention fixes on one position before it has learned.
    query_key = matrices["query_key"] / len(matrices["query_key"])
    return matrices | {
        "query": matrices["embedding"] @ query_key,
        # The upper triangle, which is the future, is masked to zero.
        "mask": np.tril(np.exp2(matrices["distance"]).take(_distances(size))),
        "key_query": query_key.T.copy(),
        "from_hidden": matrices["value"].T.copy(),
        "from_logits": matrices["output"].T.copy(),
    }


class _Activations(NamedTuple):
    """Activations. The first four are by window, the others by token."""

    embedded: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    total_odds: np.ndarray


def _forward(weights: Matrices, inputs: np.ndarray) -> _Activations:
    embedded = weights["embedding"].take(inputs, axis=0)
    keys = embedded.mT.copy()
    queries = weights["query"].take(inputs, axis=0)
    attention = _exp2(queries @ keys)
    attention *= weights["mask"]
    attention /= _broadcast_row_sums(attention)
    context = _flatten_tokens(attention @ embedded)
    hidden = context @ weights["value"]
    hidden += _flatten_tokens(embedded)
    odds = _exp2(hidden @ weights["output"])
    total_odds = odds @ _ones(odds.shape[1], odds.dtype)
    return _Activations(
        embedded, keys, queries, attention, context, hidden, odds, total_odds
    )


def accumulate_gradients(
    slopes: Matrices,
    weights: Matrices,
    inputs: np.ndarray,
    classes: np.ndarray,
    counted: np.ndarray,
) -> None:
    """Add to ``slopes`` the gradient of the counted tokens' summed cross-entropy, in bits."""
    embedded, keys, queries, attention, context, hidden, odds, total = _forward(
        weights, inputs
    )
    size, width = embedded.shape[1:]

    d_logits = np.multiply(odds, (counted / total)[:, None], out=odds)
    d_logits.ravel()[_flat_index(classes, odds.shape[1])] -= counted
    slopes["output"] += hidden.T @ d_logits

    d_hidden = d_logits @ weights["from_logits"]
    slopes["value"] += context.T @ d_hidden

    d_context = (d_hidden @ weights["from_hidden"]).reshape(embedded.shape)
    d_scores = d_context @ keys
    d_scores *= attention
    d_scores -= attention * _broadcast_row_sums(d_scores)
    d_scores *= math.log(2)
    slopes["distance"] += np.bincount(
        _distances(size).ravel(), d_scores.sum(axis=0).ravel()
    )

    d_queries = _flatten_tokens(d_scores @ embedded)
    slopes["query_key"] += _flatten_tokens(embedded).T @ d_queries / width

    d_embedded = d_queries @ weights["key_query"]
    for part in (d_hidden, attention.mT @ d_context, d_scores.mT @ queries):
        d_embedded += _flatten_tokens(part)
    _scatter_add_rows(slopes["embedding"], inputs, d_embedded)


def _scatter_add_rows(table: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """Scatter rows into a table. Taking two numbers as one complex number halves the work."""
    pair = np.result_type(table.dtype, np.complex64)
    # Tables come in many heights; rounding up keeps the cache small.
    cells = _index_grid(1 << len(table).bit_length(), table.shape[1] // 2).take(
        places, axis=0
    )
    np.add.at(table.view(pair).ravel(), cells.ravel(), rows.view(pair).ravel())


def _exp2(exponents: np.ndarray) -> np.ndarray:
    """In place. Clipping prevents overflow more cheaply than taking off each row's maximum."""
    return np.exp2(
        exponents.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=exponents), out=exponents
    )


def _broadcast_row_sums(values: np.ndarray) -> np.ndarray:
    """Each row's sum, in all its cells. For short rows a product is far faster than ``sum``."""
    return (_flatten_tokens(values) @ _ones(values.shape[1:], values.dtype)).reshape(
        values.shape
    )


def _flatten_tokens(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _iter_batches(
    columns: Sequence[np.ndarray], size: int
) -> Iterator[list[np.ndarray]]:
    for at in range(0, len(columns[0]), size):
        yield [column[at : at + size] for column in columns]


def _flat_index(columns: np.ndarray, n_columns: int) -> np.ndarray:
    return np.arange(0, len(columns) * n_columns, n_columns) + columns


_ones = cache(np.ones)


@cache
def _distances(size: int) -> np.ndarray:
    return np.abs(np.arange(size)[:, None] - np.arange(size))


@cache
def _index_grid(rows: int, columns: int) -> np.ndarray:
    return np.arange(rows * columns).reshape(rows, columns)
