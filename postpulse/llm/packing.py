"""Pack documents into fixed-length training sequences with little padding.

Call :func:`chunk_documents`, :func:`assign_chunks_to_sequences` and :func:`assemble_sequences` in
order. Token ids are stored as little-endian unsigned 32-bit integers in a binary column, readable
with ``numpy.frombuffer(ids, "<u4")``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm import arrays
from postpulse.llm.arrays import Ragged
from postpulse.llm.cutting_stock import CuttingPlan, plan_bins
from postpulse.llm.documents import checkpoint_frame
from postpulse.llm.subwords import (
    ENCODER_SLICE_BYTES,
    default_tokenizer_file,
    load_encoder,
)
from postpulse.operators.ordering import number_rows
from postpulse.runtime import broadcast_rows, ship_package

SEQUENCE_LENGTH = 2048
END_ID = 1
PADDING_ID = 0

_PLACEMENT_SCHEMA = "size_no INT, first_rank BIGINT, end_rank BIGINT, per_sequence INT, first_sequence BIGINT"


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split it only if it exceeds ``sequence_length``.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids``. A null or empty text yields a chunk containing only ``end_id``.
    Duplicate rows are preserved, since a data mix upweights documents by repeating them.
    """
    ship_package(docs.sparkSession)
    tokenizer_file = tokenizer_file or default_tokenizer_file()

    def chunk_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        ids = load_encoder(tokenizer_file).encode(texts).append(end_id)
        n_chunks = -(-ids.sizes // sequence_length)
        doc_idx = np.repeat(np.arange(len(texts)), n_chunks)
        start = arrays.positions_within_runs(n_chunks) * sequence_length
        length = np.minimum(ids.sizes[doc_idx] - start, sequence_length)
        chunks = Ragged.of_sizes(ids.values.astype("<u4", copy=False), length)
        columns = [
            doc_ids.take(doc_idx),
            start,
            length,
            ids.sizes[doc_idx],
            chunks.to_binary(),
        ]
        return pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_slices(batch["text"], ENCODER_SLICE_BYTES):
                yield chunk_batch(*batch[row_slice].columns)
        # The worker outlives the task and would otherwise retain its buffers in later stages.
        pa.default_memory_pool().release_unused()

    id_field = docs.select("doc_id").schema.toDDL()
    return docs.select("doc_id", "text").mapInArrow(
        chunk_partition,
        f"{id_field}, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Bin-pack chunks by ``length``, adding a zero-based ``sequence_id`` and an ``offset`` in it.

    Only the length histogram is collected to the driver, to choose packing patterns by linear
    programming. Chunks are then ranked by length, and each rank maps to a slot in a pattern. The
    other columns are shuffled once, in the join with these assignments.
    """
    payload = F.struct(
        *(f"`{name}`" for name in chunks.drop("sequence_id", "offset").columns)
    )
    chunks_with_id = checkpoint_frame(
        chunks.select(
            F.monotonically_increasing_id().alias("piece"),
            "length",
            payload.alias("row"),
        )
    )
    ranked = number_rows(
        checkpoint_frame(chunks_with_id.drop("row")), ["length", "piece"]
    ).rows
    plan = plan_bins(dict(ranked.groupBy("length").count().collect()), sequence_length)

    size_indices = F.lit(
        np.searchsorted(plan.sizes, np.arange(sequence_length + 1)).astype(np.int32)
    )
    rank = F.col("seq") - 1
    sequence_idx = F.call_function(
        "div", rank - F.col("first_rank"), F.col("per_sequence")
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("seq"))
    )
    assignments = (
        ranked.withColumn("size_no", size_indices[F.col("length").cast("int")])
        .join(
            broadcast_rows(
                chunks.sparkSession, _iter_placements(plan), _PLACEMENT_SCHEMA
            ),
            "size_no",
        )
        .where((F.col("first_rank") <= rank) & (rank < F.col("end_rank")))
        .withColumn("sequence_id", F.col("first_sequence") + sequence_idx)
        .select(
            "piece",
            "sequence_id",
            (cumulative_length - F.col("length")).alias("offset"),
        )
    )
    assigned_chunks = chunks_with_id.join(assignments.hint("shuffle_hash"), "piece")
    return assigned_chunks.select("row.*", "sequence_id", "offset")


def _iter_placements(plan: CuttingPlan) -> Iterator[tuple[int, ...]]:
    """Yield ``_PLACEMENT_SCHEMA`` rows that map rank ranges to each pattern's sequences."""
    first_sequence_ids = np.cumsum(plan.times) - plan.times
    rank = 0
    for size_idx, pattern_idx in np.argwhere(plan.patterns.T).tolist():
        per_sequence = int(plan.patterns[pattern_idx, size_idx])
        end_rank = rank + per_sequence * int(plan.times[pattern_idx])
        yield size_idx, rank, end_rank, per_sequence, int(
            first_sequence_ids[pattern_idx]
        )
        rank = end_rank


def assemble_sequences(
    assigned_chunks: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    padding_id: int = PADDING_ID,
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids``, ``n_tokens``, ``doc_ids`` and ``offsets``.

    The ids are padded to ``sequence_length`` unless the token count is a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate(F.col("pieces.ids"), F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(
        ids, F.lit(4 * sequence_length), F.lit(padding_id.to_bytes(4, "little"))
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.when(F.bit_count("n_tokens") == 1, ids)
            .otherwise(padded_ids)
            .alias("ids"),
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
