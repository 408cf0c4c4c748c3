"""Global row numbering, running aggregates and batch assignment.

An unpartitioned window would send every row through a single task. To avoid that, rows are split
into ordered chunks. Each chunk is aggregated to one row, those aggregates are accumulated, and
each chunk is then offset by the total of the preceding chunks.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.runtime import (
    MAX_BROADCAST_ROWS,
    broadcast_rows,
    materialize,
    shuffle_partitions,
)


class CumulativeResult(NamedTuple):
    """A DataFrame with a running count or aggregate, and its final value."""

    rows: DataFrame
    total: Any


def number_chunks(
    df: DataFrame,
    chunk_by: Sequence[str],
    order_by: Sequence[Column | str],
    first_seq: int = 1,
    **chunk_cols: Column,
) -> CumulativeResult:
    """Assign row numbers to rows that are already sorted within each chunk.

    A chunk is the set of rows sharing a ``chunk_by`` key and must be contiguous in one partition.
    ``chunk_cols`` adds numeric or date columns derived from that key. Chunks are ordered by
    ``order_by``, whose first entry identifies the source.

    Also adds ``source_no`` (0-based source index), ``line_no`` (1-based row number within the
    source) and ``seq`` (global row number, starting at ``first_seq``).
    """
    with_row_ids = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    global_window = Window.partitionBy(F.lit(0)).orderBy(*order_by, *chunk_by)
    source_window = Window.partitionBy(F.lit(0), order_by[0]).orderBy(
        *order_by, *chunk_by
    )
    chunk_hash = F.xxhash64(*chunk_by).alias("_chunk_hash")
    offsets = materialize(
        with_row_ids.groupBy(*chunk_by)
        .agg(F.max("_row").alias("_last_row"), F.count("*").alias("_size"))
        .withColumns(chunk_cols)
        .coalesce(1)
        .select(
            chunk_hash,
            *chunk_cols,
            (F.dense_rank().over(global_window.orderBy(order_by[0])) - 1).alias(
                "source_no"
            ),
            (F.sum("_size").over(source_window) - F.col("_last_row")).alias("line_no"),
            (
                F.sum("_size").over(global_window) - F.col("_last_row") + first_seq - 1
            ).alias("seq"),
            "_size",
        )
    )
    n_chunks, total = offsets.coalesce(1).agg(F.count("*"), F.sum("_size")).first()
    lookup = F.broadcast(offsets) if n_chunks <= MAX_BROADCAST_ROWS else offsets
    numbers = (F.col(name) + F.col("_row") for name in ("line_no", "seq"))
    cols = [*df.columns, *chunk_cols, "source_no"]
    result = (
        with_row_ids.select("*", chunk_hash)
        .join(lookup, "_chunk_hash")
        .select(*cols, *numbers)
    )
    return CumulativeResult(result.toDF(*cols, "line_no", "seq"), total or 0)


def natural_sort_key(name: Column | str) -> Column:
    """Return a natural sort key, so that ``part-9`` sorts before ``part-10``."""
    padded = F.regexp_replace(name, "[0-9]+", "0" * 19 + "$0")
    return F.concat(F.regexp_replace(padded, "0*([0-9]{20,})", "$1"), F.lit(" "), name)


def sort_into_chunks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID as ``_chunk``."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("_chunk", F.spark_partition_id())


def number_rows(
    df: DataFrame, order_by: Sequence[str], source: str | None = None
) -> CumulativeResult:
    """Sort rows by ``source`` and ``order_by``, then number them with :func:`number_chunks`."""
    source_cols = [source] if source else []
    chunks = sort_into_chunks(df, [*source_cols, *order_by])
    numbered, total = number_chunks(
        chunks, [*source_cols, "_chunk"], [source or F.lit(0)]
    )
    return CumulativeResult(numbered.drop("_chunk"), total)


def running_sums(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> CumulativeResult:
    """Add a running sum column, including the current row, for each entry in ``values``.

    The result's ``total`` maps each column name to its sum over all rows.
    """
    return _running_aggregate(df, order_by, values, F.sum, operator.add, operator.add)


def running_maxima(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> CumulativeResult:
    """Add a running maximum column for each entry in ``values``. See :func:`running_sums`."""
    return _running_aggregate(df, order_by, values, F.max, max, F.greatest)


def _running_aggregate(
    df: DataFrame,
    order_by: Sequence[Column | str],
    values: dict[str, Column],
    aggregate: Callable[[str], Column],
    combine_scalars: Callable[[Any, Any], Any],
    combine_columns: Callable[[Column, Column], Column],
) -> CumulativeResult:
    """Compute running aggregates. Requires non-null numeric values and a unique sort key."""
    # Range boundaries are sampled, so materialize the chunks to keep both reads consistent.
    chunks = materialize(
        df.repartitionByRange(*order_by).withColumns(
            {**values, "_chunk": F.spark_partition_id()}
        )
    )
    summary = chunks.groupBy("_chunk").agg(
        *(aggregate(name).alias(f"_{name}") for name in values)
    )
    summaries = sorted(summary.collect())
    cumulative = {
        name: [
            None,
            *accumulate((row[f"_{name}"] for row in summaries), combine_scalars),
        ]
        for name in values
    }
    offset_rows = list(
        zip((row["_chunk"] for row in summaries), *cumulative.values(), strict=False)
    )
    offsets = broadcast_rows(df.sparkSession, offset_rows, summary.schema.toDDL())
    chunk_window = (
        Window.partitionBy("_chunk")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        name: F.coalesce(combine_columns(F.col(f"_{name}"), F.col(name)), name)
        for name in values
    }
    # Hash partitioning on so few chunk IDs would give some tasks several chunks and others none.
    result = (
        chunks.repartitionById(shuffle_partitions(df.sparkSession), "_chunk")
        .withColumns({name: aggregate(name).over(chunk_window) for name in values})
        .join(offsets, "_chunk")
        .withColumns(running_cols)
        .select(*df.columns, *values)
    )
    return CumulativeResult(
        result, {name: totals[-1] for name, totals in cumulative.items()}
    )


def seq_to_batch_id(seq: Column | str, size: int, first_short: bool = True) -> Column:
    """Map the 1-based line number ``seq`` to a 0-based batch ID.

    With ``first_short``, a new batch starts at every multiple of ``size``, as in the batch
    reports, so batch 0 is one line short. Otherwise batch 0 is full-sized too.
    """
    if size < 1:
        raise ValueError("a batch holds at least one line")
    seq_col = F.col(seq) if isinstance(seq, str) else seq
    return F.call_function("div", seq_col if first_short else seq_col - 1, F.lit(size))


def assign_batches(
    numbered: CumulativeResult,
    size: int,
    first_short: bool = True,
    drop_tail: bool = False,
) -> DataFrame:
    """Add ``batch_id`` to numbered rows and flag the last batch with ``is_tail``."""
    last_batch = seq_to_batch_id(F.lit(numbered.total), size, first_short)
    batches = numbered.rows.withColumn(
        "batch_id", seq_to_batch_id("seq", size, first_short)
    )
    batches = batches.withColumn("is_tail", F.col("batch_id") == last_batch)
    return batches.where(~F.col("is_tail")) if drop_tail else batches


def union_archives(*archives: DataFrame) -> DataFrame:
    """Union archives without deduplicating, adding each archive's index as ``source_no``."""
    numbered = (df.withColumn("source_no", F.lit(i)) for i, df in enumerate(archives))
    return reduce(DataFrame.unionByName, numbered)
