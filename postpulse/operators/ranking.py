"""Ranking and top-k selection of counts. Ties are always broken, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.operators.ordering import running_sums


def frequency_order(item_col: str = "word") -> list[Column]:
    """Return the ranking sort order: ``n`` descending, then ``item_col`` in code-point order."""
    return [F.desc("n"), F.asc(item_col)]


def sort_by_count(counts: DataFrame) -> DataFrame:
    """Sort word counts by descending frequency."""
    return counts.orderBy(*frequency_order())


def top_k(
    df: DataFrame,
    k: int = 10,
    group_by: Sequence[str] = (),
    order_by: Sequence[Column | str] | None = None,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Each task keeps only ``k`` rows per group before the shuffle, so groups can be arbitrarily
    large.
    """
    sort_cols = frequency_order() if order_by is None else order_by
    candidates = df if group_by else df.orderBy(*sort_cols).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*sort_cols))
    return candidates.withColumn(rank, row_number).where(F.col(rank) <= k)


def rank_vocabulary(counts: DataFrame) -> DataFrame:
    """Rank all words by frequency and add their cumulative share of occurrences."""
    ranked, totals = running_sums(
        counts, frequency_order(), rank=F.lit(1), cumulative_share=F.col("n")
    )
    return ranked.withColumn(
        "cumulative_share",
        F.col("cumulative_share") / F.lit(totals["cumulative_share"]),
    )
