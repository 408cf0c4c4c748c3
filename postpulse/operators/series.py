"""Time series of counts, with columns ``label``, ``bin_start`` and ``n``.

Subtotals are aggregated by hour before any window function runs. Each label then has at most
8,784 rows per year, so window partition size depends on the time range, not on post volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from postpulse.functions import clock
from postpulse.runtime import materialize

# Repeat rows in blocks, so that a long gap caused by one bad date does not build a huge array.
_REPEAT_BLOCK_SIZE = 10_000


def label_time_window() -> WindowSpec:
    """Return a window partitioned by ``label`` and ordered by ``bin_start``."""
    return Window.partitionBy("label").orderBy("bin_start")


def _sum_subtotals() -> Column:
    """Sum ``n``, treating null and negative subtotals as 0."""
    return F.sum(F.greatest("n", F.lit(0))).alias("n")


def rebin(series: DataFrame, seconds: int = clock.HOUR) -> DataFrame:
    """Sum subtotals into fixed-width bins, assigning each row by its start time."""
    bin_start = clock.floor_time("bin_start", seconds).alias("bin_start")
    return series.groupBy("label", bin_start).agg(_sum_subtotals())


def rebin_widths(series: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Apply :func:`rebin` at several widths (``duration_s``) in a single scan.

    Every width must be a multiple of the smallest.
    """
    min_width = min(widths)
    if any(width % min_width for width in widths):
        raise ValueError("every width must be a multiple of the least")
    return (
        rebin(series, min_width)
        .withColumn("duration_s", F.explode(F.lit(list(widths)).cast("array<bigint>")))
        .withColumn("bin_start", clock.floor_time("bin_start", F.col("duration_s")))
        .groupBy("label", "duration_s", "bin_start")
        .agg(_sum_subtotals())
    )


def rebin_local_days(series: DataFrame, zone: str) -> DataFrame:
    """Sum subtotals by calendar day in ``zone``. Days may last 23 or 25 hours because of DST."""
    start = clock.day_start("local_day", zone)
    end = clock.day_start(F.date_add("local_day", 1), zone)
    return (
        series.withColumn("local_day", clock.to_local_date("bin_start", zone))
        .groupBy("label", "local_day")
        .agg(
            _sum_subtotals(),
            F.count_distinct(clock.floor_time("bin_start"))
            .cast("int")
            .alias("n_hours"),
        )
        .select(
            "label",
            "local_day",
            start.alias("day_start"),
            clock.seconds_between(start, end).cast("long").alias("duration_s"),
            "n",
            "n_hours",
        )
    )


def fill_gaps(series: DataFrame, seconds: int = clock.HOUR) -> DataFrame:
    """Zero-fill missing bins in a rebinned series, between each label's first and last bin.

    Adds ``duration_s``, a 0-based ``bin_index``, and ``is_filled`` to flag the inserted bins.
    """
    next_start = F.lead("bin_start").over(label_time_window())
    first_start = F.first("bin_start").over(label_time_window())
    step = F.col("step")
    indexed = series.withColumns(
        {
            "reach": F.coalesce(
                clock.bins_between("bin_start", next_start, seconds), F.lit(1)
            ),
            "bin_index": clock.bins_between(first_start, "bin_start", seconds),
        }
    )
    # Each bin also generates the empty bins after it, which avoids a join with a calendar table.
    return repeat_rows(indexed, "reach").select(
        "label",
        clock.add_seconds("bin_start", step * seconds).alias("bin_start"),
        F.lit(seconds).cast("long").alias("duration_s"),
        (F.col("bin_index") + step).alias("bin_index"),
        F.when(step == 0, F.col("n")).otherwise(0).alias("n"),
        (step > 0).alias("is_filled"),
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (at least 1), adding a 0-based ``step`` index."""
    blocks = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_REPEAT_BLOCK_SIZE))
    steps = F.sequence(
        "_block", F.least(F.col("_block") + _REPEAT_BLOCK_SIZE, count_col) - 1
    )
    return df.withColumn("_block", F.explode(blocks)).withColumn(
        "step", F.explode(steps)
    )


def to_dense_hourly(series: DataFrame) -> DataFrame:
    """Resample raw subtotals into a zero-filled hourly series."""
    return fill_gaps(rebin(series))


def trailing_scores(
    dense: DataFrame, lookback: int = 24, threshold: float = 5.0
) -> DataFrame:
    """Compute each bin's Poisson z-score against the mean of the previous ``lookback`` bins."""
    baseline = F.col("baseline")
    return (
        dense.withColumn(
            "baseline", F.avg("n").over(label_time_window().rowsBetween(-lookback, -1))
        )
        .where(F.col("bin_index") >= lookback)
        .withColumn(
            "score", (F.col("n") - baseline) / F.sqrt(F.greatest(baseline, F.lit(1.0)))
        )
        .withColumn("is_alert", F.col("score") >= threshold)
        .select("label", "bin_start", "n", "baseline", "score", "is_alert")
    )


def detect_seasonal_outliers(
    dense: DataFrame, min_count: int = 10, min_ratio: float = 3.0
) -> DataFrame:
    """Return hours whose count far exceeds the label's median for that hour of day."""
    hour_of_day_window = Window.partitionBy("label", clock.hour_of_day("bin_start"))
    return (
        dense.withColumn("expected", F.median("n").over(hour_of_day_window))
        .withColumn("ratio", (F.col("n") + 1) / (F.col("expected") + 1))
        .where((F.col("n") >= min_count) & (F.col("ratio") >= min_ratio))
        .select("label", "bin_start", "n", "expected", "ratio")
    )


def detect_surges(
    hourly: DataFrame, min_count: int = 5, factor: float = 6
) -> DataFrame:
    """Return hours whose count is at least ``factor`` times the mean of the previous 24 hours.

    Missing hours count as 0.
    """
    trailing_day_window = (
        Window.partitionBy("label")
        .orderBy(F.unix_seconds("bin_start"))
        .rangeBetween(-clock.DAY, -clock.HOUR)
    )
    n = F.col("n")
    return hourly.select(
        "label",
        "bin_start",
        n,
        F.coalesce(F.sum(n).over(trailing_day_window), F.lit(0)).alias("n_before"),
    ).where((n >= min_count) & (n * 24 >= F.col("n_before") * factor))


def lagged_correlations(
    hourly: DataFrame, span: DataFrame, max_lag: int = 6
) -> DataFrame:
    """Cross-correlate the counts of each pair of labels at lags of up to ``max_lag`` hours.

    ``span`` is a single row with the ``first`` and ``last`` hour to cover. A positive ``lag_hours``
    means that ``label_b`` lags ``label_a``. The output is quadratic in the number of labels, so
    this is meant for a small watchlist; its cost does not depend on the number of posts.
    """
    hourly = materialize(hourly)
    bounds = span.select(F.array("first", "last")).scalar()
    padding = hourly.select("label").distinct().withColumn("ends", bounds)
    padding = padding.select(
        "label", F.explode("ends").alias("bin_start"), F.lit(0).alias("n")
    )
    dense = to_dense_hourly(hourly.select(*padding.columns).unionByName(padding))

    shifted = F.array(
        *(
            F.lead("n", lag).over(label_time_window())
            for lag in range(-max_lag, max_lag + 1)
        )
    )
    series_a = dense.select(
        F.col("label").alias("label_a"), "bin_index", F.col("n").alias("x")
    )
    series_b = dense.select(
        F.col("label").alias("label_b"), "bin_index", shifted.alias("shifted")
    )
    return (
        series_a.join(series_b, "bin_index")
        .where(F.col("label_a") < F.col("label_b"))
        .select("label_a", "label_b", "x", F.posexplode("shifted").alias("pos", "y"))
        .withColumn("x", F.when(F.col("y").isNotNull(), F.col("x")))
        .groupBy("label_a", "label_b", (F.col("pos") - max_lag).alias("lag_hours"))
        .agg(
            F.count("y").alias("n_hours"),
            F.try_divide(
                F.covar_pop("x", "y"), F.sqrt(F.var_pop("x") * F.var_pop("y"))
            ).alias("correlation"),
        )
    )


def hour_span(posts: DataFrame) -> DataFrame:
    """Return a single row with the earliest (``first``) and latest (``last``) ``bin_start``."""
    return posts.agg(
        F.min("bin_start").alias("first"), F.max("bin_start").alias("last")
    )
