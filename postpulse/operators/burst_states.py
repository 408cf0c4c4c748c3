"""Burst detection as the minimum-cost path through a calm/burst state model (Kleinberg, 2002).

Only the *margin* between the two best paths is tracked: the cost of ending an hour in the burst
state minus the cost of ending it in the calm state. If the margin exceeds the transition cost of
entering a burst, the hour is calm regardless of later data. If it is negative, the hour is in a
burst. Otherwise the hour is unresolved and takes the state of the next resolved hour. A single
forward pass therefore finds all segments.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import clock

_SEGMENT_SCHEMA = "STRUCT<segment_start: TIMESTAMP, segment_end: TIMESTAMP, n: BIGINT>"
# ``start`` and ``n`` cover all hours since the last calm hour. ``open`` covers the subset of those
# hours confirmed to be in a burst.
_STATE_SCHEMA = f"""
    STRUCT<margin: DOUBLE, closed: ARRAY<{_SEGMENT_SCHEMA}>, start: TIMESTAMP, n: BIGINT, open: {_SEGMENT_SCHEMA}>
"""


def detect_burst_segments(
    dense_series: DataFrame, rate_ratio: float = 3.0
) -> DataFrame:
    """Return the burst segments of dense hourly series: label, segment_start, segment_end and n.

    The Poisson rate is the series mean for calm hours and ``rate_ratio`` times the mean for burst
    hours. Entering a burst costs the log of the series length, so short dips do not split a
    segment. Each label's hours are collected into one array, bounded in size by the time range.
    """
    mean = F.avg("n").over(Window.partitionBy("label"))
    # Per-hour cost in the burst state minus the cost in the calm state.
    cost_delta = (rate_ratio - 1) * mean - F.col("n") * math.log(rate_ratio)
    segments = F.aggregate(
        "hours", _make_state(F.col("price"), F.array()), _update_state, _get_segments
    )
    return (
        dense_series.select(
            "label", F.struct("bin_start", "n", cost_delta.alias("extra")).alias("hour")
        )
        .groupBy("label")
        .agg(F.sort_array(F.collect_list("hour")).alias("hours"))
        .withColumn("price", F.log(F.size("hours")))
        .select("label", F.inline(segments))
    )


def _make_state(
    margin: Column, closed: Column, start=None, n=0, open_segment=None
) -> Column:
    return F.struct(*map(F.lit, (margin, closed, start, n, open_segment))).cast(
        _STATE_SCHEMA
    )


def _update_state(state: Column, hour: Column) -> Column:
    transition_cost = F.col("price")
    margin = (
        F.least(F.greatest(state["margin"], F.lit(0.0)), transition_cost)
        + hour["extra"]
    )
    start = F.coalesce(state["start"], hour["bin_start"])
    n = state["n"] + hour["n"]
    extended_segment = F.struct(
        start, clock.add_seconds(hour["bin_start"], clock.HOUR), n
    )
    return (
        F.when(margin >= transition_cost, _make_state(margin, _get_segments(state)))
        .when(
            margin < 0, _make_state(margin, state["closed"], start, n, extended_segment)
        )
        .otherwise(_make_state(margin, state["closed"], start, n, state["open"]))
    )


def _get_segments(state: Column) -> Column:
    return F.concat(state["closed"], F.array_compact(F.array(state["open"])))
