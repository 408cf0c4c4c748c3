"""Tests for burst detection against brute-force search, and forecasts on held-out hours."""

import datetime
import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import groupby, product
from statistics import fmean

from pyspark.sql import functions as F

from postpulse.learning.forecast import forecast_last_hours
from postpulse.operators import bursts
from postpulse.operators.burst_states import detect_burst_segments
from postpulse.operators.events import discover_events
from postpulse.operators.series import fill_gaps
from postpulse.plans import inputs
from postpulse.plans.bursts import burst_state_segments
from postpulse.plans.series import forecast_hourly_counts
from postpulse.plans.series_sql import FILL_SERIES_GAPS
from postpulse.runtime import create_local_dataframe
from tests.support import assert_rows, at, rows, run_sql

HOUR = datetime.timedelta(hours=1)


def hour(offset):
    return at("2020-02-01") + offset * HOUR


def make_series_df(spark, series):
    bins = [
        (str(series_id), hour(offset), n)
        for series_id, counts in enumerate(series)
        for offset, n in enumerate(counts)
    ]
    return create_local_dataframe(
        spark, bins, "label STRING, bin_start TIMESTAMP, n BIGINT"
    )


def load_hourly_series(data_dir):
    """Load the gap-filled hourly counts for each label."""
    series = defaultdict(dict)
    for label, start, _, _, n, _ in rows(run_sql(data_dir, FILL_SERIES_GAPS)):
        series[label][start] = n
    return series


def brute_force_threshold(counts):
    """Return the largest non-burst count by trying every threshold in exact arithmetic."""

    def sum_squared_errors(group):
        return sum((n - Fraction(sum(group), len(group))) ** 2 for n in group)

    def compute_split_cost(threshold):
        low = [n for n in counts if n <= threshold]
        high = [n for n in counts if n > threshold]
        return sum_squared_errors(low) + sum_squared_errors(high)

    return min(sorted(set(counts), reverse=True), key=compute_split_cost)


def test_burst_flags_match_optimal_threshold_at_any_magnitude(spark):
    base_series = [
        counts for length in (1, 2, 3, 5) for counts in product(range(4), repeat=length)
    ]
    series = [
        [n * factor for n in counts]
        for counts in base_series
        for factor in (1, 10**15 + 1)
    ]
    expected = [
        (str(series_id), hour(offset))
        for series_id, counts in enumerate(series)
        for offset, n in enumerate(counts)
        if n > brute_force_threshold(counts)
    ]
    flagged_df = bursts.flag_bursts(make_series_df(spark, series))
    assert_rows(flagged_df.where("is_burst").select("label", "bin_start"), expected)


def test_missing_bins_count_as_zeros(spark):
    rng = random.Random(1)
    series = [[1, *rng.choices([0, 0, 0, 1, 2, 5, 9], k=20), 0] for _ in range(50)]
    sparse_df = make_series_df(spark, series).where(
        (F.col("n") > 0) | (F.col("bin_start") == hour(21))
    )
    columns = ("label", "bin_start", "is_burst", "center")
    expected_df = bursts.flag_bursts(fill_gaps(sparse_df)).where(~F.col("is_filled"))
    assert_rows(
        bursts.flag_bursts(sparse_df).select(*columns),
        rows(expected_df.select(*columns)),
    )


def test_simultaneous_bursts_merge_only_if_they_share_posts(spark):
    texts = [(0, "calm"), (48, "calm")] + [(5, "#a #B")] * 10 + [(6, "#b")] * 10
    texts += [(5, "#c")] * 11 + [(5, "#a #c")] + [(30, "#a")] * 10
    posts = create_local_dataframe(
        spark,
        (
            (arrival_id, hour(offset), text)
            for arrival_id, (offset, text) in enumerate(texts)
        ),
        "arrival_id BIGINT, created_at TIMESTAMP, text STRING",
    )
    assert_rows(
        discover_events(posts),
        [
            (hour(5), hour(7), "#b", 2, 31),
            (hour(5), hour(6), "#c", 1, 12),
            (hour(30), hour(31), "#a", 1, 10),
        ],
    )


def compute_emission_cost(counts, n, in_burst):
    rate = fmean(counts) * (3 if in_burst else 1)
    return rate - n * math.log(rate)


def compute_path_cost(counts, states):
    n_bursts = sum(state for state, _ in groupby(states))
    emission_cost = sum(
        compute_emission_cost(counts, *step)
        for step in zip(counts, states, strict=True)
    )
    return emission_cost + n_bursts * math.log(len(counts)), sum(states)


def viterbi_decode(counts):
    """Decode burst states with textbook Viterbi, storing the full best path to each state."""
    best_paths = {0: (0.0, []), 1: (math.inf, [])}
    for n in counts:
        best_paths = {
            state: min(
                (
                    cost
                    + compute_emission_cost(counts, n, state)
                    + (state > prev_state) * math.log(len(counts)),
                    [*path, state],
                )
                for prev_state, (cost, path) in best_paths.items()
            )
            for state in (0, 1)
        }
    return min(best_paths.values())[1]


def extract_burst_segments(label, first_hour, counts, states):
    for state, run in groupby(range(len(counts)), key=states.__getitem__):
        offsets = list(run)
        if state:
            start = first_hour + offsets[0] * HOUR
            end = first_hour + (offsets[-1] + 1) * HOUR
            yield label, start, end, sum(counts[offset] for offset in offsets)


def test_state_segments_match_minimum_cost_path(spark):
    rng = random.Random(2)
    series = [
        rng.choices([0, 0, 0, 0, 1, 2, 4, 9], k=rng.randint(1, 9)) for _ in range(200)
    ]
    expected = []
    for series_id, counts in enumerate(series):
        if any(counts):
            paths = product((0, 1), repeat=len(counts))
            _, states = min((compute_path_cost(counts, path), path) for path in paths)
            expected += extract_burst_segments(str(series_id), hour(0), counts, states)
    assert len(expected) > 50
    assert_rows(detect_burst_segments(make_series_df(spark, series)), expected)


def test_short_dip_does_not_split_segment(spark):
    dense_df = make_series_df(spark, [[1] * 30 + [20, 3, 20] + [1] * 30])
    assert_rows(detect_burst_segments(dense_df), [("0", hour(30), hour(33), 43)])
    assert bursts.burst_episodes(dense_df).count() == 2


def test_state_segments_match_viterbi_reference(spark, data_dir):
    expected = []
    for label, series in load_hourly_series(data_dir).items():
        if any(counts := list(series.values())):
            expected += extract_burst_segments(
                label, min(series), counts, viterbi_decode(counts)
            )
    assert_rows(burst_state_segments(spark, data_dir), expected)


def test_forecast_beats_mean_baseline_on_last_day(spark, data_dir):
    series = {
        label: bins
        for label, bins in load_hourly_series(data_dir).items()
        if len(bins) >= 72
    }
    forecasts = rows(forecast_hourly_counts(spark, data_dir))
    held_out = [
        (label, *item)
        for label, bins in series.items()
        for item in list(bins.items())[-24:]
    ]
    assert [row[:3] for row in forecasts] == held_out
    assert all(0 <= forecast < math.inf for *_, forecast in forecasts)

    means = {label: fmean(list(bins.values())[:-24]) for label, bins in series.items()}
    error = fmean(
        abs(math.log1p(forecast) - math.log1p(n)) for *_, n, forecast in forecasts
    )
    baseline_error = fmean(
        abs(math.log1p(means[label]) - math.log1p(n)) for label, _, n, _ in forecasts
    )
    assert error <= 0.9 * baseline_error


def test_forecast_has_no_target_leakage(spark, awkward):
    dense_df = inputs.read_dense_series(spark, awkward)
    join_keys = ["label", "bin_start"]
    forecasts = forecast_last_hours(dense_df).drop("n")
    perturbed_df = dense_df.join(forecasts, join_keys, "left").withColumn(
        "n", F.nvl2("forecast", F.lit(10**6), "n")
    )
    assert_rows(
        forecast_last_hours(perturbed_df.drop("forecast")).drop("n"), rows(forecasts)
    )
