"""Data quality metrics for malformed, duplicate, late and missing input."""

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import clock
from postpulse.operators.ordering import running_maxima
from postpulse.runtime import create_local_dataframe, materialize

_COUNTED_KINDS = {
    "n_blank": "blank",
    "n_not_json": "not_json",
    "n_notices": "notice",
    "n_no_text": "no_text",
    "n_bad_time": "bad_time",
    "n_posts": "post",
}


def archive_quality(
    classified: DataFrame, expected_days: Iterable[datetime.date] = ()
) -> DataFrame:
    """Count classified lines per day and kind, along with late and duplicate posts.

    Returns one row per day from the earliest to the latest observed or expected date.
    ``is_missing`` flags days with no lines.
    """
    kind = F.when(F.col("is_notice"), "notice").otherwise(
        F.coalesce("reason", F.lit("post"))
    )
    is_post = F.col("kind") == "post"
    line_counts = (
        classified.withColumn("kind", kind)
        .groupBy("file_day", "kind", F.when(is_post, F.col("post_id")).alias("post_id"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(
                is_post & (clock.to_local_date("created_at") < F.col("file_day"))
            ).alias("n_late"),
        )
    )
    # Every line for a post ID is a duplicate, except one (arbitrary) line on its first day.
    is_first_day = F.col("file_day") == F.min("file_day").over(
        Window.partitionBy("post_id")
    )
    duplicates = _line_count_if(
        F.col("post_id").isNotNull(), F.col("n") - is_first_day.cast("long")
    )
    daily_counts = materialize(
        line_counts.withColumn("n_repeats", duplicates)
        .groupBy("file_day")
        .agg(
            F.sum("n").alias("n_lines"),
            *(
                F.sum(_line_count_if(F.col("kind") == value, F.col("n"))).alias(name)
                for name, value in _COUNTED_KINDS.items()
            ),
            F.sum("n_late").alias("n_late"),
            F.sum("n_repeats").alias("n_repeats"),
        )
    )
    expected_df = create_local_dataframe(
        classified.sparkSession, ([day] for day in expected_days), "file_day DATE"
    )
    date_spine = (
        expected_df.union(daily_counts.select("file_day"))
        .agg(
            F.sequence(
                F.min(F.unix_date("file_day")), F.max(F.unix_date("file_day"))
            ).alias("days")
        )
        .select(F.explode("days").alias("day"))
        .select(F.date_from_unix_date("day").alias("file_day"))
    )
    return (
        date_spine.join(daily_counts, "file_day", "left")
        .select(
            "file_day",
            F.col("n_lines").isNull().alias("is_missing"),
            *daily_counts.columns[1:],
        )
        .fillna(0)
    )


def _line_count_if(condition: Column, n_lines: Column) -> Column:
    return F.when(condition, n_lines).otherwise(0)


def lateness_profile(
    posts: DataFrame,
    watermark_delays_s: Sequence[int] = (0, 60, 600, 3600, 7200, 86400),
) -> DataFrame:
    """Compute the share of posts a stream would drop as late, per day and watermark delay.

    Lateness is how far a post's event time lags the maximum event time seen before it arrived.
    """
    event_times = posts.select("arrival_id", "created_at").dropna()
    created_us = F.unix_micros("created_at")
    arrivals, _ = running_maxima(event_times, ["arrival_id"], latest=created_us)
    lateness_s = (F.col("latest") - created_us) / 1_000_000
    counts_by_delay = (
        F.struct(
            F.lit(delay_s).cast("long").alias("allowance_s"),
            F.count("*").alias("n_posts"),
            F.count_if(lateness_s > delay_s).alias("n_late"),
        )
        for delay_s in watermark_delays_s
    )
    return (
        arrivals.groupBy(clock.to_local_date("created_at").alias("post_day"))
        .agg(F.array(*counts_by_delay).alias("tallies"))
        .select("post_day", F.inline("tallies"))
        .withColumn("late_share", F.col("n_late") / F.col("n_posts"))
    )
