"""Filtering and formatting of posts. All functions also support streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.defaults import TOPIC_KEYWORD
from postpulse.functions import clock, layouts
from postpulse.functions.text import flatten_newlines, has_keyword


def filter_non_null_text(posts: DataFrame) -> DataFrame:
    """Keep posts with non-null text, including empty strings."""
    return posts.where(F.col("text").isNotNull())


def dated(posts: DataFrame) -> DataFrame:
    """Keep posts with text and a timestamp, adding UTC ``post_day`` and hourly ``bin_start``."""
    return (
        filter_non_null_text(posts)
        .where(F.col("created_at").isNotNull())
        .withColumns(
            {
                "post_day": clock.to_local_date("created_at"),
                "bin_start": clock.floor_time("created_at"),
            }
        )
    )


def project_posts(posts: DataFrame, zone: str = clock.UTC) -> DataFrame:
    """Flatten newlines in ``text`` and add ``hour_key`` in time zone ``zone``."""
    return posts.withColumns(
        {
            "text": flatten_newlines("text"),
            "hour_key": clock.hour_key("created_at", zone),
        }
    )


def filter_hours(
    posts: DataFrame, start: int = 0, end: int = 5, zone: str = clock.UTC
) -> DataFrame:
    """Keep posts created from hour ``start`` up to hour ``end``. The range may span midnight."""
    return posts.where(clock.is_in_hour_range("created_at", start, end, zone))


def filter_keyword(posts: DataFrame, pattern: str = TOPIC_KEYWORD) -> DataFrame:
    """Keep posts whose text contains a match for the regex ``pattern``, ignoring ASCII case."""
    return posts.where(has_keyword("text", pattern))


def describe_posts(posts: DataFrame) -> DataFrame:
    """Add a readable ``description`` with author, time and text; null if text or time is null."""
    description = layouts.render(
        layouts.POST,
        user_name=F.coalesce("user_name", F.lit("null")),
        time=clock.format_gmt("created_at"),
        text=flatten_newlines("text"),
    )
    is_complete = F.col("text").isNotNull() & F.col("created_at").isNotNull()
    return posts.withColumn("description", F.when(is_complete, description))
