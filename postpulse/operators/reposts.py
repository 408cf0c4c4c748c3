"""Size and speed metrics for repost cascades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.defaults import TOPIC_KEYWORD
from postpulse.functions import clock
from postpulse.functions.text import has_keyword
from postpulse.runtime import materialize


def summarize_cascades(reposts: DataFrame, pattern: str = TOPIC_KEYWORD) -> DataFrame:
    """Aggregate the output of :func:`~postpulse.sources.post_json.parse_reposts` by source post.

    Reposts are deduplicated, keeping the first record by ``file_day`` and ``line_id``. The source
    post's timestamp, author and ``on_topic`` flag come from its first repost in that order.
    ``half_delay_s`` and ``last_delay_s`` are the seconds taken to reach 50% and 100% of reposts.
    """
    repost_record = F.struct(
        "file_day",
        "line_id",
        "created_at",
        "user_id",
        F.col("source.post_id").alias("source_id"),
        F.col("source.created_at").alias("source_at"),
        F.col("source.user_id").alias("source_user_id"),
        has_keyword("source.text", pattern).alias("on_topic"),
    )
    deduplicated = materialize(
        reposts.groupBy("post_id")
        .agg(F.min(repost_record).alias("first"))
        .select("first.*")
    )
    source_cols = ("source_at", "source_user_id", "on_topic")
    cascades = deduplicated.groupBy("source_id").agg(
        F.min(F.struct("file_day", "line_id", *source_cols)).alias("first"),
        F.count("*").alias("n_reposts"),
        F.count_distinct("user_id").alias("n_authors"),
        F.max("created_at").alias("last_at"),
    )
    delays = (
        clock.seconds_between("first.source_at", f"{stage}_at")
        .cast("long")
        .alias(f"{stage}_delay_s")
        for stage in ("half", "last")
    )
    return cascades.join(_median_repost_times(deduplicated), "source_id").select(
        "source_id",
        *(f"first.{name}" for name in source_cols),
        "n_reposts",
        "n_authors",
        *delays,
    )


def _median_repost_times(reposts: DataFrame) -> DataFrame:
    """Return the median repost time of each source post as ``half_at``.

    Pre-aggregating by second keeps window partitions small, even for viral posts.
    """
    source_window = Window.partitionBy("source_id")
    running_count = F.sum("count").over(source_window.orderBy("created_at"))
    return (
        reposts.groupBy("source_id", "created_at")
        .count()
        .withColumn(
            "is_halfway", 2 * running_count >= F.sum("count").over(source_window)
        )
        .where("is_halfway")
        .groupBy("source_id")
        .agg(F.min("created_at").alias("half_at"))
    )
