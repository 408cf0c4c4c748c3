"""Word frequency trends and keyword ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.defaults import TRENDING_BATCH_SIZE
from postpulse.functions import clock
from postpulse.operators.graphs import weighted_pagerank
from postpulse.operators.ordering import assign_batches, number_rows
from postpulse.operators.posts import dated, filter_hours
from postpulse.operators.ranking import frequency_order, top_k
from postpulse.operators.words import (
    content_words,
    count_in_batch_windows,
    count_words,
    count_words_with_hour,
    drop_words,
    explode_words,
    tokenize,
)
from postpulse.runtime import materialize


def rank_tokens(
    posts: DataFrame,
    stop_words: DataFrame,
    group_by: Sequence[str] = (),
    order_col: str = "created_at",
    zone: str = clock.UTC,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` most frequent tokens per group, each with the hour it first occurred.

    Only stop words are removed, so results can include the repost marker, punctuation and the
    empty token.
    """
    counts = count_words_with_hour(tokenize(posts), group_by, order_col, zone)
    return top_k(drop_words(counts, stop_words), k, group_by).select(
        *group_by, "rank", "word", "n", "hour_key"
    )


def trending_in_batches(
    posts: DataFrame,
    stop_words: DataFrame,
    batch_size: int = TRENDING_BATCH_SIZE,
    k: int = 10,
) -> DataFrame:
    """Build the trending-word report from a table of posts, batched in arrival order."""
    night_text = F.when(
        clock.is_in_hour_range("created_at", 0, 5), F.col("text")
    ).alias("text")
    numbered = number_rows(posts.select("arrival_id", night_text), ["arrival_id"])
    counts = count_in_batch_windows(
        content_words(assign_batches(numbered, batch_size), stop_words)
    )
    return top_k(counts, k, ["window_id"]).select("window_id", "rank", "word", "n")


def top_night_words(
    posts: DataFrame,
    stop_words: DataFrame,
    zone: str,
    start: int = 23,
    end: int = 5,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` most frequent words per local night, keyed by the date the night ends."""
    ends_next_day = F.lit(start > end) & (
        clock.hour_of_day("created_at", zone) >= start
    )
    night_date = F.date_add(
        clock.to_local_date("created_at", zone), ends_next_day.cast("int")
    )
    night_posts = filter_hours(posts, start, end, zone).withColumn("night", night_date)
    counts = count_words_with_hour(explode_words(night_posts), ["night"], zone=zone)
    return top_k(drop_words(counts, stop_words), k, ["night"]).select(
        "night", "rank", "word", "n", F.col("hour_key").alias("first_hour_key")
    )


def rising_words(
    posts: DataFrame, stop_words: DataFrame, min_count: int = 3, k: int = 10
) -> DataFrame:
    """Return the top ``k`` words per hour by smoothed hour-over-hour growth."""
    counts = count_words(explode_words(dated(posts), lower=True), ["bin_start"])
    window = Window.partitionBy("word").orderBy("bin_start")
    is_consecutive = F.lag("bin_start").over(window) == clock.add_seconds(
        "bin_start", -clock.HOUR
    )
    n, n_before = F.col("n"), F.col("n_before")
    rising = (
        counts.withColumn(
            "n_before", F.when(is_consecutive, F.lag("n").over(window)).otherwise(0)
        )
        .where((n >= min_count) & (n > n_before))
        .withColumn("growth", (n + 1) / (n_before + 1))
    )
    growth_order = [F.desc("growth"), *frequency_order()]
    ranked = top_k(drop_words(rising, stop_words), k, ["bin_start"], growth_order)
    return ranked.select("bin_start", "rank", "word", "n", "n_before", "growth")


def night_day_contrast(
    posts: DataFrame,
    stop_words: DataFrame,
    start: int = 0,
    end: int = 5,
    zone: str = clock.UTC,
    min_count: int = 10,
) -> DataFrame:
    """Compute ``night_lift``, the smoothed night-to-day rate ratio, for each frequent word."""
    flagged = dated(posts).withColumn(
        "at_night", clock.is_in_hour_range("created_at", start, end, zone)
    )
    is_night = F.col("at_night")
    counts = (
        explode_words(flagged, lower=True)
        .groupBy("word")
        .agg(
            F.count_if(is_night).alias("n_night"), F.count_if(~is_night).alias("n_day")
        )
    )
    counts = materialize(drop_words(counts, stop_words))
    night_total, day_total = counts.agg(F.sum("n_night"), F.sum("n_day")).first()
    n_night, n_day = F.col("n_night"), F.col("n_day")
    lift = ((n_night + 1) / (F.lit(night_total) + 2)) / (
        (n_day + 1) / (F.lit(day_total) + 2)
    )
    return counts.where(n_night + n_day >= min_count).withColumn("night_lift", lift)


def stop_word_candidates(
    posts: DataFrame, stop_words: DataFrame, k: int = 100
) -> DataFrame:
    """Return the ``k`` words seen in the most hours, excluding stop words, hashtags and mentions."""
    posts = dated(posts)
    candidates = drop_words(
        count_words(explode_words(posts, lower=True), ["bin_start"])
        .where(~F.col("word").startswith("#") & ~F.col("word").startswith("@"))
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_hours")),
        stop_words,
    )
    total_hours = posts.agg(F.count_distinct("bin_start")).scalar()
    return top_k(
        candidates, k, order_by=[F.desc("n_hours"), *frequency_order()]
    ).select(
        "rank",
        "word",
        "n",
        "n_hours",
        (F.col("n_hours") / total_hours).alias("hour_share"),
    )


def rank_keywords(
    posts: DataFrame, stop_words: DataFrame, key_col: str = "arrival_id"
) -> DataFrame:
    """Score words by co-occurrence graph centrality using TextRank (Mihalcea and Tarau, 2004).

    Words co-occur if they are adjacent after stop word removal. ``key_col`` identifies a post.
    """
    next_word = F.lead("word").over(Window.partitionBy(key_col).orderBy("pos"))
    edges = (
        content_words(posts.select(key_col, "text"), stop_words, lower=True)
        .select("word", next_word.alias("following"))
        .where(F.col("word") != F.col("following"))
        .groupBy(
            F.least("word", "following").alias("a"),
            F.greatest("word", "following").alias("b"),
        )
        .agg(F.count("*").alias("weight"))
    )
    return weighted_pagerank(edges).withColumnRenamed("node", "word")
