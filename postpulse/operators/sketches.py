"""Probabilistic sketches that approximate counts too large to store exactly."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import clock
from postpulse.operators.posts import dated
from postpulse.operators.topics import match_topics
from postpulse.operators.words import content_words, explode_words
from postpulse.runtime import broadcast_if_small

# A theta sketch with 2^14 entries is exact up to that many authors, with 0.8% error above that.
_AUTHOR_SKETCH_LOG_SIZE = 14

# At this depth and width, the probability that count-min overestimates by more than 0.01% of the
# daily word count is below three in a million (Cormode and Muthukrishnan, 2005).
COUNT_MIN_DEPTH = 5
COUNT_MIN_WIDTH = 2**17


def author_sketches(posts: DataFrame, topic_tags: DataFrame) -> DataFrame:
    """Compute ``n_posts`` and an author theta ``sketch`` per topic and day, skipping null authors."""
    return (
        match_topics(dated(posts).where(F.col("user_id").isNotNull()), topic_tags)
        .groupBy("label", "post_day")
        .agg(
            F.count("*").alias("n_posts"),
            F.theta_sketch_agg("user_id", _AUTHOR_SKETCH_LOG_SIZE).alias("sketch"),
        )
    )


def merge_author_sketches() -> Column:
    """Return an aggregate expression that merges author sketches across days or topics."""
    return F.theta_union_agg("sketch", _AUTHOR_SKETCH_LOG_SIZE)


def estimate_topic_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct authors per topic from :func:`author_sketches`."""
    # A self-union trims the sketch to its nominal size, making it independent of input order.
    daily = F.theta_union("sketch", "sketch", _AUTHOR_SKETCH_LOG_SIZE)
    cumulative = merge_author_sketches().over(
        Window.partitionBy("label").orderBy("post_day")
    )
    return sketches.select(
        "label",
        "post_day",
        "n_posts",
        F.theta_sketch_estimate(daily).alias("authors"),
        F.theta_sketch_estimate(cumulative).alias("authors_so_far"),
    )


def find_heavy_hitters(
    posts: DataFrame,
    stop_words: DataFrame,
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find words that make up at least ``min_share`` of a day's words, via a frequent-items sketch.

    These words are always reported, and words below ``min_share - error`` never are. ``n_estimate``
    is within ``error * day_total`` of the true count.
    """
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and share")
    # The sketch error is at most 3.5 / n_counters of the total. It must stay below half the
    # allowed error, because the threshold is midway between min_share - error and min_share.
    n_counters = math.ceil(8 / error)
    max_items = math.ceil(1 / (min_share - error))
    top_words = F.call_function(
        "approx_top_k", F.col("word"), F.lit(max_items), F.lit(n_counters)
    )
    return (
        content_words(dated(posts), stop_words)
        .groupBy("post_day")
        .agg(top_words.alias("frequent"), F.count("*").alias("day_total"))
        .select(
            "post_day", F.inline("frequent").alias("word", "n_estimate"), "day_total"
        )
        .where(F.col("n_estimate") >= F.col("day_total") * (min_share - error / 2))
    )


def _explode_sketch_counters(word: str) -> Column:
    """Explode a word into the ``layer`` and ``slot`` of each count-min counter it hashes to."""
    slots = (
        F.pmod(F.xxhash64(F.lit(layer), word), F.lit(COUNT_MIN_WIDTH)).cast("int")
        for layer in range(COUNT_MIN_DEPTH)
    )
    return F.posexplode(F.array(*slots)).alias("layer", "slot")


def word_sketches(posts: DataFrame) -> DataFrame:
    """Build a daily count-min sketch of lowercased words, with one row per non-zero counter.

    Each day has at most ``COUNT_MIN_DEPTH * COUNT_MIN_WIDTH`` rows, regardless of vocabulary size.
    """
    return (
        explode_words(dated(posts), lower=True)
        .select("post_day", _explode_sketch_counters("word"))
        .groupBy("post_day", "layer", "slot")
        .agg(F.count("*").alias("n"))
    )


def estimate_word_counts(sketches: DataFrame, words: DataFrame) -> DataFrame:
    """Look up ``words`` in :func:`word_sketches`, returning daily ``n_estimate`` and ``day_total``.

    The estimate is the minimum of the word's counters, so it is never below the true count.
    """
    # Each layer sums to the daily total, and a word has one counter per layer.
    layer_totals = sketches.groupBy("post_day", "layer").agg(
        F.sum("n").alias("day_total")
    )
    query_words = words.select(F.lower("word").alias("word")).distinct()
    lookup_keys = broadcast_if_small(
        query_words.select("word", _explode_sketch_counters("word"))
    )
    counters = sketches.join(lookup_keys, ["layer", "slot"])
    return (
        layer_totals.join(lookup_keys, "layer")
        .join(counters, ["word", "post_day", "layer"], "left")
        .groupBy("word", "post_day")
        .agg(
            F.min(F.coalesce("n", F.lit(0))).alias("n_estimate"),
            F.max("day_total").alias("day_total"),
        )
    )


def hourly_quantiles(
    dense: DataFrame, quantiles: Mapping[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Estimate named count quantiles per UTC hour of day, with rank error ``1 / accuracy``."""
    estimates = F.percentile_approx("n", list(quantiles.values()), accuracy)
    return dense.groupBy(clock.hour_of_day("bin_start").alias("hour_of_day")).agg(
        F.count("*").alias("n_bins"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )
