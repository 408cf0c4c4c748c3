"""Tokenization, word filtering, and word and phrase counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import clock, text
from postpulse.runtime import broadcast_if_small


def tokenize(posts: DataFrame) -> DataFrame:
    """Explode ``text`` into ``pos`` and ``word``, one row per token, including empty tokens."""
    tokens = F.posexplode(text.split_words("text")).alias("pos", "word")
    return posts.select("*", tokens).drop("text")


def explode_words(
    posts: DataFrame, lower: bool = False, distinct: bool = False
) -> DataFrame:
    """Explode ``text`` into non-empty tokens, optionally lowercased and deduplicated per post."""
    words = text.words(F.lower("text") if lower else "text")
    exploded = F.posexplode(F.array_distinct(words) if distinct else words)
    return posts.select("*", exploded.alias("pos", "word")).drop("text")


def drop_words(
    tokens: DataFrame, word_list: DataFrame, column: str = "word"
) -> DataFrame:
    """Drop rows whose word is in ``word_list``, ignoring case.

    Lowercasing a word costs as much as counting it, so for large groups, aggregate first and
    filter the counts. This uses a left join and a null check because the optimizer would push an
    anti join below the aggregation.
    """
    joined = tokens.join(
        _word_lookup(word_list), text.equals_ignore_case(column, "_listed"), "left"
    )
    return joined.where(F.col("_listed").isNull()).drop("_listed")


def keep_words(
    tokens: DataFrame, word_list: DataFrame, column: str = "word"
) -> DataFrame:
    """Keep rows whose word is in ``word_list``, ignoring case."""
    return tokens.join(
        _word_lookup(word_list), text.equals_ignore_case(column, "_listed"), "semi"
    )


def _word_lookup(word_list: DataFrame) -> DataFrame:
    return broadcast_if_small(word_list.select(F.col("word").alias("_listed")))


def content_words(
    posts: DataFrame, stop_words: DataFrame, lower: bool = False
) -> DataFrame:
    """Return one row per word, excluding stop words."""
    return drop_words(explode_words(posts, lower), stop_words)


def filter_hashtags(
    tokens: DataFrame, stop_words: DataFrame, invert: bool = False
) -> DataFrame:
    """Keep hashtag tokens (or non-hashtag tokens if ``invert`` is set), excluding stop words."""
    is_hashtag = F.col("word").startswith("#")
    return drop_words(tokens.where(~is_hashtag if invert else is_hashtag), stop_words)


def count_words(
    tokens: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Count the occurrences ``n`` of each word per group. Counting is case-sensitive."""
    return tokens.groupBy(*group_cols, "word").agg(F.count("*").alias("n"))


def count_words_with_hour(
    tokens: DataFrame,
    group_cols: Sequence[str] = (),
    first_by: str = "created_at",
    zone: str = clock.UTC,
) -> DataFrame:
    """Count words like :func:`count_words`, adding the ``hour_key`` of each first occurrence."""
    first_seen_at = F.min_by("created_at", first_by)
    return tokens.groupBy(*group_cols, "word").agg(
        F.count("*").alias("n"), clock.hour_key(first_seen_at, zone).alias("hour_key")
    )


def count_in_time_windows(tokens: DataFrame, length_s: int, slide_s: int) -> DataFrame:
    """Count words in sliding ``created_at`` windows that end at every multiple of ``slide_s``."""
    durations = (
        f"{seconds} seconds" for seconds in (length_s, slide_s, -length_s % slide_s)
    )
    return count_words(tokens, [F.window("created_at", *durations)]).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "word",
        "n",
    )


def count_in_batch_windows(
    tokens: DataFrame, length: int = 3, slide: int = 2
) -> DataFrame:
    """Count words in sliding windows of batches.

    Window ``w`` (1-based) ends at batch ``w * slide``, exclusive.
    """
    if not 0 < slide <= length:
        raise ValueError("slide must be positive and at most the window's length")
    batch_id = F.col("batch_id")
    window_ids = F.sequence(
        F.floor(batch_id / slide) + 1, F.floor((batch_id + length) / slide)
    )
    return count_words(
        tokens.withColumn("window_id", F.explode(window_ids)), ["window_id"]
    )


def count_phrases(
    posts: DataFrame,
    stop_words: DataFrame,
    group_cols: Sequence[str] = (),
    ngram_sizes: Sequence[int] = (2, 3),
) -> DataFrame:
    """Count lowercased n-grams per group, excluding those that start or end with a stop word.

    ``phrase`` holds the n-gram and ``n_words`` its length.
    """
    start, n_words = F.col("pos"), F.col("n_words")
    phrase = F.array_join(F.slice("words", start + 1, n_words), " ")
    counts = (
        posts.select(*group_cols, text.words(F.lower("text")).alias("words"))
        .select("*", F.posexplode_outer("words").alias("pos", "word"))
        .withColumn("n_words", F.explode(F.lit(list(ngram_sizes))))
        .where(start + n_words <= F.size("words"))
        .groupBy(*group_cols, n_words, phrase.alias("phrase"))
        .agg(F.count("*").alias("n"))
    )
    for word_index in (1, -1):
        with_boundary_word = counts.withColumn(
            "word", F.substring_index("phrase", " ", word_index)
        )
        counts = drop_words(with_boundary_word, stop_words).drop("word")
    return counts
