"""Match posts to tracked topics by hashtag or phrase, and count the matches over time.

Matching does not group by post, so it adds no shuffle and also supports streaming DataFrames.
"""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.defaults import TOPIC_KEYWORD, TOPIC_LABEL, TOPIC_TAGS
from postpulse.functions import clock, text
from postpulse.operators.posts import dated, filter_non_null_text
from postpulse.operators.ranking import top_k
from postpulse.operators.words import count_words, explode_words, filter_hashtags
from postpulse.runtime import broadcast_if_small, materialize


def match_topics(posts: DataFrame, topic_tags: DataFrame) -> DataFrame:
    """Return one row per post and ``label`` where a word matches a ``tag``, ignoring case.

    ``n_tags`` counts the matching words, including duplicates.
    """
    tags = (
        topic_tags.groupBy("label")
        .agg(F.sort_array(F.collect_set(F.lower("tag"))).alias("_tags"))
        .withColumn("_word", F.explode("_tags"))
    )
    if topic_tags.where(~F.col("tag").startswith("#")).isEmpty():
        # Fast path: when every tag is a hashtag, most posts and words can be skipped.
        words = _explode_distinct_words(
            posts.where(F.col("text").contains("#")), text.hashtags
        )
    else:
        words = _explode_distinct_words(posts, text.words)
    # The join yields one row per matching tag; keep only the first for each post and label.
    is_first_tag = F.col("_word").eqNullSafe(
        F.get(F.array_intersect("_tags", "_words"), 0)
    )
    n_tags = F.size(F.filter("_words", lambda word: F.array_contains("_tags", word)))
    return (
        words.join(broadcast_if_small(tags), "_word")
        .where(is_first_tag)
        .select(*posts.columns, "label", n_tags.cast("long").alias("n_tags"))
    )


def match_phrases(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per post and distinct ``phrase`` whose words all occur in it, ignoring case."""
    # Use the phrase's longest word (likely its rarest) as the join key, then check the rest.
    by_length = F.transform(
        "_needed", lambda word: F.struct(F.length(word), word.alias("word"))
    )
    phrase_lookup = (
        phrases.select("phrase")
        .distinct()
        .withColumn("_needed", text.words(F.lower("phrase")))
        .withColumn("_word", F.array_max(by_length)["word"])
    )
    return (
        _explode_distinct_words(posts, text.words)
        .join(broadcast_if_small(phrase_lookup), "_word")
        .where(F.size(F.array_except("_needed", "_words")).eqNullSafe(0))
        .select(*posts.columns, "phrase")
    )


def _explode_distinct_words(
    posts: DataFrame, tokenizer: Callable[[Column], Column]
) -> DataFrame:
    """Explode each post into one row per distinct ``_word``, keeping the full ``_words`` array.

    A plain explode or equality test on ``_words`` makes the optimizer infer a filter that tokenizes
    every text again. The outer explode here and the callers' null-safe comparisons prevent that.
    """
    return posts.withColumn("_words", tokenizer(F.lower("text"))).withColumn(
        "_word", F.explode_outer(F.array_distinct("_words"))
    )


def filter_track(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Keep posts that match at least one phrase.

    Adds the match count ``n_phrases`` and the lexicographically first match ``first_phrase``.
    Rows in ``posts`` must be unique.
    """
    return (
        match_phrases(posts, phrases)
        .groupBy(*posts.columns)
        .agg(
            F.count("*").cast("int").alias("n_phrases"),
            F.min("phrase").alias("first_phrase"),
        )
    )


def count_by_hour(
    tokens: DataFrame, label: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per UTC hour as a time series with the given ``label``."""
    return tokens.groupBy(
        *group_by,
        F.lit(label).alias("label"),
        clock.floor_time("created_at").alias("bin_start"),
        F.lit(clock.HOUR).cast("long").alias("duration_s"),
    ).agg(F.count("*").alias("n"))


def explode_tag_matches(
    posts: DataFrame, tags: Iterable[str] = TOPIC_TAGS
) -> DataFrame:
    """Explode each post into one row per tag occurrence. Intended for a small set of ``tags``."""
    occurrences = F.explode(F.array_repeat(F.lit(True), text.count_tags("text", tags)))
    return posts.withColumn("_use", occurrences).drop("_use", "text")


def tag_timeline(
    posts: DataFrame, tags: Iterable[str] = TOPIC_TAGS, label: str = TOPIC_LABEL
) -> DataFrame:
    """Count occurrences of one topic's ``tags`` per hour. Hours with no matches are omitted."""
    return count_by_hour(explode_tag_matches(dated(posts), tags), label)


def topic_series(matched: DataFrame, seconds: int = clock.HOUR) -> DataFrame:
    """Count tags (``n``) and posts (``n_posts``) per label and bin from :func:`match_topics`."""
    return matched.groupBy(
        "label",
        clock.floor_time("created_at", seconds).alias("bin_start"),
        F.lit(seconds).cast("long").alias("duration_s"),
    ).agg(F.sum("n_tags").alias("n"), F.count("*").alias("n_posts"))


def topic_shares(posts: DataFrame, topic_tags: DataFrame) -> DataFrame:
    """Compute each topic's hourly counts and its ``share`` of all posts in that hour."""
    posts = dated(posts)
    timelines = (
        match_topics(posts, topic_tags)
        .groupBy("label", "bin_start")
        .agg(
            F.sum("n_tags").alias("n"),
            F.count("*").alias("n_posts"),
            F.count_distinct("post_id").alias("n_distinct_posts"),
        )
    )
    return timelines.join(posts.groupBy("bin_start").count(), "bin_start").select(
        *timelines.columns, (F.col("n_posts") / F.col("count")).alias("share")
    )


def tag_keyword_coverage(
    posts: DataFrame, tags: Iterable[str] = TOPIC_TAGS, keyword: str = TOPIC_KEYWORD
) -> DataFrame:
    """Compute daily tag coverage of the posts that contain ``keyword``.

    Each such post counts as ``tagged`` (has one of ``tags``), ``near_tag`` (has another hashtag
    starting with the keyword) or ``plain`` (has neither).
    """
    pattern = re.escape(keyword)
    match_type = (
        F.when(~text.has_keyword("text", pattern), None)
        .when(text.count_tags("text", tags) > 0, "tagged")
        .when(text.has_keyword("text", f"#{pattern}"), "near_tag")
        .otherwise("plain")
    )
    match_types = ("tagged", "near_tag", "plain")
    return (
        dated(posts)
        .select("post_day", match_type.alias("kind"))
        .groupBy("post_day")
        .agg(
            F.count("*").alias("n_posts"),
            F.count("kind").alias("n_keyword"),
            *(
                F.count_if(F.col("kind") == name).alias(f"n_{name}")
                for name in match_types
            ),
        )
        .withColumn("coverage", F.try_divide("n_tagged", "n_keyword"))
    )


def distinctive_words(
    posts: DataFrame,
    topic_tags: DataFrame,
    stop_words: DataFrame,
    min_posts: int = 3,
    k: int = 20,
) -> DataFrame:
    """Return each topic's top ``k`` words by document frequency relative to all other posts."""
    texts = filter_non_null_text(posts).select("text")
    matched = materialize(match_topics(texts, topic_tags))

    def count_posts_per_word(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
        return count_words(explode_words(df, lower=True, distinct=True), group_by)

    topic_counts = filter_hashtags(
        count_posts_per_word(matched, ["label"]), stop_words, invert=True
    )
    n_topic = F.col("n_topic")
    topic_size = F.col("count")
    word_ratios = (
        topic_counts.withColumnRenamed("n", "n_topic")
        .where(n_topic >= min_posts)
        .join(count_posts_per_word(texts, []), "word")
        .withColumn("n_other", F.col("n") - n_topic)
        .withColumn("ratio", (n_topic + 1) / (F.col("n_other") + 1))
    )
    other_size = texts.agg(F.count("*")).scalar() - topic_size
    return (
        top_k(word_ratios, k, ["label"], [F.desc("ratio"), "word"])
        .join(matched.groupBy("label").count(), "label")
        .withColumn("lift", F.col("ratio") * (other_size + 2) / (topic_size + 2))
        .select("label", "rank", "word", "n_topic", "n_other", "lift")
    )


def sample_topic_posts(
    posts: DataFrame, topic_tags: DataFrame, sample_size: int = 5
) -> DataFrame:
    """Deterministically sample ``sample_size`` posts per topic and hour by hashing the post ID.

    Posts are deduplicated to their latest arrival, so duplicates do not bias the sample.
    """
    posts = dated(posts)
    strata_cols = ["label", "bin_start"]
    latest_arrivals = posts.groupBy("post_id").agg(
        F.max("arrival_id").alias("arrival_id")
    )
    eligible = materialize(
        match_topics(posts, topic_tags)
        .join(latest_arrivals.select("arrival_id"), "arrival_id")
        .select(*strata_cols, "post_id", "text")
    )
    id_hash = F.sha2(F.col("post_id").cast("string"), 256)
    return (
        top_k(eligible, sample_size, strata_cols, [id_hash], rank="sample_no")
        .join(
            eligible.groupBy(*strata_cols).agg(F.count("*").alias("n_posts")),
            strata_cols,
        )
        .select(*strata_cols, "sample_no", "post_id", "text", "n_posts")
    )
