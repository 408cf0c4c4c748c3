"""Batch reports over day files: trending words, topic timeline, top words and entities.

Each job streams day files and publishes as described in :mod:`postpulse.streaming.batch_reports`.
Rerunning with the same output directory resumes incrementally, processing only new day files.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import defaults
from postpulse.functions import clock, layouts
from postpulse.functions.text import count_tags, has_keyword
from postpulse.jobs.models import load_model
from postpulse.learning import sentiment, tagger
from postpulse.operators import words
from postpulse.operators.annotate import MENTION_SCHEMA, TextModel, annotate
from postpulse.operators.entities import entity_mentions, mention_sentiment
from postpulse.operators.posts import filter_keyword
from postpulse.operators.ranking import top_k
from postpulse.operators.word_trends import rank_tokens
from postpulse.sources.reports import format_report
from postpulse.sources.text_files import Paths
from postpulse.sources.word_lists import read_stop_words, with_noise_tokens
from postpulse.streaming.batch_reports import BatchReport, run_report
from postpulse.streaming.day_files import query_each_day
from postpulse.streaming.runner import AVAILABLE_NOW, TriggerConfig

_LINE = ("line_id", "batch_id")


def night_trending_words(
    spark: SparkSession,
    day_files: Paths,
    output: str,
    stop_word_file: str | None = None,
    batch_size: int = defaults.TRENDING_BATCH_SIZE,
    window_length: int = 3,
    window_slide: int = 2,
    night_start: int = 0,
    night_end: int = 5,
    zone: str = clock.UTC,
    k: int = 10,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Report the most frequent words in nighttime posts for each sliding window of batches.

    Fails if a specified day file is missing, since skipping it would shift all later windows.
    """
    stop_words = with_noise_tokens(read_stop_words(spark, stop_word_file))

    def build_report(posts: DataFrame) -> DataFrame:
        content_words = words.content_words(posts, stop_words)
        counts = words.count_in_batch_windows(
            content_words, window_length, window_slide
        )
        ranked = top_k(counts, k, ["window_id"]).select(
            "window_id", "rank", "word", "n"
        )
        return format_report(ranked, layouts.TRENDING_WORDS)

    report = BatchReport(
        batch_size,
        selects=clock.is_in_hour_range("created_at", night_start, night_end, zone),
        build=build_report,
        order_by=["window_id", "rank"],
        last_batch=F.col("window_id") * window_slide - 1,
        span=window_length,
    )
    return run_report(spark, report, day_files, output, skip_missing=False, pace=pace)


def topic_timeline(
    spark: SparkSession,
    day_files: Paths,
    output: str,
    tags: Sequence[str] = defaults.TOPIC_TAGS,
    label: str = defaults.TOPIC_LABEL,
    batch_size: int = defaults.TIMELINE_BATCH_SIZE,
    zone: str = clock.UTC,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Report a topic's hashtag counts by batch and event-time hour."""

    def build_report(posts: DataFrame) -> DataFrame:
        line = layouts.render(
            layouts.TIMELINE, duration_s=F.lit(clock.HOUR), label=F.lit(label)
        )
        return (
            posts.groupBy(
                "batch_id", clock.hour_key("created_at", zone).alias("hour_key")
            )
            .agg(F.sum(count_tags("text", tags)).alias("n"))
            .withColumn("report_line", line)
        )

    report = BatchReport(
        batch_size,
        selects=count_tags("text", tags) > 0,
        build=build_report,
        order_by=["batch_id", "hour_key"],
        last_batch=F.col("batch_id"),
    )
    return run_report(spark, report, day_files, output, pace=pace)


def topic_top_words(
    spark: SparkSession,
    day_files: Paths,
    output: str,
    pattern: str = defaults.TOPIC_KEYWORD,
    stop_word_file: str | None = None,
    batch_size: int = defaults.TOP_WORDS_BATCH_SIZE,
    zone: str = clock.UTC,
    k: int = 10,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Report the most frequent words per batch in posts that match a keyword pattern."""
    stop_words = read_stop_words(spark, stop_word_file)

    def build_report(posts: DataFrame) -> DataFrame:
        ranked = rank_tokens(posts, stop_words, ["batch_id"], "line_id", zone, k)
        return format_report(ranked, layouts.TOPIC_WORDS)

    report = BatchReport(
        batch_size,
        selects=has_keyword("text", pattern),
        build=build_report,
        order_by=["batch_id", "rank"],
        last_batch=F.col("batch_id"),
    )
    return run_report(spark, report, day_files, output, pace=pace)


def topic_words_per_day(
    spark: SparkSession,
    day_files: Paths,
    output: str,
    pattern: str = defaults.TOPIC_KEYWORD,
    stop_word_file: str | None = None,
    zone: str = clock.UTC,
    k: int = 10,
    interval: str | None = None,
) -> DataFrame:
    """Rank the words in matching posts separately for each day file as it arrives."""
    stop_words = read_stop_words(spark, stop_word_file)

    def rank_words(posts: DataFrame) -> DataFrame:
        return rank_tokens(filter_keyword(posts, pattern), stop_words, zone=zone, k=k)

    return query_each_day(spark, day_files, rank_words, output, interval)


def topic_entities(
    spark: SparkSession,
    day_files: Paths,
    output: str,
    gazetteer: DataFrame,
    pattern: str = defaults.TOPIC_KEYWORD,
    batch_size: int = defaults.ENTITIES_BATCH_SIZE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Report gazetteer entity mentions per batch in posts that match a keyword pattern.

    Entities are reported in their surface form. Sentiment is not scored and defaults to 0.0.
    """

    def find_mentions(posts: DataFrame) -> DataFrame:
        mentions = entity_mentions(posts, gazetteer, _LINE)
        return mention_sentiment(mentions.withColumn("entity", F.col("surface")))

    return run_report(
        spark,
        _build_mention_report(find_mentions, pattern, batch_size),
        day_files,
        output,
        pace=pace,
    )


def topic_entities_by_model(
    spark: SparkSession,
    day_files: Paths,
    output: str,
    tagger_model: str,
    sentiment_model: str,
    pattern: str = defaults.TOPIC_KEYWORD,
    batch_size: int = defaults.ENTITIES_BATCH_SIZE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Report entities that a trained tagger finds in matching posts, with each post's sentiment.

    Both models are specified by the output directories of their training jobs.
    """
    tagger_pipeline = load_model(spark, tagger_model)
    sentiment_pipeline = load_model(spark, sentiment_model)

    def find_mentions(posts: DataFrame) -> DataFrame:
        repartitioned = _rebalance_posts(posts)
        mentions = tagger.find_mentions(tagger_pipeline, repartitioned, "text", _LINE)
        scores = sentiment.score_posts(sentiment_pipeline, repartitioned, _LINE)
        return mention_sentiment(mentions, scores.hint("merge"), _LINE)

    return run_report(
        spark,
        _build_mention_report(find_mentions, pattern, batch_size),
        day_files,
        output,
        pace=pace,
    )


def topic_entities_by_text_model(
    spark: SparkSession,
    day_files: Paths,
    output: str,
    text_model: Callable[[], TextModel],
    pattern: str = defaults.TOPIC_KEYWORD,
    batch_size: int = defaults.ENTITIES_BATCH_SIZE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Report entities in matching posts using any Python model, such as a pretrained one.

    ``text_model`` loads a model that yields each mention's position, entity, entity type and post
    sentiment. Models that do not score sentiment return None for it, which is reported as 0.0.
    """

    def find_mentions(posts: DataFrame) -> DataFrame:
        mentions = annotate(_rebalance_posts(posts), text_model, MENTION_SCHEMA, _LINE)
        return mentions.fillna({"sentiment": 0.0})

    return run_report(
        spark,
        _build_mention_report(find_mentions, pattern, batch_size),
        day_files,
        output,
        pace=pace,
    )


def _rebalance_posts(posts: DataFrame) -> DataFrame:
    """Repartition posts evenly into one partition per core, so each core loads the model once.

    The input is skewed: most posts are in the few file splits that contain the topic's bursts.
    """
    num_partitions = posts.sparkSession.sparkContext.defaultParallelism
    return posts.select(*_LINE, "text").repartition(num_partitions, *_LINE)


def _build_mention_report(
    find_mentions: Callable[[DataFrame], DataFrame], pattern: str, batch_size: int
) -> BatchReport:
    def build_report(posts: DataFrame) -> DataFrame:
        mentions = find_mentions(posts).select(
            "line_id", "pos", "batch_id", "entity", "entity_type", "sentiment"
        )
        return format_report(mentions, layouts.MENTIONS)

    return BatchReport(
        batch_size,
        selects=has_keyword("text", pattern),
        build=build_report,
        order_by=["line_id", "pos"],
        last_batch=F.col("batch_id"),
    )
