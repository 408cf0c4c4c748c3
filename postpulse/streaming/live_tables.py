"""Tables updated incrementally from a stream of posts. Late data is never dropped.

Each job takes a streaming DataFrame of posts, runs as described in
:func:`postpulse.streaming.runner.run_stream`, and returns the current snapshot of its table.

Because lateness is unbounded, no watermark could evict state, so Spark's state stores are not
used. Each micro-batch is aggregated independently and applied to tables. State that grows with the
vocabulary is kept in an append-only table next to the result and looked up by the keys in each
batch. The small result tables are rewritten only for the affected days.

Jobs with both tables commit the result first, using an idempotent write. The state table then
records the micro-batch as applied.
"""

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.defaults import TOPIC_KEYWORD
from postpulse.functions import clock
from postpulse.operators import hashtags
from postpulse.operators.entities import scored_mentions
from postpulse.operators.posts import dated, filter_hours, filter_keyword
from postpulse.operators.ranking import top_k
from postpulse.operators.series import detect_surges
from postpulse.operators.topics import match_phrases, match_topics, topic_series
from postpulse.operators.words import count_in_time_windows, drop_words, explode_words
from postpulse.runtime import broadcast_if_small, materialize
from postpulse.sources.versions import (
    Combine,
    VersionedTable,
    sum_by_key,
    upsert_by_key,
)
from postpulse.streaming.runner import is_new_batch, run_foreach_batch

_BIN_KEY = ("label", "bin_start")
_HASHTAG_BUCKETS = 32


def _foreach_batch_idempotent(
    stream: DataFrame,
    table: VersionedTable,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
) -> None:
    """Call ``process_batch`` for each micro-batch not yet committed to ``table``."""

    def process_if_new(batch_df: DataFrame, micro_batch_id: int) -> None:
        if is_new_batch(micro_batch_id, table.notes):
            process_batch(batch_df, micro_batch_id)

    run_foreach_batch(stream, process_if_new, output, interval)


def _filter_by_changed_keys(
    existing: DataFrame, updates: DataFrame, *key: str
) -> DataFrame:
    """Filter ``existing`` to the keys in ``updates`` with a semi-join, broadcast if small."""
    return existing.join(
        broadcast_if_small(updates.select(*key).distinct()), list(key), "semi"
    )


def _upsert_bin_counts(
    posts: DataFrame,
    count_fn: Callable[[DataFrame], DataFrame],
    merge_fn: Combine,
    schema: str,
    output: str,
    interval: str | None,
) -> DataFrame:
    """Merge each micro-batch's counts into a table partitioned by the date of ``bin_start``."""
    table = VersionedTable(
        posts.sparkSession, output, schema, clock.to_local_date("bin_start")
    )

    def process_batch(new_posts: DataFrame, micro_batch_id: int) -> None:
        table.merge(count_fn(dated(new_posts)), merge_fn, micro_batch=micro_batch_id)

    _foreach_batch_idempotent(
        posts.select("created_at", "text"), table, process_batch, output, interval
    )
    return table.read()


def topic_timelines(
    posts: DataFrame,
    topic_tags: DataFrame,
    output: str,
    bin_s: int = 10 * clock.MINUTE,
    interval: str | None = None,
) -> DataFrame:
    """Count tag occurrences (``n``) and posts (``n_posts``) per tracked topic and time bin."""
    schema = (
        "label STRING, bin_start TIMESTAMP, duration_s BIGINT, n BIGINT, n_posts BIGINT"
    )

    def count_topics(new_posts: DataFrame) -> DataFrame:
        return topic_series(match_topics(new_posts, topic_tags), bin_s)

    return _upsert_bin_counts(
        posts,
        count_topics,
        sum_by_key([*_BIN_KEY, "duration_s"]),
        schema,
        output,
        interval,
    )


def phrase_counts(
    posts: DataFrame, track_phrases: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Count matching posts per tracked phrase and hour; ``last_at`` is the latest match time."""
    schema = "phrase STRING, bin_start TIMESTAMP, n_posts BIGINT, last_at TIMESTAMP"

    def aggregate_counts(df: DataFrame) -> DataFrame:
        agg_exprs = F.sum("n_posts").alias("n_posts"), F.max("last_at").alias("last_at")
        return df.groupBy("phrase", "bin_start").agg(*agg_exprs)

    def count_phrases(new_posts: DataFrame) -> DataFrame:
        matches = match_phrases(new_posts, track_phrases)
        return aggregate_counts(
            matches.withColumns({"n_posts": F.lit(1), "last_at": F.col("created_at")})
        )

    return _upsert_bin_counts(
        posts,
        count_phrases,
        lambda a, b: aggregate_counts(a.union(b)),
        schema,
        output,
        interval,
    )


def burst_alerts(
    posts: DataFrame, topic_tags: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Detect hours in which a tracked topic's count surges relative to the preceding day.

    An alert is added by the micro-batch that triggers it, and retracted if late posts raise the
    preceding day's baseline. The underlying partial hourly counts are stored in ``output/counts``.
    """
    spark = posts.sparkSession
    day_col = clock.to_local_date("bin_start")
    schema = "label STRING, bin_start TIMESTAMP, n BIGINT"
    counts = VersionedTable(spark, f"{output}/counts", schema, day_col)
    alerts = VersionedTable(spark, output, f"{schema}, n_before BIGINT", day_col)

    def process_batch(new_posts: DataFrame, micro_batch_id: int) -> None:
        new_counts = topic_series(match_topics(dated(new_posts), topic_tags))
        new_counts = materialize(new_counts.select(*_BIN_KEY, "n"))
        affected_days = _add_adjacent_dates(counts.partitions_of(new_counts), days=1)
        surges = detect_surges(
            sum_by_key(_BIN_KEY)(
                counts.read(_add_adjacent_dates(affected_days, days=-1)), new_counts
            )
        )
        alerts.write(
            surges.where(day_col.cast("string").isin(affected_days)),
            replace=affected_days,
        )
        counts.write(new_counts, micro_batch=micro_batch_id)

    _foreach_batch_idempotent(
        posts.select("created_at", "text"), counts, process_batch, output, interval
    )
    return alerts.read()


def _add_adjacent_dates(dates: Sequence[str], days: int) -> list[str]:
    shifted = (
        datetime.date.fromisoformat(date) + datetime.timedelta(days) for date in dates
    )
    return sorted({*dates, *map(str, shifted)})


def trending_words(
    posts: DataFrame,
    stop_words: DataFrame,
    output: str,
    length_s: int = 30 * clock.MINUTE,
    slide_s: int = 20 * clock.MINUTE,
    k: int = 10,
    interval: str | None = None,
) -> DataFrame:
    """Rank the ``k`` most frequent words in nighttime posts per sliding event-time window.

    Partial counts for all words are stored in ``output/counts``, since any word may later enter
    the top ``k``. Only the windows affected by a micro-batch are re-ranked.
    """
    spark = posts.sparkSession
    day_col = clock.to_local_date("window_start")
    window_cols = ["window_start", "window_end"]
    window_ddl = "window_start TIMESTAMP, window_end TIMESTAMP"
    counts = VersionedTable(
        spark, f"{output}/counts", f"{window_ddl}, word STRING, n BIGINT", day_col
    )
    rankings = VersionedTable(
        spark, output, f"{window_ddl}, rank INT, word STRING, n BIGINT", day_col
    )

    def process_batch(night_posts: DataFrame, micro_batch_id: int) -> None:
        new_counts = count_in_time_windows(
            explode_words(night_posts), length_s, slide_s
        )
        totals = new_counts = materialize(drop_words(new_counts, stop_words))
        if counts.partitions:
            existing_counts = _filter_by_changed_keys(
                counts.read(counts.partitions_of(new_counts)), new_counts, *window_cols
            )
            totals = sum_by_key([*window_cols, "word"])(existing_counts, new_counts)
        rankings.merge(top_k(totals, k, window_cols), upsert_by_key(window_cols))
        counts.write(new_counts, micro_batch=micro_batch_id)

    _foreach_batch_idempotent(
        filter_hours(posts).select("created_at", "text"),
        counts,
        process_batch,
        output,
        interval,
    )
    return rankings.read()


def entity_sentiment(
    posts: DataFrame,
    gazetteer: DataFrame,
    lexicon: DataFrame,
    output: str,
    pattern: str = TOPIC_KEYWORD,
    interval: str | None = None,
) -> DataFrame:
    """Compute each entity's mention count and mean sentiment in posts matching ``pattern``."""
    schema = (
        "entity STRING, entity_type STRING, n_mentions BIGINT, sentiment_sum DOUBLE"
    )
    table = VersionedTable(posts.sparkSession, output, schema)
    entity_cols = ["entity", "entity_type"]

    def process_batch(texts: DataFrame, micro_batch_id: int) -> None:
        texts = materialize(
            texts.withColumn("post_no", F.monotonically_increasing_id())
        )
        mentions = scored_mentions(texts, gazetteer, lexicon, ["post_no"])
        batch_totals = mentions.groupBy(*entity_cols).agg(
            F.count("*").alias("n_mentions"), F.sum("sentiment").alias("sentiment_sum")
        )
        table.merge(batch_totals, sum_by_key(entity_cols), micro_batch=micro_batch_id)

    _foreach_batch_idempotent(
        filter_keyword(posts, pattern).select("text"),
        table,
        process_batch,
        output,
        interval,
    )
    mean_sentiment = F.col("sentiment_sum") / F.col("n_mentions")
    return table.read().select(
        *entity_cols, "n_mentions", mean_sentiment.alias("mean_sentiment")
    )


def hashtag_spells(
    posts: DataFrame,
    output: str,
    gap_s: int = 30 * clock.MINUTE,
    min_count: int = 5,
    interval: str | None = None,
) -> DataFrame:
    """Find each hashtag's sessions: at least ``min_count`` occurrences with no gap over ``gap_s``.

    A late post may extend a short session or merge two sessions, so every revision of a session
    is appended to ``output/history``.
    """
    spark = posts.sparkSession
    day_col = clock.to_local_date("last_at")
    schema = "hashtag STRING, first_at TIMESTAMP, last_at TIMESTAMP, n BIGINT"
    history = VersionedTable(spark, f"{output}/history", schema, day_col)
    sessions = VersionedTable(spark, output, schema, day_col)
    meets_min_count = F.col("n") >= min_count

    def find_affected_sessions(fragments: DataFrame) -> DataFrame:
        # A session that ended more than gap_s before the earliest new occurrence cannot change.
        cutoff_date = clock.to_local_date(clock.add_seconds(F.min("first_at"), -gap_s))
        first_day = fragments.agg(cutoff_date.cast("string")).first()[0]
        recent_history = history.read(
            [day for day in history.partitions if first_day and day >= first_day]
        )
        latest_sessions = hashtags.get_latest_sessions(
            _filter_by_changed_keys(recent_history, fragments, "hashtag")
        )
        return materialize(
            hashtags.find_adjacent_sessions(latest_sessions, fragments, gap_s)
        )

    def process_batch(new_posts: DataFrame, micro_batch_id: int) -> None:
        fragments = materialize(hashtags.build_session_fragments(new_posts, gap_s))
        existing = (
            find_affected_sessions(fragments) if history.partitions else history.read()
        )
        merged = materialize(hashtags.merge_sessions(existing.union(fragments), gap_s))
        days = sessions.partitions_of(existing.union(merged).where(meets_min_count))
        sessions.write(
            hashtags.get_latest_sessions(
                sessions.read(days).union(merged.where(meets_min_count))
            ),
            days,
        )
        history.write(merged, micro_batch=micro_batch_id)

    _foreach_batch_idempotent(
        posts.select("created_at", "text"), history, process_batch, output, interval
    )
    return sessions.read()


def emerging_hashtags(
    posts: DataFrame, output: str, n_authors: int = 10, interval: str | None = None
) -> DataFrame:
    """Track when each hashtag was first used and when it reached ``n_authors`` distinct authors.

    Rows are appended to ``output/authors`` only when a hashtag's earliest authors change, so later
    uses of an established hashtag add no rows.
    """
    spark = posts.sparkSession
    bucket_col = F.pmod(F.xxhash64("hashtag"), F.lit(_HASHTAG_BUCKETS))
    authors = VersionedTable(
        spark,
        f"{output}/authors",
        "hashtag STRING, user_id BIGINT, created_at TIMESTAMP",
        bucket_col,
    )
    result_table = VersionedTable(
        spark,
        output,
        "hashtag STRING, first_at TIMESTAMP, reached_at TIMESTAMP, seconds_to_reach BIGINT",
        bucket_col,
    )

    def process_batch(occurrences: DataFrame, micro_batch_id: int) -> None:
        earliest_authors = new_authors = materialize(
            hashtags.earliest_authors(occurrences, n_authors)
        )
        if authors.partitions:
            bucket_authors = authors.read(authors.partitions_of(new_authors))
            existing_authors = materialize(
                _filter_by_changed_keys(bucket_authors, new_authors, "hashtag")
            )
            earliest_authors = hashtags.earliest_authors(
                existing_authors.union(new_authors), n_authors
            )
            new_authors = materialize(earliest_authors.subtract(existing_authors))
            earliest_authors = _filter_by_changed_keys(
                earliest_authors, new_authors, "hashtag"
            )
        result_table.merge(
            hashtags.time_to_reach(earliest_authors, n_authors),
            upsert_by_key(["hashtag"]),
        )
        authors.write(new_authors, micro_batch=micro_batch_id)

    valid_posts = posts.select("user_id", "created_at", "text").dropna()
    _foreach_batch_idempotent(
        hashtags.explode_hashtags(valid_posts), authors, process_batch, output, interval
    )
    return result_table.read()
