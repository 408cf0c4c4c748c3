"""Word counts, rankings and trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.defaults import NOISE_TOKENS, TOPIC_LABEL
from postpulse.functions import clock, layouts, text
from postpulse.operators import ranking, word_trends, words
from postpulse.operators.posts import dated, filter_keyword
from postpulse.plans import inputs
from postpulse.sources import reports, word_lists
from postpulse.sources.tables import read_posts, read_table


def _read_posts_and_stop_words(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_posts(spark, data_dir), inputs.read_stop_words_with_noise(
        spark, data_dir
    )


def _read_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.tokenize(read_posts(spark, data_dir))


def vocabulary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the vocabulary by frequency, with the cumulative share of occurrences at each rank."""
    posts, stop_words = _read_posts_and_stop_words(spark, data_dir)
    counts = words.count_words(words.explode_words(posts))
    return ranking.rank_vocabulary(words.drop_words(counts, stop_words))


def sliding_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in three-hour event-time windows, sliding every two hours."""
    posts, stop_words = _read_posts_and_stop_words(spark, data_dir)
    post_words = words.explode_words(dated(posts))
    counts = words.count_in_time_windows(post_words, 3 * clock.HOUR, 2 * clock.HOUR)
    return words.drop_words(counts, stop_words)


def local_night_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 words per night, from 23:00 to 05:00 Europe/Paris time."""
    return word_trends.top_night_words(
        *_read_posts_and_stop_words(spark, data_dir), "Europe/Paris"
    )


def topic_top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 bigrams and top 10 trigrams per day in the topic's posts."""
    posts, stop_words = _read_posts_and_stop_words(spark, data_dir)
    group_cols = ("post_day", "n_words")
    counts = words.count_phrases(filter_keyword(dated(posts)), stop_words, ["post_day"])
    ranked = ranking.top_k(counts, 10, group_cols, ranking.frequency_order("phrase"))
    return ranked.select(*group_cols, "rank", "phrase", "n")


def rising_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 words per hour by hour-over-hour growth."""
    return word_trends.rising_words(*_read_posts_and_stop_words(spark, data_dir))


def night_day_word_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the nighttime and daytime frequency of each common word."""
    return word_trends.night_day_contrast(*_read_posts_and_stop_words(spark, data_dir))


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 non-stop words that occur in the most hours and so dominate the rankings."""
    return word_trends.stop_word_candidates(
        *_read_posts_and_stop_words(spark, data_dir)
    )


def topic_keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic's words by centrality in the word co-occurrence graph."""
    posts, stop_words = _read_posts_and_stop_words(spark, data_dir)
    return word_trends.rank_keywords(filter_keyword(posts), stop_words)


def topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic-word report on the stored posts, grouped by post date."""
    topic_posts = filter_keyword(dated(read_posts(spark, data_dir)))
    return word_trends.rank_tokens(
        topic_posts, inputs.stop_words(spark, data_dir), ["post_day"]
    )


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 nighttime words per sliding window of three 300-record batches."""
    return word_trends.trending_in_batches(
        read_table(spark, data_dir, "posts"),
        inputs.read_stop_words_with_noise(spark, data_dir),
    )


def count_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word per day."""
    return words.count_words(
        words.explode_words(dated(read_posts(spark, data_dir))), ["post_day"]
    )


def count_words_with_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's count and the hour of the first post containing it, in arrival order."""
    post_words = words.explode_words(dated(read_posts(spark, data_dir)))
    return words.count_words_with_hour(post_words, first_by="arrival_id")


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all token counts in descending order of frequency."""
    return ranking.sort_by_count(words.count_words(_read_tokens(spark, data_dir)))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent words per day."""
    posts, stop_words = _read_posts_and_stop_words(spark, data_dir)
    counts = words.count_words(words.explode_words(dated(posts)), ["post_day"])
    ranked = ranking.top_k(words.drop_words(counts, stop_words), 10, ["post_day"])
    return ranked.select("post_day", "rank", "word", "n")


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the daily topic-word report as printable lines."""
    report = reports.format_report(topic_words(spark, data_dir), layouts.TOPIC_WORDS)
    return report.select("post_day", "rank", "report_line")


def drop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens after removing stop words."""
    filtered_tokens = words.drop_words(
        _read_tokens(spark, data_dir), inputs.stop_words(spark, data_dir)
    )
    return words.count_words(filtered_tokens)


def keep_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all occurrences of the tracked topics' tags, preserving case."""
    tags = read_table(spark, data_dir, "topic_tags").select(F.col("tag").alias("word"))
    return words.keep_words(_read_tokens(spark, data_dir), tags).select(
        "arrival_id", "pos", "word"
    )


def filter_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hashtag occurrences, preserving case."""
    hashtags = words.filter_hashtags(
        _read_tokens(spark, data_dir), inputs.stop_words(spark, data_dir)
    )
    return hashtags.select("arrival_id", "pos", "word")


def equals_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each case variant of the topic's label in the posts."""
    is_label = text.equals_ignore_case("word", F.lit(TOPIC_LABEL))
    return words.count_words(_read_tokens(spark, data_dir).where(is_label))


def _count_listed_words(
    spark: SparkSession, data_dir: str, listed: DataFrame
) -> DataFrame:
    lower_word = F.lower("word").alias("word")
    counts = words.count_words(
        words.keep_words(_read_tokens(spark, data_dir), listed).select(lower_word)
    )
    return listed.select(lower_word).distinct().join(counts, "word", "left").fillna(0)


def read_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens filtered out by each entry in the stop-word file."""
    stop_words = word_lists.read_word_list(
        spark, inputs.stop_word_file(spark, data_dir)
    )
    return _count_listed_words(spark, data_dir, stop_words)


def word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens filtered out by each noise token, including the empty string."""
    return _count_listed_words(
        spark, data_dir, word_lists.word_list(spark, NOISE_TOKENS)
    )


def union_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens filtered out by each stop word or noise token, deduplicated across lists."""
    return _count_listed_words(
        spark, data_dir, inputs.read_stop_words_with_noise(spark, data_dir)
    )
