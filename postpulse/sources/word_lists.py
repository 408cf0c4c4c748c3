"""Word lists: DataFrames with the single column ``word``."""

from collections.abc import Iterable
from functools import reduce

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.defaults import NOISE_TOKENS
from postpulse.runtime import create_local_dataframe


def word_list(spark: SparkSession, words: Iterable[str]) -> DataFrame:
    """Create a word list from ``words``. Empty strings are preserved."""
    return create_local_dataframe(spark, ([word] for word in words), "word STRING")


def parse_word_list(lines: DataFrame) -> DataFrame:
    """Tokenize the ``line`` column on whitespace, returning one row per word."""
    return lines.select(
        F.explode(F.regexp_extract_all("line", F.lit(r"\S+"), 0)).alias("word")
    )


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read whitespace-separated words from a UTF-8 text file."""
    return parse_word_list(spark.read.text(path).toDF("line"))


def read_stop_words(spark: SparkSession, path: str | None) -> DataFrame:
    """Read stop words from a file, or use Spark's French stop words if ``path`` is None."""
    if path is None:
        return word_list(spark, StopWordsRemover.loadDefaultStopWords("french"))
    return read_word_list(spark, path)


def union_word_lists(*word_lists: DataFrame) -> DataFrame:
    """Union word lists. Duplicates are kept because they do not affect matching."""
    return reduce(DataFrame.unionByName, word_lists)


def with_noise_tokens(
    stop_words: DataFrame, noise_tokens: Iterable[str] = NOISE_TOKENS
) -> DataFrame:
    """Extend stop words with noise tokens such as the repost marker and stray punctuation."""
    return union_word_lists(
        stop_words, word_list(stop_words.sparkSession, noise_tokens)
    )
