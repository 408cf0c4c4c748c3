"""Lexicon-based sentiment scoring, with five classes from 0 (very negative) to 4 (very positive).

``key_cols`` are passed through to the output. Together they must uniquely identify a post.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import sentences, terms
from postpulse.operators.posts import dated
from postpulse.runtime import broadcast_if, fits_broadcast

LOWEST_CLASS = 0
NEUTRAL_CLASS = 2
HIGHEST_CLASS = 4


def to_sentiment_class(score: Column) -> Column:
    """Clamp an integer score to the range of sentiment classes."""
    return F.least(F.greatest(score, F.lit(LOWEST_CLASS)), F.lit(HIGHEST_CLASS)).cast(
        "int"
    )


def split_sentences(posts: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode posts into sentences, replacing ``text`` with ``sentence_no`` and ``sentence``.

    ``sentence_no`` is 0-based. With ``keep_empty``, a post with no sentences yields one row with
    both columns null.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return posts.select(
        "*", explode(sentences("text")).alias("sentence_no", "sentence")
    ).drop("text")


def sentence_sentiment(
    sentence_df: DataFrame,
    lexicon: DataFrame,
    key_cols: Sequence[str] = ("arrival_id",),
) -> DataFrame:
    """Compute the ``sentiment_class`` of each sentence.

    The score is the neutral class plus the weights of the ``n_matches`` matching terms. Duplicate
    lexicon entries (case-insensitive) resolve to their maximum weight.
    """
    weights = lexicon.groupBy(F.lower("word").alias("listed")).agg(
        F.max("weight").alias("weight")
    )
    weights = broadcast_if(fits_broadcast(lexicon), weights)
    score = NEUTRAL_CLASS + F.coalesce(F.sum("weight"), F.lit(0))
    return (
        sentence_df.select(
            *key_cols, "sentence_no", F.explode_outer(terms("sentence")).alias("term")
        )
        .join(weights, F.lower("term") == F.col("listed"), "left")
        .groupBy(*key_cols, "sentence_no")
        .agg(
            F.count("weight").cast("int").alias("n_matches"),
            F.when(F.col("sentence_no").isNotNull(), to_sentiment_class(score)).alias(
                "sentiment_class"
            ),
        )
    )


def mean_sentiment(
    classified: DataFrame, key_cols: Sequence[str] = ("arrival_id",)
) -> DataFrame:
    """Count classified sentences per key and average their classes as ``sentiment``."""
    return classified.groupBy(*key_cols).agg(
        F.count("sentiment_class").alias("n_sentences"),
        F.avg("sentiment_class").alias("sentiment"),
    )


def post_sentiment(
    posts: DataFrame, lexicon: DataFrame, key_cols: Sequence[str] = ("arrival_id",)
) -> DataFrame:
    """Compute each post's ``n_sentences`` and ``sentiment`` (null if it has no sentences)."""
    # Repartition by key up front so that neither aggregation needs a shuffle.
    partitioned = posts.select(*key_cols, "text").repartition(*key_cols)
    classified = sentence_sentiment(
        split_sentences(partitioned, keep_empty=True), lexicon, key_cols
    )
    return mean_sentiment(classified, key_cols)


def hourly_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute mean sentiment and positive and negative post counts per UTC hour."""
    sentiment = F.col("sentiment")
    return (
        post_sentiment(dated(posts), lexicon, ["arrival_id", "bin_start"])
        .groupBy("bin_start")
        .agg(
            F.count("*").alias("n_posts"),
            F.avg(sentiment).alias("mean_sentiment"),
            F.count_if(sentiment > NEUTRAL_CLASS).alias("n_positive"),
            F.count_if(sentiment < NEUTRAL_CLASS).alias("n_negative"),
        )
    )
