"""Jobs that store sketches so that later queries do not have to rescan posts."""

from pyspark.sql import DataFrame

from postpulse.operators import sketches
from postpulse.sources.versions import VersionedOutput


def summarize_authors(
    posts: DataFrame, topic_tags: DataFrame, output: str
) -> DataFrame:
    """Publish an author sketch per topic and day, mergeable over any date range."""
    daily_sketches = sketches.author_sketches(posts, topic_tags)
    return VersionedOutput(posts.sparkSession, output).publish(
        "sketches", daily_sketches
    )


def summarize_words(posts: DataFrame, output: str) -> DataFrame:
    """Publish a bounded-size word sketch per day that supports lookups of any word."""
    daily_sketches = sketches.word_sketches(posts).hint("rebalance", "post_day")
    return VersionedOutput(posts.sparkSession, output).publish(
        "sketches", daily_sketches, split_by="post_day"
    )
