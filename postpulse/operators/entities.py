"""Match named entities against a gazetteer: a lookup table of ``entity`` and ``entity_type``.

Only names listed in the gazetteer are matched. For other names, see
:mod:`postpulse.learning.tagger` and :mod:`postpulse.operators.annotate`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import terms
from postpulse.operators.cooccurrence import pair_counts
from postpulse.operators.posts import dated
from postpulse.operators.ranking import top_k
from postpulse.operators.sentiment import post_sentiment
from postpulse.runtime import broadcast_if, fits_broadcast


def entity_mentions(
    posts: DataFrame, gazetteer: DataFrame, key: Sequence[str] = ("arrival_id",)
) -> DataFrame:
    """Return one row per mention, matching names case-insensitively against consecutive terms.

    A match is dropped if it overlaps a longer one, or an equally long one that starts earlier.
    Gazetteer entries with the same terms are deduplicated to the minimum (entity, entity_type).

    Returns the ``key`` columns, which must uniquely identify a post, ``pos`` (the index of the
    first term), ``surface`` (the terms as written in the post), entity and entity_type.
    """
    names = gazetteer.withColumn("terms", terms("entity")).where(F.size("terms") > 0)
    max_terms = names.agg(F.max(F.size("terms"))).first()[0] or 1
    # Most terms do not start a name. Joining on the first term filters them out with one lookup
    # each and gives the candidate name lengths for the rest.
    prefixes = names.select(
        F.lower(F.get("terms", 0)).alias("opening"), F.size("terms").alias("n_terms")
    ).distinct()
    name_lookup = (
        names.groupBy(F.lower(F.array_join("terms", " ")).alias("name"))
        .agg(F.min(F.struct("entity", "entity_type")).alias("listed"))
        .select("name", "listed.*")
    )
    can_broadcast = fits_broadcast(names)
    prefixes = broadcast_if(can_broadcast, prefixes)
    name_lookup = broadcast_if(can_broadcast, name_lookup)
    pos, n_terms = F.col("pos"), F.col("n_terms")
    matches = (
        posts.select(*key, terms("text").alias("terms"))
        .select("*", F.posexplode_outer("terms").alias("pos", "term"))
        .select(*key, pos, "term", F.slice("terms", pos + 1, max_terms).alias("ahead"))
        .join(
            prefixes,
            (F.lower("term") == F.col("opening")) & (n_terms <= F.size("ahead")),
        )
        .withColumn("surface", F.array_join(F.slice("ahead", 1, n_terms), " "))
        .join(name_lookup, F.lower("surface") == F.col("name"))
    )

    window = (
        Window.partitionBy(*key).orderBy(pos).rangeBetween(1 - max_terms, max_terms - 1)
    )
    has_better_match = F.exists(
        "rivals",
        lambda other: (other["pos"] < pos + n_terms)
        & (pos < other["pos"] + other["n_terms"])
        & (
            (other["n_terms"] > n_terms)
            | ((other["n_terms"] == n_terms) & (other["pos"] < pos))
        ),
    )
    return (
        matches.withColumn(
            "rivals", F.collect_list(F.struct(pos, n_terms)).over(window)
        )
        .where(~has_better_match)
        .select(*key, pos, "surface", "entity", "entity_type")
    )


def mention_sentiment(
    mentions: DataFrame,
    scores: DataFrame | None = None,
    key: Sequence[str] = ("arrival_id",),
) -> DataFrame:
    """Add the post's ``sentiment`` to each mention, or 0.0 if ``scores`` is not provided."""
    if scores is None:
        return mentions.withColumn("sentiment", F.lit(0.0))
    return mentions.join(scores.select(*key, "sentiment"), list(key))


def scored_mentions(
    posts: DataFrame,
    gazetteer: DataFrame,
    lexicon: DataFrame,
    key: Sequence[str] = ("arrival_id",),
) -> DataFrame:
    """Return :func:`entity_mentions` with each post's sentiment, using one scan and one shuffle."""
    keyed_posts = posts.select(*key, "text").repartition(*key)
    mentions = entity_mentions(keyed_posts, gazetteer, key)
    return mention_sentiment(
        mentions, post_sentiment(keyed_posts, lexicon, key).hint("merge"), key
    )


def daily_top_entities(
    posts: DataFrame, gazetteer: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most mentioned entities per day and type, with post and author counts."""
    post_cols = ("arrival_id", "post_day", "user_id")
    entity_cols = ("entity_type", "entity")
    counts = (
        entity_mentions(dated(posts), gazetteer, post_cols)
        .groupBy(*post_cols, *entity_cols)
        .count()
        .groupBy("post_day", *entity_cols)
        .agg(
            F.sum("count").alias("n_mentions"),
            F.count("*").alias("n_posts"),
            F.count_distinct("user_id").alias("n_authors"),
        )
    )
    return top_k(
        counts, k, ["post_day", "entity_type"], [F.desc("n_mentions"), "entity"]
    ).select(
        "post_day",
        "entity_type",
        "rank",
        "entity",
        "n_mentions",
        "n_posts",
        "n_authors",
    )


def entity_pairs(posts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return entity pairs ``a`` and ``b`` that co-occur in a post, with their ``lift``."""
    entity_sets = (
        entity_mentions(posts, gazetteer)
        .groupBy("arrival_id")
        .agg(F.collect_set("entity").alias("items"))
    )
    n_posts = posts.agg(F.count("*").cast("double")).scalar()
    lift = F.col("n_both") * n_posts / (F.col("n_a").cast("double") * F.col("n_b"))
    return pair_counts(entity_sets).withColumn("lift", lift)
