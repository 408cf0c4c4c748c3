"""A named entity recognition (NER) tagger trained on annotated sentences.

Each term gets a BIO tag: beginning, inside or outside of a typed entity. Features are the word
shapes and suffixes of the term and its neighbours, so the model generalizes to unseen entities.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import TERM_PATTERN, terms
from postpulse.learning.pipelines import constant_model, fit_features
from postpulse.runtime import materialize

OUTSIDE, BEGINS, CONTINUES = "O", "B-", "I-"

# Minimum number of sentences that justifies the overhead of a separate training task.
_MIN_TASK_SENTENCES = 5_000
# MLlib stacks examples into blocks, and the overhead per block grows with the vocabulary size.
_BLOCK_MB = 4.0


def _word_shape(term: Column) -> Column:
    first_char = F.left(term, F.lit(1))
    return (
        F.when(first_char == F.lower(first_char), "x")
        .when(term == F.upper(term), "XX")
        .otherwise("Xx")
    )


def _extract_term_features(df: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col`` into one row per term, with its ``pos`` and features (``cues``)."""

    def get_at_offset(array_col: str, offset: int) -> Column:
        return F.coalesce(F.get(array_col, F.col("pos") + offset), F.lit(""))

    shapes = {offset: get_at_offset("_shapes", offset) for offset in (-1, 0, 1)}
    lower_terms = {
        offset: F.lower(get_at_offset("_terms", offset)) for offset in (-1, 0, 1)
    }
    sep_before = F.right(get_at_offset("_gaps", 0), F.lit(2))
    sep_after = F.left(get_at_offset("_gaps", 1), F.lit(2))
    features = {
        "shape": [],
        "term": [lower_terms[0]],
        "end3": [F.right(lower_terms[0], F.lit(3))],
        "end4": [F.right(lower_terms[0], F.lit(4))],
        "previous_shape": [shapes[-1], sep_before],
        "next_shape": [shapes[1], sep_after],
        "previous_end": [shapes[-1], F.right(lower_terms[-1], F.lit(3))],
        "next_end": [shapes[1], F.right(lower_terms[1], F.lit(3))],
    }
    return (
        df.withColumns(
            {"_terms": terms(text_col), "_gaps": F.split(text_col, TERM_PATTERN)}
        )
        .withColumn("_shapes", F.transform("_terms", _word_shape))
        .select("*", F.posexplode_outer("_terms").alias("pos", "term"))
        .where(F.col("term").isNotNull())
        .withColumn(
            "cues",
            F.array(
                *(
                    F.concat_ws("|", F.lit(name), shapes[0], *parts)
                    for name, parts in features.items()
                )
            ),
        )
        .drop(text_col, "_terms", "_gaps", "_shapes")
    )


def _get_annotated_sentences(labelled_sentences: DataFrame, fold: str) -> DataFrame:
    """Return a fold's annotated sentences, dropping incomplete or out-of-bounds mentions."""
    valid_mentions = F.filter(
        "mentions",
        lambda mention: mention["entity_type"].isNotNull()
        & (mention["pos"] >= 0)
        & mention["n_words"].between(1, F.col("n_terms") - mention["pos"]),
    )
    return (
        labelled_sentences.where(
            (F.col("fold") == fold) & F.col("mentions").isNotNull()
        )
        .withColumn("n_terms", F.size(terms("sentence")).cast("long"))
        .select("sentence_id", "sentence", valid_mentions.alias("mentions"))
    )


def _repartition_for_training(sentences: DataFrame) -> DataFrame:
    """Repartition evenly into at most one partition per core.

    The number is capped because each task sends a model-sized gradient on every iteration.
    """
    n_cores = sentences.sparkSession.sparkContext.defaultParallelism
    return sentences.repartition(
        min(n_cores, max(sentences.count() // _MIN_TASK_SENTENCES, 1))
    )


def train(labelled_sentences: DataFrame) -> PipelineModel:
    """Fit a tagger to the annotated sentences in the 'train' fold."""
    pos = F.col("pos")
    enclosing_mention = F.get(
        F.filter("mentions", lambda m: (pos - m["pos"]).between(0, m["n_words"] - 1)), 0
    )
    prefix = F.when(enclosing_mention["pos"] == pos, BEGINS).otherwise(CONTINUES)
    true_tag = F.coalesce(
        F.concat(prefix, enclosing_mention["entity_type"]), F.lit(OUTSIDE)
    )
    term_rows = _extract_term_features(
        _repartition_for_training(
            _get_annotated_sentences(labelled_sentences, "train")
        ),
        "sentence",
    )
    examples = materialize(term_rows.select("cues", true_tag.alias("truth")))
    n_examples, n_tags, features_per_term = examples.agg(
        F.count("*"), F.count_distinct("truth"), F.max(F.size("cues"))
    ).first()
    if n_tags < 2:
        return constant_model("tag", f"'{OUTSIDE}'")
    indexer = StringIndexer(inputCol="truth", outputCol="label").fit(examples)
    feature_model = fit_features(examples, features_per_term)
    vectors = feature_model.transform(indexer.transform(examples)).select(
        "label", "features"
    )
    regression = LogisticRegression(
        regParam=0.3 / n_examples,
        standardization=False,
        maxIter=30,
        maxBlockSizeInMB=_BLOCK_MB,
    )
    classifier = regression.fit(materialize(vectors))
    # Only the predicted tag is used, so avoid storing score vectors for every term.
    classifier.setRawPredictionCol("").setProbabilityCol("")
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="tag", labels=indexer.labels
    )
    return PipelineModel([*feature_model.stages, classifier, label_decoder])


def find_mentions(
    model: PipelineModel, df: DataFrame, text_col: str, key: Sequence[str]
) -> DataFrame:
    """Extract entity mentions from ``text_col`` as ``key``, pos, n_words, entity and entity_type."""
    term_window = Window.partitionBy(*key).orderBy("pos")
    pos, tag = F.col("pos"), F.col("tag")
    is_continuation = tag.startswith(CONTINUES) & F.lag(pos).over(
        term_window
    ).eqNullSafe(pos - 1)
    mention_terms = F.sort_array(F.collect_list(F.struct(pos, "term")))["term"]
    return (
        model.transform(_extract_term_features(df.select(*key, text_col), text_col))
        # With a plain filter, predicate pushdown would cause the model to run twice.
        .select(
            *key,
            pos,
            "term",
            F.explode(F.array_remove(F.array(tag), OUTSIDE)).alias("tag"),
        )
        .withColumn("begins", ~is_continuation)
        .withColumn("mention", F.count_if("begins").over(term_window))
        .groupBy(*key, "mention")
        .agg(
            F.min(pos).alias("pos"),
            F.count("*").cast("int").alias("n_words"),
            F.array_join(mention_terms, " ").alias("entity"),
            F.substr(F.min_by(tag, pos), F.lit(len(BEGINS) + 1)).alias("entity_type"),
        )
        .drop("mention")
    )


def evaluate(
    model: PipelineModel, labelled_sentences: DataFrame
) -> dict[str, float | None]:
    """Return precision, recall and F1 on the 'test' fold, matching on position, length and type."""
    test_sentences = _get_annotated_sentences(labelled_sentences, "test")
    predictions = find_mentions(model, test_sentences, "sentence", ["sentence_id"])
    ground_truth = test_sentences.select(
        "sentence_id", F.inline(F.array_distinct("mentions"))
    )
    joined = predictions.join(
        ground_truth.withColumn("is_true", F.lit(True)), ground_truth.columns, "full"
    )
    true_positives = F.count_if(F.col("is_true") & F.col("entity").isNotNull())
    metrics = joined.agg(
        F.try_divide(true_positives, F.count("entity")).alias("precision"),
        F.try_divide(true_positives, F.count("is_true")).alias("recall"),
        F.try_divide(2 * true_positives, F.count("entity") + F.count("is_true")).alias(
            "f1"
        ),
    )
    return metrics.first().asDict()
