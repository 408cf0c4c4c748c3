"""Queries that apply the corpus operators to the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import (
    license_scan,
    line_dedup,
    lm_scoring,
    mixing,
    near_dedup,
    neighbours,
    packing,
    quality_rules,
    resampling,
    secret_scan,
    unigram,
)
from postpulse.llm.documents import (
    select_with_key,
    read_corpus_table,
    sample_ids,
    checkpoint_frame,
)

# Maximum number of labelled documents used to train the quality and domain classifiers.
MAX_QUALITY_EXAMPLES = 200_000
MAX_DOMAIN_EXAMPLES = 20_000


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the attention model and unigram baseline.

    Both are trained on 90% of the documents, selected by a checksum of the id. The remaining
    documents, and rows with a null id, are flagged as ``held_out``.
    """

    def is_held_out(id_col: str) -> Column:
        return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 10 == 0, F.lit(True))

    docs = read_corpus_table(spark, data_dir)
    baseline = checkpoint_frame(
        unigram.score_words(docs, docs.where(~is_held_out("doc_id")))
    )
    encoded = lm_scoring.encode_documents(docs)
    model = lm_scoring.train(encoded.where(~is_held_out("key.doc_id")))
    scores = checkpoint_frame(lm_scoring.score(encoded, model).dropDuplicates(["key"]))
    held_out = is_held_out("key.doc_id").alias("held_out")
    joined = baseline.join(
        scores.select("key", "score", "n_subwords", "perplexity"), "key"
    )
    return joined.select("key.doc_id", held_out, "*").drop("key")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line spans from each document and report what was removed."""
    return line_dedup.dedup_lines(read_corpus_table(spark, data_dir))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by base kind, a digest of those spans, and all ``spans``.

    Spans are formatted as ``kind:start:end``, comma-separated, and sorted by start, then rule order.
    """
    docs = read_corpus_table(spark, data_dir)
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rule_position = F.array_position(
        F.lit([rule.kind for rule in secret_scan.RULES]), F.col("kind")
    )
    secrets_by_doc = (
        secret_scan.find_secrets(docs)
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", rule_position, "kind", "end"))
            ).alias("all")
        )
    )
    spans = F.coalesce("all", F.array())

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        formatted = F.transform(
            span_array, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return (
        select_with_key(docs)
        .join(checkpoint_frame(secrets_by_doc), "key", "left")
        .select(
            "key.doc_id",
            *(
                F.array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
                for kind in base_kinds
            ),
            F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
            format_spans(spans).alias("spans"),
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance ``log_weight``, sampling ``priority`` and ``kept`` flag."""
    docs = read_corpus_table(spark, data_dir)
    sample = quality_sample(docs, data_dir)
    return docs.select("doc_id", *sample).toDF("doc_id", *sample._fields)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return license_scan.scan_licenses(read_corpus_table(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, k=20)


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules and host blocking to each document, using ``source`` as the host.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    results = quality_rules.evaluate_quality_by_host(
        read_corpus_table(spark, data_dir), "source"
    )
    return results.select(
        "doc_id",
        *quality_rules.METRIC_COLUMNS,
        F.arrays_overlap("failed_rules", F.lit(["short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_blocked",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using an 85% similarity threshold on three-word shingles."""
    docs = read_corpus_table(spark, data_dir)
    groups = near_dedup.find_groups(docs, shingle_words=3, threshold=0.85)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.drop("key").withColumn("kept", is_canonical)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's sequence and offset, with a checksum of its token ids."""
    chunks = packing.chunk_documents(read_corpus_table(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, domain posteriors, sampling rate and number of copies."""
    memberships = language_memberships(read_corpus_table(spark, data_dir), data_dir)
    domains = F.lit(memberships.domains).cast("ARRAY<STRING>")
    return mixing.fit_rates(memberships, mixing.tempered_weights(memberships)).select(
        "key.doc_id",
        "n_tokens",
        F.array_max(F.arrays_zip("posteriors", domains.alias("domain")))[
            "domain"
        ].alias("domain"),
        domains.alias("domains"),
        "posteriors",
        "rate",
        "n_copies",
    )


def quality_sample(docs: DataFrame, data_dir: str) -> resampling.Sample:
    """Resample ``docs`` towards the documents labelled as high quality.

    The labels only calibrate the weight threshold; the sample size depends on ``docs``.
    """
    spark = docs.sparkSession
    positives = _load_good_examples(spark, data_dir, MAX_QUALITY_EXAMPLES)
    negatives = _load_examples(
        spark, data_dir, F.col("quality") == 0, MAX_QUALITY_EXAMPLES
    )
    log_ratios, threshold = resampling.fit_with_threshold(positives, negatives, docs)
    return resampling.gumbel_top_k(docs, log_ratios, cut=threshold)


def language_memberships(docs: DataFrame, data_dir: str) -> mixing.Memberships:
    """Predict language probabilities for ``docs``, training on high-quality labelled documents."""
    training_docs = _load_good_examples(
        docs.sparkSession, data_dir, MAX_DOMAIN_EXAMPLES
    )
    return mixing.predict_memberships(
        docs, mixing.fit_classifier(training_docs, "lang")
    )


def _load_good_examples(
    spark: SparkSession, data_dir: str, max_examples: int
) -> DataFrame:
    """Load documents that the ``labels`` table marks as high quality and not as toxic."""
    is_good = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    return _load_examples(spark, data_dir, is_good, max_examples)


def _load_examples(
    spark: SparkSession, data_dir: str, label_filter: Column, max_examples: int
) -> DataFrame:
    ids = sample_ids(
        read_corpus_table(spark, data_dir, "labels").where(label_filter), max_examples
    )
    return read_corpus_table(spark, data_dir).join(ids, "doc_id", "left_semi")


ALL = (
    language_model_scores,
    deduplicated_lines,
    secret_report,
    quality_verdicts,
    license_report,
    nearest_neighbours,
    host_quality_verdicts,
    near_duplicate_groups,
    packed_pieces,
    mixing_rates,
)
