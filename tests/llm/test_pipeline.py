"""Tests for each corpus pipeline stage and for all queries on empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

import corpus_pipeline
from postpulse.llm import queries
from postpulse.llm.__main__ import main
from postpulse.llm.documents import read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, stored
from tests.support import rows

COPY, NEAR_COPY, QUOTING = 5001, 5002, 5003


@pytest.fixture(scope="module")
def stages(spark, standard, tmp_path_factory):
    """Return each stage's output for the test corpus plus duplicates and edge cases."""
    texts = stored(standard, "documents", "doc_id", "text", "lang", "source")
    good_ids = {
        doc_id
        for doc_id, quality in stored(standard, "labels", "doc_id", "quality")
        if quality
    }
    first, second = [
        row[1] for row in texts if row[0] in good_ids and row[1].count("\n") > 9
    ][:2]
    texts += [(doc_id and doc_id + 10_000, text) for doc_id, text in EDGE_CASE_TEXTS]
    unique_line = " ".join(reversed(second.split()))
    texts += [(COPY, first), (NEAR_COPY, " ".join(first.split()[1:]))]
    texts += [(QUOTING, "\n".join([unique_line, *first.split("\n")[2:6]]))] * 2
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, texts).write.parquet(str(corpus_dir / "documents.parquet"))
    (corpus_dir / "labels.parquet").symlink_to(f"{standard}/labels.parquet")
    output_dir = (
        corpus_pipeline.run(spark, str(corpus_dir)).inputFiles()[0].rsplit("/", 2)[0]
    )
    return {"input": read_corpus_table(spark, str(corpus_dir))} | {
        name: spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


def ids(docs):
    return Counter(doc_id for (doc_id,) in rows(docs.select("doc_id")))


def test_stages_preserve_document_columns(stages):
    for docs in list(stages.values())[:-1]:
        assert docs.dtypes == stages["input"].dtypes
        assert rows(docs.select("n_lines", "kept", "rate", "row").distinct()) == [
            ("extra",) * 4
        ]
    assert stages["line_dedup"].where("n_chars != length(text)").isEmpty()


def test_quality_classifier_filters_low_quality_documents(stages, standard):
    kept_counts = ids(stages["quality_classifier"])
    labels = stored(standard, "labels", "doc_id", "quality")
    assert (
        np.mean([kept_counts[doc_id] for doc_id, is_good in labels if is_good]) > 0.97
    )
    assert (
        np.mean([kept_counts[doc_id] for doc_id, is_good in labels if not is_good])
        < 0.1
    )


def test_each_duplicate_type_is_removed_at_expected_stage(stages):
    remaining = [
        [ids(docs)[doc_id] for doc_id in (COPY, NEAR_COPY, QUOTING)]
        for docs in stages.values()
    ]
    assert remaining[:4] == [[1, 1, 2], [1, 1, 2], [0, 1, 2], [0, 0, 1]]
    assert "\n" not in stages["near_dedup"].where(f"doc_id = {QUOTING}").first().text


def test_mixing_rebalances_languages_and_packing_preserves_tokens(stages):
    def compute_english_share(docs):
        return docs.selectExpr("avg(CAST(lang = 'en' AS INT))").first()[0]

    assert (
        compute_english_share(stages["mixing"])
        < compute_english_share(stages["near_dedup"]) - 0.05
    )
    assert ids(stages["packing"].where("start = 0")) == ids(stages["mixing"])
    token_diff_expr = "sum(length) - sum(doc_tokens) FILTER (WHERE start = 0)"
    assert stages["packing"].selectExpr(token_diff_expr).first()[0] == 0


def test_filtering_and_mixing_are_noops_without_labels(spark, standard, tmp_path):
    empty_labels = read_corpus_table(spark, standard, "labels").limit(0)
    empty_labels.write.parquet(str(tmp_path / "labels.parquet"))
    documents(spark, EDGE_CASE_TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    docs = documents(spark, [(1, "one"), (2, "two"), (2, "two"), (None, "three")])
    for stage in (corpus_pipeline.keep_good_documents, corpus_pipeline.mix_domains):
        assert ids(stage(spark, docs, str(tmp_path))) == ids(docs)


def test_cli_runs_query(spark, standard, tmp_path):
    main(["license_report", standard, "--output", str(tmp_path / "licenses")])
    report = spark.read.parquet(str(tmp_path / "licenses"))
    assert ids(report) == ids(read_corpus_table(spark, standard))


def test_empty_tables_produce_no_rows(spark, standard, tmp_path):
    for name in ("documents", "labels", "embeddings"):
        empty_df = read_corpus_table(spark, standard, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    jobs = [corpus_pipeline.run, *queries.ALL]
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs)
    assert list(results) == [[]] * 11
