"""Shared helpers for corpus operators: document keys, annotation and joining results back.

A document table has at least ``doc_id`` and ``text``. Both are nullable, and ids need not be
unique. Rows that match on both are treated as the same document and get the same findings.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.runtime import materialize, settings
from postpulse.sources.tables import table_path

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Settings for eagerly executed steps: keep Arrow batches small, since the Python workers and the
# JVM each hold several copies, and clean up a step's shuffle files when it finishes.
LOW_RESOURCE_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def document_key() -> Column:
    """Return a compact, non-null key that identifies a document and sorts by ``doc_id``."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document ``key`` along with the given columns."""
    # As a plain expression, the key would be rehashed for every row of a downstream explode.
    return docs.select(F.explode(F.array(document_key())).alias("key"), *columns)


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join documents to ``findings`` on ``key``, nesting each document in a ``row`` struct.

    The struct prevents column name collisions with the findings. The shuffle hash join avoids
    sorting the texts, and a skewed key is split across multiple tasks.
    """
    keyed_docs = select_with_key(docs, F.struct("*").alias("row"))
    return keyed_docs.join(
        checkpoint_frame(findings).hint("shuffle_hash"), "key", "left"
    )


def unpack_row(joined: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding or replacing the given columns."""
    row = reduce(
        lambda struct, item: struct.withField(*item), columns.items(), F.col("row")
    )
    return joined.select(row.alias("row")).select("row.*")


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a reliable checkpoint while limiting memory and disk usage."""
    with settings(df.sparkSession, LOW_RESOURCE_SETTINGS):
        return materialize(df.select("*"))


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a hash-based pseudorandom value in (0, 1), deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / 2**52


def sample_ids(df: DataFrame, max_ids: int) -> DataFrame:
    """Sample up to ``max_ids`` distinct ``doc_id`` values by hash, hinted for a broadcast join."""
    ids = df.select("doc_id").dropna().distinct()
    sample_key = uniform(0, "doc_id")
    candidates = ids.where(sample_key * ids.count() < 2 * max_ids)
    return F.broadcast(materialize(candidates.orderBy(sample_key).limit(max_ids)))
