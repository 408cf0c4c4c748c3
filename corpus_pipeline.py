"""Build packed training data from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the data directory that
contains the labelled examples. All stages except the last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import line_dedup, mixing, near_dedup, packing, queries
from postpulse.llm.documents import WORD, read_corpus_table, unpack_row
from postpulse.runtime import build_session, scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by importance resampling, including those with null or blank text."""
    return docs.where(queries.quality_sample(docs, sf_dir).kept)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, and drop documents that this leaves with no words."""
    deduplicated = line_dedup.dedup_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    filtered = deduplicated.where(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(WORD)
    )
    return unpack_row(
        filtered, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (0.8 similarity on five-word shingles)."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample high-resource languages and upsample low-resource ones, preserving corpus size."""
    memberships = queries.language_memberships(docs, sf_dir)
    sampling_rates = mixing.fit_rates(memberships, mixing.tempered_weights(memberships))
    return mixing.apply_rates(docs, sampling_rates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and position in a 2,048-token sequence."""
    return packing.assign_chunks_to_sequences(packing.chunk_documents(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each result to the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir)
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
