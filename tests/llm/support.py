"""Test helpers and small synthetic corpora."""

import random
import re

import pyarrow.parquet as pq

from postpulse.runtime import create_local_dataframe
from postpulse.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = """
    key row lines start end hash place word words bucket node half tile component kept n count
    score ids piece length offset rate n_copies posteriors domain host measures names kind choice
    priority log_weight n_words n_tokens n_lines sentence_ids licenses bytes col pos row_no value
""".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, n_words=80, letters="abcdefghijklmnop", words_per_line=10):
    """Generate lines of random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    vocab_rng = random.Random(letters)
    vocabulary = [
        "".join(vocab_rng.choices(letters, k=vocab_rng.randint(2, 8)))
        for _ in range(400)
    ]
    words = rng.choices(vocabulary, [1 / (rank + 5) for rank in range(400)], k=n_words)
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


# Nulls, blanks, very long texts, unusual characters, a duplicate row and a duplicate ID.
EDGE_CASE_TEXTS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r \n\n\n"),
    (903, "one"),
    (904, "ÉTÉ İ K x 🔥\x00\x1c\x85 ONE\r\nTwo\r\n"),
    (905, generate_text("long", 30_000)),
    (906, "y" * 5_000),
    (907, generate_text("repeated row")),
    (907, generate_text("repeated row")),
    (908, generate_text("repeated id")),
    (908, generate_text("another text")),
    (None, generate_text("no id")),
    (None, None),
    (-(2**63), "the least id"),
]


def documents(spark, records, clashing=True):
    """Create a multi-partition DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded_records = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in records
    ]
    docs_df = create_local_dataframe(
        spark, padded_records, DOCUMENTS_SCHEMA
    ).repartition(3)
    return docs_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CLASHING_NAMES * clashing)
    )


def stored(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
