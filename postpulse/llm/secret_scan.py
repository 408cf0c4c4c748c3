"""Detect passwords, keys and tokens in text using a trigram index and DataFrame functions."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.documents import select_with_key
from postpulse.llm.trigrams import ANY_TEXT, build_index, search_index, trigram_query
from postpulse.runtime import materialize_lookup_table


class Rule(NamedTuple):
    """A kind of secret and its Java regex, which must never match the empty string.

    ``group`` is the capture group holding the secret and must end where the match ends; use a
    lookahead for trailing context. Secrets shorter than ``min_length`` are dropped. The reported
    span covers the secret, or the whole match if ``spans_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    spans_match: bool = False


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
        spans_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Other credentials with publicly documented formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule("jwt", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bbearer ([\w.~+/=-]+)", group=1, min_length=20),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1, min_length=4),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[\w-]{35}"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``kind``, ``start``, ``end`` and the document ``key``.

    Offsets are zero-based code point positions, end exclusive. Each rule yields its leftmost
    non-overlapping matches; matches from different rules may overlap. A rule runs only on the
    candidates that ``index`` (built on the fly by default) returns for its trigram query. A rule
    with no required trigrams falls back to a full scan.

    Null and empty texts have no secrets. Rows with the same id and text are reported once.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("give at least one rule, and each a kind of its own")
    keyed_docs = select_with_key(docs, "text")
    match_dfs = []
    if full_scan_rules := [rule for rule in rules if queries[rule.kind] == ANY_TEXT]:
        match_dfs.append(
            _match_rules(keyed_docs, full_scan_rules, lambda _: F.lit(True))
        )
    if indexed_rules := [rule for rule in rules if rule not in full_scan_rules]:
        candidates = search_index(
            build_index(docs) if index is None else index,
            {rule.kind: queries[rule.kind] for rule in indexed_rules},
        )
        candidate_docs = keyed_docs.join(materialize_lookup_table(candidates), "key")
        match_dfs.append(
            _match_rules(
                candidate_docs,
                indexed_rules,
                lambda kind: F.array_contains("names", kind),
            )
        )
    return _compute_match_offsets(reduce(DataFrame.unionByName, match_dfs).distinct())


def _match_rules(
    docs: DataFrame, rules: Sequence[Rule], rule_applies: Callable[[str], Column]
) -> DataFrame:
    """Return the match, secret and gap lengths for each document and matching rule."""

    def compute_lengths(rule: Rule) -> Column:
        pattern = F.lit(rule.pattern)
        segments = {
            "gap": F.split("text", pattern),
            "match": F.regexp_extract_all("text", pattern, 0),
            "secret": F.regexp_extract_all("text", pattern, rule.group),
        }
        lengths = F.struct(
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.min_length).alias("min_length"),
            F.lit(rule.spans_match).alias("spans_match"),
            *(
                F.transform(strings, F.length).alias(name)
                for name, strings in segments.items()
            ),
        )
        return F.when(
            rule_applies(rule.kind) & F.col("text").rlike(rule.pattern), lengths
        )

    return docs.select(
        "key", F.inline(F.array_compact(F.array(*map(compute_lengths, rules))))
    )


def _compute_match_offsets(lengths: DataFrame) -> DataFrame:
    """Compute start and end offsets from the cumulative sum of gap and match lengths."""
    segments = F.posexplode(F.arrays_zip("gap", "match", "secret")).alias("no", "step")
    running_window = Window.partitionBy("key", "kind").orderBy("no")
    span_length = F.when(F.col("spans_match"), F.col("step.match")).otherwise(
        F.col("step.secret")
    )
    return (
        lengths.select("key", "kind", "min_length", "spans_match", segments)
        .withColumn(
            "end", F.sum(F.col("step.gap") + F.col("step.match")).over(running_window)
        )
        .where(F.col("step.secret") >= F.col("min_length"))
        .withColumn("start", F.col("end") - span_length)
        .select("key.doc_id", "kind", "start", "end", "key")
    )
