"""Build a trigram index over texts and search it with Boolean queries derived from regexes.

Based on Cox (2012), "Regular Expression Matching with a Trigram Index". A query may produce
false positives, but never false negatives. The index and queries are lowercased.
"""

import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.documents import select_with_key

# A subpattern that can match more strings than this is treated as matching anything.
_MAX_STRINGS = 16
# Syntax that Python parses differently from the JVM, which runs the patterns: nested and
# intersected character classes, \v, and the Unicode case and comments flags.
_DIALECT_SPECIFIC_SYNTAX = re.compile(r"\[(\\.|[^\]\\])*\[|&&|\\v|\(\?[a-z]*[ux]")


class Query(NamedTuple):
    """A Boolean AND or OR over trigrams and subqueries."""

    needs_all: bool
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        return {
            t for p in self.parts for t in ([p] if isinstance(p, str) else p.trigrams())
        }

    def holds_for(self, doc_trigrams: Column) -> Column:
        """Return whether an array of trigrams satisfies the query."""
        conditions = (
            (
                F.array_contains(doc_trigrams, part)
                if isinstance(part, str)
                else part.holds_for(doc_trigrams)
            )
            for part in self.parts
        )
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, conditions, F.lit(self.needs_all))


ANY_TEXT = Query(True, frozenset())


def trigram_query(pattern: str) -> Query:
    """Derive a query that every text matching ``pattern`` satisfies; fall back to ``ANY_TEXT``."""
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return ANY_TEXT
    try:
        return _sequence_query(regex_parser.parse(pattern))
    except re.error:
        return ANY_TEXT


def build_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index with one posting per distinct byte ``trigram`` and document ``key``.

    To search a corpus repeatedly, store the index sorted by trigram. If it is queried directly,
    Spark filters out postings that no query references before the shuffle.
    """
    texts = select_with_key(
        docs.where(F.octet_length("text") >= 3),
        F.lower("text").cast("binary").alias("bytes"),
    )
    starts = F.explode(F.sequence(F.lit(1), F.length("bytes") - 2)).alias("start")
    trigram = F.substring("bytes", F.col("start"), 3).cast("string").alias("trigram")
    return texts.select("*", starts).select(trigram, "key").distinct()


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each matching document's ``key`` and the ``names`` of the queries it satisfies."""
    if ANY_TEXT in queries.values():
        raise ValueError("an index cannot answer a query without trigrams")
    query_trigrams = sorted(
        {trigram for query in queries.values() for trigram in query.trigrams()}
    )
    matched_names = (
        F.when(query.holds_for(F.col("present")), name)
        for name, query in queries.items()
    )
    return (
        index.where(F.col("trigram").isin(query_trigrams))
        .groupBy("key")
        .agg(F.collect_set("trigram").alias("present"))
        .select("key", F.array_compact(F.array(*matched_names)).alias("names"))
        .where(F.array_size("names") > 0)
    )


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(True, frozenset(queries) - {ANY_TEXT})


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    return ANY_TEXT if ANY_TEXT in alternatives else Query(False, alternatives)


def _strings_query(strings: set[str]) -> Query:
    """Build a query requiring all trigrams of any one string, dropping redundant supersets."""
    clauses = {
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    }
    return _any_of(
        Query(True, clause)
        for clause in clauses
        if not any(other < clause for other in clauses)
    )


def _sequence_query(nodes: Sequence) -> Query:
    """Expand runs of nodes into exact strings where possible, and AND the resulting queries."""
    required, run_strings = [], {""}
    for node in nodes:
        node_strings = _exact_strings(node)
        if extended := _concatenate(run_strings, node_strings):
            run_strings = extended
            continue
        required.append(_strings_query(run_strings))
        if node_strings is None:
            required.append(_inexact_query(node))
        run_strings = node_strings or {""}
    return _all_of([*required, _strings_query(run_strings)])


def _inexact_query(node: tuple) -> Query:
    """Build the query for a node that matches too many strings to enumerate."""
    match node[0].name, node[1]:
        case "SUBPATTERN", (*_, body):
            return _sequence_query(body)
        case "BRANCH", (_, branches):
            return _any_of(map(_sequence_query, branches))
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (min_count, _, body):
            return _sequence_query([*body] * min(min_count, 3))
    return ANY_TEXT


def _exact_strings(node: tuple) -> set[str] | None:
    """Return all strings a node matches, or None if there are too many or any is non-ASCII."""
    match node[0].name, node[1]:
        case "LITERAL", code if code < 128:
            return {chr(code).lower()}
        case "RANGE", (low, high) if high < 128:
            return _union({chr(code).lower()} for code in range(low, high + 1))
        case "IN", members:
            return _union(map(_exact_strings, members))
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}
        case "SUBPATTERN", (*_, body):
            return _sequence_exact_strings(body)
        case "BRANCH", (_, branches):
            return _union(map(_sequence_exact_strings, branches))
        case "MAX_REPEAT" | "MIN_REPEAT", (min_count, max_count, body) if (
            max_count <= _MAX_STRINGS
        ):
            return _union(
                _sequence_exact_strings([*body] * n)
                for n in range(min_count, max_count + 1)
            )
    return None


def _sequence_exact_strings(nodes: Sequence) -> set[str] | None:
    return reduce(_concatenate, map(_exact_strings, nodes), {""})


def _concatenate(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None:
        return None
    return _union({head + tail for tail in tails} for head in heads)


def _union(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    string_sets = list(alternatives)
    if None in string_sets:
        return None
    strings = set().union(*string_sets)
    return strings if len(strings) <= _MAX_STRINGS else None
