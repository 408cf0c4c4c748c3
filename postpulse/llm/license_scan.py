"""Detect licenses from the sequence of legal sentences in a document.

Based on German, Manabe and Inoue (2010), "A sentence-matching method for automatic license
identification". Each document is classified independently, so no shuffle is needed.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm import license_catalog as catalog

UNKNOWN = "unknown"

_COMMENT_MARK = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|;+|--+|<!--)?[ \t]*"
# License texts are often hard-wrapped, so a single line break ends a sentence only before a word
# that typically starts a notice.
_SENTENCE_END = (
    r"(?<=[.!?])(?<!\b[vV]\.)(?<!\b[vV]er\.)\s+|\n\r?\n"
    r"|\n(?=Copyright|©|SPDX|Licen[cs](?:ed|e:)|Released|Permission|Redistribution|All |This )"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect licenses in ``docs``, returning one row per input row with ``doc_id`` and:

    - ``licenses``: the distinct SPDX identifiers of the declared licenses, in order of appearance;
    - ``terms``: their strictest category (``reserved``, ``restricted``, ``copyleft`` or
      ``permissive``), falling back to ``unknown`` if there are legal sentences and ``none`` if not;
    - ``sentence_ids``: the ids assigned to each legal sentence, including ``unknown``.

    Licenses that are negated, or mentioned without being granted, are ignored. Null and empty
    texts have no licenses. Only English notices are supported.
    """
    candidates = F.filter(_split_sentences(F.col("text")), _has_legal_keywords)
    sentences = F.when(
        _has_legal_keywords(F.col("text")), F.transform(candidates, normalise)
    )
    sentence_ids = F.flatten(
        F.transform(F.coalesce(sentences, F.array()), _identify_sentence)
    )
    return (
        docs.select("doc_id", sentence_ids.alias("sentence_ids"))
        .withColumn("licenses", _apply_rules(F.col("sentence_ids")))
        .select("doc_id", "licenses", _terms().alias("terms"), "sentence_ids")
    )


def normalise(sentence: Column) -> Column:
    """Lowercase a sentence, strip punctuation and standardize common spelling variants."""
    return F.trim(_apply_replacements(F.lower(sentence), catalog.NORMALIZATION_RULES))


def _split_sentences(text: Column) -> Column:
    return F.split(F.regexp_replace(text, _COMMENT_MARK, ""), _SENTENCE_END)


def _has_legal_keywords(text: Column) -> Column:
    return F.lower(text).rlike(catalog.LEGAL_KEYWORD_PATTERN)


def _identify_sentence(sentence: Column) -> Column:
    """Return the ids matching a sentence. There may be several, e.g. a notice and two grants."""
    grants = {
        f"grant:{name}": rf"\b{pattern}"
        for name, pattern in catalog.LICENSE_NAME_PATTERNS.items()
    }
    notice_and_grant_ids = F.concat(
        _matching_pattern_names(sentence, catalog.NOTICE_PATTERNS),
        F.when(
            sentence.rlike(catalog.GRANT_PATTERN),
            _matching_pattern_names(sentence, grants),
        ).otherwise(F.array()),
    )
    matches_by_priority = F.array(
        _matching_pattern_names(sentence, catalog.SENTENCE_PATTERNS),
        F.when(~sentence.rlike(catalog.DENIAL_PATTERN), notice_and_grant_ids),
        F.array(F.lit(UNKNOWN)),
    )
    return F.filter(matches_by_priority, lambda ids: F.array_size(ids) > 0)[0]


def _matching_pattern_names(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return the names of the patterns that match ``text``."""
    names = (F.when(text.rlike(pattern), name) for name, pattern in patterns.items())
    return F.array_compact(F.array(*names))


def _apply_rules(sentence_ids: Column) -> Column:
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    reduced = _apply_replacements(
        sequence, ((pattern, f"[{name}]") for name, pattern in catalog.RULES)
    )
    return F.array_distinct(F.regexp_extract_all(reduced, F.lit(r"\[(.+?)\]")))


def _apply_replacements(text: Column, rules: Iterable[tuple[str, str]]) -> Column:
    return reduce(lambda acc, rule: F.regexp_replace(acc, *rule), rules, text)


def _terms() -> Column:
    strictest = F.get(
        _matching_pattern_names(
            F.array_join("licenses", " "), catalog.CATEGORY_PATTERNS
        ),
        0,
    )
    has_legal_sentences = F.array_size("sentence_ids") > 0
    return F.coalesce(strictest, F.when(has_legal_sentences, UNKNOWN).otherwise("none"))
