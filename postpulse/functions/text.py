"""Column expressions for tokenizing and matching post text.

A *token* is a substring delimited by single spaces or line feeds, and may be empty. A *word* is
a non-empty token, including any punctuation. A *term* is a sequence of letters and digits.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

TERM_PATTERN = r"[\p{L}\p{N}]+"
# Text between sentence terminators, excluding leading and trailing whitespace.
SENTENCE_PATTERN = r"[^.!?\s](?:[^.!?]*[^.!?\s])?"
# A whole word that starts with '#'.
HASHTAG_PATTERN = r"#(?<![^ \n]#)[^ \n]*"


def flatten_newlines(text: Column | str) -> Column:
    """Replace each line feed with a space, preserving carriage returns and tabs."""
    return F.replace(text, F.lit("\n"), F.lit(" "))


def split_words(text: Column | str) -> Column:
    """Split text into tokens, dropping trailing empty tokens but keeping all others.

    An empty string yields one empty token; a string of only spaces and line feeds yields none.
    """
    tokens = F.split(F.rtrim(flatten_newlines(text)), " ")
    return F.when(F.rlike(text, F.lit(r"\A[ \n]+\z")), F.array()).otherwise(tokens)


def words(text: Column | str) -> Column:
    """Split text into words, preserving order."""
    return F.array_remove(F.split(flatten_newlines(text), " "), "")


def terms(text: Column | str) -> Column:
    """Extract alphanumeric terms, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)


def sentences(text: Column | str) -> Column:
    """Split text on '.', '!' and '?' into trimmed, non-blank sentences."""
    return F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0)


def hashtags(text: Column | str) -> Column:
    """Extract words that start with '#', preserving order and case."""
    return F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 0)


def equals_ignore_case(left: Column | str, right: Column | str) -> Column:
    """Compare strings after Unicode lowercasing. The comparison is accent-sensitive."""
    return F.lower(left) == F.lower(right)


def has_keyword(text: Column | str, pattern: str) -> Column:
    """Check for a regex match anywhere in the newline-flattened text, ignoring ASCII case."""
    return F.rlike(flatten_newlines(text), F.lit(f"(?i){pattern}"))


def count_tags(text: Column | str, tags: Iterable[str]) -> Column:
    """Count words that match a small set of ``tags``, ignoring case. Return 0 for null text."""
    normalized_tags = sorted({tag.lower() for tag in tags})
    # Most posts have no hashtag, and checking for one character is far cheaper than splitting.
    required_substring = "#" if all("#" in tag for tag in normalized_tags) else ""
    matches = F.filter(words(F.lower(text)), lambda word: word.isin(normalized_tags))
    return F.when(
        F.contains(text, F.lit(required_substring)), F.size(matches)
    ).otherwise(0)
