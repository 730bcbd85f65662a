"""Normalize, tokenize and compare merchant and company names."""

import re
from collections.abc import Sequence

# Trailing words that denote a legal form or a generic line of business rather than the brand.
LEGAL_SUFFIXES = (
    "co",
    "corp",
    "enterprises",
    "gmbh",
    "group",
    "holdings",
    "inc",
    "industries",
    "llc",
    "llp",
    "lp",
    "ltd",
    "pllc",
    "services",
    "solutions",
    "systems",
    "technology",
    "ventures",
)

# Regex character class contents. The four ASCII separators are included so Java and ``str.split`` agree on whitespace.
_WHITESPACE_CHARS = r"\s\x1c-\x1f"
_SEPARATOR_CHARS = _WHITESPACE_CHARS + r"_#\-"


def clean_name(name: str, suffixes: Sequence[str] = LEGAL_SUFFIXES) -> str:
    """Lowercase a name and strip its store number, legal suffix and punctuation. Null becomes an empty string.

    Underscores, hyphens and ``#`` are treated as word separators. A store number is four or more digits at the end of
    the name. One suffix is stripped if it ends the name or directly precedes the store number. A suffix followed by
    anything else is kept, so ``Velmo Inc 12345`` becomes ``velmo`` but ``Velmo Inc.`` becomes ``velmo inc``. Cleaning
    is therefore not idempotent and must be applied to raw names only.
    """
    alternatives = "|".join(re.escape(word).replace("'", r"\x27") for word in suffixes)
    suffix_pattern = f"(?:[{_SEPARATOR_CHARS}](?:{alternatives}))?" if suffixes else ""
    trailing_pattern = rf"(?=[{_SEPARATOR_CHARS}]){suffix_pattern}(?:[{_SEPARATOR_CHARS}]\d{{4,}}+)?[{_WHITESPACE_CHARS}]*+\z"
    # The leading lookahead is only an optimization: most characters are ASCII letters, and no match starts with one.
    noise_pattern = rf"(?U)(?![a-z])(?:\A[{_WHITESPACE_CHARS}]++|{trailing_pattern}|[^\p{{L}}\p{{N}}{_SEPARATOR_CHARS}])"
    stripped = f"regexp_replace(lower(coalesce({name}, '')), r'{noise_pattern}', '')"
    return f"trim(regexp_replace({stripped}, r'(?U)[{_SEPARATOR_CHARS}]+', ' '))"


def words(name: str) -> str:
    """Split any text on whitespace, preserving order and duplicates."""
    return f"regexp_extract_all({name}, r'(?U)[^{_WHITESPACE_CHARS}]+', 0)"


def distinct_words(cleaned_name: str) -> str:
    """Return the distinct words of a cleaned name."""
    return f"array_distinct(array_remove(split({cleaned_name}, ' '), ''))"


def word_jaccard(left_words: str, right_words: str) -> str:
    """Compute the Jaccard similarity of two word sets. Two empty sets score 1."""
    intersection_size = f"size(array_intersect({left_words}, {right_words}))"
    return f"coalesce(try_divide({intersection_size}, size(array_union({left_words}, {right_words}))), 1D)"


def character_ngrams(text: str, n: int | str) -> str:
    """Return all character n-grams in order. A text shorter than ``n`` is returned as a single n-gram."""
    starts = f"sequence(1, greatest(length({text}) - {n} + 1, 1))"
    return f"transform({starts}, gram_start -> substr({text}, gram_start, {n}))"
