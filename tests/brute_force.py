"""Brute-force reference implementations of the string functions, used to verify the optimized ones."""

import re
import unicodedata
from functools import cache
from itertools import combinations

from spendlink.functions.names import LEGAL_SUFFIXES


def lcs_length_dp(a: str, b: str) -> int:
    prev_row = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(prev_row[j + 1], row[j]))
        prev_row = row
    return prev_row[-1]


@cache
def _build_position_masks(text: str) -> dict[str, int]:
    return {
        char: sum(1 << i for i, x in enumerate(text) if x == char) for char in set(text)
    }


def lcs_length(a: str, b: str) -> int:
    """Return the longest common subsequence length, using a bit-parallel version of ``lcs_length_dp``."""
    position_masks = _build_position_masks(a)
    row = (1 << len(a)) - 1
    for char in b:
        matches = row & position_masks.get(char, 0)
        row = (row + matches) | (row - matches)
    return len(a) - (row & ((1 << len(a)) - 1)).bit_count()


def full_ratio(a: str, b: str) -> float:
    return 200 * lcs_length(a, b) / (len(a) + len(b)) if a and b else 0


def partial_ratio(a: str, b: str) -> float:
    pairs = [
        (short, long) for short, long in ((a, b), (b, a)) if len(short) <= len(long)
    ]
    return max(
        (
            full_ratio(short, long[max(end - len(short), 0) : end])
            for short, long in pairs
            for end in range(len(a) + len(b))
        ),
        default=0,
    )


@cache
def spelling_score(a: str, b: str) -> float:
    if not a or not b:
        return 0.0
    token_sorted = [" ".join(sorted(name.split())) for name in (a, b)]
    token_sets = [set(name.split()) for name in (a, b)]
    shared_tokens = sorted(token_sets[0] & token_sets[1])
    length_ratio = max(len(a), len(b)) / min(len(a), len(b))
    if length_ratio < 1.5:
        texts = [
            " ".join(shared_tokens + sorted(tokens.difference(shared_tokens)))
            for tokens in (set(), *token_sets)
        ]
        return round(
            max(
                full_ratio(a, b),
                *(
                    0.95 * full_ratio(*pair)
                    for pair in [token_sorted, *combinations(texts, 2)]
                )
            ),
            6,
        )
    weight = 0.9 if length_ratio <= 8 else 0.6
    token_score = (
        100
        if shared_tokens
        else max(
            partial_ratio(*token_sorted),
            partial_ratio(*(" ".join(sorted(tokens)) for tokens in token_sets)),
        )
    )
    return round(
        max(
            full_ratio(a, b), weight * partial_ratio(a, b), 0.95 * weight * token_score
        ),
        6,
    )


def clean_name(name: str | None) -> str:
    tokens = re.split(r"[\s_#-]", (name or "").lower().strip())
    if len(tokens) > 1 and len(tokens[-1]) >= 4 and tokens[-1].isdecimal():
        tokens.pop()
    if len(tokens) > 1 and tokens[-1] in LEGAL_SUFFIXES:
        tokens.pop()
    cleaned_tokens = (
        "".join(x for x in token if unicodedata.category(x)[0] in "LN")
        for token in tokens
    )
    return " ".join(filter(None, cleaned_tokens))
