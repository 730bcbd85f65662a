"""Fuzzy spelling similarity for name pairs, the only string metric here with no built-in Spark function.

The score is based on longest common subsequences (LCS), vectorized over each Arrow batch using the all-substrings
recurrence of Alves, Caceres and Song ("An all-substrings common subsequence algorithm", 2008). A single pass over a
pair yields the LCS against the entire longer string and against each of its windows, for any length.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Weights for the token-reordered and partial comparisons, and the length ratios at which they change.
REORDERED_WEIGHT = 0.95
PARTIAL_WEIGHT = 0.9
WEAK_PARTIAL_WEIGHT = 0.6
PARTIAL_MIN_LENGTH_RATIO = 1.5
WEAK_PARTIAL_LENGTH_RATIO = 8

_CHARS_PER_BATCH = 65_536


def spelling_score(left: Column | str, right: Column | str) -> Column:
    """Compute a case-sensitive similarity from 0 to 100, rounded to six decimals. A null or empty name scores 0.

    The base metric is the fraction of both strings covered by their LCS. Names of similar length are compared as is,
    with their tokens sorted (token sort), and with their shared tokens first (token set). Otherwise the shorter name
    is compared with the best-matching window of the longer one (partial match), both as is and with tokens sorted.
    The score is the maximum of the weighted comparisons.
    """
    return _spelling_score_udf(left, right)


def _map_to_array(
    func: Callable, *columns: np.ndarray, dtype: type = object
) -> np.ndarray:
    return np.fromiter(map(func, *columns), dtype, len(columns[0]))


def _to_code_point_matrix(
    texts: np.ndarray, lengths: np.ndarray, pad_value: int
) -> np.ndarray:
    """Encode strings as a padded matrix of code points, with one column per string."""
    max_len = lengths.max()
    code_points = (
        texts.astype(f"U{max_len}").view(np.int32).reshape(len(texts), max_len).T.copy()
    )
    code_points[np.arange(max_len)[:, None] >= lengths] = pad_value
    return code_points


def _semi_local_lcs(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each position in the longer strings, return the first window start for which it extends the LCS."""
    num_rows, num_cols = len(short), len(long)
    short_reversed = short[::-1].copy()
    positions = np.arange(1, num_cols + 1, dtype=np.min_scalar_type(-num_cols - 1))
    horizontal = np.zeros(short.shape, positions.dtype)
    vertical = np.repeat(positions[:, None], long.shape[1], axis=1)
    for diagonal in range(1, num_rows + num_cols):
        col_slice = slice(max(0, diagonal - num_rows), min(num_cols, diagonal))
        row_slice = slice(
            col_slice.start + num_rows - diagonal, col_slice.stop + num_rows - diagonal
        )
        swap_delta = horizontal[row_slice] - vertical[col_slice]
        swap_delta *= (swap_delta > 0) | (short_reversed[row_slice] == long[col_slice])
        horizontal[row_slice] -= swap_delta
        vertical[col_slice] += swap_delta
    return vertical


def _full_similarity(
    first_start: np.ndarray, short: np.ndarray, long: np.ndarray
) -> np.ndarray:
    return 200 * (first_start == 0).sum(axis=0) / (short + long)


def _partial_similarity(
    first_start: np.ndarray, short: np.ndarray, long: np.ndarray
) -> np.ndarray:
    """Return the best similarity over sliding windows of the shorter string's length, which may overhang either end."""
    num_cols, num_pairs = first_start.shape
    max_overhang = short.max()
    window_starts = np.arange(-max_overhang, num_cols + 1)[:, None]
    first_covering_start = np.arange(1, num_cols + 1)[:, None] - short
    first_counted_start = np.where(
        first_start > 0,
        np.maximum(first_start, first_covering_start),
        first_covering_start,
    )
    flat_indices = (first_counted_start + max_overhang) * num_pairs + np.arange(
        num_pairs
    )
    cumulative_counts = (
        np.bincount(flat_indices.ravel(), minlength=len(window_starts) * num_pairs)
        .reshape(-1, num_pairs)
        .cumsum(axis=0)
    )
    clipped_starts = np.maximum(window_starts, 0)
    window_len = np.maximum(np.minimum(window_starts + short, long) - clipped_starts, 0)
    return (200 * (cumulative_counts - clipped_starts) / (short + window_len)).max(
        axis=0
    )


def _batch_similarity(
    lefts: np.ndarray, rights: np.ndarray, similarity_fn: Callable, mask: np.ndarray
) -> np.ndarray:
    """Score the string pairs selected by ``mask``, in batches of similar length. All other pairs score 0."""
    scores = np.zeros(len(mask))
    indices = np.flatnonzero(mask)
    lefts, rights = lefts[indices], rights[indices]
    left_len = _map_to_array(len, lefts, dtype=int)
    right_len = _map_to_array(len, rights, dtype=int)
    short_texts, long_texts = np.where(
        left_len <= right_len, [lefts, rights], [rights, lefts]
    )
    short_len = np.minimum(left_len, right_len)
    long_len = np.maximum(left_len, right_len)
    pending = np.flatnonzero(short_len)
    pending = pending[np.argsort(-long_len[pending])]
    while len(pending):
        max_len = long_len[pending[0]]
        batch = pending[: 1 + _CHARS_PER_BATCH // max_len]
        batch = batch[2 * long_len[batch] > max_len]
        first_start = _semi_local_lcs(
            _to_code_point_matrix(short_texts[batch], short_len[batch], -1),
            _to_code_point_matrix(long_texts[batch], long_len[batch], -2),
        )
        scores[indices[batch]] = similarity_fn(
            first_start, short_len[batch], long_len[batch]
        )
        pending = pending[len(batch) :]
    return scores


def _join_shared_words_first(own: frozenset, shared: frozenset) -> str:
    return " ".join(sorted(shared) + sorted(own - shared))


def _token_set_similarity(left_sets: np.ndarray, right_sets: np.ndarray) -> np.ndarray:
    """Return the best pairwise similarity among the shared tokens alone and followed by each name's other tokens."""
    shared = left_sets & right_sets
    lefts = _map_to_array(_join_shared_words_first, left_sets, shared)
    rights = _map_to_array(_join_shared_words_first, right_sets, shared)
    shared_len, left_len, right_len = (
        _map_to_array(len, texts, dtype=int)
        for texts in (_map_to_array(" ".join, shared), lefts, rights)
    )
    shared_score = 200 * shared_len / (shared_len + np.minimum(left_len, right_len))
    return np.maximum(
        shared_score,
        _batch_similarity(lefts, rights, _full_similarity, shared_score < 100),
    )


def score_batch(lefts: pd.Series, rights: pd.Series) -> pd.Series:
    """Compute ``spelling_score`` for one batch of pairs."""
    name_to_id: dict[str, int] = {}
    name_ids = np.array(
        [
            [name_to_id.setdefault(name or "", len(name_to_id)) for name in side]
            for side in (lefts, rights)
        ],
        int,
    )
    names = np.array(list(name_to_id), object)
    tokens = _map_to_array(lambda name: sorted(name.split()), names)
    # Each of these arrays has two rows: one for the left names and one for the right names.
    raw_names = names[name_ids]
    lengths = _map_to_array(len, names, dtype=int)[name_ids]
    token_sets = _map_to_array(frozenset, tokens)[name_ids]
    token_sorted = _map_to_array(" ".join, tokens)[name_ids]
    token_deduped = _map_to_array(lambda own: " ".join(dict.fromkeys(own)), tokens)[
        name_ids
    ]

    short_len = lengths.min(axis=0)
    long_len = lengths.max(axis=0)
    names_differ = name_ids[0] != name_ids[1]
    use_full = names_differ & (long_len < PARTIAL_MIN_LENGTH_RATIO * short_len)
    use_partial = long_len >= PARTIAL_MIN_LENGTH_RATIO * short_len
    is_disjoint = _map_to_array(frozenset.isdisjoint, *token_sets, dtype=bool)
    has_duplicates = (token_sorted != token_deduped).any(axis=0)

    token_score = _batch_similarity(
        *token_deduped, _full_similarity, use_full & is_disjoint & has_duplicates
    )
    token_score[use_full & ~is_disjoint] = _token_set_similarity(
        *token_sets[:, use_full & ~is_disjoint]
    )
    token_score = np.maximum(
        token_score, _batch_similarity(*token_sorted, _full_similarity, use_full)
    )

    partial_token_score = np.where(use_partial & ~is_disjoint, 100.0, 0.0)
    for texts, mask in (
        (token_sorted, use_partial & is_disjoint),
        (token_deduped, use_partial & is_disjoint & has_duplicates),
    ):
        equal_len_mask = mask & np.equal(
            *(_map_to_array(len, side, dtype=int) for side in texts)
        )
        for sides, pair_mask in ((texts, mask), (texts[::-1], equal_len_mask)):
            partial_token_score = np.maximum(
                partial_token_score,
                _batch_similarity(*sides, _partial_similarity, pair_mask),
            )

    partial_weight = np.where(
        long_len <= WEAK_PARTIAL_LENGTH_RATIO * short_len,
        PARTIAL_WEIGHT,
        WEAK_PARTIAL_WEIGHT,
    )
    scores = [
        np.where(
            names_differ,
            _batch_similarity(*raw_names, _full_similarity, names_differ),
            100.0 * (short_len > 0),
        ),
        REORDERED_WEIGHT * token_score,
        partial_weight
        * _batch_similarity(*raw_names, _partial_similarity, use_partial),
        REORDERED_WEIGHT * partial_weight * partial_token_score,
    ]
    return pd.Series(np.max(scores, axis=0).round(6))


# The score is deterministic, but marking the UDF nondeterministic stops Catalyst from re-evaluating it for each filter.
_spelling_score_udf = pandas_udf(score_batch, DoubleType()).asNondeterministic()
