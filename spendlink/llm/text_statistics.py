"""Per-document text statistics used by the quality rules and the quality classifier."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spendlink.llm.batches import (
    Words,
    map_texts,
    offsets_to_parent_indices,
    run_start_mask,
    splitmix64,
    segment_sums,
    to_utf8_buffer,
    window_hashes,
)

# Maps each output column to the characters it counts.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".!?",
    "n_commas": ",",
}
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_short_words",
    "n_distinct_words",
    "n_stutters",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
]
REPEAT_WINDOW = 8
SHORT_WORD_LENGTH = 3


def with_text_statistics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``COUNT_COLUMNS``, which are all 0 for null or blank text.

    ``word_chars`` counts code points in words, and ``n_stutters`` counts words equal to the previous word. Lines are
    split on line feeds and blank ones are ignored; ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_repeat_words`` counts words in any eight-word window that repeats in the text, including its first occurrence.
    """
    return map_texts(
        df,
        lambda: _compute_statistics,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    text_indices = offsets_to_parent_indices(words.offsets)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    vocab_bytes, vocab_offsets = to_utf8_buffer(words.vocabulary)
    n_lines, n_distinct_lines = _count_lines(texts)
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(word_lengths),
        "n_short_words": words.total(word_lengths <= SHORT_WORD_LENGTH),
        "n_distinct_words": _count_distinct_per_text(
            text_indices, words.ids, len(texts)
        ),
        "n_stutters": segment_sums(
            ~run_start_mask(text_indices, words.ids), words.offsets
        ),
        "n_repeat_words": segment_sums(
            _repeated_window_mask(words.ids, text_indices), words.offsets
        ),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
    }
    for name, characters in CHARACTER_CLASSES.items():
        in_class = np.isin(np.arange(256), list(characters.encode()))
        counts[name] = words.total(segment_sums(in_class[vocab_bytes], vocab_offsets))
    return [counts[name] for name in COUNT_COLUMNS]


def _count_distinct_per_text(
    text_indices: np.ndarray, ids: np.ndarray, texts: int
) -> np.ndarray:
    pairs = np.sort(text_indices << 32 | ids)
    return np.bincount(pairs[run_start_mask(pairs)] >> 32, minlength=texts)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = Words.of(texts, lambda data: data != ord("\n"))
    has_word = np.asarray(pc.invert(pc.ascii_is_space(lines.vocabulary)))
    nonblank = has_word[lines.ids]
    return lines.total(has_word), _count_distinct_per_text(
        offsets_to_parent_indices(lines.offsets)[nonblank],
        lines.ids[nonblank],
        len(texts),
    )


def _repeated_window_mask(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    # Hash each word with its text index so that windows only match within the same text.
    hashes = window_hashes(splitmix64(text_indices << 32 | word_ids), REPEAT_WINDOW)
    sorted_hashes = np.sort(hashes)
    starts = np.flatnonzero(
        np.asarray(
            pc.is_in(hashes, pa.array(sorted_hashes[~run_start_mask(sorted_hashes)]))
        )
    )
    mask = np.zeros(len(word_ids), bool)
    for shift in range(REPEAT_WINDOW):
        mask[starts + shift] = True
    return mask
