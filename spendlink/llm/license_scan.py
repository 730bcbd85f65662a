"""Detect license texts and notices in documents, tolerating differences in wrapping, punctuation and minor edits.

The word trigrams of each template are winnowed (Schleimer et al., 2003) into an inverted index. Each index hit
identifies a template and a diagonal: the word offset at which the template would start in the document. A banded local
alignment around that diagonal (Smith and Waterman, 1981) then determines which words match. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from spendlink.llm.batches import (
    Words,
    map_texts,
    splitmix64,
    to_utf8_buffer,
    window_hashes,
)
from spendlink.llm.license_templates import (
    NEUTRAL_WORDS,
    LicenseTemplate,
    default_templates,
)

MATCH_SCHEMA = "license string, template int, matched_words int, coverage double, start long, end long"
# The index is serialized to every task, so its size is capped.
MAX_TEMPLATE_WORDS = 2_000_000

_NGRAM_SIZE = 3
_WINNOW_WINDOW = 4
# Templates with at most this many words use a winnowing window of 1, so every trigram is indexed.
_NOTICE_WORDS = 16
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_UNKNOWN_WORD_ID = -1


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = 0.7,
    band: int = 24,
) -> DataFrame:
    """Return one row per document span that matches at least ``min_coverage`` of a template's words, in order.

    Each row has the ``doc_id``, ``license``, ``template`` index, ``matched_words`` count, ``coverage`` (fraction of
    template words matched), and the span [``start``, ``end``) in zero-based code points. A template is always aligned
    if it shares six consecutive words with a text, or three for a short notice. The alignment may drift by up to
    ``band`` words and must contain the template's key phrases intact. Overlapping matches are resolved by highest
    score, then by lowest template index. Case and punctuation are ignored. Null and empty texts produce no rows, and
    duplicate input rows produce duplicate matches.
    """
    scanner = LicenseScanner(
        default_templates() if templates is None else templates, min_coverage, band
    )
    return map_texts(
        docs.select("doc_id", "text"), lambda: scanner.scan, MATCH_SCHEMA, unfolds=True
    )


class Alignment(NamedTuple):
    score: int
    places: list[int]


class LicenseScanner:
    """Scans batches of texts using an inverted index of license templates."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float, band: int
    ):
        self._licenses = [template.license for template in templates]
        self._min_coverage = min_coverage
        self._band = band
        words = _tokenize_words(
            pa.array([*(template.text for template in templates), NEUTRAL_WORDS])
        )
        *self._templates, neutral_ids = np.split(words.ids, words.offsets[1:-1])
        if (
            min(map(len, self._templates), default=0) < _NGRAM_SIZE
            or len(words.ids) > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"Templates need {_NGRAM_SIZE} words each, and may have {MAX_TEMPLATE_WORDS} in all."
            )
        self._vocabulary = words.vocabulary
        self._neutral = set(neutral_ids.tolist())
        key_phrase_ids = [self._ids_of(template.key_phrases) for template in templates]
        self._key_words = [
            {word for phrase in phrases for word in phrase.tolist()}
            for phrases in key_phrase_ids
        ]
        self._key_phrases = [
            list(map(self._telling, phrases)) for phrases in key_phrase_ids
        ]

        self._postings = defaultdict(list)
        for template_idx, word_ids in enumerate(self._templates):
            ngram_hashes = window_hashes(splitmix64(word_ids), _NGRAM_SIZE)
            for position in winnow(
                ngram_hashes, 1 if len(word_ids) <= _NOTICE_WORDS else _WINNOW_WINDOW
            ):
                self._postings[int(ngram_hashes[position])].append(
                    (template_idx, int(position))
                )
        self._fingerprints = pa.array(list(self._postings), pa.uint64())

    def scan(self, texts: pa.Array) -> list[list]:
        """Return matches in columnar form: the index of the source text, followed by the ``MATCH_SCHEMA`` columns."""
        words = _tokenize_words(texts)
        word_ids = self._known_ids(words)
        data, byte_offsets = to_utf8_buffer(texts)
        rows = []
        for row, seeds in self._seeds(word_ids, words.offsets).items():
            word_offset = words.offsets[row]
            matches = self._best_matches(
                word_ids[word_offset : words.offsets[row + 1]], seeds
            )
            character_starts = byte_offsets[row] + np.flatnonzero(
                data[byte_offsets[row] : byte_offsets[row + 1]] & 0xC0 != 0x80
            )
            for template_idx, positions in matches:
                span = [
                    words.byte_starts[word_offset + positions[0]],
                    words.byte_ends[word_offset + positions[-1]],
                ]
                coverage = len(positions) / len(self._templates[template_idx])
                start, end = np.searchsorted(character_starts, span).tolist()
                rows.append(
                    (
                        row,
                        self._licenses[template_idx],
                        template_idx,
                        len(positions),
                        coverage,
                        start,
                        end,
                    )
                )
        return [
            [row[column] for row in rows]
            for column in range(1 + len(MATCH_SCHEMA.split(",")))
        ]

    def _ids_of(self, phrases: Sequence[str]) -> list[np.ndarray]:
        words = _tokenize_words(pa.array(phrases, pa.string()))
        return np.split(self._known_ids(words), words.offsets[1:])[:-1]

    def _known_ids(self, words: Words) -> np.ndarray:
        return (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(_UNKNOWN_WORD_ID)
            .to_numpy()[words.ids]
        )

    def _seeds(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> dict[int, set[tuple[int, int]]]:
        """Map each text with index hits to its (template index, diagonal) alignment seeds."""
        ngram_hashes = window_hashes(splitmix64(word_ids), _NGRAM_SIZE)
        hits = np.flatnonzero(np.asarray(pc.is_in(ngram_hashes, self._fingerprints)))
        seeds = defaultdict(set)
        for hit, row in zip(
            hits.tolist(), (np.searchsorted(offsets, hits, side="right") - 1).tolist()
        ):
            for template_idx, position in self._postings[int(ngram_hashes[hit])]:
                seeds[row].add((template_idx, hit - int(offsets[row]) - position))
        return seeds

    def _best_matches(
        self, word_ids: np.ndarray, seeds: set[tuple[int, int]]
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield the best-scoring non-overlapping matches as (template index, matched word positions)."""
        candidates = [
            (-match.score, seed[0], match.places)
            for seed in seeds
            for match in self._matches(word_ids, *seed)
        ]
        covered = np.zeros(len(word_ids), bool)
        for _, template_idx, positions in sorted(candidates):
            span = covered[positions[0] : positions[-1] + 1]
            if not span.any():
                span[:] = True
                yield template_idx, positions

    def _matches(
        self, word_ids: np.ndarray, template_idx: int, diagonal: int
    ) -> Iterator[Alignment]:
        """Yield a template's qualifying alignments near a diagonal; a short notice may occur there more than once."""
        template = self._templates[template_idx]
        key_words = self._key_words[template_idx]
        band = min(self._band, len(template))
        min_matches = max(self._min_coverage * len(template), 1)
        positions = np.arange(diagonal - band, diagonal + len(template) + band)
        window = np.where(
            (positions >= 0) & (positions < len(word_ids)),
            word_ids.take(positions, mode="clip"),
            _UNKNOWN_WORD_ID,
        )
        while (
            key_words <= (present := set(window.tolist()))
            and sum(w in present for w in template.tolist()) >= min_matches
        ):
            score, matched = align_in_band(template, window)
            if len(matched) >= min_matches and self._names_its_license(
                template_idx, window, matched
            ):
                yield Alignment(score, positions[matched].tolist())
            elif not matched:
                return
            window[matched] = _UNKNOWN_WORD_ID

    def _names_its_license(
        self, template_idx: int, window: np.ndarray, matched: list[int]
    ) -> bool:
        """Check that all key words are matched and no alignment gap inserts a non-neutral word into a key phrase."""
        span = self._telling(window[matched[0] : matched[-1] + 1])
        phrases_intact = all(
            phrase in span for phrase in self._key_phrases[template_idx]
        )
        return phrases_intact and self._key_words[template_idx] <= set(
            window[matched].tolist()
        )

    def _telling(self, word_ids: np.ndarray) -> str:
        """Encode the non-neutral word ids as a string, so phrases can be matched by substring search."""
        return "".join(
            f"({word})" for word in word_ids.tolist() if word not in self._neutral
        )


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window."""
    windows = sliding_window_view(hashes, window_size)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align_in_band(template: np.ndarray, window: np.ndarray) -> Alignment:
    """Return the best local alignment of ``template`` to a text ``window``, using banded Smith-Waterman.

    Template word i can only align with window positions i through i + len(window) - len(template). Each row of the
    score matrix is computed in one vectorized step.
    """
    substitution_scores = np.where(
        sliding_window_view(window, len(template)).T == template[:, None],
        _MATCH,
        _MISMATCH,
    )
    scores = np.zeros((len(template) + 1, substitution_scores.shape[1] + 1), np.int64)
    gap_penalties = _GAP * np.arange(substitution_scores.shape[1])
    for prev_row, substitution_row, row in zip(scores, substitution_scores, scores[1:]):
        partial_scores = np.maximum(
            np.maximum(prev_row[:-1] + substitution_row, prev_row[1:] + _GAP), 0
        )
        row[:-1] = np.maximum.accumulate(partial_scores - gap_penalties) + gap_penalties

    i, k = map(int, np.unravel_index(scores.argmax(), scores.shape))
    best_score, positions = int(scores[i, k]), []
    while scores[i, k]:
        if scores[i, k] == scores[i - 1, k] + substitution_scores[i - 1, k]:
            i -= 1
            if substitution_scores[i, k] == _MATCH:
                positions.append(i + k)
        elif scores[i, k] == scores[i - 1, k + 1] + _GAP:
            i, k = i - 1, k + 1
        else:
            k -= 1
    return Alignment(best_score, positions[::-1])


def _tokenize_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), _word_byte_mask)


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes: a-z, 0-9, and all non-ASCII except U+0080 to U+00BF and U+2000 to U+2FFF."""
    mask = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return mask
