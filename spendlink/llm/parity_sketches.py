"""Parity sketches of shingle sets (Mitzenmacher et al., 2014) for candidate generation and filtering in the Jaccard join.

Each shingle flips the bit indexed by its hash. Shared shingles cancel, so the Hamming distance between two sketches is
at most the size of their sets' symmetric difference. The bound still holds when a sketch is folded to fewer bits or
compared block by block. The full sketch has 2**64 bits and is never materialized: each block is represented by the XOR
of the positions of its set bits.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spendlink.llm.batches import (
    Words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    splitmix64,
    segment_sums,
    window_hashes,
)

# Mask for the low bits of a signature, which store its size band.
BAND_MASK = 63
_EXTRA_BLOCKS = 4
_BITS_PER_ALLOWED_DIFFERENCE = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard index of their distinct ``width``-word shingles is at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer (numerator, denominator) pair, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def most_differences(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size between a set of this size and any matching set."""
        numerator, denominator = self.ratio
        return size * (denominator - numerator) // numerator


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct shingle hashes of each text in a batch, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        words = Words.of(pc.ascii_lower(texts))
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        # Pad each text so that windows never span two texts and a text shorter than the window still yields one shingle.
        padded = np.insert(
            word_hashes[words.ids], np.repeat(words.offsets[1:], width - 1), 0
        )
        windows = splitmix64(window_hashes(padded, width))
        starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = np.concatenate(
            [
                np.sort(windows[start : start + count])
                for start, count in zip(starts, counts)
            ]
        )
        distinct_mask = run_start_mask(
            offsets_to_parent_indices(lengths_to_offsets(counts)), hashes
        )
        return cls(
            hashes[distinct_mask],
            lengths_to_offsets(segment_sums(distinct_mask, lengths_to_offsets(counts))),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        return pa.array(
            [xxhash.xxh3_128_digest(self[row]) for row in range(len(self.offsets) - 1)],
            pa.binary(),
        )

    def folded(self, num_words: int) -> np.ndarray:
        """Return each set's parity sketch, folded to ``num_words`` 64-bit words."""
        sketches = np.zeros((len(self.sizes), num_words), np.uint64)
        word_indices = offsets_to_parent_indices(self.offsets) * num_words + (
            (self.hashes >> 6) % num_words
        ).astype(np.int64)
        np.bitwise_xor.at(
            sketches.ravel(), word_indices, np.uint64(1) << (self.hashes & 63)
        )
        return sketches


def block_signatures(sets: ShingleSets, similarity: SimilarityConfig) -> pa.Array:
    """Return a list per set with its ``signatures`` in each size band and the number that may be dropped (``spare``).

    Band b holds sizes with bit length b, and two sets are compared in the band of the smaller one. Sketches are split
    into more blocks than two matching sets in the band can differ in, so by the pigeonhole principle they share a block
    even after each drops its last ``spare`` signatures under any common ordering. Empty blocks would make unrelated
    sets candidates, so they are used only when there are too few non-empty ones.
    """
    numerator, denominator = similarity.ratio
    min_band, max_band = (
        np.frexp(size)[1]
        for size in (-(-sets.sizes * numerator // denominator), sets.sizes)
    )
    entry_offsets = lengths_to_offsets((max_band - min_band + 1) * (sets.sizes > 0))
    rows = offsets_to_parent_indices(entry_offsets)
    bands = min_band[rows] + np.arange(len(rows)) - entry_offsets[rows]
    sizes = sets.sizes[rows]
    num_required = 1 + similarity.most_differences(np.minimum(sizes, 2**bands - 1))
    num_blocks = 1 + similarity.most_differences(2**bands - 1) * 5 // 4 + _EXTRA_BLOCKS

    hash_entries = offsets_to_parent_indices(lengths_to_offsets(sizes))
    block_offsets = lengths_to_offsets(num_blocks)
    hashes = sets.hashes[
        np.arange(len(hash_entries))
        + (sets.offsets[rows] - lengths_to_offsets(sizes)[:-1])[hash_entries]
    ]
    block_hashes = np.zeros(block_offsets[-1], np.uint64)
    block_indices = (hashes >> 33).astype(np.int64) * num_blocks[hash_entries] >> 31
    np.bitwise_xor.at(block_hashes, block_offsets[hash_entries] + block_indices, hashes)

    block_entries = offsets_to_parent_indices(block_offsets)
    is_empty = block_hashes == 0
    num_missing = num_required - segment_sums(~is_empty, block_offsets)
    empty_rank = lengths_to_offsets(is_empty)
    selected = np.flatnonzero(
        ~is_empty
        | (
            empty_rank[:-1]
            < (empty_rank[block_offsets[:-1]] + num_missing)[block_entries]
        )
    )
    block_entries = block_entries[selected]
    signatures = (
        block_hashes[selected] ^ splitmix64(selected - block_offsets[block_entries])
    ).view(np.int64) & ~BAND_MASK | bands[block_entries]
    num_spare = np.maximum(-num_missing, 0)
    signature_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(num_required + num_spare), signatures
    )
    by_band = pa.StructArray.from_arrays(
        [pa.array(num_spare, pa.int32()), signature_lists], ["spare", "signatures"]
    )
    return pa.ListArray.from_arrays(entry_offsets, by_band)


def find_verified_edges(
    texts: pa.Array,
    is_probe: np.ndarray,
    is_build: np.ndarray,
    labels: np.ndarray,
    similarity: SimilarityConfig,
    all_edges: bool,
) -> list[tuple[int, int, float]]:
    """Return (probe row, build row, Jaccard index) edges between matching rows with different labels.

    The Hamming distance of folded sketches prunes nearly all non-matching pairs, and the rest are verified on the sets.
    Unless ``all_edges`` is set, each edge merges its two labels, so pairs that are already connected are skipped.
    """
    sets = ShingleSets.of(texts, similarity.width)
    labels = labels.copy()
    is_build = is_build.copy()
    edges = []
    probes_in_build = is_build[is_probe].all()
    sizes, (numerator, denominator) = sets.sizes, similarity.ratio
    sketches = sets.folded(
        1
        + int(similarity.most_differences(sizes.mean()))
        * _BITS_PER_ALLOWED_DIFFERENCE
        // 64
    )
    for row in np.flatnonzero(is_probe):
        # If every probe row is also on the build side, drop this row from that side to avoid comparing pairs twice.
        is_build[row] &= not probes_in_build
        candidates = np.flatnonzero(is_build & (labels != labels[row]))
        distance = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
            axis=1, dtype=np.int64
        )
        for candidate in candidates[
            distance * (denominator + numerator)
            <= (sizes[candidates] + sizes[row]) * (denominator - numerator)
        ]:
            if labels[candidate] == labels[row]:
                continue
            intersection_size = len(
                np.intersect1d(sets[row], sets[candidate], assume_unique=True)
            )
            union_size = int(sizes[row] + sizes[candidate]) - intersection_size
            if intersection_size * denominator >= union_size * numerator:
                edges.append((row, candidate, intersection_size / union_size))
                if not all_edges:
                    labels[labels == labels[candidate]] = labels[row]
    return edges
