"""Vectorized hashing of names by character group, for blocking. See ``buckets`` for how blocking keys are generated.

Each character maps to one of 64 classes, and a group of classes is represented as a 64-bit mask.
"""

from collections.abc import Callable, Iterator
from itertools import combinations
from string import ascii_letters

import numpy as np

from spendlink.matching.texts import PackedTexts, mix_hashes

MAX_EDITS = 14
# Above this many edits, second-level keys use fewer groups and rely on just one being unedited, to limit bucket fan-out.
_MAX_EDITS_FOR_PAIRWISE_SPLIT = 6

# Assigning letters round-robin in this order roughly balances the groups. The order does not affect correctness.
_LETTERS_BY_FREQUENCY = "eaoirnstlmudchkvbpgfyzwxjq"
_LETTER_RANKS = bytes.maketrans(
    f"{_LETTERS_BY_FREQUENCY}{_LETTERS_BY_FREQUENCY.upper()}".encode(),
    ascii_letters.encode(),
)
# This class belongs to no group, so it is also used to pad shorter texts.
_UNASSIGNED_CLASS = 63
_ASCII_CLASSES = np.frombuffer(_LETTER_RANKS, np.uint8)[:128] & 63
_HASH_MULTIPLIERS = mix_hashes(np.arange(1, 65, dtype=np.uint64)) | 1


class TextVariants:
    """A batch of non-empty texts, each with a hash seed and an edit count range, optionally preserving character order."""

    def __init__(
        self,
        texts: PackedTexts,
        seeds: np.ndarray,
        min_edits: np.ndarray,
        max_edits: np.ndarray,
        ordered: bool,
    ):
        codes = texts.codes
        self._classes = np.where(
            codes < 128, _ASCII_CLASSES.take(codes, mode="clip"), codes & 63
        ).astype(np.uint8)
        self._sizes = texts.sizes
        self._starts = texts.starts
        self._seeds = seeds
        self._fewest = min_edits
        self._most = max_edits
        self._in_order = ordered

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two bitmasks per text: the classes present, and those present an even number of times."""
        bits = np.int64(1) << self._classes
        present_mask, odd_mask = (
            ufunc.reduceat(bits, self._starts)
            for ufunc in (np.bitwise_or, np.bitwise_xor)
        )
        return present_mask, present_mask & ~odd_mask

    def buckets(
        self, count_pairs: Callable[[np.ndarray], np.ndarray], pairs_per_entry: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ascending text indices with their bucket keys, splitting hot buckets into second-level ones.

        Splitting one bucket creates about as many entries per text as the whole first level, so a bucket is only split
        when its ``count_pairs`` value outweighs that cost.
        """
        for text_indices, edits, classes in self._alike():
            masks = _pairwise_unions(_build_group_masks(edits + 2, shifted=False))
            bucket_keys = _hash_masked_texts(
                self._seeds[text_indices],
                classes,
                masks[None],
                np.zeros(len(text_indices), int),
            )
            is_hot = count_pairs(bucket_keys) > pairs_per_entry * len(masks)
            yield text_indices[np.nonzero(~is_hot)[0]], bucket_keys[~is_hot]
            if is_hot.any():
                pairwise = edits <= _MAX_EDITS_FOR_PAIRWISE_SPLIT
                split_masks = (
                    _pairwise_unions(_build_group_masks(edits + 2, shifted=True))
                    if pairwise
                    else _build_group_masks(edits + 1, True)
                )
                combined_masks = np.sort(masks[:, None] | split_masks)
                hot_rows, mask_indices = np.nonzero(is_hot)
                is_distinct = (np.diff(combined_masks, prepend=np.uint64(0)) > 0)[
                    mask_indices
                ]
                split_keys = _hash_masked_texts(
                    bucket_keys[is_hot], classes[hot_rows], combined_masks, mask_indices
                )
                yield text_indices[hot_rows].repeat(
                    is_distinct.sum(axis=1)
                ), split_keys[is_distinct]

    def _alike(self) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Batch texts by similar length and allowed edit count, yielding their indices, that count and a class matrix."""
        length_bins = np.log2(self._sizes).astype(int)
        for length_bin in np.unique(length_bins):
            text_indices = np.flatnonzero(length_bins == length_bin)
            lengths = self._sizes[text_indices]
            positions = np.arange(self._sizes[text_indices].max())
            classes = self._classes.take(
                self._starts[text_indices, None] + positions, mode="clip"
            )
            classes[positions >= lengths[:, None]] = _UNASSIGNED_CLASS
            if not self._in_order:
                classes.sort(axis=1)
            for edits in range(MAX_EDITS + 1):
                in_range = (self._fewest[text_indices] <= edits) & (
                    edits <= self._most[text_indices]
                )
                if in_range.any():
                    yield text_indices[in_range], edits, classes[
                        in_range, : lengths[in_range].max()
                    ]


def _build_group_masks(num_groups: int, shifted: bool) -> np.ndarray:
    """Assign classes to groups round-robin and return the masks. ``shifted`` rotates each round for a different grouping."""
    masks = np.zeros(num_groups, np.int64)
    bits = np.arange(_UNASSIGNED_CLASS)
    np.add.at(masks, (bits + shifted * (bits // num_groups)) % num_groups, 1 << bits)
    return masks.view(np.uint64)


def _pairwise_unions(group_masks: np.ndarray) -> np.ndarray:
    return np.array([left | right for left, right in combinations(group_masks, 2)])


def _hash_masked_texts(
    seeds: np.ndarray, classes: np.ndarray, masks: np.ndarray, mask_indices: np.ndarray
) -> np.ndarray:
    """For each text and each mask in its row of ``masks``, hash the seed, the mask and the classes that the mask selects."""
    # Classes outside the mask get a multiplier of 1, which leaves the hash unchanged.
    is_in_mask = masks[:, None] >> np.arange(64, dtype=np.uint64)[:, None] & 1
    multiplier_table = np.where(is_in_mask, _HASH_MULTIPLIERS[:, None], 1).reshape(
        -1, masks.shape[1]
    )
    hashes = mix_hashes(seeds.view(np.uint64)[:, None] ^ masks[mask_indices])
    for column in classes.T:
        multipliers = multiplier_table.take(64 * mask_indices + column, axis=0)
        hashes *= multipliers
        multipliers >>= 1
        hashes ^= multipliers
    return mix_hashes(hashes).view(np.int64)
