"""Pack a batch of texts into one array of code points for constant-time substring hashing."""

from collections.abc import Sequence
from functools import cached_property
from itertools import chain

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**64))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bit-mixing finalizer to unsigned 64-bit hashes."""
    for _ in range(2):
        hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
    return hashes ^ hashes >> 32


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row index repeated by its count, and the zero-based position of each repetition."""
    rows = np.arange(len(counts)).repeat(counts)
    return rows, np.arange(len(rows)) - (counts.cumsum() - counts)[rows]


def get_lengths(items: Sequence) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


class PackedTexts:
    """Groups of texts concatenated into the code point array ``codes``. ``owners`` holds each text's group index."""

    def __init__(self, groups: Sequence[Sequence[str]]):
        texts = list(chain.from_iterable(groups))
        self.owners = np.arange(len(groups)).repeat(get_lengths(groups))
        self.sizes = get_lengths(texts)
        self.starts = self.sizes.cumsum() - self.sizes
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")

    def hashes(self) -> np.ndarray:
        """Return the hash of each full text."""
        return self.runs(np.arange(len(self.sizes)), 0, self.sizes)

    def runs(
        self,
        text_indices: np.ndarray,
        offsets: np.ndarray | int,
        widths: np.ndarray | int,
    ) -> np.ndarray:
        """Hash the given substrings. Equal substrings have equal hashes across texts and batches."""
        (prefix_sums, inverses), starts = (
            self._polynomial,
            self.starts[text_indices] + offsets,
        )
        return (prefix_sums[starts + widths] - prefix_sums[starts]) * inverses[starts]

    def all_runs(
        self, width: int, mask: np.ndarray | bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the group index and hash of every n-gram of ``width`` characters in the texts selected by ``mask``."""
        text_indices, offsets = expand_counts(
            np.maximum(self.sizes - width + 1, 0) * mask
        )
        return self.owners[text_indices], self.runs(text_indices, offsets, width)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        terms = np.zeros(len(self.codes) + 1, np.uint64)
        terms[1:] = self.codes + 1
        powers, inverses = (
            np.full(len(terms), factor).cumprod()
            for factor in (_HASH_MULTIPLIER, _HASH_MULTIPLIER_INVERSE)
        )
        return (terms * powers).cumsum(), inverses
