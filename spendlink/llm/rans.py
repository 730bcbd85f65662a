"""A static range asymmetric numeral system (rANS) codec (Duda, 2013) with interleaved lanes (Giesen, 2014).

A block's symbols are assigned to lanes round-robin. Each lane has a 64-bit state, and all lanes of a block emit
32-bit words into one stream, in the order the decoder reads them. Decoding a block needs only its own final states
and words. Each coding step is vectorized across all lanes of multiple blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from spendlink.llm.batches import lengths_to_offsets

_WORD_BITS = 32
# States stay in [bound, bound * 2**32). Encoding starts at the lower bound, so decoding must end there.
_STATE_LOWER_BOUND = 2**31
_MIN_SCALE_BITS = 20
_MAX_SCALE_BITS = 26
_SLOTS_PER_SYMBOL = 16
MAX_SYMBOLS = 2**_MAX_SCALE_BITS // _SLOTS_PER_SYMBOL


class EncodedBlock(NamedTuple):
    """A block's symbol count, initial decoder states and encoded word stream."""

    length: int
    states: np.ndarray
    words: np.ndarray


@dataclass(frozen=True)
class FrequencyTable:
    """Symbol frequencies normalized to 2 ** ``scale_bits`` slots. Zero-frequency symbols cannot be encoded."""

    frequencies: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize ``counts``: give each observed symbol one slot and apportion the rest by largest remainder."""
        if len(counts) > MAX_SYMBOLS:
            raise ValueError(f"Symbols must be below {MAX_SYMBOLS}.")
        counts = counts if counts.any() else np.ones(1, np.int64)
        observed = counts > 0
        n_slots = 2 ** max(
            _MIN_SCALE_BITS, (int(observed.sum()) * _SLOTS_PER_SYMBOL - 1).bit_length()
        )
        remainders, integer_parts = np.modf(
            counts / counts.sum() * (n_slots - observed.sum())
        )
        frequencies = integer_parts.astype(np.int64) + observed
        frequencies[
            np.argsort(-(remainders + observed), kind="stable")[
                : n_slots - frequencies.sum()
            ]
        ] += 1
        return cls(frequencies.astype("<u4"))

    @cached_property
    def scale_bits(self) -> int:
        return int(self.frequencies.sum()).bit_length() - 1

    @cached_property
    def _ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Each symbol's start slot and frequency, plus a padding symbol that spans all slots and so costs no bits."""
        starts = np.append(lengths_to_offsets(self.frequencies)[:-1], 0)
        return starts.astype(np.uint64), np.append(
            self.frequencies, 2**self.scale_bits
        ).astype(np.uint64)

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype=np.uint32), self.frequencies
        )

    def encode(self, blocks: Sequence[np.ndarray], n_lanes: int) -> list[EncodedBlock]:
        """Encode each block independently. Symbols are encoded in reverse so they decode in their original order."""
        starts, freqs = self._ranges
        pad_symbol = len(self.frequencies)
        n_steps = -(-max(map(len, blocks)) // n_lanes)
        padded = np.full((len(blocks), n_steps * n_lanes), pad_symbol, np.uint32)
        for row, block in zip(padded, blocks):
            if block.max(initial=0) >= pad_symbol or not freqs[block].all():
                raise ValueError("A block has a symbol that the frequency table lacks.")
            row[: len(block)] = block
        symbols = padded.reshape(len(blocks), n_steps, n_lanes)
        words = np.empty(symbols.shape, "<u4")
        emitted = np.empty(symbols.shape, bool)
        states = np.full((len(blocks), n_lanes), _STATE_LOWER_BOUND, "<u8")
        limit_per_slot = _STATE_LOWER_BOUND >> self.scale_bits << _WORD_BITS
        for step in reversed(range(n_steps)):
            symbol = symbols[:, step].astype(np.intp)
            freq = freqs[symbol]
            emitted[:, step] = needs_renorm = states >= freq * limit_per_slot
            words[:, step] = states
            quotient, remainder = np.divmod(
                np.where(needs_renorm, states >> _WORD_BITS, states), freq
            )
            states = (quotient << self.scale_bits) + remainder + starts[symbol]
        return [
            EncodedBlock(len(block), states[i], words[i][emitted[i]])
            for i, block in enumerate(blocks)
        ]

    def decode(self, blocks: Sequence[EncodedBlock]) -> list[np.ndarray | None]:
        """Decode each block, or return None for it unless all words are consumed and lanes end at the lower bound."""
        starts, freqs = self._ranges
        states = np.stack([block.states for block in blocks])
        lengths = np.array([block.length for block in blocks])
        n_lanes = states.shape[1]
        word_offsets = lengths_to_offsets([len(block.words) for block in blocks])
        words = np.concatenate([*(block.words for block in blocks), np.zeros(1, "<u4")])
        symbols = np.empty((len(blocks), -(-lengths.max() // n_lanes), n_lanes), "<u4")
        last_read = word_offsets[:-1, None] - 1
        lane_limits = lengths[:, None] - np.arange(n_lanes)
        for step in range(symbols.shape[1]):
            slots = states & (2**self.scale_bits - 1)
            decoded = self._symbol_of_slot[slots.view(np.int64)].astype(np.intp)
            symbols[:, step] = symbol = np.where(
                lane_limits > step * n_lanes, decoded, len(self.frequencies)
            )
            states = (
                freqs[symbol] * (states >> self.scale_bits) + slots - starts[symbol]
            )
            needs_renorm = states < _STATE_LOWER_BOUND
            read_positions = last_read + needs_renorm.cumsum(axis=1)
            states = np.where(
                needs_renorm,
                states << _WORD_BITS | words.take(read_positions, mode="clip"),
                states,
            )
            last_read = read_positions[:, -1:]
        is_valid = (states == _STATE_LOWER_BOUND).all(axis=1) & (
            last_read[:, 0] == word_offsets[1:] - 1
        )
        return [
            row.ravel()[:length] if valid else None
            for row, length, valid in zip(symbols, lengths, is_valid)
        ]
