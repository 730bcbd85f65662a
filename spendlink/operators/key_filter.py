"""A blocked Bloom filter (Putze et al., 2007) that identifies most unmatched rows before a join shuffles them.

Each key sets a few bits in one 64-bit word. The words are stored in a DataFrame, built by a single aggregation and
capped to fit within the broadcast limit. Rows are tested with built-in functions only.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from spendlink.functions.expressions import aliased_columns
from spendlink.sources.checkpoints import checkpoint

_BYTES_PER_WORD_ROW = 24
_BITS_SET_PER_KEY = 3
# The false positive rate is about 1% at 4 keys per word and about 50% at 32.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32

# Maps an array of 64-bit hashes to a boolean mask of those that pass the filter.
HashPredicate = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class KeyFilter:
    words: DataFrame
    passes: Column
    size: int

    @classmethod
    def of(
        cls, table: DataFrame, key_hash: str, max_keys: int, max_bytes: int
    ) -> "KeyFilter | None":
        """Build a filter for a table of up to ``max_keys`` keys, or return None if it would saturate at ``max_bytes``.

        ``key_hash`` is SQL for a 64-bit key hash that must be consistent between the table and the rows to be tested.
        """
        num_words = min(
            1 + max_keys // _KEYS_PER_WORD, max_bytes // _BYTES_PER_WORD_ROW
        )
        if num_words * _MAX_KEYS_PER_WORD <= max_keys:
            return None
        word_index = expr(
            f"shiftrightunsigned({key_hash}, {6 * _BITS_SET_PER_KEY}) % {num_words}"
        )
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
            for i in range(_BITS_SET_PER_KEY)
        )
        words = checkpoint(
            table.groupBy(word_index.alias("filter_word")).agg(
                *aliased_columns(filter_bits=f"bit_or({bitmask})")
            )
        )
        has_bits = words.filter_bits.bitwiseAND(expr(bitmask)) == expr(bitmask)
        return cls(words, (words.filter_word == word_index) & has_bits, num_words)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the table, plus any false positives."""
        return df.join(broadcast(self.words), self.passes, "semi")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the filter, whose keys are definitely not in the table."""
        return df.join(broadcast(self.words), self.passes, "anti")

    def hash_test(self) -> HashPredicate:
        """Return the filter as a NumPy predicate, so tasks that generate hashes can prune them before emitting rows."""
        populated_words = self.words.toArrow()
        words = np.zeros(self.size, np.int64)
        words[populated_words["filter_word"].to_numpy()] = populated_words[
            "filter_bits"
        ].to_numpy()

        def might_contain(hashes: np.ndarray) -> np.ndarray:
            probed_words = words[
                (hashes.view(np.uint64) >> 6 * _BITS_SET_PER_KEY) % len(words)
            ]
            return np.all(
                [
                    probed_words >> (hashes >> 6 * i & 63) & 1
                    for i in range(_BITS_SET_PER_KEY)
                ],
                axis=0,
            )

        return might_contain
