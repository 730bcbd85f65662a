"""Count SentencePiece or byte-level BPE tokens using vectorized, rank-ordered merges over ragged arrays.

A batch's distinct pre-tokens are concatenated into one symbol array. At each step, every sequence merges all
occurrences of its lowest-ranked pair, and finished sequences are removed. Sequences are split between symbols that are
never adjacent in any token, so a long pre-token quickly splits into segments that merge in parallel.
"""

import heapq
import json
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from spendlink.llm.batches import (
    strings_from_buffer,
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    segment_sums,
    to_utf8_buffer,
)
from spendlink.llm.token_ids import split_words, is_word_splittable_bpe

# SentencePiece encodes a space as this character and treats it as a space in the input.
SPACE_MARKER = "▁"
_NO_MERGE_RANK = 2**30
# A run whose merges all have the same rank only merges at its start, so it stays long unless it is split in advance.
_STEPS_TO_FALL_APART, _LONG_RUN = 128, 1_024


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and an ``over_limit`` flag for each row.

    ``model_file`` is a SentencePiece model or a ``tokenizers`` ``.json`` file. Matching those libraries, special
    strings such as ``<s>`` are ordinary text in the former and single tokens in the latter. BOS and EOS tokens are
    not added. Null or empty text has zero bytes and tokens, and rows are not deduplicated.
    The model file is read only on the client, which ships its lookup tables to the tasks.
    """
    counter = (
        ByteLevelTokenCounter
        if Path(model_file).suffix == ".json"
        else SentencePieceTokenCounter
    )(model_file)
    texts = docs.selectExpr(
        "doc_id", "bigint(coalesce(octet_length(text), 0)) AS n_bytes", "text"
    )
    token_counts = map_texts(
        texts, lambda: lambda batch: [counter.count(batch)], "n_tokens long"
    )
    return token_counts.selectExpr("*", f"n_tokens > {limit} AS over_limit")


class SentencePieceTokenCounter:
    """Token counter for SentencePiece BPE models with byte fallback, a prefix space and no other normalization."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        vocab = {
            model.id_to_piece(i).replace(SPACE_MARKER, " "): i for i in regular_ids
        }
        # Pieces with equal scores share a rank so that the leftmost one merges first.
        ranks = np.unique(
            [-model.get_score(i) for i in range(len(model))], return_inverse=True
        )[1]
        splits = (
            (piece[:pos], piece[pos:], ranks[i])
            for piece, i in vocab.items()
            for pos in range(1, len(piece))
        )
        self._table = MergeTable.of(
            vocab,
            (merge for merge in splits if merge[0] in vocab and merge[1] in vocab),
        )

        self._longest = max(map(len, vocab))
        space_ranks = {
            len(piece): ranks[i]
            for piece, i in vocab.items()
            if re.fullmatch("  +", piece)
        }
        max_spaces = max(space_ranks, default=1)
        repeats = self._longest + 1
        is_periodic = (
            self._table.totals(pa.array([" " * max_spaces * repeats]), np.arange(2))[0]
            == repeats
        )
        self._period = (
            max_spaces if is_periodic and len(set(space_ranks.values())) == 1 else None
        )

        probe = "  Tokenization of ﬁne  2048\tcafés \U0010fffd\n"
        spans_words = any(re.search("[^ ] ", piece) for piece in vocab)
        if spans_words or self.count(pa.array([probe]))[0] != len(model.encode(probe)):
            raise ValueError(
                f"{model_file} is not a word-wise BPE model with byte fallback and no normalization."
            )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARKER, " "), 0, 0, " "
        )
        data, text_offsets = to_utf8_buffer(prefixed)
        # No piece contains a space after a non-space character, so no merge crosses that boundary.
        is_boundary = np.concatenate(
            [[True], (data[1:] == 32) & (data[:-1] != 32), [True]]
        )
        is_boundary[text_offsets] = True
        splits = self._with_cuts_between_spaces(data, np.flatnonzero(is_boundary))
        return np.where(
            np.diff(text_offsets) > 1,
            self._table.totals(
                strings_from_buffer(data, splits), np.searchsorted(splits, text_offsets)
            ),
            0,
        )

    def _with_cuts_between_spaces(
        self, data: np.ndarray, splits: np.ndarray
    ) -> np.ndarray:
        """Add split points at guaranteed token boundaries within each pre-token's leading spaces.

        Equal-rank merges apply left to right, so a run of spaces becomes repeats of the longest all-space piece. This
        holds up to the last two pieces of the run, where the following word can affect the merges.
        """
        if not self._period:
            return splits
        lengths = np.diff(splits)
        margin = 2 * self._longest
        long_idx = np.flatnonzero(lengths >= margin + self._period)
        word_lengths = pc.binary_length(
            pc.utf8_ltrim(strings_from_buffer(data, splits).take(long_idx), " ")
        ).to_numpy()
        offsets = lengths_to_offsets(
            np.maximum(lengths[long_idx] - word_lengths - margin, 0) // self._period
        )
        parents = offsets_to_parent_indices(offsets)
        new_splits = splits[long_idx[parents]] + self._period * (
            np.arange(1, len(parents) + 1) - offsets[parents]
        )
        return np.insert(splits, long_idx[parents] + 1, new_splits)


class ByteLevelTokenCounter:
    """Token counter for byte-level BPE models with the standard split pattern, no normalizer and no prefix space."""

    def __init__(self, model_file: str):
        config = json.loads(Path(model_file).read_text(encoding="utf-8"))
        model = config["model"]
        if (
            not is_word_splittable_bpe(config)
            or model.get("dropout")
            or model.get("ignore_merges")
        ):
            raise ValueError(
                f"{model_file} is not a word-wise BPE model over bytes that always applies its merges."
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._table = MergeTable.of(
            model["vocab"], ((*pair, rank) for rank, pair in enumerate(pairs))
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        special_tokens = sorted(
            (token["content"] for token in config.get("added_tokens", [])),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words, offsets = split_words(texts)
        pre_tokenized = (
            list(self._pre_tokens(word)) for word in words.dictionary.to_pylist()
        )
        pre_tokens = pa.array(pre_tokenized, pa.large_list(pa.large_string()))
        tokens_per_word = self._table.totals(
            pre_tokens.values, pre_tokens.offsets.to_numpy()
        )
        return segment_sums(tokens_per_word[words.indices.to_numpy()], offsets)

    def _pre_tokens(self, word: str) -> Iterator[str]:
        """Yield a word's pre-tokens in the vocabulary's alphabet, with a one-letter placeholder per special token."""
        for i, part in enumerate(self._special.split(word)):
            if i:
                yield "a"
            yield from (
                pre_token for pre_token, _ in self._splitter.pre_tokenize_str(part)
            )


@dataclass(frozen=True)
class MergeTable:
    """BPE lookup arrays: the symbol for each code point, and every symbol pair that occurs within a token.

    Each pair has a merge rank and result. Pairs without a merge rule have the rank ``_NO_MERGE_RANK``.
    """

    symbol_of: np.ndarray
    unknown: int
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(
        cls, ids: Mapping[str, int], merges: Iterable[tuple[str, str, int]]
    ) -> "MergeTable":
        """Build a table from a token-to-id mapping and ``(left, right, rank)`` merge rules."""
        substrings = {
            token[start:end]
            for token in ids
            for end in range(len(token) + 1)
            for start in range(end - 1)
        }
        splits = (
            (ids.get(text[:pos]), ids.get(text[pos:]))
            for text in substrings
            for pos in range(1, len(text))
        )
        rules = {
            left << 32 | right: (_NO_MERGE_RANK, 0)
            for left, right in splits
            if None not in (left, right)
        }
        rules |= {
            ids[left] << 32 | ids[right]: (rank, ids[left + right])
            for left, right, rank in merges
        }
        rows = [
            *((pair, *rules[pair]) for pair in sorted(rules)),
            (2**62, _NO_MERGE_RANK, 0),
        ]
        char_ids = {ord(token): i for token, i in ids.items() if len(token) == 1}
        unknown_id = max(ids.values()) + 1
        symbol_lookup = np.full(max(char_ids) + 2, unknown_id, np.int32)
        symbol_lookup[list(char_ids)] = list(char_ids.values())
        return cls(symbol_lookup, unknown_id, *np.array(rows).T.copy())

    def totals(self, pre_tokens: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Sum token counts over the pre-tokens between consecutive offsets, merging each distinct pre-token once."""
        encoded = pre_tokens.dictionary_encode()
        return segment_sums(
            self._sizes(encoded.dictionary)[encoded.indices.to_numpy()], offsets
        )

    def _sizes(self, pre_tokens: pa.Array) -> np.ndarray:
        code_points = np.frombuffer(
            to_utf8_buffer(pre_tokens)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(pre_tokens).to_numpy()
        symbols = self.symbol_of.take(code_points, mode="clip").astype(np.int64)
        # Byte fallback: an unknown character never merges and becomes one token per byte.
        extra_bytes = np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        ) * (symbols == self.unknown)
        return self._survivors(symbols, lengths) + segment_sums(
            extra_bytes, lengths_to_offsets(lengths)
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's row in the merge arrays, or -1 (the sentinel row) if no token contains the pair."""
        keys = left << 32 | right
        rows = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[rows] == keys, rows, -1)

    def _survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of symbols left in each sequence after applying all merges."""
        counts = lengths.astype(np.int64)
        parents = offsets_to_parent_indices(lengths_to_offsets(lengths))
        pair_ids = self._find(symbols, np.roll(symbols, -1))
        pair_ids[np.cumsum(lengths) - 1] = -1
        for step in count():
            if not len(symbols):
                return counts
            offsets = np.append(0, np.flatnonzero(pair_ids < 0) + 1)
            ranks = self.ranks[pair_ids]
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            if (
                step == _STEPS_TO_FALL_APART
                and (is_long_run := np.diff(offsets) > _LONG_RUN).any()
            ):
                min_ranks[is_long_run], rules = _NO_MERGE_RANK, self._rules()
                for start, end in zip(
                    offsets[:-1][is_long_run], offsets[1:][is_long_run]
                ):
                    counts[parents[start]] -= (
                        end - start - _finish_alone(symbols[start:end].tolist(), rules)
                    )
            min_ranks = np.repeat(min_ranks, np.diff(offsets))
            active = min_ranks != _NO_MERGE_RANK
            merge_positions = self._merge(
                symbols,
                pair_ids,
                np.flatnonzero(active & (ranks == min_ranks)),
                offsets,
            )
            np.subtract.at(counts, parents[merge_positions], 1)
            active[merge_positions + 1] = False
            symbols = symbols[active]
            pair_ids = pair_ids[active]
            parents = parents[active]

    def _merge(
        self,
        symbols: np.ndarray,
        pair_ids: np.ndarray,
        at: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Merge the pairs at positions ``at`` in place as sequential BPE would, and return the merged positions.

        Where pairs overlap, every other one is merged. If a merge creates a pair of equal or lower rank, the rest of
        that sequence's merges are deferred, because the new pair takes priority.
        """
        at = at[
            (at - np.maximum.accumulate(at * run_start_mask(at - np.arange(len(at)))))
            % 2
            == 0
        ]
        merged = self.results[pair_ids[at]]
        has_left = pair_ids[at - 1] >= 0
        adjacent = has_left & (np.roll(at, 1) == at - 2)
        left_pairs = np.where(
            has_left,
            self._find(np.where(adjacent, np.roll(merged, 1), symbols[at - 1]), merged),
            -1,
        )
        right_pairs = np.where(
            pair_ids[at + 1] >= 0,
            self._find(merged, symbols.take(at + 2, mode="clip")),
            -1,
        )
        n_stops = lengths_to_offsets(
            np.minimum(self.ranks[left_pairs], self.ranks[right_pairs])
            <= self.ranks[pair_ids[at]]
        )[:-1]
        eligible = n_stops == np.maximum.accumulate(
            n_stops * run_start_mask(np.searchsorted(offsets, at, side="right"))
        )
        symbols[at[eligible]], pair_ids[at[eligible]] = (
            merged[eligible],
            right_pairs[eligible],
        )
        pair_ids[(at - 1 - adjacent)[eligible]] = left_pairs[eligible]
        return at[eligible]

    def _rules(self) -> dict[int, tuple[int, int]]:
        mask = self.ranks != _NO_MERGE_RANK
        return dict(
            zip(
                self.pairs[mask].tolist(),
                zip(self.ranks[mask].tolist(), self.results[mask].tolist()),
            )
        )


def _finish_alone(symbols: list[int], rules: dict[int, tuple[int, int]]) -> int:
    """Finish merging a long run with a heap and return its token count. One pass per merge would be quadratic."""
    end = remaining = len(symbols)
    prev_pos = list(range(-1, end))
    next_pos = list(range(1, end + 1))

    def get_rule(pos: int) -> tuple[int, int] | None:
        return (
            rules.get(symbols[pos] << 32 | symbols[next_pos[pos]])
            if pos >= 0 and next_pos[pos] < end
            else None
        )

    heap = sorted((rule[0], pos) for pos in range(end) if (rule := get_rule(pos)))
    while heap:
        rank, pos = heapq.heappop(heap)
        if not (rule := get_rule(pos)) or rule[0] != rank:
            continue
        right_pos = next_pos[pos]
        symbols[pos], next_pos[pos], next_pos[right_pos] = (
            rule[1],
            next_pos[right_pos],
            end,
        )
        prev_pos[next_pos[pos]] = pos
        remaining -= 1
        for changed_pos in (prev_pos[pos], pos):
            if rule := get_rule(changed_pos):
                heapq.heappush(heap, (rule[0], changed_pos))
    return remaining
