"""Encode text to token ids with the ``tokenizers`` library, encoding each distinct word only once."""

import json
import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spendlink.llm.batches import (
    strings_from_buffer,
    lengths_to_offsets,
    to_utf8_buffer,
)

_CACHE_BYTES = 16 * 2**20
_WORDS_PER_CALL = 256
# The BPE model keeps the merge candidates for all pre-tokens in a call in one heap, so limit the batch size.
_PRE_TOKENS_PER_CALL = 32

# Letters, digits and punctuation, limited to characters classified the same way in all Unicode versions.
# The apostrophe is excluded because it may start a contraction.
_PRE_TOKEN_CHAR_CLASSES = (
    "[A-Za-zÀ-ÖØ-öø-ȟḀ-ẕẠ-ỹΑ-ΡΣ-ώЀ-ҁא-תء-غف-يぁ-ゔァ-ヺ一-龥가-힣]",
    "[0-9]",
    r"[!-&(-/:-@\[-`{-~、。，！？]",
)
_LINE_END, _SPACE, _UNKNOWN = range(
    len(_PRE_TOKEN_CHAR_CLASSES), len(_PRE_TOKEN_CHAR_CLASSES) + 3
)
_SINGLE_PRE_TOKEN_PATTERN = f" ?(?:{'*|'.join(_PRE_TOKEN_CHAR_CLASSES)}*)"
# This byte never occurs in valid UTF-8, so no learned merge includes it.
_SEPARATOR_BYTE = 0xFF
# A byte-level vocabulary maps non-printable bytes to code points starting at U+0100, and the rest to Latin-1.
_BYTE_TO_CODE_POINT = np.arange(256, dtype="<u2")
_BYTE_TO_CODE_POINT[np.r_[:33, 127:161, 173]] = np.arange(256, 324)


class TokenEncoder:
    """Caching encoder that produces the same ids as the library does for full texts, without adding special tokens.

    The byte-level pre-tokenizer always splits at the end of a run of letters, digits or punctuation, so a text's ids
    are the concatenation of its words' ids and can be cached per word. A word that is a single run goes directly to
    the BPE model, since the pre-tokenizer would not split it. Other tokenizer types fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._token_bytes = _token_bytes(config)
        self._is_in_added = _added_token_bigram_mask(config)
        self._classes = _classes()
        self._model = (
            Tokenizer(self._tokenizer.model)
            if _only_merges_pre_tokens(config)
            else None
        )
        self._words, self._ids = pa.array([], pa.large_string()), self._encode_each(
            pa.array([])
        )

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            encoded = self._encode_each(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words, offsets = self._cut(texts)
        encoded = self._recall(words.dictionary).take(words.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[offsets]

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Like ``split_words``, but split after each run or lone newline, unless an added token may span the split."""
        data, text_offsets = to_utf8_buffer(texts)
        classes = self._classes.take(
            np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4"), mode="clip"
        )
        is_run_char = classes < _LINE_END
        is_word_start = np.zeros(len(classes), bool)
        is_word_start[1:] = (
            is_run_char[:-1] & (classes[1:] != classes[:-1]) & (classes[1:] != _UNKNOWN)
        )
        is_word_start[2:] |= (
            is_run_char[:-2] & (classes[1:-1] == _LINE_END) & is_run_char[2:]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-1][data & 0xC0 != 0x80] = is_word_start
        word_offsets = np.flatnonzero(is_boundary)
        is_boundary[
            word_offsets[self._is_in_added[data[word_offsets - 1], data[word_offsets]]]
        ] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return strings_from_buffer(
            data, word_offsets
        ).dictionary_encode(), np.searchsorted(word_offsets, text_offsets)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in the cache, encoding any misses.

        The cache keeps the first words seen and never evicts, since frequent words tend to appear early.
        """
        input_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        is_pre_token = np.asarray(
            pc.match_substring_regex(
                words.take(misses), f"^{_SINGLE_PRE_TOKEN_PATTERN}$"
            )
        )
        misses = np.concatenate([misses[is_pre_token], misses[~is_pre_token]])
        num_pre_tokens = is_pre_token.sum() if self._model else 0
        cache_indices[misses] = len(input_indices) + np.arange(len(misses))
        new_words = words.take(misses)
        ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_pre_tokens(new_words[:num_pre_tokens]),
                self._encode_words(new_words[num_pre_tokens:]),
            ]
        )
        if ids.nbytes <= _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices[:-1])

    def _encode_pre_tokens(self, words: pa.Array) -> pa.Array:
        """Encode pre-tokens in batches with the BPE model, ending each with a separator byte that never merges."""
        data, word_offsets = to_utf8_buffer(words)
        byte_level_text = str(
            _BYTE_TO_CODE_POINT[np.insert(data, word_offsets[1:], _SEPARATOR_BYTE)],
            "utf-16-le",
        )
        batch_starts = (word_offsets + np.arange(len(word_offsets)))[
            :-1:_PRE_TOKENS_PER_CALL
        ]
        ids = _ids_of(
            self._model,
            (
                byte_level_text[start:end]
                for start, end in pairwise([*batch_starts, None])
            ),
        ).values.to_numpy()
        sep_indices = np.flatnonzero(
            ids == self._tokenizer.model.token_to_id(chr(_SEPARATOR_BYTE))
        )
        return pa.LargeListArray.from_arrays(
            np.append(0, sep_indices - np.arange(len(sep_indices))),
            np.delete(ids, sep_indices),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then use each token's byte length to group the ids by word."""
        data, word_offsets = to_utf8_buffer(words)
        is_batch_start = ~_word_break_mask(data)[word_offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids = self._encode_each(
            strings_from_buffer(data, word_offsets[is_batch_start])
        ).values
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets), ids
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        return _ids_of(self._tokenizer, texts.to_pylist())


def _ids_of(tokenizer: Tokenizer, texts: Iterable[str]) -> pa.Array:
    ids = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    )
    return pa.array(ids, pa.large_list(pa.uint32()))


def _classes() -> np.ndarray:
    """Build a character class lookup table for code points up to U+FFFF. U+FFFF and above are ``_UNKNOWN``."""
    classes = np.full(2**16, _UNKNOWN, np.uint8)
    characters = "".join(map(chr, range(2**16)))
    for class_id, pattern in enumerate([*_PRE_TOKEN_CHAR_CLASSES, "\n", " "]):
        for match in re.finditer(f"{pattern}+", characters):
            classes[match.start() : match.end()] = class_id
    return classes


def _added_token_bigram_mask(config: dict) -> np.ndarray:
    """Return a mask of the byte bigrams that occur in any added token."""
    mask = np.zeros((256, 256), bool)
    for token in config.get("added_tokens", []):
        content = np.frombuffer(token["content"].encode(), np.uint8)
        mask[content[:-1], content[1:]] = True
    return mask


def _only_merges_pre_tokens(config: dict) -> bool:
    """Return whether a single pre-token's ids depend only on BPE merges, none of which includes ``_SEPARATOR_BYTE``."""
    model = config["model"]
    return is_word_splittable_bpe(config) and not (
        any([model.get("dropout"), model.get("ignore_merges")])
        or any(
            chr(_SEPARATOR_BYTE) in token and len(token) > 1 for token in model["vocab"]
        )
        or any(
            re.fullmatch(_SINGLE_PRE_TOKEN_PATTERN, token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts using ``_word_break_mask``, and return the flattened words and the offsets that delimit each text."""
    data, text_offsets = to_utf8_buffer(texts)
    is_boundary = _word_break_mask(data)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return strings_from_buffer(data, word_offsets).dictionary_encode(), np.searchsorted(
        word_offsets, text_offsets
    )


def _word_break_mask(data: np.ndarray) -> np.ndarray:
    """Mark where a space follows a visible ASCII character, or a period or comma follows a lowercase letter."""
    before = data[:-1]
    after = data[1:]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[1:-1] = (before > ord(" ")) & (before <= ord("~")) & (after == ord(" "))
    breaks[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(".")) | (after == ord(",")))
    )
    return breaks


def is_word_splittable_bpe(config: dict) -> bool:
    """Return whether the tokenizer is a byte-level BPE that can encode each word independently.

    It must leave the text unmodified and split at every position marked by ``_word_break_mask``.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    return not (
        (pre_tokenizer.get("type"), model["type"]) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            [
                config.get("normalizer"),
                model.get("end_of_word_suffix"),
                model.get("continuing_subword_prefix"),
            ]
        )
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(
            _word_break_mask(np.frombuffer(token["content"].encode(), np.uint8)).any()
            for token in added_tokens
        )
    )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if ``is_word_splittable_bpe`` is false."""
    if not is_word_splittable_bpe(config):
        return None
    length_by_id = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    length_by_id |= {
        token["id"]: len(token["content"].encode())
        for token in config.get("added_tokens", [])
    }
    byte_lengths = np.zeros(max(length_by_id) + 1, np.int64)
    byte_lengths[list(length_by_id)] = list(length_by_id.values())
    return byte_lengths
