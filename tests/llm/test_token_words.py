"""Tests that caching runs of letters, digits or punctuation yields the same ids as the tokenizers library."""

import json
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spendlink.llm import token_ids
from spendlink.llm.token_ids import TokenEncoder
from tests.llm.test_tokens import BYTE_MODEL

TOKENIZER_JSON = Path(BYTE_MODEL).read_text(encoding="utf-8")


def assert_ids_match_library(
    encoder: TokenEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_plain_words_bypass_pre_tokenizer_regardless_of_context(monkeypatch):
    encoder = TokenEncoder(TOKENIZER_JSON)
    fallback_texts = []
    encode_each = encoder._encode_each
    monkeypatch.setattr(
        encoder,
        "_encode_each",
        lambda texts: fallback_texts.extend(texts.to_pylist()) or encode_each(texts),
    )
    texts = [
        "Ein Café öffnet!\nIt costs (about) 12.50; déjà vu?",
        "привет мир, 你好。snake_case=0x1F",
    ]
    assert_ids_match_library(encoder, Tokenizer.from_str(TOKENIZER_JSON), texts)
    assert fallback_texts == ["\n"]


def test_pre_tokenizer_splits_exactly_at_character_class_boundaries():
    characters = "".join(map(chr, range(2**16)))
    runs = [
        "".join(re.findall(pattern, characters))
        for pattern in token_ids._PRE_TOKEN_CHAR_CLASSES
    ] * 2
    spans = [
        span
        for _, span in ByteLevel(add_prefix_space=False).pre_tokenize_str("".join(runs))
    ]
    assert [end - start for start, end in spans] == list(map(len, runs))


@pytest.mark.parametrize(
    ("added", "model"),
    [
        ([], {}),
        (["<extra_1>", ":\nA", "é a", "\n\n"], {}),
        (["the", "=="], {}),
        ([], {"ignore_merges": True}),
    ],
    ids=["plain", "tokens_across_runs", "tokens_within_runs", "whole_words"],
)
def test_ids_match_library_at_all_boundary_types(added, model):
    config = json.loads(TOKENIZER_JSON)
    tokenizer = Tokenizer.from_str(
        json.dumps(config | {"model": config["model"] | model})
    )
    tokenizer.add_tokens(added)
    # The texts are synthetic, built by randomly concatenating these fragments.
    fragments = [
        *"astA19.,:=_'’ \n\r\t\x00\x1c\x85\xa0　́éÿß漢。²🙂",
        "'re",
        "'ll",
        "the",
        "<|endoftext|>",
        *added,
    ]
    encoder = TokenEncoder(tokenizer.to_str())
    rng = random.Random(0)
    for _ in range(3):
        assert_ids_match_library(
            encoder,
            tokenizer,
            ["".join(rng.choices(fragments, k=n % 30)) for n in range(3_000)],
        )
