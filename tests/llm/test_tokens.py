"""Tests that token counts and ids match the tokenizer libraries and that packing includes each token exactly once."""

import json
import os
import random
import string
import zlib
from collections import Counter
from collections.abc import Callable
from itertools import groupby
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendlink.llm import queries, token_counts
from spendlink.llm.batches import map_texts, cache_per_worker
from spendlink.llm.documents import get_tokenizer_path
from spendlink.llm.packing import assemble_sequences, tokenize_into_chunks, pack_chunks
from spendlink.llm.packing_plan import (
    solve_configuration_lp,
    linear_groups,
    plan_packing,
)
from spendlink.llm.token_counts import (
    ByteLevelTokenCounter,
    SentencePieceTokenCounter,
    count_tokens,
)
from spendlink.llm.token_ids import TokenEncoder
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_last,
    generate_words,
)

PIECE_MODEL = get_tokenizer_path("piece_bpe_32k.model")
BYTE_MODEL = get_tokenizer_path("byte_bpe_50k.json")


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(6)
    fragments = [
        *"aethns.,'▁\n\r\té漢🙂1A ",
        " ",
        " ",
        "  ",
        "'s",
        "the",
        "<|endoftext|>",
        "=-",
    ]
    return [
        "".join(
            rng.choice(fragments) * rng.choice([1, 1, 1, 2, 19]) for _ in range(n % 40)
        )
        for n in range(count)
    ]


def load_library_encoder(model_file: str) -> Callable[[str], list[int]]:
    if model_file == PIECE_MODEL:
        return sentencepiece.SentencePieceProcessor(model_file=model_file).encode
    tokenizer = Tokenizer.from_file(model_file)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "model_file", [PIECE_MODEL, BYTE_MODEL], ids=["pieces", "bytes"]
)
def test_counts_match_library(spark, data_dir, model_file):
    sample = pd.read_parquet(data_dir / "sf0.01" / "documents.parquet").text.tolist()
    long_runs = [
        " " * 70_001,
        "a" * 100_000,
        "".join(generate_words(random.Random(7), 20_000)),
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *long_runs, *generate_random_texts(2_000), *sample]
        ),
        (None, "no id"),
        (4, "a"),
    ]
    encode = load_library_encoder(model_file)
    sizes = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert collect_sorted(
        count_tokens(documents(spark, rows), model_file)
    ) == sort_nulls_last((*r, r[2] > 4096) for r in sizes)


@pytest.mark.parametrize(
    ("kind", "file"),
    [(SentencePieceTokenCounter, PIECE_MODEL), (ByteLevelTokenCounter, BYTE_MODEL)],
)
def test_counts_match_library_for_arbitrary_batches(kind, file):
    counter = kind(file)
    encode = load_library_encoder(file)

    @settings(deadline=None, max_examples=200)
    @given(st.lists(st.text(), min_size=1))
    @example(["", ""])
    @example(["<|endoftext|>", "<|endoftext|><|endoftext|>", "a  <|endoftext|> b"])
    def assert_counts_match(texts):
        assert counter.count(pa.array(texts)).tolist() == [
            len(encode(text)) for text in texts
        ]

    assert_counts_match()


@pytest.mark.parametrize(
    ("kind", "file"),
    [(SentencePieceTokenCounter, PIECE_MODEL), (ByteLevelTokenCounter, BYTE_MODEL)],
)
def test_long_pre_tokens_use_vectorized_merges(kind, file, monkeypatch):
    monkeypatch.setattr(token_counts, "_finish_alone", None)
    rng = random.Random(26)
    encode = load_library_encoder(file)
    alphabets = (
        string.ascii_lowercase,
        "etaoin",
        "acgt",
        "的一是不了",
        ["the", "ing", "tion", "a"],
    )
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in (1_000, 1_000, 20_000)
    ]
    texts += ["a" * 20_001, " " * 1_000, "ab" * 5_000, "=" * 9_999]
    assert kind(file).count(pa.array(texts)).tolist() == [
        len(encode(text)) for text in texts
    ]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The first text intentionally contains invalid UTF-8.
    docs = spark.sql(
        "SELECT 1L AS doc_id, explode(array(string(X'61FF62'), 'a\ufffdb')) AS text"
    )
    assert count_tokens(docs, PIECE_MODEL).select("n_tokens").distinct().count() == 1


def test_rejects_incompatible_tokenizer_models(monkeypatch):
    monkeypatch.setattr(
        sentencepiece.SentencePieceProcessor, "encode", lambda self, text: text.split()
    )
    with pytest.raises(ValueError, match="not a word-wise BPE"):
        SentencePieceTokenCounter(PIECE_MODEL)
    with pytest.raises(ValueError, match="not a word-wise BPE"):
        ByteLevelTokenCounter(get_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("variant", ["plain", "prefixed", "word_ends"])
def test_ids_match_library_with_and_without_word_cache(variant):
    model_file = (
        get_tokenizer_path("word_bpe_49k.json")
        if variant == "word_ends"
        else BYTE_MODEL
    )
    config = json.loads(Path(model_file).read_text(encoding="utf-8"))
    if variant == "prefixed":
        config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = TokenEncoder(json.dumps(config))
    tokenizer = Tokenizer.from_str(json.dumps(config))
    for texts in (
        EDGE_CASE_TEXTS[1:],
        generate_random_texts(1_500),
        [""],
        generate_random_texts(50),
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_initializer_runs_once_per_worker(spark):
    def init_worker():
        init_id = os.urandom(16).hex()
        return lambda texts: [[os.getpid()] * len(texts), [init_id] * len(texts)]

    texts_df = spark.range(0, 100, 1, 100).selectExpr("'a' AS text")
    initializations = set(
        collect_sorted(
            map_texts(
                texts_df,
                cache_per_worker(spark, init_worker),
                "worker long, mark string",
            )
        )
    )
    assert len(initializations) == len({pid for pid, _ in initializations})


def test_documents_round_trip_through_packed_sequences(spark, as_if_large):
    rng, capacity = random.Random(8), 64
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(" ".join(generate_words(rng, n % 37)) for n in range(150)),
    ]
    rows = [*enumerate(texts), (999, " ".join(generate_words(rng, 20_000)))]
    packed = pack_chunks(
        tokenize_into_chunks(documents(spark, rows), BYTE_MODEL, capacity), capacity
    )
    sequences = {
        n: np.frombuffer(ids, "<u4")
        for n, ids in collect_sorted(assemble_sequences(packed), "sequence_id", "ids")
    }
    assert max(map(len, sequences.values())) == capacity
    tokenizer = Tokenizer.from_file(BYTE_MODEL)
    restored = {doc_id: [] for doc_id, _ in rows}
    for doc_id, chunk_index, start, length, sequence_id, offset in collect_sorted(
        packed.drop("ids")
    ):
        assert start == len(restored[doc_id]) and (
            length == capacity or chunk_index == 0
        )
        restored[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    assert restored == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in rows
    }
    assert sum(map(len, sequences.values())) == sum(map(len, restored.values()))


def test_sample_documents_are_packed_near_optimally(spark, data_dir):
    packed = (
        queries.packed_documents(spark, str(data_dir / "sf0.01"))
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (ends == packed.offset + packed.length).all() and ends.max() <= 2048
    assert packed.sequence_id.nunique() <= packed.length.sum() / 2048 + 2
    unsplit_docs = packed.drop_duplicates("doc_id", keep=False).merge(
        pd.read_parquet(data_dir / "sf0.01/documents.parquet")
    )
    encodings = Tokenizer.from_file(BYTE_MODEL).encode_batch(
        unsplit_docs.text.tolist(), add_special_tokens=False
    )
    assert unsplit_docs.ids_crc32.tolist() == [
        zlib.crc32(np.array([*encoding.ids, 0], "<u4")) for encoding in encodings
    ]


def test_packs_duplicate_rows_and_null_ids_and_rejects_oversized_chunks(spark):
    schema = "doc_id long, piece int, length long, slot int, position int, range_no int, offset string"
    chunks = create_df(
        spark, schema, [(doc_id, 0, 3, 7, 8, 9, "old") for doc_id in (1, 1, None, None)]
    )
    placements = collect_sorted(
        pack_chunks(chunks, capacity=6),
        "sequence_id",
        "offset",
        "slot",
        "position",
        "range_no",
    )
    assert placements == [
        (0, 0, 7, 8, 9),
        (0, 3, 7, 8, 9),
        (1, 0, 7, 8, 9),
        (1, 3, 7, 8, 9),
    ]
    with pytest.raises(ValueError, match="4 pieces"):
        pack_chunks(chunks, capacity=2)


@settings(deadline=None, max_examples=150)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    st.sampled_from([0.05, 0.25, 0.5]),
    st.integers(1, 20),
)
def test_plan_places_every_chunk_without_gaps_or_overlaps(
    histogram, large_share, groups
):
    slots = sorted(
        (p.first_sequence + n, p.offset + copy * p.length, p.length)
        for p in plan_packing(histogram, 60, large_share, groups).placements
        for n in range(p.sequences)
        for copy in range(p.copies)
    )
    assert Counter(length for *_, length in slots) == histogram
    for _, sequence in groupby(slots, lambda slot: slot[0]):
        _, offsets, lengths = map(np.array, zip(*sequence))
        assert (offsets + lengths == lengths.cumsum()).all() and lengths.sum() <= 60


@settings(deadline=None, max_examples=150, derandomize=True)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=9))
def test_plan_is_within_one_sequence_of_brute_force_optimum(lengths):
    packings = {()}
    for length in lengths:
        extended = (
            (*bins[:n], bins[n] + length, *bins[n + 1 :])
            for bins in packings
            for n in range(len(bins))
        )
        packings = {
            tuple(sorted(bins))
            for bins in [*extended, *((*bins, length) for bins in packings)]
            if max(bins) <= 60
        }
    num_sequences = min(
        plan_packing(Counter(lengths), 60, share, 64).sequences
        for share in (1 / 3, 1 / 4, 1 / 6)
    )
    assert 0 <= num_sequences - min(map(len, packings)) <= 1


def test_configuration_lp_beats_best_fit_on_known_worst_case_at_scale():
    trillion = 10**12
    histogram = {
        51: 6 * trillion,
        27: 6 * trillion,
        26: 6 * trillion,
        23: 12 * trillion,
    }
    assert (
        plan_packing(histogram, 100, large_share=1, groups=1).sequences == 11 * trillion
    )
    plan = plan_packing(histogram, 100, large_share=1 / 6, groups=60)
    assert (
        plan.sequences == pytest.approx(9 * trillion, abs=4)
        and len(plan.placements) < 30
    )


def test_linear_groups_have_equal_cardinality_and_round_sizes_up():
    sizes, demand = linear_groups({9: 1, 8: 3, 7: 1, 6: 2, 5: 2}, 3)
    assert (sizes.tolist(), demand.tolist()) == ([9, 8, 6], [3, 3, 3])
    assert (
        sum(count for _, count in solve_configuration_lp(sizes, demand * 100, 23))
        == 300
    )


def test_space_runs_of_any_length_use_vectorized_merges(monkeypatch):
    model_file = get_tokenizer_path("piece_bpe_32k.model")
    counter = SentencePieceTokenCounter(model_file)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_file)
    monkeypatch.setattr(
        token_counts, "_finish_alone", lambda *_: pytest.fail("A run left the arrays.")
    )
    runs = [" " * length for length in (*range(200), 1_023, 5_000, 200_001)] + [
        " ▁" * 700
    ]
    texts = [
        prefix + run + suffix
        for run in runs
        for prefix in ("", "é")
        for suffix in ("", "the", "=" * 70, "\n  x")
    ]
    assert counter.count(pa.array(texts)).tolist() == [
        len(ids) for ids in tokenizer.encode(texts)
    ]


def test_unsplit_runs_with_equal_rank_merges_are_fully_merged():
    vocab = {"a" * length: length for length in range(1, 6)}
    table = token_counts.MergeTable.of(
        vocab,
        [
            (left, right, 0)
            for left in vocab
            for right in vocab
            if left + right in vocab
        ],
    )
    lengths = [7, 1_000, 5_001, 20_000]
    actual = table.totals(
        pa.array(["a" * length for length in lengths]), np.arange(len(lengths) + 1)
    )
    assert actual.tolist() == [-(-length // 5) for length in lengths]
