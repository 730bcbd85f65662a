"""Tests for token store round trips, compression ratio, random access and corruption detection."""

import io
import random
import zlib
from itertools import batched, pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from spendlink.llm import queries, token_store
from spendlink.llm.batches import lengths_to_offsets
from spendlink.llm.documents import get_tokenizer_path
from spendlink.llm.rans import FrequencyTable
from spendlink.llm.token_format import (
    DOCUMENT_ENTRY_DTYPE,
    CorruptStoreError,
    DocumentBatch,
    BlockLayout,
    ShardReader,
    write_shard,
)
from spendlink.llm.token_store import read_tokens, write_tokens
from tests.helpers import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words

MODEL = get_tokenizer_path("byte_bpe_50k.json")


def reference_store_rows(rows: list[tuple], eos_id: int = 0) -> list[tuple]:
    """Return the expected ``(start, doc_id, n_tokens, ids)`` tuples for already sorted rows."""
    encodings = Tokenizer.from_file(MODEL).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    ids = [np.array([*encoding.ids, eos_id], "<u4") for encoding in encodings]
    starts = lengths_to_offsets(list(map(len, ids))).tolist()
    return [
        (start, doc_id, len(tokens), tokens.tobytes())
        for start, (doc_id, _), tokens in zip(starts, rows, ids)
    ]


def collect_store_rows(store_df) -> list[tuple]:
    return collect_sorted(store_df, "start", "doc_id", "n_tokens", "ids")


def build_shard(
    docs: list[list[int]], layout: BlockLayout
) -> tuple[bytes, int, FrequencyTable]:
    table = FrequencyTable.of(np.bincount(np.concatenate(docs)))
    buffer = io.BytesIO()
    batches = (
        DocumentBatch(
            np.array(
                [(True, doc_id, 0, len(ids)) for doc_id, ids in batch],
                DOCUMENT_ENTRY_DTYPE,
            ),
            np.concatenate([ids for _, ids in batch]).astype("<u4"),
        )
        for batch in batched(enumerate(docs), 3)
    )
    stats = write_shard(buffer, batches, table, layout)
    assert (stats["documents"], stats["tokens"], stats["bytes"]) == (
        len(docs),
        sum(map(len, docs)),
        buffer.tell(),
    )
    return buffer.getvalue(), stats["blocks"], table


@settings(deadline=None, max_examples=100)
@given(
    st.lists(
        st.lists(st.integers(0, 5), min_size=1, max_size=150), min_size=1, max_size=4
    ),
    st.integers(1, 5),
)
def test_rans_coder_matches_scalar_reference(blocks, lanes):
    table = FrequencyTable.of(np.array([10**12, 1, 10**9, 7, 10**12, 10**11]))
    freqs = table.frequencies.tolist()
    cum_freqs = lengths_to_offsets(table.frequencies).tolist()
    total_freq = 2**table.scale_bits
    assert sum(freqs) == total_freq
    encoded = table.encode(list(map(np.array, blocks)), lanes)
    for block, (_, actual_states, actual_words) in zip(blocks, encoded):
        states, words = [2**31] * lanes, []
        for i, symbol in reversed(list(enumerate(block))):
            state = states[i % lanes]
            if state >= 2**63 // total_freq * freqs[symbol]:
                state, words = state >> 32, [state % 2**32, *words]
            states[i % lanes] = (
                state // freqs[symbol] * total_freq
                + state % freqs[symbol]
                + cum_freqs[symbol]
            )
        assert (actual_states.tolist(), actual_words.tolist()) == (states, words)
    assert [ids.tolist() for ids in table.decode(encoded)] == blocks


def test_encoded_size_is_within_one_percent_of_entropy():
    ids = np.random.default_rng(22).zipf(1.1, 2**20) % 50_000
    counts = np.bincount(ids)
    encoded = FrequencyTable.of(counts).encode(np.split(ids, 16), BlockLayout().lanes)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert (
        entropy_bytes
        < sum(block.words.nbytes + block.states.nbytes for block in encoded)
        < 1.01 * entropy_bytes
    )


def test_single_symbol_table_emits_no_words_and_rejects_unknown_symbols():
    table = FrequencyTable.of(np.array([0, 9]))
    (encoded,) = table.encode([np.ones(1_000, int)], 4)
    assert (
        len(encoded.words) == 0 and table.decode([encoded])[0].tolist() == [1] * 1_000
    )
    for unknown_symbol in (0, 2):
        with pytest.raises(ValueError, match="lacks"):
            table.encode([np.array([unknown_symbol])], 4)


@settings(deadline=None, max_examples=100)
@given(
    st.lists(
        st.lists(st.integers(0, 300), min_size=1, max_size=40), min_size=1, max_size=12
    ),
    st.integers(2, 12),
    st.integers(1, 4),
)
def test_block_range_reads_return_each_document_exactly_once(docs, block_tokens, step):
    data, num_blocks, table = build_shard(docs, BlockLayout(block_tokens, 2))
    actual = []
    for first, end in pairwise([*range(0, num_blocks, step), num_blocks]):
        for start, (entries, ids) in ShardReader(
            io.BytesIO(data), num_blocks, table
        ).documents(first, end):
            offsets = lengths_to_offsets(entries["length"])
            actual += [
                (n, start + a, ids[a:b].tolist())
                for n, (a, b) in zip(entries["doc_id"], pairwise(offsets))
            ]
    assert actual == list(
        zip(range(len(docs)), lengths_to_offsets(list(map(len, docs))), docs)
    )


def test_documents_larger_than_encoding_batch_round_trip():
    rng = np.random.default_rng(23)
    docs = [
        rng.integers(0, 999, size) for size in (5, 2**21 - 5, 2**22 + 3, 1, 2**21 - 4)
    ]
    data, num_blocks, table = build_shard(docs, BlockLayout())
    reader = ShardReader(io.BytesIO(data), num_blocks, table)
    batches = [
        batch
        for first, end in pairwise([0, 1, 33, 40, num_blocks])
        for _, batch in reader.documents(first, end)
    ]
    assert np.concatenate(
        [batch.entries["length"] for batch in batches]
    ).tolist() == list(map(len, docs))
    assert np.array_equal(
        np.concatenate([batch.ids for batch in batches]), np.concatenate(docs)
    )


def test_detects_bit_flips_truncation_and_wrong_frequency_table():
    data, num_blocks, table = build_shard(
        [[1, 2, 3] * 9, [0], [4, 2] * 20], BlockLayout(32, 2)
    )
    # The shard is intentionally corrupted.
    bit_flipped = [
        data[:n] + bytes([data[n] ^ 4]) + data[n + 1 :] for n in range(len(data))
    ]
    cases = [
        (corrupted, table)
        for corrupted in [*bit_flipped, *(data[:n] for n in range(len(data)))]
    ]
    for content, frequencies in [*cases, (data, FrequencyTable.of(np.ones(5, int)))]:
        with pytest.raises(CorruptStoreError):
            list(
                ShardReader(io.BytesIO(content), num_blocks, frequencies).documents(
                    0, num_blocks
                )
            )


@pytest.mark.parametrize(
    ("layout", "end_id"), [(BlockLayout(), 0), (BlockLayout(50, 3), 70_000)]
)
def test_store_round_trips_ids_in_order_and_supports_range_reads(
    spark, tmp_path, layout, end_id
):
    rng = random.Random(24)
    store_dir = str(tmp_path / "a store [1]")
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(rng, 40_000)),
        *(" ".join(generate_words(rng, n % 50)) for n in range(200)),
    ]
    rows = [
        (None, "no id"),
        (None, "no id"),
        *enumerate(texts, -3),
        *[(2**63 - 1, "again")] * 3,
    ]
    docs = documents(spark, rng.sample(rows, len(rows))).selectExpr(
        "*", "1 AS ids", "2 AS row", "3 AS `a.b`"
    )
    manifest = write_tokens(docs, MODEL, store_dir, end_id, layout)
    expected = reference_store_rows(rows, end_id)
    assert (
        collect_store_rows(read_tokens(spark, store_dir, task_tokens=400)) == expected
    )
    assert collect_sorted(manifest.selectExpr("sum(documents)", "count(*) > 1")) == [
        (len(rows), True)
    ]
    for first, end in ((3, 16), (16, 90), (7, 7)):
        assert (
            collect_store_rows(
                read_tokens(spark, store_dir, expected[first][0], expected[end][0])
            )
            == expected[first:end]
        )
    with pytest.raises(FileExistsError):
        write_tokens(docs, MODEL, store_dir)


def test_sample_documents_round_trip_with_matching_checksums(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    sample = pd.read_parquet(dataset_dir / "documents.parquet").sort_values("doc_id")
    expected = reference_store_rows(list(zip(sample.doc_id, sample.text)))
    actual = collect_sorted(queries.stored_tokens(spark, str(dataset_dir)))
    assert actual == [
        (doc_id, start, size, zlib.crc32(ids)) for start, doc_id, size, ids in expected
    ]


def test_duplicate_rows_span_shards_despite_retries_and_error_names_corrupt_shard(
    spark, tmp_path, monkeypatch
):
    def fail_first_attempt(*args):
        stats = write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("first attempt failed by the test")
        return stats

    monkeypatch.setattr(token_store, "write_shard", fail_first_attempt)
    rows = [(1, "the same text")] * 2_000
    manifest = write_tokens(
        documents(spark, rows), MODEL, str(tmp_path), shard_tokens=1_000
    )
    assert max(collect_sorted(manifest, "documents")) < (600,)
    assert collect_store_rows(
        read_tokens(spark, str(tmp_path))
    ) == reference_store_rows(rows)
    # The shard is intentionally truncated.
    shard = tmp_path / "part-000001.rans"
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(Exception, match="part-000001.rans: The index fails"):
        read_tokens(spark, str(tmp_path)).collect()
