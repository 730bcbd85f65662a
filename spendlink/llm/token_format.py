"""Token store file format. All numbers are little-endian, and each section ends with a CRC-32 of its contents.

The frequency table file is shared by all shards in a store::

    "RANSFREQ", u32 frequency of each id, u32 CRC

A shard holds the concatenated token ids of its documents, split into fixed-size blocks. Only the last may be shorter::

    header   "RANSTOK1", u32 CRC of the table file, u32 lane count, u32 tokens per block, u32 CRC
    block    u32 token count, u32 document count, u32 CRC of the decoded ids,
             (u8 has_id, i64 doc_id, u32 token offset in the block, u64 token count) per document that starts here,
             u64 state per lane, u32 words, u32 CRC
    ...
    index    u64 byte offset of each block and of the index, u32 CRC

The index and lane states allow random access: decoding can start at any block without reading earlier ones.
"""

import os
import struct
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import numpy as np

from spendlink.llm.batches import lengths_to_offsets
from spendlink.llm.rans import EncodedBlock, FrequencyTable

DOCUMENT_ENTRY_DTYPE = np.dtype(
    [("has_id", "?"), ("doc_id", "<i8"), ("place", "<u4"), ("length", "<u8")]
)

_TABLE_MAGIC = b"RANSFREQ"
_SHARD_MAGIC = b"RANSTOK1"
_HEADER_FORMAT = "<8sIII"
_BLOCK_HEADER_FORMAT = "<III"
_CRC_BYTES = 4
# Token ids encoded or decoded per batch: enough to benefit from vectorization while using only a few megabytes.
_IDS_PER_BATCH = 2**21


class CorruptStoreError(ValueError):
    """Raised when a token store file fails an integrity check."""


@dataclass(frozen=True)
class BlockLayout:
    """The number of tokens and interleaved rANS lanes per block. Each lane adds eight bytes per block."""

    block_tokens: int = 2**16
    lanes: int = 64

    def __post_init__(self):
        if not 1 <= self.lanes <= self.block_tokens <= _IDS_PER_BATCH:
            raise ValueError(
                f"There must be from 1 lane to one per id, and at most {_IDS_PER_BATCH} ids in a block."
            )

    @property
    def blocks_at_once(self) -> int:
        return _IDS_PER_BATCH // self.block_tokens


class DocumentBatch(NamedTuple):
    """Consecutive documents: one ``DOCUMENT_ENTRY_DTYPE`` record each, and their concatenated token ids."""

    entries: np.ndarray
    ids: np.ndarray


def serialize_table(table: FrequencyTable) -> bytes:
    return _append_crc(_TABLE_MAGIC, table.frequencies)


def parse_table(data: bytes) -> FrequencyTable:
    content = _verify_and_strip_crc(data, "The frequency table")
    if not content.startswith(_TABLE_MAGIC):
        raise CorruptStoreError("This is not a frequency table.")
    return FrequencyTable(np.frombuffer(content, "<u4", offset=len(_TABLE_MAGIC)))


def write_shard(
    file: BinaryIO,
    batches: Iterable[DocumentBatch],
    table: FrequencyTable,
    layout: BlockLayout,
) -> dict[str, int]:
    """Stream documents into a shard and return its ``documents``, ``tokens``, ``blocks`` and ``bytes`` counts."""
    header = struct.pack(
        _HEADER_FORMAT,
        _SHARD_MAGIC,
        _table_checksum(table),
        layout.lanes,
        layout.block_tokens,
    )
    sizes = [file.write(_append_crc(header))]
    n_docs = 0
    n_tokens = 0
    for blocks in _split_into_blocks(batches, layout):
        for (entries, ids), encoded in zip(
            blocks, table.encode([block.ids for block in blocks], layout.lanes)
        ):
            header = struct.pack(
                _BLOCK_HEADER_FORMAT, len(ids), len(entries), zlib.crc32(ids)
            )
            sizes.append(
                file.write(
                    _append_crc(
                        header, entries.tobytes(), encoded.states, encoded.words
                    )
                )
            )
            n_docs = n_docs + len(entries)
            n_tokens = n_tokens + len(ids)
    index_bytes = file.write(_append_crc(lengths_to_offsets(sizes)[1:].astype("<u8")))
    return {
        "documents": n_docs,
        "tokens": n_tokens,
        "blocks": len(sizes) - 1,
        "bytes": sum(sizes) + index_bytes,
    }


class ShardReader:
    """Reader for a shard with the given number of ``blocks``. Validates the header and index on construction."""

    def __init__(self, file: BinaryIO, blocks: int, table: FrequencyTable):
        header = _verify_and_strip_crc(
            file.read(struct.calcsize(_HEADER_FORMAT) + _CRC_BYTES), "The header"
        )
        magic, table_checksum, n_lanes, block_tokens = struct.unpack(
            _HEADER_FORMAT, header
        )
        if (magic, table_checksum) != (_SHARD_MAGIC, _table_checksum(table)):
            raise CorruptStoreError(
                "This is not a shard that was written with this frequency table."
            )
        index_offset = file.seek(
            max(file.seek(0, os.SEEK_END) - 8 * (blocks + 1) - _CRC_BYTES, 0)
        )
        index = _verify_and_strip_crc(file.read(), "The index")
        if not index.endswith(index_offset.to_bytes(8, "little")):
            raise CorruptStoreError("The shard is cut short.")
        self._offsets = np.frombuffer(index, "<u8").tolist()
        self._file = file
        self._table = table
        self._layout = BlockLayout(block_tokens, n_lanes)

    def documents(
        self, start_block: int, end_block: int
    ) -> Iterator[tuple[int, DocumentBatch]]:
        """Yield batches of the complete documents that start in blocks ``[start_block, end_block)``.

        Each batch is paired with its token offset in the shard. The last document may extend into later blocks.
        """
        entries = np.empty(0, DOCUMENT_ENTRY_DTYPE)
        chunks = []
        token_offset = None
        n_buffered = 0
        block_size = self._layout.block_tokens
        block_idx = start_block
        decoded = deque()
        while block_idx < end_block or len(entries):
            if not decoded:
                n_blocks = (
                    end_block - block_idx
                    if block_idx < end_block
                    else -(-(int(entries["length"].sum()) - n_buffered) // block_size)
                )
                decoded.extend(
                    self._blocks(
                        block_idx,
                        block_idx + min(n_blocks, self._layout.blocks_at_once),
                    )
                )
            new_entries, ids = decoded.popleft()
            if token_offset is None and len(new_entries):
                token_offset = block_idx * block_size + int(new_entries["place"][0])
                ids = ids[new_entries["place"][0] :]
            if token_offset is not None:
                entries = (
                    np.concatenate([entries, new_entries])
                    if block_idx < end_block
                    else entries
                )
                chunks.append(ids)
                n_buffered += len(ids)
            block_idx += 1
            doc_offsets = lengths_to_offsets(entries["length"])
            if (
                n_complete := int(
                    np.searchsorted(doc_offsets, n_buffered, side="right")
                )
                - 1
            ):
                ids = np.concatenate(chunks)
                n_tokens = int(doc_offsets[n_complete])
                yield token_offset, DocumentBatch(entries[:n_complete], ids[:n_tokens])
                entries = entries[n_complete:]
                chunks = [ids[n_tokens:]]
                token_offset = token_offset + n_tokens
                n_buffered = n_buffered - n_tokens

    def _blocks(self, start_block: int, end_block: int) -> Iterator[DocumentBatch]:
        if end_block >= len(self._offsets):
            raise CorruptStoreError("The shard has too few blocks.")
        self._file.seek(self._offsets[start_block])
        raw_blocks = (
            self._file.read(end - start)
            for start, end in pairwise(self._offsets[start_block : end_block + 1])
        )
        parsed = [
            self._parse(_verify_and_strip_crc(data, f"Block {block_idx}"))
            for block_idx, data in enumerate(raw_blocks, start_block)
        ]
        decoded = self._table.decode([encoded for *_, encoded in parsed])
        for block_idx, ((entries, checksum, _), ids) in enumerate(
            zip(parsed, decoded), start_block
        ):
            if ids is None or zlib.crc32(ids) != checksum:
                raise CorruptStoreError(
                    f"Block {block_idx} does not decode to the ids that were written."
                )
            yield DocumentBatch(entries, ids)

    def _parse(self, block: bytes) -> tuple[np.ndarray, int, EncodedBlock]:
        n_tokens, n_docs, checksum = struct.unpack_from(_BLOCK_HEADER_FORMAT, block)
        body = memoryview(block)[struct.calcsize(_BLOCK_HEADER_FORMAT) :]
        entries = np.frombuffer(body, DOCUMENT_ENTRY_DTYPE, n_docs)
        states = np.frombuffer(body, "<u8", self._layout.lanes, entries.nbytes)
        words = np.frombuffer(body[entries.nbytes + states.nbytes :], "<u4")
        return entries, checksum, EncodedBlock(n_tokens, states, words)


def _split_into_blocks(
    batches: Iterable[DocumentBatch], layout: BlockLayout
) -> Iterator[list[DocumentBatch]]:
    """Split the token stream into lists of blocks. Each block holds the entries of the documents that start in it."""
    block_size, flush_size = (
        layout.block_tokens,
        layout.block_tokens * layout.blocks_at_once,
    )
    entries, doc_starts, ids = (
        np.empty(0, DOCUMENT_ENTRY_DTYPE),
        np.empty(0, np.int64),
        np.empty(0, "<u4"),
    )

    def flush_blocks() -> list[DocumentBatch]:
        nonlocal entries, doc_starts, ids
        block_ends = np.arange(
            block_size, min(len(ids), flush_size) + block_size, block_size
        )
        entries["place"] = doc_starts % block_size
        *block_entries, entries = np.split(
            entries, np.searchsorted(doc_starts, block_ends)
        )
        *blocks, ids = np.split(ids, block_ends)
        doc_starts = doc_starts[len(doc_starts) - len(entries) :] - block_ends[-1]
        return list(map(DocumentBatch, block_entries, blocks))

    for batch in batches:
        doc_starts = np.concatenate(
            [doc_starts, len(ids) + lengths_to_offsets(batch.entries["length"])[:-1]]
        )
        entries, ids = np.concatenate([entries, batch.entries]), np.concatenate(
            [ids, batch.ids]
        )
        while len(ids) >= flush_size:
            yield flush_blocks()
    if len(ids):
        yield flush_blocks()


def _table_checksum(table: FrequencyTable) -> int:
    return int.from_bytes(serialize_table(table)[-_CRC_BYTES:], "little")


def _append_crc(*parts: bytes | np.ndarray) -> bytes:
    content = b"".join(parts)
    return content + zlib.crc32(content).to_bytes(_CRC_BYTES, "little")


def _verify_and_strip_crc(data: bytes, section_name: str) -> bytes:
    content = data[:-_CRC_BYTES]
    if not content or _append_crc(content) != data:
        raise CorruptStoreError(f"{section_name} fails its checksum.")
    return content
