"""Store a tokenized corpus as entropy-coded binary shards, and read any range of it back in parallel.

Texts are tokenized once. Spark counts token ids across the corpus to build a shared frequency table, then
range-partitions and sorts the documents. Each task streams its partition into a shard (see ``token_format`` and
``rans``). The shard manifest is written last, so a store without one is incomplete. Reads are planned from the
manifest and do not shuffle token ids.
"""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from spendlink.llm.batches import (
    strings_from_buffer,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
    to_utf8_buffer,
)
from spendlink.llm.rans import MAX_SYMBOLS, FrequencyTable
from spendlink.llm.task_files import (
    created,
    resolve_folder_uri,
    create_empty_folder,
    open_input_file,
)
from spendlink.llm.token_format import (
    DOCUMENT_ENTRY_DTYPE,
    CorruptStoreError,
    DocumentBatch,
    BlockLayout,
    ShardReader,
    parse_table,
    serialize_table,
    write_shard,
)
from spendlink.llm.token_ids import TokenEncoder
from spendlink.operators.joins import get_target_parallelism
from spendlink.sources.checkpoints import checkpoint, checkpoint_with_metrics
from spendlink.sources.files import escape_glob

FREQUENCY_TABLE_FILE = "frequencies.bin"
MANIFEST_FILE = "manifest.parquet"

_SHARD_SCHEMA = "shard int, file string, block_tokens long, documents long, tokens long, blocks long, bytes long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_SORT_COLUMNS = ("doc_id", "text_hash", "row")
_SLICE_BYTES = 2 * 2**20


def write_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    eos_id: int = 0,
    layout: BlockLayout = BlockLayout(),
    shard_tokens: int = 2**27,
) -> DataFrame:
    """Write each row's token ids, followed by ``eos_id``, to a new or empty folder, and return the store's manifest.

    Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by text hash. A null or empty text is
    stored as just ``eos_id``. Duplicate rows are kept, other columns are ignored, and empty input produces a store
    with no shards. Each shard holds about ``shard_tokens`` ids, or fewer if that improves parallelism. Shard writes are
    atomic, and a retried task writes identical bytes. ``tokenizer_path`` is only read on the client.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    symbols = max(TokenEncoder(tokenizer_json).largest_id, eos_id) + 1
    if eos_id < 0 or symbols > MAX_SYMBOLS or shard_tokens < 1:
        raise ValueError(
            f"Ids must be from 0 to below {MAX_SYMBOLS}, and shard_tokens at least 1."
        )
    uri = create_empty_folder(spark, folder)
    id_dtype = np.dtype("<u2" if symbols <= 2**16 else "<u4")
    tokenized = checkpoint(_tokenize_documents(docs, tokenizer_json, eos_id, id_dtype))
    counts = _count_token_ids(tokenized, id_dtype, symbols)
    table = FrequencyTable.of(counts)
    with created(f"{uri}/{FREQUENCY_TABLE_FILE}") as file:
        file.write(serialize_table(table))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            shard_id = TaskContext.get().partitionId()
            file_name = f"part-{shard_id:06d}.rans"
            with created(f"{uri}/{file_name}") as file:
                shard_stats = write_shard(
                    file,
                    (
                        _to_document_batch(b, id_dtype)
                        for b in chain([first_batch], batches)
                    ),
                    table,
                    layout,
                )
            manifest_entry = {
                "shard": np.int32(shard_id),
                "file": file_name,
                "block_tokens": layout.block_tokens,
            }
            yield pa.RecordBatch.from_pylist([manifest_entry | shard_stats])

    # The row id is the last sort key, so even duplicate rows can be spread across shards.
    partitioned = tokenized.repartitionByRange(
        max(get_target_parallelism(spark), -(-int(counts.sum()) // shard_tokens)),
        *_SORT_COLUMNS,
    )
    shards = checkpoint(
        partitioned.sortWithinPartitions(*_SORT_COLUMNS)
        .select("doc_id", "ids")
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    # This window only processes one row per write task.
    manifest = shards.selectExpr(
        "*",
        "sum(tokens) OVER (PARTITION BY block_tokens ORDER BY shard) - tokens AS start",
    )
    manifest.write.parquet(f"{folder}/{MANIFEST_FILE}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's ``file``, ``documents``, ``tokens``, ``blocks``, ``bytes`` and ``start`` token offset."""
    return spark.read.parquet(escape_glob(f"{folder}/{MANIFEST_FILE}"))


def read_tokens(
    spark: SparkSession,
    folder: str,
    start: int = 0,
    end: int = 2**62,
    task_tokens: int = 2**24,
) -> DataFrame:
    """Read a store's documents: ``doc_id``, ``start``, ``n_tokens``, and ``ids`` as little-endian 32-bit integers.

    The ``start`` column is the document's token offset in the corpus. Only documents with an offset in
    ``[start, end)`` are returned, and only their blocks are read. Each task decodes about ``task_tokens`` ids at a
    time, so a large shard is split across tasks. A missing file or checksum mismatch fails the job with an error that
    names the file.
    """
    uri = resolve_folder_uri(spark, folder)
    with open_input_file(f"{uri}/{FREQUENCY_TABLE_FILE}") as file:
        table = parse_table(file.read())

    def decode_splits(
        split_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(
            split_batch.to_pylist() for split_batch in split_batches
        ):
            with open_input_file(f"{uri}/{split['file']}") as file:
                try:
                    for token_offset, batch in ShardReader(
                        file, split["blocks"], table
                    ).documents(split["first"], split["end"]):
                        yield _to_record_batch(batch, split["start"] + token_offset)
                except CorruptStoreError as error:
                    raise CorruptStoreError(f"{split['file']}: {error}") from None

    splits, metrics = checkpoint_with_metrics(
        read_manifest(spark, folder)
        .selectExpr(
            "*",
            f"greatest({start}L - start, 0) DIV block_tokens AS lowest",
            f"least(({end}L - start + block_tokens - 1) DIV block_tokens, blocks) AS beyond",
            f"greatest({task_tokens} DIV block_tokens, 1) AS step",
        )
        .filter("lowest < beyond")
        .selectExpr("*", "explode(sequence(lowest, beyond - 1, step)) AS first")
        .selectExpr(
            "file",
            "start",
            "blocks",
            "block_tokens",
            "first",
            "least(first + step, beyond) AS end",
        ),
        count="greatest(count(*), 1)",
        tokens="coalesce(sum((end - first) * block_tokens), 0)",
    )
    num_partitions = min(
        metrics["count"],
        max(
            get_target_parallelism(spark), 1 + metrics["tokens"] // max(task_tokens, 1)
        ),
    )
    decoded = splits.repartitionByRange(num_partitions, "start", "first").mapInArrow(
        decode_splits, _DOCUMENT_SCHEMA
    )
    return decoded.filter(f"start >= {start}L AND start < {end}L")


def _tokenize_documents(
    docs: DataFrame, tokenizer_json: str, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    def create_encoder():
        encoder = TokenEncoder(tokenizer_json)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids, offsets = encoder.encode(texts)
            return [
                _to_binary_array(
                    np.insert(ids.astype(id_dtype), offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                )
            ]

        return encode

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    encoded = map_texts(
        texts,
        cache_per_worker(docs.sparkSession, create_encoder),
        "ids binary",
        slice_bytes=_SLICE_BYTES,
    )
    return encoded.withColumn("row", monotonically_increasing_id())


def _count_token_ids(
    tokenized: DataFrame, id_dtype: np.dtype, symbols: int
) -> np.ndarray:
    """Count occurrences of each token id. Per-task output and the collected result are bounded by vocabulary size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(symbols, np.int64)
        for batch in batches:
            partial_counts += np.bincount(
                to_utf8_buffer(batch["ids"])[0].view(id_dtype), minlength=symbols
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(partial_counts),
                "count": partial_counts[partial_counts > 0],
            }
        )

    totals = (
        tokenized.select("ids")
        .mapInArrow(count_partition, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(symbols, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return (
        strings_from_buffer(
            ids.view(np.uint8), ids.itemsize * lengths_to_offsets(lengths)
        )
        .view(pa.large_binary())
        .cast(pa.binary())
    )


def _to_document_batch(batch: pa.RecordBatch, id_dtype: np.dtype) -> DocumentBatch:
    data, offsets = to_utf8_buffer(batch["ids"])
    entries = np.zeros(len(batch), DOCUMENT_ENTRY_DTYPE)
    entries["has_id"], entries["doc_id"] = batch["doc_id"].is_valid(), batch[
        "doc_id"
    ].fill_null(0)
    entries["length"] = np.diff(offsets) // id_dtype.itemsize
    return DocumentBatch(entries, data.view(id_dtype).astype("<u4"))


def _to_record_batch(batch: DocumentBatch, start: int) -> pa.RecordBatch:
    lengths = batch.entries["length"].astype(np.int64)
    return pa.record_batch(
        {
            "doc_id": pa.array(
                batch.entries["doc_id"].copy(), mask=~batch.entries["has_id"]
            ),
            "start": start + lengths_to_offsets(lengths)[:-1],
            "n_tokens": lengths,
            "ids": _to_binary_array(batch.ids, lengths),
        }
    )
