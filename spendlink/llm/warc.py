"""Read and write Zstandard web archives (``.warc.zst``). Files are streamed, so memory does not grow with file size."""

import math
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlink.functions.expressions import aliased_columns, quoted
from spendlink.llm.documents import join_results
from spendlink.llm.task_files import created, create_empty_folder, open_input_file
from spendlink.llm.warc_format import (
    CorruptArchiveError,
    FileSplit,
    compute_splits,
    build_dictionary_frame,
    read_records,
    serialize_record,
    labeled_sha1_digest,
)
from spendlink.operators.joins import sparse_lookup_join, get_target_parallelism
from spendlink.sources.checkpoints import checkpoint, checkpoint_with_metrics

RECORD_SCHEMA = (
    "file string, offset long, length long, record_type string, record_id string, url string, refers_to_id string, "
    "headers map<string, string>, payload binary, error string"
)
PAGE_ID_FIELD = "WARC-Page-ID"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_SPLIT_SCHEMA = "uri string, start long, end long, dictionary_at long"
_BATCH_BYTES = 4 * 2**20
_HEADER_BYTES = 1_000
_DICTIONARY_BYTES = 2**15
_MIN_SAMPLES = 16
_TRAINING_BUFFER_BYTES = 2**21
_SAMPLE_BYTES = 2**12


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 2**30,
    task_bytes: int = 2**26,
) -> DataFrame:
    """Read the ``*.warc.zst`` files at or below ``path`` into one ``RECORD_SCHEMA`` row per record.

    ``offset`` and ``length`` locate the record's frame, and ``headers`` is keyed by lowercase name. ``payload`` is the
    block without its HTTP header. Each record's version, header syntax, mandatory fields, length, frame checksum and
    digests are validated. A record that is invalid or exceeds ``max_record_bytes`` fails the job if ``strict``, and
    otherwise becomes a row with only its location and ``error``. An empty file or folder yields no records.
    Files are divided at frame boundaries into splits of about ``task_bytes``, so large files are decoded in parallel.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_splits(
        split_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(
            split_batch.to_pylist() for split_batch in split_batches
        ):
            for row in _read_split_rows(
                split.pop("uri"), FileSplit(**split), strict, max_record_bytes
            ):
                rows.append(row)
                buffered_bytes += _HEADER_BYTES + len(row["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return _plan_splits(spark, path, task_bytes, max_record_bytes).mapInArrow(
        decode_splits, schema
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct to materialized ``records``, with the ``columns`` of the record holding the payload.

    For a revisit, this is the referenced record, or null if it is missing from ``records``. For any other record, it
    is the record itself.
    """
    referenced_ids = (
        records.where("record_type = 'revisit'")
        .selectExpr("refers_to_id AS record_id")
        .distinct()
    )
    referenced_records = sparse_lookup_join(
        records.where("record_type != 'revisit'"), referenced_ids, ["record_id"], "semi"
    )
    originals = referenced_records.select(
        col("record_id").alias("original_id"), *map(quoted, columns)
    )
    joined, result_col = join_results(
        records, "refers_to_id", originals.dropDuplicates(["original_id"]), columns
    )
    original_expr = f"IF(record_type = 'revisit', {result_col}, struct({', '.join(map(quoted, columns))}))"
    return joined.withColumn("original", expr(original_expr)).drop(result_col)


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 1_000
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in a new or empty folder, and return one row per ``file``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    and the others as revisits of it. Smaller pages are always responses. A null id sorts first, null HTML is treated
    as empty, a null URL becomes ``about:blank``, and duplicate rows produce identical records. Each partition is
    written to one file with its own compression dictionary. File writes are atomic, and a retried task overwrites its
    own output.
    """
    uri = create_empty_folder(pages.sparkSession, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    captures = pages.selectExpr(
        "struct(page_id, url) AS page", "binary(coalesce(html, '')) AS payload"
    )
    captures = captures.withColumn("digest", expr("unhex(sha2(payload, 256))"))
    dedup_candidates = captures.where(f"length(payload) >= {min_revisit_bytes}")
    duplicate_digests = (
        dedup_candidates.groupBy("digest")
        .agg(*aliased_columns(response="max(page)", n="count(*)"))
        .where("n > 1")
        .drop("n")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), 64)
            for row in batch.slice(offset, 64).to_pylist()
        )
        file_uri = f"{uri}/part-{TaskContext.get().partitionId():05d}.warc.zst"
        if record_count := _write_file(
            file_uri, (_serialize_page_record(date, **row) for row in rows)
        ):
            yield pa.record_batch({"file": [file_uri], "records": [record_count]})

    captures_with_response = sparse_lookup_join(
        captures, duplicate_digests, ["digest"]
    ).drop("digest")
    return checkpoint(
        captures_with_response.mapInArrow(write_partition, "file string, records long")
    )


def _plan_splits(
    spark: SparkSession, path: str, task_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Compute the splits of all input files and distribute them evenly across partitions."""
    if task_bytes < 1:
        raise ValueError("task_bytes must be at least 1.")
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SPLIT_SCHEMA))

    def split_files(file_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_info in chain.from_iterable(
            file_batch.to_pylist() for file_batch in file_batches
        ):
            with open_input_file(file_info["uri"]) as file:
                file_splits = compute_splits(
                    file, file_info["length"], task_bytes, max_record_bytes
                )
                yield pa.RecordBatch.from_pylist(
                    [file_info | split._asdict() for split in file_splits], arrow_schema
                )

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    splits, metrics = checkpoint_with_metrics(
        files.selectExpr("_metadata.file_path AS uri", "length").mapInArrow(
            split_files, _SPLIT_SCHEMA
        ),
        count="greatest(count(*), 1)",
        bytes="coalesce(sum(end - start), 0)",
    )
    num_partitions = min(
        metrics["count"],
        max(get_target_parallelism(spark), 1 + metrics["bytes"] // task_bytes),
    )
    return splits.repartitionByRange(num_partitions, "uri", "start")


def _read_split_rows(
    uri: str, split: FileSplit, strict: bool, max_record_bytes: int
) -> Iterator[dict]:
    with open_input_file(uri) as file:
        for record in read_records(file, max_record_bytes, split):
            if strict and record.error:
                raise CorruptArchiveError(
                    f"{uri}, byte {record.offset}: {record.error}"
                )
            yield vars(record) | {
                "file": uri,
                "record_type": record.headers.get("warc-type"),
                "record_id": record.headers.get("warc-record-id"),
                "url": record.headers.get("warc-target-uri"),
                "refers_to_id": record.headers.get("warc-refers-to"),
            }


def _write_file(uri: str, records: Iterator[bytes]) -> int:
    training_records = list(_take_training_records(records))
    if not training_records:
        return 0
    dictionary = _train_dictionary(training_records)
    record_count = 0
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    with created(uri) as file:
        file.write(build_dictionary_frame(dictionary))
        for record in chain(training_records, records):
            file.write(compressor.compress(record))
            record_count += 1
    return record_count


def _take_training_records(records: Iterator[bytes]) -> Iterator[bytes]:
    """Yield the leading records to buffer for training the compression dictionary."""
    buffered_bytes = 0
    while buffered_bytes < _TRAINING_BUFFER_BYTES and (record := next(records, None)):
        buffered_bytes += len(record)
        yield record


def _train_dictionary(records: Sequence[bytes]) -> zstandard.ZstdCompressionDict:
    """Train a dictionary on record prefixes, where records are most similar. Repeat samples if there are too few."""
    samples = [record[:_SAMPLE_BYTES] for record in records] * math.ceil(
        _MIN_SAMPLES / len(records)
    )
    return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)


def _make_record_id(page: Mapping, digest: str) -> str:
    """Return a deterministic record id that is stable across tasks and retries."""
    name = f"{page['page_id']} {page['url']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: Mapping) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _serialize_page_record(
    date: str, page: dict, payload: bytes, response: dict | None
) -> bytes:
    digest = labeled_sha1_digest(payload)
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    if response in (None, page):
        return serialize_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(response, digest),
        "WARC-Refers-To-Target-URI": _target_uri(response),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(headers | revisit_headers, http_header)
