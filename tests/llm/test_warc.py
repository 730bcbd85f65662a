"""Tests for WARC round trips, format compliance and recovery from corrupt records."""

import hashlib
import io
import random
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark import TaskContext

from spendlink.llm import queries, warc_format
from spendlink.llm.warc import read_warc, resolve_revisits, write_warc
from tests.helpers import (
    assert_df_equal,
    broadcast_threshold,
    create_df,
    collect_sorted,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_nulls_last, generate_words

PAGE_SCHEMA = "page_id long, url string, html string"
NOW = datetime(2025, 3, 7, tzinfo=UTC)
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2025-03-07",
    "WARC-Target-URI": "x:y",
}


def compress_frame(content: bytes, **options) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(content)


def make_record(block: bytes = b"block", **header_overrides) -> bytes:
    return warc_format.serialize_record(HEADERS | header_overrides, block)


def parse_archive(archive: bytes, limit: int = 2**24) -> list[bytes | str]:
    """Return each record's error or payload, asserting that the result is independent of split size."""
    records = list(warc_format.read_records(io.BytesIO(archive), limit))
    for split_size in (1, 300):
        splits = warc_format.compute_splits(
            io.BytesIO(archive), len(archive), split_size, limit
        )
        assert [
            record
            for split in splits
            for record in warc_format.read_records(io.BytesIO(archive), limit, split)
        ] == records
    return [record.error or record.payload for record in records]


def test_pages_round_trip_with_revisits_resolved(spark, as_if_large, tmp_path):
    rng = random.Random(1)
    long_body = " ".join(generate_words(rng, 300_000))
    at_limit = "é" * 500
    below_limit = "x" * 999
    bodies = [
        *EDGE_CASE_TEXTS,
        "WARC/1.1\r\n\r\n",
        long_body,
        long_body,
        *[at_limit] * 60,
        below_limit,
        below_limit,
        *generate_words(rng, 60),
    ]
    pages = [
        (n, rng.choice([None, "", f"http://h.test/{n} é\r\nWARC-Type: x"]), html)
        for n, html in enumerate(bodies)
    ]
    pages += [(None, None, at_limit), pages[20], pages[75]]
    output_dir = str(tmp_path / "two words %41")
    pages_df = (
        create_df(spark, PAGE_SCHEMA, pages)
        .selectExpr("*", "1 AS payload", "2 AS digest")
        .repartition(3)
    )
    assert sum(
        count for _, count in collect_sorted(write_warc(pages_df, output_dir, NOW))
    ) == len(pages)

    records = read_warc(spark, output_dir).selectExpr(
        "*", "bigint(headers['warc-page-id']) AS page_id"
    )
    resolved_df = resolve_revisits(records, ["page_id", "payload"])
    last_id_by_body = {
        html: n for n, html in enumerate(bodies) if html in (long_body, at_limit)
    }
    expected = [
        (
            n,
            "response" if last_id_by_body.get(html, n) == n else "revisit",
            last_id_by_body.get(html, n),
            (html or "").encode(),
        )
        for n, _, html in pages
    ]
    columns = "page_id", "record_type", "original.page_id AS holder", "original.payload"
    assert collect_sorted(resolved_df.selectExpr(*columns)) == sort_nulls_last(expected)


def test_file_has_dictionary_then_one_frame_per_record_after_task_retry(
    spark, tmp_path
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("first attempt failed by the test")

    pages = create_df(
        spark,
        PAGE_SCHEMA,
        [(n, f"http://h.test/{n}", f"<p>{n}</p>") for n in range(40)],
    ).coalesce(1)
    write_warc(pages.mapInArrow(fail_first_attempt, PAGE_SCHEMA), str(tmp_path), NOW)
    (file,) = tmp_path.glob("*.warc.zst")
    data = file.read_bytes()
    magic, size = struct.unpack("<II", data[:8])
    assert magic == 0x184D2A5D
    decoder = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    )
    byte_ranges = collect_sorted(read_warc(spark, str(file)), "offset", "length")
    assert (len(byte_ranges), byte_ranges[0][0], sum(byte_ranges[-1])) == (
        40,
        8 + size,
        len(data),
    )
    for n, (offset, length) in enumerate(byte_ranges):
        content = decoder.decompress(
            data[offset : offset + length], allow_extra_data=False
        )
        assert content.startswith(b"WARC/1.1\r\n") and content.endswith(
            b"<p>%d</p>\r\n\r\n" % n
        )
    assert all("ictionary" in error for error in parse_archive(data[8 + size :]))
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path), NOW)


@pytest.mark.parametrize(
    "sizes", [[0], [40, 0, 9], [2**21, *[50] * 99]], ids=["empty", "few", "large first"]
)
def test_writes_dictionary_even_with_few_training_records(spark, tmp_path, sizes):
    pages = create_df(
        spark, PAGE_SCHEMA, [(n, None, "a" * size) for n, size in enumerate(sizes)]
    )
    write_warc(pages.coalesce(1), str(tmp_path), NOW)
    (archive,) = (file.read_bytes() for file in tmp_path.glob("*.warc.zst"))
    assert struct.unpack_from("<I", archive) == (0x184D2A5D,)
    assert parse_archive(archive) == [b"a" * size for size in sizes]


def test_revisits_are_unchanged_above_broadcast_threshold(spark, data_dir):
    expected = queries.archived_pages(spark, str(data_dir / "sf0.01")).toArrow()
    with broadcast_threshold(spark, 300):
        assert_df_equal(
            queries.archived_pages(spark, str(data_dir / "sf0.01")), expected
        )


def test_large_file_is_split_across_tasks_at_record_boundaries(spark, tmp_path):
    rng, frames, payloads = random.Random(2), [], []
    # Concatenate two archives with separate dictionaries. Each payload is itself an incompressible archive.
    for word in (b"one", b"two"):
        dictionary = zstandard.train_dictionary(
            2_000, [make_record(word * n) for n in range(200)]
        )
        nested_archives = [
            compress_frame(make_record(rng.randbytes(150_000))) for _ in range(20)
        ]
        frames.append(warc_format.build_dictionary_frame(dictionary))
        frames += [
            compress_frame(make_record(payload), dict_data=dictionary)
            for payload in nested_archives
        ]
        payloads += nested_archives
    (tmp_path / "large.warc.zst").write_bytes(b"".join(frames))
    (tmp_path / "empty.warc.zst").touch()
    records = read_warc(spark, str(tmp_path), task_bytes=500_000)
    assert [
        payload for _, payload in collect_sorted(records, "offset", "payload")
    ] == payloads
    assert max(
        collect_sorted(
            records.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
            "count",
        )
    ) <= (8,)


def test_reads_third_party_archive_layouts():
    dictionary = zstandard.train_dictionary(
        2_000, [make_record(b"%d" % n) for n in range(200)]
    )
    dictionary_bytes = dictionary.as_bytes()
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    extra_headers = {
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(b"two").hexdigest(),
        "Note": "folded\r\n line",
    }
    frames = [
        warc_format.DICTIONARY_FRAME_MAGIC
        + struct.pack("<I", len(dictionary_bytes))
        + dictionary_bytes,
        compress_frame(make_record(b"one"), dict_data=dictionary),
        extension_frame,
        compress_frame(
            make_record(b"two", **extra_headers).replace(b"WARC/1.1", b"WARC/1.0"),
            write_content_size=False,
        ),
        zstandard.compress(make_record(bytes(500_000))),
    ]
    assert parse_archive(b"".join(frames)) == [b"one", b"two", bytes(500_000)]
    assert parse_archive(b"") == []


# Intentionally corrupted frames, each paired with a substring of the expected error message.
CORRUPTION_CASES = [
    (
        compress_frame(make_record().replace(b"Length: 5", b"Length: 4")),
        "Content-Length is 4",
    ),
    (
        compress_frame(make_record().replace(b"Length: 5", b"Length: 50")),
        "Content-Length is 50",
    ),
    (
        compress_frame(make_record().replace(b"Length: 5", b"Length: -5")),
        "malformed content-length",
    ),
    (compress_frame(make_record() + make_record()), "bytes follow the header"),
    (
        compress_frame(make_record().replace(b"\nblock", b"\nblack")),
        "warc-block-digest",
    ),
    (
        compress_frame(make_record(**{"WARC-Payload-Digest": "sha1:AAAA"})),
        "warc-payload-digest",
    ),
    (compress_frame(make_record(**{"WARC-Date": None})), "missing warc-date"),
    (compress_frame(make_record(**{"WARC-Date": "today"})), "malformed warc-date"),
    (
        compress_frame(make_record(**{"WARC-Target-URI": None})),
        "missing warc-target-uri",
    ),
    (compress_frame(make_record(**{"warc-type": "again"})), "repeated warc-type"),
    (compress_frame(make_record(**{"no name": "x"})), "malformed header line"),
    (compress_frame(make_record().replace(b"1.1", b"9.9", 1)), "unknown WARC version"),
    (compress_frame(make_record())[:-4] + bytes(4), "checksum"),
    (compress_frame(make_record(bytes(5_000))), "larger than"),
    (b"noise" * 30_000, "not a Zstandard frame"),
]


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    CORRUPTION_CASES,
    ids=[message for _, message in CORRUPTION_CASES],
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, complaint):
    first, error, last = parse_archive(
        compress_frame(make_record(b"one"))
        + damaged
        + compress_frame(make_record(b"two")),
        limit=4_000,
    )
    assert (first, last) == (b"one", b"two")
    assert complaint in error


def test_truncated_file_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    frame = compress_frame(make_record())
    assert all(
        len(parse_archive(frame + frame[:size])) == 2 for size in range(1, len(frame))
    )
    (tmp_path / "cut.warc.zst").write_bytes(frame + frame[:30])
    actual = collect_sorted(
        read_warc(spark, str(tmp_path), strict=False),
        "offset",
        "length",
        "payload",
        "error",
    )
    assert actual == [
        (0, len(frame), b"block", None),
        (len(frame), 30, None, "the file ends inside a frame"),
    ]
    with pytest.raises(Exception, match="ends inside a frame"):
        read_warc(spark, str(tmp_path)).collect()
