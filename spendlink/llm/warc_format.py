"""The ``.warc.zst`` file format: WARC 1.1 records (ISO 28500) in Zstandard frames (RFC 8878).

A file may start with a skippable frame that holds the compression dictionary. Each record is stored in its own frame.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from typing import BinaryIO, NamedTuple

import zstandard

# Frame magic numbers, in on-disk byte order.
DATA_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
SKIPPABLE_FRAME_MAGICS = {struct.pack("<I", 0x184D2A50 + n) for n in range(16)}

VERSIONS = (b"WARC/1.0", b"WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)

_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!#-'*+\-.0-9A-Z^-z|~]+):([^\r\n]*)")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_SCAN_BYTES = 2**16


class CorruptArchiveError(ValueError):
    """Raised when data does not conform to the archive format."""


@dataclass(frozen=True)
class WarcRecord:
    """The record at byte ``offset`` in a file, or the ``error`` that makes it unreadable."""

    offset: int
    length: int
    headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


class FileSplit(NamedTuple):
    """A frame-aligned byte range ``[start, end)`` and its dictionary frame's offset. ``end=None`` reads to EOF."""

    start: int = 0
    end: int | None = None
    dictionary_at: int | None = None


def labeled_sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(compressed)) + compressed


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its block's length and digest and omitting ``headers`` whose value is None."""
    fields = {
        **headers,
        "WARC-Block-Digest": labeled_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return VERSIONS[-1] + lines.encode() + _BLANK_LINE + block + _BLANK_LINE


def compute_splits(
    file: BinaryIO, file_size: int, split_bytes: int, max_record_bytes: int
) -> Iterator[FileSplit]:
    """Divide a file at frame boundaries into splits of about ``split_bytes``, without decompressing any records.

    Frames are scanned sequentially from the start, because searching for the magic number could match inside a
    payload that is itself an archive. For the same reason, splitting stops once corruption hides a frame boundary.
    """
    current_split = FileSplit()
    dictionary_offset = None
    with suppress(CorruptArchiveError, zstandard.ZstdError):
        while file_size - current_split.start > split_bytes:
            offset, magic = file.tell(), file.read(4)
            if magic == DATA_FRAME_MAGIC:
                if offset - current_split.start >= split_bytes:
                    yield current_split._replace(end=offset)
                    current_split = FileSplit(offset, None, dictionary_offset)
                _read_data_frame(file, max_record_bytes)
            elif magic == DICTIONARY_FRAME_MAGIC:
                _load_dictionary_decoder(file, max_record_bytes)
                dictionary_offset = offset
            elif magic in SKIPPABLE_FRAME_MAGICS:
                _read_skippable_frame(file, max_record_bytes)
            else:
                break
    yield current_split._replace(end=file_size)


def read_records(
    file: BinaryIO, max_record_bytes: int, split: FileSplit = FileSplit()
) -> Iterator[WarcRecord]:
    """Yield every record in a split of a seekable file, holding one frame in memory at a time.

    Corruption is reported in the affected record's ``error`` field, and reading resumes at the next frame.
    """
    decoder = zstandard.ZstdDecompressor()
    if split.dictionary_at is not None:
        file.seek(split.dictionary_at + len(DICTIONARY_FRAME_MAGIC))
        decoder = _load_dictionary_decoder(file, max_record_bytes)
    file.seek(split.start)
    while (split.end is None or file.tell() < split.end) and (magic := file.read(4)):
        offset = file.tell() - len(magic)
        try:
            if magic == DICTIONARY_FRAME_MAGIC:
                decoder = _load_dictionary_decoder(file, max_record_bytes)
                continue
            if magic in SKIPPABLE_FRAME_MAGICS:
                _read_skippable_frame(file, max_record_bytes)
                continue
            if magic != DATA_FRAME_MAGIC:
                raise CorruptArchiveError("not a Zstandard frame")
            content = _decompress_frame(
                decoder, _read_data_frame(file, max_record_bytes), max_record_bytes
            )
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            _seek_next_frame(file, offset + 1)
            yield WarcRecord(offset, file.tell() - offset, error=str(error))
            continue
        try:
            yield WarcRecord(offset, file.tell() - offset, *parse_record(content))
        except CorruptArchiveError as error:
            yield WarcRecord(offset, file.tell() - offset, error=str(error))


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse and validate exactly one record, returning its headers (keyed by lowercase name) and payload."""
    raw_headers, _, rest = content.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    length = int(headers["content-length"])
    block = rest[:length]
    if rest[length:] != _BLANK_LINE:
        raise CorruptArchiveError(
            f"Content-Length is {length}, but {len(rest)} bytes follow the header in this frame"
        )
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = re.split(rb"\r?\n\r?\n|\Z", block, maxsplit=1)[1] if is_http else block
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] != "revisit" and headers.keys().isdisjoint(
        ["warc-truncated", "warc-segment-number"]
    ):
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, _, lines = raw_headers.partition(b"\r\n")
    if version not in VERSIONS:
        raise CorruptArchiveError("unknown WARC version")
    headers: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", lines.decode(errors="replace")).split(
        "\r\n"
    ):
        if not (match := _FIELD_PATTERN.fullmatch(line)):
            raise CorruptArchiveError("malformed header line")
        name, value = match[1].lower(), match[2].strip(" \t")
        if name in headers and name in MANDATORY_FIELDS:
            raise CorruptArchiveError(f"repeated {name}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    target_fields = (
        ["warc-target-uri"] if headers.get("warc-type") in TYPES_WITH_TARGET else []
    )
    if missing := [
        name for name in (*MANDATORY_FIELDS, *target_fields) if not headers.get(name)
    ]:
        raise CorruptArchiveError(f"missing {', '.join(missing)}")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise CorruptArchiveError("malformed content-length")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise CorruptArchiveError("malformed warc-date")
    return headers


def _check_digest(headers: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise CorruptArchiveError(f"{name} does not match")


def _read_exactly(file: BinaryIO, size: int) -> bytes:
    data = file.read(size)
    if len(data) < size:
        raise CorruptArchiveError("the file ends inside a frame")
    return data


def _check_size(size: int, limit: int) -> int:
    if size > limit:
        raise CorruptArchiveError(f"a frame is larger than {limit} bytes")
    return size


def _read_skippable_frame(file: BinaryIO, limit: int) -> bytes:
    return _read_exactly(
        file, _check_size(int.from_bytes(_read_exactly(file, 4), "little"), limit)
    )


def _load_dictionary_decoder(file: BinaryIO, limit: int) -> zstandard.ZstdDecompressor:
    """Build a decoder from a frame's raw or compressed dictionary. The magic number must already have been read."""
    dictionary = _read_skippable_frame(file, limit)
    if dictionary.startswith(DATA_FRAME_MAGIC):
        dictionary = _decompress_frame(zstandard.ZstdDecompressor(), dictionary, limit)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_data_frame(file: BinaryIO, limit: int) -> bytes:
    """Return the frame whose magic number was just read. Frames have no length prefix, so read it block by block."""
    frame = bytearray(DATA_FRAME_MAGIC + _read_exactly(file, 1))
    frame += _read_exactly(file, zstandard.frame_header_size(bytes(frame)) - len(frame))
    is_last_block, has_checksum = False, frame[4] & 4
    while not is_last_block:
        frame += _read_exactly(file, 3)
        header = int.from_bytes(frame[-3:], "little")
        is_last_block = header & 1
        is_rle_block = header >> 1 & 3 == 1
        frame += _read_exactly(file, 1 if is_rle_block else header >> 3)
        _check_size(len(frame), limit)
    return bytes(frame + _read_exactly(file, 4 if has_checksum else 0))


def _decompress_frame(
    decoder: zstandard.ZstdDecompressor, frame: bytes, limit: int
) -> bytes:
    _check_size(zstandard.frame_content_size(frame), limit)
    return decoder.decompress(frame, max_output_size=limit)


def _seek_next_frame(file: BinaryIO, position: int) -> None:
    """Seek to the first data frame at or after ``position``, or to EOF if there is none."""
    while True:
        file.seek(position)
        chunk = file.read(_SCAN_BYTES)
        if (magic_offset := chunk.find(DATA_FRAME_MAGIC)) >= 0:
            file.seek(position + magic_offset)
        if magic_offset >= 0 or len(chunk) < _SCAN_BYTES:
            return
        position += _SCAN_BYTES - len(DATA_FRAME_MAGIC)
