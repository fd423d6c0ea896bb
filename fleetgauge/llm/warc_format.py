"""Serialize and parse WARC 1.1 (ISO 28500) records, with recovery from corrupt input."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_MAX_HEADER_BYTES = 1 << 20
_WINDOW_BYTES = 1 << 20
_FIRST_READ_BYTES = 1 << 12


class Record(NamedTuple):
    """A valid WARC record. If compressed, `offset` and `length` refer to its gzip member."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no valid record. `fault` is the first validation error in the range."""

    offset: int
    length: int
    fault: str


class _CorruptRecordError(Exception):
    pass


def digest(data: bytes, algorithm: str = "sha1") -> str:
    """Return the digest of `data` in WARC format: `<algorithm>:<uppercase base32>`."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, data).digest()).decode()}"


def serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and adding the block's length and digest."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in all_fields.items()
        if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


class SalvageScanner:
    """Reads a file of uncompressed records or gzip members, skipping corrupt data.

    After a validation error, it resynchronizes by searching from the next byte for a valid gzip
    member or record. Only one read buffer and one record or member are held in memory.
    """

    def __init__(self, file: pa.NativeFile, max_record_bytes: int) -> None:
        self._file = file
        self._size = file.size()
        self._limit = max_record_bytes
        self._window, self._window_start = b"", 0

    def scan(self, start: int, stop: int) -> Iterator[Record | Gap]:
        """Yield the records that start in a byte range, and any gap after each one in full.

        A gap at the start of the file belongs to the range starting at offset 0, so a file's
        ranges together cover every byte exactly once.
        """
        position = start
        last_valid_end = None if start else 0
        first_error = None
        while position < (
            end := min(stop, self._size) if last_valid_end is None else self._size
        ):
            try:
                records = self._records_at(position)
            except _CorruptRecordError as exc:
                if last_valid_end is not None:
                    first_error = first_error or str(exc)
                position = self._next_start(position + 1, end)
                continue
            if first_error:
                yield Gap(last_valid_end, position - last_valid_end, first_error)
                first_error = None
            if position >= stop:
                return
            yield from records
            position = last_valid_end = position + records[0].length
        if first_error:
            yield Gap(last_valid_end, self._size - last_valid_end, first_error)

    def _records_at(self, offset: int) -> list[Record]:
        head = self._read(offset, _FIRST_READ_BYTES)
        if head.startswith(_GZIP_MAGIC):
            data, length = self._inflate(offset)
        else:
            head = (
                head if _BLANK_LINE in head else self._read(offset, _MAX_HEADER_BYTES)
            )
            length = _parse_header(head, 0)[2] + len(_BLANK_LINE)
            if length > self._limit:
                raise _CorruptRecordError("oversized record")
            data = self._read(offset, length)
        records, position = [], 0
        while position < len(data) or not records:
            fields, block_start, block_stop = _parse_header(data, position)
            position = block_stop + len(_BLANK_LINE)
            if data[block_stop:position] != _BLANK_LINE:
                raise _CorruptRecordError(
                    "truncated record" if position > len(data) else "wrong length"
                )
            payload = _extract_verified_payload(fields, data[block_start:block_stop])
            records.append(Record(offset, length, fields, payload))
        return records

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        decompressor = zlib.decompressobj(wbits=31)
        data = bytearray()
        position, chunk_size = offset, _FIRST_READ_BYTES
        while not decompressor.eof:
            compressed = self._read(position, chunk_size)
            if not compressed:
                raise _CorruptRecordError("truncated gzip member")
            try:
                data += decompressor.decompress(compressed, self._limit + 1 - len(data))
            except zlib.error:
                raise _CorruptRecordError("damaged gzip member") from None
            if len(data) > self._limit:
                raise _CorruptRecordError("oversized record")
            position = position + len(compressed)
            chunk_size = min(2 * chunk_size, _WINDOW_BYTES)
        return bytes(data), position - len(decompressor.unused_data) - offset

    def _next_start(self, position: int, stop: int) -> int:
        chunk_size = 1 << 16
        for offset in range(position, stop, chunk_size):
            if match := _RECORD_START.search(
                self._read(offset, chunk_size + _MAX_START_MARKER_BYTES)
            ):
                return offset + match.start()
        return stop

    def _read(self, offset: int, count: int) -> bytes:
        count = min(count, self._size - offset)
        skip = offset - self._window_start
        if skip < 0 or skip + count > len(self._window):
            read_size = min(max(count, _WINDOW_BYTES), self._size - offset)
            self._window, self._window_start, skip = (
                self._file.read_at(read_size, offset),
                offset,
                0,
            )
        return self._window[skip : skip + count]


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int, int]:
    """Return the header fields keyed by lowercase name, and the block's start and stop offsets."""
    version = _VERSION_LINE.match(data, start)
    if not version:
        raise _CorruptRecordError("no version line")
    end = data.find(_BLANK_LINE, start, start + _MAX_HEADER_BYTES)
    if end < 0:
        raise _CorruptRecordError("unterminated header")
    fields = {}
    header = data[version.end() : end].decode(errors="replace")
    for line in re.sub(r"\r\n[ \t]+", " ", header).split("\r\n"):
        name, colon, value = line.partition(":")
        name = name.lower()
        if not colon or (name in fields and name in _MANDATORY_FIELDS):
            raise _CorruptRecordError("malformed header")
        fields[name] = value.strip(" \t")
    if not all(name in fields for name in _MANDATORY_FIELDS):
        raise _CorruptRecordError("mandatory field missing")
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("wrong length")
    block_start = end + len(_BLANK_LINE)
    return fields, block_start, block_start + int(fields["content-length"])


def _extract_verified_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Verify the record's digest and return its block without any HTTP headers."""
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], block)
    elif "warc-payload-digest" in fields and fields["warc-type"] != "revisit":
        _check_digest(fields["warc-payload-digest"], payload)
    return payload


def _check_digest(expected: str, data: bytes) -> None:
    algorithm, _, value = expected.lower().partition(":")
    if algorithm in ("sha1", "sha256", "sha512", "md5"):
        matches_base32 = digest(data, algorithm).lower().rstrip(
            "="
        ) == expected.lower().rstrip("=")
        if not matches_base32 and hashlib.new(algorithm, data).hexdigest() != value:
            raise _CorruptRecordError("digest mismatch")
