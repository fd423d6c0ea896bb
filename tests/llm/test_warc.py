"""Tests for WARC archives, using synthetic pages and deliberately corrupted records."""

from __future__ import annotations

import gzip
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from fleetgauge.llm import warc
from fleetgauge.llm.warc_format import Gap, Record, SalvageScanner, serialize_record
from tests.llm.corpora import collect_multiset, frame, prose

COLUMNS = {"page_id": "int64", "url": "string", "html": "string"}


def encode_record(
    record_id: int, compressed: bool, block: bytes | None = None
) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": str(record_id),
        "WARC-Date": "2025",
    }
    record = serialize_record(
        fields, block or prose(random.Random(record_id), 40).encode()
    )
    return gzip.compress(record, mtime=0) if compressed else record


def scan(
    data: bytes, split_bytes: int | None = None, max_record_bytes: int = 1 << 20
) -> list[Record | Gap]:
    split_bytes, scanner = split_bytes or len(data), SalvageScanner(
        pa.BufferReader(data), max_record_bytes
    )
    return [
        item
        for offset in range(0, len(data), split_bytes)
        for item in scanner.scan(offset, offset + split_bytes)
    ]


def record_ids(items) -> list[int]:
    return [
        int(item.fields["warc-record-id"]) for item in items if isinstance(item, Record)
    ]


@pytest.mark.parametrize("gzip_level", [4, None])
def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, gzip_level):
    rows = [
        (1, "http://a.test/", "<p>é</p>"),
        (7, "http://b.test/", "<p>é</p>"),
        (7, "http://b.test/", "<p>é</p>"),
        (None, "http://c.test/", "<p>é</p>"),
        (2, None, None),
        (3, "http://d.test/\r\nWARC-Type: x", ""),
        (4, "http://e.test/", "\r\n\r\nWARC/1.1\r\n" + "long " * 500_000),
    ]
    archive_dir = str(tmp_path / "the archive 100%")
    warc.write_archives(
        frame(spark, COLUMNS, rows, ["payload"]), archive_dir, gzip_level=gzip_level
    )
    scanned = warc.scan_archives(spark, archive_dir)
    assert warc.quarantined_gaps(scanned).count() == 0
    records = warc.resolve_revisits(scanned, size=length("payload"))
    assert collect_multiset(records, "page_id", "record_type", "refers_to", "size") == {
        (1, "revisit", 7, 9): 1,
        (7, "response", None, 9): 2,
        (None, "revisit", 7, 9): 1,
        (2, "revisit", 3, 0): 1,
        (3, "response", None, 0): 1,
        (4, "response", None, 2_500_014): 1,
    }
    pages = collect_multiset(warc.read_pages(spark, archive_dir), "page_id", "html")
    assert pages == Counter((page_id, html or "") for page_id, _, html in rows)


def test_write_respects_min_revisit_bytes_and_rejects_existing_output(spark, tmp_path):
    pages = frame(
        spark,
        COLUMNS,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    warc.write_archives(pages, str(tmp_path), min_revisit_bytes=3)
    revisits = warc.scan_archives(spark, str(tmp_path)).filter(
        "record_type = 'revisit'"
    )
    assert collect_multiset(revisits, "page_id") == {(3,): 1}
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(tmp_path))


def test_empty_input_produces_no_pages(spark, tmp_path):
    assert warc.write_archives(frame(spark, COLUMNS, []), str(tmp_path)).count() == 0
    assert warc.read_pages(spark, str(tmp_path)).count() == 0


def test_quarantined_gaps_report_offset_and_length(spark, tmp_path):
    first = encode_record(0, True)
    truncated = encode_record(1, True)[:90]
    last = encode_record(2, True)
    (tmp_path / "a.warc.gz").write_bytes(b"junk" + first + truncated + last)
    (tmp_path / "empty.warc").touch()
    scanned = warc.scan_archives(spark, str(tmp_path), split_bytes=150)
    gaps = collect_multiset(warc.quarantined_gaps(scanned), "offset", "length")
    assert gaps == {(0, 4): 1, (4 + len(first), 90): 1}
    assert collect_multiset(scanned.filter("fault IS NULL"), "record_id") == {
        ("0",): 1,
        ("2",): 1,
    }


@pytest.mark.parametrize(
    ("damage", "fault"),
    [
        (lambda r: r[:-10] + b"X" + r[-9:], "digest mismatch"),
        (
            lambda r: r.replace(b"Content-Length: ", b"Content-Length: 9"),
            "truncated record",
        ),
        (
            lambda r: r.replace(b"Content-Length: ", b"Content-Length: -"),
            "wrong length",
        ),
        (
            lambda r: r.replace(b"Content-Length: ", b"Content-Length: 99999"),
            "oversized record",
        ),
        (lambda r: r.replace(b"WARC-Date", b"Other"), "mandatory field missing"),
        (lambda r: r[:25], "malformed header"),
        (lambda r: r[1:], "no version line"),
        (lambda r: gzip.compress(bytes(2 << 20)), "oversized record"),
    ],
)
def test_scanner_reports_fault_and_recovers_subsequent_records(damage, fault):
    first = encode_record(0, False)
    corrupted = damage(encode_record(1, False))
    scanned = scan(first + corrupted + encode_record(2, False))
    assert record_ids(scanned) == [0, 2]
    assert scanned[1] == Gap(len(first), len(corrupted), fault)


def test_scanner_ignores_nested_records_and_reads_multi_record_gzip_members():
    assert record_ids(scan(encode_record(1, False, encode_record(2, False)))) == [1]
    assert record_ids(
        scan(gzip.compress(encode_record(1, False) + encode_record(2, False)))
    ) == [1, 2]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.booleans(),
    st.lists(st.floats(0.02, 0.9) | st.none(), min_size=1),
    st.integers(40, 3000),
)
def test_scanner_recovers_all_intact_records_and_covers_every_byte(
    compressed, cutoffs, split_bytes
):
    records = [
        encode_record(record_id, compressed) for record_id in range(len(cutoffs))
    ]
    data = b"".join(
        r if cutoff is None else r[: int(cutoff * len(r))]
        for r, cutoff in zip(records, cutoffs)
    )
    scanned = scan(data, split_bytes)
    assert record_ids(scanned) == [
        record_id for record_id, cutoff in enumerate(cutoffs) if cutoff is None
    ]
    assert [0, *(item.offset + item.length for item in scanned)] == [
        *(i.offset for i in scanned),
        len(data),
    ]
