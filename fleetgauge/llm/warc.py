"""Write and read web pages as WARC archives, with payload deduplication and corruption recovery."""

from __future__ import annotations

import logging
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetgauge.llm.files import create_output_folder, list_files, open_file, task_file
from fleetgauge.llm.tasks import Batches, split_batches_by_size, map_batches, save
from fleetgauge.llm.warc_format import Gap, SalvageScanner, digest, serialize_record
from fleetgauge.operators.skew import join_skewed

PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20

# Maps scan output columns to the WARC header fields they are read from.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "page_id": PAGE_ID_FIELD.lower(),
}
_SCAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fault": pa.string(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "payload": pa.binary(),
    }
)

_log = logging.getLogger(__name__)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 4,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row to a new or empty folder.

    Returns file and records for each archive. Each record is a gzip member, or uncompressed if
    `gzip_level` is None. Identical payloads of at least `min_revisit_bytes` are deduplicated: the
    page with the largest page_id becomes a response record, and the rest become revisits of it.

    A null html is written as an empty payload, a null url as about:blank, and a null page_id ranks
    lowest. Rows tied for the largest id are all written as responses with the same record id. Long
    pages are not truncated. Empty input produces no files, and other columns are ignored.
    """
    output_folder = create_output_folder(pages.sparkSession, folder)
    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    duplicates_df = (
        hashed_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_fn = partial(_write_partition, output_folder, date, gzip_level)
    with save(duplicates_df.drop("copies")) as responses:
        records_df = hashed_df.join(responses.rows, "content", "left")
        return save(map_batches(records_df, write_fn, "file string, records long")).rows


def scan_archives(
    spark: SparkSession,
    path: str,
    split_bytes: int = 2 << 30,
    max_record_bytes: int = 256 << 20,
) -> DataFrame:
    """Return one row per valid record or corrupt byte range in the archives at `path`.

    Every row has file, offset and length, and together the rows cover every byte. Corrupt ranges
    are logged and have the failed check in `fault`. Records have record_type, record_id, date, url,
    payload_digest, refers_to, page_id and payload. Records over `max_record_bytes` are reported as
    corrupt, so that an invalid length or a decompression bomb cannot exhaust a task's memory.

    Files larger than `split_bytes` are read by multiple tasks, each of which resynchronises on its
    first record as it would after corruption. This can mistake records embedded in a payload for
    top-level records, so the default leaves standard 1 GB archives unsplit.
    """
    split_offsets = sequence(lit(0), col("file_bytes") - 1, lit(split_bytes))
    files_df = list_files(spark, path, "*.{warc,warc.gz}").where(col("file_bytes") > 0)
    splits = save(files_df.select("file", explode(split_offsets).alias("start")))
    scan_df = map_batches(
        splits.rows.repartition(max(1, splits.count)),
        partial(_scan_splits, split_bytes, max_record_bytes),
        from_arrow_schema(_SCAN_SCHEMA).toDDL(),
    )
    return scan_df.withColumn("page_id", col("page_id").try_cast("long"))


def quarantined_gaps(scan_df: DataFrame) -> DataFrame:
    """Return file, offset, length and fault for each byte range that a scan could not recover."""
    return scan_df.where(isnotnull("fault")).select("file", "offset", "length", "fault")


def resolve_revisits(scan_df: DataFrame, **response_exprs: Column) -> DataFrame:
    """Return a scan's response and revisit records, with columns derived from the full payload.

    `response_exprs` are expressions over a scanned row. A revisit inherits their values from the
    response it references, and refers_to is set to that response's page_id. These columns are all
    null if the response is missing.
    """
    is_revisit = col("record_type") == "revisit"
    response_struct = struct(
        "page_id", *(expr.alias(name) for name, expr in response_exprs.items())
    )
    metadata_columns = ["page_id", "url", "date", "record_type", "payload_digest"]
    pages_df = scan_df.where(col("record_type").isin("response", "revisit"))
    pages_df = save(
        pages_df.select(
            *metadata_columns, "record_id", "refers_to", response_struct.alias("full")
        )
    ).rows
    responses_df = pages_df.where(~is_revisit)
    lookup_df = responses_df.select(
        col("record_id").alias("refers_to"), "full"
    ).distinct()
    revisits_df = join_skewed(
        pages_df.where(is_revisit).drop("full"), lookup_df, "refers_to", "left"
    )
    return responses_df.unionByName(revisits_df).select(
        *metadata_columns,
        when(is_revisit, col("full.page_id")).alias("refers_to"),
        *(col("full")[name].alias(name) for name in response_exprs),
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return page_id, url and html for each recoverable page in the archives at `path`."""
    html = make_valid_utf8(col("payload").cast("string"))
    return resolve_revisits(scan_archives(spark, path), html=html).select(
        "page_id", "url", "html"
    )


def _write_partition(
    folder: str, date: str, gzip_level: int | None, batches: Batches
) -> Batches:
    for first_batch in batches:
        record_count = 0
        with task_file(folder, ".warc" if gzip_level is None else ".warc.gz") as (
            uri,
            stream,
        ):
            for batch in split_batches_by_size(
                chain([first_batch], batches), _BATCH_BYTES, "payload"
            ):
                record_count += batch.num_rows
                for page in batch.to_pylist():
                    record = _serialize_page(page, date)
                    if gzip_level is not None:
                        record = zlib.compress(record, gzip_level, wbits=31)
                    stream.write(record)
        yield pa.record_batch({"file": [uri], "records": [record_count]})


def _serialize_page(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"page:{page_id}:{page['content'].hex()}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    page_id = page["page_id"]
    payload = page["payload"]
    is_revisit = page["response_id"] not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": digest(payload),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["response_id"]) if is_revisit else None,
        PAGE_ID_FIELD: None if page_id is None else str(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        fields, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )


def _scan_splits(split_bytes: int, max_record_bytes: int, batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for row in _scan_split(
            split["file"], split["start"], split_bytes, max_record_bytes
        ):
            rows.append(row)
            buffered_bytes += max(row["length"], len(row.get("payload", b"")))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def _scan_split(
    uri: str, start: int, split_bytes: int, max_record_bytes: int
) -> Iterator[dict]:
    with open_file(uri) as file:
        for entry in SalvageScanner(file, max_record_bytes).scan(
            start, start + split_bytes
        ):
            location = {"file": uri, "offset": entry.offset, "length": entry.length}
            if isinstance(entry, Gap):
                _log.warning("%s: quarantined at byte %d, %d bytes: %s", uri, *entry)
                yield {**location, "fault": entry.fault}
            else:
                header = {
                    column: entry.fields.get(name)
                    for column, name in _HEADER_COLUMNS.items()
                }
                yield {**location, **header, "payload": entry.payload}
