"""Builders for small test input tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fleetgauge.functions.times import as_utc
from fleetgauge.sources.schemas import SCHEMAS
from fleetgauge.sources.tables import table_path

MIDNIGHT = as_utc("2025-01-01 00:00:00")
MICROSECOND = timedelta(microseconds=1)


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    return MIDNIGHT + timedelta(minutes=minutes, seconds=seconds)


def sample(resource_id, volume, ts, meter="cpu_util", **overrides) -> dict:
    return {
        "resource_id": resource_id,
        "counter_name": meter,
        "counter_type": "cumulative" if meter.endswith("_bytes") else "gauge",
        "counter_volume": volume,
        "ts": ts,
        "recorded_at": ts or MIDNIGHT,
        **overrides,
    }


def vm(rid, project=None, **overrides) -> dict:
    return {"rid": rid, "project": project, **overrides}


def flow(src_mac, dst_mac, bandwidth=1.0, ts=MIDNIGHT, **overrides) -> dict:
    timestamps = {"ts": ts, "recorded_at": ts or MIDNIGHT}
    return {
        "src_mac": src_mac,
        "dst_mac": dst_mac,
        "bandwidth": bandwidth,
        **timestamps,
        **overrides,
    }


def packet(packet_id, ts=MIDNIGHT, **overrides) -> dict:
    """Build a packet row that defaults to a TCP SYN sent to a web server."""
    return {
        "packet_id": packet_id,
        "src_ip": "192.0.2.1",
        "src_port": 40000,
        "dst_ip": "10.0.0.1",
        "dst_port": 80,
        "dst_mac": "m1",
        "protocol": "tcp",
        "tcp_flags": "PA" if "payload" in overrides else "S",
        "tcp_seq": 0,
        "ts": ts,
        "recorded_at": ts or MIDNIGHT,
        **overrides,
    }


def arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every input table to `data_dir`; tables that are not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), table_path(str(data_dir), name)
        )
    return str(data_dir)


def append_log_file(data_dir: Path, name: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to a log table, simulating a collector."""
    log_dir = Path(table_path(str(data_dir), name))
    log_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows), log_dir / f"{len(list(log_dir.iterdir()))}.parquet"
    )
