"""Streaming job registry and input table resolution.

A job declares its inputs as parameters named after tables. Log tables are read as streams.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import SparkSession

from fleetgauge.sources.schemas import LOG_TABLES, SCHEMAS
from fleetgauge.sources.tables import read_feed, read_table
from fleetgauge.streaming import flows, meters, packets
from fleetgauge.streaming.runtime import LiveJob

JobBuilder = Callable[..., LiveJob]

LIVE_JOBS: dict[str, JobBuilder] = {
    "sample_ingest": meters.sample_ingest,
    "cpu_hour_average": meters.cpu_hour_average,
    "latest_readings": meters.latest_readings,
    "silent_vms": meters.silent_vms,
    "vm_links": flows.vm_links,
    "link_sessions": flows.link_sessions,
    "flood_alerts": packets.flood_alerts,
    "content_alerts": packets.content_alerts,
    "syn_cpu_impact": packets.syn_cpu_impact,
}


def input_tables(builder: JobBuilder) -> list[str]:
    return [name for name in inspect.signature(builder).parameters if name in SCHEMAS]


def build_job(
    builder: JobBuilder,
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    feed_dir: str | None = None,
    max_batch_bytes: int | None = None,
) -> LiveJob:
    """Build a job from the tables in `data_dir`. If set, log tables stream from `feed_dir`."""
    inputs = {}
    for name in input_tables(builder):
        if name in LOG_TABLES:
            inputs[name] = read_feed(spark, feed_dir or data_dir, name, max_batch_bytes)
        else:
            inputs[name] = read_table(spark, data_dir, name)
    return builder(**inputs, out_dir=out_dir)
