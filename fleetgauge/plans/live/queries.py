"""Each plan replays stored logs through one streaming job and returns the job's final table.

Rerunning a plan with the same `out_dir` resumes it from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.streaming import flows, meters, packets
from fleetgauge.streaming.replay import replay_by_arrival, replay_in_place


def stream_sample_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the meter feed, deduplicate redelivered readings and append to an archive."""
    return replay_in_place(meters.sample_ingest, spark, data_dir, out_dir)


def stream_cpu_hour_avg(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each resource's mean CPU over a one-hour window that slides every ten minutes."""
    return replay_by_arrival(meters.cpu_hour_average, spark, data_dir, out_dir)


def stream_latest_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest reading for each resource and meter."""
    return replay_in_place(meters.latest_readings, spark, data_dir, out_dir)


def stream_silent_vms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect VMs that sent no CPU sample for over 30 minutes, and report when they resumed."""
    return replay_by_arrival(meters.silent_vms, spark, data_dir, out_dir)


def stream_vm_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute weighted VM links per two-hour window, updating them for late-arriving readings."""
    return replay_in_place(flows.vm_links, spark, data_dir, out_dir)


def stream_link_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each MAC pair's flows using a 15-minute inactivity gap."""
    return replay_by_arrival(flows.link_sessions, spark, data_dir, out_dir)


def stream_rate_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit alerts for sources that open more than ten connections in two seconds."""
    return replay_by_arrival(packets.flood_alerts, spark, data_dir, out_dir)


def stream_content_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit alerts for forbidden web content, enriched with the target VM and its project."""
    return replay_in_place(packets.content_alerts, spark, data_dir, out_dir)


def stream_syn_cpu_impact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each VM's CPU during ten-minute windows with many inbound connection attempts."""
    return replay_by_arrival(packets.syn_cpu_impact, spark, data_dir, out_dir)
