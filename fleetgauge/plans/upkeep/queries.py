"""Maintenance queries for archiving, upserts, inventory audits and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs import archiving, upserts
from fleetgauge.operators import inventory, quality
from fleetgauge.plans.defaults import output_folder
from fleetgauge.sources.archive import all_paths
from fleetgauge.sources.tables import read_inventory, read_table, read_tables
from fleetgauge.workspace import new_scratch_folder


def meter_archive_write(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Archive raw samples partitioned by meter and hour, and return a summary per partition."""
    samples = read_table(spark, data_dir, "samples")
    return archiving.archive_samples(samples, output_folder(spark, out_dir), delivery)


def meter_archive_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the hourly archive into daily files, deduplicating redelivered samples."""
    hourly_root = new_scratch_folder(spark).path
    archiving.store_samples(read_table(spark, data_dir, "samples"), hourly_root)
    return archiving.compact_samples(
        spark, all_paths(hourly_root), output_folder(spark, out_dir)
    )


def flow_archive_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Archive valid flow records by day and quarantine invalid ones with a rejection reason."""
    flows = read_table(spark, data_dir, "flows")
    return archiving.load_flows(flows, output_folder(spark, out_dir), delivery)


def cpu_hourly_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Upsert hourly CPU aggregates into a persisted table, one batch at a time."""
    root = f"{output_folder(spark, out_dir)}/cpu_hourly"
    return upserts.update_hourly_cpu(
        read_table(spark, data_dir, "samples"), root, as_of
    )


def link_history_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Upsert all observed MAC pairs into the link history table, one batch at a time."""
    root = f"{output_folder(spark, out_dir)}/link_history"
    return upserts.update_link_history(
        read_table(spark, data_dir, "flows"), root, as_of
    )


def inventory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup errors that drop VMs from the connection graph or duplicate their traffic."""
    return inventory.audit(read_inventory(spark, data_dir))


def sample_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, out-of-range, unknown and late values per meter and arrival hour."""
    return quality.sample_audit(*read_tables(spark, data_dir, "samples", "vm_info"))


def late_sample_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly CPU means that were initially misreported due to late-arriving samples."""
    return quality.late_sample_impact(read_table(spark, data_dir, "samples"))
