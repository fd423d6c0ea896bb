"""Queries for bandwidth between MAC addresses, VMs, hosts, projects and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetgauge.functions import addresses
from fleetgauge.functions.times import TimeWindow
from fleetgauge.jobs.connection_graphs import LOOKBACK
from fleetgauge.operators import inventory, links, traffic
from fleetgauge.plans.defaults import AS_OF, output_folder
from fleetgauge.sources.tables import read_table, read_tables


def mac_to_vm_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each MAC address to its graph vertex IDs."""
    return inventory.mac_ids(*read_tables(spark, data_dir, "mac_to_rid", "rid_to_id"))


def mac_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct MAC string in the flows to its integer value, or null if malformed."""
    macs = links.explode_endpoints(read_table(spark, data_dir, "flows"), "mac").select(
        "mac"
    )
    return (
        macs.dropna()
        .distinct()
        .withColumn("mac_number", addresses.mac_to_int(col("mac")))
    )


def flow_pair_avg(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Compute the mean bandwidth per MAC pair over the last two hours."""
    window = TimeWindow.ending(as_of, LOOKBACK)
    return links.pair_means(
        read_table(spark, data_dir, "flows").filter(window.covers())
    )


def resolve_endpoints(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF
) -> DataFrame:
    """Resolve both endpoint IDs for each MAC pair seen in the last two hours.

    Unknown devices use the integer value of their MAC address as their ID.
    """
    pairs = flow_pair_avg(spark, data_dir, as_of)
    return links.resolve_endpoints(pairs, mac_to_vm_id(spark, data_dir))


def vm_edges(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Build directed, weighted edges for the last two hours, including unknown devices."""
    return links.device_links(
        flow_pair_avg(spark, data_dir, as_of), mac_to_vm_id(spark, data_dir)
    )


def vm_neighbors(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Return each VM's neighbors over the last two hours, with bandwidth in each direction."""
    return links.neighbors(
        flow_pair_avg(spark, data_dir, as_of), mac_to_vm_id(spark, data_dir)
    )


def link_changes(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Find added, removed and retained VM links in the last two hours versus the previous two."""
    flows = read_table(spark, data_dir, "flows")
    window = TimeWindow.ending(as_of, LOOKBACK)
    return links.link_changes(flows, mac_to_vm_id(spark, data_dir), window)


def vm_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each VM's inbound and outbound bandwidth and peer counts, and its top peer."""
    return traffic.vm_totals(
        *read_tables(spark, data_dir, "flows", "mac_to_rid", "rid_to_id")
    )


def layered_connection_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build traffic matrices at the host, project and region levels."""
    return traffic.layered_graph(
        *read_tables(spark, data_dir, "flows", "mac_to_rid", "vm_info")
    )


def host_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of each host's failure on its VMs and their dependents on other hosts."""
    tables = read_tables(spark, data_dir, "flows", "mac_to_rid", "vm_info")
    return traffic.host_failure_impact(*tables)


def traffic_locality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic by locality: same VM, same host, same region or cross-region."""
    return traffic.locality_hourly(
        *read_tables(spark, data_dir, "flows", "mac_to_rid", "vm_info")
    )


def project_bandwidth_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's p95 and peak outbound bandwidth over five-minute buckets."""
    tables = read_tables(spark, data_dir, "flows", "mac_to_rid", "vm_info")
    return traffic.project_bandwidth_p95(*tables)


def flow_receiver_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flow record with the destination VM's most recent CPU sample."""
    tables = read_tables(spark, data_dir, "flows", "mac_to_rid", "samples")
    return traffic.with_receiver_cpu(*tables)
