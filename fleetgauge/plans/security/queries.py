"""Security queries for firewall verdicts, inspection rules, port scans and security groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs import packet_checks
from fleetgauge.plans.defaults import output_folder
from fleetgauge.security import content, policy, probes, rates
from fleetgauge.sources.tables import read_table, read_tables

_POLICY_TABLES = ("packets", "mac_to_rid", "vm_groups", "allow_rules")


def firewall_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the firewall verdict for each packet and write a log of the triggered rules."""
    packets = read_table(spark, data_dir, "packets")
    return packet_checks.run_firewall(packets, output_folder(spark, out_dir))


def rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packets that exceed a rate rule's per-source limit."""
    return rates.rate_alerts(*read_tables(spark, data_dir, "packets", "inspect_rules"))


def syn_flood_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SYN flood alerts into incidents per source."""
    return rates.flood_incidents(read_table(spark, data_dir, "packets"))


def payload_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packets whose payload matches a content rule."""
    return content.rule_matches(
        *read_tables(spark, data_dir, "packets", "inspect_rules")
    )


def content_rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each content rule's match count and its precision against analyst labels."""
    tables = read_tables(spark, data_dir, "packets", "inspect_rules", "packet_labels")
    return content.rule_precision(*tables)


def split_payload_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forbidden content in reassembled web connections, including cross-packet matches."""
    return content.reassembled_matches(read_table(spark, data_dir, "packets"))


def encoded_request_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forbidden content in percent-decoded HTTP request targets."""
    return content.encoded_requests(read_table(spark, data_dir, "packets"))


def port_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that scan many ports on one VM, or one port on many VMs, within an hour."""
    return probes.port_scans(read_table(spark, data_dir, "packets"))


def half_open_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete TCP handshakes per service and hour."""
    return probes.half_open_connections(read_table(spark, data_dir, "packets"))


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sources per destination IP, hourly and overall."""
    return probes.distinct_sources(read_table(spark, data_dir, "packets"))


def approx_heavy_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top sources for each hour with their estimated packet counts."""
    return probes.heavy_talkers(read_table(spark, data_dir, "packets"))


def policy_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find packets that match no allow rule in the destination VM's security groups."""
    tables = read_tables(spark, data_dir, *_POLICY_TABLES)
    return packet_checks.check_policy(*tables, output_folder(spark, out_dir))


def allow_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the packets matched by each allow rule to identify unused rules."""
    return policy.rule_usage(*read_tables(spark, data_dir, *_POLICY_TABLES))


def tightened_allow_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrow each used allow rule to the protocol, ports and sources of its observed traffic."""
    return policy.tightened_rules(*read_tables(spark, data_dir, *_POLICY_TABLES))


def redundant_allow_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find allow rules made redundant by another rule in the same security group."""
    return policy.redundant_rules(read_table(spark, data_dir, "allow_rules"))


def exposed_vms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find VMs whose SSH or database port is open to addresses outside the cloud network."""
    return policy.exposed_vms(
        *read_tables(spark, data_dir, "vm_groups", "allow_rules", "vm_info")
    )
