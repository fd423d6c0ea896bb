"""Evaluate security group allow rules against inbound traffic."""

from __future__ import annotations

from collections.abc import Sequence
from ipaddress import IPv4Network

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    explode,
    least,
    lit,
    nullif,
    struct,
    when,
)

from fleetgauge.functions.addresses import (
    IPV4_BITS,
    enclosing_prefix,
    is_cidr,
    network_address,
)
from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.operators.inventory import attached_macs, vm_attributes
from fleetgauge.operators.skew import join_skewed
from fleetgauge.security.traffic_classes import (
    CLASS_COLUMNS,
    HEADER_COLUMNS,
    allows_protocol,
    join_containing,
    rule_classes,
    with_packet_class,
)
from fleetgauge.workspace import checkpoint

CLOUD_NETWORK = IPv4Network("10.0.0.0/8")

# SSH and MySQL.
SENSITIVE_PORTS = (22, 3306)

_RULE_KEY = ("group_id", *CLASS_COLUMNS)


def malformed_rules(allow_rules: DataFrame) -> DataFrame:
    """Return rules with an invalid CIDR prefix. These rules match no traffic."""
    return allow_rules.filter(~is_cidr(col("remote_ip_prefix")))


def violations(
    packets: DataFrame,
    mac_to_rid: DataFrame,
    vm_groups: DataFrame,
    allow_rules: DataFrame,
) -> DataFrame:
    """Return one row per packet and destination VM where no rule in the VM's groups matches.

    Each distinct (dst_mac, header) pair is evaluated once, and only denied pairs are joined back.
    """
    packet_headers = packets.select(
        "packet_id", "ts", "dst_mac", struct(*HEADER_COLUMNS).alias("header")
    )
    distinct_headers = (
        packet_headers.select("dst_mac", "header").distinct().select("*", "header.*")
    )
    vm_macs = attached_macs(mac_to_rid, "dst_mac")
    vm_traffic = join_skewed(with_packet_class(distinct_headers), vm_macs, "dst_mac")
    group_traffic = join_skewed(vm_traffic, vm_groups.distinct(), "rid", "left")
    denied_headers = (
        join_containing(group_traffic, _distinct_rules(allow_rules), "left")
        .groupBy("dst_mac", "header", "rid")
        .agg(count("first_rule_id").alias("covering_rules"))
        .filter(col("covering_rules") == 0)
    )
    denied_packets = join_skewed(
        packet_headers, checkpoint(denied_headers).rows, ["dst_mac", "header"]
    )
    return denied_packets.select("packet_id", "rid", "header.*", "ts").distinct()


def rule_usage(
    packets: DataFrame,
    mac_to_rid: DataFrame,
    vm_groups: DataFrame,
    allow_rules: DataFrame,
) -> DataFrame:
    """Count distinct matching packets to each rule's VMs and report the latest match time."""
    usage = _aggregate_by_rule(
        packets,
        mac_to_rid,
        vm_groups,
        allow_rules,
        packet_count=F.sum("packet_count"),
        last_used=F.max("last_used"),
    )
    return allow_rules.join(usage.drop(*_RULE_KEY), "rule_id", "left").select(
        "rule_id",
        "group_id",
        null_to_zero("packet_count").alias("packet_count"),
        "last_used",
    )


def tightened_rules(
    packets: DataFrame,
    mac_to_rid: DataFrame,
    vm_groups: DataFrame,
    allow_rules: DataFrame,
) -> DataFrame:
    """Narrow each used rule as far as possible while still matching the same logged packets.

    The result has the allow_rules columns plus packet_count. A field stays null (a wildcard) if any
    matched packet lacks it. The protocol also stays null if the packets use different protocols.
    """

    def null_if_any_missing(column: Column, agg_expr: Column) -> Column:
        return when(bool_and(column.isNotNull()), agg_expr)

    protocol = col("protocol")
    port = col("dst_port")
    address = when(col("prefix_length") == IPV4_BITS, col("network"))
    aggregations = {
        "protocol": when(F.min("protocols") == F.max("protocols"), F.min(protocol)),
        "port_min": null_if_any_missing(port, F.min(port)),
        "port_max": null_if_any_missing(port, F.max(port)),
        "remote_ip_prefix": null_if_any_missing(
            address, enclosing_prefix(F.min(address), F.max(address))
        ),
        "packet_count": F.sum("packet_count"),
    }
    used_rules = _aggregate_by_rule(
        packets, mac_to_rid, vm_groups, allow_rules, **aggregations
    )
    return used_rules.select("rule_id", "group_id", *aggregations)


def redundant_rules(allow_rules: DataFrame) -> DataFrame:
    """Return rules that can be deleted together, each with the smallest rule_id that replaces it.

    A rule is redundant if its group has a broader rule, or an equivalent one with a smaller ID.
    """
    rules = _distinct_rules(allow_rules)
    replacements = (
        join_containing(rules.withColumnRenamed("first_rule_id", "first_equal"), rules)
        .groupBy(*_RULE_KEY, "first_equal")
        .agg(F.min(nullif("first_rule_id", "first_equal")).alias("first_wider"))
    )
    replaced_by = least("first_wider", nullif("first_equal", "rule_id"))
    return (
        join_skewed(rule_classes(allow_rules), replacements, _RULE_KEY)
        .select("rule_id", "group_id", replaced_by.alias("replaced_by"))
        .filter(col("replaced_by").isNotNull())
    )


def exposed_vms(
    vm_groups: DataFrame,
    allow_rules: DataFrame,
    vm_info: DataFrame,
    ports: Sequence[int] = SENSITIVE_PORTS,
    trusted_cidr: IPv4Network = CLOUD_NETWORK,
) -> DataFrame:
    """Find VMs with any of the TCP `ports` open to an address outside `trusted_cidr`."""
    is_trusted_source = (col("prefix_length") >= trusted_cidr.prefixlen) & (
        network_address(col("network"), lit(trusted_cidr.prefixlen))
        == int(trusted_cidr.network_address)
    )
    exposed_ports = (
        rule_classes(allow_rules)
        .filter(allows_protocol("tcp") & ~is_trusted_source)
        .withColumn("port", explode(lit(list(ports))))
        .filter(col("port").between(col("first_port"), col("last_port")))
        .groupBy("group_id", "port")
        .agg(
            count("*").alias("rule_count"),
            bool_or(col("prefix_length") <= 0).alias("open_to_all"),
        )
    )
    return (
        join_skewed(vm_groups.distinct(), exposed_ports, "group_id")
        .groupBy("rid", "port")
        .agg(
            F.sum("rule_count").alias("rule_count"),
            bool_or("open_to_all").alias("open_to_all"),
        )
        .join(vm_attributes(vm_info, "project"), "rid", "left")
    )


def _aggregate_by_rule(
    packets: DataFrame,
    mac_to_rid: DataFrame,
    vm_groups: DataFrame,
    allow_rules: DataFrame,
    **aggregations: Column,
) -> DataFrame:
    """Aggregate the packets matched by each rule, omitting rules with no matches.

    `aggregations` run over one row per destination MAC and header, which has the traffic class,
    packet_count and last_used columns.
    """
    header_stats = (
        packets.select("packet_id", "dst_mac", *HEADER_COLUMNS, "ts")
        .distinct()
        .groupBy("dst_mac", *HEADER_COLUMNS)
        .agg(count("*").alias("packet_count"), F.max("ts").alias("last_used"))
    )
    mac_groups = attached_macs(mac_to_rid, "dst_mac").join(vm_groups.distinct(), "rid")
    group_traffic = join_skewed(
        with_packet_class(header_stats),
        mac_groups.select("dst_mac", "group_id").distinct(),
        "dst_mac",
    )
    rules = _distinct_rules(allow_rules)
    class_stats = (
        join_containing(group_traffic, rules)
        .groupBy("first_rule_id")
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
        .join(rules, "first_rule_id")
    )
    return join_skewed(rule_classes(allow_rules), class_stats, _RULE_KEY)


def _distinct_rules(allow_rules: DataFrame) -> DataFrame:
    """Deduplicate rules by group and traffic class, keeping the smallest ID as first_rule_id.

    The result is checkpointed to avoid parsing the rules again.
    """
    first_rule_id = F.min("rule_id").alias("first_rule_id")
    return checkpoint(
        rule_classes(allow_rules).groupBy(*_RULE_KEY).agg(first_rule_id)
    ).rows
