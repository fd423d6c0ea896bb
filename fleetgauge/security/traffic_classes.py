"""Normalize allow rules and packets to traffic classes and match them with a containment join.

A *traffic class* is a protocol, a port range and a source network, any of which can be a wildcard.
A packet's class has a single port and address, with wildcards for missing or malformed fields.
A rule matches a packet, or makes another rule redundant, if its class contains the other's class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from fleetgauge.functions.addresses import (
    IPV4_BITS,
    clear_low_bits,
    ipv4_to_int,
    is_cidr,
    network_address,
    prefix_length,
    prefix_network,
)
from fleetgauge.functions.numbers import bit_length, null_to_zero
from fleetgauge.operators.skew import join_skewed

HEADER_COLUMNS = ("src_ip", "protocol", "dst_port")
CLASS_COLUMNS = ("protocols", "first_port", "last_port", "network", "prefix_length")

# Wildcards use out-of-range sentinel values, so joins and comparisons need no null handling.
# Explicit protocol names are prefixed with '='.
_ANY_PROTOCOL = "*"
_PORT_INFINITY = 2**32
_ANY_SOURCE_LENGTH = -1

_HIGHEST_PORT = 65535
_ALL_PORT_BITS = -1


def rule_classes(allow_rules: DataFrame) -> DataFrame:
    """Return the rule_id, group_id and traffic class of each valid rule."""
    prefix = col("remote_ip_prefix")
    port_min = col("port_min")
    port_max = col("port_max")
    is_invalid = ~is_cidr(prefix) | (port_min > port_max)
    return (
        allow_rules.filter(~is_invalid.eqNullSafe(True))
        .withColumns(
            _class_columns(
                port_min, port_max, prefix_network(prefix), prefix_length(prefix)
            )
        )
        .select("rule_id", "group_id", *CLASS_COLUMNS)
    )


def with_packet_class(packets: DataFrame) -> DataFrame:
    """Add the traffic class columns derived from `HEADER_COLUMNS`."""
    port = col("dst_port")
    address = col("network")
    prefix_len = when(address.isNotNull(), IPV4_BITS)
    parsed = packets.withColumn("network", ipv4_to_int(col("src_ip")))
    return parsed.withColumns(_class_columns(port, port, address, prefix_len))


def allows_protocol(protocol: str) -> Column:
    return col("protocols").isin(_ANY_PROTOCOL, f"={protocol}")


def join_containing(df: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row to the first_rule_id of every rule class in its group that contains its class.

    If `how` is 'left', each unmatched lookup also produces a row with a null first_rule_id.

    Uses tuple space search (Srinivasan, Suri and Varghese, 1999). A group's rules have a bounded
    number of *masks*, which define how much of the protocol, port and address a rule specifies.
    For each mask, all rules that could contain a class share one join key, which avoids comparing
    a row with every rule in a large group.
    """
    mask_columns = _shape_columns()
    key_columns = _key_columns()
    join_keys = ["group_id", *mask_columns, *key_columns]
    rules_with_masks = rules.withColumns(mask_columns)
    port_columns = ("first_port", "last_port")
    rule_index = rules_with_masks.withColumns(key_columns).select(
        *join_keys,
        "first_rule_id",
        *(col(name).alias(f"rule_{name}") for name in port_columns),
    )
    probes = join_skewed(
        df,
        rules_with_masks.select("group_id", *mask_columns).distinct(),
        "group_id",
        how,
    )
    is_contained = (
        (col("rule_first_port") <= col("first_port"))
        & (col("rule_last_port") >= col("last_port"))
        & (col("fixed_address_bits") <= col("prefix_length"))
    )
    joined = join_skewed(
        probes.withColumns(key_columns), rule_index, join_keys, how
    ).select(
        *df.columns, when(is_contained, col("first_rule_id")).alias("first_rule_id")
    )
    return joined if how == "left" else joined.filter(col("first_rule_id").isNotNull())


def _class_columns(
    port_min: Column, port_max: Column, network: Column, prefix_len: Column
) -> dict[str, Column]:
    return {
        "protocols": coalesce(concat(lit("="), "protocol"), lit(_ANY_PROTOCOL)),
        "first_port": coalesce(port_min, lit(-_PORT_INFINITY)),
        "last_port": coalesce(port_max, lit(_PORT_INFINITY)),
        "network": null_to_zero(network),
        "prefix_length": coalesce(prefix_len, lit(_ANY_SOURCE_LENGTH)),
    }


def _shape_columns() -> dict[str, Column]:
    """Build a rule's mask columns: exact-protocol flag, prefix length and wildcard port bits."""
    differing_bits = col("first_port").bitwiseXOR(col("last_port"))
    wildcard_bits = when(
        differing_bits.between(0, _HIGHEST_PORT), bit_length(differing_bits)
    )
    return {
        "fixes_protocol": col("protocols") != _ANY_PROTOCOL,
        "fixed_address_bits": col("prefix_length"),
        "free_port_bits": wildcard_bits.otherwise(_ALL_PORT_BITS),
    }


def _key_columns() -> dict[str, Column]:
    """Build the join key columns by applying a rule mask to a traffic class."""
    wildcard_bits = col("free_port_bits")
    protocol = when(col("fixes_protocol"), col("protocols"))
    port_prefix = when(
        wildcard_bits != _ALL_PORT_BITS,
        clear_low_bits(col("first_port"), wildcard_bits),
    )
    return {
        "protocol_key": protocol.otherwise(_ANY_PROTOCOL),
        "address_key": network_address(col("network"), col("fixed_address_bits")),
        "port_key": port_prefix.otherwise(0),
    }
