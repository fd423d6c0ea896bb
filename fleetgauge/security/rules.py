"""Built-in firewall rules and helpers for matching packets to inspection rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    equal_null,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from fleetgauge.functions.text import contains_ignore_case


@dataclass(frozen=True)
class RateRule:
    """A rule that triggers when a source sends more than `count` SYNs within `seconds`."""

    sid: int
    action: str
    message: str
    count: int
    seconds: int


@dataclass(frozen=True)
class ContentRule:
    """A rule that matches `text` in web traffic case-insensitively. `text` must be lowercase."""

    sid: int
    action: str
    message: str
    text: str


# Rules enforced by the web tier's firewall.
WEB_PORT = 80
FLOOD_RULE = RateRule(5000000, "drop", "possible SYN flood", count=10, seconds=2)
CONTENT_RULES = (
    ContentRule(5000001, "reject", "forbidden page requested", text="page_id=2"),
    ContentRule(5000002, "reject", "injection attempt", text="inject"),
)

# Packet fields that an inspection rule can filter on; null in a rule is a wildcard.
SCOPE_COLUMNS = ("protocol", "dst_port", "tcp_flags")

# Broadcast rule tables up to this size to avoid shuffling packets.
MAX_BROADCAST_RULE_BYTES = 8 * 2**20


def is_syn() -> Column:
    """Check whether a packet is a SYN that opens a TCP connection."""
    return (col("protocol") == "tcp") & (col("tcp_flags") == "S")


def is_web() -> Column:
    return (col("protocol") == "tcp") & (col("dst_port") == WEB_PORT)


def attributable_syns(packets: DataFrame) -> DataFrame:
    """Return SYN packets with a non-null source IP and timestamp."""
    return packets.filter(is_syn() & col("src_ip").isNotNull() & col("ts").isNotNull())


def forbidden_sids(text: Column) -> Column:
    """Return an array with the sids of the `CONTENT_RULES` that match `text`."""
    sid_arrays = [
        when(contains_ignore_case(text, rule.text), lit([rule.sid])).otherwise(array())
        for rule in CONTENT_RULES
    ]
    return concat(*sid_arrays).cast("array<long>")


class RuleTable:
    """A lookup table of inspection rules, keyed by the packet fields they filter on.

    Any of a rule's three `SCOPE_COLUMNS` can be a wildcard. Each packet is looked up once per
    wildcard mask present in the rules (at most eight), which makes the lookup an equi-join.
    """

    def __init__(self, rules: DataFrame) -> None:
        wildcard_mask = array(*map(isnull, SCOPE_COLUMNS)).alias("open_fields")
        size_bytes = F.sum(octet_length(to_json(struct("*")))).alias("size")
        mask_stats = rules.groupBy(wildcard_mask).agg(size_bytes).collect()
        can_broadcast = sum(row.size for row in mask_stats) <= MAX_BROADCAST_RULE_BYTES
        self._rules = broadcast(rules) if can_broadcast else rules
        self._in_use = [row.open_fields for row in mask_stats] or [
            [True] * len(SCOPE_COLUMNS)
        ]

    def join_applicable(self, packets: DataFrame) -> DataFrame:
        """Join each packet to the rules whose `SCOPE_COLUMNS` are null or match its values."""
        probe_columns = [f"probe_{column}" for column in SCOPE_COLUMNS]
        probe_keys = [
            struct(
                *(
                    when(lit(not is_wildcard), col(column)).alias(probe)
                    for column, probe, is_wildcard in zip(
                        SCOPE_COLUMNS, probe_columns, wildcard_mask
                    )
                )
            )
            for wildcard_mask in self._in_use
        ]
        probes = packets.select("*", inline(array_distinct(array(*probe_keys))))
        join_conditions = [
            equal_null(*pair) for pair in zip(probe_columns, SCOPE_COLUMNS)
        ]
        joined = probes.drop(*SCOPE_COLUMNS).join(self._rules, join_conditions)
        return joined.drop(*probe_columns, *SCOPE_COLUMNS)
