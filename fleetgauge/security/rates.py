"""Detect per-source rate limit violations and SYN floods."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from fleetgauge.functions.times import MINUTE, time_bucket_index
from fleetgauge.operators.ordered import (
    trailing_sum_task_count,
    with_session_start,
    with_trailing_sums,
)
from fleetgauge.operators.skew import join_skewed, split_by_size
from fleetgauge.security.rules import (
    FLOOD_RULE,
    SCOPE_COLUMNS,
    RuleTable,
    attributable_syns,
)
from fleetgauge.workspace import checkpoint

_RULE_COLUMNS = ("sid", "rate_count", "rate_seconds", "rule_action")


def rate_alerts(packets: DataFrame, inspect_rules: DataFrame) -> DataFrame:
    """Return one alert per rate rule and packet that exceeds the rule's per-source limit.

    window_count is the number of the source's packets that match the rule in the `rate_seconds`
    window ending at this packet, with both bounds inclusive. Duplicate packets are counted once.
    """
    window_seconds = col("rate_seconds")
    limit = col("rate_count")
    rate_rules = inspect_rules.filter(limit.isNotNull() & (window_seconds > 0))
    rules = RuleTable(rate_rules.select(*_RULE_COLUMNS, *SCOPE_COLUMNS))
    valid_packets = packets.filter(col("src_ip").isNotNull() & col("ts").isNotNull())
    headers = valid_packets.select("packet_id", "src_ip", "ts", *SCOPE_COLUMNS)
    # A task holds each packet once for deduplication, plus once per applicable rule.
    tasks = trailing_sum_task_count(
        headers.select("ts").union(rules.join_applicable(headers).select("ts"))
    )

    def process_regular_keys(df: DataFrame) -> DataFrame:
        matches = rules.join_applicable(df.repartition(tasks, "src_ip").distinct())
        window_counts = with_trailing_sums(
            matches, ["src_ip", "sid"], window_seconds, window_count=lit(1)
        )
        return window_counts.filter(col("window_count") > limit)

    def process_skewed_keys(df: DataFrame) -> DataFrame:
        matches = rules.join_applicable(df.distinct())
        keys = ["src_ip", *_RULE_COLUMNS]
        return _filter_over_limit(
            matches, keys, window_seconds, limit, sliced=True, tasks=tasks
        )

    alerts = split_by_size(headers, "src_ip", process_regular_keys, process_skewed_keys)
    return alerts.select(
        "sid", "packet_id", "src_ip", "ts", "window_count", "rule_action"
    )


def flood_alerts(packets: DataFrame, *columns: str) -> DataFrame:
    """Return packet_id, src_ip, ts, `columns` and window_count for SYNs that trigger `FLOOD_RULE`.

    The rule's window is short enough that time bucketing already mitigates skew from a flood.
    """
    syns = (
        attributable_syns(packets)
        .select("packet_id", "src_ip", "ts", *columns)
        .distinct()
    )
    return _filter_over_limit(
        syns, ["src_ip"], lit(FLOOD_RULE.seconds), lit(FLOOD_RULE.count)
    )


def _filter_over_limit(
    packets: DataFrame,
    keys: Sequence[str],
    window_seconds: Column,
    limit: Column,
    sliced: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Return the packets whose trailing window count exceeds `limit`.

    Pre-aggregating by timestamp and joining back avoids skew even for a single-timestamp burst.
    """
    counts_by_ts = packets.groupBy(*keys, "ts").count()
    window_counts = with_trailing_sums(
        counts_by_ts, keys, window_seconds, sliced, tasks, window_count=col("count")
    )
    over_limit = window_counts.filter(col("window_count") > limit).drop("count")
    return join_skewed(packets, over_limit, [*keys, "ts"])


def flood_incidents(packets: DataFrame, max_gap: timedelta = MINUTE) -> DataFrame:
    """Sessionize each source's flood alerts into incidents, splitting on gaps over `max_gap`."""
    victim_stats = checkpoint(
        flood_alerts(packets, "dst_ip")
        .groupBy("src_ip", time_bucket_index("ts", max_gap).alias("slot"), "dst_ip")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("alert_count"),
            F.max("window_count").alias("peak_rate"),
        )
    ).rows
    intervals = victim_stats.groupBy("src_ip", "slot").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
    )
    sessions = with_session_start(intervals, ["src_ip"], max_gap).drop(
        "started_at", "ended_at"
    )
    return (
        join_skewed(victim_stats, sessions, ["src_ip", "slot"])
        .groupBy("src_ip", col("session_start").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("alert_count").alias("alert_count"),
            F.max("peak_rate").alias("peak_rate"),
            count_distinct("dst_ip").alias("victim_count"),
        )
    )
