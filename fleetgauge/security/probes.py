"""Connection pattern analysis: port scans, half-open connections and top talkers."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    when,
    xxhash64,
)

from fleetgauge.functions.times import (
    SECOND,
    hour_start,
    to_micros,
    micros_between,
    time_bucket_index,
)
from fleetgauge.operators.skew import join_skewed
from fleetgauge.security.rules import attributable_syns, is_syn

_CONNECTION = ("src_ip", "src_port", "dst_ip", "dst_port")
_ACKNOWLEDGING_FLAGS = ("A", "PA")

# For n rows and m tracked items, a frequent-items sketch's error is at most this factor * n / m.
_SKETCH_ERROR_FACTOR = 3.5


def port_scans(packets: DataFrame, min_targets: int = 20) -> DataFrame:
    """Find sources that scan at least `min_targets` ports per host or hosts per port in an hour."""
    group_keys = ["src_ip", "hour_start"]
    targets = (
        attributable_syns(packets)
        .dropna(subset=["dst_ip", "dst_port"])
        .select("src_ip", hour_start(), "dst_ip", "dst_port")
        .distinct()
    )
    target_counts = targets.groupingSets(
        [[*group_keys, "dst_ip"], [*group_keys, "dst_port"]],
        *group_keys,
        "dst_ip",
        "dst_port",
    ).count()
    ports_per_host = when(col("dst_port").isNull(), col("count"))
    hosts_per_port = when(col("dst_ip").isNull(), col("count"))
    return (
        target_counts.groupBy(*group_keys)
        .agg(
            F.max(ports_per_host).alias("max_ports"),
            F.max(hosts_per_port).alias("max_hosts"),
            F.sum(ports_per_host).alias("target_count"),
        )
        .filter(greatest("max_ports", "max_hosts") >= min_targets)
    )


def half_open_connections(
    packets: DataFrame, timeout: timedelta = 5 * SECOND
) -> DataFrame:
    """Count all SYNs and those with no ACK within `timeout`, per service and hour.

    Timestamps are grouped into buckets of length `timeout`. A handshake is complete if the last ACK
    in the SYN's bucket is at or after the SYN, or the first ACK in the next bucket is within the
    timeout. Each SYN therefore joins to at most one summary row, regardless of connection size.
    """
    tcp_packets = packets.filter(col("protocol") == "tcp").dropna(
        subset=[*_CONNECTION, "ts"]
    )
    bucket = time_bucket_index("ts", timeout)
    ack_times = (
        tcp_packets.filter(col("tcp_flags").isin(*_ACKNOWLEDGING_FLAGS))
        .select(
            *_CONNECTION,
            "ts",
            posexplode(array(bucket, bucket - 1)).alias("ahead", "slot"),
        )
        .groupBy(*_CONNECTION, "slot")
        .agg(
            F.max(when(col("ahead") == 0, col("ts"))).alias("last_in_slot"),
            F.min(when(col("ahead") == 1, col("ts"))).alias("first_in_next"),
        )
    )
    syns = (
        tcp_packets.filter(is_syn()).select("packet_id", *_CONNECTION, "ts").distinct()
    )
    is_completed = (col("last_in_slot") >= col("ts")) | (
        micros_between("ts", "first_in_next") <= to_micros(timeout)
    )
    service_keys = ["dst_ip", "dst_port"]
    return (
        join_skewed(
            syns.withColumn("slot", bucket), ack_times, [*_CONNECTION, "slot"], "left"
        )
        .groupBy(*service_keys, hour_start(), "src_ip")
        .agg(count("*").alias("opened"), count_if(is_completed).alias("completed"))
        .groupBy(*service_keys, "hour_start")
        .agg(
            F.sum("opened").alias("syn_count"),
            F.sum(col("opened") - col("completed")).alias("half_open_count"),
            count_if(col("opened") > col("completed")).alias("half_open_sources"),
        )
    )


def distinct_sources(packets: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Estimate the number of distinct sources per destination IP, hourly and overall.

    The log is read once: overall counts are computed by merging hourly HyperLogLog sketches. The
    standard error is 1.04 / sqrt(2 ** sketch_bits), and small counts are nearly exact.
    """
    hourly_sketches = (
        packets.dropna(subset=["src_ip", "dst_ip", "ts"]).groupBy(
            "dst_ip", hour_start()
        )
        # Hash first so that an empty src_ip is counted; the sketch ignores empty strings.
        .agg(hll_sketch_agg(xxhash64("src_ip"), sketch_bits).alias("sketch"))
    )
    grouped = hourly_sketches.groupingSets(
        [["dst_ip", "hour_start"], ["dst_ip"]], "dst_ip", "hour_start"
    )
    return grouped.agg(
        when(grouping("hour_start") == 1, "all").otherwise("hour").alias("scope"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("source_count"),
    ).select("scope", "dst_ip", "hour_start", "source_count")


def heavy_talkers(
    packets: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find sources with at least `min_share` of an hour's rows using a frequent-items sketch.

    The count error is at most `error` times the hourly total. There are no false negatives, and no
    source below `min_share` - 2 * `error` is returned. Shuffle size is independent of source
    cardinality, which IP spoofing can make as large as the row count.
    """
    max_sources = math.ceil(1 / (min_share - 2 * error))
    max_tracked = math.ceil(_SKETCH_ERROR_FACTOR / error)
    top_k = call_function(
        "approx_top_k", col("src_ip"), lit(max_sources), lit(max_tracked)
    )
    return (
        packets.dropna(subset=["src_ip", "ts"])
        .groupBy(hour_start())
        .agg(top_k.alias("leaders"), count("*").alias("hour_total"))
        .select(
            "hour_start",
            inline("leaders").alias("src_ip", "packet_count"),
            "hour_total",
        )
        .filter(col("packet_count") >= col("hour_total") * (min_share - error))
    )
