"""Streaming jobs over network packets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from fleetgauge.functions.times import DAY, HOUR, MINUTE, to_micros, time_bucket_index
from fleetgauge.operators.inventory import attached_macs, vm_attributes
from fleetgauge.operators.meters import cpu_samples
from fleetgauge.operators.skew import join_skewed, join_stream
from fleetgauge.security.content import forbidden_content
from fleetgauge.security.rules import FLOOD_RULE, attributable_syns, is_syn
from fleetgauge.sinks.append_log import AppendLog
from fleetgauge.sinks.merge_table import MergeTable
from fleetgauge.streaming.runtime import (
    LiveJob,
    count_within_partitions,
    deduplicate_with_watermark,
    foreach_batch_writer,
    is_on_time,
    untimely_rows_writer,
    with_watermark,
)
from fleetgauge.workspace import checkpoint

_IMPACT_WINDOW = 10 * MINUTE


def flood_alerts(packets: DataFrame, out_dir: str) -> LiveJob:
    """Maintain `flood_alerts`: source IPs above the SYN flood threshold, per sliding window.

    Windows slide by one second. The micro-batch that takes a window over the threshold emits an
    alert, and later SYNs update its count. These aligned windows can miss a burst that the batch
    rule's trailing window detects.
    """
    table = MergeTable(
        packets.sparkSession,
        f"{out_dir}/flood_alerts",
        "src_ip string, window_start timestamp, syn_count long",
        partition=time_bucket_index("window_start", DAY),
    )
    syns = attributable_syns(packets.filter(is_on_time())).select(
        "packet_id", "src_ip", "ts"
    )
    alerts = (
        deduplicate_with_watermark(syns)
        .groupBy("src_ip", window("ts", f"{FLOOD_RULE.seconds} seconds", "1 second"))
        .agg(count("*").alias("syn_count"))
        .filter(col("syn_count") > FLOOD_RULE.count)
        .select("src_ip", col("window.start").alias("window_start"), "syn_count")
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, updates_df, ["src_ip", "window_start"])

    writers = [
        foreach_batch_writer(alerts, out_dir, "flood_alerts", upsert_batch),
        untimely_rows_writer(packets, out_dir, "packets"),
    ]
    return LiveJob(packets.sparkSession, writers, table.read)


def content_alerts(
    packets: DataFrame, mac_to_rid: DataFrame, vm_info: DataFrame, out_dir: str
) -> LiveJob:
    """Append one row to `content_alerts` per packet, matched content rule and target VM.

    Packets whose destination MAC is not attached to a VM are logged with a null rid.
    """
    alert_log = AppendLog(
        packets.sparkSession,
        f"{out_dir}/content_alerts",
        "packet_id long, sid long, rid string, project string, src_ip string, "
        "ts timestamp, recorded_at timestamp",
        time_column="recorded_at",
    )
    columns = ["packet_id", "sid", "rid", "project", "src_ip", "ts"]
    vm_lookup = attached_macs(mac_to_rid, "dst_mac").join(
        vm_attributes(vm_info, "project"), "rid", "left"
    )

    def write_batch(matches: DataFrame, batch_id: int) -> None:
        enriched_df = join_skewed(matches.distinct(), vm_lookup, "dst_mac", "left")
        with checkpoint(enriched_df.select(*columns, "recorded_at")) as alerts:
            alert_log.append(batch_id, alerts.rows)

    writer = foreach_batch_writer(
        forbidden_content(packets), out_dir, "content_alerts", write_batch
    )
    return LiveJob(
        packets.sparkSession, [writer], lambda: alert_log.read().select(*columns)
    )


def syn_cpu_impact(
    packets: DataFrame,
    samples: DataFrame,
    mac_to_rid: DataFrame,
    out_dir: str,
    syns_above: int = 10,
) -> LiveJob:
    """Maintain `syn_cpu_impact`: mean CPU per VM in 10-minute windows with many inbound SYNs.

    Both streams are unioned and aggregated per VM and window. Unlike a stream-stream join, this
    buffers no rows and does not wait to determine that a window has no CPU sample. A window rarely
    has more than one sample, so each hour's windows are packed into one shuffle and state row.
    """
    table = MergeTable(
        packets.sparkSession,
        f"{out_dir}/syn_cpu_impact",
        "rid string, window_start timestamp, syn_count long, cpu_util double",
        partition=time_bucket_index("window_start", DAY),
    )
    syns = packets.filter(is_on_time() & is_syn()).select("packet_id", "dst_mac", "ts")
    mac_lookup = checkpoint(attached_macs(mac_to_rid, "dst_mac"))
    partial_counts = count_within_partitions(
        deduplicate_with_watermark(syns), "dst_mac", _IMPACT_WINDOW
    )
    vm_syn_counts = join_stream(partial_counts, mac_lookup, "dst_mac")
    cpu = with_watermark(cpu_samples(samples.filter(is_on_time()))).withColumn(
        "count", lit(0)
    )
    window_start = timestamp_micros(unix_micros("window.start") + col("offset"))
    impact = (
        vm_syn_counts.unionByName(
            cpu.withColumnRenamed("resource_id", "rid"), allowMissingColumns=True
        )
        .withColumn(
            "slot",
            pmod(time_bucket_index("ts", _IMPACT_WINDOW), HOUR // _IMPACT_WINDOW),
        )
        .groupBy("rid", window("ts", "1 hour"))
        .agg(
            array(*map(_window_impact_metrics, range(HOUR // _IMPACT_WINDOW))).alias(
                "slots"
            )
        )
        .select("rid", "window", inline("slots"))
        .filter(col("syn_count") > syns_above)
        .select("rid", window_start.alias("window_start"), "syn_count", "cpu_util")
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, updates_df, ["rid", "window_start"])

    writers = [
        foreach_batch_writer(impact, out_dir, "syn_cpu_impact", upsert_batch),
        untimely_rows_writer(packets, out_dir, "packets"),
        untimely_rows_writer(samples, out_dir, "samples"),
    ]
    return LiveJob(packets.sparkSession, writers, table.read)


def _window_impact_metrics(slot: int) -> Column:
    """Aggregate one window of an hour into a struct of its metrics and offset in microseconds."""
    in_window = col("slot") == slot
    return struct(
        lit(to_micros(slot * _IMPACT_WINDOW)).cast("long").alias("offset"),
        F.sum(when(in_window, col("count"))).alias("syn_count"),
        avg(when(in_window, col("cpu_util"))).alias("cpu_util"),
    )
