"""Streaming jobs over network flow records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    time_bucket_index,
    time_bucket_start,
)
from fleetgauge.operators.inventory import mac_ids
from fleetgauge.operators.links import join_endpoints
from fleetgauge.operators.ordered import with_session_start
from fleetgauge.sinks.merge_table import MergeTable
from fleetgauge.streaming.runtime import (
    LiveJob,
    foreach_batch_writer,
    is_on_time,
    untimely_rows_writer,
)
from fleetgauge.workspace import checkpoint

_PAIR = ("src_mac", "dst_mac")


def vm_links(
    flows: DataFrame,
    mac_to_rid: DataFrame,
    rid_to_id: DataFrame,
    out_dir: str,
    window: timedelta = 2 * HOUR,
) -> LiveJob:
    """Maintain `vm_links`: the bandwidth between VM ids per tumbling window.

    A link's bandwidth is the sum of its MAC pairs' means, so the table stores a count and total
    per pair. Each micro-batch updates them incrementally, and late rows always update their window.
    """
    spark = flows.sparkSession
    link_keys = ["window_start", "src", "dst"]
    mac_lookup = checkpoint(mac_ids(mac_to_rid, rid_to_id)).rows

    def sum_partial_aggregates(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("reading_count", "total")]
        return df.groupBy(df.drop("reading_count", "total").columns).agg(*sums)

    table = MergeTable(
        spark,
        f"{out_dir}/vm_links",
        "window_start timestamp, src long, dst long, src_mac string, dst_mac string, "
        "reading_count long, total double",
        partition=time_bucket_index("window_start", window),
        add_up=sum_partial_aggregates,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_start = time_bucket_start("ts", window).alias("window_start")
        pair_totals = sum_partial_aggregates(
            _as_totals(batch_df).select(window_start, *_PAIR, "reading_count", "total")
        )
        links = join_endpoints(pair_totals, mac_lookup, "mac")
        table.add(
            batch_id, links.withColumnsRenamed({"src_id": "src", "dst_id": "dst"})
        )

    def read_links() -> DataFrame:
        return (
            _with_mean(table.read())
            .groupBy(link_keys)
            .agg(F.sum("bandwidth").alias("bandwidth"))
        )

    writer = foreach_batch_writer(
        flows.dropna(subset=[*_PAIR, "ts"]), out_dir, "vm_links", write_batch
    )
    return LiveJob(spark, [writer], read_links)


def link_sessions(
    flows: DataFrame, out_dir: str, max_gap: timedelta = 15 * MINUTE
) -> LiveJob:
    """Maintain `link_sessions`: sessions per MAC pair, with an inactivity timeout of `max_gap`.

    Spark's session windows would emit a session hours after it ends and sort a hot key in a single
    task. Instead, each micro-batch is pre-aggregated to one span per pair and time bucket, then
    merged with the stored sessions it could extend, so the table also includes open sessions.
    """
    table = MergeTable(
        flows.sparkSession,
        f"{out_dir}/link_sessions",
        "src_mac string, dst_mac string, "
        "started_at timestamp, ended_at timestamp, reading_count long, total double",
        partition=time_bucket_index("ended_at", HOUR),
    )

    def merge_spans(spans: DataFrame, group_col: str) -> DataFrame:
        merged = spans.groupBy(*_PAIR, group_col).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("reading_count").alias("reading_count"),
            F.sum("total").alias("total"),
        )
        return merged.drop(group_col)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        ts = col("ts")
        point_spans = _as_totals(batch_df).withColumns(
            {"started_at": ts, "ended_at": ts, "slot": time_bucket_index(ts, max_gap)}
        )
        spans = merge_spans(point_spans, "slot")
        with checkpoint(spans, first=unix_micros(F.min("started_at"))) as new_spans:
            if not new_spans.count:
                return
            first_hour = (new_spans.figures["first"] - to_micros(max_gap)) // to_micros(
                HOUR
            )
            affected_partitions = [
                hour for hour in table.partitions() if hour >= first_hour
            ]
            sessionized = with_session_start(
                table.read(affected_partitions).unionByName(new_spans.rows),
                _PAIR,
                max_gap,
            )
            table.replace(
                batch_id, affected_partitions, merge_spans(sessionized, "session_start")
            )

    readings = flows.filter(is_on_time()).dropna(subset=list(_PAIR))
    writers = [
        foreach_batch_writer(readings, out_dir, "link_sessions", write_batch),
        untimely_rows_writer(flows, out_dir, "flows"),
    ]
    return LiveJob(flows.sparkSession, writers, lambda: _with_mean(table.read()))


def _as_totals(flows: DataFrame) -> DataFrame:
    return flows.withColumns(
        {"reading_count": lit(1), "total": null_to_zero("bandwidth")}
    )


def _with_mean(totals: DataFrame) -> DataFrame:
    return totals.withColumn("bandwidth", col("total") / col("reading_count")).drop(
        "total"
    )
