"""Streaming jobs over meter samples."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnull,
    lead,
    lit,
    struct,
    when,
    window,
)

from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    time_bucket_index,
)
from fleetgauge.operators.meters import cpu_samples
from fleetgauge.operators.ordered import with_session_start
from fleetgauge.sinks.append_log import AppendLog
from fleetgauge.sinks.merge_table import MergeTable
from fleetgauge.streaming.runtime import (
    LiveJob,
    foreach_batch_writer,
    is_on_time,
    side_output_writer,
    untimely_rows_writer,
    with_watermark,
)
from fleetgauge.workspace import checkpoint

# Sentinel partition for spans with a null resumed_at; it sorts after every day partition.
_NOT_RESUMED = 2**62


def sample_ingest(samples: DataFrame, out_dir: str) -> LiveJob:
    """Append new readings to `archive`; route rows with a null resource_id or ts to `quarantine`.

    Duplicate readings are dropped regardless of how late they are redelivered.
    """
    archive = AppendLog(
        samples.sparkSession,
        f"{out_dir}/archive",
        "resource_id string, counter_name string, ts timestamp, counter_volume double",
        time_column="ts",
        top_folders={"meter": col("counter_name")},
    )
    reason = when(col("resource_id").isNull(), "no_resource").when(
        isnull("ts"), "no_time"
    )
    valid_df = samples.filter(reason.isNull()).select(
        "resource_id", "counter_name", "ts", "counter_volume"
    )
    invalid_df = samples.withColumn("reason", reason).filter(reason.isNotNull())
    writers = [
        foreach_batch_writer(
            valid_df,
            out_dir,
            "archive",
            lambda batch_df, batch_id: archive.append(batch_id, batch_df),
        ),
        side_output_writer(invalid_df, out_dir, "quarantine"),
    ]
    return LiveJob(samples.sparkSession, writers, archive.read)


def cpu_hour_average(samples: DataFrame, out_dir: str) -> LiveJob:
    """Maintain `cpu_windows`: mean CPU per resource over 1-hour windows sliding every 10 minutes.

    A window is written on its first sample and upserted as more samples arrive.
    """
    table = MergeTable(
        samples.sparkSession,
        f"{out_dir}/cpu_windows",
        "resource_id string, window_start timestamp, sample_count long, cpu_util double",
        partition=time_bucket_index("window_start", HOUR),
    )
    windows = (
        with_watermark(cpu_samples(samples.filter(is_on_time())))
        .groupBy("resource_id", window("ts", "1 hour", "10 minutes"))
        .agg(count("*").alias("sample_count"), avg("cpu_util").alias("cpu_util"))
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, updates_df, ["resource_id", "window_start"])

    writers = [
        foreach_batch_writer(windows, out_dir, "cpu_windows", upsert_batch),
        untimely_rows_writer(samples, out_dir, "samples"),
    ]
    return LiveJob(samples.sparkSession, writers, table.read)


def latest_readings(samples: DataFrame, out_dir: str) -> LiveJob:
    """Maintain `latest_readings`: the latest reading for each resource and meter.

    Timestamp ties are broken by the largest value. A late row never overwrites a newer one.
    """
    series_keys = ["resource_id", "counter_name"]

    def get_latest_per_series(readings: DataFrame) -> DataFrame:
        reading = struct("ts", null_to_zero("counter_volume").alias("counter_volume"))
        return (
            readings.groupBy(*series_keys)
            .agg(F.max(reading).alias("last"))
            .select(*series_keys, "last.*")
        )

    table = MergeTable(
        samples.sparkSession,
        f"{out_dir}/latest_readings",
        "resource_id string, counter_name string, ts timestamp, counter_volume double",
        add_up=get_latest_per_series,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(batch_id, batch_df)

    readings = samples.dropna(subset=["resource_id", "ts"]).select(
        *series_keys, "ts", "counter_volume"
    )
    writer = foreach_batch_writer(readings, out_dir, "latest_readings", write_batch)
    return LiveJob(samples.sparkSession, [writer], table.read)


def silent_vms(
    samples: DataFrame, out_dir: str, max_gap: timedelta = 30 * MINUTE
) -> LiveJob:
    """Maintain `silences`: gaps longer than `max_gap` in each resource's CPU samples.

    An ongoing gap is measured against the latest sample of any resource and has a null resumed_at.
    The job stores each resource's continuous reporting sessions and derives the gap after each one,
    so an out-of-order sample can shorten, split or retract a gap.
    """
    spark = samples.sparkSession
    resumed_day = coalesce(time_bucket_index("resumed_at", DAY), lit(_NOT_RESUMED))
    sessions = MergeTable(
        spark,
        f"{out_dir}/reporting_stretches",
        "resource_id string, started_at timestamp, ended_at timestamp, resumed_at timestamp",
        partition=resumed_day,
    )
    silences = MergeTable(
        spark,
        f"{out_dir}/silences",
        "resource_id string, last_seen timestamp, resumed_at timestamp",
        partition=resumed_day,
    )

    def write_batch(heartbeats: DataFrame, batch_id: int) -> None:
        spans = heartbeats.groupBy(
            "resource_id", time_bucket_index("ts", max_gap).alias("slot")
        ).agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"))
        with checkpoint(
            spans.drop("slot"), first_day=F.min(time_bucket_index("started_at", DAY))
        ) as new_spans:
            if not new_spans.count:
                return
            # A gap that closed before the batch's first heartbeat cannot change.
            affected_partitions = range(
                new_spans.figures["first_day"], _NOT_RESUMED + 1
            )
            existing_spans = sessions.read(affected_partitions).drop("resumed_at")
            sessions.replace(
                batch_id,
                affected_partitions,
                _sessionize_spans(existing_spans.unionByName(new_spans.rows), max_gap),
            )
        silences.replace(
            batch_id,
            affected_partitions,
            _find_silent_periods(sessions.read(affected_partitions), max_gap),
        )

    writers = [
        foreach_batch_writer(
            cpu_samples(samples.filter(is_on_time())), out_dir, "silences", write_batch
        ),
        untimely_rows_writer(samples, out_dir, "samples"),
    ]
    return LiveJob(spark, writers, silences.read)


def _sessionize_spans(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    next_start = lead("started_at").over(
        Window.partitionBy("resource_id").orderBy("started_at")
    )
    return (
        with_session_start(spans, ["resource_id"], max_gap)
        .groupBy("resource_id", col("session_start").alias("started_at"))
        .agg(F.max("ended_at").alias("ended_at"))
        .withColumn("resumed_at", next_start)
    )


def _find_silent_periods(sessions: DataFrame, max_gap: timedelta) -> DataFrame:
    latest_heartbeat = sessions.agg(F.max("ended_at")).scalar()
    gap_end = coalesce("resumed_at", latest_heartbeat)
    gaps = sessions.filter(micros_between("ended_at", gap_end) > to_micros(max_gap))
    return gaps.select("resource_id", col("ended_at").alias("last_seen"), "resumed_at")
