"""Load and compact the meter archive. Each job returns metrics computed from the stored data.

A load overwrites the partitions that its rows belong to, so reruns are idempotent. It is rejected
if that would remove a stored row. An incremental load of new or late rows needs a `delivery` name:
its rows are then written to a subpartition of that name, alongside those from earlier loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, make_date, when

from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.functions.times import hour_start, utc_date
from fleetgauge.operators.quality import flow_status
from fleetgauge.operators.repeats import count_duplicates, merge_duplicates
from fleetgauge.sinks.datasets import (
    day_partitions,
    extend_partitions,
    hour_partitions,
    overwrite_partitions,
)
from fleetgauge.sources.archive import FLOW_METER, Paths, read_all_meters
from fleetgauge.storage import Storage, literal
from fleetgauge.workspace import checkpoint

# With this sort order a file stores each resource id once, regardless of fleet size.
_SAMPLE_SORT_COLUMNS = ("resource_id", "ts")


def store_samples(samples: DataFrame, root: str, delivery: str | None = None) -> None:
    """Write samples with a non-null timestamp, unchanged, partitioned by meter and UTC hour."""
    partitions = {
        "meter": col("counter_name"),
        **hour_partitions(),
        **_delivery_partition(delivery),
    }
    extend_partitions(
        samples.filter(col("ts").isNotNull()),
        root,
        partitions,
        order=_SAMPLE_SORT_COLUMNS,
    )


def store_flows(flows: DataFrame, root: str, delivery: str | None = None) -> None:
    """Like `store_samples`, but for flow readings, which are archived as a separate meter."""
    partitions = {
        "meter": lit(FLOW_METER),
        **hour_partitions(),
        **_delivery_partition(delivery),
    }
    extend_partitions(flows.filter(col("ts").isNotNull()), root, partitions)


def archive_samples(
    samples: DataFrame, out_dir: str, delivery: str | None = None
) -> DataFrame:
    """Write raw samples to `archive`, or to `sample_quarantine` by arrival date if ts is null.

    Returns the row count, distinct resource count and total volume per meter and hour.
    """
    root = f"{out_dir}/archive"
    store_samples(samples, root, delivery)
    arrival_partitions = {
        **day_partitions("recorded_at"),
        **_delivery_partition(delivery),
    }
    extend_partitions(
        samples.filter(col("ts").isNull()),
        f"{out_dir}/sample_quarantine",
        arrival_partitions,
    )
    return (
        _read_archive(samples, root)
        .groupBy("counter_name", hour_start())
        .agg(
            count("*").alias("row_count"),
            count_distinct("resource_id").alias("resource_count"),
            F.sum(null_to_zero("counter_volume")).alias("volume_sum"),
        )
    )


def compact_samples(spark: SparkSession, paths: Paths, out_dir: str) -> DataFrame:
    """Compact hourly files into `daily_archive`, deduplicating the readings.

    Rows that differ only in recorded_at are duplicates, and the earliest arrival is kept. Rows from
    earlier runs are preserved, so the paths may cover only part of a day. The hourly files are never
    modified, so an interrupted run loses no data and a rerun completes it. Returns the hourly input
    row count and the current stored row count per meter and day.
    """
    hourly = read_all_meters(spark, paths)
    root = f"{out_dir}/daily_archive"
    group_keys = ["counter_name", utc_date().alias("sample_date")]
    partitions = {"meter": col("counter_name"), **day_partitions()}
    samples = hourly.withColumns(partitions)
    sort_columns = [*partitions, *_SAMPLE_SORT_COLUMNS]

    def count_samples(df: DataFrame) -> DataFrame:
        return count_duplicates(
            df, sort_columns, "recorded_at", "counter_name", *day_partitions()
        )

    # Count the hourly rows once to find the affected days, size the merge and compute rows_before.
    counts = hourly_counts = checkpoint(count_samples(samples)).rows
    if Storage(spark).glob(f"{literal(root)}/meter=*"):
        daily_archive = spark.read.schema(hourly.schema).parquet(literal(root))
        affected_days = hourly_counts.select(
            "counter_name", *day_partitions()
        ).distinct()
        existing = daily_archive.join(
            affected_days, affected_days.columns, "left_semi"
        ).select(hourly.columns)
        existing = existing.withColumns(partitions)
        samples = samples.union(existing)
        counts = counts.union(count_samples(existing))
    deduplicated = merge_duplicates(
        samples, sort_columns, "recorded_at", F.min, counts
    ).drop(*partitions)
    overwrite_partitions(
        deduplicated, root, partitions, rebalance=False, order=_SAMPLE_SORT_COLUMNS
    )

    metrics_before = hourly_counts.groupBy(
        "counter_name", make_date(*day_partitions()).alias("sample_date")
    ).agg(F.sum("count").alias("rows_before"))
    metrics_after = (
        _read_archive(deduplicated, root)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("rows_after"),
            F.sum(null_to_zero("counter_volume")).alias("volume_sum"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
    )
    return metrics_before.join(metrics_after, ["counter_name", "sample_date"])


def load_flows(
    flows: DataFrame, out_dir: str, delivery: str | None = None
) -> DataFrame:
    """Validate flow readings and write them, unchanged, in one pass without a shuffle.

    Valid rows go to `flows/area=archive`, partitioned by event date. Invalid rows go to
    `flows/area=quarantine`, partitioned by status and arrival date. Returns the stored row count
    and total bandwidth per arrival hour and status.
    """
    is_valid = col("status") == "ok"
    partitions = {
        "area": when(is_valid, "archive").otherwise("quarantine"),
        "verdict": col("status"),
        **day_partitions(when(is_valid, col("ts")).otherwise(col("recorded_at"))),
        **_delivery_partition(delivery),
    }
    flows_with_status = flows.withColumn("status", flow_status())
    root = f"{out_dir}/flows"
    extend_partitions(flows_with_status, root, partitions, rebalance=False)
    return (
        _read_archive(flows_with_status, root)
        .groupBy(hour_start("recorded_at").alias("arrival_hour"), "status")
        .agg(
            count("*").alias("row_count"),
            F.sum(null_to_zero("bandwidth")).alias("bandwidth_sum"),
        )
    )


def _delivery_partition(delivery: str | None) -> dict[str, Column]:
    return {} if delivery is None else {"delivery": lit(delivery)}


def _read_archive(written_df: DataFrame, root: str) -> DataFrame:
    reader = written_df.sparkSession.read.schema(written_df.schema)
    return reader.parquet(literal(root), recursiveFileLookup=True)
