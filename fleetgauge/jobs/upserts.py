"""Tables that are updated incrementally by upserting one delivery at a time.

A delivery is the batch of rows that arrived on one UTC date. Each is reduced to partial aggregates
that merge with the stored ones, so late rows update the table without rereading earlier deliveries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.functions.times import (
    DAY,
    as_utc,
    hour_start,
    time_bucket_index,
    utc_date,
)
from fleetgauge.operators.meters import cpu_samples
from fleetgauge.sinks.merge_table import MergeTable


class DeliveryChangedError(RuntimeError):
    """Raised when a delivery's row count in the log has changed since it was applied."""


@dataclass(frozen=True)
class IncrementalTable:
    """An incrementally updated table. `as_figures` maps raw rows to mergeable partial aggregates."""

    table: MergeTable
    as_figures: Callable[[DataFrame], DataFrame]

    def apply(self, arrival_date: date, delivery: DataFrame, row_count: int) -> None:
        """Merge one delivery into the table. Reapplying a delivery is a no-op."""
        version = int(f"{arrival_date:%Y%m%d}")
        self.table.add(version, self.as_figures(delivery), row_count=row_count)
        if (applied_count := self.table.notes(version)["row_count"]) != row_count:
            raise DeliveryChangedError(
                f"{arrival_date} had {applied_count} rows and now has {row_count}"
            )

    def catch_up(
        self, log: DataFrame, as_of: datetime | str | None = None
    ) -> DataFrame:
        """Apply a log's pending deliveries, oldest first, and return the table.

        A delivery is applied only once, so it must be complete. Dates that have not ended by
        `as_of` (default: now) are deferred to a later run.
        """
        arrival_time = col("recorded_at")
        today = as_utc(as_of or datetime.now(UTC)).date()
        daily_counts = (
            log.groupBy(utc_date(arrival_time).alias("date"))
            .count()
            .filter(col("date") < today)
        )
        for arrival_date, row_count in sorted(daily_counts.collect()):
            day_start = as_utc(datetime.combine(arrival_date, time()))
            delivery = log.filter(
                (arrival_time >= day_start) & (arrival_time < day_start + DAY)
            )
            self.apply(arrival_date, delivery, row_count)
        return self.table.read()


def hourly_cpu_table(spark: SparkSession, root: str) -> IncrementalTable:
    """Return the table of CPU reading count, sum, minimum and maximum per resource and hour."""
    schema = (
        "resource_id string, hour_start timestamp, "
        "sample_count long, cpu_sum double, cpu_min double, cpu_max double"
    )

    def to_partial_aggregates(samples: DataFrame) -> DataFrame:
        return cpu_samples(samples).select(
            "resource_id",
            hour_start(),
            lit(1).alias("sample_count"),
            *(
                col("cpu_util").alias(name)
                for name in ("cpu_sum", "cpu_min", "cpu_max")
            ),
        )

    def merge_aggregates(df: DataFrame) -> DataFrame:
        return df.groupBy("resource_id", "hour_start").agg(
            F.sum("sample_count").alias("sample_count"),
            F.sum("cpu_sum").alias("cpu_sum"),
            F.min("cpu_min").alias("cpu_min"),
            F.max("cpu_max").alias("cpu_max"),
        )

    table = MergeTable(
        spark, root, schema, time_bucket_index("hour_start", DAY), merge_aggregates
    )
    return IncrementalTable(table, to_partial_aggregates)


def update_hourly_cpu(
    samples: DataFrame, root: str, as_of: datetime | str | None = None
) -> DataFrame:
    """Update the `hourly_cpu_table` at `root` and return it, with averages in place of sums."""
    hourly = hourly_cpu_table(samples.sparkSession, root).catch_up(samples, as_of)
    cpu_avg = (col("cpu_sum") / col("sample_count")).alias("cpu_avg")
    return hourly.select(
        "resource_id", "hour_start", "sample_count", cpu_avg, "cpu_min", "cpu_max"
    )


def link_history_table(spark: SparkSession, root: str) -> IncrementalTable:
    """Return the table of first/last seen times, reading count and latest bandwidth per MAC pair."""
    schema = (
        "src_mac string, dst_mac string, "
        "first_seen timestamp, last_seen timestamp, reading_count long, last_bandwidth double"
    )

    def to_partial_aggregates(flows: DataFrame) -> DataFrame:
        return flows.dropna(subset=["src_mac", "dst_mac", "ts"]).select(
            "src_mac",
            "dst_mac",
            col("ts").alias("first_seen"),
            col("ts").alias("last_seen"),
            lit(1).alias("reading_count"),
            null_to_zero("bandwidth").alias("last_bandwidth"),
        )

    def merge_aggregates(df: DataFrame) -> DataFrame:
        latest = F.max(struct("last_seen", "last_bandwidth"))
        return df.groupBy("src_mac", "dst_mac").agg(
            F.min("first_seen").alias("first_seen"),
            latest["last_seen"].alias("last_seen"),
            F.sum("reading_count").alias("reading_count"),
            latest["last_bandwidth"].alias("last_bandwidth"),
        )

    return IncrementalTable(
        MergeTable(spark, root, schema, add_up=merge_aggregates), to_partial_aggregates
    )


def update_link_history(
    flows: DataFrame, root: str, as_of: datetime | str | None = None
) -> DataFrame:
    """Update the `link_history_table` at `root` and return it."""
    return link_history_table(flows.sparkSession, root).catch_up(flows, as_of)
