"""Detect data quality issues in the meter and flow feeds and measure their impact."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from fleetgauge.functions.addresses import is_mac
from fleetgauge.functions.times import (
    HOUR,
    MINUTE,
    TimeWindow,
    hour_start,
    to_micros,
    micros_between,
)
from fleetgauge.operators.inventory import attached_macs
from fleetgauge.operators.links import ENDPOINTS, join_endpoints, pair_means
from fleetgauge.operators.meters import CPU_METER, cpu_samples
from fleetgauge.operators.skew import join_skewed
from fleetgauge.sources.tables import Inventory

# Coverage states of a MAC in the connection graph, ordered from least to most complete.
MAC_STATES = ("unlisted", "no_id", "no_info", "no_cpu", "complete")


def sample_audit(
    samples: DataFrame, vm_info: DataFrame, late_after: timedelta = 10 * MINUTE
) -> DataFrame:
    """Count null, unknown, out-of-range, late and early values per meter and arrival hour."""
    volume = col("counter_volume")
    delay = micros_between("ts", "recorded_at")
    checks = {
        "null_resource": col("resource_id").isNull(),
        "null_volume": volume.isNull(),
        "null_ts": col("ts").isNull(),
        "unknown_resource": col("resource_id").isNotNull(),
        "out_of_range": (col("counter_name") == CPU_METER) & ~volume.between(0, 100),
        "late_rows": delay > to_micros(late_after),
        "early_rows": delay < 0,
    }
    resource_counts = samples.groupBy(
        "resource_id", "counter_name", hour_start("recorded_at").alias("arrival_hour")
    ).agg(
        count("*").alias("row_count"),
        *(count_if(condition).alias(name) for name, condition in checks.items()),
    )

    # Every non-null resource_id was counted as unknown; reset the count for those in the inventory.
    known_resources = vm_info.select(
        col("rid").alias("resource_id"), lit(0).alias("cleared")
    ).distinct()
    return (
        join_skewed(resource_counts, known_resources, "resource_id", "left")
        .withColumn("unknown_resource", coalesce("cleared", "unknown_resource"))
        .groupBy("counter_name", "arrival_hour")
        .agg(*(F.sum(name).alias(name) for name in ("row_count", *checks)))
    )


def late_sample_impact(samples: DataFrame) -> DataFrame:
    """Compare the mean CPU as of the hour's end with the final mean, for hours with late data."""
    is_on_time = micros_between(hour_start(), "recorded_at") <= to_micros(HOUR)
    hourly_stats = (
        cpu_samples(samples, "recorded_at")
        .withColumn("seen", is_on_time)
        .groupBy("resource_id", hour_start())
        .agg(
            count("*").alias("sample_count"),
            count_if(~col("seen")).alias("missed_count"),
            avg(when(col("seen"), col("cpu_util"))).alias("reported_cpu"),
            avg("cpu_util").alias("final_cpu"),
        )
    )
    return hourly_stats.filter(col("missed_count") > 0)


def flow_status() -> Column:
    """Return 'ok' for a valid flow reading, or its first failure: no_time, no_mac or bad_mac."""
    src, dst = col("src_mac"), col("dst_mac")
    return (
        when(col("ts").isNull(), "no_time")
        .when(src.isNull() | dst.isNull(), "no_mac")
        .when(is_mac(src) & is_mac(dst), "ok")
        .otherwise("bad_mac")
    )


def graph_coverage(
    samples: DataFrame, flows: DataFrame, inventory: Inventory, window: TimeWindow
) -> DataFrame:
    """Count MAC pairs and sum their bandwidth by the coverage state of each endpoint.

    The state identifies which missing lookup or meter, if any, excludes a MAC from the graph.
    """
    cpu_df = (
        cpu_samples(samples)
        .filter(window.covers())
        .withColumnRenamed("resource_id", "rid")
    )
    requirements = {
        "no_id": inventory.rid_to_id,
        "no_info": inventory.vm_info,
        "no_cpu": cpu_df,
    }
    macs = attached_macs(inventory.mac_to_rid)
    for state, rids in requirements.items():
        macs = macs.join(
            rids.select("rid", lit(False).alias(state)).distinct(), "rid", "left"
        )
    first_missing = coalesce(
        *(when(col(state).isNull(), MAC_STATES.index(state)) for state in requirements),
        lit(MAC_STATES.index("complete")),
    )
    mac_levels = macs.groupBy("mac").agg(F.max(first_missing).alias("level"))

    pairs = join_endpoints(
        pair_means(flows.filter(window.covers())), mac_levels, "mac", "left"
    )
    unlisted_level = lit(MAC_STATES.index("unlisted"))
    states = [
        lit(list(MAC_STATES))[coalesce(f"{side}_level", unlisted_level)].alias(
            f"{side}_state"
        )
        for side in ENDPOINTS
    ]
    return pairs.groupBy(*states).agg(
        count("*").alias("pair_count"), F.sum("bandwidth").alias("bandwidth")
    )
