"""Filter meter readings by meter and time, and average them per resource."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from fleetgauge.functions.numbers import is_finite, null_to_zero
from fleetgauge.functions.times import TimeWindow, hour_start

CPU_METER = "cpu_util"
GAUGE_METERS = (CPU_METER, "memory_used")
CUMULATIVE_METERS = ("net_out_bytes", "disk_write_bytes")


def samples_in_window(samples: DataFrame, meter: str, window: TimeWindow) -> DataFrame:
    """Return the raw resource_id and counter_volume of one meter's readings in `window`."""
    predicate = (col("counter_name") == meter) & window.covers()
    return samples.filter(predicate).select("resource_id", "counter_volume")


def cpu_samples(samples: DataFrame, *extra_columns: str) -> DataFrame:
    """Return CPU readings with a non-null resource_id and ts, filling null cpu_util with 0."""
    is_valid_cpu_sample = (
        (col("counter_name") == CPU_METER)
        & col("resource_id").isNotNull()
        & col("ts").isNotNull()
    )
    cpu_util = null_to_zero("counter_volume").alias("cpu_util")
    return samples.filter(is_valid_cpu_sample).select(
        "resource_id", "ts", cpu_util, *extra_columns
    )


def finite_cpu_samples(samples: DataFrame) -> DataFrame:
    """Return `cpu_samples` without NaN or infinite values, which would corrupt aggregates."""
    return cpu_samples(samples).filter(is_finite("cpu_util"))


def cpu_means(cpu_df: DataFrame, *group_by: Column) -> DataFrame:
    """Aggregate `cpu_samples` to sample_count and mean cpu_util per rid and `group_by`."""
    return cpu_df.groupBy(col("resource_id").alias("rid"), *group_by).agg(
        count("*").alias("sample_count"), avg("cpu_util").alias("cpu_util")
    )


def cpu_avg_by_vm(samples: DataFrame, window: TimeWindow) -> DataFrame:
    """Return the mean cpu_util of each resource_id with readings in `window`."""
    means = cpu_means(cpu_samples(samples).filter(window.covers()))
    return means.select(col("rid").alias("resource_id"), "cpu_util")


def cpu_avg_for_vm(samples: DataFrame, vmid: str, window: TimeWindow) -> DataFrame:
    """Return one VM's mean cpu_utilization in `window`, or no rows if it has no readings."""
    vm_samples = samples.filter(col("resource_id") == vmid)
    return cpu_avg_by_vm(vm_samples, window).toDF("vmid", "cpu_utilization")


def meter_profile(samples: DataFrame) -> DataFrame:
    """Pivot meters into columns per resource and hour: the mean of gauges, the max of counters."""
    meter = col("counter_name")
    volume = col("counter_volume")
    readings = samples.dropna(subset=["resource_id", "ts"]).filter(
        meter.isin(*GAUGE_METERS, *CUMULATIVE_METERS)
    )
    return readings.groupBy("resource_id", hour_start()).agg(
        *(
            avg(when(meter == name, null_to_zero(volume))).alias(name)
            for name in GAUGE_METERS
        ),
        *(F.max(when(meter == name, volume)).alias(name) for name in CUMULATIVE_METERS),
    )
