"""CPU usage by owner, host and region.

Samples are averaged per VM before the inventory join, so a VM that reports very often does not
skew the join.
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    greatest,
    grouping,
    isnan,
    least,
    lit,
    nanvl,
    percentile_approx,
    row_number,
    when,
)

from fleetgauge.functions.numbers import bit_length, is_finite, null_to_zero
from fleetgauge.functions.times import hour_start, utc_date
from fleetgauge.operators.inventory import attached_macs, vm_attributes
from fleetgauge.operators.meters import (
    CUMULATIVE_METERS,
    cpu_means,
    cpu_samples,
    finite_cpu_samples,
)
from fleetgauge.operators.percentiles import exact_percentiles
from fleetgauge.operators.series import counter_steps
from fleetgauge.operators.skew import join_skewed

# Round means before comparing them, since floating-point results depend on summation order.
COMPARISON_DECIMALS = 6


def owner_rollup(samples: DataFrame, vm_info: DataFrame) -> DataFrame:
    """Roll up mean CPU by user, project and the whole cloud, weighting all VMs equally."""
    owners = vm_attributes(vm_info, "project", "user_name")
    vms = cpu_means(cpu_samples(samples)).join(owners, "rid")
    scope = (
        when(grouping("project") == 1, "all")
        .when(grouping("user_name") == 1, "project")
        .otherwise("user")
    )
    return (
        vms.rollup("project", "user_name")
        .agg(
            scope.alias("scope"),
            count("*").alias("vm_count"),
            F.sum("sample_count").alias("sample_count"),
            avg("cpu_util").alias("cpu_util"),
        )
        .select("scope", "project", "user_name", "vm_count", "sample_count", "cpu_util")
    )


def host_load_hourly(samples: DataFrame, vm_info: DataFrame) -> DataFrame:
    """Compute the allocated and busy vCPUs of active VMs per host and hour."""
    vm_hosts = vm_attributes(vm_info, "hostname", "vcpus").filter(
        col("hostname").isNotNull()
    )
    vcpus = null_to_zero("vcpus")
    return (
        cpu_means(cpu_samples(samples), hour_start())
        .join(vm_hosts, "rid")
        .groupBy("hostname", "hour_start")
        .agg(
            count("*").alias("vm_count"),
            F.sum(vcpus).alias("vcpus"),
            F.sum(vcpus * col("cpu_util") / 100).alias("busy_vcpus"),
        )
    )


def usage_statement(samples: DataFrame, vm_info: DataFrame) -> DataFrame:
    """Sum VM hours, allocated and busy vCPU hours, and metered bytes per project and UTC date.

    A VM hour is a clock hour with a CPU sample. Byte deltas are attributed to the date of the
    reading that reports them. Resources missing from the inventory are billed to the null project,
    with no vCPUs. NaN and infinite readings are ignored.
    """
    meter = col("counter_name")
    increase = col("increase")
    day = utc_date().alias("usage_date")
    counters = samples.dropna(subset=["resource_id", "ts"]).filter(
        meter.isin(*CUMULATIVE_METERS) & is_finite(null_to_zero("counter_volume"))
    )
    hourly_cpu = cpu_means(finite_cpu_samples(samples), hour_start())
    usage_dfs = (
        hourly_cpu.select(
            "rid", utc_date("hour_start").alias("usage_date"), "cpu_util"
        ),
        counter_steps(counters).select(
            col("resource_id").alias("rid"), day, meter, increase
        ),
        # Keep dates that have only initial or null counter readings in the output.
        counters.select(col("resource_id").alias("rid"), day),
    )
    daily = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), usage_dfs)
        .groupBy("rid", "usage_date")
        .agg(
            count("cpu_util").alias("hours"),
            F.sum("cpu_util").alias("percent_hours"),
            *(
                F.sum(when(meter == name, increase)).alias(name)
                for name in CUMULATIVE_METERS
            ),
        )
    )
    metrics = {
        "vm_hours": col("hours"),
        "vcpu_hours": col("hours") * col("vcpus"),
        "busy_vcpu_hours": col("percent_hours") * col("vcpus") / 100,
        **{name: col(name) for name in CUMULATIVE_METERS},
    }
    return (
        daily.join(vm_attributes(vm_info, "project", "vcpus"), "rid", "left")
        .groupBy("project", "usage_date")
        .agg(
            *(
                null_to_zero(F.sum(metric)).alias(name)
                for name, metric in metrics.items()
            )
        )
    )


def busiest_vms(samples: DataFrame, vm_info: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` VMs by mean CPU per project and day, breaking ties by lowest rid.

    Spark also applies the limit on `place` before the shuffle, so a large project shuffles only
    each task's top rows.
    """
    owners = vm_attributes(vm_info, "project").filter(col("project").isNotNull())
    daily = cpu_means(cpu_samples(samples), utc_date().alias("sample_date")).join(
        owners, "rid"
    )
    rank_window = Window.partitionBy("project", "sample_date").orderBy(
        F.round("cpu_util", COMPARISON_DECIMALS).desc(), "rid"
    )
    rank = row_number().over(rank_window).alias("place")
    ranked = daily.select("project", "sample_date", rank, "rid", "cpu_util")
    return ranked.filter(col("place") <= top_n)


def idle_vms(
    samples: DataFrame,
    flows: DataFrame,
    mac_to_rid: DataFrame,
    vm_info: DataFrame,
    cpu_threshold: float = 3.0,
    bandwidth_threshold: float = 100.0,
) -> DataFrame:
    """Return inventory VMs with both mean CPU and peak outgoing bandwidth below the thresholds."""
    peaks = (
        flows.groupBy("src_mac")
        .agg(F.max(null_to_zero("bandwidth")).alias("peak"))
        .join(attached_macs(mac_to_rid, "src_mac"), "src_mac")
        .groupBy("rid")
        .agg(F.max("peak").alias("peak"))
    )
    return (
        cpu_means(cpu_samples(samples))
        .filter(F.round("cpu_util", COMPARISON_DECIMALS) < cpu_threshold)
        .join(vm_attributes(vm_info, "project", "user_name"), "rid")
        .join(peaks, "rid", "left")
        .select(
            "rid",
            "project",
            "user_name",
            "cpu_util",
            null_to_zero("peak").alias("peak_bandwidth"),
        )
        .filter(col("peak_bandwidth") < bandwidth_threshold)
    )


def resize_advice(
    samples: DataFrame, vm_info: DataFrame, target_cpu: float = 70.0
) -> DataFrame:
    """Return VMs whose vCPU count differs from the recommended size.

    The recommendation is the smallest power of two that keeps p95 CPU at or below `target_cpu`.
    """
    vcpus = col("vcpus")
    recommended = col("advised_vcpus")
    min_vcpus = greatest(ceil(vcpus * least("cpu_p95", lit(100)) / target_cpu), lit(1))
    return (
        exact_percentiles(
            finite_cpu_samples(samples), "resource_id", "cpu_util", {"cpu_p95": 95}
        )
        .withColumnRenamed("resource_id", "rid")
        .join(vm_attributes(vm_info, "project", "vcpus").filter(vcpus > 0), "rid")
        .withColumn("advised_vcpus", F.pow(2.0, bit_length(min_vcpus - 1)).cast("long"))
        .filter(recommended != vcpus)
        .select("rid", "project", vcpus, "cpu_p95", recommended)
    )


def region_cpu_quantiles(
    samples: DataFrame, vm_info: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Approximate the median, 95th and 99th percentile of CPU readings per region and hour."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    regions = vm_attributes(vm_info, "region_name").filter(
        col("region_name").isNotNull()
    )
    cpu = cpu_samples(samples).withColumnRenamed("resource_id", "rid")

    # The quantile sketch cannot order NaN, so map it to infinity and restore it using the counts.
    sortable = nanvl("cpu_util", lit(math.inf))
    estimates = percentile_approx(
        sortable, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    region_stats = (
        join_skewed(cpu, regions, "rid")
        .groupBy("region_name", hour_start())
        .agg(
            count("*").alias("sample_count"),
            count_if(~isnan("cpu_util")).alias("number_count"),
            count_if(col("cpu_util") == math.inf).alias("infinite_count"),
            estimates.alias("estimates"),
        )
    )
    columns = []
    for index, (name, quantile) in enumerate(quantiles.items()):
        estimate = col("estimates")[index]
        in_nan_range = col("sample_count") * quantile > col("number_count")
        is_nan = (estimate == math.inf) & (in_nan_range | (col("infinite_count") == 0))
        columns.append(when(is_nan, math.nan).otherwise(estimate).alias(name))
    return region_stats.select("region_name", "hour_start", "sample_count", *columns)
