"""CPU reports from the archive, time series per VM, and usage by owner, host and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.times import TimeWindow
from fleetgauge.jobs import cpu_report
from fleetgauge.operators import correlation, meters, series, usage
from fleetgauge.plans.defaults import AS_OF, WEB_SERVER, output_folder
from fleetgauge.plans.staging import stage_archive
from fleetgauge.sources.tables import read_table, read_tables


def _last_hour(as_of: str) -> TimeWindow:
    return TimeWindow.ending(as_of, cpu_report.LOOKBACK)


def vm_cpu_report(
    spark: SparkSession,
    data_dir: str,
    vmid: str = WEB_SERVER,
    as_of: str = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one VM's mean CPU for the last hour to a text file, using the meter archive."""
    samples = read_table(spark, data_dir, "samples")
    paths = stage_archive(samples, meters.CPU_METER, _last_hour(as_of))
    return cpu_report.report_vm_cpu(
        spark, paths, vmid, output_folder(spark, out_dir), as_of
    )


def cpu_avg_by_vm(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Compute each resource's mean CPU for the last hour from the meter archive."""
    window = _last_hour(as_of)
    paths = stage_archive(
        read_table(spark, data_dir, "samples"), meters.CPU_METER, window
    )
    return cpu_report.average_cpu(spark, paths, window.start, window.end)


def meter_window_table(
    spark: SparkSession,
    data_dir: str,
    meter: str = meters.CPU_METER,
    as_of: str = AS_OF,
) -> DataFrame:
    """Register one meter's archived readings for the last hour as a table and query it with SQL."""
    window = _last_hour(as_of)
    paths = stage_archive(read_table(spark, data_dir, "samples"), meter, window)
    name = cpu_report.register_window_table(
        spark, paths, meter, window.start, window.end
    )
    return spark.sql(
        "SELECT :name AS table_name, * FROM IDENTIFIER(:name)", {"name": name}
    )


def samples_in_window(
    spark: SparkSession,
    data_dir: str,
    meter: str = meters.CPU_METER,
    as_of: str = AS_OF,
) -> DataFrame:
    """Return one meter's readings for the last hour directly from the samples table."""
    samples = read_table(spark, data_dir, "samples")
    return meters.samples_in_window(samples, meter, _last_hour(as_of))


def cpu_avg_for_vm(
    spark: SparkSession, data_dir: str, vmid: str = WEB_SERVER, as_of: str = AS_OF
) -> DataFrame:
    """Compute one VM's mean CPU for the last hour directly from the samples table."""
    return meters.cpu_avg_for_vm(
        read_table(spark, data_dir, "samples"), vmid, _last_hour(as_of)
    )


def cpu_trailing_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each resource's trailing one-hour mean CPU at every sample timestamp."""
    return series.cpu_trailing_average(read_table(spark, data_dir, "samples"))


def cpu_regular_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample CPU readings to ten-minute intervals and fill short gaps."""
    return series.cpu_regular_series(read_table(spark, data_dir, "samples"))


def cpu_overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least 20 minutes in which CPU stayed at or above 90 percent."""
    return series.cpu_overload_episodes(read_table(spark, data_dir, "samples"))


def vm_cpu_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 95th and 99th percentile of each resource's CPU."""
    return series.cpu_percentiles(read_table(spark, data_dir, "samples"))


def cpu_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CPU readings that are outliers relative to their resource's median."""
    return series.cpu_outliers(read_table(spark, data_dir, "samples"))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative byte counters to per-second rates, handling counter resets."""
    return series.counter_rates(read_table(spark, data_dir, "samples"))


def vm_meter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot CPU, memory, network and disk meters into one row per resource and hour."""
    return meters.meter_profile(read_table(spark, data_dir, "samples"))


def cpu_owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mean CPU by user, project and the whole cloud."""
    return usage.owner_rollup(*read_tables(spark, data_dir, "samples", "vm_info"))


def host_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute allocated and busy vCPUs per host and hour."""
    return usage.host_load_hourly(*read_tables(spark, data_dir, "samples", "vm_info"))


def project_usage_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum VM hours, vCPU hours, and bytes sent and written per project and day."""
    return usage.usage_statement(*read_tables(spark, data_dir, "samples", "vm_info"))


def busiest_vms_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five VMs by mean CPU per project and day."""
    return usage.busiest_vms(*read_tables(spark, data_dir, "samples", "vm_info"))


def approx_cpu_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and tail percentiles of CPU readings per region and hour."""
    return usage.region_cpu_quantiles(
        *read_tables(spark, data_dir, "samples", "vm_info")
    )


def idle_vms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shutdown candidates: VMs with negligible CPU usage and outgoing traffic."""
    tables = read_tables(spark, data_dir, "samples", "flows", "mac_to_rid", "vm_info")
    return usage.idle_vms(*tables)


def vm_resize_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend vCPU counts for VMs that are over- or under-provisioned for their p95 CPU."""
    return usage.resize_advice(*read_tables(spark, data_dir, "samples", "vm_info"))


def cpu_traffic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each VM's CPU with its incoming bandwidth and estimate the CPU cost per kbit/s."""
    tables = read_tables(spark, data_dir, "samples", "flows", "mac_to_rid")
    return correlation.cpu_traffic_correlation(*tables)


def cohosted_cpu_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find VMs on the same host with correlated CPU usage."""
    return correlation.cohosted_cpu_correlation(
        *read_tables(spark, data_dir, "samples", "vm_info")
    )
