"""CPU utilisation jobs on the meter archive: SQL views, per-VM averages and single-VM reports."""

from __future__ import annotations

import logging
import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetgauge.functions.times import HOUR, TimeWindow
from fleetgauge.operators import meters
from fleetgauge.sinks.reports import vm_file_path
from fleetgauge.sources.archive import Paths, read_meter
from fleetgauge.storage import Storage
from fleetgauge.workspace import checkpoint

log = logging.getLogger(__name__)

LOOKBACK = HOUR

# The names that dashboards and saved SQL queries expect.
REPORT_FILE_TEMPLATE = "cpuUtilization_{vmid}.txt"
TABLE_NAME_TEMPLATE = (
    "VmTable_{meter}_{start:%Y-%m-%d %H:%M:%S}_to_{end:%Y-%m-%d %H:%M:%S}"
)


def register_window_table(
    spark: SparkSession,
    paths: Paths,
    meter: str,
    start: datetime | str,
    end: datetime | str,
) -> str:
    """Register one meter's readings from `start` to `end` as a temporary view and return its name."""
    window = TimeWindow.between(start, end)
    view_name = re.sub(
        r"\W",
        "_",
        TABLE_NAME_TEMPLATE.format(meter=meter, start=window.start, end=window.end),
    )
    readings = meters.samples_in_window(read_meter(spark, paths, meter), meter, window)
    readings.createOrReplaceTempView(f"`{view_name}`")
    return view_name


def average_cpu(
    spark: SparkSession, paths: Paths, start: datetime | str, end: datetime | str
) -> DataFrame:
    """Return resource_id and mean cpu_util for each resource with samples from `start` to `end`."""
    samples = read_meter(spark, paths, meters.CPU_METER)
    return meters.cpu_avg_by_vm(samples, TimeWindow.between(start, end))


def report_vm_cpu(
    spark: SparkSession,
    paths: Paths,
    vmid: str,
    out_dir: str,
    as_of: datetime | str | None = None,
) -> DataFrame:
    """Write one VM's mean CPU for the hour up to `as_of` (default: now) as a plain number.

    Returns the row that was written. If the VM has no samples, returns no rows and writes no file.
    """
    samples = read_meter(spark, paths, meters.CPU_METER)
    average = meters.cpu_avg_for_vm(samples, vmid, TimeWindow.ending(as_of, LOOKBACK))
    report = checkpoint(average, text=F.max(col("cpu_utilization").cast("string")))
    if report.count:
        Storage(spark).write_text(
            vm_file_path(out_dir, REPORT_FILE_TEMPLATE, vmid), report.figures["text"]
        )
    else:
        log.error("No such VM found: %s", vmid)
    return report.rows
