"""Stage plain log tables in the meter archive layout so plans can run archive-based jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetgauge.functions.times import HOUR, TimeWindow
from fleetgauge.jobs.archiving import store_flows, store_samples
from fleetgauge.sources.archive import window_paths
from fleetgauge.workspace import new_scratch_folder


def stage_archive(
    samples: DataFrame, meter: str, window: TimeWindow, flows: DataFrame | None = None
) -> str:
    """Write the archive partitions that a job reads for `window` and return their path list.

    Every hour that overlaps the window is written in full, with its rows unchanged.
    """
    root = new_scratch_folder(samples.sparkSession).path
    hour_filter = window.widened(HOUR).covers()
    store_samples(samples.filter(hour_filter & (col("counter_name") == meter)), root)
    if flows is not None:
        store_flows(flows.filter(hour_filter), root)
    return window_paths(root, window)
