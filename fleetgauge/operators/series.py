"""Meter readings as time series: rates, moving averages, resampling, episodes and outliers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from fleetgauge.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    time_bucket_index,
)
from fleetgauge.operators.meters import cpu_samples, finite_cpu_samples
from fleetgauge.operators.ordered import (
    time_slices,
    trailing_sum_task_count,
    with_trailing_sums,
)
from fleetgauge.operators.percentiles import exact_percentiles, median_and_spread
from fleetgauge.operators.skew import (
    join_skewed,
    running_max,
    split_by_size,
    task_count,
    reduce_hot_keys,
    with_running_aggregates,
)
from fleetgauge.workspace import checkpoint

# Scales a median absolute deviation to the standard deviation of normally distributed data.
MAD_TO_SIGMA = 0.6745

# Resampling block length, in multiples of max(step, max_gap). Readings in a block's final
# `max_gap` are replicated to the next block, so they are shuffled twice.
GAPS_PER_BLOCK = 48
RESAMPLED_ROWS_PER_TASK = 250_000


def cpu_trailing_average(samples: DataFrame, length: timedelta = HOUR) -> DataFrame:
    """Return each resource's mean CPU over the trailing `length` at every reading timestamp."""
    if length % SECOND:
        raise ValueError(f"the length must be whole seconds, not {length}")
    seconds = lit(length // SECOND)
    metrics = {name: col(name) for name in ("sample_count", "total")}
    readings = cpu_samples(samples)
    tasks = trailing_sum_task_count(readings)

    def aggregate_by_timestamp(cpu_df: DataFrame) -> DataFrame:
        return cpu_df.groupBy("resource_id", "ts").agg(
            count("*").alias("sample_count"), F.sum("cpu_util").alias("total")
        )

    def sum_regular_keys(cpu_df: DataFrame) -> DataFrame:
        totals_by_ts = aggregate_by_timestamp(cpu_df.repartition(tasks, "resource_id"))
        return with_trailing_sums(totals_by_ts, ["resource_id"], seconds, **metrics)

    def sum_hot_keys(cpu_df: DataFrame) -> DataFrame:
        return with_trailing_sums(
            aggregate_by_timestamp(cpu_df),
            ["resource_id"],
            seconds,
            sliced=True,
            tasks=tasks,
            **metrics,
        )

    sums = split_by_size(readings, "resource_id", sum_regular_keys, sum_hot_keys)
    cpu_util = col("total") / col("sample_count")
    return sums.select("resource_id", "ts", "sample_count", cpu_util.alias("cpu_util"))


def counter_rates(samples: DataFrame) -> DataFrame:
    """Return `counter_steps` for samples whose counter_type is cumulative."""
    return counter_steps(samples.filter(col("counter_type") == "cumulative"))


def counter_steps(counters: DataFrame) -> DataFrame:
    """Compute the increase and per-second rate between consecutive counter readings.

    A decrease is treated as a counter reset after a reboot, so the increase is the new value.
    """
    series_keys = ["resource_id", "counter_name"]
    valid_df = counters.dropna(subset=["resource_id", "ts"]).filter(
        isnotnull("counter_volume")
    )
    previous = running_max(struct("ts", "reading"), include_current=False)

    def with_previous(subset: DataFrame, slices: Column | None = None) -> DataFrame:
        readings = subset.groupBy(*series_keys, "ts").agg(
            F.max("counter_volume").alias("reading")
        )
        return with_running_aggregates(
            readings, series_keys, "ts", slices, previous=previous
        )

    steps = split_by_size(
        valid_df,
        "resource_id",
        ordinary=lambda subset: with_previous(subset.repartition(*series_keys)),
        crowded=lambda subset: with_previous(subset, time_slices()),
    )

    reading = col("reading")
    prev_reading = col("previous.reading")
    elapsed = micros_between("previous.ts", "ts") / to_micros(SECOND)
    increase = when(reading < prev_reading, reading).otherwise(reading - prev_reading)
    return steps.filter(col("previous").isNotNull()).select(
        *series_keys,
        "ts",
        elapsed.alias("elapsed_seconds"),
        (reading < prev_reading).alias("was_reset"),
        increase.alias("increase"),
        (increase / elapsed).alias("rate"),
    )


def cpu_regular_series(
    samples: DataFrame, step: timedelta = 10 * MINUTE, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Resample CPU readings to a regular time grid, linearly interpolating gaps up to `max_gap`.

    A single shuffle partitions each series into time blocks, each overlapping the previous one by
    `max_gap`. Rows are sorted before the shuffle so that repeated ids compress well. A first pass
    counts the rows per block, and hot blocks are reduced to the readings needed for interpolation.
    """
    length = GAPS_PER_BLOCK * max(step, max_gap)
    source_block = time_bucket_index("ts", length)
    cpu_df, row_count = reduce_hot_keys(
        cpu_samples(samples),
        ["resource_id", source_block],
        lambda subset: _cell_boundary_readings(subset, step),
    )
    last_block = time_bucket_index(
        timestamp_micros(unix_micros("ts") + to_micros(max_gap)), length
    )
    tasks = task_count(samples.sparkSession, row_count, RESAMPLED_ROWS_PER_TASK)
    window_spec = Window.partitionBy("resource_id", "block").orderBy("ts")
    same_ts_window = window_spec.rangeBetween(Window.currentRow, Window.currentRow)
    is_first_in_cell = ~time_bucket_index("before.ts", step).eqNullSafe(col("cell"))
    cells = (
        cpu_df.sortWithinPartitions("resource_id", "ts")
        .withColumn("block", explode(sequence(source_block, last_block)))
        .repartition(tasks, "resource_id", "block")
        .withColumn(
            "after",
            struct("ts", avg("cpu_util").over(same_ts_window).alias("cpu_util")),
        )
        .withColumn("before", lag("after").over(window_spec))
        .withColumn("cell", time_bucket_index("ts", step))
        .filter(is_first_in_cell & (col("block") == source_block))
    )
    within_max_gap = micros_between("before.ts", "after.ts") <= to_micros(max_gap)
    first_cell = when(
        within_max_gap, time_bucket_index("before.ts", step) + 1
    ).otherwise(col("cell"))
    grid = cells.withColumn("point", explode(sequence(first_cell, "cell"))).withColumn(
        "grid_ts", timestamp_micros(col("point") * to_micros(step))
    )

    is_exact = col("grid_ts") == col("after.ts")
    weight = micros_between("before.ts", "grid_ts") / micros_between(
        "before.ts", "after.ts"
    )
    prev_cpu = col("before.cpu_util")
    next_cpu = col("after.cpu_util")
    return grid.filter(is_exact | within_max_gap).select(
        "resource_id",
        "grid_ts",
        when(is_exact, next_cpu)
        .otherwise(prev_cpu + (next_cpu - prev_cpu) * weight)
        .alias("cpu_util"),
        (~is_exact).alias("interpolated"),
    )


def _cell_boundary_readings(cpu_df: DataFrame, step: timedelta) -> DataFrame:
    """Return the mean reading at the first and last timestamp of each grid cell."""
    reading = struct("ts", "cpu_util")
    return (
        cpu_df.groupBy("resource_id", "ts")
        .agg(avg("cpu_util").alias("cpu_util"))
        .groupBy("resource_id", time_bucket_index("ts", step))
        .agg(array(F.min(reading), F.max(reading)).alias("ends"))
        .select("resource_id", inline(array_distinct("ends")))
    )


def cpu_overload_episodes(
    samples: DataFrame,
    threshold: float = 90.0,
    max_gap: timedelta = 15 * MINUTE,
    min_duration: timedelta = 20 * MINUTE,
) -> DataFrame:
    """Find runs of consecutive readings at or above `threshold` lasting at least `min_duration`.

    A reading below the threshold or a gap longer than `max_gap` ends a run. If several readings
    share a timestamp, the maximum is used.
    """
    cpu_df = _filter_near_overload(cpu_samples(samples), threshold, max_gap)
    segments = _overload_segments(cpu_df, threshold, min(max_gap, min_duration))
    window_spec = Window.partitionBy("resource_id").orderBy("started_at")
    gap = micros_between(lag("ended_at").over(window_spec), "started_at")
    same_run = lag("overloaded").over(window_spec) & (gap <= to_micros(max_gap))
    runs = (
        segments.withColumn("opens", when(same_run, 0).otherwise(1))
        .filter("overloaded")
        .withColumn("run", F.sum("opens").over(window_spec))
        .groupBy("resource_id", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("reading_count").alias("reading_count"),
            (F.sum("total") / F.sum("reading_count")).alias("cpu_avg"),
        )
    )
    return runs.filter(
        micros_between("started_at", "ended_at") >= to_micros(min_duration)
    ).drop("run")


def _filter_near_overload(
    cpu_df: DataFrame, threshold: float, max_gap: timedelta
) -> DataFrame:
    """Prune most low readings: those too long after an overloaded reading to end a run."""
    bucketed = cpu_df.withColumn("slot", time_bucket_index("ts", max_gap))
    candidate_buckets = bucketed.filter(col("cpu_util") >= threshold).select(
        "resource_id", explode(array("slot", col("slot") + 1)).alias("slot")
    )
    buckets = checkpoint(candidate_buckets.distinct()).rows
    return join_skewed(bucketed, buckets, buckets.columns, "left_semi")


def _overload_segments(
    cpu_df: DataFrame, threshold: float, cell_width: timedelta
) -> DataFrame:
    """Aggregate each time bucket (cell) into at most three segments to reduce the rows to sort.

    A cell is too short to contain a whole episode or a gap that ends one, so only the readings
    before its first low reading or after its last can belong to an episode.
    """
    readings = (
        cpu_df.groupBy("resource_id", "ts")
        .agg(F.max("cpu_util").alias("cpu_util"))
        .withColumn("cell", time_bucket_index("ts", cell_width))
    )
    cell_keys = ["resource_id", "cell"]
    is_overloaded = col("cpu_util") >= threshold
    ts = col("ts")
    time_bounds = [F.min(ts).alias("started_at"), F.max(ts).alias("ended_at")]
    low_segments = readings.filter(~is_overloaded).groupBy(*cell_keys).agg(*time_bounds)
    segment_label = (
        when(ts > col("ended_at"), "tail")
        .when(ts > col("started_at"), "broken")
        .otherwise("head")
    )
    overloaded_segments = (
        join_skewed(readings.filter(is_overloaded), low_segments, cell_keys, "left")
        .withColumn("piece", segment_label)
        .filter(col("piece") != "broken")
        .groupBy(*cell_keys, "piece")
        .agg(
            *time_bounds,
            count("*").alias("reading_count"),
            F.sum("cpu_util").alias("total"),
        )
    )
    segments = overloaded_segments.unionByName(low_segments, allowMissingColumns=True)
    return segments.withColumn("overloaded", col("piece").isNotNull())


def cpu_percentiles(samples: DataFrame) -> DataFrame:
    """Return the exact p50, p95, p99 and maximum CPU reading for each resource."""
    percentiles = {"p50": 50, "p95": 95, "p99": 99, "cpu_max": 100}
    return exact_percentiles(
        cpu_samples(samples), "resource_id", "cpu_util", percentiles
    )


def cpu_outliers(samples: DataFrame, max_score: float = 3.5) -> DataFrame:
    """Return readings whose absolute modified z-score, computed per resource, exceeds `max_score`.

    A resource whose readings mostly equal its median has a median absolute deviation of zero and
    produces no rows.
    """
    cpu_df = finite_cpu_samples(samples)
    resource_stats = median_and_spread(cpu_df, "resource_id", "cpu_util")
    deviation = col("cpu_util") - col("median")
    return (
        join_skewed(cpu_df, checkpoint(resource_stats).rows, "resource_id")
        .withColumn("score", try_divide(MAD_TO_SIGMA * deviation, col("spread")))
        .filter(F.abs("score") > max_score)
        .select(
            "resource_id", "ts", "cpu_util", col("median").alias("cpu_median"), "score"
        )
        .distinct()
    )
