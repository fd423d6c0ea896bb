"""Skew-resistant joins and running aggregates for data with hot keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.session import session_setting
from fleetgauge.workspace import Checkpoint, checkpoint, shared_folder

Transform = Callable[[DataFrame], DataFrame]

# Hot key threshold: a key with more rows than this is never shuffled into a single task.
CROWDED_ROWS = 20_000

# Up to this many keys are collected and pushed down as an IN filter instead of being joined.
MAX_FILTER_VALUES = 200

_MIN_ROWS_PER_TASK = 20_000
_LOOKUP_ROWS_PER_TASK = 500_000
_HASH_BUCKETS = 1024


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the number of tasks needed to process at most `rows_per_task` rows each.

    Uses at least one task per core unless the input is small. Adaptive query execution (AQE) sizes
    tasks by compressed bytes and never exceeds the session's partition count, so relying on it
    alone lets sort memory grow with the input.
    """
    min_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / _MIN_ROWS_PER_TASK)
    )
    return max(1, min_tasks, math.ceil(rows / rows_per_task))


def collect_filter_values(values_df: DataFrame) -> list | None:
    """Collect a single column's non-null values, or return None above `MAX_FILTER_VALUES` rows."""
    rows = values_df.take(MAX_FILTER_VALUES + 1)
    return (
        None
        if len(rows) > MAX_FILTER_VALUES
        else [row[0] for row in rows if row[0] is not None]
    )


def join_skewed(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on a possibly skewed key so that AQE can apply its skew join optimization.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. An aggregation on the same key just
    before or after the join prevents that. Adding the key's hash as an extra join key forces
    dedicated shuffles for the join. A side that is small enough is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    types = dict(rows.dtypes)
    cast_keys = ", ".join(f"CAST(`{key}` AS {types[key]})" for key in keys)
    key_hash = f"xxhash64({cast_keys}) AS _key_hash"
    left, right = (df.selectExpr("*", key_hash) for df in (rows, other))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def join_stream(rows: DataFrame, lookup: Checkpoint, key: str) -> DataFrame:
    """Inner-join a stream to a static lookup without shuffling the lookup in each micro-batch.

    A lookup too large to broadcast is partitioned and sorted by key once, and each micro-batch is
    shuffled to match. AQE cannot split those partitions, so the caller must pre-aggregate
    potentially hot keys within each task.
    """
    if lookup.fits_broadcast():
        return rows.join(broadcast(lookup.rows), key)
    spark = lookup.rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    tasks = task_count(spark, lookup.count, _LOOKUP_ROWS_PER_TASK)
    # Native Spark checkpoints preserve partitioning and sort order only for non-adaptive plans.
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        partitioned = lookup.rows.repartition(
            max(2, tasks, spark.sparkContext.defaultParallelism), key
        )
        sorted_lookup = partitioned.sortWithinPartitions(key).checkpoint()
    return rows.join(sorted_lookup.hint("merge"), key)


def split_by_size(
    rows: DataFrame,
    key: str,
    ordinary: Transform,
    crowded: Transform,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Apply separate transforms to regular and hot keys, and union the results.

    `ordinary` receives keys with at most `CROWDED_ROWS` rows. It may sort or collect a key in one
    task, which needs only one shuffle. `crowded` receives the hot keys and must compute the same
    result while keeping each key distributed. Keys must be non-null. They are counted in an initial
    pass over the key column alone, unless the caller supplies `key_counts` (key and count).
    """
    key_counts = rows.groupBy(key).count() if key_counts is None else key_counts
    hot_keys = key_counts.filter(col("count") > CROWDED_ROWS).select(key)
    hot_values = collect_filter_values(hot_keys)
    if hot_values == []:
        return ordinary(rows)
    if hot_values is None:
        hot_keys = checkpoint(hot_keys).rows
        regular, hot = (
            join_skewed(rows, hot_keys, key, how) for how in ("left_anti", "left_semi")
        )
    else:
        is_hot = col(key).isin(hot_values)
        regular = rows.filter(~is_hot)
        hot = rows.filter(is_hot)
    return ordinary(regular).unionByName(crowded(hot))


def count_by_hash(
    rows: DataFrame, keys: Sequence[Column | str], *by: Column | str
) -> DataFrame:
    """Count rows grouped by `by` and the hash bucket of `keys`, using a fixed number of buckets."""
    return rows.groupBy(*by, _hash_bucket(keys).alias("counter")).count()


def reduce_hot_keys(
    rows: DataFrame,
    keys: Sequence[Column | str],
    reducer: Transform,
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Return `rows` with `reducer` applied to all hot keys, along with the original row count.

    Bucket counts come from `count_by_hash` unless the caller supplies them as `sizes`. `reducer`
    receives every row of each skewed hash bucket, so it also sees some regular keys.
    """
    if sizes is None:
        counts = dict(count_by_hash(rows, keys).collect())
    else:
        counts = dict(sizes.groupBy("counter").sum("count").collect())
    total = sum(counts.values())
    if hot_buckets := [
        n for n in counts if counts[n] > total / _HASH_BUCKETS + CROWDED_ROWS
    ]:
        is_hot = _hash_bucket(keys).isin(hot_buckets)
        rows = rows.filter(~is_hot).union(reducer(rows.filter(is_hot)))
    return rows, total


def _hash_bucket(keys: Sequence[Column | str]) -> Column:
    return pmod(xxhash64(*keys), lit(_HASH_BUCKETS))


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate per key up to the current row, or from it onward if `reverse`.

    With `include_current`, rows tied with the current row are included. Without it, the ordering
    must have no ties. `combine` merges two partial aggregates, where null denotes an empty range.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    reverse: bool = False
    include_current: bool = True

    def frame(
        self, group: Sequence[str], order: str, include_current: bool
    ) -> WindowSpec:
        window = Window.partitionBy(*group).orderBy(
            desc(order) if self.reverse else order
        )
        return (
            window
            if include_current
            else window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def after(self, prefix_agg: Column, group: Sequence[str], order: str) -> Column:
        local_agg = self.aggregate(self.value).over(
            self.frame(group, order, self.include_current)
        )
        return self.combine(prefix_agg, local_agg)


def running_sum(value: Column | str, reverse: bool = False) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda a, b: null_to_zero(a) + null_to_zero(b), reverse=reverse
    )


def running_max(value: Column | str, include_current: bool = True) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest, include_current=include_current)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    slice_id: Column | None = None,
    tasks: int | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per non-null key, ordered by the `order` column.

    `slice_id` splits each key into ranges and must be non-decreasing in `order`. Each slice is
    sorted and aggregated independently, then combined with the totals of the preceding slices.
    Slices are distributed over `tasks` partitions, or as many as Spark chooses. Without
    `slice_id`, each key is processed in a single task.
    """
    if slice_id is None:
        results = {
            name: spec.after(lit(None), keys, order) for name, spec in columns.items()
        }
        return rows.withColumns(results)

    # Filter nulls explicitly, or Spark infers the filter only for totals and computes `rows` twice.
    group = [*keys, "_slice"]
    sliced = rows.withColumn("_slice", slice_id).filter(
        reduce(and_, map(isnotnull, group))
    )
    totals = sliced.groupBy(*group).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
    )
    prefix_aggs = [
        spec.aggregate(name)
        .over(spec.frame(keys, "_slice", include_current=False))
        .alias(name)
        for name, spec in columns.items()
    ]
    prefixes = totals.select(*group, struct(*prefix_aggs).alias("_carried"))
    results = {
        n: spec.after(col("_carried")[n], group, order) for n, spec in columns.items()
    }
    if tasks is not None:
        sliced = sliced.repartition(tasks, *group)
    return (
        sliced.join(prefixes, group, "left")
        .withColumns(results)
        .drop("_carried", "_slice")
    )
