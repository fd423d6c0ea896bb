"""Trailing windows, as-of joins and sessionization for time series of any size."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from fleetgauge.functions.times import (
    SECOND,
    to_micros,
    micros_between,
    time_bucket_index,
)
from fleetgauge.operators.skew import (
    join_skewed,
    running_max,
    running_sum,
    split_by_size,
    task_count,
    with_running_aggregates,
)
from fleetgauge.workspace import checkpoint

# A hot key's series is partitioned into slices of this length. A slice has at most ten million
# distinct timestamps and a year has about three million slices, so one task can sort either.
SLICE_LENGTH = 10 * SECOND

# Trailing sums duplicate each row and sort in both directions, using about 1 KB per input row.
TRAILING_ROWS_PER_TASK = 250_000


def time_slices(ts: Column | str = "ts") -> Column:
    return time_bucket_index(ts, SLICE_LENGTH)


def trailing_sum_task_count(df: DataFrame) -> int:
    """Count the rows in `df` and return the number of tasks needed for their trailing sums."""
    return task_count(df.sparkSession, df.count(), TRAILING_ROWS_PER_TASK)


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    seconds: Column,
    sliced: bool = False,
    tasks: int | None = None,
    **values: Column,
) -> DataFrame:
    """Add per-key sums of `values` over a trailing window of `seconds`, with inclusive bounds.

    `seconds` may depend on the keys. A sliding frame would recompute the whole sum for every row.
    Instead, time is split into window-sized blocks, so each window is a suffix of one block plus a
    prefix of the next and needs only two running sums. Nothing is subtracted, so a very large or
    infinite value affects only the windows that contain it.

    Each block is processed in one task unless `sliced` is set. Rows with the same timestamp always
    share a task, so callers should pre-aggregate hot keys to one row per timestamp. See
    `with_running_aggregates` for `tasks`.
    """
    window_micros = seconds.cast("long") * to_micros(SECOND)
    ts_micros = unix_micros("ts")
    is_original = col("_blocks_ago") == 0
    replicated = (
        df.withColumn("_offset", pmod(ts_micros, window_micros))
        .withColumn("_blocks_ago", explode(lit([0, 1])))
        .withColumn(
            "_block", ts_micros - col("_offset") + col("_blocks_ago") * window_micros
        )
    )
    partial_sums = {}
    for name, value in values.items():
        partial_sums[f"_head_{name}"] = running_sum(when(is_original, value))
        partial_sums[f"_tail_{name}"] = running_sum(
            when(~is_original, value), reverse=True
        )
    slices = time_slices(timestamp_micros("_offset")) if sliced else None
    return (
        with_running_aggregates(
            replicated, [*keys, "_block"], "_offset", slices, tasks, **partial_sums
        )
        .filter(is_original)
        .withColumns(
            {name: col(f"_head_{name}") + col(f"_tail_{name}") for name in values}
        )
        .drop("_offset", "_blocks_ago", "_block", *partial_sums)
    )


def join_as_of(
    df: DataFrame,
    readings: DataFrame,
    key: str,
    value_column: str,
    max_age: timedelta,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest reading for its key at or before its `ts`.

    Adds the struct `latest` with the reading's `ts` and `value_column`, breaking timestamp ties by
    the greatest value. It is null if there is no reading within `max_age`. Keys and timestamps must
    not be null, and readings with a null value are ignored. See `split_by_size` for `sizes`.
    """
    right_df = readings.select(key, "ts", value_column, lit(False).alias("_asks"))
    events = df.withColumn("_asks", lit(True)).unionByName(
        right_df, allowMissingColumns=True
    )
    latest_reading = running_max(
        when(col(value_column).isNotNull(), struct("ts", value_column))
    )

    def join_regular_keys(subset: DataFrame) -> DataFrame:
        return with_running_aggregates(
            subset, [key], "ts", latest=latest_reading
        ).filter("_asks")

    def join_hot_keys(subset: DataFrame) -> DataFrame:
        subset = checkpoint(subset).rows
        max_by_ts = subset.groupBy(key, "ts").agg(
            F.max(value_column).alias(value_column)
        )
        latest_by_ts = with_running_aggregates(
            max_by_ts, [key], "ts", time_slices(), latest=latest_reading
        )
        return join_skewed(
            subset.filter("_asks"), latest_by_ts.drop(value_column), [key, "ts"]
        )

    within_max_age = micros_between("latest.ts", "ts") <= to_micros(max_age)
    joined = split_by_size(events, key, join_regular_keys, join_hot_keys, sizes)
    return joined.select(
        *df.columns, when(within_max_age, col("latest")).alias("latest")
    )


def with_session_start(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Sessionize intervals (`started_at` to `ended_at`) that overlap or are within `max_gap`.

    Adds `session_start`, the start of each interval's session. Callers should pre-aggregate events
    to one interval per time bucket of width `max_gap`, since no gap inside a bucket can end a
    session. The number of intervals per key is then bounded by the time range, not the event count.
    """
    window_spec = Window.partitionBy(*keys).orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    same_session = micros_between(max_prior_end, "started_at") <= to_micros(max_gap)
    with_starts = intervals.withColumn(
        "_opens", when(same_session, None).otherwise(col("started_at"))
    )
    return with_starts.withColumn(
        "session_start", F.max("_opens").over(window_spec)
    ).drop("_opens")
