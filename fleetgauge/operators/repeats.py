"""Deduplicate rows and range-partition them for storage in a single shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators import skew

ROWS_PER_FILE = 1_000_000


def count_duplicates(
    df: DataFrame, order: Sequence[str], value_column: str, *group_by: Column | str
) -> DataFrame:
    """Count rows per key hash and `group_by`, for use as `sizes` in `merge_duplicates`."""
    return skew.count_by_hash(df, _keys(df, order, value_column), *group_by)


def merge_duplicates(
    df: DataFrame,
    order: Sequence[str],
    value_column: str,
    agg_func: Callable[[str], Column],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate rows that differ only in `value_column`, using `agg_func` (`F.min` or `F.max`).

    Rows are range-partitioned by the `order` columns, with at most about `ROWS_PER_FILE` rows per
    task. If `order` starts with the table's partition columns, the result can be written without
    another shuffle: each task writes to few directories, and similar rows share a file, which
    improves compression.

    Range partitioning cannot split the duplicates of one row across tasks. Rows are therefore
    first counted by key hash, and those in hot hash buckets are pre-aggregated, starting map-side.
    A caller that already counts the rows can skip that pass with `sizes` from `count_duplicates`.
    """
    keys = _keys(df, order, value_column)

    def deduplicate(subset: DataFrame) -> DataFrame:
        return (
            subset.groupBy(*keys)
            .agg(agg_func(value_column).alias(value_column))
            .select(*df.columns)
        )

    reduced_df, row_count = skew.reduce_hot_keys(df, keys, deduplicate, sizes)
    tasks = skew.task_count(df.sparkSession, row_count, ROWS_PER_FILE)
    return deduplicate(reduced_df.repartitionByRange(tasks, *keys))


def _keys(df: DataFrame, order: Sequence[str], value_column: str) -> list[str]:
    return [
        *order,
        *(name for name in df.columns if name not in (*order, value_column)),
    ]
