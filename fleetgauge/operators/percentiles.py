"""Exact order statistics per key, for keys of any size.

Percentiles use the nearest-rank method without interpolation: the p-th percentile of n values has
rank ceil(p * n / 100). A regular key's values are sorted as an array. A hot key's values are
aggregated into a histogram of distinct values and ranked in slices of similar magnitude.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    element_at,
    rint,
    size,
    sort_array,
    transform,
    when,
)

from fleetgauge.functions.numbers import signed_log
from fleetgauge.operators.skew import (
    join_skewed,
    running_sum,
    split_by_size,
    with_running_aggregates,
)
from fleetgauge.workspace import checkpoint

# Values with a relative difference above about 1 / _SLICE_RESOLUTION fall into different slices.
_SLICE_RESOLUTION = 2**12


def exact_percentiles(
    df: DataFrame, key: str, value_column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per key with `sample_count` and a column for each entry in `percentiles`."""

    def aggregate_regular_keys(subset: DataFrame) -> DataFrame:
        return _sorted_values(subset, key, value_column).select(
            key,
            size("values").cast("long").alias("sample_count"),
            *(
                _nearest_rank_percentile("values", percent).alias(name)
                for name, percent in percentiles.items()
            ),
        )

    def aggregate_hot_keys(subset: DataFrame) -> DataFrame:
        return _percentiles_from_histogram(
            subset.groupBy(key, value_column).count(), [key], value_column, percentiles
        )

    return split_by_size(df, key, aggregate_regular_keys, aggregate_hot_keys)


def median_and_spread(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Return the `median` and the median absolute deviation (`spread`) per key."""
    median = col("median")

    def aggregate_regular_keys(subset: DataFrame) -> DataFrame:
        deviations = sort_array(transform("values", lambda x: F.abs(x - median)))
        return (
            _sorted_values(subset, key, value_column)
            .withColumn("median", _nearest_rank_percentile("values", 50))
            .withColumn("distances", deviations)
            .select(
                key, median, _nearest_rank_percentile("distances", 50).alias("spread")
            )
        )

    def aggregate_hot_keys(subset: DataFrame) -> DataFrame:
        histogram = checkpoint(subset.groupBy(key, value_column).count()).rows
        medians = _percentiles_from_histogram(
            histogram, [key], value_column, {"median": 50}
        )
        deviations = (
            join_skewed(histogram, medians, key)
            .groupBy(key, median, F.abs(col(value_column) - median).alias("distance"))
            .agg(F.sum("count").alias("count"))
        )
        median_deviations = _percentiles_from_histogram(
            checkpoint(deviations).rows, [key, "median"], "distance", {"spread": 50}
        )
        return median_deviations.drop("sample_count")

    return split_by_size(df, key, aggregate_regular_keys, aggregate_hot_keys)


def _sorted_values(df: DataFrame, key: str, value_column: str) -> DataFrame:
    return df.groupBy(key).agg(sort_array(collect_list(value_column)).alias("values"))


def _nearest_rank_percentile(sorted_column: str, percent: int) -> Column:
    return element_at(
        sorted_column, ceil(size(sorted_column) * percent / 100).cast("int")
    )


def _percentiles_from_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute percentiles from a histogram with a `count` for each distinct value."""
    ranked = with_running_aggregates(
        histogram,
        keys,
        value_column,
        rint(signed_log(value_column) * _SLICE_RESOLUTION),
        at_most=running_sum("count"),
        at_least=running_sum("count", reverse=True),
    )
    total = col("at_most") + col("at_least") - col("count")
    return ranked.groupBy(*keys).agg(
        F.sum("count").alias("sample_count"),
        *(
            F.min(
                when(col("at_most") * 100 >= total * percent, col(value_column))
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )
