"""Correlate a VM's hourly CPU with its incoming traffic and with other VMs on the same host."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    covar_pop,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from fleetgauge.functions.times import HOUR, time_bucket_index
from fleetgauge.operators.inventory import attached_macs, vm_attributes
from fleetgauge.operators.links import finite_flows, pair_means
from fleetgauge.operators.meters import cpu_means, finite_cpu_samples
from fleetgauge.operators.skew import join_skewed
from fleetgauge.operators.usage import COMPARISON_DECIMALS

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A series whose range (max - min) is below this is treated as constant and has no correlation.
MIN_SPAN = 1e-6

# The matrix estimate of a correlation is assumed accurate to within _SCREEN_MARGIN, unless the
# centered sum of squares is below _CANCELLATION_TOLERANCE times the sum of squares it was derived
# from (catastrophic cancellation).
_SCREEN_MARGIN = 1e-3
_CANCELLATION_TOLERANCE = 1e-9

_PAIRS_PER_CHUNK = 4096
_PAIR_SCHEMA = (
    "hostname string, rid_a string, rid_b string, hour_count long, correlation double"
)


def cpu_traffic_correlation(
    samples: DataFrame, flows: DataFrame, mac_to_rid: DataFrame, min_hours: int = 6
) -> DataFrame:
    """Correlate each VM's hourly CPU with its incoming bandwidth; `slope` is CPU per kbit/s."""
    hour = time_bucket_index("ts", HOUR).alias("hour")
    pairs = pair_means(finite_flows(flows), hour)
    incoming = (
        join_skewed(pairs, attached_macs(mac_to_rid, "dst_mac"), "dst_mac")
        .groupBy("rid", "hour")
        .agg(F.sum("bandwidth").alias("incoming"))
    )
    x, y = col("incoming"), col("cpu_util")
    has_variance = (F.max(x) - F.min(x) >= MIN_SPAN) & (F.max(y) - F.min(y) >= MIN_SPAN)
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return (
        cpu_means(finite_cpu_samples(samples), hour)
        .join(incoming, ["rid", "hour"])
        .groupBy("rid")
        .agg(
            F.count("*").alias("hour_count"),
            when(has_variance, correlation).alias("correlation"),
            when(has_variance, try_divide(covar_pop(x, y), var_pop(x))).alias("slope"),
        )
        .where(col("hour_count") >= min_hours)
    )


def cohosted_cpu_correlation(
    samples: DataFrame,
    vm_info: DataFrame,
    min_correlation: float = 0.7,
    min_hours: int = 12,
    block_size: int = 256,
) -> DataFrame:
    """Find pairs of VMs on the same host whose hourly CPU correlates over their shared hours.

    Each host's VMs are hashed into blocks of about `block_size`. Each tile of the correlation
    matrix is computed by matrix multiplication in one task, so a very large host is distributed
    across the cluster and only qualifying pairs are materialized as rows.
    """
    vm_hosts = vm_attributes(vm_info, "hostname").where(col("hostname").isNotNull())
    hosts = vm_hosts.groupBy("hostname").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    series = (
        cpu_means(
            finite_cpu_samples(samples), time_bucket_index("ts", HOUR).alias("hour")
        )
        .groupBy("rid")
        .agg(collect_list(struct("hour", "cpu_util")).alias("points"))
        .where(size("points") >= min_hours)
        .join(join_skewed(vm_hosts, hosts, "hostname"), "rid")
        .withColumn("block", pmod(xxhash64("rid"), col("blocks")))
        .withColumn("other_block", explode(sequence(lit(0), col("blocks") - 1)))
    )
    tiles = series.select(
        "hostname",
        least("block", "other_block").alias("row_block"),
        greatest("block", "other_block").alias("column_block"),
        "block",
        "rid",
        "points.hour",
        "points.cpu_util",
    )
    pairs = tiles.groupBy("hostname", "row_block", "column_block").applyInPandas(
        lambda tile: _correlated_pairs(
            tile, min_correlation - _SCREEN_MARGIN, min_hours
        ),
        _PAIR_SCHEMA,
    )
    return pairs.where(
        F.round("correlation", COMPARISON_DECIMALS) >= min_correlation
    ).withColumns(
        {"rid_a": least("rid_a", "rid_b"), "rid_b": greatest("rid_a", "rid_b")}
    )


def _correlated_pairs(
    tile: pd.DataFrame, threshold: float, min_hours: int
) -> pd.DataFrame:
    """Screen a tile's VM pairs and return those whose exact correlation is at least `threshold`."""
    values = _hour_matrix(tile)
    rows = np.flatnonzero(tile["block"].to_numpy() == tile["row_block"].iat[0])
    columns = np.flatnonzero(tile["block"].to_numpy() == tile["column_block"].iat[0])
    is_candidate = _screen_candidate_pairs(
        values[rows], values[columns], threshold, min_hours
    )
    if tile["row_block"].iat[0] == tile["column_block"].iat[0]:
        is_candidate = np.triu(is_candidate, 1)
    row_idx, col_idx = np.nonzero(is_candidate)
    idx_a, idx_b = rows[row_idx], columns[col_idx]

    hour_count = np.empty(len(idx_a), np.int64)
    correlation = np.empty(len(idx_a))
    for start in range(0, len(idx_a), _PAIRS_PER_CHUNK):
        chunk = slice(start, start + _PAIRS_PER_CHUNK)
        x, y = values[idx_a[chunk]], values[idx_b[chunk]]
        hour_count[chunk], correlation[chunk] = _pearson(x, y)
    is_correlated = correlation >= threshold
    rids = tile["rid"].to_numpy()
    return pd.DataFrame(
        {
            "hostname": tile["hostname"].iat[0],
            "rid_a": rids[idx_a[is_correlated]],
            "rid_b": rids[idx_b[is_correlated]],
            "hour_count": hour_count[is_correlated],
            "correlation": correlation[is_correlated],
        }
    )


def _hour_matrix(tile: pd.DataFrame) -> np.ndarray:
    """Pivot a tile into a VM-by-hour CPU matrix, with NaN for missing hours."""
    hours, col_idx = np.unique(
        np.concatenate(tile["hour"].to_numpy()), return_inverse=True
    )
    row_idx = np.repeat(
        np.arange(len(tile)), [len(vm_hours) for vm_hours in tile["hour"]]
    )
    values = np.full((len(tile), len(hours)), np.nan)
    values[row_idx, col_idx] = np.concatenate(tile["cpu_util"].to_numpy())
    return values


def _screen_candidate_pairs(
    x: np.ndarray, y: np.ndarray, threshold: float, min_hours: int
) -> np.ndarray:
    """Return a mask of the (`x` row, `y` row) pairs that the matrix estimate cannot rule out."""
    has_x, has_y = (np.isfinite(arr).astype(float) for arr in (x, y))
    x, y = (
        np.nan_to_num(arr - np.nanmean(arr, axis=1, keepdims=True)) for arr in (x, y)
    )
    with np.errstate(all="ignore"):
        count = has_x @ has_y.T
        sum_x = x @ has_y.T
        sum_y = has_x @ y.T
        sum_sq_x = x**2 @ has_y.T
        sum_sq_y = has_x @ (y**2).T
        sq_dev_x = sum_sq_x - sum_x**2 / count
        sq_dev_y = sum_sq_y - sum_y**2 / count
        estimate = (
            (x @ y.T - sum_x * sum_y / count) / np.sqrt(sq_dev_x) / np.sqrt(sq_dev_y)
        )
    is_stable = (sq_dev_x > _CANCELLATION_TOLERANCE * sum_sq_x) & (
        sq_dev_y > _CANCELLATION_TOLERANCE * sum_sq_y
    )
    is_constant = (sum_sq_x == 0) | (sum_sq_y == 0)
    return (count >= min_hours) & ~is_constant & ~(is_stable & (estimate < threshold))


def _pearson(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise shared hour count and Pearson correlation (NaN for a constant series)."""
    is_shared = np.isfinite(x) & np.isfinite(y)
    x, y = (np.where(is_shared, arr, np.nan) for arr in (x, y))
    span_x, span_y = (np.nanmax(arr, axis=1) - np.nanmin(arr, axis=1) for arr in (x, y))
    x, y = (
        np.nan_to_num(arr - np.nanmean(arr, axis=1, keepdims=True)) for arr in (x, y)
    )
    with np.errstate(all="ignore"):
        correlation = (
            (x * y).sum(axis=1) / np.linalg.norm(x, axis=1) / np.linalg.norm(y, axis=1)
        )
    return is_shared.sum(axis=1), np.where(
        np.minimum(span_x, span_y) >= MIN_SPAN, correlation, np.nan
    )
