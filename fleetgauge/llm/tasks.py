"""Helpers for running Arrow code in Spark tasks and checkpointing the results."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession

from fleetgauge.session import session_setting
from fleetgauge.storage import Storage
from fleetgauge.workspace import Checkpoint, checkpoint, new_scratch_folder

Batches = Iterator[pa.RecordBatch]

_shipped_to: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    if spark.sparkContext in _shipped_to:
        return
    package = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(package.rglob("*.py")):
            zip_file.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    path = f"{new_scratch_folder(spark).path}/{package.name}-{uuid.uuid4().hex}.zip"
    with Storage(spark).create(path) as stream:
        stream.write(archive.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_to.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, first shipping this library to the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def save(df: DataFrame, **metrics: Column) -> Checkpoint:
    """Write a zstd-compressed checkpoint and immediately clean up its upstream shuffle files."""
    spark = df.sparkSession
    with (
        session_setting(spark, "spark.sql.parquet.compression.codec", "zstd"),
        session_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
    ):
        return checkpoint(df, **metrics)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges whose total size is at most `limit`.

    An item larger than the limit gets its own range.
    """
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Batches:
    """Split batches to at most `max_bytes` of `column` each. An oversized row gets its own batch."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in chunk_ranges(sizes, max_bytes):
            yield batch.slice(start, stop - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def find_sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted `keys` and return the matches' indices in `values` and in `keys`."""
    if not len(keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    found = np.flatnonzero(keys[positions] == values)
    return found, positions[found]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
