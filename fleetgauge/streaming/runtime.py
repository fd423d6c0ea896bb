"""Shared streaming utilities: query lifecycle, event-time checks, watermarks and writers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fleetgauge.functions.times import (
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    time_bucket_index,
)
from fleetgauge.session import session_setting
from fleetgauge.sources.schemas import SchemaError

# A row is on time if it arrives at most this long before or after its event time.
EVENT_TIME_TOLERANCE = HOUR

# Streams are read in arrival order, so an on-time row lags any earlier row by at most twice the
# tolerance. With this delay, the watermark only evicts state and never drops an on-time row.
_WATERMARK_DELAY = f"{2 * EVENT_TIME_TOLERANCE // SECOND + 1} seconds"

# Parquet's default dictionary page fills up at 26,000 UUIDs, then falls back to plain encoding.
LARGE_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": str(32 * 2**20)}

_STREAM_SETTINGS = {
    **LARGE_DICTIONARY_OPTIONS,
    # Keep state on the executors' disks instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output waits for the watermark, so an empty micro-batch has nothing to emit.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Matches the stream source's missing-column error and Spark's type-mismatch error for a file.
_SCHEMA_ERROR_PATTERN = re.compile(
    r"\w+:/\S+(: column \w+ is missing|\. Data type mismatches.*)"
)


@dataclass(frozen=True)
class LiveJob:
    """A job's streaming queries, with a `read` callable that returns its current output table.

    Each query has a checkpoint under the job's output directory and an idempotent sink, so a job
    restarted with the same directory resumes where it stopped.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def running(self, every: timedelta) -> AbstractContextManager[list[StreamingQuery]]:
        """Run the queries for the duration of a `with` block, at the given trigger interval."""
        return self._started(processingTime=f"{every.total_seconds()} seconds")

    def process_available(self) -> None:
        """Process all available input, then stop."""
        with self._started(availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()

    @contextmanager
    def _started(self, **trigger: object) -> Iterator[list[StreamingQuery]]:
        queries = []
        try:
            with ExitStack() as stack:
                for key, value in _STREAM_SETTINGS.items():
                    stack.enter_context(session_setting(self.spark, key, value))
                queries.extend(
                    writer.trigger(**trigger).start() for writer in self.writers
                )
            yield queries
        except StreamingQueryException as error:
            if error_match := _SCHEMA_ERROR_PATTERN.search(str(error)):
                raise SchemaError(error_match.group()) from error
            raise
        finally:
            for query in queries:
                query.stop()


def is_on_time() -> Column:
    """Return whether ts is set and within `EVENT_TIME_TOLERANCE` of recorded_at; never null."""
    return (
        F.abs(micros_between("ts", "recorded_at")) <= to_micros(EVENT_TIME_TOLERANCE)
    ).eqNullSafe(True)


def with_watermark(on_time_df: DataFrame) -> DataFrame:
    return on_time_df.withWatermark("ts", _WATERMARK_DELAY)


def deduplicate_with_watermark(on_time_df: DataFrame) -> DataFrame:
    """Deduplicate across micro-batches, keeping state only while a duplicate can be on time.

    Streaming deduplication shuffles all duplicates of a row to one task, so each task first
    deduplicates its own Arrow batches to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return with_watermark(
        on_time_df.mapInArrow(deduplicate_batches, on_time_df.schema)
    ).dropDuplicates()


def count_within_partitions(
    df: DataFrame, key: str, bucket_width: timedelta
) -> DataFrame:
    """Return `key`, the latest ts and a partial `count` for each key and time bucket.

    This map-side aggregation needs no shuffle or state and reduces hot keys to a few rows per task.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by([key, "slot"])
            counts = grouped.aggregate([("ts", "max"), ([], "count_all")])
            counts = counts.select([key, "ts_max", "count_all"])
            yield from counts.rename_columns([key, "ts", "count"]).to_batches()

    # Reuse the ts field to preserve its watermark metadata.
    schema = StructType([df.schema[key], df.schema["ts"]]).add("count", "long")
    return df.select(
        key, "ts", time_bucket_index("ts", bucket_width).alias("slot")
    ).mapInArrow(compute_partial_counts, schema)


def foreach_batch_writer(
    df: DataFrame,
    out_dir: str,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Pass each micro-batch's new or updated rows to `write_batch`, which must be idempotent."""
    writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
    return writer.option("checkpointLocation", f"{out_dir}/checkpoints/{name}")


def side_output_writer(df: DataFrame, out_dir: str, name: str) -> DataStreamWriter:
    """Append rows to the Parquet dataset `<out_dir>/<name>` with exactly-once semantics."""
    return df.writeStream.format("parquet").options(
        path=f"{out_dir}/{name}", checkpointLocation=f"{out_dir}/checkpoints/{name}"
    )


def untimely_rows_writer(
    stream_df: DataFrame, out_dir: str, stream_name: str
) -> DataStreamWriter:
    """Route rows that fail `is_on_time` to the side output `<out_dir>/untimely_<stream_name>`."""
    return side_output_writer(
        stream_df.filter(~is_on_time()), out_dir, f"untimely_{stream_name}"
    )
