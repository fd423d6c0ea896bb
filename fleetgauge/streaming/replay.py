"""Backfill a streaming job from stored logs. Rerun with the same `out_dir` to resume."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from fleetgauge.session import session_setting
from fleetgauge.sinks.datasets import write_dataset
from fleetgauge.sources.schemas import LOG_TABLES
from fleetgauge.sources.tables import read_tables, table_path
from fleetgauge.storage import Storage, folder_number, literal
from fleetgauge.streaming.catalog import JobBuilder, build_job, input_tables
from fleetgauge.streaming.runtime import LARGE_DICTIONARY_OPTIONS
from fleetgauge.workspace import new_run_folder, new_scratch_folder

# Process a backlog in micro-batches of this size, so an interruption loses at most one batch.
BACKLOG_BATCH_BYTES = 256 * 2**30

# Micro-batch size for stateful jobs, in on-disk bytes per core.
DELIVERY_BYTES_PER_CORE = 32 * 2**20

_LOG_BYTES_PER_STATE_PARTITION = 16 * 2**20
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 64
_COPY_OPTIONS = {**LARGE_DICTIONARY_OPTIONS, "compression": "zstd"}


def replay_in_place(
    build: JobBuilder, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Stream the log files in place through a job that does not depend on row order."""
    out_dir = out_dir or new_run_folder(spark)
    job = build_job(
        build, spark, data_dir, out_dir, max_batch_bytes=BACKLOG_BATCH_BYTES
    )
    job.process_available()
    return job.read()


def replay_by_arrival(
    build: JobBuilder, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Replay the logs unmodified in recorded_at order and return the job's output table.

    Stored logs may be unordered, but a job's watermark relies on arrival order. Replaying them in
    fixed-size micro-batches bounds the state to two batches plus what the watermark retains.
    This requires a staged copy of the logs, which is kept in `out_dir` so a restart can resume.
    Without `out_dir`, the copy is written to a scratch directory and deleted afterwards.
    """
    if out_dir is not None:
        return _replay_deliveries(build, spark, data_dir, out_dir, out_dir)
    scratch_folder = new_scratch_folder(spark)
    try:
        return _replay_deliveries(
            build, spark, data_dir, new_run_folder(spark), scratch_folder.path
        )
    finally:
        scratch_folder.remove()


def _replay_deliveries(
    build: JobBuilder, spark: SparkSession, data_dir: str, out_dir: str, copy_dir: str
) -> DataFrame:
    storage = Storage(spark)
    staging_dir = f"{copy_dir}/replay_waiting"
    feed_dir = f"{copy_dir}/replay_inbox"
    log_names = [name for name in input_tables(build) if name in LOG_TABLES]
    log_bytes = sum(storage.size(table_path(data_dir, name)) for name in log_names)
    if not storage.exists(feed_dir):
        batch_bytes = DELIVERY_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        tables = read_tables(spark, data_dir, *log_names)
        for name, df in zip(
            log_names, _assign_delivery_ids(tables, math.ceil(log_bytes / batch_bytes))
        ):
            _write_deliveries(df, f"{staging_dir}/{name}")

    pending_moves = defaultdict(list)
    for name in log_names:
        storage.make_folder(table_path(feed_dir, name))
        for delivery_dir in storage.glob(f"{literal(staging_dir)}/{name}/delivery=*"):
            delivery_id = folder_number(delivery_dir)
            pending_moves[delivery_id].append(
                (delivery_dir, f"{table_path(feed_dir, name)}/{delivery_id}")
            )

    job = build_job(build, spark, data_dir, out_dir, feed_dir=feed_dir)
    with session_setting(
        spark,
        _SHUFFLE_PARTITIONS_KEY,
        str(_choose_state_partition_count(spark, log_bytes)),
    ):
        # An interrupted run may have moved only part of a delivery, whose logs must arrive together.
        delivered_ids = {
            int(path.rpartition("/")[2])
            for path in storage.glob(f"{literal(feed_dir)}/*/*")
        }
        for delivery_id in sorted({*pending_moves, *sorted(delivered_ids)[-1:]}):
            for source, target in pending_moves[delivery_id]:
                storage.rename(source, target)
            job.process_available()
    return job.read()


def _write_deliveries(df: DataFrame, path: str) -> None:
    """Write a copy of a log partitioned by delivery, at roughly its original on-disk size.

    Each task keeps a concurrent file writer open per delivery. Otherwise Spark would sort the
    task's rows by delivery and spill many times their on-disk size.
    """
    with session_setting(df.sparkSession, _MAX_OPEN_FILES_KEY, str(_MAX_OPEN_FILES)):
        write_dataset(df, path, "delivery", **_COPY_OPTIONS)


def _assign_delivery_ids(logs: Sequence[DataFrame], count: int) -> list[DataFrame]:
    """Add a `delivery` column that buckets all logs by `count` shared arrival-time quantiles."""
    arrival = (
        coalesce(unix_micros("recorded_at"), lit(0)).cast("double").alias("arrival")
    )
    boundaries = set()
    if count > 1:
        arrivals = reduce(DataFrame.union, (log.select(arrival) for log in logs))
        probabilities = [i / count for i in range(1, count)]
        boundaries = set(
            arrivals.approxQuantile("arrival", probabilities, 0.05 / count)
        )
    if not boundaries:
        return [log.withColumn("delivery", lit(0)) for log in logs]
    splits = [-math.inf, *sorted(boundaries), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="arrival", outputCol="delivery")
    delivery_id = col("delivery").cast("int")
    return [
        bucketizer.transform(log.select("*", arrival)).select(*log.columns, delivery_id)
        for log in logs
    ]


def _choose_state_partition_count(spark: SparkSession, log_bytes: int) -> int:
    """Return the session's shuffle partition count, reduced for small logs.

    Spark cannot coalesce state store partitions, and each one writes files in every micro-batch.
    """
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        log_bytes // _LOG_BYTES_PER_STATE_PARTITION,
    )
    return min(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), target_partitions)
