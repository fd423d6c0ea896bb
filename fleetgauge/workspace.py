"""Shared cluster storage for run files and for checkpoints that survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetgauge.session import session_setting
from fleetgauge.sinks.datasets import write_dataset
from fleetgauge.storage import ScratchFolder, Storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_ROWS_PER_LIGHT_TASK = 200_000

# Broadcast join threshold for iterative algorithms, in bytes.
LOOP_BROADCAST_BYTES = 64 * 2**10
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetgauge-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory for a run's persistent output."""
    return f"{shared_folder(spark)}/fleetgauge-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> ScratchFolder:
    return ScratchFolder(Storage(spark), shared_folder(spark))


@dataclass(frozen=True)
class Checkpoint:
    """A DataFrame materialized in the shared directory, with metrics observed during the write.

    The data is readable until `discard` is called, the checkpoint's `with` block exits, or the
    application ends.
    """

    rows: DataFrame
    count: int
    figures: dict[str, Any]
    folder: ScratchFolder

    def fits_broadcast(self) -> bool:
        """Return whether the checkpoint's on-disk size is within the broadcast join threshold."""
        spark = self.rows.sparkSession
        return Storage(spark).size(self.folder.path) <= _get_broadcast_threshold(spark)

    def in_few_tasks(self, derived_df: DataFrame) -> DataFrame:
        """Coalesce a cheap transformation of this checkpoint based on the checkpoint's row count.

        A session tuned for large inputs would otherwise produce many tiny tasks and small files.
        """
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return derived_df.coalesce(max(parallelism, self.count // _ROWS_PER_LIGHT_TASK))

    def advance(self, df: DataFrame, **metrics: Column) -> Checkpoint:
        """Checkpoint the next iteration's state before discarding this checkpoint."""
        next_checkpoint = checkpoint(df, **metrics)
        self.discard()
        return next_checkpoint

    def discard(self) -> None:
        self.folder.remove()

    def __enter__(self) -> Checkpoint:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def checkpoint(df: DataFrame, **metrics: Column) -> Checkpoint:
    """Materialize `df` to reliable storage and compute the aggregate `metrics` in the same pass.

    The data is written as Parquet, so downstream steps benefit from column pruning and Spark
    chooses between broadcast and shuffle joins based on the table's actual size.
    """
    folder = new_scratch_folder(df.sparkSession)
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.count("*").alias("_count"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    materialized_df = write_dataset(observed_df, folder.path)
    metric_values = dict(observation.get)
    return Checkpoint(
        materialized_df, metric_values.pop("_count"), metric_values, folder
    )


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the broadcast thresholds so that a loop broadcasts only tiny tables.

    Broadcasting first collects the table on the driver. A loop would incur that cost for every join
    in every iteration, at many times the on-disk size that Spark uses as its estimate.
    """
    with ExitStack() as stack:
        for key in (_BROADCAST_THRESHOLD_KEY, _ADAPTIVE_BROADCAST_THRESHOLD_KEY):
            threshold = min(_get_broadcast_threshold(spark, key), LOOP_BROADCAST_BYTES)
            stack.enter_context(session_setting(spark, key, str(threshold)))
        yield


def _get_broadcast_threshold(
    spark: SparkSession, key: str = _BROADCAST_THRESHOLD_KEY
) -> int:
    setting = (
        (spark.conf.get(key, None) or spark.conf.get(_BROADCAST_THRESHOLD_KEY))
        .strip()
        .lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t").index(unit)
