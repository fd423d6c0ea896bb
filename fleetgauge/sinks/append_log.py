"""An append-only, deduplicated Parquet log partitioned by date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_micros, unix_micros

from fleetgauge.operators.repeats import merge_duplicates
from fleetgauge.sinks.datasets import (
    day_partitions,
    read_partitions,
    overwrite_partitions,
)
from fleetgauge.storage import Storage, folder_number, literal

# Above this limit, a batch's per-month time filters are collapsed into a single range.
_MAX_TIME_RANGES = 16


class AppendLog:
    """Store rows in `<root>/<top_folders>/year=/month=/day=/batch=<n>`, based on `time_column`.

    Batches are deduplicated against the log itself. A duplicate has the same timestamp as its
    original, so only the days and time ranges in the batch are read back. There is no growing
    state store, and duplicates are detected however late they arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        time_column: str,
        top_folders: Mapping[str, Column] | None = None,
    ) -> None:
        self._spark = spark
        self._root = root
        self._schema = schema
        self._time = time_column
        self._top_folders = dict(top_folders or {})

    def read(self) -> DataFrame:
        return read_partitions(
            self._spark, self._schema, self._batch_folders("year=*/month=*/day=*")
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append rows not found in earlier batches. A retried batch overwrites its own partitions.

        A single shuffle deduplicates both within the batch and against stored rows. Rows are also
        sorted by all columns, which improves compression.
        """
        stored_df = self._possible_originals(batch_id, df).withColumn(
            "_stored", lit(True)
        )
        partition_cols = {**self._top_folders, **day_partitions(self._time)}
        combined_df = (
            df.withColumn("_stored", lit(False))
            .unionByName(stored_df)
            .withColumns(partition_cols)
        )
        deduplicated_df = merge_duplicates(
            combined_df, list(partition_cols), "_stored", F.max
        )
        new_df = deduplicated_df.filter(~col("_stored")).select(*df.columns)
        output_partition_cols = {**partition_cols, "batch": lit(batch_id)}
        overwrite_partitions(
            new_df, self._root, output_partition_cols, rebalance=False, order=df.columns
        )

    def _possible_originals(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Read rows from earlier batches within the days and time ranges covered by `df`."""
        epoch_micros = unix_micros(self._time)
        date_cols = day_partitions(self._time)
        months_df = df.groupBy(date_cols["year"], date_cols["month"]).agg(
            collect_set(date_cols["day"]), F.min(epoch_micros), F.max(epoch_micros)
        )
        paths, time_ranges = [], []
        for year, month, days, *bounds in sorted(months_df.collect()):
            days_csv = ",".join(map(str, days))
            batch_paths = self._batch_folders(
                f"year={year}/month={month}/day={{{days_csv}}}"
            )
            if earlier_paths := [
                path for path in batch_paths if folder_number(path) < batch_id
            ]:
                paths += earlier_paths
                time_ranges.append(bounds)
        if len(time_ranges) > _MAX_TIME_RANGES:
            time_ranges = [(time_ranges[0][0], time_ranges[-1][1])]
        time_filter = lit(False)
        for bounds in time_ranges:
            time_filter |= col(self._time).between(
                *(timestamp_micros(lit(bound)) for bound in bounds)
            )
        return read_partitions(self._spark, self._schema, paths).filter(time_filter)

    def _batch_folders(self, date_glob: str) -> list[str]:
        prefix_globs = (f"{name}=*" for name in self._top_folders)
        return Storage(self._spark).glob(
            "/".join([literal(self._root), *prefix_globs, date_glob, "batch=*"])
        )
