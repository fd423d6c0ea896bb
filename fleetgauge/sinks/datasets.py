"""Read and write Parquet datasets, optionally partitioned by date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    dayofmonth,
    lit,
    month,
    nullif,
    regexp_extract,
    replace,
    url_decode,
    year,
)

from fleetgauge.functions.times import utc_date, utc_hour_of_day
from fleetgauge.session import session_setting
from fleetgauge.storage import Storage, literal


def day_partitions(ts: Column | str = "ts") -> dict[str, Column]:
    """Return the year, month and day partition columns for a timestamp, in UTC."""
    date = utc_date(ts)
    return {"year": year(date), "month": month(date), "day": dayofmonth(date)}


def hour_partitions(ts: str = "ts") -> dict[str, Column]:
    return {**day_partitions(ts), "hour": utc_hour_of_day(ts)}


def write_dataset(
    df: DataFrame, path: str, *partition_cols: str, **options: str
) -> DataFrame:
    """Overwrite the dataset at `path` and return a DataFrame that reads it back."""
    writer = df.write.mode("overwrite").partitionBy(*partition_cols).options(**options)
    _write_parquet(df.sparkSession, writer, path)
    return df.sparkSession.read.schema(df.schema).parquet(literal(path))


def overwrite_partitions(
    df: DataFrame,
    root: str,
    partition_cols: Mapping[str, Column],
    rebalance: bool = True,
    order: Sequence[str] = (),
) -> None:
    """Write `df` to `root/<column>=<value>/...`, overwriting only the affected partitions.

    Files are staged and moved into place at the end, so rerunning after a failure neither loses
    nor duplicates rows. Rebalancing coalesces a small partition into one file and splits a large
    one across tasks. It costs a shuffle, which is not worthwhile if each task already writes to
    only a few partitions. Each file is sorted by the columns in `order`.
    """
    output_df = df.withColumns(dict(partition_cols))
    if rebalance:
        output_df = output_df.hint("rebalance", *partition_cols)
    if order:
        output_df = output_df.sortWithinPartitions(*partition_cols, *order)
    writer = output_df.write.partitionBy(*partition_cols).mode("overwrite")
    _write_parquet(
        df.sparkSession, writer.option("partitionOverwriteMode", "dynamic"), root
    )


def extend_partitions(
    df: DataFrame,
    root: str,
    partition_cols: Mapping[str, Column],
    rebalance: bool = True,
    order: Sequence[str] = (),
) -> None:
    """Like `overwrite_partitions`, but fail if any existing row would be lost.

    `df` must contain every row already stored in the affected partitions. Otherwise,
    `FileExistsError` is raised and nothing is written.
    """
    spark = df.sparkSession
    partition_names = list(partition_cols)
    if Storage(spark).glob(f"{literal(root)}/{partition_names[0]}=*"):
        partition_values = (
            nullif(col.cast("string"), lit("")) for col in partition_cols.values()
        )
        affected_partitions_df = df.select(
            array(*partition_values).alias("_folder")
        ).distinct()
        stored_df = spark.read.schema(df.schema).parquet(
            literal(root), recursiveFileLookup=True
        )
        stored_df = stored_df.withColumn(
            "_folder", array(*map(_partition_path_value, partition_names))
        )
        replaced_df = stored_df.join(
            affected_partitions_df, "_folder", "left_semi"
        ).drop("_folder")
        if missing_count := replaced_df.exceptAll(df).count():
            raise FileExistsError(
                f"{root} holds {missing_count} rows that this load would remove; "
                "give it a delivery name of its own to add it to them"
            )
    overwrite_partitions(df, root, partition_cols, rebalance, order)


def _partition_path_value(level: str) -> Column:
    """Extract the value of partition column `level` from each row's file path."""
    value = regexp_extract("_metadata.file_path", f".*/{level}=([^/]*)/", 1)
    # The value is percent-encoded twice: once for the directory name and once for the URI.
    for _ in range(2):
        value = url_decode(replace(value, lit("+"), lit("%2B")))
    return nullif(value, lit("__HIVE_DEFAULT_PARTITION__"))


def read_partitions(
    spark: SparkSession, schema: str, paths: Sequence[str]
) -> DataFrame:
    """Read the given partition paths. With no paths, the plan optimizes to an empty relation."""
    df = spark.read.schema(schema).parquet(*map(literal, paths))
    return df if paths else df.limit(0)


def _write_parquet(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    # Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping.
    with session_setting(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        writer.parquet(path)
