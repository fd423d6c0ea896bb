"""Read tables stored at `<folder>/<name>.parquet`, as a single file or a directory."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from fleetgauge.sources.footers import file_schemas
from fleetgauge.sources.schemas import SCHEMAS, check_schema
from fleetgauge.storage import Storage

# Sentinels that the streaming Parquet reader returns instead of null when a file lacks a column.
# These are arbitrary values that no collector sends.
_MISSING_COLUMN_SENTINELS = {
    "string": "'absent-5f0c1e7a-93d4-4b68-a2c1-7e9d30b8f461'",
    "int": "-2038074743",
    "bigint": "-8713209461587320417L",
    "double": "-1.2938475610293847E307",
    "timestamp": "TIMESTAMP '1601-03-07 04:19:53.718264Z'",
}


class Inventory(NamedTuple):
    """The three lookup tables that describe the cloud's VMs."""

    vm_info: DataFrame
    rid_to_id: DataFrame
    mac_to_rid: DataFrame


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, after validating each file against it."""
    path = table_path(folder, name)
    _check_file_schemas(spark, path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path, recursiveFileLookup=True)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables, listing and validating their files concurrently."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(read_table), spark, folder, name
            )
            for name in names
        ]
        return [future.result() for future in futures]


def read_inventory(spark: SparkSession, folder: str) -> Inventory:
    return Inventory(*read_tables(spark, folder, *Inventory._fields))


def read_feed(
    spark: SparkSession, folder: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream a log table's existing and newly arriving files with its declared schema.

    Existing files are validated immediately. A later file fails the query before its batch is
    written if a column that the query uses is missing or has the wrong type.
    """
    path = table_path(folder, name)
    expected_schema = SCHEMAS[name]
    _check_file_schemas(spark, path, expected_schema)
    fields_with_sentinels = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _missing_column_sentinel(field)},
        )
        for field in expected_schema
    ]
    reader = spark.readStream.schema(StructType(fields_with_sentinels))
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path, recursiveFileLookup=True).selectExpr(
        *(
            f"if({field.name} = {_missing_column_sentinel(field)}, raise_error(_metadata.file_path || "
            f"': column {field.name} is missing'), {field.name}) AS {field.name}"
            for field in expected_schema
        )
    )


def _missing_column_sentinel(field: StructField) -> str:
    return _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]


def _check_file_schemas(
    spark: SparkSession, path: str, expected_schema: StructType
) -> None:
    if paths := Storage(spark).glob(path):
        for file, actual_schema in file_schemas(
            spark, paths, expected_schema.names
        ).items():
            check_schema(actual_schema, expected_schema, file)
