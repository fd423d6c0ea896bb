"""Read per-file schemas from Parquet footers.

Spark reads missing columns as null, and infers a directory's schema from one file or by merging
all files. Neither reveals that an individual file lacks a column, so every footer is read here.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.storage import Storage, literal

# File systems that Arrow opens with the same URIs and credentials as Spark.
ARROW_SCHEMES = ("file", "hdfs", "s3", "gs")


def file_schemas(
    spark: SparkSession, paths: Sequence[str], columns: Collection[str]
) -> dict[str, StructType]:
    """Return each schema variant of `columns` at or below `paths`, keyed by an example file.

    Footers are read on the executors. The paths must exist and contain no wildcards.
    """
    storage = Storage(spark)
    if len(paths) == 1 and storage.is_file(paths[0]):
        return _infer_schemas_with_spark(spark, paths)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([literal(path) for path in paths]).select("path")
    sample_paths = {path.partition("/")[0]: path for path in paths}.values()
    if all(storage.scheme(path) in ARROW_SCHEMES for path in sample_paths):
        return _read_schemas_with_arrow(files, frozenset(columns))
    return _infer_schemas_with_spark(spark, [file.path for file in files.collect()])


def _read_schemas_with_arrow(
    files: DataFrame, columns: frozenset[str]
) -> dict[str, StructType]:
    def read_distinct_schemas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        uri_by_schema = {}
        for batch in batches:
            for uri in batch["path"].to_pylist():
                fs, path = FileSystem.from_uri(quote(uri, safe="/:@"))
                file_schema = pq.read_schema(path, filesystem=fs)
                pruned_schema = pa.schema(
                    field for field in file_schema if field.name in columns
                )
                uri_by_schema.setdefault(from_arrow_schema(pruned_schema).json(), uri)
        if uri_by_schema:
            yield pa.record_batch(
                {"schema": list(uri_by_schema), "path": list(uri_by_schema.values())}
            )

    coalesced_df = files.coalesce(files.sparkSession.sparkContext.defaultParallelism)
    path_by_schema = dict(
        coalesced_df.mapInArrow(
            read_distinct_schemas, "schema string, path string"
        ).collect()
    )
    return {
        path: StructType.fromJson(json.loads(schema))
        for schema, path in path_by_schema.items()
    }


def _infer_schemas_with_spark(
    spark: SparkSession, files: Sequence[str]
) -> dict[str, StructType]:
    """Infer schemas on any file system, at the cost of one small Spark job per file."""

    @inheritable_thread_target(spark)
    def infer_schema(file: str) -> StructType:
        return spark.read.parquet(literal(file)).schema

    with ThreadPoolExecutor() as pool:
        return dict(
            zip(files, (pool.map if len(files) > 1 else map)(infer_schema, files))
        )
