"""Direct binary file I/O from Spark tasks, on any filesystem that Arrow supports."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetgauge.storage import Storage, literal


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its full URI. Raise `FileExistsError` if not empty."""
    storage = Storage(spark)
    if storage.glob(f"{literal(folder)}/*"):
        raise FileExistsError(f"{folder} is not empty")
    storage.make_folder(folder)
    fs, path = storage.locate(folder)
    return fs.makeQualified(path).toString()


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Return file and file_bytes for the non-empty files at `path` whose names match `pattern`."""
    files = spark.read.format("binaryFile").load(path, pathGlobFilter=pattern)
    return files.select(col("path").alias("file"), col("length").alias("file_bytes"))


@contextmanager
def task_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield the URI of the current task's output file and a stream for writing to it.

    Data is written to a hidden temporary file that is renamed on success. The final name depends
    only on the partition ID, so a retry overwrites earlier output and a failed attempt leaves no
    visible file.
    """
    fs, path = _resolve_filesystem(folder)
    name = f"part-{TaskContext.get().partitionId():08d}{suffix}"
    temp_path = posixpath.join(path, f".{name}.{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield f"{folder}/{name}", stream
    fs.move(temp_path, posixpath.join(path, name))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop returns URIs without percent-encoding, but Arrow expects it.
    return FileSystem.from_uri(quote(uri, safe="/:@"))
