"""File operations on any file system accessible to the Spark session."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def literal(path: str) -> str:
    """Escape glob metacharacters so that a path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def folder_number(path: str) -> int:
    """Parse the trailing integer partition value from a path such as `log/batch=12`."""
    return int(path.rpartition("=")[2])


class Storage:
    """A thin wrapper around the Hadoop FileSystem API for readers and writers."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._path_class = self._class("org.apache.hadoop.fs.Path")
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def locate(self, path: str):
        """Return the Hadoop `FileSystem` and `Path` objects for a path."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.isFile(hadoop_path)

    def scheme(self, path: str) -> str:
        """Return the URI scheme of a path's file system, such as `hdfs`."""
        return self.locate(path)[0].getUri().getScheme()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self.locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, excluding hidden and marker files."""
        fs, hadoop_path = self.locate(pattern)
        if not (statuses := fs.globStatus(hadoop_path)):
            return []
        matches = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM to fetch them all in one Py4J call.
        paths = (
            self._class("scala.Predef")
            .genericWrapArray(matches)
            .mkString("\0")
            .split("\0")
        )
        return sorted(
            path
            for path in paths
            if not posixpath.basename(path).startswith(("_", "."))
        )

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self.locate(path)
        fs.mkdirs(hadoop_path)

    def rename(self, path: str, new_path: str) -> None:
        fs, hadoop_path = self.locate(path)
        if not fs.rename(hadoop_path, self._path_class(new_path)):
            raise OSError(f"could not rename {path} to {new_path}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self.locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        with self.publish(path) as stream:
            stream.write(text.encode())

    @contextmanager
    def publish(self, path: str) -> Iterator:
        """Like `create`, but use a temp file so an existing file stays intact until replaced."""
        parent, name = posixpath.split(path)
        temp_path = posixpath.join(parent, f"_{name}.{uuid.uuid4().hex}")
        with self.create(temp_path) as stream:
            yield stream
        fs, hadoop_path = self.locate(path)
        if not fs.rename(self._path_class(temp_path), hadoop_path):
            # HDFS requires the OVERWRITE option to rename onto an existing file.
            rename_enum = self._class("org.apache.hadoop.fs.Options$Rename")
            rename_options = self._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            context_class = self._class("org.apache.hadoop.fs.FileContext")
            context = context_class.getFileContext(fs.getUri(), self._settings)
            context.rename(self._path_class(temp_path), hadoop_path, rename_options)

    @contextmanager
    def create(self, path: str) -> Iterator:
        """Open a binary output stream, overwriting any existing file."""
        fs, hadoop_path = self.locate(path)
        with closing(fs.create(hadoop_path, True)) as stream:
            yield stream

    def copy_bytes(self, path: str, stream, size: int) -> None:
        """Append the first `size` bytes of a file to an open stream using a small buffer."""
        fs, hadoop_path = self.locate(path)
        with closing(fs.open(hadoop_path)) as source:
            self._class("org.apache.commons.io.IOUtils").copyLarge(
                source, stream, 0, size
            )

    def _class(self, name: str):
        return getattr(self._gateway.jvm, name)


class ScratchFolder:
    """A uniquely named temporary directory, deleted by `remove` or on application exit.

    These are the only directories that the library deletes.
    """

    def __init__(self, storage: Storage, parent: str) -> None:
        self.path = f"{parent}/fleetgauge-scratch-{uuid.uuid4().hex}"
        self._system, self._location = storage.locate(self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
