"""Folder operations on the cluster's shared storage, using the Hadoop FileSystem API."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tidemark.session import is_local


@cache
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


@dataclass(frozen=True)
class Folder:
    """A path that Spark can read and write: local, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _resolved(self):
        path_class, hadoop_conf = _get_hadoop_handles(self.spark.sparkContext)
        hadoop_path = path_class(self.path)
        return hadoop_path.getFileSystem(hadoop_conf), hadoop_path

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, hadoop_path = self._resolved
        return fs.exists(hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        fs, hadoop_path = self._resolved
        return fs.isFile(hadoop_path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        fs, hadoop_path = self._resolved
        fs.mkdirs(hadoop_path)

    def uri(self) -> str:
        """Return the fully qualified URI, as required for catalog locations."""
        fs, hadoop_path = self._resolved
        return fs.makeQualified(hadoop_path).toString()

    def sql_literal(self) -> str:
        """Return :meth:`uri` as an escaped Spark SQL string literal."""
        return "'" + self.uri().replace("\\", "\\\\").replace("'", "\\'") + "'"

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolved
        if not fs.exists(hadoop_path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        fs, hadoop_path = self._resolved
        return fs.getContentSummary(hadoop_path).getLength()

    def rename_to(self, destination: Folder) -> None:
        """Rename the file or folder. The destination must not already exist."""
        fs, source = self._resolved
        if destination.exists() or not fs.rename(source, destination._resolved[1]):
            raise OSError(f"Could not move {self.path} to {destination.path}")

    def new_child(self, name: str) -> ManagedFolder:
        """Create a subfolder, failing if it exists. Only folders made this way can be deleted."""
        child = ManagedFolder(self.spark, (self / name).path)
        if child.exists():
            raise FileExistsError(child.path)
        child.create()
        return child

    def unique_child(self, prefix: str) -> ManagedFolder:
        """Create a uniquely named subfolder with the given prefix."""
        return self.new_child(f"{prefix}-{uuid.uuid4().hex}")


class ManagedFolder(Folder):
    """A folder created by this process and therefore safe to delete."""

    def write(self, name: str, content: bytes) -> Folder:
        """Write a small file to the folder without overwriting, and return its path."""
        fs, hadoop_path = (self / name)._resolved
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)
        return self / name

    def move(self, name: str, destination: Folder) -> None:
        """Move one of the folder's entries into another folder."""
        (self / name).rename_to(destination / name)

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = self._resolved
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder on application exit, when no query plan can still read it."""
        fs, hadoop_path = self._resolved
        fs.deleteOnExit(hadoop_path)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors, configured by ``spark.checkpoint.dir``.

    Falls back to a temporary folder only in local mode, where executors share one disk.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        path = context.getCheckpointDir()
    return Folder(spark, path)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return a job's output folder: ``out_dir`` if set, or a new one under the shared folder."""
    return (
        Folder(spark, out_dir)
        if out_dir
        else get_shared_folder(spark).unique_child("output")
    )
