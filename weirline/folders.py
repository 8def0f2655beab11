"""Directory utilities for any Hadoop file system that Spark is configured to use.

Existing data is never overwritten. Output is written to a hidden staging directory and then renamed
into place, so readers never see partial results. Like Spark's streaming checkpoints, this requires
a file system with atomic renames.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

from weirline.session import is_local


class Folder:
    """A path wrapper that exposes the file system operations used by the sinks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        fs, path = self._located
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._located
        return fs.isFile(path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        fs, path = self._located
        return fs.getContentSummary(path).getLength()

    def create(self) -> None:
        fs, path = self._located
        fs.mkdirs(path)

    def values(self, partition_col: str) -> list[str]:
        """List partition values from subdirectories named ``partition_col=value``."""
        fs, path = self._located
        if not fs.exists(path):
            return []
        # Fetch the listing as a single string to avoid several JVM calls per entry.
        children = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(children)
        return re.findall(rf"/{partition_col}=([^/,}}]+)(?=,|}}\Z)", listing)

    def numbers(self, partition_col: str) -> list[int]:
        return sorted(int(value) for value in self.values(partition_col))

    def move_to(self, target: "Folder") -> None:
        fs, source = self._located
        _, destination = target._located
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(source, destination):
            raise OSError(f"could not publish {self.path} as {target.path}")

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a hidden staging directory. Anything left in it is deleted on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def remove(self) -> None:
        """Recursively delete a directory created by this run."""
        fs, path = self._located
        fs.delete(path, True)

    @cached_property
    def _located(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="weirline-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    if output_dir is not None:
        return Folder(spark, output_dir)
    return get_shared_folder(spark) / f"weirline-output-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> Folder:
    """Create a temporary directory under the shared directory, deleted on application exit."""
    temp_dir = get_shared_folder(spark) / f"weirline-scratch-{uuid.uuid4().hex}"
    fs, path = temp_dir._located
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir
