"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(parent: str, *segments: str) -> str:
    """Join path ``segments`` onto ``parent``, which may be a URI."""
    return "/".join([str(parent).rstrip("/"), *segments])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified URI for ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_first_visible_char(spark: SparkSession, path: str) -> str:
    """Return the first visible ASCII character in a file, or an empty string if there is none."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return next(
            (chr(byte) for byte in iter(stream.read, -1) if 32 < byte < 127), ""
        )
    finally:
        stream.close()


class ManagedFolder:
    """A uniquely named folder created by this run. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = join(parent, f"{label}-{uuid4().hex}")
        self._spark = spark
        self._system, self._target = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._target)

    def hand_over(self, relative_path: str, target_folder: str) -> None:
        """Move a file from this folder to ``target_folder`` on the same file system."""
        source = self._target.suffix(f"/{relative_path}")
        target = _get_filesystem_and_path(
            self._spark, join(target_folder, source.getName())
        )[1]
        self._system.mkdirs(target.getParent())
        if not self._system.rename(source, target):
            raise OSError(f"Could not move {relative_path} to {target_folder}.")

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._target, True)

    def discard_at_exit(self) -> None:
        """Delete the folder and its contents when the Spark application exits."""
        self._system.deleteOnExit(self._target)
