"""Path utilities and small marker files, using the Hadoop file systems configured in Spark."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for ``path``, or None if it is not on a local or mounted disk."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in ``path``, counted from the file system root."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def count_glob_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in ``folder`` that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(
        spark, re.sub(r"([*?\[\]{}\\])", r"\\\1", folder) + f"/{pattern}"
    )
    return len(fs.globStatus(hadoop_path) or ())


def get_disk_usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the total size in bytes and the file count of a directory tree."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def publish(spark: SparkSession, source: str, target: str) -> None:
    """Move data files from ``source`` to ``target``, like a job commit. A retry moves any remaining files."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.exists(source_path):
        return
    make_dir(spark, target)
    for status in fs.listStatus(source_path):
        if (name := status.getPath().getName()).startswith("part-"):
            _, target_path = _get_fs_and_path(spark, f"{target}/{name}")
            if not fs.exists(target_path) and not fs.rename(
                status.getPath(), target_path
            ):
                raise OSError(f"Could not move {name} from {source} to {target}.")


class TemporaryFolder:
    """A new, uniquely named directory under ``parent``. Only this directory is deleted when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._root = f"{parent}/playlake-{uuid.uuid4().hex}"
        self._handed_out: set[str] = set()
        fs, hadoop_path = _get_fs_and_path(spark, self._root)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def new_path(self, prefix: str) -> str:
        path = f"{self._root}/{prefix}-{uuid.uuid4().hex}"
        self._handed_out.add(path)
        return path

    def take_back(self, path: str) -> None:
        """Recursively delete a path allocated by ``new_path``. Other paths are ignored."""
        if path in self._handed_out:
            self._handed_out.remove(path)
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the text of a marker file, or an empty string if the file does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
