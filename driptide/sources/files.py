"""File operations for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession

# Write options that make Spark create a _SUCCESS marker, regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and authority that Spark would use."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    escaped = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{escaped}/{pattern}")
    return sorted(
        entry.getPath().toString()
        for entry in file_system.globStatus(hadoop_path) or ()
    )


def list_committed_folders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the matching subfolders that contain a ``_SUCCESS`` marker, in sorted order."""
    return [
        marker.rpartition("/")[0]
        for marker in find(spark, folder, f"{pattern}/_SUCCESS")
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder. The destination must not already exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, destination_path = _resolve_hadoop_path(spark, destination)
    file_system.mkdirs(destination_path.getParent())
    if file_system.exists(destination_path) or not file_system.rename(
        source_path, destination_path
    ):
        raise OSError(f"could not move {source} to {destination}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
