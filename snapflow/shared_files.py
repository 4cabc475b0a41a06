"""Names of files and folders on the storage that a session's machines share."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``, sorted; none if it does not exist."""
    files, path = _located(spark, folder)
    return sorted(status.getPath().getName() for status in files.listStatus(path)) if files.exists(path) else []


def exists(spark: SparkSession, path: str) -> bool:
    files, found = _located(spark, path)
    return files.exists(found)


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it."""
    files, found = _located(spark, path)
    files.create(found, False).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file that the caller created."""
    files, found = _located(spark, path)
    files.delete(found, False)
