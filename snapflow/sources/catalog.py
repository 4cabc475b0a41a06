"""Reading catalog tables and finding where they lie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name."""
    return spark.table(name)


def table_location(spark: SparkSession, name: str) -> str | None:
    """Storage location of a catalog table, or None if it has none."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1]
    return None


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's name and without a closing slash."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.makeQualified(hadoop_path).toString().rstrip("/")
