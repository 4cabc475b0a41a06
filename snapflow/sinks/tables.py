"""Catalog table management: create, replace, insert and views.

Inserts are positional, like the warehouse tables they feed, so rows are
conformed to the table's names and types by position first; a value that
does not fit fails the insert instead of being stored as NULL.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapflow.operators.columns import conform_schema
from snapflow.sources.catalog import qualified_path, table_location

# Put between a table's name and a random part while its replacement takes its place.
_ASIDE = "_replaced_"


def save_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Create a managed table from ``df``; fails if the table already exists.

    A failed save leaves the existing table untouched.
    """
    df.write.mode("error").format(fmt).saveAsTable(name)


def _rename(spark: SparkSession, name: str, new_name: str) -> None:
    spark.sql(f"ALTER TABLE {name} RENAME TO {new_name}")


@contextmanager
def _partitions_in_folders(spark: SparkSession) -> Iterator[None]:
    """Tables created meanwhile find their partitions by folder, since some catalogs keep the old place when a table is renamed."""
    setting = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def restore_table(spark: SparkSession, name: str) -> bool:
    """Bring back the table that an interrupted replacement left under another name.

    Does nothing if ``name`` exists.  Returns whether a table came back.
    """
    if spark.catalog.tableExists(name):
        return False
    database, _, short = name.rpartition(".")
    found = spark.sql(f"SHOW TABLES{' IN ' + database if database else ''} LIKE '{short}{_ASIDE}*'").collect()
    if not found:
        return False
    _rename(spark, f"{database + '.' if database else ''}{found[0]['tableName']}", name)
    return True


def replace_table(df: DataFrame, name: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Save ``df`` as the table ``name`` in place of any earlier one.

    The rows are first saved under a fresh name, so a failed write leaves the
    earlier table as it was, and ``df`` may read from it.  The earlier table
    is then put aside under another name and dropped only once the new one has
    taken its place; if that fails it gets its name back, and after a crash in
    between :func:`restore_table` (or the next replacement) returns it.

    An external table keeps its location and columns: its rows are overwritten
    there from the saved ones, which stay under their fresh name if that fails.
    """
    spark, token = df.sparkSession, uuid.uuid4().hex
    fresh, aside = f"{name}_new_{token}", f"{name}{_ASIDE}{token}"
    restore_table(spark, name)
    exists = spark.catalog.tableExists(name)
    external = exists and spark.catalog.getTable(name).tableType == "EXTERNAL"
    if external and _columns(spark.table(name).schema) != _columns(df.schema):
        raise ValueError(f"external table {name} has other columns than the rows that should replace its own")
    with _partitions_in_folders(spark):
        df.write.mode("error").format(fmt).partitionBy(*partition_by).saveAsTable(fresh)
    if external:
        try:
            insert_overwrite(spark.table(fresh), name)
        except Exception as error:
            raise RuntimeError(f"{name} was not overwritten; its new rows are complete in table {fresh}") from error
        spark.catalog.refreshTable(name)
        spark.sql(f"DROP TABLE {fresh}")
        return
    if exists:
        _rename(spark, name, aside)
    try:
        _rename(spark, fresh, name)
    except Exception:
        if exists:
            _rename(spark, aside, name)
        raise
    if exists:
        spark.sql(f"DROP TABLE {aside}")


def _columns(schema: StructType) -> list[tuple]:
    return [(f.name.lower(), f.dataType) for f in schema]


def create_external_table(spark: SparkSession, name: str, ddl: str, location: str,
                          fmt: str = "parquet",
                          partition_by: Sequence[str] | None = None) -> None:
    """Declare a typed table over files at ``location``.

    A table of that name is accepted only with the same location and columns.
    """
    if spark.catalog.tableExists(name):
        found = table_location(spark, name)
        if found is None or qualified_path(spark, found) != qualified_path(spark, location):
            raise ValueError(f"table {name} exists at {found}, not at {location}")
        if dict(_columns(spark.table(name).schema)) != dict(_columns(StructType.fromDDL(ddl))):
            raise ValueError(f"table {name} exists with other columns")
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {fmt}{parts} "
              f"LOCATION '{location}'")


def create_table_like(spark: SparkSession, name: str, like: str) -> None:
    """Create an empty table with another table's schema (no-op if it exists)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} LIKE {like}")


def insert_overwrite(df: DataFrame, name: str) -> None:
    """Replace a table's rows with ``df``, matched by position."""
    target = df.sparkSession.table(name).schema
    conform_schema(df, target).write.insertInto(name, overwrite=True)


def insert_append(df: DataFrame, name: str) -> None:
    """Append ``df`` to a table, matched by position."""
    target = df.sparkSession.table(name).schema
    conform_schema(df, target).write.insertInto(name, overwrite=False)


def create_view(spark: SparkSession, name: str, query: DataFrame | str,
                temporary: bool = True) -> None:
    """Name a DataFrame or SQL text for later queries.

    Temporary views live for the session; a persistent view needs SQL text.
    """
    if isinstance(query, DataFrame):
        if not temporary:
            raise ValueError("a persistent view needs SQL text")
        query.createOrReplaceTempView(name)
        return
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} {name} AS {query}")
