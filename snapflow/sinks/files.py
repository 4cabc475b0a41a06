"""Writing Parquet and ORC datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from snapflow.session import scratch_path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] | None = None) -> None:
    """Write Parquet; overwrite replaces the directory's previous content."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_orc(df: DataFrame, path: str | None = None, mode: str = "append",
              table: str | None = None) -> None:
    """Write ORC files to ``path`` or save an ORC catalog ``table``.

    Append adds files and removes none.
    """
    if (path is None) == (table is None):
        raise ValueError("give exactly one of path and table")
    if table is not None:
        df.write.mode(mode).format("orc").saveAsTable(table)
    else:
        df.write.mode(mode).orc(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Later steps then read committed files: a lost executor repeats reads, not
    the work that made them, and generated values can never change.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
