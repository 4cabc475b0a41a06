"""Jobs that append rows once, however often they are stopped and repeated.

A run keeps what it has finished in a folder of its own.  Each step's rows are
written there once; a repeated run reads them instead of computing them anew,
so generated ids stay the same.  Before a run appends to a table it notes the
table's files.  If it is repeated without having noted the end of the append,
whatever lies in other files came from the interrupted attempt, and only the
rows that are still missing are added.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.shared_files import exists, names_in
from snapflow.sinks import tables


class Run:
    """The finished steps of a job under ``path``, a folder that belongs to this run alone."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def finished(self, step: str) -> str | None:
        """Where the rows of ``step`` lie if it was finished."""
        for name in names_in(self.spark, f"{self.path}/{step}"):
            if exists(self.spark, f"{self.path}/{step}/{name}/_SUCCESS"):
                return f"{self.path}/{step}/{name}"
        return None

    def fixed(self, step: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The rows that ``make`` gives, written by the first run that finishes ``step``."""
        if not self.finished(step):
            make().write.parquet(f"{self.path}/{step}/{uuid.uuid4().hex}")
        return self.spark.read.parquet(self.finished(step))

    def append_once(self, rows: DataFrame, table: str) -> None:
        """Append fixed ``rows`` to ``table`` unless this run has done so.

        Nobody else may write to the table meanwhile (see
        :mod:`snapflow.sinks.leases`).  The table must be made of files.
        """
        if self.finished("appended"):
            return
        file = F.col("_metadata.file_path").alias("file")
        self.spark.catalog.refreshTable(table)
        stored = self.spark.table(table)
        interrupted = self.finished("files_before") is not None
        before = self.fixed("files_before", lambda: stored.select(file).distinct())
        if interrupted:
            names = stored.columns
            added = stored.select("*", file).join(before, "file", "left_anti").select(*names)
            rows = rows.toDF(*names).exceptAll(added)
        tables.insert_append(rows, table)
        self.spark.catalog.refreshTable(table)
        self.fixed("appended", lambda: self.spark.range(1))
