"""A bucketed index of stored rows, so that a load shuffles its snapshot and not the history.

The history's own schema stays as it is.  The index is a table beside it that
holds each distinct stored row once, with how often it is stored, in buckets
of a hash of the whole row.  A snapshot is dealt out by the same hash and meets
the buckets where they lie.  Rows of equal hash are compared column by column,
so two different rows are never taken for one another.

The index must hold what the history holds.  Both row counts are compared
before each use, which reads no column of the history, and an index that has
fallen behind (a load that was stopped, rows written by another job) is built
again.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.operators.columns import conform_schema

ROW_HASH = "row_hash"
COPIES = "copies"
_THEIRS = "__snapflow_stored_"


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def _write(rows: DataFrame, table: str, buckets: int, mode: str) -> None:
    """Write hashed rows so that each bucket comes from one task and adds one file."""
    (rows.repartition(buckets, ROW_HASH).write.mode(mode).format("parquet")
     .bucketBy(buckets, ROW_HASH).sortBy(ROW_HASH).saveAsTable(table))


def _bucket_count(index: DataFrame, table: str) -> int:
    described = index.sparkSession.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Num Buckets'").first()
    return int(described["data_type"])


def save_row_index(rows: DataFrame, table: str, buckets: int | None = None) -> None:
    """Index ``rows`` as ``table``, replacing an earlier index of that name.

    ``buckets`` should make a bucket of some hundred megabytes; the default is
    the session's number of shuffle partitions.
    """
    buckets = buckets or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [F.col(f"`{c}`") for c in rows.columns]
    hashed = rows.groupBy(*names).agg(F.count(F.lit(1)).alias(COPIES)).select(_row_hash(rows).alias(ROW_HASH), COPIES, *names)
    _write(hashed, table, buckets, "overwrite")


def add_to_row_index(rows: DataFrame, table: str) -> None:
    """Add distinct ``rows`` that the index does not hold."""
    index = rows.sparkSession.table(table)
    own = conform_schema(rows, index.drop(ROW_HASH, COPIES).schema)
    hashed = own.select(_row_hash(own).alias(ROW_HASH), F.lit(1).cast("bigint").alias(COPIES), "*")
    _write(hashed, table, _bucket_count(index, table), "append")


def keep_in_step(stored: DataFrame, table: str, buckets: int | None = None) -> None:
    """Build the index of the ``stored`` rows unless it covers as many rows as there are."""
    spark = stored.sparkSession
    if spark.catalog.tableExists(table):
        index = spark.table(table)
        if index.columns[2:] == stored.columns and (index.agg(F.sum(COPIES)).first()[0] or 0) == stored.count():
            return
    save_row_index(stored, table, buckets)


def rows_not_indexed(snapshot: DataFrame, table: str) -> DataFrame:
    """Distinct rows of ``snapshot`` that equal no indexed row, NULL being equal to NULL.

    Only the snapshot is shuffled.  Its columns are matched by position and
    keep their names; they must have the types of the indexed ones.
    """
    index = snapshot.sparkSession.table(table).drop(COPIES)
    stored = index.toDF(*[_THEIRS + c for c in index.columns])
    types = [f.dataType for f in index.schema.fields[1:]]
    if [f.dataType for f in snapshot.schema.fields] != types:
        raise ValueError(f"the rows to look up do not have the column types of {table}")
    rows = snapshot.distinct().withColumn(ROW_HASH, _row_hash(snapshot))
    # A count of differences, unlike equal columns, is no join key: the hash alone deals out the
    # rows, as the buckets are dealt out already.
    differing = reduce(add, [F.when(F.col(f"`{own}`").eqNullSafe(F.col(f"`{theirs}`")), 0).otherwise(1)
                             for own, theirs in zip(snapshot.columns, stored.columns[1:])])
    same = (F.col(ROW_HASH) == F.col(_THEIRS + ROW_HASH)) & (differing == 0)
    return rows.join(stored, same, "left_anti").drop(ROW_HASH)
