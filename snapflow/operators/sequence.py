"""Sequence numbers for stored row versions.

Two kinds of numbering:

* :func:`assign_sequence` gives unique, non-negative numbers with no shuffle
  (``monotonically_increasing_id``).  Values depend on partitioning and jump
  between partitions, so a job writes numbered rows once and reads them back.
* :func:`assign_dense_sequence` gives ``start, start + 1, ...`` in a fixed row
  order, the same under any partitioning, without moving all rows to one
  task: rows are range-partitioned and sorted, each partition counts its
  rows, and a per-partition offset (one row per partition, so its size is
  bounded by the partition count) is broadcast back.

Identical rows are first collapsed into one row with a copy count; a group
with more than ``chunk_rows`` copies is cut into chunks that are spread
over tasks before they are expanded, and the range shuffle orders copies by
(row, chunk, copy), so one heavily repeated row is split evenly instead of
landing in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapflow.layouts import SEQUENCE_COLUMN
from snapflow.session import checkpoint_root

DEFAULT_CHUNK_ROWS = 1 << 20

_COPIES = "__snapflow_copies"
_CHUNK = "__snapflow_chunk"
_CHUNK_LEN = "__snapflow_chunk_len"
_COPY = "__snapflow_copy"
_PART = "__snapflow_part"
_ROWID = "__snapflow_rowid"
_OFFSET = "__snapflow_offset"
_SIZE = "__snapflow_size"


def max_sequence(stored: DataFrame, column: str = SEQUENCE_COLUMN) -> DataFrame:
    """One row: the largest stored sequence (NULL when nothing is stored)."""
    return stored.agg(F.max(column).alias("max_sequence"))


def next_sequence_start(stored: DataFrame, column: str = SEQUENCE_COLUMN) -> Column:
    """Scalar column: one past the largest stored sequence, 0 for an empty table.

    It is planned as a scalar subquery, evaluated once, so the maximum never
    travels through the driver and no join is needed to attach it.
    """
    return stored.select((F.coalesce(F.max(column), F.lit(-1).cast("bigint")) + 1)
                         .alias("next_sequence")).scalar()


def _as_column(start: Column | int) -> Column:
    return start if isinstance(start, Column) else F.lit(start).cast("bigint")


def assign_sequence(df: DataFrame, column: str = SEQUENCE_COLUMN,
                    start: Column | int = 0) -> DataFrame:
    """Append a unique, non-negative ``column`` (not dense, not ordered)."""
    return df.withColumn(column, _as_column(start) + F.monotonically_increasing_id())


def assign_dense_sequence(df: DataFrame, order_by: Sequence[str] | None = None,
                          column: str = SEQUENCE_COLUMN, start: Column | int = 0,
                          num_partitions: int | None = None,
                          chunk_rows: int = DEFAULT_CHUNK_ROWS,
                          distinct_rows: bool = False) -> DataFrame:
    """Append ``column`` = ``start`` + the row's 0-based rank.

    Rows are ranked ascending by ``order_by`` (default: every column in
    order), NULLs first, text by code point; remaining columns break ties so
    distinct rows are totally ordered.  Identical rows take consecutive
    numbers.  Every row is kept, repeats included.  ``distinct_rows`` tells
    that no row repeats (a set difference, say), which skips the shuffle that
    collapses copies.
    """
    spark = df.sparkSession
    cols = df.columns
    first = list(order_by or cols)
    keys = first + [c for c in cols if c not in first]
    sort_exprs = [F.col(f"`{c}`").asc_nulls_first() for c in keys]
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    if distinct_rows:
        keyed = df.select("*", F.lit(0).cast("bigint").alias(_CHUNK),
                          F.lit(0).cast("bigint").alias(_COPY))
    else:
        # Collapse copies before the shuffle, cut each group into chunks of
        # at most ``chunk_rows`` copies, spread the chunks over tasks by hash,
        # and expand them there.  Every copy then has a deterministic identity
        # (row, chunk, copy), so the range shuffle below balances real rows
        # and a retried task reproduces exactly the same rows.
        counted = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
            F.count(F.lit(1)).alias(_COPIES))
        chunked = (counted
                   .withColumn(_CHUNK, F.explode(F.sequence(
                       F.lit(0).cast("bigint"),
                       F.floor((F.col(_COPIES) - 1) / chunk_rows).cast("bigint"))))
                   .withColumn(_CHUNK_LEN, F.least(F.lit(chunk_rows).cast("bigint"),
                                                    F.col(_COPIES) - F.col(_CHUNK) * chunk_rows)))
        spread = chunked.repartition(parts, *[F.col(f"`{c}`") for c in cols], F.col(_CHUNK))
        keyed = spread.select(
            *[F.col(f"`{c}`") for c in cols], _CHUNK,
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(_CHUNK_LEN) - 1)).alias(_COPY))
    ranged = keyed.repartitionByRange(parts, *sort_exprs, F.col(_CHUNK), F.col(_COPY))
    if spark.conf.get("spark.sql.exchange.reuse", "true").lower() != "true":
        # Both branches below must see one and the same range shuffle; without
        # exchange reuse, fix it in the shared checkpoint folder instead.
        checkpoint_root(spark)
        ranged = ranged.checkpoint(eager=True)
    expanded = ranged.sortWithinPartitions(*sort_exprs, F.col(_CHUNK), F.col(_COPY))
    indexed = expanded.select(
        *[F.col(f"`{c}`") for c in cols],
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_ROWID),
    )
    local = F.col(_ROWID) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    # Partition sizes read the same range shuffle (Spark reuses the exchange)
    # without sorting it.
    sizes = (ranged.groupBy(F.spark_partition_id().alias(_PART))
             .agg(F.count(F.lit(1)).alias(_SIZE)))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: the broadcast is bounded by ``parts``.
    offsets = sizes.select(_PART, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFFSET))
    return (indexed.join(F.broadcast(offsets), _PART)
            .select(*[F.col(f"`{c}`") for c in cols],
                    (_as_column(start) + F.col(_OFFSET) + local).cast("bigint").alias(column)))


def continue_sequence(stored: DataFrame, delta: DataFrame,
                      order_by: Sequence[str] | None = None, dense: bool = False,
                      column: str = SEQUENCE_COLUMN, distinct_rows: bool = False) -> DataFrame:
    """Number ``delta`` after the largest sequence in ``stored``; return only the delta.

    Numbers start at the stored maximum + 1 (0 when nothing is stored).  With
    ``dense`` or an ``order_by`` they are consecutive in that row order;
    otherwise they are unique and increasing but not dense.
    """
    start = next_sequence_start(stored, column)
    if dense or order_by:
        return assign_dense_sequence(delta, order_by, column=column, start=start,
                                     distinct_rows=distinct_rows)
    return assign_sequence(delta, column=column, start=start)
