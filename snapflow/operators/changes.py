"""Whole-row change capture: unions, set differences and load audits.

Rows have no key: identity is the whole row, compared by position, with
NULL equal to NULL and text compared exactly.  Every comparison here is one
grouped union: both inputs are tagged, concatenated and grouped on all
columns, counting the copies each side holds.  Grouping treats NULLs as
equal, partial aggregation collapses repeated rows before the shuffle (so a
row stored millions of times costs one row per map task), and the whole
comparison is a single shuffle with no join.

Where one side's rows are only looked up, rows can be grouped by their SHA-256
digest instead, and that side then sends digests instead of whole rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SIDE = "__snapflow_side"
_DIGEST = "__snapflow_digest"
_ROW = "__snapflow_row"
LEFT_COPIES = "left_copies"
RIGHT_COPIES = "right_copies"


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column position, keeping every copy of every row."""
    if not frames:
        raise ValueError("union_all needs at least one frame")
    width = len(frames[0].columns)
    for other in frames[1:]:
        if len(other.columns) != width:
            raise ValueError(f"cannot union {width} columns with {len(other.columns)}")
    return reduce(DataFrame.union, frames)


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row: the number of rows, repeats included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def _digest(names: list[str]) -> Column:
    """SHA-256 of a row's values, each led by its length or marked as NULL, so that different rows give different bytes."""
    texts = [F.col(f"`{n}`").cast("string") for n in names]
    marked = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*marked), 256))


def row_presence(left: DataFrame, right: DataFrame, right_rows: bool = True) -> DataFrame:
    """Distinct rows of both inputs with the number of copies each side holds.

    Columns are matched by position and take the left's names.  Where the
    two sides' types differ, values are compared in the wider type (an INT
    count equals the same BIGINT count).  Output: the row columns, then
    ``left_copies`` and ``right_copies`` (BIGINT, zero when absent).  Without
    ``right_rows``, rows of text and whole numbers are grouped by digest, and
    those that only the right side holds come as NULLs.
    """
    if len(left.columns) != len(right.columns):
        raise ValueError(
            f"row comparison needs equal widths, got {len(left.columns)} and {len(right.columns)}")
    names = left.columns
    tagged = (left.withColumn(_SIDE, F.lit(0))
              .union(right.toDF(*names).withColumn(_SIDE, F.lit(1))))
    side, columns = F.col(_SIDE), [F.col(f"`{n}`") for n in names]
    copies = [F.count_if(side == 0).alias(LEFT_COPIES), F.count_if(side == 1).alias(RIGHT_COPIES)]
    if right_rows or not all(isinstance(f.dataType, T.IntegralType) or f.dataType == T.StringType() for f in tagged.schema):
        return tagged.groupBy(*columns).agg(*copies)
    digested = tagged.select(_digest(names).alias(_DIGEST), F.when(side == 0, F.struct(*columns)).alias(_ROW), side)
    return digested.groupBy(_DIGEST).agg(F.max(_ROW).alias(_ROW), *copies).select(f"{_ROW}.*", LEFT_COPIES, RIGHT_COPIES)


def _as_left_types(presence: DataFrame, left: DataFrame) -> list[Column]:
    return [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in left.schema.fields]


def snapshot_except(snapshot: DataFrame, stored: DataFrame, stored_rows: bool = True) -> DataFrame:
    """Distinct snapshot rows that equal no stored row (``EXCEPT DISTINCT``).

    The difference is one-way and against everything stored: a row equal to
    any stored version, even an old one, is not returned, and stored rows
    missing from the snapshot produce nothing (see :func:`vanished_rows`).
    Output columns have the snapshot's names and types.

    Without ``stored_rows``, stored rows are shuffled as digests.  The result
    then comes in another order, on which the numbers of a plain load depend.
    """
    presence = row_presence(snapshot, stored, right_rows=stored_rows)
    only_left = presence.where((F.col(LEFT_COPIES) > 0) & (F.col(RIGHT_COPIES) == 0))
    return only_left.select(*_as_left_types(only_left, snapshot))


def vanished_rows(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Distinct stored rows that no longer appear in the snapshot.

    These are the deletions and superseded versions a one-way difference
    cannot see.  Output columns have the stored side's names and types.
    """
    return snapshot_except(stored, snapshot, stored_rows=False)


def load_audit(snapshot: DataFrame, stored: DataFrame) -> DataFrame:
    """One-row audit of a change-capture run, from a single grouped pass.

    ``snapshot_rows`` and ``history_rows`` count every copy; the others count
    distinct rows: all snapshot rows, those already stored, the new ones, and
    stored rows no longer in the snapshot.
    """
    p = row_presence(snapshot, stored)
    in_snap = F.col(LEFT_COPIES) > 0
    in_store = F.col(RIGHT_COPIES) > 0
    zero = F.lit(0).cast("bigint")
    return p.agg(
        F.coalesce(F.sum(LEFT_COPIES), zero).alias("snapshot_rows"),
        F.count_if(in_snap).alias("distinct_rows"),
        F.count_if(in_snap & in_store).alias("stored_rows"),
        F.count_if(in_snap & ~in_store).alias("delta_rows"),
        F.coalesce(F.sum(RIGHT_COPIES), zero).alias("history_rows"),
        F.count_if(in_store & ~in_snap).alias("vanished_rows"),
    )
