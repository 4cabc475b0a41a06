"""Stored row versions: the newest one of each record, and a number of its own for each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.functions.times import epoch_seconds
from snapflow.layouts import SEQUENCE_COLUMN
from snapflow.operators.sequence import assign_dense_sequence, next_sequence_start

_SHARED = "__snapflow_shared"
_FIRST = "__snapflow_first"
_ROWS = "__snapflow_rows"
_HASH = "__snapflow_hash"


def newest_versions(history: DataFrame, key: str = "id", time: str = "modified_date_time",
                    enriched: str = "log_flight_id") -> DataFrame:
    """One whole stored row for each distinct ``key``: its newest version.

    The latest valid ``time`` wins, and invalid text ranks below every valid
    time.  Among equal times a row with a value in ``enriched`` wins, then
    the greatest row in column order (NULL lowest).  Versions are compared
    before the shuffle, so a record with very many costs one row per map task.
    """
    version = F.struct(*[F.col(f"`{c}`") for c in history.columns])
    rank = F.struct(epoch_seconds(time).alias("time"), F.col(enriched).isNotNull().alias("enriched"),
                    version.alias("version"))
    return history.groupBy(F.col(key).alias("__snapflow_key")).agg(F.max(rank).alias("newest")).select("newest.version.*")


def _doubtful_numbers(stored: DataFrame, names: list[str], column: str) -> DataFrame:
    """Numbers of rows that may be stored again or share their number, found by hashes instead of whole rows."""
    hashed = stored.select(column, F.xxhash64(*[F.col(f"`{c}`") for c in names]).alias(_HASH))
    copied = hashed.groupBy(_HASH).agg(F.count(F.lit(1)).alias(_ROWS)).where(F.col(_ROWS) > 1)
    numbers = hashed.join(copied, _HASH, "left").groupBy(F.col(column).alias(_SHARED)).agg(
        F.min(_HASH).alias(_FIRST), F.max(_HASH).alias(_HASH), F.max(_ROWS).alias(_ROWS))
    return numbers.where((F.col(_FIRST) < F.col(_HASH)) | F.col(_ROWS).isNotNull()).select(_SHARED)


def uniquely_numbered(stored: DataFrame, column: str = SEQUENCE_COLUMN) -> DataFrame:
    """Each distinct row of ``stored`` once, under a number that no other row has.

    A row keeps its smallest number.  Where several rows hold the same one,
    the first in column order keeps it and the others are numbered after the
    largest stored number, by shared number and column order.  Applied to its
    own result it changes nothing.

    Whole rows are compared only where a row's hash or its number occurs
    again.  All copies of a row and all rows of one number are among those, so
    the others stay as they are.
    """
    names = [c for c in stored.columns if c != column]
    doubtful = _doubtful_numbers(stored, names, column)
    among = stored[column].eqNullSafe(doubtful[_SHARED])
    settled = stored.join(doubtful, among, "left_anti").select(*[F.col(f"`{c}`") for c in names], column)
    repaired = _renumbered(stored.join(doubtful, among, "left_semi"), names, column, next_sequence_start(stored, column))
    return settled.unionByName(repaired)


def _renumbered(stored: DataFrame, names: list[str], column: str, start: Column) -> DataFrame:
    """The distinct rows of ``stored``; those that hold another row's number are numbered from ``start``."""
    row = F.struct(*[F.col(f"`{c}`") for c in names])
    rows = stored.groupBy(*[F.col(f"`{c}`") for c in names]).agg(F.min(column).alias(_SHARED))
    shared = (rows.groupBy(_SHARED).agg(F.min(row).alias(_FIRST), F.count(F.lit(1)).alias(_ROWS))
              .where(F.col(_ROWS) > 1).drop(_ROWS))
    # The rows are on the left, where adaptive execution can split a number that many of them share.
    judged = rows.join(shared, _SHARED, "left")
    late = F.col(_FIRST).isNotNull() & ~row.eqNullSafe(F.col(_FIRST))
    kept = judged.where(~late).select(*[F.col(f"`{c}`") for c in names], F.col(_SHARED).alias(column))
    moved = assign_dense_sequence(judged.where(late).drop(_FIRST), [_SHARED, *names], column=column,
                                  start=start, distinct_rows=True)
    return kept.unionByName(moved.drop(_SHARED))
