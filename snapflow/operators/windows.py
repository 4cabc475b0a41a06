"""Time windows anchored on the data's own newest time.

The newest time is a maximum over parsed values, so empty strings, zero
dates and other junk text can never win.  It is one aggregated value; the
cutoff derived from it becomes a literal filter, which Parquet scans can use
to skip row groups that hold only older times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.functions.times import (date_start_seconds, epoch_seconds, format_epoch,
                                      parse_time, utc_date)


MODIFIED_MONTH = "modified_month"


def with_month(df: DataFrame, column: str = "modified_date_time") -> DataFrame:
    """Add ``modified_month``, the ``yyyy-MM`` of a valid time in ``column`` and NULL otherwise."""
    return df.withColumn(MODIFIED_MONTH, F.when(parse_time(column).isNotNull(), F.substring(column, 1, 7)))


def max_modified_time(df: DataFrame, column: str = "modified_date_time",
                      name: str = "max_modified") -> DataFrame:
    """One row: the newest parsable time in ``column`` as a timestamp (NULL if none)."""
    return df.agg(F.max(parse_time(column)).alias(name))


def _bounds(df: DataFrame, column: str, cutoff_of) -> tuple[int | None, str | None]:
    """One aggregated row: the cutoff in epoch seconds and as text."""
    newest = F.max(epoch_seconds(column))
    row = (df.agg(newest.alias("newest"))
           .select(cutoff_of(F.col("newest")).alias("cutoff"))
           .select("cutoff", format_epoch(F.col("cutoff")).alias("cutoff_text"))
           .first())
    return row["cutoff"], row["cutoff_text"]


def _since(df: DataFrame, column: str, cutoff: int | None, cutoff_text: str | None) -> DataFrame:
    if cutoff is None:
        return df.where(F.lit(False))
    # Valid times are fixed-width text, so text order is time order: the text
    # bound keeps every qualifying row and is pushed into the Parquet scan,
    # where row-group statistics skip old data.  The parsed comparison then
    # drops junk text.
    return df.where((F.col(column) >= F.lit(cutoff_text))
                    & (epoch_seconds(column) >= F.lit(cutoff)))


def lookback_months(df: DataFrame, column: str = "modified_date_time",
                    months: int = 2, month_column: str | None = None) -> DataFrame:
    """Rows modified at or after midnight ``months`` calendar months before the newest date.

    The day number is clamped to the end of a shorter month.  Rows whose
    time does not parse are dropped.  ``month_column`` names the column by
    which a table is partitioned (see :func:`with_month`): the newest date is
    then sought in the newest month alone and older months are never read.
    """
    latest = df
    if month_column:
        newest_month = df.agg(F.max(month_column)).first()[0]
        latest = df.where(F.col(month_column) == newest_month)
    cutoff, text = _bounds(
        latest, column, lambda newest: date_start_seconds(F.add_months(utc_date(newest), -months)))
    if month_column and text:
        df = df.where(F.col(month_column) >= text[:7])
    return _since(df, column, cutoff, text)


def lookback_seconds(df: DataFrame, column: str = "modified_date_time",
                     seconds: int = 3600) -> DataFrame:
    """Rows modified at most ``seconds`` before the newest parsable time, inclusive."""
    cutoff, text = _bounds(df, column, lambda newest: newest - F.lit(seconds))
    return _since(df, column, cutoff, text)
