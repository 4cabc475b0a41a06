"""Generated identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def new_uuid() -> Column:
    """A random UUID as 36 lower-case hex characters in 8-4-4-4-12 groups.

    The value is regenerated whenever the plan is recomputed, so jobs write
    rows carrying generated ids once and read them back before using them.
    """
    return F.uuid()


def fill_missing_ids(df: DataFrame, column: str = "id") -> DataFrame:
    """Keep existing values of ``column`` and give each NULL a fresh UUID."""
    return df.withColumn(column, F.coalesce(F.col(column), new_uuid()))
