"""Projections and schema conforming.

Columns line up by position in every union, difference and insert, so a
snapshot is brought to the target's names and types by position before it
is compared or stored.  Conforming is strict by default: differing column
counts fail at once and a value that does not convert fails the job instead
of becoming NULL.  The lenient form turns such values into NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapflow.functions.times import parse_time
from snapflow.layouts import AUDIT_COLUMNS, TIME_FORMAT

_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def project(df: DataFrame, columns: Sequence[str] | dict[str, str]) -> DataFrame:
    """Pick, order and rename columns; a mapping renames ``source -> output``."""
    if isinstance(columns, dict):
        return df.select(*[F.col(f"`{s}`").alias(o) for s, o in columns.items()])
    return df.select(*[F.col(f"`{c}`") for c in columns])


def drop_audit_columns(df: DataFrame, names: Iterable[str] = AUDIT_COLUMNS) -> DataFrame:
    """Remove audit columns; names the frame does not have are ignored."""
    return df.drop(*names)


def drop_last_column(df: DataFrame) -> DataFrame:
    """Remove the last column, whatever its name."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns[:-1]])


def _widens(src: T.DataType, dst: T.DataType) -> bool:
    if type(src) in _INTEGRAL_RANK and type(dst) in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[type(src)] <= _INTEGRAL_RANK[type(dst)]
    if isinstance(src, (T.ByteType, T.ShortType, T.IntegerType)) and isinstance(dst, T.DoubleType):
        return True
    if type(src) in _INTEGRAL_RANK and isinstance(dst, T.DecimalType):
        return dst.precision - dst.scale >= 20
    if isinstance(src, T.FloatType) and isinstance(dst, T.DoubleType):
        return True
    if isinstance(dst, T.StringType) and not isinstance(src, (T.BinaryType, T.StructType,
                                                               T.ArrayType, T.MapType)):
        return True
    return False


def _convert(c: Column, src: T.DataType, dst: T.DataType, time_format: str) -> Column:
    if isinstance(src, T.StringType) and isinstance(dst, T.TimestampType):
        return parse_time(c, time_format)
    converted = c.try_cast(dst)
    if isinstance(src, T.NumericType) and isinstance(dst, T.NumericType):
        # A number that would change does not convert.
        return F.when(converted.try_cast(src) == c, converted)
    return converted


def conform_schema(df: DataFrame, schema: T.StructType, lenient: bool = False,
                   time_format: str = TIME_FORMAT) -> DataFrame:
    """Give ``df`` the names and types of ``schema``, column by column by position.

    Widening conversions (INT to BIGINT, anything to text) keep every value.
    Other conversions are checked row by row: strictly, a non-NULL value that
    does not convert stops the job with an error; with ``lenient`` it becomes
    NULL.  Text becomes a timestamp only when it has the form ``time_format``
    (read as UTC).
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"cannot conform {len(df.columns)} columns to a schema of "
                         f"{len(schema.fields)}")
    positional = df.toDF(*[f"__snapflow_c{i}" for i in range(len(df.columns))])
    exprs = []
    for i, (src, dst) in enumerate(zip(df.schema.fields, schema.fields)):
        c = F.col(f"__snapflow_c{i}")
        if src.dataType == dst.dataType:
            out = c
        elif _widens(src.dataType, dst.dataType):
            out = c.cast(dst.dataType)
        else:
            converted = _convert(c, src.dataType, dst.dataType, time_format)
            if lenient:
                out = converted
            else:
                message = (f"value of column {i + 1} ({src.name}) does not convert to "
                           f"{dst.dataType.simpleString()}")
                out = F.when(c.isNotNull() & converted.isNull(),
                             F.raise_error(F.lit(message))).otherwise(converted)
        exprs.append(out.cast(dst.dataType).alias(dst.name))
    return positional.select(*exprs)


def with_branch(df: DataFrame, column: str, name: str = "branch",
                missing: str = "missing", present: str = "present") -> DataFrame:
    """Tag each row by whether ``column`` is NULL; an empty string is present."""
    return df.withColumn(name, F.when(F.col(column).isNull(), F.lit(missing)).otherwise(F.lit(present)))
