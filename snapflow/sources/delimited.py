"""Lossless headerless delimited text (pipe, U+0001 or any one-character separator).

Text landed by one job is read back by another with a declared schema, and
any loss would show up downstream as a false change.  The layout is CSV
with these rules, shared by the writer in :mod:`snapflow.sinks.delimited`:

* fields holding the separator, a double quote, a newline or a carriage
  return are quoted, and quotes inside are doubled;
* NULL is the unquoted marker ``\\N``; an empty string is ``""``;
* inside text values every backslash is doubled, so a value that is
  literally ``\\N`` is written ``\\\\N`` and never read back as NULL;
* leading and trailing white space is kept.

Reading undoes the backslash doubling for text columns.  Non-text columns
are parsed by the CSV reader with the declared types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"
PIPE = "|"
CTRL_A = "\x01"


@dataclass(frozen=True)
class DelimitedFormat:
    """Options of the lossless delimited layout.

    Values may hold newlines, so files are read with ``multiLine``, and such
    files cannot be split between tasks.  Writers therefore cap the rows per
    file (``max_rows_per_file``) so read parallelism grows with the data.
    """

    sep: str = PIPE
    quote: str = '"'
    null_marker: str = NULL_MARKER
    max_rows_per_file: int = 1_000_000

    def writer_options(self) -> dict[str, str]:
        return {
            "sep": self.sep, "quote": self.quote, "escape": self.quote,
            "nullValue": self.null_marker, "emptyValue": self.quote * 2,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "header": "false", "lineSep": "\n",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            "maxRecordsPerFile": str(self.max_rows_per_file),
        }

    def reader_options(self) -> dict[str, str]:
        return {
            "sep": self.sep, "quote": self.quote, "escape": self.quote,
            "nullValue": self.null_marker, "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "header": "false", "lineSep": "\n", "mode": "FAILFAST",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        }


def _is_text(dt: T.DataType) -> bool:
    return isinstance(dt, T.StringType)


def encode_text(df: DataFrame) -> DataFrame:
    """Double every backslash in text columns (NULLs stay NULL)."""
    return df.select(*[
        (F.regexp_replace(F.col(f"`{f.name}`"), r"\\", r"\\\\") if _is_text(f.dataType)
         else F.col(f"`{f.name}`")).alias(f.name)
        for f in df.schema.fields])


def decode_text(df: DataFrame) -> DataFrame:
    """Undo :func:`encode_text`: each doubled backslash becomes one."""
    return df.select(*[
        (F.regexp_replace(F.col(f"`{f.name}`"), r"\\\\", r"\\") if _is_text(f.dataType)
         else F.col(f"`{f.name}`")).alias(f.name)
        for f in df.schema.fields])


def delimited_scan(spark: SparkSession, path: str, schema: T.StructType | str,
                   sep: str = PIPE, fmt: DelimitedFormat | None = None) -> DataFrame:
    """Read headerless delimited text written by :func:`snapflow.sinks.delimited.write_delimited`."""
    fmt = fmt or DelimitedFormat(sep=sep)
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    raw = spark.read.schema(schema).options(**fmt.reader_options()).csv(path)
    return decode_text(raw)
