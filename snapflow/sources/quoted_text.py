"""Delimited text with a quote character of the caller's choice, read back without loss.

Any character can be the quote, even one that is common in the data.  Values
are written in a form that never needs quoting: quote, separator and line ends
become a backslash and a letter, backslashes are doubled, and an empty text is
``\\e`` to tell it from NULL (``\\N``).  No value spans lines, so large files
are split between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapflow.sources.delimited import NULL_MARKER

EMPTY_MARKER = "\\e"


def _marks(sep: str, quote: str) -> dict[str, str]:
    return {quote: "\\q", sep: "\\s", "\n": "\\n", "\r": "\\r"}


def csv_options(sep: str, quote: str) -> dict[str, str]:
    """Options with which the text is both written and read."""
    return {"sep": sep, "quote": quote, "escape": quote, "nullValue": NULL_MARKER, "header": "false", "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def plain_fields(df: DataFrame, sep: str, quote: str) -> DataFrame:
    """``df`` with text columns in the form that needs no quoting."""
    def written(text: Column) -> Column:
        made = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for char, mark in _marks(sep, quote).items():
            made = F.replace(made, F.lit(char), F.lit(mark))
        return F.when(text == "", EMPTY_MARKER).otherwise(made)

    return df.select(*[(written(F.col(f"`{f.name}`")) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")).alias(f.name)
                       for f in df.schema.fields])


def quoted_scan(spark: SparkSession, path: str, schema: T.StructType, sep: str, quote: str) -> DataFrame:
    """Rows that :func:`snapflow.sinks.delimited.write_quoted` wrote with the same ``sep`` and ``quote``."""
    def part(text: Column) -> Column:
        for char, mark in _marks(sep, quote).items():
            text = F.replace(text, F.lit(mark), F.lit(char))
        return text

    def read(text: Column) -> Column:
        # Between doubled backslashes every backslash starts a mark.
        return F.when(text == EMPTY_MARKER, "").otherwise(F.array_join(F.transform(F.split(text, r"\\\\", -1), part), "\\"))

    raw = spark.read.schema(schema).options(mode="FAILFAST", **csv_options(sep, quote)).csv(path)
    return raw.select(*[(read(F.col(f"`{f.name}`")) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")).alias(f.name)
                        for f in schema.fields])
