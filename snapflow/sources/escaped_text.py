"""Reading the unquoted, backslash-escaped text of :func:`snapflow.sinks.delimited.write_escaped_text`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapflow.sources.delimited import NULL_MARKER, PIPE

# Neither occurs in a line of a file, so they can stand for escapes while a line is split.
_BACKSLASH, _SEPARATOR = "\n", "\r"


def escaped_text_scan(spark: SparkSession, path: str, schema: T.StructType, sep: str = PIPE) -> DataFrame:
    """Rows of headerless text whose fields are separated by ``sep`` and never quoted.

    Lines end at newlines only, so large files are split between tasks.  A
    field of exactly ``\\N`` is NULL.  Otherwise ``\\n``, ``\\r``, an escaped
    separator and an escaped backslash give the characters they stand for.
    """
    def replaced(text: Column, old: str, new: str) -> Column:
        return F.replace(text, F.lit(old), F.lit(new))

    def plain(part: Column) -> Column:
        return replaced(replaced(replaced(part, _SEPARATOR, sep), "\\n", "\n"), "\\r", "\r")

    line = replaced(replaced(F.col("value"), "\\\\", _BACKSLASH), "\\" + sep, _SEPARATOR)
    fields = spark.read.text(path, lineSep="\n").select(F.split(line, f"\\Q{sep}\\E").alias("fields"))

    def value(place: int, field: T.StructField) -> Column:
        found = F.get("fields", F.lit(place))
        text = F.array_join(F.transform(F.split(found, _BACKSLASH), plain), "\\")
        return F.when(found != NULL_MARKER, text).cast(field.dataType).alias(field.name)

    return fields.select(*[value(i, f) for i, f in enumerate(schema.fields)])
