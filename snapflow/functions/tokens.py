"""Splitting text lines into space-separated tokens.

Tokens follow the rules of splitting on a single space with trailing empty
tokens dropped: an empty line gives one empty token, a line of only spaces
gives none, and otherwise trailing spaces are removed and the line is split
at every space, so leading and inner empty tokens stay.  Only the space
character separates; tabs and carriage returns belong to tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def token_array(line: Column | str) -> Column:
    """ARRAY<STRING> of the tokens of ``line`` (NULL for a NULL line)."""
    c = F.col(line) if isinstance(line, str) else line
    stripped = F.rtrim(c)
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def tokenize(df: DataFrame, column: str, token: str = "token",
             position: str | None = None) -> DataFrame:
    """One row per token of ``column``; with ``position`` also its 0-based index."""
    others = [c for c in df.columns if c != column]
    if position:
        return df.select(*others, F.posexplode(token_array(column)).alias(position, token))
    return df.select(*others, F.explode(token_array(column)).alias(token))
