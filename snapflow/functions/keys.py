"""Match keys for joining flight records across sources.

Key parts are trimmed of leading and trailing space characters only (tabs
and case are kept).  The concatenated key joins the parts with no
separator and is NULL when any part is NULL; it is what the reconciliation
has always compared, so ``N1``+``23`` equals ``N12``+``3``.  Comparing the
trimmed parts one by one avoids that ambiguity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(c: Column | str) -> Column:
    """Text of a column with leading and trailing spaces removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col.cast("string"))


def match_key(parts: Sequence[Column | str]) -> Column:
    """Trimmed parts joined with no separator; NULL if any part is NULL."""
    return F.concat(*[trimmed(p) for p in parts])


def key_columns(df, parts: Sequence[str], strict: bool, prefix: str):
    """Add the join key of ``parts`` to ``df`` and return (df, key column names).

    With ``strict`` each trimmed part is its own key column; otherwise one
    concatenated key column is added.  Rows whose key has a NULL are kept;
    an equality join never matches them.
    """
    if strict:
        names = [f"{prefix}{i}" for i in range(len(parts))]
        for name, part in zip(names, parts):
            df = df.withColumn(name, trimmed(part))
        return df, names
    name = f"{prefix}0"
    return df.withColumn(name, match_key(parts)), [name]


def with_match_key(df, parts: Sequence[str] = ("tail_number", "flight_number"),
                   name: str = "match_key"):
    """Add the concatenated trimmed key of ``parts`` as column ``name``."""
    return df.withColumn(name, match_key(list(parts)))
