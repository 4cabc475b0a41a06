"""Reading fields out of JSON text payloads.

The payload is parsed once per row with ``from_json`` against a schema whose
leaves are all strings, so a JSON string gives its text unchanged, a whole
JSON number gives its digits (a decimal loses closing zeros), and JSON ``null``, a missing path, or an empty,
NULL or malformed payload gives NULL without failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema_for(paths: list[str]) -> T.StructType:
    tree: dict = {}
    for path in paths:
        node = tree
        parts = path.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
            if not isinstance(node, dict):
                raise ValueError(f"path {path!r} passes through a leaf")
        node.setdefault(parts[-1], None)

    def build(node: dict) -> T.StructType:
        return T.StructType([
            T.StructField(name, build(child) if isinstance(child, dict) else T.StringType())
            for name, child in node.items()
        ])

    return build(tree)


def extract_json_fields(df: DataFrame, column: str, paths: Mapping[str, str],
                        root: str | None = None) -> DataFrame:
    """Add one string column per ``name -> dotted.path`` read from JSON column ``column``.

    ``root`` prefixes every path.  The fields leave the parse as one unpacked
    row, so later filters and joins use them without parsing again.
    """
    full = {name: (f"{root}.{path}" if root else path) for name, path in paths.items()}
    # As the only item of an array, a payload with anything after its end is invalid as a whole.
    items = F.from_json(F.concat(F.lit("["), F.col(column), F.lit("]")),
                        T.ArrayType(_schema_for(list(full.values()))),
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})

    def fields(parsed: Column) -> Column:
        payload = F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))
        return F.struct(*[reduce(Column.getField, path.split("."), payload).alias(name)
                          for name, path in full.items()])

    return df.select("*", F.inline(F.transform(F.array(items), fields)))
