"""Fragments for the DuckDB SQL kept beside each dataset query.

The SQL states, in plain DuckDB SQL over the dataset's tables
(registered as views under their own names), what a query returns; the
tests run it and compare.  These helpers spell out the fragments the
statements share: column lists, strict time parsing and trimmed keys.
"""

from __future__ import annotations

from snapflow.layouts import ADJUSTMENT_COLUMNS, ADJUSTMENT_COUNT_COLUMNS

TIME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def cols(prefix: str = "") -> str:
    """The 31 adjustment columns, comma separated."""
    return ", ".join(f"{prefix}{c}" for c in ADJUSTMENT_COLUMNS)


def cast_counts(target: str, prefix: str = "") -> str:
    """The 31 columns with the count columns cast to ``target``."""
    return ", ".join(
        f"CAST({prefix}{c} AS {target}) AS {c}" if c in ADJUSTMENT_COUNT_COLUMNS else f"{prefix}{c}"
        for c in ADJUSTMENT_COLUMNS)


def order_all(prefix: str = "") -> str:
    """ORDER BY list over the 31 columns, ascending, NULLs first."""
    return ", ".join(f"{prefix}{c} ASC NULLS FIRST" for c in ADJUSTMENT_COLUMNS)


def parsed(expr: str) -> str:
    """Strict ``yyyy-MM-dd HH:mm:ss`` parse of ``expr`` to TIMESTAMP, else NULL."""
    return (f"(CASE WHEN regexp_full_match({expr}, '{TIME_PATTERN}') "
            f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END)")


def epoch(expr: str) -> str:
    """Whole epoch seconds of a strictly parsed text time."""
    return f"CAST(floor(epoch({parsed(expr)})) AS BIGINT)"


def key(tail: str, flight: str) -> str:
    """Concatenated trimmed key; NULL if either part is NULL."""
    return f"(trim({tail}, ' ') || trim({flight}, ' '))"


def json_field(payload: str, path: str) -> str:
    """Text of a JSON path, NULL for invalid JSON, JSON null or a missing path."""
    return (f"(CASE WHEN json_valid({payload}) "
            f"THEN json_extract_string({payload}, '$.start_of_flight.{path}') END)")
