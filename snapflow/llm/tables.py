"""Reading corpus tables and fixing intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapflow.plans.datasets import read_table
from snapflow.sinks.files import stored

# The ASCII white space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE = " \t\n\x0b\f\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"

__all__ = ["WHITE", "WHITE_RUN", "held_out", "read_table", "stored"]


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))
