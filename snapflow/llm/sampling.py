"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

# Hashes are compared by so many of their values.
RANGE = 1 << 30


def sample_per_class(labelled: DataFrame, rows: int, label: str = "label") -> DataFrame:
    """At most ``rows`` different rows of each label, the same ones in every run.

    Rows come in the order of a hash over all their columns.  The labels are
    counted first, so that only hashes below a bound that leaves about twice as
    many rows as needed are ever moved, however many rows a label has.  A
    repeated row counts once; rows without a label are left out.
    """
    # Stored, so that Spark knows how small it is and leaves the labelled rows where they are.
    sizes = stored(labelled.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("__size")), "label_sizes")
    place = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in labelled.columns]), F.lit(RANGE))
    few = (labelled.withColumn("__place", place).join(sizes, label)
           .where(F.col("__place") / RANGE < (2.0 * rows + 50) / F.col("__size")).drop("__size").distinct())
    order = Window.partitionBy(label).orderBy("__place", *[F.col(f"`{c}`") for c in labelled.columns])
    return few.withColumn("__rank", F.row_number().over(order)).where(F.col("__rank") <= rows).drop("__place", "__rank")
