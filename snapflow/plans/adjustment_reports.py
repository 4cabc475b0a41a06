"""What changed in the adjustment tables since the last load, and the stock ledger they add up to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflow.layouts import ADJUSTMENT_COLUMNS, SEQUENCE_COLUMN
from snapflow.plans.change_capture import conformed_snapshot
from snapflow.plans.datasets import HISTORY, SHARD_A, SHARD_B, read_table
from snapflow.plans.sql_text import cast_counts, cols

RECORD_KEY = ("ID", "FPALLETID")
DELETED, CONFLICT, INSERTED, UPDATED = "deleted", "conflict", "inserted", "updated"

_SAME_KEY = "s.ID IS NOT DISTINCT FROM h.ID AND s.FPALLETID IS NOT DISTINCT FROM h.FPALLETID"
CHANGES_SQL = f"""
WITH snap AS (SELECT DISTINCT * FROM (SELECT {cast_counts('BIGINT')} FROM adj_shard_a
                                      UNION ALL SELECT {cast_counts('BIGINT')} FROM adj_shard_b)),
     s AS (SELECT *, count(*) OVER (PARTITION BY ID, FPALLETID) AS versions, true AS here FROM snap),
     h AS (SELECT * EXCLUDE (place), true AS here FROM (SELECT *, row_number() OVER (PARTITION BY ID, FPALLETID ORDER BY sequence DESC,
             {', '.join(f'{c} DESC NULLS LAST' for c in ADJUSTMENT_COLUMNS)}) AS place FROM adj_history) WHERE place = 1),
     j AS (SELECT coalesce(s.ID, h.ID) AS ID, coalesce(s.FPALLETID, h.FPALLETID) AS FPALLETID,
             CASE WHEN s.here IS NULL THEN 'deleted' WHEN s.versions > 1 THEN 'conflict' WHEN h.here IS NULL THEN 'inserted'
                  ELSE 'updated' END AS change,
             list_filter([{', '.join(f"CASE WHEN s.{c} IS DISTINCT FROM h.{c} THEN '{c}' END" for c in ADJUSTMENT_COLUMNS)}],
                         lambda x: x IS NOT NULL) AS differing
           FROM s FULL JOIN h ON {_SAME_KEY})
SELECT DISTINCT ID, FPALLETID, change, CASE WHEN change = 'updated' THEN differing END AS changed_columns
FROM j WHERE change <> 'updated' OR len(differing) > 0
"""


def classify_changes(snapshot: DataFrame, history: DataFrame, key: Sequence[str] = RECORD_KEY,
                     sequence: str = SEQUENCE_COLUMN) -> DataFrame:
    """One row for each record that changed: its key, the ``change`` and, for updates, the ``changed_columns``.

    A record is all rows with one ``key``, NULL being a value like any other.
    Its stored state is the history row with the greatest sequence, then the
    greatest in column order.  ``snapshot`` has the history's columns but the
    sequence.  Both sides meet in one grouping that keeps the least and the
    greatest snapshot row and the newest stored one, so a record with very many
    rows costs one row for each task.
    """
    # The key is the same in all rows of a record, so they travel without it.
    names = [c for c in snapshot.columns if c not in key]
    row = F.struct(*names)
    both = snapshot.select(*key, row.alias("now"), F.lit(None).cast("bigint").alias("number"), F.lit(None).cast(
        snapshot.select(row.alias("r")).schema["r"].dataType).alias("then")).union(
        history.select(*key, F.lit(None), F.col(sequence), row))
    stored = F.when(F.col("then").isNotNull(), F.struct("number", "then"))
    seen = both.groupBy(*key).agg(F.min("now").alias("least"), F.max("now").alias("now"), F.max(stored).alias("stored"))
    then = F.col("stored.then")
    differing = F.array_compact(F.array(*[F.when(~F.col("now")[c].eqNullSafe(then[c]), c) for c in names]))
    change = (F.when(F.col("now").isNull(), DELETED).when(F.col("least") != F.col("now"), CONFLICT)
              .when(F.col("stored").isNull(), INSERTED).when(F.size(differing) > 0, UPDATED))
    return seen.select(*key, change.alias("change"), differing.alias("differing")).where("change IS NOT NULL").select(
        *key, "change", F.when(F.col("change") == UPDATED, F.col("differing")).alias("changed_columns"))


PRODUCT_LEDGER_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM (SELECT {cols()} FROM adj_shard_a UNION ALL SELECT {cols()} FROM adj_shard_b)),
     d AS (SELECT FPRODUCT, CASE WHEN regexp_full_match(FBDATE, '[0-9]{{8}}') THEN CAST(try_strptime(FBDATE, '%Y%m%d') AS DATE) END
             AS adjusted_on, coalesce(FQTY, 0) AS FQTY FROM r),
     g AS (SELECT FPRODUCT, adjusted_on, count(*) AS adjustments, CAST(sum(FQTY) AS BIGINT) AS quantity FROM d GROUP BY ALL)
SELECT *, CAST(sum(quantity) OVER (PARTITION BY FPRODUCT ORDER BY adjusted_on NULLS FIRST) AS BIGINT) AS balance FROM g
"""


def product_ledger(adjustments: DataFrame) -> DataFrame:
    """Adjustments, their summed quantity and the running balance of each product and day.

    Equal rows count once.  Days come from ``yyyyMMdd`` text; what is no date
    is a day before all others.  The balance runs over one row a day, however
    many adjustments a product has.
    """
    day = F.when(F.col("FBDATE").rlike(r"^[0-9]{8}\z"), F.call_function("try_to_date", "FBDATE", F.lit("yyyyMMdd")))
    daily = (adjustments.distinct().groupBy("FPRODUCT", day.alias("adjusted_on"))
             .agg(F.count(F.lit(1)).alias("adjustments"), F.coalesce(F.sum("FQTY"), F.lit(0)).cast("bigint").alias("quantity")))
    until = Window.partitionBy("FPRODUCT").orderBy(F.col("adjusted_on").asc_nulls_first())
    return daily.withColumn("balance", F.sum("quantity").over(until.rowsBetween(Window.unboundedPreceding, 0)))


def changes_since_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """What both shards changed against the stored history."""
    history = read_table(spark, data_dir, HISTORY)
    return classify_changes(conformed_snapshot([read_table(spark, data_dir, s) for s in (SHARD_A, SHARD_B)], history), history)


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily ledger of every product over both shards."""
    return product_ledger(read_table(spark, data_dir, SHARD_A).union(read_table(spark, data_dir, SHARD_B)))
