"""Change-capture queries over a dataset folder of warehouse adjustment tables.

Each function takes a session and the dataset folder and returns a
DataFrame.  Read-only queries are lazy; jobs that store results write only
to fresh locations under the session's checkpoint folder and return what
they stored.  ``*_SQL`` constants state the same results in DuckDB SQL over
the tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapflow.layouts import ADJUSTMENT_COLUMNS, AUDIT_COLUMNS, HISTORY_DDL
from snapflow.operators import changes, columns, sequence
from snapflow.plans import change_capture
from snapflow.plans.datasets import (HISTORY, SHARD_A, SHARD_B, STAGED, read_table,
                                     table_path)
from snapflow.plans.sql_text import cast_counts, cols, order_all
from snapflow.session import scratch_database, scratch_path


def _business_schema(spark: SparkSession, data_dir: str):
    return columns.drop_last_column(read_table(spark, data_dir, HISTORY)).schema


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    shards = [read_table(spark, data_dir, SHARD_A), read_table(spark, data_dir, SHARD_B)]
    return change_capture.conformed_snapshot(shards, read_table(spark, data_dir, HISTORY))


SHARDED_SNAPSHOT_SQL = "SELECT * FROM adj_shard_a UNION ALL SELECT * FROM adj_shard_b"


def sharded_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both source shards concatenated by position, every row kept."""
    return changes.union_all(read_table(spark, data_dir, SHARD_A),
                             read_table(spark, data_dir, SHARD_B))


MAX_SEQUENCE_SQL = "SELECT max(sequence) AS max_sequence FROM adj_history"


def max_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest stored sequence, where the next load continues."""
    return sequence.max_sequence(read_table(spark, data_dir, HISTORY))


def assign_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard A with a unique non-negative sequence (no order, not dense)."""
    return sequence.assign_sequence(read_table(spark, data_dir, SHARD_A))


DENSE_SEQUENCE_SQL = (
    f"SELECT *, CAST(row_number() OVER (ORDER BY {order_all()}) - 1 AS BIGINT) AS sequence "
    "FROM adj_shard_a")


def assign_dense_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard A numbered densely from zero in full-row order."""
    return sequence.assign_dense_sequence(read_table(spark, data_dir, SHARD_A))


CONTINUED_SEQUENCE_SQL = (
    "SELECT *, (SELECT coalesce(max(sequence), -1) FROM adj_history) + "
    f"CAST(row_number() OVER (ORDER BY {order_all()}) AS BIGINT) AS sequence FROM adj_shard_b")


def continue_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard B's rows numbered densely after the largest stored sequence."""
    return sequence.continue_sequence(read_table(spark, data_dir, HISTORY),
                                      read_table(spark, data_dir, SHARD_B),
                                      order_by=ADJUSTMENT_COLUMNS, dense=True)


CONFORMED_SHARD_SQL = f"SELECT {cast_counts('BIGINT')} FROM adj_shard_b"


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard B given the stored names and types by position, failing on bad values."""
    return columns.conform_schema(read_table(spark, data_dir, SHARD_B),
                                  _business_schema(spark, data_dir))


STAGED_BUSINESS_SQL = "SELECT * EXCLUDE (sha2, sequence, archive_date) FROM adj_staged"


def drop_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table without its audit columns."""
    return columns.drop_audit_columns(read_table(spark, data_dir, STAGED), AUDIT_COLUMNS)


SHARD_B_NOT_STAGED_SQL = (
    f"SELECT {cast_counts('INT')} FROM (SELECT {cols()} FROM adj_shard_b "
    f"EXCEPT SELECT {cols()} FROM adj_staged)")


def snapshot_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shard B rows the audited staging table does not hold."""
    staged = columns.drop_audit_columns(read_table(spark, data_dir, STAGED), AUDIT_COLUMNS)
    return changes.snapshot_except(read_table(spark, data_dir, SHARD_B), staged)


VANISHED_ROWS_SQL = (
    f"SELECT {cols()} FROM adj_history EXCEPT "
    f"(SELECT {cast_counts('BIGINT')} FROM adj_shard_a "
    f"UNION ALL SELECT {cast_counts('BIGINT')} FROM adj_shard_b)")


def vanished_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored rows found in neither shard: deletions and superseded versions."""
    stored = columns.drop_last_column(read_table(spark, data_dir, HISTORY))
    return changes.vanished_rows(stored, _snapshot(spark, data_dir))


LOAD_AUDIT_SQL = f"""
WITH snap AS (SELECT {cast_counts('BIGINT')} FROM adj_shard_a
              UNION ALL SELECT {cast_counts('BIGINT')} FROM adj_shard_b),
     hist AS (SELECT {cols()} FROM adj_history),
     ds AS (SELECT DISTINCT * FROM snap),
     dh AS (SELECT DISTINCT * FROM hist)
SELECT
  (SELECT count(*) FROM snap) AS snapshot_rows,
  (SELECT count(*) FROM ds) AS distinct_rows,
  (SELECT count(*) FROM (SELECT * FROM ds INTERSECT SELECT * FROM dh)) AS stored_rows,
  (SELECT count(*) FROM (SELECT * FROM ds EXCEPT SELECT * FROM dh)) AS delta_rows,
  (SELECT count(*) FROM hist) AS history_rows,
  (SELECT count(*) FROM (SELECT * FROM dh EXCEPT SELECT * FROM ds)) AS vanished_rows
"""


def load_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row audit of a change-capture run over both shards and the history."""
    stored = columns.drop_last_column(read_table(spark, data_dir, HISTORY))
    return changes.load_audit(_snapshot(spark, data_dir), stored)


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a history from shard A in a new external Parquet table; return it."""
    db = scratch_database(spark, "initial_load")
    return change_capture.initial_load(
        spark, [read_table(spark, data_dir, SHARD_A)], f"{db}.adj_history",
        scratch_path(spark, "initial_load_table"), HISTORY_DDL)


def initial_load_both_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a history from both shards at once; return the loaded table."""
    db = scratch_database(spark, "initial_load_both")
    shards = [read_table(spark, data_dir, SHARD_A), read_table(spark, data_dir, SHARD_B)]
    return change_capture.initial_load(spark, shards, f"{db}.adj_history",
                                       scratch_path(spark, "initial_load_both_table"),
                                       HISTORY_DDL)


def initial_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both shards numbered and exported as pipe-delimited text, read back."""
    shards = [read_table(spark, data_dir, SHARD_A), read_table(spark, data_dir, SHARD_B)]
    return change_capture.initial_export(shards, scratch_path(spark, "initial_export"))


def incremental_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both shards landed as text and diffed against the history; the numbered delta.

    The history is read in place and never written.
    """
    db = scratch_database(spark, "incremental_export")
    history_view = f"{db}.adj_history"
    spark.sql(f"CREATE TABLE {history_view} USING parquet "
              f"LOCATION '{table_path(data_dir, HISTORY)}'")
    shards = [read_table(spark, data_dir, SHARD_A), read_table(spark, data_dir, SHARD_B)]
    return change_capture.incremental_export(
        spark, shards, history_view, scratch_path(spark, "landing"), f"{db}.adj_delta",
        scratch_path(spark, "delta_export"))


EXTRACT_UPSERTS_SQL = SHARD_B_NOT_STAGED_SQL.replace("adj_shard_b", "adj_shard_a")


def extract_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save shard A as a table, then the distinct rows the staging table lacks; return those."""
    db = scratch_database(spark, "extract_upserts")
    return change_capture.extract_upserts(
        spark, read_table(spark, data_dir, SHARD_A), read_table(spark, data_dir, STAGED),
        f"{db}.snapshot", f"{db}.upserts")


REPAIRED_HISTORY_SQL = f"""
WITH d AS (SELECT {cols()}, min(sequence) AS shared FROM adj_history GROUP BY {cols()}),
     p AS (SELECT *, row_number() OVER (PARTITION BY shared ORDER BY {order_all()}) = 1 AS keeps FROM d)
SELECT {cols()}, CAST(CASE WHEN keeps THEN shared ELSE (SELECT max(sequence) FROM adj_history)
  + row_number() OVER (PARTITION BY keeps ORDER BY shared, {order_all()}) END AS BIGINT) AS sequence
FROM p
"""


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with every row stored once under a number of its own, saved as a table."""
    db = scratch_database(spark, "repair_history")
    return change_capture.repair_history(spark, read_table(spark, data_dir, HISTORY), f"{db}.adj_history")


# What stock keepers see of an adjustment.
STOCK_COLUMNS = {"FPRODUCT": "product", "FLOCATION": "location", "FQTY": "quantity", "FADJREASON": "reason",
                 "FSTATUS": "status", "sequence": "sequence"}
STOCK_VIEW_SQL = f"SELECT {', '.join(f'{source} AS {shown}' for source, shown in STOCK_COLUMNS.items())} FROM adj_history"


def publish_stock_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns of the history that stock keepers need, as a view on a copy of their own."""
    db = scratch_database(spark, "publish_stock_view")
    spark.sql(f"CREATE TABLE {db}.source USING parquet LOCATION '{table_path(data_dir, HISTORY)}'")
    stored = read_table(spark, data_dir, HISTORY)
    return change_capture.publish_view(spark, stored, f"{db}.source", f"{db}.adjustments", f"{db}.stock", STOCK_COLUMNS)


CONFORMED_DIFF_SQL = (
    f"SELECT {cast_counts('BIGINT')} FROM adj_shard_a EXCEPT SELECT {cols()} FROM adj_history")


def conformed_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard A typed like the history, minus every stored row, saved as a Parquet table."""
    db = scratch_database(spark, "conformed_diff")
    return change_capture.conformed_diff(
        spark, read_table(spark, data_dir, SHARD_A), read_table(spark, data_dir, HISTORY),
        f"{db}.conformed_delta")
