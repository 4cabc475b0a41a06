"""Storage round trips over a dataset folder: delimited text, Parquet, ORC and tables.

Each query writes to a fresh location under the session's checkpoint folder
(or a fresh scratch database) and returns what it reads back, so the result
shows what the format preserves.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from snapflow.operators.changes import union_all
from snapflow.plans.datasets import HISTORY, SHARD_A, SHARD_B, read_table
from snapflow.sinks import delimited as delimited_sink
from snapflow.sinks import files, tables
from snapflow.sources.delimited import CTRL_A, PIPE, delimited_scan
from snapflow.sources.escaped_text import escaped_text_scan
from snapflow.sources.quoted_text import quoted_scan
from snapflow.session import scratch_database, scratch_path

SHARD_A_ROWS_SQL = "SELECT * FROM adj_shard_a"
SHARD_B_ROWS_SQL = "SELECT * FROM adj_shard_b"
BOTH_SHARDS_ROWS_SQL = "SELECT * FROM adj_shard_a UNION ALL SELECT * FROM adj_shard_b"
HISTORY_ROWS_SQL = "SELECT * FROM adj_history"


def pipe_delimited_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard A written as headerless pipe-delimited text and read back."""
    df = read_table(spark, data_dir, SHARD_A)
    path = scratch_path(spark, "pipe_round_trip")
    delimited_sink.write_pipe_delimited(df, path)
    return delimited_scan(spark, path, df.schema, PIPE)


def ctrl_a_delimited_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard B written as headerless U+0001-delimited text and read back."""
    df = read_table(spark, data_dir, SHARD_B)
    path = scratch_path(spark, "ctrl_a_round_trip")
    delimited_sink.write_ctrl_a_delimited(df, path)
    return delimited_scan(spark, path, df.schema, CTRL_A)


def append_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard A written as pipe-delimited text, shard B appended, the directory read back."""
    a = read_table(spark, data_dir, SHARD_A)
    b = read_table(spark, data_dir, SHARD_B)
    path = scratch_path(spark, "append_delimited")
    delimited_sink.write_pipe_delimited(a, path)
    delimited_sink.append_delimited(b, path, PIPE)
    return delimited_scan(spark, path, a.schema, PIPE)


def write_escaped_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both shards exported as unquoted text with backslash escapes and read back."""
    both = union_all(read_table(spark, data_dir, SHARD_A), read_table(spark, data_dir, SHARD_B))
    path = scratch_path(spark, "escaped_text")
    delimited_sink.write_escaped_text(both, path)
    return escaped_text_scan(spark, path, both.schema)


def custom_quoted_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered history as U+0001-separated text whose quote character is a space, read back."""
    df = read_table(spark, data_dir, HISTORY)
    path = scratch_path(spark, "custom_quoted")
    delimited_sink.write_quoted(df, path, CTRL_A, " ")
    return quoted_scan(spark, path, df.schema, CTRL_A, " ")


def write_parquet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history written to a Parquet directory (replacing it) and read back."""
    path = scratch_path(spark, "parquet_snapshot")
    files.write_parquet(read_table(spark, data_dir, HISTORY), path, mode="overwrite")
    return spark.read.parquet(path)


def write_orc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards A then B appended as ORC files to one directory, read back."""
    path = scratch_path(spark, "orc_append")
    files.write_orc(read_table(spark, data_dir, SHARD_A), path, mode="append")
    files.write_orc(read_table(spark, data_dir, SHARD_B), path, mode="append")
    return spark.read.orc(path)


def save_table_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard A saved as a new managed table; a second save is refused.

    Raises if the second save was not refused.
    """
    db = scratch_database(spark, "save_table_once")
    name = f"{db}.snapshot"
    df = read_table(spark, data_dir, SHARD_A)
    tables.save_table(df, name)
    try:
        tables.save_table(df, name)
    except AnalysisException:
        pass
    else:
        raise RuntimeError(f"second save of {name} was not refused")
    return spark.table(name)


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table saved from shard A, then dropped and saved again from shard B."""
    db = scratch_database(spark, "replace_table")
    name = f"{db}.snapshot"
    tables.replace_table(read_table(spark, data_dir, SHARD_A), name)
    tables.replace_table(read_table(spark, data_dir, SHARD_B), name)
    return spark.table(name)
