"""Reading the tables of a dataset folder.

A dataset folder holds one Parquet file (or directory) per table, named
``<table>.parquet``.  The warehouse tables are the two source shards of the
adjustment table (``adj_shard_a``, ``adj_shard_b``), its sequenced history
(``adj_history``) and audited staging table (``adj_staged``); the flight
tables are ``flight_history``, ``flight_feed`` and ``flight_messages``; the
line stream is ``stream_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHARD_A = "adj_shard_a"
SHARD_B = "adj_shard_b"
HISTORY = "adj_history"
STAGED = "adj_staged"
FLIGHT_HISTORY = "flight_history"
FLIGHT_FEED = "flight_feed"
FLIGHT_MESSAGES = "flight_messages"
STREAM_LINES = "stream_lines"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
