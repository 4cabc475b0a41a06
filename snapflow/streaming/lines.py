"""Stream queries over a dataset folder's recorded line stream (``stream_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.tokens import tokenize
from snapflow.plans.datasets import STREAM_LINES, read_table, table_path
from snapflow.session import scratch_path
from snapflow.streaming.compaction import compact_finished_hours, read_stored_counts
from snapflow.streaming.word_count import read_word_counts, stream_word_count as start_count

TOKENS_SQL = """
WITH t AS (
  SELECT received_at,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM stream_lines)
SELECT received_at, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position,
       unnest(toks) AS token
FROM t
"""

WORD_COUNTS_SQL = f"""
WITH tok AS ({TOKENS_SQL})
SELECT date_trunc('second', received_at) AS batch_start, token AS word,
       CAST(count(*) AS BIGINT) AS count
FROM tok GROUP BY ALL
"""

WORD_TOTALS_SQL = f"WITH tok AS ({TOKENS_SQL}) SELECT token AS word, count(*) AS count FROM tok GROUP BY ALL"


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every received line split into its space-separated tokens with positions."""
    lines = read_table(spark, data_dir, STREAM_LINES)
    return tokenize(lines, "value", "token", "position").select("received_at", "position", "token")


def table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A recorded table as a stream."""
    source = table_path(data_dir, table)
    static = spark.read.parquet(source)
    files = static.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(source.rstrip("/")):
        # A single-file table: stream its folder, restricted to that file name.
        return (spark.readStream.schema(static.schema)
                .option("pathGlobFilter", source.rstrip("/").rsplit("/", 1)[-1])
                .parquet(source.rstrip("/").rsplit("/", 1)[0]))
    return spark.readStream.schema(static.schema).parquet(source)


def _counted(spark: SparkSession, lines: DataFrame, live: bool = False) -> tuple[str, str]:
    """Sink and checkpoint of the counts of all that the stream ``lines`` holds now.

    A ``live`` query looks for lines every second and is stopped once it has
    counted them; otherwise it ends by itself.
    """
    sink, checkpoint = scratch_path(spark, "word_counts"), scratch_path(spark, "word_counts_checkpoint")
    query = start_count(lines, sink, checkpoint, available_now=not live)
    if live:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sink, checkpoint


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded stream through the streaming word count; return its counts."""
    return read_word_counts(spark, _counted(spark, table_stream(spark, data_dir, STREAM_LINES))[0])


def stream_word_count_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines under the second in which they are taken in; return each word's total.

    A micro-batch starts every second.  The second is that of the micro-batch,
    which its checkpoint keeps, so a micro-batch that is run again writes under
    the same second.
    """
    lines = table_stream(spark, data_dir, STREAM_LINES).select(F.current_timestamp().alias("received_at"), "value")
    sink, _ = _counted(spark, lines, live=True)
    return read_word_counts(spark, sink).groupBy("word").agg(F.sum("count").alias("count"))


COMPACTED_COUNTS_SQL = f"""
SELECT *, date_trunc('hour', batch_start) < (SELECT date_trunc('hour', max(received_at)) FROM stream_lines) AS compacted
FROM ({WORD_COUNTS_SQL})
"""


def compact_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recorded stream, gather its finished hours and return all stored counts."""
    sink, checkpoint = _counted(spark, table_stream(spark, data_dir, STREAM_LINES))
    compact_finished_hours(spark, sink, checkpoint)
    return read_stored_counts(spark, sink)
