"""Word counts per one-second batch of a text line stream.

Counts never carry over between batches: a batch is every line received
within one whole second, and each batch reports its own counts.  The job is
stateless.  Each micro-batch counts its lines per (second, word) and writes
the counts, with their second, under the hour and its own id, replacing any
earlier attempt of the same micro-batch, so a replay after a failure neither
loses nor doubles a batch.  (A replay of recorded lines holds thousands of
seconds in one micro-batch; a folder for each would take longer than the
counting.)  When the source delivers lines of one second in several
micro-batches, :func:`read_word_counts` adds their partial counts.

Live sources deliver lines as they arrive (a socket, or files landing in a
folder); a recorded stream with arrival times replays with the same result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapflow.functions.tokens import tokenize

BATCH_START = "batch_start"
WORD = "word"
COUNT = "count"
HOUR = "hour"
MICRO_BATCH = "micro_batch"
WRITTEN = f"{BATCH_START} timestamp, {WORD} string, {COUNT} bigint, {HOUR} string, {MICRO_BATCH} bigint"


def text_stream(spark: SparkSession, fmt: str = "socket",
                options: Mapping[str, str] | None = None, schema=None,
                path: str | None = None) -> DataFrame:
    """A streaming DataFrame of text lines.

    ``socket`` reads lines from ``options['host']``/``options['port']`` (the
    arrival time is added as ``received_at``); file formats read new files
    under ``path`` with the given ``schema``.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    stream = reader.load(path) if path else reader.load()
    if fmt == "socket":
        stream = stream.withColumn("received_at", F.current_timestamp())
    return stream


def batch_word_counts(lines: DataFrame, time_col: str = "received_at",
                      value_col: str = "value") -> DataFrame:
    """Word counts per whole second of ``time_col`` for a static batch of lines."""
    tokens = tokenize(lines.select(time_col, value_col), value_col, WORD)
    return (tokens.groupBy(F.date_trunc("second", F.col(time_col)).alias(BATCH_START), WORD)
            .agg(F.count(F.lit(1)).alias(COUNT)))


def _has_files(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(folder) and len(files.listStatus(folder)) > 0


def _batch_writer(sink_path: str, time_col: str, value_col: str, show_rows: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch_word_counts(batch, time_col, value_col)
        # Replaces only the folders of this micro-batch.
        (counts.withColumn(HOUR, F.date_format(BATCH_START, "yyyy-MM-dd-HH")).withColumn(MICRO_BATCH, F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(HOUR, MICRO_BATCH).parquet(sink_path))
        if show_rows:
            # An operator's glance at the batch: only the first rows reach the driver.
            (batch.sparkSession.read.schema(WRITTEN).parquet(sink_path).where(F.col(MICRO_BATCH) == batch_id)
             .select(BATCH_START, WORD, COUNT).show(show_rows, truncate=False))
    return write


def stream_word_count(lines: DataFrame, sink_path: str, checkpoint_path: str,
                      processing_time: str | None = "1 second", available_now: bool = False,
                      time_col: str = "received_at", value_col: str = "value",
                      query_name: str | None = None, show_rows: int = 0) -> StreamingQuery:
    """Start the per-batch word count and return the running query.

    The checkpoint records which micro-batches were committed, so a restart
    resumes after the last one; an interrupted micro-batch is rerun and its
    directory is replaced.  ``available_now`` processes what is available and
    stops, which suits replays.  ``show_rows`` prints the first rows of each
    written batch on the driver's console.

    Micro-batches are numbered by their checkpoint, so a sink that holds the
    counts of another checkpoint is refused.
    """
    spark = lines.sparkSession
    if _has_files(spark, sink_path) and not _has_files(spark, checkpoint_path):
        raise ValueError(f"{sink_path} holds counts, but {checkpoint_path} is new: use a fresh sink or the old checkpoint")
    writer = (lines.writeStream
              .foreachBatch(_batch_writer(sink_path, time_col, value_col, show_rows))
              .option("checkpointLocation", checkpoint_path))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_word_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The counts written by :func:`stream_word_count`: one row per (batch_start, word)."""
    written = spark.read.schema(WRITTEN).parquet(sink_path)
    return (written.groupBy(BATCH_START, WORD)
            .agg(F.sum(COUNT).cast("bigint").alias(COUNT)))
