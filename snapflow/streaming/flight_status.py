"""A live board of logged flights from the stream of their messages.

What a batch of messages says about a flight is the earliest start, the latest
end, the latest time of all and whether it landed.  Such facts of several
batches combine in any order and any number of times to the same result, so
the job keeps no state: each micro-batch writes its own facts, a repeated one
replaces them, and the board combines all that are there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapflow.functions.json_fields import extract_json_fields
from snapflow.functions.times import parse_time
from snapflow.layouts import END_MESSAGE_TYPE, START_MESSAGE_TYPE
from snapflow.plans.datasets import FLIGHT_MESSAGES
from snapflow.plans.reconcile import MESSAGE_ROOT
from snapflow.plans.sql_text import json_field, parsed
from snapflow.session import scratch_path
from snapflow.streaming.lines import table_stream

POSITION_MESSAGE_TYPE = "Position_json"
FACTS = {"landed": F.bool_or, "departed_at": F.min, "last_seen_at": F.max, "landed_at": F.max}
STORED = "flight_id string, landed boolean, departed_at string, last_seen_at string, landed_at string, micro_batch bigint"

FLIGHT_STATUS_SQL = f"""
WITH m AS (SELECT flight_id, msg_type, CASE WHEN {parsed('t')} IS NOT NULL THEN t END AS t
           FROM (SELECT *, {json_field('msg_data', 'date_time')} AS t FROM flight_messages)
           WHERE flight_id IS NOT NULL AND msg_type IN ('StartOfFlight_json', 'Position_json', 'EndOfFlight_json'))
SELECT flight_id, CASE WHEN bool_or(msg_type = 'EndOfFlight_json') THEN 'landed' ELSE 'airborne' END AS status,
  min(t) FILTER (msg_type = 'StartOfFlight_json') AS departed_at, max(t) AS last_seen_at,
  max(t) FILTER (msg_type = 'EndOfFlight_json') AS landed_at
FROM m GROUP BY flight_id
"""


def _combined(facts: DataFrame) -> DataFrame:
    return facts.groupBy("flight_id").agg(*[combine(name).alias(name) for name, combine in FACTS.items()])


def flight_facts(messages: DataFrame) -> DataFrame:
    """What a static batch of messages says about each flight; unreadable payloads give no time."""
    types = (START_MESSAGE_TYPE, POSITION_MESSAGE_TYPE, END_MESSAGE_TYPE)
    read = extract_json_fields(messages.where(F.col("flight_id").isNotNull() & F.col("msg_type").isin(*types))
                               .select("flight_id", "msg_type", "msg_data"), "msg_data", {"at": "date_time"}, MESSAGE_ROOT)
    # Valid times have a fixed width, so their text is in order of time.
    at, kind = F.when(parse_time("at").isNotNull(), F.col("at")), F.col("msg_type")
    return _combined(read.select("flight_id", (kind == END_MESSAGE_TYPE).alias("landed"),
                                 F.when(kind == START_MESSAGE_TYPE, at).alias("departed_at"), at.alias("last_seen_at"),
                                 F.when(kind == END_MESSAGE_TYPE, at).alias("landed_at")))


def stream_flight_status(messages: DataFrame, sink_path: str, checkpoint_path: str, processing_time: str = "10 seconds",
                         available_now: bool = False) -> StreamingQuery:
    """Start the board's stream and return the running query.

    A restart with the same checkpoint goes on after the last finished batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (flight_facts(batch).withColumn("micro_batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("micro_batch").parquet(sink_path))

    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path).trigger(**trigger).start()


def read_board(spark: SparkSession, sink_path: str) -> DataFrame:
    """The board as of the last finished batch: one row for each flight."""
    status = F.when(F.col("landed"), "landed").otherwise("airborne")
    return _combined(spark.read.schema(STORED).parquet(sink_path)).select(
        "flight_id", status.alias("status"), "departed_at", "last_seen_at", "landed_at")


def flight_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board after the whole message log went through the stream."""
    sink = scratch_path(spark, "flight_status")
    stream_flight_status(table_stream(spark, data_dir, FLIGHT_MESSAGES), sink, scratch_path(spark, "flight_status_checkpoint"),
                         available_now=True).awaitTermination()
    return read_board(spark, sink)
