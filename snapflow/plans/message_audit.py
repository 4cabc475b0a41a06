"""What becomes of every message of the flight log: can it enrich a stored flight, and if not, why not.

Messages are compared field by field, with surrounding spaces removed, and
times may differ by a tolerance either way.  No message is joined with all
others of its flight: each looks up summaries with one row per flight and time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.json_fields import extract_json_fields
from snapflow.functions.times import epoch_seconds
from snapflow.layouts import END_MESSAGE_TYPE, START_MESSAGE_TYPE
from snapflow.plans.datasets import FLIGHT_HISTORY, FLIGHT_MESSAGES, read_table
from snapflow.plans.reconcile import MESSAGE_FIELDS, MESSAGE_ROOT, OUTCOME
from snapflow.plans.sql_text import epoch, json_field
from snapflow.session import scratch_database
from snapflow.sinks.files import stored
from snapflow.sinks.tables import replace_table

SAME = ["tail_number", "flight_number", "org_airport", "dest_airport"]
TEXT_OR_NUMBER = "^(STRING|BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _read(messages: DataFrame) -> DataFrame:
    """``messages`` with ``start`` (null: neither start nor end), the trimmed fields, ``at`` and ``readable``."""
    kind = F.when(F.col("msg_type") == START_MESSAGE_TYPE, True).when(F.col("msg_type") == END_MESSAGE_TYPE, False)
    fields = extract_json_fields(messages.select("flight_id", "msg_type", "msg_data", kind.alias("start")),
                                 "msg_data", MESSAGE_FIELDS, MESSAGE_ROOT)
    payload = F.try_parse_json("msg_data")
    plain = [F.schema_of_variant(F.try_variant_get(payload, f"$.{MESSAGE_ROOT}.{MESSAGE_FIELDS[c]}", "variant"))
             .rlike(TEXT_OR_NUMBER) for c in SAME]
    known = [F.col(c).isNotNull() for c in SAME]
    readable = F.lit(True)
    for holds in (*plain, *known, F.col("at").isNotNull()):
        readable = readable & F.coalesce(holds, F.lit(False))
    return (fields.withColumn("at", epoch_seconds("event_time")).withColumn("readable", readable)
            .withColumns({c: F.trim(c) for c in SAME}))


def audit_messages(spark: SparkSession, messages: DataFrame, history: DataFrame, quarantine_table: str,
                   seconds: int = 3600) -> DataFrame:
    """``flight_id``, ``msg_type`` and the outcome of every message, repeated ones included.

    The first that fits: ``ignored`` (neither start nor end), ``unreadable``,
    ``unpaired`` (no message of the other kind about the same flight),
    ``no_flight`` (no stored departure within ``seconds`` of the start), else
    ``matched``.  Unreadable messages are saved whole as ``quarantine_table``.
    """
    unreadable = F.col("start").isNotNull() & ~F.col("readable")
    # Each payload is parsed once; only those to be set aside are kept.
    read = stored(_read(messages).withColumn("msg_data", F.when(unreadable, F.col("msg_data"))), "parsed_messages")
    replace_table(read.where(unreadable).select("flight_id", "msg_type", "msg_data"), quarantine_table)

    usable = read.where(F.col("start").isNotNull() & F.col("readable"))
    starts = usable.where("start").select(*SAME, "at").distinct()
    width = max(seconds, 1)
    near = F.floor(F.col("at") / width)
    departures = history.select(
        F.trim("tail_number").alias("tail_number"), F.trim("flight_number").alias("flight_number"),
        epoch_seconds("actual_departure_time").alias("departed")).where("departed IS NOT NULL").distinct()
    flown = (starts.withColumn("stretch", F.explode(F.array(near - 1, near, near + 1)))
             .join(departures.withColumn("stretch", F.floor(F.col("departed") / width)), [*SAME[:2], "stretch"])
             .where(F.abs(F.col("at") - F.col("departed")) <= seconds)
             .select(*SAME, "at").distinct().withColumn("stored", F.lit(True)))
    flights = (usable.groupBy(*SAME).agg(F.max("start").alias("started"), F.max(~F.col("start")).alias("ended"))
               .join(flown.select(*SAME).distinct().withColumn("any_stored", F.lit(True)), SAME, "left"))

    found = F.when(F.col("start"), F.col("stored")).otherwise(F.col("any_stored"))
    outcome = (F.when(F.col("start").isNull(), "ignored").when(~F.col("readable"), "unreadable")
               .when(~(F.col("started") & F.col("ended")), "unpaired").when(found, "matched").otherwise("no_flight"))
    return (read.drop("msg_data").join(flights, SAME, "left").join(flown, [*SAME, "at"], "left")
            .select("flight_id", "msg_type", outcome.alias(OUTCOME)))


def _plain(path: str) -> str:
    kind = f"json_type(msg_data, '$.start_of_flight.{path}')"
    return (f"CASE WHEN json_valid(msg_data) AND {kind} IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN trim({json_field('msg_data', path)}, ' ') END")


_AGREE = " AND ".join(f"a.{c} = b.{c}" for c in SAME)
MESSAGE_OUTCOMES_SQL = f"""
WITH m AS (SELECT row_number() OVER () AS n, flight_id, msg_type, msg_type = 'StartOfFlight_json' AS start,
                  {', '.join(f'{_plain(MESSAGE_FIELDS[c])} AS {c}' for c in SAME)},
                  {epoch(json_field('msg_data', 'date_time'))} AS seconds
           FROM flight_messages),
     r AS (SELECT * FROM m WHERE msg_type IN ('StartOfFlight_json', 'EndOfFlight_json')
           AND seconds IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in SAME)}),
     s AS (SELECT DISTINCT r.n FROM r JOIN flight_history h
           ON r.start AND trim(h.tail_number, ' ') = r.tail_number AND trim(h.flight_number, ' ') = r.flight_number
           AND abs({epoch('h.actual_departure_time')} - r.seconds) <= 3600),
     p AS (SELECT a.n, bool_or(CASE WHEN a.start THEN a.n IN (SELECT n FROM s) ELSE b.n IN (SELECT n FROM s) END) AS stored
           FROM r a JOIN r b ON a.start <> b.start AND {_AGREE} GROUP BY a.n)
SELECT flight_id, msg_type,
       CASE WHEN msg_type IS NULL OR msg_type NOT IN ('StartOfFlight_json', 'EndOfFlight_json') THEN 'ignored'
            WHEN m.n NOT IN (SELECT n FROM r) THEN 'unreadable' WHEN p.n IS NULL THEN 'unpaired'
            WHEN p.stored THEN 'matched' ELSE 'no_flight' END AS outcome
FROM m LEFT JOIN p ON m.n = p.n
"""


def audit_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of every message of the log against the whole flight history."""
    return audit_messages(spark, read_table(spark, data_dir, FLIGHT_MESSAGES), read_table(spark, data_dir, FLIGHT_HISTORY),
                          f"{scratch_database(spark, 'message_audit')}.unreadable_messages")
