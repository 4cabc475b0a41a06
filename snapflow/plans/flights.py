"""Flight reconciliation queries over a dataset folder.

Tables: ``flight_history`` (the stored versions, 15 text columns),
``flight_feed`` (the recent feed, 12 text columns) and ``flight_messages``
(a JSON message log).  Times are ``yyyy-MM-dd HH:mm:ss`` text read as UTC.
``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapflow.functions import ids, keys, times
from snapflow.layouts import FEED_COLUMNS, FLIGHT_COLUMNS, FLIGHT_TIME_COLUMNS
from snapflow.operators import columns, matching, windows
from snapflow.plans import reconcile
from snapflow.plans.datasets import FLIGHT_FEED, FLIGHT_HISTORY, FLIGHT_MESSAGES, read_table
from snapflow.plans.sql_text import epoch, json_field, key, parsed
from snapflow.session import scratch_database, scratch_path


def _history(spark, data_dir):
    return read_table(spark, data_dir, FLIGHT_HISTORY)


def _feed(spark, data_dir):
    return read_table(spark, data_dir, FLIGHT_FEED)


def _messages(spark, data_dir):
    return read_table(spark, data_dir, FLIGHT_MESSAGES)


MONTH_CUTOFF_SQL = (
    "SELECT id, modified_date_time, "
    f"CAST(CAST({parsed('modified_date_time')} AS DATE) - INTERVAL 2 MONTH AS DATE) AS cutoff_date "
    "FROM flight_history")


def with_month_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's modification date minus two calendar months."""
    return _history(spark, data_dir).select(
        "id", "modified_date_time",
        times.month_cutoff("modified_date_time", 2).alias("cutoff_date"))


MAX_MODIFIED_SQL = f"SELECT max({parsed('modified_date_time')}) AS max_modified FROM flight_history"


def max_modified_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest parsable modification time in the history."""
    return windows.max_modified_time(_history(spark, data_dir))


TYPED_HISTORY_SQL = "SELECT " + ", ".join(
    f"{parsed(c)} AS {c}" if c in FLIGHT_TIME_COLUMNS else c for c in FLIGHT_COLUMNS
) + " FROM flight_history"


def conform_schema_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """History with its five time columns typed, unparsable text as NULL."""
    target = T.StructType([
        T.StructField(c, T.TimestampType() if c in FLIGHT_TIME_COLUMNS else T.StringType())
        for c in FLIGHT_COLUMNS])
    return columns.conform_schema(_history(spark, data_dir), target, lenient=True)


SPLIT_ON_NULL_SQL = ("SELECT *, CASE WHEN actual_departure_time IS NULL THEN 'missing' "
                     "ELSE 'present' END AS branch FROM flight_feed")


def split_on_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows tagged by whether they have an actual departure time."""
    return columns.with_branch(_feed(spark, data_dir), "actual_departure_time")


_HIST_COLS = ", ".join(FLIGHT_COLUMNS)
_FEED_COLS = ", ".join(FEED_COLUMNS)

LOOKBACK_MONTHS_SQL = f"""
WITH p AS (SELECT *, {parsed('modified_date_time')} AS t FROM flight_history),
     c AS (SELECT CAST(CAST(max(t) AS DATE) - INTERVAL 2 MONTH AS DATE) AS cutoff FROM p)
SELECT {_HIST_COLS} FROM p, c WHERE p.t >= CAST(c.cutoff AS TIMESTAMP)
"""


def lookback_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows modified within two calendar months of its newest date."""
    return windows.lookback_months(_history(spark, data_dir), "modified_date_time", 2)


LOOKBACK_SECONDS_SQL = f"""
WITH p AS (SELECT *, {parsed('modified_date_time')} AS t FROM flight_feed)
SELECT {_FEED_COLS} FROM p WHERE p.t >= (SELECT max(t) FROM p) - INTERVAL 3600 SECOND
"""


def lookback_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows modified within an hour of the feed's own newest time."""
    return windows.lookback_seconds(_feed(spark, data_dir), "modified_date_time", 3600)


EXACT_MATCH_SQL = """
SELECT f.fa_flight_id, h.id, f.tail_number, f.flight_number, f.actual_departure_time
FROM flight_feed f JOIN flight_history h
  ON f.tail_number = h.tail_number AND f.flight_number = h.flight_number
 AND f.actual_departure_time = h.actual_departure_time
"""


def exact_match_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed and history pairs equal on untrimmed tail, flight and actual departure text."""
    return matching.exact_match_join(_feed(spark, data_dir), _history(spark, data_dir))


def _tolerance_pairs(spark, data_dir, symmetric: bool, strict_keys: bool) -> DataFrame:
    feed = _feed(spark, data_dir).select(
        "fa_flight_id", "tail_number", "flight_number",
        F.col("scheduled_departure_time").alias("feed_time"))
    hist = _history(spark, data_dir).select(
        "id", F.col("tail_number").alias("h_tail"), F.col("flight_number").alias("h_flight"),
        F.col("scheduled_departure_time").alias("history_time"))
    joined = matching.tolerance_join(
        feed, hist, ["tail_number", "flight_number"], ["h_tail", "h_flight"],
        times.epoch_seconds("feed_time"), times.epoch_seconds("history_time"), 3600,
        symmetric=symmetric, strict_keys=strict_keys)
    return joined.select(
        "fa_flight_id", "id", "feed_time", "history_time",
        (F.col(matching.LEFT_TIME) - F.col(matching.RIGHT_TIME)).alias("seconds_between"))


TOLERANCE_PAIRS_SQL = f"""
WITH f AS (SELECT fa_flight_id, {key('tail_number', 'flight_number')} AS k,
                  scheduled_departure_time AS feed_time,
                  {epoch('scheduled_departure_time')} AS ft FROM flight_feed),
     h AS (SELECT id, {key('tail_number', 'flight_number')} AS k,
                  scheduled_departure_time AS history_time,
                  {epoch('scheduled_departure_time')} AS ht FROM flight_history)
SELECT f.fa_flight_id, h.id, f.feed_time, h.history_time, f.ft - h.ht AS seconds_between
FROM f JOIN h ON f.k = h.k AND f.ft - h.ht <= 3600
"""


def tolerance_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed/history pairs on the concatenated key, feed time at most an hour after history."""
    return _tolerance_pairs(spark, data_dir, symmetric=False, strict_keys=False)


STRICT_TOLERANCE_PAIRS_SQL = f"""
WITH f AS (SELECT fa_flight_id, trim(tail_number, ' ') AS t1, trim(flight_number, ' ') AS t2,
                  scheduled_departure_time AS feed_time,
                  {epoch('scheduled_departure_time')} AS ft FROM flight_feed),
     h AS (SELECT id, trim(tail_number, ' ') AS t1, trim(flight_number, ' ') AS t2,
                  scheduled_departure_time AS history_time,
                  {epoch('scheduled_departure_time')} AS ht FROM flight_history)
SELECT f.fa_flight_id, h.id, f.feed_time, h.history_time, f.ft - h.ht AS seconds_between
FROM f JOIN h ON f.t1 = h.t1 AND f.t2 = h.t2 AND abs(f.ft - h.ht) <= 3600
"""


def tolerance_join_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed/history pairs on separate key parts, scheduled times within an hour either way."""
    return _tolerance_pairs(spark, data_dir, symmetric=True, strict_keys=True)


NEW_KEYS_SQL = f"""
SELECT * FROM flight_feed f
WHERE NOT EXISTS (SELECT 1 FROM flight_history h
                  WHERE {key('h.tail_number', 'h.flight_number')}
                      = {key('f.tail_number', 'f.flight_number')})
"""


def new_key_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose trimmed tail-and-flight key the history has never seen."""
    return matching.new_key_anti_join(_feed(spark, data_dir), _history(spark, data_dir))


MATCH_KEY_SQL = (f"SELECT fa_flight_id, tail_number, flight_number, "
                 f"{key('tail_number', 'flight_number')} AS match_key FROM flight_feed")


def with_match_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with their concatenated trimmed match key."""
    return keys.with_match_key(_feed(spark, data_dir).select(
        "fa_flight_id", "tail_number", "flight_number"))


SECONDS_BETWEEN_SQL = (
    "SELECT id, scheduled_departure_time, actual_departure_time, "
    f"{epoch('actual_departure_time')} - {epoch('scheduled_departure_time')} AS delay_seconds "
    "FROM flight_history")


def with_seconds_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delay of each record in whole seconds (actual minus scheduled)."""
    return _history(spark, data_dir).select(
        "id", "scheduled_departure_time", "actual_departure_time",
        times.seconds_between("actual_departure_time", "scheduled_departure_time")
        .alias("delay_seconds"))


SHIFTED_TIME_SQL = (
    "SELECT fa_flight_id, modified_date_time, "
    f"strftime({parsed('modified_date_time')} - INTERVAL 3600 SECOND, '%Y-%m-%d %H:%M:%S') "
    "AS shifted_time FROM flight_feed")


def with_shifted_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed row's modification time one hour earlier, as text."""
    return _feed(spark, data_dir).select(
        "fa_flight_id", "modified_date_time",
        times.shifted_time("modified_date_time", 3600).alias("shifted_time"))


def fill_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """History with every missing log id replaced by a fresh UUID, fixed once written."""
    path = scratch_path(spark, "filled_ids")
    ids.fill_missing_ids(_history(spark, data_dir), "log_flight_id").write.parquet(path)
    return spark.read.parquet(path)


_MESSAGES_CTE = f"""
m AS (SELECT flight_id,
             CASE WHEN msg_type = 'StartOfFlight_json' THEN 'start' ELSE 'end' END AS kind,
             {json_field('msg_data', 'tail_number')} AS tail_number,
             {json_field('msg_data', 'flight_number')} AS flight_number,
             {json_field('msg_data', 'origination.icao')} AS org_airport,
             {json_field('msg_data', 'destination.icao')} AS dest_airport,
             {json_field('msg_data', 'date_time')} AS event_time
      FROM flight_messages WHERE msg_type IN ('StartOfFlight_json', 'EndOfFlight_json'))
"""

PARSED_MESSAGES_SQL = f"WITH {_MESSAGES_CTE} SELECT * FROM m"


def parse_flight_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end messages with five payload fields; also registered as views.

    The views ``flight_start_messages`` and ``flight_end_messages`` hold the
    two kinds for later SQL.
    """
    parsed_messages = reconcile.parse_messages(_messages(spark, data_dir))
    parsed_messages.where(F.col("kind") == "start").createOrReplaceTempView("flight_start_messages")
    parsed_messages.where(F.col("kind") == "end").createOrReplaceTempView("flight_end_messages")
    return parsed_messages


def _pairs_sql(parts: list[str], gap: int | None) -> str:
    def k(alias):
        return " || ".join(f"trim({alias}.{p}, ' ')" for p in parts)
    cond = f"({k('s')}) = ({k('e')})"
    if gap is not None:
        cond += (f" AND {epoch('e.event_time')} - {epoch('s.event_time')} BETWEEN 0 AND {gap}")
    return (f"WITH {_MESSAGES_CTE} SELECT s.flight_id, s.tail_number, s.flight_number, "
            "s.event_time AS actual_departure_time, e.event_time AS actual_arrival_time "
            f"FROM m s JOIN m e ON s.kind = 'start' AND e.kind = 'end' AND {cond}")


_FOUR = ["tail_number", "flight_number", "org_airport", "dest_airport"]
PAIRS_SQL = _pairs_sql(_FOUR, None)
PAIRS_TAIL_FLIGHT_SQL = _pairs_sql(["tail_number", "flight_number"], None)
PAIRS_MAX_GAP_SQL = _pairs_sql(_FOUR, 5400)


def pair_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start/end message pairs agreeing on trimmed tail, flight and both airports."""
    return reconcile.log_pairs(_messages(spark, data_dir))


def pair_events_tail_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start/end message pairs keyed on trimmed tail and flight number only."""
    return reconcile.log_pairs(_messages(spark, data_dir), ("tail_number", "flight_number"))


def pair_events_max_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-field pairs whose end comes 0 to 5400 seconds after the start."""
    return reconcile.log_pairs(_messages(spark, data_dir), max_gap_seconds=5400)


ENRICHED_SQL = f"""
WITH {_MESSAGES_CTE},
p AS (
  SELECT s.flight_id, s.tail_number, s.flight_number,
         s.event_time AS actual_departure_time, e.event_time AS actual_arrival_time
  FROM m s JOIN m e ON s.kind = 'start' AND e.kind = 'end'
   AND ({' || '.join(f"trim(s.{p}, ' ')" for p in _FOUR)}) = ({' || '.join(f"trim(e.{p}, ' ')" for p in _FOUR)}))
SELECT h.id, h.fa_flight_id, p.flight_id AS log_flight_id, h.flight_number, h.tail_number,
       h.ltv_tail_number, h.origin_airport, h.departure_gate, h.destination_airport,
       h.arrival_gate, h.scheduled_departure_time, p.actual_departure_time,
       h.scheduled_arrival_time, p.actual_arrival_time, h.modified_date_time
FROM flight_history h JOIN p
  ON {key('h.tail_number', 'h.flight_number')} = {key('p.tail_number', 'p.flight_number')}
 AND {epoch('h.actual_departure_time')} - {epoch('p.actual_departure_time')} <= 3600
"""


def enrich_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """New history versions carrying log ids and actual times from message pairs."""
    return matching.enrich_join(_history(spark, data_dir), reconcile.log_pairs(_messages(spark, data_dir)))


CURRENT_FLIGHTS_SQL = f"""
SELECT {_HIST_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {parsed('modified_date_time')} DESC NULLS LAST,
    log_flight_id IS NOT NULL DESC, {', '.join(f'{c} DESC NULLS LAST' for c in FLIGHT_COLUMNS)}) AS place
  FROM flight_history)
WHERE place = 1
"""


def current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored version of every flight, saved as a table."""
    db = scratch_database(spark, "current_flights")
    return reconcile.save_current_flights(spark, _history(spark, data_dir), f"{db}.current_flights")


MERGE_AUDIT_SQL = f"""
WITH f AS (SELECT row_number() OVER () AS rid, {key('tail_number', 'flight_number')} AS k,
                  actual_departure_time IS NOT NULL AS has_actual,
                  CASE WHEN actual_departure_time IS NOT NULL THEN {epoch('actual_departure_time')}
                       ELSE {epoch('scheduled_departure_time')} END AS ft
           FROM flight_feed),
     h AS (SELECT {key('tail_number', 'flight_number')} AS k,
                  {epoch('actual_departure_time')} AS ta, {epoch('scheduled_departure_time')} AS ts
           FROM flight_history),
     pairs AS (SELECT f.rid FROM f JOIN h ON f.k = h.k
               AND (CASE WHEN f.has_actual THEN f.ft - h.ta ELSE f.ft - h.ts END) <= 3600),
     known AS (SELECT DISTINCT k FROM h WHERE k IS NOT NULL),
     cls AS (SELECT (SELECT count(*) FROM f) AS feed_rows,
                    (SELECT count(*) FROM pairs) AS update_rows,
                    (SELECT count(DISTINCT rid) FROM pairs) AS matched_feed_rows,
                    (SELECT count(*) FROM f WHERE k IS NULL OR k NOT IN (SELECT k FROM known))
                      AS insert_rows)
SELECT feed_rows, update_rows, matched_feed_rows, insert_rows,
       feed_rows - matched_feed_rows - insert_rows AS unmatched_rows FROM cls
"""


def merge_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the tolerance merge's outcomes over the whole feed and history."""
    return reconcile.merge_audit(_feed(spark, data_dir), _history(spark, data_dir))
