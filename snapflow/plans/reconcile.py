"""Flight-record reconciliation: merge a recent feed into flight history.

Each feed row is classified against the history:

* **update**: for every history row it matches, a new version of that
  flight keeping the history's ``id``, ``log_flight_id`` and
  ``actual_arrival_time`` and taking every other column from the feed;
* **insert**: a feed row whose key the history has never seen becomes a new
  flight with a fresh UUID ``id``;
* **unmatched** (tolerance merges only): the key is known but no version
  matches in time; it is returned, never written.

The time compared is the actual departure on both sides when the feed row
has one (an empty string counts as having one), otherwise the scheduled
departure on both sides.  Each history row is stacked once per kind of time
and the kind joins the key, so one join and one shuffle of the history
serve both cases.  Pairs come from inner joins, which adaptive execution can
split when one key holds much of the data; whether a feed row matched at
all is read from a per-key summary of the history.

History is append-only, so merges add versions: every stored version in the
window matches again in a later merge.  Each run therefore keeps a record of
its steps (see :mod:`snapflow.sinks.runs`), and repeating a stopped run adds
each version once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.ids import new_uuid
from snapflow.functions.json_fields import extract_json_fields
from snapflow.functions.keys import key_columns
from snapflow.functions.times import epoch_seconds
from snapflow.layouts import (END_MESSAGE_TYPE, FEED_COLUMNS, FLIGHT_COLUMNS,
                              FLIGHT_TARGET_ONLY, START_MESSAGE_TYPE)
from snapflow.operators.changes import union_all
from snapflow.operators.matching import enrich_join, pair_events, tolerance_join
from snapflow.operators.versions import newest_versions
from snapflow.operators.windows import lookback_months, lookback_seconds
from snapflow.sinks.leases import table_lease
from snapflow.sinks.runs import Run
from snapflow.sinks.tables import replace_table

UPDATE = "update"
INSERT = "insert"
UNMATCHED = "unmatched"
ENRICHED = "enriched"
OUTCOME = "outcome"

KEY_PARTS = ("tail_number", "flight_number")
_T = "__snapflow_t_"
_MATCHED = "__snapflow_t_matched"
_KNOWN = "__snapflow_known"
_FT = "__snapflow_feed_time"
_KIND = "__snapflow_kind"
_HIT = "__snapflow_hit"
_T_KIND = "__snapflow_t_kind"
_T_TIME = "__snapflow_t_time"

# Fields of a start or end message, read under the payload's root object.
MESSAGE_FIELDS = {
    "tail_number": "tail_number",
    "flight_number": "flight_number",
    "org_airport": "origination.icao",
    "dest_airport": "destination.icao",
    "event_time": "date_time",
}
MESSAGE_ROOT = "start_of_flight"


def _target_side(target: DataFrame) -> DataFrame:
    return target.select(*[F.col(c).alias(_T + c) for c in FLIGHT_COLUMNS],
                         F.lit(True).alias(_MATCHED))


def _feed_side(feed: DataFrame) -> DataFrame:
    """Tag each feed row with the time it is compared on and which kind it is."""
    has_actual = F.col("actual_departure_time").isNotNull()
    return (feed.withColumn(_KIND, F.when(has_actual, F.lit("A")).otherwise(F.lit("S")))
            .withColumn(_FT, F.when(has_actual, epoch_seconds("actual_departure_time"))
                        .otherwise(epoch_seconds("scheduled_departure_time"))))


def _stacked_target(target: DataFrame) -> DataFrame:
    """Each target row twice: once with its actual and once with its scheduled departure.

    Joining on the kind as part of the key lets one join (and one shuffle of
    the target) serve feed rows of both kinds.
    """
    t = _target_side(target)
    times = F.explode(F.array(
        F.struct(F.lit("A").alias("kind"),
                 epoch_seconds(_T + "actual_departure_time").alias("time")),
        F.struct(F.lit("S").alias("kind"),
                 epoch_seconds(_T + "scheduled_departure_time").alias("time"))))
    return (t.select("*", times.alias("__snapflow_stack"))
            .select(*t.columns, F.col("__snapflow_stack.kind").alias(_T_KIND),
                    F.col("__snapflow_stack.time").alias(_T_TIME))
            .where(F.col(_T_TIME).isNotNull()))


def _flag_feed(f: DataFrame, target: DataFrame, seconds: int, symmetric: bool,
               strict_keys: bool) -> DataFrame:
    """Flag each feed row: is its key known, and does any target version match it?

    Both flags come from a summary of the target with one row per key and
    kind of time (and hour bucket for the symmetric rule), built by partial
    aggregation, so a key holding a large share of the target costs one row
    per map task.  For the one-sided rule that one aggregate gives both
    flags; the symmetric rule adds one over distinct keys:

    * known: the key appears in the summary at all (times ignored);
    * one-sided match, feed time minus target time <= ``seconds``: the
      latest target time of the key and kind is at least feed time -
      ``seconds``;
    * symmetric match: with buckets of ``seconds`` width, any target time in
      the feed time's own bucket matches, the latest time in the bucket below
      must reach feed time - ``seconds``, and the earliest time in the bucket
      above must not pass feed time + ``seconds``.

    Each summary join adds columns to a feed row and never copies it, so no
    row id is needed to tell repeated feed rows apart.
    """
    fk_df, fk = key_columns(f, KEY_PARTS, strict_keys, "__snapflow_fk")
    t, tk = key_columns(target.select(*KEY_PARTS, "actual_departure_time",
                                      "scheduled_departure_time"),
                        KEY_PARTS, strict_keys, "__snapflow_tk")
    stacked = (t.where(reduce(and_, [F.col(k).isNotNull() for k in tk]))
               .select(*tk, F.explode(F.array(
                   F.struct(F.lit("A").alias("kind"),
                            epoch_seconds("actual_departure_time").alias("time")),
                   F.struct(F.lit("S").alias("kind"),
                            epoch_seconds("scheduled_departure_time").alias("time")))).alias("s"))
               .select(*tk, F.col("s.kind").alias(_KIND), F.col("s.time").alias(_T_TIME)))
    width = max(int(seconds), 1)
    bucket = "__snapflow_bucket"
    if symmetric:
        summary = (stacked.withColumn(bucket, F.floor(F.col(_T_TIME) / width))
                   .groupBy(*tk, _KIND, bucket)
                   .agg(F.min(_T_TIME).alias("__snapflow_earliest"),
                        F.max(_T_TIME).alias("__snapflow_latest")))
    else:
        # Every stored row gives a summary row for both kinds, even when its
        # times are NULL, so finding the (key, kind) row also says the key is
        # known: one aggregate serves both flags.
        summary = stacked.groupBy(*tk, _KIND).agg(
            F.max(_T_TIME).alias("__snapflow_latest"),
            F.count(F.lit(1)).alias("__snapflow_rows"))
    if symmetric:
        known = summary.select(*tk).distinct().withColumn(_KNOWN, F.lit(True))
        joined = _left_summary(fk_df, fk, known, tk, [])
        joined = joined.withColumn(bucket, F.floor(F.col(_FT) / width))
        for offset, name in ((0, "same"), (-1, "below"), (1, "above")):
            part = summary.select(
                *tk, _KIND, (F.col(bucket) - offset).alias(bucket),
                F.col("__snapflow_earliest").alias(f"__snapflow_{name}_earliest"),
                F.col("__snapflow_latest").alias(f"__snapflow_{name}_latest"))
            joined = _left_summary(joined, fk, part, tk, [_KIND, bucket])
        hit = (F.col("__snapflow_same_latest").isNotNull()
               | (F.col("__snapflow_below_latest") >= F.col(_FT) - seconds)
               | (F.col("__snapflow_above_earliest") <= F.col(_FT) + seconds))
    else:
        joined = _left_summary(fk_df, fk, summary, tk, [_KIND])
        joined = joined.withColumn(_KNOWN, F.col("__snapflow_rows").isNotNull())
        hit = F.col("__snapflow_latest") >= F.col(_FT) - seconds
    return joined.select(*f.columns, F.coalesce(F.col(_KNOWN), F.lit(False)).alias(_KNOWN),
                         F.coalesce(hit, F.lit(False)).alias(_HIT))


def _left_summary(left: DataFrame, left_keys: list[str], summary: DataFrame,
                  summary_keys: list[str], shared: list[str]) -> DataFrame:
    """Left join ``summary`` (unique on its keys) onto ``left`` without copying rows."""
    l, r = left.alias("l"), summary.alias("r")
    cond = reduce(and_, [F.col(f"l.{a}") == F.col(f"r.{b}") for a, b in zip(left_keys, summary_keys)]
                  + [F.col(f"l.{c}") == F.col(f"r.{c}") for c in shared])
    extra = [c for c in summary.columns if c not in summary_keys and c not in shared]
    return l.join(r, cond, "left").select("l.*", *[F.col(f"r.{c}") for c in extra])


def _with_unpaired(flagged: DataFrame, pairs: DataFrame, feed_columns: list[str],
                   target_columns: list[str]) -> list[DataFrame]:
    """[the pairs, each feed row without a match with its target columns NULL]."""
    nulls = [F.lit(None).cast(dtype).alias(name)
             for name, dtype in pairs.select(*target_columns).dtypes]
    alone = flagged.where(~F.col(_HIT)).select(*feed_columns, *nulls)
    return [pairs.select(*feed_columns, *target_columns), alone]


def _union_or_parts(parts: list[DataFrame], as_parts: bool):
    return parts if as_parts else union_all(*parts)


def classify_tolerance(feed: DataFrame, target: DataFrame, seconds: int = 3600,
                       symmetric: bool = False, strict_keys: bool = False,
                       as_parts: bool = False):
    """Each feed row with every target version it matches, or alone, with an outcome.

    Key: trimmed tail and flight number, concatenated (or part by part with
    ``strict_keys``); NULL never matches.  A version matches when feed time
    minus target time is at most ``seconds`` (both ways with ``symmetric``).
    Pairs come from an inner join, which adaptive execution can split on
    either side when one key holds a large share of the rows.
    """
    f = _feed_side(feed.select(*FEED_COLUMNS))
    t = _stacked_target(target)
    # The one-character kind leads the key, so it never changes which
    # concatenated tail-and-flight keys are equal.
    pairs = tolerance_join(
        f, t, [_KIND, *KEY_PARTS], [_T_KIND] + [_T + p for p in KEY_PARTS],
        F.col(_FT), F.col(_T_TIME), seconds,
        symmetric=symmetric, strict_keys=strict_keys, how="inner")
    flagged = _flag_feed(f, target, seconds, symmetric, strict_keys)
    parts = _with_unpaired(flagged, pairs.withColumn(_KNOWN, F.lit(True)),
                           f.columns + [_KNOWN], _target_side(target).columns)
    outcome = (F.when(F.col(_MATCHED).isNotNull(), F.lit(UPDATE))
               .when(F.col(_KNOWN), F.lit(UNMATCHED)).otherwise(F.lit(INSERT)))
    return _union_or_parts([p.withColumn(OUTCOME, outcome) for p in parts], as_parts)


def classify_exact(feed: DataFrame, target: DataFrame, as_parts: bool = False):
    """Each feed row with every target version of equal untrimmed tail, flight and time.

    Times are compared parsed, so unparsable text never matches.  Whether a
    feed row has any match is read from the target's distinct
    (kind, tail, flight, time) values.
    """
    f = _feed_side(feed.select(*FEED_COLUMNS))
    t = (_stacked_target(target)
         .where(F.col(_T + "tail_number").isNotNull() & F.col(_T + "flight_number").isNotNull()))
    exact_keys = [_T_KIND, _T + "tail_number", _T + "flight_number", _T_TIME]
    feed_keys = [_KIND, "tail_number", "flight_number", _FT]
    fa, ta = f.alias("f"), t.alias("t")
    cond = reduce(and_, [F.col(f"f.{a}") == F.col(f"t.{b}") for a, b in zip(feed_keys, exact_keys)])
    target_columns = _target_side(target).columns
    pairs = fa.join(ta, cond, "inner").select(
        *[F.col(f"f.`{c}`") for c in f.columns], *[F.col(f"t.`{c}`") for c in target_columns])
    present = t.select(*exact_keys).distinct().withColumn(_HIT, F.lit(True))
    flagged = _left_summary(f, feed_keys, present, exact_keys, [])
    flagged = flagged.withColumn(_HIT, F.coalesce(F.col(_HIT), F.lit(False)))
    parts = _with_unpaired(flagged, pairs, f.columns, target_columns)
    outcome = F.when(F.col(_MATCHED).isNotNull(), F.lit(UPDATE)).otherwise(F.lit(INSERT))
    return _union_or_parts([p.withColumn(OUTCOME, outcome) for p in parts], as_parts)


def merge_rows(classified: DataFrame) -> DataFrame:
    """The 15 history columns plus ``outcome`` for classified feed rows.

    Updates keep the target's id, log id and arrival time; inserts get a
    new UUID and NULL log id and arrival; unmatched rows have all three NULL.
    """
    is_update = F.col(OUTCOME) == UPDATE
    cols: list[Column] = []
    for c in FLIGHT_COLUMNS:
        if c in FLIGHT_TARGET_ONLY:
            value = F.when(is_update, F.col(_T + c))
            if c == "id":
                value = value.when(F.col(OUTCOME) == INSERT, new_uuid())
            cols.append(value.alias(c))
        else:
            cols.append(F.col(c))
    return classified.select(*cols, F.col(OUTCOME))


def merge_feed(feed: DataFrame, target: DataFrame, *, exact: bool = False,
               windowed: bool = False, seconds: int = 3600, symmetric: bool = False,
               strict_keys: bool = False, history_months: int = 2,
               feed_seconds: int = 3600, as_parts: bool = False):
    """Classify the feed against the target and build the merge rows (lazy).

    With ``windowed`` the target is first limited to ``history_months``
    calendar months before its newest modification and the feed to the last
    ``feed_seconds`` of its own newest modification.  With ``as_parts`` the
    result is two frames, the paired rows and the rest, whose union is the
    merge; written one after the other, each is its own plan, which lets
    adaptive execution split a hot key in the pair join (it does not when the
    two branches run as one union).
    """
    if windowed:
        target = lookback_months(target, "modified_date_time", history_months)
        feed = lookback_seconds(feed, "modified_date_time", feed_seconds)
    if exact:
        parts = classify_exact(feed, target, as_parts=True)
    else:
        parts = classify_tolerance(feed, target, seconds, symmetric, strict_keys, as_parts=True)
    return _union_or_parts([merge_rows(p) for p in parts], as_parts)


def _fixed_parts(run: Run, step: str, parts: Callable[[], list[DataFrame]]) -> DataFrame:
    """The union of ``parts``, each written by itself, so that its join can be split on a hot key."""
    made: list[DataFrame] = []

    def part(i: int) -> DataFrame:
        if not made:
            made.extend(parts())
        return made[i]

    return union_all(*[run.fixed(f"{step}_{name}", lambda i=i: part(i)) for i, name in enumerate(("paired", "alone"))])


def merge_audit(feed: DataFrame, target: DataFrame, seconds: int = 3600,
                symmetric: bool = False, strict_keys: bool = False) -> DataFrame:
    """One-row count of a tolerance merge's outcomes.

    ``update_rows`` counts matching pairs; ``matched_feed_rows``,
    ``insert_rows`` and ``unmatched_rows`` partition the feed rows.  The pairs
    are counted in a scalar subquery, which runs as its own plan, so adaptive
    execution can split a hot key in the pair join.
    """
    paired, alone = classify_tolerance(feed, target, seconds, symmetric, strict_keys,
                                       as_parts=True)
    feed_rows = feed.select(F.count(F.lit(1))).scalar()
    update_rows = paired.select(F.count(F.lit(1))).scalar()
    counted = alone.agg(
        F.count_if(F.col(OUTCOME) == INSERT).alias("insert_rows"),
        F.count_if(F.col(OUTCOME) == UNMATCHED).alias("unmatched_rows"),
    )
    return counted.select(
        feed_rows.alias("feed_rows"), update_rows.alias("update_rows"),
        (feed_rows - F.col("insert_rows") - F.col("unmatched_rows")).alias("matched_feed_rows"),
        "insert_rows", "unmatched_rows")


def merge_into_history(spark: SparkSession, feed: DataFrame, history_table: str,
                       staging_path: str, wait_seconds: float = 0.0, **options) -> DataFrame:
    """Merge ``feed`` into ``history_table`` and return every classified row.

    The rows (with their generated ids) are written once under
    ``staging_path``; updates and inserts are then appended from that copy in
    one insert, and unmatched rows are returned without being written.  A run
    that was stopped anywhere is repeated with the same ``staging_path`` and
    appends each version once; every new run needs a path of its own.  The
    history's lease is held meanwhile.  ``options`` are those of
    :func:`merge_feed`.
    """
    run = Run(spark, staging_path)
    with table_lease(spark, history_table, wait_seconds) as lease:
        fixed = _fixed_parts(run, "merged", lambda: merge_feed(feed, spark.table(history_table), as_parts=True, **options))
        lease.check()
        run.append_once(fixed.where(F.col(OUTCOME).isin(UPDATE, INSERT)).select(*FLIGHT_COLUMNS), history_table)
    return fixed


def save_current_flights(spark: SparkSession, history: DataFrame, out_table: str) -> DataFrame:
    """Save the newest version of every flight as ``out_table``, which a rerun replaces."""
    replace_table(newest_versions(history), out_table)
    return spark.table(out_table)


def parse_messages(messages: DataFrame, root: str = MESSAGE_ROOT,
                   start_type: str = START_MESSAGE_TYPE,
                   end_type: str = END_MESSAGE_TYPE) -> DataFrame:
    """Start and end messages with their fields read from the JSON payload.

    Only types equal to ``start_type`` or ``end_type`` (exact, case and
    padding matter) are kept; ``kind`` is ``start`` or ``end``.  Both kinds
    read the same field paths under ``root``.
    """
    kept = messages.where(F.col("msg_type").isin(start_type, end_type)).select(
        "flight_id",
        F.when(F.col("msg_type") == start_type, F.lit("start")).otherwise(F.lit("end")).alias("kind"),
        "msg_data")
    return extract_json_fields(kept, "msg_data", MESSAGE_FIELDS, root).drop("msg_data")


def start_and_end_messages(messages: DataFrame, **options) -> tuple[DataFrame, DataFrame]:
    """(starts, ends) parsed from the message log."""
    parsed = parse_messages(messages, **options)
    return parsed.where(F.col("kind") == "start"), parsed.where(F.col("kind") == "end")


def log_pairs(messages: DataFrame, parts: Sequence[str] = ("tail_number", "flight_number",
                                                             "org_airport", "dest_airport"),
              max_gap_seconds: int | None = None, strict_keys: bool = False) -> DataFrame:
    """Start/end message pairs from the log (see :func:`pair_events`)."""
    starts, ends = start_and_end_messages(messages)
    return pair_events(starts, ends, parts, "event_time", max_gap_seconds, strict_keys)


def reconcile_with_logs(spark: SparkSession, feed: DataFrame, messages: DataFrame,
                        history_table: str, staging_path: str, seconds: int = 3600,
                        symmetric: bool = False, strict_keys: bool = False, wait_seconds: float = 0.0) -> DataFrame:
    """Windowed tolerance merge, then enrichment from the message log, in one append.

    The history window (two months) plus the versions this run merges are
    enriched from start/end message pairs: each match gives a new version
    with the log id and both actual times.  Merged and enriched rows are
    staged together and appended in a single insert; unmatched feed rows are
    returned but not written.  Stopped runs are repeated as those of
    :func:`merge_into_history`.
    """
    run = Run(spark, staging_path)
    with table_lease(spark, history_table, wait_seconds) as lease:
        target = lookback_months(spark.table(history_table))
        merged = _fixed_parts(run, "merged", lambda: merge_feed(
            lookback_seconds(feed), target, seconds=seconds, symmetric=symmetric, strict_keys=strict_keys, as_parts=True))
        new_versions = merged.where(F.col(OUTCOME).isin(UPDATE, INSERT)).select(*FLIGHT_COLUMNS)
        enriched = run.fixed("enriched", lambda: enrich_join(
            union_all(target.select(*FLIGHT_COLUMNS), new_versions), log_pairs(messages, strict_keys=strict_keys), seconds,
            symmetric=symmetric, strict_keys=strict_keys).withColumn(OUTCOME, F.lit(ENRICHED)))
        fixed = union_all(merged, enriched)
        lease.check()
        run.append_once(fixed.where(F.col(OUTCOME) != UNMATCHED).select(*FLIGHT_COLUMNS), history_table)
    return fixed
