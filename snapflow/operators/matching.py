"""Joins that reconcile flight records across sources.

Keys are tail number and flight number (and, for log messages, the two
airports), trimmed of spaces; see :mod:`snapflow.functions.keys`.  Times are
compared as epoch seconds of strictly parsed text, so unparsable times never
match.

Plans, at scale:

* every join is an equi-join on the key, so Spark shuffles both sides by key
  (or broadcasts a side that adaptive execution measures as small); rows
  whose key or time is NULL are dropped from the probed side first, since
  they can never match;
* the symmetric tolerance join is a band join: the right side is copied
  into the neighbouring time buckets and the bucket joins the key, so a key
  with many rows is split by time instead of pairing every row in it;
* the one-sided tolerance (no lower bound) can only be an equi-join with a
  range condition, because every later time qualifies;
* anti joins probe the distinct keys of the other side, collapsed before the
  shuffle, so a heavily repeated key costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.functions.keys import key_columns
from snapflow.functions.times import epoch_seconds

LEFT_TIME = "__snapflow_left_time"
RIGHT_TIME = "__snapflow_right_time"
_BUCKET_L = "__snapflow_left_bucket"
_BUCKET_R = "__snapflow_right_bucket"


def _all(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def _q(alias: str, name: str) -> Column:
    return F.col(f"`{alias}`.`{name}`")


def exact_match_join(left: DataFrame, right: DataFrame,
                     columns: Sequence[str] = ("tail_number", "flight_number",
                                               "actual_departure_time"),
                     left_id: str = "fa_flight_id", right_id: str = "id") -> DataFrame:
    """Every (left, right) pair whose ``columns`` are equal as exact text.

    No trimming; case and padding matter and NULL equals nothing.  Output:
    the left id, the right id and the shared values.
    """
    lcols = [left_id, *columns]
    rcols = [right_id, *columns]
    l = left.select(*lcols).where(_all([F.col(c).isNotNull() for c in columns])).alias("l")
    r = right.select(*rcols).where(_all([F.col(c).isNotNull() for c in columns])).alias("r")
    cond = _all([_q("l", c) == _q("r", c) for c in columns])
    return l.join(r, cond, "inner").select(
        _q("l", left_id).alias(left_id), _q("r", right_id).alias(right_id),
        *[_q("l", c).alias(c) for c in columns])


def tolerance_join(left: DataFrame, right: DataFrame,
                   left_parts: Sequence[str], right_parts: Sequence[str],
                   left_time: Column, right_time: Column, seconds: int = 3600,
                   symmetric: bool = False, strict_keys: bool = False,
                   how: str = "inner", left_is_small: bool = True) -> DataFrame:
    """Join on a match key where the left time is at most ``seconds`` after the right.

    ``left_time`` and ``right_time`` are epoch-second expressions over each
    side.  One-sided by default: left minus right <= ``seconds`` with no
    lower bound.  ``symmetric`` bounds both directions and plans a band
    join.  ``strict_keys`` compares trimmed key parts one by one instead of
    their concatenation.  ``how`` is ``inner`` or ``left``.  The band join
    copies one side into three buckets: the left one, unless it is not small
    or its unmatched rows are kept.

    Output: all left columns, all right columns (names must not collide),
    and the two times as ``LEFT_TIME`` and ``RIGHT_TIME``.
    """
    l, lk = key_columns(left.withColumn(LEFT_TIME, left_time), left_parts, strict_keys,
                        "__snapflow_lk")
    r, rk = key_columns(right.withColumn(RIGHT_TIME, right_time), right_parts, strict_keys,
                        "__snapflow_rk")
    r = r.where(_all([F.col(k).isNotNull() for k in rk]) & F.col(RIGHT_TIME).isNotNull())
    if symmetric:
        width = max(int(seconds), 1)
        own = lambda time: F.floor(F.col(time) / width)
        near = lambda time: F.explode(F.array(*[own(time) + d for d in (-1, 0, 1)]))
        copy_left = left_is_small and how == "inner"
        l = l.withColumn(_BUCKET_L, (near if copy_left else own)(LEFT_TIME))
        r = r.withColumn(_BUCKET_R, (own if copy_left else near)(RIGHT_TIME))
    l = l.alias("l")
    r = r.alias("r")
    cond = [_q("l", a) == _q("r", b) for a, b in zip(lk, rk)]
    diff = _q("l", LEFT_TIME) - _q("r", RIGHT_TIME)
    if symmetric:
        cond += [_q("l", _BUCKET_L) == _q("r", _BUCKET_R), F.abs(diff) <= seconds]
    else:
        cond.append(diff <= seconds)
    joined = l.join(r, _all(cond), how)
    keep = ([_q("l", c) for c in left.columns] + [_q("r", c) for c in right.columns]
            + [_q("l", LEFT_TIME), _q("r", RIGHT_TIME)])
    return joined.select(*keep)


def new_key_anti_join(feed: DataFrame, target: DataFrame,
                      parts: Sequence[str] = ("tail_number", "flight_number"),
                      strict_keys: bool = False) -> DataFrame:
    """Feed rows whose key occurs nowhere in ``target``, times ignored.

    Feed rows with a NULL key are kept, and repeated feed rows are all kept.
    """
    f, fk = key_columns(feed, parts, strict_keys, "__snapflow_fk")
    t, tk = key_columns(target.select(*parts), parts, strict_keys, "__snapflow_tk")
    known = t.select(*tk).where(_all([F.col(k).isNotNull() for k in tk])).distinct()
    f = f.alias("f")
    known = known.alias("k")
    cond = _all([_q("f", a) == _q("k", b) for a, b in zip(fk, tk)])
    return f.join(known, cond, "left_anti").select(*[_q("f", c) for c in feed.columns])


def pair_events(starts: DataFrame, ends: DataFrame,
                parts: Sequence[str] = ("tail_number", "flight_number",
                                        "org_airport", "dest_airport"),
                time: str = "event_time", max_gap_seconds: int | None = None,
                strict_keys: bool = False) -> DataFrame:
    """Pair start and end messages with equal trimmed keys, many to many.

    ``strict_keys`` compares the key parts one by one.

    With ``max_gap_seconds`` a pair also needs the end at most that many
    seconds after the start, and not before it; both times must parse.
    Output: the start's ``flight_id``, ``tail_number`` and ``flight_number``,
    ``actual_departure_time`` (start time) and ``actual_arrival_time`` (end time).
    """
    s, sk = key_columns(starts, parts, strict_keys, "__snapflow_key")
    e, ek = key_columns(ends, parts, strict_keys, "__snapflow_key")
    s = s.where(_all([F.col(k).isNotNull() for k in sk]))
    e = e.where(_all([F.col(k).isNotNull() for k in ek]))
    if max_gap_seconds is not None:
        s = s.withColumn(LEFT_TIME, epoch_seconds(time)).where(F.col(LEFT_TIME).isNotNull())
        e = e.withColumn(RIGHT_TIME, epoch_seconds(time)).where(F.col(RIGHT_TIME).isNotNull())
        # An end lies in the start's stretch of time or in the next one.
        width = max(int(max_gap_seconds), 1)
        own = F.floor(F.col(LEFT_TIME) / width)
        s = s.withColumn(_BUCKET_L, F.explode(F.array(own, own + 1)))
        e = e.withColumn(_BUCKET_R, F.floor(F.col(RIGHT_TIME) / width))
    s = s.alias("s")
    e = e.alias("e")
    cond = [_q("s", a) == _q("e", b) for a, b in zip(sk, ek)]
    if max_gap_seconds is not None:
        gap = _q("e", RIGHT_TIME) - _q("s", LEFT_TIME)
        cond += [_q("s", _BUCKET_L) == _q("e", _BUCKET_R), gap >= 0, gap <= max_gap_seconds]
    return s.join(e, _all(cond), "inner").select(
        _q("s", "flight_id").alias("flight_id"),
        _q("s", "tail_number").alias("tail_number"),
        _q("s", "flight_number").alias("flight_number"),
        _q("s", time).alias("actual_departure_time"),
        _q("e", time).alias("actual_arrival_time"),
    )


def enrich_join(target: DataFrame, pairs: DataFrame, seconds: int = 3600,
                parts: Sequence[str] = ("tail_number", "flight_number"),
                symmetric: bool = False, strict_keys: bool = False) -> DataFrame:
    """New versions of ``target`` rows from matching start/end pairs.

    A target row and a pair match when their trimmed tail and flight keys
    are equal and the target's actual departure is at most ``seconds`` after
    the pair's start time (no lower bound).  Each match gives the target row
    with ``log_flight_id``, ``actual_departure_time`` and
    ``actual_arrival_time`` taken from the pair.  Unmatched rows are dropped.
    ``symmetric`` and ``strict_keys`` are those of :func:`tolerance_join`.
    """
    renamed = pairs.select(*[F.col(f"`{c}`").alias(f"__snapflow_p_{c}") for c in pairs.columns])
    joined = tolerance_join(
        target, renamed, parts, [f"__snapflow_p_{p}" for p in parts],
        epoch_seconds("actual_departure_time"),
        epoch_seconds("__snapflow_p_actual_departure_time"), seconds,
        symmetric=symmetric, strict_keys=strict_keys, left_is_small=False)
    replace = {
        "log_flight_id": "__snapflow_p_flight_id",
        "actual_departure_time": "__snapflow_p_actual_departure_time",
        "actual_arrival_time": "__snapflow_p_actual_arrival_time",
    }
    return joined.select(*[F.col(f"`{replace.get(c, c)}`").alias(c) for c in target.columns])
