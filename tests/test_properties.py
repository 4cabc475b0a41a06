"""Properties checked against brute-force Python on generated rows with NULLs and repeats."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapflow.operators import changes, sequence

SCHEMA = "k int, s string"
values = st.tuples(st.one_of(st.none(), st.integers(-3, 3)),
                   st.one_of(st.none(), st.sampled_from(["", " ", "a", "A", "a ", "é", "\\N"])))
tables = st.lists(values, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(snapshot=tables, stored=tables)
def test_difference_and_audit(spark, snapshot, stored):
    snap_df = spark.createDataFrame(snapshot, SCHEMA)
    stored_df = spark.createDataFrame(stored, SCHEMA)
    got = Counter(tuple(r) for r in changes.snapshot_except(snap_df, stored_df).collect())
    expected = Counter(set(snapshot) - set(stored))
    assert got == expected
    audit = changes.load_audit(snap_df, stored_df).first().asDict()
    assert audit == {
        "snapshot_rows": len(snapshot), "distinct_rows": len(set(snapshot)),
        "stored_rows": len(set(snapshot) & set(stored)),
        "delta_rows": len(set(snapshot) - set(stored)),
        "history_rows": len(stored), "vanished_rows": len(set(stored) - set(snapshot)),
    }


def _order(row):
    k, s = row
    return (k is not None, k if k is not None else 0,
            s is not None, s.encode("utf-8") if s is not None else b"")


@SETTINGS
@given(rows=tables, parts=st.integers(1, 5), chunk=st.integers(1, 4), start=st.integers(0, 9))
def test_dense_numbering_is_rank(spark, rows, parts, chunk, start):
    df = spark.createDataFrame(rows, SCHEMA)
    out = sequence.assign_dense_sequence(df, start=start, num_partitions=parts, chunk_rows=chunk)
    got = sorted((tuple(r) for r in out.collect()), key=lambda r: r[2])
    assert [r[2] for r in got] == list(range(start, start + len(rows)))
    assert [r[:2] for r in got] == sorted(rows, key=_order)


FLIGHT = ("id string, fa_flight_id string, log_flight_id string, flight_number string, "
          "tail_number string, ltv_tail_number string, origin_airport string, departure_gate string, "
          "destination_airport string, arrival_gate string, scheduled_departure_time string, "
          "actual_departure_time string, scheduled_arrival_time string, actual_arrival_time string, "
          "modified_date_time string")
FEED = ("fa_flight_id string, flight_number string, tail_number string, ltv_tail_number string, "
        "origin_airport string, departure_gate string, destination_airport string, "
        "arrival_gate string, scheduled_departure_time string, actual_departure_time string, "
        "scheduled_arrival_time string, modified_date_time string")

# Offsets around the one-hour bucket edges, plus text that never parses.
offsets = st.sampled_from([0, 1, 3599, 3600, 3601, 7199, 7200, 7201, 10800, -1, -3600, -3601])
times = st.one_of(offsets.map(lambda s: f"2024-01-01 {(12 * 3600 + s) // 3600:02d}:"
                              f"{(s % 3600) // 60:02d}:{s % 60:02d}"),
                  st.sampled_from([None, "", "2024-02-30 00:00:00"]))
tails = st.sampled_from(["N1", " N1", "N12", None])
flights = st.sampled_from(["23", "3", "23 ", None])


def _epoch(text):
    import calendar
    import datetime as dt
    try:
        return calendar.timegm(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").timetuple())
    except (TypeError, ValueError):
        return None


def _key(tail, flight, strict):
    if tail is None or flight is None:
        return None
    return (tail.strip(" "), flight.strip(" ")) if strict else tail.strip(" ") + flight.strip(" ")


@SETTINGS
@given(hist=st.lists(st.tuples(tails, flights, times, times), max_size=8),
       feed=st.lists(st.tuples(tails, flights, times, times), max_size=6),
       symmetric=st.booleans(), strict=st.booleans())
def test_merge_classes_match_brute_force(spark, hist, feed, symmetric, strict):
    from snapflow.plans.reconcile import classify_tolerance
    h_rows = [(f"h{i}", "fa", "log", fl, tl, "lt", "KA", "1", "KB", "2", sched, act, "s", "a", "m")
              for i, (tl, fl, sched, act) in enumerate(hist)]
    f_rows = [(f"f{i}", fl, tl, "lt", "KA", "3", "KB", "4", sched, act, "s", "m")
              for i, (tl, fl, sched, act) in enumerate(feed)]
    out = classify_tolerance(spark.createDataFrame(f_rows, FEED), spark.createDataFrame(h_rows, FLIGHT),
                             3600, symmetric=symmetric, strict_keys=strict)
    got = Counter((r["fa_flight_id"], r["__snapflow_t_id"], r["outcome"]) for r in out.collect())
    expected = Counter()
    known = {_key(h[4], h[3], strict) for h in h_rows} - {None}
    for f in f_rows:
        col = 9 if f[9] is not None else 8
        ft, fk = _epoch(f[col]), _key(f[2], f[1], strict)
        hits = [h[0] for h in h_rows
                if fk is not None and ft is not None and _key(h[4], h[3], strict) == fk
                and _epoch(h[11 if col == 9 else 10]) is not None
                and (abs(ft - _epoch(h[11 if col == 9 else 10])) if symmetric
                     else ft - _epoch(h[11 if col == 9 else 10])) <= 3600]
        for hid in hits:
            expected[(f[0], hid, "update")] += 1
        if not hits:
            expected[(f[0], None, "insert" if fk is None or fk not in known else "unmatched")] += 1
    assert got == expected


@SETTINGS
@given(hist=st.lists(st.tuples(tails, flights, times, times), max_size=8),
       feed=st.lists(st.tuples(tails, flights, times, times), max_size=6))
def test_exact_merge_classes_match_brute_force(spark, hist, feed):
    from snapflow.plans.reconcile import classify_exact
    h_rows = [(f"h{i}", "fa", "log", fl, tl, "lt", "KA", "1", "KB", "2", sched, act, "s", "a", "m")
              for i, (tl, fl, sched, act) in enumerate(hist)]
    f_rows = [(f"f{i}", fl, tl, "lt", "KA", "3", "KB", "4", sched, act, "s", "m")
              for i, (tl, fl, sched, act) in enumerate(feed)]
    out = classify_exact(spark.createDataFrame(f_rows, FEED), spark.createDataFrame(h_rows, FLIGHT))
    got = Counter((r["fa_flight_id"], r["__snapflow_t_id"], r["outcome"]) for r in out.collect())
    expected = Counter()
    for f in f_rows:
        col = 9 if f[9] is not None else 8
        ft = _epoch(f[col])
        hits = [h[0] for h in h_rows
                if f[2] is not None and f[2] == h[4] and f[1] is not None and f[1] == h[3]
                and ft is not None and ft == _epoch(h[11 if col == 9 else 10])]
        for hid in hits:
            expected[(f[0], hid, "update")] += 1
        if not hits:
            expected[(f[0], None, "insert")] += 1
    assert got == expected
