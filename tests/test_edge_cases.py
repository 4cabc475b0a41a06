"""Hand-built edge cases for every operator."""

from __future__ import annotations

import os
import re
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from snapflow.functions.ids import fill_missing_ids
from snapflow.functions.json_fields import extract_json_fields
from snapflow.functions.times import shifted_time
from snapflow.functions.tokens import tokenize
from snapflow.operators import changes, columns, matching, sequence, versions, windows
from snapflow.plans import change_capture, reconcile
from snapflow.sinks.delimited import write_delimited
from snapflow.sources.delimited import CTRL_A, PIPE, delimited_scan
from snapflow.streaming.word_count import read_word_counts, stream_word_count

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_union_keeps_copies(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    assert rows(changes.union_all(a, a)) == [(1, "x"), (1, "x")]


def test_except_is_distinct_and_null_safe(spark):
    snap = spark.createDataFrame([(1, None), (2, "a"), (2, "a")], "k int, v string")
    stored = spark.createDataFrame([(1, None), (3, "c")], "k int, v string")
    assert rows(changes.snapshot_except(snap, stored)) == [(2, "a")]


def test_except_against_old_versions(spark):
    stored = spark.createDataFrame([(1, "A"), (1, "B")], "k int, v string")
    snap = spark.createDataFrame([(1, "A")], "k int, v string")
    assert rows(changes.snapshot_except(snap, stored)) == []


def test_except_compares_counts_across_int_widths(spark):
    snap = spark.createDataFrame([(1, 5), (2, 6)], "k int, q int")
    stored = spark.createDataFrame([(1, 5)], "k int, q bigint")
    out = changes.snapshot_except(snap, stored)
    assert dict(out.dtypes) == {"k": "int", "q": "int"}
    assert rows(out) == [(2, 6)]


def test_except_text_is_exact(spark):
    snap = spark.createDataFrame([("POSTED",), (" POSTED",), ("posted",), ("",), (None,)], "s string")
    stored = spark.createDataFrame([("POSTED",)], "s string")
    assert rows(changes.snapshot_except(snap, stored)) == sorted(
        [(" POSTED",), ("posted",), ("",), (None,)], key=repr)


def test_looked_up_rows_are_not_shuffled_whole(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    right = spark.createDataFrame([(2, None), (3, "c")], "k bigint, v string")
    found = changes.row_presence(left, right, right_rows=False)
    assert rows(found) == sorted([(1, "a", 2, 0), (2, None, 1, 1), (None, None, 0, 1)], key=repr)
    assert rows(changes.row_presence(left, right)) == sorted([(1, "a", 2, 0), (2, None, 1, 1), (3, "c", 0, 1)], key=repr)


def test_rows_that_read_alike_stay_apart(spark):
    alike = [("a", "b"), ("ab", ""), ("", "ab"), ("a1:b", ""), ("a", "1:b"), ("-", None), (None, "-"), (None, None), ("", None),
             (None, ""), ("-", "-"), ("1:-", None), ("é", "e"), ("e\u0301", "e")]
    stored = spark.createDataFrame(alike, "a string, b string")
    for row in alike:
        one = spark.createDataFrame([row], "a string, b string")
        assert rows(changes.vanished_rows(stored, one)) == sorted(set(alike) - {row}, key=repr)


def test_difference_of_fractions_and_lists(spark):
    schema = "x double, l array<string>"
    stored = spark.createDataFrame([(0.0, ["a", "b"]), (float("nan"), None), (1.5, ["a, b"])], schema)
    snapshot = spark.createDataFrame([(-0.0, ["a", "b"]), (float("nan"), None), (1.5, ["a", "b"])], schema)
    assert rows(changes.vanished_rows(stored, snapshot)) == [(1.5, ["a, b"])]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_sequence_any_partitioning(spark, parts):
    df = spark.createDataFrame([(3, "c"), (1, None), (2, "b"), (1, "a")], "k int, v string")
    out = sequence.assign_dense_sequence(df.repartition(parts), num_partitions=parts)
    got = sorted((tuple(r) for r in out.collect()), key=lambda r: r[2])
    assert got == [(1, None, 0), (1, "a", 1), (2, "b", 2), (3, "c", 3)]


def test_dense_sequence_splits_repeated_rows(spark):
    df = spark.createDataFrame([(1, "hot")] * 10 + [(0, "a"), (2, "z")], "k int, v string")
    out = sequence.assign_dense_sequence(df, num_partitions=3, chunk_rows=3)
    got = rows(out)
    assert [r[2] for r in sorted(got, key=lambda r: r[2])] == list(range(12))
    assert [r for r in got if r[1] == "a"] == [(0, "a", 0)]
    assert [r for r in got if r[1] == "z"] == [(2, "z", 11)]
    assert sorted(r[2] for r in got if r[1] == "hot") == list(range(1, 11))


def test_dense_sequence_text_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("B",), ("é",), ("a",), (None,)], "s string")
    out = sequence.assign_dense_sequence(df)
    assert [r[0] for r in sorted(out.collect(), key=lambda r: r[1])] == [None, "B", "a", "b", "é"]


def test_sequence_unique(spark):
    df = spark.range(50).repartition(5)
    seqs = [r[0] for r in sequence.assign_sequence(df).select("sequence").collect()]
    assert len(set(seqs)) == 50 and min(seqs) >= 0


def test_continue_after_max(spark):
    stored = spark.createDataFrame([(1, 7), (2, 3)], "k int, sequence bigint")
    delta = spark.createDataFrame([(5,), (4,)], "k int")
    out = sequence.continue_sequence(stored, delta, order_by=["k"])
    assert rows(out) == [(4, 8), (5, 9)]


def test_continue_on_empty_target(spark):
    stored = spark.createDataFrame([], "k int, sequence bigint")
    delta = spark.createDataFrame([(5,), (4,)], "k int")
    assert rows(sequence.continue_sequence(stored, delta, order_by=["k"])) == [(4, 0), (5, 1)]
    assert sorted(r[1] for r in sequence.continue_sequence(stored, delta).collect())[0] >= 0


def test_drop_absent_column(spark):
    df = spark.createDataFrame([(1, 2)], "a int, sequence bigint")
    assert columns.drop_audit_columns(df).columns == ["a"]
    assert columns.drop_audit_columns(df, ["nope"]).columns == ["a", "sequence"]
    assert columns.drop_last_column(df).columns == ["a"]


def test_conform_by_position(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    target = spark.createDataFrame([], "b bigint, a bigint").schema
    out = columns.conform_schema(df, target)
    assert out.columns == ["b", "a"] and rows(out) == [(1, 2)]
    assert dict(out.dtypes) == {"b": "bigint", "a": "bigint"}


def test_conform_fails_loudly(spark):
    df = spark.createDataFrame([("12",), ("x",)], "a string")
    target = spark.createDataFrame([], "a int").schema
    with pytest.raises(ValueError):
        columns.conform_schema(df, spark.createDataFrame([], "a int, b int").schema)
    with pytest.raises(Exception, match="does not convert"):
        columns.conform_schema(df, target).collect()
    assert rows(columns.conform_schema(df, target, lenient=True)) == sorted(
        [(12,), (None,)], key=repr)


def _times(spark, values):
    return spark.createDataFrame([(v,) for v in values], "modified_date_time string")


def test_lookback_months_boundary(spark):
    df = _times(spark, ["2024-04-30 18:00:00", "2024-02-29 00:00:00", "2024-02-28 23:59:59",
                        "0000-00-00 00:00:00", "", None, "9999-99-99 junk"])
    kept = [r[0] for r in windows.lookback_months(df).collect()]
    assert sorted(kept) == ["2024-02-29 00:00:00", "2024-04-30 18:00:00"]


def test_lookback_seconds_boundary(spark):
    df = _times(spark, ["2024-12-31 00:30:00", "2024-12-30 23:30:00", "2024-12-30 23:29:59", None])
    kept = sorted(r[0] for r in windows.lookback_seconds(df).collect())
    assert kept == ["2024-12-30 23:30:00", "2024-12-31 00:30:00"]


def test_shift_across_new_year(spark):
    df = _times(spark, ["2025-01-01 00:30:00", "2024-12-29 12:00:00", "bad", None])
    got = [r[0] for r in df.select(shifted_time("modified_date_time", 3600)).collect()]
    assert got == ["2024-12-31 23:30:00", "2024-12-29 11:00:00", None, None]


def test_max_time_ignores_junk(spark):
    df = _times(spark, ["2024-01-01 00:00:00", "9999-13-01 00:00:00", "zzzz", ""])
    assert str(windows.max_modified_time(df).first()[0]) == "2024-01-01 00:00:00"


FEED = "fa_flight_id string, tail_number string, flight_number string, t string"
HIST = "id string, h_tail string, h_flight string, h_t string"


def _tol(spark, feed, hist, **kw):
    f = spark.createDataFrame(feed, FEED)
    h = spark.createDataFrame(hist, HIST)
    from snapflow.functions.times import epoch_seconds
    out = matching.tolerance_join(f, h, ["tail_number", "flight_number"], ["h_tail", "h_flight"],
                                  epoch_seconds("t"), epoch_seconds("h_t"), 3600, **kw)
    return sorted(r["fa_flight_id"] for r in out.collect())


def test_tolerance_bounds(spark):
    base = "2024-01-01 12:00:00"
    feed = [("plus3600", "N1", "1", "2024-01-01 13:00:00"), ("plus3601", "N1", "1", "2024-01-01 13:00:01"),
            ("minus1day", "N1", "1", "2023-12-31 12:00:00"), ("null", "N1", "1", None)]
    hist = [("h", "N1", "1", base)]
    assert _tol(spark, feed, hist) == ["minus1day", "plus3600"]
    assert _tol(spark, feed, hist, symmetric=True) == ["plus3600"]


def test_tolerance_keys_concatenate(spark):
    feed = [("f", "N1", "23", "2024-01-01 12:00:00")]
    hist = [("h", "N12", "3", "2024-01-01 12:00:00")]
    assert _tol(spark, feed, hist) == ["f"]
    assert _tol(spark, feed, hist, strict_keys=True) == []


def test_exact_match_is_untrimmed(spark):
    f = spark.createDataFrame([("f", " N1 ", "1", "2024-01-01 12:00:00")],
                              "fa_flight_id string, tail_number string, flight_number string, actual_departure_time string")
    h = spark.createDataFrame([("h", "N1", "1", "2024-01-01 12:00:00")],
                              "id string, tail_number string, flight_number string, actual_departure_time string")
    assert matching.exact_match_join(f, h).count() == 0
    assert _tol(spark, [("f", " N1 ", "1", "2024-01-01 12:00:00")],
                [("h", "N1", "1", "2024-01-01 12:00:00")]) == ["f"]


def test_null_key_is_new(spark):
    f = spark.createDataFrame([("f", None, "1"), ("g", "N1", "1")],
                              "fa_flight_id string, tail_number string, flight_number string")
    h = spark.createDataFrame([(None, "1"), ("N1 ", "1")], "tail_number string, flight_number string")
    assert [r[0] for r in matching.new_key_anti_join(f, h).collect()] == ["f"]


MSG = "flight_id string, msg_type string, msg_data string"


# Message payloads below are made up for the tests.
def _msg(tail, flight, org, dst, when):
    return ('{"start_of_flight":{"tail_number":"%s","flight_number":%s,"origination":{"icao":"%s"},'
            '"destination":{"icao":"%s"},"date_time":"%s"}}' % (tail, flight, org, dst, when))


def test_pairs_need_all_four_fields(spark):
    msgs = spark.createDataFrame([
        ("s1", "StartOfFlight_json", _msg("N1", 23, "KA", "KB", "2024-01-01 10:00:00")),
        ("e1", "EndOfFlight_json", _msg("N1 ", '"23"', "KC", "KB", "2024-01-01 11:00:00")),
        ("x", " StartOfFlight_json", _msg("N1", 23, "KA", "KB", "2024-01-01 10:00:00")),
    ], MSG)
    assert reconcile.log_pairs(msgs).count() == 0
    pairs = reconcile.log_pairs(msgs, ("tail_number", "flight_number")).collect()
    assert [(p["flight_id"], p["flight_number"], p["actual_arrival_time"]) for p in pairs] == [
        ("s1", "23", "2024-01-01 11:00:00")]


def test_json_fields_never_fail(spark):
    # Deliberately broken and empty payloads, made up for the test.
    df = spark.createDataFrame([("{bad",), ('{"start_of_flight":{}}',),
                                ('{"start_of_flight":{"tail_number":null}}',), ("",), (None,)], "j string")
    out = extract_json_fields(df, "j", {"tail": "tail_number"}, root="start_of_flight")
    assert [r["tail"] for r in out.collect()] == [None] * 5


def test_fill_ids(spark):
    df = spark.createDataFrame([("x",), (None,), (None,)], "id string")
    got = [r[0] for r in fill_missing_ids(df).collect()]
    assert got[0] == "x" and got[1] != got[2]
    assert all(UUID.match(v) for v in got[1:])


# Made-up values holding every character the delimited layout must survive.
NASTY = [None, "", " ", "  pad  ", "\\N", "\\", "a\\", "\\\\N", "x|y", "x\x01y", 'q"uote', '"',
         '""', "l1\nl2", "c\rr", "crlf\r\n", "\r", "\n", "\t tab", "ünï©ødé 中文", "a,b", "#c"]


@pytest.mark.parametrize("sep", [PIPE, CTRL_A])
def test_delimited_round_trip(spark, sep):
    df = spark.createDataFrame([(i, v, None if i % 3 else i) for i, v in enumerate(NASTY)],
                               "i int, s string, n int")
    path = tempfile.mkdtemp(prefix="snapflow-delim-") + "/out"
    write_delimited(df, path, sep)
    write_delimited(df, path, sep)
    assert rows(delimited_scan(spark, path, df.schema, sep)) == rows(df)
    write_delimited(df, path, sep, mode="append")
    assert len(delimited_scan(spark, path, df.schema, sep).collect()) == 2 * len(NASTY)


def test_tokens(spark):
    df = spark.createDataFrame([(0, "a  b  "), (1, ""), (2, " a"), (3, "  "), (4, "x\ty\r")],
                               "line int, value string")
    out = tokenize(df, "value", "token", "position").collect()
    by_line = {}
    for r in out:
        by_line.setdefault(r["line"], []).append((r["position"], r["token"]))
    assert {k: [t for _, t in sorted(v)] for k, v in by_line.items()} == {
        0: ["a", "", "b"], 1: [""], 2: ["", "a"], 4: ["x\ty\r"]}


def test_stream_counts_per_batch_and_resumes(spark):
    root = tempfile.mkdtemp(prefix="snapflow-stream-")
    src, sink, ckpt = f"{root}/in", f"{root}/sink", f"{root}/ckpt"
    schema = "received_at timestamp, value string"
    first = spark.createDataFrame([(None, "a b a")], schema).select(
        F.timestamp_seconds(F.lit(1000)).alias("received_at"), "value")
    first.coalesce(1).write.parquet(f"{src}/f1")
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    q = stream_word_count(lines, sink, ckpt, available_now=True)
    q.awaitTermination()
    second = spark.createDataFrame([(None, "a c")], schema).select(
        F.timestamp_seconds(F.lit(1001)).alias("received_at"), "value")
    time.sleep(1)
    second.coalesce(1).write.parquet(f"{src}/f2")
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    q = stream_word_count(lines, sink, ckpt, available_now=True)
    q.awaitTermination()
    got = sorted((int(r[0].timestamp()), r[1], r[2]) for r in read_word_counts(spark, sink).collect())
    assert got == [(1000, "a", 2), (1000, "b", 1), (1001, "a", 1), (1001, "c", 1)]
    assert sorted(os.listdir(f"{sink}/hour=1970-01-01-00")) == ["micro_batch=0", "micro_batch=1"]
    # More lines of a second that is already written add to it; another checkpoint is refused.
    time.sleep(1)
    second.coalesce(1).write.parquet(f"{src}/f3")
    stream_word_count(spark.readStream.schema(schema).parquet(f"{src}/*"), sink, ckpt, available_now=True).awaitTermination()
    got = sorted((int(r[0].timestamp()), r[1], r[2]) for r in read_word_counts(spark, sink).collect())
    assert got == [(1000, "a", 2), (1000, "b", 1), (1001, "a", 2), (1001, "c", 2)]
    with pytest.raises(ValueError):
        stream_word_count(lines, sink, f"{root}/new", available_now=True)


ADJ = "k int, v string, q int"
STORED = "k int, v string, q bigint, sequence bigint"


def test_incremental_load_twice(spark):
    db_root = tempfile.mkdtemp(prefix="snapflow-hist-")
    spark.sql(f"CREATE TABLE hist_twice ({STORED.replace(' int', ' INT')}) USING parquet "
              f"LOCATION '{db_root}/hist'")
    spark.createDataFrame([(1, "a", 1, 5)], STORED).write.insertInto("hist_twice")
    shard_a = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (2, "b", 2)], ADJ)
    shard_b = spark.createDataFrame([(2, "b", 2), (3, None, None)], ADJ)
    first = change_capture.incremental_load(spark, [shard_a, shard_b], "hist_twice",
                                            f"{db_root}/stage1")
    got = rows(first)
    assert [r[:3] for r in got] == [(2, "b", 2), (3, None, None)]
    assert all(r[3] > 5 for r in got) and len({r[3] for r in got}) == 2
    second = change_capture.incremental_load(spark, [shard_a, shard_b], "hist_twice",
                                             f"{db_root}/stage2")
    assert second.count() == 0
    assert spark.table("hist_twice").count() == 3


FLIGHT = ("id string, fa_flight_id string, log_flight_id string, flight_number string, "
          "tail_number string, ltv_tail_number string, origin_airport string, departure_gate string, "
          "destination_airport string, arrival_gate string, scheduled_departure_time string, "
          "actual_departure_time string, scheduled_arrival_time string, actual_arrival_time string, "
          "modified_date_time string")
FEED12 = ("fa_flight_id string, flight_number string, tail_number string, ltv_tail_number string, "
          "origin_airport string, departure_gate string, destination_airport string, "
          "arrival_gate string, scheduled_departure_time string, actual_departure_time string, "
          "scheduled_arrival_time string, modified_date_time string")


def _flight(id_, tail, flight, actual, log="L"):
    return (id_, "fa", log, flight, tail, "lt", "KA", "1", "KB", "2", "2024-01-01 10:00:00",
            actual, "2024-01-01 11:00:00", "2024-01-01 11:05:00", "2024-01-01 09:00:00")


def _feed(fa, tail, flight, actual, sched="2024-01-01 10:00:00"):
    return (fa, flight, tail, "lt", "KA", "3", "KB", "4", sched, actual, "2024-01-01 11:00:00",
            "2024-01-01 09:30:00")


def test_merge_outcomes(spark):
    hist = spark.createDataFrame([_flight("h1", "N1", "1", "2024-01-01 10:00:00")], FLIGHT)
    feed = spark.createDataFrame([
        _feed("upd", " N1", "1", "2024-01-01 10:30:00"),
        _feed("late", "N1", "1", "2024-01-01 12:00:00"),
        _feed("new", "N2", "1", None),
        _feed("nullkey", None, "1", None),
    ], FEED12)
    out = {r["fa_flight_id"]: r for r in reconcile.merge_feed(feed, hist).collect()}
    assert out["upd"]["outcome"] == "update" and out["upd"]["id"] == "h1"
    assert out["upd"]["log_flight_id"] == "L" and out["upd"]["actual_arrival_time"] == "2024-01-01 11:05:00"
    assert out["late"]["outcome"] == "unmatched" and out["late"]["id"] is None
    assert out["new"]["outcome"] == "insert" and UUID.match(out["new"]["id"])
    assert out["nullkey"]["outcome"] == "insert" and out["new"]["log_flight_id"] is None
    audit = reconcile.merge_audit(feed, hist).first().asDict()
    assert audit == {"feed_rows": 4, "update_rows": 1, "matched_feed_rows": 1,
                     "insert_rows": 2, "unmatched_rows": 1}


def test_merge_into_history_appends_fixed_rows(spark):
    root = tempfile.mkdtemp(prefix="snapflow-flights-")
    hist = spark.createDataFrame([_flight("h1", "N1", "1", "2024-01-01 10:00:00")], FLIGHT)
    hist.write.parquet(f"{root}/hist")
    spark.sql(f"CREATE TABLE flights_merge USING parquet LOCATION '{root}/hist'")
    feed = spark.createDataFrame([_feed("upd", "N1", "1", "2024-01-01 10:30:00"),
                                  _feed("new", "N2", "1", None),
                                  _feed("late", "N1", "1", "2024-01-01 12:00:00")], FEED12)
    out = reconcile.merge_into_history(spark, feed, "flights_merge", f"{root}/rows")
    ids = {r["fa_flight_id"]: r["id"] for r in out.collect()}
    stored = spark.table("flights_merge")
    assert stored.count() == 3
    assert {r["id"] for r in stored.where(F.col("fa_flight_id") == "new").collect()} == {ids["new"]}


def test_project_count_and_filter(spark):
    df = spark.createDataFrame([(1, "a", "StartOfFlight_json"), (2, "b", " StartOfFlight_json")],
                               "k int, v string, t string")
    assert columns.project(df, {"v": "value", "k": "key"}).columns == ["value", "key"]
    assert columns.project(df, ["v"]).columns == ["v"]
    assert changes.row_count(df).first()[0] == 2


def test_views_and_like(spark):
    from snapflow.sinks import tables
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    tables.create_view(spark, "edge_view", df)
    tables.create_view(spark, "edge_view_sql", "SELECT k + 1 AS k FROM edge_view")
    assert spark.table("edge_view_sql").first()[0] == 2
    tables.save_table(df, "edge_like_src")
    tables.create_table_like(spark, "edge_like", "edge_like_src")
    assert spark.table("edge_like").count() == 0
    assert spark.table("edge_like").columns == ["k", "v"]


def test_escaped_text_layout(spark):
    from snapflow.sinks.delimited import write_escaped_text
    df = spark.createDataFrame([(1, "a|b\\c\nd\re"), (None, "")], "k int, v string")
    path = tempfile.mkdtemp(prefix="snapflow-esc-") + "/out"
    write_escaped_text(df, path, "|")
    lines = sorted(r[0] for r in spark.read.text(path).collect())
    assert lines == ["1|a\\|b\\\\c\\nd\\re", "\\N|"]


def test_delimited_files_are_capped(spark):
    from snapflow.sources.delimited import DelimitedFormat
    df = spark.createDataFrame([(i, f"line {i}\nmore") for i in range(10)], "i int, s string")
    fmt = DelimitedFormat(sep=PIPE, max_rows_per_file=3)
    path = tempfile.mkdtemp(prefix="snapflow-cap-") + "/out"
    write_delimited(df.coalesce(1), path, fmt=fmt)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 4
    assert rows(delimited_scan(spark, path, df.schema, fmt=fmt)) == rows(df)


def test_reconcile_with_logs_enriches_window_and_merged_rows(spark):
    root = tempfile.mkdtemp(prefix="snapflow-recon-")
    hist = spark.createDataFrame([_flight("h1", "N1", "1", "2024-01-01 10:00:00")], FLIGHT)
    hist.write.parquet(f"{root}/hist")
    spark.sql(f"CREATE TABLE flights_recon USING parquet LOCATION '{root}/hist'")
    feed = spark.createDataFrame([_feed("upd", "N1", "1", "2024-01-01 10:30:00")], FEED12)
    msgs = spark.createDataFrame([
        ("L9", "StartOfFlight_json", _msg("N1", '"1"', "KA", "KB", "2024-01-01 10:05:00")),
        ("E9", "EndOfFlight_json", _msg(" N1", 1, "KA", "KB", "2024-01-01 11:00:00")),
    ], MSG)
    out = reconcile.reconcile_with_logs(spark, feed, msgs, "flights_recon", f"{root}/stage")
    got = sorted((r["outcome"], r["id"], r["log_flight_id"], r["actual_departure_time"],
                  r["actual_arrival_time"]) for r in out.collect())
    assert got == [
        ("enriched", "h1", "L9", "2024-01-01 10:05:00", "2024-01-01 11:00:00"),
        ("enriched", "h1", "L9", "2024-01-01 10:05:00", "2024-01-01 11:00:00"),
        ("update", "h1", "L", "2024-01-01 10:30:00", "2024-01-01 11:05:00"),
    ]
    assert spark.table("flights_recon").count() == 4


def test_dense_sequence_of_distinct_rows(spark):
    df = spark.createDataFrame([(3, "c"), (1, None), (2, "b")], "k int, v string")
    out = sequence.assign_dense_sequence(df, start=10, num_partitions=2, distinct_rows=True)
    assert sorted(tuple(r) for r in out.collect()) == [(1, None, 10), (2, "b", 11), (3, "c", 12)]


def test_tolerance_left_keeps_unmatched(spark):
    from snapflow.functions.times import epoch_seconds
    f = spark.createDataFrame([("a", "N1", "1", "2024-01-01 12:00:00"), ("b", "N9", "1", None)], FEED)
    h = spark.createDataFrame([("h", "N1", "1", "2024-01-01 11:30:00")], HIST)
    out = matching.tolerance_join(f, h, ["tail_number", "flight_number"], ["h_tail", "h_flight"],
                                  epoch_seconds("t"), epoch_seconds("h_t"), 3600, how="left")
    assert sorted((r["fa_flight_id"], r["id"]) for r in out.collect()) == [("a", "h"), ("b", None)]


def test_merges_are_not_idempotent(spark):
    root = tempfile.mkdtemp(prefix="snapflow-rerun-")
    spark.createDataFrame([_flight("h1", "N1", "1", "2024-01-01 10:00:00")], FLIGHT) \
        .write.parquet(f"{root}/hist")
    spark.sql(f"CREATE TABLE flights_rerun USING parquet LOCATION '{root}/hist'")
    feed = spark.createDataFrame([_feed("upd", "N1", "1", "2024-01-01 10:30:00")], FEED12)
    first = reconcile.merge_into_history(spark, feed, "flights_rerun", f"{root}/r1")
    second = reconcile.merge_into_history(spark, feed, "flights_rerun", f"{root}/r2")
    assert first.count() == 1 and second.count() == 2
    assert spark.table("flights_rerun").count() == 4


def test_dense_sequence_spreads_a_hot_row(spark):
    df = spark.createDataFrame([(7, "hot")] * 3000 + [(i, "x") for i in range(30)], "k int, v string")
    out = sequence.assign_dense_sequence(df, num_partitions=10, chunk_rows=100)
    per_part = [r[1] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_part) == 3030
    assert max(per_part) <= 3030 // 10 + 200
    seqs = sorted(r[0] for r in out.select("sequence").collect())
    assert seqs == list(range(3030))


def test_dense_sequence_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.createDataFrame([(2, "b"), (1, "a"), (1, "a"), (3, None)], "k int, v string")
        out = sequence.assign_dense_sequence(df, num_partitions=3, chunk_rows=1)
        got = sorted((tuple(r) for r in out.collect()), key=lambda r: r[2])
        assert got == [(1, "a", 0), (1, "a", 1), (2, "b", 2), (3, None, 3)]
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")


def test_times_ignore_session_zone(spark):
    from snapflow.functions.times import epoch_seconds, month_cutoff
    values = ["2024-03-10 02:30:00", "2025-01-01 00:30:00", "2017-04-30 23:59:59", "bad"]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = _times(spark, values)
        results.append([tuple(r) for r in df.select(
            epoch_seconds("modified_date_time"), shifted_time("modified_date_time", 3600),
            month_cutoff("modified_date_time", 2).cast("string")).collect()])
    spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert results[0][0] == (1710037800, "2024-03-10 01:30:00", "2024-01-10")
    assert results[0][2][2] == "2017-02-28"


def test_stream_batches_can_be_shown(spark, capsys):
    root = tempfile.mkdtemp(prefix="snapflow-show-")
    schema = "received_at timestamp, value string"
    spark.createDataFrame([(None, "x y x")], schema).select(
        F.timestamp_seconds(F.lit(5)).alias("received_at"), "value").write.parquet(f"{root}/in/f1")
    lines = spark.readStream.schema(schema).parquet(f"{root}/in/*")
    q = stream_word_count(lines, f"{root}/sink", f"{root}/ckpt", available_now=True, show_rows=10)
    q.awaitTermination()
    assert sorted((r[1], r[2]) for r in read_word_counts(spark, f"{root}/sink").collect()) == [
        ("x", 2), ("y", 1)]
    assert "batch_start" in capsys.readouterr().out


def test_repair_compares_only_doubtful_rows_in_full(spark, monkeypatch):
    compared, renumbered = [], versions._renumbered
    monkeypatch.setattr(versions, "_renumbered", lambda rows, *rest: compared.append(rows) or renumbered(rows, *rest))
    plain = [(i, "x", None, 100 + i) for i in range(50)]
    stored = spark.createDataFrame(plain + [
        (60, "twice", None, 1), (60, "twice", None, 2), (60, "twice", None, 2),  # one row under two numbers
        (61, "b", None, 3), (61, "a", None, 3), (61, None, None, 3),  # three rows under one
        (62, "b", None, 2),  # shares a number that the first row gives up
        (63, None, "c", 4), (63, "c", None, 5),  # other rows of equal hash
    ], "k int, a string, b string, sequence bigint")
    assert rows(versions.uniquely_numbered(stored)) == sorted(plain + [
        (60, "twice", None, 1), (61, None, None, 3), (61, "a", None, 150), (61, "b", None, 151), (62, "b", None, 2),
        (63, None, "c", 4), (63, "c", None, 5)], key=repr)
    assert {r["k"] for r in compared[0].collect()} == {60, 61, 62, 63}


def test_repair_keeps_rows_without_a_number(spark):
    schema = "k int, a string, sequence bigint"
    stored = spark.createDataFrame([(1, None, None), (1, None, None), (2, "a", None), (3, "b", None), (3, "b", 7), (None, None, 7)], schema)
    assert rows(versions.uniquely_numbered(stored)) == sorted(
        [(1, None, None), (2, "a", None), (None, None, 7), (3, "b", 8)], key=repr)
    assert rows(versions.uniquely_numbered(spark.createDataFrame([], schema))) == []
