"""Flight and adjustment reports on small made-up tables, live streams and compaction."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapflow.layouts import FLIGHT_COLUMNS
from snapflow.operators.versions import newest_versions
from snapflow.operators.windows import lookback_months
from snapflow.plans import adjustment_reports, flight_reports
from snapflow.plans.datasets import read_table
from snapflow.streaming import compaction, flight_status, word_count

from .conftest import dataset, rows_of

FLIGHTS = ", ".join(f"{c} string" for c in FLIGHT_COLUMNS)


def _flights(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in FLIGHT_COLUMNS) for r in rows], FLIGHTS)


def test_identities_equal_plain_merging(spark):
    data_dir = dataset("sf0.001")
    history, feed, messages = (read_table(spark, data_dir, t) for t in ("flight_history", "flight_feed", "flight_messages"))
    odd = _flights(spark, [{"id": " ", "fa_flight_id": "x", "log_flight_id": "y"}, {"id": "b", "fa_flight_id": "x"}, {"id": "a", "log_flight_id": "y"},
                           {"id": "x"}, {"id": "c", "fa_flight_id": "", "log_flight_id": "  "}])
    history = history.union(odd)
    names = lambda *pairs: [(kind, text) for kind, text in pairs if text and text.strip(" ")]
    leader = {}

    def top(name):
        while leader.setdefault(name, name) != name:
            name = leader[name]
        return name

    for row in history.collect():
        found = names(("stored", row["id"]), ("tracking", row["fa_flight_id"]), ("log", row["log_flight_id"]))
        for name in found:
            leader[top(name)] = top(found[0])
    for name in names(*[("tracking", r[0]) for r in feed.select("fa_flight_id").collect()],
                      *[("log", r[0]) for r in messages.select("flight_id").collect()]):
        top(name)
    stored = {}
    for name in leader:
        if name[0] == "stored":
            stored.setdefault(top(name), []).append(name[1])
    expected = {(*name, min(stored.get(top(name), [None])), len(stored.get(top(name), []))) for name in leader}
    found = flight_reports.link_flight_ids(history, feed, messages).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert {r["identifier"]: r["flight"] for r in found if r["kind"] == "stored"}["b"] == "a"


def test_predictions_beat_the_plain_estimate_and_ignore_their_own_arrival(spark):
    flights = newest_versions(read_table(spark, dataset("sf0.1"), "flight_history")).cache()
    predicted = flight_reports.predict_arrivals(flights)
    errors = flight_reports.arrival_errors(predicted, flights).first()
    assert errors["arrivals"] > 1000 and errors["prediction_error"] <= 0.95 * errors["plain_error"]
    before = {r["id"]: r["predicted_arrival_time"] for r in predicted.collect()}
    assert all(before.values())
    changed = [r[0] for r in flights.where("actual_arrival_time IS NOT NULL").select("id").limit(3).collect() if r[0] in before]
    for one in changed[:2]:
        other = flights.withColumn("actual_arrival_time", F.when(F.col("id") == one, "2017-01-01 00:00:00").otherwise(F.col("actual_arrival_time")))
        assert flight_reports.predict_arrivals(other).where(F.col("id") == one).first()["predicted_arrival_time"] == before[one]


def test_without_arrivals_the_plain_estimate_stays(spark):
    row = {"id": "a", "actual_departure_time": "2020-01-01 10:10:00", "scheduled_departure_time": "2020-01-01 10:00:00",
           "scheduled_arrival_time": "2020-01-01 12:00:00"}
    found = flight_reports.predict_arrivals(_flights(spark, [row, {**row, "id": "b", "actual_departure_time": "soon"}]))
    assert [tuple(r) for r in found.collect()] == [("a", None, "2020-01-01 12:10:00")]


def test_a_lookback_reads_only_the_months_it_needs(spark):
    history = read_table(spark, dataset("odd"), "flight_history")
    table = f"monthly_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        monthly = flight_reports.save_history_by_month(history, table)
    found = lookback_months(monthly, month_column="modified_month")
    assert rows_of(found.select(history.columns)) == rows_of(lookback_months(history))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "modified_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    read = {name.split("modified_month=")[1].split("/")[0] for name in found.select("_metadata.file_path").distinct().toPandas()["file_path"]}
    assert len(read) <= 4 < monthly.select("modified_month").distinct().count()


def _words(*lines):
    return Counter(word for line in lines for word in line.split(" "))


def test_a_live_count_goes_on_after_a_stop(spark, tmp_path):
    folder, sink, checkpoint = (f"{tmp_path}/{name}" for name in ("lines", "sink", "checkpoint"))
    add = lambda *lines: spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("append").parquet(folder)
    add("a b", "a")

    def start():
        lines = word_count.text_stream(spark, "parquet", schema="value string", path=folder)
        return word_count.stream_word_count(lines.withColumn("received_at", F.current_timestamp()), sink, checkpoint)

    query = start()
    try:
        query.processAllAvailable()
        add("b c", "a")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    add("d", "a a")
    query = start()
    try:
        query.processAllAvailable()
        add("e")
        query.processAllAvailable()
    finally:
        query.stop()
    totals = word_count.read_word_counts(spark, sink).groupBy("word").sum("count").collect()
    assert {r[0]: r[1] for r in totals} == _words("a b", "a", "b c", "a", "d", "a a", "e")


def test_compaction_changes_no_count(spark, monkeypatch, tmp_path):
    folder, sink, checkpoint = (f"{tmp_path}/{name}" for name in ("lines", "sink", "checkpoint"))

    def count(*lines):
        spark.createDataFrame(lines, "received_at string, value string").selectExpr("CAST(received_at AS timestamp)", "value") \
            .coalesce(1).write.mode("append").parquet(folder)
        stream = word_count.text_stream(spark, "parquet", schema="received_at timestamp, value string", path=folder)
        word_count.stream_word_count(stream, sink, checkpoint, available_now=True).awaitTermination()

    def stored():
        found = compaction.read_stored_counts(spark, sink).collect()
        return {(str(r["batch_start"])[11:], r["word"]): r["count"] for r in found}, sum(r["compacted"] for r in found)

    count(("2024-01-01 10:00:00.1", "a b"), ("2024-01-01 10:00:01", "a"), ("2024-01-01 11:00:00", "a"))
    count(("2024-01-01 10:00:00.9", "a"), ("2024-01-01 12:00:00", "z"))
    before = stored()[0]
    assert before[("10:00:00", "a")] == 2
    with monkeypatch.context() as patched:
        patched.setattr(compaction, "exists", lambda *_: False)
        assert compaction.compact_finished_hours(spark, sink, checkpoint) == ["2024-01-01-10", "2024-01-01-11"]
        assert stored() == (before, 0)
    assert stored() == (before, 4)
    assert compaction.compact_finished_hours(spark, sink, checkpoint) == []
    assert len(compaction.superseded_folders(spark, sink)) == 3
    # A late line counts at once and is gathered by the next run.
    count(("2024-01-01 10:00:00.5", "a"))
    after = {**before, ("10:00:00", "a"): 3}
    assert stored() == (after, 3)
    assert compaction.compact_finished_hours(spark, sink, checkpoint) == ["2024-01-01-10"]
    assert stored() == (after, 4)


def test_the_board_combines_batches_and_goes_on_after_a_stop(spark, tmp_path):
    messages = read_table(spark, dataset("odd"), "flight_messages")
    folder, sink, checkpoint = (f"{tmp_path}/{name}" for name in ("messages", "sink", "checkpoint"))
    for part in range(3):
        messages.where(F.pmod(F.xxhash64("msg_data"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(messages.schema).parquet(folder)
        flight_status.stream_flight_status(stream, sink, checkpoint, available_now=True).awaitTermination()
    whole = flight_status.flight_facts(messages)
    found = flight_status.read_board(spark, sink)
    assert rows_of(found.drop("status")) == rows_of(whole.drop("landed"))
    assert found.where("status = 'landed'").count() == whole.where("landed").count() > 0


@pytest.mark.parametrize("sep,quote", [("\x01", " "), ("|", "'"), (",", "q")])
def test_any_quote_character_keeps_every_value(spark, tmp_path, sep, quote):
    from snapflow.sinks.delimited import write_quoted
    from snapflow.sources.quoted_text import quoted_scan
    values = [None, "", " ", "  a ", "\\N", "\\e", "\\\\q", "\\q q'|,\x01", "\n\r\t", '"', "#", "é日 ", "\\"]
    df = spark.createDataFrame([(i, v, None if i % 2 else i / 3) for i, v in enumerate(values)], "k int, v string, x double")
    write_quoted(df, f"{tmp_path}/q", sep, quote)
    assert rows_of(quoted_scan(spark, f"{tmp_path}/q", df.schema, sep, quote)) == rows_of(df)
    text = spark.read.text(f"{tmp_path}/q")
    assert text.count() == len(values) and "".join(r[0] for r in text.collect()).count('"') == 1


def test_changes_are_told_apart_with_the_key_sent_once(spark):
    columns = "ID int, FPALLETID string, v string"
    snapshot = spark.createDataFrame([(1, "p", "new"), (2, None, "x"), (2, None, None), (3, "p", "x"), (3, "p", "x"), (None, None, None),
                                      (4, "p", "same")], columns)
    history = spark.createDataFrame([(1, "p", "new", 1), (1, "p", "old", 2), (None, None, "x", 3), (4, "p", "same", 4), (5, None, "x", 5),
                                     (4, "p", "greater", 4), (2, None, "x", 6)], f"{columns}, sequence bigint")
    found = adjustment_reports.classify_changes(snapshot, history)
    assert rows_of(found) == Counter([(1, "p", "updated", ("v",)), (2, None, "conflict", None), (3, "p", "inserted", None),
                                      (None, None, "updated", ("v",)), (5, None, "deleted", None)])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "struct(v, " in plan and "struct(ID, " not in plan
    keys = [df.select("ID", "FPALLETID", *rest) for df, rest in ((snapshot, []), (history, ["sequence"]))]
    assert rows_of(adjustment_reports.classify_changes(*keys)) == Counter([(3, "p", "inserted", None), (5, None, "deleted", None)])
