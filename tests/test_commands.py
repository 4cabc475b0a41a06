"""Each command runs its job on the given tables and prints the job's row counts."""

from __future__ import annotations

import json
import uuid

import pytest

from snapflow.__main__ import main
from snapflow.plans import adjustment_reports, adjustments, flight_reports, flights
from snapflow.plans.datasets import read_table, table_path
from snapflow.streaming.flight_status import FLIGHT_STATUS_SQL, read_board
from snapflow.streaming.lines import WORD_COUNTS_SQL
from snapflow.streaming.word_count import read_word_counts

from .conftest import assert_matches_sql, dataset


@pytest.fixture
def run(spark, capsys):
    def started(*words):
        main([str(w) for w in words])
        return json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    return started


@pytest.fixture
def copied(spark, tmp_path):
    """Path of a writable copy of a table."""
    def written(name):
        read_table(spark, dataset("odd"), name).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"
    return written


def _given(name):
    return table_path(dataset("odd"), name)


def _fresh(name):
    return f"{name}_{uuid.uuid4().hex[:8]}"


def test_loads_and_exports(spark, run, copied, tmp_path):
    shards = ["--source", _given("adj_shard_a"), "--source", _given("adj_shard_b")]
    audit = adjustments.load_audit_counts(spark, dataset("odd")).first()
    assert run("initial-load", *shards, "--table", _fresh("h"), "--location", tmp_path / "h") == {"loaded": audit["snapshot_rows"]}
    assert run("initial-export", *shards, "--output", tmp_path / "all") == {"exported": audit["snapshot_rows"]}
    assert run("incremental-export", *shards, "--history", _given("adj_history"), "--landing", tmp_path / "landing",
               "--out-table", _fresh("delta"), "--output", tmp_path / "delta") == {"exported": audit["delta_rows"]}
    load = ["incremental-load", *shards, "--history", copied("adj_history"), "--staging"]
    assert run(*load, tmp_path / "s1") == {"appended": audit["delta_rows"]}
    assert run(*load, tmp_path / "s2") == {"appended": 0}


def test_differences_and_repair(spark, run):
    data_dir, shard = dataset("odd"), ["--source", _given("adj_shard_a")]
    assert run("extract-upserts", *shard, "--staged", _given("adj_staged"), "--snapshot-table", _fresh("s"),
               "--out-table", _fresh("u")) == {"upserts": adjustments.extract_upserts(spark, data_dir).count()}
    assert run("conformed-diff", *shard, "--history", _given("adj_history"),
               "--out-table", _fresh("d")) == {"new": adjustments.conformed_diff(spark, data_dir).count()}
    once = read_table(spark, data_dir, "adj_history").drop("sequence").distinct().count()
    repaired = _fresh("r")
    for history in (_given("adj_history"), repaired):
        assert run("repair-history", "--history", history, "--out-table", repaired) == {"rows": once}
    assert spark.table(repaired).select("sequence").distinct().count() == once


def test_flights(spark, run, copied, tmp_path):
    history, feed = copied("flight_history"), _given("flight_feed")
    before = read_table(spark, dataset("odd"), "flight_history")
    assert run("current-flights", "--history", history, "--out-table", _fresh("c")) == {
        "flights": before.select("id").distinct().count()}
    audit = flights.merge_audit_counts(spark, dataset("odd")).first()
    merged = run("merge", "--feed", feed, "--history", history, "--staging", tmp_path / "m")
    assert [merged.get(k, 0) for k in ("update", "insert", "unmatched")] == [
        audit["update_rows"], audit["insert_rows"], audit["unmatched_rows"]]
    stored = spark.read.parquet(history).count()
    assert stored == before.count() + audit["update_rows"] + audit["insert_rows"]
    found = run("reconcile-with-logs", "--feed", feed, "--messages", _given("flight_messages"), "--history", history,
                "--staging", tmp_path / "r", "--strict")
    assert spark.read.parquet(history).count() == stored + sum(found.values()) - found.get("unmatched", 0)


def test_message_audit(spark, run):
    quarantine = _fresh("q")
    found = run("audit-messages", "--messages", _given("flight_messages"), "--history", _given("flight_history"),
                "--quarantine-table", quarantine)
    assert sum(found.values()) == read_table(spark, dataset("odd"), "flight_messages").count()
    assert spark.table(quarantine).count() == found["unreadable"]


def test_reports(spark, run):
    data_dir, history = dataset("odd"), _given("flight_history")
    shards = ["--source", _given("adj_shard_a"), "--source", _given("adj_shard_b")]
    changes = run("classify-changes", *shards, "--history", _given("adj_history"), "--out-table", _fresh("c"))
    assert sum(changes.values()) == adjustment_reports.changes_since_load(spark, data_dir).count()
    assert run("product-ledger", *shards, "--out-table", _fresh("l")) == {"days": adjustment_reports.stock_ledger(spark, data_dir).count()}
    for name, query in (("flight-timeline", flight_reports.timeline), ("route-punctuality", flight_reports.punctuality),
                        ("partition-history", flight_reports.history_by_month)):
        assert run(name, "--history", history, "--out-table", _fresh("f")) == {"rows": query(spark, data_dir).count()}
    errors = run("predict-arrivals", "--history", history, "--out-table", _fresh("p"))
    assert 0 < errors["prediction_error"] <= 1.1 * errors["plain_error"]
    assert run("link-flight-ids", "--history", history, "--feed", _given("flight_feed"), "--messages", _given("flight_messages"),
               "--out-table", _fresh("i")) == {"identifiers": flight_reports.flight_identities(spark, data_dir).count()}


def test_streams(spark, run, copied, tmp_path):
    main(["flight-status", "--input", copied("flight_messages"), "--sink", f"{tmp_path}/board", "--checkpoint", f"{tmp_path}/b", "--available-now"])
    assert_matches_sql(read_board(spark, f"{tmp_path}/board"), FLIGHT_STATUS_SQL, dataset("odd"))
    main(["word-count", "--input", copied("stream_lines"), "--sink", f"{tmp_path}/counts", "--checkpoint", f"{tmp_path}/c", "--available-now"])
    assert run("compact-counts", "--sink", tmp_path / "counts", "--checkpoint", tmp_path / "c")["hours"] >= 1
    with pytest.raises(SystemExit, match="--host"):
        main(["word-count", "--sink", "x", "--checkpoint", "y"])


def test_word_count(spark, copied, tmp_path):
    main(["word-count", "--input", copied("stream_lines"), "--sink", f"{tmp_path}/counts",
          "--checkpoint", f"{tmp_path}/checkpoint", "--available-now"])
    assert_matches_sql(read_word_counts(spark, f"{tmp_path}/counts"), WORD_COUNTS_SQL, dataset("odd"))
