"""Jobs that are stopped, repeated or started twice, and loads that look rows up in an index."""

from __future__ import annotations

import threading
import time
import uuid

import pytest
from pyspark.sql import functions as F

from snapflow.operators import row_index
from snapflow.operators.changes import snapshot_except
from snapflow.operators.columns import conform_schema
from snapflow.plans import change_capture, reconcile
from snapflow.plans.datasets import read_table
from snapflow.shared_files import create_empty, names_in
from snapflow.sinks import tables
from snapflow.sinks.leases import LeaseTaken, table_lease

from .conftest import dataset, rows_of


def _fresh(name):
    return f"{name}_{uuid.uuid4().hex[:8]}"


@pytest.fixture
def history_of(spark, tmp_path):
    """Name of a writable copy of a table."""
    def copied(name):
        table, path = _fresh(name), f"{tmp_path}/{_fresh(name)}"
        read_table(spark, dataset("odd"), name).write.parquet(path)
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
        return table
    return copied


@pytest.mark.parametrize("stopped", ["before", "halfway", "after"])
def test_a_repeated_merge_adds_each_version_once(spark, monkeypatch, history_of, tmp_path, stopped):
    history, feed = history_of("flight_history"), read_table(spark, dataset("odd"), "flight_feed")
    before, append = rows_of(spark.table(history)), tables.insert_append

    def failing(df, name):
        if stopped == "halfway":
            append(df.where(F.crc32("tail_number") % 2 == 0), name)
        elif stopped == "after":
            append(df, name)
        raise RuntimeError("machine lost")

    with monkeypatch.context() as patched:
        patched.setattr(tables, "insert_append", failing)
        with pytest.raises(RuntimeError, match="lost"):
            reconcile.merge_into_history(spark, feed, history, f"{tmp_path}/run")
    for _ in range(2):
        merged = reconcile.merge_into_history(spark, feed, history, f"{tmp_path}/run")
        spark.catalog.refreshTable(history)
        written = merged.where("outcome <> 'unmatched'").drop("outcome")
        assert written.count() > 0
        assert rows_of(spark.table(history)) == before + rows_of(written)


def test_a_repeated_reconciliation_adds_each_version_once(spark, monkeypatch, history_of, tmp_path):
    history, data_dir = history_of("flight_history"), dataset("odd")
    inputs = [read_table(spark, data_dir, name) for name in ("flight_feed", "flight_messages")]
    before, enrich = rows_of(spark.table(history)), reconcile.enrich_join
    with monkeypatch.context() as patched:
        patched.setattr(reconcile, "enrich_join", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            reconcile.reconcile_with_logs(spark, *inputs, history, f"{tmp_path}/run")
    assert reconcile.enrich_join is enrich and rows_of(spark.table(history)) == before
    for _ in range(2):
        fixed = reconcile.reconcile_with_logs(spark, *inputs, history, f"{tmp_path}/run")
        assert rows_of(spark.table(history)) == before + rows_of(fixed.where("outcome <> 'unmatched'").drop("outcome"))


def test_only_one_job_holds_the_lease_of_a_table(spark, history_of, tmp_path):
    history = history_of("adj_history")
    shard = read_table(spark, dataset("odd"), "adj_shard_a")
    with table_lease(spark, history) as lease:
        lease.check()
        with pytest.raises(LeaseTaken, match="another job"):
            change_capture.incremental_load(spark, [shard], history, f"{tmp_path}/refused")
    loads = [threading.Thread(target=change_capture.incremental_load, args=(spark, [source], history, f"{tmp_path}/{i}"),
                              kwargs={"dense": True, "wait_seconds": 300})
             for i, source in enumerate([shard, read_table(spark, dataset("odd"), "adj_shard_b")])]
    for load in loads:
        load.start()
    for load in loads:
        load.join()
    added = spark.read.parquet(f"{tmp_path}/0").union(spark.read.parquet(f"{tmp_path}/1")).select("sequence")
    assert added.count() == added.distinct().count() > 0


def test_leases_are_renewed_and_stale_ones_end(spark, history_of):
    history = history_of("adj_history")
    folder = f"{spark.sql(f'DESCRIBE EXTENDED {history}').where('col_name = {}'.format(repr('Location'))).first()[1]}/_leases"
    with table_lease(spark, history, seconds=1.5):
        time.sleep(3)
        with pytest.raises(LeaseTaken):
            with table_lease(spark, history):
                pass
    assert names_in(spark, folder) == []
    create_empty(spark, f"{folder}/{int(time.time() * 1000) + 3000:015d}-dead")
    with pytest.raises(LeaseTaken):
        with table_lease(spark, history):
            pass
    with table_lease(spark, history, wait_seconds=30):
        assert spark.table(history).count() > 0


@pytest.mark.parametrize("colliding", [False, True])
def test_indexed_loads_equal_plain_ones(spark, monkeypatch, history_of, tmp_path, colliding):
    if colliding:
        monkeypatch.setattr(row_index, "_row_hash", lambda df: F.coalesce(F.crc32("FPRODUCT") % 50, F.lit(0)))
    shards = [read_table(spark, dataset("odd"), f"adj_shard_{s}") for s in "ab"]
    plain, indexed, index = history_of("adj_history"), history_of("adj_history"), _fresh("row_index")
    for i, sources in enumerate([shards[:1], shards, shards]):
        added = [change_capture.incremental_load(spark, sources, name, f"{tmp_path}/{name}{i}", dense=True, index_table=table)
                 for name, table in ((plain, None), (indexed, index))]
        assert rows_of(added[0]) == rows_of(added[1])
    assert added[0].count() == 0
    # Rows that another job wrote are noticed.
    rows = shards[0].limit(1).selectExpr("* EXCEPT (FNOTES)", "'new' AS FNOTES").select(shards[0].columns)
    change_capture.incremental_load(spark, [rows], indexed, f"{tmp_path}/other")
    assert change_capture.incremental_load(spark, [rows], indexed, f"{tmp_path}/again", index_table=index).count() == 0


def test_an_indexed_lookup_leaves_the_history_in_place(spark):
    stored = read_table(spark, dataset("odd"), "adj_history").drop("sequence")
    snapshot = conform_schema(read_table(spark, dataset("odd"), "adj_shard_b"), stored.schema)
    index, limit = _fresh("row_index"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    row_index.save_row_index(stored, index)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = row_index.rows_not_indexed(snapshot, index)
        plan = found._jdf.queryExecution().executedPlan().toString()
        before_index = plan[plan.index("LeftAnti"):plan.index(index)].splitlines()
        depth = lambda line: len(line) - len(line.lstrip(" :+-"))
        join_side = next(i for i in range(len(before_index) - 1, 0, -1) if depth(before_index[i]) == depth(before_index[1]))
        assert not any("Exchange" in line for line in before_index[join_side:])
        assert rows_of(found) == rows_of(snapshot_except(snapshot, stored))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    with pytest.raises(ValueError, match="types"):
        row_index.rows_not_indexed(read_table(spark, dataset("odd"), "adj_shard_b"), index)
