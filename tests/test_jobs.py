"""Job-level behaviour: reruns, refusals, and loads following each other."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.errors import AnalysisException

from snapflow.layouts import HISTORY_DDL
from snapflow.plans import change_capture
from snapflow.plans.adjustments import initial_load_both_shards
from snapflow.plans.datasets import SHARD_A, SHARD_B, read_table
from snapflow.sinks import tables

from .conftest import dataset, rows_of


def _name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_initial_load_rerun_keeps_one_copy(spark):
    shards = [read_table(spark, dataset("odd"), SHARD_A)]
    name, location = _name("hist"), tempfile.mkdtemp(prefix="snapflow-load-")
    first = change_capture.initial_load(spark, shards, name, location, HISTORY_DDL).count()
    second = change_capture.initial_load(spark, shards, name, location, HISTORY_DDL).count()
    assert first == second == shards[0].count()


def test_initial_then_incremental_appends_nothing(spark):
    data_dir = dataset("odd")
    loaded = initial_load_both_shards(spark, data_dir)
    name = _name("hist_both")
    location = tempfile.mkdtemp(prefix="snapflow-both-")
    loaded.write.parquet(location + "/data")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}/data'")
    shards = [read_table(spark, data_dir, SHARD_A), read_table(spark, data_dir, SHARD_B)]
    appended = change_capture.incremental_load(spark, shards, name, location + "/stage")
    assert appended.count() == 0


def test_incremental_export_refuses_history_location(spark):
    location = tempfile.mkdtemp(prefix="snapflow-hist-")
    name = _name("hist_guard")
    df = spark.createDataFrame([(1, "a", 3)], "k int, v string, sequence bigint")
    df.write.parquet(location + "/data")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}/data'")
    src = spark.createDataFrame([(2, "b")], "k int, v string")
    with pytest.raises(ValueError, match="refusing"):
        change_capture.incremental_export(spark, [src], name, location + "/landing",
                                          _name("delta"), location + "/data/export")
    out = change_capture.incremental_export(spark, [src], name, location + "-landing",
                                            _name("delta"), location + "-export")
    assert rows_of(out) == rows_of(spark.createDataFrame([(2, "b", 4)], "k int, v string, sequence bigint"))
    assert spark.table(name).count() == 1


def test_upserts_and_conformed_diff_rerun(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k int, v string")
    staged = spark.createDataFrame([(1, "a", "x", 9, "2024-01-01")],
                                   "k bigint, v string, sha2 string, sequence bigint, archive_date string")
    snap_t, up_t = _name("snap"), _name("ups")
    for _ in range(2):
        out = change_capture.extract_upserts(spark, src, staged, snap_t, up_t)
        assert [tuple(r) for r in out.collect()] == [(2, "b")]
        assert spark.table(snap_t).count() == 3
    stored = spark.createDataFrame([(1, "a", 5)], "k bigint, v string, sequence bigint")
    out_t = _name("diff")
    for _ in range(2):
        out = change_capture.conformed_diff(spark, src, stored, out_t)
        assert [tuple(r) for r in out.collect()] == [(2, "b")]
        assert dict(out.dtypes) == {"k": "bigint", "v": "string"}


def test_save_once_and_replace(spark):
    df = spark.createDataFrame([(1,)], "k int")
    name = _name("once")
    tables.save_table(df, name)
    with pytest.raises(AnalysisException):
        tables.save_table(spark.createDataFrame([(2,)], "k int"), name)
    assert [r[0] for r in spark.table(name).collect()] == [1]
    fresh = _name("fresh")
    tables.replace_table(df, fresh)
    tables.replace_table(spark.createDataFrame([(7,), (7,)], "k int"), fresh)
    assert [r[0] for r in spark.table(fresh).collect()] == [7, 7]


def test_initial_export_round_trip(spark):
    src = spark.createDataFrame([(1, None), (1, None), (2, "x|\"\n\\N")], "k int, v string")
    out = change_capture.initial_export([src, src], tempfile.mkdtemp(prefix="snapflow-exp-") + "/o")
    got = out.collect()
    assert len(got) == 6 and len({r["sequence"] for r in got}) == 6
    assert sorted((r["k"], r["v"]) for r in got if r["v"]) == [(2, "x|\"\n\\N")] * 2
