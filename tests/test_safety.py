"""Jobs refuse or survive inputs that could lose or misplace data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapflow import __main__ as command
from snapflow.functions.json_fields import extract_json_fields
from snapflow.functions.times import parse_time
from snapflow.operators.columns import conform_schema
from snapflow.operators.matching import pair_events, tolerance_join
from snapflow.plans.change_capture import _overlap
from snapflow.sinks.delimited import write_escaped_text
from snapflow.plans import change_capture
from snapflow.sinks import tables
from snapflow.sinks.tables import create_external_table, replace_table

from .conftest import rows_of


def test_export_refuses_paths_that_overlap_the_history(spark, tmp_path):
    history = f"file:{tmp_path}/warehouse/history"
    for path in (f"{tmp_path}/warehouse", f"{tmp_path}/warehouse/history/", f"{history}/part"):
        assert _overlap(spark, path, history)
    assert not _overlap(spark, f"{tmp_path}/warehouse/history2", history)


def test_history_paths_stay_separate(spark, tmp_path):
    for i in (1, 2):
        spark.range(i).write.parquet(f"{tmp_path}/h{i}")
    with command._history_table(spark, f"{tmp_path}/h1") as one, command._history_table(spark, f"{tmp_path}/h2") as two:
        assert (spark.table(one).count(), spark.table(two).count()) == (1, 2)
    assert not spark.catalog.tableExists(one)
    assert spark.read.parquet(f"{tmp_path}/h2").count() == 2


def test_failed_replace_keeps_the_table(spark):
    replace_table(spark.range(2), "kept_table")
    with pytest.raises(Exception):
        replace_table(spark.range(1).select(F.raise_error(F.lit("bad row")).alias("id")), "kept_table")
    assert spark.table("kept_table").count() == 2
    replace_table(spark.table("kept_table").where("id = 1"), "kept_table")
    assert rows_of(spark.table("kept_table")) == {(1,): 1}
    spark.sql("DROP TABLE kept_table")


@pytest.mark.parametrize("failing", ["_new_", "nothing"])
def test_a_failed_rename_returns_the_earlier_table(spark, monkeypatch, failing):
    replace_table(spark.range(2), "swapped")
    rename = tables._rename

    def stopped(session, name, new_name):
        if failing in name:
            raise RuntimeError("rename refused")
        rename(session, name, new_name)

    with monkeypatch.context() as patched:
        patched.setattr(tables, "_rename", stopped)
        if failing == "nothing":
            replace_table(spark.range(5), "swapped")
        else:
            with pytest.raises(RuntimeError, match="refused"):
                replace_table(spark.range(5), "swapped")
    assert spark.table("swapped").count() == (5 if failing == "nothing" else 2)
    spark.sql("DROP TABLE swapped")


def test_a_killed_replacement_can_be_undone(spark):
    replace_table(spark.range(3), "cut_short")
    spark.sql("ALTER TABLE cut_short RENAME TO cut_short_replaced_0")
    assert tables.restore_table(spark, "cut_short") and not tables.restore_table(spark, "cut_short")
    assert spark.table("cut_short").count() == 3
    spark.sql("ALTER TABLE cut_short RENAME TO cut_short_replaced_0")
    replace_table(spark.range(4), "cut_short")
    assert spark.table("cut_short").count() == 4
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith("cut_short")] == ["cut_short"]
    spark.sql("DROP TABLE cut_short")


def test_a_repaired_external_history_stays_where_it_was(spark, tmp_path):
    create_external_table(spark, "history_kept", "id BIGINT, note STRING, sequence BIGINT", f"{tmp_path}/h")
    spark.sql("INSERT INTO history_kept VALUES (1, 'a', 5), (1, 'a', 6), (2, NULL, 5)")
    repaired = change_capture.repair_history(spark, spark.table("history_kept"), "history_kept")
    assert rows_of(repaired) == {(1, "a", 5): 1, (2, None, 7): 1}
    assert spark.read.parquet(f"{tmp_path}/h").count() == 2
    loaded = change_capture.initial_load(spark, [spark.range(3).selectExpr("id", "'x'")], "history_kept",
                                         f"{tmp_path}/h", "id BIGINT, note STRING, sequence BIGINT")
    assert loaded.count() == 3
    with pytest.raises(ValueError, match="other columns"):
        replace_table(spark.range(1), "history_kept")
    assert spark.table("history_kept").count() == 3
    spark.sql("DROP TABLE history_kept")


def test_external_table_elsewhere_is_refused(spark, tmp_path):
    create_external_table(spark, "placed", "id BIGINT", f"{tmp_path}/a")
    create_external_table(spark, "placed", "id BIGINT", f"file:{tmp_path}/a")
    for ddl, folder in (("id BIGINT", "b"), ("id STRING", "a")):
        with pytest.raises(ValueError):
            create_external_table(spark, "placed", ddl, f"{tmp_path}/{folder}")
    spark.sql("DROP TABLE placed")


def test_signed_years_are_no_times(spark):
    rows = [("2024-01-01 00:00:00",), ("+12024-01-01 00:00:00",), ("-2024-01-01 00:00:00",), ("2024-1-01 00:00:00",)]
    assert spark.createDataFrame(rows, "t string").where(parse_time("t").isNotNull()).count() == 1


def test_invalid_payloads_give_null(spark):
    # Made-up payloads: valid, junk after the end, single quotes, two objects, not an object, null.
    rows = [('{"a": {"b": "x"}}',), ('{"a": {"b": "x"}} junk',), ("{'a': {'b': 'x'}}",),
            ('{"a": {"b": "x"}}, {"a": 1}',), ("",), (None,)]
    out = extract_json_fields(spark.createDataFrame(rows, "j string"), "j", {"b": "a.b"})
    assert [r["b"] for r in out.select("b").collect()] == ["x", None, None, None, None, None]
    # Filters on the fields use what was parsed.
    plan = out.where("b > 'a' AND b < 'z'").select("b")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_strict_conversion_never_changes_a_number(spark):
    df = spark.createDataFrame([(2.0,)], "v double")
    to_int = T.StructType([T.StructField("v", T.IntegerType())])
    assert conform_schema(df, to_int).first()[0] == 2
    with pytest.raises(Exception):
        conform_schema(df.select(F.lit(2.9).alias("v")), to_int).collect()
    big = spark.createDataFrame([((1 << 53) + 1,)], "v bigint")
    with pytest.raises(Exception):
        conform_schema(big, T.StructType([T.StructField("v", T.DoubleType())])).collect()


@pytest.mark.parametrize("left_is_small", [True, False])
def test_band_join_is_the_same_whichever_side_is_copied(spark, left_is_small):
    left = spark.range(0, 12000, 700).select(F.lit("k").alias("a"), F.col("id").alias("t"))
    right = spark.range(0, 12000, 900).select(F.lit("k").alias("b"), F.col("id").alias("u"))
    out = tolerance_join(left, right, ["a"], ["b"], F.col("t"), F.col("u"), 1000, symmetric=True, left_is_small=left_is_small)
    expected = {(t, u): 1 for t in range(0, 12000, 700) for u in range(0, 12000, 900) if abs(t - u) <= 1000}
    assert rows_of(out.select("t", "u")) == expected


def test_event_gap_and_strict_keys(spark):
    schema = "flight_id string, tail_number string, flight_number string, event_time string"
    starts = spark.createDataFrame([("s", "N12", "3", "2024-01-01 00:00:00")], schema)
    ends = spark.createDataFrame([(f"e{m}", "N1", "23", f"2024-01-01 0{m // 60}:{m % 60:02d}:00") for m in (0, 89, 90, 91)], schema)
    keys = ("tail_number", "flight_number")
    assert pair_events(starts, ends, keys, max_gap_seconds=5400).count() == 3
    assert pair_events(starts, ends, keys, max_gap_seconds=5400, strict_keys=True).count() == 0


@pytest.mark.parametrize("sep", ["|", "$", "."])
def test_escaped_text_for_any_separator(spark, tmp_path, sep):
    write_escaped_text(spark.createDataFrame([(f"a{sep}b", None)], "x string, y string"), f"{tmp_path}/t", sep)
    assert spark.read.text(f"{tmp_path}/t").first()[0] == f"a\\{sep}b{sep}\\N"
