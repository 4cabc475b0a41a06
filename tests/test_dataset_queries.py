"""Dataset queries compared with the SQL stated beside them on the smallest and the odd dataset."""

from __future__ import annotations

import pytest

from snapflow.plans import adjustment_reports, flight_reports, message_audit
from snapflow.plans import adjustments as A
from snapflow.plans import flights as Fl
from snapflow.plans import storage as S
from snapflow.streaming import flight_status
from snapflow.streaming import lines as L

from .conftest import assert_matches_sql, dataset

CASES = [
    (A.sharded_snapshot, A.SHARDED_SNAPSHOT_SQL),
    (A.max_sequence, A.MAX_SEQUENCE_SQL),
    (A.assign_dense_sequence, A.DENSE_SEQUENCE_SQL),
    (A.continue_sequence, A.CONTINUED_SEQUENCE_SQL),
    (A.conform_schema, A.CONFORMED_SHARD_SQL),
    (A.drop_audit_columns, A.STAGED_BUSINESS_SQL),
    (A.snapshot_except, A.SHARD_B_NOT_STAGED_SQL),
    (A.vanished_rows, A.VANISHED_ROWS_SQL),
    (A.load_audit_counts, A.LOAD_AUDIT_SQL),
    (A.extract_upserts, A.EXTRACT_UPSERTS_SQL),
    (A.conformed_diff, A.CONFORMED_DIFF_SQL),
    (Fl.with_month_cutoff, Fl.MONTH_CUTOFF_SQL),
    (Fl.max_modified_time, Fl.MAX_MODIFIED_SQL),
    (Fl.conform_schema_lenient, Fl.TYPED_HISTORY_SQL),
    (Fl.split_on_null, Fl.SPLIT_ON_NULL_SQL),
    (Fl.lookback_months, Fl.LOOKBACK_MONTHS_SQL),
    (Fl.lookback_seconds, Fl.LOOKBACK_SECONDS_SQL),
    (Fl.exact_match_join, Fl.EXACT_MATCH_SQL),
    (Fl.tolerance_join, Fl.TOLERANCE_PAIRS_SQL),
    (Fl.tolerance_join_strict, Fl.STRICT_TOLERANCE_PAIRS_SQL),
    (Fl.new_key_anti_join, Fl.NEW_KEYS_SQL),
    (Fl.with_match_key, Fl.MATCH_KEY_SQL),
    (Fl.with_seconds_between, Fl.SECONDS_BETWEEN_SQL),
    (Fl.with_shifted_time, Fl.SHIFTED_TIME_SQL),
    (Fl.parse_flight_messages, Fl.PARSED_MESSAGES_SQL),
    (Fl.pair_events, Fl.PAIRS_SQL),
    (Fl.pair_events_tail_flight, Fl.PAIRS_TAIL_FLIGHT_SQL),
    (Fl.pair_events_max_gap, Fl.PAIRS_MAX_GAP_SQL),
    (Fl.enrich_join, Fl.ENRICHED_SQL),
    (Fl.current_flights, Fl.CURRENT_FLIGHTS_SQL),
    (Fl.merge_audit_counts, Fl.MERGE_AUDIT_SQL),
    (A.publish_stock_view, A.STOCK_VIEW_SQL),
    (A.repair_history, A.REPAIRED_HISTORY_SQL),
    (S.write_escaped_text_round_trip, S.BOTH_SHARDS_ROWS_SQL),
    (S.pipe_delimited_round_trip, S.SHARD_A_ROWS_SQL),
    (S.ctrl_a_delimited_round_trip, S.SHARD_B_ROWS_SQL),
    (S.append_delimited, S.BOTH_SHARDS_ROWS_SQL),
    (S.write_parquet_snapshot, S.HISTORY_ROWS_SQL),
    (S.write_orc_append, S.BOTH_SHARDS_ROWS_SQL),
    (S.save_table_once, S.SHARD_A_ROWS_SQL),
    (S.replace_table, S.SHARD_B_ROWS_SQL),
    (L.tokenize_lines, L.TOKENS_SQL),
    (message_audit.audit_log_messages, message_audit.MESSAGE_OUTCOMES_SQL),
    (L.stream_word_count, L.WORD_COUNTS_SQL),
    (L.stream_word_count_live, L.WORD_TOTALS_SQL),
    (L.compact_word_counts, L.COMPACTED_COUNTS_SQL),
    (S.custom_quoted_round_trip, S.HISTORY_ROWS_SQL),
    (flight_status.flight_board, flight_status.FLIGHT_STATUS_SQL),
    (flight_reports.timeline, flight_reports.FLIGHT_TIMELINE_SQL),
    (flight_reports.punctuality, flight_reports.ROUTE_PUNCTUALITY_SQL),
    (flight_reports.history_by_month, flight_reports.HISTORY_BY_MONTH_SQL),
    (adjustment_reports.changes_since_load, adjustment_reports.CHANGES_SQL),
    (adjustment_reports.stock_ledger, adjustment_reports.PRODUCT_LEDGER_SQL),
]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_sql(spark, query, sql, name):
    data_dir = dataset(name)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_generated_numbers_are_unique(spark):
    data_dir = dataset("odd")
    for query in (A.assign_sequence, A.initial_load, A.initial_load_both_shards, A.initial_export):
        seqs = [r["sequence"] for r in query(spark, data_dir).select("sequence").collect()]
        assert all(s is not None and s >= 0 for s in seqs), query.__name__
        assert len(seqs) == len(set(seqs)), query.__name__


def test_incremental_export_numbers_after_history(spark):
    data_dir = dataset("odd")
    out = A.incremental_export(spark, data_dir)
    stored_max = A.max_sequence(spark, data_dir).first()[0]
    seqs = [r["sequence"] for r in out.select("sequence").collect()]
    assert len(seqs) == len(set(seqs))
    assert all(s > stored_max for s in seqs)
    audit = A.load_audit_counts(spark, data_dir).first()
    assert len(seqs) == audit["delta_rows"]


def test_fill_missing_ids_is_fixed(spark):
    data_dir = dataset("odd")
    df = Fl.fill_missing_ids(spark, data_dir)
    first = sorted(r[0] for r in df.select("log_flight_id").collect())
    second = sorted(r[0] for r in df.select("log_flight_id").collect())
    assert first == second
    assert all(v is not None for v in first)
