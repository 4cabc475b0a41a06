"""Command line for the jobs, for use with ``spark-submit``.

Examples (``python -m snapflow`` locally, or ``spark-submit --py-files
snapflow.zip snapflow/__main__.py`` on a cluster)::

    python -m snapflow initial-load --source /landing/shard_a.parquet \\
        --table warehouse.adj_history --location /warehouse/adj_history

    python -m snapflow incremental-load \\
        --source /landing/shard_a.parquet --source /landing/shard_b.parquet \\
        --history warehouse.adj_history --staging /shared/staging/run-42

    python -m snapflow merge --feed /landing/feed.parquet \\
        --history /warehouse/flight_history --staging /shared/staging/merge-7 --strict --windowed

    python -m snapflow word-count --input /landing/lines --sink /out/counts \\
        --checkpoint /shared/checkpoints/counts

``--history`` and ``--staged`` are catalog table names, or Parquet
directories, which are then registered as tables for the run.

Sources are Parquet paths and, with ``--jdbc-url``, a table read from each
database URL given; all of them are loaded.  Staging and checkpoint paths must be on storage every
executor can reach.  Each job but the stream prints its row counts as JSON.
"""

from __future__ import annotations

import argparse
import json
import uuid
from contextlib import contextmanager

from snapflow.operators.changes import union_all
from snapflow.operators.versions import newest_versions
from snapflow.plans import adjustment_reports, change_capture, flight_reports, message_audit, reconcile
from snapflow.session import build_session
from snapflow.sinks.tables import replace_table
from snapflow.sources.jdbc import jdbc_scan
from snapflow.streaming.compaction import compact_finished_hours
from snapflow.streaming.flight_status import stream_flight_status
from snapflow.streaming.word_count import stream_word_count, text_stream


def _sources(spark, args):
    sources = [spark.read.parquet(path) for path in args.source]
    if args.jdbc_url:
        props = json.loads(args.jdbc_properties) if args.jdbc_properties else {}
        sources += [jdbc_scan(spark, url, args.jdbc_table, props,
                              partition_column=args.partition_column,
                              lower_bound=args.lower_bound, upper_bound=args.upper_bound,
                              num_partitions=args.num_partitions)
                    for url in args.jdbc_url]
    return sources


@contextmanager
def _history_table(spark, value: str):
    """Name of the history table; a directory gets a name of its own for the run."""
    if "/" not in value:
        yield value
        return
    name = f"snapflow_history_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{value}'")
    try:
        yield name
    finally:
        # The table is external: its files stay.
        spark.sql(f"DROP TABLE {name}")


def _outcomes(rows) -> dict[str, int]:
    return {r[0]: r[1] for r in rows.groupBy(reconcile.OUTCOME).count().collect()}


def initial_load(spark, args):
    loaded = change_capture.initial_load(spark, _sources(spark, args), args.table, args.location)
    return {"loaded": loaded.count()}


def initial_export(spark, args):
    return {"exported": change_capture.initial_export(_sources(spark, args), args.output).count()}


def incremental_load(spark, args):
    with _history_table(spark, args.history) as history:
        out = change_capture.incremental_load(spark, _sources(spark, args), history, args.staging, dense=args.dense)
    return {"appended": out.count()}


def incremental_export(spark, args):
    with _history_table(spark, args.history) as history:
        out = change_capture.incremental_export(spark, _sources(spark, args), history, args.landing,
                                                args.out_table, args.output)
        return {"exported": out.count()}


def extract_upserts(spark, args):
    with _history_table(spark, args.staged) as staged:
        out = change_capture.extract_upserts(spark, union_all(*_sources(spark, args)), spark.table(staged),
                                             args.snapshot_table, args.out_table)
    return {"upserts": out.count()}


def conformed_diff(spark, args):
    with _history_table(spark, args.history) as history:
        out = change_capture.conformed_diff(spark, union_all(*_sources(spark, args)), spark.table(history),
                                            args.out_table)
    return {"new": out.count()}


def repair_history(spark, args):
    with _history_table(spark, args.history) as history:
        out = change_capture.repair_history(spark, spark.table(history), args.out_table)
    return {"rows": out.count()}


def merge(spark, args):
    with _history_table(spark, args.history) as history:
        return _outcomes(reconcile.merge_into_history(
            spark, spark.read.parquet(args.feed), history, args.staging, exact=args.exact,
            windowed=args.windowed, symmetric=args.strict, strict_keys=args.strict))


def reconcile_with_logs(spark, args):
    with _history_table(spark, args.history) as history:
        return _outcomes(reconcile.reconcile_with_logs(
            spark, spark.read.parquet(args.feed), spark.read.parquet(args.messages), history, args.staging,
            symmetric=args.strict, strict_keys=args.strict))


def current_flights(spark, args):
    with _history_table(spark, args.history) as history:
        out = reconcile.save_current_flights(spark, spark.table(history), args.out_table)
    return {"flights": out.count()}


def audit_messages(spark, args):
    return _outcomes(message_audit.audit_messages(spark, spark.read.parquet(args.messages),
                                                  spark.read.parquet(args.history), args.quarantine_table))


def classify_changes(spark, args):
    with _history_table(spark, args.history) as name:
        history = spark.table(name)
        replace_table(adjustment_reports.classify_changes(
            change_capture.conformed_snapshot(_sources(spark, args), history), history), args.out_table)
    return {row[0]: row[1] for row in spark.table(args.out_table).groupBy("change").count().collect()}


def product_ledger(spark, args):
    replace_table(adjustment_reports.product_ledger(union_all(*_sources(spark, args))), args.out_table)
    return {"days": spark.table(args.out_table).count()}


def _report(make):
    """A job that saves what ``make`` gives for the flight history."""
    def run(spark, args):
        with _history_table(spark, args.history) as history:
            replace_table(make(spark.table(history)), args.out_table)
        return {"rows": spark.table(args.out_table).count()}

    run.__name__ = make.__name__
    return run


def route_punctuality(history):
    return flight_reports.route_punctuality(newest_versions(history))


def predict_arrivals(spark, args):
    with _history_table(spark, args.history) as history:
        flights = newest_versions(spark.table(history))
        replace_table(flight_reports.predict_arrivals(flights), args.out_table)
        return flight_reports.arrival_errors(spark.table(args.out_table), flights).first().asDict()


def link_flight_ids(spark, args):
    tables = [spark.read.parquet(path) for path in (args.history, args.feed, args.messages)]
    replace_table(flight_reports.link_flight_ids(*tables), args.out_table)
    return {"identifiers": spark.table(args.out_table).count()}


def partition_history(spark, args):
    with _history_table(spark, args.history) as history:
        return {"rows": flight_reports.save_history_by_month(spark.table(history), args.out_table).count()}


def flight_status(spark, args):
    messages = spark.readStream.schema(spark.read.parquet(args.input).schema).parquet(args.input)
    stream_flight_status(messages, args.sink, args.checkpoint, available_now=args.available_now).awaitTermination()


def compact_counts(spark, args):
    return {"hours": len(compact_finished_hours(spark, args.sink, args.checkpoint))}


def word_count(spark, args):
    if args.host:
        lines = text_stream(spark, options={"host": args.host, "port": str(args.port)})
    elif args.input:
        lines = text_stream(spark, "parquet", {"maxFilesPerTrigger": str(args.max_files)},
                            spark.read.parquet(args.input).schema, args.input)
    else:
        raise SystemExit("word-count needs --input or --host")
    stream_word_count(lines, args.sink, args.checkpoint, available_now=args.available_now,
                      show_rows=args.show_rows).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="snapflow")
    sub = parser.add_subparsers(dest="command", required=True)

    sources = argparse.ArgumentParser(add_help=False)
    sources.add_argument("--source", action="append", default=[])
    sources.add_argument("--jdbc-url", action="append", default=[])
    sources.add_argument("--jdbc-table")
    sources.add_argument("--jdbc-properties", help="JSON object of connection properties")
    sources.add_argument("--partition-column")
    sources.add_argument("--lower-bound", type=int)
    sources.add_argument("--upper-bound", type=int)
    sources.add_argument("--num-partitions", type=int)

    def job(run, text: str, *required: str, reads_sources: bool = False) -> argparse.ArgumentParser:
        command = sub.add_parser(run.__name__.replace("_", "-"), help=text,
                                 parents=[sources] if reads_sources else [])
        for name in required:
            command.add_argument(f"--{name}", required=True)
        command.set_defaults(run=run)
        return command

    job(initial_load, "start a numbered history from the sources", "table", "location", reads_sources=True)
    job(initial_export, "number the source rows and export them as text", "output", reads_sources=True)
    job(incremental_load, "append new and changed rows to a history", "history", "staging",
        reads_sources=True).add_argument("--dense", action="store_true")
    job(incremental_export, "export new and changed rows as a table and as text",
        "history", "landing", "out-table", "output", reads_sources=True)
    job(extract_upserts, "save the source rows that a staging table lacks",
        "staged", "snapshot-table", "out-table", reads_sources=True)
    job(conformed_diff, "save the source rows that a history lacks, typed like it",
        "history", "out-table", reads_sources=True)
    job(repair_history, "save a history with each row once, under its own number", "history", "out-table")

    strict = "compare key parts separately and bound the tolerance both ways"
    merging = job(merge, "merge a flight feed into flight history", "feed", "history", "staging")
    merging.add_argument("--exact", action="store_true")
    merging.add_argument("--windowed", action="store_true")
    merging.add_argument("--strict", action="store_true", help=strict)
    job(reconcile_with_logs, "merge a feed, then enrich flights from the message log",
        "feed", "messages", "history", "staging").add_argument("--strict", action="store_true", help=strict)
    job(current_flights, "save the newest version of every flight", "history", "out-table")

    job(audit_messages, "count what becomes of the log's messages and save the unreadable ones",
        "messages", "history", "quarantine-table")

    job(classify_changes, "save which records the sources inserted, updated or deleted", "history", "out-table", reads_sources=True)
    job(product_ledger, "save the daily stock ledger of every product", "out-table", reads_sources=True)
    job(_report(flight_reports.flight_timeline), "save the periods of every flight", "history", "out-table")
    job(_report(route_punctuality), "save the punctuality of every route", "history", "out-table")
    job(predict_arrivals, "save expected arrivals and print their mean error", "history", "out-table")
    job(link_flight_ids, "save which identifiers name the same flight", "history", "feed", "messages", "out-table")
    job(partition_history, "save flight history by month of modification", "history", "out-table")

    board = job(flight_status, "keep a board of flights from a stream of log messages", "input", "sink", "checkpoint")
    board.add_argument("--available-now", action="store_true")
    job(compact_counts, "gather the word counts of finished hours", "sink", "checkpoint")
    count = job(word_count, "per-second word counts of a line stream", "sink", "checkpoint")
    count.add_argument("--input", help="folder of Parquet files with the lines")
    count.add_argument("--host", help="read lines from this host instead")
    count.add_argument("--port", type=int, default=9999)
    count.add_argument("--available-now", action="store_true")
    count.add_argument("--max-files", type=int, default=1000, help="new files taken into one micro-batch at most")
    count.add_argument("--show-rows", type=int, default=0, help="print the first rows of each written batch")
    return parser


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    counts = args.run(build_session(f"snapflow-{args.command}"), args)
    if counts is not None:
        print(json.dumps(counts))


if __name__ == "__main__":
    main()
