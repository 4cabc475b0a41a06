"""Change-capture jobs: initial loads, incremental loads and exports.

Each job takes its sources as DataFrames and its tables and paths as
arguments, and can be rerun: tables are created only if missing, replaced
outputs are overwritten, and an incremental load on an unchanged snapshot
appends nothing.

The history is append-only and has no key: identity is the whole row.  A
load adds the distinct snapshot rows that equal no stored version, numbered
after the largest stored sequence.  The numbered delta is written to a
staging path before it is appended, so the rows appended and the rows
returned are the same fixed rows, never a recomputation of a plan whose
inputs have just changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapflow.layouts import AUDIT_COLUMNS, HISTORY_DDL, SEQUENCE_COLUMN
from snapflow.operators.changes import row_count, snapshot_except, union_all
from snapflow.operators.columns import conform_schema, drop_audit_columns, drop_last_column, project
from snapflow.operators.row_index import add_to_row_index, keep_in_step, rows_not_indexed
from snapflow.operators.sequence import assign_sequence, continue_sequence
from snapflow.operators.versions import uniquely_numbered
from snapflow.sinks.delimited import write_delimited
from snapflow.sinks.leases import table_lease
from snapflow.sinks.tables import (create_external_table, create_table_like, create_view, insert_append,
                                   insert_overwrite, replace_table)
from snapflow.sources.catalog import qualified_path, table_location, table_scan
from snapflow.sources.delimited import CTRL_A, PIPE, delimited_scan


def _business_part(stored: DataFrame) -> DataFrame:
    """The stored table without its trailing sequence column."""
    return drop_last_column(stored)


def conformed_snapshot(sources: Sequence[DataFrame], stored: DataFrame) -> DataFrame:
    """Union the sources by position, typed like the stored business columns."""
    return conform_schema(union_all(*sources), _business_part(stored).schema)


def initial_load(spark: SparkSession, sources: Sequence[DataFrame], table: str,
                 location: str, ddl: str = HISTORY_DDL) -> DataFrame:
    """Start a sequenced history: number every source row and load it as a Parquet table.

    The table is declared over ``location`` with the typed ``ddl`` (business
    columns then ``sequence``), and its rows are replaced, so a rerun leaves
    one copy.  Returns the loaded table.
    """
    create_external_table(spark, table, ddl, location)
    stored = spark.table(table)
    snapshot = conformed_snapshot(sources, stored)
    insert_overwrite(assign_sequence(snapshot, SEQUENCE_COLUMN), table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def initial_export(sources: Sequence[DataFrame], path: str, sep: str = PIPE) -> DataFrame:
    """Number every row of the concatenated sources and export them as delimited text.

    The directory is overwritten; the rows read back equal the rows written.
    """
    numbered = assign_sequence(union_all(*sources), SEQUENCE_COLUMN)
    write_delimited(numbered, path, sep, mode="overwrite")
    return delimited_scan(numbered.sparkSession, path, numbered.schema, sep)


def _not_stored(snapshot: DataFrame, business: DataFrame, index_table: str | None) -> DataFrame:
    """Distinct snapshot rows that equal no stored row, looked up in the index if there is one."""
    if index_table is None:
        return snapshot_except(snapshot, business)
    keep_in_step(business, index_table)
    return rows_not_indexed(snapshot, index_table)


def numbered_delta(sources: Sequence[DataFrame], stored: DataFrame,
                   order_by: Sequence[str] | None = None, dense: bool = False,
                   index_table: str | None = None) -> DataFrame:
    """The snapshot rows not yet stored, numbered after the stored maximum (lazy)."""
    snapshot = conformed_snapshot(sources, stored)
    delta = _not_stored(snapshot, _business_part(stored), index_table)
    if dense and not order_by:
        order_by = delta.columns
    return continue_sequence(stored, delta, order_by=order_by, dense=dense,
                             column=stored.columns[-1], distinct_rows=True)


def incremental_load(spark: SparkSession, sources: Sequence[DataFrame], history_table: str,
                     staging_path: str, order_by: Sequence[str] | None = None,
                     dense: bool = False, index_table: str | None = None, wait_seconds: float = 0.0) -> DataFrame:
    """Append the new and changed snapshot rows to the history; return exactly those rows.

    The numbered delta is fixed at ``staging_path`` (a fresh path on shared
    storage) and then appended by position, so stored rows are never
    rewritten.  With ``dense`` (or ``order_by``) the new numbers are
    consecutive in row order; otherwise they are unique but not dense.

    With ``index_table``, the name of a table that this job keeps, only the
    snapshot is shuffled and not the history (see
    :mod:`snapflow.operators.row_index`).  The history's lease is held
    meanwhile, so no other load takes the same numbers; a load that finds it
    taken waits up to ``wait_seconds`` and is then refused.
    """
    with table_lease(spark, history_table, wait_seconds) as lease:
        spark.catalog.refreshTable(history_table)
        stored = spark.table(history_table)
        delta = numbered_delta(sources, stored, order_by=order_by, dense=dense, index_table=index_table)
        delta.write.mode("error").parquet(staging_path)
        fixed = spark.read.parquet(staging_path)
        lease.check()
        insert_append(fixed, history_table)
        spark.catalog.refreshTable(history_table)
        if index_table is not None:
            add_to_row_index(_business_part(fixed), index_table)
    return fixed


def _overlap(spark: SparkSession, path: str, root: str | None) -> bool:
    """Whether one of two folders holds the other or both are the same."""
    if not root:
        return False
    first, second = (qualified_path(spark, p) + "/" for p in (path, root))
    return first.startswith(second) or second.startswith(first)


def incremental_export(spark: SparkSession, sources: Sequence[DataFrame], history_table: str,
                       landing_path: str, delta_table: str, export_path: str,
                       sep: str = PIPE, landing_sep: str = CTRL_A, index_table: str | None = None) -> DataFrame:
    """Land the snapshot as text, diff it against the history and export the delta.

    The snapshot is landed as U+0001-separated text and read back typed as
    the history's business columns.  The delta is saved unnumbered as
    ``delta_table`` (replaced) and numbered after the stored maximum as
    delimited files at ``export_path`` (overwritten).  The history is not
    changed, and neither path may hold or lie inside the history's own location.
    ``index_table`` is that of :func:`incremental_load`.  Returns the numbered delta as read back from ``export_path``.
    """
    stored = spark.table(history_table)
    location = table_location(spark, history_table)
    for path in (landing_path, export_path):
        if _overlap(spark, path, location):
            raise ValueError(f"refusing to write {path} over the history at {location}")
    business = _business_part(stored)
    write_delimited(union_all(*sources), landing_path, landing_sep, mode="overwrite")
    landed = delimited_scan(spark, landing_path, business.schema, landing_sep)
    replace_table(_not_stored(landed, business, index_table), delta_table)
    numbered = continue_sequence(stored, spark.table(delta_table), column=stored.columns[-1])
    write_delimited(numbered, export_path, sep, mode="overwrite")
    return delimited_scan(spark, export_path, numbered.schema, sep)


def extract_upserts(spark: SparkSession, source: DataFrame, staged: DataFrame,
                    snapshot_table: str, upsert_table: str,
                    audit_columns: Sequence[str] = AUDIT_COLUMNS) -> DataFrame:
    """Save the raw snapshot, then the snapshot rows the audited staging table lacks.

    Audit columns of ``staged`` are ignored (absent names are fine).  Both
    tables are replaced on a rerun.  The source is read once: the upserts
    are computed from the saved snapshot table.  Returns the upsert table.
    """
    replace_table(source, snapshot_table)
    saved = spark.table(snapshot_table)
    replace_table(snapshot_except(saved, drop_audit_columns(staged, audit_columns)), upsert_table)
    return spark.table(upsert_table)


def repair_history(spark: SparkSession, stored: DataFrame, out_table: str) -> DataFrame:
    """Save ``stored`` with each row once and under a number of its own; return the table.

    ``out_table`` may be the history that ``stored`` reads: it is replaced
    only once the repaired one is complete.
    """
    replace_table(uniquely_numbered(stored, stored.columns[-1]), out_table)
    return spark.table(out_table)


def publish_view(spark: SparkSession, stored: DataFrame, like: str, table: str, view: str,
                 columns: dict[str, str]) -> DataFrame:
    """Copy ``stored`` into ``table``, laid out like ``like``, and offer chosen columns of it as ``view``.

    ``columns`` maps stored names to those that readers see.  The view changes
    only once the copy holds as many rows as ``stored``; it stays when the
    session ends, on catalogs that do.  Returns the view's rows.
    """
    create_table_like(spark, table, like)
    insert_overwrite(stored, table)
    spark.catalog.refreshTable(table)
    given, copied = (row_count(df).first()[0] for df in (stored, table_scan(spark, table)))
    if given != copied:
        raise RuntimeError(f"{table} holds {copied} of {given} rows; {view} was not changed")
    names = ", ".join(f"`{source}` AS `{shown}`" for source, shown in columns.items())
    create_view(spark, view, f"SELECT {names} FROM {table}", temporary=False)
    return project(table_scan(spark, view), list(columns.values()))


def conformed_diff(spark: SparkSession, source: DataFrame, stored: DataFrame,
                   out_table: str, drop: Sequence[str] = (SEQUENCE_COLUMN,),
                   index_table: str | None = None) -> DataFrame:
    """Give the source the stored names and types, subtract the stored rows, replace ``out_table``.

    Column counts are checked before any cast, and a value that does not
    convert fails the job.  ``index_table`` is that of :func:`incremental_load`.
    Returns the output table.
    """
    target = drop_audit_columns(stored, drop)
    conformed = conform_schema(source, target.schema)
    replace_table(_not_stored(conformed, target, index_table), out_table)
    return spark.table(out_table)
