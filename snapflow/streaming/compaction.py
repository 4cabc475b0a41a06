"""Stored word counts of finished hours, gathered in few files.

The stream leaves a folder for each hour and micro-batch.  Compaction copies
the counts of finished hours into a hidden folder beside them, one run at a
time, and the name of a run tells up to which micro-batch it holds them.  A run
counts only once it is complete.  Readers take an hour from the newest complete
run and from micro-batches that came later, so they see the same counts before,
during and after, and a stopped run can simply be repeated.

Nothing is deleted here: :func:`superseded_folders` names what no reader opens
any more, for the storage's own clean-up rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.shared_files import exists, names_in
from snapflow.streaming.word_count import BATCH_START, COUNT, HOUR, MICRO_BATCH, WORD, WRITTEN

RUNS = "_finished_hours"
COMPACTED = "compacted"


def _runs(spark: SparkSession, sink_path: str) -> dict[str, tuple[int, str]]:
    """For each compacted hour the last micro-batch that its newest complete run holds, and the run's folder."""
    held: dict[str, tuple[int, str]] = {}
    for name in names_in(spark, f"{sink_path}/{RUNS}"):
        folder = f"{sink_path}/{RUNS}/{name}"
        if exists(spark, f"{folder}/_SUCCESS"):
            for hour in names_in(spark, folder):
                if hour.startswith(f"{HOUR}="):
                    key = hour.split("=")[1]
                    held[key] = max(held.get(key, (-1, "")), (int(name.split("-")[0]), folder))
    return held


def _later(held: dict[str, tuple[int, str]]) -> Column:
    """Whether a micro-batch is in no compacted hour or came after its compaction."""
    if not held:
        return F.lit(True)
    last = F.map_from_arrays(F.array(*map(F.lit, held)), F.array(*[F.lit(upto) for upto, _ in held.values()]))
    return F.col(MICRO_BATCH) > F.coalesce(F.try_element_at(last, F.col(HOUR)), F.lit(-1))


def _written(spark: SparkSession, sink_path: str, held: dict[str, tuple[int, str]]) -> DataFrame:
    """Every stored count once, with its hour and whether it was read from a compacted hour."""
    loose = spark.read.schema(WRITTEN).parquet(sink_path).where(_later(held)).select(
        BATCH_START, WORD, COUNT, HOUR, F.lit(False).alias(COMPACTED))
    folders: dict[str, list[str]] = {}
    for hour, (_, folder) in held.items():
        folders.setdefault(folder, []).append(hour)
    for folder, hours in folders.items():
        whole = spark.read.schema(f"{BATCH_START} timestamp, {WORD} string, {COUNT} bigint, {HOUR} string").parquet(folder)
        loose = loose.union(whole.where(F.col(HOUR).isin(hours)).withColumn(COMPACTED, F.lit(True)))
    return loose


def _summed(written: DataFrame, *keys: str) -> DataFrame:
    return written.groupBy(BATCH_START, WORD, *keys).agg(F.sum(COUNT).cast("bigint").alias(COUNT), F.bool_and(COMPACTED).alias(COMPACTED))


def read_stored_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """One row per second and word with ``count`` and whether the second lies in a ``compacted`` hour."""
    return _summed(_written(spark, sink_path, _runs(spark, sink_path))).select(BATCH_START, WORD, COUNT, COMPACTED)


def compact_finished_hours(spark: SparkSession, sink_path: str, checkpoint_path: str) -> list[str]:
    """Gather the counts of every hour but the newest; return the hours that had something new.

    Only micro-batches that the stream's checkpoint lists as committed are
    taken, so the stream may go on meanwhile.  Lines that arrive late for a
    compacted hour are counted at once and gathered by the next run.
    """
    committed = [int(name) for name in names_in(spark, f"{checkpoint_path}/commits") if name.isdigit()]
    hours = [name.split("=")[1] for name in names_in(spark, sink_path) if name.startswith(f"{HOUR}=")]
    if not committed or not hours:
        return []
    held, upto = _runs(spark, sink_path), max(committed)
    stored = spark.read.schema(WRITTEN).parquet(sink_path).where(F.col(MICRO_BATCH) <= upto)
    fresh = sorted(row[0] for row in stored.where(_later(held) & (F.col(HOUR) < max(hours))).select(HOUR).distinct().collect())
    if fresh:
        kept = {hour: held[hour] for hour in fresh if hour in held}
        late = stored.where(F.col(HOUR).isin(fresh) & _later(kept)).select(BATCH_START, WORD, COUNT, HOUR, F.lit(False).alias(COMPACTED))
        earlier = _written(spark, sink_path, kept).where(F.col(COMPACTED)) if kept else late.limit(0)
        (_summed(late.union(earlier), HOUR).drop(COMPACTED).hint("rebalance", HOUR)
         .write.partitionBy(HOUR).parquet(f"{sink_path}/{RUNS}/{upto:012d}-{uuid.uuid4().hex}"))
    return fresh


def superseded_folders(spark: SparkSession, sink_path: str) -> list[str]:
    """Folders of micro-batches that readers take from a compacted hour instead."""
    return [f"{sink_path}/{HOUR}={hour}/{name}" for hour, (upto, _) in sorted(_runs(spark, sink_path).items())
            for name in names_in(spark, f"{sink_path}/{HOUR}={hour}")
            if name.startswith(f"{MICRO_BATCH}=") and int(name.split("=")[1]) <= upto]
