"""Packing of documents into token-budget batches of similar length.

A batch is padded to the upper bound of its length bucket.  The bucket bounds
are chosen by dynamic programming over the histogram of all lengths so that
the total padding is the smallest possible up to the width of a histogram bin,
and each bucket is then cut into batches of as many documents as the token
budget holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import WHITE_RUN, read_table, stored

BUCKETS = 16
BATCH_TOKENS = 65_536
EXACT_LENGTHS = 512


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WHITE_RUN.replace("[", "[^"))), F.lit(0)).cast("bigint")


def _candidate_bound(length: Column) -> Column:
    """Smallest candidate bound that holds ``length``.

    Every length up to 512 is a candidate; above, each power of two has 256
    evenly spaced ones, so the histogram stays small for texts of any length.
    """
    step = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)) - 0.5))
                                        - int(np.log2(EXACT_LENGTHS)) + 1))
    return (F.ceil(length / step) * step).cast("bigint")


def best_bounds(bounds: list[int], counts: list[int], sums: list[int], buckets: int) -> list[int]:
    """At most ``buckets`` of the ascending ``bounds`` that pad the counted lengths least.

    ``counts[i]`` documents with ``sums[i]`` tokens in all need at least
    ``bounds[i]``.  The largest bound is always chosen.
    """
    top, n = np.asarray(bounds, dtype=np.float64), len(bounds)
    docs = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    tokens = np.concatenate([[0], np.cumsum(sums, dtype=np.float64)])
    cost = np.concatenate([[0.0], np.full(n, np.inf)])
    cuts = []
    for _ in range(min(buckets, n)):
        best, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        best[0] = 0.0
        for end in range(1, n + 1):
            padded = cost[:end] + top[end - 1] * (docs[end] - docs[:end]) - (tokens[end] - tokens[:end])
            cut[end] = int(np.argmin(padded))
            best[end] = padded[cut[end]]
        cost = best
        cuts.append(cut)
    chosen, end = [], n
    for cut in reversed(cuts):
        if end:
            chosen.append(int(bounds[end - 1]))
            end = cut[end]
    return chosen[::-1]


def pack(lengths: DataFrame, length: str = "n_tokens", buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """``lengths`` with the ``bucket_length`` and the ``batch_id`` of each row.

    Every row is kept, repeated rows too.  A batch is named by both new
    columns; it holds ``batch_tokens // bucket_length`` rows, the last one of a
    bucket fewer, and a document longer than the budget is a batch of its own.
    A null length counts as 0; rows without tokens share batches of the
    smallest bucket.  An empty table gives an empty result.

    ``lengths`` is read three times and not copied, since it may hold whole
    texts; store it first if it is costly to compute or differs between runs.
    """
    columns = [F.col(f"`{c}`") for c in lengths.columns if c not in ("bucket_length", "batch_id")]
    size = F.coalesce(F.col(f"`{length}`"), F.lit(0)).cast("bigint")
    rows = lengths.select(F.struct(*columns).alias("row"), size.alias("size"))
    # One row per candidate bound: 512 and 256 for each further power of two.
    # The longest length found in each is what a bucket is padded to.
    histogram = sorted(rows.groupBy(_candidate_bound(F.col("size")).alias("bound"))
                       .agg(F.max("size").alias("longest"), F.count(F.lit(1)), F.sum("size")).drop("bound").collect())
    chosen = best_bounds(*(list(x) for x in zip(*histogram)), buckets) if histogram else [0]
    bucket = F.element_at(F.filter(F.lit(chosen).cast("array<bigint>"), lambda b: b >= F.col("size")), 1)

    # Rows are dealt over tasks by bucket and hash, so that a bucket with most
    # of the rows is split, and numbered where they lie; the number of rows
    # before each task's share of a bucket then makes the numbers continuous.
    parts = int(lengths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (rows.select("row", bucket.alias("bucket_length"), F.monotonically_increasing_id().alias("id"))
             .repartitionByRange(parts, "bucket_length", F.xxhash64("id"))
             .sortWithinPartitions("bucket_length")
             .select("row", "bucket_length", F.spark_partition_id().alias("part"),
                     F.monotonically_increasing_id().alias("place")))
    placed = stored(dealt, "placed_rows")
    before = Window.partitionBy("bucket_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = (placed.groupBy("bucket_length", "part")
              .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
              .withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))))
    # At most one row per task and bucket.
    numbered = placed.join(F.broadcast(shares.drop("n")), ["bucket_length", "part"])
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("bucket_length", F.lit(1))))
    position = F.col("place") - F.col("first") + F.col("earlier")
    return numbered.select("row.*", "bucket_length",
                           F.floor(position / per_batch).cast("bigint").alias("batch_id"))


def pack_documents(docs: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``bucket_length`` and ``batch_id`` of every document, a token being a word."""
    lengths = stored(docs.select("doc_id", word_count(F.col("text")).alias("n_tokens")), "lengths")
    return pack(lengths, buckets=buckets, batch_tokens=batch_tokens)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches for the whole ``documents`` table."""
    return pack_documents(read_table(spark, data_dir, "documents"))
