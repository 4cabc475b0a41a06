"""Exact deduplication with a cuckoo-filter index of live text digests.

Every document is reduced to the SHA-256 digest of its text with white space
runs replaced by one space.  Copies are first combined by partial
aggregation, so a text repeated a million times costs one row per part of the
corpus.  The combined rows are spread by digest prefix over index sections of
bounded size; each section is a cuckoo filter whose slots also hold the full
digest, so a hit in the filter is verified against what is stored in the
bucket and never merges different texts.  Withdrawn digests are deleted from
the filter, and a full filter is doubled and refilled from its stored keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import WHITE_RUN, read_table, stored

SECTION_KEYS = 50_000
PARTS = 64

# Stands for a missing id, and for the smallest id of a group after that document was withdrawn.
NO_ID = (1 << 63) - 1

INDEX_SCHEMA = "section int, digest string, keep_id bigint, group_size bigint"


class CuckooIndex:
    """A cuckoo filter over hex digests with the full digest and a payload in each slot.

    A digest lives in one of two buckets of four slots.  ``find`` compares the
    16-bit mark of each slot first and the stored digest only on a hit.
    """

    SLOTS = 4
    MAX_KICKS = 200

    def __init__(self, buckets: int = 64):
        self._resize(buckets)

    def _resize(self, buckets: int) -> None:
        self.buckets = buckets
        self.marks = [0] * (buckets * self.SLOTS)
        self.rows: list[list | None] = [None] * (buckets * self.SLOTS)

    def _places(self, digest: str) -> tuple[int, int, int]:
        mark = int(digest[48:52], 16) + 1
        first = int(digest[32:48], 16) % self.buckets
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        # Subtracting from a mark-dependent constant is its own inverse.
        return (mark * 0x9E3779B1 - bucket) % self.buckets

    def find(self, digest: str) -> int:
        """Slot that holds ``digest``, or -1."""
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            start = bucket * self.SLOTS
            for slot in range(start, start + self.SLOTS):
                if self.marks[slot] == mark and self.rows[slot][0] == digest:
                    return slot
        return -1

    def insert(self, row: list) -> None:
        """Store ``row``, whose first item is a digest that the index does not hold."""
        mark, bucket, second = self._places(row[0])
        for kick in range(self.MAX_KICKS):
            for place in (bucket, second):
                start = place * self.SLOTS
                for slot in range(start, start + self.SLOTS):
                    if not self.marks[slot]:
                        self.marks[slot], self.rows[slot] = mark, row
                        return
            slot = second * self.SLOTS + kick % self.SLOTS
            self.marks[slot], mark = mark, self.marks[slot]
            self.rows[slot], row = row, self.rows[slot]
            bucket, second = second, self._other(second, mark)
        held = [r for r in self.rows if r is not None] + [row]
        self._resize(self.buckets * 2)
        for each in held:
            self.insert(each)

    def delete(self, digest: str) -> None:
        """Forget ``digest`` if it is held."""
        slot = self.find(digest)
        if slot >= 0:
            self.marks[slot], self.rows[slot] = 0, None

    def __iter__(self) -> Iterator[list]:
        return (row for row in self.rows if row is not None)


def _fold_section(entries: pd.DataFrame) -> pd.DataFrame:
    """Apply one section's entries, insertions before deletions, and return its live digests.

    A withdrawal takes its documents from the group; the digest goes with the last one.
    """
    index = CuckooIndex()
    entries = entries.sort_values("deleted", kind="stable")
    for digest, keep_id, size, deleted in zip(entries["digest"], entries["keep_id"].tolist(),
                                              entries["group_size"].tolist(), entries["deleted"]):
        slot = index.find(digest)
        if deleted and slot >= 0:
            held = index.rows[slot]
            held[2] -= size
            if held[2] <= 0:
                index.delete(digest)
            elif keep_id == held[1]:
                held[1] = NO_ID
        elif deleted:
            continue
        elif slot < 0:
            index.insert([digest, keep_id, size])
        else:
            held = index.rows[slot]
            held[1], held[2] = min(held[1], keep_id), held[2] + size
    live = pd.DataFrame(list(index), columns=["digest", "keep_id", "group_size"])
    live.insert(0, "section", entries["section"].iloc[0])
    return live


def live_digests(entries: DataFrame, n_keys: int) -> DataFrame:
    """Index of the digests that are live after all ``entries``.

    ``entries`` has ``digest``, ``keep_id``, ``group_size`` and ``deleted``;
    rows of an earlier index (``deleted`` false) and of new changes may be
    unioned.  A deleted entry withdraws ``group_size`` documents; if that of
    the smallest id is among them, ``keep_id`` becomes ``NO_ID`` and has to be
    sought again among the documents that are left.  ``n_keys`` bounds the number of entries and sets how many
    sections share them.
    """
    sections = max(1, -(-n_keys // SECTION_KEYS))
    section = (F.conv(F.substring("digest", 1, 8), 16, 10).cast("bigint") % sections).cast("int")
    return (entries.withColumn("section", section).groupBy("section")
            .applyInPandas(_fold_section, INDEX_SCHEMA))


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of the text with each white space run as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_RUN, " "), 256)


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Returns ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``,
    ``kept`` and ``text_sha256``.  Null, empty and very long texts are texts
    like any other; other columns are ignored.  Rows that repeat one id with
    one text are all marked kept, since the id is what stays.  A null id is
    never kept unless its whole group has none.
    """
    signed = stored(docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"),
                                text_digest(F.col(f"`{text}`")).alias("digest")), "text_digests")
    no_id = F.lit(NO_ID)
    entries = (signed.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"))
               .agg(F.coalesce(F.min("doc_id"), no_id).alias("keep_id"),
                    F.count(F.lit(1)).alias("group_size"))
               .select("digest", "keep_id", "group_size", F.lit(False).alias("deleted")))
    live = live_digests(entries, signed.count())
    keep = F.nullif(F.col("keep_id"), no_id)
    return signed.join(live, "digest").select(
        "doc_id", keep.alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


# The same groups, stated in DuckDB SQL.
EXACT_DUPLICATES_SQL = r"""
WITH signed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM signed WINDOW same AS (PARTITION BY text_sha256)
"""
