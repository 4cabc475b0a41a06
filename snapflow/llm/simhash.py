"""Near-duplicate detection with SimHash fingerprints and a popcount grid.

A fingerprint is mapped to the number of set bits in each of its 32 two-bit
segments.  The Manhattan distance of two such vectors never exceeds the
number of differing bits, so fingerprints within three bits have vectors
within three steps, and in one half of the segments they differ in one bit at
most.  Each half is a grid cell.  Either the halves are equal, or the partner
lies in a cell one step away and differs in two bits at most in the other
half, so that one of three parts of that half is equal.  Looking a fingerprint
up by these cells and parts meets every partner and, among random
fingerprints, about seven others in a billion.  The pairs that meet are
verified on their bits.  Only distinct fingerprints are joined, so copies
never multiply.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.operators.components import connected_components

from .tables import read_table, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
WORDS_AT_ONCE = 1 << 16
# First bit and width of the three parts of a half.
PARTS = ((0, 11), (11, 11), (22, 10))

# The eight bits of each byte value, highest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
BYTE_PLACES = np.arange(8, dtype=np.uint16) * 256


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text`` as a signed 64-bit number; 0 without words.

    Words are separated by ASCII white space and compared with A-Z in lower
    case; a shorter text is one shingle.  Bit i is set when more than half of
    the shingles' XXH64 values have it set.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    seen = np.zeros(2048, dtype=np.int64)
    for start in range(0, shingles, WORDS_AT_ONCE):
        part = words[start:start + WORDS_AT_ONCE + shingle_words - 1]
        runs = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [part]
        digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, runs), repeat(SEED)))
        places = np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8) + BYTE_PLACES
        seen += np.bincount(places.ravel(), minlength=2048)
    ones = (seen.reshape(8, 256) @ BYTE_BITS).ravel()
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint as a signed 64-bit number, of every row."""

    @F.pandas_udf("bigint")
    def coded(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(f"`{doc_id}`").alias("doc_id"), coded(F.col(f"`{text}`")).alias("code"))


def _halves(code: Column) -> list[Column]:
    """Both 32-bit halves of ``code``, the upper one first."""
    return [F.shiftrightunsigned(code, 32), code.bitwiseAND(F.lit(0xFFFFFFFF))]


def _segment_counts(code: Column) -> Column:
    """The set bits of each two-bit segment, written in the segment's place."""
    even, above = F.lit(0x5555555555555555), F.shiftrightunsigned(code, 1)
    both, one = (x.bitwiseAND(even) for x in (code.bitwiseAND(above), code.bitwiseXOR(above)))
    return F.shiftleft(both, 1).bitwiseOR(one)


def _lookups(code: Column) -> tuple[Column, Column]:
    """The keys under which a fingerprint looks for partners, and those under which it is found."""
    sought, found = [], []
    halves = _halves(code)
    for half, (bits, cell) in enumerate(zip(halves, _halves(_segment_counts(code)))):
        # A key holds a cell, its half, the number of the part and the part's bits; equal halves have number 3.
        tag = lambda number: F.lit(number << 33 | half << 32)
        equal = F.array(bits.bitwiseOR(tag(3)))
        parts = F.array(*[F.shiftleft(F.shiftrightunsigned(halves[1 - half], start).bitwiseAND(F.lit((1 << width) - 1)), 35)
                          .bitwiseOR(tag(number)) for number, (start, width) in enumerate(PARTS)])
        up = F.transform(F.filter(F.lit([1 << 2 * i for i in range(16)]).cast("array<bigint>"), lambda step: cell.bitwiseAND(
            step * 2) == 0), lambda step: cell + step)
        sought += [equal, F.flatten(F.transform(up, lambda at: F.transform(parts, lambda part: part.bitwiseOR(at))))]
        found += [equal, F.transform(parts, lambda part: part.bitwiseOR(cell))]
    return F.concat(*sought), F.concat(*found)


def near_pairs(codes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct ``code`` values that differ in at most ``max_distance`` bits.

    ``max_distance`` is at most 3: beyond it a partner may be two steps away
    in both halves.  A pair may be returned more than once, in either order.
    """
    if max_distance > 3:
        raise ValueError("the grid finds partners within 3 bits")
    sought, found = _lookups(F.col("code"))
    left = codes.select(F.col("code").alias("a"), F.explode(sought).alias("cell"))
    right = codes.select(F.col("code").alias("b"), F.explode(found).alias("cell"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return (left.join(right, (left["cell"] == right["cell"]) & (F.col("a") != F.col("b")) & close)
            .select("a", "b"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every row.

    ``component_id`` is the smallest id that the row reaches over links of at
    most ``max_distance`` bits, its own included.  Null and empty texts share
    the fingerprint 0, which links like any other.  Repeated rows are all
    returned; a null id never names a component unless all its ids are null.
    """
    coded = stored(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    codes = stored(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    linked = connected_components(near_pairs(codes.select("code"), max_distance))
    grouped = stored(codes.join(linked, codes["code"] == linked["node"], "left")
                     .select("code", "first_id", F.coalesce("component", "code").alias("component")),
                     "fingerprint_components")
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("code", "component_id")
    return coded.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest ``doc_id`` of each near-duplicate group.

    Rows that repeat a kept id all stay.
    """
    kept = (near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("kept_id")).distinct())
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
