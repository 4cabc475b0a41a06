"""Byte-level byte-pair encoding and decoding of whole texts.

The words of all documents are counted first.  The most frequent ones, up to
a fixed number, are encoded once each by Spark: a higher-order function folds
the ranked merges over the bytes of each distinct word, with the ranks as a
literal map.  That table has a known size bound, so every task gets it and
looks its words up; the rare words that it lacks are merged where they occur
by the same rule.  Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
import struct
import sys
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table, stored

RANK_FILE = "byte_bpe_50k.tiktoken"
FREQUENT_WORDS = 50_000
LONGEST_FOLDED = 32
LONGEST_SCANNED = 64
COUNTED_AT_ONCE = 100_000
REMEMBERED_WORDS = 200_000
READ_AT_ONCE = 500
FOLDING_TASKS = 6
RANK_SECTIONS = 1 << 14


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def word_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """The pattern that splits text into words, numbers, symbols and white space before merging.

    Character classes are written out from the Unicode categories, for
    characters up to ``last``.
    """
    def listed(belongs: Callable[[str], bool]) -> str:
        runs, start = [], None
        for code in range(last + 2):
            inside = code <= last and belongs(chr(code))
            if inside and start is None:
                start = code
            elif not inside and start is not None:
                runs.append(f"\\U{start:08x}-\\U{code - 1:08x}")
                start = None
        return "".join(runs)

    letters = listed(lambda c: unicodedata.category(c)[0] == "L")
    numbers = listed(lambda c: unicodedata.category(c)[0] == "N")
    # The four information separators are no white space in Unicode.
    white = listed(lambda c: c.isspace() and not "\x1c" <= c <= "\x1f")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{white}{letters}{numbers}]+"
                      f"|[{white}]+(?![^{white}])|[{white}]+")


def word_splitter() -> Callable[[str | None], list[str]]:
    """Function that lists the words of a text; null has none.

    Python looks characters of the basic plane up in a table, but compares
    others with one range after the other, so only texts that hold such
    characters get the pattern that knows them.
    """
    basic, every, beyond = word_pattern(0xFFFF), word_pattern(), re.compile("[\U00010000-\U0010ffff]")
    return lambda text: (every if beyond.search(text or "") else basic).findall(text or "")


def values_of(column: pa.Array) -> Iterator[str | bytes | None]:
    """Values of an Arrow column, of which few are copied at a time."""
    for start in range(0, len(column), READ_AT_ONCE):
        yield from column.slice(start, READ_AT_ONCE).to_pylist()


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Tokens of one word: the neighbours of lowest rank merge first, the leftmost of equals."""
    if word in ranks:
        return [ranks[word]]
    return (merge_by_scan if len(word) <= LONGEST_SCANNED else merge_by_queue)(word, ranks)


def merge_by_scan(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Looks through all neighbours before each merge, which is quickest for short words."""
    rank, never = ranks.get, sys.maxsize
    cuts = list(range(len(word) + 1))
    joined = [rank(word[i:i + 2], never) for i in range(len(word) - 1)]
    while joined and (best := min(joined)) != never:
        at = joined.index(best)
        del cuts[at + 1], joined[at]
        if at < len(joined):
            joined[at] = rank(word[cuts[at]:cuts[at + 2]], never)
        if at:
            joined[at - 1] = rank(word[cuts[at - 1]:cuts[at + 1]], never)
    return [ranks[word[start:stop]] for start, stop in zip(cuts, cuts[1:])]


def merge_by_queue(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Keeps the neighbours in a queue, so that the time stays in proportion to very long words."""
    size = len(word)
    # Where the piece that starts at a place ends (0: none starts there), and where the one before starts.
    end, before = [*range(1, size + 1), size], list(range(-1, size))
    queue = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapq.heapify(queue)
    while queue:
        _, start, stop = heapq.heappop(queue)
        middle = end[start]
        if not middle or middle >= size or end[middle] != stop:
            continue
        end[start], end[middle] = stop, 0
        if stop < size:
            before[stop] = start
            if (rank := ranks.get(word[start:end[stop]])) is not None:
                heapq.heappush(queue, (rank, start, end[stop]))
        if start and (rank := ranks.get(word[before[start]:stop])) is not None:
            heapq.heappush(queue, (rank, before[start], stop))
    tokens, at = [], 0
    while at < size:
        tokens.append(ranks[word[at:end[at]]])
        at = end[at]
    return tokens


def literal_ranks(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """Rank lookup for hexadecimal pieces in a constant map.

    Spark searches a map from end to end, so the map is cut into sections by
    a check sum and a lookup reads a few entries.
    """
    sections: list[dict[str, int]] = [{} for _ in range(RANK_SECTIONS)]
    for token, rank in ranks.items():
        piece = token.hex().upper()
        sections[crc32(piece.encode()) % RANK_SECTIONS][piece] = rank
    table = F.from_json(F.lit(json.dumps(sections)), "array<map<string,int>>")
    return lambda piece: F.get(table, (F.crc32(piece.cast("binary")) % RANK_SECTIONS).cast("int"))[piece]


def folded_tokens(word: Column, rank: Callable[[Column], Column]) -> Column:
    """Tokens of the binary ``word`` by folding one merge after the other over its bytes."""
    pieces = F.filter(F.split(F.regexp_replace(F.hex(word), "(..)", "$1 "), " "), lambda piece: piece != "")

    def ranked(now: Column) -> Column:
        """The pieces with the rank of each one joined to the next."""
        return F.struct(now.alias("pieces"), F.zip_with(
            now, F.slice(now, 2, F.greatest(F.size(now), F.lit(1))), lambda a, b: rank(F.concat(a, b))).alias("ranks"))

    def merged(state: Column, _: Column) -> Column:
        now, best = state["pieces"], F.array_min(state["ranks"])
        at = F.array_position(state["ranks"], best).cast("int")
        joined = F.concat(F.slice(now, F.lit(1), at - 1), F.array(F.concat(F.get(now, at - 1), F.get(now, at))),
                          F.slice(now, at + 2, F.size(now)))
        # The one-item transform names the merged pieces, so they are built once.
        return F.when(best.isNull(), state).otherwise(F.get(F.transform(F.array(joined), ranked), F.lit(0)))

    return F.aggregate(F.sequence(F.lit(1), F.octet_length(word)), ranked(pieces), merged,
                       lambda state: F.transform(state["pieces"], rank))


def frequent_words(texts: DataFrame, most: int = FREQUENT_WORDS) -> DataFrame:
    """``word`` (binary): at most ``most`` words of the column ``text``, none rarer than one left out."""

    words = word_splitter()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        listed = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()).cast(pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in values_of(batch.column(0)):
                seen.update(words(text))
                if len(seen) > COUNTED_AT_ONCE:
                    yield listed()
                    seen.clear()
        yield listed()

    counts = stored(texts.select("text").mapInArrow(counted, "word binary, n bigint")
                    .where(F.octet_length("word") <= LONGEST_FOLDED).groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    # One row per distinct count: their number grows with the root of the corpus at most.
    down = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0)
    enough = (counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).withColumn("words", F.sum("words").over(down))
              .where(F.col("words") <= most).agg(F.min("n")).first()[0])
    return counts.where(F.col("n") >= F.lit(enough)).select("word")


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", most: int = FREQUENT_WORDS) -> DataFrame:
    """``docs`` with ``tokens``: the ids of each whole text as little-endian unsigned 32-bit numbers.

    Null counts as empty, which has no tokens.  A column ``tokens`` is replaced.
    """
    rank = literal_ranks(ranks)
    frequent = frequent_words(docs.select(F.col(f"`{text}`").alias("text")), most)
    # Each task unpacks the rank map once, which takes longer than thousands of words.
    folded = frequent.repartition(FOLDING_TASKS).select("word", folded_tokens(F.col("word"), rank).alias("tokens")).toPandas()
    as_bytes = lambda tokens: struct.pack(f"<{len(tokens)}I", *tokens)
    known = docs.sparkSession.sparkContext.broadcast((
        {bytes(w).decode(): as_bytes(t) for w, t in zip(folded["word"], folded["tokens"])}, ranks))

    words = word_splitter()

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        frequent, all_ranks = known.value

        class Words(dict):
            def __missing__(self, word: str) -> bytes:
                if len(self) > len(frequent) + REMEMBERED_WORDS:
                    self.clear()
                    self.update(frequent)
                tokens = self[word] = as_bytes(merge_word(word.encode(), all_ranks))
                return tokens

        look_up = Words(frequent).__getitem__
        for batch in batches:
            yield pa.array((b"".join(map(look_up, words(t))) for t in values_of(batch)), pa.binary())

    kept = [F.col(f"`{c}`") for c in docs.columns if c != "tokens"]
    return docs.select(*kept, encoded(F.col(f"`{text}`")).alias("tokens"))


def decode(encoded: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens") -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of its tokens, joined."""
    pieces = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece = pieces.value.__getitem__
        for batch in batches:
            yield pa.array((b"".join(map(piece, np.frombuffer(t, dtype="<u4").tolist())) for t in values_of(batch)), pa.binary())

    return encoded.withColumn("decoded", joined(F.col(f"`{tokens}`")))


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the tokens and of the decoded bytes for the whole ``documents`` table."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    # The tokens are written first, so that no task needs a worker that encodes and one that decodes at once.
    tokens = stored(encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text"), "tokens")
    coded = decode(tokens, ranks)
    return coded.select("doc_id", F.floor(F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
