"""Quality rules whose cutoffs are proven on labelled documents.

Each document gets a few counts and, from them, shares that are high in bad
text: symbols, repeated passages, repeated lines and shouted words.  For every
length class the lowest cutoff of each share is taken whose rate of wrongly
rejected good documents is below a limit, by an exact binomial test on the
labelled documents.  The confidence is divided by the number of tests, so all
chosen cutoffs hold together.  A class with too few labels for that gets
cutoffs that reject none of its good documents, for as many shares as their
number can prove: one from 86 documents on, all four from about 200.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import WHITE_RUN, read_table, stored

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# With few labels the first ones get their cutoffs first.
SHARES = ("symbols", "repeats", "lines", "shouts")
# Word counts at which a new length class starts.
LENGTH_CLASSES = (100, 300, 1000)
CUTOFFS = 50
MAX_FALSE_REJECTION = 0.05
RISK = 0.05


def _joined_hashes(hashes: Column, apart: int) -> Column:
    """Hash of each item together with the one ``apart`` places on."""
    return F.zip_with(hashes, F.slice(hashes, apart + 1, F.greatest(F.size(hashes), F.lit(1))),
                      lambda a, b: F.xxhash64(a, b))


def text_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts over each whole text; a null text has no words.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word equal to an earlier one), ``n_lines`` (lines with a word),
    ``n_repeat_words`` (words in eight-word windows found twice or more),
    ``n_shouts`` (runs of capitals) and ``text_code`` (a hash of the text).
    """
    whole = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    split = whole.select(
        "doc_id", F.xxhash64("text").alias("text_code"), F.array_remove(F.split("text", WHITE_RUN), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WHITE_RUN.replace("[", "[^"))).alias("lines"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count("text", F.lit("[A-Z]{2,}")).cast("bigint").alias("n_shouts"))
    counted = split.select(
        "doc_id", "text_code", "n_symbols", "n_shouts", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("ones"))
    # Hashes of one, two, four and then eight words that follow each other.
    for size, (short, long) in zip((1, 2, 4), (("ones", "twos"), ("twos", "fours"), ("fours", "eights"))):
        counted = counted.withColumn(long, _joined_hashes(F.col(short), size)).drop(short)
    counted = counted.withColumn("eights", F.slice(
        "eights", 1, F.greatest(F.col("n_words").cast("int") - (WINDOW_WORDS - 1), F.lit(0))))
    # Equal windows meet by sorting, only where a text has any.
    repeated = F.size(F.array_distinct("eights")) < F.size("eights")
    placed = counted.withColumn("sorted", F.when(repeated, F.sort_array(F.transform(
        "eights", lambda code, at: F.struct(code.alias("code"), at.alias("at"))))))
    code = lambda at: F.get("sorted", at).getField("code")
    found = placed.withColumn("found", F.sort_array(F.transform(F.filter(
        "sorted", lambda x, k: (x["code"] == code(k + 1)) | (x["code"] == code(k - 1))), lambda x: x["at"])))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-WINDOW_WORDS).alias("last"))
    covered = F.aggregate("found", start, lambda seen, at: F.struct(
        (seen["n"] + F.least(F.lit(WINDOW_WORDS), at - seen["last"])).alias("n"), at.alias("last")),
        lambda seen: seen["n"])
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        F.coalesce(covered, F.lit(0)).alias("n_repeat_words"), "n_lines", "n_shouts", "text_code")


def _measured(counts: DataFrame) -> DataFrame:
    """Adds the length class and, for each share, the lowest cutoff that the document passes."""
    share = lambda part, whole: F.ceil(F.least(F.lit(1.0), F.col(part) / F.greatest(whole, F.lit(1))) * CUTOFFS)
    length_class = reduce(lambda n, start: n + (F.col("n_words") >= start).cast("int"), LENGTH_CLASSES, F.lit(0))
    return counts.withColumns({
        "length_class": length_class, "symbols": share("n_symbols", F.col("word_chars")),
        "repeats": share("n_repeat_words", F.col("n_words")), "lines": share("n_dup_lines", F.col("n_lines")),
        "shouts": share("n_shouts", F.col("n_words"))})


def binomial_tail(rejected: Column, good: Column, rate: float) -> Column:
    """Probability of at most ``rejected`` rejections among ``good`` documents at the given rate."""
    odds = F.lit(rate / (1 - rate))
    first = good * F.log(F.lit(1 - rate))
    terms = F.aggregate(
        F.when(rejected > 0, F.sequence(F.lit(1).cast("bigint"), rejected)).otherwise(F.array().cast("array<bigint>")),
        F.struct(first.alias("term"), first.alias("total")),
        lambda seen, k: _add_term(seen["total"], seen["term"] + F.log(odds * (good - k + 1) / k)),
        lambda seen: seen["total"])
    return F.when(rejected >= good, 1.0).otherwise(F.exp(terms))


def _add_term(total: Column, term: Column) -> Column:
    added = F.greatest(total, term) + F.log1p(F.exp(-F.abs(total - term)))
    return F.struct(term.alias("term"), added.alias("total"))


def proven_cutoffs(good: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                   risk: float = RISK) -> DataFrame:
    """``length_class``, ``share`` and the lowest proven ``cutoff`` from measured good documents.

    With probability ``1 - risk`` no class loses more than
    ``max_false_rejection`` of its good documents to all cutoffs together.
    """
    classes = len(LENGTH_CLASSES) + 1
    tests = len(SHARES) * classes * CUTOFFS
    bins = (good.select("length_class", F.explode(F.create_map(*[x for s in SHARES for x in (F.lit(s), F.col(s))]))
                        .alias("share", "cutoff"))
            .groupBy("length_class", "share", "cutoff").agg(F.count(F.lit(1)).alias("n")))
    # From here on there are at most as many rows as tests.
    grid = (bins.select("length_class", "share").distinct()
            .select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(CUTOFFS - 1).cast("bigint"))).alias("cutoff")))
    of_share = Window.partitionBy("length_class", "share")
    above = of_share.orderBy(F.desc("cutoff")).rowsBetween(Window.unboundedPreceding, -1)
    tested = (grid.join(bins, ["length_class", "share", "cutoff"], "full").fillna(0, ["n"])
              .select("*", F.sum("n").over(of_share).alias("good"),
                      F.coalesce(F.sum("n").over(above), F.lit(0)).alias("rejected")))
    rate = max_false_rejection / len(SHARES)
    # More rejections than the rate allows on average can prove nothing.
    proven = (F.col("rejected") < F.col("good") * rate) & (
        binomial_tail(F.col("rejected"), F.col("good"), rate) <= risk / tests)
    # The regions beyond the largest values of k shares hold as much as k random gaps between good documents.
    # Where the test above proves anything, it also proves these cutoffs or lower ones, so the risks do not add up.
    earlier = F.array_position(F.array(*map(F.lit, SHARES)), F.col("share")) - 1
    unharmed = (F.col("rejected") == 0) & (binomial_tail(earlier, F.col("good"), max_false_rejection) <= risk / classes)
    return tested.where(proven | unharmed).groupBy("length_class", "share").agg(F.min("cutoff").alias("cutoff"))


def judge_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and the verdict ``kept`` for every row of ``docs``.

    ``base_failed`` marks texts under 20 words or with over 30 % repeated
    words.  ``labels`` has ``doc_id`` and ``quality`` (1: good); copies of a
    good text prove no more than one of them.  Repeated rows are all returned;
    an empty table gives an empty result.
    """
    counts = stored(_measured(text_counts(docs, doc_id, text)), "text_counts")
    good = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = (proven_cutoffs(counts.join(good, "doc_id", "left_semi").dropDuplicates(["text_code"]))
               .groupBy("length_class").agg(F.map_from_entries(F.collect_list(F.struct("share", "cutoff"))).alias("cutoffs")))
    over = reduce(Column.__or__, (F.coalesce(F.col(s) > F.col("cutoffs")[s], F.lit(False)) for s in SHARES))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    # One row per length class.
    return counts.join(F.broadcast(cutoffs), "length_class", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~over).alias("kept"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for the whole ``documents`` table, learnt from ``labels``."""
    return judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
