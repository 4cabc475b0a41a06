"""Removal of lines that a site repeats on many of its pages.

For each site the share of its pages that contain a line is computed over all
pages; lines above the ratio are boilerplate (menus, licences, footers) and
are dropped from every page of that site.  Pages with identical text count
once, so a page that was crawled many times does not make its own content
look like boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import WHITE, read_table, stored

# Ordinary lines stay below 5 % of a large site's pages, menus and licences are on 8 % or more.
MAX_SHARE = 0.06
# Two pages can share a line by chance or be versions of one text.
MIN_PAGES = 3
# Weight of a line's share over all sites, in pages.
PRIOR_PAGES = 60


def _line_keys(text: Column) -> Column:
    """Hashes of the lines of ``text``, in order; null for blank lines."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(
        F.length(F.translate(line, WHITE, "")) > 0, F.xxhash64(line)))


def boilerplate_lines(pages: DataFrame, site: str, text: str, max_share: float = MAX_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per site with the hashes of its boilerplate lines.

    The list of a site is bounded by its mean number of lines per page divided
    by ``max_share``, however many pages it has.
    """
    # Texts are compared by a 64-bit hash; a site's copies of one text collapse
    # before anything is shuffled by line.
    texts = (pages.select(F.col(f"`{site}`").alias("site"), F.col(f"`{text}`").alias("text"))
             .where("site IS NOT NULL AND text IS NOT NULL")
             .select("site", F.xxhash64("text").alias("page"),
                     F.array_compact(F.array_distinct(_line_keys(F.col("text")))).alias("keys"))
             .groupBy("site", "page").agg(F.any_value("keys").alias("keys")))
    # A null line stands for the page itself, so one aggregation also gives the totals.
    counts = (texts.select("site", F.explode(F.concat(F.array(F.lit(None).cast("bigint")), "keys"))
                           .alias("line")).groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages")))
    counts = stored(counts, "line_pages")
    totals = counts.where("line IS NULL").select("site", F.col("pages").alias("site_pages"))
    often = (counts.where((F.col("line").isNotNull()) & (F.col("pages") >= min_pages))
             .join(totals, "site").where(F.col("pages") > max_share * F.col("site_pages")))
    # Few pages say little about a site: chance lifts ordinary lines over the ratio.  The share over
    # all sites counts like so many more pages of this one.
    often = stored(often, "frequent_lines")
    everywhere = (counts.join(often.select("line").distinct(), "line", "left_semi")
                  .groupBy("line").agg(F.sum("pages").alias("all_with_line")))
    all_pages = totals.agg(F.coalesce(F.sum("site_pages"), F.lit(1)).alias("n")).first()["n"]
    expected = PRIOR_PAGES * F.col("all_with_line") / F.lit(all_pages)
    return (often.join(everywhere, "line").where(F.col("pages") + expected > max_share * (F.col("site_pages") + PRIOR_PAGES))
            .groupBy("site").agg(F.collect_list("line").alias("boilerplate")))


def drop_boilerplate(pages: DataFrame, site: str = "source", text: str = "text",
                     max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with the boilerplate lines of each site removed from ``text``.

    A line is dropped when more than ``max_share`` of the site's pages, and at
    least ``min_pages`` of them, contain it.  Rows, other columns and the order
    of the remaining lines stay; a page of boilerplate alone keeps an empty
    text.  Pages with a null site or text stay as they are.
    """
    # Fixed first, so that Spark knows its size: a small table is broadcast and
    # the pages stay where they are; beyond that, the pages of a large site can
    # be split over tasks.
    found = stored(boilerplate_lines(pages, site, text, max_share, min_pages), "boilerplate").select(
        F.col("site").alias("__site"), F.col("boilerplate").alias("__boilerplate"))
    lines = F.split(F.col(f"`{text}`"), "\n")
    left = F.array_join(F.filter(lines, lambda line: ~F.array_contains(
        F.col("__boilerplate"), F.xxhash64(line))), "\n")
    cleaned = F.when(F.col("__boilerplate").isNull(), F.col(f"`{text}`")).otherwise(left)
    return (pages.join(found, F.col(f"`{site}`") == F.col("__site"), "left")
            .select(*[cleaned.alias(c) if c == text else F.col(f"`{c}`") for c in pages.columns]))


def drop_site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table without the lines its sources repeat."""
    return drop_boilerplate(read_table(spark, data_dir, "documents"))
