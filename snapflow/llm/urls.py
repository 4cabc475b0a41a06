"""URL filtering by host and path rules that also reach redirects and canonical links.

Addresses that redirect to each other, name each other as canonical or differ
only in how they are written are one page under several names.  They form connected components, and a block of one
address blocks the others too, except those that a rule allows by itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.operators.components import connected_components

from .tables import read_table, stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""

# Characters that addresses in HTML may spell as references.
ENTITIES = {"'": r"&apos;|&#0*39;|&#[xX]0*27;", '"': r"&quot;|&#0*34;|&#[xX]0*22;", "/": r"&#0*47;|&#[xX]0*2[fF];",
            "&": r"&amp;|&#0*38;|&#[xX]0*26;"}

# Parameters that tell where a visitor came from and do not change the page.
TRACKING = r"^(?:utm_\w+|gclid|dclid|fbclid|msclkid|yclid|mc_cid|mc_eid)(?:=|$)"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


# Policy of the crawl: English pages of example.com only from its main site, no Spanish or French ones under .net.
CRAWL_RULES = (Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
               Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def url_host(url: Column) -> Column:
    """Host of ``url`` with A-Z in lower case; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, CAPITALS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of ``url``; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _longest_rule(host: Column, path: Column, rules: Sequence[Rule], shown) -> Column:
    """What ``shown`` gives for the longest rule that fits; null if none does."""
    fitting = [F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path), shown(rule))
               for rule in sorted(rules, key=lambda rule: -len(str(rule)))]
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _decoded(text: Column) -> Column:
    """``text`` with the character references that occur in addresses replaced."""
    for char, names in ENTITIES.items():
        text = F.regexp_replace(text, names, char)
    return text


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps carried out."""
    parts = F.split(path, "/", -1)
    last = F.when(F.element_at(parts, -1).isin(".", ".."), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    walked = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(part == ".", done).when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(part))))
    return F.array_join(F.concat(walked, last), "/")


def resolved(base: Column, link: Column) -> Column:
    """The address that ``link`` means on the page at ``base``, as a browser finds it."""
    site, path = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0), url_path(base)
    own = F.regexp_extract(link, r"(?s)^[^?#]*", 0)
    rest = F.substr(link, F.length(own) + 1)
    folder = F.when(path.contains("/"), F.regexp_replace(path, r"[^/]*$", "")).otherwise("/")
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when(link.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), link))
            .when(own.startswith("/"), F.concat(site, _without_dots(own), rest))
            .when(own != "", F.concat(site, _without_dots(F.concat(folder, own)), rest))
            .when(link.startswith("?"), F.concat(site, path, link)).otherwise(base))


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``a`` and ``b``: each page's address and the one its canonical link or refresh names."""
    own = F.col(f"`{url}`")
    named = pages.select(own.alias("a"), F.explode(F.array(*[
        F.regexp_extract(F.col(f"`{html}`"), shape, 1) for shape in (CANONICAL, REFRESH)])).alias("b")).where("b <> ''")
    return named.where(F.col("a").contains("://")).select("a", resolved(F.col("a"), _decoded(F.col("b"))).alias("b"))


def without_fragment(url: Column) -> Column:
    """The address that a server sees: what follows ``#`` never reaches it."""
    return F.regexp_replace(url, r"(?s)#.*$", "")


def _plain_address(url: Column) -> Column:
    """``url`` without scheme, ``www.`` or ``m.``, closing slash, tracking parameters and fragment."""
    host = F.regexp_replace(url_host(url), r"^(?:www|m)\.(?=[^.]+\.)", "")
    path = F.regexp_replace(url_path(url), r"/$", "")
    query = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_join(F.filter(query, lambda part: ~part.rlike(TRACKING)), "&")
    return F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def variant_links(addresses: DataFrame, url: str = "url") -> DataFrame:
    """``a`` and ``b``: each web address that is written in several ways, and the first of these."""
    web = (addresses.select(without_fragment(F.col(f"`{url}`")).alias("a")).where(F.col("a").rlike("(?i)^https?://"))
           .withColumn("plain", _plain_address(F.col("a"))))
    several = web.groupBy("plain").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b <> last")
    return web.join(several, "plain").where("a <> b").select("a", "b")


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule] = CRAWL_RULES, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each address.

    The longest fitting rule decides.  An address without a rule is blocked if
    any address that it reaches over ``links`` (``a``, ``b``; either
    direction) is blocked by a rule, else allowed.  Null and malformed
    addresses fit no rule and are allowed.  Columns of these names are
    replaced; repeated rows stay.
    """
    ends = links.select(*[without_fragment(F.col(end)).alias(end) for end in "ab"])
    groups = connected_components(ends)
    node_verdict = _longest_rule(url_host(F.col("node")), url_path(F.col("node")), rules, lambda r: F.lit(r.verdict))
    blocked = groups.where(node_verdict == "block").select("component").distinct()
    aliases = groups.join(blocked, "component", "left_semi").select(F.col("node").alias("__alias"))
    own = F.col(f"`{url}`")
    host, path = url_host(own), url_path(own)
    new = {"host": host, "path": path, "rule": _longest_rule(host, path, rules, lambda r: F.lit(str(r)))}
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (*new, "verdict")]
    decided = _longest_rule(host, path, rules, lambda r: F.lit(r.verdict))
    return pages.join(aliases, without_fragment(own) == F.col("__alias"), "left").select(
        *kept, *[value.alias(name) for name, value in new.items()],
        F.coalesce(decided, F.when(F.col("__alias").isNotNull(), "block"), F.lit("allow")).alias("verdict"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the whole ``pages`` table over its declared links and the variants of each address."""
    pages = read_table(spark, data_dir, "pages")
    declared = stored(declared_links(pages), "declared_links")
    variants = variant_links(pages.select("url").union(declared.select("b")))
    return judge_urls(pages.select("page_id", "url"), declared.union(variants))
