"""Content-addressed web archive: each payload is stored once, each record keeps its own headers.

An archive is a folder with two Parquet tables.  ``payloads`` holds every
distinct payload once under its SHA-256 digest, which is checked again
whenever the payload is read.  ``headers`` holds the exact header text of
every WARC record with the digest of its payload.  Joining the two gives the
original records back, those of revisits included, and
:func:`write_warc_files` turns them into ordinary WARC files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.session import scratch_path

from .tables import read_table, stored

# Shorter payloads are cheaper to repeat than to refer to.
MIN_REVISIT_BYTES = 1000
LINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_NAME = "urn:page:"
HEADER_END = LINE * 2


def _lines(*lines: Column) -> Column:
    """The lines that are not null, each with its end, and an empty one."""
    return F.concat(F.concat_ws(LINE, *lines), F.lit(HEADER_END))


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def _one_line(url: Column) -> Column:
    """``url`` with blanks and control characters in percent form, so that it stays one header value."""
    for code in [*range(0x21), 0x7F]:
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    return url


def _headers(signed: DataFrame, captured_at: dt.datetime) -> DataFrame:
    """``digest`` and the exact WARC and HTTP headers of each record."""
    revisit = F.col("refers_to").isNotNull()
    http = _lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                  _field("Content-Length", F.col("bytes").cast("string")))
    date = captured_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    name = lambda page: F.concat(F.lit(f"<{RECORD_NAME}"), page.cast("string"), F.lit(">"))
    block = F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("bytes"))
    warc = _lines(
        F.lit("WARC/1.1"), _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.coalesce(name(F.col("page_id")), F.lit(f"<{RECORD_NAME}unknown>"))),
        F.lit(f"WARC-Date: {date}"), _field("WARC-Target-URI", _one_line(F.col("url"))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")), _field("WARC-Refers-To", name(F.col("refers_to"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.lit("Content-Type: application/http; msgtype=response"), _field("Content-Length", block.cast("string")))
    return signed.withColumn("http", http).select("digest", warc.alias("warc_header"), F.col("http").alias("http_header"))


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                  captured_at: dt.datetime | None = None, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Store one WARC record for each row of ``pages`` in a new archive at ``path``.

    Of the records with one payload of at least ``min_revisit_bytes`` that of
    the largest ``page_id`` is the response and the others revisit it; rows that
    repeat its id are responses as well.  Shorter payloads have no revisits.  A
    null payload counts as empty, and a null url gives no address line.  Other
    columns are ignored.  An empty table gives an archive without records.
    """
    columns = [F.col(f"`{page_id}`").cast("bigint").alias("page_id"), F.col(f"`{url}`").alias("url"),
               F.coalesce(F.col(f"`{payload}`"), F.lit("")).alias("payload")]
    bodies = pages.select(*columns).select("*", F.sha2("payload", 256).alias("digest"))
    # Copies meet in their task first, so a page that was crawled a million times moves once for each task.
    bodies.groupBy("digest").agg(F.any_value("payload").alias("payload")).write.parquet(f"{path}/payloads")

    signed = stored(bodies.select("page_id", "url", "digest", F.octet_length("payload").cast("bigint").alias("bytes"),
                                  F.sha1("payload").alias("sha1")), "signed_pages")
    repeated = (signed.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("last_page"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    latest = stored(repeated.select("digest", "last_page"), "repeated_payloads")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("last_page")), F.col("last_page"))
    judged = signed.join(latest, "digest", "left").withColumn("refers_to", refers_to)
    _headers(judged, captured_at or dt.datetime.now(dt.timezone.utc)).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive with its whole payload.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, both headers,
    ``payload``, ``payload_bytes`` and ``payload_digest`` (SHA-1).  Reading fails
    if a payload no longer has the digest under which it is stored.
    """
    payload = F.col("payload")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), payload).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("string"))
    # Measured before the join: callers that don't ask for the payload never move it.
    payloads = spark.read.parquet(f"{path}/payloads").select(F.col("digest"), intact.alias("payload")).select(
        "digest", "payload", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"))
    value = lambda name, shape: F.nullif(F.regexp_extract("warc_header", f"\r\n{name}: {shape}\r\n", 1), F.lit(""))
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest").select(
        value("WARC-Record-ID", f"<{RECORD_NAME}(-?\\d+)>").cast("bigint").alias("page_id"),
        value("WARC-Target-URI", "([^\r]*)").alias("url"), value("WARC-Type", r"(\w+)").alias("record_type"),
        value("WARC-Refers-To", f"<{RECORD_NAME}(-?\\d+)>").cast("bigint").alias("refers_to"),
        "warc_header", "http_header", "payload", "payload_bytes", "payload_digest")


def write_warc_files(records: DataFrame, path: str, records_per_file: int = 50_000) -> None:
    """Write records of :func:`read_archive` as compressed WARC files; a revisit's payload is left out."""
    body = F.when(F.col("record_type") == "revisit", "").otherwise(F.col("payload"))
    (records.select(F.concat("warc_header", "http_header", body).alias("value")).write
     .option("lineSep", HEADER_END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and list its records as read back."""
    path = scratch_path(spark, "web_archive")
    write_archive(read_table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
