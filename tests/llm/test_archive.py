"""The web archive against the pages it was made of, as tables and as WARC files."""

from __future__ import annotations

import glob
import gzip
import hashlib

import pytest

from snapflow.llm import archive

SCHEMA = "page_id bigint, html string, url string, digest string, bytes string"

LONG = "<p>é日本</p>\r\n\r\nWARC/1.1\r\n" * 60
PAGES = [(1, LONG, "http://a.org/"), (2, LONG, "http://a.org/?b c\r\nX: y "), (7, LONG, None), (3, None, "http://b.org"), (4, "", "x"),
         (5, "short", "x"), (6, "short", "x"), (8, "x" * 1000, "x"), (9, "x" * 1000, "x"), (10, "x" * 999, "x"),
         (11, "x" * 999, "x"), (-12, "z" * 400_000, "x"), (13, "once" * 400, "x")]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive") / "web")
    pages = spark.createDataFrame([(i, html, url, "other", "other") for i, html, url in PAGES], SCHEMA)
    archive.write_archive(pages.repartition(4), path)
    return path


def test_records_read_back(spark, stored):
    found = {r["page_id"]: r for r in archive.read_archive(spark, stored).collect()}
    assert len(found) == len(PAGES)
    for page_id, html, url in PAGES:
        body = (html or "").encode()
        last = max(i for i, other, _ in PAGES if (other or "") == (html or ""))
        revisit = len(body) >= 1000 and last != page_id
        row = found[page_id]
        assert (row["payload"], row["payload_bytes"], row["payload_digest"]) == (html or "", len(body), hashlib.sha1(body).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", last) if revisit else ("response", None))
        assert row["url"] == (url and url.replace(" ", "%20").replace("\r\n", "%0D%0A"))


def test_a_payload_is_stored_once(spark, stored):
    assert spark.read.parquet(f"{stored}/payloads").count() == len({html or "" for _, html, _ in PAGES})


def test_warc_files_hold_the_records(spark, stored, tmp_path):
    archive.write_warc_files(archive.read_archive(spark, stored), f"{tmp_path}/warc", records_per_file=3)
    types, bodies = [], []
    for name in glob.glob(f"{tmp_path}/warc/*.gz"):
        data = gzip.open(name).read()
        while data:
            head, rest = data.split(b"\r\n\r\n", 1)
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
            assert head.startswith(b"WARC/1.1\r\n")
            block, data = rest[:int(fields[b"Content-Length"])], rest[int(fields[b"Content-Length"]):]
            assert data.startswith(b"\r\n\r\n")
            data = data[4:]
            types.append(fields[b"WARC-Type"])
            http, body = block.split(b"\r\n\r\n", 1)
            if fields[b"WARC-Type"] == b"response":
                assert hashlib.sha1(body).hexdigest().encode() == fields[b"WARC-Payload-Digest"].removeprefix(b"sha1:")
                bodies.append(body.decode())
            else:
                assert body == b"" and b"WARC-Refers-To" in fields
    assert (types.count(b"response"), types.count(b"revisit")) == (10, 3)
    assert sorted(set(bodies)) == sorted({html or "" for _, html, _ in PAGES})


def test_damaged_payloads_are_refused(spark, stored, tmp_path):
    for part in ("headers", "payloads"):
        table = spark.read.parquet(f"{stored}/{part}")
        if part == "payloads":
            table = table.selectExpr("digest", "concat(payload, '!') AS payload")
        table.write.parquet(f"{tmp_path}/{part}")
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_archive(spark, str(tmp_path)).collect()


def test_repeated_rows_missing_ids_and_empty_tables(spark, tmp_path):
    rows = [(1, LONG, "x", None, None)] * 3 + [(None, LONG, None, None, None)] * 2 + [(None, "y" * 2000, None, None, None)] * 2
    archive.write_archive(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/a")
    found = sorted((str(r["page_id"]), r["record_type"], str(r["refers_to"])) for r in archive.read_archive(spark, f"{tmp_path}/a").collect())
    assert found == sorted([("1", "response", "None")] * 3 + [("None", "revisit", "1")] * 2 + [("None", "response", "None")] * 2)
    archive.write_archive(spark.createDataFrame([], SCHEMA), f"{tmp_path}/b")
    assert archive.read_archive(spark, f"{tmp_path}/b").count() == 0
