"""Web archives: standard records, archives from elsewhere, and predicates that are pushed down. All pages are made up."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest
from pyspark.sql.datasource import EqualTo

from clicklens.llm import warc

PAGES = [(k, f"http://site/{k}", html, "extra") for k, html in enumerate(
    ["<p>one</p>" * 30, "<p>one</p>" * 30, "short", "short", None, "", "<p>zwei ä</p>" * 50, "<p>one</p>" * 30])]


@pytest.fixture
def archive(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, payload string")
    warc.archive_pages(pages, str(tmp_path / "archive"))
    return tmp_path / "archive"


def foreign(k: int, kind: str, body: str) -> bytes:
    """A record as other tools write it: no space after colons, a header of two lines, no HTTP headers."""
    data = body.encode()
    return (f"WARC/1.0\r\nWARC-Type:{kind}\r\nwarc-record-id:<urn:x:{k}>\r\nWARC-Target-URI: http://site/\r\n"
            f" {k}\r\nContent-Type:text/plain\r\nContent-Length:{len(data)}\r\n\r\n").encode() + data + b"\r\n\r\n"


def test_digest_equals_a_plain_computation(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, payload string")
    wanted, first = set(), {}
    for k, _, html, _ in PAGES:
        data = (html or "").encode()
        of = first.setdefault(data, k) if len(data) >= 100 else k
        wanted.add((k, len(data), hashlib.sha256(data).hexdigest(), "response" if of == k else "revisit", None if of == k else of))
    found = warc.archive_digest(pages).collect()
    assert len(found) == len(PAGES) and set(map(tuple, found)) == wanted
    assert warc.archive_digest(pages.limit(0)).collect() == []


def test_records_have_the_headers_that_the_standard_demands(archive):
    data = b"".join(f.read_bytes() for f in archive.glob("*.warc"))
    records = data.split(b"WARC/1.1\r\n")[1:]
    assert len(records) == len(PAGES)
    for record in records:
        head = record.partition(b"\r\n\r\n")[0]
        assert all(h in head for h in (b"WARC-Record-ID: <", b"WARC-Date: 2", b"WARC-Type: ", b"Content-Length: "))
        assert (b"WARC-Profile: " in head) == (b"WARC-Type: revisit" in head)


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
def test_archives_from_elsewhere(spark, tmp_path, name):
    records = [foreign(k, "resource" if k % 2 else "metadata", f"body {k}\r\n\r\nä") for k in range(6)]
    (tmp_path / name).write_bytes(b"".join(gzip.compress(r) if name.endswith("gz") else r for r in records))
    warc.register(spark)
    for path in (tmp_path, tmp_path / name):
        rows = spark.read.format("warc").load(str(path)).where("record_type = 'resource'").collect()
        assert sorted((r.record_id, r.target_uri, bytes(r.payload).decode()) for r in rows) == [
            (f"<urn:x:{k}>", f"http://site/ {k}", f"body {k}\r\n\r\nä") for k in (1, 3, 5)]


def test_payloads_of_unwanted_records_are_not_read():
    class Source(io.BytesIO):
        read_bytes = 0

        def read(self, size=-1):
            self.read_bytes += size
            return super().read(size)

    reader = warc.WarcReader("", True)
    assert list(reader.pushFilters([EqualTo(("record_type",), "resource"), EqualTo(("payload_length",), 1)])) == [
        EqualTo(("payload_length",), 1)]
    data = Source(foreign(0, "response", "x" * 100_000) + foreign(1, "resource", "wanted"))
    assert [r["payload"] for r in reader.records(data, None)] == [b"wanted"]
    assert data.read_bytes == len("wanted")
