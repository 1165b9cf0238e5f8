"""Web archives (WARC 1.1) as a Spark data source, and archiving pages without repeated payloads.

Reading plans a partition for each stretch of a file that starts at a record.
Predicates on the record type and other headers are pushed down: the headers of
a record are parsed first, and the payload of an unwanted one is skipped, not read.
Archives from elsewhere, also compressed ones, are read whole, a file by each task.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage)

from clicklens.llm.bit_filter import row_key, without_rows
from clicklens.llm.tables import stored
from clicklens.session import new_run_dir

#: Columns and the headers that hold them; the payload follows the headers.
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_length": "X-Payload-Length"}
SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_length long, payload binary")
ARROW = pa.schema([(c, pa.string()) for c in list(HEADERS)[:-1]] + [("payload_length", pa.int64()),
                                                                     ("payload", pa.binary())])
#: What a revisit record says about the payload that it leaves out.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes after which a file gets a new stretch, and those of a batch.
STRETCH, BATCH = 64 << 20, 8 << 20
#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_REVISITED = 100


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path.replace("s3a://", "s3://", 1)))
    return fs.LocalFileSystem(), path


@dataclass
class Written(WriterCommitMessage):
    """A finished file and the offsets at which its stretches start, with its length at the end."""

    file: str
    starts: list


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one file. The manifest, written last, names those that count."""

    def __init__(self, path: str):
        self.path, self.date = path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = open_folder(self.path)
        system.create_dir(folder, recursive=True)
        name, at, starts = f"part-{uuid.uuid4().hex}.warc", 0, [0]
        with system.open_output_stream(f"{folder}/{name}", buffer_size=1 << 20) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    if at - starts[-1] >= STRETCH:
                        starts.append(at)
                    record = write_record(row, self.date)
                    out.write(record)
                    at += len(record)
        return Written(name, [*starts, at])

    def commit(self, messages) -> None:
        system, folder = open_folder(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/_files-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps({m.file: m.starts for m in messages if m}).encode())

    def abort(self, messages) -> None:
        """Nothing to do: without a manifest, files do not count."""


def write_record(row: dict, date: str) -> bytes:
    """A record's bytes. Line ends in a header value become spaces; a null one is left out."""
    payload = row["payload"]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + (payload or b"")
    profile = [f"WARC-Profile: {SAME_PAYLOAD}"] if row["record_type"] == "revisit" else []
    head = ["WARC/1.1", f"WARC-Date: {date}", *profile, *(f"{h}: {re.sub('[\r\n]+', ' ', str(row[c]))}" for c, h in HEADERS.items()
                          if row[c] is not None),
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


@dataclass
class Stretch(InputPartition):
    """Part of a file, from one record's start to another's; no end: to the end of the file."""

    file: str
    start: int
    end: int | None


class WarcReader(DataSourceReader):
    """Option ``payload=false`` leaves all payloads unread."""

    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload, self.wanted = path, with_payload, []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in list(HEADERS)[:-1]:
                self.wanted.append((f.attribute[0], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self):
        system, folder = open_folder(self.path)
        if system.get_file_info(folder).is_file:
            return [Stretch(folder, 0, None)]
        found = system.get_file_info(fs.FileSelector(folder))
        manifests = [f.path for f in found if f.base_name.startswith("_files-")]
        if not manifests:  # archives from elsewhere
            return [Stretch(f.path, 0, None) for f in found
                    if f.base_name.endswith((".warc", ".warc.gz"))] or [Stretch("", 0, 0)]
        out = []
        for manifest in manifests:
            for name, starts in json.loads(system.open_input_stream(manifest).read()).items():
                out += [Stretch(f"{folder}/{name}", a, b) for a, b in zip(starts, starts[1:])]
        return out or [Stretch("", 0, 0)]

    def read(self, partition: Stretch):
        if partition.file:
            system, _ = open_folder(self.path)
            with io.BufferedReader(system.open_input_file(partition.file), 1 << 20) as file:
                data = gzip.GzipFile(fileobj=file) if partition.file.endswith(".gz") else file
                data.seek(partition.start)
                rows, size = [], 0
                for row in self.records(data, partition.end):
                    rows.append(row)
                    size += len(row["payload"] or b"") + 500
                    if size >= BATCH:
                        yield pa.RecordBatch.from_pylist(rows, ARROW)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, ARROW)

    def records(self, data: io.BufferedIOBase, end: int | None) -> Iterator[dict]:
        """The wanted records up to ``end``."""
        while end is None or data.tell() < end:
            if not (line := data.readline()):
                return
            if not line.startswith(b"WARC/"):
                continue  # the empty lines between records
            head, name = {}, ""
            while (line := data.readline()).strip():
                text = line.decode("utf-8", "replace")
                if text[0] in " \t":  # goes on with the header before
                    head[name] = f"{head.get(name, '')} {text.strip()}"
                    continue
                name, _, value = text.partition(":")
                name = name.strip().lower()
                head[name] = value.strip()
            length = int(head["content-length"])
            row = {c: head.get(h.lower()) for c, h in HEADERS.items()}
            if any(row[c] not in values for c, values in self.wanted):
                data.seek(length, io.SEEK_CUR)
                continue
            row["payload_length"] = int(row["payload_length"]) if row["payload_length"] else None
            row["payload"] = None
            if self.with_payload and row["record_type"] != "revisit":
                block = data.read(length)
                row["payload"] = (block.partition(b"\r\n\r\n")[2]
                                  if head.get("content-type", "").startswith("application/http") else block)
            else:
                data.seek(length, io.SEEK_CUR)
            yield row


class WarcDataSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")`` with the columns of ``SCHEMA``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; use mode('append')")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to the session, with predicates pushed down."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(pages: DataFrame, path: str) -> None:
    """Write one record for each row of ``pages``, its payload the whole ``html`` (null: empty).

    Of equal payloads of at least ``LEAST_REVISITED`` bytes, only that of the smallest
    ``page_id`` is stored; other pages get a ``revisit`` record that refers to it.
    Rows that repeat this ``page_id``, or have none, are stored in full.
    """
    register(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    about = stored(pages.select("page_id", "url", row_key("page_id", "html").alias("row"), F.octet_length(html).cast("long").alias("payload_length"),
                                F.sha2(html, 256).alias("digest")), "page-digests")
    first = stored(about.where(F.col("payload_length") >= LEAST_REVISITED).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "page-firsts")
    again = stored(about.join(first, "digest").where("page_id <> first"), "page-revisits")

    def records(rows: DataFrame, kind: str, refers_to, digest, payload) -> DataFrame:
        name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
        return rows.select(name.alias("record_id"), F.lit(kind).alias("record_type"), F.col("url").alias("target_uri"),
                           refers_to.cast("string").alias("refers_to"),
                           F.concat(F.lit("sha256:"), digest).alias("payload_digest"),
                           "payload_length", payload.cast("binary").alias("payload"))

    referring = again.select("page_id", "row", F.lit(False).alias("stays")).distinct()
    full = (without_rows(pages.select("page_id", "url", "html"), referring, "page_id", "html")
            .withColumn("payload_length", F.octet_length(html).cast("long")))
    (records(full, "response", F.lit(None), F.sha2(html, 256), html)
     .unionByName(records(again, "revisit", F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">")),
                          F.col("digest"), F.lit(None)))
     .write.format("warc").mode("append").save(path))


def archive_digest(pages: DataFrame) -> DataFrame:
    """Archive ``pages``, read the archives back, and describe every record."""
    spark = pages.sparkSession
    path = new_run_dir(spark, "warc")
    archive_pages(pages, path)
    page = "try_cast(regexp_extract({}, '^<urn:page:(.*)>$', 1) as bigint)"
    stored_here = F.col("record_type") == "response"
    return spark.read.format("warc").load(path).select(
        F.expr(page.format("record_id")).alias("page_id"),
        F.when(stored_here, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long")
        .alias("payload_bytes"),
        F.when(stored_here, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1))
        .alias("payload_digest"),
        "record_type", F.expr(page.format("refers_to")).alias("refers_to"))
