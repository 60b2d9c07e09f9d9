"""Reading and writing web archives (WARC 1.1) as a Spark data source.

``spark.dataSource.register(WarcSource)`` makes the format ``warc`` known. Payloads are stored with
gzip as their content encoding, so a reader finds record headers without decoding anything. Each
file has a list of places where reading can start beside it, from which partitions are planned.

Filters on ``record_type``, ``record_id``, ``refers_to`` and ``target_uri`` are pushed down: a record's
headers are parsed first, and the payload of an unwanted record is skipped.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

from transitlens.llm.work_tables import written
from transitlens.session import shared_work_dir

#: A partition to read starts about every so many bytes of a file.
SPLIT_BYTES = 32 << 20
BATCH_BYTES = 8 << 20

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
#: The header that holds each filterable column.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "refers_to": "WARC-Refers-To", "target_uri": "WARC-Target-URI"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Headers are single lines, so control characters of an address are escaped.
CONTROL = re.compile(r"[\x00-\x20\x7f]")


@dataclass
class Stretch(InputPartition):
    """Part of a file that begins and ends with a record; ``end`` is None for the rest of it."""

    path: str
    start: int
    end: int | None


@dataclass
class WrittenFile(WriterCommitMessage):
    """A finished file and the places where reading can start."""

    path: str | None
    starts: list[int]


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class WarcSource(DataSource):
    """Format ``warc``; ``path`` is a folder in any file system that PyArrow reaches."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder or append")
        return WarcWriter(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))


class WarcWriter(DataSourceArrowWriter):
    """Writes one file for each task; a reader sees it once the whole write has succeeded.

    Rows need ``record_id``, ``record_type``, ``target_uri``, ``refers_to`` and ``payload``. A revisit
    is written without its payload but with its digest and length. Null payloads count as empty.
    """

    def __init__(self, folder: str, date: str):
        self.folder, self.date = folder, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, folder = fs.FileSystem.from_uri(self.folder)
        store.create_dir(folder)
        path, starts, at = f"{folder}/{uuid4().hex}.warc", [], 0
        with store.open_output_stream(path) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    if not starts or at - starts[-1] >= SPLIT_BYTES:
                        starts.append(at)
                    record = self.record(**{k: row.get(k) for k in (*HEADERS, "payload")})
                    out.write(record)
                    at += len(record)
        return WrittenFile(path, starts)

    def record(self, record_type: str, record_id: str, refers_to: str | None, target_uri: str | None, payload: bytes | None) -> bytes:
        payload = bytes(payload or b"")
        body = b"" if record_type == "revisit" else gzip.compress(payload, 1, mtime=0)
        http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\nContent-Length: %d\r\n\r\n" % len(body))
        head = {"WARC-Type": record_type, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": self.date,
                "WARC-Target-URI": target_uri and CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", target_uri),
                "WARC-Refers-To": refers_to and f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE if record_type == "revisit" else None,
                "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "X-Payload-Length": len(payload),
                "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(body)}
        lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
        return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http + body + b"\r\n\r\n"

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.folder)
        store.create_dir(folder)
        files = {m.path.rsplit("/", 1)[1]: m.starts for m in messages if m}
        with store.open_output_stream(f"{folder}/{uuid4().hex}.files.json") as out:
            out.write(json.dumps(files).encode())

    def abort(self, messages: list[WrittenFile | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.folder)
        for m in messages:
            if m:
                store.delete_file(m.path)


class WarcReader(DataSourceReader):
    """Reads the files that finished writes have listed, or all ``.warc`` files where there is no list."""

    def __init__(self, folder: str):
        self.folder = folder
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is not None and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                name = HEADERS[f.attribute[0]]
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[Stretch]:
        store, folder = fs.FileSystem.from_uri(self.folder)
        found = [f.path for f in store.get_file_info(fs.FileSelector(folder)) if f.type == fs.FileType.File]
        listed: dict[str, list[int]] = {}
        for path in found:
            if path.endswith(".files.json"):
                with store.open_input_stream(path) as lines:
                    listed |= json.loads(lines.read())
        if not any(path.endswith(".files.json") for path in found):
            listed = {path.rsplit("/", 1)[1]: [0] for path in found if path.endswith(".warc")}
        return [Stretch(f"{folder}/{name}", a, b) for name, starts in sorted(listed.items())
                for a, b in zip(starts, [*starts[1:], None])] or [Stretch("", 0, 0)]

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.folder)
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        rows, held = [], 0
        with store.open_input_file(partition.path) as raw:
            for row in self.records(raw, partition.start, raw.size() if partition.end is None else partition.end):
                rows.append(row)
                held += len(row[-1] or b"")
                if held >= BATCH_BYTES or len(rows) >= 10000:
                    yield _batch(names, rows)
                    rows, held = [], 0
        if rows:
            yield _batch(names, rows)

    def records(self, raw, at: int, end: int) -> Iterator[tuple]:
        """The wanted records between two places; of the others only the headers are looked at."""
        while at < end:
            head = _head(raw, at)
            length = int(head["Content-Length"])
            body_at = at + head[""]
            at = body_at + length + 4
            if any(_bare(head.get(name)) not in values for name, values in self.wanted.items()):
                continue
            revisit = head["WARC-Type"] == "revisit"
            raw.seek(body_at)
            http, _, payload = (b"", b"", b"") if revisit else raw.read(length).partition(b"\r\n\r\n")
            if re.search(rb"(?im)^content-encoding:\s*gzip\s*$", http):
                payload = gzip.decompress(payload)
            digest = head.get("WARC-Payload-Digest")
            size = int(head["X-Payload-Length"]) if revisit and "X-Payload-Length" in head else None if revisit else len(payload)
            yield (_bare(head["WARC-Record-ID"]), head["WARC-Type"], _bare(head.get("WARC-Target-URI")), _bare(head.get("WARC-Refers-To")),
                   digest and digest.removeprefix("sha1:"), size, None if revisit else payload)


def _bare(value: str | None) -> str | None:
    return value[1:-1] if value and value[0] == "<" else value


def _head(raw, at: int) -> dict:
    """The record's headers; under "" how many bytes they take."""
    raw.seek(at)
    text = b""
    while b"\r\n\r\n" not in text:
        more = raw.read(1024)
        if not more:
            raise ValueError(f"a record that starts at byte {at} has no end of its headers")
        text += more
    text = text[:text.index(b"\r\n\r\n") + 4]
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:] if line) | {"": len(text)}


def _batch(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.binary() if n == "payload" else pa.int64() if n == "payload_bytes" else pa.string() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html).

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the smallest id is a
    response and the others are revisits of it. A null html is an empty payload. Rows without an id
    are responses of their own, and so are rows that repeat the id of a response.
    """
    pages.sparkSession.dataSource.register(WarcSource)
    rows = pages.select("page_id", F.col("url").alias("target_uri"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    long_enough = F.octet_length("payload") >= least_bytes
    copied = written(rows.where(long_enough & F.col("page_id").isNotNull()).groupBy("digest")
                     .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last"), "copied-payloads")
    refers = long_enough & (F.col("page_id") > F.col("first"))
    urn = "urn:page:%s"
    (rows.join(copied, "digest", "left")
     .select(F.format_string(urn, F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
             F.when(refers, "revisit").otherwise("response").alias("record_type"), "target_uri",
             F.when(refers, F.format_string(urn, F.col("first").cast("string"))).alias("refers_to"), "payload")
     .write.format("warc").mode("append").save(folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a folder. Turns on filter pushdown for Python data sources in the session."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").load(folder)


def new_archive_folder(spark: SparkSession) -> str:
    """A folder for archives that no other run uses, where all executors can write."""
    return f"{shared_work_dir(spark)}/archives-{uuid4().hex}"
