"""WARC archives as a Spark data source, and archiving of web pages.

``spark.read.format("warc")`` plans one partition for each archive file and
reads a record's header first.  Conditions on header fields are pushed down,
and the payload of a record that they rule out, or of any record when the
option ``payloads`` is ``false``, is skipped by its length without being read
or decompressed (in a ``.warc.gz`` file, without being taken apart).  Paths may be on any file system that pyarrow knows.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

from weft.session import materialize

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_length long, payload binary")
_FIELDS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
           "payload_length": "X-Payload-Length"}
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\n\r\n"
_MANIFEST = "_files.json"
_BATCH_BYTES = 16 << 20


def _open(path: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(path)


def _record(row: dict, date: str) -> bytes:
    """One record; line breaks inside a field would end it, so they become blanks."""
    block = b"" if row["payload"] is None else _HTTP + gzip.compress(row["payload"], 6, mtime=0)
    lines = ["WARC/1.1", f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response"]
    lines += [f"{header}: {' '.join(str(row[field]).splitlines())}" for field, header in _FIELDS.items()
              if row[field] is not None]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}"])
    return head.encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Header fields by lower-case name."""
    found = {}
    for line in lines:
        if not line:
            raise ValueError("a record header has no end")
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _payload(block: bytes) -> bytes:
    """What an HTTP message carries, with chunks joined and compression undone."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = _headers(head.split(b"\r\n")[1:])
    if fields.get("transfer-encoding", "").lower() == "chunked":
        chunks, at = [], 0
        while size := int(body[at:(end := body.index(b"\r\n", at))].split(b";")[0], 16):
            chunks.append(body[end + 2:end + 2 + size])
            at = end + size + 4
        body = b"".join(chunks)
    encoding = fields.get("content-encoding", "identity").lower()
    if encoding in ("gzip", "x-gzip"):
        return gzip.decompress(body)
    if encoding == "deflate":
        return zlib.decompress(body)
    if encoding not in ("identity", ""):
        raise ValueError(f"payloads encoded as {encoding} can't be read")
    return body


@dataclass
class _Written(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one file under a name of its own; only committed files are listed for readers."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        fs, folder = _open(self.path)
        fs.create_dir(folder, recursive=True)
        name, date = f"{uuid.uuid4().hex}.warc", dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with fs.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(_record(row, date))
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        fs, folder = _open(self.path)
        fs.create_dir(folder, recursive=True)
        with fs.open_output_stream(f"{folder}/{_MANIFEST}", compression=None) as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())

    def abort(self, messages: list[_Written | None]) -> None:
        fs, folder = _open(self.path)
        for m in messages:
            if m:
                fs.delete_file(f"{folder}/{m.name}")


@dataclass
class _File(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads, self.wanted = path, payloads, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality and membership tests on header fields; leave the others to Spark."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in _FIELDS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted.append((f.attribute[0], values - {None}))
            else:
                yield f

    def partitions(self) -> list[_File]:
        """The files of a finished write, or every ``.warc`` and ``.warc.gz`` file of a folder written by another tool."""
        fs, folder = _open(self.path)
        if fs.get_file_info(f"{folder}/{_MANIFEST}").type == arrow_fs.FileType.File:
            with fs.open_input_stream(f"{folder}/{_MANIFEST}", compression=None) as f:
                names = json.loads(f.read())
        else:
            names = [i.base_name for i in fs.get_file_info(arrow_fs.FileSelector(folder)) if i.base_name.endswith((".warc", ".warc.gz"))]
        return [_File(f"{self.path.rstrip('/')}/{name}") for name in names]

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        fs, path = _open(partition.path)
        schema = pa.schema([(name, pa.string()) for name in list(_FIELDS)[:-1]]
                           + [("payload_length", pa.int64()), ("payload", pa.binary())])
        rows, held = [], 0
        with fs.open_input_file(path) as stored, io.BufferedReader(gzip.GzipFile(fileobj=stored) if path.endswith(".gz") else stored) as file:
            for row in self._records(file):
                rows.append(row)
                held += len(row["payload"] or b"") + 500
                if held > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, file: io.BufferedReader) -> Iterator[dict]:
        while version := file.readline():
            if not version.strip():
                continue        # what ends the record before
            if not version.startswith(b"WARC/"):
                raise ValueError(f"a record starts with {version[:40]!r}")
            fields = _headers(iter(file.readline, b"\r\n"))
            row = {name: fields.get(header.lower()) for name, header in _FIELDS.items()}
            row["payload_length"] = int(row["payload_length"]) if row["payload_length"] else None
            row["payload"], length = None, int(fields["content-length"])
            if not all(row[name] in values for name, values in self.wanted):
                file.seek(length, io.SEEK_CUR)
                continue
            if self.payloads and length:
                block = file.read(length)
                if len(block) < length:
                    raise ValueError(f"the record {row['record_id']} is cut off")
                row["payload"] = _payload(block) if fields.get("content-type", "").startswith("application/http") else block
                if row["payload_length"] is None:
                    row["payload_length"] = len(row["payload"])
            else:
                file.seek(length, io.SEEK_CUR)
            yield row


class WarcDataSource(DataSource):
    """Options: ``path``, and ``payloads`` (``false`` leaves the payload column null and unread)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session and let it take conditions."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(pages: DataFrame, folder: str, min_bytes: int = 100, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> None:
    """Write one record for each page into a new ``folder``; equal payloads are stored once.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest id holds the payload and the others are revisits of it.
    Null pages have an empty payload.  Rows that repeat that smallest id are
    responses too; rows without an id never stand for others.
    """
    register_warc(pages.sparkSession)
    payload = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("bytes", F.octet_length("payload"))
    shared = materialize(rows.filter(F.col("bytes") >= min_bytes).groupBy("digest")
                         .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
                         .select("digest", "first"), "shared-payloads")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    records = rows.join(shared, "digest", "left").select(
        F.concat(F.lit("<urn:page:"), F.col("id"), F.lit(">")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), F.col("digest")).alias("payload_digest"),
        F.col("bytes").cast("long").alias("payload_length"), F.when(~revisit, F.col("payload")).alias("payload"))
    records.write.format("warc").option("path", folder).mode("append").save()


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of an archive folder; see the module notes for what is skipped."""
    register_warc(spark)
    return spark.read.format("warc").option("path", folder).option("payloads", str(payloads).lower()).load()
