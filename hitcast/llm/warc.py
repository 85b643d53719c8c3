"""Web archives (WARC) as a Spark data source.

``spark.read.format("warc")`` deals archive files out over tasks and reads each
record's headers first. Filters on the record type and other headers are applied
there, and a record that is filtered out, or whose payload the schema doesn't
ask for, is stepped over: every record is a gzip member of its own, and archives
written here name its length in the member's header (the ``sl`` field that the
WARC standard suggests). Archives without that field are read too, by inflating
the rest. ``df.write.format("warc")`` writes one file per task; a file counts
once the job has committed it, so lost and repeated tasks leave no records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    IsNotNull, StringStartsWith, WriterCommitMessage)

from hitcast.llm.groups import broadcast_if_small, cut_lineage
from hitcast.session import run_dir, table_path

SCHEMA = ("record_id string, record_type string, date string, target_uri string, refers_to string, payload_digest string, "
          "payload_length long, payload binary")
#: Column and the WARC header that holds it; all but these two are worked out from the HTTP headers and the body.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "date": "warc-date", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
MANIFEST = "_committed.json"
#: Compressed bytes read by one task, in whole files.
PARTITION_BYTES = 64 << 20
BATCH_RECORDS, BATCH_BYTES = 1000, 32 << 20
_READ = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; ``file:/x`` is written ``file:///x``."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", path))


# records


def pack_member(record: bytes) -> bytes:
    """One gzip member whose header names its compressed and plain length."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    total = 10 + 2 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, total & 0xFFFFFFFF, len(record) & 0xFFFFFFFF)
    if total > 0xFFFFFFFF:
        extra = b"--" + extra[2:]  # too long to be named
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def build_record(row: dict) -> bytes:
    """The record of a row: a response with its body, or a revisit with HTTP headers only."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {"WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": row["date"],
               "WARC-Target-URI": row["target_uri"], "WARC-Refers-To": row["refers_to"],
               "WARC-Profile": _PROFILE if revisit else None, "WARC-Payload-Digest": f"sha1:{digest}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    # control characters and blanks can't stand in a header
    lines = [f"{k}: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", v) if k.endswith("URI") else f"{k}: {v}"
             for k, v in headers.items() if v is not None]
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


class Member:
    """A gzip member being read: plain bytes on demand, and the place of the next member."""

    def __init__(self, file, start: int):
        self.file, self.start = file, start
        file.seek(start)
        head = file.read(12)
        if head[:3] != b"\x1f\x8b\x08":
            raise ValueError(f"no gzip member at byte {start}")
        self.length = None
        skip = 10
        if head[3] & 4:
            size = struct.unpack("<H", head[10:12])[0]
            extra = file.read(size)
            skip += 2 + size
            while len(extra) >= 4:
                n = struct.unpack("<H", extra[2:4])[0]
                if extra[:2] == b"sl" and n == 8:
                    self.length = struct.unpack("<I", extra[4:8])[0]
                extra = extra[4 + n:]
        named = bool(head[3] & 8) + bool(head[3] & 16)  # file name and comment end in a zero byte
        file.seek(start + skip)
        while named:
            named -= file.read(1) == b"\0"
            skip += 1
        skip += 2 * bool(head[3] & 2)
        file.seek(start + skip)
        self.inflater, self.plain, self.at = zlib.decompressobj(-15), b"", start + skip

    def more(self, most: int = 0) -> bool:
        """Inflate some more, ``most`` bytes at most (0: no limit); False at the end of the member."""
        if self.inflater.eof:
            return False
        data = self.inflater.unconsumed_tail
        if not data:
            data = self.file.read(_READ)
            self.at += len(data)
            if not data:
                raise ValueError(f"the gzip member at byte {self.start} is cut off")
        self.plain += self.inflater.decompress(data, most)
        return True

    def until(self, mark: bytes, start: int = 0) -> int:
        """Where ``mark`` ends in the plain bytes."""
        while (found := self.plain.find(mark, start)) < 0:
            if not self.more(4096):
                raise ValueError(f"the record at byte {self.start} has no end of headers")
        return found + len(mark)

    def rest(self) -> bytes:
        parts = [self.plain]
        self.plain = b""
        while self.more():
            parts.append(self.plain)
            self.plain = b""
        return b"".join(parts)

    def next(self) -> int:
        if self.length is not None:
            return self.start + self.length
        while self.more():
            self.plain = b""
        return self.at - len(self.inflater.unused_data) + 8


def _fields(block: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def records(file, size: int, columns: list[str], wanted) -> Iterator[dict]:
    """Rows of one archive with ``columns``; ``wanted`` judges a record by its header columns."""
    start = 0
    while start < size:
        member = Member(file, start)
        end = member.until(b"\r\n\r\n")
        headers = _fields(member.plain[:end])
        row = {column: headers.get(name) for column, name in HEADERS.items()}
        if wanted(row):
            if "payload" in columns or "payload_length" in columns:
                length, body = int(headers.get("content-length", 0)), end
                row["payload_length"] = length
                if headers.get("content-type", "").startswith("application/http"):
                    body = member.until(b"\r\n\r\n", end)
                    stated = _fields(member.plain[end:body]).get("content-length")
                    row["payload_length"] = int(stated) if stated is not None else length - (body - end)
                if "payload" in columns:
                    row["payload"] = None if row["record_type"] == "revisit" else member.rest()[body:end + length]
            yield row
        start = member.next()


# the data source


@dataclass
class Files(InputPartition):
    """Archives that one task reads."""

    paths: list[tuple[str, int]]


@dataclass
class Written(WriterCommitMessage):
    """The archive that one task wrote, if it had rows."""

    name: str | None
    size: int = 0


class WarcReader(DataSourceReader):
    """Reads archives under ``path``: those a writer has committed, or all ``*.warc.gz`` where there is no manifest."""

    def __init__(self, path: str, columns: list[str], schema: pa.Schema):
        self.path, self.columns, self.schema, self.tests = path, columns, schema, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = getattr(f, "attribute", (None,))[0]
            if column in HEADERS and isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)):
                self.tests.append((column, type(f).__name__, getattr(f, "value", None)))
            else:
                yield f

    def wanted(self, row: dict) -> bool:
        """Whether the headers pass every pushed filter."""
        for column, kind, value in self.tests:
            own = row[column]
            if own is None or not {"EqualTo": lambda: own == value, "In": lambda: own in value, "IsNotNull": lambda: True,
                                   "StringStartsWith": lambda: own.startswith(value)}[kind]():
                return False
        return True

    def partitions(self) -> list[Files]:
        files, top = _open(self.path)
        if files.get_file_info(top).type == fs.FileType.File:
            found = [(top, files.get_file_info(top).size)]
        elif files.get_file_info(f"{top}/{MANIFEST}").type == fs.FileType.File:
            with files.open_input_stream(f"{top}/{MANIFEST}") as f:
                found = [(f"{top}/{name}", size) for name, size in json.loads(f.read())]
        else:
            found = [(x.path, x.size) for x in files.get_file_info(fs.FileSelector(top)) if x.path.endswith(".warc.gz")]
        out, size = [], PARTITION_BYTES
        for path, own in sorted(found):
            if size + own > PARTITION_BYTES:
                out.append(Files([]))
                size = 0
            out[-1].paths.append((path, own))
            size += own
        return out or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        files, _ = _open(self.path)
        waiting, held = [], 0
        for path, size in partition.paths:
            with files.open_input_file(path) as file:
                for row in records(file, size, self.columns, self.wanted):
                    waiting.append(row)
                    held += len(row.get("payload") or b"")
                    if len(waiting) >= BATCH_RECORDS or held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(waiting, self.schema)
                        waiting, held = [], 0
        if waiting:
            yield pa.RecordBatch.from_pylist(waiting, self.schema)


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive per task under ``path`` and lists those that count in a manifest."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, top = _open(self.path)
        name, size, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None:
                    files.create_dir(top)
                    out = files.open_output_stream(f"{top}/{name}", compression=None)
                member = pack_member(build_record(batch.slice(i, 1).to_pylist()[0]))
                out.write(member)
                size += len(member)
        if out is None:
            return Written(None)
        out.close()
        return Written(name, size)

    def commit(self, messages: list[Written | None]) -> None:
        files, top = _open(self.path)
        files.create_dir(top)
        with files.open_output_stream(f"{top}/{MANIFEST}") as out:
            out.write(json.dumps([(m.name, m.size) for m in messages if m and m.name]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        files, top = _open(self.path)
        for message in messages:
            if message and message.name:
                files.delete_file(f"{top}/{message.name}")


class WarcSource(DataSource):
    """``format("warc")``. Give the reader a schema with some of the columns to leave out the rest."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        from pyspark.sql.pandas.types import to_arrow_schema

        return WarcReader(self.options["path"], schema.fieldNames(), to_arrow_schema(schema))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only written to new folders, in mode 'append'")
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, schema: str = SCHEMA) -> DataFrame:
    """Records of the archives under ``path`` with the columns of ``schema``."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(schema).load(path)


def write_archives(pages: DataFrame, path: str, row_id: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` to archives in the new folder ``path``.

    Of rows with equal payloads of at least ``least_bytes``, the one with the
    largest id is written as a response and the others as revisits that refer to
    it. Ids are distinct integers. A null page is an empty payload and a null URL
    leaves its header out; other columns are not read. No rows give a folder
    without archives.
    """
    pages = pages.select(F.col(row_id).cast("long").alias("id"), F.col(url).alias("url"),
                         F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    prints = cut_lineage(pages.where(F.length("payload") >= least_bytes)
                         .select("id", F.sha1("payload").alias("digest"), F.length("payload").alias("size")))
    repeated = (prints.groupBy("digest", "size").agg(F.max("id").alias("latest"), F.min("id").alias("first"))
                .where("first < latest").drop("first"))
    revisits = cut_lineage(prints.join(repeated, ["digest", "size"]).where("id < latest").select("id", "latest"))
    name = lambda column: F.format_string("<urn:row:%d>", column)
    rows = pages.join(broadcast_if_small(revisits), "id", "left").select(
        name(F.col("id")).alias("record_id"),
        F.when(F.col("latest").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"), F.col("url").alias("target_uri"),
        F.when(F.col("latest").isNotNull(), name(F.col("latest"))).alias("refers_to"), "payload")
    pages.sparkSession.dataSource.register(WarcSource)
    rows.write.format("warc").mode("append").save(path)


def _base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 digest in base 32: every 5 of its digits are 4 characters."""
    bits = F.concat(*(F.lpad(F.conv(F.substring(digest, at, 10), 16, 2), 40, "0") for at in range(1, 41, 10)))
    fives = F.regexp_extract_all(bits, F.lit("[01]{5}"), F.lit(0))
    signs = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    return F.array_join(F.transform(fives, lambda five: F.substring(signs, F.conv(five, 2, 10).cast("int") + 1, F.lit(1))), "")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list what the archives hold."""
    path = run_dir(spark, "archives")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), path)
    return archive_contents(spark, path)


def archive_contents(spark: SparkSession, path: str) -> DataFrame:
    """Every record of archives that :func:`write_archives` made, with the length and digest of its payload.

    Those of responses are worked out from the payload itself. A revisit has
    none, so its headers tell them.
    """
    columns = "record_id string, record_type string, refers_to string"
    payload = F.col("payload")
    responses = read_archives(spark, path, f"{columns}, payload binary").where("record_type = 'response'").select(
        "record_id", "record_type", "refers_to", F.length(payload).cast("long").alias("payload_length"),
        _base32(F.sha1(payload)).alias("payload_digest"))
    revisits = read_archives(spark, path, f"{columns}, payload_length long, payload_digest string").where(
        "record_type = 'revisit'").select("record_id", "record_type", "refers_to", "payload_length", "payload_digest")
    found = responses.union(revisits)
    number = lambda column: F.regexp_extract(column, r"(-?\d+)>$", 1).cast("long")
    return found.select(number("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
                        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
                        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))
