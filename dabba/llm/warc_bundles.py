"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a ``.warc.zst`` file of independent Zstandard frames, each holding
whole records, closed by a seek table in the seekable format (a skippable frame
with the compressed and plain size of every frame). An index maps each page to
its bundle, frame and offset within the frame, so one record is read by
decompressing one frame.

A payload of at least ``MIN_REVISIT_BYTES`` is stored once, under its largest
page_id; other pages with an equal payload become revisit records that refer to
it. A null html is an empty payload. Pages without a page_id get a random record
id; if every copy of a payload lacks one, all are responses. Rows that repeat the
largest page_id and its payload are responses too.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.batches import materialise
from dabba.llm.storage import open_input, open_output
from dabba.session import run_dir
from dabba.sources.tables import read_table

MIN_REVISIT_BYTES = 1000
FRAME_BYTES = 1 << 20
SEEK_TABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "page_id long, path string, frame int, start long, length long"


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and, for pages that revisit another, ``refers_to``.

    Copies are found by digest and length alone; a payload kept by thousands of
    pages is one row of the table that pages are joined with.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    marked = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload")}
    )
    copied = (
        marked.where(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest", "size").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n")
    )
    joined = marked.join(copied, ["digest", "size"], "left")
    return joined.select("page_id", "url", "payload", F.expr("if(page_id <=> kept, null, kept)").alias("refers_to"))


def _headers(first: str, fields: dict[str, str | int | None]) -> bytes:
    return "".join([first, *(f"\r\n{k}: {v}" for k, v in fields.items() if v is not None), "\r\n\r\n"]).encode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record that leaves the payload out."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    body = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = _headers("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{page_id}>" if page_id is not None else f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "WARC-Refers-To": None if refers_to is None else f"<{PAGE_URN}{refers_to}>",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    })
    return head + body + b"\r\n\r\n"


def _fields(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """The header fields that begin at ``start``, and where what follows them begins."""
    end = data.index(b"\r\n\r\n", start)
    lines = data[start:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + 4


def parse_records(data: bytes, start: int = 0) -> Iterator[dict]:
    """The records in ``data``: page, type, payload (none in a revisit), its size and SHA-1."""

    def page(field: str | None) -> int | None:
        return int(field[len(PAGE_URN) + 1 : -1]) if field and field.startswith(f"<{PAGE_URN}") else None

    while start < len(data):
        head, body = _fields(data, start)
        http, at = _fields(data, body)
        end = body + int(head["Content-Length"])
        payload = data[at:end] if head["WARC-Type"] == "response" else None
        digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        if payload is not None and (hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"damaged payload in record {head['WARC-Record-ID']}")
        yield {
            "page_id": page(head["WARC-Record-ID"]), "payload_bytes": int(http["Content-Length"]),
            "payload_digest": digest, "record_type": head["WARC-Type"], "refers_to": page(head.get("WARC-Refers-To")),
            "payload": payload,
        }
        start = end + 4


class BundleWriter:
    """Writes records into frames of about ``frame_bytes`` and the seek table behind them."""

    def __init__(self, path: str, frame_bytes: int = FRAME_BYTES):
        self.path, self.out, self.frame_bytes = path, open_output(path), frame_bytes
        self.packer, self.frame, self.sizes = zstandard.ZstdCompressor(level=3), bytearray(), []

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Frame of the record, its offset in the frame, and its length."""
        at = len(self.sizes), len(self.frame), len(record)
        self.frame += record
        if len(self.frame) >= self.frame_bytes:
            self._close_frame()
        return at

    def _close_frame(self) -> None:
        packed = self.packer.compress(bytes(self.frame))
        self.out.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.frame.clear()

    def close(self) -> None:
        if self.frame:
            self._close_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        self.file = open_input(path)
        size = self.file.size()
        frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        self.frames, at = [], 0
        for packed, plain in struct.iter_unpack("<II", self.file.read_at(8 * frames, size - 9 - 8 * frames)):
            self.frames.append((at, packed, plain))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=plain)


def write_bundles(pages: DataFrame, folder: str, captured_at: datetime | None = None) -> DataFrame:
    """Write the pages to bundles below ``folder``; returns the index, one row per page.

    Files have names of their own for each attempt of a task, and the index names
    only those of attempts that succeeded.
    """
    date = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        bundle = None
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                bundle = bundle or BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                record = warc_record(page["page_id"], page["url"], page["payload"], page["refers_to"], date)
                frame, start, length = bundle.add(record)
                rows.append((page["page_id"], bundle.path, frame, start, length))
            if rows:
                types = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["page_id", "path", "frame", "start", "length"]
                )
        if bundle:
            bundle.close()

    return materialise(mark_revisits(pages).mapInArrow(run, INDEX_SCHEMA), "warc_index")


RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the bundles that ``index`` names, frame by frame, without payloads."""

    def run(batches):
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                bundle = BundleReader(path)
                for number in range(len(bundle.frames)):
                    yield pa.RecordBatch.from_pylist(list(parse_records(bundle.frame(number))), schema)

    bundles = index.select("path").distinct()
    return bundles.repartition(max(1, bundles.count())).mapInArrow(run, RECORD_SCHEMA)


def fetch_pages(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """``page_id`` and ``html`` of the pages in ``wanted``, reading only the frames that hold them.

    A revisit is followed to the response it refers to. Pages that the index
    lacks, and null page_ids, are left out.
    """
    schema = pa.schema([("asked", pa.int64()), ("refers_to", pa.int64()), ("html", pa.string())])

    def run(batches):
        for batch in batches:
            at, data = None, b""
            for row in sorted(batch.to_pylist(), key=lambda r: (r["path"], r["frame"])):
                if at != (row["path"], row["frame"]):
                    at, data = (row["path"], row["frame"]), BundleReader(row["path"]).frame(row["frame"])
                record = next(parse_records(data[row["start"] : row["start"] + row["length"]]))
                html = None if record["payload"] is None else record["payload"].decode()
                yield pa.RecordBatch.from_pylist(
                    [{"asked": row["asked"], "refers_to": record["refers_to"], "html": html}], schema
                )

    def read(asked: DataFrame) -> DataFrame:
        return asked.join(index, "page_id").mapInArrow(run, "asked long, refers_to long, html string")

    first = read(wanted.select("page_id", F.col("page_id").alias("asked")).distinct())
    again = read(first.where("refers_to IS NOT NULL").select(F.col("refers_to").alias("page_id"), "asked"))
    return first.where("refers_to IS NULL").union(again).select(F.col("asked").alias("page_id"), "html").distinct()


def archive_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all ``pages`` in WARC bundles and list the records found in them."""
    return read_bundles(write_bundles(read_table(spark, base_dir, "pages"), run_dir(spark, "warc")))
