"""WARC archives as seekable Zstandard bundles.

A bundle is one Zstandard file.  Its records are grouped into frames that
decompress alone; an index frame maps each record to its frame and the offset
inside it; the last frame is the standard seek table with the sizes of all
frames.  Index and seek table are skippable frames, so any Zstandard tool
decompresses a bundle to a plain WARC file.

A record whose payload equals that of another page is stored as a revisit: it
names the page that holds the payload.

Spark's text writer puts each bundle in place: a bundle is one row of bytes and
the last four bytes of the seek table are the writer's line separator.  Bundles
are committed with the job and work on every file system that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.ragged import slices
from mercato.session import new_work_dir

# Shorter payloads are always stored: a revisit record would be hardly smaller.
MIN_REVISIT_BYTES = 1000
# Uncompressed bytes after which a frame or a bundle is closed; a longer record has one of its own.
FRAME_BYTES, BUNDLE_BYTES = 256 << 10, 32 << 20
LEVEL = 3

# Frame magics of the Zstandard format: skippable frames and the end of a seek table.
INDEX_MAGIC, SEEK_MAGIC, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _base32(digest: str) -> str:
    return base64.b32encode(bytes.fromhex(digest)).decode()


def _one_line(value: str) -> str:
    """A header value; characters that would end or hide a header are percent-encoded."""
    return "".join(c if " " < c <= "~" and c != "%" else "".join(f"%{b:02X}" for b in c.encode()) for c in value)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit (``refers_to`` is set) keeps size and digest but no payload."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": _one_line(url or ""),
        "WARC-Payload-Digest": f"sha1:{_base32(digest)}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(payload)),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>", "X-Payload-Length": str(size)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + payload + b"\r\n\r\n"


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class Bundle:
    """Collects records and gives the file's bytes without the final magic number."""

    def __init__(self):
        self.compressor = zstandard.ZstdCompressor(level=LEVEL)
        self.frames, self.sizes, self.open, self.size, self.index = [], [], [], 0, []
        self.total = 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.index.append((page_id, len(self.frames), self.size))
        self.open.append(record)
        self.size += len(record)
        self.total += len(record)
        if self.size >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.open:
            self._append(self.compressor.compress(b"".join(self.open)), self.size)
            self.open, self.size = [], 0

    def _append(self, frame: bytes, size: int) -> None:
        self.frames.append(frame)
        self.sizes.append((len(frame), size))

    def content(self) -> bytes:
        self._close_frame()
        self._append(_skippable(INDEX_MAGIC, self.compressor.compress(json.dumps(self.index).encode())), 0)
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IB", len(self.sizes), 0)
        # The seek table's own length counts the magic number that the writer adds.
        return b"".join(self.frames) + struct.pack("<II", SEEK_MAGIC, len(table) + 4) + table


def frame_table(bundle: bytes) -> list[tuple[int, int, int]]:
    """Start, compressed size and size of every frame, from the seek table at the end."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEK_END:
        raise ValueError("not a complete bundle: the seek table is missing")
    at, out = 0, []
    for packed, size in struct.iter_unpack("<II", bundle[-9 - 8 * count : -9]):
        out.append((at, packed, size))
        at += packed
    return out


def record_index(bundle: bytes) -> list[list]:
    """``[page_id, frame, offset in the frame]`` of every record."""
    start, packed, _ = frame_table(bundle)[-1]
    return json.loads(zstandard.decompress(bundle[start + 8 : start + packed]))


def parse_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers and payload of the record at an offset, and where the next one starts."""
    end = data.index(b"\r\n\r\n", at)
    headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    start = end + 4
    stop = start + int(headers["Content-Length"])
    return headers, data[start:stop], stop + 4


def read_record(bundle: bytes, page_id: int) -> tuple[dict[str, str], bytes]:
    """One record by its id: only its frame is decompressed."""
    for found, frame, offset in record_index(bundle):
        if found == page_id:
            start, packed, size = frame_table(bundle)[frame]
            data = zstandard.decompress(bundle[start : start + packed], max_output_size=size)
            return parse_record(data, offset)[:2]
    raise KeyError(page_id)


def find_revisits(pages: DataFrame) -> DataFrame:
    """Pages with ``digest``, ``size`` and ``refers_to`` (null: the payload is stored with the page).

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` the one with
    the largest id stores it.  Only digests are aggregated; a large group of
    copies is joined to one row, which adaptive execution splits over tasks.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", html.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload")}
    )
    long = pages.where(F.col("size") >= MIN_REVISIT_BYTES)
    kept = long.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1")
    # Short payloads match no holder; their own key spreads them over the tasks.
    pages = pages.withColumn("group", F.when(F.col("size") >= MIN_REVISIT_BYTES, F.col("digest")).otherwise(F.col("page_id").cast("string")))
    joined = pages.join(kept.select(F.col("digest").alias("group"), "holder"), "group", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    return joined.select("page_id", "url", "payload", "digest", F.col("size").cast("long").alias("size"), refers_to.alias("refers_to"))


def write_bundles(pages: DataFrame, path: str) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) as bundles under ``path``.

    A null html is an empty payload, a null url an empty address.  Repeated
    rows are all written; a page without an id is stored under an empty one.
    An empty table gives no bundle.  ``path`` must not exist yet.
    """

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = Bundle()
        for batch in batches:
            for part in slices(batch, batch.column("payload")):
                for r in part.to_pylist():
                    bundle.add(r["page_id"], record_bytes(**r))
                    if bundle.total >= BUNDLE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array([bundle.content()], pa.binary())], names=["content"])
                        bundle = Bundle()
        if bundle.total:
            yield pa.RecordBatch.from_arrays([pa.array([bundle.content()], pa.binary())], names=["content"])

    rows = find_revisits(pages)
    # The payload of a revisit is not stored, so it does not travel either.
    rows = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))
    content = rows.mapInArrow(bundles, "content binary").select(F.col("content").cast("string"))
    end = struct.pack("<I", SEEK_END).decode("latin-1")
    content.write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", end).text(path)


def read_bundles(spark: SparkSession, path: str) -> DataFrame:
    """All records under ``path``: id, record type, payload size and digest, and the page a revisit refers to.

    Size and digest of a stored payload are computed from it and compared with
    the header; a mismatch raises ValueError.
    """

    def number(value: str) -> int | None:
        digits = value.removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def records(bundle: bytes) -> Iterator[dict]:
        for start, packed, size in frame_table(bundle)[:-1]:
            data, at = zstandard.decompress(bundle[start : start + packed], max_output_size=size), 0
            while at < len(data):
                headers, payload, at = parse_record(data, at)
                digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                stored = headers["WARC-Type"] == "response"
                if stored and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"payload of {headers['WARC-Record-ID']} was altered")
                yield {
                    "page_id": number(headers["WARC-Record-ID"]),
                    "payload_bytes": len(payload) if stored else int(headers["X-Payload-Length"]),
                    "payload_digest": digest,
                    "record_type": headers["WARC-Type"],
                    "refers_to": None if stored else number(headers["WARC-Refers-To"]),
                }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield pa.RecordBatch.from_pylist(list(records(content.as_py())), schema=kinds)

    kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64())])
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as bundles in the shared folder and list the records read back."""
    path = new_work_dir(spark, "warc")
    write_bundles(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    return read_bundles(spark, path)
