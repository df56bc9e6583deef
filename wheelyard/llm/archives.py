"""Web pages as WARC archives compressed with Zstandard, and the way back.

An archive (``.warc.zst`` layout) starts with a skippable frame that holds a
compression dictionary, and has one frame for each record.  A page whose
payload was already stored is a ``revisit`` record that names the first page.

Spark's own text writer writes the archives, so they are committed as a whole,
on any file system, also after lost executors.  The writer needs a line
separator; it gets an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SEPARATOR = "P*M\x18\0\0\0\0"  # skippable frame 0x184D2A50 of length 0
_DICTIONARY, _SKIPPABLE, _SKIPPABLE_MASK = 0x184D2A5D, 0x184D2A50, 0xFFFFFFF0
_RECORD_ID = re.compile(r"<urn:x-page:(-?\d+)>")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NEEDED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Payload-Digest", "Content-Length")
_SAMPLE = 200  # records that a dictionary is made from
_ARCHIVE_BYTES = 1 << 30  # text of the pages in one archive


def _header_value(text: str) -> str:
    """Text for a header line: blanks and control characters are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def record_bytes(page: int, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One WARC record; ``first`` is the page that a revisit refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:x-page:{page}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"]
    if url:
        lines.append(f"WARC-Target-URI: {_header_value(url)}")
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:x-page:{first}>", f"WARC-Profile: {_PROFILE}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(32 << 10, samples)
    except zstandard.ZstdError:  # too few or too short samples: the archive has no dictionary
        return None


def _frames(date: str):
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = None
        for batch in batches:
            columns = [batch[c] for c in ("page", "url", "html", "first")]
            for a in range(0, batch.num_rows, _SAMPLE):
                rows = zip(*(c.slice(a, _SAMPLE).to_pylist() for c in columns))
                records = [record_bytes(page, url, (html or "").encode(), first, date) for page, url, html, first in rows]
                frames = []
                if compressor is None:
                    known = _dictionary([r[:16384] for r in records])
                    compressor = zstandard.ZstdCompressor(dict_data=known, write_checksum=True)
                    if known:
                        frames.append(struct.pack("<II", _DICTIONARY, len(known.as_bytes())) + known.as_bytes())
                frames += [compressor.compress(r) for r in records]
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
    return of_partition


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0, date: str | None = None) -> None:
    """Write one record for each row into archives in the new ``folder``.

    The payload is the page in UTF-8; null is empty.  Among equal payloads of
    at least ``least_bytes`` the smallest id is stored, and the others revisit
    it.  Rows that repeat that id are stored too.  Rows without an id are left
    out, as a record needs a name.
    """
    # an archive holds what one task writes and is read back as one value
    size, usual = pages.agg(F.sum(F.octet_length(html_col))).first()[0] or 0, int(
        pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        F.sha1(F.coalesce(F.col(html_col), F.lit("")).cast("binary")).alias("digest")).where("page is not null")
    if size > usual * _ARCHIVE_BYTES:
        rows = rows.repartition(-(-size // _ARCHIVE_BYTES), "page", "digest")
    long = rows.select("page", "digest").where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes)
    first = long.groupBy("digest").agg(F.min("page").alias("first"))
    # only ids and digests meet here, so many copies of one page are light; the pages move once, by their id
    revisits = long.join(first, "digest").where("page <> first").select("page", "digest", "first").distinct()
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    frames = rows.join(revisits, ["page", "digest"], "left").select("page", "url", "html", "first").mapInArrow(
        _frames(date), "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", _SEPARATOR).text(folder)


def _decoded(data: memoryview) -> Iterator[bytes]:
    """Content of every frame of an archive that is not skippable."""
    decompressor, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        magic, length = struct.unpack_from("<II", data, at)
        if magic & _SKIPPABLE_MASK == _SKIPPABLE:
            if magic == _DICTIONARY and at == 0:
                known = zstandard.ZstdCompressionDict(bytes(data[8:8 + length]))
                decompressor = zstandard.ZstdDecompressor(dict_data=known)
            at += 8 + length
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            piece = data[at:at + (1 << 15)]
            if not piece:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Fields of a record; raises ValueError where headers or lengths are not right."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not found or lines[0] not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("no WARC header")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    if missing := [h for h in _NEEDED if h not in headers]:
        raise ValueError(f"missing {', '.join(missing)}")
    if len(rest) != int(headers["Content-Length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("the record is not as long as its header says")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = int(re.search(rb"(?i)\r\nContent-Length: (\d+)", http)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    page = int(_RECORD_ID.fullmatch(headers["WARC-Record-ID"])[1])
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError("the payload is not the one its header describes")
    return {"page_id": page, "url": headers.get("WARC-Target-URI"), "payload_bytes": length, "payload_digest": digest,
            "record_type": headers["WARC-Type"], "refers_to": int(_RECORD_ID.fullmatch(headers["WARC-Refers-To"])[1]) if revisit else None,
            "payload": None if revisit else payload}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records of all archives of a folder.

    Returns (page_id, url, payload_bytes, payload_digest, record_type,
    refers_to), and the payload where ``payloads``; revisits have none.  A
    damaged archive or record fails the read.
    """
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
              ("record_type", pa.string()), ("refers_to", pa.int64())] + [("payload", pa.binary())] * payloads
    schema = pa.schema(fields)

    def of_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for record in _decoded(memoryview(content.as_buffer())):
                    rows.append(parse_record(record))
                    held += len(record)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        of_archives, ", ".join(f"{name} {kinds[kind]}" for name, kind in fields))
