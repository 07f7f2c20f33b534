"""Write pages as dictionary-compressed WARC files, and read such files back.

Web pages repeat the same markup, which a dictionary holds once for a whole file. It is
trained on the file's first records and leads the file in a frame that decoders without
need of it skip; every record is then a Zstandard frame of its own, so that one can be read
without the others. An empty skippable frame ends each part, which keeps the file a valid
Zstandard stream.

Of pages with equal payloads the one with the smallest page_id is stored as a response; the
others are revisits that name it. Payloads below a given size are always stored. Null and
empty pages have an empty payload. Rows without a page_id are stored as responses. Of rows that repeat
both page_id and payload each is a response if that is the smallest id.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.binary_files import read_files, write_parts
from wharf.llm.words import table
from wharf.session import new_folder, stored

#: Marks a skippable frame that holds a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
#: A skippable frame of no bytes; all of them are ASCII.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")

#: Bytes of records that a dictionary is trained on, and its size.
TRAINING_BYTES = 8 << 20
DICTIONARY_BYTES = 64 << 10

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_first_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``_digest``, the hexadecimal SHA-1 of the payload, and ``_first``: the smallest
    page_id with that payload where several pages share it, else null."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.withColumn("_digest", F.sha1(payload))
    shared = stored(hashed.where(F.octet_length(payload) >= min_bytes).groupBy("_digest").agg(
        F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"), "shared-payloads")
    return hashed.join(shared, "_digest", "left")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record. ``X-Page-Id`` and ``X-Payload-Length`` are extension fields."""
    revisit = first is not None and page_id is not None and first != page_id
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    content = http if revisit else http + payload
    name = f"page:{page_id}" if page_id is not None else f"payload:{digest}"
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:x-{name}>"),
              ("WARC-Date", date), ("WARC-Target-URI", quote(url or "", safe=":/?#[]@!$&'()*+,;=%~")),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"),
              ("X-Payload-Length", len(payload))]
    if page_id is not None:
        fields.append(("X-Page-Id", page_id))
    if revisit:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:x-page:{first}>")]
    fields.append(("Content-Length", len(content)))
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + content + b"\r\n\r\n"


def train(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from records; of too few to train on, their text itself."""
    pieces = [r[i:i + 4096] for r in records for i in range(0, len(r), 4096)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces)
    except zstandard.ZstdError:
        text = b"".join(records)[:DICTIONARY_BYTES]
        return zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: str | None = None) -> None:
    """Write ``pages`` (page_id, url, html) to the folder ``path``, a file for each partition."""
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def part(*frames: bytes) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["part"])

        def records() -> Iterator[bytes]:
            for batch in batches:
                for page_id, url, html, digest, first in zip(*batch.columns):
                    yield record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(),
                                 base64.b32encode(bytes.fromhex(digest.as_py())).decode(), first.as_py(), date)

        source, held, size = records(), [], 0
        for one in source:
            held.append(one)
            size += len(one)
            if size >= TRAINING_BYTES:
                break
        if not held:
            return
        dictionary = train(held)
        raw = dictionary.as_bytes()
        yield part(struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw)
        compress = zstandard.ZstdCompressor(level=6, dict_data=dictionary).compress
        for some in batched(chain(held, source), 64):
            yield part(*map(compress, some))

    rows = with_first_pages(pages.select("page_id", "url", "html"), min_bytes)
    write_parts(rows.select("page_id", "url", "html", "_digest", "_first").mapInArrow(archive, "part binary"),
                path, SEPARATOR)


def records_in(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the content block of every record in a file."""
    at, decompressor = 0, zstandard.ZstdDecompressor()
    while at < len(content):
        magic, size = struct.unpack_from("<II", content, at)
        if magic in _SKIPPABLE:
            at += 8
            if magic == DICTIONARY_MAGIC:
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=zstandard.ZstdCompressionDict(content[at:at + size]))
            at += size
            continue
        frame, text = decompressor.decompressobj(), []
        while not frame.eof:
            chunk = content[at:at + 16384]
            if not chunk:
                raise ValueError("the archive ends within a record")
            text.append(frame.decompress(chunk))
            at += len(chunk)
        at -= len(frame.unused_data)
        head, _, block = b"".join(text).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, block[:int(fields["Content-Length"])]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, url, record_type, refers_to, payload_bytes,
    payload_digest and the payload, null for a revisit. A stored payload is checked."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
        def row(fields: dict[str, str], block: bytes) -> dict:
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            length, payload = int(fields["X-Payload-Length"]), None
            if fields["WARC-Type"] == "response":
                payload = block.partition(b"\r\n\r\n")[2]
                length = len(payload)
                if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError("a payload does not have its digest")
            page, first = fields.get("X-Page-Id"), fields.get("WARC-Refers-To")
            return {"page_id": page and int(page), "url": fields["WARC-Target-URI"],
                    "record_type": fields["WARC-Type"], "refers_to": first and int(first[len("<urn:x-page:"):-1]),
                    "payload_bytes": length, "payload_digest": digest, "payload": payload}

        for batch in batches:
            for file in batch.column(0):
                for some in batched(records_in(file.as_py()), 64):
                    yield pa.RecordBatch.from_pylist([row(*one) for one in some], schema)

    return read_files(spark, path).select("content").mapInArrow(
        parse, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
               "payload_digest string, payload binary")


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the archives written from all pages hold for each page."""
    path = new_folder(spark, "archives")
    write_archives(table(spark, base_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
