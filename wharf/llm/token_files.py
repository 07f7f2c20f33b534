"""Store documents as token ids in compressed binary files, in order of their ids.

Documents are dealt out by ranges of doc_id and sorted, so that the files one after another
hold them in ascending order. A file is a sequence of segments, each of which holds whole
documents: a header with their ids and lengths, the ids' frequencies, and the blocks of
``wharf.llm.token_coder``. The end id closes every document. Null and empty texts hold the
end id alone. Rows that repeat an id are all stored, one after the other; rows without an id
come first. An empty table gives no segment and an empty result.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.llm import token_coder
from wharf.llm.binary_files import read_files, write_parts
from wharf.llm.word_ids import encoded_texts, word_tokenizer
from wharf.llm.words import table
from wharf.session import new_folder, stored

#: Ids after which a segment closes; a longer document is a segment by itself.
SEGMENT_IDS = 1_000_000

MAGIC = b"TOKSEG01"
_HEAD = "<8s7I"  # magic, part, segment, documents, different ids, blocks, header bytes, CRC-32


def pack_segment(part: int, number: int, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    alphabet, parts, blocks = token_coder.encode(ids)
    header = b"".join((
        np.array([i is not None for i in doc_ids], np.uint8).tobytes(),
        np.array([i or 0 for i in doc_ids], "<i8").tobytes(), np.array(lengths, "<u4").tobytes(),
        alphabet.astype("<u4").tobytes(), parts.astype("<u4").tobytes(),
        np.array([len(b) for b in blocks], "<u4").tobytes()))
    head = struct.pack(_HEAD, MAGIC, part, number, len(doc_ids), len(alphabet), len(blocks), len(header), zlib.crc32(header))
    return b"".join((head, header, *blocks))


def segments(content: bytes) -> Iterator[tuple[int, int, list[int | None], np.ndarray, np.ndarray]]:
    """``(part, number, doc_ids, lengths, ids)`` of every segment of a file."""
    at = 0
    while at < len(content):
        magic, part, number, n_docs, n_ids, n_blocks, size, check = struct.unpack_from(_HEAD, content, at)
        at += struct.calcsize(_HEAD)
        if magic != MAGIC or zlib.crc32(content[at:at + size]) != check:
            raise ValueError("not a token file, or its header is damaged")
        fields = []
        for kind, count in (("u1", n_docs), ("<i8", n_docs), ("<u4", n_docs), ("<u4", n_ids), ("<u4", n_ids), ("<u4", n_blocks)):
            fields.append(np.frombuffer(content, kind, count, at))
            at += fields[-1].nbytes
        present, doc_ids, lengths, alphabet, parts, sizes = fields
        blocks = []
        for length in sizes.tolist():
            blocks.append(content[at:at + length])
            at += length
        at += 1  # the separator
        ids = token_coder.decode(alphabet.astype(np.int64), parts.astype(np.int64), blocks)
        yield part, number, [i if p else None for i, p in zip(doc_ids.tolist(), present)], lengths, ids


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2) -> None:
    """Write ``docs`` (doc_id, text) to the folder ``path``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        part, number = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        texts: list[bytes] = []

        def segment() -> pa.RecordBatch:
            packed = pack_segment(part, number, doc_ids, lengths, np.frombuffer(b"".join(texts), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], ["segment"])

        held = 0
        for batch in batches:
            for doc_id, (_, text) in zip(batch.column(0).to_pylist(), encoded_texts(batch.column(1), tokenizer_json)):
                texts.append(text + end)
                doc_ids.append(doc_id)
                lengths.append(len(texts[-1]) // 4)
                held += lengths[-1]
                if held >= SEGMENT_IDS:
                    yield segment()
                    number, held = number + 1, 0
                    doc_ids, lengths, texts = [], [], []
        if doc_ids:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_parts(ordered.mapInArrow(pack, "segment binary"), path, "\n")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per stored document: its place (``part``, ``segment``, ``start`` within it),
    ``doc_id``, ``n_tokens``, ``ids_crc32`` and, if asked for, the ``ids``."""
    schema = "part bigint, segment bigint, start bigint, doc_id bigint, n_tokens bigint, ids_crc32 bigint"

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                for part, number, doc_ids, lengths, ids in segments(content.as_py()):
                    stops = np.cumsum(lengths.astype(np.int64))
                    starts = stops - lengths
                    raw = ids.astype("<u4")
                    spans = list(zip(starts.tolist(), stops.tolist()))
                    n = len(spans)
                    columns = [pa.array([part] * n, pa.int64()), pa.array([number] * n, pa.int64()), pa.array(starts),
                               pa.array(doc_ids, pa.int64()), pa.array(lengths.astype(np.int64)),
                               pa.array([zlib.crc32(raw[i:j]) for i, j in spans], pa.int64())]
                    if with_ids:
                        columns.append(pa.array([raw[i:j] for i, j in spans], pa.list_(pa.int64())))
                    yield pa.RecordBatch.from_arrays(
                        columns, ["part", "segment", "start", "doc_id", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    return read_files(spark, path).select("content").mapInArrow(
        unpack, schema + ", ids array<bigint>" * with_ids)


def with_global_start(stored_docs: DataFrame) -> DataFrame:
    """Turn ``start`` within a segment into the number of ids in all documents before."""
    sizes = stored_docs.groupBy("part", "segment").agg(F.sum("n_tokens").alias("n"))
    # One row per segment of millions of ids: a running sum over few rows.
    before = sizes.select("part", "segment", (F.sum("n").over(
        Window.orderBy("part", "segment")) - F.col("n")).alias("before"))
    return stored_docs.join(before, ["part", "segment"]).withColumn("start", F.col("start") + F.col("before"))


def tokenize_to_files(docs: DataFrame, tokenizer_json: str, end_id: int = 2, path: str | None = None) -> DataFrame:
    """Write ``docs`` as token files, read them back and return what they hold:
    ``(doc_id, start, n_tokens, ids_crc32)``."""
    spark = docs.sparkSession
    path = path or new_folder(spark, "token-files")
    write_token_files(docs, path, tokenizer_json, end_id)
    return with_global_start(stored(read_token_files(spark, path), "token-index")).select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files written for it."""
    return tokenize_to_files(table(spark, base_dir, "documents"), word_tokenizer())
