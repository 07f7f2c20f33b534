"""Near duplicates by SimHash fingerprints, compared bit plane by bit plane.

A fingerprint bit is the majority of that bit over the hashes of a text's word shingles, so
texts that share most shingles differ in few bits. All documents of one fingerprint count as
one node. Nodes meet where they agree in two of five slices of the fingerprint: three
differing bits leave two slices untouched, so no link within the radius is missed. What
meets is compared in blocks of 64: each bit of 64 fingerprints lies in one machine word, and
a carry-save counter adds up the differences of all 64 at once. A block is given up as soon
as all of its members are past the radius.

A comparison reports a spanning forest of what it links instead of all pairs. The links are
joined into components, whose number is the smallest document id in them.

Texts without words, null ones too, have fingerprint zero and link like any other. Ids may
repeat or be null: a component's number is the smallest id that is not null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.components import connected_components
from wharf.llm.words import LOWER_ASCII, table
from wharf.session import stored

HASH_SEED = 42

#: Members of one slice value that meet in one comparison; more are dealt out by parts.
PART_SIZE = 4096

#: Fingerprints compared with each other at once, whole slice values together.
BLOCK_SIZE = 1024

#: Fingerprints asked about in one go.
QUERIES = 512

FULL = np.uint64(2**64 - 1)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of ``text``, in which repeated shingles count each time."""
    words = text.encode().translate(LOWER_ASCII).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    count = max(len(words) - shingle + 1, 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    starts = (ends - lengths)[:count].tolist()
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], HASH_SEED) for i, j in zip(starts, stops)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, 1 << 16):
        part = hashes[i:i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle: int = 3,
                     name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint as a signed long with the same bits."""

    @F.arrow_udf("bigint")
    def prints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(np.array([fingerprint(t.as_py(), shingle) for t in batch], np.uint64).view(np.int64))

    return docs.withColumn(name, prints(F.col(text_col)))


def slices(radius: int) -> tuple[list[int], list[tuple[int, ...]]]:
    """Bit masks of ``radius + 2`` slices, and which two to agree in."""
    n = radius + 2
    edges = [round(i * 64 / n) for i in range(n + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    return masks, list(combinations(range(n), 2))


def near_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(member, first)`` that connect all ``values`` (distinct uint64) linked by
    chains of steps of ``radius`` bits or less.

    Bit planes: ``planes[b]`` holds bit b of 64 values in each word. The words of ``counter``
    are the digits of 64 counters; a carry out of the last digit marks a value as too far.
    """
    n = len(values)
    words = -(-n // 64)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((words * 64, 64), np.uint8)
    padded[:n] = bits
    planes = np.ascontiguousarray(np.packbits(padded.T, axis=1, bitorder="little")).view("<u8")
    absent = np.zeros(words, np.uint64)
    if n % 64:
        absent[-1] = 2**64 - (1 << n % 64)
    flips = np.where(bits.astype(bool), FULL, np.uint64(0))
    first = np.arange(n)
    for low in range(0, n, QUERIES):
        # Each value is a query against the blocks up to its own.
        asked = np.arange(low, min(low + QUERIES, n))
        query, block = np.nonzero(np.arange(words)[None, :] <= asked[:, None] // 64)
        query, block, far = _distances(planes, flips, query + low, block, absent[block], radius)
        at, lane = np.nonzero(np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        _unite(first, query[at], block[at] * 64 + lane)
    members = np.flatnonzero(first != np.arange(n))
    return members, first[members]


def _distances(planes, flips, query, block, far, radius):
    """Count differing bits of each query and 64 members of a block; drops a block for a
    query once all its members are past the radius."""
    digits = radius.bit_length()
    # Counters start so that the first difference past the radius carries out.
    start = (1 << digits) - 1 - radius
    counter = [np.full(len(query), FULL if start >> d & 1 else 0, np.uint64) for d in range(digits)]
    for bit in range(64):
        carry = planes[bit][block] ^ flips[query, bit]
        for d in range(digits):
            counter[d], carry = counter[d] ^ carry, counter[d] & carry
        far = far | carry
        if bit % 8 == 7:
            live = far != FULL
            query, block, far = query[live], block[live], far[live]
            counter = [c[live] for c in counter]
    return query, block, far


def _unite(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]``; ``first`` names each set's first member."""
    while True:
        high, low = np.maximum(first[a], first[b]), np.minimum(first[a], first[b])
        apart = high != low
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(first, high[apart], low[apart])
        while (first[first] != first).any():
            first[:] = first[first]


def _compare(radius: int):
    """Compare what shares a key. Rows come sorted by key, and whole keys are gathered into
    blocks, since a link found across keys is as true as any."""

    def links(values: np.ndarray) -> pa.RecordBatch:
        own = np.unique(values)
        a, b = near_links(own.view(np.uint64), radius)
        return pa.RecordBatch.from_arrays([pa.array(own[a]), pa.array(own[b])], ["a", "b"])

    def compared(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        ends = np.append(np.flatnonzero(np.diff(keys)) + 1, len(keys))
        low = 0
        while low < len(keys):
            end = ends[min(np.searchsorted(ends, low + BLOCK_SIZE), len(ends) - 1)]
            yield links(values[low:end])
            low = end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            values = np.concatenate([values, batch.column(1).to_numpy(zero_copy_only=False)])
            open_key = np.searchsorted(keys, keys[-1])
            yield from compared(keys[:open_key], values[:open_key])
            keys, values = keys[open_key:], values[open_key:]
        yield from compared(keys, values)

    return run


def links_between(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits.

    A slice value with more than ``PART_SIZE`` members is split into parts, and every two
    parts meet under a key of their own, so that no task holds them all.
    """
    masks, pairs = slices(radius)
    value = F.col("fingerprint")
    met = prints.select(value, F.explode(F.array(*[
        F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(_signed(masks[a] | masks[b]))))
        for i, (a, b) in enumerate(pairs)])).alias("slice"))
    sizes = stored(met.groupBy("slice").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "slices")
    parts = F.ceil(F.col("n") / PART_SIZE).cast("int")
    own = F.pmod(F.xxhash64(value, F.lit("part")), parts).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != F.col("own"))
    keys = F.transform(others, lambda other: F.xxhash64(
        F.col("slice"), F.least(other, F.col("own")), F.greatest(other, F.col("own"))))
    keyed = (met.join(sizes, "slice").select(value, "slice", parts.alias("parts"), own.alias("own"))
             .select(F.explode(F.when(F.col("parts") == 1, F.array("slice")).otherwise(keys)).alias("key"), value))
    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(_compare(radius), "a bigint, b bigint"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """``(id_col, fingerprint, component_id)``, one row per row of ``docs``."""
    prints = stored(with_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                                     shingle=shingle).select("id", "fingerprint"), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "nodes")
    roots = connected_components(links_between(nodes, radius))
    rooted = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(firsts, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_first_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents without near duplicates: of each component the row with the smallest id.

    Of rows that repeat an id one stays. Rows without an id come after all others, and those
    with equal texts count as one.
    """
    key = F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62)))
    keyed = docs.withColumn("_key", key)
    # Most documents stay. Only the ids of the others are looked up: a short list, for which Spark need not shuffle the texts.
    others = stored(near_duplicates(keyed, "_key", shingle=shingle, radius=radius).groupBy("_key")
                    .agg(F.count_if(F.col("_key") == F.col("component_id")).alias("_rows")).where("_rows <> 1"), "others")
    kept = keyed.join(others.where("_rows = 0"), "_key", "left_anti")
    repeated = others.where("_rows > 1")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "_key", "left_anti").unionByName(
            kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
