"""Best-fit-decreasing packing of documents into sequences of a fixed number of tokens.

The method takes the documents from the longest to the shortest and puts each into the open
sequence with the least room that still suffices, which a segment tree over the remaining
capacities finds in logarithmic time. Documents of one length are alike to it, so how
many there are of each length decides everything: the plan is made from that table, which has a row for
each possible length however large the corpus is, and moves whole runs of equal documents at once. The
result is that of packing all documents of the corpus one by one.

A plan has at most a few moves for each possible length. A length leaves at most two new groups of
equally filled sequences behind, and a sequence is moved on at most log2(capacity) times, because
each time its room shrinks to less than half. So the plan may travel to every task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.llm.word_ids import encoded_texts, word_tokenizer
from wharf.llm.words import table
from wharf.names import col
from wharf.session import stored


class OpenSequences:
    """Groups of sequences by the room left in them, under a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.groups: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first: int, count: int) -> None:
        """``count`` sequences numbered from ``first`` on have ``room`` tokens left."""
        self.groups.setdefault(room, []).append((first, count))
        self._change(room, count)

    def take(self, room: int, most: int) -> tuple[int, int]:
        """Remove up to ``most`` sequences with that room: the first number and how many."""
        first, count = self.groups[room].pop()
        taken = min(count, most)
        if taken < count:
            self.groups[room].append((first + taken, count - taken))
        self._change(room, -taken)
        return first, taken

    def tightest(self, length: int) -> int | None:
        """The least room from ``length`` on that an open sequence has."""
        node = self.leaves + length
        while not self.counts[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.counts[node]
        return node - self.leaves

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += by
            node >>= 1


def plan(lengths: dict[int, int], capacity: int) -> np.ndarray:
    """Where the documents of every length go, as rows ``(length, rank, sequence, each, offset)``.

    From the ``rank``-th document of its length on, counted from 0, ``each`` documents after
    one another fill a sequence, from ``sequence`` on and from ``offset`` within it.
    """
    tree, moves, sequences = OpenSequences(capacity), [], 0
    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
                tree.add(room, first, count)
            # The sequence that took a document is now the tightest, until the next one doesn't fit.
            each = min(room // length, left)
            first, count = tree.take(room, left // each)
            moves.append((length, rank, first, each, capacity - room))
            tree.add(room - each * length, first, count)
            rank, left = rank + each * count, left - each * count
    return np.array(moves, np.int64).reshape(-1, 5)


def pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int, key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """``(key, piece, start, length, ids)`` with each document's ids, closed by ``end_id``, as 32-bit
    little-endian integers. Only documents longer than ``capacity`` are cut.

    ``part`` and ``rank`` number the pieces of each length within the task that made them.
    """
    columns = [key, "piece", "start", "length", "ids", "part", "rank"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), Counter()
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
        for batch in batches:
            found: list[tuple] = []
            for row, ids in encoded_texts(batch.column(1), tokenizer_json):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    found.append((row, piece, start // 4, len(own) // 4, own, part, seen[len(own)]))
                    seen[len(own)] += 1
            if found:
                rows, *rest = (pa.array(c, k) for c, k in zip(zip(*found), kinds))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), *rest], columns)

    schema = docs.select(col(key).alias(key)).schema
    for name, kind in zip(columns[1:], ("integer", "long", "long", "binary", "long", "long")):
        schema = schema.add(name, kind)
    return docs.select(col(key).alias(key), col(text).cast("string")).mapInArrow(cut, schema)


def pack(found: DataFrame, capacity: int) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there.

    ``found`` is as ``pieces`` returns it and must give the same rows when it is read again.
    """
    counts = stored(found.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    moves = found.sparkSession.sparkContext.broadcast(plan(lengths, capacity))
    # One row for each task and length, so that a length's window stays small.
    before = counts.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    names = [c for c in found.columns if c not in ("part", "rank")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length_of, first_rank, sequence, each, offset = moves.value.T
        # Moves are sorted by falling length and rising rank.
        order = np.lexsort((first_rank, length_of))
        length_of, first_rank, sequence, each, offset = (c[order] for c in (length_of, first_rank, sequence, each, offset))
        begins = np.searchsorted(length_of, np.arange(capacity + 2))
        for batch in batches:
            length, rank = (batch.column(names_and_rank.index(c)).to_numpy() for c in ("length", "rank"))
            move = np.empty(len(length), np.int64)
            for one in np.unique(length).tolist():
                own = length == one
                low, high = begins[one], begins[one + 1]
                move[own] = low + np.searchsorted(first_rank[low:high], rank[own], "right") - 1
            nth = rank - first_rank[move]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[move] + nth // each[move]),
                 pa.array(offset[move] + nth % each[move] * length)], [*names, "sequence_id", "offset"])

    names_and_rank = [*names, "rank"]
    ranked = found.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")).select(
        *[col(c) for c in names_and_rank])
    return ranked.mapInArrow(place, found.select(*[col(c) for c in names]).schema.add(
        "sequence_id", "long").add("offset", "long"))


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the packed sequences themselves, as 32-bit little-endian integers."""
    return packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every landed document, or of its pieces, in sequences of 4096 tokens.

    A null or empty text is a document of its end id alone.
    """
    found = stored(pieces(table(spark, base_dir, "documents"), word_tokenizer(), capacity=4096, end_id=1), "pieces")
    checked = found.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(checked, 4096).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
