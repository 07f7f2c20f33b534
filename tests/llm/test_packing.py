"""Packed sequences against packing one document at a time, and against the texts."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from wharf.llm import packing
from wharf.llm.word_ids import word_tokenizer


def _one_by_one(lengths, capacity):
    """The room left in each sequence after best-fit-decreasing packing of single documents."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_plan_fills_sequences_as_single_documents_would(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 50))
    lengths = rng.integers(1, capacity + 1, int(rng.integers(0, 200))) // int(rng.integers(1, 5)) + 1
    lengths = np.minimum(lengths, capacity).tolist()
    held = defaultdict(list)
    moves = packing.plan(Counter(lengths), capacity).tolist()
    for length, count in Counter(lengths).items():
        own = [m for m in moves if m[0] == length]
        for rank in range(count):
            _, first, sequence, each, offset = max(m for m in own if m[1] <= rank)
            nth = rank - first
            held[sequence + nth // each].append((offset + nth % each * length, length))
    for parts in held.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
    assert sorted(capacity - sum(length for _, length in parts) for parts in held.values()) == _one_by_one(lengths, capacity)


def test_sequences_hold_every_document_once(spark):
    from tokenizers import Tokenizer
    texts = [(1, None), (2, ""), (3, "word " * 25), (4, "Hello wörld,  it's\n\tfine"), (5, "again"), (5, "again"),
             (None, "x y z"), (6, "a " * 9)]
    docs = spark.createDataFrame([(i, t, "rank", 3) for i, t in texts], "doc_id bigint, text string, part string, length int")
    packed = packing.pack(packing.pieces(docs.repartition(3), word_tokenizer(), capacity=10, end_id=1), 10)
    rows = packed.collect()
    encode = Tokenizer.from_str(word_tokenizer()).encode
    wanted = []
    for doc_id, text in texts:
        ids = encode(text or "", add_special_tokens=False).ids + [1]
        wanted += [(doc_id, at // 10, at, ids[at:at + 10]) for at in range(0, len(ids), 10)]
    found = [(r.doc_id, r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 10
    for r in rows:
        assert sequences[r.sequence_id][r.offset:r.offset + r.length] == np.frombuffer(r.ids, "<u4").tolist()
    assert len(sequences) == len(_one_by_one([len(w[3]) for w in wanted], 10))


def test_no_document_gives_no_sequence(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack(packing.pieces(docs, word_tokenizer(), 10, 1), 10).count() == 0
