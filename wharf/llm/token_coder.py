"""Adaptive range coder for sequences of token ids.

Three predictions of the next id drive the arithmetic coding. Order 2 and order 1 name the id
that last followed the previous two ids and the previous one, and carry how often in a
row they were right. Order 0 knows how frequent each id is in the file. Per position the
coder mixes them: adaptive shares of the code range, chosen by how sure both contexts are,
go to the order-2 and the order-1 prediction, and the rest is divided by frequency.

A block of ids starts from an untrained model and has its own checksum, so each can be read
without the others. All blocks of a file advance together, one id of every block at a
time, as numpy arrays with one entry per block. Only integers take part, so that every machine
decodes what another has encoded.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Ids in a block; a file's last block may hold fewer.
BLOCK_IDS = 1024

_SHARE_BITS = 16
_ONE = 1 << _SHARE_BITS
_RANGE = 1 << 48
_LOW_RANGE = 1 << 32
_RATE = 5
_SLOTS2, _SLOTS1 = 1 << 10, 1 << 10
_SURE = 7
#: Between these the adaptive shares stay, so that every choice keeps a part of the range.
_LEAST, _MOST = 64, _ONE - 4096

#: Where a share moves after each choice.
_GOALS = {which: np.array([_MOST if choice == which else _LEAST for choice in range(3)]) for which in (1, 2)}


class _Model:
    """The contexts of many blocks, one row of every table for each block."""

    def __init__(self, blocks: int):
        self.row2, self.row1 = np.arange(blocks) * _SLOTS2, np.arange(blocks) * _SLOTS1
        # Each entry holds an id and, in the lowest three bits, how often it was right.
        self.table2 = np.zeros(blocks * _SLOTS2, np.int32)
        self.table1 = np.zeros(blocks * _SLOTS1, np.int32)
        self.state = np.arange(blocks) * 128
        self.share2 = np.full(blocks * 128, _ONE >> 2, np.int64)
        self.share1 = np.full(blocks * 128, _ONE >> 2, np.int64)
        self.last = np.zeros(blocks, np.int64)
        self.before = np.zeros(blocks, np.int64)

    def predict(self, n: int):
        """For the first ``n`` blocks: both predicted ids and their parts of the range."""
        mixed = self.last[:n] * 0x2545F491 ^ self.before[:n] * 0x9E3779B1
        self.at2 = self.row2[:n] + ((mixed ^ mixed >> 15) & _SLOTS2 - 1)
        self.at1 = self.row1[:n] + ((self.last[:n] ^ self.last[:n] >> 12) & _SLOTS1 - 1)
        self.seen2, self.seen1 = self.table2[self.at2], self.table1[self.at1]
        self.id2, self.id1 = self.seen2 >> 3, self.seen1 >> 3
        self.at = self.state[:n] + ((self.seen2 & 7) << 3 | self.seen1 & 7) + ((self.id2 == self.id1) << 6)
        self.p2, self.p1 = self.share2[self.at], self.share1[self.at]
        return self.p2, np.maximum((_ONE - self.p2) * self.p1 >> _SHARE_BITS, 1)

    def learn(self, ids: np.ndarray, choice: np.ndarray) -> None:
        """``choice`` is 2, 1 or 0: the prediction that named the id."""
        n = len(ids)
        right2, right1 = ids == self.id2, ids == self.id1
        self.share2[self.at] = self.p2 + (_GOALS[2][choice] - self.p2 >> _RATE)
        self.share1[self.at] = self.p1 + ((_GOALS[1][choice] - self.p1 >> _RATE) * (choice != 2))
        fresh = (ids << 3).astype(np.int32)
        self.table2[self.at2] = np.where(right2, self.seen2 + ((self.seen2 & 7) < _SURE), fresh)
        self.table1[self.at1] = np.where(right1, self.seen1 + ((self.seen1 & 7) < _SURE), fresh)
        self.before[:n] = self.last[:n]
        self.last[:n] = ids


def _part(choice: np.ndarray, p2: np.ndarray, p1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the part of the range that belongs to each choice starts, and its size."""
    first, second = choice == 2, choice == 1
    both = p2 + p1
    return np.where(second, p2, both * ~first), np.where(first, p2, np.where(second, p1, _ONE - both))


def shares(counts: np.ndarray) -> np.ndarray:
    """Positive parts of the code range, in proportion to ``counts`` and summing to it."""
    n = len(counts)
    if n > _ONE:
        raise ValueError("more different ids than the code range has parts")
    parts = 1 + counts * (_ONE - n) // max(int(counts.sum()), 1)
    parts[np.argmax(parts)] += _ONE - int(parts.sum())
    return parts


def encode(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Returns the different ids, their parts of the range, and the blocks as bytes.

    A block is: number of ids, CRC-32 of the ids as 32-bit little-endian integers, code.
    """
    ids = np.asarray(ids)
    counts = np.bincount(ids)
    alphabet = np.flatnonzero(counts)
    dense, counts = (np.cumsum(counts > 0) - 1).astype(np.int32)[ids], counts[alphabet]
    parts = shares(counts) if len(counts) else counts
    lengths = _lengths(len(ids), block_ids)
    if not len(lengths):
        return alphabet, parts, []
    starts = np.cumsum(parts) - parts
    dense.resize(len(lengths) * block_ids)
    columns = np.ascontiguousarray(dense.reshape(-1, block_ids).T)
    del dense
    model, blocks = _Model(len(lengths)), len(lengths)
    low, span = np.zeros(blocks, np.int64), np.full(blocks, _RANGE - 1, np.int64)
    # Words of 16 bits, one column for each block; a carry is added to the word before and
    # settled at the end.
    out = np.zeros((2 * block_ids + 4, blocks), np.int32)
    size = np.ones(blocks, np.int64)

    def narrow(rows, start, part):
        unit = span[rows] >> _SHARE_BITS
        to, width = low[rows] + unit * start, unit * part
        carry = np.flatnonzero(to >= _RANGE)
        if len(carry):
            moved = every[rows][carry]
            out[size[moved] - 1, moved] += 1
            to[carry] -= _RANGE
        short = np.flatnonzero(width < _LOW_RANGE)
        if len(short):
            moved, word = every[rows][short], to[short]
            out[size[moved], moved] = word >> 32
            size[moved] += 1
            to[short] = (word & _LOW_RANGE - 1) << 16
            width[short] <<= 16
        low[rows], span[rows] = to, width

    every = np.arange(blocks)
    for step in range(int(lengths[0])):
        n = blocks - (step >= lengths[-1])  # only the last block may end early
        own = columns[step, :n]
        p2, p1 = model.predict(n)
        choice = np.where(own == model.id2, 2, own == model.id1)
        narrow(slice(n), *_part(choice, p2, p1))
        rest = np.flatnonzero(choice == 0)
        if len(rest):
            narrow(rest, starts[own[rest]], parts[own[rest]])
        model.learn(own, choice)
    for _ in range(3):  # the 48 bits left in ``low``
        out[size, every] = low >> 32
        size += 1
        low = (low & _LOW_RANGE - 1) << 16
    del columns, model
    for at in range(int(size.max()) - 1, 0, -1):
        out[at - 1] += out[at] >> 16
    # The cast keeps the lower 16 bits.
    words = np.ascontiguousarray(out.astype("<u2").T)
    result, first = [], 0
    for block, length in enumerate(lengths.tolist()):
        check = zlib.crc32(ids[first:first + length].astype("<u4").tobytes())
        result.append(np.array([length, check], "<u4").tobytes() + words[block, 1:size[block]].tobytes())
        first += length
    return alphabet, parts, result


def decode(alphabet: np.ndarray, parts: np.ndarray, blocks: list[bytes]) -> np.ndarray:
    """The ids of the given blocks, of which only the last may be shorter than the rest."""
    if not blocks:
        return np.empty(0, np.int64)
    heads = np.array([np.frombuffer(b, "<u4", 2) for b in blocks], np.int64)
    lengths, n_blocks = heads[:, 0], len(blocks)
    coded = np.zeros((max(len(b) for b in blocks) // 2 + 2, n_blocks), np.uint16)
    for row, block in enumerate(blocks):
        own = np.frombuffer(block, "<u2", offset=8)
        coded[:len(own), row] = own
    starts = np.cumsum(parts) - parts
    symbol_at = np.repeat(np.arange(len(parts)), parts)
    model = _Model(n_blocks)
    code = (coded[:3].astype(np.int64) << np.array([[32], [16], [0]])).sum(0)
    span, read = np.full(n_blocks, _RANGE - 1, np.int64), np.full(n_blocks, 3, np.int64)
    columns = np.zeros((int(lengths.max()), n_blocks), np.int32)

    def narrow(rows, unit, start, part):
        rest, width = code[rows] - unit * start, unit * part
        short = np.flatnonzero(width < _LOW_RANGE)
        if len(short):
            moved = every[rows][short]
            rest[short] = rest[short] << 16 | coded[read[moved], moved]
            width[short] <<= 16
            read[moved] += 1
        code[rows], span[rows] = rest, width

    every = np.arange(n_blocks)
    for step in range(len(columns)):
        n = n_blocks - (step >= lengths[-1])
        p2, p1 = model.predict(n)
        unit = span[:n] >> _SHARE_BITS
        place = np.minimum(code[:n] // unit, _ONE - 1)
        choice = np.where(place < p2, 2, place < p2 + p1)
        narrow(slice(n), unit, *_part(choice, p2, p1))
        own = np.where(choice == 2, model.id2, model.id1).astype(np.int64)
        rest = np.flatnonzero(choice == 0)
        if len(rest):
            unit = span[rest] >> _SHARE_BITS
            own[rest] = symbol_at[np.minimum(code[rest] // unit, _ONE - 1)]
            narrow(rest, unit, starts[own[rest]], parts[own[rest]])
        model.learn(own, choice)
        columns[step, :n] = own
    dense = np.concatenate([columns.T[:-1].reshape(-1), columns[:lengths[-1], -1]])
    del coded, columns, model
    ids = alphabet[dense]
    first = 0
    for length, check in heads.tolist():
        if zlib.crc32(ids[first:first + length].astype("<u4").tobytes()) != check:
            raise ValueError("a block of token ids is damaged")
        first += length
    return ids


def _lengths(n: int, block_ids: int) -> np.ndarray:
    full, rest = divmod(n, block_ids)
    return np.array([block_ids] * full + [rest] * (rest > 0), np.int64)
