"""Token ids of texts, for tokenizers that drop white space.

No token reaches over a space there, so that each word has the same ids wherever it stands and is
encoded once. Python workers run many tasks one after another and keep what they learned.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Bytes of memory for each of the two generations of words that a worker remembers.
KNOWN_BYTES = 32_000_000

#: What a remembered word takes beside its ids.
ENTRY_BYTES = 180

#: Longer words seldom come back and are not remembered.
LONGEST_WORD = 40


def word_tokenizer() -> str:
    """The tokenizer file for word pieces in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class _WordIds:
    """Words with their ids. The memory is full when the younger generation is: that becomes the
    older one, whose words survive only if they are used again."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        missing = set().union(*split).difference(self.young)
        fresh = {word: self.old[word] for word in missing if word in self.old}
        fresh |= self._learn(list(missing.difference(fresh)))
        self.young.update(fresh)
        found = [b"".join(map(self.young.__getitem__, words)) for words in split]
        for word in [word for word in fresh if len(word) > LONGEST_WORD]:
            del self.young[word], fresh[word]
        self.held += ENTRY_BYTES * len(fresh) + sum(map(len, fresh.values()))
        if self.held > KNOWN_BYTES:
            self.young, self.old, self.held = {}, self.young, 0
        return found

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        learned = {}
        for low in range(0, len(words), 200):
            some = words[low:low + 200]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ends = np.cumsum([len(w) + 1 for w in some])
            at = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
            ids, cuts = np.array(found.ids, "<u4").tobytes(), (4 * np.searchsorted(at, ends)).tolist()
            learned.update(zip(some, map(ids.__getitem__, map(slice, [0, *cuts], cuts))))
        return learned


def text_encoder(tokenizer_json: str) -> Callable[[list[str | None]], list[bytes]]:
    """A function from texts to their ids as 32-bit little-endian integers. Null has none."""
    # A module is the one thing that a worker keeps between tasks.
    kept = sys.modules.setdefault("wharf_worker_words", ModuleType("wharf_worker_words")).__dict__
    if kept.get("tokenizer_json") != tokenizer_json:
        kept.update(tokenizer_json=tokenizer_json, words=_WordIds(tokenizer_json))
    return kept["words"].encode


def encoded_texts(column: pa.Array, tokenizer_json: str, rows: int = 64) -> Iterator[tuple[int, bytes]]:
    """The place of every text in ``column`` and its ids; ``rows`` texts are looked up together."""
    encode = text_encoder(tokenizer_json)
    for low in range(0, len(column), rows):
        yield from enumerate(encode(column.slice(low, rows).to_pylist()), low)
