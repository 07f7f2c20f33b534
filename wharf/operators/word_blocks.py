"""Words of documents as numbers, block by block.

A corpus has far fewer different words than words. Documents are therefore numbered in blocks: each
block has a list of its own words, and its documents refer to them by their place there. Counting the
corpus and giving every word its index then moves those lists between tasks and not every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block is closed once it holds this many words.
BLOCK_WORDS = 2_000_000

#: Documents whose triples are counted together before they are shuffled.
COUNTED_DOCUMENTS = 5000


def _whole(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _places(lengths: np.ndarray) -> np.ndarray:
    """The place in its list of each value of lists that stand one after another."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _lengths(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)


def _block(docs: pa.Table) -> Iterator[dict[str, pa.Array]]:
    """The documents of one block, then its words."""
    ids, tokens = _whole(docs["doc_id"]), _whole(docs["tokens"])
    lengths, coded = _lengths(tokens), tokens.flatten().dictionary_encode()
    yield {"block": pa.repeat(ids[0], len(ids)), "doc_id": ids,
           "codes": pa.ListArray.from_arrays(pa.array(_offsets(lengths)), coded.indices)}
    # Rows of one document share its rank, so that the least place in it is found over all of them.
    ranked, width = ids.dictionary_encode(), int(lengths.max()) + 1
    place = np.repeat(ranked.indices.to_numpy().astype(np.int64), lengths) * width + _places(lengths)
    words = pa.table({"code": coded.indices, "place": place}).group_by("code").aggregate([("place", "min"), ("place", "count")])
    first = _whole(words["place_min"]).to_numpy()
    code = _whole(words["code"])
    yield {"block": pa.repeat(ids[0], len(code)), "doc_id": ranked.dictionary.take(pa.array(first // width)), "code": code,
           "word": coded.dictionary.take(code), "pos": pa.array((first % width).astype(np.int32)), "n": _whole(words["place_count"])}


def word_blocks(docs: DataFrame, tokens: Column) -> DataFrame:
    """Documents and their ``tokens`` as blocks: a row per document, with the ``codes`` of its words, and a row
    per different ``word`` of each block, with its ``code``, its count ``n`` and its first place (``doc_id``, ``pos``).

    ``block`` is the least ``doc_id`` in it; all rows of a document are in one block.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"block {key}, doc_id {key}, codes array<int>, code int, word string, pos int, n bigint"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(table: pa.Table) -> Iterator[pa.RecordBatch]:
            kind = table.schema.field("doc_id").type
            kinds = {"block": kind, "doc_id": kind, "codes": pa.list_(pa.int32()), "code": pa.int32(), "word": pa.string(),
                     "pos": pa.int32(), "n": pa.int64()}
            for part in _block(table):
                count = len(part["block"])
                yield pa.record_batch([part[name].cast(k) if name in part else pa.nulls(count, k) for name, k in kinds.items()],
                                      names=list(kinds))

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(_lengths(batch["tokens"]).sum())
            if size >= BLOCK_WORDS:
                table = pa.Table.from_batches(held)
                # The last document may go on in the next batch.
                end = pc.index(table["doc_id"], table["doc_id"][-1]).as_py()
                if end:
                    yield from rows(table.slice(0, end))
                    held = table.slice(end).to_batches()
                    size = sum(int(_lengths(rest["tokens"]).sum()) for rest in held)
        if sum(map(len, held)):
            yield from rows(pa.Table.from_batches(held))

    # Texts are dealt before they are split into words, when they are smallest.
    dealt = docs.repartition("doc_id").sortWithinPartitions("doc_id")
    return dealt.select("doc_id", tokens.alias("tokens")).mapInArrow(cut, schema)


def block_words(blocks: DataFrame) -> DataFrame:
    """The different words of each block."""
    return blocks.where(F.col("word").isNotNull()).drop("codes")


def encoded_blocks(blocks: DataFrame, vocab: DataFrame) -> DataFrame:
    """``doc_id`` and ``token_ids``: the ``word_index`` of each word in text order, without words that ``vocab`` lacks.

    Rows of the same ``doc_id`` become one, ordered by place and then by index.
    """
    key = blocks.schema["doc_id"].dataType.simpleString()

    def encode(docs: pa.Table, words: pa.Table) -> pa.Table:
        ids, codes = _whole(docs["doc_id"]), _whole(docs["codes"])
        lengths, flat = _lengths(codes), codes.flatten().to_numpy()
        index = np.zeros(int(flat.max(initial=0)) + 1, np.int32)
        index[_whole(words["code"]).to_numpy()] = _whole(words["word_index"]).to_numpy()
        found, ranked = index[flat], ids.dictionary_encode()
        row = np.repeat(ranked.indices.to_numpy(), lengths)
        if len(ranked.dictionary) < len(ids):
            order = np.lexsort((found, _places(lengths), row))
            found, row = found[order], row[order]
        known = found > 0
        lengths = np.bincount(row[known], minlength=len(ranked.dictionary))
        return pa.table({"doc_id": ranked.dictionary,
                         "token_ids": pa.ListArray.from_arrays(pa.array(_offsets(lengths)), pa.array(found[known]))})

    indexes = block_words(blocks).join(vocab.select("word", "word_index"), "word").select(
        F.col("block").alias("in_block"), "code", "word_index")
    docs = blocks.where(F.col("codes").isNotNull()).select("block", "doc_id", "codes")
    return docs.groupBy("block").cogroup(indexes.groupBy("in_block")).applyInArrow(encode, f"doc_id {key}, token_ids array<int>")


def counted_triples(encoded: DataFrame, *columns: str) -> DataFrame:
    """Every two tokens (``first``, ``second``) with the ``next_id`` after them and how often (``n``) that was so in some
    of the documents, by ``columns`` of the document. Several rows may count the same triple."""
    kind = encoded.schema["token_ids"].dataType.elementType.simpleString()
    triple = ["first", "second", "next_id"]
    schema = ", ".join([*(f"{c} {kind}" for c in triple), "n bigint", *(f"{c} {encoded.schema[c].dataType.simpleString()}" for c in columns)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), COUNTED_DOCUMENTS):
                docs = batch.slice(low, COUNTED_DOCUMENTS)
                lengths, tokens = _lengths(docs["token_ids"]), docs["token_ids"].flatten()
                start = np.flatnonzero(_places(lengths) < np.repeat(lengths, lengths) - 2)
                row = np.repeat(np.arange(len(docs)), lengths)[start]
                found = pa.table({c: tokens.take(pa.array(start + i)) for i, c in enumerate(triple)} | {c: docs[c].take(pa.array(row)) for c in columns})
                counts = found.group_by(found.column_names).aggregate([([], "count_all")]).rename_columns({"count_all": "n"})
                # Neighbours that begin alike take less room in a shuffle.
                yield from counts.select([*triple, "n", *columns]).sort_by([(c, "ascending") for c in triple]).to_batches()

    return encoded.select("token_ids", *columns).mapInArrow(count, schema)
