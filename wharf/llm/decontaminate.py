"""Find and remove documents that hold passages of benchmark items.

The word windows of all benchmark items are cut into shorter grams, which form a hash set that
every task holds. Of a document only every n-th gram runs past it, since each window of
it spans one of these whole; a hit is verified by comparing the window around it word by
word. A benchmark too large for one set is taken in blocks, each against all documents, so
that what a task holds stays bounded and no window is left out.

Words are lower-cased runs of ASCII letters, digits and non-ASCII characters. An item with
fewer words than a window is one window by itself. Null and empty texts have no words: such
documents are clean and such items match nothing. Every row is judged by its own text, also
where ids repeat or are missing. Items without an id mark words but can't be named.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.words import table
from wharf.names import col
from wharf.session import stored

#: Rows of the hash set that one scan holds in memory, about 300 bytes each.
BLOCK_ROWS = 500_000

#: What lies between words once A-Z is lower-cased.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The normalised words of a text as an array, empty for null."""
    # lower() knows all scripts; it is right, and faster, where a text is all ASCII.
    low = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(low, F.lit("")), _GAP), "")


def gram_length(window: int) -> int:
    """The longest gram that, cut at every multiple of its length, lies whole in any window."""
    return (window + 1) // 2


def item_windows(items: DataFrame, window: int = 13) -> DataFrame:
    """``(window, length, words, items)``: each distinct window of the items, under a digest of
    its words, with the items that have it."""
    cut = items.select("item_id", words_of(F.col("text")).alias("w")).where(F.size("w") > 0).withColumn(
        "length", F.least(F.size("w"), F.lit(window)))
    return (cut.select("item_id", "length", "w", F.explode(F.sequence(
        F.lit(1), F.size("w") - F.col("length") + 1)).alias("pos"))
        .groupBy("length", F.slice("w", F.col("pos"), F.col("length")).alias("words"))
        .agg(F.collect_set("item_id").alias("items"))
        .select(F.unhex(F.sha2(F.array_join("words", " "), 256)).alias("window"), "length", "words", "items"))


def item_grams(windows: DataFrame) -> DataFrame:
    """``(length, hash, before, words, window)``: for each window every gram that a document may
    be cut at, with the number of the window's words before it. However many items have a
    window, its rows are no larger."""
    gram = F.floor((F.col("length") + 1) / 2).cast("int")
    return (windows.withColumn("before", F.explode(F.sequence(F.lit(0), gram - 1)))
            .select("length", F.xxhash64(F.slice("words", F.col("before") + 1, gram)).alias("hash"),
                    "before", "words", "window"))


def row_key() -> Column:
    """What tells documents apart: the id, which may be missing or repeat, and the text."""
    return F.struct("doc_id", F.xxhash64("text"))


def hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``(key, pos, length, window)`` for every place where a document has one of the ``windows``;
    ``key`` is its ``row_key``."""
    known = stored(item_grams(windows), "grams")
    lengths = {r["length"]: r["n"] for r in known.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    tokens = docs.select(row_key().alias("key"), words_of(F.col("text")).alias("w"))
    found = []
    for length, n in sorted(lengths.items()):  # at most one for each length up to the window's
        gram = gram_length(length)
        starts = F.when(F.size("w") >= gram, F.sequence(F.lit(1), F.size("w") - gram + 1, F.lit(gram)))
        # The grams are made in a step of their own: the explode and the join then compile
        # into one loop that never copies the document's words.
        scanned = (tokens.select("key", "w", F.transform(starts, lambda i: F.struct(
            i.alias("pos"), F.xxhash64(F.slice("w", i, gram)).alias("hash"))).alias("grams"))
            .select("key", "w", F.explode_outer("grams").alias("at")))
        start = F.col("at.pos") - F.col("before")
        around = F.slice("w", F.greatest(start, F.lit(1)), F.lit(length))
        blocks = -(-n // BLOCK_ROWS)
        for block in range(blocks):
            # By gram and window together: windows that begin alike don't all fall into one block.
            part = F.pmod(F.xxhash64("hash", "before", "window"), F.lit(blocks))
            own = known.where((F.col("length") == length) & (part == block)).drop("length")
            # Two comparisons in place of one keep the words out of the hash set's key.
            found.append(scanned.join(F.broadcast(own), (F.col("at.hash") == own["hash"]) & (start > 0)
                                      & (around >= own["words"]) & (around <= own["words"]))
                         .select("key", start.alias("pos"), F.lit(length).alias("length"), "window"))
    if not found:
        return docs.sparkSession.createDataFrame(
            [], docs.select(row_key().alias("key"), F.lit(0).alias("pos"), F.lit(0).alias("length"), F.lit(b"").alias("window")).schema)
    return reduce(DataFrame.unionByName, found)


def hit_summary(found: DataFrame) -> DataFrame:
    """``(key, n_hit, windows)``: the words inside any hit, and the windows that were hit."""
    ends = F.array_sort(F.collect_set(F.struct("pos", (F.col("pos") + F.col("length")).alias("end"))))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")),
                          lambda done, s: F.struct(
                              F.greatest(done["upto"], s["end"]).alias("upto"),
                              (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["upto"], s["pos"])))
                              .cast("long").alias("n")))["n"]
    return (found.groupBy("key").agg(ends.alias("spans"), F.collect_set("window").alias("windows"))
            .select("key", covered.alias("n_hit"), "windows"))


def hit_items(summary: DataFrame, windows: DataFrame) -> DataFrame:
    """``(key, items)``: the items whose windows a document has."""
    return (summary.select("key", F.explode("windows").alias("window")).join(windows.select("window", "items"), "window")
            .groupBy("key").agg(F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, min_share: float = 0.05) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit``, ``items`` and ``contaminated``, which
    says that at least ``min_share`` of its words are benchmark text."""
    counted = docs.select("doc_id", row_key().alias("_key"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    windows = stored(item_windows(items, window), "windows")
    found = stored(hit_summary(hits(docs, windows)), "suspects")
    summary = found.select("key", "n_hit").join(hit_items(found, windows), "key")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(summary, F.col("_key") == F.col("key"), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"),
        ((n_hit > 0) & (n_hit >= F.lit(min_share) * F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 13, min_share: float = 0.05) -> DataFrame:
    """The documents that are not contaminated."""
    windows = stored(item_windows(items, window), "windows")
    suspects = stored(hit_summary(hits(docs, windows)).select("key", "n_hit"), "suspects")
    # The documents' columns stay in a struct of their own, whatever their names.
    rows = docs.select(F.struct(*[col(c) for c in docs.columns]).alias("doc"), row_key().alias("doc_key"))
    n_words = F.size(words_of(F.col("doc.text")))
    return (rows.join(suspects, F.col("doc_key") == F.col("key"), "left")
            .where(F.col("n_hit").isNull() | (F.col("n_hit") < F.lit(min_share) * n_words)).select("doc.*"))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark words, items and verdict of every document."""
    found = contamination(table(spark, base_dir, "documents").select("doc_id", "text"),
                          table(spark, base_dir, "benchmark").select("item_id", "text"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), "contaminated")
