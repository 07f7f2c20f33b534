"""Next-word corpus preparation over a document table.

Tokens follow the usual Keras text defaults: lower-case, the punctuation set below and
tab/newline replaced by a space, split on spaces (apostrophes stay inside words). The
word index ranks words by total count, ties by first appearance in ``doc_id`` order,
from 1 (0 is padding).

Ranking is global, so it is computed the distributed way: words are range-partitioned
by rank order, each partition numbers its own rows, and a per-partition offset (one
row per partition) turns local numbers into global ones. No step gathers the
vocabulary in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.operators.word_blocks import block_words, counted_triples, encoded_blocks, word_blocks
from wharf.session import stored
from wharf.sinks.warehouse import Warehouse

#: Characters replaced by a space before splitting (the Keras default filter set).
FILTERS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n'
#: Context width of the next-word examples.
CONTEXT_WIDTH = 50

#: Training examples whose lengths are listed in one row.
EXAMPLE_RUN = 1000


def tokens(text_col: str = "text"):
    """Token array of a text column; null text gives an empty array."""
    cleaned = F.translate(F.lower(F.col(text_col)), FILTERS, " " * len(FILTERS))
    return F.array_remove(F.split(F.coalesce(cleaned, F.lit("")), " "), "")


def global_index(df: DataFrame, order: list, out: str, partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` from 1 in ``order`` without a single-partition window.

    ``order`` must be a total order (no ties). The frame is range-partitioned by it;
    each partition's rows are numbered locally and shifted by the row count of all
    earlier partitions.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    # Range bounds come from a sample; materialising once keeps the partition ids the
    # local numbers and the partition sizes are computed from identical.
    local = stored(ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_pid").orderBy(*order))))
    sizes = local.groupBy("_pid").agg(F.max("_local").alias("_n"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_offset"))


def blocks(docs: DataFrame) -> DataFrame:
    """The documents in blocks (see ``word_blocks``), written once; ``docs`` may already be such blocks.

    They are dealt by block as they are written, so that only the words' indexes travel to encode them.
    """
    if "codes" in docs.columns:
        return docs
    cut = word_blocks(docs, F.col("tokens") if "tokens" in docs.columns else tokens())
    return Warehouse.fresh(docs.sparkSession).create_bucketed("word_blocks", cut, ["block"])


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word``, ``word_index`` (1 = most frequent) and ``count`` of every distinct word.

    ``docs`` holds ``text``, an already tokenized ``tokens`` column or ``blocks``.
    """
    # First appearance is the least (doc_id, pos). A document is in one block, so that no two rows of a
    # word share a doc_id, and hash aggregates of fixed-width values do.
    stats = block_words(blocks(docs)).groupBy("word").agg(
        F.sum("n").alias("count"), F.min("doc_id").alias("first_doc"),
        F.min_by("pos", "doc_id").alias("first_pos"))
    ranked = global_index(stats, [F.desc("count"), F.col("first_doc"), F.col("first_pos")],
                          "word_index")
    return ranked.select("word", "word_index", "count")


def encode(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``doc_id`` and ``token_ids``: word indexes in text order (unknown words dropped).

    One row per ``doc_id``; documents without tokens get an empty array. ``docs`` is as in ``vocabulary``.
    """
    return encoded_blocks(blocks(docs), vocab)


def decode(encoded: DataFrame, vocab: DataFrame) -> DataFrame:
    """``doc_id`` and ``words``: indexes mapped back to words, in order."""
    pos = encoded.select("doc_id", F.posexplode("token_ids").alias("pos", "word_index"))
    words = (pos.join(vocab.select("word", "word_index"), "word_index")
             .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("w")))
    return (encoded.select("doc_id").join(words, "doc_id", "left")
            .select("doc_id", F.coalesce(F.transform("w", lambda x: x["word"]),
                                         F.array().cast("array<string>")).alias("words")))


def prefix_examples(encoded: DataFrame, width: int = CONTEXT_WIDTH) -> DataFrame:
    """For each document with n >= 2 tokens, one row per k in 2..n: the last
    ``min(k, width)`` ids of its first k tokens.

    Lengths are listed in runs of ``EXAMPLE_RUN``, so that no row holds all examples of a document, and each
    example is cut out of the document in its own row, in compiled code.
    """
    k, n = F.col("prefix_len"), F.size("token_ids")
    runs = encoded.where(n >= 2).select("doc_id", "token_ids", F.explode(F.sequence(F.lit(2), n, F.lit(EXAMPLE_RUN))).alias("_low"))
    lengths = runs.select("doc_id", "token_ids", F.explode(F.sequence("_low", F.least(n, F.col("_low") + F.lit(EXAMPLE_RUN - 1)))).alias("prefix_len"))
    return lengths.select("doc_id", "prefix_len", F.slice(
        "token_ids", F.greatest(F.lit(1), k - F.lit(width - 1)), F.least(k, F.lit(width))).alias("tokens"))


def pad_and_label(examples: DataFrame, longest: int | None = None) -> DataFrame:
    """Left-pad each example's context to ``longest - 1`` with 0; the last token is the label."""
    if longest is None:
        longest = examples.agg(F.max(F.size("tokens"))).first()[0] or 0
    n = F.size("tokens")
    context = F.slice("tokens", F.lit(1), n - 1)
    pad = F.array_repeat(F.lit(0), F.lit(longest - 1) - (n - 1))
    return examples.select("doc_id", "prefix_len", F.concat(pad, context).alias("features"),
                           F.element_at("tokens", -1).alias("label"))


def trigram_counts(encoded: DataFrame) -> DataFrame:
    """Counts of (``first``, ``second``, ``next_id``), three tokens in a row, over all documents.

    The rows of a context, the first two, are in one partition, so that what follows per context needs no shuffle.
    """
    return (counted_triples(encoded).repartition("first", "second")
            .groupBy("first", "second", "next_id").agg(F.sum("n").alias("count")))


def context_key(counts: DataFrame) -> list[str]:
    """The columns that name a context: two tokens, or one array of them."""
    return ["context"] if "context" in counts.columns else ["first", "second"]


def context_array(key: list[str]) -> Column:
    """The context that ``key`` names as an array."""
    return (F.col(*key) if len(key) == 1 else F.array(*key)).alias("context")


def _followed(followers: DataFrame) -> DataFrame:
    """``followers`` with the two tokens of their context as ``_first`` and ``_second``, to join on."""
    if "context" in followers.columns:
        followers = followers.withColumns({"first": F.col("context")[0], "second": F.col("context")[1]}).drop("context")
    return followers.withColumnsRenamed({"first": "_first", "second": "_second"})


def next_token_distribution(encoded: DataFrame) -> DataFrame:
    """``context``, ``next_id``, ``count`` and ``probability`` (count over context total)."""
    total = F.sum("count").over(Window.partitionBy("first", "second"))
    return trigram_counts(encoded).select(context_array(["first", "second"]), "next_id", "count",
                                          (F.col("count") / total).alias("probability"))


def temperature_sample(dist: DataFrame, temperature: float = 0.5, seed: int = 42,
                       weight: str = "probability") -> DataFrame:
    """Draw one next id per context from ``p^(1/T)``, normalised; seeded and repeatable.

    ``weight`` names a column proportional to ``p`` within a context: plain counts serve as
    well as probabilities, since the context's total cancels out.

    Uses the Gumbel-max trick: the candidate maximising ``log w + G`` with ``G`` Gumbel
    noise is an exact draw from the normalised weights. Noise comes from a seeded hash of
    (context, candidate), so one aggregate per context does the draw, with no ordered
    window over a context's candidates.
    """
    w = F.pow(F.col(weight), F.lit(1.0 / temperature))
    key = context_key(dist)
    h = F.xxhash64(*key, F.col("next_id"), F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))
    score = F.log(w) - F.log(-F.log(u))
    scored = dist.select(*key, "next_id", w.alias("w"), score.alias("score"))
    return scored.groupBy(*key).agg(
        F.max_by(F.struct("next_id", "w"), "score").alias("pick"),
        F.sum("w").alias("_total")).select(
        context_array(key), F.col("pick.next_id").alias("next_id"),
        (F.col("pick.w") / F.col("_total")).alias("sampled_probability"))


def most_likely_next(dist: DataFrame) -> DataFrame:
    """Per context, the most frequent next id (ties to the smallest id)."""
    return dist.groupBy(*context_key(dist)).agg(
        F.max_by("next_id", F.struct("count", F.negative("next_id"))).alias("next_id"))


def cross_validation(encoded: DataFrame, folds: int = 5) -> DataFrame:
    """How well each fold of the documents is predicted by the model counted over the other folds.

    A document's fold is the remainder of its id. One count of all triples, split by fold, serves every
    model: what a model knows of a triple is its total count less that of the tested fold.
    """
    fold = F.pmod("doc_id", F.lit(folds)).cast("int").alias("fold")
    counts = counted_triples(encoded.withColumn("fold", fold), "fold").repartition("first", "second").groupBy("first", "second", "next_id").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col("fold") == f, F.col("n")).otherwise(0)).alias(f"n{f}") for f in range(folds)])
    known = [F.col("n") - F.col(f"n{f}") for f in range(folds)]
    best = [F.max_by("next_id", F.when(k > 0, F.struct(k.alias("k"), F.negative("next_id").alias("i")))) for k in known]
    within = Window.partitionBy("first", "second")
    models = counts.select("*", *[F.sum(k).over(within).alias(f"total{f}") for f, k in enumerate(known)],
                           *[b.over(within).alias(f"best{f}") for f, b in enumerate(best)])

    def result(f: int):
        cases, total = F.col(f"n{f}"), F.col(f"total{f}")

        def where(condition, value=cases):
            return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

        loss = F.when(known[f] > 0, -F.log(known[f] / total) * cases)
        return F.struct(F.lit(f).alias("fold"), where(cases > 0).alias("cases"), where(total > 0).alias("known_cases"),
                        where(F.col(f"best{f}") == F.col("next_id")).alias("correct_cases"),
                        where(known[f] > 0).alias("scored_cases"), F.sum(loss).alias("loss"))

    tested = models.agg(F.array(*map(result, range(folds))).alias("r")).select(F.inline("r"))
    return encoded.select(fold).distinct().join(tested, "fold").select(
        "fold", "cases", "known_cases", "correct_cases", F.try_divide("correct_cases", "cases").alias("accuracy"),
        "scored_cases", F.try_divide("loss", "scored_cases").alias("mean_loss"))


def continue_seeds(seeds: DataFrame, best: DataFrame, steps: int) -> DataFrame:
    """Extend each seed (``doc_id``, ``seed_ids`` of at least two ids) by up to ``steps``
    ids, each the most likely follower of the last two; an unseen context stops it.

    Seeds that end in the same two ids continue alike, so each distinct ending is continued
    once, with one join per step, and then joined back to its seeds.
    """
    ending = F.slice("seed_ids", -2, 2)
    cur = (seeds.select(ending.alias("_start")).distinct()
           .select("_start", F.col("_start").alias("context"),
                   F.array().cast("array<int>").alias("generated")))
    b = _followed(best).withColumnRenamed("next_id", "_next")
    for _ in range(steps):
        j = cur.join(b, (F.get("context", F.lit(0)) == F.col("_first")) & (F.get("context", F.lit(1)) == F.col("_second")), "left")
        cur = j.select(
            "_start",
            F.when(F.col("_next").isNotNull(), F.array(F.element_at("context", 2), F.col("_next")))
            .otherwise(F.array().cast("array<int>")).alias("context"),
            F.when(F.col("_next").isNotNull(), F.concat("generated", F.array("_next")))
            .otherwise(F.col("generated")).alias("generated"))
    return (seeds.withColumn("_start", ending).join(cur.select("_start", "generated"), "_start")
            .select("doc_id", "seed_ids", "generated"))


def ids_to_text(df: DataFrame, column: str, vocab: DataFrame, out: str) -> DataFrame:
    """Replace an id array column by its words joined with spaces (``''`` when empty)."""
    pos = df.select("doc_id", F.posexplode(column).alias("_p", "word_index"))
    words = (pos.join(vocab.select("word", "word_index"), "word_index")
             .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("_p", "word"))).alias("_w")))
    return (df.join(words, "doc_id", "left")
            .withColumn(out, F.coalesce(F.array_join(F.transform("_w", lambda x: x["word"]), " "),
                                        F.lit("")))
            .drop("_w", column))


def follower_pages(counts: DataFrame, temperature: float, page: int = 1024) -> DataFrame:
    """The followers of each context as rows of about ``page`` of them, to draw from.

    A number from 0 to 1 falls between ``low`` and ``high`` of one page of a context and there on
    the first of ``followers`` whose ``upto`` exceeds it, with the chance that ``p^(1/T)`` gives it.
    ``counts`` is as ``trigram_counts`` returns it; pages keep a long list out of any one row.
    """
    key = context_key(counts)
    within = Window.partitionBy(*key)
    weighed = counts.select(*key, "next_id", F.pow(F.col("count"), F.lit(1.0 / temperature)).alias("w"))
    shares = weighed.select(
        *key, "next_id", (F.col("w") / F.sum("w").over(within)).alias("share"),
        F.pmod(F.xxhash64("next_id"), F.ceil(F.count(F.lit(1)).over(within) / page)).alias("_page"))
    pages = (shares.withColumn("upto", F.sum("share").over(Window.partitionBy(*key, "_page").orderBy("next_id"))).groupBy(*key, "_page")
             .agg(F.sort_array(F.collect_list(F.struct("upto", "share", "next_id"))).alias("followers"), F.max("upto").alias("size")))
    along = within.orderBy("_page")
    ends = pages.withColumn("_end", F.sum("size").over(along))
    return ends.select(*key, "followers", F.lag("_end", 1, 0.0).over(along).alias("low"),
                       # Rounding may leave the last end below 1.
                       F.when(F.lead("_end").over(along).isNull(), 2.0).otherwise(F.col("_end")).alias("high"))


def sample_continuations(seeds: DataFrame, pages: DataFrame, steps: int, seed: int) -> DataFrame:
    """Extend each seed (``doc_id``, ``context`` of two ids) by up to ``steps`` ids, each drawn from the
    followers of the two before it. Every document draws for itself, and the same ``seed``
    gives the same draws; a context without followers ends it.

    Adds ``generated`` and ``sampled_probability``, the product of the chances of the ids drawn.
    """
    kind = seeds.schema["context"].dataType
    cur = seeds.select("doc_id", "context", F.array().cast(kind).alias("generated"), F.lit(1.0).alias("sampled_probability"))
    table = _followed(pages)
    for step in range(steps):
        unit = (F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(step)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        found = cur.withColumn("_u", unit).join(
            table, (F.get("context", F.lit(0)) == F.col("_first")) & (F.get("context", F.lit(1)) == F.col("_second"))
            & (F.col("_u") >= F.col("low")) & (F.col("_u") < F.col("high")), "left")
        drawn = F.coalesce(F.try_element_at(F.filter("followers", lambda f: f["upto"] > F.col("_u") - F.col("low")), F.lit(1)),
                           F.try_element_at("followers", F.lit(-1)))
        found = found.withColumn("_drawn", drawn)
        none = F.col("_drawn").isNull()
        cur = found.select(
            "doc_id", F.when(~none, F.array(F.col("context")[1], F.col("_drawn.next_id"))).alias("context"),
            F.when(none, F.col("generated")).otherwise(F.concat("generated", F.array("_drawn.next_id"))).alias("generated"),
            F.when(none, F.col("sampled_probability")).otherwise(F.col("sampled_probability") * F.col("_drawn.share"))
            .alias("sampled_probability"))
    return cur.drop("context")
