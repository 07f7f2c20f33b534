import collections
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from wharf.operators import text as tx
from wharf.plans import corpus as c

CASES = [
    (c.vocabulary, c.VOCABULARY_SQL),
    (c.encode_tokens, c.ENCODE_TOKENS_SQL),
    (c.next_token_ngram, c.NEXT_TOKEN_NGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_matches_reference(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


def _python_tokens(s):
    if s is None:
        return []
    table = str.maketrans({ch: " " for ch in tx.FILTERS})
    return [t for t in s.lower().translate(table).split(" ") if t]


def test_vocabulary_against_brute_force(spark):
    # Small invented documents: ties, repeated words, punctuation, apostrophes, empty and null.
    docs = [(1, "The cat's hat. THE CAT!"), (2, "hat\tbat\nthe"), (3, ""), (4, None), (5, "zeta")]
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    counts, first = collections.Counter(), {}
    for doc_id, s in docs:
        for i, t in enumerate(_python_tokens(s)):
            counts[t] += 1
            first.setdefault(t, (doc_id, i))
    expected = sorted(counts, key=lambda w: (-counts[w], first[w]))
    got = {r["word"]: (r["word_index"], r["count"]) for r in tx.vocabulary(df).collect()}
    assert got == {w: (i + 1, counts[w]) for i, w in enumerate(expected)}
    enc = {r["doc_id"]: list(r["token_ids"]) for r in tx.encode(df, tx.vocabulary(df)).collect()}
    assert enc[3] == [] and enc[4] == []
    back = {r["doc_id"]: list(r["words"]) for r in tx.decode(tx.encode(df, tx.vocabulary(df)),
                                                            tx.vocabulary(df)).collect()}
    assert back[1] == _python_tokens(docs[0][1])


def test_global_index_spans_partitions(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000)
    out = tx.global_index(df, [F.col("k")], "n", partitions=7)
    assert out.where(F.col("n") != F.col("k") + 1).count() == 0


def test_prefixes_and_padding(spark):
    enc = spark.createDataFrame([(1, [5, 6, 7]), (2, [9]), (3, [])], "doc_id bigint, token_ids array<int>")
    ex = tx.prefix_examples(enc, width=2).orderBy("prefix_len").collect()
    assert [(r["prefix_len"], list(r["tokens"])) for r in ex] == [(2, [5, 6]), (3, [6, 7])]
    padded = tx.pad_and_label(tx.prefix_examples(enc, width=50)).orderBy("prefix_len").collect()
    assert [(list(r["features"]), r["label"]) for r in padded] == [([0, 5], 6), ([5, 6], 7)]


def test_probabilities_sum_to_one(spark, sf_small):
    dist = c.next_token_ngram(spark, sf_small)
    bad = dist.groupBy("context").agg(F.sum("probability").alias("p")).where(F.abs(F.col("p") - 1) > 1e-9)
    assert bad.count() == 0


def test_temperature_sample_is_seeded_and_follows_weights(spark):
    rows = [([1, 2], 10, 0.5), ([1, 2], 11, 0.3), ([1, 2], 12, 0.2)]
    dist = spark.createDataFrame(rows, "context array<int>, next_id int, probability double")
    a = tx.temperature_sample(dist, 0.5, 42).collect()
    b = tx.temperature_sample(dist, 0.5, 42).collect()
    assert a == b and a[0]["next_id"] in (10, 11, 12)
    # 400 independent contexts with the same candidates: the draws follow p^2
    # normalised, i.e. 25/38, 9/38 and 4/38.
    many = spark.createDataFrame([([s, 0], n, p) for s in range(400) for _, n, p in rows],
                                 "context array<int>, next_id int, probability double")
    picks = collections.Counter(r["next_id"] for r in tx.temperature_sample(many, 0.5, 42).collect())
    for k, p in {10: 25 / 38, 11: 9 / 38, 12: 4 / 38}.items():
        assert abs(picks[k] / 400 - p) < 0.07


def test_padded_examples_share_one_width(spark, sf_small):
    padded = c.pad_and_label(spark, sf_small)
    examples = c.prefix_examples(spark, sf_small)
    widths = padded.select(F.size("features").alias("w")).distinct().collect()
    longest = examples.agg(F.max(F.size("tokens"))).first()[0]
    assert [r["w"] for r in widths] == [longest - 1]
    joined = padded.join(examples, ["doc_id", "prefix_len"])
    assert joined.where(F.element_at("tokens", -1) != F.col("label")).count() == 0
    assert joined.count() == examples.count() == padded.count()


def test_continuation_against_brute_force(spark):
    # Small invented corpus with a repeated phrase and a dead end.
    docs = [(1, "a b c a b c a b d"), (2, "a b c"), (3, "x y"), (4, "solo")]
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    vocab = tx.vocabulary(df)
    enc = tx.encode(df, vocab)
    best = tx.most_likely_next(tx.next_token_distribution(enc))
    seeds = enc.where(F.size("token_ids") >= 2).select("doc_id", F.slice("token_ids", 1, 2).alias("seed_ids"))
    out = tx.ids_to_text(tx.ids_to_text(tx.continue_seeds(seeds, best, 4), "seed_ids", vocab, "seed"),
                         "generated", vocab, "continuation")
    counts = collections.Counter()
    for _, s in docs:
        w = _python_tokens(s)
        for i in range(2, len(w)):
            counts[(w[i - 2], w[i - 1], w[i])] += 1
    index = {r["word"]: r["word_index"] for r in vocab.collect()}

    def follow(a, b):
        cands = [(n, -index[c], c) for (x, y, c), n in counts.items() if (x, y) == (a, b)]
        return max(cands)[2] if cands else None

    expected = {}
    for d, s in docs:
        w = _python_tokens(s)
        if len(w) < 2:
            continue
        ctx, gen = w[:2], []
        for _ in range(4):
            nxt = follow(*ctx)
            if nxt is None:
                break
            gen.append(nxt)
            ctx = [ctx[1], nxt]
        expected[d] = (" ".join(w[:2]), " ".join(gen))
    got = {r["doc_id"]: (r["seed"], r["continuation"]) for r in out.collect()}
    assert got == expected


def test_prefix_examples_against_brute_force(spark, sf_small):
    import pyarrow.parquet as pq
    docs = pq.read_table(f"{sf_small}/documents.parquet").to_pandas()
    index = {r["word"]: r["word_index"] for r in c.vocabulary(spark, sf_small).collect()}
    expected = 0
    checksum = 0
    for doc_id, s in zip(docs.doc_id, docs.text):
        ids = [index[w] for w in _python_tokens(s)]
        for k in range(2, len(ids) + 1):
            window = ids[max(0, k - 50):k]
            expected += 1
            checksum += (doc_id * 1000003 + k) * 31 + sum(window) + len(window)
    got = c.prefix_examples(spark, sf_small).select(
        ((F.col("doc_id") * 1000003 + F.col("prefix_len")) * 31
         + F.aggregate("tokens", F.lit(0).cast("bigint"), lambda a, x: a + x) + F.size("tokens")).alias("h"))
    row = got.agg(F.count("*").alias("n"), F.sum("h").alias("s")).first()
    assert (row["n"], row["s"]) == (expected, checksum)


def test_examples_are_cut_in_compiled_code(spark):
    ids = spark.createDataFrame([(1, [5, 6, 7])], "doc_id bigint, token_ids array<int>")
    plan = tx.pad_and_label(tx.prefix_examples(ids), 50)._jdf.queryExecution().executedPlan().toString()
    assert "lambda" not in plan, "Spark interprets lambda functions row by row"


def test_sampled_ids_are_observed_followers(spark, sf_small):
    dist = c.next_token_ngram(spark, sf_small)
    sample = c.temperature_sample(spark, sf_small)
    weights = dist.withColumn("w", F.col("count") * F.col("count"))
    totals = weights.groupBy("context").agg(F.sum("w").alias("tw"))
    joined = sample.join(weights, ["context", "next_id"]).join(totals, "context")
    assert joined.count() == sample.count() == dist.select("context").distinct().count()
    assert joined.where(F.abs(F.col("sampled_probability") - F.col("w") / F.col("tw")) > 1e-9).count() == 0


def test_words_are_counted_and_encoded_by_block(spark, monkeypatch):
    # Documents invented for the test; one comes in two rows, whose words are merged by place.
    from wharf.operators import word_blocks
    monkeypatch.setattr(word_blocks, "BLOCK_WORDS", 3)
    df = spark.createDataFrame([(1, "b a b"), (2, "c d a"), (2, "a c"), (3, None), (4, "a b e f"), (5, "")], "doc_id bigint, text string")
    blocks = tx.blocks(df.coalesce(1))
    # One row per word and block is all that counting and indexing move.
    words = word_blocks.block_words(blocks)
    assert words.count() == words.select("block", "word").distinct().count()
    vocab = tx.vocabulary(blocks)
    index = {r["word"]: r["word_index"] for r in vocab.collect()}
    assert index == {"a": 1, "b": 2, "c": 3, "d": 4, "e": 5, "f": 6}
    got = {r["doc_id"]: r["token_ids"] for r in tx.encode(blocks, vocab).collect()}
    assert got == {1: [2, 1, 2], 2: [1, 3, 3, 4, 1], 3: [], 4: [1, 2, 5, 6], 5: []}


def test_encoding_shuffles_no_documents(spark):
    blocks = tx.blocks(spark.createDataFrame([(1, "a b a"), (2, "b")], "doc_id bigint, text string"))
    encoded = tx.encode(blocks, tx.vocabulary(blocks))
    assert "Exchange hashpartitioning(block#" not in encoded._jdf.queryExecution().executedPlan().toString()
    assert {r["doc_id"]: r["token_ids"] for r in encoded.collect()} == {1: [1, 2, 1], 2: [2]}


def _shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning(first")


def test_triples_are_shuffled_once(spark):
    enc = spark.createDataFrame([(1, [5, 6, 7, 5, 6, 8]), (2, [5, 6, 7])], "doc_id bigint, token_ids array<int>")
    sampled = tx.temperature_sample(tx.trigram_counts(enc), weight="count")
    for df in (tx.next_token_distribution(enc), sampled, tx.follower_pages(tx.trigram_counts(enc), 0.5)):
        assert _shuffles(df) == df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    got = {(*r["context"], r["next_id"]): (r["count"], round(r["probability"], 3)) for r in tx.next_token_distribution(enc).collect()}
    assert got == {(5, 6, 7): (2, 0.667), (5, 6, 8): (1, 0.333), (6, 7, 5): (1, 1.0), (7, 5, 6): (1, 1.0)}
