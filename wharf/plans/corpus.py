"""Next-word corpus jobs over the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators import text
from wharf.plans.common import table
from wharf.session import stored
from wharf.sinks.warehouse import Warehouse


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents' words in blocks, written once, since the vocabulary and the encoding both read them."""
    return text.blocks(table(spark, base_dir, "documents").select("doc_id", "text"))


def _encoded(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = _docs(spark, base_dir)
    return text.encode(docs, text.vocabulary(docs))


def vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word index of the corpus."""
    return text.vocabulary(_docs(spark, base_dir))


def encode_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as the sequence of its word indexes."""
    return _encoded(spark, base_dir)


def prefix_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-word training prefixes of two or more tokens."""
    return text.prefix_examples(_encoded(spark, base_dir))


def pad_and_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prefixes left-padded to one width, the last token split off as the label."""
    docs = _docs(spark, base_dir)
    # The longest example is min(context width, longest document): token counts give it
    # without building the examples twice.
    longest = docs.select(F.max(F.size("codes")).alias("n")).first()["n"] or 0
    examples = text.prefix_examples(text.encode(docs, text.vocabulary(docs)))
    return text.pad_and_label(examples, min(longest, text.CONTEXT_WIDTH))


def next_token_ngram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-word probabilities for each two-word context."""
    return text.next_token_distribution(_encoded(spark, base_dir))


def temperature_sample(spark: SparkSession, base_dir: str, temperature: float = 0.5,
                       seed: int = 42) -> DataFrame:
    """One seeded draw per context from the temperature-rescaled distribution."""
    return text.temperature_sample(text.trigram_counts(_encoded(spark, base_dir)), temperature, seed,
                                   weight="count")


def next_word_continuation(spark: SparkSession, base_dir: str, steps: int = 5) -> DataFrame:
    """Continue the first two words of every document by up to ``steps`` words, each the
    most frequent follower of the previous two words in the corpus."""
    docs = _docs(spark, base_dir)
    vocab = text.vocabulary(docs)
    # Both are read several times (seeds, one join per step), so each is written once.
    encoded = stored(text.encode(docs, vocab))
    best = Warehouse.fresh(spark).create_bucketed(
        "followers", text.most_likely_next(text.trigram_counts(encoded)), ["first", "second"])
    seeds = encoded.where(F.size("token_ids") >= 2).select(
        "doc_id", F.slice("token_ids", 1, 2).alias("seed_ids"))
    out = text.continue_seeds(seeds, best, steps)
    out = text.ids_to_text(out, "seed_ids", vocab, "seed")
    out = text.ids_to_text(out, "generated", vocab, "continuation")
    return out.select("doc_id", "seed", "continuation")


def next_word_sampled_continuation(spark: SparkSession, base_dir: str, steps: int = 5, temperature: float = 0.5,
                                   seed: int = 42) -> DataFrame:
    """Continue the first two words of every document by up to ``steps`` words, each drawn from the
    followers of the previous two words in the corpus."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    docs = stored(docs.select("doc_id", text.tokens().alias("token_ids")))
    # Each step joins the followers, so they are dealt by their context once.
    pages = Warehouse.fresh(spark).create_bucketed(
        "followers", text.follower_pages(text.trigram_counts(docs), temperature), ["first", "second"])
    seeds = docs.where(F.size("token_ids") >= 2).select("doc_id", F.slice("token_ids", 1, 2).alias("context"))
    drawn = text.sample_continuations(seeds, pages, steps, seed)
    return seeds.join(drawn, "doc_id").select(
        "doc_id", F.array_join("context", " ").alias("start"), F.array_join("generated", " ").alias("continuation"),
        "sampled_probability")


def next_word_cross_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and loss of the next-word model on documents it was not built from, for five folds."""
    return text.cross_validation(_encoded(spark, base_dir))


# -- reference SQL (DuckDB) -----------------------------------------------------------------

_TOKENS = r"""tok AS (
  SELECT doc_id, t.word, t.pos FROM (
    SELECT doc_id, list_filter(string_split(translate(lower(coalesce(text, '')),
        '!"#$%&()*+,-./:;<=>?@[\]^_`{|}~' || chr(9) || chr(10),
        repeat(' ', 34)), ' '), lambda x: x <> '') AS words
    FROM documents
  ), unnest(list_zip(words, range(len(words)))) AS u(pair),
  LATERAL (SELECT pair[1] AS word, pair[2] AS pos) t
),
vocab AS (
  SELECT word, row_number() OVER (ORDER BY count(*) DESC, min(doc_id * 100000000 + pos))::INT
    AS word_index, count(*) AS count
  FROM tok GROUP BY word
)"""

VOCABULARY_SQL = f"WITH {_TOKENS} SELECT word, word_index, count FROM vocab"

ENCODE_TOKENS_SQL = f"""
WITH {_TOKENS},
enc AS (
  SELECT doc_id, list(word_index ORDER BY pos) AS token_ids
  FROM tok JOIN vocab USING (word) GROUP BY doc_id
)
SELECT d.doc_id, coalesce(e.token_ids, []::INT[]) AS token_ids
FROM documents d LEFT JOIN enc e USING (doc_id)
"""

NEXT_TOKEN_NGRAM_SQL = f"""
WITH {_TOKENS},
ids AS (SELECT doc_id, pos, word_index FROM tok JOIN vocab USING (word)),
tri AS (
  SELECT [a.word_index, b.word_index] AS context, c.word_index AS next_id
  FROM ids a JOIN ids b ON b.doc_id = a.doc_id AND b.pos = a.pos + 1
  JOIN ids c ON c.doc_id = a.doc_id AND c.pos = a.pos + 2
),
cnt AS (SELECT context, next_id, count(*) AS count FROM tri GROUP BY ALL)
SELECT context, next_id, count, count / sum(count) OVER (PARTITION BY context) AS probability
FROM cnt
"""

NEXT_WORD_CROSS_VALIDATION_SQL = f"""
WITH {_TOKENS},
ids AS (SELECT doc_id, pos, word_index FROM tok JOIN vocab USING (word)),
cnt AS (
  SELECT a.doc_id % 5 AS fold, [a.word_index, b.word_index] AS context, c.word_index AS next_id, count(*) AS n
  FROM ids a JOIN ids b ON b.doc_id = a.doc_id AND b.pos = a.pos + 1
  JOIN ids c ON c.doc_id = a.doc_id AND c.pos = a.pos + 2 GROUP BY ALL
),
folds AS (SELECT DISTINCT doc_id % 5 AS fold FROM documents),
model AS (SELECT f.fold, context, next_id, sum(n) AS n FROM folds f JOIN cnt ON cnt.fold <> f.fold GROUP BY ALL),
best AS (
  SELECT fold, context, next_id AS best, sum(n) OVER (PARTITION BY fold, context) AS total FROM model
  QUALIFY row_number() OVER (PARTITION BY fold, context ORDER BY n DESC, next_id) = 1
)
SELECT f.fold::INT AS fold, coalesce(sum(c.n), 0) AS cases, coalesce(sum(c.n) FILTER (best IS NOT NULL), 0) AS known_cases,
  coalesce(sum(c.n) FILTER (best = c.next_id), 0) AS correct_cases,
  coalesce(sum(c.n) FILTER (best = c.next_id), 0) / sum(c.n) AS accuracy,
  coalesce(sum(c.n) FILTER (m.n IS NOT NULL), 0) AS scored_cases,
  sum(-ln(m.n / total) * c.n) / sum(c.n) FILTER (m.n IS NOT NULL) AS mean_loss
FROM folds f LEFT JOIN cnt c ON c.fold = f.fold LEFT JOIN best b ON b.fold = f.fold AND b.context = c.context
LEFT JOIN model m ON m.fold = f.fold AND m.context = c.context AND m.next_id = c.next_id
GROUP BY f.fold
"""
