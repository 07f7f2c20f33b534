"""Toxicity classifier trained from confirmed toxic examples and unlabelled text.

Few toxic documents are confirmed, and what nobody has confirmed may be toxic or not. The
training therefore treats all other text as a mixture: its risk as harmless text, less the
share that the known toxic part of the mixture must have in that, estimates the risk on harmless
documents. Where this estimate falls below zero the model is fitting single examples, and
the step is taken back (non-negative positive-unlabelled learning). The model is logistic
over the presence of hashed words and is trained with numpy on a bounded sample; every
document is scored in Spark.

Null and empty texts have no words and get the score of such a text. Labels that are null
count as unlabelled, repeated rows as examples of their own. Without any toxic example
nothing can be learned, and every score is the class prior 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.words import alnum_words, table

BUCKETS = 1 << 20

#: Lengths of the beginnings of words, in bytes.
PREFIXES = (4, 5, 6)


@dataclass(frozen=True)
class Training:
    """``max_positive`` and ``max_unlabelled`` bound the documents that the training sees."""

    max_positive: int = 3000
    max_unlabelled: int = 9000
    min_documents: int = 8
    min_excess: float = 4.0
    steps: int = 1000
    rate: float = 0.05
    sparsity: float = 2e-2
    seed: int = 0


@dataclass(frozen=True)
class Model:
    """``buckets`` are sorted word hashes with one weight each; other words weigh nothing."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        words = word_buckets(text)
        at = np.minimum(np.searchsorted(self.buckets, words), max(len(self.buckets) - 1, 0))
        known = self.buckets[at] == words if len(self.buckets) else np.zeros(len(words), bool)
        return float(_sigmoid(self.bias + self.weights[at[known]].sum() if known.any() else self.bias))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def word_buckets(text: str | None) -> np.ndarray:
    """The different words of a text and their beginnings, as sorted hashes. Beginnings stand
    for a word in all its endings."""
    words = set(alnum_words(text))
    parts = words.union(*({b"^" + w[:n] for w in words if len(w) > n} for n in PREFIXES))
    return np.unique(np.fromiter((xxhash.xxh32_intdigest(w) % BUCKETS for w in parts), np.int64, len(parts)))


def train(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
          options: Training = Training()) -> Model:
    """Minimise ``prior * E+[l(+)] + max(0, Eu[l(-)] - prior * E+[l(-)])`` by Adam steps."""
    if not positive or not unlabelled:
        return Model(np.empty(0, np.int64), np.empty(0), -35.0)
    docs = positive + unlabelled
    sizes = np.array([len(d) for d in docs])
    flat = np.concatenate(docs)
    buckets = _telling_words(positive, unlabelled, options)
    at = np.minimum(np.searchsorted(buckets, flat), max(len(buckets) - 1, 0))
    known = buckets[at] == flat if len(buckets) else np.zeros(len(flat), bool)
    owner, col = np.repeat(np.arange(len(docs)), sizes)[known], at[known]
    n = len(positive)
    weights, bias = np.zeros(len(buckets)), np.log(prior / (1 - prior))
    first, second = np.zeros(len(buckets) + 1), np.zeros(len(buckets) + 1)
    for step in range(1, options.steps + 1):
        p = _sigmoid(np.bincount(owner, weights[col], len(docs)) + bias)
        loss = -np.log(np.maximum(1 - p, 1e-15))  # of calling a document harmless
        harmless = loss[n:].mean() - prior * loss[:n].mean()
        # Gradients by the logit: of l(+) it is p - 1, of l(-) it is p.
        slope = np.concatenate([-prior * p[:n] / n, p[n:] / len(unlabelled)])
        if harmless >= 0:
            slope[:n] += prior * (p[:n] - 1) / n
        else:
            slope = -slope
        gradient = np.append(np.bincount(col, slope[owner], len(buckets)), slope.sum())
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient**2 - second)
        move = options.rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
        # Words that others make superfluous, as those of a copied text, go back to zero.
        weights = np.sign(weights) * np.maximum(np.abs(weights) - options.rate * options.sparsity, 0)
    return Model(buckets, weights, float(bias))


def _telling_words(positive: list[np.ndarray], unlabelled: list[np.ndarray], options: Training) -> np.ndarray:
    """Words in more toxic examples than chance allows, by ``min_excess`` standard errors."""
    words, seen = np.unique(np.concatenate(positive), return_counts=True)
    often = seen >= min(options.min_documents, len(positive))
    words, seen = words[often], seen[often]
    others = np.bincount(np.concatenate(unlabelled), minlength=BUCKETS)[words]
    expected = (others + seen) / (len(unlabelled) + len(positive)) * len(positive)
    return words[seen - expected >= options.min_excess * np.sqrt(expected)]


def fit(docs: DataFrame, labels: DataFrame, options: Training = Training()) -> Model:
    """Train on ``docs`` (doc_id, text) of which ``labels`` (doc_id, toxic) confirm some.

    The class prior is the share of toxic documents among all labels. The unlabelled sample is
    drawn from all documents. Both samples are the documents whose ids hash lowest.
    """
    counts = labels.agg(F.avg(F.col("toxic").cast("double")).alias("prior")).first()
    prior = min(max(counts["prior"] or 0.0, 1e-4), 0.5)

    @F.arrow_udf("array<bigint>")
    def buckets(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([word_buckets(t.as_py()) for t in batch], pa.list_(pa.int64()))

    def sample(ids: DataFrame, most: int) -> list[np.ndarray]:
        chosen = ids.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(options.seed))).limit(most)
        rows = docs.join(F.broadcast(chosen), "doc_id").select(buckets("text").alias("words")).toArrow()
        return [np.asarray(w.values) for w in rows.column(0)]

    return train(sample(labels.where("toxic = 1"), options.max_positive), sample(docs, options.max_unlabelled),
                 prior, options)


def with_score(docs: DataFrame, model: Model, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that a text is toxic."""

    @F.arrow_udf("double")
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([model.score(t.as_py()) for t in batch], pa.float64())

    return docs.withColumn(name, scores(F.col(text_col)))


def in_held_out_fold(doc_id: Column) -> Column:
    """One fifth of all ids, never learned from."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0, F.lit(True))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every document by a model that never saw the held-out fold's labels."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    seen = ~in_held_out_fold(F.col("doc_id"))
    model = fit(docs.where(seen), table(spark, base_dir, "labels").select("doc_id", "toxic").where(seen))
    return with_score(docs, model).select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "score",
                                          (F.col("score") >= 0.5).cast("int").alias("predicted"))
