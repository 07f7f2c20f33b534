"""Document quality rules whose strictness depends on the host a document came from.

Every document is measured and held against two base rules, which reject it outright, and
a few soft rules. The failures of the soft rules are summed per host. A host with few
documents says little about itself, so its failure rate is shrunk towards the corpus by a
beta prior fitted to the rates of all hosts. The verdict on the host goes back to its
documents: on an ordinary host a document may fail one soft rule, on a poor host none.
A document that fails no rule is always kept, whatever its host.

Null and empty texts have no words and fail the base rules. Documents without a host are
judged as if on an ordinary host. Repeated rows are measured each for themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.words import space_words, table
from wharf.session import stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Characters that prose seldom holds.
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Rules:
    """Limits of the rules.

    A host is poor when its shrunk failure rate exceeds ``poor_rate`` and is also
    ``poor_ratio`` times the corpus rate or more.
    """

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_symbols_per_word: float = 0.1
    max_dup_lines_per_word: float = 0.02
    min_word_length: float = 2.0
    max_word_length: float = 12.0
    poor_rate: float = 0.3
    poor_ratio: float = 1.5


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The ``MEASURES`` of one text.

    ``n_repeat_words`` counts the words that lie in a three-word window occurring twice or
    more in the text; ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    words = space_words(text)
    if not words:
        return 0, 0, 0, 0, 0
    raw = text.encode()
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    inner = b"".join(words)
    continuation = np.count_nonzero(np.frombuffer(inner, np.int8) < -64)
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return (len(words), len(inner) - int(continuation), symbols, len(lines) - len(set(lines)),
            _repeated(words))


def _repeated(words: list[bytes]) -> int:
    n = len(words)
    if n < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    pairs = ids[:-2] * len(numbers) + ids[1:-1]
    if len(numbers) > 2_000_000:  # three numbers no longer fit one integer
        pairs = np.unique(pairs, return_inverse=True)[1]
    keys = pairs * len(numbers) + ids[2:]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(n - 2, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= twice
    return int(np.count_nonzero(covered))


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a struct column ``_measures``; the documents stay where they are."""
    kind = "struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">"

    @F.arrow_udf(kind)
    def measures(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = np.array([measure(t.as_py()) for t in batch], np.int64).reshape(-1, len(MEASURES))
            yield pa.StructArray.from_arrays(
                [pa.array(np.ascontiguousarray(rows[:, i])) for i in range(len(MEASURES))], list(MEASURES))

    return docs.withColumn("_measures", measures(F.col(text_col)))


def base_failed(m: Column, rules: Rules) -> Column:
    return ((m["n_words"] < rules.min_words)
            | (m["n_repeat_words"] > rules.max_repeat_share * m["n_words"]))


def soft_failures(m: Column, rules: Rules) -> Column:
    """How many of the soft rules a measured document fails."""
    n = m["n_words"]
    failed = [m["n_symbols"] > rules.max_symbols_per_word * n,
              m["n_dup_lines"] > rules.max_dup_lines_per_word * n,
              (m["word_chars"] < rules.min_word_length * n) | (m["word_chars"] > rules.max_word_length * n)]
    return sum((f.cast("int") for f in failed[1:]), failed[0].cast("int"))


def host_verdicts(measured: DataFrame, host: Column, rules: Rules) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and ``poor``.

    The prior's mean and strength come from the mean and the variance of the hosts' rates
    (method of moments); both are sums over hosts, taken in Spark.
    """
    failed = base_failed(F.col("_measures"), rules) | (soft_failures(F.col("_measures"), rules) > 0)
    hosts = stored(measured.groupBy(host.alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(failed.cast("long")).alias("n_failed"))
        .where("host IS NOT NULL"), "hosts")
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(F.sum("n_failed").alias("f"), F.sum("n_docs").alias("n"), F.count(F.lit(1)).alias("hosts"),
                      F.sum(F.lit(1.0) / F.col("n_docs")).alias("inverse"), F.var_pop(rate).alias("spread")).first()
    mean = (total["f"] or 0) / max(total["n"] or 0, 1)
    within = mean * (1 - mean)
    # What the rates vary beyond the chance that lies in counting few documents.
    noise = within * (total["inverse"] or 0.0) / max(total["hosts"], 1)
    between = max((total["spread"] or 0.0) - noise, 1e-6)
    strength = min(max(within / between - 1, 1.0), 1e6)
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return (hosts.withColumn("failure_rate", shrunk)
            .withColumn("poor", (F.col("failure_rate") > rules.poor_rate)
                        & (F.col("failure_rate") > rules.poor_ratio * mean)))


def judge(docs: DataFrame, text_col: str = "text", host_col: str = "source",
          rules: Rules = Rules()) -> DataFrame:
    """``docs`` with a struct column ``_verdict``: the measures, ``base_failed``,
    ``soft_failed``, ``poor_host`` and ``kept``.

    The texts are measured twice, once for the hosts and once for the verdicts; that costs
    less than moving or storing them.
    """
    measured = with_measures(docs, text_col)
    verdicts = host_verdicts(measured, F.col(host_col), rules).select(
        F.col("host").alias("_host"), F.col("poor").alias("_poor"))
    m, soft = F.col("_measures"), F.col("_soft")
    base, poor = base_failed(m, rules), F.coalesce(F.col("_poor"), F.lit(False))
    return (measured.join(verdicts, F.col(host_col) == F.col("_host"), "left")
            .withColumn("_soft", soft_failures(m, rules))
            .withColumn("_verdict", F.struct(
                *[m[c].alias(c) for c in MEASURES], base.alias("base_failed"), soft.alias("soft_failed"),
                poor.alias("poor_host"),
                (~base & (soft <= F.when(poor, 0).otherwise(1))).alias("kept")))
            .drop("_measures", "_soft", "_host", "_poor"))


def drop_poor_documents(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    return judge(docs, rules=rules).where("_verdict.kept").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "source")
    return judge(docs).select(
        "doc_id", *[f"_verdict.{c}" for c in (*MEASURES, "base_failed", "kept", "soft_failed", "poor_host")])
