"""Mix sources to target weights by repeating documents a Poisson number of times.

A source that should make up more of the mixture than it does now gets a mean repetition
rate above one, another a rate below. Each document draws its count by inverting the Poisson
distribution of its source's rate at a point that a hash of its id fixes: every run, and
every retry of a task, repeats the same documents. The copies are dealt out at random over
all partitions and put in random order there.

Documents of a null source form a source of their own. A source without a weight is left
out, as weight zero asks for. Null and empty texts are documents like any other. Documents
without an id draw by their text. An empty table gives an empty mixture.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.words import table
from wharf.session import stored


def damped_weights(sizes: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Weights that grow slower than the sources do: ``n_docs ** exponent``."""
    return sizes.select("source", F.pow("n_docs", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """``(source, rate)`` so that the mixture has ``epochs`` times the documents there are
    and each source its share of the weights."""
    joined = sizes.join(weights.select(F.col("source").alias("_s"), "weight"),
                        sizes["source"].eqNullSafe(F.col("_s"))).drop("_s")
    total = joined.agg(F.sum("weight").alias("w")).select(F.col("w").alias("_w"))
    all_docs = sizes.agg(F.sum("n_docs").alias("_n"))
    # Both are one row each.
    return joined.join(F.broadcast(total)).join(F.broadcast(all_docs)).select(
        "source", (F.lit(epochs) * F.col("_n") * F.col("weight") / F.col("_w") / F.col("n_docs")).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... up to where only rounding is left."""
    last = (rate + 10 * F.sqrt(rate) + 20).cast("int")
    terms = F.aggregate(
        F.sequence(F.lit(0), last), F.struct(F.lit(0.0).alias("log"), F.lit(0.0).alias("sum"),
                                             F.array().cast("array<double>").alias("steps")),
        lambda acc, k: _next_step(acc, k, rate))
    return F.when(rate > 0, terms["steps"]).otherwise(F.array(F.lit(1.0)))


def _next_step(acc: Column, k: Column, rate: Column) -> Column:
    log = F.when(k == 0, -rate).otherwise(acc["log"] + F.log(rate) - F.log(F.greatest(k, F.lit(1)).cast("double")))
    total = acc["sum"] + F.exp(log)
    return F.struct(log.alias("log"), total.alias("sum"), F.array_append(acc["steps"], total).alias("steps"))


def uniform(*values: Column | str | int) -> Column:
    """A number in [0, 1) that the values fix."""
    return F.shiftrightunsigned(F.xxhash64(*[F.lit(v) if isinstance(v, int) else v for v in values]), 11) / F.lit(2.0**53)


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with each row as often as it was drawn, numbered in ``_copy``, in random order."""
    known = stored(rates.select(F.col("source").alias("_source"), poisson_steps(F.col("rate")).alias("_steps")), "rates")
    own = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    count = F.size(F.filter("_steps", lambda step: step <= F.col("_at")))
    copies = (docs.withColumn("_at", uniform(own, seed))
              .join(known, docs["source"].eqNullSafe(F.col("_source")))
              .withColumn("_count", count).where("_count > 0")
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_count"))))
              .drop("_at", "_source", "_steps", "_count"))
    place = F.xxhash64(own, F.col("_copy"), F.lit(seed + 1))
    return copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, epochs: float = 1.0,
        seed: int = 0) -> DataFrame:
    """Mix ``docs`` to ``weights`` by source; without weights the large sources are damped."""
    sizes = stored(docs.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs")), "sources")
    if weights is None:
        wanted = damped_weights(sizes)
    else:
        wanted = docs.sparkSession.createDataFrame(
            [(s, float(w)) for s, w in weights.items()], "source string, weight double")
    return replicate(docs, repetition_rates(sizes, wanted, epochs), seed)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents mixed to damped source weights, with the number of each copy."""
    return mix(table(spark, base_dir, "documents")).withColumnRenamed("_copy", "copy_no")
