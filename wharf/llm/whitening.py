"""Whitening of embeddings: their leading components, made uncorrelated and of variance one.

Mean and covariance come from every different vector once, so that copies carry no weight. Both
are exact: components are integers, and the covariance is summed from vectors centred near their
mean. It has a row for each dimension, not for each vector, so one machine finds its
eigenvectors (see ``wharf.llm.contour_eigen``), which then travel to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.contour_eigen import leading_eigenpairs
from wharf.llm.vectors import grid_vectors, matrix, summed
from wharf.llm.words import table
from wharf.names import col
from wharf.session import stored


@dataclass
class Whitening:
    """What ``fit`` learned from ``n`` vectors."""

    n: int
    #: An integer point near the mean, and what the ``n`` vectors less it sum to.
    centre: np.ndarray
    rest: list[int]
    #: Variance of each component, falling, and the components as columns.
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    #: How far the covariance of the whitened vectors is from the identity matrix.
    identity_error: float


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn from all different vectors ``x`` of one length; None where there is none."""
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    n, *sums = summed(distinct, lambda x: np.array([len(x), *x.sum(0)])).tolist() or [0]
    if not n:
        return None
    size, centre = len(sums), np.array([s // n for s in sums], np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        x = x - centre
        # Floating-point products are faster and exact as long as no sum leaves 53 bits.
        exact = float(np.abs(x).max()) ** 2 * len(x) < 1 << 53
        return (x.T.astype(float) @ x.astype(float)).astype(np.int64).reshape(-1) if exact else (x.T @ x).reshape(-1)

    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    squares = summed(distinct, products).reshape(size, size)
    covariance = np.array([[(n * int(squares[i, j]) - rest[i] * rest[j]) / (n * n) for j in range(size)]
                           for i in range(size)])
    variances, found = leading_eigenpairs(covariance, components)
    # Whitening is linear, so the covariance of its results follows from that of the vectors.
    whitened = found.T @ covariance @ found / np.sqrt(np.outer(variances, variances))
    error = float(np.abs(whitened - np.eye(len(variances))).max(initial=0))
    return Whitening(n, centre, rest, variances, found, float(np.trace(covariance)), error)


def whiten(vectors: DataFrame, fitted: Whitening, key: str = "vec_id") -> DataFrame:
    """One row per vector and component: ``key``, ``component`` from 1 and ``whitened``, with ``n``
    and ``deviation``, n squared times the vector's squared distance from the mean, exactly."""
    count = len(fitted.variances)
    below = np.array([r / fitted.n for r in fitted.rest])
    onto = fitted.components / np.sqrt(fitted.variances)
    # Products with the rest of the mean, in two parts that each fit 64 bits.
    high, low = (np.array(part, np.int64) for part in zip(*(divmod(r, 1 << 24) for r in fitted.rest)))
    columns = [key, "component", "whitened", "square", "high", "low"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(1)) - fitted.centre
                exact = [np.einsum("ij,ij->i", x, x), x @ high, x @ low]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), count))),
                     pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                     pa.array(((x - below) @ onto).reshape(-1)), *[pa.array(np.repeat(e, count)) for e in exact]], columns)

    schema = vectors.select(col(key)).schema
    for name, kind in zip(columns[1:], ("integer", "double", "long", "long", "long")):
        schema = schema.add(name, kind)
    n, squared = F.lit(fitted.n).cast("decimal(38,0)"), sum(r * r for r in fitted.rest)
    product = F.col("high").cast("decimal(38,0)") * (1 << 24) + F.col("low")
    return vectors.select(col(key), "x").mapInArrow(project, schema).select(
        col(key), "component", F.lit(fitted.n).cast("bigint").alias("n"),
        (n * (n * F.col("square") - 2 * product) + F.lit(str(squared)).cast("decimal(38,0)")).alias("deviation"), "whitened")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first four whitened components of every landed embedding, with how much of the
    variance each explains.

    Fewer components come back where the vectors span fewer dimensions, and no row where all
    vectors are equal. Of vectors of different lengths, only those of the commonest take part.
    ``deviation`` is null beyond 64 bits.
    """
    vectors = stored(grid_vectors(table(spark, base_dir, "embeddings"), 256), "vectors")
    sizes = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 0
    vectors = vectors.where(F.size("x") == size)
    fitted = fit(vectors, components=4)
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances])
    return whiten(vectors, fitted).select(
        "vec_id", "component", "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"), "whitened",
        F.element_at(shares, F.col("component")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
