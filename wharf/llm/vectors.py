"""Embedding vectors as exact integers, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.names import col


def grid_vectors(rows: DataFrame, scale: int, size: int | None = None, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """``(key, x)`` for every whole vector: each component times ``scale``, rounded down.

    Vectors that are null or hold a null, a NaN or an infinity are left out, and those of
    another length than ``size``. Other columns of ``rows`` are ignored, whatever their names.
    """
    whole = F.forall(col(vector), lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    if size is not None:
        whole = (F.size(col(vector)) == size) & whole
    return rows.where(whole).select(
        col(key).alias(key), F.transform(col(vector), lambda c: F.floor(c.cast("double") * scale)).alias("x"))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed(vectors: DataFrame, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors ``x`` of what ``terms`` returns for a matrix of them, exactly.

    ``terms`` returns one flat array of 64-bit integers. Every task adds its own up first, so that
    only that many numbers a task are shuffled and one such array reaches the driver. It holds
    Python's own integers, which never overflow; without any vector it is empty.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = terms(matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = (vectors.select("x").mapInArrow(partial, "place bigint, value bigint").groupBy("place")
            .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect())
    found = np.zeros(len(sums), object)
    for row in sums:
        found[row["place"]] = int(row["value"])
    return found
