"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; the root is the smallest node.

    Alternates two steps until no edge moves: every node passes its smallest neighbour to
    its larger neighbours, then to its smaller ones. Both keep the components whole and
    shorten the paths, so that even long chains take few rounds. Each round is an aggregate
    with a map-side part and a join that adaptive execution splits where a node is hot;
    the edges of a round are written to the shared folder, which cuts the lineage.
    Nulls and loops are no edges; an empty input gives an empty result.
    """
    current = stored(_ordered(edges), "edges")
    while True:
        moved = stored(_smaller_step(_larger_step(current)), "edges")
        if _fingerprint(moved) == _fingerprint(current):
            break
        current = moved
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(nodes.select(F.col("root").alias("node"), "root").distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, larger end first."""
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct())


def _larger_step(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m")).select(
        "n", F.least("n", "m").alias("m"))
    # Of an edge, only the larger end moves to the smallest neighbour of the smaller end.
    return _ordered(edges.join(least, edges["b"] == least["n"]).select("a", F.col("m").alias("b")))


def _smaller_step(edges: DataFrame) -> DataFrame:
    least = edges.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
    moved = edges.join(least, edges["a"] == least["n"]).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _ordered(moved.unionByName(least.select(F.col("n").alias("a"), F.col("m").alias("b"))))


def _fingerprint(edges: DataFrame):
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
