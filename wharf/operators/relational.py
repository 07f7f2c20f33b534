"""Joins and aggregates used across the jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.names import col


def inner_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    return left.join(right, on, "inner")


def having_all(df: DataFrame, key: list[str], member: str, required: Iterable[str]) -> DataFrame:
    """Keys having every required member (relational division), compared exactly."""
    required = list(dict.fromkeys(required))
    return (df.where(col(member).isin(required))
            .groupBy(*key).agg(F.count_distinct(col(member)).alias("_n"))
            .where(F.col("_n") == len(required)).drop("_n"))


def group_mean(df: DataFrame, key: str, value: str, out: str = "mean") -> DataFrame:
    return df.groupBy(key).agg(F.avg(value).alias(out))
