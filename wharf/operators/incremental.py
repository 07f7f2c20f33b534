"""Incremental extraction against a high-water mark.

The target's own greatest change time is the watermark. The bound is inclusive, so a
version changed in the same second as the watermark is not lost, and versions already
stored are removed by an anti join on ``(key, change time)``: a rerun appends nothing.
Only target rows at the watermark can collide with the batch, so the anti join reads the
target's boundary rows, not the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_utc(value: dt.datetime) -> dt.datetime:
    """An aware UTC datetime; a naive one (as Spark collects them) is read as local time."""
    return value.astimezone(dt.timezone.utc)


def high_watermark(df: DataFrame, ts: Column | str):
    """Greatest change time of ``df`` (collected: one value), or None when empty."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return df.select(F.max(ts).alias("w")).first()["w"]


def changed_since(df: DataFrame, ts: str, watermark, text: str | None = None) -> DataFrame:
    """Rows whose change time ``ts`` is at or after ``watermark`` (all rows when it is None).

    ``text`` names the ISO-8601 column that ``ts`` was parsed from. A parsed value cannot be
    compared inside a Parquet scan but text can, so the date one day before the watermark (no zone
    offset is larger) bounds what is read, and the exact comparison follows.
    """
    if watermark is None:
        return df
    exact = F.col(ts) >= F.lit(watermark)
    if text is None:
        return df.where(exact)
    day = (as_utc(watermark) - dt.timedelta(days=1)).strftime("%Y-%m-%d")
    return df.where((F.col(text) >= F.lit(day)) & exact)


def incremental_batch(source: DataFrame, target: DataFrame | None, key: list[str], ts: str,
                      watermark=None, text: str | None = None) -> tuple[DataFrame, object]:
    """Rows of ``source`` changed at or after the target's watermark and not yet stored.

    ``ts`` names a timestamp column present in both frames. Returns the batch (copies of
    one version still present) and the watermark used; with an empty or absent target
    the batch is the whole source. ``text`` is as in ``changed_since`` and bounds the source.
    """
    if watermark is None and target is not None:
        watermark = high_watermark(target, ts)
    if watermark is None:
        return source, None
    fresh = changed_since(source, ts, watermark, text)
    stored = target.where(F.col(ts) >= F.lit(watermark)).select(*key, ts).distinct()
    return fresh.join(stored, key + [ts], "left_anti"), watermark


def changed_keys(parent: DataFrame, key: str, synced: str, since, until=None) -> DataFrame:
    """Distinct keys with a row synced in ``(since, until]``; none when the bounds meet."""
    until = until if until is not None else high_watermark(parent, synced)
    if until is None or since is None or as_utc(until) <= as_utc(since):
        return parent.sparkSession.createDataFrame(
            [], f"{key} {dict(parent.dtypes)[key]}, next_watermark timestamp")
    return (parent.where((F.col(synced) > F.lit(since)) & (F.col(synced) <= F.lit(until)))
            .select(key).distinct()
            .withColumn("next_watermark", F.lit(until).cast("timestamp")))
