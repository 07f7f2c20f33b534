"""Version logs: several rows per key, each a state valid from its change time.

The latest-version and deduplication operators are aggregates with a map-side partial
step, so a key holding a large share of the rows is reduced in every task before the
shuffle. Only the validity interval needs an ordered window, and it runs over distinct
versions, split by a time bucket so that one key's history is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.names import col
from wharf.session import stored


def latest_per_key(df: DataFrame, key: list[str], order: list[Column | str],
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    ``order`` columns compare left to right; wrap one in ``F.negative`` (or similar) to
    prefer the smallest value. Rows equal in ``order`` must be copies.
    """
    columns = columns or [c for c in df.columns if c not in key]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    winner = F.max_by(F.struct(*[col(c) for c in columns]),
                      F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)]))
    return (df.groupBy(*[col(k) for k in key]).agg(winner.alias("_w"))
            .select(*[col(k) for k in key], *[F.col("_w").getField(c).alias(c) for c in columns]))


def drop_older_copies(df: DataFrame, key: list[str], order: list[Column | str]) -> DataFrame:
    """As ``latest_per_key`` where few keys have several rows: the whole rows of all others need no shuffle.

    ``df`` must give the same rows when it is read again.
    """
    copied = stored(df.groupBy(*[col(k).alias(f"_k{i}") for i, k in enumerate(key)]).count().where("count > 1").drop("count"), "copied-keys")
    same = reduce(and_, [col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(key)])
    last = latest_per_key(df.join(copied, same, "left_semi"), key, order)
    return last.unionByName(df.join(copied, same, "left_anti"))


def validity_intervals(versions: DataFrame, key: str, ts: str,
                       bucket: Column | None = None) -> DataFrame:
    """Add ``valid_to`` (the next greater ``ts`` of the same key) and ``is_current``.

    ``versions`` must hold one row per ``(key, ts)``. Rows are first split by ``bucket``
    (a coarse function of ``ts``, by default its day), so the ordered window runs per
    ``(key, bucket)``; the last version of a bucket takes the first ``ts`` of the key's
    next non-empty bucket, found from a per-bucket summary that is one row per bucket.
    """
    bucket = bucket if bucket is not None else F.date_trunc("day", F.col(ts))
    b = versions.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(ts)
    local = b.withColumn("_next", F.lead(ts).over(w))
    firsts = b.groupBy(key, "_bucket").agg(F.min(ts).alias("_first"))
    nb = Window.partitionBy(key).orderBy("_bucket")
    follow = firsts.withColumn("_next_bucket_first", F.lead("_first").over(nb)).drop("_first")
    out = (local.join(follow, [key, "_bucket"], "left")
           .withColumn("valid_to", F.coalesce("_next", "_next_bucket_first"))
           .withColumn("is_current", F.col("valid_to").isNull())
           .drop("_next", "_next_bucket_first", "_bucket"))
    return out


def next_marked(rows: DataFrame, key: list[str], ts: str, mark: str, name: str) -> DataFrame:
    """Add as ``name`` the earliest ``ts``, from a row's own on, of a row of the same key with ``mark`` true.

    Rows are first split by day, so that the ordered window never holds a whole key; days
    without a later marked row take it from the next day that has one.
    """
    marked = F.min(F.when(col(mark), col(ts)))
    days = rows.withColumn("_day", F.date_trunc("day", col(ts)))
    # Falling order makes the frame grow at its end, so that each row is read once.
    onward = Window.partitionBy(*key, "_day").orderBy(F.desc(ts)).rangeBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy(*key).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    follow = days.groupBy(*key, "_day").agg(marked.alias("_first")).select(
        *key, "_day", F.min("_first").over(later).alias("_later"))
    return (days.withColumn("_own", marked.over(onward)).join(follow, [*key, "_day"])
            .withColumn(name, F.coalesce("_own", "_later")).drop("_own", "_later", "_day"))


def latest_marked(rows: DataFrame, key: list[str], ts: str, mark: str, value: str, name: str) -> DataFrame:
    """Add as ``name`` the ``value`` of the latest row of the same key with ``mark`` true, up to a row's own ``ts``.

    An equal time counts; marked rows of one key and time must be copies. As in ``next_marked``, no
    ordered window holds more than a key's rows of one day.
    """
    marked = F.max(F.when(col(mark), F.struct(col(ts).alias("at"), col(value).alias("value"))))
    days = rows.withColumn("_day", F.date_trunc("day", col(ts)))
    upto = Window.partitionBy(*key, "_day").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.groupBy(*key, "_day").agg(marked.alias("_last")).select(*key, "_day", F.max("_last").over(earlier).alias("_before"))
    return (days.withColumn("_own", marked.over(upto)).join(before, [*key, "_day"], "left")
            .withColumn(name, F.coalesce("_own", "_before")["value"]).drop("_own", "_before", "_day"))
