"""Revenue-plan reload for the most recent posting periods.

The two month ends before ``as_of`` select at most two posting periods (their stored
end dates are one day early, hence ``end_offset_days``). The chosen period ids are few,
so they are collected and pushed into the fact scan as a literal ``IN`` filter, which
the Parquet reader (or a JDBC source) applies before any row reaches Spark. When no
period matches, every row is reloaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.plans.common import load_time, table, ts_lit, warehouse_for
from wharf.session import stored
from wharf.sinks.audit import RunLog
from wharf.sinks.warehouse import Warehouse

AS_OF = dt.date(2024, 11, 15)


def month_ends_before(as_of: dt.date, months: int = 2) -> list[dt.date]:
    """Last days of the ``months`` months before the month of ``as_of``, latest first."""
    out, first = [], as_of.replace(day=1)
    for _ in range(months):
        last = first - dt.timedelta(days=1)
        out.append(last)
        first = last.replace(day=1)
    return out


def recent_periods(facts: DataFrame, periods: DataFrame, as_of: dt.date, count: int = 2,
                   end_offset_days: int = 1) -> DataFrame:
    """Posting periods ending on one of the month ends before ``as_of`` that the facts
    name, greatest id first, at most ``count``; columns ``postingperiod`` and ``rank``."""
    ends = [F.lit(d) for d in month_ends_before(as_of, count)]
    candidates = periods.where((F.col("isposting") == "T")
                               & F.date_add("enddate", end_offset_days).isin(ends)).select("id")
    ids = [r["id"] for r in candidates.collect()]
    if not ids:
        return facts.sparkSession.createDataFrame([], "postingperiod bigint, rank int")
    named = (facts.where(F.col("postingperiod").isin(ids)).select("postingperiod").distinct())
    chosen = sorted((r["postingperiod"] for r in named.collect()), reverse=True)[:count]
    return facts.sparkSession.createDataFrame(
        [(p, i) for i, p in enumerate(chosen, start=1)], "postingperiod bigint, rank int")


def recent_period_slice(facts: DataFrame, periods: DataFrame, as_of: dt.date,
                        on_empty: str = "all") -> DataFrame:
    """Facts of the chosen periods; with none chosen, all facts (``on_empty='all'``) or none."""
    chosen = [r["postingperiod"] for r in recent_periods(facts, periods, as_of).collect()]
    if chosen:
        return facts.where(F.col("postingperiod").isin(chosen))
    return facts if on_empty == "all" else facts.limit(0)


def recent_posting_periods(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The at most two most recent posting periods matching the month ends before ``as_of``."""
    return recent_periods(table(spark, base_dir, "planned_revenue"),
                          table(spark, base_dir, "accounting_periods"), as_of)


def revenue_period_load(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF,
                        warehouse: Warehouse | None = None, run_id: int | None = None,
                        loaded_at: dt.datetime | None = None) -> DataFrame:
    """Reload planned revenue of the recent posting periods (all revenue when none match).

    The rows are staged and validated before the target's rows are replaced; the
    target keeps its definition.
    """
    wh = warehouse_for(spark, warehouse)
    facts = table(spark, base_dir, "planned_revenue")
    rows = recent_period_slice(facts, table(spark, base_dir, "accounting_periods"), as_of)
    rows = rows.withColumn("date_inserted", ts_lit(load_time(loaded_at)))
    with RunLog(wh, "revenue_period_load", run_id) as log:
        written = wh.truncate_load("planned_revenue", rows)
        log.step("load data to database", written)
        log.records = written
    return wh.read("planned_revenue")


def covered_periods(periods: DataFrame) -> DataFrame:
    """Every period (``above``) with itself and each period below it (``below``), at any depth.

    Each pass joins the pairs with themselves and so doubles the depth they span; it stops once no
    pair is new, also where parents form a circle. Unknown parents cover nothing.
    """
    known = periods.select(F.col("id").alias("above"))
    links = periods.select(F.col("parent").alias("above"), F.col("id").alias("below")).join(known, "above")
    pairs = stored(known.withColumn("below", F.col("above")).unionByName(links).distinct(), "periods")
    found, before = pairs.count(), -1
    while found > before:
        upper, lower = pairs.withColumnRenamed("below", "_mid"), pairs.withColumnRenamed("above", "_mid")
        pairs = stored(upper.join(lower, "_mid").select("above", "below").distinct(), "periods")
        found, before = pairs.count(), found
    return pairs


def period_rollup(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Planned, posted and recognized amounts of every period with all periods below it, and of the
    posted amount what was planned outside them.

    Amounts are first summed by pair of periods, so that the joins see no single revenue row.
    """
    covers = covered_periods(periods)
    sums = facts.groupBy("plannedperiod", "postingperiod").agg(
        F.sum("amount").alias("amount"), F.sum(F.when(F.col("isrecognized") == "T", F.col("amount"))).alias("recognized"))
    planned = (sums.join(covers.withColumnRenamed("below", "plannedperiod"), "plannedperiod")
               .groupBy(F.col("above").alias("id")).agg(F.sum("amount").alias("planned_amount")))
    inside = covers.select("above", F.col("below").alias("plannedperiod"), F.lit(True).alias("_inside"))
    posted = (sums.join(covers.withColumnRenamed("below", "postingperiod"), "postingperiod")
              .join(inside, ["above", "plannedperiod"], "left").groupBy(F.col("above").alias("id"))
              .agg(F.sum("amount").alias("posted_amount"), F.sum("recognized").alias("recognized_amount"),
                   F.sum(F.when(F.col("_inside").isNull(), F.col("amount"))).alias("moved_in_amount")))
    amounts = ["planned_amount", "posted_amount", "recognized_amount", "moved_in_amount"]
    return periods.select("id", "periodname").join(planned, "id", "left").join(posted, "id", "left").select(
        "id", "periodname", *[F.coalesce(a, F.lit(0)).cast("decimal(28,2)").alias(a) for a in amounts])


def revenue_period_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of every month, quarter and year of the accounting calendar."""
    return period_rollup(table(spark, base_dir, "planned_revenue"), table(spark, base_dir, "accounting_periods"))


# -- reference SQL (DuckDB) -----------------------------------------------------------------

RECENT_POSTING_PERIODS_SQL = """
WITH c AS (
  SELECT id FROM accounting_periods
  WHERE isposting = 'T'
    AND enddate + INTERVAL 1 DAY IN (DATE '2024-10-31', DATE '2024-09-30')
    AND id IN (SELECT postingperiod FROM planned_revenue WHERE postingperiod IS NOT NULL)
)
SELECT id AS postingperiod, row_number() OVER (ORDER BY id DESC)::INT AS rank
FROM c ORDER BY id DESC LIMIT 2
"""

REVENUE_PERIOD_LOAD_SQL = f"""
WITH chosen AS ({RECENT_POSTING_PERIODS_SQL})
SELECT *, now() AS date_inserted FROM planned_revenue
WHERE postingperiod IN (SELECT postingperiod FROM chosen)
   OR NOT EXISTS (SELECT 1 FROM chosen)
"""

REVENUE_PERIOD_ROLLUP_SQL = """
WITH RECURSIVE covers AS (
  SELECT id AS above, id AS below FROM accounting_periods
  UNION SELECT c.above, p.id FROM covers c JOIN accounting_periods p ON p.parent = c.below
),
planned AS (SELECT above, sum(amount) AS planned FROM planned_revenue JOIN covers ON below = plannedperiod GROUP BY 1),
posted AS (
  SELECT c.above, sum(amount) AS posted, sum(amount) FILTER (isrecognized = 'T') AS recognized,
    sum(amount) FILTER (i.above IS NULL) AS moved
  FROM planned_revenue r JOIN covers c ON c.below = r.postingperiod
  LEFT JOIN covers i ON i.above = c.above AND i.below = r.plannedperiod GROUP BY 1
)
SELECT id, periodname, coalesce(planned, 0) AS planned_amount, coalesce(posted, 0) AS posted_amount,
  coalesce(recognized, 0) AS recognized_amount, coalesce(moved, 0) AS moved_in_amount
FROM accounting_periods p LEFT JOIN planned a ON a.above = p.id LEFT JOIN posted b ON b.above = p.id
"""
