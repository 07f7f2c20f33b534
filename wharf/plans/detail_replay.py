"""The ticket detail loads replayed month by month, and how well they keep up."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.time import parse_utc
from wharf.operators.incremental import as_utc, high_watermark
from wharf.operators.versions import next_marked
from wharf.plans.common import table, ts_lit, warehouse_for
from wharf.plans.details import batch_requests, detail_targets
from wharf.plans.requests import REQUEST, load_details
from wharf.sinks.audit import RunLog
from wharf.sinks.warehouse import Warehouse
from wharf.sources.replies import ENDPOINT_MEMBER, classify_replies

REPLAY_TARGETS = {"metrics": "replayed_metrics", "slas": "replayed_slas", "side_conversations": "replayed_side_conversations"}
LEDGER, MARKS = "replayed_requests", "replayed_months"


def months(tickets: DataFrame) -> Iterator[tuple[dt.datetime, dt.datetime]]:
    """Start and end of every calendar month (UTC) in which a ticket row was synced, gaps included."""
    first, last = tickets.agg(F.min("synced_at"), F.max("synced_at")).first()
    if first is None:
        return
    start, last = as_utc(first).replace(day=1, hour=0, minute=0, second=0, microsecond=0), as_utc(last)
    while start <= last:
        end = (start + dt.timedelta(days=32)).replace(day=1)
        yield start, end
        start = end


def detail_load_replay(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the details of all tickets in monthly runs and return what became of every request.

    A month's run sees the tickets synced and the replies requested in it, and tries again whatever
    no earlier run found a reply for. Months that the warehouse has loaded are not loaded again.
    """
    wh = warehouse_for(spark, warehouse)
    tickets, replies = table(spark, base_dir, "tickets"), table(spark, base_dir, "detail_replies")
    done = high_watermark(wh.read(MARKS), "run") if wh.exists(MARKS) else 0
    for start, end in months(tickets):
        run = int(f"{start:%Y%m%d}")
        if run <= (done or 0):
            continue
        with RunLog(wh, "detail_load_replay", run) as log:
            synced = tickets.where((F.col("synced_at") >= F.lit(start)) & (F.col("synced_at") < F.lit(end)))
            landed = replies.where((F.col("requested_at") >= F.lit(start)) & (F.col("requested_at") < F.lit(end)))
            log.records = load_details(wh, LEDGER, batch_requests(synced, list(REPLAY_TARGETS)), landed,
                                       detail_targets(REPLAY_TARGETS, date_inserted=ts_lit(end)), log)
            # The watermark moves only once the details and the ledger are stored.
            wh.append(MARKS, spark.createDataFrame([(run,)], "run bigint"))
    if not wh.exists(LEDGER):
        return spark.createDataFrame([], "endpoint string, ticket_id bigint, opened_run date, loaded_run date, "
                                         "reply_id bigint, failed_runs int")
    day = lambda c: F.to_date(F.col(c).cast("string"), "yyyyMMdd")
    answered = F.col("reply_id").isNotNull()
    return wh.read(LEDGER).groupBy(*REQUEST).agg(
        F.min(F.when(answered, F.col("run"))).alias("loaded"), F.max("reply_id").alias("reply_id"),
        F.count_distinct(F.when(~answered, F.col("run"))).cast("int").alias("failed_runs")).select(
        "endpoint", "ticket_id", day("opened_run").alias("opened_run"), day("loaded").alias("loaded_run"),
        "reply_id", "failed_runs")


def fetch_lags(tickets: DataFrame, replies: DataFrame) -> DataFrame:
    """``(endpoint, lag)`` for every ticket version: the microseconds from its first sync to the
    next usable reply of its ticket, null where none came."""
    synced = tickets.groupBy("id", parse_utc("updated_at").alias("_version")).agg(
        F.min("synced_at").alias("at"), F.min_by("status", "synced_at").alias("status"))
    versions = (synced.select(F.explode(F.array(*map(F.lit, ENDPOINT_MEMBER))).alias("endpoint"),
                              F.col("id").alias("ticket_id"), "at", "status")
                .where(~((F.col("endpoint") == "side_conversations") & F.col("status").eqNullSafe("deleted")))
                .select("endpoint", "ticket_id", "at", F.lit(False).alias("reply")))
    usable = classify_replies(replies).where("route = 'parsed'").select(
        "endpoint", "ticket_id", F.col("requested_at").alias("at"), F.lit(True).alias("reply"))
    timeline = next_marked(versions.unionByName(usable), ["endpoint", "ticket_id"], "at", "reply", "answered_at")
    return timeline.where(~F.col("reply")).select(
        "endpoint", (F.unix_micros("answered_at") - F.unix_micros("at")).alias("lag"))


def exact_percentile(values: DataFrame, key: str, value: str, share: float, width: int) -> DataFrame:
    """Per ``key``, the smallest ``value`` that at least ``share`` of the rows do not exceed.

    Whole numbers are first counted in bins of ``width``; only the bin that holds the answer is then
    counted value by value, so that no task sorts or keeps all values of a key. Nulls don't count.
    """
    filled = values.where(F.col(value).isNotNull()).select(key, value, F.floor(F.col(value) / width).alias("_bin"))
    bins = filled.groupBy(key, "_bin").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy(key).orderBy("_bin")
    found = (bins.select("*", F.sum("n").over(upto).alias("_upto"), F.sum("n").over(Window.partitionBy(key)).alias("_all"))
             .select("*", F.ceil(F.col("_all") * F.lit(str(share)).cast("decimal(10,6)")).alias("_rank"))
             .where("_upto >= _rank AND _upto - n < _rank").select(key, "_bin", (F.col("_rank") - F.col("_upto") + F.col("n")).alias("_rank")))
    single = filled.join(found, [key, "_bin"]).groupBy(key, "_rank", value).agg(F.count(F.lit(1)).alias("n"))
    return (single.select("*", F.sum("n").over(Window.partitionBy(key).orderBy(value)).alias("_upto"))
            .where("_upto >= _rank").groupBy(key).agg(F.min(value).alias(value)))


def detail_fetch_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each endpoint, how long ticket versions wait for their details. Endpoints without any
    version or reply have a row as well."""
    lags = fetch_lags(table(spark, base_dir, "tickets"), table(spark, base_dir, "detail_replies"))
    summed = lags.groupBy("endpoint").agg(F.count(F.lit(1)).alias("versions"), F.count("lag").alias("answered"),
                                          F.avg("lag").alias("mean"), F.max("lag").alias("max"))
    high = exact_percentile(lags, "endpoint", "lag", 0.95, width=3_600_000_000)
    endpoints = spark.createDataFrame([(e,) for e in ENDPOINT_MEMBER], "endpoint string")
    seconds = lambda c: F.col(c) / 1e6
    return endpoints.join(summed, "endpoint", "left").join(high, "endpoint", "left").select(
        "endpoint", F.coalesce("versions", F.lit(0)).alias("versions"), F.coalesce("answered", F.lit(0)).alias("answered"),
        seconds("mean").alias("mean_lag_seconds"), seconds("lag").alias("p95_lag_seconds"), seconds("max").alias("max_lag_seconds"))


# -- reference SQL (DuckDB) -----------------------------------------------------------------

_USABLE_SQL = """usable AS (
  SELECT * FROM detail_replies
  WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_exists(body, CASE endpoint WHEN 'metrics' THEN '$.ticket_metric' WHEN 'slas' THEN '$.ticket'
                                        WHEN 'side_conversations' THEN '$.side_conversations' END)
), endpoints AS (SELECT unnest(['metrics', 'slas', 'side_conversations']) AS endpoint)"""

DETAIL_FETCH_LAG_SQL = f"""
WITH {_USABLE_SQL},
versions AS (
  SELECT id, updated_at::TIMESTAMPTZ AS ts, min(synced_at) AS first_sync, arg_min(coalesce(status, ''), synced_at) AS status
  FROM tickets GROUP BY 1, 2
),
lags AS (
  SELECT endpoint, (SELECT epoch_us(min(requested_at)) FROM usable u WHERE u.endpoint = e.endpoint AND u.ticket_id = v.id
                    AND u.requested_at >= v.first_sync) - epoch_us(first_sync) AS lag
  FROM versions v, endpoints e WHERE NOT (endpoint = 'side_conversations' AND status = 'deleted')
)
SELECT endpoint, count(l.endpoint) AS versions, count(lag) AS answered, avg(lag) / 1e6 AS mean_lag_seconds,
  quantile_disc(lag, 0.95) / 1e6 AS p95_lag_seconds, max(lag) / 1e6 AS max_lag_seconds
FROM endpoints LEFT JOIN lags l USING (endpoint) GROUP BY endpoint
"""

#: Walks every ticket's months one by one: ``opened`` is the month of the open request, if any.
DETAIL_LOAD_REPLAY_SQL = f"""
WITH RECURSIVE {_USABLE_SQL},
bounds AS (SELECT date_trunc('month', min(synced_at)) AS first, date_trunc('month', max(synced_at)) AS last FROM tickets),
asked AS (
  SELECT DISTINCT endpoint, id AS ticket_id, date_trunc('month', synced_at) AS run FROM tickets, endpoints
  WHERE endpoint <> 'side_conversations' OR status IS DISTINCT FROM 'deleted'
),
best AS (
  SELECT endpoint, ticket_id, date_trunc('month', requested_at) AS run, arg_max(reply_id, (requested_at, reply_id)) AS reply_id
  FROM usable GROUP BY ALL
),
steps AS (
  SELECT k.endpoint, k.ticket_id, first AS run, CASE WHEN a.run IS NOT NULL THEN first END AS opened,
    CASE WHEN a.run IS NOT NULL THEN reply_id END AS reply_id
  FROM (SELECT DISTINCT endpoint, ticket_id FROM asked) k CROSS JOIN bounds
  LEFT JOIN asked a ON (a.endpoint, a.ticket_id, a.run) = (k.endpoint, k.ticket_id, first)
  LEFT JOIN best b ON (b.endpoint, b.ticket_id, b.run) = (k.endpoint, k.ticket_id, first)
  UNION ALL
  SELECT endpoint, ticket_id, run, opened, CASE WHEN opened IS NOT NULL THEN found END FROM (
    SELECT s.endpoint, s.ticket_id, s.run + INTERVAL 1 MONTH AS run, b.reply_id AS found,
      CASE WHEN s.opened IS NOT NULL AND s.reply_id IS NULL THEN s.opened WHEN a.run IS NOT NULL THEN a.run END AS opened
    FROM steps s JOIN bounds ON s.run < last
    LEFT JOIN asked a ON (a.endpoint, a.ticket_id, a.run) = (s.endpoint, s.ticket_id, s.run + INTERVAL 1 MONTH)
    LEFT JOIN best b ON (b.endpoint, b.ticket_id, b.run) = (s.endpoint, s.ticket_id, s.run + INTERVAL 1 MONTH))
)
SELECT endpoint, ticket_id, opened::DATE AS opened_run, max(CASE WHEN reply_id IS NOT NULL THEN run END)::DATE AS loaded_run,
  max(reply_id) AS reply_id, sum(CASE WHEN reply_id IS NULL THEN 1 ELSE 0 END)::INT AS failed_runs
FROM steps WHERE opened IS NOT NULL GROUP BY endpoint, ticket_id, opened
"""
