"""Per-ticket detail loads: metrics, SLA policy metrics and side conversations.

Detail requests (one per ticket and endpoint) are landed as replies. A load picks the
tickets that changed since its own watermark, takes each ticket's latest usable reply,
and reshapes the body: metrics become one row per time variant (calendar, business),
SLA policies one row per policy metric, side conversations one row each. Tickets whose
fetch failed are written as dead letters so the next run can fetch them again, and the
watermark advances only after the details are appended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.json import member, records_at
from wharf.names import quote
from wharf.operators.incremental import changed_keys, high_watermark
from wharf.operators.nested import unpivot_variants
from wharf.plans.common import LAST_LOAD_CUTOFF, load_time, table, ts_lit, warehouse_for
from wharf.plans.requests import Targets, load_details
from wharf.plans.tickets import ticket_batch
from wharf.sinks.audit import RunLog
from wharf.session import stored
from wharf.sinks.warehouse import Warehouse
from wharf.sources.replies import classify_replies, dead_letters, latest_usable_reply

METRIC_SCALARS = [("reopens", "bigint"), ("replies", "bigint"), ("group_stations", "bigint"),
                  ("assignee_stations", "bigint")]
METRIC_MEASURES = ["reply_time_in_minutes", "first_resolution_time_in_minutes",
                   "full_resolution_time_in_minutes", "agent_wait_time_in_minutes",
                   "requester_wait_time_in_minutes", "on_hold_time_in_minutes"]
SLA_MEMBERS = [("breach_at", "timestamp"), ("stage", "string"), ("metric", "string"),
               ("hours", "bigint"), ("minutes", "bigint"), ("business_hours", "boolean")]
SIDE_CONVERSATION_MEMBERS = [("id", "string"), ("subject", "string"), ("preview_text", "string"),
                             ("state", "string"), ("created_at", "timestamp"),
                             ("updated_at", "timestamp")]


def metric_rows(latest: DataFrame) -> DataFrame:
    """One row per (ticket, time variant) of the latest metrics replies."""
    tm = ["ticket_metric"]
    parsed = latest.select(
        "ticket_id", "reply_id", F.col("requested_at").alias("fetched_at"),
        *[member("doc", tm + [n], t).alias(n) for n, t in METRIC_SCALARS],
        member("doc", tm + ["solved_at"], "timestamp").alias("solved_at"),
        *[member("doc", tm + [m], "map<string,bigint>").alias(m) for m in METRIC_MEASURES])
    rows = unpivot_variants(parsed, ["ticket_id"],
                            [n for n, _ in METRIC_SCALARS] + ["solved_at", "fetched_at", "reply_id"],
                            METRIC_MEASURES)
    return rows.select("ticket_id", "type", *[n for n, _ in METRIC_SCALARS], *METRIC_MEASURES,
                       "solved_at", "fetched_at", "reply_id")


def sla_rows(latest: DataFrame) -> DataFrame:
    """One row per SLA policy metric; ``type`` is its position within the ticket from 0."""
    metrics = latest.select("ticket_id", "reply_id", "requested_at", F.posexplode(
        records_at("doc", ["ticket", "slas", "policy_metrics"])).alias("pos", "m"))
    return metrics.select(
        F.col("ticket_id").alias("id"), F.col("pos").cast("int").alias("type"),
        *[member("m", [n], t).alias(f"slas_policy_metrics_{n}") for n, t in SLA_MEMBERS],
        F.col("requested_at").alias("fetched_at"), "reply_id")


def side_conversation_rows(latest: DataFrame) -> DataFrame:
    """One row per side conversation; participants kept as JSON text."""
    convs = latest.select("ticket_id", "reply_id", "requested_at", F.explode(records_at("doc", ["side_conversations"])).alias("c"))
    return convs.select("ticket_id", *[member("c", [n], t).alias(n) for n, t in SIDE_CONVERSATION_MEMBERS],
                        F.to_json(member("c", ["participants"])).alias("participants"), "requested_at", "reply_id")


def changed_tickets(tickets: DataFrame, since: dt.datetime) -> DataFrame:
    """Ticket ids synced in ``(since, newest sync]``, with that newest sync as the next mark."""
    keys = changed_keys(tickets, "id", "synced_at", since)
    return keys.withColumnRenamed("id", "ticket_id")


def changed_ticket_keys(spark: SparkSession, base_dir: str,
                        since: dt.datetime = LAST_LOAD_CUTOFF) -> DataFrame:
    """Ticket ids synced since the detail target's watermark, with the next watermark."""
    return changed_tickets(table(spark, base_dir, "tickets"), since)


def detail_targets(names: dict[str, str], **stamps: Column) -> Targets:
    """For every endpoint in ``names``: its target table and its rows, with the columns ``stamps`` added."""
    shapes = {"metrics": lambda d: metric_rows(d).withColumnRenamed("fetched_at", "requested_at"),
              "slas": lambda d: sla_rows(d).withColumnRenamed("fetched_at", "requested_at"),
              "side_conversations": side_conversation_rows}
    return {endpoint: (target, lambda d, shape=shapes[endpoint]: shape(d).withColumns(stamps))
            for endpoint, target in names.items()}


def loaded_details(wh: Warehouse, target: str) -> DataFrame:
    """The details in ``target`` without the columns that tie them to their reply."""
    return wh.read(target).drop("reply_id", "requested_at")


def _detail_load(spark, base_dir, endpoint, target, since, warehouse, run_id, loaded_at):
    wh = warehouse_for(spark, warehouse)
    tickets = table(spark, base_dir, "tickets")
    mark, marks = high_watermark(tickets, "synced_at"), f"{target}_watermark"
    if wh.exists(marks):
        since = high_watermark(wh.read(marks), "max_ticket_sync") or since
    asked = changed_tickets(tickets, since).select(F.lit(endpoint).alias("endpoint"), "ticket_id")
    stamps = {"max_ticket_sync": ts_lit(mark) if mark else F.lit(None).cast("timestamp"),
              "date_inserted": ts_lit(load_time(loaded_at))}
    with RunLog(wh, f"ticket_{endpoint}_incremental", run_id) as log:
        log.records = load_details(wh, f"{target}_requests", asked, table(spark, base_dir, "detail_replies"),
                                   detail_targets({endpoint: target}, **stamps), log)
        # The watermark moves only once the details are stored.
        wh.append(marks, spark.createDataFrame(
            [(mark, log.run_id)], "max_ticket_sync timestamp, run_id bigint"))
    return loaded_details(wh, target)


def ticket_metrics_incremental(spark: SparkSession, base_dir: str,
                               since: dt.datetime = LAST_LOAD_CUTOFF,
                               warehouse: Warehouse | None = None, run_id: int | None = None,
                               loaded_at: dt.datetime | None = None) -> DataFrame:
    """Append metrics of changed tickets, one row per time variant, with the sync watermark."""
    return _detail_load(spark, base_dir, "metrics", "ticket_metrics", since, warehouse, run_id, loaded_at)


def ticket_sla_incremental(spark: SparkSession, base_dir: str,
                           since: dt.datetime = LAST_LOAD_CUTOFF,
                           warehouse: Warehouse | None = None, run_id: int | None = None,
                           loaded_at: dt.datetime | None = None) -> DataFrame:
    """Append SLA policy metrics of changed tickets, with the sync watermark."""
    return _detail_load(spark, base_dir, "slas", "ticket_slas", since, warehouse, run_id, loaded_at)


#: Where the ticket job keeps the details of each endpoint, and its ledger of requests.
BATCH_TARGETS = {"metrics": "ticket_metric_batch", "side_conversations": "ticket_side_conversations"}
BATCH_REQUESTS = "ticket_batch_requests"


def batch_requests(batch: DataFrame, endpoints: list[str]) -> DataFrame:
    """The requests that a ticket batch asks for. Deleted tickets have no side conversations."""
    live = ~F.col("status").eqNullSafe("deleted")
    wanted = F.array(*[F.when((F.lit(e) != "side_conversations") | live, F.lit(e)) for e in endpoints])
    return batch.select(F.explode(wanted).alias("endpoint"), F.col("id").alias("ticket_id")).where(
        "endpoint IS NOT NULL").distinct()


def _batch_detail(spark, base_dir, endpoint, cutoff, warehouse, run_id, loaded_at):
    wh = warehouse_for(spark, warehouse)
    _, batch = ticket_batch(wh, table(spark, base_dir, "tickets"), cutoff)
    target = BATCH_TARGETS[endpoint]
    with RunLog(wh, f"ticket_{endpoint}_fetch", run_id) as log:
        log.records = load_details(
            wh, f"{target}_requests", batch_requests(batch, [endpoint]), table(spark, base_dir, "detail_replies"),
            detail_targets({endpoint: target}, date_inserted=ts_lit(load_time(loaded_at))), log)
    return loaded_details(wh, target)


def ticket_metric_fetch(spark: SparkSession, base_dir: str, cutoff: dt.datetime = LAST_LOAD_CUTOFF,
                        warehouse: Warehouse | None = None, run_id: int | None = None,
                        loaded_at: dt.datetime | None = None) -> DataFrame:
    """The ticket job's metrics step: metrics of every ticket in the current batch."""
    return _batch_detail(spark, base_dir, "metrics", cutoff, warehouse, run_id, loaded_at)


def ticket_side_conversation_load(spark: SparkSession, base_dir: str,
                                  cutoff: dt.datetime = LAST_LOAD_CUTOFF,
                                  warehouse: Warehouse | None = None, run_id: int | None = None,
                                  loaded_at: dt.datetime | None = None) -> DataFrame:
    """Side conversations of the current batch's non-deleted tickets."""
    return _batch_detail(spark, base_dir, "side_conversations", cutoff, warehouse, run_id, loaded_at)


def ticket_fetch_dead_letters(spark: SparkSession, base_dir: str,
                              warehouse: Warehouse | None = None,
                              run_id: int | None = None) -> DataFrame:
    """Append every failed detail request to the dead-letter table; return this run's rows."""
    wh = warehouse_for(spark, warehouse)
    with RunLog(wh, "ticket_fetch_dead_letters", run_id) as log:
        n = wh.append("detail_dead_letters", dead_letters(table(spark, base_dir, "detail_replies"),
                                                          log.run_id))
        log.step("dead letters", n)
        log.records = n
    return (wh.read("detail_dead_letters").where(F.col("run_id") == log.run_id)
            .select("reply_id", "ticket_id", "endpoint", "status_code", "failed_at"))


def retry_set(replies: DataFrame) -> DataFrame:
    """(ticket, endpoint) pairs whose latest reply is unusable, with the attempts since the
    last usable one. Two aggregates and a join, so a much-retried key is reduced map-side."""
    c = classify_replies(replies).withColumn("ok", F.col("route") == "parsed")
    order = F.struct("requested_at", "reply_id")
    per = c.groupBy("ticket_id", "endpoint").agg(
        F.max_by(F.struct("ok", "status_code", "requested_at"), order).alias("last"),
        F.max(F.when(F.col("ok"), order)).alias("last_ok"))
    failing = per.where(~F.col("last.ok"))
    # Counting attempts needs only keys and times, so the bodies are not parsed again.
    keys = replies.select("ticket_id", "endpoint", "requested_at", "reply_id")
    attempts = (keys.join(failing.select("ticket_id", "endpoint", "last_ok"), ["ticket_id", "endpoint"])
                .where(F.col("last_ok").isNull() | (order > F.col("last_ok")))
                .groupBy("ticket_id", "endpoint").agg(F.count(F.lit(1)).alias("attempts")))
    return failing.join(attempts, ["ticket_id", "endpoint"]).select(
        "ticket_id", "endpoint", F.col("last.status_code").alias("last_status"),
        F.col("last.requested_at").alias("last_requested_at"), "attempts")


def failed_key_retry_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return retry_set(table(spark, base_dir, "detail_replies"))


def detail_reply_quarantine(spark: SparkSession, base_dir: str,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Write successful replies with an unusable body to the quarantine table."""
    wh = warehouse_for(spark, warehouse)
    bad = (classify_replies(table(spark, base_dir, "detail_replies")).where("route = 'quarantine'")
           .select("reply_id", "ticket_id", "endpoint", "reason"))
    wh.replace("detail_reply_quarantine", bad)
    return wh.read("detail_reply_quarantine")


#: Buckets of a current table. A merge rewrites those of changed tickets only; a bucket should fit a task.
CURRENT_BUCKETS = 64


def merge_current(wh: Warehouse, name: str, latest: DataFrame, rows: DataFrame, key: str,
                  buckets: int = CURRENT_BUCKETS) -> DataFrame:
    """Merge detail rows into the current table ``name`` by ticket and return that table.

    ``latest`` holds the newest usable reply of each ticket and ``rows`` what they say. A
    reply newer than the one that stands replaces all rows of its ticket, and removes them if it
    has none. The stored table ``<name>_by_ticket`` has a row without details for each standing reply beside the
    rows with details, and a partition for each bucket of tickets: a merge replaces the partitions of
    the tickets with a newer reply in one step and leaves the files of all others as they are.
    All merges into one table must use the same number of ``buckets``.
    """
    merged = f"{name}_by_ticket"
    bucket = F.pmod(F.xxhash64("_ticket"), F.lit(buckets)).cast("int").alias("_bucket")
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields]
    incoming = (latest.select(*empty, F.col("ticket_id").alias("_ticket"), F.struct("requested_at", "reply_id").alias("_reply"))
                .unionByName(rows.withColumns({"_ticket": F.col(key), "_reply": F.lit(None)}), allowMissingColumns=True)
                .select("*", bucket))
    if not wh.exists(merged):
        wh.create_partitioned(merged, incoming, "_bucket")
    else:
        standing = wh.read(merged)
        incoming = stored(incoming, "incoming-details")
        known = standing.where("_reply IS NOT NULL").select("_ticket", F.col("_reply").alias("_standing"))
        newer = stored(incoming.where("_reply IS NOT NULL").join(known, "_ticket", "left")
                       .where(F.col("_standing").isNull() | (F.col("_reply") > F.col("_standing")))
                       .select("_ticket", "_bucket"), "newer-replies")
        touched = [r[0] for r in newer.select("_bucket").distinct().collect()]
        if touched:
            kept = standing.where(F.col("_bucket").isin(touched)).join(newer.select("_ticket"), "_ticket", "left_anti")
            wh.replace_partitions(merged, kept.unionByName(
                incoming.join(newer.select("_ticket"), "_ticket", "left_semi")), "_bucket")
    columns = ", ".join(quote(c) for c in rows.columns)
    wh.create_view(name, f"SELECT {columns} FROM {wh.qualified(merged)} WHERE _reply IS NULL")
    return wh.read(name)


def current_metrics(wh: Warehouse, replies: DataFrame) -> DataFrame:
    """Merge the latest usable metrics reply of every ticket into the table of current metrics."""
    latest = latest_usable_reply(replies, "metrics")
    return merge_current(wh, "ticket_metrics_current", latest, metric_rows(latest).drop("reply_id"), "ticket_id")


def current_slas(wh: Warehouse, replies: DataFrame) -> DataFrame:
    """Merge the latest usable SLA reply of every ticket into the table of current policies."""
    latest = latest_usable_reply(replies, "slas")
    return merge_current(wh, "ticket_slas_current", latest, sla_rows(latest).drop("reply_id"), "id")


def ticket_metric_current(spark: SparkSession, base_dir: str,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """One current set of metrics rows for each ticket."""
    return current_metrics(warehouse_for(spark, warehouse), table(spark, base_dir, "detail_replies"))


def ticket_sla_current(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One current set of SLA policy rows for each ticket."""
    return current_slas(warehouse_for(spark, warehouse), table(spark, base_dir, "detail_replies"))


# -- reference SQL (DuckDB) -----------------------------------------------------------------

_USABLE = """usable AS (
  SELECT * FROM detail_replies
  WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_exists(body, CASE endpoint WHEN 'metrics' THEN '$.ticket_metric'
                                         WHEN 'slas' THEN '$.ticket'
                                         WHEN 'side_conversations' THEN '$.side_conversations' END)
)"""

_CHANGED = """changed AS (
  SELECT DISTINCT id AS ticket_id, (SELECT max(synced_at) FROM tickets) AS next_watermark
  FROM tickets
  WHERE synced_at > TIMESTAMPTZ '2024-10-01 00:00:00+00'
    AND synced_at <= (SELECT max(synced_at) FROM tickets)
)"""

CHANGED_TICKET_KEYS_SQL = f"WITH {_CHANGED} SELECT ticket_id, next_watermark FROM changed"


def _metric_select(keys_cte: str, keys_name: str, extra: str) -> str:
    measures = ", ".join(f"coalesce(json_keys(json_extract(doc, '$.ticket_metric.{m}')), [])"
                         for m in METRIC_MEASURES)
    values = ",\n  ".join(
        f"CAST(json_extract_string(doc, '$.ticket_metric.{m}.' || type) AS BIGINT) AS {m}"
        for m in METRIC_MEASURES)
    scalars = ", ".join(f"CAST(json_extract_string(doc, '$.ticket_metric.{n}') AS BIGINT) AS {n}"
                        for n, _ in METRIC_SCALARS)
    return f"""
WITH {_USABLE}, {keys_cte},
latest AS (
  SELECT ticket_id, requested_at, body::JSON AS doc FROM usable
  WHERE endpoint = 'metrics' AND ticket_id IN (SELECT ticket_id FROM {keys_name})
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY requested_at DESC, reply_id DESC) = 1
),
typed AS (
  SELECT *, unnest(list_distinct(flatten([{measures}]))) AS type FROM latest
)
SELECT ticket_id, type, {scalars},
  {values},
  CAST(json_extract_string(doc, '$.ticket_metric.solved_at') AS TIMESTAMPTZ) AS solved_at{extra}
FROM typed
"""


_BATCH_IDS = """src AS (SELECT *, updated_at::TIMESTAMPTZ AS ts FROM tickets),
tgt AS (SELECT * FROM src WHERE synced_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'),
batch AS (
  SELECT * FROM src
  WHERE ts >= coalesce((SELECT max(ts) FROM tgt), TIMESTAMPTZ '0001-01-01 00:00:00+00')
    AND NOT EXISTS (SELECT 1 FROM tgt WHERE tgt.id = src.id AND tgt.ts = src.ts)
),
batch_ids AS (SELECT DISTINCT id AS ticket_id FROM batch)"""

TICKET_METRICS_INCREMENTAL_SQL = _metric_select(
    _CHANGED, "changed", ",\n  (SELECT max(synced_at) FROM tickets) AS max_ticket_sync, now() AS date_inserted")
TICKET_METRIC_FETCH_SQL = _metric_select(_BATCH_IDS, "batch_ids", ", now() AS date_inserted")
TICKET_METRIC_CURRENT_SQL = _metric_select(
    "all_ids AS (SELECT DISTINCT ticket_id FROM detail_replies)", "all_ids", ", requested_at AS fetched_at")

TICKET_SLA_INCREMENTAL_SQL = f"""
WITH {_USABLE}, {_CHANGED},
latest AS (
  SELECT ticket_id, body::JSON AS doc FROM usable
  WHERE endpoint = 'slas' AND ticket_id IN (SELECT ticket_id FROM changed)
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY requested_at DESC, reply_id DESC) = 1
),
m AS (
  SELECT ticket_id, unnest(json_extract(doc, '$.ticket.slas.policy_metrics[*]')) AS e,
    unnest(range(0, CAST(json_array_length(json_extract(doc, '$.ticket.slas.policy_metrics')) AS BIGINT))) AS pos
  FROM latest WHERE json_type(json_extract(doc, '$.ticket.slas.policy_metrics')) = 'ARRAY'
)
SELECT ticket_id AS id, pos::INT AS type,
  CAST(e->>'breach_at' AS TIMESTAMPTZ) AS slas_policy_metrics_breach_at,
  e->>'stage' AS slas_policy_metrics_stage, e->>'metric' AS slas_policy_metrics_metric,
  CAST(e->>'hours' AS BIGINT) AS slas_policy_metrics_hours,
  CAST(e->>'minutes' AS BIGINT) AS slas_policy_metrics_minutes,
  CAST(e->>'business_hours' AS BOOLEAN) AS slas_policy_metrics_business_hours,
  (SELECT max(synced_at) FROM tickets) AS max_ticket_sync, now() AS date_inserted
FROM m
"""

TICKET_SIDE_CONVERSATION_SQL = f"""
WITH {_USABLE}, {_BATCH_IDS},
live AS (SELECT DISTINCT id AS ticket_id FROM batch WHERE status IS DISTINCT FROM 'deleted'),
latest AS (
  SELECT ticket_id, body::JSON AS doc FROM usable
  WHERE endpoint = 'side_conversations' AND ticket_id IN (SELECT ticket_id FROM live)
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY requested_at DESC, reply_id DESC) = 1
),
c AS (SELECT ticket_id, unnest(json_extract(doc, '$.side_conversations[*]')) AS e FROM latest)
SELECT ticket_id, e->>'id' AS id, e->>'subject' AS subject, e->>'preview_text' AS preview_text,
  e->>'state' AS state, CAST(e->>'created_at' AS TIMESTAMPTZ) AS created_at,
  CAST(e->>'updated_at' AS TIMESTAMPTZ) AS updated_at, CAST(e->'participants' AS VARCHAR) AS participants,
  now() AS date_inserted
FROM c
"""

TICKET_FETCH_DEAD_LETTERS_SQL = """
SELECT reply_id, ticket_id, endpoint, status_code, requested_at AS failed_at
FROM detail_replies WHERE status_code <> 200
"""

DETAIL_REPLY_QUARANTINE_SQL = """
SELECT reply_id, ticket_id, endpoint,
  CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'unparseable' ELSE 'missing_member' END AS reason
FROM detail_replies
WHERE status_code = 200 AND (body IS NULL OR NOT json_valid(body)
  OR NOT json_exists(body, CASE endpoint WHEN 'metrics' THEN '$.ticket_metric'
                                         WHEN 'slas' THEN '$.ticket'
                                         WHEN 'side_conversations' THEN '$.side_conversations' END))
"""

FAILED_KEY_RETRY_SET_SQL = f"""
WITH {_USABLE},
r AS (
  SELECT d.*, d.reply_id IN (SELECT reply_id FROM usable) AS ok FROM detail_replies d
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket_id, endpoint
                               ORDER BY requested_at DESC, reply_id DESC) AS rn
  FROM r
),
last AS (SELECT * FROM ranked WHERE rn = 1 AND NOT ok),
last_ok AS (SELECT ticket_id, endpoint, min(rn) AS ok_rn FROM ranked WHERE ok GROUP BY ALL)
SELECT l.ticket_id, l.endpoint, l.status_code AS last_status, l.requested_at AS last_requested_at,
  (SELECT count(*) FROM ranked x WHERE x.ticket_id = l.ticket_id AND x.endpoint = l.endpoint
     AND x.rn < coalesce(o.ok_rn, 1e18))::BIGINT AS attempts
FROM last l LEFT JOIN last_ok o USING (ticket_id, endpoint)
"""
