"""Reports on the support desk over time: customers, the daily backlog, and tickets with their customer as it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.text import nullify
from wharf.operators.versions import latest_marked, latest_per_key
from wharf.plans.common import table
from wharf.plans.details import TICKET_METRIC_CURRENT_SQL, metric_rows, sla_rows
from wharf.plans.people import ORGANIZATION_CURRENT_SQL, USER_CURRENT_SQL, current_organizations, current_users, organization_rows
from wharf.plans.tickets import TICKET_CURRENT_SQL, TICKET_SENTINELS, current_tickets, with_change_time
from wharf.sources.replies import latest_usable_reply


def unresolved(*settled: str):
    """Whether a ticket still waits: its status is none of ``settled``. No status counts as waiting."""
    return F.coalesce(~F.col("status").isin(*settled), F.lit(True))


def organization_summary(organizations: DataFrame, users: DataFrame, tickets: DataFrame, metrics: DataFrame,
                         slas: DataFrame) -> DataFrame:
    """One row per organization with its active users and the state of its tickets.

    All inputs hold current rows only. Tickets meet their metrics and policies one to one before
    they are grouped, so that each counts once.
    """
    waiting = unresolved("solved", "closed")
    minutes = metrics.where("type = 'calendar'").select(F.col("ticket_id").alias("id"), "full_resolution_time_in_minutes")
    breaches = slas.groupBy("id").agg(F.min("slas_policy_metrics_breach_at").alias("_breach"))
    load = (tickets.where(unresolved("deleted") & F.col("organization_id").isNotNull())
            .join(minutes, "id", "left").join(breaches, "id", "left").groupBy(F.col("organization_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("tickets"), F.count(F.when(waiting, 1)).alias("unresolved_tickets"),
                 F.max("updated_at").alias("last_change_at"),
                 F.avg("full_resolution_time_in_minutes").alias("mean_resolution_minutes"),
                 F.min(F.when(waiting, F.col("_breach"))).alias("breach_at")))
    active = (users.where(~F.coalesce("suspended", F.lit(False)) & F.col("organization_id").isNotNull())
              .groupBy(F.col("organization_id").alias("id")).agg(F.count(F.lit(1)).alias("active_users")))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("active_users", "tickets", "unresolved_tickets")]
    return organizations.select("id", "name", "segment").join(active, "id", "left").join(load, "id", "left").select(
        "id", "name", "segment", *counts, "last_change_at", "mean_resolution_minutes", "breach_at")


def organization_support_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer overview for account managers."""
    replies = table(spark, base_dir, "detail_replies")
    return organization_summary(
        current_organizations(table(spark, base_dir, "organizations")), current_users(table(spark, base_dir, "people")),
        current_tickets(table(spark, base_dir, "tickets")), metric_rows(latest_usable_reply(replies, "metrics")),
        sla_rows(latest_usable_reply(replies, "slas")))


def daily_backlog(tickets: DataFrame) -> DataFrame:
    """Unresolved tickets of each group at every day's end, and how many came and went that day.

    A ticket is reduced to its last state of each day on which it changed. Only moves between those
    states are counted, and a group's backlog is their running sum.
    """
    changed = with_change_time(tickets).withColumn("day", F.to_date("_ts"))
    states = latest_per_key(changed, ["id", "day"], ["_ts", "synced_at"], ["status", "group_id"]).select(
        "id", "day", F.when(unresolved("solved", "closed", "deleted"), F.struct("group_id")).alias("now"))
    steps = states.withColumn("was", F.lag("now").over(Window.partitionBy("id").orderBy("day"))).where(
        ~F.col("now").eqNullSafe(F.col("was")))
    moves = steps.select("day", F.explode(F.array(
        F.struct(F.col("now").alias("at"), F.lit(1).alias("entered"), F.lit(0).alias("departed")),
        F.struct(F.col("was").alias("at"), F.lit(0).alias("entered"), F.lit(1).alias("departed")))).alias("m"))
    days = moves.where("m.at IS NOT NULL").groupBy("day", F.col("m.at.group_id").alias("group_id")).agg(
        F.sum("m.entered").alias("entered"), F.sum("m.departed").alias("departed"))
    last = changed.agg(F.max("day")).first()[0]
    along = Window.partitionBy("group_id").orderBy("day")
    runs = days.select("*", F.sum(F.col("entered") - F.col("departed")).over(along).alias("unresolved"),
                       F.coalesce(F.date_sub(F.lead("day").over(along), 1), F.lit(last).cast("date")).alias("_until"))
    shown = runs.select("group_id", "unresolved", "entered", "departed", F.posexplode(F.sequence("day", "_until")).alias("_n", "day"))
    return shown.select("day", "group_id", "unresolved", *[
        F.when(F.col("_n") == 0, F.col(c)).otherwise(0).alias(c) for c in ("entered", "departed")]).where(
        "unresolved > 0 OR entered > 0 OR departed > 0")


def ticket_daily_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The support backlog of every group on every day, rebuilt from the ticket log."""
    return daily_backlog(table(spark, base_dir, "tickets"))


def tickets_with_customer(tickets: DataFrame, organizations: DataFrame) -> DataFrame:
    """Every ticket version with the segment and account manager that its organization had at that time."""
    versions = latest_per_key(with_change_time(tickets), ["id", "_ts"], ["synced_at"], ["status", "organization_id"])
    customers = organization_rows(organizations).select(
        F.col("id").alias("organization_id"), F.col("updated_at").alias("_ts"), F.lit(True).alias("_customer"),
        F.struct(F.col("updated_at").alias("organization_updated_at"), F.col("organization_fields_segment").alias("segment"),
                 F.col("organization_fields_manager_email").alias("manager_email")).alias("_state"))
    both = versions.withColumn("_customer", F.lit(False)).unionByName(customers, allowMissingColumns=True)
    known = latest_marked(both, ["organization_id"], "_ts", "_customer", "_state", "_known").where("NOT _customer")
    return known.select("id", F.col("_ts").alias("updated_at"), nullify("status", TICKET_SENTINELS).alias("status"),
                        "organization_id", "_known.*")


def ticket_organization_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ticket history with the customer as it stood at each change."""
    return tickets_with_customer(table(spark, base_dir, "tickets"), table(spark, base_dir, "organizations"))


# -- reference SQL (DuckDB) -----------------------------------------------------------------

ORGANIZATION_SUPPORT_SUMMARY_SQL = f"""
WITH orgs AS ({ORGANIZATION_CURRENT_SQL}), users AS ({USER_CURRENT_SQL}), now AS ({TICKET_CURRENT_SQL}),
metrics AS ({TICKET_METRIC_CURRENT_SQL}),
policies AS (
  SELECT ticket_id, body::JSON AS doc FROM detail_replies
  WHERE endpoint = 'slas' AND status_code = 200 AND json_valid(body) AND json_exists(body, '$.ticket')
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY requested_at DESC, reply_id DESC) = 1
),
breaches AS (
  SELECT ticket_id, min(CAST(e->>'breach_at' AS TIMESTAMPTZ)) AS breach_at
  FROM (SELECT ticket_id, unnest(json_extract(doc, '$.ticket.slas.policy_metrics[*]')) AS e FROM policies) GROUP BY 1
),
load AS (
  SELECT organization_id, count(*) AS tickets, count(*) FILTER (coalesce(status, '') NOT IN ('solved', 'closed')) AS unresolved_tickets,
    max(updated_at) AS last_change_at,
    avg((SELECT any_value(full_resolution_time_in_minutes) FROM metrics m WHERE m.ticket_id = now.id AND type = 'calendar'))
      AS mean_resolution_minutes,
    min(b.breach_at) FILTER (coalesce(status, '') NOT IN ('solved', 'closed')) AS breach_at
  FROM now LEFT JOIN breaches b ON b.ticket_id = now.id WHERE coalesce(status, '') <> 'deleted' GROUP BY 1
),
active AS (SELECT organization_id, count(*) AS n FROM users WHERE suspended IS DISTINCT FROM true GROUP BY 1)
SELECT o.id, name, segment, coalesce(n, 0) AS active_users, coalesce(tickets, 0) AS tickets,
  coalesce(unresolved_tickets, 0) AS unresolved_tickets, last_change_at, mean_resolution_minutes, breach_at
FROM orgs o LEFT JOIN active a ON a.organization_id = o.id LEFT JOIN load l ON l.organization_id = o.id
"""

TICKET_DAILY_BACKLOG_SQL = """
WITH v AS (SELECT id, group_id, status, synced_at, updated_at::TIMESTAMPTZ AS ts FROM tickets),
days AS (SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS day FROM v),
ends AS (
  SELECT day, id, group_id, status FROM days JOIN v ON ts::DATE <= day
  QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY ts DESC, synced_at DESC) = 1
),
waiting AS (SELECT day, id, group_id FROM ends WHERE coalesce(status, '') NOT IN ('solved', 'closed', 'deleted')),
moves AS (
  SELECT a.day, a.group_id, 1 AS unresolved, (b.id IS NULL)::INT AS entered, 0 AS departed
  FROM waiting a LEFT JOIN waiting b ON b.id = a.id AND b.day = a.day - 1 AND b.group_id IS NOT DISTINCT FROM a.group_id
  UNION ALL
  SELECT b.day + 1, b.group_id, 0, 0, 1 FROM waiting b
  WHERE b.day < (SELECT max(day) FROM days) AND NOT EXISTS (
    SELECT 1 FROM waiting a WHERE a.id = b.id AND a.day = b.day + 1 AND a.group_id IS NOT DISTINCT FROM b.group_id)
)
SELECT day, group_id, sum(unresolved) AS unresolved, sum(entered) AS entered, sum(departed) AS departed FROM moves GROUP BY ALL
"""

TICKET_ORGANIZATION_HISTORY_SQL = """
WITH v AS (
  SELECT id, updated_at::TIMESTAMPTZ AS ts, CASE WHEN status IN ('', 'X') THEN NULL ELSE status END AS status, organization_id
  FROM tickets QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY synced_at DESC) = 1
),
o AS (
  SELECT DISTINCT ON (id, ts) id, updated_at::TIMESTAMPTZ AS ts, nullif(organization_fields.segment, '') AS segment,
    CASE WHEN organization_fields IS NOT NULL THEN
      nullif(to_base64(encode(coalesce(organization_fields.manager_email, 'no_email'))), '') END AS manager_email
  FROM organizations
)
SELECT v.id, v.ts AS updated_at, status, organization_id, o.ts AS organization_updated_at, segment, manager_email
FROM v ASOF LEFT JOIN o ON o.id = v.organization_id AND v.ts >= o.ts
"""
