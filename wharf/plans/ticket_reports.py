"""Reports about the ticket target: its columns, the use of its custom fields, and the support report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.text import nullify
from wharf.operators.versions import latest_per_key
from wharf.plans.common import table, warehouse_for
from wharf.plans.details import TICKET_METRIC_CURRENT_SQL, current_metrics, current_slas
from wharf.plans.helpdesk import GROUPS_FROM_PAGES_SQL, group_reload
from wharf.plans.people import ORGANIZATION_CURRENT_SQL, USER_CURRENT_SQL, current_organizations, current_users
from wharf.plans.tickets import (TARGET_CREATED, TICKET_FIELD_COLUMN_NAMES_SQL, TICKET_SENTINELS,
                                 empty_ticket_target, field_column_names, field_columns_by_id, refresh_derived,
                                 target_field_columns, with_change_time)
from wharf.sinks.warehouse import Warehouse

ADDED = "ticket_columns_added"


def evolve_ticket_columns(wh: Warehouse, names: dict[int, str], load: int) -> None:
    """Add a text column for each field in ``names`` that the ticket target lacks, and record that ``load`` did."""
    added = set(wh.add_text_columns("tickets", list(names.values())))
    rows = [(load, column, field) for field, column in names.items() if column in added]
    wh.append(ADDED, wh.spark.createDataFrame(rows, "load int, column_name string, field_id bigint"))


def ticket_target_current_columns(spark: SparkSession, base_dir: str, created: dt.datetime = TARGET_CREATED,
                                  warehouse: Warehouse | None = None) -> DataFrame:
    """The ticket target's columns after two loads: one that knows all custom fields, and one for
    which the inactive ones are gone at the source. No load drops a column."""
    wh = warehouse_for(spark, warehouse)
    fields = table(spark, base_dir, "ticket_fields")
    names = field_columns_by_id(fields)
    if not wh.exists("tickets"):
        held = [row["column_name"] for row in target_field_columns(fields, created).collect()]
        wh.replace("tickets", empty_ticket_target(table(spark, base_dir, "tickets"), held).drop("fields_unknown"))
    active = {row["id"] for row in fields.where("active").select("id").collect()}
    for load, known in enumerate((names, {i: c for i, c in names.items() if i in active}), start=1):
        evolve_ticket_columns(wh, known, load)
    added = {row["column_name"] for row in wh.read(ADDED).select("column_name").collect()}
    field_of = {column: field for field, column in names.items()}
    return spark.createDataFrame([(c, field_of.get(c), c in added) for c in wh.read("tickets").columns],
                                 "column_name string, field_id bigint, added boolean")


def field_usage(tickets: DataFrame, fields: DataFrame) -> DataFrame:
    """How many of the current ``tickets`` fill each custom field, with how many different values, and when last.

    Values are counted from their distinct rows, so that a field most tickets fill is reduced in every task.
    """
    current = latest_per_key(with_change_time(tickets), ["id"], ["_ts", "synced_at"], ["_ts", "fields"])
    cells = (current.select("id", "_ts", F.explode("fields").alias("f"))
             .select(F.col("f.id").alias("field_id"), "id", "_ts", nullify("f.value", TICKET_SENTINELS).alias("value"))
             .where("field_id IS NOT NULL"))
    filled = F.col("value").isNotNull()
    per_ticket = cells.groupBy("field_id", "id").agg(F.max(F.when(filled, F.col("_ts"))).alias("at"))
    tickets_of = per_ticket.groupBy("field_id").agg(F.count("at").alias("filled_tickets"), F.max("at").alias("last_filled_at"))
    values = cells.where(filled).select("field_id", "value").distinct().groupBy("field_id").agg(
        F.count(F.lit(1)).alias("distinct_values"))
    named = field_column_names(fields).select(F.col("id").alias("field_id"), "column_name").join(
        fields.select(F.col("id").alias("field_id"), "active"), "field_id")
    return named.join(tickets_of, "field_id", "full").join(values, "field_id", "left").select(
        "field_id", F.coalesce("column_name", F.concat(F.lit("fields."), F.col("field_id").cast("string"))).alias("column_name"),
        "active", F.coalesce("filled_tickets", F.lit(0)).alias("filled_tickets"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "last_filled_at")


def custom_field_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The use that current tickets make of each custom field, also of fields the dictionary lacks."""
    return field_usage(table(spark, base_dir, "tickets"), table(spark, base_dir, "ticket_fields"))


def support_rows(tickets: DataFrame, users: DataFrame, organizations: DataFrame, groups: DataFrame, metrics: DataFrame,
                 slas: DataFrame) -> DataFrame:
    """One row per current ticket with what the other derived tables say about it."""
    def names(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.select(F.col("id").alias(key), F.col("name").alias(name))

    def minutes(kind: str):
        return F.max(F.when(F.col("type") == kind, F.col("full_resolution_time_in_minutes"))).alias(f"full_resolution_{kind}")

    measured = metrics.groupBy(F.col("ticket_id").alias("id")).agg(
        F.max("reopens").alias("reopens"), F.max("replies").alias("replies"), minutes("calendar"), minutes("business"))
    breaches = slas.groupBy("id").agg(F.min("slas_policy_metrics_breach_at").alias("sla_breach_at"))
    joined = (tickets.join(names(users, "requester_id", "requester_name"), "requester_id", "left")
              .join(names(users, "assignee_id", "assignee_name"), "assignee_id", "left")
              .join(names(organizations, "organization_id", "organization_name"), "organization_id", "left")
              .join(names(groups, "group_id", "group_name"), "group_id", "left")
              .join(measured, "id", "left").join(breaches, "id", "left"))
    return joined.select("id", "status", "priority", "requester_name", "assignee_name", "organization_name", "group_name",
                         "reopens", "replies", "full_resolution_calendar", "full_resolution_business", "sla_breach_at")


def ticket_support_report(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Refresh the derived tables that the support report reads, then the report itself."""
    wh = warehouse_for(spark, warehouse)
    replies, columns = table(spark, base_dir, "detail_replies"), ["status", "priority", "requester_id", "assignee_id",
                                                                  "organization_id", "group_id"]
    current_metrics(wh, replies)
    current_slas(wh, replies)
    group_reload(spark, base_dir, warehouse=wh)

    def tickets() -> DataFrame:
        latest = latest_per_key(with_change_time(table(spark, base_dir, "tickets")), ["id"], ["_ts", "synced_at"],
                                ["_ts", "synced_at", *columns])
        return latest.withColumns({c: nullify(c, TICKET_SENTINELS) for c in ("status", "priority")}).select("id", *columns)

    status = refresh_derived(wh, [
        ("support_tickets", tickets),
        ("users_current", lambda: current_users(table(spark, base_dir, "people"))),
        ("organizations_current", lambda: current_organizations(table(spark, base_dir, "organizations"))),
        ("ticket_support_report", lambda: support_rows(
            *map(wh.read, ("support_tickets", "users_current", "organizations_current", "groups", "ticket_metrics_current",
                           "ticket_slas_current")))),
    ]).where("status = 'Failed'").collect()
    if status:
        raise RuntimeError(f"{status[0]['table_name']} failed to refresh: {status[0]['message']}")
    return wh.read("ticket_support_report")


# -- reference SQL (DuckDB) -----------------------------------------------------------------

CUSTOM_FIELD_USAGE_SQL = f"""
WITH names AS ({TICKET_FIELD_COLUMN_NAMES_SQL}),
now AS (SELECT * FROM tickets
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at::TIMESTAMPTZ DESC, synced_at DESC) = 1),
cells AS (SELECT id, updated_at::TIMESTAMPTZ AS ts, f.id AS field_id,
            CASE WHEN f.value NOT IN ('', 'X') THEN f.value END AS value
          FROM (SELECT id, updated_at, unnest(fields) AS f FROM now)),
ids AS (SELECT id AS field_id FROM ticket_fields UNION SELECT field_id FROM cells WHERE field_id IS NOT NULL)
SELECT i.field_id, coalesce(n.column_name, 'fields.' || i.field_id) AS column_name, d.active,
  count(DISTINCT CASE WHEN value IS NOT NULL THEN c.id END) AS filled_tickets, count(DISTINCT value) AS distinct_values,
  max(CASE WHEN value IS NOT NULL THEN ts END) AS last_filled_at
FROM ids i LEFT JOIN names n ON n.id = i.field_id LEFT JOIN ticket_fields d ON d.id = i.field_id
LEFT JOIN cells c ON c.field_id = i.field_id GROUP BY ALL
"""

TICKET_SUPPORT_REPORT_SQL = f"""
WITH now AS (SELECT * FROM tickets
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at::TIMESTAMPTZ DESC, synced_at DESC) = 1),
users AS ({USER_CURRENT_SQL}), orgs AS ({ORGANIZATION_CURRENT_SQL}), groups AS ({GROUPS_FROM_PAGES_SQL}),
metrics AS ({TICKET_METRIC_CURRENT_SQL}),
measured AS (
  SELECT ticket_id, any_value(reopens) AS reopens, any_value(replies) AS replies,
    any_value(full_resolution_time_in_minutes) FILTER (type = 'calendar') AS full_resolution_calendar,
    any_value(full_resolution_time_in_minutes) FILTER (type = 'business') AS full_resolution_business
  FROM metrics GROUP BY 1
),
policies AS (
  SELECT ticket_id, body::JSON AS doc FROM detail_replies
  WHERE endpoint = 'slas' AND status_code = 200 AND json_valid(body) AND json_exists(body, '$.ticket')
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY requested_at DESC, reply_id DESC) = 1
),
breaches AS (
  SELECT ticket_id, min(CAST(e->>'breach_at' AS TIMESTAMPTZ)) AS sla_breach_at
  FROM (SELECT ticket_id, unnest(json_extract(doc, '$.ticket.slas.policy_metrics[*]')) AS e FROM policies) GROUP BY 1
)
SELECT t.id, CASE WHEN t.status NOT IN ('', 'X') THEN t.status END AS status,
  CASE WHEN t.priority NOT IN ('', 'X') THEN t.priority END AS priority,
  r.name AS requester_name, a.name AS assignee_name, o.name AS organization_name, g.name AS group_name,
  reopens, replies, full_resolution_calendar, full_resolution_business, sla_breach_at
FROM now t LEFT JOIN users r ON r.id = t.requester_id LEFT JOIN users a ON a.id = t.assignee_id
LEFT JOIN orgs o ON o.id = t.organization_id LEFT JOIN groups g ON g.id = t.group_id
LEFT JOIN measured m ON m.ticket_id = t.id LEFT JOIN breaches b ON b.ticket_id = t.id
"""
