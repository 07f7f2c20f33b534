"""The ticket load: custom-field columns, the incremental append, follow-up backfill,
version deduplication and the derived current and history tables.

The ticket log is append-only: every load adds the versions changed since the stored
watermark. Custom fields arrive as ``[{id, value}]`` lists and become one text column
per dictionary field, named ``fields.<title>``; new dictionary titles add columns to
the target (no column is ever dropped).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wharf.functions.text import list_to_text, nullify
from wharf.functions.time import parse_utc
from wharf.operators.columns import redact
from wharf.operators.incremental import changed_since, high_watermark
from wharf.operators.nested import flatten_struct, pivot_custom_fields
from wharf.operators.versions import drop_older_copies, latest_per_key, validity_intervals
from wharf.plans.common import LAST_LOAD_CUTOFF, load_time, table, ts_lit, warehouse_for
from wharf.session import stored as kept
from wharf.sinks.audit import RunLog, utc_now
from wharf.sinks.warehouse import Warehouse

#: Cells the ticket source uses for "no value".
TICKET_SENTINELS = ("", "X")
#: The instant the ticket target was first created.
TARGET_CREATED = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc)
#: Free-text columns that are blanked before loading.
REDACTED = ("description", "fields.Current Summary")
LIST_COLUMNS = ("tags", "collaborator_ids", "follower_ids", "email_cc_ids",
                "sharing_agreement_ids", "followup_ids")


# -- custom-field columns ---------------------------------------------------------------------

def field_column_names(fields: DataFrame) -> DataFrame:
    """Column name of each custom field: ``fields.<title>``, plus ``_<id>`` when a field
    with a smaller id has the same title ignoring case (names stay unique ignoring case)."""
    first = fields.groupBy(F.lower("title").alias("_t")).agg(F.min("id").alias("_first"))
    return (fields.join(first, F.lower(fields["title"]).eqNullSafe(first["_t"]), "left")
            .select("id", "title",
                    F.when(F.col("id") > F.col("_first"),
                           F.concat(F.lit("fields."), "title", F.lit("_"), F.col("id").cast("string")))
                    .otherwise(F.concat(F.lit("fields."), "title")).alias("column_name")))


def target_field_columns(fields: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Field columns a target created at ``as_of`` holds: fields created before then."""
    return (field_column_names(fields).join(
        fields.where(F.col("created_at") < F.lit(as_of)).select("id"), "id", "left_semi")
        .select("column_name"))


def missing_field_columns(fields: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Field columns the target lacks (compared case-sensitively)."""
    return (field_column_names(fields).join(target_columns, "column_name", "left_anti")
            .select("id", "column_name"))


def empty_ticket_target(tickets: DataFrame, field_columns: list[str]) -> DataFrame:
    """An empty ticket target: the loaded ticket columns plus the given field columns."""
    base = clean_tickets(with_change_time(tickets).limit(0), {})
    base = base.withColumn("date_inserted", F.lit(None).cast("timestamp"))
    return base.withColumns({c: F.lit(None).cast("string") for c in field_columns})


def ticket_field_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map every custom field id to the target column holding its values."""
    return field_column_names(table(spark, base_dir, "ticket_fields"))


def ticket_new_field_columns(spark: SparkSession, base_dir: str,
                             target_created: dt.datetime = TARGET_CREATED,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Find the field columns the ticket target lacks and add them as nullable text.

    The target is created as it was at ``target_created`` when the warehouse has none.
    """
    wh = warehouse_for(spark, warehouse)
    fields = table(spark, base_dir, "ticket_fields")
    if not wh.exists("tickets"):
        cols = [r[0] for r in target_field_columns(fields, target_created).collect()]
        wh.replace("tickets", empty_ticket_target(table(spark, base_dir, "tickets"), cols))
    have = spark.createDataFrame([(c,) for c in wh.read("tickets").columns], "column_name string")
    missing = missing_field_columns(fields, have)
    rows = missing.collect()
    wh.add_text_columns("tickets", [r["column_name"] for r in rows])
    return spark.createDataFrame(rows, "id bigint, column_name string")


# -- the batch --------------------------------------------------------------------------------

def with_change_time(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("_ts", parse_utc("updated_at"))


def landed_before(tickets: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The landed rows that a target last loaded at ``cutoff`` was made from."""
    return with_change_time(tickets).where(F.col("synced_at") < F.lit(cutoff))


def fill_ticket_target(wh: Warehouse, tickets: DataFrame, cutoff: dt.datetime, columns: dict[int, str]) -> None:
    """Give a missing or empty target the versions synced before ``cutoff``, which count as loaded then.

    From then on the target holds the whole log: watermarks, parents of follow-ups and the
    derived tables are read from it alone.
    """
    if not (wh.exists("tickets") and wh.read("tickets").head(1)):
        versions = latest_per_key(landed_before(tickets, cutoff), ["id", "_ts"], ["synced_at"])
        append_tickets(wh, clean_tickets(versions, columns).withColumn("date_inserted", ts_lit(cutoff)), ["id", "updated_at"])


def ticket_batch(wh: Warehouse | None, tickets: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The landed rows changed at or after the target's watermark, and those of them whose
    version is not stored yet.

    The watermark is the greatest change time in the warehouse's ``tickets``. Without that table,
    the rows synced before ``cutoff`` count as stored. Versions changed
    before the watermark that landed later are missed, as with any high-water-mark extraction.
    """
    if wh is not None and wh.exists("tickets"):
        stored = wh.read("tickets").select("id", F.col("updated_at").alias("_ts"))
    else:
        stored = landed_before(tickets, cutoff)
    watermark = high_watermark(stored, "_ts")
    fresh = changed_since(with_change_time(tickets), "_ts", watermark, text="updated_at")
    return fresh, without_stored(fresh, stored, watermark)


def without_stored(fresh: DataFrame, stored: DataFrame, watermark) -> DataFrame:
    """``fresh`` without the versions in ``stored``; only those from the watermark on can match."""
    boundary = changed_since(stored, "_ts", watermark).select("id", "_ts").distinct()
    # Few versions changed at the very watermark; sending them out keeps the whole fresh rows in place.
    return fresh.join(F.broadcast(boundary) if watermark is not None else boundary, ["id", "_ts"], "left_anti")


def stored_tickets(wh: Warehouse) -> DataFrame:
    """One row per stored ticket version: the copy inserted last."""
    return drop_older_copies(wh.read("tickets"), ["id", "updated_at"], ["date_inserted"])


def followup_lists(batch: DataFrame) -> DataFrame:
    """Per parent named by batch tickets, the distinct follow-up ids, ascending, ``,``-joined."""
    parent = F.col("via.source.from_.ticket_id")
    return (batch.where(parent.isNotNull()).select(parent.alias("parent_id"), "id")
            .groupBy("parent_id")
            .agg(F.array_join(F.array_sort(F.collect_set("id")), ",").alias("followup_ids_new")))


def awaits_followups() -> Column:
    """Whether a stored version is of a closed ticket that lists no follow-ups yet."""
    return F.coalesce((F.col("status") == "closed") & (F.coalesce("followup_ids", F.lit("")) == ""), F.lit(False))


def followup_backfill(stored: DataFrame, lists: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Whole copies of the stored closed parents that list no follow-ups yet, with the new
    list and load time. ``stored`` is as ``stored_tickets`` returns it."""
    return (stored.where(awaits_followups()).join(lists.withColumnRenamed("parent_id", "id"), "id")
            .withColumn("followup_ids", F.col("followup_ids_new")).drop("followup_ids_new")
            .withColumn("date_inserted", ts_lit(loaded_at)))


def ticket_followup_lists(spark: SparkSession, base_dir: str,
                          cutoff: dt.datetime = LAST_LOAD_CUTOFF,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Per parent, the batch tickets opened as its follow-ups."""
    _, batch = ticket_batch(warehouse, table(spark, base_dir, "tickets"), cutoff)
    return followup_lists(batch)


def ticket_followup_backfill(spark: SparkSession, base_dir: str,
                             cutoff: dt.datetime = LAST_LOAD_CUTOFF,
                             warehouse: Warehouse | None = None,
                             loaded_at: dt.datetime | None = None) -> DataFrame:
    """Append copies of stored closed parents with their new follow-ups to the ticket target.

    Returns the copies this run appended. Run it before the batch itself is loaded, which moves the
    watermark past the follow-ups.
    """
    wh = warehouse_for(spark, warehouse)
    now = load_time(loaded_at)
    landed = table(spark, base_dir, "tickets")
    names = field_columns_by_id(table(spark, base_dir, "ticket_fields"))
    fill_ticket_target(wh, landed, cutoff, names)
    _, batch = ticket_batch(wh, landed, cutoff)
    copies = kept(followup_backfill(stored_tickets(wh), followup_lists(batch), now))
    append_tickets(wh, copies, ["id", "updated_at", "followup_ids"])
    return copies.select("id", "updated_at", "status", "followup_ids", "date_inserted")


# -- the ticket load ----------------------------------------------------------------------------

def clean_tickets(batch: DataFrame, columns: dict[int, str]) -> DataFrame:
    """Flatten, pivot custom fields, print lists, null sentinels and redact free text."""
    flat = flatten_struct(batch.withColumn("updated_at", F.col("_ts")).drop("_ts"), sep=".",
                          columns=["via"])
    flat = flat.withColumns({c: list_to_text(c) for c in LIST_COLUMNS})
    pivoted = pivot_custom_fields(flat, "fields", columns)
    cleaned = pivoted.select(*[
        nullify(F.col(f"`{f.name}`"), TICKET_SENTINELS).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in pivoted.schema.fields])
    return redact(cleaned, [c for c in REDACTED if c in cleaned.columns])


def ticket_incremental_load(spark: SparkSession, base_dir: str,
                            cutoff: dt.datetime = LAST_LOAD_CUTOFF,
                            warehouse: Warehouse | None = None, run_id: int | None = None,
                            loaded_at: dt.datetime | None = None) -> DataFrame:
    """Append the ticket versions changed since the stored watermark, one row per version, and
    return the whole ticket log.

    Steps, each logged with its record count: fetch (rows changed at or after the
    watermark), cleanup (after removing copies and stored versions), load (rows
    appended). New dictionary fields first become columns of the target.
    """
    return _ticket_load(spark, base_dir, cutoff, warehouse, run_id, loaded_at)[0]


def field_columns_by_id(fields: DataFrame) -> dict[int, str]:
    """The dictionary of custom fields, read to the driver: column name by field id."""
    return {int(r["id"]): r["column_name"] for r in field_column_names(fields).collect()}


def append_tickets(wh: Warehouse, rows: DataFrame, key: list[str]) -> int:
    """Append the ticket rows whose ``key`` the target lacks, adding missing field columns first."""
    if wh.exists("tickets"):
        wh.add_text_columns("tickets", [c for c in rows.columns if c.startswith("fields")])
    return wh.append_new("tickets", rows, key, since_col="updated_at")


def _ticket_load(spark, base_dir, cutoff, warehouse, run_id, loaded_at):
    wh = warehouse_for(spark, warehouse)
    names = field_columns_by_id(table(spark, base_dir, "ticket_fields"))
    landed = table(spark, base_dir, "tickets")
    with RunLog(wh, "ticket_incremental_load", run_id) as log:
        fill_ticket_target(wh, landed, cutoff, names)
        fresh, batch = ticket_batch(wh, landed, cutoff)
        rows = kept(clean_tickets(latest_per_key(batch, ["id", "_ts"], ["synced_at"]), names)
                    .withColumn("date_inserted", ts_lit(load_time(loaded_at))))
        log.step("fetch data from api", fresh.count())
        log.step("data cleanup and manipulation", rows.count())
        written = append_tickets(wh, rows, ["id", "updated_at"])
        log.step("load data to database", written)
        log.records = written
    return wh.read("tickets"), log


def load_audit(spark: SparkSession, base_dir: str, cutoff: dt.datetime = LAST_LOAD_CUTOFF,
               warehouse: Warehouse | None = None, run_id: int | None = None) -> DataFrame:
    """Run the ticket load and return its run and step log rows."""
    _, log = _ticket_load(spark, base_dir, cutoff, warehouse, run_id, None)
    return log.run_rows()


# -- version log maintenance -----------------------------------------------------------------------

def deduplicated_versions(tickets: DataFrame) -> DataFrame:
    """One row per (id, updated_at): the last-loaded copy, status sentinels as null."""
    latest = latest_per_key(with_change_time(tickets), ["id", "_ts"], ["synced_at"],
                            ["synced_at", "status"])
    return latest.select("id", F.col("_ts").alias("updated_at"), "synced_at",
                         nullify("status", TICKET_SENTINELS).alias("status"))


def current_tickets(tickets: DataFrame) -> DataFrame:
    """Latest version of every ticket (greatest updated_at, then synced_at)."""
    latest = latest_per_key(with_change_time(tickets), ["id"], ["_ts", "synced_at"],
                            ["_ts", "synced_at", "status", "priority", "assignee_id",
                             "organization_id", "group_id"])
    return latest.select("id", F.col("_ts").alias("updated_at"), "synced_at",
                         nullify("status", TICKET_SENTINELS).alias("status"),
                         nullify("priority", TICKET_SENTINELS).alias("priority"),
                         "assignee_id", "organization_id", "group_id")


def ticket_history(tickets: DataFrame) -> DataFrame:
    """Validity interval of every ticket version."""
    versions = latest_per_key(with_change_time(tickets), ["id", "_ts"], ["synced_at"], ["status"])
    intervals = validity_intervals(versions, "id", "_ts")
    return intervals.select("id", F.col("_ts").alias("valid_from"), "valid_to", "is_current",
                            nullify("status", TICKET_SENTINELS).alias("status"))


def ticket_version_dedupe(spark: SparkSession, base_dir: str,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the deduplicated version log as a new table version, then swap to it."""
    wh = warehouse_for(spark, warehouse)
    wh.publish_version("ticket_versions", deduplicated_versions(table(spark, base_dir, "tickets")))
    return wh.read("ticket_versions")


def ticket_current_view(spark: SparkSession, base_dir: str,
                        warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse_for(spark, warehouse)
    wh.replace("tickets_current", current_tickets(table(spark, base_dir, "tickets")))
    return wh.read("tickets_current")


def ticket_history_view(spark: SparkSession, base_dir: str,
                        warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse_for(spark, warehouse)
    wh.replace("tickets_history", ticket_history(table(spark, base_dir, "tickets")))
    return wh.read("tickets_history")


def derived_tables(tickets: DataFrame, fields: DataFrame,
                   followups: DataFrame) -> list[tuple[str, callable]]:
    """The ticket job's derived tables, in refresh order. ``tickets`` is the ticket target or the
    landed log; ``followups`` the follow-up lists of the current batch."""
    return [
        ("ticket_versions", lambda: deduplicated_versions(tickets)),
        ("tickets_current", lambda: current_tickets(tickets)),
        ("tickets_history", lambda: ticket_history(tickets)),
        ("ticket_followup_lists", lambda: followups),
        ("ticket_field_columns", lambda: field_column_names(fields)),
    ]


def refresh_derived(wh: Warehouse, definitions: list[tuple[str, callable]],
                    clock=None) -> DataFrame:
    """Rebuild each derived table in order, stopping at the first failure.

    Returns one row per definition: position, name, status (``Success``, ``Failed`` or
    ``Skipped``), rows written and the error message.
    """
    clock = clock or utc_now
    out, failed = [], False
    for i, (name, build) in enumerate(definitions, start=1):
        if failed:
            out.append((i, name, "Skipped", None, None, None))
            continue
        try:
            n = wh.replace(name, build())
            out.append((i, name, "Success", n, None, clock()))
        except Exception as exc:
            failed = True
            out.append((i, name, "Failed", None, f"{type(exc).__name__}: {exc}", clock()))
    return wh.spark.createDataFrame(
        out, "position int, table_name string, status string, rows_written bigint, "
             "message string, refreshed_at timestamp")


def ticket_derived_refresh(spark: SparkSession, base_dir: str,
                           cutoff: dt.datetime = LAST_LOAD_CUTOFF,
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Recompute the five derived ticket tables in order, stopping at the first failure."""
    wh = warehouse_for(spark, warehouse)
    landed = table(spark, base_dir, "tickets")
    _, batch = ticket_batch(wh, landed, cutoff)
    return refresh_derived(wh, derived_tables(landed, table(spark, base_dir, "ticket_fields"), followup_lists(batch)))


# -- reference SQL (DuckDB) -----------------------------------------------------------------

TICKET_FIELD_COLUMN_NAMES_SQL = """
SELECT f.id, f.title,
  'fields.' || f.title || CASE WHEN EXISTS (SELECT 1 FROM ticket_fields g
     WHERE lower(g.title) = lower(f.title) AND g.id < f.id) THEN '_' || f.id ELSE '' END
  AS column_name
FROM ticket_fields f
"""

TICKET_NEW_FIELD_COLUMNS_SQL = f"""
WITH names AS ({TICKET_FIELD_COLUMN_NAMES_SQL}),
have AS (SELECT n.column_name FROM names n JOIN ticket_fields f USING (id)
         WHERE f.created_at < TIMESTAMPTZ '2023-06-01 00:00:00+00')
SELECT id, column_name FROM names WHERE column_name NOT IN (SELECT column_name FROM have)
"""

_BATCH = """src AS (SELECT *, updated_at::TIMESTAMPTZ AS ts FROM tickets),
tgt AS (SELECT * FROM src WHERE synced_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'),
batch AS (
  SELECT * FROM src
  WHERE ts >= coalesce((SELECT max(ts) FROM tgt), TIMESTAMPTZ '0001-01-01 00:00:00+00')
    AND NOT EXISTS (SELECT 1 FROM tgt WHERE tgt.id = src.id AND tgt.ts = src.ts)
)"""

TICKET_FOLLOWUP_LISTS_SQL = f"""
WITH {_BATCH}
SELECT via.source.from_.ticket_id AS parent_id,
  string_agg(DISTINCT CAST(id AS VARCHAR), ',' ORDER BY CAST(id AS VARCHAR)) AS followup_ids_new
FROM batch WHERE via.source.from_.ticket_id IS NOT NULL GROUP BY 1
"""

TICKET_FOLLOWUP_BACKFILL_SQL = f"""
WITH {_BATCH},
lists AS (
  SELECT via.source.from_.ticket_id AS parent_id, list_sort(list(DISTINCT id)) AS ids
  FROM batch WHERE via.source.from_.ticket_id IS NOT NULL GROUP BY 1
),
parents AS (
  SELECT DISTINCT id, ts, status FROM tgt
  WHERE status = 'closed' AND (followup_ids IS NULL OR len(followup_ids) = 0)
)
SELECT p.id, p.ts AS updated_at, p.status, array_to_string(l.ids, ',') AS followup_ids,
  now() AS date_inserted
FROM parents p JOIN lists l ON l.parent_id = p.id
"""

TICKET_VERSION_DEDUPE_SQL = """
SELECT id, updated_at::TIMESTAMPTZ AS updated_at, synced_at,
  CASE WHEN status IN ('', 'X') THEN NULL ELSE status END AS status
FROM tickets
QUALIFY row_number() OVER (PARTITION BY id, updated_at::TIMESTAMPTZ ORDER BY synced_at DESC) = 1
"""

TICKET_CURRENT_SQL = """
SELECT id, updated_at::TIMESTAMPTZ AS updated_at, synced_at,
  CASE WHEN status IN ('', 'X') THEN NULL ELSE status END AS status,
  CASE WHEN priority IN ('', 'X') THEN NULL ELSE priority END AS priority,
  assignee_id, organization_id, group_id
FROM tickets
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at::TIMESTAMPTZ DESC, synced_at DESC) = 1
"""

TICKET_HISTORY_SQL = """
WITH v AS (
  SELECT id, updated_at::TIMESTAMPTZ AS ts,
    CASE WHEN status IN ('', 'X') THEN NULL ELSE status END AS status
  FROM tickets
  QUALIFY row_number() OVER (PARTITION BY id, updated_at::TIMESTAMPTZ ORDER BY synced_at DESC) = 1
)
SELECT id, ts AS valid_from, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS valid_to,
  lead(ts) OVER (PARTITION BY id ORDER BY ts) IS NULL AS is_current, status
FROM v
"""

LOAD_AUDIT_SQL = f"""
WITH {_BATCH},
fetched AS (
  SELECT count(*) AS n FROM src
  WHERE ts >= coalesce((SELECT max(ts) FROM tgt), TIMESTAMPTZ '0001-01-01 00:00:00+00')
),
clean AS (SELECT count(*) AS n FROM (SELECT DISTINCT id, ts FROM batch))
SELECT 'fetch data from api' AS step_name, (SELECT n FROM fetched) AS number_of_records,
  'Success' AS status, now() AS exec_timestamp
UNION ALL SELECT 'data cleanup and manipulation', (SELECT n FROM clean), 'Success', now()
UNION ALL SELECT 'load data to database', (SELECT n FROM clean), 'Success', now()
UNION ALL SELECT 'job', (SELECT n FROM clean), 'Success', now()
"""
