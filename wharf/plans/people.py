"""User and organization loads: incremental appends and current-state tables.

Both sources are version logs (one row per change). The incremental loads append the
versions changed since the target's watermark, flattened and cleaned; the current views
keep the latest version of each id. E-mail addresses are Base64-encoded on the way in;
that keeps them out of casual sight but is reversible and no protection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wharf.functions.masking import base64_mask
from wharf.functions.text import list_to_text, nullify
from wharf.functions.time import parse_utc
from wharf.operators.incremental import high_watermark, incremental_batch
from wharf.operators.versions import latest_per_key, validity_intervals
from wharf.plans.common import LAST_LOAD_CUTOFF, load_time, table, ts_lit, warehouse_for
from wharf.session import stored as kept
from wharf.sinks.audit import RunLog
from wharf.sinks.warehouse import Warehouse


def user_rows(people: DataFrame) -> DataFrame:
    """Users flattened for the warehouse: lists as text, ``photo`` split, e-mail encoded."""
    return people.select(
        "id", parse_utc("updated_at").alias("updated_at"), "name",
        base64_mask("email").alias("email"), "role", "organization_id", "created_at",
        list_to_text("tags").alias("tags"),
        F.col("photo.content_url").alias("photo_content_url"),
        list_to_text("photo.thumbnails").alias("photo_thumbnails"),
        "time_zone", "suspended")


def organization_rows(orgs: DataFrame) -> DataFrame:
    """Organizations flattened, the manager's address encoded, then ``''`` cells nulled."""
    flat = orgs.select(
        "id", parse_utc("updated_at").alias("updated_at"), "name", "created_at",
        list_to_text("domain_names").alias("domain_names"), list_to_text("tags").alias("tags"),
        "group_id", "details", "notes",
        F.when(F.col("organization_fields").isNotNull(),
               base64_mask("organization_fields.manager_email"))
        .alias("organization_fields_manager_email"),
        F.col("organization_fields.segment").alias("organization_fields_segment"),
        F.col("organization_fields.account_number").alias("organization_fields_account_number"))
    return flat.select(*[nullify(c).alias(c) if isinstance(flat.schema[c].dataType, StringType)
                         else F.col(c) for c in flat.columns])


def _incremental_load(spark: SparkSession, base_dir: str, source_table: str, shape,
                      target: str, job_name: str, cutoff: dt.datetime,
                      warehouse: Warehouse | None, run_id: int | None,
                      loaded_at: dt.datetime | None) -> DataFrame:
    wh = warehouse_for(spark, warehouse)
    source = table(spark, base_dir, source_table).withColumn("_ts", parse_utc("updated_at"))
    with RunLog(wh, job_name, run_id) as log:
        stored, watermark = None, None
        if wh.exists(target):
            stored = wh.read(target).select("id", F.col("updated_at").alias("_ts"))
            watermark = high_watermark(stored, "_ts")
        if watermark is None:
            stored = source.where(F.col("_ts") < F.lit(cutoff))
        batch, _ = incremental_batch(source, stored, ["id"], "_ts", watermark, text="updated_at")
        rows = kept(shape(batch.drop("_ts")).dropDuplicates(["id", "updated_at"])
                    .withColumn("date_inserted", ts_lit(load_time(loaded_at))))
        log.step("fetch data from api", batch.count())
        log.step("data cleanup and manipulation", rows.count())
        written = wh.append_new(target, rows, ["id", "updated_at"], since_col="updated_at")
        log.step("load data to database", written)
        log.records = written
    return wh.read(target)


def user_incremental_load(spark: SparkSession, base_dir: str, cutoff: dt.datetime = LAST_LOAD_CUTOFF,
                          warehouse: Warehouse | None = None, run_id: int | None = None,
                          loaded_at: dt.datetime | None = None) -> DataFrame:
    """Append user versions changed since the stored users' watermark.

    An empty target counts as loaded with the versions changed before ``cutoff``.
    """
    return _incremental_load(spark, base_dir, "people", user_rows, "users",
                             "user_incremental_load", cutoff, warehouse, run_id, loaded_at)


def organization_incremental_load(spark: SparkSession, base_dir: str,
                                  cutoff: dt.datetime = LAST_LOAD_CUTOFF,
                                  warehouse: Warehouse | None = None, run_id: int | None = None,
                                  loaded_at: dt.datetime | None = None) -> DataFrame:
    """Append organization versions changed since the stored organizations' watermark."""
    return _incremental_load(spark, base_dir, "organizations", organization_rows, "organizations",
                             "organization_incremental_load", cutoff, warehouse, run_id, loaded_at)


def current_users(people: DataFrame) -> DataFrame:
    latest = latest_per_key(people.withColumn("updated_at", parse_utc("updated_at")),
                            ["id"], ["updated_at"])
    return latest.select("id", "updated_at", "name", "role", "organization_id", "suspended",
                         base64_mask("email").alias("email"))


def current_organizations(orgs: DataFrame) -> DataFrame:
    latest = latest_per_key(orgs.withColumn("updated_at", parse_utc("updated_at")),
                            ["id"], ["updated_at"])
    return latest.select("id", "updated_at", "name", "group_id",
                         nullify("organization_fields.segment").alias("segment"),
                         F.coalesce(F.size("domain_names"), F.lit(0)).cast("int").alias("domain_count"))


def user_history(people: DataFrame) -> DataFrame:
    """Every user version with the time in which it held."""
    versions = people.select(
        "id", parse_utc("updated_at").alias("valid_from"), "name", "role", "organization_id", "suspended",
        base64_mask("email").alias("email")).dropDuplicates(["id", "valid_from"])
    return validity_intervals(versions, "id", "valid_from").select(
        "id", "valid_from", "valid_to", "is_current", "name", "role", "organization_id", "suspended", "email")


def user_history_view(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the validity intervals of all user versions."""
    wh = warehouse_for(spark, warehouse)
    wh.replace("users_history", user_history(table(spark, base_dir, "people")))
    return wh.read("users_history")


def user_current_view(spark: SparkSession, base_dir: str,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Latest version of every user, recomputed as a derived table."""
    wh = warehouse_for(spark, warehouse)
    wh.replace("users_current", current_users(table(spark, base_dir, "people")))
    return wh.read("users_current")


def organization_current_view(spark: SparkSession, base_dir: str,
                              warehouse: Warehouse | None = None) -> DataFrame:
    """Latest version of every organization, recomputed as a derived table."""
    wh = warehouse_for(spark, warehouse)
    wh.replace("organizations_current", current_organizations(table(spark, base_dir, "organizations")))
    return wh.read("organizations_current")


# -- reference SQL (DuckDB) -----------------------------------------------------------------

USER_BATCH_SQL = """
WITH src AS (SELECT *, updated_at::TIMESTAMPTZ AS ts FROM people),
tgt AS (SELECT * FROM src WHERE ts < TIMESTAMPTZ '2024-10-01 00:00:00+00'),
w AS (SELECT max(ts) AS w FROM tgt),
batch AS (
  SELECT DISTINCT ON (id, ts) * FROM src
  WHERE ts >= coalesce((SELECT w FROM w), TIMESTAMPTZ '0001-01-01 00:00:00+00')
    AND NOT EXISTS (SELECT 1 FROM tgt WHERE tgt.id = src.id AND tgt.ts = src.ts)
)
SELECT id, ts AS updated_at, name, to_base64(encode(coalesce(email, 'no_email'))) AS email,
  role, organization_id, created_at, array_to_string(tags, ', ') AS tags,
  photo.content_url AS photo_content_url,
  array_to_string(photo.thumbnails, ', ') AS photo_thumbnails, time_zone, suspended,
  now() AS date_inserted
FROM batch
"""

ORGANIZATION_BATCH_SQL = """
WITH src AS (SELECT *, updated_at::TIMESTAMPTZ AS ts FROM organizations),
tgt AS (SELECT * FROM src WHERE ts < TIMESTAMPTZ '2024-10-01 00:00:00+00'),
w AS (SELECT max(ts) AS w FROM tgt),
batch AS (
  SELECT DISTINCT ON (id, ts) * FROM src
  WHERE ts >= coalesce((SELECT w FROM w), TIMESTAMPTZ '0001-01-01 00:00:00+00')
    AND NOT EXISTS (SELECT 1 FROM tgt WHERE tgt.id = src.id AND tgt.ts = src.ts)
)
SELECT id, ts AS updated_at, nullif(name, '') AS name, created_at,
  nullif(array_to_string(domain_names, ', '), '') AS domain_names,
  nullif(array_to_string(tags, ', '), '') AS tags, group_id,
  nullif(details, '') AS details, nullif(notes, '') AS notes,
  CASE WHEN organization_fields IS NOT NULL THEN
    nullif(to_base64(encode(coalesce(organization_fields.manager_email, 'no_email'))), '')
  END AS organization_fields_manager_email,
  nullif(organization_fields.segment, '') AS organization_fields_segment,
  nullif(organization_fields.account_number, '') AS organization_fields_account_number,
  now() AS date_inserted
FROM batch
"""

USER_CURRENT_SQL = """
SELECT id, updated_at::TIMESTAMPTZ AS updated_at, name, role, organization_id, suspended,
  to_base64(encode(coalesce(email, 'no_email'))) AS email
FROM people
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at::TIMESTAMPTZ DESC) = 1
"""

ORGANIZATION_CURRENT_SQL = """
SELECT id, updated_at::TIMESTAMPTZ AS updated_at, name, group_id,
  nullif(organization_fields.segment, '') AS segment,
  coalesce(len(domain_names), 0)::INT AS domain_count
FROM organizations
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at::TIMESTAMPTZ DESC) = 1
"""
