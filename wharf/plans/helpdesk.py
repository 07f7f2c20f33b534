"""Dimension reloads from landed API pages, plus page quarantine and completeness.

A reload parses the usable pages of one resource, keeps the latest fetch of every
record id (a page fetched again, or a record repeated at the top of the next page,
resolves to one row), and replaces the dimension's rows while keeping its definition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.plans.common import load_time, table, ts_lit, warehouse_for
from wharf.sinks.audit import RunLog
from wharf.sinks.warehouse import Warehouse
from wharf.sources.pages import latest_record_per_id, page_records, record_array_name, with_payload

#: Record members, with their types, of each paged resource.
GROUP_COLUMNS = [("id", "bigint"), ("name", "string"), ("description", "string"),
                 ("default", "boolean"), ("deleted", "boolean"), ("is_public", "boolean"),
                 ("created_at", "timestamp"), ("updated_at", "timestamp")]
GROUP_MEMBERSHIP_COLUMNS = [("id", "bigint"), ("user_id", "bigint"), ("group_id", "bigint"),
                            ("default", "boolean"), ("created_at", "timestamp"),
                            ("updated_at", "timestamp")]
ORGANIZATION_MEMBERSHIP_COLUMNS = [("id", "bigint"), ("user_id", "bigint"),
                                   ("organization_id", "bigint"), ("default", "boolean"),
                                   ("view_tickets", "boolean"), ("organization_name", "string"),
                                   ("created_at", "timestamp"), ("updated_at", "timestamp")]
ORGANIZATION_FIELD_COLUMNS = [("id", "bigint"), ("key", "string"), ("type", "string"),
                              ("title", "string"), ("raw_title", "string"), ("position", "int"),
                              ("active", "boolean"), ("system", "boolean"),
                              ("custom_field_options", "json"), ("created_at", "timestamp"),
                              ("updated_at", "timestamp")]
STAGE_COLUMNS = [("id", "string"), ("name", "string"), ("status", "string"),
                 ("is_active", "boolean"), ("order", "int"), ("workspace_id", "string"),
                 ("created_at", "timestamp"), ("updated_at", "timestamp"),
                 ("created_by_type", "string"), ("created_by_id", "string"),
                 ("updated_by_type", "string"), ("updated_by_id", "string")]
WORKSPACE_COLUMNS = [("id", "string"), ("name", "string"), ("is_active", "boolean"),
                     ("created_at", "timestamp"), ("updated_at", "timestamp")]
TERRITORY_COLUMNS = [("id", "string"), ("name", "string"), ("color", "string"),
                     ("created_at", "timestamp"), ("updated_at", "timestamp")]
META_COLUMNS = [("id", "string"), ("key", "string"), ("value", "string"),
                ("object_type", "string"), ("created_at", "timestamp"), ("updated_at", "timestamp")]


def dimension_rows(pages: DataFrame, source: str, resource: str,
                   columns: list[tuple[str, str]]) -> DataFrame:
    """Typed records of one resource, one row per id (latest fetch, then greatest page id).

    A ``json`` column keeps the member as JSON text.
    """
    typed = [(n, "variant" if t == "json" else t) for n, t in columns]
    rows = latest_record_per_id(page_records(pages, source, resource), typed)
    return rows.select(*[F.to_json(F.col(f"`{n}`")).alias(n) if t == "json" else F.col(f"`{n}`")
                         for n, t in columns])


def reload_dimension(spark: SparkSession, base_dir: str, source: str, resource: str,
                     columns: list[tuple[str, str]], target: str, stamped: bool = False,
                     audited: bool = True, warehouse: Warehouse | None = None,
                     run_id: int | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Rebuild ``target`` from the landed pages of ``(source, resource)``.

    The rows are staged and checked before the target is emptied (``truncate_load``);
    with ``audited`` the run and its written record count go to the run log.
    """
    wh = warehouse_for(spark, warehouse)
    rows = dimension_rows(table(spark, base_dir, "api_pages"), source, resource, columns)
    if stamped:
        rows = rows.withColumn("date_inserted", ts_lit(load_time(loaded_at)))
    if audited:
        with RunLog(wh, f"{target}_reload", run_id) as log:
            written = wh.truncate_load(target, rows)
            log.step("load data to database", written)
            log.records = written
    else:
        wh.truncate_load(target, rows)
    return wh.read(target)


def group_reload(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Helpdesk groups, rebuilt from landed cursor pages."""
    return reload_dimension(spark, base_dir, "helpdesk", "groups", GROUP_COLUMNS, "groups", **kw)


def group_membership_reload(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Agent-to-group memberships, rebuilt from landed cursor pages."""
    return reload_dimension(spark, base_dir, "helpdesk", "group_memberships",
                            GROUP_MEMBERSHIP_COLUMNS, "group_memberships", **kw)


def organization_membership_reload(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """User-to-organization memberships, rebuilt from landed cursor pages."""
    return reload_dimension(spark, base_dir, "helpdesk", "organization_memberships",
                            ORGANIZATION_MEMBERSHIP_COLUMNS, "organization_memberships", **kw)


def organization_field_reload(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Organization custom-field dictionary; field options kept as JSON text."""
    return reload_dimension(spark, base_dir, "helpdesk", "organization_fields",
                            ORGANIZATION_FIELD_COLUMNS, "organization_fields", **kw)


def tracker_stage_reload(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Project-tracker stages from numbered pages; stages carry no load time."""
    return reload_dimension(spark, base_dir, "tracker", "stages", STAGE_COLUMNS, "stages",
                            stamped=False, audited=False, **kw)


def tracker_workspace_reload(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Project-tracker workspaces from numbered pages, stamped with the load time."""
    return reload_dimension(spark, base_dir, "tracker", "workspaces", WORKSPACE_COLUMNS,
                            "workspaces", stamped=True, audited=False, **kw)


def tracker_territory_reload(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Project-tracker territories from numbered pages, stamped with the load time."""
    return reload_dimension(spark, base_dir, "tracker", "territories", TERRITORY_COLUMNS,
                            "territories", stamped=True, audited=False, **kw)


def tracker_meta_reload(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Project-tracker metas from numbered pages, stamped with the load time."""
    return reload_dimension(spark, base_dir, "tracker", "metas", META_COLUMNS, "metas",
                            stamped=True, audited=False, **kw)


# -- page health ---------------------------------------------------------------------------

def unusable_pages(pages: DataFrame) -> DataFrame:
    """Pages that cannot be used, with the reason and whether a later fetch recovered them."""
    p = with_payload(pages)
    bad = p.where(~F.col("usable")).select(
        "page_id", "source", "resource", "page_no", "status_code", "fetched_at",
        F.when(F.col("status_code") != 200, "status").otherwise("unparseable").alias("reason"))
    last_ok = (p.where("usable").groupBy("source", "resource", "page_no")
               .agg(F.max("fetched_at").alias("last_ok")))
    return (bad.join(last_ok, ["source", "resource", "page_no"], "left")
            .select("page_id", "source", "resource", "page_no", "status_code", "reason",
                    F.coalesce(F.col("last_ok") > F.col("fetched_at"), F.lit(False))
                    .alias("recovered")))


def api_page_quarantine(spark: SparkSession, base_dir: str,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Write the unusable landed pages to the quarantine table and return it."""
    wh = warehouse_for(spark, warehouse)
    wh.replace("api_page_quarantine", unusable_pages(table(spark, base_dir, "api_pages")))
    return wh.read("api_page_quarantine")


def page_completeness_report(pages: DataFrame) -> DataFrame:
    """Per (source, resource): expected page count, usable pages and the missing numbers.

    Expected is the tracker's ``meta.last_page`` of its latest usable page, or the
    helpdesk's last page (the greatest page whose ``meta.has_more`` is false). Missing
    pages are found by an anti join of the expected numbers against the usable ones, so
    no list of a resource's pages is ever gathered in one place.
    """
    p = with_payload(pages)
    usable = p.where("usable")
    last_page = F.try_variant_get("doc", "$.meta.last_page", "int")
    has_more = F.try_variant_get("doc", "$.meta.has_more", "boolean")
    expected = usable.groupBy("source", "resource").agg(
        F.max_by(last_page, F.struct("fetched_at", "page_id")).alias("tracker_expected"),
        F.max(F.when(has_more == F.lit(False), F.col("page_no"))).alias("helpdesk_expected"),
        F.count_distinct("page_no").alias("usable_pages"))
    expected = expected.select(
        "source", "resource", "usable_pages",
        F.when(F.col("source") == "tracker", F.col("tracker_expected"))
        .when(F.col("source") == "helpdesk", F.col("helpdesk_expected")).alias("expected"))
    groups = p.select("source", "resource").distinct().join(expected, ["source", "resource"], "left")
    wanted = groups.where(F.col("expected") >= 1).select(
        "source", "resource", F.explode(F.sequence(F.lit(1), F.col("expected"))).alias("page_no"))
    have = usable.select("source", "resource", "page_no").distinct()
    missing = (wanted.join(have, ["source", "resource", "page_no"], "left_anti")
               .groupBy("source", "resource")
               .agg(F.array_join(F.array_sort(F.collect_list("page_no")), ",").alias("missing")))
    return (groups.join(missing, ["source", "resource"], "left")
            .select("source", "resource", F.col("expected").cast("int").alias("expected"),
                    F.coalesce("usable_pages", F.lit(0)).cast("bigint").alias("usable_pages"),
                    F.coalesce("missing", F.lit("")).alias("missing"))
            .withColumn("complete", F.col("expected").isNotNull() & (F.col("missing") == "")))


def page_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check that every page of each paged resource was landed usable."""
    return page_completeness_report(table(spark, base_dir, "api_pages"))


# -- reference SQL (DuckDB, tables registered as views under their names) ----------------------

def _duck_type(t: str) -> str:
    return {"bigint": "BIGINT", "int": "INTEGER", "boolean": "BOOLEAN", "string": "VARCHAR",
            "timestamp": "TIMESTAMPTZ"}.get(t, "VARCHAR")


def _dimension_sql(source: str, resource: str, columns: list[tuple[str, str]],
                   stamped: bool = False) -> str:
    members = ",\n       ".join(
        f"CAST(rec->'{n}' AS VARCHAR) AS \"{n}\"" if t == "json" else
        f"CAST(rec->>'{n}' AS {_duck_type(t)}) AS \"{n}\"" for n, t in columns)
    names = ", ".join(f'"{n}"' for n, _ in columns)
    stamp = ", now() AS date_inserted" if stamped else ""
    return f"""
WITH recs AS (
  SELECT page_id, fetched_at,
         unnest(json_extract(body::JSON, '$.{record_array_name(source, resource)}[*]')) AS rec
  FROM api_pages
  WHERE source = '{source}' AND resource = '{resource}' AND status_code = 200
    AND body IS NOT NULL AND json_valid(body)
), typed AS (
  SELECT page_id, fetched_at,
       {members}
  FROM recs
)
SELECT {names}{stamp} FROM typed WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC) = 1
"""


GROUPS_FROM_PAGES_SQL = _dimension_sql("helpdesk", "groups", GROUP_COLUMNS)
GROUP_MEMBERSHIPS_FROM_PAGES_SQL = _dimension_sql("helpdesk", "group_memberships",
                                                  GROUP_MEMBERSHIP_COLUMNS)
ORGANIZATION_MEMBERSHIPS_FROM_PAGES_SQL = _dimension_sql(
    "helpdesk", "organization_memberships", ORGANIZATION_MEMBERSHIP_COLUMNS)
ORGANIZATION_FIELDS_FROM_PAGES_SQL = _dimension_sql("helpdesk", "organization_fields",
                                                    ORGANIZATION_FIELD_COLUMNS)
STAGES_FROM_PAGES_SQL = _dimension_sql("tracker", "stages", STAGE_COLUMNS)
WORKSPACES_FROM_PAGES_SQL = _dimension_sql("tracker", "workspaces", WORKSPACE_COLUMNS, True)
TERRITORIES_FROM_PAGES_SQL = _dimension_sql("tracker", "territories", TERRITORY_COLUMNS, True)
METAS_FROM_PAGES_SQL = _dimension_sql("tracker", "metas", META_COLUMNS, True)

UNUSABLE_PAGES_SQL = """
WITH p AS (
  SELECT *, status_code = 200 AND body IS NOT NULL AND json_valid(body) AS usable FROM api_pages
)
SELECT b.page_id, b.source, b.resource, b.page_no, b.status_code,
       CASE WHEN b.status_code <> 200 THEN 'status' ELSE 'unparseable' END AS reason,
       EXISTS (SELECT 1 FROM p g WHERE g.usable AND g.source = b.source
               AND g.resource = b.resource AND g.page_no = b.page_no
               AND g.fetched_at > b.fetched_at) AS recovered
FROM p b WHERE NOT b.usable
"""

PAGE_COMPLETENESS_SQL = """
WITH p AS (
  SELECT *, status_code = 200 AND body IS NOT NULL AND json_valid(body) AS usable FROM api_pages
), u AS (SELECT * FROM p WHERE usable),
g AS (SELECT DISTINCT source, resource FROM p),
e AS (
  SELECT g.source, g.resource,
    CASE WHEN g.source = 'tracker' THEN
           (SELECT CAST(json_extract(u.body, '$.meta.last_page') AS INTEGER) FROM u
            WHERE u.source = g.source AND u.resource = g.resource
            ORDER BY u.fetched_at DESC, u.page_id DESC LIMIT 1)
         WHEN g.source = 'helpdesk' THEN
           (SELECT max(u.page_no) FROM u WHERE u.source = g.source AND u.resource = g.resource
            AND CAST(json_extract(u.body, '$.meta.has_more') AS BOOLEAN) = false)
    END AS expected,
    (SELECT count(DISTINCT u.page_no) FROM u WHERE u.source = g.source
     AND u.resource = g.resource) AS usable_pages
  FROM g
)
SELECT source, resource, expected, usable_pages,
  coalesce((SELECT string_agg(CAST(n AS VARCHAR), ',' ORDER BY n)
            FROM range(1, coalesce(expected, 0) + 1) t(n)
            WHERE n NOT IN (SELECT u.page_no FROM u WHERE u.source = e.source
                            AND u.resource = e.resource)), '') AS missing,
  expected IS NOT NULL AND coalesce((SELECT count(*) FROM range(1, coalesce(expected, 0) + 1) t(n)
            WHERE n NOT IN (SELECT u.page_no FROM u WHERE u.source = e.source
                            AND u.resource = e.resource)), 0) = 0 AS complete
FROM e
"""
