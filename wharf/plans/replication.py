"""Schema replication planned from a source database's column catalog.

The catalog (one row per column of a table, view, materialized view, foreign or
partitioned table) decides what each source object becomes in the target: prefixed
objects are exposed as views, others copied once and never refreshed; objects with
the five payment-term columns get a prefixed view; a manifest of objects is mirrored
as linked tables with a registry row each. The plans are DataFrames; applying one runs
catalog statements per planned object.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.text import decode_code
from wharf.operators.relational import having_all
from wharf.plans.common import load_time, table, warehouse_for
from wharf.sinks.warehouse import Warehouse

SOURCE_SCHEMA = "datalink_revops"
TARGET_SCHEMA = "revops_analytics"
VIEW_PREFIX = "revops_"
MANIFEST_SCHEMA = "revops_source"
#: Columns whose presence marks an object for a payment-term view.
PAYMENT_TERM_COLUMNS = ["oppty_payment_term", "standard_payment_term", "oppty_payment_term_status",
                        "account_payment_term", "account_payment_term_status"]
#: Catalog relation kinds and their labels.
RELKIND_LABELS = {"r": "Table", "v": "View", "m": "Materialized View"}


def replication_plan(catalog: DataFrame, source: str = SOURCE_SCHEMA, target: str = TARGET_SCHEMA,
                     prefix: str = VIEW_PREFIX) -> DataFrame:
    """One row per source object: ``view`` for prefixed names (case-sensitive), else ``copy``."""
    names = catalog.where(F.col("table_schema") == source).select("table_name").distinct()
    is_view = F.col("table_name").startswith(prefix)
    return names.select(
        "table_name", F.when(is_view, "view").otherwise("copy").alias("action"),
        F.when(is_view, F.concat(F.lit(f"{target}_"), "table_name")).otherwise(F.col("table_name"))
        .alias("target_name"))


def payment_term_views(catalog: DataFrame, source: str = SOURCE_SCHEMA,
                       prefix: str = VIEW_PREFIX) -> DataFrame:
    """Objects having all five payment-term columns, with their prefixed view name."""
    scoped = catalog.where(F.col("table_schema") == source)
    return (having_all(scoped, ["table_name"], "column_name", PAYMENT_TERM_COLUMNS)
            .select("table_name", F.concat(F.lit(prefix), "table_name").alias("view_name")))


def manifest_objects(catalog: DataFrame, schema: str = MANIFEST_SCHEMA) -> DataFrame:
    """Each listed object: its type, its columns in ``attnum`` order, and their count."""
    scoped = catalog.where(F.col("table_schema") == schema)
    return scoped.groupBy("table_schema", "table_name").agg(
        decode_code(F.min("relkind"), RELKIND_LABELS).alias("object_type"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("attnum", "column_name"))),
                                 lambda x: x["column_name"]), ", ").alias("column_list"),
        F.count(F.lit(1)).cast("int").alias("column_count"))


def apply_replication(wh_source: Warehouse, wh_target: Warehouse, plan: DataFrame) -> list[str]:
    """Create or replace each planned view; copy each other object only if the copy is absent.

    The plan is one row per object (catalog metadata), so it is read on the driver.
    """
    done = []
    for row in plan.collect():
        src = wh_source.qualified(row["table_name"])
        if row["action"] == "view":
            wh_target.create_view(row["target_name"], f"SELECT * FROM {src}")
            done.append(row["target_name"])
        elif wh_target.copy_if_absent(row["target_name"], wh_source.read(row["table_name"])):
            done.append(row["target_name"])
    return done


def apply_payment_term_views(wh_source: Warehouse, wh_target: Warehouse, views: DataFrame) -> list[str]:
    """Create or replace one view per row of ``payment_term_views`` over its source object."""
    made = []
    for row in views.collect():
        wh_target.create_view(row["view_name"],
                              f"SELECT * FROM {wh_source.qualified(row['table_name'])}")
        made.append(row["view_name"])
    return made


def register_manifest(wh: Warehouse, manifest: DataFrame, target_schema: str,
                      jdbc_url: str | None = None, loaded_at: dt.datetime | None = None) -> int:
    """Append one active registry row per object; with ``jdbc_url``, also declare each as a
    linked table (``USING jdbc``) whose reads go to the source. Names are quoted as in standard SQL."""
    if jdbc_url:
        for row in manifest.collect():
            name = f"{row['table_schema']}_{row['table_name']}"
            source = ".".join('"' + part.replace('"', '""') + '"' for part in (row["table_schema"], row["table_name"]))
            wh.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {wh.qualified(name)} USING jdbc OPTIONS "
                f"(url '{jdbc_url}', dbtable '{source}')")
    registry = manifest.select(
        F.col("table_name").alias("table_nm"), F.col("table_schema").alias("src_schema_nm"),
        F.lit(target_schema).alias("tgt_schema_nm"), F.lit(True).alias("active"),
        F.lit(load_time(loaded_at)).cast("timestamp").alias("insert_date"))
    return wh.append("replication_registry", registry)


def replica_counts(source: Warehouse, target: Warehouse, plan: DataFrame) -> DataFrame:
    """How many rows each source object of ``plan`` has, and its replica: views follow their source,
    one-time copies fall behind."""
    rows = []
    for row in plan.collect():
        target.spark.catalog.refreshTable(target.qualified(row["target_name"]))
        rows.append((row["table_name"], row["target_name"], row["action"],
                     source.read(row["table_name"]).count(), target.read(row["target_name"]).count()))
    return source.spark.createDataFrame(
        rows, "source_name string, replica_name string, kind string, source_rows bigint, replica_rows bigint")


def schema_replicate(spark: SparkSession, base_dir: str, source: Warehouse | None = None,
                     target: Warehouse | None = None) -> DataFrame:
    """The replication plan of the source schema, carried out when both warehouses are given."""
    plan = replication_plan(table(spark, base_dir, "catalog_columns"))
    if source and target:
        apply_replication(source, target, plan)
    return plan


def tables_with_required_columns(spark: SparkSession, base_dir: str, source: Warehouse | None = None,
                                 target: Warehouse | None = None) -> DataFrame:
    """Objects having all payment-term columns, and the view that exposes each. The views are
    created when both warehouses are given."""
    views = payment_term_views(table(spark, base_dir, "catalog_columns"))
    if source and target:
        apply_payment_term_views(source, target, views)
    return views


def replicate_manifest(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
                       jdbc_url: str | None = None) -> DataFrame:
    """Classify the manifest objects and register each one."""
    wh = warehouse_for(spark, warehouse)
    manifest = manifest_objects(table(spark, base_dir, "catalog_columns"))
    register_manifest(wh, manifest, TARGET_SCHEMA, jdbc_url)
    return manifest


# -- reference SQL (DuckDB) -----------------------------------------------------------------

SCHEMA_REPLICATE_SQL = """
SELECT DISTINCT table_name,
  CASE WHEN starts_with(table_name, 'revops_') THEN 'view' ELSE 'copy' END AS action,
  CASE WHEN starts_with(table_name, 'revops_') THEN 'revops_analytics_' || table_name
       ELSE table_name END AS target_name
FROM catalog_columns WHERE table_schema = 'datalink_revops'
"""

TABLES_WITH_REQUIRED_COLUMNS_SQL = """
SELECT table_name, 'revops_' || table_name AS view_name
FROM catalog_columns
WHERE table_schema = 'datalink_revops' AND column_name IN ('oppty_payment_term',
  'standard_payment_term', 'oppty_payment_term_status', 'account_payment_term',
  'account_payment_term_status')
GROUP BY table_name HAVING count(DISTINCT column_name) = 5
"""

MANIFEST_OBJECTS_SQL = """
SELECT table_schema, table_name,
  CASE min(relkind) WHEN 'r' THEN 'Table' WHEN 'v' THEN 'View' WHEN 'm' THEN 'Materialized View'
       ELSE 'Unknown' END AS object_type,
  string_agg(column_name, ', ' ORDER BY attnum) AS column_list, count(*)::INT AS column_count
FROM catalog_columns WHERE table_schema = 'revops_source' GROUP BY ALL
"""
