"""Project-tracker denormalisation: child tables and one wide project table.

Projects arrive as nested records (bridges, tags, territories, stage history, result,
result reasons). Each is reduced to its latest version per id, then:

* child tables: one flat row per bridge service, tag, territory, stage transition and
  result reason; tag, territory and stage rows are keyed by the project id read from
  the child, so a child can point at another project or none;
* the wide table: the full outer join of the projects with the bridge, tag, territory
  and stage rows on id, then the results on ``result_id`` and the reasons on id. Rows
  per project are the product of its child counts (``project_wide_row_counts``).

The wide table joins the distinct ids of all parts with the distinct rows of each part in
turn, so that Spark can spill and split an id with very many children.
"""

from __future__ import annotations

from functools import reduce

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.nested import explode_children, explode_with_parent, extract_dimension, pivot_concat
from wharf.operators.versions import latest_per_key
from wharf.plans.common import load_time, table, ts_lit, warehouse_for
from wharf.sinks.audit import RunLog
from wharf.sinks.warehouse import Warehouse

SCALARS = ["id", "title", "status", "deal_amount", "start_date", "due_date", "customer_id",
           "stage_id", "workspace_id", "result_id", "created_at", "updated_at"]
BRIDGE_COLUMNS = ["bridge_service", "linked", "parent"]
TAG_COLUMNS = ["tags_id", "tags_label", "tags_color", "tags_created_at", "tags_updated_at",
               "tags_association_id", "tags_association_target_id"]
TERRITORY_COLUMNS = ["territories_id", "territories_name", "territories_color",
                     "territories_created_at", "territories_updated_at",
                     "territories_association_id", "territories_association_target_id"]
STAGE_COLUMNS = ["stage_history_id", "stage_history_stage_from_id", "stage_history_stage_to_id",
                 "status_from", "status_to", "days", "stage_history_created_at",
                 "stage_history_updated_at", "stage_from_name", "stage_from_status",
                 "stage_to_name", "stage_to_status"]
RESULT_COLUMNS = ["result_id", "result_value", "result_status", "result_created_at",
                  "result_updated_at"]
REASON_COLUMNS = ["result_reasons_id", "result_reasons_title", "result_reasons_created_at",
                  "result_reasons_updated_at"]
#: Columns of the published wide table, in order.
WIDE_COLUMNS = (SCALARS + BRIDGE_COLUMNS + TAG_COLUMNS + TERRITORY_COLUMNS + STAGE_COLUMNS
                + RESULT_COLUMNS[1:] + REASON_COLUMNS + ["date_inserted"])


def latest_projects(projects: DataFrame) -> DataFrame:
    """One record per project id: the greatest ``updated_at``, then the smallest page."""
    return latest_per_key(projects, ["id"], [F.col("updated_at"), F.negative("page_no")])


def bridge_links(latest: DataFrame) -> DataFrame:
    """Per project and bridge service, the space-joined resource ids of each link type."""
    return pivot_concat(latest, ["id"], "bridges", "type", "resource_id", ["linked", "parent"],
                        "service", "bridge_service")


def tag_rows(latest: DataFrame) -> DataFrame:
    """One row per tag with an association, keyed by the project id the tag names."""
    return explode_children(latest, "tags", "association.source_id").drop("tags_association_source_id")


def territory_rows(latest: DataFrame) -> DataFrame:
    """One row per territory with an association, keyed by the project id it names."""
    return explode_children(latest, "territories", "association.source_id").drop(
        "territories_association_source_id")


def stage_history_rows(latest: DataFrame) -> DataFrame:
    """One row per stage transition, keyed by its ``project_id``, stages flattened."""
    e = F.col("e")
    return latest.select(F.explode("stage_history").alias("e")).select(
        e["project_id"].alias("id"), e["id"].alias("stage_history_id"),
        e["stage_from_id"].alias("stage_history_stage_from_id"),
        e["stage_to_id"].alias("stage_history_stage_to_id"),
        e["status_from"].alias("status_from"), e["status_to"].alias("status_to"),
        e["days"].alias("days"), e["created_at"].alias("stage_history_created_at"),
        e["updated_at"].alias("stage_history_updated_at"),
        e["stage_from"]["name"].alias("stage_from_name"),
        e["stage_from"]["status"].alias("stage_from_status"),
        e["stage_to"]["name"].alias("stage_to_name"),
        e["stage_to"]["status"].alias("stage_to_status"))


def results(projects: DataFrame) -> DataFrame:
    """Embedded results of all project rows as their own deduplicated table."""
    return extract_dimension(projects, "result")


def result_reason_rows(latest: DataFrame) -> DataFrame:
    """One row per result reason, carrying the parent project's id; copies collapse."""
    return explode_with_parent(latest, "result_reasons", "id").distinct()


KINDS = ["p", "b", "t", "r", "h", "q"]


def _components(latest: DataFrame) -> dict[str, DataFrame]:
    """Per kind, rows ``(id, <kind> struct)``: the project row and each child row kind."""
    def s(cols):
        return F.struct(*[F.col(c) for c in cols])

    return {
        "p": latest.select(F.col("id"), s(SCALARS[1:]).alias("p")),
        "b": bridge_links(latest).select("id", s(BRIDGE_COLUMNS).alias("b")),
        "t": tag_rows(latest).select("id", s(TAG_COLUMNS).alias("t")),
        "r": territory_rows(latest).select("id", s(TERRITORY_COLUMNS).alias("r")),
        "h": stage_history_rows(latest).select("id", s(STAGE_COLUMNS).alias("h")),
        "q": result_reason_rows(latest).select("id", s(REASON_COLUMNS).alias("q")),
    }


def wide_rows(latest: DataFrame, all_projects: DataFrame) -> DataFrame:
    """The wide project table (without the load time).

    Every id that any part names gets its rows: the distinct ids are joined with the
    distinct rows of each part in turn. The joins compare ids null-safely, so rows without
    an id stay, and adaptive execution splits an id with very many children.
    """
    parts = _components(latest)
    expanded = reduce(DataFrame.unionByName, [parts[k].select("id") for k in KINDS]).distinct()
    for kind in KINDS:
        rows = parts[kind].distinct().withColumnRenamed("id", "_id")
        expanded = expanded.join(rows, F.col("id").eqNullSafe(F.col("_id")), "left").drop("_id")
    cols = ([F.col("id")] + [F.col("p")[c].alias(c) for c in SCALARS[1:]]
            + [F.col("b")[c].alias(c) for c in BRIDGE_COLUMNS]
            + [F.col("t")[c].alias(c) for c in TAG_COLUMNS]
            + [F.col("r")[c].alias(c) for c in TERRITORY_COLUMNS]
            + [F.col("h")[c].alias(c) for c in STAGE_COLUMNS]
            + [F.col("q")[c].alias(c) for c in REASON_COLUMNS])
    flat = expanded.select(*cols)
    with_results = flat.join(results(all_projects), "result_id", "left")
    return with_results.select(*[c for c in WIDE_COLUMNS if c != "date_inserted"])


def wide_row_counts(latest: DataFrame) -> DataFrame:
    """Per project: child counts S, T, R, H, Q and the wide table's rows, their product.

    Counts of distinct child rows per id, by aggregates only.
    """
    parts = _components(latest)
    counted = None
    for k in ["b", "t", "r", "h", "q"]:
        c = parts[k].distinct().groupBy("id").agg(F.count(F.lit(1)).cast("int").alias(k))
        counted = c if counted is None else counted.join(c, "id", "full")
    base = latest.select("id").distinct().join(counted, "id", "left")
    n = {k: F.coalesce(F.col(k), F.lit(0)) for k in ["b", "t", "r", "h", "q"]}
    product = F.lit(1).cast("bigint")
    for k in ["b", "t", "r", "h", "q"]:
        product = product * F.greatest(F.lit(1), n[k]).cast("bigint")
    return base.select("id", n["b"].alias("s"), n["t"].alias("t"), n["r"].alias("r"),
                       n["h"].alias("h"), n["q"].alias("q"), product.alias("wide_rows"))


# -- jobs -----------------------------------------------------------------------------------

def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_projects(table(spark, base_dir, "projects"))


def project_bridge_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return bridge_links(_latest(spark, base_dir))


def project_tag_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_rows(_latest(spark, base_dir))


def project_territory_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return territory_rows(_latest(spark, base_dir))


def project_stage_history_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_history_rows(_latest(spark, base_dir))


def project_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return results(table(spark, base_dir, "projects"))


def project_result_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return result_reason_rows(_latest(spark, base_dir))


def project_wide_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return wide_row_counts(_latest(spark, base_dir))


def project_staged_publish(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
                           run_id: int | None = None,
                           loaded_at: dt.datetime | None = None) -> DataFrame:
    """Build the wide table, replace the staging table with it, then refill the published
    table from its fixed column list; the run and its record count are logged."""
    wh = warehouse_for(spark, warehouse)
    projects = table(spark, base_dir, "projects")
    wide = wide_rows(latest_projects(projects), projects).withColumn(
        "date_inserted", ts_lit(load_time(loaded_at)))
    with RunLog(wh, "project_denormalize", run_id) as log:
        written = wh.staged_publish("projects_wide_stage", "projects_wide", wide, WIDE_COLUMNS)
        log.step("load data to database", written)
        log.records = written
    return wh.read("projects_wide")


def project_denormalize(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Publish the wide project table (staged, then published) and return it."""
    return project_staged_publish(spark, base_dir, **kw)


# -- reference SQL (DuckDB) -----------------------------------------------------------------

_LATEST = """latest AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, page_no ASC) = 1
)"""

PROJECT_BRIDGE_LINKS_SQL = f"""
WITH {_LATEST},
b AS (SELECT id, unnest(bridges) AS e, unnest(range(1, len(bridges) + 1)) AS pos FROM latest)
SELECT id, e.service AS bridge_service,
  string_agg(CASE WHEN e.type = 'linked' THEN e.resource_id END, ' ' ORDER BY pos) AS linked,
  string_agg(CASE WHEN e.type = 'parent' THEN e.resource_id END, ' ' ORDER BY pos) AS parent
FROM b GROUP BY id, e.service
"""


def _labelled_sql(array: str, label: str) -> str:
    return f"""
WITH {_LATEST}
SELECT e.association.source_id AS id, e.id AS {array}_id, e.{label} AS {array}_{label},
  e.color AS {array}_color, e.created_at AS {array}_created_at,
  e.updated_at AS {array}_updated_at, e.association.id AS {array}_association_id,
  e.association.target_id AS {array}_association_target_id
FROM (SELECT unnest({array}) AS e FROM latest) WHERE e.association.source_id IS NOT NULL
"""


PROJECT_TAG_ROWS_SQL = _labelled_sql("tags", "label")
PROJECT_TERRITORY_ROWS_SQL = _labelled_sql("territories", "name")

PROJECT_STAGE_HISTORY_ROWS_SQL = f"""
WITH {_LATEST}
SELECT e.project_id AS id, e.id AS stage_history_id,
  e.stage_from_id AS stage_history_stage_from_id, e.stage_to_id AS stage_history_stage_to_id,
  e.status_from, e.status_to, e.days, e.created_at AS stage_history_created_at,
  e.updated_at AS stage_history_updated_at, e.stage_from.name AS stage_from_name,
  e.stage_from.status AS stage_from_status, e.stage_to.name AS stage_to_name,
  e.stage_to.status AS stage_to_status
FROM (SELECT unnest(stage_history) AS e FROM latest)
"""

PROJECT_RESULTS_SQL = """
SELECT DISTINCT result.id AS result_id, result.value AS result_value,
  result.status AS result_status, result.created_at AS result_created_at,
  result.updated_at AS result_updated_at
FROM projects
WHERE result IS NOT NULL AND NOT (result.id IS NULL AND result.value IS NULL
  AND result.status IS NULL AND result.created_at IS NULL AND result.updated_at IS NULL)
"""

PROJECT_RESULT_REASONS_SQL = f"""
WITH {_LATEST}
SELECT DISTINCT id, e.id AS result_reasons_id, e.title AS result_reasons_title,
  e.created_at AS result_reasons_created_at, e.updated_at AS result_reasons_updated_at
FROM (SELECT id, unnest(result_reasons) AS e FROM latest)
"""

PROJECT_WIDE_ROW_COUNTS_SQL = f"""
WITH {_LATEST},
b AS (SELECT id, count(*) AS n FROM ({PROJECT_BRIDGE_LINKS_SQL}) GROUP BY id),
t AS (SELECT id, count(*) AS n FROM ({PROJECT_TAG_ROWS_SQL}) GROUP BY id),
r AS (SELECT id, count(*) AS n FROM ({PROJECT_TERRITORY_ROWS_SQL}) GROUP BY id),
h AS (SELECT id, count(*) AS n FROM ({PROJECT_STAGE_HISTORY_ROWS_SQL}) GROUP BY id),
q AS (SELECT id, count(*) AS n FROM ({PROJECT_RESULT_REASONS_SQL}) GROUP BY id)
SELECT p.id, coalesce(b.n, 0)::INT AS s, coalesce(t.n, 0)::INT AS t, coalesce(r.n, 0)::INT AS r,
  coalesce(h.n, 0)::INT AS h, coalesce(q.n, 0)::INT AS q,
  (greatest(1, coalesce(b.n, 0)) * greatest(1, coalesce(t.n, 0)) * greatest(1, coalesce(r.n, 0))
   * greatest(1, coalesce(h.n, 0)) * greatest(1, coalesce(q.n, 0)))::BIGINT AS wide_rows
FROM latest p LEFT JOIN b USING (id) LEFT JOIN t USING (id) LEFT JOIN r USING (id)
  LEFT JOIN h USING (id) LEFT JOIN q USING (id)
"""

PROJECT_DENORMALIZE_SQL = f"""
WITH {_LATEST},
scal AS (SELECT {', '.join(SCALARS)} FROM latest),
bl AS ({PROJECT_BRIDGE_LINKS_SQL}),
tg AS ({PROJECT_TAG_ROWS_SQL}),
tr AS ({PROJECT_TERRITORY_ROWS_SQL}),
sh AS ({PROJECT_STAGE_HISTORY_ROWS_SQL}),
res AS ({PROJECT_RESULTS_SQL}),
rr AS ({PROJECT_RESULT_REASONS_SQL}),
j AS (
  SELECT * FROM scal FULL JOIN bl USING (id) FULL JOIN tg USING (id) FULL JOIN tr USING (id)
  FULL JOIN sh USING (id)
)
SELECT DISTINCT j.*, res.result_value, res.result_status, res.result_created_at,
  res.result_updated_at, rr.result_reasons_id, rr.result_reasons_title,
  rr.result_reasons_created_at, rr.result_reasons_updated_at, now() AS date_inserted
FROM j LEFT JOIN res ON res.result_id = j.result_id LEFT JOIN rr ON rr.id = j.id
"""
