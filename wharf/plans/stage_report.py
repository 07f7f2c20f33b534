"""Where tracker projects stand, and how long they stayed in each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.versions import validity_intervals
from wharf.plans.common import table
from wharf.plans.helpdesk import STAGE_COLUMNS, STAGES_FROM_PAGES_SQL, WORKSPACE_COLUMNS, WORKSPACES_FROM_PAGES_SQL, dimension_rows
from wharf.plans.tracker import PROJECT_STAGE_HISTORY_ROWS_SQL, latest_projects, stage_history_rows


def stage_stays(transitions: DataFrame) -> DataFrame:
    """Every stay of a project in a stage, with its length in ``days``; null while it lasts.

    A stay begins with a transition into the stage and ends at the project's next one.
    """
    moves = transitions.distinct().dropna(subset=["id", "stage_history_stage_to_id", "stage_history_created_at"]).select(
        "id", F.col("stage_history_stage_to_id").alias("stage_id"),
        F.struct(F.col("stage_history_created_at").alias("time"), "stage_history_id").alias("begin"))
    stays = validity_intervals(moves, "id", "begin", F.date_trunc("month", F.col("begin.time")))
    length = F.unix_micros("valid_to.time") - F.unix_micros("begin.time")
    return stays.select("id", "stage_id", (length / (24 * 3600 * 1e6)).alias("days"))


def stages_report(latest: DataFrame, stages: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Per stage, the projects in it, their deal value and how long past stays lasted."""
    here = latest.groupBy("stage_id").agg(F.count(F.lit(1)).alias("projects"), F.sum("deal_amount").alias("deal_amount"))
    past = stage_stays(stage_history_rows(latest)).groupBy("stage_id").agg(
        F.count("days").alias("ended_stays"), F.avg("days").alias("mean_stay_days"))
    named = stages.select(F.col("id").alias("stage_id"), F.col("name").alias("stage_name"), "workspace_id").join(
        workspaces.select(F.col("id").alias("workspace_id"), F.col("name").alias("workspace_name")), "workspace_id", "left")
    return named.join(here, "stage_id", "full").join(past, "stage_id", "full").select(
        "stage_id", "stage_name", "workspace_name", F.coalesce("projects", F.lit(0)).alias("projects"),
        F.coalesce("deal_amount", F.lit(0)).cast("decimal(28,2)").alias("deal_amount"),
        F.coalesce("ended_stays", F.lit(0)).alias("ended_stays"), "mean_stay_days")


def project_stage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per stage that the tracker lists or a project names."""
    pages = table(spark, base_dir, "api_pages")
    return stages_report(latest_projects(table(spark, base_dir, "projects")),
                         dimension_rows(pages, "tracker", "stages", STAGE_COLUMNS),
                         dimension_rows(pages, "tracker", "workspaces", WORKSPACE_COLUMNS))


# -- reference SQL (DuckDB) -----------------------------------------------------------------

PROJECT_STAGE_REPORT_SQL = f"""
WITH stages AS ({STAGES_FROM_PAGES_SQL}), workspaces AS ({WORKSPACES_FROM_PAGES_SQL}),
latest AS (SELECT * FROM projects QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, page_no) = 1),
moves AS (SELECT DISTINCT * FROM ({PROJECT_STAGE_HISTORY_ROWS_SQL})),
stays AS (
  SELECT stage_history_stage_to_id AS stage_id, epoch_us(lead(stage_history_created_at) OVER (
      PARTITION BY id ORDER BY stage_history_created_at, stage_history_id NULLS FIRST)) - epoch_us(stage_history_created_at) AS us
  FROM moves WHERE id IS NOT NULL AND stage_history_stage_to_id IS NOT NULL AND stage_history_created_at IS NOT NULL
),
ids AS (SELECT id AS stage_id FROM stages UNION SELECT stage_id FROM latest UNION SELECT stage_id FROM stays)
SELECT i.stage_id, s.name AS stage_name, w.name AS workspace_name,
  (SELECT count(*) FROM latest p WHERE p.stage_id = i.stage_id) AS projects,
  (SELECT coalesce(sum(deal_amount), 0) FROM latest p WHERE p.stage_id = i.stage_id) AS deal_amount,
  (SELECT count(us) FROM stays p WHERE p.stage_id = i.stage_id) AS ended_stays,
  (SELECT avg(us / 86400e6) FROM stays p WHERE p.stage_id = i.stage_id) AS mean_stay_days
FROM ids i LEFT JOIN stages s ON s.id = i.stage_id LEFT JOIN workspaces w ON w.id = s.workspace_id
"""
