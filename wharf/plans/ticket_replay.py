"""The ticket log loaded month by month into a target that starts empty.

A replay shows what the incremental load really stores over time: every run reads its
watermark from the target, appends whole copies of the closed parents that got follow-ups,
appends its batch and removes all but the last copy of each version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.text import nullify
from wharf.operators.versions import drop_older_copies, latest_per_key
from wharf.plans.common import load_time, table, ts_lit, warehouse_for
from wharf.plans.tickets import (TICKET_SENTINELS, append_tickets, awaits_followups, clean_tickets, current_tickets, empty_ticket_target,
                                 followup_backfill, followup_lists, refresh_derived, stored_tickets, ticket_batch,
                                 ticket_history, with_change_time)
from wharf.session import stored
from wharf.sinks.audit import RunLog
from wharf.sinks.warehouse import Warehouse

#: The year whose months are replayed.
REPLAYED_YEAR = 2024


def month_end(year: int, month: int) -> dt.datetime:
    """The first instant after a month, in UTC."""
    return dt.datetime(year + month // 12, month % 12 + 1, 1, tzinfo=dt.timezone.utc)


def replay_target_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with ``awaiting``, which names their partition of the replay's target.

    Only closed tickets without follow-ups are ever copied, so that removing older copies leaves the files of all others alone.
    """
    return rows.withColumn("awaiting", awaits_followups())


def replay_run(wh: Warehouse, seen: DataFrame, loaded_at: dt.datetime, run_id: int) -> None:
    """One incremental load of the ``seen`` ticket rows. Repeating it changes nothing.

    ``first_inserted`` keeps the time at which a version was appended first, whatever copies follow.
    """
    with RunLog(wh, "ticket_load_replay", run_id) as log:
        if not wh.exists("tickets"):
            wh.create_partitioned("tickets", replay_target_rows(
                empty_ticket_target(seen, []).withColumn("first_inserted", F.lit(None).cast("timestamp"))), "awaiting")
        batch = stored(drop_older_copies(ticket_batch(wh, seen, loaded_at)[1], ["id", "_ts"], ["synced_at"]), "ticket-batch")
        rows = clean_tickets(batch, {}).withColumns({"date_inserted": ts_lit(loaded_at), "first_inserted": ts_lit(loaded_at)})
        log.step("data cleanup and manipulation", batch.count())
        lists = stored(followup_lists(batch), "followup-lists")
        copies = stored(followup_backfill(stored_tickets(wh), lists, loaded_at).drop("awaiting"), "ticket-copies")
        copied = copies.count()
        log.step("follow-up backfill", copied)
        # One write, so that the watermark never passes follow-ups whose parents lack them. The batch has
        # no stored version and one row of each, so that nothing is left to compare with the target.
        log.records = wh.append("tickets", replay_target_rows(rows.unionByName(copies)))
        log.step("load data to database", log.records - copied)
        if copied:
            target = wh.read("tickets")
            listed = stored(target.where("NOT awaiting AND status = 'closed'").select("id", "updated_at"), "listed-parents")
            wh.replace_partition("tickets", target.where("awaiting").join(listed, ["id", "updated_at"], "left_anti"), "awaiting", "true")
        log.step("remove older copies", copied)


def ticket_load_replay(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the ticket log in twelve monthly runs and return every stored version with the run
    that appended it first. The last run sees all rows, those landed after the year too."""
    wh = warehouse_for(spark, warehouse)
    landed = table(spark, base_dir, "tickets")
    for month in range(1, 13):
        end = month_end(REPLAYED_YEAR, month)
        replay_run(wh, landed.where(F.col("synced_at") < F.lit(end)) if month < 12 else landed, end, month)
    return wh.read("tickets").select(
        "id", "updated_at", "status", "priority", "subject", "requester_id", "followup_ids",
        F.round(F.months_between("first_inserted", F.lit(f"{REPLAYED_YEAR}-01-01").cast("timestamp"))).cast("int")
        .alias("loaded_run"))


def missed_versions(wh: Warehouse, landed: DataFrame) -> DataFrame:
    """The landed ticket versions that the replayed target lacks: whole rows of the last copy, with the
    run that saw them first (``missed_run``) and the ``watermark`` that had passed them by then."""
    target = wh.read("tickets")
    rows = with_change_time(landed)
    # Few versions are missed. They are found by their keys, so that no other row is shuffled whole.
    firsts = stored(rows.groupBy("id", "_ts").agg(F.min("synced_at").alias("landed_at")).join(
        target.select("id", F.col("updated_at").alias("_ts")), ["id", "_ts"], "left_anti"), "missed-keys")
    newest = rows.join(firsts.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.max("_ts").alias("_newest"))
    missed = (latest_per_key(rows.join(firsts.select("id", "_ts"), ["id", "_ts"], "left_semi"), ["id", "_ts"], ["synced_at"])
              .join(firsts, ["id", "_ts"]).join(newest, "id"))
    month = (F.year("landed_at") - REPLAYED_YEAR) * 12 + F.month("landed_at")
    ends = [(run, month_end(REPLAYED_YEAR, run - 1) if run > 1 else None) for run in range(1, 13)]
    runs = wh.spark.createDataFrame(ends, "missed_run int, _before timestamp")
    # What each run had found in the target, from the few load times that it holds.
    loads = target.groupBy("first_inserted").agg(F.max("updated_at").alias("_max"))
    marks = runs.join(loads, F.col("first_inserted") <= F.col("_before")).groupBy("missed_run").agg(F.max("_max").alias("watermark"))
    return (missed.withColumn("missed_run", F.greatest(F.lit(1), F.least(F.lit(12), month)))
            .withColumn("was_current", F.col("_ts") == F.col("_newest")).drop("_newest").join(marks, "missed_run", "left"))


def repair_ticket_target(wh: Warehouse, landed: DataFrame, repaired_at: dt.datetime) -> DataFrame:
    """Append the missed versions to the ticket target, rebuild its current and history tables, and
    return what was missed. A second repair finds nothing."""
    added = ["landed_at", "missed_run", "watermark", "was_current"]
    with RunLog(wh, "ticket_load_repair") as log:
        missed = stored(missed_versions(wh, landed), "missed-tickets")
        rows = replay_target_rows(clean_tickets(missed.drop(*added), {}).withColumns(
            {"date_inserted": ts_lit(repaired_at), "first_inserted": ts_lit(repaired_at)}))
        log.records = append_tickets(wh, rows, ["id", "updated_at"])
        log.step("append missed versions", log.records)
        target = wh.read("tickets")
        status = refresh_derived(wh, [("tickets_current", lambda: current_tickets(target)),
                                      ("tickets_history", lambda: ticket_history(target))]).collect()
        failed = [row["message"] for row in status if row["status"] == "Failed"]
        if failed:
            raise RuntimeError(f"a derived table failed to refresh: {failed[0]}")
        log.step("refresh derived tables", len(status))
    return missed.select("id", F.col("_ts").alias("updated_at"), "landed_at", "missed_run", "watermark",
                         nullify("status", TICKET_SENTINELS).alias("status"), "was_current")


def ticket_load_repair(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
                       repaired_at: dt.datetime | None = None) -> DataFrame:
    """Find what the monthly loads missed because it landed late, and add it to their target.

    Without a ticket target in the warehouse, the months are replayed first.
    """
    wh = warehouse_for(spark, warehouse)
    if not wh.exists("tickets"):
        ticket_load_replay(spark, base_dir, wh)
    return repair_ticket_target(wh, table(spark, base_dir, "tickets"), load_time(repaired_at))


# -- reference SQL (DuckDB) -----------------------------------------------------------------

def _runs_sql() -> str:
    """Every run as a table of what is stored after it, made from that of the run before."""
    steps = ["""src AS (
  SELECT id, updated_at::TIMESTAMPTZ AS ts, synced_at, status, priority, subject, requester_id,
    via.source.from_.ticket_id AS parent, array_to_string(followup_ids, ', ') AS followups FROM tickets
), stored0 AS (SELECT *, 0 AS loaded_run FROM src WHERE false)"""]
    for run in range(1, 13):
        seen = f"synced_at < TIMESTAMPTZ '{month_end(REPLAYED_YEAR, run):%Y-%m-%d} 00:00:00+00'" if run < 12 else "true"
        before = f"stored{run - 1}"
        steps.append(f"""batch{run} AS MATERIALIZED (
  SELECT * FROM src WHERE {seen} AND ts >= coalesce((SELECT max(ts) FROM {before}), TIMESTAMPTZ '0001-01-01 00:00:00+00')
    AND NOT EXISTS (SELECT 1 FROM {before} s WHERE s.id = src.id AND s.ts = src.ts)
  QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY synced_at DESC) = 1
), lists{run} AS (
  SELECT parent AS parent_id, array_to_string(list_sort(list(DISTINCT id)), ',') AS new_ids
  FROM batch{run} WHERE parent IS NOT NULL GROUP BY 1
), stored{run} AS MATERIALIZED (
  SELECT s.* REPLACE (CASE WHEN status = 'closed' AND coalesce(followups, '') = '' THEN coalesce(new_ids, followups)
    ELSE followups END AS followups) FROM {before} s LEFT JOIN lists{run} ON parent_id = s.id
  UNION ALL SELECT *, {run} FROM batch{run}
)""")
    return ", ".join(steps)


_RUNS = _runs_sql()
_CELL = "CASE WHEN {0} IN ('', 'X') THEN NULL ELSE {0} END AS {0}"

TICKET_LOAD_REPLAY_SQL = f"""
WITH {_RUNS}
SELECT id, ts AS updated_at, {_CELL.format("status")}, {_CELL.format("priority")}, {_CELL.format("subject")}, requester_id,
  nullif(followups, '') AS followup_ids, loaded_run FROM stored12
"""

TICKET_LOAD_REPAIR_SQL = f"""
WITH {_RUNS},
versions AS (
  SELECT id, ts, status, min(synced_at) OVER (PARTITION BY id, ts) AS landed_at, ts = max(ts) OVER (PARTITION BY id) AS was_current
  FROM src QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY synced_at DESC) = 1
),
missed AS (
  SELECT *, greatest(1, least(12, (year(landed_at) - {REPLAYED_YEAR}) * 12 + month(landed_at)))::INT AS missed_run
  FROM versions v WHERE NOT EXISTS (SELECT 1 FROM stored12 s WHERE s.id = v.id AND s.ts = v.ts)
)
SELECT m.id, m.ts AS updated_at, landed_at, missed_run, max(s.ts) AS watermark,
  CASE WHEN m.status IN ('', 'X') THEN NULL ELSE m.status END AS status, was_current
FROM missed m LEFT JOIN stored12 s ON s.loaded_run < missed_run GROUP BY ALL
"""
