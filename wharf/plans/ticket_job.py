"""The whole ticket job as one run: schema evolution, details, tickets, derived tables.

Order matters because the tables share no transaction. The ticket table carries the
watermark (its greatest change time), so it is written after the per-ticket details: a
run that fails part-way leaves the watermark where it was, and the next run fetches
the same batch again. Detail requests that failed are tried again by the next run. Every step appends a row with its record count to the run log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wharf.operators.versions import latest_per_key
from wharf.plans.common import LAST_LOAD_CUTOFF, load_time, table, ts_lit, warehouse_for
from wharf.plans.details import BATCH_REQUESTS, BATCH_TARGETS, batch_requests, detail_targets
from wharf.plans.requests import load_details
from wharf.plans.tickets import (append_tickets, clean_tickets, derived_tables, field_columns_by_id,
                                 fill_ticket_target, followup_backfill, followup_lists, refresh_derived,
                                 stored_tickets, ticket_batch)
from wharf.session import stored
from wharf.sinks.audit import RunLog
from wharf.sinks.warehouse import Warehouse


def ticket_load_run(spark: SparkSession, base_dir: str, cutoff: dt.datetime = LAST_LOAD_CUTOFF,
                    warehouse: Warehouse | None = None, run_id: int | None = None,
                    loaded_at: dt.datetime | None = None) -> DataFrame:
    """Run the ticket job end to end and return its run and step log rows."""
    wh = warehouse_for(spark, warehouse)
    now = load_time(loaded_at)
    fields = table(spark, base_dir, "ticket_fields")
    landed = table(spark, base_dir, "tickets")
    replies = table(spark, base_dir, "detail_replies")
    names = field_columns_by_id(fields)
    with RunLog(wh, "ticket_load_run", run_id) as log:
        added = wh.add_text_columns("tickets", list(names.values())) if wh.exists("tickets") else []
        log.step("add field columns", len(added))
        fill_ticket_target(wh, landed, cutoff, names)
        batch = stored(ticket_batch(wh, landed, cutoff)[1])
        load_details(wh, BATCH_REQUESTS, batch_requests(batch, list(BATCH_TARGETS)), replies,
                     detail_targets(BATCH_TARGETS, date_inserted=ts_lit(now)), log)
        versions = clean_tickets(latest_per_key(batch, ["id", "_ts"], ["synced_at"]), names)
        followups = stored(followup_lists(batch))
        copies = stored(followup_backfill(stored_tickets(wh), followups, now))
        # One write, so that the watermark never passes follow-ups whose parents lack them.
        written = append_tickets(wh, versions.withColumn("date_inserted", ts_lit(now)).unionByName(copies),
                                 ["id", "updated_at", "followup_ids"])
        backfilled = copies.count()
        log.step("load data to database", written - backfilled)
        log.step("follow-up backfill", backfilled)
        status = refresh_derived(wh, derived_tables(wh.read("tickets"), fields, followups)).collect()
        log.step("refresh derived tables", sum(1 for r in status if r["status"] == "Success"))
        failed = [r["message"] for r in status if r["status"] == "Failed"]
        if failed:
            raise RuntimeError(f"a derived table failed to refresh: {failed[0]}")
        log.records = written
    return log.run_rows()
