import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from wharf.plans import tickets as t
from wharf.sinks.warehouse import Warehouse

CASES = [
    (t.ticket_field_column_names, t.TICKET_FIELD_COLUMN_NAMES_SQL),
    (t.ticket_new_field_columns, t.TICKET_NEW_FIELD_COLUMNS_SQL),
    (t.ticket_followup_lists, t.TICKET_FOLLOWUP_LISTS_SQL),
    (t.ticket_followup_backfill, t.TICKET_FOLLOWUP_BACKFILL_SQL),
    (t.ticket_version_dedupe, t.TICKET_VERSION_DEDUPE_SQL),
    (t.ticket_current_view, t.TICKET_CURRENT_SQL),
    (t.ticket_history_view, t.TICKET_HISTORY_SQL),
    (t.load_audit, t.LOAD_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_reference(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql, ignore=("date_inserted", "exec_timestamp"))


def test_column_names_unique_ignoring_case(spark, sf_odd):
    names = t.ticket_field_column_names(spark, sf_odd)
    assert names.select(F.lower("column_name")).distinct().count() == names.count()


def test_ticket_load_adds_field_columns_and_rows(spark, sf_odd):
    wh = Warehouse.fresh(spark)
    t.ticket_new_field_columns(spark, sf_odd, warehouse=wh)
    loaded = t.ticket_incremental_load(spark, sf_odd, warehouse=wh)
    assert wh.read("tickets").where(F.col("updated_at") < "2024-09-01").count() > 0, "the log reaches back before the cut-off"
    names = [r["column_name"] for r in t.ticket_field_column_names(spark, sf_odd).collect()]
    assert set(names) <= set(loaded.columns)
    assert loaded.select("id", "updated_at").distinct().count() == loaded.count()
    assert loaded.where(F.col("description").isNotNull()).count() == 0


def test_history_intervals_do_not_overlap(spark, sf_odd):
    h = t.ticket_history_view(spark, sf_odd)
    assert h.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).count() == 0
    assert h.groupBy("id").agg(F.sum(F.col("is_current").cast("int")).alias("c")).where("c != 1").count() == 0


def test_derived_refresh_runs_in_order(spark, sf_odd):
    out = t.ticket_derived_refresh(spark, sf_odd).orderBy("position").collect()
    assert [r["status"] for r in out] == ["Success"] * 5


def test_derived_refresh_stops_at_first_failure(spark, sf_odd):
    wh = Warehouse.fresh(spark)
    tickets = spark.read.parquet(f"{sf_odd}/tickets.parquet")

    def broken():
        raise ValueError("definition cannot be built")

    defs = [("a", lambda: tickets.select("id")), ("b", broken), ("c", lambda: tickets.select("id"))]
    out = t.refresh_derived(wh, defs).orderBy("position").collect()
    assert [r["status"] for r in out] == ["Success", "Failed", "Skipped"]
    assert not wh.exists("c")


def test_ticket_job_runs_in_order_and_logs_each_step(spark, sf_odd):
    from wharf.plans.ticket_job import ticket_load_run
    wh = Warehouse.fresh(spark)
    t.ticket_new_field_columns(spark, sf_odd, warehouse=wh)
    steps = {r["step_name"]: r for r in ticket_load_run(spark, sf_odd, warehouse=wh).collect()}
    assert steps["job"]["status"] == "Success"
    assert steps["refresh derived tables"]["number_of_records"] == 5
    loaded = wh.read("tickets")
    backfilled = steps["follow-up backfill"]["number_of_records"]
    assert backfilled > 0
    landed = t.with_change_time(spark.read.parquet(f"{sf_odd}/tickets.parquet"))
    before = t.landed_before(landed, t.LAST_LOAD_CUTOFF)
    assert loaded.count() == (before.select("id", "_ts").distinct().count() + backfilled
                              + steps["load data to database"]["number_of_records"])
    # Every ticket is there, but for those that changed before the watermark and landed after it.
    mark = before.agg(F.max("_ts")).first()[0]
    expected = before.unionByName(landed.where(F.col("_ts") >= F.lit(mark))).select("id").distinct()
    assert wh.read("tickets_current").count() == expected.count() > 100
    again = {r["step_name"]: r for r in ticket_load_run(spark, sf_odd, warehouse=wh, run_id=99).collect()}
    assert again["load data to database"]["number_of_records"] == 0
    assert again["follow-up backfill"]["number_of_records"] == 0
    assert wh.read("tickets").count() == loaded.count()


def test_clean_tickets_decisions(spark):
    from wharf.sources.tables import SCHEMAS
    # One invented ticket version with distinct id lists, sentinels and custom fields.
    row = (1, dt.datetime(2024, 1, 1), "2024-01-02T00:00:00Z", dt.datetime(2024, 1, 3), "X",
           "subject", "private text", "", "open", 5, None, 6, 7, ["t1", "t2"], [11], [12], [13],
           [14], None, [(2, "second"), (1, "first"), (1, "again"), (99, "unknown")],
           ("web", ((42,), "follow_up")), True, None)
    df = spark.createDataFrame([row], SCHEMAS["tickets"])
    out = t.clean_tickets(t.with_change_time(df), {1: "fields.One", 2: "fields.Current Summary"}).first()
    assert out["email_cc_ids"] == "13" and out["sharing_agreement_ids"] == "14"
    assert out["type"] is None and out["priority"] is None and out["status"] == "open"
    assert out["description"] is None and out["fields.Current Summary"] is None
    assert out["fields.One"] == "first" and out["fields_unknown"] == '{"99":"unknown"}'
    assert out["via.source.from_.ticket_id"] == 42 and out["followup_ids"] is None
    assert out["tags"] == "t1, t2" and out["updated_at"] == dt.datetime(2024, 1, 2)


def _ticket(ticket_id, changed, status="open", parent=None):
    """One invented ticket version that landed an hour after its change."""
    at = dt.datetime.fromisoformat(changed)
    via = ("web", ((parent,), "follow_up")) if parent else None
    return (ticket_id, at, changed + "T00:00:00Z", at + dt.timedelta(hours=1), "question", f"subject {ticket_id}",
            "text", "low", status, 5, None, 6, 7, [], [], [], [], [], [], [], via, True, None)


def _land(spark, folder, tickets):
    from wharf.sources.tables import SCHEMAS
    spark.createDataFrame(tickets, SCHEMAS["tickets"]).write.mode("append").parquet(f"{folder}/tickets.parquet")


def test_followups_reach_whole_copies_of_their_parents(spark, tmp_path):
    from wharf.sources.tables import SCHEMAS
    base, wh = str(tmp_path), Warehouse.fresh(spark)
    spark.createDataFrame([], SCHEMAS["ticket_fields"]).write.parquet(f"{base}/ticket_fields.parquet")
    _land(spark, base, [_ticket(1, "2024-09-01", "closed"), _ticket(2, "2024-09-02")])
    before = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    assert t.ticket_incremental_load(spark, base, before, wh).count() == 2
    # The target's own watermark counts from here on, not the cut-off.
    _land(spark, base, [_ticket(3, "2024-09-03", parent=1), _ticket(4, "2024-09-04", parent=2),
                        _ticket(5, "2024-08-01")])
    copies = t.ticket_followup_backfill(spark, base, before, wh).collect()
    assert [(r.id, r.status, r.followup_ids) for r in copies] == [(1, "closed", "3")]
    assert t.ticket_followup_backfill(spark, base, before, wh).count() == 0
    loaded = t.ticket_incremental_load(spark, base, before, wh)
    assert sorted((r.id, r.subject, r.followup_ids) for r in loaded.collect() if r.followup_ids) == [(1, "subject 1", "3")]
    assert sorted(r.id for r in loaded.collect()) == [1, 1, 2, 3, 4]
    current = {r.id: r.priority for r in t.current_tickets(loaded).collect()}
    assert current == {i: "low" for i in (1, 2, 3, 4)}


def test_change_time_bounds_the_scan(spark, sf_small):
    fresh, _ = t.ticket_batch(None, spark.read.parquet(f"{sf_small}/tickets.parquet"), t.LAST_LOAD_CUTOFF)
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(updated_at,20" in plan


def test_only_tickets_with_copies_are_shuffled_whole(spark):
    from wharf.plans.tickets import stored_tickets
    from wharf.sinks.warehouse import Warehouse
    wh = Warehouse.fresh(spark)
    wh.replace("tickets", spark.createDataFrame(
        [(1, 1, 1, "old"), (1, 1, 2, "new"), (1, 2, 1, "next"), (2, 1, 1, "single")], "id bigint, updated_at int, date_inserted int, subject string"))
    found = stored_tickets(wh)
    assert sorted(r["subject"] for r in found.collect()) == ["new", "next", "single"]
    # The whole table is only read; what is shuffled comes after the join with the copied tickets.
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
