"""Loads that run again, replies that replace others, and bodies that are no JSON value."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from wharf.functions.json import member, parse_json_text
from wharf.plans import details
from wharf.plans.people import user_history
from wharf.plans.requests import dead_letters_of, load_details, open_requests
from wharf.sinks import Warehouse
from wharf.sinks.audit import RunLog
from wharf.sources.replies import latest_usable_reply
from wharf.sources.tables import SCHEMAS

DAY = dt.datetime(2024, 5, 1)


def test_text_after_a_json_value_is_no_json(spark):
    rows = [('{"a":1}', 1), ('{"a":1} xyz', None), ("", None), (None, None), ('{"a":', None), (' {"a":2} ', 2)]
    df = spark.createDataFrame(rows, "body string, a int")
    got = df.select("a", member(parse_json_text("body"), "a", "int").alias("got")).collect()
    assert all(r.a == r.got for r in got)


def _slas(hours):
    return json.dumps({"ticket": {"id": 1, "slas": {"policy_metrics": [{"metric": "m", "hours": h} for h in hours]}}})


def test_newer_reply_replaces_all_rows_of_its_ticket(spark):
    wh = Warehouse.fresh(spark, "repeats")

    def load(*replies):  # made-up replies: (reply id, ticket, day, hours)
        df = spark.createDataFrame([(i, t, "slas", DAY + dt.timedelta(d), 200, _slas(h)) for i, t, d, h in replies],
                                   "reply_id bigint, ticket_id bigint, endpoint string, requested_at timestamp, "
                                   "status_code int, body string")
        latest = latest_usable_reply(df, "slas")
        details.merge_current(wh, "slas_now", latest, details.sla_rows(latest), "id")
        return sorted((r.id, r.type, r.slas_policy_metrics_hours) for r in wh.read("slas_now").collect())

    assert load((1, 1, 0, [5, 6]), (2, 2, 0, [7])) == [(1, 0, 5), (1, 1, 6), (2, 0, 7)]
    assert load((3, 1, 1, [8])) == [(1, 0, 8), (2, 0, 7)]
    assert load((4, 2, 1, [])) == [(1, 0, 8)], "an empty newer reply removes the rows"
    assert load((1, 1, 0, [5, 6]), (2, 2, 0, [7])) == [(1, 0, 8)], "older replies change nothing"


def test_repeated_detail_load_appends_nothing(spark, sf_small):
    wh = Warehouse.fresh(spark, "repeats")
    first = details.ticket_metrics_incremental(spark, sf_small, warehouse=wh).count()
    assert first > 0
    assert details.ticket_metrics_incremental(spark, sf_small, warehouse=wh).count() == first


def test_jobs_with_one_run_id_keep_their_own_steps(spark):
    wh = Warehouse.fresh(spark, "repeats")
    for job in ("a", "b"):
        with RunLog(wh, job, 1) as log:
            log.step(f"step of {job}", 1)
    assert {r.step_name for r in log.run_rows().collect()} == {"step of b", "job"}


def test_rows_without_a_change_time_are_appended_once(spark):
    wh = Warehouse.fresh(spark, "repeats")
    rows = spark.createDataFrame([(1, None), (2, None)], "id bigint, at timestamp")
    assert [wh.append_new("log", rows, ["id", "at"], since_col="at") for _ in range(2)] == [2, 0]


def test_user_history_intervals(spark):
    schema = "id bigint, updated_at string, name string, role string, organization_id bigint, suspended boolean, email string"
    times = ["2024-01-01T00:00:00Z", "2024-01-01T05:00:00Z", "2024-03-01T00:00:00Z"]
    people = spark.createDataFrame([(1, t, "n", "agent", None, False, None) for t in [*times, times[0]]], schema)
    got = user_history(people).orderBy("valid_from").select(
        F.hour("valid_from"), F.month("valid_to"), "is_current", F.unbase64("email").cast("string")).collect()
    assert [tuple(r) for r in got] == [(0, 1, False, "no_email"), (5, 3, False, "no_email"), (0, None, True, "no_email")]


def _metrics(replies):
    """An invented metrics reply body."""
    return json.dumps({"ticket_metric": {"replies": replies, "reply_time_in_minutes": {"calendar": replies}}})


def test_detail_load_retries_failures_and_survives_a_lost_watermark(spark, tmp_path, monkeypatch):
    base, wh = str(tmp_path), Warehouse.fresh(spark, "repeats")

    def land(name, schema, rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{base}/{name}.parquet")

    def load():
        since = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
        return sorted((r.ticket_id, r.replies) for r in
                      details.ticket_metrics_incremental(spark, base, since, wh).collect())

    tickets = spark.createDataFrame([(1, DAY), (2, DAY)], "id bigint, synced_at timestamp")
    blank = [F.lit(None).cast(f.dataType).alias(f.name) if f.name not in tickets.columns else F.col(f.name)
             for f in spark.createDataFrame([], SCHEMAS["tickets"]).schema.fields]
    tickets.select(*blank).write.parquet(f"{base}/tickets.parquet")
    land("detail_replies", SCHEMAS["detail_replies"],
         [(1, 1, "metrics", DAY, 200, _metrics(4)), (2, 2, "metrics", DAY, 500, "")])

    append = Warehouse.append

    def lose_watermark(self, table, df):
        if table.endswith("_watermark"):
            raise OSError("storage went away")
        return append(self, table, df)

    monkeypatch.setattr(Warehouse, "append", lose_watermark)
    with pytest.raises(OSError):
        load()
    monkeypatch.setattr(Warehouse, "append", append)
    assert load() == [(1, 4)], "the run after a failure doubles nothing"
    land("detail_replies", SCHEMAS["detail_replies"], [(3, 2, "metrics", DAY + dt.timedelta(1), 200, _metrics(7))])
    assert load() == [(1, 4), (2, 7)], "no ticket changed, but the failed fetch is tried again"
    assert open_requests(wh, "ticket_metrics_requests").count() == 0


def test_state_that_returns_is_appended_again_and_each_reply_once(spark):
    wh = Warehouse.fresh(spark, "repeats")
    asked = spark.createDataFrame([("metrics", 1), ("metrics", 2)], "endpoint string, ticket_id bigint")
    landed = []

    def load(run, *new):  # made-up replies: (reply id, ticket, day, status, replies so far)
        landed.extend((i, t, "metrics", DAY + dt.timedelta(d), s, _metrics(n)) for i, t, d, s, n in new)
        with RunLog(wh, "load", run) as log:
            written = load_details(wh, "asks", asked, spark.createDataFrame(landed, SCHEMAS["detail_replies"]),
                                   details.detail_targets({"metrics": "metrics"}), log)
        return written, sorted((r.ticket_id, r.run) for r in dead_letters_of(wh, "asks").collect())

    assert load(1, (1, 1, 0, 200, 4), (2, 2, 0, 500, 0)) == (1, [(2, 1)])
    assert load(2, (3, 1, 1, 200, 5)) == (1, [(2, 1), (2, 2)])
    assert load(3, (4, 1, 2, 200, 4), (5, 2, 2, 200, 9)) == (2, [(2, 1), (2, 2)]), "the first state is back"
    assert load(4) == (0, [(2, 1), (2, 2)]), "replies that are stored are not stored again"
    assert sorted((r.ticket_id, r.replies) for r in wh.read("metrics").collect()) == [(1, 4), (1, 4), (1, 5), (2, 9)]
    assert sorted((r.ticket_id, r.opened_run, r.run) for r in wh.read("asks").where("ticket_id = 2").collect()) == [
        (2, 1, 1), (2, 1, 2), (2, 1, 3), (2, 4, 4)]


def test_merge_rewrites_only_the_buckets_of_changed_tickets(spark):
    wh = Warehouse.fresh(spark, "repeats")

    def load(*replies):  # made-up replies: (reply id, ticket, day, hours)
        df = spark.createDataFrame([(i, t, "slas", DAY + dt.timedelta(d), 200, _slas([h])) for i, t, d, h in replies],
                                   SCHEMAS["detail_replies"])
        rows = details.current_slas(wh, df)
        wh.spark.catalog.refreshTable(wh.qualified("ticket_slas_current_by_ticket"))
        files = {f: f.split("_bucket=")[1].split("/")[0] for f in wh.read("ticket_slas_current_by_ticket").inputFiles()}
        return {r.id: r.slas_policy_metrics_hours for r in rows.collect()}, files

    first, before = load(*[(i, i, 0, i) for i in range(1, 40)])
    then, after = load((50, 7, 1, 99), (51, 8, -1, 99))
    assert then == first | {7: 99}
    new = {bucket for f, bucket in after.items() if f not in before}
    assert len(new) == 1 and len(set(before.values())) > 10
    assert {f for f, b in before.items() if b not in new} == {f for f, b in after.items() if b not in new}


def test_replication_repeats_views_and_keeps_copies(spark, tmp_path):
    from wharf.plans import replication
    source, target = Warehouse.fresh(spark, "source"), Warehouse.fresh(spark, "target")
    rows = [(replication.SOURCE_SCHEMA, name, "n", "int8", 1, "r") for name in ("revops_deals", "rates")]
    spark.createDataFrame(rows, "table_schema string, table_name string, column_name string, typname string, "
                                "attnum int, relkind string").write.parquet(f"{tmp_path}/catalog_columns.parquet")
    for size in (1, 2):
        for name in ("revops_deals", "rates"):
            source.replace(name, spark.range(size).toDF("n"))
        assert replication.schema_replicate(spark, str(tmp_path), source, target).count() == 2
    spark.catalog.refreshTable(target.qualified("revops_analytics_revops_deals"))
    assert target.read("revops_analytics_revops_deals").count() == 2, "a view follows its source"
    assert target.read("rates").count() == 1, "a copy stays as it was made"
