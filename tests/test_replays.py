"""Monthly replays and the reports on them, on made-up rows with results written by hand."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.landed import land
from wharf.plans import adjustments, detail_replay, replication, ticket_reports
from wharf.plans.ticket_replay import replay_run, ticket_load_replay
from wharf.operators import text
from wharf.operators.versions import next_marked
from wharf.sinks import Warehouse


def at(month, day=1, hour=0):
    return dt.datetime(2024, month, day, hour)


def ticket(ticket_id, changed, synced, status="open", parent=None, **more):
    via = (None, ((parent,), "follow_up")) if parent else None
    return {"id": ticket_id, "updated_at": f"{changed:%Y-%m-%dT%H:%M:%SZ}", "synced_at": synced, "status": status,
            "requester_id": 5, "created_at": changed, "fields": [], "via": via, **more}


def reply(reply_id, ticket_id, requested, body, endpoint="slas", status=200):
    return {"reply_id": reply_id, "ticket_id": ticket_id, "endpoint": endpoint, "requested_at": requested,
            "status_code": status, "body": body}


def slas(*breaches):
    return json.dumps({"ticket": {"slas": {"policy_metrics": [{"breach_at": b} for b in breaches]}}})


def test_ticket_replay_backfills_parents_and_misses_late_rows(spark, tmp_path):
    land(spark, tmp_path, "tickets",
         ticket(1, at(1, 5), at(1, 6), "closed", subject="X", priority="low"),
         ticket(1, at(1, 5), at(1, 7), "closed", subject="again", priority=""),
         ticket(2, at(1, 9), at(1, 9)),
         ticket(3, at(2, 1), at(2, 2), parent=1), ticket(4, at(2, 3), at(2, 4), parent=1), ticket(5, at(2, 3), at(2, 4), parent=2),
         ticket(6, at(1, 2), at(3, 2)),  # changed before the watermark, landed after it
         ticket(7, at(4, 1), at(4, 2), parent=1, followup_ids=[9, None, 8]))
    wh = Warehouse.fresh(spark)
    for _ in range(2):
        got = sorted((r.id, r.subject, r.priority, r.followup_ids, r.loaded_run)
                     for r in ticket_load_replay(spark, str(tmp_path), wh).collect())
        assert got == [(1, "again", None, "3,4", 1), (2, None, None, None, 1), (3, None, None, None, 2),
                       (4, None, None, None, 2), (5, None, None, None, 2), (7, None, None, "9, 8", 4)]


def test_removing_older_copies_leaves_other_files_alone(spark, tmp_path):
    land(spark, tmp_path, "tickets", ticket(1, at(1, 5), at(1, 6), "closed"), ticket(2, at(1, 9), at(1, 9)), ticket(3, at(2, 1), at(2, 2), parent=1))
    wh, landed = Warehouse.fresh(spark), spark.read.parquet(f"{tmp_path}/tickets.parquet")
    files = []
    for month in (2, 3):
        replay_run(wh, landed.where(F.col("synced_at") < F.lit(at(month))), at(month), month - 1)
        files.append(wh.read("tickets").where("id = 2").select(F.input_file_name()).first()[0])
    assert files[0] == files[1]
    assert sorted((r.id, r.followup_ids) for r in wh.read("tickets").collect()) == [(1, "3"), (2, None), (3, None)]


def test_detail_replay_carries_failed_requests(spark, tmp_path):
    land(spark, tmp_path, "tickets", ticket(1, at(1), at(1, 2)), ticket(1, at(3), at(3, 2)), ticket(2, at(1), at(1, 3), "deleted"),
         ticket(3, at(4), at(4, 30)))
    land(spark, tmp_path, "detail_replies",
         reply(10, 1, at(1, 5), "{", status=200), reply(11, 1, at(2, 5), slas(None)), reply(12, 1, at(2, 6), slas()),
         reply(13, 1, at(3, 5), "", status=500), reply(14, 2, at(1, 1), slas()), reply(15, 2, at(2, 1), slas()))
    wh = Warehouse.fresh(spark)
    for _ in range(2):
        rows = detail_replay.detail_load_replay(spark, str(tmp_path), wh).collect()
        got = sorted((r.ticket_id, r.opened_run.month, r.loaded_run and r.loaded_run.month, r.reply_id, r.failed_runs)
                     for r in rows if r.endpoint == "slas")
        assert got == [(1, 1, 2, 12, 1), (1, 3, None, None, 2), (2, 1, 1, 14, 0), (3, 4, None, None, 1)]
        assert sorted((r.ticket_id, r.opened_run.month, r.failed_runs) for r in rows if r.endpoint == "side_conversations") == [
            (1, 1, 4), (3, 4, 1)]
        assert wh.read("replayed_slas").count() == 0, "the replies that count hold no policy"


def test_lag_runs_to_the_next_usable_reply(spark, tmp_path):
    land(spark, tmp_path, "tickets", ticket(1, at(1), at(1, 2)), ticket(1, at(1), at(1, 9)), ticket(1, at(2), at(2, 2)),
         ticket(2, at(1), at(1, 3), "deleted"))
    land(spark, tmp_path, "detail_replies", reply(1, 1, at(1, 1), slas()), reply(2, 1, at(1, 2, 1), "", status=404),
         reply(3, 1, at(3, 1), slas()), reply(4, 2, at(1, 3), slas()))
    got = {r.endpoint: tuple(r)[1:] for r in detail_replay.detail_fetch_lag(spark, str(tmp_path)).collect()}
    day = 86400.0
    assert got == {"slas": (3, 3, (59 + 28 + 0) * day / 3, 59 * day, 59 * day), "metrics": (3, 0, None, None, None),
                   "side_conversations": (2, 0, None, None, None)}


def test_exact_percentile_equals_sorting(spark):
    values = [(k, (i * 7919) % 1000) for k in ("a", "b") for i in range(437 if k == "a" else 1)] + [("a", None), ("c", None)]
    df = spark.createDataFrame(values, "k string, v bigint")
    for share in (0.05, 0.5, 0.95, 1.0):
        ranked = sorted(v for k, v in values if k == "a" and v is not None)
        want = next(v for i, v in enumerate(ranked, 1) if i >= share * len(ranked))
        got = {r.k: r.v for r in detail_replay.exact_percentile(df, "k", "v", share, 10).collect()}
        assert got == {"a": want, "b": 0}


def test_next_marked_row_may_be_the_row_itself(spark):
    rows = [(1, at(1, 1), False), (1, at(1, 1, 5), True), (1, at(1, 2), False), (1, at(5, 2), True), (1, at(6), False), (2, at(1), False)]
    df = spark.createDataFrame(rows, "k int, t timestamp, m boolean")
    got = {(r.k, r.t): r.n for r in next_marked(df, ["k"], "t", "m", "n").collect()}
    assert list(map(got.get, [(k, t) for k, t, _ in rows])) == [at(1, 1, 5), at(1, 1, 5), at(5, 2), at(5, 2), None, None]


def test_each_adjustment_line_counts_once(spark):
    accounts = spark.createDataFrame([(1,), (2,)], "account_id bigint")
    lines = [("a", 2, "1", "SMB", "5"), ("a", 3, "1", "", "6"), ("a", 4, "x", "", "7"), ("a", 5, "9", "SMB", ""),
             ("b", 2, "1", "Ent", ""), ("b", 3, "2", "", ""), ("b", 4, "2", "SMB", "1")]
    df = spark.createDataFrame([(f, n, at(1 if f == "a" else 2), a, s, b, None) for f, n, a, s, b in lines],
                               "file_name string, line_no int, dropped_at timestamp, account_id string, segment string, "
                               "balance string, comment string")
    got = {r.file_name: tuple(r)[2:] for r in adjustments.file_outcomes(adjustments.parse_lines(df), accounts).collect()}
    assert got == {"a": (4, 1, 1, 1, 1), "b": (3, 0, 0, 2, 1)}


def test_copies_fall_behind_their_source(spark):
    source, target = Warehouse.fresh(spark, "source"), Warehouse.fresh(spark, "target")
    catalog = spark.createDataFrame([("s", "revops_a"), ("s", "b")], "table_schema string, table_name string")
    plan = replication.replication_plan(catalog, source="s")
    for size in (1, 3):
        source.replace("revops_a", spark.range(size))
        source.replace("b", spark.range(size))
        replication.apply_replication(source, target, plan)
    assert sorted(tuple(r) for r in replication.replica_counts(source, target, plan).collect()) == [
        ("b", "b", "copy", 3, 1), ("revops_a", "revops_analytics_revops_a", "view", 3, 3)]


def _field(field_id, title, created, active=True):
    return {"id": field_id, "title": title, "created_at": created, "updated_at": created, "active": active, "type": "text", "position": 1}


def test_columns_and_use_of_custom_fields(spark, tmp_path):
    old = dt.datetime(2023, 1, 1)
    land(spark, tmp_path, "ticket_fields", _field(1, "Plan", old, False), _field(2, "plan", at(1), False), _field(3, "Tier", at(2)))
    land(spark, tmp_path, "tickets", ticket(1, at(1), at(1), fields=[(3, "old")]),
         ticket(1, at(2), at(2), fields=[(1, "a"), (1, "b"), (9, "z"), (None, "n")]),
         ticket(2, at(3), at(3), fields=[(1, "a"), (9, "X"), (3, "")]))
    columns = {r.column_name: (r.field_id, r.added) for r in
               ticket_reports.ticket_target_current_columns(spark, str(tmp_path)).collect()}
    assert {c: v for c, v in columns.items() if v[0]} == {
        "fields.Plan": (1, False), "fields.plan_2": (2, True), "fields.Tier": (3, True)}
    assert "fields" not in columns and "via.source.from_.ticket_id" in columns and columns["status"] == (None, False)
    used = {r.field_id: tuple(r)[1:] for r in ticket_reports.custom_field_usage(spark, str(tmp_path)).collect()}
    assert used == {1: ("fields.Plan", False, 2, 2, at(3)), 2: ("fields.plan_2", False, 0, 0, None),
                    3: ("fields.Tier", True, 0, 0, None), 9: ("fields.9", None, 1, 1, at(2))}


def test_support_report_keeps_tickets_without_anything(spark, tmp_path):
    land(spark, tmp_path, "tickets", ticket(1, at(1), at(1), organization_id=7, group_id=3), ticket(2, at(1), at(1), "deleted"),
         ticket(1, at(2), at(2), "solved", organization_id=8, group_id=3))
    land(spark, tmp_path, "people", {"id": 5, "name": " Ann ", "updated_at": "2024-01-01T00:00:00Z", "role": "agent"})
    land(spark, tmp_path, "organizations", {"id": 7, "name": "Old", "updated_at": "2024-01-01T00:00:00Z"})
    land(spark, tmp_path, "api_pages", {"page_id": 1, "source": "helpdesk", "resource": "groups", "page_no": 1, "fetched_at": at(1),
                                        "status_code": 200, "body": json.dumps({"groups": [{"id": 3, "name": "G"}]})})
    land(spark, tmp_path, "detail_replies", reply(1, 1, at(1), slas("2024-03-02T00:00:00Z", None, "2024-03-01T00:00:00Z")),
         reply(2, 1, at(1), json.dumps({"ticket_metric": {"reopens": 2, "full_resolution_time_in_minutes": {"business": 4}}}), "metrics"))
    got = {r.id: tuple(r)[1:] for r in ticket_reports.ticket_support_report(spark, str(tmp_path)).collect()}
    assert got == {1: ("solved", None, " Ann ", None, None, "G", 2, None, None, 4, at(3)),
                   2: ("deleted", None, " Ann ", None, None, None, None, None, None, None, None)}


def test_sampled_followers_come_as_often_as_their_weight(spark):
    counts = spark.createDataFrame([(["a", "b"], f"w{i}", 1 + i % 3) for i in range(30)] + [(["b", "w1"], "end", 1)],
                                   "context array<string>, next_id string, count bigint")
    seeds = spark.range(6000).select(F.col("id").alias("doc_id"), F.array(F.lit("a"), F.lit("b")).alias("context"))
    pages = text.follower_pages(counts, 0.5, page=4)
    assert pages.count() > 5
    drawn = text.sample_continuations(seeds, pages, 3, seed=42)
    rows = drawn.collect()
    total = sum((1 + i % 3) ** 2 for i in range(30))
    for i in range(30):
        weight, own = (1 + i % 3) ** 2 / total, [r for r in rows if r.generated[0] == f"w{i}"]
        assert abs(len(own) - 6000 * weight) <= 6 * (6000 * weight * (1 - weight)) ** 0.5 + 3
        assert {tuple(r.generated[1:]) for r in own} == {("end",) if i == 1 else ()}
        assert all(abs(r.sampled_probability - weight) < 1e-12 for r in own)
    assert sorted(map(tuple, (r.generated for r in text.sample_continuations(seeds, pages, 3, 42).collect()))) == sorted(
        tuple(r.generated) for r in rows)


def test_long_documents_give_the_same_examples(spark, monkeypatch):
    monkeypatch.setattr(text, "EXAMPLE_RUN", 4)
    ids = spark.createDataFrame([(1, list(range(11))), (2, [1]), (3, [4, 5])], "doc_id bigint, token_ids array<int>")
    got = {(r.doc_id, r.prefix_len): r.tokens for r in text.prefix_examples(ids, width=3).collect()}
    assert got == {(1, k): list(range(11))[max(0, k - 3):k] for k in range(2, 12)} | {(3, 2): [4, 5]}
