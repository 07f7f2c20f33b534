"""Reports over revenue, support and projects: against reference SQL, and on made-up rows with results written by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.compare import assert_same, duck
from tests.landed import land
from tests.test_replays import at, ticket
from wharf.operators import text
from wharf.plans import corpus, revenue, stage_report, support_reports, ticket_replay
from wharf.sinks import Warehouse

CASES = [
    (revenue.revenue_period_rollup, revenue.REVENUE_PERIOD_ROLLUP_SQL),
    (support_reports.organization_support_summary, support_reports.ORGANIZATION_SUPPORT_SUMMARY_SQL),
    (support_reports.ticket_daily_backlog, support_reports.TICKET_DAILY_BACKLOG_SQL),
    (support_reports.ticket_organization_history, support_reports.TICKET_ORGANIZATION_HISTORY_SQL),
    (stage_report.project_stage_report, stage_report.PROJECT_STAGE_REPORT_SQL),
    (corpus.next_word_cross_validation, corpus.NEXT_WORD_CROSS_VALIDATION_SQL),
    (ticket_replay.ticket_load_repair, ticket_replay.TICKET_LOAD_REPAIR_SQL),
]


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_matches_reference(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


def test_revenue_rolls_up_through_circles(spark):
    periods = spark.createDataFrame([(1, "year", None), (2, "quarter", 1), (3, "month", 2), (4, "a", 5), (5, "b", 4), (6, "lost", 99)],
                                    "id bigint, periodname string, parent bigint")
    facts = spark.createDataFrame(
        [(3, 3, "T", Decimal("10.00")), (1, 3, "F", Decimal("-4.00")), (None, 2, "T", Decimal("1.50")), (4, 5, None, Decimal("7.00")),
         (99, 99, "T", Decimal("100.00")), (6, None, "T", Decimal("3.00"))],
        "plannedperiod bigint, postingperiod bigint, isrecognized string, amount decimal(18,2)")
    got = {r[0]: tuple(map(float, r[2:])) for r in revenue.period_rollup(facts, periods).collect()}
    assert got == {1: (6, 7.5, 11.5, 1.5), 2: (10, 7.5, 11.5, -2.5), 3: (10, 6, 10, -4), 4: (7, 7, 0, 0), 5: (7, 7, 0, 0), 6: (3, 0, 0, 0)}


def test_backlog_counts_moves_between_day_ends(spark, tmp_path):
    land(spark, tmp_path, "tickets",
         ticket(1, at(1, 1, 9), at(1, 1), group_id=7), ticket(1, at(1, 1, 10), at(1, 5), group_id=8),  # within one day
         ticket(1, at(1, 3), at(1, 3), "solved", group_id=8), ticket(2, at(1, 2), at(1, 2), "X"),
         ticket(3, at(1, 4), at(1, 4), "closed", group_id=7))
    got = sorted(((r.day.day, r.group_id or 0, r.unresolved, r.entered, r.departed)
                  for r in support_reports.ticket_daily_backlog(spark, str(tmp_path)).collect()))
    assert got == [(1, 8, 1, 1, 0), (2, 0, 1, 1, 0), (2, 8, 1, 0, 0), (3, 0, 1, 0, 0), (3, 8, 0, 0, 1), (4, 0, 1, 0, 0)]


def test_ticket_keeps_the_customer_of_its_time(spark, tmp_path):
    land(spark, tmp_path, "tickets", *[ticket(i, at(2, day), at(3), organization_id=org)
                                       for i, day, org in [(1, 1, 5), (2, 2, 5), (3, 9, 5), (4, 9, None), (5, 9, 6)]])
    land(spark, tmp_path, "organizations", *[
        {"id": 5, "name": "n", "created_at": at(1), "updated_at": f"2024-02-{day:02}T00:00:00Z", "organization_fields": (None, segment, None)}
        for day, segment in [(2, "small"), (5, ""), (20, "large")]])
    got = {r.id: (r.organization_updated_at and r.organization_updated_at.day, r.segment)
           for r in support_reports.ticket_organization_history(spark, str(tmp_path)).collect()}
    assert got == {1: (None, None), 2: (2, "small"), 3: (5, None), 4: (None, None), 5: (None, None)}


def test_repair_adds_late_versions_once(spark, tmp_path):
    land(spark, tmp_path, "tickets", ticket(1, at(1, 5), at(1, 6)), ticket(2, at(2, 5), at(2, 6)),
         ticket(1, at(1, 20), at(3, 2), "X"), ticket(2, at(1, 3), at(2, 7)))  # both landed after later changes, one in time
    wh = Warehouse.fresh(spark)
    got = [tuple(r) for r in ticket_replay.ticket_load_repair(spark, str(tmp_path), wh).collect()]
    assert sorted(got) == [(1, at(1, 20), at(3, 2), 3, at(2, 5), None, True), (2, at(1, 3), at(2, 7), 2, at(1, 5), "open", False)]
    assert wh.read("tickets").count() == wh.read("tickets_history").count() == 4
    assert {r.id: r.updated_at for r in wh.read("tickets_current").collect()} == {1: at(1, 20), 2: at(2, 5)}
    assert ticket_replay.ticket_load_repair(spark, str(tmp_path), wh).count() == 0


def test_stays_end_at_the_next_transition(spark):
    rows = [("p", "h1", "s1", at(1, 1)), ("p", "h1", "s1", at(1, 1)), ("p", "h2", "s1", at(1, 2)), ("p", "h3", "s2", at(2, 1)),
            ("p", "h4", None, at(1, 5)), (None, "h5", "s1", at(1, 6))]
    stays = stage_report.stage_stays(spark.createDataFrame(
        rows, "id string, stage_history_id string, stage_history_stage_to_id string, stage_history_created_at timestamp"))
    assert sorted((r.stage_id, r.days or 0) for r in stays.collect()) == [("s1", 1), ("s1", 30), ("s2", 0)]


def test_each_fold_is_judged_by_the_others(spark):
    encoded = spark.createDataFrame([(0, [1, 2, 3, 4]), (1, [1, 2, 3]), (2, [1, 2, 5]), (6, [1, 2, 5]), (3, [9])], "doc_id bigint, token_ids array<int>")
    got = {r.fold: tuple(r)[1:] for r in text.cross_validation(encoded).collect()}
    assert {f: v[:3] + v[4:5] for f, v in got.items()} == {0: (2, 1, 0, 1), 1: (2, 2, 1, 2), 2: (1, 1, 0, 1), 3: (0, 0, 0, 0)}
    assert got[3][3] is None and got[3][5] is None and got[0][3] == 0
