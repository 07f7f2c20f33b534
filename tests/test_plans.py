"""Plan checks: filters reach the scan, row-local operators do not shuffle, and jobs
run without Python workers."""

from wharf.operators.nested import pivot_custom_fields
from wharf.plans import details, helpdesk, people, tickets, tracker
from wharf.sources.tables import read_table


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_filters_are_pushed_into_the_scan(spark, sf_mid):
    rows = helpdesk.dimension_rows(read_table(spark, sf_mid, "api_pages"), "helpdesk", "groups",
                                   helpdesk.GROUP_COLUMNS)
    plan = _plan(rows)
    assert "EqualTo(resource,groups)" in plan and "EqualTo(status_code,200)" in plan


def test_custom_field_pivot_has_no_exchange(spark, sf_mid):
    t = read_table(spark, sf_mid, "tickets")
    out = pivot_custom_fields(t, "fields", {360000100000: "fields.A", 360000100001: "fields.B"})
    assert "Exchange" not in _plan(out)


def test_latest_versions_aggregate_before_the_shuffle(spark, sf_mid):
    plan = _plan(tickets.current_tickets(read_table(spark, sf_mid, "tickets")))
    assert "partial_max_by" in plan


def test_jobs_run_without_python_workers(spark, sf_mid):
    frames = [
        tickets.current_tickets(read_table(spark, sf_mid, "tickets")),
        people.user_rows(read_table(spark, sf_mid, "people")),
        details.retry_set(read_table(spark, sf_mid, "detail_replies")),
        tracker.wide_rows(tracker.latest_projects(read_table(spark, sf_mid, "projects")),
                          read_table(spark, sf_mid, "projects")),
    ]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
