import datetime as dt
import json

import pytest

from tests.compare import assert_same, duck
from wharf.plans import helpdesk as h

CASES = [
    (h.group_reload, h.GROUPS_FROM_PAGES_SQL),
    (h.group_membership_reload, h.GROUP_MEMBERSHIPS_FROM_PAGES_SQL),
    (h.organization_membership_reload, h.ORGANIZATION_MEMBERSHIPS_FROM_PAGES_SQL),
    (h.organization_field_reload, h.ORGANIZATION_FIELDS_FROM_PAGES_SQL),
    (h.tracker_stage_reload, h.STAGES_FROM_PAGES_SQL),
    (h.tracker_workspace_reload, h.WORKSPACES_FROM_PAGES_SQL),
    (h.tracker_territory_reload, h.TERRITORIES_FROM_PAGES_SQL),
    (h.tracker_meta_reload, h.METAS_FROM_PAGES_SQL),
    (lambda s, d: h.api_page_quarantine(s, d), h.UNUSABLE_PAGES_SQL),
    (h.page_completeness, h.PAGE_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_reference(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql, ignore=("date_inserted", "custom_field_options"))


def test_bad_recovered_and_missing_pages(spark):
    def body(array, **meta):
        return json.dumps({array: [{"id": 1}], "meta": meta})

    # Made-up pages: failed fetches, one of them repeated with success, a deliberately truncated
    # body, text after the JSON, and page numbers that never arrived.
    rows = [(1, "helpdesk", "groups", 1, 1, 200, body("groups", has_more=True)),
            (2, "helpdesk", "groups", 2, 1, 429, '{"error": "slow down"}'),
            (3, "helpdesk", "groups", 2, 2, 200, body("groups", has_more=True)),
            (4, "helpdesk", "groups", 3, 2, 200, '{"groups": ['),
            (5, "helpdesk", "groups", 4, 2, 200, body("groups", has_more=False)),
            (6, "tracker", "stages", 1, 1, 200, body("data", last_page=3)),
            (7, "tracker", "stages", 3, 1, 200, body("data", last_page=3) + " xyz"),
            (8, "tracker", "metas", 1, 1, 500, None)]
    pages = spark.createDataFrame(
        [(*r[:4], dt.datetime(2024, 1, r[4]), *r[5:]) for r in rows],
        "page_id bigint, source string, resource string, page_no int, fetched_at timestamp, status_code int, body string")
    bad = sorted((r.page_id, r.reason, r.recovered) for r in h.unusable_pages(pages).collect())
    assert bad == [(2, "status", True), (4, "unparseable", False), (7, "unparseable", False), (8, "status", False)]
    report = {r.resource: (r.expected, r.usable_pages, r.missing, r.complete)
              for r in h.page_completeness_report(pages).collect()}
    assert report == {"groups": (4, 3, "3", False), "stages": (3, 1, "2,3", False), "metas": (None, 0, "", False)}
