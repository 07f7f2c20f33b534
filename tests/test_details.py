import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from wharf.plans import details as d
from wharf.sinks.warehouse import Warehouse

CASES = [
    (d.changed_ticket_keys, d.CHANGED_TICKET_KEYS_SQL),
    (d.ticket_metrics_incremental, d.TICKET_METRICS_INCREMENTAL_SQL),
    (d.ticket_metric_fetch, d.TICKET_METRIC_FETCH_SQL),
    (d.ticket_metric_current, d.TICKET_METRIC_CURRENT_SQL),
    (d.ticket_sla_incremental, d.TICKET_SLA_INCREMENTAL_SQL),
    (d.ticket_side_conversation_load, d.TICKET_SIDE_CONVERSATION_SQL),
    (d.ticket_fetch_dead_letters, d.TICKET_FETCH_DEAD_LETTERS_SQL),
    (d.detail_reply_quarantine, d.DETAIL_REPLY_QUARANTINE_SQL),
    (d.failed_key_retry_set, d.FAILED_KEY_RETRY_SET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_reference(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql, ignore=("date_inserted", "participants"))


def test_rerun_after_watermark_moves_finds_nothing(spark, sf_odd):
    tickets = spark.read.parquet(f"{sf_odd}/tickets.parquet")
    mark = tickets.agg(F.max("synced_at")).first()[0]
    assert d.changed_tickets(tickets, mark).count() == 0


def test_dead_letters_and_successes_cover_every_request(spark, sf_odd):
    replies = spark.read.parquet(f"{sf_odd}/detail_replies.parquet")
    letters = d.ticket_fetch_dead_letters(spark, sf_odd).count()
    ok = replies.where("status_code = 200").count()
    assert letters + ok == replies.count()


def test_older_replies_never_replace_newer(spark):
    wh = Warehouse.fresh(spark)
    schema = ("ticket_id bigint, type string, reopens bigint, fetched_at timestamp")
    import datetime as dt
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    new = spark.createDataFrame([(1, "calendar", 5, t2)], schema)
    old = spark.createDataFrame([(1, "calendar", 1, t1), (1, "business", 1, t1), (2, "calendar", 7, t1)], schema)
    for rows in (new, old):
        latest = rows.select("ticket_id", F.col("fetched_at").alias("requested_at"),
                             F.lit(1).alias("reply_id")).distinct()
        d.merge_current(wh, "cur", latest, rows, "ticket_id")
        wh.spark.catalog.refreshTable(wh.qualified("cur_by_ticket"))
    rows = sorted(tuple(r) for r in wh.read("cur").select("ticket_id", "type", "reopens").collect())
    assert rows == [(1, "calendar", 5), (2, "calendar", 7)]
