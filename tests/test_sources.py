import json

from pyspark.sql import functions as F

from wharf.sources.files import csv_scan, read_csv_files
from wharf.sources.pages import latest_record_per_id, page_records
from wharf.sources.replies import classify_replies, dead_letters, keyed_fetch


def fake_fetcher(key: int):
    """A made-up endpoint for the test: every seventh key fails and one gets no reply."""
    if key % 7 == 0:
        return 404, json.dumps({"error": "RecordNotFound"})
    if key == 50:
        raise TimeoutError("no reply")
    return 200, json.dumps({"ticket_metric": {"ticket_id": key, "replies": key % 5}})


def test_keyed_fetch_successes_plus_failures_cover_keys(spark):
    keys = spark.range(1, 101).withColumnRenamed("id", "ticket_id")
    replies = keyed_fetch(keys, "ticket_id", fake_fetcher, partitions=4).persist()
    replies = (replies.withColumn("endpoint", F.lit("metrics"))
               .withColumn("reply_id", F.col("ticket_id"))
               .withColumn("requested_at", F.current_timestamp()))
    routed = classify_replies(replies)
    parsed = routed.where("route = 'parsed'").count()
    letters = dead_letters(replies, run_id=1).count()
    assert parsed + letters == 100 and letters == 15


def test_csv_reads(spark, tmp_path):
    (tmp_path / "a.csv").write_text("account_id,segment,balance,comment\n 1 ,SMB,\"1,000.00\",x\n\n2,,,\n")
    lines = read_csv_files(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r["file_name"], r["line_no"], r["account_id"], r["balance"]) for r in lines] == [
        ("a.csv", 2, " 1 ", "1,000.00"), ("a.csv", 4, "2", None)]
    typed = csv_scan(spark, str(tmp_path / "a.csv"), "account_id int, segment string, balance string, comment string")
    assert typed.count() == 2


def test_page_records_resolve_refetches(spark):
    body1 = json.dumps({"groups": [{"id": 1, "name": "old"}, {"id": 2, "name": "b"}], "meta": {"has_more": True}})
    body2 = json.dumps({"groups": [{"id": 1, "name": "new"}], "meta": {"has_more": False}})
    import datetime as dt
    # Made-up pages: a refetch with a newer record, a failed fetch and a deliberately
    # truncated body, none of which may win.
    pages = spark.createDataFrame(
        [(1, "helpdesk", "groups", 1, dt.datetime(2024, 1, 1), 200, body1),
         (2, "helpdesk", "groups", 2, dt.datetime(2024, 1, 2), 200, body2),
         (3, "helpdesk", "groups", 2, dt.datetime(2024, 1, 3), 500, None),
         (4, "helpdesk", "groups", 2, dt.datetime(2024, 1, 4), 200, body2[:20])],
        "page_id bigint, source string, resource string, page_no int, fetched_at timestamp, "
        "status_code int, body string")
    got = {r["id"]: r["name"] for r in latest_record_per_id(
        page_records(pages, "helpdesk", "groups"), [("id", "bigint"), ("name", "string")]).collect()}
    assert got == {1: "new", 2: "b"}
