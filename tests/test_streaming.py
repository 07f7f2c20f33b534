import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from wharf.plans import adjustments as adj
from wharf.plans import people as p
from wharf.sinks.warehouse import Warehouse
from wharf.sources.pages import latest_record_per_id, page_records
from wharf.sources.replies import classify_replies
from wharf.sources.tables import SCHEMAS
from wharf.streaming import adjustments as sadj
from wharf.streaming import appends, pages, replies
from wharf.streaming.common import stream_folder


def same_rows(a, b) -> bool:
    cols = sorted(a.columns)
    rows = lambda df: sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
    return sorted(a.columns) == sorted(b.columns) and rows(a) == rows(b)


def _user(i, ts, email):
    return (i, f"user {i}", email, "end-user", 7, dt.datetime(2024, 1, 1), ts, ["a"], None, "UTC", False)


def test_user_stream_exactly_once_across_restart(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    wh = Warehouse.fresh(spark)
    ckpt = wh.checkpoint_path("users")
    # Invented user versions; the second file repeats one version of the first.
    first = [_user(1, "2024-02-01T00:00:00Z", "a@example.com"), _user(1, "2024-02-01T00:00:00Z", "a@example.com"),
             _user(2, "2024-02-02T00:00:00Z", None)]
    second = [_user(2, "2024-02-02T00:00:00Z", None), _user(2, "2024-03-01T00:00:00Z", "")]
    spark.createDataFrame(first, SCHEMAS["people"]).write.parquet(os.path.join(landing, "f1"))
    stream = stream_folder(spark, landing, SCHEMAS["people"], 1)
    appends.append_versions(stream, p.user_rows, wh, "users", "users", ckpt)
    spark.createDataFrame(second, SCHEMAS["people"]).write.parquet(os.path.join(landing, "f2"))
    stream = stream_folder(spark, landing, SCHEMAS["people"], 1)
    out = appends.append_versions(stream, p.user_rows, wh, "users", "users", ckpt)
    keys = sorted((r["id"], r["updated_at"]) for r in out.collect())
    assert keys == [(1, dt.datetime(2024, 2, 1)), (2, dt.datetime(2024, 2, 2)), (2, dt.datetime(2024, 3, 1))]
    # A restart with nothing new appends nothing.
    stream = stream_folder(spark, landing, SCHEMAS["people"], 1)
    assert appends.append_versions(stream, p.user_rows, wh, "users", "users", ckpt).count() == 3


def test_user_stream_on_landed_table(spark, sf_odd):
    out = appends.user_stream_append(spark, sf_odd)
    src = spark.read.parquet(f"{sf_odd}/people.parquet")
    assert out.count() == src.select("id", "updated_at").distinct().count()
    assert out.select("id", "updated_at").distinct().count() == out.count()


def test_organization_stream_matches_batch_shape(spark, sf_odd):
    out = appends.organization_stream_append(spark, sf_odd)
    batch = p.organization_rows(spark.read.schema(SCHEMAS["organizations"]).parquet(
        f"{sf_odd}/organizations.parquet")).dropDuplicates(["id", "updated_at"])
    assert same_rows(out.drop("date_inserted"), batch)


def test_reply_routes_once(spark, sf_odd):
    wh = Warehouse.fresh(spark)
    out = replies.detail_reply_stream_split(spark, sf_odd, warehouse=wh)
    src = spark.read.parquet(f"{sf_odd}/detail_replies.parquet")
    expected = classify_replies(src).select("reply_id", "ticket_id", "endpoint", "route")
    assert out.count() == src.count()
    assert same_rows(out, expected)
    again = replies.detail_reply_stream_split(spark, sf_odd, warehouse=wh)
    assert again.count() == src.count()


def test_page_records_latest_fetch_wins(spark, sf_odd):
    out = pages.api_page_record_stream(spark, sf_odd)
    api = spark.read.parquet(f"{sf_odd}/api_pages.parquet")
    groups = latest_record_per_id(page_records(api, "helpdesk", "group_memberships"), [("id", "bigint")])
    got = out.where("resource = 'group_memberships'")
    assert got.count() == groups.count()
    assert got.select("record_id").distinct().count() == got.count()


def test_adjustment_stream_equals_batch_load(spark, sf_odd):
    streamed = sadj.adjustment_inbox_stream(spark, sf_odd).drop("updated_at")
    batch = adj.adjustment_load(spark, sf_odd).drop("updated_at")
    assert same_rows(streamed, batch)


def test_adjustment_files_split_over_batches(spark, sf_odd):
    lines = spark.read.parquet(f"{sf_odd}/account_adjustments.parquet")
    landing = tempfile.mkdtemp(prefix="adj-")
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    for i, name in enumerate(names):
        lines.where(F.col("file_name") == name).write.parquet(os.path.join(landing, f"part{i:04d}"))
    accounts = spark.read.parquet(f"{sf_odd}/accounts.parquet")
    wh = Warehouse.fresh(spark)
    stream = stream_folder(spark, landing, SCHEMAS["account_adjustments"], 2)
    out = sadj.load_adjustment_stream(stream, accounts, wh).drop("updated_at")
    batch = adj.adjustment_load(spark, sf_odd).drop("updated_at")
    assert same_rows(out, batch)
    assert wh.read(sadj.FILES).count() == len(names)


def test_adjustment_folder_is_archived_once_loaded(spark, sf_odd, tmp_path):
    lines = spark.read.parquet(f"{sf_odd}/account_adjustments.parquet")
    landing, archive = tmp_path / "landed", tmp_path / "archive"
    spark.read.parquet(f"{sf_odd}/accounts.parquet").write.parquet(str(landing / "accounts.parquet"))
    wh = Warehouse.fresh(spark)
    for part in range(3):
        # The lines of each file are spread over all three runs.
        lines.where(F.col("line_no") % 3 == part).coalesce(1).write.mode("append").parquet(
            str(landing / "account_adjustments.parquet"))
        out = sadj.adjustment_inbox_stream(spark, str(landing), wh, archive_dir=str(archive))
    assert same_rows(out.drop("updated_at"), adj.adjustment_load(spark, sf_odd).drop("updated_at"))
    assert list(archive.rglob("*.parquet"))


def test_csv_inbox_stream_loads_each_file_once(spark, tmp_path):
    inbox, archive = tmp_path / "ready", tmp_path / "succeeded"
    inbox.mkdir()
    (inbox / "a.csv").write_text("account_id,segment,balance,comment\n1,SMB,10.00,x\n")
    accounts = spark.createDataFrame(
        [(1, "a", "Ent", "EU", dt.datetime(2024, 1, 1))],
        "account_id bigint, account_name string, segment string, region string, updated_at timestamp"
    ).select("account_id", "account_name", "segment", "region",
             F.lit(1).cast("decimal(18,2)").alias("arr_balance"), F.lit("EUR").alias("currency"),
             F.lit(True).alias("is_active"), "updated_at")
    wh = Warehouse.fresh(spark)
    ckpt = wh.checkpoint_path("inbox")
    out = sadj.load_adjustment_stream(sadj.csv_inbox_stream(spark, str(inbox), str(archive)),
                                      accounts, wh, ckpt).collect()
    assert out[0]["segment"] == "SMB"
    sadj.load_adjustment_stream(sadj.csv_inbox_stream(spark, str(inbox), str(archive)), accounts, wh, ckpt)
    assert wh.read(sadj.FILES).count() == 1


def test_page_stream_restart_with_older_pages_arriving_late(spark, sf_odd):
    api = spark.read.schema(SCHEMAS["api_pages"]).parquet(f"{sf_odd}/api_pages.parquet")
    cut = api.approxQuantile("page_id", [0.5], 0.0)[0]
    landing = tempfile.mkdtemp(prefix="pages-")
    wh = Warehouse.fresh(spark)
    ckpt = wh.checkpoint_path("pages")
    api.where(F.col("page_id") > cut).write.parquet(os.path.join(landing, "newer"))
    pages.upsert_page_records(stream_folder(spark, landing, SCHEMAS["api_pages"]), wh, ckpt)
    api.where(F.col("page_id") <= cut).write.parquet(os.path.join(landing, "older"))
    out = pages.upsert_page_records(stream_folder(spark, landing, SCHEMAS["api_pages"]), wh, ckpt)
    batch = pages.page_record_rows(api)
    expected = (batch.groupBy("source", "resource", "record_id")
                .agg(F.max_by(F.struct("page_id", "record"), F.struct("fetched_at", "page_id")).alias("w"))
                .select("source", "resource", "record_id", "w.page_id", "w.record"))
    assert same_rows(out, expected)


def test_reply_stream_restart_routes_each_reply_once(spark, sf_odd):
    src = spark.read.schema(SCHEMAS["detail_replies"]).parquet(f"{sf_odd}/detail_replies.parquet")
    landing = tempfile.mkdtemp(prefix="replies-")
    wh = Warehouse.fresh(spark)
    ckpt = wh.checkpoint_path("replies")
    src.where("reply_id % 2 = 0").write.parquet(os.path.join(landing, "a"))
    replies.split_replies(stream_folder(spark, landing, SCHEMAS["detail_replies"]), wh, ckpt)
    # The second file repeats a few replies of the first.
    src.where("reply_id % 2 = 1 or reply_id % 10 = 0").write.parquet(os.path.join(landing, "b"))
    out = replies.split_replies(stream_folder(spark, landing, SCHEMAS["detail_replies"]), wh, ckpt)
    assert out.count() == src.count() == out.select("reply_id").distinct().count()


def test_new_checkpoint_on_a_filled_warehouse_loses_no_row(spark, tmp_path):
    wh, landing = Warehouse.fresh(spark), str(tmp_path)
    # Invented user versions.
    for day in (1, 2):
        spark.createDataFrame([_user(i, f"2024-0{day}-01T00:00:00Z", None) for i in range(day * 10)],
                              SCHEMAS["people"]).write.parquet(os.path.join(landing, f"f{day}"))
        stream = stream_folder(spark, landing, SCHEMAS["people"], 1)
        out = appends.append_versions(stream, p.user_rows, wh, "users", "users", wh.checkpoint_path(f"users{day}"))
        assert out.count() == out.select("id", "updated_at").distinct().count() == (10 if day == 1 else 30)
