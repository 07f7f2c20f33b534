import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from wharf.plans import adjustments as a
from wharf.plans import replication as r
from wharf.plans import revenue as rv
from wharf.sinks.warehouse import Warehouse

CASES = [
    (rv.recent_posting_periods, rv.RECENT_POSTING_PERIODS_SQL),
    (rv.revenue_period_load, rv.REVENUE_PERIOD_LOAD_SQL),
    (a.adjustment_csv_validation, a.ADJUSTMENT_LINES_SQL),
    (a.adjustment_load, a.ADJUSTED_ACCOUNTS_SQL),
    (r.schema_replicate, r.SCHEMA_REPLICATE_SQL),
    (r.tables_with_required_columns, r.TABLES_WITH_REQUIRED_COLUMNS_SQL),
    (r.replicate_manifest, r.MANIFEST_OBJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_reference(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql, ignore=("date_inserted", "updated_at"))


def test_month_ends_cross_a_leap_february():
    assert rv.month_ends_before(dt.date(2024, 3, 10)) == [dt.date(2024, 2, 29), dt.date(2024, 1, 31)]


@pytest.mark.parametrize("ends,expected", [
    ([], []), (["2024-10-30"], [5]), (["2024-10-30", "2024-09-29"], [6, 5]),
    (["2024-10-30", "2024-09-29", "2024-10-30"], [7, 6]),
])
def test_period_matches(spark, ends, expected):
    periods = spark.createDataFrame(
        [(i + 5, dt.date.fromisoformat(e), "T") for i, e in enumerate(ends)]
        + [(99, dt.date(2024, 10, 30), "F")], "id bigint, enddate date, isposting string")
    facts = spark.createDataFrame([(p,) for p in [5, 6, 7, 99, None]], "postingperiod bigint")
    got = [r["postingperiod"] for r in rv.recent_periods(facts, periods, dt.date(2024, 11, 15))
           .orderBy("rank").collect()]
    assert got == expected
    sliced = rv.recent_period_slice(facts, periods, dt.date(2024, 11, 15)).count()
    assert sliced == (len(expected) if expected else 5)


def test_adjustment_validation_odd_cells(spark):
    # Hand-written CSV cells, made up for the test.
    rows = [("f.csv", 2, dt.datetime(2024, 1, 1), " 12.0 ", " SMB ", "1,234.50", None),
            ("f.csv", 3, dt.datetime(2024, 1, 1), "x12", "", "", None),
            ("f.csv", 4, dt.datetime(2024, 1, 1), "13", "", "n/a", None),
            ("f.csv", 5, dt.datetime(2024, 1, 1), "14", None, "1.234", None)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, dropped_at timestamp, "
                                        "account_id string, segment string, balance string, comment string")
    got = {r["line_no"]: r for r in a.parse_lines(lines).collect()}
    assert got[2]["account_id"] == 12 and got[2]["segment"] == "SMB" and float(got[2]["balance"]) == 1234.5
    assert got[3]["reason"] == "bad_account_id" and got[3]["account_id"] is None
    assert got[4]["reason"] == "bad_balance"
    assert got[5]["reason"] == "bad_balance"


def test_inbox_load_moves_files(spark, tmp_path):
    inbox, done = tmp_path / "ready", tmp_path / "succeeded"
    inbox.mkdir()
    (inbox / "adj_1.csv").write_text("account_id,segment,balance,comment\n1,SMB,10.00,x\n2,,5,y\n")
    accounts = spark.createDataFrame(
        [(1, "a", "Ent", "EU", 1.0, "EUR", True, dt.datetime(2024, 1, 1))],
        "account_id bigint, account_name string, segment string, region string, "
        "arr_balance double, currency string, is_active boolean, updated_at timestamp"
    ).withColumn("arr_balance", F.col("arr_balance").cast("decimal(18,2)"))
    wh = Warehouse.fresh(spark)
    out = a.adjustment_inbox_load(spark, str(inbox), str(done), accounts, wh).collect()
    assert out[0]["segment"] == "SMB" and float(out[0]["arr_balance"]) == 10.0
    assert not list(inbox.iterdir()) and [p.name for p in done.iterdir()] == ["adj_1.csv"]
    quarantined = wh.read("adjustment_quarantine").collect()
    assert [q["reason"] for q in quarantined] == ["unknown_account"]


def test_replication_applies_views_and_one_time_copies(spark):
    src, dst = Warehouse.fresh(spark, "src"), Warehouse.fresh(spark, "dst")
    src.replace("revops_deals", spark.createDataFrame([(1,)], "x int"))
    src.replace("accounts", spark.createDataFrame([(1,)], "x int"))
    plan = spark.createDataFrame([("revops_deals", "view", "revops_analytics_revops_deals"),
                                  ("accounts", "copy", "accounts")],
                                 "table_name string, action string, target_name string")
    r.apply_replication(src, dst, plan)
    src.replace("accounts", spark.createDataFrame([(1,), (2,)], "x int"))
    r.apply_replication(src, dst, plan)
    assert dst.read("accounts").count() == 1
    assert dst.read("revops_analytics_revops_deals").count() == 1


def test_payment_term_views_are_created_over_sources(spark):
    src, dst = Warehouse.fresh(spark, "src"), Warehouse.fresh(spark, "dst")
    cols = ", ".join(f"{c} string" for c in r.PAYMENT_TERM_COLUMNS)
    src.replace("deals", spark.createDataFrame([tuple("v" for _ in r.PAYMENT_TERM_COLUMNS)], cols))
    catalog = spark.createDataFrame(
        [("datalink_revops", "deals", c, "text", i, "r") for i, c in enumerate(r.PAYMENT_TERM_COLUMNS)]
        + [("datalink_revops", "other", "oppty_payment_term", "text", 1, "r")],
        "table_schema string, table_name string, column_name string, typname string, attnum int, relkind string")
    views = r.payment_term_views(catalog)
    assert r.apply_payment_term_views(src, dst, views) == ["revops_deals"]
    assert dst.read("revops_deals").count() == 1
