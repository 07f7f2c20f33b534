import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from wharf.functions.masking import base64_unmask
from wharf.plans import people as p
from wharf.sinks.warehouse import Warehouse

CASES = [
    (p.user_incremental_load, p.USER_BATCH_SQL),
    (p.organization_incremental_load, p.ORGANIZATION_BATCH_SQL),
    (p.user_current_view, p.USER_CURRENT_SQL),
    (p.organization_current_view, p.ORGANIZATION_CURRENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_reference(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql, ignore=("date_inserted",))


def test_email_decodes_to_original(spark, sf_odd):
    out = p.user_incremental_load(spark, sf_odd)
    src = spark.read.parquet(f"{sf_odd}/people.parquet").select(
        "id", F.try_to_timestamp("updated_at").alias("updated_at"), F.col("email").alias("raw"))
    joined = out.join(src.dropDuplicates(["id", "updated_at"]), ["id", "updated_at"])
    bad = joined.where(~base64_unmask("email").eqNullSafe(F.coalesce("raw", F.lit("no_email"))))
    assert bad.count() == 0


def test_rerun_appends_nothing(spark, sf_odd):
    wh = Warehouse.fresh(spark)
    first = p.user_incremental_load(spark, sf_odd, warehouse=wh).count()
    second = p.user_incremental_load(spark, sf_odd, warehouse=wh).count()
    assert first > 0 and second == first
    steps = wh.read("job_detail").where("step_name = 'load data to database'").orderBy("exec_timestamp")
    assert [r["number_of_records"] for r in steps.collect()] == [first, 0]
