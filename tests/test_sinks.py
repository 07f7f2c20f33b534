"""Load modes and the run log on hand-built tables."""

import pytest
from pyspark.sql import functions as F

from wharf.sinks.audit import RunLog, run_status
from wharf.sinks.warehouse import MissingColumnsError, Warehouse


def test_append_by_name_keeps_duplicates_and_fills_missing(spark):
    wh = Warehouse.fresh(spark)
    wh.append("t", spark.createDataFrame([(1, "a")], "id int, v string"))
    n = wh.append("t", spark.createDataFrame([("b", 1), ("b", 1)], "v string, id int"))
    wh.append("t", spark.createDataFrame([(3,)], "id int"))
    assert n == 2
    assert sorted((r["id"], r["v"]) for r in wh.read("t").collect()) == [(1, "a"), (1, "b"), (1, "b"), (3, None)]
    with pytest.raises(MissingColumnsError):
        wh.append("t", spark.createDataFrame([(4, "x")], "id int, extra string"))


def test_truncate_load_keeps_definition_and_validates_first(spark):
    wh = Warehouse.fresh(spark)
    wh.replace("t", spark.createDataFrame([(1, "a")], "id bigint, v string"))
    wh.truncate_load("t", spark.createDataFrame([("z", 2, "ignored")], "v string, id int, other string"))
    out = wh.read("t")
    assert out.columns == ["id", "v"] and dict(out.dtypes)["id"] == "bigint"
    assert [tuple(r) for r in out.collect()] == [(2, "z")]
    with pytest.raises(MissingColumnsError):
        wh.truncate_load("t", spark.createDataFrame([(3,)], "id int"))
    assert [tuple(r) for r in wh.read("t").collect()] == [(2, "z")]


def test_replace_changes_rows_and_schema(spark):
    wh = Warehouse.fresh(spark)
    wh.replace("t", spark.createDataFrame([(1,)], "id int"))
    wh.replace("t", spark.createDataFrame([("x", 2.5)], "name string, score double"))
    assert wh.read("t").columns == ["name", "score"]


def test_staged_publish_fails_before_emptying_target(spark):
    wh = Warehouse.fresh(spark)
    good = spark.createDataFrame([(1, "a", "extra")], "id int, v string, x string")
    wh.staged_publish("stage", "pub", good, ["id", "v"])
    assert wh.read("pub").columns == ["id", "v"]
    bad = spark.createDataFrame([(2,)], "id int")
    with pytest.raises(MissingColumnsError):
        wh.staged_publish("stage", "pub", bad, ["id", "v"])
    assert [tuple(r) for r in wh.read("pub").collect()] == [(1, "a")]


def test_schema_evolution_views_copies_and_versions(spark):
    wh = Warehouse.fresh(spark)
    wh.replace("t", spark.createDataFrame([(1,)], "id int"))
    assert wh.add_text_columns("t", ["fields.New Title", "id"]) == ["fields.New Title"]
    assert wh.read("t").first()["fields.New Title"] is None
    wh.create_view("v", f"SELECT id FROM {wh.qualified('t')}")
    assert wh.read("v").count() == 1
    assert wh.copy_if_absent("c", wh.read("t")) and not wh.copy_if_absent("c", wh.read("t"))
    wh.publish_version("cur", spark.createDataFrame([(1,)], "id int"))
    wh.publish_version("cur", spark.createDataFrame([(2,), (3,)], "id int"))
    assert sorted(r["id"] for r in wh.read("cur").collect()) == [2, 3]


def test_run_log_success_and_failure(spark):
    wh = Warehouse.fresh(spark)
    with RunLog(wh, "job_a", run_id=1) as log:
        log.step("fetch", 10)
        log.records = 10
    with pytest.raises(ValueError):
        with RunLog(wh, "job_a", run_id=2) as log:
            log.step("fetch", 5)
            raise ValueError("step failed")
    status = {r["job_execution_id"]: r["status"] for r in run_status(wh.read("job_summary")).collect()}
    assert status == {1: "Success", 2: "Failed"}
    opened = wh.read("job_summary").where("status = 'In Progress'").count()
    assert opened == 2
    failed_steps = wh.read("job_detail").where((F.col("job_execution_id") == 2) & (F.col("status") == "Failed"))
    assert failed_steps.count() == 1
