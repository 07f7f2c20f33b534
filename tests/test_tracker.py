import pytest

from tests.compare import assert_same, duck
from wharf.plans import tracker as t

CASES = [
    (t.project_bridge_links, t.PROJECT_BRIDGE_LINKS_SQL),
    (t.project_tag_rows, t.PROJECT_TAG_ROWS_SQL),
    (t.project_territory_rows, t.PROJECT_TERRITORY_ROWS_SQL),
    (t.project_stage_history_rows, t.PROJECT_STAGE_HISTORY_ROWS_SQL),
    (t.project_results, t.PROJECT_RESULTS_SQL),
    (t.project_result_reasons, t.PROJECT_RESULT_REASONS_SQL),
    (t.project_wide_row_counts, t.PROJECT_WIDE_ROW_COUNTS_SQL),
    (t.project_denormalize, t.PROJECT_DENORMALIZE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_reference(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql, ignore=("date_inserted",))


def test_wide_rows_follow_child_counts(spark, sf_odd):
    from pyspark.sql import functions as F
    wide = t.project_denormalize(spark, sf_odd)
    counts = t.project_wide_row_counts(spark, sf_odd)
    per = wide.groupBy("id").agg(F.count("*").alias("n"))
    bad = counts.join(per, "id").where(F.col("n") != F.col("wide_rows"))
    assert bad.count() == 0
    amounts = wide.groupBy("id").agg(F.count_distinct("deal_amount").alias("k"))
    assert amounts.where("k > 1").count() == 0


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_hot_and_missing_ids_keep_every_row(spark, sf_odd):
    import datetime as dt
    from pyspark.sql import functions as F
    from wharf.sources.tables import read_table
    projects = read_table(spark, sf_odd, "projects")
    ts = dt.datetime(2024, 1, 1)
    element = projects.schema["tags"].dataType.elementType.simpleString()
    # Invented projects: 300 tags name the id "hot", which has no project row. Two name
    # none and give no row; one project has no id.
    tags = [(f"tag{i}", f"label{i}", "#000000", ts, ts, (f"a{i}", "hot" if i < 300 else None, "x")) for i in range(302)]
    value = spark.createDataFrame([(tags,)], f"t array<{element}>").first()["t"]
    first = projects.where("id IS NOT NULL").limit(1).collect()[0].asDict()
    own = {f: None for f in first} | {"id": "own", "updated_at": ts, "page_no": 1, "tags": value, "title": "Own"}
    nameless = own | {"id": None, "title": "Nameless", "tags": None}
    data = spark.createDataFrame([own, nameless], projects.schema)
    rows = t.wide_rows(t.latest_projects(data), data).select("id", "title", "tags_id").collect()
    assert _rows(spark.createDataFrame(rows)) == sorted(
        [("own", "Own", None)] + [("hot", None, f"tag{i}") for i in range(300)]
        + [(None, "Nameless", None)], key=repr)
