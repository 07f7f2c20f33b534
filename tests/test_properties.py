"""Property tests: laws that hold for any input, checked on generated rows."""

import base64

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wharf.functions.masking import base64_mask, base64_unmask
from wharf.operators.incremental import incremental_batch

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=80)), min_size=1, max_size=20))
def test_base64_round_trip(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, e string")
    for r in df.select("e", base64_mask("e").alias("m"), base64_unmask(base64_mask("e")).alias("u")).collect():
        src = "no_email" if r["e"] is None else r["e"]
        assert r["u"] == src
        assert r["m"] == base64.b64encode(src.encode("utf-8")).decode("ascii")


versions = st.lists(st.tuples(st.integers(1, 5), st.integers(0, 30)), min_size=1, max_size=40)


@SETTINGS
@given(versions, st.integers(0, 30))
def test_two_increments_equal_one_full_load(spark, rows, split):
    src = spark.createDataFrame(rows, "id int, ts int")
    first = src.where(F.col("ts") < split)
    # Load everything up to the split, then increment from the stored rows.
    batch, _ = incremental_batch(src, first, ["id"], "ts")
    loaded = {tuple(r) for r in first.collect()} | {tuple(r) for r in batch.collect()}
    assert loaded == {tuple(r) for r in src.collect()}
    # A rerun against everything stored adds nothing.
    again, _ = incremental_batch(src, src, ["id"], "ts")
    assert again.count() == 0
