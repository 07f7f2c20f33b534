"""Unit tests of the column functions and generic operators on hand-built rows."""

import base64
import datetime as dt

from pyspark.sql import functions as F

from wharf.functions import (base64_mask, concat_non_null, decode_code, epoch_seconds, has_prefix,
                             list_to_text, member, month_end, normalize_id, parse_json_text,
                             parse_utc, shift_format_date, strip_prefix, with_prefix)
from wharf.functions.masking import base64_unmask
from wharf.operators import columns as cols
from wharf.operators import nested, relational, versions
from wharf.operators.incremental import changed_keys, incremental_batch


def test_list_to_text(spark):
    df = spark.createDataFrame([([1, 2],), ([],), (None,)], "a array<bigint>")
    got = [r[0] for r in df.select(list_to_text("a")).collect()]
    assert got == ["1, 2", "", None]
    q = spark.createDataFrame([(["a", "b"],)], "a array<string>").select(list_to_text("a", quote="'"))
    assert q.first()[0] == "'a', 'b'"


def test_base64_mask_round_trip_and_edges(spark):
    # Invented addresses, including one longer than 57 bytes and non-ASCII text.
    values = [None, "", "ab[", "Ünïcode@example.com", "x" * 80 + "@example.com"]
    df = spark.createDataFrame([(v,) for v in values], "e string")
    rows = df.select("e", base64_mask("e").alias("m"), base64_unmask(base64_mask("e")).alias("u")).collect()
    for r in rows:
        src = r["e"] if r["e"] is not None else "no_email"
        assert r["m"] == base64.b64encode(src.encode("utf-8")).decode("ascii")
        assert "\n" not in r["m"] and r["u"] == src


def test_ids_prefixes_codes(spark):
    df = spark.createDataFrame([("12.0", "revops_x"), (" 7 ", "y")], "i string, n string")
    r = df.select(normalize_id("i"), has_prefix("n", "revops_"), strip_prefix("n", "revops_"),
                  with_prefix("n", "p_"), decode_code(F.lit("m"), {"r": "Table", "m": "MV"}),
                  decode_code(F.lit("z"), {"r": "Table"})).collect()
    assert tuple(r[0]) == ("12", True, "x", "p_revops_x", "MV", "Unknown")
    assert tuple(r[1])[:3] == ("7", False, "y")
    assert df.select(concat_non_null([F.lit(None).cast("string"), F.lit(None).cast("string")])).first()[0] == ""


def test_time_functions(spark):
    df = spark.createDataFrame([("2024-02-10T01:02:03Z", dt.date(2024, 3, 31))], "t string, d date")
    r = df.select(parse_utc("t"), epoch_seconds("t"), month_end("d", -1), shift_format_date("d", 1),
                  parse_utc(F.lit("garbage"))).first()
    assert r[0] == dt.datetime(2024, 2, 10, 1, 2, 3) and r[1] == 1707526923
    assert r[2] == dt.date(2024, 2, 29) and r[3] == "2024-04-01" and r[4] is None


def test_json_members(spark):
    df = spark.createDataFrame([('{"a": {"b": 3, "t": "2024-01-01T00:00:00Z"}}',), ("{bad",), (None,)], "j string")
    v = parse_json_text("j")
    got = df.select(member(v, "a.b", "bigint"), member(v, "a.t", "timestamp"), member(v, "a.zz", "string")).collect()
    assert tuple(got[0]) == (3, dt.datetime(2024, 1, 1), None)
    assert tuple(got[1]) == (None, None, None) and tuple(got[2]) == (None, None, None)
    apo = spark.createDataFrame([("{\"a\": \"it's\"}",)], "j string")
    assert apo.select(member(parse_json_text("j", strip_apostrophes=True), "a", "string")).first()[0] == "its"


def test_column_operators(spark):
    df = spark.createDataFrame([(1, "", "X", [1]), (None, None, None, None)], "a int, b string, c string, d array<int>")
    r = cols.redact(df, ["b"])
    assert r.schema["b"].dataType.simpleString() == "string" and r.where("b is not null").count() == 0


def test_flatten_and_explode(spark):
    df = spark.createDataFrame(
        [(1, {"x": {"y": 2}}, [{"k": "a", "fk": {"id": 1}}, {"k": "b", "fk": {"id": None}}]),
         (2, None, []), (3, {"x": None}, None)],
        "id int, s struct<x:struct<y:int>>, c array<struct<k:string,fk:struct<id:int>>>")
    flat = nested.flatten_struct(df, sep="_", columns=["s"])
    assert flat.columns == ["id", "s_x_y", "c"]
    children = nested.explode_children(df, "c", "fk.id", key="pid").collect()
    assert [(r["pid"], r["c_k"]) for r in children] == [(1, "a")]
    with_parent = nested.explode_with_parent(df, "c", "id", position="pos").collect()
    assert [(r["id"], r["pos"]) for r in with_parent] == [(1, 0), (1, 1)]
    dim = nested.extract_dimension(df, "s").collect()
    assert sorted(r["s_x_y"] for r in dim) == [2]


def test_pivot_custom_fields_by_id(spark):
    df = spark.createDataFrame(
        [(1, [(20, "b"), (10, "a"), (10, "dup"), (99, "u")]), (2, []), (3, None)],
        "id int, fields array<struct<id:bigint,value:string>>")
    out = {r["id"]: r for r in nested.pivot_custom_fields(df, "fields", {10: "fields.A", 20: "fields.B"}).collect()}
    assert (out[1]["fields.A"], out[1]["fields.B"]) == ("a", "b")
    assert out[1]["fields_unknown"] == '{"99":"u"}'
    assert out[2]["fields.A"] is None and out[3]["fields.B"] is None


def test_pivot_concat_and_unpivot(spark):
    df = spark.createDataFrame(
        [(1, [("s", "linked", "1"), ("s", "parent", "2"), ("s", "linked", "3"), ("t", "other", "4")])],
        "id int, b array<struct<service:string,type:string,resource_id:string>>")
    rows = {r["svc"]: r for r in nested.pivot_concat(df, ["id"], "b", "type", "resource_id",
                                                       ["linked", "parent"], "service", "svc").collect()}
    assert (rows["s"]["linked"], rows["s"]["parent"]) == ("1 3", "2")
    assert (rows["t"]["linked"], rows["t"]["parent"]) == (None, None)
    m = spark.createDataFrame([(1, 5, {"calendar": 1}, None), (2, 6, None, None)],
                              "id int, n int, a map<string,bigint>, b map<string,bigint>")
    un = nested.unpivot_variants(m, ["id"], ["n"], ["a", "b"]).collect()
    assert [(r["id"], r["type"], r["n"], r["a"], r["b"]) for r in un] == [(1, "calendar", 5, 1, None)]


def test_relational_helpers(spark):
    cat = spark.createDataFrame([("t1", "a"), ("t1", "b"), ("t2", "a"), ("t2", "a")], "t string, c string")
    assert [r["t"] for r in relational.having_all(cat, ["t"], "c", ["a", "b"]).collect()] == ["t1"]


def test_versions(spark):
    log = spark.createDataFrame([(1, 1, 10, "a"), (1, 2, 11, "b"), (1, 2, 12, "c"), (2, 5, 1, "z")],
                                "id int, ts int, loaded int, s string")
    latest = {r["id"]: r["s"] for r in versions.latest_per_key(log, ["id"], ["ts", "loaded"]).collect()}
    assert latest == {1: "c", 2: "z"}


def test_validity_intervals_cross_month_buckets(spark):
    t = [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 20), dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 3)]
    v = spark.createDataFrame([(1, x) for x in t] + [(2, t[0])], "id int, ts timestamp")
    out = {(r["id"], r["ts"]): (r["valid_to"], r["is_current"])
           for r in versions.validity_intervals(v, "id", "ts").collect()}
    assert out[(1, t[0])] == (t[1], False) and out[(1, t[1])] == (t[2], False)
    assert out[(1, t[3])] == (None, True) and out[(2, t[0])] == (None, True)


def test_incremental_batch_edges(spark):
    src = spark.createDataFrame([(1, 5), (1, 6), (2, 6), (3, 7)], "id int, ts int")
    tgt = spark.createDataFrame([(1, 5), (1, 6)], "id int, ts int")
    batch, w = incremental_batch(src, tgt, ["id"], "ts")
    assert w == 6 and sorted(tuple(r) for r in batch.collect()) == [(2, 6), (3, 7)]
    empty = spark.createDataFrame([], "id int, ts int")
    full, w0 = incremental_batch(src, empty, ["id"], "ts")
    assert w0 is None and full.count() == 4
    again, _ = incremental_batch(tgt, tgt, ["id"], "ts")
    assert again.count() == 0


def test_changed_keys_bounds(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    log = spark.createDataFrame([(1, t0), (2, t1), (2, t1)], "id int, s timestamp")
    got = changed_keys(log, "id", "s", t0).collect()
    assert [(r["id"], r["next_watermark"]) for r in got] == [(2, t1)]
    assert changed_keys(log, "id", "s", t1).count() == 0
