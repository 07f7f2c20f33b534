"""Texts of about a megabyte in the shapes that cost most, and documents that ids can't tell apart."""

import hashlib
import time

import pytest
from pyspark.sql import functions as F

from wharf.llm import decontaminate, html_text, licenses, secrets


@pytest.mark.parametrize("html, text", [
    ("<font>" * 170_000 + "x", "x"), ("<b>x</i>" * 120_000, "x" * 120_000), ("<b><article>y" + "<i></b>" * 140_000, "y")])
def test_unclosed_and_stray_tags_cost_no_search(html, text):
    began = time.process_time()
    assert html_text.main_text(html_text.parse(html)) == text
    assert time.process_time() - began < 30


def test_adverts_in_an_article_header_go():
    page = "<article><header><h1>Title</h1></header><header class=ad>Buy</header><p>Text</p></article>"
    assert html_text.main_text(html_text.parse(page)) == "Title\nText"


def test_many_mentions_are_counted_onward():
    n_words, mentions, _ = licenses.Scanner({}, {"mit license": "mit"}).scan("The MIT license. " * 60_000)
    assert n_words == 180_000 and mentions == [(3 * i + 1, "mit") for i in range(60_000)]


def test_many_secrets_keep_their_places(spark):
    # Made-up hashes, with a two-byte character before each.
    values = [hashlib.md5(b"%d" % i).hexdigest() for i in range(5000)]
    docs = spark.createDataFrame([(1, "".join(f"é{v} " for v in values)), (2, "no secret"), (3, None)], "doc_id bigint, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end, s.value) for s in r["_found"]] for r in secrets.scan(docs).collect()}
    assert found == {1: [("hex", 34 * i + 1, 34 * i + 33, v) for i, v in enumerate(values)], 2: [], 3: []}


def test_documents_without_an_id_are_judged_by_their_text(spark):
    item = " ".join(f"w{i}" for i in range(15))
    bench = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    texts = [(None, item), (None, "clean"), (7, item), (7, "clean too"), (None, None)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts], "doc_id bigint, text string, n_hit int, `a.b` int")
    got = [(r.doc_id, r.n_words, r.contaminated) for r in decontaminate.contamination(docs, bench).collect()]
    assert sorted(got, key=str) == sorted([(None, 15, True), (None, 1, False), (7, 15, True), (7, 2, False), (None, 0, False)], key=str)
    kept = decontaminate.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.where("text IS NOT NULL").collect() if r.doc_id) == [(7, "clean too")]
    assert kept.where(F.col("doc_id").isNull()).count() == 2
