"""Page text, archives, token files, secrets, licences and toxicity on small rows."""

import os

import numpy as np
import pytest

from wharf.llm import html_text, licenses, secrets, token_coder, token_files, toxicity, warc

PAGES = "page_id bigint, url string, html string, text string, templates string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], PAGES)


def test_page_text_drops_templates_and_keeps_articles(spark):
    def page(i):
        return (f"<body><div class=x><p>Welcome to our site</p></div><div><p>Story  {i} &amp;\n more<br>text"
                f"<p>Second {i}</div><footer>c {i}</footer><script>var a='<p>';</script></body>")

    rows = [(i, f"https://Site.example/{i}", page(i)) for i in range(8)]
    rows += [(20 + i, "https://site.example/copy", "<nav>m</nav><article><h1>T</h1><p>Same text.</p>"
              "<div class='comments'>no</div></article>") for i in range(8)]
    rows += [(40, None, None), (41, "no url", ""), (42, "http://a.b", "<p>cut &amp"), (None, "http://a.b", "plain"),
             (43, "http://a.b", "<div>" * 3000 + "deep")]
    got = {r.page_id: r.main_text for r in html_text.with_main_text(pages(spark, rows)).collect()}
    assert [got[i] for i in range(8)] == [f"Story {i} & more text\nSecond {i}" for i in range(8)]
    assert got[20] == "T\nSame text."
    assert (got[40], got[41], got[42], got[None], got[43]) == ("", "", "cut &", "plain", "deep")
    assert html_text.with_main_text(pages(spark, [])).count() == 0


def test_copied_pages_keep_their_text(spark):
    frame = "<div class=x><p>Welcome to our site</p></div>"
    rows = [(i, "http://a.example/", f"{frame}<article><div class=entry><p>Same article.</p></div></article>") for i in range(8)]
    rows += [(10 + i, "http://b.example/", f"{frame}<div class=entry><p>Same page.</p></div>") for i in range(8)]
    rows += [(20 + i, "http://b.example/", f"{frame}<div class=entry><p>Page {i}</p></div>") for i in range(6)]
    got = {r.page_id: r.main_text for r in html_text.with_main_text(pages(spark, rows)).collect()}
    assert {got[i] for i in range(8)} == {"Same article."}
    assert {got[10 + i] for i in range(8)} == {"Same page."}
    assert [got[20 + i] for i in range(6)] == [f"Page {i}" for i in range(6)]


def test_only_template_subtrees_are_collected(spark):
    rows = [(i, "http://a.example/", f"<div>Frame</div><div>Shared by few {i // 5}</div><p>{i}</p>") for i in range(20)]
    docs = pages(spark, rows)
    assert html_text.template_subtrees(docs, html_text.host_of(docs["url"])).where("NOT frame").count() == 1


def test_frames_are_counted_on_pages_with_articles_too(spark):
    frame = "<div class=x><p>Welcome to our site</p></div>"
    rows = [(i, "http://a.example/", f"{frame}<article><p>Article {i}</p></article>") for i in range(20)]
    rows += [(20 + i, "http://a.example/", f"{frame}<div>List {i}</div>") for i in range(2)]
    got = {r.page_id: r.main_text for r in html_text.with_main_text(pages(spark, rows)).collect()}
    assert got == {i: f"Article {i}" if i < 20 else f"List {i - 20}" for i in range(22)}


@pytest.mark.parametrize("html, text", [
    ("<div class='content has-sidebar'><article><p>Text</p></article><div class=sidebar>no</div></div>", "Text"),
    ("<article class='post no-comments'><p>Text</p></article>", "Text"),
    ("<div class='content no-sidebar'><p>Text</p></div><div class='site-footer'>no</div><div id=ad-1>no</div>", "Text"),
    ("<div class=widget><ul><li><article>Text</article><li><article>More</article></ul></div><p>(c)</p>", "Text\nMore"),
    ("<main><article class='post sponsored'>Text</article></main>", "Text"),
    ("<p>Text</p><div class=comments><article>A longer reply</article></div>", "Text"),
    ("<article>Long text</article><div class=sidebar><article>Teaser</article></div>", "Long text"),
])
def test_names_never_hide_the_article(html, text):
    assert html_text.main_text(html_text.parse(html)) == text


def test_archives_give_back_what_was_written(spark, tmp_path):
    same = "<p>" + "long page é " * 500
    rows = [(5, "http://a/b c\r\nX: y", same), (3, None, same), (9, "u", None), (8, "u", ""), (1, "u", "x"), (None, "u", same)]
    warc.write_archives(pages(spark, rows), str(tmp_path / "a"))
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        5: ("revisit", 3), 3: ("response", None), 9: ("revisit", 8), 8: ("response", None), 1: ("response", None),
        None: ("response", None)}
    assert got[3].payload.decode() == same and got[5].payload_bytes == len(same.encode())
    warc.write_archives(pages(spark, []), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 999, 1000, 1001, 5300])
def test_coder_round_trip(n):
    rng = np.random.default_rng(n)
    for high in (1, 3, 60000):
        ids = rng.integers(0, high, n)
        alphabet, parts, blocks = token_coder.encode(ids, 1000)
        assert (token_coder.decode(alphabet, parts, blocks) == ids).all()
    if n > 1000:
        blocks[0] = blocks[0][:40] + b"\0\1" + blocks[0][42:]
        with pytest.raises(ValueError):
            token_coder.decode(alphabet, parts, blocks)


def test_token_files_hold_every_document_in_order(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 50)
    texts = [(3, "Hello wörld,  it's\n\tfine"), (1, None), (2, ""), (7, "word " * 200), (7, "again"), (5, " a　b İ")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    source = token_files.word_tokenizer()
    token_files.write_token_files(docs, str(tmp_path / "t"), source)
    got = token_files.with_global_start(token_files.read_token_files(spark, str(tmp_path / "t"), True)).orderBy("start").collect()
    encode = Tokenizer.from_str(source).encode
    assert [r.doc_id for r in got] == [1, 2, 3, 5, 7, 7]
    assert sorted(r.ids for r in got) == sorted(encode(t or "", add_special_tokens=False).ids + [2] for _, t in texts)
    assert [r.start for r in got] == np.cumsum([0] + [len(r.ids) for r in got])[:-1].tolist()
    assert token_files.tokenize_to_files(docs.limit(0), source).count() == 0


def test_owner_specific_secrets_are_live(spark):
    # All credentials here are made up for the test.
    example, own = "ghp_" + "a1B2" * 9, "ghp_" + "z9Y8" * 9
    texts = [(i, f"é copy {example}", f"s{i}") for i in range(5)]
    texts += [(10, f'é {own} token = "{"0f" * 20}" password=abc token:secret1', "s1"), (11, None, None), (12, "", "s"),
              (13, "AKIA" + "X7" * 8 + " AKIA12", "s2")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, source string")
    got = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.spans or []]
           for r in secrets.classify(docs, docs["source"], docs["source"]).collect()}
    assert got[0] == [("service", 7, 47, False)]
    text = texts[5][1]
    at = text.index("token")
    assert got[10] == [("service", 2, 42, True), ("assign", at, at + 49, True), ("hex", at + 9, at + 49, True),
                       ("assign", text.index("token:"), len(text), True)]
    assert got[11] == got[12] == [] and got[13] == [("access", 0, 20, True)]


def test_copied_secrets_stay_listed(spark, tmp_path):
    # All credentials here are made up for the test.
    copied, example, spread = ("ghp_" + part * 9 for part in ("q5R6", "a1B2", "m3N4"))
    rows = [(i, copied, f"s{i}", "en") for i in range(2)] + [(10 + i, example, f"s{i}", "en") for i in range(6)]
    rows += [(20 + i, spread, f"s{i % 2}", f"l{i}") for i in range(12)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.spans, r.live_spans) for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    assert got == {i: ("service:0:40", "service:0:40" if i < 10 else "") for i, *_ in rows}


def test_templates_accept_only_their_wording():
    scanner = licenses.Scanner({"t": "Use by {{who:3}} is [[not]] allowed here"}, {"mit license": "mit"})
    accepted = ["use by is allowed here", "x Use by A. B c is NOT allowed, here y"]
    refused = ["use by a b c d is allowed here", "use by a is never allowed here", "use by a is allowed", "", None]
    assert [bool(scanner.scan(t)[2]) for t in accepted + refused] == [True, True] + [False] * 5
    assert scanner.scan("The MIT-License, mit license")[1] == [(1, "mit"), (3, "mit")]
    for name, markup in licenses.TEMPLATES.items():
        plain = markup.replace("[[", " ").replace("]]", " ").replace("{{holder:12}}", "the ACME company")
        assert name in {p[2] for p in licenses.Scanner(licenses.TEMPLATES, {}).scan(f"start {plain} end")[2]}


@pytest.mark.parametrize("notice, name", [
    ("under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 "
     "of the License, or (at your option) any later version.", "gpl-3.0-notice"),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 "
     "of the License", "gpl-2.0-notice"),
    ("under the terms of the GNU General Public License version 2 as published by", "gpl-2.0-notice"),
    ("under the terms of version 2 of the GNU General Public License", "gpl-2.0-only-notice"),
    ("Licensed under the GNU General Public License, version 3", "gpl-3.0-notice"),
])
def test_standard_gpl_notices_are_accepted(notice, name):
    scanner = licenses.Scanner(licenses.TEMPLATES, {})
    assert {p[2] for p in scanner.scan(f"You can redistribute it and/or modify it {notice}")[2]} == {name}


def test_toxic_documents_are_found_in_the_held_out_fold(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = [r for r in rows if r.toxic == 1], [r for r in rows if r.toxic == 0]
    assert sum(r.predicted for r in toxic) >= 0.75 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.02 * len(clean)


def test_without_toxic_examples_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words")], "doc_id bigint, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert all(r.score < 0.5 for r in toxicity.with_score(docs, model).collect())
