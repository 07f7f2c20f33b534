"""Quality rules, near duplicates, decontamination and mixing on small rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from wharf.llm import decontaminate, mixing, quality_rules, simhash

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, hits bigint, kept string, rank int"


def documents(spark, texts, sources=None):
    """Documents with extra columns whose names the operators might use themselves."""
    rows = [(i, t, "en", (sources or {}).get(i, "s"), len(t or ""), 7, "x", None) for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


ODD = [(100, None), (101, ""), (102, " \n\t"), (103, "x"), (None, "no id"), (104, "é ü " * 40000)]


def test_measures_match_their_definitions():
    rng = random.Random(1)
    for n in (0, 1, 3, 4, 60, 400):
        text = "".join(rng.choice(["a", "b#", "ü", "|", "cc"]) + rng.choice([" ", "\n", "\t ", "\n\n"]) for _ in range(n))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert quality_rules.measure(text) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_poor_hosts_lose_their_doubtful_documents_only(spark):
    junk = " ".join(f"{w}#" for w in prose(0, 80).split())
    texts = [(i, prose(i, 80)) for i in range(40)] + [(i, junk + f" {i}") for i in range(40, 80)] + ODD
    sources = {i: "bad" for i in range(40, 79)} | {0: "bad", 79: "good", None: None}
    sources |= {i: "good" for i in range(1, 40)}
    kept = quality_rules.drop_poor_documents(documents(spark, texts, sources))
    assert kept.columns == documents(spark, []).columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids == set(range(40)) | {79}, "one failed rule is forgiven on a good host, none on a bad one"
    assert quality_rules.drop_poor_documents(documents(spark, [])).count() == 0


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_match_brute_force(spark):
    texts = [(i, prose(i % 7, 60 + 30 * (i % 3)) + f" Tail{i % 5}") for i in range(60)] + ODD
    got = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {i: brute_fingerprint(t) for i, t in texts}
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            near = [component[b] for b in prints if bin(prints[a] ^ prints[b]).count("1") <= 3 and component[b] is not None]
            component[a] = min(near, default=None)
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == component


def test_bit_planes_find_every_link():
    rng = np.random.default_rng(3)
    values = np.unique([int(c) ^ sum(1 << int(b) for b in rng.integers(0, 64, 2)) for c in rng.integers(0, 2**62, 40)
                        for _ in range(6)]).astype(np.uint64)
    members, firsts = simhash.near_links(values, 3)
    root = {i: i for i in range(len(values))} | dict(zip(members.tolist(), firsts.tolist()))
    for i, a in enumerate(values.tolist()):
        for j, b in enumerate(values.tolist()[:i]):
            if bin(a ^ b).count("1") <= 3:
                assert root[i] == root[j]


def test_a_hot_slice_is_split_without_losing_links(spark, monkeypatch):
    texts = [(i, prose(1, 300) + f" end{i}") for i in range(60)]
    whole = {tuple(r) for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    monkeypatch.setattr(simhash, "PART_SIZE", 5)
    assert {tuple(r) for r in simhash.near_duplicates(documents(spark, texts)).collect()} == whole


def test_one_of_each_group_stays(spark):
    same = prose(5, 100)
    texts = [(3, same), (2, same), (2, same), (9, prose(6, 100)), (None, same), (None, prose(7, 90)), (None, prose(7, 90))]
    kept = simhash.keep_first_of_each(documents(spark, texts))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(2, same), (9, prose(6, 100)), (0, prose(7, 90))])
    assert simhash.keep_first_of_each(documents(spark, [])).count() == 0


def test_only_ids_of_dropped_documents_are_looked_up(spark, monkeypatch):
    written = {}

    def stored(df, name="stored"):
        written[name] = df.localCheckpoint()
        return written[name]

    monkeypatch.setattr(simhash, "stored", stored)
    same = prose(5, 100)
    texts = [(i, prose(i + 10, 100)) for i in range(20)] + [(30, same), (31, same)]
    kept = simhash.keep_first_of_each(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [*range(20), 30]
    assert [r["_key"] for r in written["others"].collect()] == [31]


@pytest.mark.parametrize("block", [500_000, 3])
def test_contamination_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_ROWS", block)
    items = [(1, prose(1, 30)), (2, "Short ITEM é"), (3, None), (4, "--"), (10, prose(1, 20)), (None, prose(2, 14))]
    inside = prose(1, 30).split()
    texts = [(1, prose(50, 40) + " " + " ".join(inside[4:17]).upper() + " " + prose(51, 40)), (2, " ".join(inside[:12])),
             (3, "a short-item. é b" + " z" * 70), (4, prose(1, 30) * 2), (5, prose(2, 14)), *ODD]
    docs = documents(spark, texts)
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return word.findall("".join(c.lower() if c.isascii() else c for c in text or ""))

    expected = {}
    for i, text in texts:
        w, hit, named = words(text), set(), set()
        for item, own in items:
            v = words(own)
            n = min(13, len(v))
            wanted = {tuple(v[k:k + n]) for k in range(len(v) - n + 1)} if n else set()
            for k in range(len(w) - n + 1) if n else ():
                if tuple(w[k:k + n]) in wanted:
                    hit |= set(range(k, k + n))
                    named |= {item} - {None}
        expected[i] = (len(w), len(hit), sorted(named), len(hit) > 0 and 20 * len(hit) >= len(w))
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"]), r.contaminated)
           for r in decontaminate.contamination(docs, bench).collect()}
    assert got == expected
    kept = {r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()}
    assert kept == {i for i, e in expected.items() if not e[3]}
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == len(texts)


def test_windows_of_many_items_make_no_larger_grams(spark):
    prompt = " ".join(f"word{i}" for i in range(13))
    bench = spark.createDataFrame([(i, prompt) for i in range(500)], "item_id bigint, text string")
    grams = decontaminate.item_grams(decontaminate.item_windows(bench))
    assert max(len(str(r)) for r in grams.collect()) < 500
    docs = spark.createDataFrame([(1, prompt)], "doc_id bigint, text string")
    assert sorted(decontaminate.contamination(docs, bench).first()["items"]) == list(range(500))


def test_mixture_follows_the_weights(spark):
    docs = documents(spark, [(i, None if i % 9 else "t") for i in range(6000)], {i: "big" if i < 4000 else "small" for i in range(6000)} )
    weights = {"big": 1.0, "small": 3.0, "absent": 0.0}
    mixed = mixing.mix(docs, weights, epochs=2.0)
    rows = mixed.collect()
    count = Counter(r.source for r in rows)
    assert abs(count["big"] - 3000) < 250 and abs(count["small"] - 9000) < 450
    copies = Counter(r.doc_id for r in rows if r.source == "small")
    none = sum(copies[i] == 0 for i in range(4000, 6000)) / 2000
    assert abs(none - np.exp(-4.5)) < 0.01, "counts follow a Poisson distribution"
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix(docs, weights, epochs=2.0).collect()), key=str)
    assert np.corrcoef([r.doc_id for r in rows], range(len(rows)))[0, 1] < 0.1, "the order is random"


def test_mixture_of_odd_rows(spark):
    docs = documents(spark, ODD, {100: None, 101: None})
    assert set(mixing.mix(docs, epochs=50.0).columns) == set(docs.columns) | {"_copy"}
    assert {r.doc_id for r in mixing.mix(docs, epochs=50.0).collect()} == {i for i, _ in ODD}
    assert mixing.mix(documents(spark, [])).count() == 0
