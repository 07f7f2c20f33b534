"""Find licence texts by templates that say what may differ.

A licence template is the licence's wording with markup: ``[[...]]`` encloses words that may be
missing, ``{{name:n}}`` stands for up to n words of the licensor's own, such as a name. It is
compiled into an automaton over words. A text holds the licence where the automaton passes
from its first word to its last: every word that is neither optional nor replaceable must
stand there exactly. Plain mentions of a licence are found by their phrases and reported with
less confidence.

Words are lower-cased runs of ASCII letters, digits and non-ASCII characters. Null and empty
texts have no words and no label. Repeated rows are reported each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.words import alnum_words, table

#: Phrases that name a licence, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Wording of common licences and licence notices.
TEMPLATES = {
    "apache-2.0-notice": "Licensed under the Apache License, Version 2.0",
    "gpl-3.0-notice": """[[licensed]] under [[the terms of]] the GNU General Public License [[GPL]]
        [[as published by the Free Software Foundation]], [[either]] version 3""",
    "gpl-2.0-notice": """[[licensed]] under [[the terms of]] the GNU General Public License [[GPL]]
        [[as published by the Free Software Foundation]]; [[either]] version 2""",
    "gpl-3.0-only-notice": "under [[the terms [[and conditions]] of]] version 3 of the GNU General Public License",
    "gpl-2.0-only-notice": "under [[the terms [[and conditions]] of]] version 2 of the GNU General Public License",
    "cc-by-4.0-notice": "Licensed under [[a]] [[the]] [[Creative Commons]] [[Attribution]] CC BY 4.0",
    "cc-by-nc-4.0-notice": "Licensed under [[a]] [[the]] [[Creative Commons]] CC BY-NC 4.0",
    "mit-notice": "[[Released]] [[Licensed]] [[Distributed]] under the [[terms of the]] MIT License",
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice [[(including the next paragraph)]] shall be
        included in all copies or substantial portions of the Software.""",
    "isc-text": """Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies.""",
    "bsd-text": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: [[1]] Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. [[2]] Redistributions in binary form
        must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. [[ [[3]] Neither the name of
        {{holder:12}} nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission. ]]""",
}


@dataclass(frozen=True)
class Automaton:
    """``steps[state]`` maps a word to the next states, ``None`` standing for any word;
    ``skips[state]`` are the states reached without a word."""

    steps: list[dict[bytes | None, set[int]]]
    skips: list[set[int]]
    end: int

    def reach(self, states: set[int]) -> set[int]:
        """``states`` and what they reach without a word."""
        found, todo = set(states), list(states)
        while todo:
            new = self.skips[todo.pop()] - found
            found |= new
            todo += new
        return found

    def match(self, words: list[bytes], start: int) -> int | None:
        """Where the longest accepted passage from ``start`` ends, or None."""
        states, end = self.reach({0}), None
        for at in range(start, len(words) + 1):
            if self.end in states:
                end = at
            if at == len(words):
                break
            states = self.reach({t for s in states for key in (words[at], None) for t in self.steps[s].get(key, ())})
            if not states:
                break
        return end

    def first_words(self) -> set[bytes | None]:
        return {word for state in self.reach({0}) for word in self.steps[state]}


def compile_template(markup: str) -> Automaton:
    steps: list[dict[bytes | None, set[int]]] = [{}]
    skips: list[set[int]] = [set()]

    def state() -> int:
        steps.append({})
        skips.append(set())
        return len(steps) - 1

    at, opened = 0, []
    for token in re.findall(r"\[\[|\]\]|\{\{\w+:\d+\}\}|(?:(?!\[\[|\]\]|\{\{).)+", markup, re.S):
        if token == "[[":
            opened.append(at)
        elif token == "]]":
            skips[opened.pop()].add(at)
        elif token.startswith("{{"):
            own = [at]
            for _ in range(int(token[2:-2].rpartition(":")[2])):
                after = state()
                steps[own[-1]].setdefault(None, set()).add(after)
                own.append(after)
            at = state()
            for one in own:
                skips[one].add(at)
        else:
            for word in alnum_words(token):
                after = state()
                steps[at].setdefault(word, set()).add(after)
                at = after
    if opened:
        raise ValueError("a template leaves an optional part open")
    return Automaton(steps, skips, at)


class Scanner:
    """Finds phrases and templates in texts; compiled once for each task."""

    def __init__(self, templates: dict[str, str], phrases: dict[str, str]):
        self.automata = {name: compile_template(markup) for name, markup in templates.items()}
        self.phrases = {b" " + phrase.encode() + b" ": label for phrase, label in phrases.items()}

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, str]], list[tuple[int, int, str]]]:
        """Number of words, places ``(word, label)`` of phrases, and accepted passages
        ``(first word, end, template)``."""
        words = alnum_words(text)
        line = b" " + b" ".join(words) + b" "
        mentions = []
        for phrase, label in self.phrases.items():
            word, counted, at = 0, 0, line.find(phrase)
            while at >= 0:
                word, counted = word + line.count(b" ", counted, at), at
                mentions.append((word, label))
                at = line.find(phrase, at + 1)
        passages = []
        for name, automaton in self.automata.items():
            for first in automaton.first_words():
                if first is None or b" " + first + b" " in line:
                    passages += self._accepted(name, automaton, words, first)
        return len(words), sorted(mentions), sorted(set(passages))

    @staticmethod
    def _accepted(name, automaton, words, first):
        at = -1
        while True:
            try:
                at = at + 1 if first is None else words.index(first, at + 1)
            except ValueError:
                return
            if at >= len(words):
                return
            if (end := automaton.match(words, at)) is not None and end > at:
                yield at, end, name


def with_licenses(docs: DataFrame, text_col: str = "text", templates: dict[str, str] | None = None,
                  phrases: dict[str, str] | None = None) -> DataFrame:
    """Add a struct ``_licenses``: number of words, mentions, accepted passages."""
    templates, phrases = TEMPLATES if templates is None else templates, PHRASES if phrases is None else phrases
    kind = ("struct<n_words:bigint,mentions:array<struct<word:bigint,label:string>>,"
            "passages:array<struct<first:bigint,end:bigint,template:string>>>")
    mention = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
    passage = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("template", pa.string())]))

    @F.arrow_udf(kind)
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(templates, phrases)
        for batch in texts:
            rows = [scanner.scan(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays([
                pa.array([n for n, _, _ in rows], pa.int64()),
                pa.array([[{"word": w, "label": x} for w, x in m] for _, m, _ in rows], mention),
                pa.array([[{"first": a, "end": b, "template": x} for a, b, x in p] for _, _, p in rows], passage),
            ], ["n_words", "mentions", "passages"])

    return docs.withColumn("_licenses", found(F.col(text_col)))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document mentions or holds. The score is 1 for accepted
    wording, 0.5 for a mention alone and 0 for neither."""
    found = with_licenses(table(spark, base_dir, "documents").select("doc_id", "text"))
    mentions = F.transform("_licenses.mentions", lambda m: m["label"])
    places = F.transform("_licenses.mentions", lambda m: m["word"])
    templates = F.transform("_licenses.passages", lambda p: p["template"])

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "_licenses.n_words", F.size(mentions).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        listed(mentions).alias("base_labels"), listed(F.concat(mentions, templates)).alias("labels"),
        F.when(F.size(templates) > 0, 1.0).when(F.size(mentions) > 0, 0.5).otherwise(0.0).alias("score"))
