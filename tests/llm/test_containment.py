"""Benchmark items and licence notices in documents, against comparing every item with every text."""

import os
import random
import re

import pytest

from transitlake.llm.containment import bands_needed, find_contained
from transitlake.llm.decontamination import contaminated_documents, without_benchmark_items
from transitlake.llm.licences import NOTICES, find_licences, licensed_documents


def runs(text, length=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def expected(docs, items, least=0.8):
    """Pairs whose containment reaches the limit in some run of words at most twice as long as the item."""
    found, sets = set(), {i: (set(runs(t)), len(runs(t))) for i, t in items}
    short = {i: (n, runs(t, n)) for i, t in items for n in range(1, 5) if len(runs(t, n)) == 1}
    for doc, text in docs:
        own = runs(text)
        found |= {(doc, i) for i, (n, run) in short.items() if run[0] in runs(text, n)}
        for item, (wanted, length) in sets.items():
            hits = [k for k, s in enumerate(own) if s in wanted]
            if any(len(set(own[k : k + length]) & wanted) >= least * len(wanted) > 0 for k in hits):
                found.add((doc, item))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_contaminated_documents(spark, folder, request):
    path = request.getfixturevalue(folder)
    read = lambda t: [tuple(r)[:2] for r in spark.read.parquet(os.path.join(path, f"{t}.parquet")).collect()]
    got = {(r.doc_id, r.item_id) for r in contaminated_documents(spark, path).collect()}
    assert got == expected(read("documents"), read("benchmark"))
    assert got


def test_changed_passages_of_many_sizes(spark):
    """Made-up items of 1 to 300 words in long texts, some with words left out or changed."""
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([1, 4, 5, 6, 9, 14, 30, 70, 300])] + [(20, None), (21, "?!")]
    docs = []
    for i in range(120):
        own = (rng.choice(items)[1] or "").split()
        for _ in range(rng.randint(0, 1 + len(own) // 30)):
            if own:
                own[rng.randrange(len(own))] = "changed"
        docs.append((i, ", ".join([word() for _ in range(rng.randint(0, 400))] + own + [word() for _ in range(rng.randint(0, 400))]).upper()))
    docs += [(500 + i, t) for i, t in items] + [(None, items[6][1])]
    frame, wanted = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_contained(frame, wanted).collect()}
    assert got == expected(docs, items)
    kept = {r.doc_id for r in without_benchmark_items(frame, wanted).collect()}
    assert kept == {d for d, _ in docs} - {d for d, _ in got}


def test_item_with_a_refrain(spark):
    """A made-up song of 140 words, most of them a repeated sentence, copied to many places of longer texts."""

    def words(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    song = " ".join([words("first", 20), *[words("refrain", 20)] * 5, words("last", 20)])
    docs = [(n, f"{words('before', n)} {song} {words('after', 300)}") for n in range(0, 260, 20)]
    items = [(1, song)]
    found = find_contained(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected(docs, items) == {(n, 1) for n, _ in docs}
    assert {r.containment for r in found} == {1.0}


def test_columns_stay_and_empty_tables(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text, "a"), (2, "x " + text, "b"), (3, "other", "c")], "doc_id long, text string, version string")
    items = spark.createDataFrame([(9, text)], "item_id long, text string")
    assert [tuple(r) for r in without_benchmark_items(docs, items).collect()] == [(3, "other", "c")]
    assert without_benchmark_items(docs, items.limit(0)).count() == 3
    assert without_benchmark_items(docs.limit(0), items).count() == 0
    assert bands_needed(0.8, 1e-6) == 9


def test_licences_by_their_lines(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    lines = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "MIT": "Released under the MIT License.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    }
    want = {(i, name) for i, t in texts.items() for name, line in lines.items() if line in t}
    assert {(r.doc_id, r.licence) for r in licensed_documents(spark, sf001).collect()} == want
    docs = spark.createDataFrame([(1, "licensed\nunder cc-by 4.0 x"), (2, None)], "doc_id long, text string")
    assert [(r.doc_id, r.licence) for r in find_licences(docs).collect()] == [(1, "CC-BY-4.0")]


HEADER = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version. */
int main() {{ return 0; }}"""
LICENCE_TEXTS = [
    (HEADER.format("", "2"), {"GPL-2.0"}),
    (HEADER.format("", "3"), {"GPL-3.0"}),
    (HEADER.format("Library ", "2"), {"LGPL-2.0"}),
    (HEADER.format("Lesser ", "2.1"), {"LGPL-2.1"}),
    (HEADER.format("Lesser ", "3"), {"LGPL-3.0"}),
    (HEADER.format("Affero ", "3"), {"AGPL-3.0"}),
    ("# under the terms of the GNU General Public License version 2 as\n# published by the Free Software Foundation.", {"GPL-2.0"}),
    ("GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nCopyright (C) 1989, 1991", {"GPL-2.0"}),
    ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nCopyright (C) 2007", {"GPL-3.0"}),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nCopyright (C) 2007", {"LGPL-3.0"}),
    ("GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007\n\nCopyright (C) 2007", {"AGPL-3.0"}),
    ("Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/", {"Apache-2.0"}),
    ("Creative Commons Attribution-ShareAlike 4.0 International Public\nLicense", {"CC-BY-SA-4.0"}),
    ("// SPDX-License-Identifier: MIT\nint x;", {"MIT"}),
    ("<!--SPDX-License-Identifier: gpl-3.0-or-later-->", {"GPL-3.0"}),
    ("/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR BSD-3-Clause */", {"GPL-2.0", "BSD-3-Clause"}),
    ("# SPDX-License-Identifier: NOASSERTION", set()),
    ("The GNU General Public License is one of many licences.", set()),
]


def test_source_headers_licence_texts_and_identifiers(spark):
    docs = spark.createDataFrame([(i, "some code first\n" + text) for i, (text, _) in enumerate(LICENCE_TEXTS)], "doc_id long, text string")
    rows = find_licences(docs).collect()
    got = {i: {r.licence for r in rows if r.doc_id == i} for i in range(len(LICENCE_TEXTS))}
    assert got == {i: names for i, (_, names) in enumerate(LICENCE_TEXTS)}
    assert len(rows) == sum(len(names) for names in got.values())
    assert [r.first_word for r in rows if r.licence == "MIT"] == [3]


def test_every_notice_is_found_as_its_own_licence(spark):
    docs = spark.createDataFrame([(i, f"words before it {text} and words after it") for i, (_, text) in enumerate(NOTICES)], "doc_id long, text string")
    got = sorted((r.doc_id, r.licence) for r in find_licences(docs).collect())
    assert got == [(i, licence) for i, (licence, _) in enumerate(NOTICES)]
