"""Removal of repeated word spans against a direct count of windows."""

import hashlib
import os
import random
from itertools import pairwise

import pytest

from transitlake.llm import repeated_spans as rs
from transitlake.llm.repeated_spans import documents_without_repeats, repeated_spans, without_repeats


def expected(rows, window=20):
    """The kept words of each document, by a table of every window's first start."""
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at : at + window]), (i, at))
    kept = {}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - window + 1):
            if first[tuple(own[at : at + window])] != (i, at):
                gone.update(range(at, at + window))
        kept[i] = [w for at, w in enumerate(own) if at not in gone]
    return kept


def made_up_texts(n=60):
    """Invented texts with shared passages, copies, one-word texts, odd white space and runs of one word."""
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "bé", "c c", "d", "Ee", "f\x1cf"]) * rng.randint(1, 3)
    passages = [[word() for _ in range(rng.choice([19, 20, 21, 45]))] for _ in range(5)]
    texts = []
    for _ in range(n):
        own = []
        for _ in range(rng.randint(0, 5)):
            own += [word() for _ in range(rng.randint(0, 30))] + rng.choice(passages)[rng.randint(0, 2) :]
        texts.append(rng.choice([" ", "\n", "\t \r"]).join(own))
    texts += ["x " * 50, texts[3], texts[3], "", None, " \n", "one"]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i * 7 - 90, texts[at]) for i, at in enumerate(order)]


def test_made_up_texts_match_direct_count(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    want = expected(rows)
    assert {i: (r.text or "").encode().split() for i, r in got.items()} == want
    assert all(r.text == dict(rows)[i] for i, r in got.items() if not r.n_removed)
    assert all(r.n_words - r.n_removed == len(want[i]) for i, r in got.items())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_documents_match_direct_count(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(path, "documents.parquet")).select("doc_id", "text").collect()]
    want = {i: hashlib.sha256(b" ".join(w)).hexdigest() for i, w in expected(rows).items()}
    assert {r.doc_id: r.kept_sha256 for r in documents_without_repeats(spark, path).collect()} == want


def test_spans_name_an_earlier_source(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, "x " + text), (2, text + " y"), (3, "z z " + text)], "doc_id long, text string")
    spans = sorted(tuple(r) for r in repeated_spans(docs).drop("version").collect())
    merged = {}
    for doc, start, length, source_doc, source_start in spans:
        assert source_start - start == {(2, 1): 1, (3, 1): -1, (3, 2): -2}[doc, source_doc]
        merged.setdefault(doc, []).append((start, length))
    assert [sum(n for _, n in merged[d]) for d in (2, 3)] == [21, 21]
    assert all(a + n == b for parts in merged.values() for (a, n), (b, _) in pairwise(parts))


def test_equal_rows_nulls_and_extra_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text, 1), (5, text, 2), (5, text, 3), (None, None, 4)], "doc_id long, text string, anchor int")
    got = sorted((r.anchor, r.doc_id, r.n_words, r.n_removed) for r in without_repeats(docs).collect())
    # The text without an id comes first; both rows of document 5 repeat it.
    assert got == [(1, None, 30, 0), (2, 5, 30, 30), (3, 5, 30, 30), (4, None, 0, 0)]
    assert without_repeats(docs.limit(0)).count() == 0


def test_windows_with_partly_equal_hashes_stay(spark):
    """Made-up notices that differ in their last word only; the lower halves of their hashes are the same."""
    notice = "all rights reserved by the publisher this notice belongs to the printed edition of the yearbook with the number "
    docs = spark.createDataFrame([(1, notice + "n224794"), (2, notice + "n181172")], "doc_id long, text string")
    assert [r.n_removed for r in without_repeats(docs).collect()] == [0, 0]


def test_spans_are_compared_word_by_word(spark, monkeypatch):
    """A span that was matched wrongly, by made-up equal hashes, removes nothing; a true one beside it does."""
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text), (2, text + " end"), (3, text.replace("w7", "other"))], "doc_id long, text string")
    version = {r.doc: r.version for r in rs._keyed(docs).collect()}
    spans = spark.createDataFrame([(d, version[d], 0, 1, 1, version[1], 0) for d in (2, 3)], rs.SPANS)
    monkeypatch.setattr(rs, "_matched_spans", lambda keyed, window: spans)
    assert {r.doc_id: r.text for r in without_repeats(docs).collect()} == {1: text, 2: "end", 3: text.replace("w7", "other")}
    assert [r.doc for r in repeated_spans(docs).collect()] == [2]
