"""Quality rules: measures against plain counting, exact binomial tests, and held-out accuracy."""

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from transitlake.llm.quality_rules import binomial_at_most, judged_corpus, judged_documents

WORD = re.compile("[^\x20\x09-\x0d]+")
# Made-up texts with odd white space, repeated lines and windows, signs and accents.
TEXTS = [
    None, "", " \n ", "one", "a b a b a b", "x y z\nx y z\n \n\nx y z", "é#à $5 <b>\x1c a b", "a b c d a b c", "w " * 70, "tab\tone\x0btwo\r\n",
    " ".join(f"w{i}" for i in range(60)),
]


def plain_measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(again)


def check(rows, texts):
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[5] > 50 * want[0])
        assert not (r.kept and r.base_failed)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_measures_equal_plain_counting(spark, folder, request):
    path = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(path, "documents.parquet")).collect()}
    check(judged_corpus(spark, path).collect(), texts)


def test_odd_rows_without_labels(spark, monkeypatch):
    monkeypatch.setattr("transitlake.llm.words.SLICE_BYTES", 10)
    docs = spark.createDataFrame([(i, t, None, 1, 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, n_words int, kept int")
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = judged_documents(docs, none).collect()
    check(rows, dict(enumerate(TEXTS)))
    assert [r.doc_id for r in rows if r.kept] == [10]
    assert judged_documents(docs.limit(0), none).count() == 0
    # Rows with the same or no id, and labels that contradict each other, are no error.
    twice = docs.union(docs.withColumn("doc_id", docs.doc_id * 0)).union(docs.selectExpr("NULL", "text", "lang", "n_words", "kept"))
    labels = spark.createDataFrame([(0, 1), (0, 0), (None, 1), (10, None), (10, 1)], "doc_id long, quality int")
    assert judged_documents(twice, labels).count() == 3 * len(TEXTS)


def test_binomial_probability_is_exact():
    for n, p in ((1, 0.5), (20, 0.1), (300, 0.02), (1000, 0.3)):
        for k in (0, 1, n // 10, n // 2, n - 1, n):
            exact = math.fsum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
            assert binomial_at_most(k, n, p) == pytest.approx(exact, rel=1e-9)


def test_cutoffs_hold_the_limit_and_find_junk(spark):
    """Made-up texts: 'a' has enough good ones to set cutoffs, 'b' has not, so nothing more than the base rules may reject there."""
    plain = lambda i: " ".join(f"w{i}x{j}" + "#" * (j < i % 12) for j in range(100))
    junk = lambda i: " ".join(f"w{i}x{j}###" for j in range(100))
    rows = [(i, plain(i), "a") for i in range(2400)] + [(9000 + i, plain(i), "b") for i in range(100)]
    bad = [(20_000 + i, junk(i), "a") for i in range(100)] + [(30_000 + i, junk(i), "b") for i in range(100)]
    docs = spark.createDataFrame(rows + bad, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i, _, _ in rows if i % 12 != 11 or i % 7], "doc_id long, quality int")
    kept = {r.doc_id for r in judged_documents(docs, labels, max_false=0.03).where("kept").collect()}
    assert sum(i in kept for i in range(2400)) >= 0.97 * 2400
    assert not any(20_000 + i in kept for i in range(100))
    assert all(i in kept for i, _, lang in rows + bad if lang == "b")


def test_held_out_accuracy(spark, sf001):
    """Cutoffs learned without every fifth label reject most bad texts and few good ones; only English has enough labels here."""
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    judged = judged_documents(docs, labels.where("doc_id % 5 > 0")).where("NOT base_failed").join(docs.where("lang = 'en'").select("doc_id"), "doc_id").join(labels.where("doc_id % 5 = 0"), "doc_id")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.95 and share[0] < 0.2
