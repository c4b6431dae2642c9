"""Near-duplicate groups against all pairs of shingle sets."""

import os
import random

import numpy as np
import pytest

from transitlake.llm.components import components
from transitlake.llm.ngram_join import HELD_KEY, near_duplicate_documents, near_duplicate_groups, packed_keys


def expected(rows, words, percent):
    """(n_shingles, component_id, n_links) of each document, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        own = (text or "").encode().lower().split()
        sets[i] = {tuple(own[a : a + words]) for a in range(max(1, len(own) - words + 1))} if own else set()
    ids, group, links = sorted(sets), {i: i for i in sets}, dict.fromkeys(sets, 0)

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b])) > 0:
                common = len(sets[a] & sets[b])
                if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    links[a] += 1
                    links[b] += 1
                    low, high = sorted((root(a), root(b)))
                    group[high] = low
    return {i: (len(sets[i]), root(i), links[i]) for i in ids}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_documents_match_all_pairs(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(path, "documents.parquet")).select("doc_id", "text").collect()]
    assert found(near_duplicate_documents(spark, path)) == expected(rows, 3, 90)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 67), (2, 100)])
def test_perturbed_texts_match_all_pairs(spark, words, percent):
    """Made-up families of texts of 1 to 300 words with a few words changed, so that many pairs are near the limit."""
    rng, rows = random.Random(words), []
    for size in [*range(1, 30), 45, 80, 300]:
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for _ in range(12):
            own = list(base)
            for _ in range(rng.randint(0, 1 + size // 15)):
                own[rng.randrange(len(own))] = f"N{rng.randrange(9)}"
            rows.append(" ".join(own))
    rows = [(i * 3, t) for i, t in enumerate(rng.sample(rows, len(rows)))] + [(5000, None), (5003, " \t"), (5006, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    assert found(near_duplicate_groups(docs, words, percent)) == expected(rows, words, percent)


def test_sketch_keys_travel_packed(spark):
    """Made-up texts of 400 words each: their thousands of keys take one row for each bin."""
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, " ".join(f"w{rng.randrange(5000)}" for _ in range(400))) for i in range(50)], "doc_id long, text string").coalesce(1)
    rows = packed_keys(docs, 5, 80, bins=7).collect()
    assert sorted(r.bin for r in rows) == list(range(7))
    held = np.concatenate([np.frombuffer(r.held, HELD_KEY) for r in rows])
    assert len(held) > 2000
    assert set(held["a"]) == set(range(50))


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("transitlake.llm.ngram_join.BLOCK_DOCUMENTS", 20)
    rng = random.Random(1)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(150):
        own = list(base)
        own[rng.randrange(60)] = f"n{i % 40}"
        rows.append((i, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert found(near_duplicate_groups(docs, 3, 90)) == expected(rows, 3, 90)


def test_nulls_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "x y z"), (2, "x y z"), (3, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicate_groups(docs).collect())
    assert got == [(0, 0), (1, 1), (1, 1), (2, 1), (3, 3)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_long_paths_and_stars(spark):
    ids = np.random.default_rng(0).permutation(400).tolist()
    edges = [(ids[i], ids[i + 1]) for i in range(299)] + [(ids[300], i) for i in ids[301:]] + [(ids[0], ids[0]), (None, 1)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: min(ids[:300]) for i in ids[:300]} | {i: min(ids[300:]) for i in ids[300:]}
    assert got == want
