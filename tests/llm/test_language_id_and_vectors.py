"""Held-out accuracy of language identification, and recall of the vector search against all pairs."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlake.llm import nearest_vectors as nv
from transitlake.llm.language_id import corpus_languages, document_evidence, fit_model, identify_languages, page_evidence


def test_held_out_documents_by_their_text_alone(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = fit_model(docs.where("doc_id % 2 = 0"), 300)
    hidden = document_evidence(docs.where("doc_id % 2 = 1")).withColumns({"truth": F.col("declared"), "declared": F.lit(None).cast("string")})
    rows = identify_languages(hidden, model).collect()
    assert len(rows) == docs.where("doc_id % 2 = 1").count()
    assert np.mean([r.language == r.truth for r in rows]) > 0.97


def test_every_document_and_page_has_a_row(spark, sf0001):
    rows = corpus_languages(spark, sf0001).collect()
    count = lambda t: spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).count()
    assert len({r.doc_id for r in rows} - {None}) == count("documents")
    assert len({r.page_id for r in rows} - {None}) == count("pages")
    assert np.mean([r.language == r.declared for r in rows]) > 0.97


def test_host_and_declaration_decide_where_the_text_cannot(spark):
    """Made-up records: a short text that is as likely in either language."""
    labelled = spark.createDataFrame([("the house and the dog", "en"), ("das haus und der hund", "de")] * 5, "text string, lang string")
    model = fit_model(labelled)
    rows = [(i, "the dog and the house", "en", "uk", "a.shop.example") for i in range(40)] + [(100 + i, "der hund und das haus", "de", "de", "b.laden.example") for i in range(40)]
    rows += [(200, "zz", None, None, "a.shop.example"), (201, "zz", None, None, "c.laden.example"), (202, "zz", "de", None, None), (203, "123 ...", "en", "uk", None), (204, None, "en", None, None)]
    got = {r.id: r for r in identify_languages(spark.createDataFrame(rows, "id int, text string, declared string, suffix string, host string"), model).collect()}
    assert [got[i].language for i in (0, 100, 200, 201, 202, 203, 204)] == ["en", "de", "en", "de", "de", None, None]
    assert identify_languages(spark.createDataFrame([], "text string, declared string, suffix string, host string"), model).count() == 0


def test_texts_in_no_known_language(spark, sf001):
    """Sentences in languages without labelled texts, and made-up random letters, have no language."""
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    letters = np.random.default_rng(4).choice(list("abcdefghijklmnopqrstuvwxyz  "), 400)
    texts = [
        "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
        "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心",
        "你好",
        "".join(letters),
    ]
    records = spark.createDataFrame([(t, None, None, None) for t in texts], "text string, declared string, suffix string, host string")
    assert [(r.language, r.probability) for r in identify_languages(records, fit_model(docs)).collect()] == [(None, None)] * len(texts)


def test_rare_labelled_language(spark):
    """Made-up labels: one text in a thousand is Finnish, and it is enough to know the language."""
    finnish = "kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan"
    rows = [(f"the house and the dog number {i} are here", "en") for i in range(3000)] + [(finnish, "fi")] * 3
    model = fit_model(spark.createDataFrame(rows, "text string, lang string"), 100)
    records = spark.createDataFrame([(finnish.upper(), None, None, None)], "text string, declared string, suffix string, host string")
    assert [r.language for r in identify_languages(records, model).collect()] == ["fi"]


def test_page_evidence(spark):
    html = '<!DOCTYPE html><HTML class="x" lang="de-AT"><script>var a="<p>no";</script><p>Ja<!-- no --></p>'
    rows = page_evidence(spark.createDataFrame([(1, "https://www.Example.at:80/x?y", html), (2, None, None)], "page_id long, url string, html string")).collect()
    assert (rows[0].text.split(), rows[0].declared, rows[0].suffix, rows[0].host) == (["Ja"], "de", "at", "www.example.at")
    assert tuple(rows[1])[1:] == (None,) * 4


def true_neighbours(rows, k, every):
    ids = np.array([i for i, _ in rows])
    data = np.array([v for _, v in rows], np.float64)
    scores = data @ data.T
    out = {}
    for a in np.flatnonzero(ids % every == 0):
        order = np.lexsort((ids, -scores[a]))
        out[int(ids[a])] = [(int(ids[b]), scores[a, b]) for b in order if b != a][:k]
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_recall_over_embeddings(spark, folder, request, monkeypatch):
    monkeypatch.setattr(nv, "BLOCK_VECTORS", 200)
    monkeypatch.setattr(nv, "BLOCK_QUERIES", 10)
    path = request.getfixturevalue(folder)
    table = spark.read.parquet(os.path.join(path, "embeddings.parquet")).collect()
    good = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
    want = true_neighbours(list({r.vec_id: (r.vec_id, r.embedding) for r in table if good(r.embedding)}.values()), 20, 20)
    got = {}
    for r in nv.nearest_embeddings(spark, path).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == set(want)
    assert np.mean([len({v for _, v, _ in got[q]} & {v for v, _ in want[q]}) / len(want[q]) for q in want]) >= 0.9
    for q, rows in got.items():
        assert [r for r, _, _ in rows] == list(range(1, len(want[q]) + 1))
        assert rows == sorted(rows, key=lambda r: (-r[2], r[1]))
        assert abs(rows[0][2] - want[q][0][1]) < 1e-9 or rows[0][2] < want[q][0][1]


def test_few_odd_and_equal_vectors(spark):
    vectors = [(0, [1.0, 0.0]), (3, [1.0, 0.0]), (2, [1.0, 0.0]), (4, [0.0, 0.0]), (5, None), (6, [None, 1.0]), (7, [float("nan"), 1.0]), (0, [1.0, 0.0]), (None, [1.0, 1.0])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    rows = nv.nearest_vectors(frame, frame.where("vec_id in (0, 4)"), k=5).collect()
    assert sorted(tuple(r) for r in rows) == [(0, 1, 2, 1.0), (0, 2, 3, 1.0)]
    assert nv.nearest_vectors(frame.limit(0), frame).count() == 0


def test_index_finds_every_code_within_the_radius():
    codes = np.random.default_rng(0).integers(0, 1 << 16, (500, 4), dtype=np.uint16)
    queries = codes[:40] ^ np.uint16(5)
    for radius in (3, 8, 20, 40):
        assert (nv.MultiIndex(codes).within(queries, radius) == (nv.distances(queries, codes) <= radius)).all()


def test_without_labels_no_text_has_a_language(spark):
    """Neither no labelled texts nor columns that are named like the result are an error."""
    records = spark.createDataFrame([("the house", None, None, None, "x", 3)], "text string, declared string, suffix string, host string, language string, probability int")
    assert [(r.language, r.probability) for r in identify_languages(records, fit_model(spark.createDataFrame([("a", None)], "text string, lang string"))).collect()] == [(None, None)]
    model = fit_model(spark.createDataFrame([("the house and the dog", "en")] * 3, "text string, lang string"))
    assert [r.language for r in identify_languages(records, model).collect()] == ["en"]
