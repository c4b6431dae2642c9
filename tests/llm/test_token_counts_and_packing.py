"""Token counts and packed sequences against the tokenizer libraries on whole texts."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from transitlake.llm import packing
from transitlake.llm.token_counts import document_token_counts, safe_parts, with_token_counts
from transitlake.llm.tokens import PieceEncoder, tokenizer_path

# Made-up texts with odd white space, marks, special strings and combining signs.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "a  b", " a b ", "don't, 'tis a.b .c ,d 3,5 12.", "x y   z", "a\x1cb !\x1c c\x1c ", "tab\tand\r\nlines \n\n end\n",
    "<|endoftext|>", "a <|endoftext|> b<|startoftext|>", "<s> hello </s> <unk>", "é ́x ΑΣ ΑΣ.", "日本語 の、文。 한국어", "▁a ▁ b▁ c", "    indented    code   ", "...wait... ,.,. a,,b. .", "été, élan. È.",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_equal_whole_text_ids(name, sf0001, monkeypatch):
    import pyarrow.parquet as pq

    monkeypatch.setattr("transitlake.llm.tokens.KEPT_PIECES", 3000)
    texts = ODD_TEXTS + pq.read_table(os.path.join(sf0001, "documents.parquet"))["text"].to_pylist()
    whole, encoder = Tokenizer.from_file(tokenizer_path(name)), PieceEncoder(tokenizer_path(name))
    for some in (texts[:50], texts[50:], texts):
        got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(some)]
        for text, ids in zip(some, got, strict=True):
            assert ids == whole.encode(text or "", add_special_tokens=False).ids, repr(text)[:80]


def test_parts_count_like_the_whole_text():
    model = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    for text in [*filter(None, ODD_TEXTS), " ".join(filter(None, ODD_TEXTS)) * 3, "x" * 50]:
        for size in (1, 2, 7):
            assert sum(len(model.encode(p)) for p in safe_parts(text, size)) == len(model.encode(text)), (text, size)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_document_token_counts(spark, folder, request):
    path = request.getfixturevalue(folder)
    model = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(path, "documents.parquet")).collect()}
    for r in document_token_counts(spark, path).collect():
        n = len(model.encode(texts[r.doc_id]))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 4096)


def test_token_counts_keep_other_columns(spark):
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(ODD_TEXTS)], "text string, n_bytes int")
    model = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    got = with_token_counts(docs, tokenizer_path("piece_bpe_32k.model")).collect()
    assert [r.n_tokens for r in got] == [len(model.encode(t or "")) for t in ODD_TEXTS]
    nothing = docs.selectExpr("CAST(NULL AS string) AS text")
    assert {r.n_tokens for r in with_token_counts(nothing, tokenizer_path("piece_bpe_32k.model")).collect()} == {0}
    assert with_token_counts(docs.limit(0), "unused").count() == 0


def check_packing(rows, texts, capacity=2048):
    """Every document's ids are whole, sequences have no gaps, and there are hardly more than the tokens need."""
    whole, sequences, pieces = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")), defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
        assert sum(n for _, n in places) <= capacity
    assert set(pieces) == set(texts)
    for doc_id, own in pieces.items():
        ids = [*whole.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        own.sort(key=lambda r: r.piece)
        want = [(i, a, len(ids[a : a + capacity]), zlib.crc32(np.array(ids[a : a + capacity], "<u4").tobytes())) for i, a in enumerate(range(0, len(ids), capacity))]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in own] == want
    return len(sequences), -(-sum(r.length for r in rows) // capacity)


def test_documents_are_packed_tightly(spark, sf001, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 400)
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    n, least = check_packing(packing.packed_documents(spark, sf001).collect(), texts)
    assert n <= least + 3


def test_odd_texts_and_empty_table(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, shard string")
    check_packing(packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json")).collect(), dict(enumerate(ODD_TEXTS)))
    assert packing.pack_documents(docs.limit(0), tokenizer_path("word_bpe_49k.json")).count() == 0


def test_crossover_keeps_every_piece_once_and_improves():
    rng = np.random.default_rng(5)
    lengths = rng.integers(300, 900, 600).tolist()
    first = packing.best_fit([], list(range(600)), lengths, 2048)
    other = packing.best_fit([[i] for i in range(300)], list(range(300, 600)), lengths, 2048)
    child = packing.crossover(first, other, lengths, 2048, rng)
    assert sorted(i for b in child for i in b) == list(range(600))
    assert max(sum(lengths[i] for i in b) for b in child) <= 2048
    best = packing.evolve([first], lengths, 2048, rng)[0]
    assert len(best) <= len(first)


def test_evolution_goes_on_until_it_finds_a_better_packing():
    """Made-up lengths that best fit alone does not pack well."""
    lengths = np.random.default_rng(2).integers(400, 1000, 1000).tolist()
    first = packing.best_fit([], list(range(1000)), lengths, 2048)
    best = min((packing.evolve([], lengths, 2048, np.random.default_rng(seed))[0] for seed in range(packing.ISLANDS)), key=len)
    assert sorted(i for b in best for i in b) == list(range(1000))
    assert len(best) < len(first)


def test_packings_evolve_for_as_long_as_they_improve(monkeypatch):
    """Each child here joins two sequences of its parent, so the best packing is many generations away."""
    monkeypatch.setattr(packing, "crossover", lambda giver, *_: [giver[0] + giver[1], *giver[2:]])
    apart = [[i] for i in range(100)]
    best = packing.evolve([apart] * packing.POPULATION, [1] * 100, 100, np.random.default_rng(0))[0]
    assert len(best) == 1


def test_small_gaps_do_not_cost_a_sequence():
    """Made-up lengths of which best fit leaves some over, though the gaps in its sequences could hold them."""
    lengths = np.minimum(2047, np.random.default_rng(10).lognormal(6.3, 0.9, 8000).astype(int) + 10)
    least = -(-int(lengths.sum()) // 2048)
    first = packing.best_fit([], list(range(8000)), lengths.tolist(), 2048)
    child = packing.crossover(first, first, lengths.tolist(), 2048, np.random.default_rng(0))
    assert sorted(i for b in child for i in b) == list(range(8000))
    assert max(sum(lengths[i] for i in b) for b in child) <= 2048
    assert (len(first), len(child)) == (least + 1, least)
