"""Aligned tokens against plain sets of byte offsets."""

import os
from collections import Counter
from hashlib import sha256

import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from transitlake.llm.token_alignment import aligned_documents, aligned_texts, alignment_summary, byte_characters, overlaps
from transitlake.llm.tokens import tokenizer_path

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Made-up texts with odd white space, special strings, several scripts and characters that no piece covers.
TEXTS = [
    None, "", " ", "a", "  two  spaces ", "<|endoftext|> <s></s> <unk> <0x41>", "don't\tdo\r\n\n it", "日本語 の、文。 😀", "▁a ▁", "été x\x00y \x1c ﬁ ① Ⅳ",
    "x" * 300, "unbelievable internationalisation " * 50,
]


def plain(texts):
    """The summary of each text, by the offsets where its tokens end."""
    a, b = Tokenizer.from_file(tokenizer_path(A)), SentencePieceProcessor(model_file=tokenizer_path(B))
    a.encode_special_tokens = True
    letters, groups = byte_characters(), {}
    for key, text in texts.items():
        own = [], []
        if text:
            own = (
                [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
                [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)],
            )
            if any(b"".join(x for _, x in side) != b" " + text.encode() for side in own):
                own = [], []
        ends = [dict(zip(pd.Series([len(x) for _, x in side], dtype=int).cumsum(), range(1, len(side) + 1), strict=True)) for side in own]
        found, last = [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            now = ends[0][end], ends[1][end]
            found.append(tuple([i for i, _ in side[x:y]] for side, x, y in zip(own, last, now, strict=True)))
            last = now
        groups[key] = found
    counts = Counter((x[-1], y[-1]) for own in groups.values() for x, y in own)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    rows = {}
    for key, own in groups.items():
        links = [(x[-1], y[-1]) for x, y in own]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own)
        sums = sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links)
        rows[key] = (sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(links), *sums, sha256(text.encode()).hexdigest() if own else "")
    return rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_documents_equal_plain_offsets(spark, folder, request):
    path = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(path, "documents.parquet")).collect()}
    got = aligned_documents(spark, path).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain(texts) and len(got) == len(texts)


def test_odd_texts_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, row int")
    summary = lambda d: alignment_summary(d, tokenizer_path(A), tokenizer_path(B))
    want = plain(dict(enumerate(TEXTS)))
    assert {r.doc_id: tuple(r)[1:] for r in summary(docs).collect()} == want
    assert want[3][0] and want[5][0] and want[7][0]
    for r in aligned_texts(docs, tokenizer_path(A), tokenizer_path(B)).collect():
        text = ";".join(",".join(map(str, g.a)) + "|" + ",".join(map(str, g.b)) for g in r.groups)
        assert want[r.doc_id][-1] == (sha256(text.encode()).hexdigest() if text else "")
    same = docs.selectExpr("NULL AS doc_id", "text", "groups", "row")
    assert sorted(r.groups_sha256 for r in summary(same).collect()) == sorted(w[-1] for w in want.values())
    assert summary(docs.limit(0)).count() == 0


def test_overlaps_are_all_pairs_that_share_a_byte():
    def table(*lengths):
        rows, at = [], 0
        for doc, own in enumerate(lengths):
            for n in own:
                rows.append((doc, at, at + n, len(rows)))
                at += n
        return pd.DataFrame(rows, columns=["doc", "start", "end", "token"])

    a, b = table([3, 1, 2, 4], [5]), table([1, 4, 1, 1, 3], [2, 3])
    got = list(overlaps(a, b)[["token_a", "token_b"]].itertuples(index=False, name=None))
    want = [(x.token, y.token) for x in a.itertuples() for y in b.itertuples() if x.doc == y.doc and x.start < y.end and y.start < x.end]
    assert sorted(got) == sorted(want)
