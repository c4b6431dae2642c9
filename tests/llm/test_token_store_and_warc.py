"""Round trips of the token store and of WARC files."""

import base64
import hashlib
import io
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from transitlake.llm.token_store import PerfectHash, find_documents, stored_documents, write_token_store
from transitlake.llm.tokens import tokenizer_path
from transitlake.llm.warc import archived_pages, read_records, read_warc, record_bytes, write_warc
from transitlake.llm.words import mix


def whole_ids(texts, end):
    encoder = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return [[*encoder.encode(t or "", add_special_tokens=False).ids, end] for t in texts]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stored_documents(spark, folder, request):
    path = request.getfixturevalue(folder)
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(os.path.join(path, "documents.parquet")).collect())
    start, want = 0, []
    for (doc_id, _), ids in zip(docs, whole_ids([t for _, t in docs], 2), strict=True):
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in stored_documents(spark, path).collect()) == want


def test_documents_are_found_by_key(spark):
    texts = {i * 3: f"text number {i}" for i in range(500)} | {-7: None, 2**62: "far"}
    docs = spark.createDataFrame([*texts.items(), (None, "no key"), (3, "text number 1")], "doc_id long, text string")
    shards = write_token_store(docs, tokenizer_path("byte_bpe_50k.json"), end_id=50256).cache()
    keys = spark.createDataFrame([(k,) for k in (0, 3, 4, 300, -7, 2**62, 2**62 + 1, None)], "doc_id long")
    got = {r.doc_id: r.ids for r in find_documents(shards, keys).collect()}
    wanted = [0, 3, 300, -7, 2**62]
    assert got == dict(zip(wanted, whole_ids([texts[k] for k in wanted], 50256), strict=True))
    assert shards.agg({"n_documents": "sum"}).first()[0] == 504
    assert write_token_store(docs.limit(0), tokenizer_path("byte_bpe_50k.json"), 2).count() == 0


def test_perfect_hash_is_minimal():
    for n in (0, 1, 2, 1000, 50_000):
        hashes = mix(np.arange(n, dtype=np.uint64))
        assert sorted(PerfectHash.build(hashes).find(hashes)) == list(range(n))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_archived_pages(spark, folder, request):
    path = request.getfixturevalue(folder)
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(os.path.join(path, "pages.parquet")).collect()]
    check_archive(archived_pages(spark, path).collect(), pages)


def check_archive(rows, pages):
    latest = {}
    for page, body in pages:
        latest[body] = max(page, latest.get(body, page))
    want = []
    for page, body in pages:
        refers = latest[body] if len(body) >= 1000 and latest[body] != page else None
        want.append((page, len(body), hashlib.sha1(body).hexdigest(), "revisit" if refers is not None else "response", refers))
    assert sorted(tuple(r) for r in rows) == sorted(want)


def test_repeated_payloads_are_revisits(spark, tmp_path):
    """Made-up pages: payloads around the limit of 1000 bytes, one shared by many pages, and odd addresses."""
    bodies = ["é" * 500, "é" * 499 + "a", "b" * 1000, "b" * 999, "", None, "x\r\n\r\nWARC/1.1\r\n" * 100]
    pages = [(i, "http://a/\r\nb: %0A" if i % 2 else None, bodies[i % 7] if i < 40 else bodies[2]) for i in range(90)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    check_archive(archived_pages(spark, str(tmp_path)).collect(), [(i, (b or "").encode()) for i, _, b in pages])


def test_null_page_and_empty_table(spark):
    pages = spark.createDataFrame([(None, None, "x" * 2000), (None, "u", "x" * 2000), (4, "u", None)], "page_id long, url string, html string")
    got = sorted((r.page_id or 0, r.record_type, len(r.payload)) for r in read_warc(write_warc(pages)).collect())
    assert got == [(0, "response", 2000), (0, "response", 2000), (4, "response", 0)]
    assert read_warc(write_warc(pages.limit(0))).count() == 0


def test_public_archives_are_read(spark, tmp_path):
    """A made-up file as public archives have them: an info record, base32 digests, names in another case."""
    block = b"HTTP/1.1 200 OK\r\n\r\n<p>text</p>"
    base32 = lambda b: "sha1:" + base64.b32encode(hashlib.sha1(b).digest()).decode()
    info = record_bytes({"WARC-Type": "warcinfo", "WARC-Block-Digest": "md5:unchecked"}, b"software: x\r\n")
    page = record_bytes({"WARC-Type": "response", "warc-block-digest": base32(block), "Warc-Payload-Digest": base32(b"<p>text</p>")}, block)
    (tmp_path / "a.warc.gz").write_bytes(info + page)
    rows = read_warc(spark.createDataFrame([(str(tmp_path / "a.warc.gz"),)], "file string")).collect()
    assert [tuple(r) for r in rows] == [(None, "warcinfo", None, None, None), (None, "response", hashlib.sha1(b"<p>text</p>").hexdigest(), None, block)]


def test_records_have_a_date_and_their_own_id(spark):
    pages = spark.createDataFrame([(None, None, "a"), (None, None, "b"), (1, "u", "c")], "page_id long, url string, html string")
    found = [fields for r in write_warc(pages).collect() for fields, _ in read_records(open(r.file.removeprefix("file:"), "rb"))]
    assert len({f["warc-record-id"] for f in found}) == 3
    assert all(f["warc-date"].endswith("Z") for f in found)


def test_damaged_files_are_reported():
    """Made-up damage: a file cut short, a wrong length and a wrong digest."""
    good = record_bytes({"WARC-Type": "response", "WARC-Block-Digest": "sha1:" + hashlib.sha1(b"body").hexdigest()}, b"body")
    assert [b for _, b in read_records(io.BytesIO(good * 3))] == [b"body"] * 3
    with pytest.raises(ValueError, match="cut short"):
        list(read_records(io.BytesIO(good + good[:-9])))
    with pytest.raises(ValueError, match="digest"):
        list(read_records(io.BytesIO(record_bytes({"WARC-Type": "response", "WARC-Block-Digest": "sha1:00"}, b"body"))))
    text = zlib.decompress(good, 31).replace(b"Content-Length: 4", b"Content-Length: 3")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    with pytest.raises(ValueError, match="framed"):
        list(read_records(io.BytesIO(packer.compress(text) + packer.flush())))
