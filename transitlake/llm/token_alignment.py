"""Aligns the tokens that two tokenizers make of the same text, by the bytes that they cover.

Both tokenizers see the text with one space before it. For each token of either
side, the token of the other side that covers its first byte is looked up by a
join in order of position, per document. Both directions together give every
pair of tokens that overlap; where such a pair ends together, the text can be
cut into groups of tokens that spell the same bytes.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import cache
from hashlib import sha256
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.tables import saved
from transitlake.llm.token_counts import _model, safe_parts
from transitlake.llm.tokens import PIECE, PieceEncoder, tokenizer_path
from transitlake.llm.words import text_slices

SLICE_BYTES = 1 << 19
GROUPS = "groups array<struct<a:array<int>,b:array<int>>>"


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteLevelTokens(PieceEncoder):
    """Ids of a byte-level tokenizer for a space and a text; special tokens' strings are plain text."""

    _open: dict[str, ByteLevelTokens] = {}

    def __init__(self, path: str):
        super().__init__(path)
        self.tokenizer.encode_special_tokens = True
        known, vocabulary = byte_characters(), self.tokenizer.get_vocab()
        self.bytes, self.altered = [b""] * (max(vocabulary.values()) + 1), set()
        for token, number in vocabulary.items():
            self.bytes[number] = bytes(known[c] for c in token) if all(c in known for c in token) else token.encode()

    def __missing__(self, piece: str) -> bytes:
        data = super().__missing__(piece)
        if b"".join(self.bytes[i] for i in memoryview(data).cast("I")) != piece.encode():
            self.altered.add(piece)
        return data

    def ids(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Each text's ids, and whether their bytes are those of the text."""
        parts = [PIECE.findall(" " + t) for t in texts]
        found = [np.frombuffer(b"".join(map(self.__getitem__, own)), np.int32) for own in parts]
        return found, [self.altered.isdisjoint(own) for own in parts] if self.altered else [True] * len(parts)


class PieceTokens:
    """Ids of a sentencepiece model, which puts a space before each text itself."""

    _open: dict[str, PieceTokens] = {}

    def __init__(self, path: str):
        self.model = _model(path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    @classmethod
    def open(cls, path: str) -> PieceTokens:
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def ids(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Each text's ids, and whether their bytes are a space and the text."""
        parts = [safe_parts(t) for t in texts]
        encoded, found, same = iter(self.model.encode([p for own in parts for p in own], num_threads=1)), [], []
        for text, own in zip(texts, parts, strict=True):
            ids = array("i", chain.from_iterable(islice(encoded, len(own)))) if len(own) > 1 else array("i", next(encoded))
            found.append(np.frombuffer(ids, np.int32))
            same.append(b"".join(map(self.bytes.__getitem__, ids)) == b" " + text.encode())
        return found, same


class Alignment(NamedTuple):
    """Some documents' tokens by either tokenizer; group i ends before token ends_a[i] of one side and ends_b[i] of the other."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    # Tokens of either side, and groups, per document.
    sizes_a: np.ndarray
    sizes_b: np.ndarray
    groups: np.ndarray


def token_table(ids: list[np.ndarray], lengths: np.ndarray) -> pd.DataFrame:
    """One row per token: its document's number, and its first and last byte's place in the batch (end excluded)."""
    size = lengths[np.concatenate(ids)]
    end = np.cumsum(size)
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(i) for i in ids]), "start": end - size, "end": end, "token": np.arange(len(end))}, copy=False)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Every pair of tokens (token_a, token_b, end_a, end_b) of the same document that share a byte."""
    # Both tables are in order of start already, and a document starts at the same place in both.
    over_a = pd.merge_asof(a, b, on="start", by="doc", suffixes=("_a", "_b"))
    over_b = pd.merge_asof(b, a, on="start", by="doc", suffixes=("_b", "_a"))
    # A pair that starts together is found in both directions.
    apart = np.flatnonzero(over_b["start"].to_numpy() != a["start"].to_numpy()[over_b["token_a"].to_numpy()])
    return pd.DataFrame({c: np.concatenate([over_a[c].to_numpy(), over_b[c].to_numpy()[apart]]) for c in ("token_a", "token_b", "end_a", "end_b")}, copy=False)


def align(ids_a: list[np.ndarray], ids_b: list[np.ndarray], lengths_a: np.ndarray, lengths_b: np.ndarray) -> Alignment:
    """Cuts the documents' tokens where overlapping tokens of both sides end together."""
    a, b = token_table(ids_a, lengths_a), token_table(ids_b, lengths_b)
    pairs = overlaps(a, b)
    together = np.flatnonzero(pairs["end_a"].to_numpy() == pairs["end_b"].to_numpy())
    last_a, last_b = (np.sort(pairs[c].to_numpy()[together], kind="stable") for c in ("token_a", "token_b"))
    groups = np.bincount(a["doc"].to_numpy()[last_a], minlength=len(ids_a))
    sizes = [np.array([len(i) for i in ids], np.int64) for ids in (ids_a, ids_b)]
    return Alignment(np.concatenate(ids_a), np.concatenate(ids_b), last_a + 1, last_b + 1, *sizes, groups)


def _lists(values, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), values if isinstance(values, pa.Array) else pa.array(values))


def token_groups(found: Alignment) -> list[pa.Array]:
    """Per document, the groups with the ids of both sides."""
    groups = pa.StructArray.from_arrays([_lists(found.ids_a, found.ends_a), _lists(found.ids_b, found.ends_b)], ["a", "b"])
    return [_lists(groups, np.cumsum(found.groups))]


def aligned_texts(docs: DataFrame, byte_level_path: str, piece_path: str, describe: Callable[[Alignment], list[pa.Array]] = token_groups, columns: str = GROUPS) -> DataFrame:
    """docs (doc_id, text) as (doc_id, groups): the tokens of both tokenizers in groups that spell the same bytes.

    A group's `a` holds ids of the byte-level tokenizer, `b` those of the piece
    model. Strings of special tokens inside a text are plain text. A text that is
    null or empty, or that either side does not give back byte by byte, has no
    tokens and no groups. Every row of docs gives a row; other columns are not
    looked at. `describe` may make other `columns` of the documents' alignment.
    """
    names = [c.split(" ", 1)[0] for c in columns.split(", ")]

    def run(batches):
        a, b = ByteLevelTokens.open(byte_level_path), PieceTokens.open(piece_path)
        lengths = [np.array([len(x) for x in side.bytes]) for side in (a, b)]
        for batch in text_slices(batches, "text", SLICE_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            (ids_a, same_a), (ids_b, same_b) = a.ids(texts), b.ids(texts)
            for i, text in enumerate(texts):
                if not (text and same_a[i] and same_b[i]):
                    ids_a[i], ids_b[i] = ids_a[i][:0], ids_b[i][:0]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *describe(align(ids_a, ids_b, *lengths))], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}")


def group_digests(found: Alignment) -> list[pa.Array]:
    """Per document, n_a, n_b, n_groups, a digest of all groups written out, and the pairs of ids that end groups."""
    end_a, end_b = np.zeros(len(found.ids_a), bool), np.zeros(len(found.ids_b), bool)
    end_a[found.ends_a - 1] = end_b[found.ends_b - 1] = True
    # In the written groups, an `a` token comes after the `b` tokens of earlier groups, a `b` token after the `a` tokens of its own too.
    before_a = np.repeat(np.r_[0, found.ends_b[:-1]], np.diff(found.ends_a, prepend=0))
    before_b = np.repeat(found.ends_a, np.diff(found.ends_b, prepend=0))
    written = np.empty(len(end_a) + len(end_b), np.int64)
    written[np.arange(len(end_a)) + before_a] = 3 * found.ids_a + end_a
    written[np.arange(len(end_b)) + before_b] = 3 * found.ids_b + 2 * end_b
    signs = _written_ids(int(written.max(initial=0)))[written].view(np.uint8)
    # Shorter ids are padded with zero bytes, which go.
    ends = np.cumsum(np.count_nonzero(signs.reshape(len(written), -1), axis=1))
    text, last, digests = signs[signs != 0].tobytes(), np.cumsum(found.sizes_a + found.sizes_b), []
    for first, size, end in zip(last - found.sizes_a - found.sizes_b, found.sizes_a + found.sizes_b, last, strict=True):
        # Without the sign after the last group.
        digests.append(sha256(text[ends[first - 1] if first else 0 : ends[end - 1] - 1]).hexdigest() if size else "")
    links = found.ids_a[found.ends_a - 1].astype(np.int64) << 32 | found.ids_b[found.ends_b - 1]
    return [*map(pa.array, (found.sizes_a, found.sizes_b, found.groups, digests)), _lists(links, np.cumsum(found.groups))]


@cache
def _signs(bits: int) -> np.ndarray:
    return np.array([b"%d%c" % (i // 3, b",|;"[i % 3]) for i in range(1 << bits)], "S")


def _written_ids(largest: int) -> np.ndarray:
    """Each id followed by a comma, or by the sign after the last one of a group's side: at 3 * id + 0, 1 or 2."""
    return _signs(largest.bit_length())


def alignment_summary(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Per row of docs its aligned tokens, groups and links, and how common its links are in the whole corpus.

    The last tokens of a group end together and so are linked. Either one's bytes
    end with the other's, so there are no more different pairs than the vocabularies
    have bytes, however large the corpus is; that makes the table of their counts
    small enough to send to every task. Null, empty and altered texts have zeros.
    """
    columns = "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"
    rows = saved(aligned_texts(docs, byte_level_path, piece_path, group_digests, columns).withColumn("row", F.monotonically_increasing_id()), "links")
    links = rows.select("row", F.explode("links").alias("link"))
    counts = saved(links.groupBy("link").agg(F.count("*").alias("count")), "pair-counts").withColumn("b", F.col("link").bitwiseAND(2**32 - 1))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    known = F.broadcast(counts.join(highest, "b").select("link", "count", (F.col("count") == F.col("highest")).alias("best")))
    sums = links.join(known, "link").groupBy("row").agg(F.count("*").alias("n_links"), F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))
    none = F.lit(0).cast("long")
    return rows.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, none).alias(c) for c in ("n_links", "n_best", "count_sum")], "groups_sha256"
    )


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return alignment_summary(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
