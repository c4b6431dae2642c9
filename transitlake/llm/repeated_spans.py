"""Finds and removes long word spans that already occur earlier in the corpus.

The windows of a fixed number of words are the edges of the corpus's De Bruijn
graph. Consecutive windows that hold the same rarest short word run form a
path without branches, and travel as one row that this run (its anchor)
addresses: equal windows always have equal anchors, so they meet. Within an
anchor the first place of every window is its source; neighbouring windows
whose sources are neighbours too are compacted to one span with the source's
coordinates. The words at both places of a span are then compared.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.tables import saved
from transitlake.llm.words import hashed_words, mix, sequence_hashes, split_words, text_slices

# Words of an anchor, the run that addresses the windows holding it.
ANCHOR_WORDS = 6
PATHS = "anchor long, doc long, version int, start int, windows binary, length int, source_doc long, source_version int, source_start int"
SPANS = "doc long, version int, start int, length int, source_doc long, source_version int, source_start int"
SPAN_COLUMNS = ["doc", "version", "start", "length", "source_doc", "source_version", "source_start"]
# Where the words of a span are repeated from.
PLACE = ["source_doc", "source_version", "source_start", "length"]


def _paths(window: int):
    """Each slice's paths; a path that repeats an earlier one of the slice becomes a span at once."""
    choices = window - ANCHOR_WORDS + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            batch = batch.take(pa.compute.sort_indices(batch, [("doc", "ascending"), ("version", "ascending")]))
            ids, versions = batch.column("doc").to_numpy(), batch.column("version").to_numpy()
            words, counts = hashed_words(batch.column("text"))
            if len(words) < window:
                continue
            owner = np.repeat(np.arange(len(ids)), counts)
            place = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
            whole = np.flatnonzero(owner[: len(words) - window + 1] == owner[window - 1 :])
            if not len(whole):
                continue
            short = sequence_hashes(words, ANCHOR_WORDS)
            at = np.arange(len(words) - window + 1) + np.lib.stride_tricks.sliding_window_view(short, choices).argmin(axis=1)
            at, hashes = at[whole], sequence_hashes(words, window)[whole]
            first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (owner[whole[1:]] != owner[whole[:-1]])])
            length = np.diff(np.r_[first, len(whole)])
            # The first and last window of a path cover all its words.
            path = mix(hashes[first] + mix(hashes[first + length - 1]) + length.astype(np.uint64))
            _, earliest, which = np.unique(path, return_index=True, return_inverse=True)
            source = earliest[which]
            doc, version, start = ids[owner[whole[first]]], versions[owner[whole[first]]], place[whole[first]]
            again = source != np.arange(len(source))
            same = (doc == doc[source]) & (version == version[source]) & (start == start[source])
            offsets = np.r_[0, np.cumsum(np.where(again, 0, 8 * length))].astype(np.int32)
            kept = hashes[np.repeat(~again, length)]
            windows = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
            anchor = np.where(again, mix(path + start.astype(np.uint64)), short[at[first]])
            table = pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor.view(np.int64)),
                    pa.array(doc),
                    pa.array(version),
                    pa.array(start.astype(np.int32)),
                    windows,
                    pa.array(length.astype(np.int32)),
                    pa.array(doc[source], mask=~again),
                    pa.array(version[source], mask=~again),
                    pa.array(start[source].astype(np.int32), mask=~again),
                ],
                ["anchor", "doc", "version", "start", "windows", "length", "source_doc", "source_version", "source_start"],
            )
            yield table.filter(pa.array(~(again & same)))

    return run


def _whole_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroups sorted batches so that the rows of an anchor stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        cut = int(np.argmax(anchors == anchors[-1]))
        if held and (cut or held[-1].column("anchor")[-1].as_py() != anchors[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of windows that start earlier elsewhere, from paths sorted by anchor and place."""
    for table in _whole_anchors(batches):
        known = table.column("source_doc").is_valid()
        done = table.filter(known)
        if done.num_rows:
            yield from done.select(SPAN_COLUMNS).to_batches()
        table = table.filter(pa.compute.invert(known)).combine_chunks()
        if table.num_rows < 2:
            continue
        row = np.repeat(np.arange(table.num_rows), table.column("length").to_numpy())
        doc, version = table.column("doc").to_numpy()[row], table.column("version").to_numpy()[row]
        begins = np.r_[True, row[1:] != row[:-1]]
        start = np.arange(len(row)) - np.flatnonzero(begins)[row] + table.column("start").to_numpy()[row]
        windows = np.frombuffer(b"".join(table.column("windows").to_pylist()), np.uint64)
        anchor = table.column("anchor").to_numpy()[row]
        # Places are in order within an anchor, and a stable sort keeps them so.
        order = np.lexsort((windows, anchor))
        other = np.r_[True, (windows[order][1:] != windows[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])]
        source = np.empty_like(order)
        source[order] = order[other][np.cumsum(other) - 1]
        again = (doc != doc[source]) | (version != version[source]) | (start != start[source])
        doc_, version_, start_ = doc[source], version[source], start[source]
        new = begins | np.r_[True, ~again[:-1] | (doc_[1:] != doc_[:-1]) | (version_[1:] != version_[:-1]) | (start_[1:] != start_[:-1] + 1)]
        first = np.flatnonzero(again & new)
        if len(first):
            span = np.cumsum(new)[again]
            length = np.unique(span, return_counts=True)[1]
            columns = [doc[first], version[first], start[first].astype(np.int32), length.astype(np.int32), doc_[first], version_[first], start_[first].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], SPAN_COLUMNS)


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds the document's order and a hash of its text, which tells texts with the same id apart."""
    return docs.withColumns({"doc": F.coalesce("doc_id", F.lit(-(2**63))), "version": F.hash("text")})


def _matched_spans(keyed: DataFrame, window: int) -> DataFrame:
    """Spans of windows whose hashes, and those of their anchors, also occur earlier."""
    paths = keyed.select("doc", "version", "text").where("text IS NOT NULL").mapInArrow(_paths(window), PATHS)
    return paths.repartition("anchor").sortWithinPartitions("anchor", "doc", "version", "start").mapInArrow(_spans, SPANS)


def _digest(words: list[bytes], start: int, length: int, window: int) -> bytes:
    """A cryptographic digest of the words that `length` windows from `start` on cover."""
    return blake2b(b" ".join(words[start : start + length + window - 1]), digest_size=16).digest()


def _source_digests(keyed: DataFrame, spans: DataFrame, window: int) -> DataFrame:
    """Each source place of spans with the digest of the words that its document has there."""
    places = spans.groupBy(F.col("source_doc").alias("doc"), F.col("source_version").alias("version")).agg(F.collect_set(F.struct("source_start", "length")).alias("places"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = []
            for doc, version, text, own in zip(*(batch.column(c).to_pylist() for c in ("doc", "version")), batch.column("text").cast(pa.binary()).to_pylist(), batch.column("places").to_pylist(), strict=True):
                words = split_words(text)
                rows += [(doc, version, p["source_start"], p["length"], _digest(words, p["source_start"], p["length"], window)) for p in own]
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], [*PLACE, "digest"])

    found = keyed.select("doc", "version", "text").join(places, ["doc", "version"]).mapInArrow(read, "source_doc long, source_version int, source_start int, length int, digest binary")
    # Rows equal in id and text give the same places.
    return found.dropDuplicates(PLACE)


def _with_spans(docs: DataFrame, window: int) -> DataFrame:
    """docs with `doc`, `version` and the matched spans of each document, each with the digest of its source's words."""
    keyed = _keyed(docs)
    # Written out, because the places and the spans are read apart, and so that Spark can split a place with many repeats.
    spans = saved(_matched_spans(keyed, window), "spans")
    digests = saved(_source_digests(keyed, spans, window), "digests")
    spans = spans.join(digests, PLACE).groupBy("doc", "version").agg(F.collect_list(F.struct("start", "length", "source_doc", "source_start", "digest")).alias("spans"))
    return keyed.join(spans, ["doc", "version"], "left")


def _equal_spans(words: list[bytes], spans: list[dict] | None, window: int) -> list[dict]:
    """The spans whose words are the same as those of their source."""
    return [s for s in spans or () if _digest(words, s["start"], s["length"], window) == s["digest"]]


def repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Every span of windows of docs (doc_id, text) that also start earlier: smaller doc_id, or earlier in the document.

    Returns (doc, version, start, length, source_doc, source_start): `length`
    consecutive windows from word `start` on repeat those from `source_start`
    of `source_doc` on. Windows are matched by 64-bit hashes of their words and
    of their anchors, and a span counts only if a 128-bit digest of its words
    equals that of the words at its source. Rows equal in id and text count as
    one document; a null doc_id comes before all others; texts shorter than a
    window have no spans.
    """
    columns = ["doc", "version", "start", "length", "source_doc", "source_start"]

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = []
            for doc, version, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc", "version")), batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                rows += [{"doc": doc, "version": version} | s for s in _equal_spans(split_words(text), spans, window)]
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], k) for c, k in zip(columns, kinds, strict=True)], columns)

    matched = _with_spans(docs, window).where("spans IS NOT NULL").select("doc", "version", "text", "spans")
    return matched.mapInArrow(check, "doc long, version int, start int, length int, source_doc long, source_start int").distinct()


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """docs with the words of repeated windows taken out of text, and columns n_words and n_removed.

    Where words are taken out, the others are joined by single spaces; other
    texts and columns stay as they are (`doc`, `version`, `n_words` and
    `n_removed` are reserved).
    """
    keyed = _with_spans(docs, window)
    columns = [c for c in keyed.columns if c not in ("doc", "version", "spans", "text")]

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts, n_words, n_removed = [], [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                words = split_words(text)
                n_words.append(len(words))
                if spans := _equal_spans(words, spans, window):
                    covered = np.zeros(len(words) + 1, np.int64)
                    for span in spans:
                        covered[span["start"]] += 1
                        covered[span["start"] + span["length"] + window - 1] -= 1
                    words = list(compress(words, np.cumsum(covered[:-1]) == 0))
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words) if n_removed[-1] else text)
            out = [batch.column(c) for c in columns] + [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(out, [*columns, "text", "n_words", "n_removed"])

    kind = dict(keyed.dtypes)
    return keyed.select(*columns, "text", "spans").mapInArrow(remove, ", ".join([*(f"`{c}` {kind[c]}" for c in columns), "text string, n_words long, n_removed long"]))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document without repeated 20-word windows, and the digest of the words it keeps."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
