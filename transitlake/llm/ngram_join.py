"""Groups documents whose word-shingle sets are nearly equal, without comparing all pairs.

Each document's shingle hashes are dealt into parts, and each part is folded
with XOR into one parity word. Two sets that differ in d elements differ in at
most d parts, so with d + 1 parts at least one parity word is equal. The number
of parts follows from the largest difference that the wanted Jaccard similarity
allows within a band of set sizes, so joining on (band, part, parity word)
finds every linked pair. Candidates that merely share a passage go by short bit
sketches, in which sets that differ in d elements differ in at most d bits. The
ones that are left are compared by their full sets.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.components import components
from transitlake.llm.tables import saved, saved_result
from transitlake.llm.words import MIX, mix, shingle_sets, text_slices

# First set size of each band; sizes in a band share their number of parts.
BANDS = np.unique([int(1.5**i) for i in range(1, 90)])
# With fewer parts than this, an empty part may be the only one that two linked sets share.
FEW_PARTS = 32
# Documents and shingles of one comparison block.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1000, 500_000
# Bytes of text whose sets and keys are in memory at once.
SLICE_BYTES = 3 << 19
# Shingles of the documents for each bin of sketch keys, and the least number of bins.
BIN_SHINGLES, LEAST_BINS = 1_000_000, 200
# A sketch key with a document that has it, and two documents that share one.
HELD_KEY = np.dtype([("key", np.uint64), ("a", np.int64), ("band", np.uint8)])
TIE = np.dtype([("a", np.int64), ("b", np.int64), ("band", np.uint8)])


def part_keys(sets: list[np.ndarray], parts: np.ndarray, tag: np.ndarray, depth: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of sets dealt into their number of parts, and the set that each key belongs to.

    An empty part says nothing about a document, so where parts are few its
    key is replaced by those of a second dealing of the same set.
    """
    sizes, offsets = np.array([len(s) for s in sets]), np.cumsum(parts) - parts
    hashes = mix(np.concatenate(sets) + np.uint64(depth * int(MIX) % 2**64))
    place = np.repeat(offsets, sizes) + ((hashes >> np.uint64(8)) % np.repeat(parts, sizes).astype(np.uint64)).astype(np.int64)
    parity, filled = np.zeros(parts.sum(), np.uint64), np.bincount(place, minlength=parts.sum()) > 0
    np.bitwise_xor.at(parity, place, hashes)
    owner = np.repeat(np.arange(len(sets)), parts)
    number = (np.arange(len(owner)) - offsets[owner]).astype(np.uint64)
    keys = mix(parity + mix(tag[owner] + number * MIX))
    again = np.flatnonzero(~filled & (parts[owner] < FEW_PARTS))
    if depth == 2 or not len(again):
        filled[again] = True
        return keys[filled], owner[filled]
    more, of = part_keys([sets[i] for i in owner[again]], parts[owner[again]], keys[again], depth + 1)
    return np.concatenate([keys[filled], more]), np.concatenate([owner[filled], owner[again][of]])


def size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(BANDS, sizes, side="right") - 1


def sketch_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The join keys of non-empty sets, their owners and size bands: a set's own band, and the next if a partner may be there."""
    sizes, found = np.array([len(s) for s in sets]), []
    band, last = size_band(sizes), size_band(sizes * 100 // percent)
    for of, within in ((band, np.arange(len(sets))), (last, np.flatnonzero(last > band))):
        if len(within):
            largest = BANDS[of[within] + 1] - 1
            parts = 2 * largest * (100 - percent) // (100 + percent) + 1
            keys, owner = part_keys([sets[i] for i in within], parts, mix(of[within].astype(np.uint64)))
            found.append((keys, within[owner], of[within[owner]]))
    keys, owners, bands = zip(*found, strict=True)
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(bands)


def _with_sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in text_slices(batches, "text", SLICE_BYTES):
        yield batch, shingle_sets(batch.column("text"), words)


def bit_sketch(shingles: np.ndarray) -> bytes:
    """The parities of a set's shingles dealt over two to four times as many bits, a power of two."""
    bits = 1 << max(3, len(shingles).bit_length() + 1)
    return np.packbits(np.bincount((mix(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def set_signatures(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, sum_a, sum_b, sketch) per row; equal sets have equal 128-bit sums."""

    def run(batches):
        for batch, sets in _with_sets(batches, words):
            sums = [[int(f(s).sum(dtype=np.uint64).astype(np.int64)) for f in (mix, lambda s: mix(s ^ MIX))] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array([x[i] for x in sums], pa.int64()) for i in (0, 1)),
                    pa.array([bit_sketch(s) for s in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, sum_a long, sum_b long, sketch binary")


def _in_bins(records: np.ndarray, hashes: np.ndarray, bins: int) -> pa.Array:
    """The records dealt into bins by their hashes, each bin as one binary value."""
    of = (hashes % np.uint64(bins)).astype(np.int64)
    ends = np.cumsum(np.bincount(of, minlength=bins)) * records.itemsize
    data = records[np.argsort(of, kind="stable")].tobytes()
    return pa.Array.from_buffers(pa.binary(), bins, [None, pa.py_buffer(np.r_[0, ends].astype(np.int32).tobytes()), pa.py_buffer(data)])


def _out_of_bins(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def packed_keys(docs: DataFrame, words: int, percent: int, bins: int) -> DataFrame:
    """(bin, held, ties): the sketch keys of docs, packed into one row for each slice of documents and bin of keys.

    There are hundreds of keys for each document, far too many for rows of their
    own. A slice sends a key on only once, so a key that very many documents share
    stays small; the others are tied to that first document at once.
    """

    def emit(batches):
        for batch, sets in _with_sets(batches, words):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            full = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
            if not len(full):
                continue
            keys, owner, band = sketch_keys([sets[i] for i in full], percent)
            owner = ids[full[owner]]
            keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
            held = np.empty(len(keys), HELD_KEY)
            held["key"], held["a"], held["band"] = keys, owner[first], band[first]
            apart = owner != owner[first][which]
            tied = np.unique(np.stack([band[apart], owner[apart], owner[first][which][apart]]), axis=1)
            ties = np.empty(tied.shape[1], TIE)
            ties["band"], ties["a"], ties["b"] = tied
            columns = [_in_bins(held, keys, bins), _in_bins(ties, mix(tied[1].astype(np.uint64)), bins)]
            rows = pa.RecordBatch.from_arrays([pa.array(np.arange(bins, dtype=np.int32)), *columns], ["bin", "held", "ties"])
            yield rows.filter(pa.compute.greater(pa.compute.add(*map(pa.compute.binary_length, columns)), 0))

    return docs.select("doc_id", "text").mapInArrow(emit, "bin int, held binary, ties binary")


def candidate_edges(docs: DataFrame, words: int, percent: int, bins: int) -> DataFrame:
    """Edges (band, a, b) that connect all documents sharing a sketch key of a size band: each key's documents are tied to its first."""

    def tie(table: pa.Table) -> pa.Table:
        held, ties = _out_of_bins(table.column("held"), HELD_KEY), _out_of_bins(table.column("ties"), TIE)
        held = held[np.argsort(held["key"], kind="stable")]
        keys, owner = held["key"], held["a"]
        new = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
        low = owner[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
        apart = low != owner
        found = [np.concatenate(c) for c in ((held["band"][apart], ties["band"]), (owner[apart], ties["a"]), (low[apart], ties["b"]))]
        return pa.table({"band": found[0].astype(np.int32), "a": found[1], "b": found[2]})

    return packed_keys(docs, words, percent, bins).groupBy("bin").applyInArrow(tie, "band int, a long, b long").distinct()


def _lowest_linked(linked: np.ndarray) -> np.ndarray:
    """The component of each row of a symmetric link matrix, named by its smallest row."""
    label = np.arange(len(linked))
    while True:
        new = np.minimum(label, np.where(linked, label, len(label)).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def common_counts(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """The size of every pair's intersection, by products of 0/1 matrices over the shingles that several sets hold."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int((times > 1).sum()), columns):
        within = (column >= low) & (column < low + columns)
        held = np.zeros((len(sets), columns), np.float32)
        held[owner[within], column[within] - low] = 1
        common += held @ held.T
    return common


def similar_sets(table: pa.Table, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of shingle sets reach the similarity."""
    common = common_counts([np.frombuffer(s, np.uint64) for s in table.column("held").to_pylist()]).astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def similar_sketches(table: pa.Table, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs may reach the similarity: their sketches differ in no more bits than their sets may in shingles."""
    sketches = [np.unpackbits(np.frombuffer(s, np.uint8)) for s in table.column("held").to_pylist()]
    # Longer sketches are folded to the length of the shortest.
    shortest = min(len(s) for s in sketches)
    bits = np.stack([np.bitwise_xor.reduce(s.reshape(-1, shortest)) for s in sketches]).astype(np.float32)
    ones = bits.sum(axis=1)
    return (100 + percent) * (ones[:, None] + ones - 2 * (bits @ bits.T)) <= (100 - percent) * (sizes[:, None] + sizes)


def compare_block(similar, percent: int):
    """Compares the documents of a block, or those of one block with those of another."""

    def run(table: pa.Table) -> pa.Table:
        ids, copies, sizes = (table.column(c).to_numpy() for c in ("doc_id", "copies", "n_shingles"))
        linked, band = similar(table, sizes, percent), table.column("band")
        # Two documents may meet in two bands; the band of the larger one counts.
        linked &= np.maximum(sizes[:, None], sizes) >= BANDS[band[0].as_py()]
        np.fill_diagonal(linked, False)
        if table.column("left_block")[0] != table.column("right_block")[0]:
            side = table.column("block").to_numpy()
            linked &= side[:, None] != side
        return pa.table({"band": band, "a": ids, "b": ids[_lowest_linked(linked)], "links": linked @ copies})

    return run


def clustered(edges: DataFrame) -> DataFrame:
    """(first_id, band, component): the ends of edges (band, a, b), connected within each size band.

    Documents of very different sizes never link, so each band is clustered on its own.
    """
    ends = saved(edges.where("a <> b").distinct().select("*", F.xxhash64("band", "a").alias("node_a"), F.xxhash64("band", "b").alias("node_b")), "edges")
    nodes = ends.select(F.col("a").alias("first_id"), "band", F.col("node_a").alias("node")).union(ends.select("b", "band", "node_b")).distinct()
    return components(ends.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))).join(nodes, "node").drop("node")


def with_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Adds the number of blocks that each member's component is cut into."""
    size = F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / block_shingles)
    return members.join(members.groupBy("component").agg(F.ceil(size).cast("int").alias("blocks")), "component")


def compared_blocks(members: DataFrame, similar, percent: int) -> DataFrame:
    """(band, a, b, links): compares all members of each component, by what they hold, in pairs of blocks."""
    block = F.pmod(F.xxhash64("doc_id", "sum_a"), F.col("blocks")).cast("int")
    pairs = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sides = [F.least("block", "other").alias("left_block"), F.greatest("block", "other").alias("right_block")]
    pairs = pairs.select("component", "band", *sides, "block", "doc_id", "n_shingles", "copies", "held")
    # The members arrive dealt by component; without this, one task would compare all blocks of a large one.
    key = ["component", "left_block", "right_block"]
    return pairs.repartition(*key).groupBy(*key).applyInArrow(compare_block(similar, percent), "band int, a long, b long, links long")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Links documents whose sets of `words`-word shingles have a Jaccard similarity of `percent` / 100 or more.

    Returns (doc_id, n_shingles, component_id, n_links) for each row of docs
    (doc_id, text); component_id is the smallest doc_id that links reach, and
    n_links counts the directly linked other documents. A-Z are lower-cased.
    A text with fewer words is one shingle; a null text or one without words
    links with nothing. Rows that share a doc_id count as one document with
    several texts. A null doc_id stays null and links with nothing.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent must be from 67 to 100: a partner may then be one size band away at most")
    return saved_result(docs.sparkSession, lambda: _groups(docs, words, percent), "groups")


def _groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    named = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    rows = saved(set_signatures(docs, words), "signatures")
    same = ["n_shingles", "sum_a", "sum_b"]
    sized = rows.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy(*same)
    classes = saved(sized.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("sketch").alias("sketch")), "classes")
    rows, firsts = rows.drop("sketch"), classes.drop("sketch")
    first = rows.where("doc_id IS NOT NULL").join(firsts, same).select("doc_id", "first_id")
    shingles = rows.agg(F.sum("n_shingles")).first()[0] or 0
    edges = candidate_edges(named, words, percent, max(LEAST_BINS, shingles // BIN_SHINGLES))
    edges = edges.join(first.toDF("a", "first_a"), "a").join(first.toDF("b", "first_b"), "b").select("band", F.col("first_a").alias("a"), F.col("first_b").alias("b"))

    about = ["component", "band", F.col("first_id").alias("doc_id"), *same, "copies"]
    sketched = clustered(edges).join(classes, "first_id").select(*about, F.col("sketch").alias("held"))
    # A sketch is far smaller than its set, so that its blocks may be larger.
    likely = compared_blocks(with_blocks(sketched, 4 * BLOCK_SHINGLES), similar_sketches, percent)
    members = with_blocks(clustered(likely.select("band", "a", "b")).join(firsts, "first_id").select(*about), BLOCK_SHINGLES)

    def sets_of(batches):
        for batch, sets in _with_sets(batches, words):
            kept = batch.drop_columns(["text"])
            sums = np.array([int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets])
            own = pa.array(sums == batch.column("sum_a").to_numpy())
            yield kept.append_column("held", pa.array([s.tobytes() for s in sets], pa.binary())).filter(own)

    member_type = "doc_id long, component long, band int, n_shingles long, sum_a long, sum_b long, copies long, blocks int"
    full = members.select("doc_id", "component", "band", *same, "copies", "blocks").join(named, "doc_id")
    full = full.mapInArrow(sets_of, f"{member_type}, held binary").dropDuplicates(["component", "doc_id", *same])
    compared = saved(compared_blocks(full, similar_sets, percent), "compared")

    # A document's own copies are linked with it as well, and so are the texts that share an id.
    shared = rows.join(firsts, same).where("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = components(compared.select("a", "b").union(shared))
    links = compared.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    return (
        rows.join(firsts, same, "left")
        .join(links, "first_id", "left")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        )
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups the documents table by 3-word shingles at a Jaccard similarity of 0.9."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return near_duplicate_groups(docs, words=3, percent=90)
