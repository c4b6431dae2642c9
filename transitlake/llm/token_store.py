"""Stores the token ids of documents as raw numbers, with constant-time access by document key.

Documents are written in key order, one shard file for each range of keys. A
shard file holds the ids of its documents one after the other, then an index
as an Arrow stream, then the index's length in eight bytes. The index is a
minimal perfect hash of the keys: it gives each key a slot of its own, and the
slot holds a fingerprint of the key and the number of its record. A key that
is not in the shard gives a slot whose fingerprint differs, but for one in
four billion.
"""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.llm.tables import saved
from transitlake.llm.shared_files import new_folder, store_of
from transitlake.llm.tokens import PieceEncoder, tokenizer_path
from transitlake.llm.words import MIX, mix, text_slices

READ_BYTES = 8 << 20


def key_hashes(keys: pa.Array) -> np.ndarray:
    """A 64-bit hash for each record of sorted keys; equal or null keys are told apart by their order."""
    values = keys.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
    null = keys.is_null().to_numpy(zero_copy_only=False)
    new = np.r_[True, (values[1:] != values[:-1]) | (null[1:] != null[:-1])][: len(values)]
    copy = np.arange(len(values)) - np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))
    return mix(mix(values) + copy.astype(np.uint64) * MIX + null.astype(np.uint64))


class PerfectHash:
    """Gives each of n different hashes its own number below n.

    Each level is a bit table of twice the hashes that are left. A hash that is
    alone at its place there sets the bit; the others go on to the next level.
    The number of a hash is the count of bits set before its own.
    """

    def __init__(self, tables: list[np.ndarray]):
        self.tables = tables
        self.before = np.cumsum([0, *(int(t.sum()) for t in tables)])
        self.ranks = [np.cumsum(t) - 1 for t in tables]

    @staticmethod
    def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(hashes ^ mix(np.array([level], np.uint64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        tables = []
        while len(hashes):
            places = cls._places(hashes, len(tables), 2 * len(hashes) + 6)
            tables.append(np.bincount(places, minlength=2 * len(hashes) + 6) == 1)
            hashes = hashes[~tables[-1][places]]
        return cls(tables)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's number; -1 if no level has its bit."""
        slots, open_ = np.full(len(hashes), -1), np.arange(len(hashes))
        for level, table in enumerate(self.tables):
            places = self._places(hashes[open_], level, len(table))
            hit = table[places]
            slots[open_[hit]] = self.before[level] + self.ranks[level][places[hit]]
            open_ = open_[~hit]
        return slots


def _index(keys: pa.Array, counts: np.ndarray, width: int) -> bytes:
    """The index of a shard: keys and first ids in record order, fingerprints and record numbers in slot order."""
    hashes = key_hashes(keys)
    lookup = PerfectHash.build(hashes)
    record = np.argsort(lookup.find(hashes))
    table = pa.table(
        {
            "key": keys,
            "first_id": np.cumsum(counts) - counts,
            "n_ids": counts,
            "fingerprint": (hashes[record] >> np.uint64(32)).astype(np.uint32),
            "record": record,
        }
    )
    levels = b"".join(len(t).to_bytes(8, "little") + np.packbits(t).tobytes() for t in lookup.tables)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema.with_metadata({"levels": levels, "width": str(width)})) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class Shard:
    """Reads one shard file."""

    def __init__(self, path: str):
        store, inside = store_of(path)
        self.file = store.open_input_file(inside)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        table = pa.ipc.open_stream(self.file.read_at(length, size - 8 - length)).read_all().combine_chunks()
        self.width, data, tables = int(table.schema.metadata[b"width"]), table.schema.metadata[b"levels"], []
        while data:
            bits = int.from_bytes(data[:8], "little")
            end = 8 + -(-bits // 8)
            tables.append(np.unpackbits(np.frombuffer(data[8:end], np.uint8), count=bits).astype(bool))
            data = data[end:]
        self.lookup, self.keys = PerfectHash(tables), table.column("key").combine_chunks()
        self.first, self.counts, self.fingerprints, self.records = (table.column(c).to_numpy() for c in ("first_id", "n_ids", "fingerprint", "record"))

    def records_of(self, hashes: np.ndarray) -> np.ndarray:
        """The record of each key hash, or -1 where the shard does not hold it."""
        slots = self.lookup.find(hashes)
        known = (slots >= 0) & (self.fingerprints[slots] == (hashes >> np.uint64(32)).astype(np.uint32))
        return np.where(known, self.records[slots], -1)

    def ids(self, record: int) -> np.ndarray:
        """The ids of one record, as unsigned 32-bit numbers."""
        data = self.file.read_at(int(self.counts[record]) * self.width, int(self.first[record]) * self.width)
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")


def write_token_store(docs: DataFrame, path: str, end_id: int, width: int = 4) -> DataFrame:
    """Encodes docs (doc_id, text) and writes them in doc_id order to shard files of a new shared folder.

    Returns the shards: (file, first_key, last_key, n_documents, n_ids, start),
    where start counts the ids of all earlier shards. Each document ends with
    end_id; a null text is that id alone. `width` is the bytes of an id on
    disk. Null doc_ids come first, and rows that share one are kept side by
    side. A repeated task writes another file, which no shard row names.
    """
    folder = new_folder(docs.sparkSession, "tokens")

    def run(batches):
        encoder, keys, counts, file = PieceEncoder.open(path), [], [], None
        for batch in text_slices(batches, "text"):
            if file is None:
                name = f"{folder}/{uuid.uuid4().hex}.ids"
                store, inside = store_of(name)
                file = store.open_output_stream(inside)
            coded = [ids + end_id.to_bytes(4, "little") for ids in encoder.encode(batch.column("text").to_pylist())]
            keys.append(batch.column("doc_id"))
            counts += [len(ids) // 4 for ids in coded]
            file.write(np.frombuffer(b"".join(coded), "<u4").astype(f"<u{width}").tobytes())
        if file is not None:
            keys = pa.concat_arrays(keys)
            index = _index(keys, np.array(counts, np.int64), width)
            file.write(index + len(index).to_bytes(8, "little"))
            file.close()
            row = {"file": name, "first_key": keys[0].as_py(), "last_key": keys[-1].as_py(), "n_documents": len(keys), "n_ids": sum(counts)}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("file", pa.string()), *((c, pa.int64()) for c in list(row)[1:])]))

    # The text's hash splits a doc_id that very many rows share.
    order = ["doc_id", F.hash("text")]
    ranges = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    shards = saved(ranges.mapInArrow(run, "file string, first_key long, last_key long, n_documents long, n_ids long"), "shards")
    # One row a file: the running total is the only step that sees all shards at once.
    earlier = Window.orderBy(F.col("first_key").asc_nulls_first(), F.col("last_key").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def read_token_store(shards: DataFrame) -> DataFrame:
    """Looks up every key of every shard: (doc_id, start, n_tokens, ids_crc32), start counting all earlier ids."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["file"])
                records = shard.records_of(key_hashes(shard.keys))
                sums = [zlib.crc32(shard.ids(r)) for r in records.tolist()]
                columns = [shard.keys, pa.array(row["start"] + shard.first[records]), pa.array(shard.counts[records]), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = shards.select("file", "start").repartition(shards.sparkSession.sparkContext.defaultParallelism * 4, "file")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def find_documents(shards: DataFrame, keys: DataFrame) -> DataFrame:
    """The ids of the documents named by keys (doc_id): (doc_id, ids). Unknown and null keys give no row; of repeated ones, the first record counts.

    Only the shards whose key range holds a wanted key are opened, and only the wanted documents' ids are read.
    """

    def run(table: pa.Table) -> pa.Table:
        shard, found = Shard(table.column("file")[0].as_py()), {}
        wanted = pa.array(np.unique(table.column("doc_id").to_numpy()))
        for key, record in zip(wanted.to_pylist(), shard.records_of(key_hashes(wanted)).tolist(), strict=True):
            if record >= 0:
                found[key] = shard.ids(record).astype(np.int64)
        return pa.table({"doc_id": pa.array(list(found), pa.int64()), "ids": pa.array(list(found.values()), pa.list_(pa.int64()))})

    # A range join: the list of shards has one row a file and is the side that Spark sends around.
    wanted = keys.select("doc_id").where("doc_id IS NOT NULL").distinct()
    held = wanted.join(shards, F.col("doc_id").between(F.coalesce("first_key", F.lit(-(2**63))), F.col("last_key")))
    return held.select("file", "doc_id").groupBy("file").applyInArrow(run, "doc_id long, ids array<long>").dropDuplicates(["doc_id"])


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the documents table as token ids of two bytes each, and reads every document back by its key."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return read_token_store(write_token_store(docs, tokenizer_path("byte_bpe_50k.json"), end_id=2, width=2))
