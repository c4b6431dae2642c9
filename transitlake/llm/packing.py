"""Packs tokenised documents into as few fixed-length training sequences as it can.

Pieces are dealt into shards. For each shard, islands evolve packings with a
grouping genetic algorithm: a child takes whole well-filled sequences from one
parent, keeps the other parent's sequences that share no piece with them, and
places the displaced pieces by best fit. If small gaps alone then keep it from
the lower bound, sequences with gaps are filled anew. After each epoch an island
passes its best packing on to the next.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import chain
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.llm.tables import saved
from transitlake.llm.tokens import PieceEncoder, tokenizer_path
from transitlake.llm.words import text_slices

SHARD_PIECES, ISLANDS, EPOCHS, POPULATION = 8192, 4, 3, 10
# An epoch ends once so many generations in a row have not improved the best packing.
PATIENCE = 60

Packing = list[list[int]]


# A sequence's room and number as one integer: room * NUMBERS + number.
NUMBERS = 1 << 32


def sums(packing: Packing, values: np.ndarray) -> np.ndarray:
    """For each sequence, the sum of its pieces' values."""
    ends = np.cumsum(np.fromiter(map(len, packing), np.int64, len(packing)))
    pieces = np.fromiter(chain.from_iterable(packing), np.int64)
    return np.diff(np.append(0, np.cumsum(values[pieces]))[ends], prepend=0)


def best_fit(bins: Packing, pieces: list[int], lengths: Sequence[int], capacity: int) -> Packing:
    """Puts each piece, longest first, where it leaves the least room; opens a new sequence if it fits nowhere."""
    bins, lengths, pieces = [list(b) for b in bins], np.asarray(lengths), np.asarray(pieces, np.int64)
    pieces = pieces[np.argsort(-lengths[pieces], kind="stable")]
    sizes = (lengths[pieces].astype(np.int64) * NUMBERS).tolist()
    room = (capacity - sums(bins, lengths)) * NUMBERS + np.arange(len(bins))
    # Sequences too full for the shortest piece are left out, which keeps the list of open ones short.
    least = sizes[-1] if sizes else 0
    room = np.sort(room[room >= least]).tolist()
    for i, size in zip(pieces.tolist(), sizes, strict=True):
        at = bisect_left(room, size)
        if at < len(room):
            left = room.pop(at)
            bins[left % NUMBERS].append(i)
        else:
            left = capacity * NUMBERS + len(bins)
            bins.append([i])
        if left - size >= least:
            insort(room, left - size)
    return bins


def fitness(packing: Packing, lengths: Sequence[int]) -> tuple[int, int]:
    """Fewer sequences are better, then more uneven ones, which leave larger gaps to fill."""
    return len(packing), -int((sums(packing, np.asarray(lengths)) ** 2).sum())


def fill_up(pieces: list[int], lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Fills one sequence after another with the longest piece left and those others that leave the least room."""
    rest = sorted(pieces, key=lengths.__getitem__, reverse=True)
    sizes = [int(lengths[i]) for i in rest]
    within = (2 << capacity) - 1
    while rest:
        # Pieces before this one are too long to stand beside the first.
        start = max(1, bisect_left(sizes, sizes[0] - capacity, key=neg))
        # Bit n of reached[k] tells whether the first piece and some of the next k from there have n tokens together.
        reached = [1 << sizes[0]]
        for at in range(start, len(sizes)):
            if reached[-1] >> capacity:
                break
            reached.append((reached[-1] | reached[-1] << sizes[at]) & within)
        total, own = reached[-1].bit_length() - 1, []
        for k in range(len(reached) - 1, 0, -1):
            if not reached[k - 1] >> total & 1:
                total -= sizes.pop(start + k - 1)
                own.append(rest.pop(start + k - 1))
        sizes.pop(0)
        yield [rest.pop(0), *own]


def without_gaps(packing: Packing, lengths: np.ndarray, capacity: int) -> Packing:
    """Meets the lower bound where gaps too small for any piece leave a packing one sequence above it.

    The sequences with gaps are filled anew, together with as many full ones, those of the most and so the shortest pieces.
    """
    fill = sums(packing, lengths)
    spare = (len(packing) - 1) * capacity - int(fill.sum())
    if not 0 <= spare < capacity:
        return packing
    full = sorted((packing[k] for k in np.flatnonzero(fill == capacity).tolist()), key=len)
    uneven = [packing[k] for k in np.flatnonzero(fill < capacity).tolist()]
    stay = max(0, len(full) - len(uneven))
    anew = full[:stay]
    for b in fill_up(list(chain(*uneven, *full[stay:])), lengths, capacity):
        spare -= capacity - int(lengths[b].sum())
        if spare < 0:
            return packing
        anew.append(b)
    return anew


def crossover(giver: Packing, taker: Packing, lengths: Sequence[int], capacity: int, rng: np.random.Generator) -> Packing:
    """Injects well-filled sequences of one packing whole into the other."""
    lengths = np.asarray(lengths)
    fill = sums(giver, lengths) / capacity
    chosen = np.flatnonzero(fill >= np.quantile(fill, 0.5))
    injected = [giver[k] for k in chosen[rng.random(len(chosen)) < 0.3].tolist()]
    inside = np.zeros(len(lengths), bool)
    inside[list(chain.from_iterable(injected))] = True
    shared = sums(taker, inside) > 0
    displaced = np.fromiter(chain.from_iterable(taker[k] for k in np.flatnonzero(shared).tolist()), np.int64)
    displaced = displaced[~inside[displaced]].tolist()
    # The emptiest sequences are opened as well, so that their pieces can fill gaps elsewhere.
    kept = np.flatnonzero(~shared)
    kept = [taker[k] for k in kept[np.argsort(sums(taker, lengths)[kept], kind="stable")].tolist()]
    opened = len(kept) // 50 + 1
    displaced += chain.from_iterable(kept[:opened])
    return without_gaps(best_fit(injected + kept[opened:], displaced, lengths, capacity), lengths, capacity)


def evolve(population: list[Packing], lengths: list[int], capacity: int, rng: np.random.Generator) -> list[Packing]:
    """Generations of crossover, best packing first, until that reaches the lower bound or no longer improves.

    A child as fit as a member it would stand beside is left out, so that the population stays mixed.
    """
    least = -(-sum(lengths) // capacity)
    ranked = sorted((fitness(p, lengths), k, p) for k, p in enumerate(population))
    while len(ranked) < POPULATION and not (ranked and ranked[0][0][0] == least):
        order = rng.permutation(len(lengths)).tolist()
        head = len(order) * len(ranked) // (2 * POPULATION)
        start = best_fit([], order[:head], lengths, capacity)
        packing = best_fit(start, order[head:], lengths, capacity)
        insort(ranked, (fitness(packing, lengths), len(ranked), packing))
    born = idle = 0
    while idle < PATIENCE and ranked[0][0][0] > least:
        best = ranked[0][0]
        giver, taker = rng.choice(len(ranked), 2, replace=False)
        child = crossover(ranked[giver][2], ranked[taker][2], lengths, capacity, rng)
        fit = fitness(child, lengths)
        if all(fit != other for other, _, _ in ranked):
            insort(ranked, (fit, POPULATION + born, child))
            del ranked[POPULATION:]
        born += 1
        idle = 0 if ranked[0][0] < best else idle + 1
    return [p for _, _, p in ranked]


def _write(packing: Packing, n: int) -> bytes:
    """The sequence number and place in it of each piece."""
    at = np.empty((n, 2), np.int32)
    for k, b in enumerate(packing):
        for place, i in enumerate(b):
            at[i] = k, place
    return at.tobytes()


def _read(data: bytes) -> Packing:
    at = np.frombuffer(data, np.int32).reshape(-1, 2)
    order = np.lexsort((at[:, 1], at[:, 0]))
    return [b.tolist() for b in np.split(order, np.flatnonzero(np.diff(at[order, 0])) + 1)]


STATE = "shard long, island int, lengths binary, packing binary, n_sequences int"


def _epoch(capacity: int, epoch: int):
    """Evolves each island from its own packing and the one that its neighbour passed on."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], np.int32).tolist()
                rng = np.random.default_rng([epoch, row["island"], abs(row["shard"])])
                start = [_read(p) for p in (row["packing"], row["migrant"]) if p]
                best = evolve(start, lengths, capacity, rng)[0]
                row |= {"packing": _write(best, len(lengths)), "n_sequences": len(best)}
                yield pa.RecordBatch.from_pylist([{k: row[k] for k in ("shard", "island", "lengths", "packing", "n_sequences")}], SCHEMA)

    return run


SCHEMA = pa.schema([("shard", pa.int64()), ("island", pa.int32()), ("lengths", pa.binary()), ("packing", pa.binary()), ("n_sequences", pa.int32())])


def token_pieces(docs: DataFrame, path: str, end_id: int, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and end id, cut only where they exceed a sequence."""

    def run(batches):
        encoder = PieceEncoder.open(path)
        for batch in text_slices(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True):
                ids += end_id.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds sequence_id and offset to pieces (doc_id, piece, length, ...): sequences hold at most `capacity` tokens without gaps.

    Pieces of full length are sequences of their own. The others are dealt
    evenly into shards of about 8192 pieces; only their lengths travel.
    """
    pieces = saved(pieces, "pieces")
    open_pieces = pieces.where(F.col("length") < capacity)
    shards = max(1, round(open_pieces.count() / SHARD_PIECES))
    # The running row number deals equal rows out evenly as well.
    numbered = open_pieces.withColumn("shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)))
    order = Window.partitionBy("shard").orderBy(*pieces.columns)
    numbered = saved(numbered.withColumn("place", F.row_number().over(order) - 1), "numbered")

    def lengths_of(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        lengths = table.column("length").to_numpy().astype(np.int32).tobytes()
        row = {"shard": table.column("shard")[0].as_py(), "lengths": lengths, "packing": None, "n_sequences": None}
        return pa.Table.from_pylist([row | {"island": i} for i in range(ISLANDS)], SCHEMA)

    state = numbered.select("shard", "place", "length").groupBy("shard").applyInArrow(lengths_of, STATE)
    state = state.withColumn("migrant", F.lit(None).cast("binary"))
    for epoch in range(EPOCHS):
        # A few islands a task, however small their rows are.
        state = saved(state.repartition(1 + ISLANDS * shards // 4, "shard", "island").mapInArrow(_epoch(capacity, epoch), STATE), "islands")
        elite = state.select("shard", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("packing").alias("migrant"))
        best, state = state, state.join(elite, ["shard", "island"])

    def placed(table: pa.Table) -> pa.Table:
        row = min(table.to_pylist(), key=lambda r: (r["n_sequences"], r["island"]))
        lengths, packing = np.frombuffer(row["lengths"], np.int32), _read(row["packing"])
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for k, b in enumerate(packing):
            sequence[b], offset[b] = k, np.cumsum(lengths[b]) - lengths[b]
        shard = np.full(len(lengths), row["shard"])
        return pa.table({"shard": shard, "place": np.arange(len(lengths), dtype=np.int32), "sequence_id": 2 * (sequence * shards + shard), "offset": offset})

    places = best.groupBy("shard").applyInArrow(placed, "shard long, place int, sequence_id long, offset long")
    packed = numbered.join(places, ["shard", "place"]).select(*pieces.columns, "sequence_id", "offset")
    full = pieces.where(F.col("length") >= capacity)
    return packed.union(full.select("*", 2 * F.monotonically_increasing_id() + 1, F.lit(0).cast("long")))


def pack_documents(docs: DataFrame, path: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Packs docs (doc_id, text) into sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset. A null or empty text is its end id alone. A null or
    repeated doc_id is packed like any other row.
    """
    return pack_pieces(token_pieces(docs, path, end_id, capacity), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs the documents table into sequences of 2048 tokens."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))
