"""Finds the nearest vectors by binary codes, with one index for each part of the code.

Rotations learned from a sample turn a vector into bits that keep its
direction. The code is split into parts of 16 bits. Two codes that differ in at
most r bits differ in at most r / parts bits in one part at least, so looking
through each part's distinct values finds every code within r. The vectors
found are then ranked by their inner product.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.llm.tables import saved

PART_BITS = 16
# Vectors and queries that one task compares.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096


class BinaryCodes:
    """Maps vectors to bits: the signs after centring and several learned rotations."""

    def __init__(self, sample: np.ndarray, neighbours: int, bits: int = 256, steps: int = 25, kept: float = 0.99):
        """Fits the rotations, and the radius within which this share of the sample's true neighbours lie."""
        rng = np.random.default_rng(7)
        self.mean = sample.mean(axis=0)
        centred, size = sample - self.mean, sample.shape[1]
        turns = []
        for _ in range(-(-bits // size)):
            turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
            for _ in range(steps):
                # The rotation that brings the vectors closest to the corners they are nearest to.
                left, _, right = np.linalg.svd(np.where(centred @ turn > 0, 1.0, -1.0).T @ centred)
                turn = (left @ right).T
            turns.append(turn)
        self.turns = np.concatenate(turns, axis=1)[:, :bits]
        some = sample[:: max(1, len(sample) // 300)]
        codes, own = self.encode(sample), self.encode(some)
        near = np.argsort(-(some @ sample.T), axis=1)[:, 1 : neighbours + 1]
        apart = [distances(own[i : i + 1], codes[near[i]])[0] for i in range(len(some))]
        self.radius = int(np.quantile(np.concatenate(apart), kept)) if len(sample) > 1 else bits

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """(vectors, parts) of unsigned 16-bit numbers."""
        return np.packbits((vectors - self.mean) @ self.turns > 0, axis=1).view(np.uint16)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of different bits of every pair of codes."""
    return sum(np.bitwise_count(x[:, None] ^ y).astype(np.uint16) for x, y in zip(a.T, b.T, strict=True))


class MultiIndex:
    """Each part's distinct values, with the codes that have them."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.parts = [np.unique(part, return_inverse=True) for part in codes.T]

    def within(self, queries: np.ndarray, radius: int) -> np.ndarray:
        """Whether each code is within the radius of each query: only codes near in some part are compared whole."""
        near = np.zeros((len(queries), len(self.codes)), bool)
        for part, (values, of) in enumerate(self.parts):
            near |= (np.bitwise_count(values ^ queries[:, part, None]) <= radius // len(self.parts))[:, of]
        for i, row in enumerate(near):
            at = np.flatnonzero(row)
            row[at] = distances(queries[i : i + 1], self.codes[at])[0] <= radius
        return near


def usable(vector: Column) -> Column:
    """Not null, not zero, and without null, infinite or undefined components."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, sample_vectors: int = 5000) -> DataFrame:
    """The k vectors (vec_id, embedding) with the largest inner product with each query (vec_id, embedding).

    Returns (query_id, rank, vec_id, score); ties go to the smaller vec_id, and
    a query never finds its own vec_id. Unusable vectors take no part, and of
    rows with the same vec_id one does. All vectors must have the same length.
    The codes are fitted on sample_vectors vectors, chosen by the hash of their
    id; every vector is indexed. Where fewer than k codes lie within the radius
    in a block of vectors, the block's k nearest codes are ranked.
    """
    clean = lambda df: df.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    vectors, queries = saved(clean(vectors), "vectors"), saved(clean(queries), "queries")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_vectors).collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], schema)
    codes = BinaryCodes(np.array([r.embedding for r in sample], np.float64), k)

    def search(table: pa.Table) -> pa.Table:
        ids, asks = table.column("vec_id").to_numpy(), table.column("asks").to_numpy()
        data = np.array(table.column("embedding").combine_chunks().flatten(), np.float64).reshape(len(ids), -1)
        order = np.flatnonzero(~asks)
        order = order[np.argsort(ids[order])]
        held, held_ids, index = data[order], ids[order], MultiIndex(codes.encode(data[order]))
        asking = np.flatnonzero(asks)
        found: list[tuple] = []
        for some in np.split(asking, range(64, len(asking), 64)) if len(order) else []:
            own = codes.encode(data[some])
            near = index.within(own, codes.radius)
            for i, q in enumerate(some):
                at = np.flatnonzero(near[i] & (held_ids != ids[q]))
                if len(at) < k:
                    apart = np.where(held_ids == ids[q], 10_000, distances(own[i : i + 1], index.codes)[0])
                    at = np.sort(np.argsort(apart, kind="stable")[: min(k, int((apart < 10_000).sum()))])
                scores = held[at] @ data[q]
                top = np.argsort(-scores, kind="stable")[:k]
                found.append((np.full(len(top), ids[q]), held_ids[at[top]], scores[top]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    n, m = -(-vectors.count() // BLOCK_VECTORS), max(1, -(-queries.count() // BLOCK_QUERIES))
    deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    blocks = vectors.select("vec_id", "embedding", F.lit(False).alias("asks"), deal(n).alias("block"), every(m).alias("asked"))
    blocks = blocks.union(queries.select("vec_id", "embedding", F.lit(True), every(n), deal(m)))
    best = blocks.repartition(n * m, "block", "asked").groupBy("block", "asked").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
