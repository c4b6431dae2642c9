"""Clusters vectors around centroids, scanning only those whose nearest centroid may have changed.

Every vector carries an upper bound of the distance to its own centroid and a
lower bound of the distance to all others. When centroids move, the lower bound
has to give way. All vectors of a cluster lie in a sphere around its old
centroid, and in the plane of that centroid and another one's old and new place
the angle under which the sphere is seen limits how much nearer the other one
can have come to any of them. That is less than its whole way, often nothing. A
vector whose upper bound stays below its lower bound keeps its cluster; the
others are compared with the centroids exactly, in whole numbers.
"""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.tables import remove, saved, stored

# Squared distances of vectors with larger components would not fit in 64 bits.
LARGEST_COMPONENT = 100_000
STATE = "vec_id long, vector array<int>, cluster int, upper double, lower double"
ROWS_AT_ONCE = 8192


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to a vector within `radius` of its old centroid.

    For a vector x and a centroid that moves from p to q with middle m,
    |x - p| - |x - q| is at most |q - p| times the cosine of the angle at m
    between x and q. Over a sphere the cosine is largest on the rim that is
    turned to q, in the plane of the sphere's centre, p and q.
    """
    way = (new - old).astype(np.float64)
    length = np.linalg.norm(way, axis=1)
    from_middle = old[:, None, :] - (old + new)[None] / 2
    distance = np.linalg.norm(from_middle, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.clip(np.einsum("ajd,jd->aj", from_middle, way) / (distance * length), -1, 1)
        sine_of_sphere = radius[:, None] / distance
        sine, cosine_of_sphere = np.sqrt(1 - cosine**2), np.sqrt(np.maximum(0, 1 - sine_of_sphere**2))
        rim = cosine * cosine_of_sphere + sine * sine_of_sphere
    # The sphere holds the middle, or a point straight ahead of it.
    ahead = ~(distance > radius[:, None]) | (cosine >= cosine_of_sphere)
    # A little is added for rounding.
    nearer = length * np.where(ahead, 1, np.clip(rim + 1e-7, 0, 1))
    nearer[:, length == 0] = 0
    np.fill_diagonal(nearer, 0)
    return nearer.max(axis=1)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances (vectors, centroids) of whole numbers."""
    return np.stack([np.einsum("nd,nd->n", apart, apart) for apart in (vectors - c for c in centroids)], axis=1)


def _batches(batches, dimensions: int):
    """Bounded slices of Arrow batches with their vectors as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part, part.column("vector").flatten().to_numpy().reshape(-1, dimensions).astype(np.int64)


def _assigned(state: DataFrame, centroids: np.ndarray, drift: np.ndarray | None, looser: np.ndarray | None) -> DataFrame:
    """The state after every vector went to its nearest centroid; without drift all are compared."""

    def run(batches):
        for part, vectors in _batches(batches, centroids.shape[1]):
            cluster, upper, lower = (part.column(c).to_numpy(zero_copy_only=False).copy() for c in ("cluster", "upper", "lower"))
            unsure = np.arange(len(vectors))
            if drift is not None:
                upper, lower = upper + drift[cluster], lower - looser[cluster]
                unsure = np.flatnonzero(~sure(upper, lower))
                apart = vectors[unsure] - centroids[cluster[unsure]]
                upper[unsure] = np.sqrt(np.einsum("nd,nd->n", apart, apart))
                unsure = unsure[~sure(upper[unsure], lower[unsure])]
            if len(unsure):
                squared = squared_distances(vectors[unsure], centroids)
                # Of equally near centroids argmin takes the first.
                cluster[unsure] = squared.argmin(axis=1)
                nearest = np.sqrt(np.sort(squared, axis=1))
                upper[unsure], lower[unsure] = nearest[:, 0], nearest[:, 1] if len(centroids) > 1 else np.inf
            columns = [part.column("vec_id"), part.column("vector"), *(pa.array(c) for c in (cluster.astype(np.int32), upper, lower))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "cluster", "upper", "lower"])

    return state.mapInArrow(run, STATE)


def sure(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Whether the bounds show, beyond rounding errors, that the own centroid is nearer than any other."""
    return upper + 1e-6 + 1e-12 * np.abs(lower) < lower


def _moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centroids as the rounded-down means of their vectors, and the radius of each cluster's sphere.

    Each task sends one row for a cluster and component (-1: the number of vectors).
    """
    count, dimensions = centroids.shape

    def run(batches):
        totals, radius = np.zeros((count, dimensions + 1), np.int64), np.zeros(count)
        for part, vectors in _batches(batches, dimensions):
            cluster = part.column("cluster").to_numpy()
            for k in np.unique(cluster):
                own = cluster == k
                totals[k] += np.r_[vectors[own].sum(axis=0), own.sum()]
                radius[k] = max(radius[k], part.column("upper").to_numpy()[own].max())
        keys, places = np.indices(totals.shape, np.int32)
        places[:, -1] = -1
        columns = [keys.ravel(), places.ravel(), totals.ravel(), np.repeat(radius, dimensions + 1)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "place", "total", "radius"])

    parts = state.mapInArrow(run, "cluster int, place int, total long, radius double")
    rows = parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.max("radius").alias("radius")).collect()
    totals, radius, new = {(r.cluster, r.place): int(r.total) for r in rows}, np.zeros(count), centroids.copy()
    for r in rows:
        radius[r.cluster] = r.radius
        if r.place >= 0 and totals[r.cluster, -1]:
            new[r.cluster, r.place] = totals[r.cluster, r.place] // totals[r.cluster, -1]
    return new, radius


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Lloyd's clustering of vectors (vec_id, embedding); returns (vec_id, cluster, distance) per vector, and the centroids.

    Each component x becomes the whole number floor(scale * x), so that results do
    not depend on the order of additions; distance is the squared one. The first
    centroids are the vectors whose `seed:vec_id` has the smallest SHA-256 hashes.
    A round assigns all vectors, ties to the smaller number, and moves every
    centroid that has vectors; the vectors are assigned once more at the end.

    Left out are vectors that are null or of another length, that hold null, NaN,
    infinite or larger components than LARGEST_COMPONENT, or that have no vec_id.
    Repeated rows count each time. With fewer vectors than `clusters`, each starts a
    cluster; without any, the result is empty. Other columns are not looked at.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST_COMPONENT))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    kept = vectors.where((F.size("embedding") == dimensions) & usable & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    state, folder = stored(kept.selectExpr("*", "0 AS cluster", "0D AS upper", "0D AS lower"), "vectors")
    first = state.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector").limit(clusters)
    centroids = np.array([r.vector for r in first.select("vector").collect()], np.int64).reshape(-1, dimensions)
    drift = looser = None
    for left in range(rounds if len(centroids) else 0, -1, -1):
        if len(centroids):
            # The vectors are read from the shared folder in every round, and the last round's files go.
            new, new_folder = stored(_assigned(state, centroids, drift, looser), "vectors")
            remove(spark, folder)
            state, folder = new, new_folder
        if left:
            moved, radius = _moved(state, centroids)
            drift, looser = np.linalg.norm(moved - centroids, axis=1), loosening(centroids, moved, radius)
            centroids = moved

    def distances(batches):
        for part, own in _batches(batches, dimensions):
            apart = own - centroids[part.column("cluster").to_numpy()]
            columns = [part.column("vec_id"), part.column("cluster"), pa.array(np.einsum("nd,nd->n", apart, apart))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    assigned = saved(state.mapInArrow(distances, "vec_id long, cluster int, distance long"), "clusters")
    remove(spark, folder)
    return assigned, centroids


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, its squared distance, the sums of these, and a digest of the cluster's centroid."""
    assigned, centroids = cluster_vectors(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")))
    digests = [(k, sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    about = named.join(sums, "cluster").withColumn("inertia", F.lit(total).cast("long"))
    # One row for each of the few clusters.
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
