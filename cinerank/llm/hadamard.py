"""Cluster integer vectors around centroids, searched by Walsh-Hadamard coefficients.

The transform of a vector keeps squared distances up to one factor, the number
of components. Its first coefficients hold sums over large blocks of
components, the last ones fine detail. A search adds up squared differences of
coefficients from coarse to fine. Each partial sum is a lower bound of the
distance, so a centroid whose partial sum exceeds the whole distance of another
is strictly worse and needs no more coefficients. Those that stay are compared
on all of them, which makes every assignment exact.

Spark reads the vectors once for each round; a task returns only the component
sums of its clusters. The driver holds nothing but the centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.text import read_table, stored

SIZE = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
SEED = 2
# After how many coefficients centroids are eliminated.
LEVELS = (4, 16, 32, SIZE)
BLOCK_ROWS = 4096
# Below this magnitude no sum of squared coefficients can exceed 64 bits.
EXACT = 1 << 21
GREATEST = (1 << 63) - 1


def transform_matrix(size: int = SIZE) -> np.ndarray:
    """The Walsh-Hadamard matrix with its rows from coarse to fine, by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1))]


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component as a long; values beyond 64 bits become the nearest long."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column, size: int = SIZE) -> Column:
    """Whether a vector has ``size`` components and each is a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def nearest(vectors: np.ndarray, centroids: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller one of ties, and the squared distance."""
    size = len(matrix)
    points, centres = vectors @ matrix.T, centroids @ matrix.T
    rows = np.repeat(np.arange(len(points)), len(centres))
    numbers = np.tile(np.arange(len(centres)), len(points))
    sums = np.zeros(len(rows), points.dtype)
    done = 0
    for level in LEVELS:
        gaps = points[rows, done:level] - centres[numbers, done:level]
        sums = sums + (gaps * gaps).sum(axis=1)
        done = level
        # The pairs of a row stay together, ordered by centroid.
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        least = np.repeat(np.minimum.reduceat(sums, starts), np.diff(starts, append=len(rows)))
        leaders = np.flatnonzero(sums == least)
        leaders = leaders[np.diff(rows[leaders], prepend=-1) != 0]
        if level < size:
            rest = points[rows[leaders], level:] - centres[numbers[leaders], level:]
            whole = sums[leaders] + (rest * rest).sum(axis=1)
            stay = sums <= whole[rows]
            rows, numbers, sums = rows[stay], numbers[stay], sums[stay]
    return numbers[leaders], sums[leaders] // size


def blocks(batches: Iterator[pa.RecordBatch], centroids: list[list[int]]) -> Iterator[tuple]:
    """Blocks of rows with their integer vectors, nearest centroids and distances."""
    matrix, centres = transform_matrix(), np.array(centroids, object)
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)
            greatest = max(int(vectors.max()), -int(vectors.min()), *(abs(c) for row in centroids for c in row))
            kind = np.int64 if greatest < EXACT else object
            vectors = vectors.astype(kind)
            yield part, vectors, *nearest(vectors, centres.astype(kind), matrix.astype(kind))


def cluster_sums(vectors: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Rows and componentwise sums of each cluster: cluster, n, sums."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), SIZE + 1), object)
        for _, rows, numbers, _ in blocks(batches, centroids):
            for number in np.unique(numbers):
                mine = rows[numbers == number]
                totals[number] += np.append(mine.sum(axis=0), len(mine)).astype(object)
        met = [i for i, row in enumerate(totals) if row[-1]]
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(met, pa.int32()),
            "sums": pa.array([[int(x) for x in totals[i]] for i in met], pa.list_(pa.decimal128(38, 0)))})

    parts = vectors.select("vector").mapInArrow(partial, "cluster int, sums array<decimal(38,0)>")
    return parts.groupBy("cluster").agg(*[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(SIZE + 1)])


def first_centroids(vectors: DataFrame, key: str, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose seeded key hash is smallest, in the order of the hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    return [list(r["vector"]) for r in vectors.orderBy(order, "vector").limit(clusters).select("vector").collect()]


def refine(vectors: DataFrame, centroids: list[list[int]], rounds: int) -> list[list[int]]:
    """Replace centroids by the floor of their clusters' means; empty clusters keep theirs."""
    for _ in range(rounds if centroids else 0):
        for row in cluster_sums(vectors, centroids).collect():
            *sums, n = [int(x) for x in row[1:]]
            centroids[row["cluster"]] = [s // n for s in sums]
    return centroids


def cluster_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, list[list[int]]]:
    """The cluster and squared distance of every usable vector, and the final centroids.

    Returns (key, cluster, distance) and the centroids' integer components by
    number. Rows whose vector is null, has another length or holds a null, NaN
    or infinite component are left out. Repeated rows are clustered one by one.
    With fewer rows than ``clusters`` each row starts a cluster; an empty table
    gives no rows and no centroids. Distances beyond 64 bits are given as the
    greatest long.
    """
    vectors = table.filter(usable(F.col(f"`{vector}`"))) \
        .select(F.col(f"`{key}`").alias("key"), quantised(F.col(f"`{vector}`")).alias("vector"))
    centroids = refine(vectors, first_centroids(vectors, "key", clusters, seed), rounds)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, numbers, distances in blocks(batches, centroids):
            yield pa.RecordBatch.from_arrays([
                part.column("key"), pa.array(numbers, pa.int32()),
                pa.array([min(int(d), GREATEST) for d in distances], pa.int64())], ["key", "cluster", "distance"])

    kind = vectors.schema["key"].dataType.simpleString()
    found = vectors.mapInArrow(assign, f"key {kind}, cluster int, distance bigint")
    return found.withColumnRenamed("key", key), centroids


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster all embeddings: each vector's cluster and distance, how tight the clusters are, and their centroids' hashes."""
    found, centroids = cluster_vectors(read_table(spark, base_dir, "embeddings"))
    found = stored(found)
    total = F.least(F.sum(F.col("distance").cast("decimal(38,0)")), F.lit(GREATEST)).cast("long")
    each = found.groupBy("cluster").agg(total.alias("cluster_inertia"))
    whole = found.agg(total.alias("inertia"))
    hashes = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    named = spark.createDataFrame(hashes, "cluster int, centroid_sha256 string")
    # One row for each centroid.
    return found.join(F.broadcast(each.join(named, "cluster").crossJoin(whole)), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
