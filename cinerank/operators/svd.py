"""Truncated SVD candidate generator.

The model factorises the user-centred rating matrix C (users x items, rating
minus the user's mean on rated cells, 0 elsewhere) as an MLlib ``RowMatrix``
of sparse per-user rows, so users are never bounded by one machine. For a
catalog of up to ``GRAMIAN_MAX_ITEMS`` items, C^T C is summed in one
distributed pass and its top eigenvectors are V. For larger catalogs a block
Lanczos iteration finds them from distributed products of C^T C with several
vectors at once, so it takes tens of passes, not one for each vector. The driver
holds a few hundred vectors of the catalog's length at most.

Predictions use U * Sigma = C * V, so a user's factor is z_u = sum_i c_ui v_i
and P(u, i) = mean_u + z_u . v_i. Nothing users x items is stored: factors are
kept and pairs are scored on demand.

Scoring all items for every user (the candidate pool) runs in ``mapInPandas``
with V broadcast to the executors. The broadcast is checked against
``max_broadcast_bytes``; a larger V is split into item chunks that are each
broadcast and scored in turn, and the per-chunk top lists are merged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from ..functions.ranking import top_n_per_key
from .candidates import CANDIDATES_PER_USER
from .sampling import catalog_positions

log = logging.getLogger(__name__)

MAX_FACTORS = 50
RATING_MIN, RATING_MAX = 1.0, 5.0
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
SCORE_USER_BLOCK = 256
# Users x items that a task scores at once; a longer catalog means fewer users, not more memory.
SCORE_CELLS = 2_000_000
# Up to this many items the Gramian C^T C (items x items) is summed in one
# distributed pass and decomposed on the driver; beyond it Lanczos iterations
# keep driver memory in proportion to the items.
GRAMIAN_MAX_ITEMS = 4096
# Vectors that one pass multiplies, and numbers that a task returns for them; a longer catalog means fewer vectors.
LANCZOS_WIDTH = 16
PRODUCT_CELLS = 2_000_000
# Rated cells that a task multiplies at once.
PRODUCT_ROWS = 50_000

USER_FACTOR_SCHEMA = StructType([
    StructField("userId", StringType()),
    StructField("user_mean", DoubleType()),
    StructField("factors", ArrayType(DoubleType())),
])

CANDIDATE_SCHEMA = StructType([
    StructField("userId", StringType()),
    StructField("rank", IntegerType()),
    StructField("itemid", StringType()),
    StructField("predicted_rating", DoubleType()),
    StructField("k", IntegerType()),
])


@dataclass
class SvdModel:
    """Factors of a fitted truncated SVD."""

    k: int
    singular_values: np.ndarray
    item_ids: np.ndarray            # item axis, ascending text order; row i of V
    v: np.ndarray                   # items x k right singular vectors
    user_factors: DataFrame         # userId, user_mean, factors (z_u = C_u . V)
    item_factors: DataFrame         # itemid, factors (row of V)
    n_users: int = 0
    meta: dict = field(default_factory=dict)

    def factor_table(self) -> DataFrame:
        """Both factor tables in one frame, tagged by side."""
        users = self.user_factors.select(F.lit("user").alias("side"), F.col("userId").alias("id"),
                                         "user_mean", "factors")
        items = self.item_factors.select(F.lit("item").alias("side"), F.col("itemid").alias("id"),
                                         F.lit(None).cast("double").alias("user_mean"), "factors")
        return users.unionByName(items)


def centered_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings minus the user's mean over the given rows; unrated cells are implicit zeros.

    The mean is a grouped aggregate joined back on the user, so a heavy account is
    combined map-side and its join partition can be split by adaptive execution.
    """
    means = ratings.groupBy("userId").agg(F.avg("rating").cast("double").alias("user_mean"))
    return ratings.join(means, "userId").select(
        "userId", "itemid", "rating", "user_mean",
        (F.col("rating") - F.col("user_mean")).cast("double").alias("centered"))


def factor_rank(n_users: int, n_items: int, n_factors: int = MAX_FACTORS) -> int:
    return min(n_factors, min(n_users, n_items) - 1)


def fit_svd(spark: SparkSession, ratings: DataFrame, items: DataFrame, n_users: int | None = None,
            n_factors: int = MAX_FACTORS) -> SvdModel:
    """Fit the truncated SVD of the centred matrix of ``ratings`` over the item axis ``items``.

    ``n_users`` is the size of the user axis (users without ratings are zero rows);
    it defaults to the distinct users of ``ratings``.
    """
    from pyspark.mllib.linalg import Vectors
    from pyspark.mllib.linalg.distributed import RowMatrix

    positions = catalog_positions(items)
    item_ids = np.array([r["itemid"] for r in positions.orderBy("idx").collect()], dtype=object)
    n_items = len(item_ids)
    cells = centered_ratings(ratings.join(positions.select("itemid"), "itemid", "left_semi"))
    cells = cells.join(positions, "itemid")
    rows = cells.groupBy("userId").agg(
        F.first("user_mean").alias("user_mean"),
        F.array_sort(F.collect_list(F.struct("idx", "centered"))).alias("cells")) \
        .select("userId", "user_mean", F.col("cells.idx").alias("idx"), F.col("cells.centered").alias("centered"))
    if n_users is None:
        n_users = rows.count()
    k = factor_rank(n_users, n_items, n_factors)

    if k >= 1:
        def to_vector(row):
            return Vectors.sparse(n_items, row["idx"], row["centered"])

        if n_items <= GRAMIAN_MAX_ITEMS:
            vectors = rows.select("idx", "centered").rdd.map(to_vector).persist()
            try:
                v, sigma = _top_right_singular(RowMatrix(vectors, numCols=n_items).computeGramianMatrix().toArray(), k)
            finally:
                vectors.unpersist()
        else:
            blocks = _cell_blocks(rows).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                v, sigma = leading_eigenvectors(lambda q: _gramian_product(blocks, q), n_items, k)
            finally:
                blocks.unpersist()
    else:
        v = np.zeros((n_items, 0))
        sigma = np.zeros(0)
    log.info("svd: %d users x %d items, k=%d, %d factors kept", n_users, n_items, k, v.shape[1])

    bc_v = spark.sparkContext.broadcast(v)
    user_factors = rows.mapInPandas(_user_factor_fn(bc_v), USER_FACTOR_SCHEMA)
    item_rows = [(str(item_ids[i]), [float(x) for x in v[i]]) for i in range(n_items)]
    item_factors = spark.createDataFrame(
        item_rows, StructType([StructField("itemid", StringType()), StructField("factors", ArrayType(DoubleType()))]))
    return SvdModel(k=k, singular_values=sigma, item_ids=item_ids, v=v, user_factors=user_factors,
                    item_factors=item_factors, n_users=n_users)


def _top_right_singular(gram: np.ndarray, k: int, rcond: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Top-k eigenvectors of C^T C (the right singular vectors of C) and sqrt eigenvalues.

    Like MLlib, singular values below ``rcond`` times the largest are dropped.
    """
    values, vectors = np.linalg.eigh(gram)
    order = np.argsort(values)[::-1][:k]
    values = np.clip(values[order], 0.0, None)
    sigma = np.sqrt(values)
    keep = sigma > rcond * (sigma[0] if len(sigma) else 0.0)
    return np.ascontiguousarray(vectors[:, order][:, keep]), sigma[keep]


def _cell_blocks(rows: DataFrame) -> RDD:
    """The matrix in blocks of whole rows: item, value and row of each cell, and the cells' order by item."""
    def to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["idx"].map(len).to_numpy()
            for _, part in batch.groupby(np.cumsum(lengths) // PRODUCT_ROWS):
                item, value = (np.concatenate(part[c].to_list()) for c in ("idx", "centered"))
                row = np.repeat(np.arange(len(part)), part["idx"].map(len))
                yield pd.DataFrame({"item": [item.astype(np.int32).tobytes()], "value": [value.astype(float).tobytes()],
                                    "row": [row.astype(np.int32).tobytes()], "by_item": [np.argsort(item, kind="stable").astype(np.int32).tobytes()]})

    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.select("idx", "centered").mapInPandas(to_blocks, "item binary, value binary, row binary, by_item binary").rdd \
        .map(lambda b: tuple(np.frombuffer(b[c], float if c == "value" else np.int32) for c in ("item", "value", "row", "by_item"))).coalesce(cores)


def _gramian_product(blocks: RDD, q: np.ndarray) -> np.ndarray:
    """C^T C q for several vectors at once, the columns of ``q``."""
    sent = blocks.context.broadcast(q)

    def multiply(cells: Iterator[tuple]) -> Iterator[np.ndarray]:
        q = sent.value
        total = np.zeros_like(q)
        for item, value, row, by_item in cells:
            by_row = np.add.reduceat(q[item] * value[:, None], np.nonzero(np.diff(row, prepend=-1))[0])
            items = item[by_item]
            starts = np.nonzero(np.diff(items, prepend=-1))[0]
            total[items[starts]] += np.add.reduceat(by_row[row[by_item]] * value[by_item, None], starts)
        yield total

    try:
        return blocks.mapPartitions(multiply).treeReduce(np.add, depth=1)
    finally:
        sent.destroy()


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], n: int, k: int, tolerance: float = 1e-10,
                         rcond: float = 1e-7, most_passes: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` leading eigenvectors of a symmetric positive matrix and the roots of their eigenvalues.

    ``product`` multiplies the n x n matrix with several vectors. This is the
    block Lanczos method with full orthogonalisation: when the basis is full, it
    starts again from its best vectors. Roots below ``rcond`` times the largest
    are rounding errors and are dropped.
    """
    width = max(1, min(LANCZOS_WIDTH, PRODUCT_CELLS // n, n - k))
    most = min(n, max(2 * k, k + 4 * width))
    basis = np.zeros((n, 0))
    small = np.zeros((0, 0))    # the matrix in terms of the basis
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((n, width)))[0]
    for number in range(1, most_passes + 1):
        if len(small) + width > most:
            keep = most - 2 * width
            basis, small = basis @ vectors[:, :keep], np.diag(values[:keep])
        basis = np.hstack([basis, block])
        new = product(block)
        part = basis.T @ new
        new -= basis @ part
        again = basis.T @ new
        new -= basis @ again
        part += again
        old = len(small)
        small = np.block([[small, part[:old]], [part[:old].T, (part[old:] + part[old:].T) / 2]])
        values, vectors = np.linalg.eigh(small)
        values, vectors = values[::-1], vectors[:, ::-1]
        block, rest = np.linalg.qr(new)
        # How far each product is from a multiple of its vector.
        error = np.linalg.norm(rest @ vectors[-rest.shape[1]:, :k], axis=0)
        if len(small) >= k and (error <= tolerance * max(values[0], 1e-300)).all() or len(small) + width > n:
            break
        # Directions that the products did not reach hold only rounding errors.
        block -= basis @ (basis.T @ block)
        block = np.linalg.qr(block)[0]
    log.info("lanczos: %d passes, %d vectors each", number, width)
    sigma = np.sqrt(np.clip(values[:k], 0.0, None))
    used = sigma > rcond * sigma[0]
    return np.ascontiguousarray(basis @ vectors[:, :k][:, used]), sigma[used]


def _user_factor_fn(bc_v):
    def compute(batches):
        v = bc_v.value
        for pdf in batches:
            factors = []
            for idx, centered in zip(pdf["idx"], pdf["centered"]):
                factors.append((np.asarray(centered, np.float64) @ v[np.asarray(idx, np.int64)]).tolist())
            yield pd.DataFrame({"userId": pdf["userId"], "user_mean": pdf["user_mean"].astype("float64"),
                                "factors": factors})
    return compute


def _dot(a: str, b: str):
    return F.aggregate(F.zip_with(F.col(a), F.col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def predict_pairs(model: SvdModel, pairs: DataFrame) -> DataFrame:
    """Add ``predicted`` = mean + z_u . v_i, unclipped; users outside the model score 0.

    Item factors are catalog sized and are broadcast by adaptive execution when
    under the broadcast threshold; user factors join on the user.
    """
    users = model.user_factors.withColumnRenamed("factors", "_zu")
    items = model.item_factors.withColumnRenamed("factors", "_vi")
    joined = pairs.join(users, "userId", "left").join(items, "itemid", "left")
    known = F.col("_zu").isNotNull() & F.col("_vi").isNotNull()
    predicted = F.when(known, F.col("user_mean") + F.coalesce(_dot("_zu", "_vi"), F.lit(0.0))) \
        .when(F.col("_zu").isNotNull(), F.col("user_mean")).otherwise(F.lit(0.0))
    return joined.withColumn("predicted", predicted.cast("double")).drop("_zu", "_vi", "user_mean")


def svd_candidates(spark: SparkSession, model: SvdModel, seen: DataFrame, n: int = CANDIDATES_PER_USER,
                   max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Per model user: the ``n`` unseen items with the highest clipped prediction.

    Score = clip(P, 1, 5) rounded to 6 places; ties go to the smaller item id.
    ``seen`` holds (userId, itemid) pairs excluded from the pool.
    """
    return candidates_by_rank(spark, model, seen, [model.v.shape[1]], n, max_broadcast_bytes).drop("k")


def candidates_by_rank(spark: SparkSession, model: SvdModel, seen: DataFrame, ranks: list[int], n: int = CANDIDATES_PER_USER,
                       max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """The candidates that each number of leading factors in ``ranks`` gives, told apart by ``k``.

    The leading factors of a truncated SVD are those of every smaller one, so
    all ranks are scored in one pass, each by adding factors to the one before.
    """
    n_items = len(model.item_ids)
    positions = spark.createDataFrame(
        [(str(model.item_ids[i]), i) for i in range(n_items)], "itemid string, idx int") \
        if n_items else None
    users = model.user_factors
    if positions is not None:
        seen_idx = seen.select("userId", "itemid").join(positions, "itemid") \
            .groupBy("userId").agg(F.collect_list("idx").alias("seen"))
        users = users.join(seen_idx, "userId", "left")
    else:
        users = users.withColumn("seen", F.array().cast("array<int>"))
    bytes_per_item = 8 * max(model.v.shape[1], 1) + 64
    chunk = max(1, int(max_broadcast_bytes // bytes_per_item))
    parts = []
    for start in range(0, max(n_items, 1), chunk):
        stop = min(n_items, start + chunk)
        bc = spark.sparkContext.broadcast((start, model.item_ids[start:stop], model.v[start:stop]))
        parts.append(users.mapInPandas(_candidate_fn(bc, n, sorted(set(ranks))), CANDIDATE_SCHEMA))
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    if len(parts) == 1:
        return scored
    top = top_n_per_key(scored, ["userId", "k"], [F.col("predicted_rating").desc(), F.col("itemid").asc()], n,
                        rank_col="_r")
    return top.select("userId", F.col("_r").cast("int").alias("rank"), "itemid", "predicted_rating", "k")


def _candidate_fn(bc, n: int, ranks: list[int]):
    def score(batches):
        start, ids, v = bc.value
        at_once = max(1, min(SCORE_USER_BLOCK, SCORE_CELLS // max(len(ids), 1)))
        for pdf in batches:
            for lo in range(0, len(pdf), at_once):
                yield _best_items(pdf.iloc[lo:lo + at_once], start, ids, v, n, ranks)
    return score


def _best_items(block: pd.DataFrame, start: int, ids: np.ndarray, v: np.ndarray, n: int, ranks: list[int]) -> pd.DataFrame:
    """The best ``n`` unseen items of each user of ``block`` at each number of factors."""
    users, lengths, orders, values, factors = [], [], [], [], []
    z = np.array([[] if f is None else list(f) for f in block["factors"]], dtype=np.float64).reshape(len(block), v.shape[1])
    scores = np.repeat(block["user_mean"].to_numpy(dtype=np.float64)[:, None], len(ids), axis=1)
    seen = [np.array([] if s is None else s, dtype=np.int64) - start for s in block["seen"]]
    used = 0
    for k in ranks:
        scores += z[:, used:k] @ v[:, used:k].T
        used = k
        clipped = np.round(np.clip(scores, RATING_MIN, RATING_MAX), 6)
        for user, vals, known in zip(block["userId"], clipped, seen):
            vals[known[(known >= 0) & (known < len(ids))]] = -np.inf
            order = _first_best(vals, n)
            users.append(user)
            factors.append(k)
            lengths.append(len(order))
            orders.append(order)
            values.append(vals[order])
    return pd.DataFrame({
        "userId": np.repeat(np.array(users, dtype=object), lengths),
        "rank": np.concatenate([np.arange(1, length + 1, dtype=np.int32) for length in lengths]),
        "itemid": ids[np.concatenate(orders)], "predicted_rating": np.concatenate(values),
        "k": np.repeat(np.array(factors, dtype=np.int32), lengths)})


def _first_best(vals: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` largest finite values, the smaller position first among equals."""
    valid = np.nonzero(np.isfinite(vals))[0]
    if len(valid) > n:
        threshold = np.partition(vals[valid], len(valid) - n)[len(valid) - n]
        valid = valid[vals[valid] >= threshold]
    return valid[np.lexsort((valid, -vals[valid]))][:n]


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """RMSE, MAE and count of clipped predictions; +inf errors when nothing is scored."""
    clipped = F.least(F.greatest(F.col("predicted"), F.lit(RATING_MIN)), F.lit(RATING_MAX))
    err = clipped - F.col("rating")
    stats = scored.agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                       F.count(F.lit(1)).cast("bigint").alias("n_samples"))
    inf = F.lit(float("inf"))
    return stats.select(
        F.when(F.col("n_samples") > 0, F.sqrt("mse")).otherwise(inf).alias("rmse"),
        F.when(F.col("n_samples") > 0, F.col("mae")).otherwise(inf).alias("mae"),
        "n_samples")
