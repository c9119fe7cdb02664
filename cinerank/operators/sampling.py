"""Negative sampling and labelled training pairs.

Each training user u with n_u training rows gets exactly
min(ratio * n_u, |unseen(u)|) distinct unseen catalog items, drawn uniformly
without replacement and seeded by the user, so the same input gives the same
draws however it is partitioned.

Catalog items are numbered. A user's row holds the sorted positions of their
seen titles, at most as many as the catalog has. A draw is a rank among the
unseen titles; a binary search in the seen positions turns it into a title. No
draw is ever rejected, and heavy and light users take the same path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import global_rank
from ..functions.sql import with_ctes
from .merged import PREPARED_CTES

NEGATIVES_PER_POSITIVE = 4
SAMPLING_SEED = 42
# Rows that a task gathers before it passes them on.
OUTPUT_ROWS = 100_000
BROADCAST_TITLES = 2_000_000


def catalog_positions(catalog: DataFrame) -> DataFrame:
    """(itemid, idx): catalog items numbered 0..N-1 in itemid order."""
    return global_rank(catalog.select("itemid").distinct(), [F.col("itemid").asc()], rank_col="idx", start=0)


def beside_pairs(items: DataFrame, n_items: int) -> DataFrame:
    """``items``, one row per title, for a join with user-title pairs.

    They are sent to every task unless the catalog is huge, so the pairs stay where they are.
    """
    return F.broadcast(items) if n_items <= BROADCAST_TITLES else items


def unseen_positions(seen: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The positions of the titles with these ranks among the unseen; ``seen`` is sorted."""
    # The j-th seen title has seen[j] - j unseen ones before it.
    return ranks + np.searchsorted(seen - np.arange(len(seen)), ranks, side="right")


def distinct_draws(rng: np.random.Generator, rows: int, below: int, size: int) -> np.ndarray:
    """``rows`` independent draws of ``size`` different numbers under ``below``, or of all if there are fewer."""
    drawn = np.empty((rows, 0), np.int64)
    for taken in range(min(size, below)):
        number = rng.integers(0, below - taken, rows)
        for earlier in np.sort(drawn, axis=1).T:
            number += number >= earlier
        drawn = np.column_stack([drawn, number])
    return drawn


def seen_positions(seen: DataFrame, items: DataFrame) -> DataFrame:
    """One row per user with the positions of their titles in the numbered catalog ``items``: userId, seen."""
    return seen.select("userId", "itemid").distinct().join(items, "itemid") \
        .groupBy("userId").agg(F.collect_list("idx").alias("seen"))


def map_users(users: DataFrame, draw: Callable[[np.random.Generator, np.ndarray, object], pd.DataFrame],
              schema: str, seed: int) -> DataFrame:
    """Apply ``draw`` to each row of ``users`` with a generator seeded by its ``userId`` and its sorted ``seen`` positions."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, rows = [], 0
        for user in (user for batch in batches for user in batch.itertuples(index=False)):
            digest = int.from_bytes(hashlib.md5(str(user.userId).encode()).digest()[:8], "big")
            positions = np.sort(np.array([] if user.seen is None else user.seen, np.int64))
            found.append(draw(np.random.default_rng([seed, digest]), positions, user))
            rows += len(found[-1])
            if rows >= OUTPUT_ROWS:
                yield pd.concat(found)
                found, rows = [], 0
        if found:
            yield pd.concat(found)

    return users.mapInPandas(run, schema)


def negative_samples(train: DataFrame, catalog: DataFrame, seed: int = SAMPLING_SEED,
                     ratio: int = NEGATIVES_PER_POSITIVE, seen: DataFrame | None = None) -> DataFrame:
    """(userId, itemid, label=0) negatives for every user of ``train``.

    Each user gets min(ratio x rows in ``train``, unseen catalog items). Items
    count as seen when the user has them in ``seen`` (default: ``train``).
    """
    items = catalog_positions(catalog)
    n_items = items.count()
    users = train.groupBy("userId").agg(F.count(F.lit(1)).alias("rows")) \
        .join(seen_positions(train if seen is None else seen, items), "userId", "left")

    def draw(rng: np.random.Generator, positions: np.ndarray, user) -> pd.DataFrame:
        unseen = n_items - len(positions)
        ranks = rng.choice(unseen, min(ratio * user.rows, unseen), replace=False) if unseen else np.empty(0, np.int64)
        return pd.DataFrame({"userId": user.userId, "idx": unseen_positions(positions, ranks).astype(np.int32)})

    return map_users(users, draw, "userId string, idx int", seed).join(beside_pairs(items, n_items), "idx") \
        .select("userId", "itemid", F.lit(0).alias("label"))


def training_pairs(train: DataFrame, negatives: DataFrame) -> DataFrame:
    """Every training interaction as label 1 plus the sampled negatives (label 0)."""
    positives = train.select("userId", "itemid", F.lit(1).alias("label"))
    return positives.unionByName(negatives.select("userId", "itemid", F.col("label").cast("int")))


def label_balance(pairs: DataFrame) -> DataFrame:
    return pairs.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(F.col("label") == 1).cast("bigint").alias("positives"),
        F.count_if(F.col("label") == 0).cast("bigint").alias("negatives"),
    )


# DuckDB reference SQL: pair counts follow from the rules whichever negatives are drawn.
LABEL_BALANCE_SQL = with_ctes(PREPARED_CTES, """
WITH tr AS (
    SELECT * FROM merged_interactions
    WHERE createdAt <= (SELECT max(createdAt) FROM merged_interactions) - INTERVAL 7 DAY
), u AS (SELECT userId, count(*) AS n_u FROM tr GROUP BY userId),
neg AS (SELECT sum(least(4 * n_u, (SELECT count(*) FROM merged_catalog) - n_u)) AS n FROM u)
SELECT ((SELECT count(*) FROM tr) + (SELECT n FROM neg))::BIGINT AS total,
       (SELECT count(*) FROM tr)::BIGINT AS positives, (SELECT n FROM neg)::BIGINT AS negatives
""")
