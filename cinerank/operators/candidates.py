"""Popularity candidate generation and user routing.

The per-user walk "first N items of a ranked list the user has not seen" is
the core of cold-start serving. It needs no users x items product: the ranks of
a user's seen items are gathered in one array, the first N free ranks follow
from it, and only those become rows.

Nearly all of them lie in the head of the list. Its length is bounded by the
parameters, so it is sent to every task. The few ranks behind it are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import global_rank
from ..functions.sql import with_ctes
from .merged import PREPARED_CTES

CANDIDATES_PER_USER = 200


def popularity_model(train: DataFrame) -> DataFrame:
    """Training interactions per item as ``score``, ranked (score desc, itemid asc)."""
    counts = train.groupBy("itemid").agg(F.count(F.lit(1)).cast("bigint").alias("score"))
    return global_rank(counts, [F.col("score").desc(), F.col("itemid").asc()])


def first_unseen(users: DataFrame, seen: DataFrame, ranked: DataFrame, n: int, head: int | None = None) -> DataFrame:
    """For each user, the first ``n`` items of ``ranked`` (by ``rank``) not in ``seen``.

    ``users`` has ``userId``; ``seen`` has (userId, itemid) pairs; ``ranked`` has
    ``itemid``, ``rank`` (1, 2, ... without gaps) and any payload columns, which are
    carried along. The result keeps ``rank`` as the item's position in ``ranked``.
    The first ``head`` items (default ``2 * n``) are broadcast.
    """
    head = 2 * n if head is None else head
    taken = seen.select("userId", "itemid").join(ranked.select("itemid", "rank"), "itemid") \
        .groupBy("userId").agg(F.collect_set(F.col("rank").cast("int")).alias("_taken"))
    possible = F.sequence(F.lit(1), F.lit(n) + F.size("_taken"))
    free = F.slice(F.array_except(possible, "_taken"), 1, n)
    wanted = users.select("userId").distinct().join(taken, "userId", "left") \
        .withColumn("_taken", F.coalesce("_taken", F.array().cast("array<int>"))) \
        .select("userId", F.explode(free).alias("rank"))
    near = wanted.filter(F.col("rank") <= head).join(F.broadcast(ranked.filter(F.col("rank") <= head)), "rank")
    far = wanted.filter(F.col("rank") > head).join(ranked.filter(F.col("rank") > head), "rank")
    payload = [c for c in ranked.columns if c not in ("itemid", "rank")]
    return near.unionByName(far).select("userId", "itemid", "rank", *payload)


def popularity_candidates(interactions: DataFrame, catalog: DataFrame, model: DataFrame,
                          n: int = CANDIDATES_PER_USER, users: DataFrame | None = None) -> DataFrame:
    """Per user: the first ``n`` popularity-model items not yet seen, then restricted
    to the catalog without backfill, renumbered from 1. ``users`` defaults to every
    user of ``interactions``."""
    users = interactions.select("userId") if users is None else users
    walked = first_unseen(users, interactions, model.select("itemid", "rank", "score"), n)
    kept = walked.join(catalog.select("itemid"), "itemid", "left_semi")
    w = Window.partitionBy("userId").orderBy("rank")
    return kept.select("userId", F.row_number().over(w).cast("int").alias("rank"), "itemid",
                       F.col("score").cast("bigint").alias("score"))


def popular_unseen_titles(interactions: DataFrame, catalog: DataFrame, top_n: int = 10) -> DataFrame:
    """For every user, the ``top_n`` most popular catalog items they have not seen."""
    counts = interactions.groupBy("itemid").agg(F.count(F.lit(1)).cast("bigint").alias("popularity"))
    items = catalog.select("itemid", "title", "type").join(counts, "itemid", "left") \
        .withColumn("popularity", F.coalesce("popularity", F.lit(0)).cast("bigint"))
    ranked = global_rank(items, [F.col("popularity").desc(), F.col("itemid").asc()])
    walked = first_unseen(interactions.select("userId"), interactions, ranked, top_n)
    w_user = Window.partitionBy("userId").orderBy("rank")
    return walked.select("userId", F.row_number().over(w_user).cast("int").alias("rank"),
                         "itemid", "title", "type", "popularity")


def route_users(interactions: DataFrame, train: DataFrame) -> DataFrame:
    """'svd' for users with training rows (known to the model), else 'popularity'."""
    known = train.select("userId").distinct().withColumn("_known", F.lit(True))
    return (
        interactions.select("userId").distinct().join(known, "userId", "left")
        .select("userId", F.when(F.col("_known"), F.lit("svd")).otherwise(F.lit("popularity")).alias("route"))
    )


# DuckDB reference SQL.
_TRAIN_CTE = """
WITH tr AS (
    SELECT * FROM merged_interactions
    WHERE createdAt <= (SELECT max(createdAt) FROM merged_interactions) - INTERVAL 7 DAY
)
"""

POPULARITY_MODEL_SQL = with_ctes(PREPARED_CTES, _TRAIN_CTE + """
SELECT itemid, score, row_number() OVER (ORDER BY score DESC, itemid)::INTEGER AS rank
FROM (SELECT itemid, count(*)::BIGINT AS score FROM tr GROUP BY itemid)
""")

ROUTE_USERS_SQL = with_ctes(PREPARED_CTES, _TRAIN_CTE + """
SELECT u.userId, CASE WHEN u.userId IN (SELECT userId FROM tr) THEN 'svd' ELSE 'popularity' END AS route
FROM (SELECT DISTINCT userId FROM merged_interactions) u
""")

POPULARITY_CANDIDATES_SQL = with_ctes(PREPARED_CTES, _TRAIN_CTE + """
, pm AS (
    SELECT itemid, score, row_number() OVER (ORDER BY score DESC, itemid) AS prank
    FROM (SELECT itemid, count(*)::BIGINT AS score FROM tr GROUP BY itemid)
), walk AS (
    SELECT u.userId, pm.itemid, pm.score, pm.prank,
           row_number() OVER (PARTITION BY u.userId ORDER BY pm.prank) AS pos
    FROM (SELECT DISTINCT userId FROM merged_interactions) u CROSS JOIN pm
    WHERE NOT EXISTS (SELECT 1 FROM merged_interactions s WHERE s.userId = u.userId AND s.itemid = pm.itemid)
)
SELECT userId, row_number() OVER (PARTITION BY userId ORDER BY prank)::INTEGER AS rank, itemid, score
FROM walk WHERE pos <= 200 AND itemid IN (SELECT itemid FROM merged_catalog)
""")

POPULAR_UNSEEN_TITLES_SQL = with_ctes(PREPARED_CTES, """
WITH pop AS (
    SELECT c.itemid, c.title, c.type, coalesce(p.n, 0)::BIGINT AS popularity
    FROM merged_catalog c LEFT JOIN (SELECT itemid, count(*) AS n FROM merged_interactions GROUP BY itemid) p
      ON p.itemid = c.itemid
), walk AS (
    SELECT u.userId, pop.*, row_number() OVER (PARTITION BY u.userId ORDER BY popularity DESC, itemid) AS rank
    FROM (SELECT DISTINCT userId FROM merged_interactions) u CROSS JOIN pop
    WHERE NOT EXISTS (SELECT 1 FROM merged_interactions s WHERE s.userId = u.userId AND s.itemid = pop.itemid)
)
SELECT userId, rank::INTEGER AS rank, itemid, title, type, popularity FROM walk WHERE rank <= 10
""")
