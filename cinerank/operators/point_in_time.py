"""A training set whose features are as old as the interaction they explain.

Ratings change over time: a stronger signal replaces a weaker one, and an equal
one renews it. ``rating_changes`` turns the log into the versions that each
(user, title) pair went through. Every version is a change to running sums of
its user and its title, and so is its leaving the last seven days. A feature at
time t is the sum of all changes before t.

A user has at most as many ratings as the catalog has titles, so a user's sums
and unseen titles come from one pass over the user's own rows. A title has no
such bound. Its rows are therefore dealt by week, and each week opens with the
sums of the weeks before it. The pairs, by far the longest table, are moved only
once, to the weeks of their titles. They carry the user's sums with them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_root
from .features import TREND_DAYS, type_flags
from .sampling import NEGATIVES_PER_POSITIVE, SAMPLING_SEED, beside_pairs, catalog_positions, distinct_draws, unseen_positions

TITLE_SUMS = ("n", "total", "recent")


def rating_changes(rated: DataFrame) -> DataFrame:
    """Each version of a pair's rating: userId, itemid, rating, createdAt, the rating ``before`` and when it was ``replaced``.

    The last version of a pair, which nothing replaced, is its row in the
    interactions table. Replayed signals change nothing.
    """
    # Dealt by pair, the rows stay where they are for both steps.
    signals = rated.select("userId", "itemid", "createdAt", "rating").repartition("userId", "itemid") \
        .groupBy("userId", "itemid", "createdAt").agg(F.max("rating").alias("rating"))
    history = Window.partitionBy("userId", "itemid").orderBy("createdAt")
    return signals.withColumn("before", F.max("rating").over(history.rowsBetween(Window.unboundedPreceding, -1))) \
        .filter(F.col("before").isNull() | (F.col("rating") >= F.col("before"))) \
        .withColumn("replaced", F.lead("createdAt").over(history))


def with_user_sums(changes: DataFrame) -> DataFrame:
    """Each interaction with the number, sum and sum of squares of its user's ratings before it: userId, idx, at and these.

    Versions that only renew a rating change no sum and are left out early.
    """
    before = F.coalesce("before", F.lit(0))
    gains = {"n": F.col("before").isNull().cast("int"), "total": F.col("rating") - before,
             "squares": F.col("rating") * F.col("rating") - before * before}
    rows = changes.filter("replaced is null or before is null or rating > before") \
        .select("userId", "idx", F.col("createdAt").alias("at"), F.col("replaced").isNull().alias("last"), *[v.alias(c) for c, v in gains.items()])
    so_far, moment = Window.partitionBy("userId").orderBy("at"), Window.partitionBy("userId", "at")
    return rows.select("userId", "idx", "at", "last", *[(F.sum(c).over(so_far) - F.sum(c).over(moment)).alias(c) for c in gains]) \
        .filter("last").drop("last")


def with_unseen_titles(events: DataFrame, n_items: int, per_event: int = NEGATIVES_PER_POSITIVE, seed: int = SAMPLING_SEED) -> DataFrame:
    """Each row of ``events`` (userId, idx and others) as ``event``, with ``titles``: its own and some that its user never interacts with.

    Titles are numbers below ``n_items``.
    """
    def draw(users: pd.Series, seen: pd.Series) -> pd.Series:
        found = []
        for user, positions in zip(users, seen):
            digest = int.from_bytes(hashlib.md5(str(user).encode()).digest()[:8], "big")
            ranks = distinct_draws(np.random.default_rng([seed, digest]), len(positions), n_items - len(positions), per_event)
            found.append(list(np.column_stack([positions, unseen_positions(positions, ranks.ravel()).reshape(ranks.shape)])))
        return pd.Series(found)

    rest = [c for c in events.columns if c not in ("userId", "idx")]
    users = events.groupBy("userId").agg(F.sort_array(F.collect_list(F.struct("idx", *rest))).alias("event"))
    titles = F.pandas_udf(draw, "array<array<int>>")("userId", F.col("event.idx"))
    return users.withColumn("titles", titles).select("userId", F.inline(F.arrays_zip("event", "titles")))


def title_changes(changes: DataFrame, last: Column) -> DataFrame:
    """What each version adds to the sums of its title, and when, up to the time ``last``: idx, at and the sums."""
    grows_old = F.col("createdAt") + F.make_dt_interval(days=F.lit(TREND_DAYS))
    begins = changes.select("idx", F.col("createdAt").alias("at"), F.col("before").isNull().cast("long").alias("n"),
                            (F.col("rating") - F.coalesce("before", F.lit(0))).cast("long").alias("total"), F.lit(1).cast("long").alias("recent"))
    ends = changes.select("idx", F.least("replaced", grows_old).alias("at"), *[F.lit(v).cast("long").alias(c) for c, v in zip(TITLE_SUMS, (0, 0, -1))])
    return begins.union(ends.filter(F.col("at") <= last))


def with_title_sums(pairs: DataFrame, changes: DataFrame) -> DataFrame:
    """``pairs`` (idx, at and others) with the number, sum and seven-day number of their title's ratings before ``at``.

    The sums are named as in ``TITLE_SUMS``.
    """
    first, last = changes.agg(F.min("createdAt"), F.max("createdAt")).first()
    # A change without a time counts as earlier than all others.
    week = F.coalesce(F.floor(F.datediff("at", F.lit(first)) / 7), F.lit(0)).cast("int").alias("week")
    rows = title_changes(changes, F.lit(last)).select("idx", week, "at", *TITLE_SUMS)
    weeks = Window.partitionBy("idx").orderBy("week")
    final = F.floor(F.datediff(F.lit(last), F.lit(first)) / 7).cast("int")
    opening = rows.groupBy("idx", "week").agg(*[F.sum(c).alias(c) for c in TITLE_SUMS]) \
        .select("idx", "week", F.coalesce(F.lead("week").over(weeks), final).alias("next"), *[F.sum(c).over(weeks).alias(c) for c in TITLE_SUMS]) \
        .filter("week < next") \
        .select("idx", F.explode(F.sequence(F.col("week") + 1, "next")).alias("week"), F.lit(None).cast("timestamp_ntz").alias("at"), *TITLE_SUMS)
    asked = pairs.select("idx", week, "at", *[F.lit(0).cast("long").alias(c) for c in TITLE_SUMS],
                         F.struct(*[c for c in pairs.columns if c not in ("idx", "at")]).alias("pair"))
    # A pair comes before the changes of its own moment.
    so_far = Window.partitionBy("idx", "week").orderBy("at", F.col("pair").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return asked.unionByName(rows.union(opening), allowMissingColumns=True) \
        .select("idx", "at", "pair", *[F.sum(c).over(so_far).alias(c) for c in TITLE_SUMS]) \
        .filter("pair is not null").select("idx", "at", "pair.*", *TITLE_SUMS)


def point_in_time_training_set(changes: DataFrame, catalog: DataFrame, seed: int = SAMPLING_SEED) -> DataFrame:
    """Each interaction (label 1) and unseen titles for it (label 0), with the ranker's features as of just before it.

    ``changes`` are the ``rating_changes`` of the log. It is read several times
    and should be a stored table. Titles that are not in the catalog or that
    nobody interacted with are left out. Without an earlier signal counts and
    the deviation are 0 and means are null.
    """
    shared_root(changes.sparkSession)
    items = catalog_positions(catalog.join(changes, "itemid", "left_semi")).checkpoint()
    n_items = items.count()
    changes = changes.join(beside_pairs(items, n_items), "itemid").drop("itemid")
    events = with_unseen_titles(with_user_sums(changes), n_items, seed=seed).filter("userId is not null and event.at is not null")
    pairs = events.select("userId", F.col("event.idx").alias("event_idx"), "event.at", F.posexplode("titles").alias("place", "idx"),
                          *[F.col(f"event.{c}").alias(f"user_{c}") for c in ("n", "total", "squares")])

    mean = F.try_divide(F.col("total").cast("double"), F.col("n"))
    user_mean = F.try_divide(F.col("user_total").cast("double"), F.col("user_n"))
    n, total, squares = (F.col(f"user_{c}").cast("long") for c in ("n", "total", "squares"))
    spread = F.sqrt((n * squares - total * total) / (n * (n - 1)))
    titles = items.join(type_flags(catalog), "itemid")
    return with_title_sums(pairs, changes) \
        .join(beside_pairs(titles, n_items), "idx").join(beside_pairs(items.toDF("event_itemid", "event_idx"), n_items), "event_idx").select(
            "userId", "event_itemid", "itemid", (F.col("place") == 0).cast("int").alias("label"), F.col("at").alias("createdAt"),
            n.alias("user_interaction_count"), user_mean.alias("user_avg_rating"), F.when(n > 1, spread).otherwise(0.0).alias("user_std_rating"),
            F.col("n").alias("item_popularity_all_time"), mean.alias("item_avg_rating"), F.col("recent").alias("item_popularity_7d"),
            "is_movie", "is_series", (user_mean - mean).alias("user_item_rating_diff"))


# The same features, recounted from the log for every row of a table ``pairs`` (userId, itemid, createdAt).
RECOUNTED_FEATURES_SQL = """
WITH signals AS (
    SELECT userId, resourceId AS itemid, createdAt, CASE signalWeight WHEN 2 THEN 5 ELSE 3 END AS rating
    FROM audit_logs
    WHERE resourceType IN ('MOVIE', 'SERIES') AND signalWeight IN (1, 2)
      AND resourceId IN (SELECT itemid FROM merged_catalog)
), asked AS (SELECT DISTINCT userId, itemid, createdAt FROM pairs),
user_rows AS (
    SELECT a.userId, a.createdAt, s.itemid, max(s.rating) AS rating
    FROM (SELECT DISTINCT userId, createdAt FROM asked) a
    JOIN signals s ON s.userId = a.userId AND s.createdAt < a.createdAt GROUP BY ALL
), item_rows AS (
    SELECT a.itemid, a.createdAt, s.userId, max((s.rating, s.createdAt)) AS best
    FROM (SELECT DISTINCT itemid, createdAt FROM asked) a
    JOIN signals s ON s.itemid = a.itemid AND s.createdAt < a.createdAt GROUP BY ALL
), u AS (
    SELECT userId, createdAt, count(*) AS n, avg(rating) AS mean, coalesce(stddev_samp(rating), 0) AS spread
    FROM user_rows GROUP BY ALL
), i AS (
    SELECT itemid, createdAt, count(*) AS n, avg(best[1]) AS mean,
           count(*) FILTER (best[2] >= createdAt - INTERVAL 7 DAY) AS recent
    FROM item_rows GROUP BY ALL
)
SELECT a.userId, a.itemid, a.createdAt, coalesce(u.n, 0)::BIGINT AS user_interaction_count, u.mean AS user_avg_rating,
       coalesce(u.spread, 0)::DOUBLE AS user_std_rating, coalesce(i.n, 0)::BIGINT AS item_popularity_all_time,
       i.mean AS item_avg_rating, coalesce(i.recent, 0)::BIGINT AS item_popularity_7d
FROM asked a
LEFT JOIN u ON u.userId = a.userId AND u.createdAt = a.createdAt
LEFT JOIN i ON i.itemid = a.itemid AND i.createdAt = a.createdAt
"""
