"""User, item and pair features for the ranker.

The ranker's nine features, in training order, are listed in
``FEATURE_COLUMNS``. User and item features are grouped aggregates with
partial aggregation; the 7-day trend is a ``count_if`` in the same aggregate as
the all-time counts, so the interactions are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import global_rank
from ..functions.sql import with_ctes
from .merged import PREPARED_CTES

# The ranker's input features, in the order the model is trained on.
FEATURE_COLUMNS = (
    "user_interaction_count",
    "user_avg_rating",
    "user_std_rating",
    "item_popularity_all_time",
    "item_avg_rating",
    "item_popularity_7d",
    "is_movie",
    "is_series",
    "user_item_rating_diff",
)
TREND_DAYS = 7
DEFAULT_RATING = 3.0


def user_features(interactions: DataFrame) -> DataFrame:
    """Count, mean and sample deviation (0 for a single row) of ratings per user."""
    return interactions.groupBy("userId").agg(
        F.count(F.lit(1)).cast("bigint").alias("user_interaction_count"),
        F.avg("rating").cast("double").alias("user_avg_rating"),
        F.coalesce(F.stddev_samp("rating"), F.lit(0.0)).cast("double").alias("user_std_rating"),
    )


def _trend_start(anchor: Column) -> Column:
    return anchor - F.make_dt_interval(days=F.lit(TREND_DAYS))


def item_stats(interactions: DataFrame, anchor: DataFrame) -> DataFrame:
    """All-time count, mean rating and 7-day count per item in one aggregate.

    ``anchor`` is a one-row frame with column ``anchor``, broadcast to every task.
    """
    dated = interactions.join(F.broadcast(anchor.select("anchor")), how="inner", on=F.lit(True))
    return dated.groupBy("itemid").agg(
        F.count(F.lit(1)).cast("bigint").alias("item_popularity_all_time"),
        F.avg("rating").cast("double").alias("item_avg_rating"),
        F.count_if(F.col("createdAt") >= _trend_start(F.col("anchor"))).cast("bigint").alias("item_popularity_7d"),
    )


def type_flags(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "itemid",
        (F.col("type") == "MOVIE").cast("int").alias("is_movie"),
        F.col("type").isin("TVSERIES", "SERIES").cast("int").alias("is_series"),
    )


def item_features(interactions: DataFrame, catalog: DataFrame, anchor: DataFrame | None = None) -> DataFrame:
    """One row per catalog item; items without interactions get zeros."""
    if anchor is None:
        anchor = interactions.agg(F.max("createdAt").alias("anchor"))
    stats = item_stats(interactions, anchor)
    return (
        type_flags(catalog).join(stats, "itemid", "left")
        .select(
            "itemid",
            F.coalesce("item_popularity_all_time", F.lit(0)).cast("bigint").alias("item_popularity_all_time"),
            F.coalesce("item_avg_rating", F.lit(0.0)).cast("double").alias("item_avg_rating"),
            F.coalesce("item_popularity_7d", F.lit(0)).cast("bigint").alias("item_popularity_7d"),
            "is_movie",
            "is_series",
        )
    )


def item_trend(interactions: DataFrame, anchor: DataFrame | None = None) -> DataFrame:
    """Items with events in the 7 days up to the anchor, ranked by that count."""
    if anchor is None:
        anchor = interactions.agg(F.max("createdAt").alias("anchor"))
    recent = interactions.join(F.broadcast(anchor.select("anchor")), how="inner", on=F.lit(True)) \
        .filter(F.col("createdAt") >= _trend_start(F.col("anchor")))
    counts = recent.groupBy("itemid").agg(F.count(F.lit(1)).cast("bigint").alias("interactions_7d"))
    return global_rank(counts, [F.col("interactions_7d").desc(), F.col("itemid").asc()])


def attach_features(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Join user and item features onto (userId, itemid) pairs; no imputation yet."""
    return pairs.join(users, "userId", "left").join(items, "itemid", "left")


def impute_per_user(df: DataFrame) -> DataFrame:
    """Serving imputation: counts, deviation and flags -> 0; a missing mean rating ->
    the mean over the same user's candidate rows, else 3.0. Never mixes users."""
    w = Window.partitionBy("userId")
    return _finish(df, F.avg("user_avg_rating").over(w), F.avg("item_avg_rating").over(w))


def impute_global(df: DataFrame) -> DataFrame:
    """Training imputation: a missing mean rating -> the mean over all pair rows, else 3.0."""
    means = df.agg(F.avg("user_avg_rating").alias("_mu"), F.avg("item_avg_rating").alias("_mi"))
    joined = df.join(F.broadcast(means), how="inner", on=F.lit(True))
    return _finish(joined, F.col("_mu"), F.col("_mi")).drop("_mu", "_mi")


def _finish(df: DataFrame, user_mean_fill: Column, item_mean_fill: Column) -> DataFrame:
    user_avg = F.coalesce(F.col("user_avg_rating"), user_mean_fill, F.lit(DEFAULT_RATING))
    item_avg = F.coalesce(F.col("item_avg_rating"), item_mean_fill, F.lit(DEFAULT_RATING))
    return (
        df.withColumn("user_interaction_count", F.coalesce("user_interaction_count", F.lit(0)).cast("bigint"))
        .withColumn("user_std_rating", F.coalesce("user_std_rating", F.lit(0.0)).cast("double"))
        .withColumn("item_popularity_all_time", F.coalesce("item_popularity_all_time", F.lit(0)).cast("bigint"))
        .withColumn("item_popularity_7d", F.coalesce("item_popularity_7d", F.lit(0)).cast("bigint"))
        .withColumn("is_movie", F.coalesce("is_movie", F.lit(0)).cast("int"))
        .withColumn("is_series", F.coalesce("is_series", F.lit(0)).cast("int"))
        .withColumn("user_avg_rating", user_avg.cast("double"))
        .withColumn("item_avg_rating", item_avg.cast("double"))
        .withColumn("user_item_rating_diff", (F.col("user_avg_rating") - F.col("item_avg_rating")).cast("double"))
    )


# DuckDB reference SQL.
USER_FEATURES_SQL = with_ctes(PREPARED_CTES, """
SELECT userId, count(*)::BIGINT AS user_interaction_count, avg(rating)::DOUBLE AS user_avg_rating,
       coalesce(stddev_samp(rating), 0)::DOUBLE AS user_std_rating
FROM merged_interactions GROUP BY userId
""")

ITEM_FEATURES_SQL = with_ctes(PREPARED_CTES, """
WITH a AS (SELECT max(createdAt) AS anchor FROM merged_interactions),
s AS (
    SELECT itemid, count(*) AS n, avg(rating) AS r,
           count(*) FILTER (WHERE createdAt >= (SELECT anchor FROM a) - INTERVAL 7 DAY) AS n7
    FROM merged_interactions GROUP BY itemid
)
SELECT c.itemid, coalesce(s.n, 0)::BIGINT AS item_popularity_all_time,
       coalesce(s.r, 0)::DOUBLE AS item_avg_rating, coalesce(s.n7, 0)::BIGINT AS item_popularity_7d,
       (c.type = 'MOVIE')::INTEGER AS is_movie, (c.type IN ('TVSERIES', 'SERIES'))::INTEGER AS is_series
FROM merged_catalog c LEFT JOIN s ON s.itemid = c.itemid
""")

ITEM_TREND_7D_SQL = with_ctes(PREPARED_CTES, """
WITH c AS (
    SELECT itemid, count(*)::BIGINT AS interactions_7d FROM merged_interactions
    WHERE createdAt >= (SELECT max(createdAt) FROM merged_interactions) - INTERVAL 7 DAY
    GROUP BY itemid
)
SELECT itemid, interactions_7d, row_number() OVER (ORDER BY interactions_7d DESC, itemid)::INTEGER AS rank FROM c
""")

CENTERED_RATINGS_SQL = with_ctes(PREPARED_CTES, """
WITH tr AS (
    SELECT * FROM merged_interactions
    WHERE createdAt <= (SELECT max(createdAt) FROM merged_interactions) - INTERVAL 7 DAY
), m AS (SELECT userId, avg(rating) AS user_mean FROM tr GROUP BY userId)
SELECT tr.userId, tr.itemid, tr.rating, m.user_mean::DOUBLE AS user_mean, (tr.rating - m.user_mean)::DOUBLE AS centered
FROM tr JOIN m ON m.userId = tr.userId
""")
