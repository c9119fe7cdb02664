"""Time and random splits of the interactions.

Both splits are decided per row from the row itself plus one broadcast
scalar (the time anchor) or a seeded digest, so they need no shuffle and do
not depend on partitioning or file order.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import UINT32_RANGE, md5_uint32
from ..functions.sql import with_ctes
from .merged import PREPARED_CTES

log = logging.getLogger(__name__)

TRAIN, VALIDATION = "train", "validation"


def time_anchor(interactions: DataFrame) -> DataFrame:
    """One row: the latest event time of the interactions."""
    return interactions.agg(F.max("createdAt").alias("anchor"))


def with_split(interactions: DataFrame, val_days: int = 7) -> DataFrame:
    """Add ``split``: 'train' up to anchor - val_days (inclusive), else 'validation'.

    The anchor is a one-row aggregate broadcast to every task.
    """
    bounds = time_anchor(interactions).select(
        (F.col("anchor") - F.make_dt_interval(days=F.lit(val_days))).alias("_split_time"))
    return (
        interactions.join(F.broadcast(bounds), how="inner", on=F.lit(True))
        .withColumn("split", F.when(F.col("createdAt") <= F.col("_split_time"), F.lit(TRAIN))
                    .otherwise(F.lit(VALIDATION)))
        .drop("_split_time")
    )


def split_time(interactions: DataFrame, val_days: int = 7) -> DataFrame:
    """One row: the split time (anchor minus ``val_days`` days)."""
    return time_anchor(interactions).select(
        (F.col("anchor") - F.make_dt_interval(days=F.lit(val_days))).alias("split_time"))


def check_split(split: DataFrame) -> dict[str, int]:
    """Count both parts in one pass; fail when the training part is empty."""
    row = split.agg(
        F.count_if(F.col("split") == TRAIN).alias("train"),
        F.count_if(F.col("split") == VALIDATION).alias("validation"),
    ).first()
    counts = {"train": int(row["train"] or 0), "validation": int(row["validation"] or 0)}
    log.info("time split: %d training rows, %d validation rows", counts["train"], counts["validation"])
    if counts["train"] == 0:
        raise ValueError("time split left no training rows; lower val_days or load more history")
    return counts


def train_part(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == TRAIN).drop("split")


def validation_part(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == VALIDATION).drop("split")


def random_holdout(ratings: DataFrame, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    """Seeded split of rated pairs by md5(seed|userId|itemid); independent of partitioning."""
    h = md5_uint32(F.lit(str(seed)), F.col("userId"), F.col("itemid"))
    return ratings.select("userId", "itemid", "rating",
                          (h.cast("double") < F.lit(float(test_size) * UINT32_RANGE)).alias("is_test"))


# DuckDB reference SQL.
TIME_SPLIT_SQL = with_ctes(PREPARED_CTES, """
SELECT m.*, CASE WHEN m.createdAt <= (SELECT max(createdAt) FROM merged_interactions) - INTERVAL 7 DAY
                 THEN 'train' ELSE 'validation' END AS split
FROM merged_interactions m
""")

RANDOM_HOLDOUT_SQL = with_ctes(PREPARED_CTES, """
WITH r AS (SELECT userId, itemid, max(rating) AS rating FROM merged_interactions GROUP BY userId, itemid)
SELECT userId, itemid, rating,
       ('0x' || substr(md5('42|' || userId || '|' || itemid), 1, 8))::UBIGINT
           ::DOUBLE < 0.2 * 4294967296.0 AS is_test
FROM r
""")
