"""From raw audit events to the interactions fact table.

``prepare_interactions`` keeps title signals, maps weights to ratings and keeps
the strongest signal per (user, title). The dedup is a ``max`` over a struct
ordered by strength, which Spark aggregates partially on the map side: a
heavy account or a hot title is combined before the shuffle, and the shuffle
key is the pair, so no single user lands on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.signals import STRENGTH_ORDER, is_item_signal, rating_of_weight, reject_reason, strength_struct

INTERACTION_COLUMNS = ("userId", "itemid", "rating", "action", "resourceType", "createdAt")


def rated_signals(audit_logs: DataFrame, include_negative: bool = False) -> DataFrame:
    """Title signals with a mapped rating, one row per event (replays included)."""
    return (
        audit_logs
        .filter(is_item_signal(include_negative))
        .select(
            F.col("userId").cast("string").alias("userId"),
            F.col("resourceId").cast("string").alias("itemid"),
            rating_of_weight(include_negative).alias("rating"),
            "action",
            "resourceType",
            "createdAt",
        )
        .filter(F.col("rating").isNotNull())
    )


def strongest_per_pair(rated: DataFrame) -> DataFrame:
    """Keep the strongest row per (userId, itemid).

    Works on any union of interaction-shaped rows, so it is also the merge
    step of incremental and streaming refreshes: merging is idempotent.
    """
    best = (
        rated.groupBy("userId", "itemid")
        .agg(F.max(strength_struct()).alias("best"))
    )
    return best.select("userId", "itemid", *[F.col(f"best.{c}").alias(c) for c in STRENGTH_ORDER]) \
        .select(*INTERACTION_COLUMNS)


def prepare_interactions(audit_logs: DataFrame, include_negative: bool = False) -> DataFrame:
    """One strongest rating per (user, title) from the raw audit log."""
    return strongest_per_pair(rated_signals(audit_logs, include_negative))


def restrict_to_catalog(interactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Interactions whose item is a catalog item (exact text match)."""
    return interactions.join(catalog.select("itemid"), "itemid", "left_semi").select(*INTERACTION_COLUMNS)


def rejected_signals(audit_logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events that never become a catalog rating, with the first failing rule.

    The catalog test is a left join against the distinct catalog item ids, so
    every event is examined once; replays collapse in the final distinct.
    """
    items = catalog.select(F.col("itemid").alias("_catalog_item")).distinct()
    joined = audit_logs.select("id", "userId", "resourceType", "resourceId", "signalWeight") \
        .join(items, F.col("resourceId") == F.col("_catalog_item"), "left")
    return (
        joined
        .select("id", "userId", reject_reason(F.col("_catalog_item").isNotNull()).alias("reason"))
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


# DuckDB reference SQL: strongest positive rating per (user, title).
INTERACTIONS_SQL = """
SELECT userId, itemid, rating, action, resourceType, createdAt
FROM (
    SELECT CAST(userId AS VARCHAR) AS userId, CAST(resourceId AS VARCHAR) AS itemid,
           CAST(CASE signalWeight WHEN 2 THEN 5 WHEN 1 THEN 3 END AS INTEGER) AS rating,
           action, resourceType, createdAt,
           row_number() OVER (PARTITION BY userId, resourceId
                              ORDER BY CASE signalWeight WHEN 2 THEN 5 WHEN 1 THEN 3 END DESC,
                                       createdAt DESC, action DESC, resourceType DESC) AS rn
    FROM audit_logs
    WHERE resourceType IN ('MOVIE', 'SERIES') AND resourceId IS NOT NULL
      AND signalWeight > 0 AND signalWeight IN (1, 2)
) WHERE rn = 1
"""

# DuckDB reference SQL: the first failing rule per distinct event id.
REJECTED_SIGNALS_SQL_BODY = """
SELECT DISTINCT id, userId, reason FROM (
    SELECT id, userId,
           CASE WHEN resourceType IS NULL OR resourceType NOT IN ('MOVIE', 'SERIES') THEN 'not_item_type'
                WHEN resourceId IS NULL THEN 'null_resource'
                WHEN signalWeight = 0 THEN 'zero_weight'
                WHEN signalWeight < 0 THEN 'negative_weight'
                WHEN signalWeight NOT IN (1, 2) THEN 'unmapped_weight'
                WHEN resourceId NOT IN (SELECT itemid FROM catalog) THEN 'not_in_catalog'
           END AS reason
    FROM audit_logs
) WHERE reason IS NOT NULL
"""

# DuckDB reference SQL: the de-duplicated log with its event date.
INGESTED_LOG_SQL = """
SELECT DISTINCT id, userId, sessionId, action, resourceType, resourceId, signalWeight, metadata,
       createdAt, updatedAt, deletedAt, CAST(createdAt AS DATE) AS event_date
FROM audit_logs
"""
