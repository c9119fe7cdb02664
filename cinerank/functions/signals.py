"""Column expressions for turning audit events into ratings.

These stay as built-in expressions so the filters reach the Parquet scan and
the whole rule set runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Resource types that carry a user signal about a title, compared exactly
# (case and spaces matter).
ITEM_RESOURCE_TYPES = ("MOVIE", "SERIES")

# Signal weight -> rating: strong (2) -> 5, medium (1) -> 3, negative (-1) -> 1.
WEIGHT_TO_RATING = {2: 5, 1: 3, -1: 1}

# Columns that decide which duplicate signal of a (user, title) pair wins:
# highest rating, then latest event, then greatest action, then resource type.
STRENGTH_ORDER = ("rating", "createdAt", "action", "resourceType")


def is_item_signal(include_negative: bool = False) -> Column:
    """Row filter: an event about a title with a non-zero (positive) weight."""
    cond = (
        F.col("resourceType").isin(*ITEM_RESOURCE_TYPES)
        & F.col("resourceId").isNotNull()
        & (F.col("signalWeight") != 0)
    )
    if not include_negative:
        cond = cond & (F.col("signalWeight") > 0)
    return cond


def rating_of_weight(include_negative: bool = False) -> Column:
    """Rating for a signal weight; null for weights that map to no rating."""
    weight = F.col("signalWeight")
    expr = F.when(weight == 2, F.lit(5)).when(weight == 1, F.lit(3))
    if include_negative:
        expr = expr.when(weight == -1, F.lit(1))
    return expr.cast("int")


def reject_reason(in_catalog: Column) -> Column:
    """First rule an event fails on its way to a catalog rating, else null."""
    weight = F.col("signalWeight")
    return (
        F.when(~F.coalesce(F.col("resourceType").isin(*ITEM_RESOURCE_TYPES), F.lit(False)),
               F.lit("not_item_type"))
        .when(F.col("resourceId").isNull(), F.lit("null_resource"))
        .when(weight == 0, F.lit("zero_weight"))
        .when(weight < 0, F.lit("negative_weight"))
        .when(~weight.isin(1, 2), F.lit("unmapped_weight"))
        .when(~in_catalog, F.lit("not_in_catalog"))
    )


def strength_struct() -> Column:
    """A struct whose ordering is the signal-strength order (all descending)."""
    return F.struct(*[F.col(c) for c in STRENGTH_ORDER])
