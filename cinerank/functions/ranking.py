"""Ranking helpers.

A per-key ``row_number() <= n`` filter lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so every map task forwards at most n
rows per key: a hot key cannot flood one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                  rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per key in ``order`` and number them from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def rank_all_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def global_top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Top ``n`` rows overall with a 1-based rank.

    ``orderBy(...).limit(n)`` plans as a distributed partial top-k
    (TakeOrderedAndProject); the rank is then numbered over at most n rows.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", start: int = 1) -> DataFrame:
    """Number every row by a total ``order`` without routing the table through one task.

    The sort is range-partitioned across the cluster; ``zipWithIndex`` counts
    each sorted partition once and numbers rows by partition offset. The order
    must be total (end it with a unique key) so the numbering is deterministic.
    """
    from pyspark.sql.types import LongType, StructField, StructType

    ordered = df.orderBy(*order)
    schema = StructType(list(ordered.schema.fields) + [StructField(rank_col, LongType(), False)])
    numbered = ordered.rdd.zipWithIndex().map(lambda pair: (*pair[0], pair[1] + start))
    return df.sparkSession.createDataFrame(numbered, schema).withColumn(rank_col, F.col(rank_col).cast("int"))
