"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.text import stored


def _relink(pairs: DataFrame, lower_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them.

    ``pairs`` has each edge as (hi, lo). With ``lower_only`` a node passes on
    its smaller neighbours, otherwise its larger ones.
    """
    ends = pairs if lower_only else pairs.union(pairs.select("lo", "hi"))
    ends = ends.toDF("node", "other")
    least = ends.groupBy("node").agg(F.min("other").alias("least")) \
        .withColumn("least", F.least("node", "least"))
    moved = ends.filter(F.col("other") < F.col("node") if lower_only else F.col("other") > F.col("node")) \
        .join(least, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo"))
    if lower_only:
        moved = moved.union(least.select("node", "least"))
    return moved.filter("hi <> lo").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component, as (node, root).

    ``edges`` has two columns of one ordered type; loops and repeats are fine,
    nulls are ignored, and a root is listed only through its members. Edges are
    rewired towards the smallest neighbour until only stars are left, which
    takes a number of rounds that grows with the logarithm of the largest
    component. Each round is stored, so a lost executor costs one round.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    pairs = stored(edges.filter(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())

    before, now = None, state(pairs)
    while before != now:
        pairs = stored(_relink(_relink(pairs, lower_only=False), lower_only=True))
        before, now = now, state(pairs)
    return pairs.toDF("node", "root")
