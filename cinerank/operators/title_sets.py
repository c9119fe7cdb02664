"""Titles that many users share: one-to-one rules and closed title sets.

Only titles with enough viewers of their own can be in a frequent pair or set.
There are at most (mean titles per user / minimum support) of them, whatever the
size of the catalog, so a task can hold one counter for each pair of them.

Pairs are counted from bitmaps: each frequent title has one bit per user, cut
into ranges of users. A range's bitmaps are intersected by a matrix product, so
an account with thousands of titles costs one bit in each and its pairs are
never listed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import global_rank
from ..functions.sql import with_ctes
from ..session import shared_root
from .merged import PREPARED_CTES

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.1
MIN_LIFT = 1.0
RANGE_USERS = 4096
# Closed sets that a task finds in one branch before it returns the rest of the branch to be dealt out again.
BRANCH_SETS = 20_000


def least_count(share: float, total: int) -> int:
    """The smallest count that is at least ``share`` of ``total``, compared exactly."""
    return -(-Fraction(str(share)) * total // 1)


def at_least(count: Column, share: float, total: Column) -> Column:
    """Whether count >= share * total, in whole numbers."""
    bound = Fraction(str(share))
    return count.cast("decimal(38,0)") * bound.denominator >= total.cast("decimal(38,0)") * bound.numerator


def frequent_titles(viewed: DataFrame, min_count: int) -> DataFrame:
    """Titles with at least ``min_count`` viewers, numbered from 0 in id order: itemid, n, i."""
    counts = viewed.groupBy("itemid").agg(F.count("*").alias("n")).filter(F.col("n") >= max(min_count, 1))
    return global_rank(counts, [F.col("itemid").asc()], rank_col="i", start=0)


def shared_users(viewed: DataFrame, titles: DataFrame) -> DataFrame:
    """Users of each pair of ``titles`` with any, the smaller number first: a, b, both. ``viewed`` has no row twice."""
    size = titles.count()
    users = global_rank(viewed.select("userId").distinct(), [F.col("userId").asc()], rank_col="u", start=0)
    bits = viewed.join(titles, "itemid").join(users, "userId").groupBy(F.floor(F.col("u") / RANGE_USERS).alias("range"), "i") \
        .agg(F.substring(F.bitmap_construct_agg(F.col("u") % RANGE_USERS), 1, RANGE_USERS // 8).alias("users"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((size, size), np.int64)
        numbers, bitmaps, current = [], [], None

        def add() -> None:
            bits = np.unpackbits(np.frombuffer(b"".join(bitmaps), np.uint8).reshape(len(bitmaps), -1), axis=1)
            # Sums of up to RANGE_USERS ones are exact in single precision.
            matrix = bits.astype(np.float32)
            counts[np.ix_(numbers, numbers)] += (matrix @ matrix.T).astype(np.int64)

        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            if row.range != current and bitmaps:
                add()
                numbers, bitmaps = [], []
            current = row.range
            numbers.append(row.i)
            bitmaps.append(bytes(row.users))
        if bitmaps:
            add()
        for a in range(size):
            later = a + 1 + np.flatnonzero(counts[a, a + 1:])
            if len(later):
                yield pd.DataFrame({"a": a, "b": later, "both": counts[a, later]})

    return bits.repartition("range").sortWithinPartitions("range").mapInPandas(count, "a int, b int, both bigint") \
        .groupBy("a", "b").agg(F.sum("both").alias("both"))


def title_pair_rules(interactions: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
                     min_lift: float = MIN_LIFT) -> DataFrame:
    """Ordered pairs of titles: users of the antecedent take the consequent more often than users in general.

    All bounds are inclusive and compared in whole numbers. A user counts once
    for each title, whatever the rating.
    """
    viewed = interactions.select("userId", "itemid").distinct()
    n_users = viewed.select("userId").distinct().count()
    titles = frequent_titles(viewed, least_count(min_support, n_users))
    both, total = F.col("both"), F.lit(n_users)

    def named(side: str, name: str) -> DataFrame:
        return titles.select(F.col("i").alias(side), F.col("itemid").alias(name), F.col("n").alias(f"n_{side}"))

    pairs = shared_users(viewed, titles).filter(at_least(both, min_support, total))
    pairs = pairs.union(pairs.select("b", "a", "both")).join(named("a", "antecedent"), "a").join(named("b", "consequent"), "b")
    # lift >= bound exactly if both * users >= bound * n_a * n_b.
    lifted = at_least(both.cast("decimal(19,0)") * total, min_lift, F.col("n_a").cast("decimal(19,0)") * F.col("n_b"))
    return pairs.filter(at_least(both, min_confidence, F.col("n_a")) & lifted).select(
        "antecedent", "consequent", (both / total).alias("support"), (both / F.col("n_a")).alias("confidence"),
        (both.cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def closed_extensions(bits: np.ndarray, users: np.ndarray, items: np.ndarray, last: int, min_count: int) -> Iterator[tuple]:
    """The closed sets that extend a closed set by one title after ``last`` and what that title brings with it.

    ``bits`` has the users of each title, ``users`` those of the set and
    ``items`` marks its titles. An extension that brings along an earlier title
    is found from that title instead, so every closed set comes up exactly once.
    """
    shared = bits & users
    counts = np.bitwise_count(shared).sum(axis=1, dtype=np.int64)
    for title in np.flatnonzero(~items & (counts >= min_count)):
        if title > last:
            whole = ~(shared[title] & ~bits).any(axis=1)
            if not (whole[:title] & ~items[:title]).any():
                yield shared[title], whole, int(title), int(counts[title])


def lists(lengths: pa.Array | list[int], values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(lengths if isinstance(lengths, list) else lengths.to_pylist())]).astype(np.int32)), values)


def rows(items: list[np.ndarray], freq: list | None = None, last: list | None = None, users: list | None = None) -> pa.RecordBatch:
    """Found sets with their ``freq``, or branches to explore with the ``last`` title and its ``users``."""
    none = [None] * len(items)
    numbers = pa.array(np.concatenate([np.empty(0, np.int32), *items]).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [lists(list(map(len, items)), numbers), pa.array(freq or none, pa.int64()), pa.array(last or none, pa.int32()),
         pa.array([False] * len(items), pa.bool_()), pa.array(users or none, pa.list_(pa.binary()))],
        ["items", "freq", "last", "fresh", "users"])


def closed_title_sets(interactions: DataFrame, min_support: float = MIN_SUPPORT, branch_sets: int = BRANCH_SETS) -> DataFrame:
    """All title sets shared by enough users to which no title can be added without losing one: items, freq.

    A branch holds the closed sets that start from one title. It travels with the
    users who have that title, as bitmaps over the frequent titles. A task stops
    after ``branch_sets`` sets of a branch and returns what is left as smaller
    branches, which the next round deals out anew. No set is left out.
    """
    shared_root(interactions.sparkSession)
    viewed = interactions.select("userId", "itemid").distinct()
    n_users = viewed.select("userId").distinct().count()
    min_count = max(least_count(min_support, n_users), 1)
    titles = frequent_titles(viewed, min_count)
    names = pa.array([r["itemid"] for r in titles.orderBy("i").collect()], pa.string())
    size = len(names)

    def user_bitmaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = np.zeros((len(batch), size), bool)
            for row, numbers in zip(seen, batch["titles"]):
                row[numbers] = True
            yield pd.DataFrame({"titles": batch["titles"], "bits": [row.tobytes() for row in np.packbits(seen, axis=1)]})

    def explore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for branch in (branch for batch in batches for branch in batch.to_pylist()):
            table = np.frombuffer(b"".join(branch["users"]), np.uint8).reshape(len(branch["users"]), -1)
            bits = np.packbits(np.unpackbits(table, axis=1, count=size).T, axis=1)
            items = np.zeros(size, bool)
            items[branch["items"]] = True
            every = np.packbits(np.ones(len(table), bool))
            # A fresh branch is one title: its set is the title with all that its users share.
            if branch["fresh"]:
                whole = ~(every & ~bits).any(axis=1)
                open_sets = [] if whole[:branch["last"]].any() else [(every, whole, branch["last"], len(table))]
            else:
                open_sets = list(closed_extensions(bits, every, items, branch["last"], min_count))
            found = []
            while open_sets and len(found) < branch_sets:
                users, items, last, n = open_sets.pop()
                found.append((np.flatnonzero(items), n))
                open_sets.extend(closed_extensions(bits, users, items, last, min_count))
            yield sets(found)
            # What is left goes on as sets that are found, with their extensions still open.
            yield sets([(np.flatnonzero(items), n) for _, items, _, n in open_sets])
            yield from rest(table, open_sets)

    def sets(found: list[tuple]) -> pa.RecordBatch:
        return rows([items for items, _ in found], freq=[n for _, n in found])

    def rest(table: np.ndarray, open_sets: list[tuple]) -> Iterator[pa.RecordBatch]:
        for users, items, last, _ in open_sets:
            mine = table[np.unpackbits(users, count=len(table)).astype(bool)]
            yield rows([np.flatnonzero(items)], last=[last], users=[[row.tobytes() for row in mine]])

    schema = "items array<int>, freq bigint, last int, fresh boolean, users array<binary>"
    each = viewed.join(titles, "itemid").groupBy("userId").agg(F.collect_list("i").alias("titles"))
    branches = each.mapInPandas(user_bitmaps, "titles array<int>, bits binary") \
        .select(F.explode("titles").alias("last"), "bits").groupBy("last").agg(F.collect_list("bits").alias("users")) \
        .select(F.array().cast("array<int>").alias("items"), F.lit(None).cast("bigint").alias("freq"), "last",
                F.lit(True).alias("fresh"), "users")
    # Branches are small but long to explore, so they are dealt out by number and not by size.
    tasks = 4 * interactions.sparkSession.sparkContext.defaultParallelism
    found = []
    while not found or not branches.isEmpty():
        done = branches.repartition(tasks).mapInArrow(explore, schema).checkpoint()
        found.append(done.filter("freq is not null").select("items", "freq"))
        branches = done.filter("freq is null")

    def with_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batches:
            items = some.column("items")
            yield pa.RecordBatch.from_arrays([lists(items.value_lengths(), names.take(items.flatten())), some.column("freq")],
                                             ["items", "freq"])

    return functools.reduce(DataFrame.union, found).mapInArrow(with_names, "items array<string>, freq bigint")


TITLE_PAIR_RULES_SQL = with_ctes(PREPARED_CTES, """
WITH v AS (SELECT DISTINCT userId, itemid FROM merged_interactions),
n AS (SELECT count(DISTINCT userId) AS users FROM v),
t AS (SELECT itemid, count(*) AS n FROM v GROUP BY itemid),
p AS (
    SELECT a.itemid AS a, b.itemid AS b, count(*) AS both_n
    FROM v a JOIN v b ON a.userId = b.userId AND a.itemid <> b.itemid GROUP BY ALL
)
SELECT p.a AS antecedent, p.b AS consequent, both_n / users AS support, both_n / ta.n AS confidence,
       both_n::DOUBLE * users / (ta.n * tb.n) AS lift
FROM p JOIN t ta ON ta.itemid = p.a JOIN t tb ON tb.itemid = p.b CROSS JOIN n
WHERE both_n * 100 >= users AND both_n * 10 >= ta.n AND both_n * users >= ta.n * tb.n
""")
