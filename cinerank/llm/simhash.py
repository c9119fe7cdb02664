"""Near-duplicate documents by SimHash and vantage-point trees.

A fingerprint has 64 bits. Two fingerprints within ``max_bits`` = 3 bits of
each other differ in at most one bit in one of their halves, so each half gets
a vantage-point tree that is searched with a radius of one. A tree sends every
half to the inner or outer side of a vantage point's ball; by the triangle
inequality only halves within the radius outside the ball need a copy inside.
Its leaves are shards that Spark shuffles and searches in parallel, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.components import component_roots
from cinerank.llm.text import fresh_name, read_table, stored

SEED = 42
SHARD_ROWS = 1024
SAMPLE_ROWS = 16_384
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]
_LOW_BITS = np.uint64(0x0101010101010101)
_BIT_VALUES = np.uint64(1) << (np.arange(8, dtype=np.uint64)[:, None] + 8 * np.arange(8, dtype=np.uint64))


def fingerprint(text: str | None, width: int = 3) -> int:
    """The SimHash of a text's word shingles as an unsigned number; no words give zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(width, len(words)))))
    n = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64, n)
    # Each byte of a lane counts one bit of up to 255 hashes.
    lanes = np.add.reduceat((hashes >> _SHIFTS) & _LOW_BITS, np.arange(0, n, 255), axis=1)
    counts = np.ascontiguousarray(lanes).view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    return int(_BIT_VALUES[2 * counts > n].sum(dtype=np.uint64))


def fingerprints(text: Column, width: int = 3) -> Column:
    """SimHash of each text as a (signed) long."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


class Node(NamedTuple):
    vantage: np.uint64
    ball: int  # radius of the ball around the vantage point
    inner: "Node | int"
    outer: "Node | int"


def build_tree(sample: np.ndarray, leaf_rows: int) -> Node | int:
    """A tree whose leaves hold about ``leaf_rows`` of the sample; leaves are numbered."""
    leaves = iter(range(len(sample) + 1))

    def grow(points: np.ndarray) -> Node | int:
        if len(points) > leaf_rows:
            vantage = points[len(points) // 2]
            away = np.bitwise_count(points ^ vantage).astype(int)
            ball = int(np.median(away))
            if ball == away.max():
                ball -= 1
            if ball >= away.min():
                return Node(vantage, ball, grow(points[away <= ball]), grow(points[away > ball]))
        return next(leaves)

    return grow(sample)


def route(tree: Node | int, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves with the positions of their points.

    Two points within ``radius`` of each other always meet in some leaf: where
    a ball parts them, the outer one has a copy inside.
    """
    todo = [(tree, np.arange(len(points)))]
    while todo:
        node, rows = todo.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        away = np.bitwise_count(points[rows] ^ node.vantage).astype(int)
        todo += [(node.inner, rows[away <= node.ball + radius]), (node.outer, rows[away > node.ball])]


def shard_links(points: np.ndarray, half: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever points of a shard are within ``max_bits`` of each other.

    Points linked to a common neighbour need no link of their own, so there are
    at most as many links as a few times the points, however dense the shard.
    """
    points = np.unique(points)
    parts = [np.arange(len(points))]
    if len(points) > 2 * SHARD_ROWS:  # a large shard gets a tree of its own
        own = halves(points, half)
        parts = [rows for _, rows in route(build_tree(own, SHARD_ROWS), own, max_bits // 2)]
    links = [(np.empty(0, np.uint64), np.empty(0, np.uint64))]
    for rows in parts:
        part = points[np.sort(rows)]
        label = np.arange(len(part))
        for at in range(0, len(part), 512):
            near = np.bitwise_count(part[at:at + 512, None] ^ part[:at + 512]) <= max_bits
            hi, lo = np.nonzero(near)
            keep = hi + at > lo
            hi, lo = hi[keep] + at, lo[keep]
            while len(hi):  # join the labels of linked points until they agree
                a, b = label[hi], label[lo]
                differ = a != b
                if not differ.any():
                    break
                hi, lo = hi[differ], lo[differ]
                a, b = a[differ], b[differ]
                np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
                while (label[label] != label).any():
                    label = label[label]
        linked = label != np.arange(len(part))
        links.append((part[linked], part[label[linked]]))
    return tuple(np.concatenate(side) for side in zip(*links))


def halves(points: np.ndarray, half: int) -> np.ndarray:
    return points >> np.uint64(32) if half else points & np.uint64(0xFFFFFFFF)


def near_links(points: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other.

    ``points`` has distinct fingerprints in its only column. The trees are
    shaped by at most ``SAMPLE_ROWS`` of them; all are indexed and searched.
    """
    (name,) = points.columns
    total = points.count()
    # A seeded order makes the sample the same on every run.
    sample = np.array([r[0] for r in points.orderBy(F.xxhash64(F.col(name), F.lit(SEED)), name)
                      .limit(SAMPLE_ROWS).collect()], np.int64).view(np.uint64)
    leaf_rows = max(8, SHARD_ROWS * len(sample) // max(1, total))
    trees = [build_tree(halves(sample, half), leaf_rows) for half in (0, 1)]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch.iloc[:, 0].to_numpy(np.int64).view(np.uint64)
            for half, tree in enumerate(trees):
                for leaf, rows in route(tree, halves(points, half), max_bits // 2):
                    yield pd.DataFrame({"half": half, "leaf": leaf, "point": points[rows].view(np.int64)})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = shard_links(shard["point"].to_numpy(np.int64).view(np.uint64), int(shard["half"].iloc[0]), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return points.mapInPandas(deal, "half int, leaf int, point long") \
        .groupBy("half", "leaf").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Each document's fingerprint and component: ``key``, fingerprint (long), component_id.

    The component id is the smallest key that can be reached over links of at
    most ``max_bits`` bits, null only if no member has a key. Texts without
    words, null ones included, share the fingerprint zero. Repeated rows stay.
    """
    prints = stored(docs.select(F.col(f"`{key}`").alias("key"), fingerprints(F.col(f"`{text}`"), width).alias("print")))
    least = stored(prints.groupBy("print").agg(F.min("key").alias("least")))
    roots = component_roots(near_links(least.select("print"), max_bits))
    grouped = least.join(roots, least["print"] == roots["node"], "left") \
        .select("print", "least", F.coalesce("root", "print").alias("root"))
    components = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(grouped.join(components, "root").select("print", "component_id"), "print") \
        .select(F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3,
                     max_bits: int = 3) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller key.

    Rows that share a key are one document and stay or go together; a row
    without a key stays only if no similar document has one.
    """
    found = near_duplicates(docs, key, text, width, max_bits)
    mark = fresh_name(docs, "kept_key")
    kept = found.filter(F.col(f"`{key}`").eqNullSafe(F.col("component_id"))) \
        .select(F.col(f"`{key}`").alias(mark)).distinct()
    return docs.join(kept, docs[f"`{key}`"].eqNullSafe(kept[mark]), "left_semi")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
