import hashlib

from pyspark.sql import functions as F
from cinerank.functions.ranking import global_rank, top_n_per_key


def test_global_rank_ignores_partitioning(spark):
    rows = [(f"i{k:03d}", k % 7) for k in range(200)]
    df = spark.createDataFrame(rows, "itemid string, score int")
    order = [F.col("score").desc(), F.col("itemid").asc()]
    a = {r.itemid: r["rank"] for r in global_rank(df.repartition(9), order).collect()}
    b = {r.itemid: r["rank"] for r in global_rank(df.coalesce(1), order).collect()}
    want = {item: i + 1 for i, (item, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert a == b == want


def test_global_rank_on_empty_input(spark):
    empty = spark.createDataFrame([], "itemid string")
    assert global_rank(empty, [F.col("itemid")]).count() == 0


def test_top_n_per_key_keeps_ties_in_order(spark):
    df = spark.createDataFrame([("u", "b", 1.0), ("u", "a", 1.0), ("u", "c", 2.0), ("v", "a", 0.5)],
                               "userId string, itemid string, score double")
    got = top_n_per_key(df, ["userId"], [F.col("score").desc(), F.col("itemid").asc()], 2)
    rows = sorted((r.userId, r["rank"], r.itemid) for r in got.collect())
    assert rows == [("u", 1, "c"), ("u", 2, "a"), ("v", 1, "a")]
