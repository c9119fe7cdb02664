"""Recommendations that name the title they follow from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import global_rank, top_n_per_key
from ..functions.sql import with_ctes
from .merged import PREPARED_CTES

TOP_N = 10
# More than there are titles.
NUMBERS = 1 << 31


def because_you_watched(interactions: DataFrame, catalog: DataFrame, similar: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Each user's unseen titles with the highest sum of rating x cosine over similar titles they rated.

    ``similar`` lists (itemid, neighbour, cosine). Every interaction moves to its
    user once, with its title's neighbours as short lists of numbers; these become
    rows only there. The title itself is in the list without a cosine, so seen
    titles drop out without another join.
    """
    rated = interactions.select("userId", "itemid", "rating")
    # Numbered in id order, so a smaller number is a smaller id.
    items = global_rank(rated.select("itemid").union(similar.select("neighbour")).distinct(), [F.col("itemid").asc()], rank_col="i", start=0)
    lists = similar.select("itemid", "neighbour", "cosine").join(items, "itemid").join(items.toDF("neighbour", "j"), "neighbour") \
        .groupBy("i").agg(F.collect_list("j").alias("near"), F.collect_list("cosine").alias("cosines"))
    near = F.concat(F.coalesce("near", F.array().cast("array<int>")), F.array("i"))
    parts = rated.join(items, "itemid").join(lists, "i", "left").select("userId", "rating", "i", near.alias("near"), "cosines") \
        .repartition("userId").select("userId", "rating", "i", "cosines", F.posexplode("near").alias("at", "candidate")) \
        .select("userId", "candidate", "i", (F.col("rating") * F.get("cosines", F.col("at"))).alias("part"))
    # The least number has the largest part and then the smallest id.
    reason = F.col("i") - F.rint(F.round("part", 6) * 1e6).cast("long") * NUMBERS
    scored = parts.groupBy("userId", "candidate").agg(
        F.sum("part").alias("score"), F.min(reason).alias("reason"), F.max(F.col("part").isNull()).alias("seen")).filter(~F.col("seen"))
    best = top_n_per_key(scored, ["userId"], [F.round("score", 6).desc(), F.col("candidate").asc()], top_n) \
        .withColumn("because", F.pmod("reason", F.lit(NUMBERS)).cast("int"))
    titles = catalog.select("itemid", "title", "type").join(items.toDF("itemid", "candidate"), "itemid")
    reasons = catalog.select(F.col("itemid").alias("because_itemid"), F.col("title").alias("because_title")) \
        .join(items.toDF("because_itemid", "because"), "because_itemid")
    return best.join(titles, "candidate").join(reasons, "because") \
        .select("userId", "rank", "itemid", "title", "type", "score", "because_itemid", "because_title")


BECAUSE_YOU_WATCHED_SQL = with_ctes(PREPARED_CTES, """
WITH r AS (SELECT userId, itemid, rating FROM merged_interactions),
norms AS (SELECT itemid, sqrt(sum(rating * rating)) AS norm FROM r GROUP BY itemid),
cosines AS (
    SELECT a.itemid, b.itemid AS neighbour, sum(a.rating * b.rating) / (any_value(na.norm) * any_value(nb.norm)) AS cosine
    FROM r a JOIN r b ON a.userId = b.userId AND a.itemid <> b.itemid
    JOIN norms na ON na.itemid = a.itemid JOIN norms nb ON nb.itemid = b.itemid GROUP BY a.itemid, b.itemid
), neighbours AS (
    SELECT * FROM cosines QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY round(cosine, 6) DESC, neighbour) <= 20
), parts AS (
    SELECT r.userId, n.neighbour AS itemid, r.itemid AS because_itemid, r.rating * n.cosine AS part
    FROM r JOIN neighbours n ON n.itemid = r.itemid
    WHERE NOT EXISTS (SELECT 1 FROM r s WHERE s.userId = r.userId AND s.itemid = n.neighbour)
), scored AS (
    SELECT userId, itemid, sum(part) AS score, arg_min(because_itemid, (-round(part, 6), because_itemid)) AS because_itemid
    FROM parts GROUP BY userId, itemid
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY userId ORDER BY round(score, 6) DESC, itemid)::INTEGER AS rank FROM scored
)
SELECT k.userId, k.rank, k.itemid, c.title, c.type, k.score, k.because_itemid, b.title AS because_title
FROM ranked k JOIN merged_catalog c ON c.itemid = k.itemid JOIN merged_catalog b ON b.itemid = k.because_itemid
WHERE k.rank <= 10
""")
