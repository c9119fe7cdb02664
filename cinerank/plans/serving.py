"""Recommendations for every user at once, or for one requested user.

One plan runs from a users frame to the recommendations table:

1. Route: users with SVD factors in the published run get SVD candidates,
   every other user gets popularity candidates.
2. Pools are cut to the catalog (no backfill), features come from the current
   interactions, and imputation is per user so a user's rows never depend on
   who else is in the batch.
3. The ranker scores each pair; the best ``top_n`` per user are kept with a
   partial per-user limit and get their title and type.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import top_n_per_key
from ..operators import features as feat
from ..operators.candidates import CANDIDATES_PER_USER, popularity_candidates
from ..operators.ranker import score_pairs
from ..operators.svd import SvdModel, svd_candidates
from ..sources.artifacts import ModelStore
from .prepare import Prepared
from .training import POPULARITY_MODEL, RANKER_MODEL, SVD_ITEM_FACTORS, SVD_USER_FACTORS

log = logging.getLogger(__name__)

DEFAULT_TOP_N = 10
MAX_TOP_N = 100
EXPORT_MODEL_NAME = "multi_stage_pipeline"
RECOMMENDATION_COLUMNS = ("userId", "rank", "itemid", "score", "title", "type")


@dataclass
class ServingModels:
    run_id: str
    svd: SvdModel
    popularity: DataFrame
    ranker: PipelineModel


def load_serving_models(spark: SparkSession, store: ModelStore, run_id: str | None = None) -> ServingModels | None:
    """Read the models of one published run (by default the newest with a ranker); None if none exists."""
    run_id = run_id or store.latest_run_id(RANKER_MODEL)
    if run_id is None:
        return None
    item_factors = store.read_table(run_id, SVD_ITEM_FACTORS)
    # V is catalog sized and is broadcast to score all items; it is read once here.
    rows = item_factors.orderBy("itemid").collect()
    item_ids = np.array([r["itemid"] for r in rows], dtype=object)
    k = len(rows[0]["factors"]) if rows else 0
    v = np.array([r["factors"] for r in rows], dtype=np.float64).reshape(len(rows), k)
    svd = SvdModel(k=k, singular_values=np.zeros(0), item_ids=item_ids, v=v,
                   user_factors=store.read_table(run_id, SVD_USER_FACTORS), item_factors=item_factors)
    return ServingModels(run_id=run_id, svd=svd, popularity=store.read_table(run_id, POPULARITY_MODEL),
                         ranker=store.read_pipeline(run_id, RANKER_MODEL))


def candidate_pool(spark: SparkSession, prepared: Prepared, models: ServingModels,
                   users: DataFrame | None = None, n: int = CANDIDATES_PER_USER) -> DataFrame:
    """(userId, itemid) candidates: SVD for users the model knows, popularity for the rest."""
    interactions = prepared.merged_interactions
    users = interactions.select("userId").distinct() if users is None else users.select("userId").distinct()
    known = models.svd.user_factors.select("userId")
    warm = users.join(known, "userId", "left_semi")
    cold = users.join(known, "userId", "left_anti")
    svd_model = SvdModel(k=models.svd.k, singular_values=models.svd.singular_values,
                         item_ids=models.svd.item_ids, v=models.svd.v,
                         user_factors=models.svd.user_factors.join(warm, "userId", "left_semi"),
                         item_factors=models.svd.item_factors)
    svd_pool = svd_candidates(spark, svd_model, interactions, n).select("userId", "itemid")
    pop_pool = popularity_candidates(interactions, prepared.merged_catalog, models.popularity, n,
                                     users=cold).select("userId", "itemid")
    pool = svd_pool.unionByName(pop_pool)
    return pool.join(prepared.merged_catalog.select("itemid"), "itemid", "left_semi")


def pair_features(prepared: Prepared, pairs: DataFrame) -> DataFrame:
    """The nine serving features for (userId, itemid) pairs, imputed per user."""
    users = feat.user_features(prepared.merged_interactions)
    items = feat.item_features(prepared.merged_interactions, prepared.merged_catalog)
    joined = feat.attach_features(pairs.select("userId", "itemid"), users, items)
    return feat.impute_per_user(joined).select("userId", "itemid", *feat.FEATURE_COLUMNS)


def rank_and_label(scored: DataFrame, catalog: DataFrame, top_n: int) -> DataFrame:
    best = top_n_per_key(scored, ["userId"], [F.col("score").desc(), F.col("itemid").asc()], top_n)
    return best.join(catalog.select("itemid", "title", "type"), "itemid") \
        .select("userId", F.col("rank").cast("int"), "itemid", F.col("score").cast("double"), "title", "type")


def _check_top_n(top_n: int) -> None:
    if not 1 <= top_n <= MAX_TOP_N:
        raise ValueError(f"top_n must be between 1 and {MAX_TOP_N}, got {top_n}")


def recommend_top_n(spark: SparkSession, prepared: Prepared, models: ServingModels, top_n: int = DEFAULT_TOP_N,
                    users: DataFrame | None = None) -> DataFrame:
    """The best ``top_n`` titles per user by ranker score (ties by item id)."""
    _check_top_n(top_n)
    pool = candidate_pool(spark, prepared, models, users)
    scored = score_pairs(models.ranker, pair_features(prepared, pool))
    return rank_and_label(scored, prepared.merged_catalog, top_n)


def empty_recommendations(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "userId string, rank int, itemid string, score double, title string, type string")


def recommend_for_user(spark: SparkSession, prepared: Prepared, models: ServingModels | None, user_id: str,
                       top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Recommendations for one user id; an id never seen takes the popularity path."""
    _check_top_n(top_n)
    if models is None:
        return empty_recommendations(spark)
    requested = spark.createDataFrame([(user_id,)], "userId string")
    known = recommend_top_n(spark, prepared, models, top_n, users=requested.join(
        prepared.merged_interactions.select("userId"), "userId", "left_semi"))
    # Unknown id: the 200 most popular items, nothing excluded, cold-start features.
    unknown = requested.join(prepared.merged_interactions.select("userId"), "userId", "left_anti")
    head = models.popularity.filter(F.col("rank") <= CANDIDATES_PER_USER).select("itemid")
    pool = unknown.join(F.broadcast(head), how="inner", on=F.lit(True)) \
        .join(prepared.merged_catalog.select("itemid"), "itemid", "left_semi")
    items = feat.item_features(prepared.merged_interactions, prepared.merged_catalog)
    newcomer = pool.select(
        "userId", "itemid", F.lit(0).cast("bigint").alias("user_interaction_count"),
        F.lit(feat.DEFAULT_RATING).alias("user_avg_rating"), F.lit(0.0).alias("user_std_rating"))
    cold = feat.impute_per_user(newcomer.join(items, "itemid", "left"))
    scored = score_pairs(models.ranker, cold.select("userId", "itemid", *feat.FEATURE_COLUMNS))
    return known.unionByName(rank_and_label(scored, prepared.merged_catalog, top_n))


def export_records(recommendations: DataFrame, users: DataFrame, model_name: str = EXPORT_MODEL_NAME) -> DataFrame:
    """One JSON record per user: user id, model name and the ordered recommendations.

    Each user's list is at most ``top_n`` rows, so the per-user collect is bounded.
    NaN and infinite scores become JSON null.
    """
    bad = F.isnan("score") | (F.abs(F.col("score")) == F.lit(float("inf")))
    items = recommendations.select(
        "userId", "rank",
        F.struct("userId", "itemid", F.when(bad, F.lit(None)).otherwise(F.col("score")).alias("score"),
                 "title", "type").alias("item"))
    lists = items.groupBy("userId").agg(
        F.array_sort(F.collect_list(F.struct("rank", "item"))).alias("_ranked"))
    every = users.select("userId").distinct().join(lists, "userId", "left")
    recs = F.coalesce(F.transform("_ranked", lambda x: x["item"]),
                      F.array().cast("array<struct<userId:string,itemid:string,score:double,title:string,type:string>>"))
    record = F.to_json(F.struct(F.col("userId").alias("user_id"), F.lit(model_name).alias("model"),
                                recs.alias("recommendations")), {"ignoreNullFields": "false"})
    return every.select("userId", record.alias("record"))


def write_records(records: DataFrame, folder: str) -> None:
    """Write the records as JSON lines (one text line per user) under ``folder``."""
    records.select("record").write.mode("errorifexists").text(folder)
