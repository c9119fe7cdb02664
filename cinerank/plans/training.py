"""Nightly training: split, candidate generators, features, sampling, ranker, artifacts.

All steps are lazy plans over one persisted training table; the actions are
the split check, the SVD fit, the ranker fit and the artifact writes.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators.candidates import popularity_model
from ..operators.ranker import RANKER_PARAMS, feature_importance, fit_ranker
from ..operators.sampling import beside_pairs, negative_samples, training_pairs
from ..operators.splits import check_split, split_time, train_part, validation_part, with_split
from ..operators.svd import MAX_FACTORS, SvdModel, fit_svd
from ..session import shared_root
from ..sources.artifacts import ModelStore, new_run_id
from .prepare import Prepared

log = logging.getLogger(__name__)

POPULARITY_MODEL = "popularity_model"
RANKER_MODEL = "ranker"
SVD_ITEM_FACTORS = "svd_item_factors"
SVD_USER_FACTORS = "svd_user_factors"
MODEL_NAMES = (SVD_USER_FACTORS, SVD_ITEM_FACTORS, POPULARITY_MODEL, RANKER_MODEL)


class _Stopwatch:
    """Logs the wall time of each training phase."""

    def __init__(self):
        self.last = time.perf_counter()

    def lap(self, phase: str) -> None:
        now = time.perf_counter()
        log.info("training phase %s took %.1f s", phase, now - self.last)
        self.last = now


@dataclass
class TrainingSplit:
    split: DataFrame        # merged interactions with 'split'
    train: DataFrame
    validation: DataFrame
    split_time: DataFrame   # one row: split_time
    counts: dict


def make_split(prepared: Prepared, val_days: int = 7, check: bool = True) -> TrainingSplit:
    split = with_split(prepared.merged_interactions, val_days)
    counts = check_split(split) if check else {}
    return TrainingSplit(split=split, train=train_part(split), validation=validation_part(split),
                         split_time=split_time(prepared.merged_interactions, val_days), counts=counts)


def training_features(prepared: Prepared, ts: TrainingSplit, pairs: DataFrame) -> DataFrame:
    """Labelled pairs with the nine features computed from the training part only."""
    users = feat.user_features(ts.train)
    items = feat.item_features(ts.train, prepared.merged_catalog,
                               anchor=ts.split_time.select(F.col("split_time").alias("anchor")))
    # Catalog-sized, and read both for the means and for the rows.
    shared_root(pairs.sparkSession)
    items = items.checkpoint()
    joined = feat.attach_features(pairs, users, beside_pairs(items, items.count()))
    done = feat.impute_global(joined)
    return done.select("userId", "itemid", F.col("label").cast("int"), *feat.FEATURE_COLUMNS)


def data_stamp(prepared: Prepared, val_days: int) -> dict[str, str]:
    """What a run was trained on: rows and latest event of the interactions, and the days held out."""
    row = prepared.merged_interactions.agg(F.count(F.lit(1)).alias("rows"), F.max("createdAt").alias("latest")).first()
    return {"rows": str(row["rows"]), "latest_event": str(row["latest"]), "val_days": str(val_days)}


@dataclass
class TrainedModels:
    run_id: str | None
    svd: SvdModel
    popularity: DataFrame
    ranker: PipelineModel
    importance: DataFrame
    split: TrainingSplit
    manifest: DataFrame | None = None


def train_recommender(spark: SparkSession, prepared: Prepared, val_days: int = 7,
                      store: ModelStore | None = None, ranker_iterations: int | None = None,
                      n_factors: int = MAX_FACTORS) -> TrainedModels:
    """Fit both candidate generators and the ranker; publish them as one run when a store is given."""
    clock = _Stopwatch()
    # Every step below reads the merged tables; aggregate the log once for the run.
    prepared.persist()
    ts = make_split(prepared, val_days)
    train = ts.train.persist()
    clock.lap("time split")
    svd = fit_svd(spark, train, prepared.merged_catalog, n_factors=n_factors)
    popularity = popularity_model(train)
    clock.lap("svd fit")
    negatives = negative_samples(train, prepared.merged_catalog)
    # The drawn pairs feed both the imputation means and the rows: draw them once.
    pairs = training_pairs(train, negatives).persist()
    features = training_features(prepared, ts, pairs).persist()
    ranker = fit_ranker(features, max_iter=ranker_iterations)
    clock.lap("sampling, features and ranker fit")
    pairs.unpersist()
    importance = feature_importance(spark, ranker)
    for row in importance.orderBy("rank").collect():
        log.info("feature importance %d: %s = %.4f", row["rank"], row["feature"], row["importance"])
    features.unpersist()

    run_id, manifest = None, None
    if store is not None:
        run_id = new_run_id()
        svd_meta = {"k": svd.k, "n_users": svd.n_users, "n_items": len(svd.item_ids),
                    "singular_values": [float(x) for x in svd.singular_values], "val_days": val_days}
        entries = [
            store.save_table(run_id, SVD_USER_FACTORS, svd.user_factors, svd_meta),
            store.save_table(run_id, SVD_ITEM_FACTORS, svd.item_factors, svd_meta),
            store.save_table(run_id, POPULARITY_MODEL, popularity, {"val_days": val_days}),
            store.save_pipeline(run_id, RANKER_MODEL, ranker,
                                {**{k: str(v) for k, v in RANKER_PARAMS.items()}, **data_stamp(prepared, val_days),
                                 **({"maxIter": str(ranker_iterations)} if ranker_iterations else {})}),
        ]
        manifest = store.publish(entries)
        clock.lap("artifacts")
    train.unpersist()
    prepared.unpersist()
    return TrainedModels(run_id=run_id, svd=svd, popularity=popularity, ranker=ranker,
                         importance=importance, split=ts, manifest=manifest)
