"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every job reads the tables with their declared schemas, writes the tables its
purpose calls for into the dataset's workspace under the shared folder (see
``cinerank.session.workspace``) as new versions, and returns its result as a
DataFrame. Model-consuming jobs reuse the newest published model run of the
dataset if it was trained on the data as they are now, and else train one.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators import profiling as prof
from ..operators.alike import more_like_this, title_attributes
from ..operators.candidates import first_unseen, popular_unseen_titles, popularity_candidates, popularity_model, \
    route_users
from ..operators.catalog import flatten_catalog, item_genre_links
from ..operators.evaluation import DEFAULT_K, area_under_roc, ranking_metrics
from ..operators.explained import because_you_watched
from ..operators.funnel import followed_shares, session_funnel
from ..operators.interactions import prepare_interactions, rated_signals, rejected_signals
from ..operators.point_in_time import point_in_time_training_set, rating_changes
from ..operators.ranker import feature_importance, fit_ranker, score_pairs
from ..operators.retention import weekly_retention
from ..operators.sampling import negative_samples, training_pairs
from ..operators.similarity import similar_items, similar_items_approx
from ..operators.splits import random_holdout
from ..operators.svd import centered_ratings, evaluate_predictions, fit_svd, predict_pairs, svd_candidates
from ..operators.title_sets import closed_title_sets, title_pair_rules
from ..operators.tuning import tune_svd_factors
from ..operators.viewing import continue_watching, search_suggestions, watch_next, watchlist_reminders
from ..session import workspace
from ..sources.artifacts import ModelStore, new_run_id
from ..sources.incremental import upsert_catalog, upsert_interactions
from ..sources.log_table import ingest_audit_logs
from ..sources.table_store import VersionedTable
from ..sources.tables import read_audit_logs, read_catalog_tables
from ..streaming import jobs as streams
from . import serving, training
from .prepare import Prepared, load_prepared

log = logging.getLogger(__name__)


# --- locations -----------------------------------------------------------------------------

def _table(spark: SparkSession, base_dir: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{workspace(spark, base_dir)}/tables/{name}")


def _store(spark: SparkSession, base_dir: str) -> ModelStore:
    return ModelStore(spark, f"{workspace(spark, base_dir)}/models")


def _stream_root(spark: SparkSession, base_dir: str, name: str) -> str:
    """One folder for each input and stream, so that every call resumes where the last one stopped."""
    return f"{workspace(spark, base_dir)}/streams/{name}"


def _write_and_read(spark: SparkSession, base_dir: str, name: str, df: DataFrame) -> DataFrame:
    table = _table(spark, base_dir, name)
    table.write(df)
    return table.read()


# --- load and clean --------------------------------------------------------------------------

def ingest_audit_logs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """De-duplicate the raw log and store it partitioned by event date."""
    return ingest_audit_logs(spark, read_audit_logs(spark, base_dir),
                             f"{workspace(spark, base_dir)}/tables/audit_log")


def prepare_interactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strongest rating per (user, title); stored as the interactions table."""
    return _write_and_read(spark, base_dir, "interactions", prepare_interactions(read_audit_logs(spark, base_dir)))


def flatten_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per movie or series item; stored as the flat catalog table."""
    return _write_and_read(spark, base_dir, "catalog", flatten_catalog(read_catalog_tables(spark, base_dir)))


def merged_interactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_prepared(spark, base_dir).merged_interactions


def merged_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_prepared(spark, base_dir).merged_catalog


def rejected_signals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that never become a catalog rating; stored beside the interactions table."""
    catalog = flatten_catalog(read_catalog_tables(spark, base_dir))
    return _write_and_read(spark, base_dir, "rejected_signals",
                           rejected_signals(read_audit_logs(spark, base_dir), catalog))


def upsert_interactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return upsert_interactions(spark, read_audit_logs(spark, base_dir),
                               f"{workspace(spark, base_dir)}/tables/interactions_incremental")


def upsert_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return upsert_catalog(spark, read_catalog_tables(spark, base_dir),
                          f"{workspace(spark, base_dir)}/tables/catalog_incremental")


def data_quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loading report; logged and stored."""
    p = load_prepared(spark, base_dir)
    report = _write_and_read(spark, base_dir, "data_quality_report",
                             prof.data_quality_report(p.interactions, p.catalog))
    for row in report.collect():
        log.info("data quality %s = %s", row["metric"], row["value"])
    return report


def prepare_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared load: store merged tables and the quality report, return the rating matrix."""
    p = load_prepared(spark, base_dir)
    _table(spark, base_dir, "merged_interactions").write(p.merged_interactions)
    _table(spark, base_dir, "merged_catalog").write(p.merged_catalog)
    data_quality_report_job(spark, base_dir)
    interactions = _table(spark, base_dir, "merged_interactions").read()
    return _write_and_read(spark, base_dir, "rating_matrix", prof.rating_matrix(interactions))


# --- reports -------------------------------------------------------------------------------

def interaction_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.interaction_quality(prepare_interactions(read_audit_logs(spark, base_dir)))


def catalog_missingness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.catalog_missingness(flatten_catalog(read_catalog_tables(spark, base_dir)))


def item_overlap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    p = load_prepared(spark, base_dir)
    return prof.item_overlap(p.interactions, p.catalog)


def rating_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.rating_distribution(load_prepared(spark, base_dir).merged_interactions)


def activity_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.activity_histogram(load_prepared(spark, base_dir).merged_interactions)


def action_breakdown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.action_breakdown(load_prepared(spark, base_dir).merged_interactions)


def session_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which signals of a session a play followed; logs the share per signal."""
    funnel = session_funnel(read_audit_logs(spark, base_dir))
    log.info("share of sessions with a later play: %s", followed_shares(funnel).first().asDict())
    return funnel


def continue_watching_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's unfinished movies with the position at which to resume."""
    tables = read_catalog_tables(spark, base_dir)
    return continue_watching(read_audit_logs(spark, base_dir), flatten_catalog(tables), tables.movies)


def watchlist_reminders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles that wait on each user's watchlist."""
    return watchlist_reminders(read_audit_logs(spark, base_dir), flatten_catalog(read_catalog_tables(spark, base_dir)))


def search_suggestions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The titles users play after each search."""
    return search_suggestions(read_audit_logs(spark, base_dir), flatten_catalog(read_catalog_tables(spark, base_dir)))


def watch_next_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The titles users play right after each title."""
    return watch_next(read_audit_logs(spark, base_dir), flatten_catalog(read_catalog_tables(spark, base_dir)))


def top_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.top_users(load_prepared(spark, base_dir).merged_interactions)


def top_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    p = load_prepared(spark, base_dir)
    return prof.top_items(p.merged_interactions, p.merged_catalog)


def top_titles_by_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    p = load_prepared(spark, base_dir)
    return prof.top_titles_by_type(p.merged_interactions, p.merged_catalog)


def matrix_sample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.matrix_sample(load_prepared(spark, base_dir).merged_interactions)


def matrix_sparsity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.matrix_sparsity(load_prepared(spark, base_dir).merged_interactions)


def rating_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse long-form rating matrix; stored."""
    return _write_and_read(spark, base_dir, "rating_matrix",
                           prof.rating_matrix(load_prepared(spark, base_dir).merged_interactions))


def user_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.user_history(load_prepared(spark, base_dir).merged_interactions)


def genre_popularity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    p = load_prepared(spark, base_dir)
    return prof.genre_popularity(p.merged_interactions, item_genre_links(read_catalog_tables(spark, base_dir)))


def approx_item_reach_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.approx_item_reach(rated_signals(read_audit_logs(spark, base_dir)))


def approx_activity_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.approx_activity_quantiles(load_prepared(spark, base_dir).merged_interactions)


def eda_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six exploration tables over one cached load, as (report, record) JSON rows."""
    p = load_prepared(spark, base_dir).persist()
    mi, mc = p.merged_interactions, p.merged_catalog
    reports = {
        "rating_distribution": prof.rating_distribution(mi),
        "top_users": prof.top_users(mi),
        "top_items": prof.top_items(mi, mc),
        "matrix_sample": prof.matrix_sample(mi),
        "activity_histogram": prof.activity_histogram(mi),
        "action_breakdown": prof.action_breakdown(mi),
    }
    out = None
    for name, df in reports.items():
        rows = df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("record"))
        out = rows if out is None else out.unionByName(rows)
    report = _write_and_read(spark, base_dir, "eda_report", out)
    p.unpersist()
    return report


def title_pair_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_pair_rules(load_prepared(spark, base_dir).merged_interactions)


def more_like_this_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each catalog title the closest others by genres, keywords, cast and directors."""
    tables = read_catalog_tables(spark, base_dir)
    return more_like_this(title_attributes(tables), flatten_catalog(tables).count())


def because_you_watched_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unseen titles similar to those each user rated; the interactions are stored, since several steps read them."""
    p = load_prepared(spark, base_dir)
    interactions = _write_and_read(spark, base_dir, "merged_interactions", p.merged_interactions)
    return because_you_watched(interactions, p.merged_catalog, similar_items(spark, interactions))


def weekly_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_retention(rated_signals(read_audit_logs(spark, base_dir)))


def closed_title_sets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return closed_title_sets(load_prepared(spark, base_dir).merged_interactions)


# --- features, splits, candidates --------------------------------------------------------------

def user_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.user_features(load_prepared(spark, base_dir).merged_interactions)


def item_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    p = load_prepared(spark, base_dir)
    return feat.item_features(p.merged_interactions, p.merged_catalog)


def item_trend_7d_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.item_trend(load_prepared(spark, base_dir).merged_interactions)


def time_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interactions with their split; fails when no training row remains."""
    return training.make_split(load_prepared(spark, base_dir), 7).split


def centered_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    ts = training.make_split(load_prepared(spark, base_dir), 7)
    return centered_ratings(ts.train.select("userId", "itemid", "rating"))


def popularity_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The popularity generator, saved and published as a model artifact of its own run."""
    ts = training.make_split(load_prepared(spark, base_dir), 7)
    store = _store(spark, base_dir)
    run_id = new_run_id()
    entry = store.save_table(run_id, training.POPULARITY_MODEL, popularity_model(ts.train), {"val_days": 7})
    store.publish([entry])
    return store.read_table(run_id, entry.model_name)


def route_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    p = load_prepared(spark, base_dir)
    return route_users(p.merged_interactions, training.make_split(p, 7).train)


def popularity_candidates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    p = load_prepared(spark, base_dir)
    ts = training.make_split(p, 7)
    return popularity_candidates(p.merged_interactions, p.merged_catalog, popularity_model(ts.train))


def popular_unseen_titles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    p = load_prepared(spark, base_dir)
    return popular_unseen_titles(p.merged_interactions, p.merged_catalog)


def candidate_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving features for every popularity candidate of every user."""
    p = load_prepared(spark, base_dir)
    ts = training.make_split(p, 7)
    pool = popularity_candidates(p.merged_interactions, p.merged_catalog, popularity_model(ts.train))
    return serving.pair_features(p, pool)


def random_holdout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return random_holdout(prof.rating_matrix(load_prepared(spark, base_dir).merged_interactions))


def _stored_training_pairs(spark: SparkSession, base_dir: str, p: Prepared, ts: training.TrainingSplit) -> DataFrame:
    """Draw the labelled pairs once and store them, so later steps read a table."""
    pairs = training_pairs(ts.train, negative_samples(ts.train, p.merged_catalog))
    return _write_and_read(spark, base_dir, "training_pairs", pairs)


def negative_samples_job(spark: SparkSession, base_dir: str) -> DataFrame:
    p = load_prepared(spark, base_dir)
    pairs = _stored_training_pairs(spark, base_dir, p, training.make_split(p, 7))
    return pairs.filter(F.col("label") == 0)


def training_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    p = load_prepared(spark, base_dir)
    return _stored_training_pairs(spark, base_dir, p, training.make_split(p, 7))


def label_balance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from ..operators.sampling import label_balance
    return label_balance(training_pairs_job(spark, base_dir))


def training_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    p = load_prepared(spark, base_dir)
    ts = training.make_split(p, 7)
    return training.training_features(p, ts, _stored_training_pairs(spark, base_dir, p, ts))


def point_in_time_training_set_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training pairs with features as of just before each interaction; the rating changes are stored."""
    changes = _write_and_read(spark, base_dir, "rating_changes", rating_changes(rated_signals(read_audit_logs(spark, base_dir))))
    return point_in_time_training_set(changes, flatten_catalog(read_catalog_tables(spark, base_dir)))


# --- SVD -----------------------------------------------------------------------------------

def _stored_prepared(spark: SparkSession, base_dir: str) -> Prepared:
    """The prepared tables with the merged ones stored, for jobs whose many passes would each go back to the raw log."""
    p = load_prepared(spark, base_dir)
    return replace(p, merged_interactions=_write_and_read(spark, base_dir, "merged_interactions", p.merged_interactions),
                   merged_catalog=_write_and_read(spark, base_dir, "merged_catalog", p.merged_catalog))


def _fit_training_svd(spark: SparkSession, p: Prepared):
    ts = training.make_split(p, 7)
    return ts, fit_svd(spark, ts.train.select("userId", "itemid", "rating"), p.merged_catalog)


def svd_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """User and item factor tables of the training SVD, tagged by side."""
    _, model = _fit_training_svd(spark, _stored_prepared(spark, base_dir))
    return model.factor_table()


def tune_svd_factors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of the SVD candidates for the held-out week at several numbers of factors."""
    p = _stored_prepared(spark, base_dir)
    ts = training.make_split(p, 7)
    return tune_svd_factors(spark, ts.train, ts.validation, p.merged_catalog)


def svd_candidates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _stored_prepared(spark, base_dir)
    _, model = _fit_training_svd(spark, p)
    return svd_candidates(spark, model, p.merged_interactions)


def svd_predict_holdout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _stored_prepared(spark, base_dir)
    ts, model = _fit_training_svd(spark, p)
    return predict_pairs(model, ts.validation.select("userId", "itemid", "rating")) \
        .select("userId", "itemid", "rating", "predicted")


def svd_evaluate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE and MAE of the SVD on a seeded 20% holdout of rated pairs."""
    p = load_prepared(spark, base_dir)
    pairs = random_holdout(prof.rating_matrix(p.merged_interactions)).persist()
    n_users = p.merged_interactions.select("userId").distinct().count()
    items = p.merged_interactions.select("itemid").distinct()
    model = fit_svd(spark, pairs.filter(~F.col("is_test")).select("userId", "itemid", "rating"), items,
                    n_users=n_users)
    scored = predict_pairs(model, pairs.filter(F.col("is_test")).select("userId", "itemid", "rating"))
    result = _write_and_read(spark, base_dir, "svd_evaluation", evaluate_predictions(scored))
    pairs.unpersist()
    return result


# --- ranker and serving ---------------------------------------------------------------------------

def ensure_models(spark: SparkSession, base_dir: str, val_days: int = 7, accept_older: bool = False,
                  ranker_iterations: int | None = None) -> serving.ServingModels:
    """The newest published run, if it was trained on the data as they are now and held out ``val_days``.

    Otherwise a new run is trained and published. ``accept_older`` takes the
    newest run whatever it was trained on, for serving between two trainings.
    """
    store, p = _store(spark, base_dir), load_prepared(spark, base_dir)
    newest = store.latest(training.RANKER_MODEL).first()
    if newest is None or not (accept_older or training.data_stamp(p, val_days).items() <= (newest["metadata"] or {}).items()):
        training.train_recommender(spark, p, val_days, store=store, ranker_iterations=ranker_iterations)
    return serving.load_serving_models(spark, store)


def train_recommender_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nightly training; returns the manifest rows of the published run."""
    store = _store(spark, base_dir)
    trained = training.train_recommender(spark, load_prepared(spark, base_dir), store=store)
    return store.load_version(trained.run_id)


def publish_model_artifacts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return train_recommender_job(spark, base_dir)


def load_model_version_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest rows of the newest run, read back by its run id."""
    models = ensure_models(spark, base_dir)
    return _store(spark, base_dir).load_version(models.run_id)


def latest_model_version_job(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_models(spark, base_dir)
    return _store(spark, base_dir).latest(training.RANKER_MODEL)


def list_model_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_models(spark, base_dir)
    return _store(spark, base_dir).list_versions()


def ranker_fit_job(spark: SparkSession, base_dir: str, ranker_iterations: int | None = None) -> DataFrame:
    """Fit the ranker on the training features and list its trees: index, weight, node count and depth."""
    ranker = fit_ranker(training_features_job(spark, base_dir), ranker_iterations)
    gbt = ranker.stages[-1]
    rows = [(i, float(w), int(t.numNodes), int(t.depth)) for i, (t, w) in enumerate(zip(gbt.trees, gbt.treeWeights))]
    return spark.createDataFrame(rows, "tree int, weight double, nodes int, depth int")


def feature_importance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    models = ensure_models(spark, base_dir)
    top = feature_importance(spark, models.ranker)
    for row in top.orderBy("rank").collect():
        log.info("feature importance %d: %s = %.4f", row["rank"], row["feature"], row["importance"])
    return top


def ranker_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    p = load_prepared(spark, base_dir)
    models = ensure_models(spark, base_dir)
    pool = serving.candidate_pool(spark, p, models)
    return score_pairs(models.ranker, serving.pair_features(p, pool)).select("userId", "itemid", "score")


def recommend_top_n_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 per user from the newest published run; stored as the recommendations table."""
    models = ensure_models(spark, base_dir)
    p = load_prepared(spark, base_dir).persist()
    table = _table(spark, base_dir, "recommendations")
    table.write(serving.recommend_top_n(spark, p, models, serving.DEFAULT_TOP_N))
    p.unpersist()
    return table.read()


def recommend_for_user_job(spark: SparkSession, base_dir: str, user_id: str | None = None,
                           top_n: int = serving.DEFAULT_TOP_N) -> DataFrame:
    """Recommendations for one user id (default: the smallest known id)."""
    p = load_prepared(spark, base_dir)
    if user_id is None:
        row = p.merged_interactions.agg(F.min("userId").alias("u")).first()
        user_id = row["u"] if row and row["u"] is not None else ""
    return serving.recommend_for_user(spark, p, ensure_models(spark, base_dir), user_id, top_n)


def export_recommendations_json_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One JSON record per user, written as JSON lines to the exports folder."""
    models = ensure_models(spark, base_dir)
    p = load_prepared(spark, base_dir).persist()
    recs = serving.recommend_top_n(spark, p, models, serving.DEFAULT_TOP_N)
    table = _table(spark, base_dir, "recommendation_records")
    table.write(serving.export_records(recs, p.merged_interactions))
    p.unpersist()
    records = table.read()
    serving.write_records(records, f"{workspace(spark, base_dir)}/exports/{new_run_id()}")
    return records


# --- offline evaluation ----------------------------------------------------------------------

def popularity_baseline_metrics_job(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    p = load_prepared(spark, base_dir)
    ts = training.make_split(p, 7)
    evaluated = ts.validation.select("userId").distinct()
    recs = first_unseen(evaluated, ts.train, popularity_model(ts.train).select("itemid", "rank"), k)
    recs = recs.withColumn("pos", F.row_number().over(Window.partitionBy("userId").orderBy("rank")))
    return ranking_metrics(recs, ts.validation, p.merged_catalog, k)


def _as_of_split(p: Prepared, ts: training.TrainingSplit) -> Prepared:
    """The prepared tables as they stood at the split time (training rows only)."""
    return Prepared(interactions=ts.train, catalog=p.catalog, merged_interactions=ts.train,
                    merged_catalog=p.merged_catalog)


def recommender_offline_metrics_job(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """SVD + ranker recommendations made as of the split, scored on the validation part.

    The published run is trained on the same training part, so its models are
    reused; candidates, features and exclusions see only training rows.
    """
    p = load_prepared(spark, base_dir)
    models = ensure_models(spark, base_dir)
    ts = training.make_split(p, 7)
    evaluated = ts.validation.select("userId").distinct()
    recs = serving.recommend_top_n(spark, _as_of_split(p, ts), models, k, users=evaluated)
    return ranking_metrics(recs.select("userId", "itemid", F.col("rank").alias("pos")), ts.validation,
                           p.merged_catalog, k)


def ranker_auc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC of the published ranker (trained on the training part) on held-out pairs.

    Held-out positives are the validation interactions; negatives are drawn
    for the same users, four per positive, from titles they never touched.
    Features are computed from the training part, as at training time.
    """
    p = load_prepared(spark, base_dir)
    models = ensure_models(spark, base_dir)
    ts = training.make_split(p, 7)
    negatives = negative_samples(ts.validation, p.merged_catalog, seed=43, seen=p.merged_interactions)
    pairs = training_pairs(ts.validation, negatives)
    scored = score_pairs(models.ranker, training.training_features(p, ts, pairs)).persist()
    auc = area_under_roc(scored)
    counts = scored.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    scored.unpersist()
    return spark.createDataFrame([(auc, int(counts["n"]), int(counts["pos"] or 0))],
                                 "auc double, n_pairs bigint, n_positive bigint")


# --- similarity ------------------------------------------------------------------------------

def similar_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    interactions = load_prepared(spark, base_dir).merged_interactions
    return similar_items(spark, _write_and_read(spark, base_dir, "merged_interactions", interactions))


def similar_items_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return similar_items_approx(load_prepared(spark, base_dir).merged_interactions)


# --- streams ---------------------------------------------------------------------------------

def refresh_interactions_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return streams.refresh_interactions_stream(spark, streams.stream_source(spark, base_dir),
                                               _stream_root(spark, base_dir, "interactions"))


def popularity_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return streams.popularity_stream(spark, streams.stream_source(spark, base_dir),
                                     _stream_root(spark, base_dir, "popularity"))


def trending_items_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return streams.trending_items_stream(spark, streams.stream_source(spark, base_dir),
                                         _stream_root(spark, base_dir, "trending"),
                                         read_catalog_tables(spark, base_dir))


def user_features_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return streams.user_features_stream(spark, streams.stream_source(spark, base_dir),
                                        _stream_root(spark, base_dir, "user_features"),
                                        read_catalog_tables(spark, base_dir))

