import pytest
from cinerank.operators import profiling as prof
from cinerank.operators import splits
from cinerank.operators.merged import RATING_MATRIX_SQL
from cinerank.plans.prepare import load_prepared
from oracle import assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.001"])
def prepared(request, spark, sf001, odd_dir, sf0001):
    path = {"sf0.01": sf001, "odd": odd_dir, "sf0.001": sf0001}[request.param]
    p = load_prepared(spark, path).persist()
    yield path, p
    p.unpersist()


NAMES = ["interaction_quality", "catalog_missingness", "item_overlap", "data_quality_report", "rating_distribution",
         "activity_histogram", "action_breakdown", "top_users", "top_items", "top_titles_by_type", "matrix_sample",
         "matrix_sparsity", "rating_matrix", "user_history", "genre_popularity", "user_features", "item_features",
         "item_trend_7d", "time_split", "random_holdout", "popularity_model", "route_users",
         "popularity_candidates", "popular_unseen_titles", "popularity_baseline_metrics"]


def test_histogram_laws(spark, prepared):
    _, p = prepared
    hist = prof.activity_histogram(p.merged_interactions).collect()
    assert [r.bin for r in sorted(hist, key=lambda r: r.bin)] == list(range(30))
    assert sum(r.users for r in hist) == p.merged_interactions.select("userId").distinct().count()


def test_approx_quantiles_within_rank_error(spark, prepared):
    _, p = prepared
    counts = sorted(r.n for r in prof.user_activity(p.merged_interactions).collect())
    n = len(counts)
    for row in prof.approx_activity_quantiles(p.merged_interactions).collect():
        import math
        target = math.ceil(row.quantile * n)
        slack = max(1, int(0.01 * n))
        window = counts[max(0, target - 1 - slack): target + slack]
        assert row.interactions in window


def test_approx_reach_error_bounds(spark, sf001):
    from cinerank.operators.interactions import prepare_interactions, rated_signals
    from cinerank.sources.tables import read_audit_logs
    log = read_audit_logs(spark, sf001)
    exact = {r.itemid: r["count"] for r in prepare_interactions(log).groupBy("itemid").count().collect()}
    approx = {r.itemid: r.users for r in prof.approx_item_reach(rated_signals(log)).collect()}
    assert set(exact) == set(approx)
    for item, n in exact.items():
        if n < 100:
            assert approx[item] == n
        assert abs(approx[item] - n) <= 0.15 * n


def test_split_fails_without_training_rows(spark, sf0001):
    p = load_prepared(spark, sf0001)
    split = splits.with_split(p.merged_interactions, 400)
    with pytest.raises(ValueError):
        splits.check_split(split)


def test_reports_on_empty_input(spark):
    empty = spark.createDataFrame([], "userId string, itemid string, rating int, action string, "
                                      "resourceType string, createdAt timestamp_ntz")
    catalog = spark.createDataFrame([], "itemid string, title string, genres string, director string, "
                                        "cast string, keywords string, description string, type string")
    assert prof.activity_histogram(empty).count() == 0
    assert prof.approx_activity_quantiles(empty).count() == 0
    assert prof.matrix_sparsity(empty).first().sparsity_pct is None
    assert all(r.missing_pct is None for r in prof.catalog_missingness(catalog).collect())
    quality = prof.interaction_quality(empty).first()
    assert (quality.n_interactions, quality.n_users, quality.null_item_ids) == (0, 0, 0)
    report = {r.metric: r.value for r in prof.data_quality_report(empty, catalog).collect()}
    assert report["missing_pct_title"] == 0.0 and report["n_interactions"] == 0.0
