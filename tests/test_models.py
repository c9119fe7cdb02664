import itertools
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from cinerank.operators import splits, svd
from cinerank.operators.sampling import label_balance, negative_samples, training_pairs
from cinerank.operators.svd import evaluate_predictions, fit_svd, predict_pairs, svd_candidates
from cinerank.plans.prepare import load_prepared


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    p = load_prepared(spark, sf001).persist()
    yield p
    p.unpersist()


@pytest.fixture(scope="module")
def train(prepared):
    return splits.train_part(splits.with_split(prepared.merged_interactions, 7)).persist()


def test_negative_samples_exact_counts(spark, prepared, train):
    negs = negative_samples(train, prepared.merged_catalog).persist()
    n_items = prepared.merged_catalog.count()
    per_user = {r.userId: r["count"] for r in train.groupBy("userId").count().collect()}
    got = {r.userId: r["count"] for r in negs.groupBy("userId").count().collect()}
    for user, n in per_user.items():
        assert got.get(user, 0) == min(4 * n, n_items - n)
    assert negs.select("userId", "itemid").distinct().count() == negs.count()
    assert negs.join(train, ["userId", "itemid"]).count() == 0
    assert negs.join(prepared.merged_catalog, "itemid", "left_anti").count() == 0


def test_negative_samples_ignore_partitioning(spark, prepared, train):
    a = negative_samples(train, prepared.merged_catalog)
    b = negative_samples(train.repartition(7, "itemid"), prepared.merged_catalog.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_negative_samples_exact_path(spark):
    # Made-up data: one user who has seen most of a ten-item catalog takes the exact path.
    items = spark.createDataFrame([(f"i{k}",) for k in range(10)], "itemid string")
    train = spark.createDataFrame([("u", f"i{k}", 5) for k in range(7)] + [("v", "i0", 3)],
                                  "userId string, itemid string, rating int")
    got = {r.userId: r["count"] for r in negative_samples(train, items).groupBy("userId").count().collect()}
    assert got == {"u": 3, "v": 4}


def test_drawn_pairs_stay_where_they_are_when_titles_are_joined(spark):
    train = spark.createDataFrame([("u", "a", 5), ("v", "b", 3)], "userId string, itemid string, rating int")
    drawn = negative_samples(train, spark.createDataFrame([(i,) for i in "abcd"], "itemid string"))
    top = drawn._jdf.queryExecution().optimizedPlan().toString().split("MapInPandas")[0]
    assert "rightHint=(strategy=broadcast)" in top


def test_label_balance(spark, prepared, train):
    pairs = training_pairs(train, negative_samples(train, prepared.merged_catalog))
    row = label_balance(pairs).first()
    assert row.positives == train.count() and row.total == row.positives + row.negatives


def _dense(train_rows, items):
    users = sorted({r.userId for r in train_rows})
    ui = {u: i for i, u in enumerate(users)}
    ii = {x: i for i, x in enumerate(items)}
    c = np.zeros((len(users), len(items)))
    sums, counts = {}, {}
    for r in train_rows:
        sums[r.userId] = sums.get(r.userId, 0) + r.rating
        counts[r.userId] = counts.get(r.userId, 0) + 1
    means = {u: sums[u] / counts[u] for u in users}
    for r in train_rows:
        c[ui[r.userId], ii[r.itemid]] = r.rating - means[r.userId]
    return users, ui, ii, c, means


def test_svd_matches_numpy(spark, prepared, train):
    model = fit_svd(spark, train, prepared.merged_catalog)
    rows = train.select("userId", "itemid", "rating").collect()
    items = sorted(r.itemid for r in prepared.merged_catalog.select("itemid").collect())
    users, ui, ii, c, means = _dense(rows, items)
    u, s, vt = np.linalg.svd(c, full_matrices=False)
    k = min(50, min(len(users), len(items)) - 1)
    assert model.k == k
    assert np.allclose(model.singular_values[:k], s[:k], rtol=1e-8)
    full = (u[:, :k] * s[:k]) @ vt[:k] + np.array([means[x] for x in users])[:, None]
    pairs = spark.createDataFrame([(x, y) for x in users[:20] for y in items], "userId string, itemid string")
    for r in predict_pairs(model, pairs).collect():
        assert r.predicted == pytest.approx(full[ui[r.userId], ii[r.itemid]], abs=1e-8)
    seen = {}
    for r in prepared.merged_interactions.select("userId", "itemid").collect():
        seen.setdefault(r.userId, set()).add(r.itemid)
    cands = svd_candidates(spark, model, prepared.merged_interactions).toPandas()
    for user in users[:40]:
        row = np.round(np.clip(full[ui[user]], 1, 5), 6)
        want = sorted((-row[ii[x]], x) for x in items if x not in seen.get(user, set()))[:200]
        got = cands[cands.userId == user].sort_values("rank")
        assert list(got["rank"]) == list(range(1, len(want) + 1))
        assert np.allclose(got.predicted_rating.to_numpy(), [-w[0] for w in want], atol=1e-6)


def test_svd_small_rank_falls_back_to_means(spark):
    # Made-up: a single user gives k = 0, so predictions are the user's mean.
    items = spark.createDataFrame([("a",), ("b",)], "itemid string")
    train = spark.createDataFrame([("u", "a", 5), ("u", "b", 3)], "userId string, itemid string, rating int")
    model = fit_svd(spark, train, items)
    assert model.k == 0
    got = predict_pairs(model, spark.createDataFrame([("u", "a"), ("z", "a")], "userId string, itemid string"))
    assert {r.userId: r.predicted for r in got.collect()} == {"u": 4.0, "z": 0.0}


def test_evaluate_without_test_pairs(spark):
    empty = spark.createDataFrame([], "userId string, itemid string, rating int, predicted double")
    row = evaluate_predictions(empty).first()
    assert row.rmse == float("inf") and row.mae == float("inf") and row.n_samples == 0


@pytest.mark.parametrize("n,head", [(3, 4), (5, 5), (10, 12), (10, 0)])
def test_first_unseen_exact_path_matches_brute_force(spark, prepared, n, head):
    from cinerank.operators.candidates import first_unseen
    mi = prepared.merged_interactions
    counts = mi.groupBy("itemid").count().toPandas()
    counts = counts.sort_values(["count", "itemid"], ascending=[False, True]).reset_index(drop=True)
    counts["rank"] = range(1, len(counts) + 1)
    ranked = spark.createDataFrame(counts[["itemid", "rank"]])
    got = first_unseen(mi.select("userId"), mi, ranked, n, head=head).toPandas()
    seen = mi.select("userId", "itemid").toPandas().groupby("userId").itemid.apply(set).to_dict()
    order = counts.itemid.tolist()
    for user, items in seen.items():
        want = [x for x in order if x not in items][:n]
        mine = got[got.userId == user].sort_values("rank").itemid.tolist()
        assert mine == want, user


def test_scoring_memory_does_not_grow_with_the_catalog():
    def peak(n_items):
        # Made up for the test: users and factors without meaning.
        rng = np.random.default_rng(3)
        ids, v = np.array([f"{i:06}" for i in range(n_items)], dtype=object), rng.normal(size=(n_items, 4))
        users = pd.DataFrame({"userId": [str(u) for u in range(256)], "user_mean": 3.0,
                              "factors": list(rng.normal(size=(256, 4)) * 0.1), "seen": [[u] for u in range(256)]})
        tracemalloc.start()
        found = pd.concat(svd._candidate_fn(SimpleNamespace(value=(0, ids, v)), 5, [2, 4])([users]))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert len(found) == 256 * 2 * 5 and not (found["itemid"].astype(int) == found["userId"].astype(int)).any()
        return most

    assert peak(80_000) < 2 * peak(20_000)


@pytest.mark.parametrize("rank", [20, 400])
def test_leading_eigenvectors_take_few_passes(rank):
    c = np.random.default_rng(1).standard_normal((500, rank)) @ np.random.default_rng(2).standard_normal((rank, 900)) * np.linspace(0.1, 2, 900)
    passes = []
    v, sigma = svd.leading_eigenvectors(lambda q: passes.append(1) or c.T @ (c @ q), 900, 50)
    _, s, vt = np.linalg.svd(c, full_matrices=False)
    k = min(rank, 50)
    assert len(passes) < 50 and len(sigma) == k and np.allclose(sigma, s[:k], rtol=1e-8)
    assert np.allclose(v @ v.T, vt[:k].T @ vt[:k], atol=1e-6)


def test_svd_of_a_long_catalog_matches_the_gramian(spark, monkeypatch):
    # Made-up ratings.
    rng = np.random.default_rng(3)
    cells = [(f"u{u:02d}", f"i{i:03d}", int(rng.integers(1, 6))) for u in range(40) for i in rng.choice(150, 30, replace=False)]
    train = spark.createDataFrame(cells, "userId string, itemid string, rating int")
    want = fit_svd(spark, train, train, n_factors=6)
    monkeypatch.setattr(svd, "GRAMIAN_MAX_ITEMS", 10)
    monkeypatch.setattr(svd, "PRODUCT_ROWS", 100)
    # MLlib's own iteration is not needed.
    monkeypatch.setattr("pyspark.mllib.linalg.distributed.RowMatrix.computeSVD", None)
    got = fit_svd(spark, train, train, n_factors=6)
    assert np.allclose(got.singular_values, want.singular_values, rtol=1e-8)
    assert np.allclose(got.v @ got.v.T, want.v @ want.v.T, atol=1e-7)
