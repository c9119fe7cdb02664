from datetime import datetime, timedelta

import pytest

from cinerank.functions.sql import with_ctes
from cinerank.operators.merged import PREPARED_CTES
from cinerank.operators.point_in_time import RECOUNTED_FEATURES_SQL, point_in_time_training_set, rating_changes
from cinerank.plans.jobs import point_in_time_training_set_job
from oracle import duck, rows_of


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_features_equal_a_recount_at_each_time(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = point_in_time_training_set_job(spark, path).toPandas()
    con = duck(path)
    con.register("pairs", got)
    want = con.execute(with_ctes(PREPARED_CTES, RECOUNTED_FEATURES_SQL)).df()
    assert rows_of(got[want.columns].drop_duplicates()) == rows_of(want)

    positives = got[got["label"] == 1]
    merged = con.execute(with_ctes(PREPARED_CTES, "SELECT userId, itemid, createdAt FROM merged_interactions")).df()
    assert (positives["itemid"] == positives["event_itemid"]).all()
    assert rows_of(positives[["userId", "itemid", "createdAt"]]) == rows_of(merged)

    seen = merged.groupby("userId")["itemid"].agg(set)
    titles = merged["itemid"].nunique()
    drawn = got[got["label"] == 0].groupby(["userId", "event_itemid"])["itemid"].agg(["count", "nunique", set])
    for (user, _), row in drawn.iterrows():
        assert row["count"] == row["nunique"] == min(4, titles - len(seen[user])) and not row["set"] & seen[user]
    assert len(drawn) == sum(len(items) for items in seen if len(items) < titles)


def test_pairs_are_moved_only_once(spark):
    """The pairs are the longest table. No join may sort them, and only the sums of their titles may deal them out anew."""
    day = [datetime(2024, 1, 1) + timedelta(days=9 * i) for i in range(6)]
    rated = [(f"u{u}", f"m{(u * i) % 7}", 3 + 2 * (i % 2), day[i]) for u in range(1, 5) for i in range(6)]
    changes = rating_changes(spark.createDataFrame(rated, "userId string, itemid string, rating int, createdAt timestamp_ntz"))
    catalog = spark.createDataFrame([(f"m{i}", "MOVIE") for i in range(7)], "itemid string, type string")
    plan = point_in_time_training_set(changes.localCheckpoint(), catalog)._jdf.queryExecution().sparkPlan().toString()
    above_draws = plan[:plan.index("ArrowEvalPython")]
    assert "SortMergeJoin" not in above_draws and above_draws.count("Window ") == 1
