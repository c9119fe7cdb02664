"""Retention, attribute neighbours, explained recommendations and factor tuning."""

import numpy as np
import pytest

from cinerank.operators import alike, explained, retention
from cinerank.operators.splits import train_part, with_split
from cinerank.plans import jobs
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (jobs.weekly_retention_job, retention.WEEKLY_RETENTION_SQL),
    (jobs.more_like_this_job, alike.MORE_LIKE_THIS_SQL),
    (jobs.because_you_watched_job, explained.BECAUSE_YOU_WATCHED_SQL),
])
def test_equals_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), sql, path)


def test_titles_with_equal_attributes(spark):
    """Thirty made-up titles with one common genre, six of which share a keyword."""
    rows = [(f"t{i:02}", "genre", "Drama") for i in range(30)] + [(f"t{i:02}", "keyword", "sea") for i in range(0, 30, 5)]
    df = spark.createDataFrame(rows, "itemid string, kind string, name string")
    found = {}
    for r in sorted(alike.more_like_this(df, 40, n=4).collect()):
        found.setdefault(r["itemid"], []).append(r["neighbour"])
    assert found["t01"] == ["t02", "t03", "t04", "t06"] and found["t02"][0] == "t01"
    assert found["t00"] == ["t05", "t10", "t15", "t20"] and found["t25"] == ["t00", "t05", "t10", "t15"]
    assert len(found) == 30


def test_titles_of_a_common_genre_are_never_listed_as_pairs(spark):
    # Made-up titles: one genre for all but one, and a keyword for every two.
    rows = [(f"t{i:03}", "genre", "Drama") for i in range(299)] + [(f"t{i:03}", "keyword", f"k{i // 2}") for i in range(300)]
    found = alike.more_like_this(spark.createDataFrame(rows, "itemid string, kind string, name string"), 300, n=2)
    # Blocks of titles are compared; no row holds the attributes of two titles.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "array_intersect" not in plan
    best = {(r["itemid"], r["rank"]): r["neighbour"] for r in found.collect()}
    assert best["t000", 1] == "t001" and best["t000", 2] == "t002" and best["t007", 1] == "t006" and best["t007", 2] == "t000"
    assert best["t299", 1] == "t298" and len(best) == 599


def test_recommended_parts_are_summed_without_sorting(spark):
    rated = spark.createDataFrame([("u", "a", 5), ("u", "b", 3), ("v", "c", 3)], "userId string, itemid string, rating int")
    catalog = spark.createDataFrame([(i, i.upper(), "MOVIE") for i in "abcd"], "itemid string, title string, type string")
    similar = spark.createDataFrame([("a", "b", 0.9), ("a", "c", 0.3), ("b", "c", 0.5), ("b", "d", 0.2)],
                                    "itemid string, neighbour string, cosine double")
    found = explained.because_you_watched(rated, catalog, similar)
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    # Both parts of c are 1.5, so the smaller id is the reason.
    assert [(r.userId, r.rank, r.itemid, round(r.score, 6), r.because_title) for r in found.orderBy("rank").collect()] \
        == [("u", 1, "c", 3.0, "A"), ("u", 2, "d", 0.6, "B")]
