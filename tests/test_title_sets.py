"""Rules and title sets; the small histories are made up for these tests."""

import itertools
import random

import pytest

from cinerank.operators.title_sets import TITLE_PAIR_RULES_SQL, closed_title_sets, title_pair_rules
from cinerank.plans.jobs import title_pair_rules_job
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_pair_rules_equal_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(title_pair_rules_job(spark, path), TITLE_PAIR_RULES_SQL, path)


def test_pair_rule_bounds_are_inclusive(spark):
    """Ten users, of which one has both titles: support 0.1, confidence 0.5 and 0.2, lift 1."""
    seen = [("u0", "a"), ("u1", "a"), *[(f"u{i}", "b") for i in (0, 2, 3, 4, 5)], *[(f"u{i}", "c") for i in range(10)]]
    df = spark.createDataFrame([(u, i, 5) for u, i in seen + seen[:3]], "userId string, itemid string, rating int")
    found = {(r.antecedent, r.consequent) for r in title_pair_rules(df, 0.1, 0.5, 1.0).collect()}
    assert found == {("a", "b"), ("a", "c"), ("b", "c"), ("c", "b")}
    assert title_pair_rules(df.limit(0)).count() == 0


def closed_by_brute_force(histories, least):
    """Every closed set is the intersection of all histories that contain it."""
    found, items = {}, sorted(set().union(*histories))
    for size in range(1, len(items) + 1):
        for some in itertools.combinations(items, size):
            having = [h for h in histories if h >= set(some)]
            if len(having) >= least and set.intersection(*having) == set(some):
                found[some] = len(having)
    return found


@pytest.mark.parametrize("branch_sets", [3, 20_000])
def test_closed_sets_equal_brute_force(spark, branch_sets):
    rng = random.Random(branch_sets)
    for common in (False, True):
        histories = [{f"t{i}" for i in range(9) if rng.random() < 0.6} | ({"t4"} if common else set()) for _ in range(21)]
        histories = [h for h in histories if h]
        rows = [(f"u{u}", item, 3) for u, h in enumerate(histories) for item in h]
        df = spark.createDataFrame(rows + rows[:5], "userId string, itemid string, rating int")
        found = closed_title_sets(df, 0.1, branch_sets).collect()
        assert {tuple(r["items"]): r["freq"] for r in found} == closed_by_brute_force(histories, -(-len(histories) // 10))
        assert len(found) == len({tuple(r["items"]) for r in found})


def test_no_closed_sets_without_interactions(spark):
    assert closed_title_sets(spark.createDataFrame([], "userId string, itemid string, rating int")).count() == 0
