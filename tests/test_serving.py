"""Pipeline laws of training and serving.

The ranker here uses a few boosting rounds so the laws (which do not depend
on the round count) are checked quickly; the production default is 100.
"""

import json
import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from cinerank.plans import jobs, serving, training

ROUNDS = 5


def test_export_nan_scores_become_null(spark):
    recs = spark.createDataFrame([("u", 1, "a", float("nan"), "t", "MOVIE"), ("u", 2, "b", math.inf, "t", "MOVIE")],
                                 "userId string, rank int, itemid string, score double, title string, type string")
    users = spark.createDataFrame([("u",), ("w",)], "userId string")
    got = {r.userId: json.loads(r.record) for r in serving.export_records(recs, users).collect()}
    assert [x["score"] for x in got["u"]["recommendations"]] == [None, None]
    assert got["w"]["recommendations"] == []


def test_runs_are_tied_to_their_data(spark, sf0001):
    """A grown log or another holdout needs a new run; the same data don't."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    base = tempfile.mkdtemp(prefix="data-", dir=root)
    for name in os.listdir(sf0001):
        if name != "audit_logs.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(base, name))
    log = pq.read_table(os.path.join(sf0001, "audit_logs.parquet"))
    os.makedirs(os.path.join(base, "audit_logs.parquet"))
    pq.write_table(log.slice(0, log.num_rows // 2), os.path.join(base, "audit_logs.parquet", "part-0.parquet"))

    def run(**options):
        return jobs.ensure_models(spark, base, ranker_iterations=1, **options).run_id

    first = run()
    assert run() == first
    pq.write_table(log.slice(log.num_rows // 2), os.path.join(base, "audit_logs.parquet", "part-1.parquet"))
    assert run(accept_older=True) == first
    grown = run()
    assert grown != first
    whole = run(val_days=0)
    assert whole != grown and run(val_days=0) == whole and run() != whole


def test_fitted_ranker_has_a_tree_for_each_round(spark, sf0001):
    trees = jobs.ranker_fit_job(spark, sf0001, ranker_iterations=3).collect()
    assert [r["tree"] for r in trees] == [0, 1, 2] and max(r["depth"] for r in trees) <= 7 and trees[0]["nodes"] > 1
