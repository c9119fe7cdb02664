"""Stored tables, streams and model artifacts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinerank.operators.catalog import flatten_catalog
from cinerank.operators.features import item_trend, user_features
from cinerank.operators.interactions import prepare_interactions, restrict_to_catalog
from cinerank.plans.jobs import refresh_interactions_stream_job
from cinerank.session import workspace
from cinerank.sources.incremental import upsert_catalog, upsert_interactions
from cinerank.sources.log_table import ingest_audit_logs
from cinerank.sources.table_store import VersionedTable
from cinerank.sources.tables import read_audit_logs, read_catalog_tables
from cinerank.streaming import jobs as streams


def _scratch(spark) -> str:
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return tempfile.mkdtemp(prefix="case-", dir=root.replace("file:", "") if root else None)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_deduplicates_and_reruns(spark, sf001):
    log = read_audit_logs(spark, sf001)
    where = _scratch(spark) + "/log"
    first = ingest_audit_logs(spark, log, where)
    assert first.count() == log.select("id").distinct().count()
    assert ingest_audit_logs(spark, log.limit(0), where + "_empty").count() == 0
    again = ingest_audit_logs(spark, log.unionByName(log), where)
    assert again.count() == first.count()
    assert set(os.listdir(VersionedTable(spark, where).latest_path())) >= {"_SUCCESS"}


@pytest.mark.parametrize("cutoff_day", [None, "2026-01-15", "2026-06-29"])
def test_upsert_interactions_equals_rebuild(spark, sf001, cutoff_day):
    from datetime import datetime
    log = read_audit_logs(spark, sf001)
    cutoff = datetime.fromisoformat(cutoff_day) if cutoff_day else None
    got = upsert_interactions(spark, log, _scratch(spark) + "/ui", cutoff)
    _same(got, prepare_interactions(log))


def test_upsert_catalog_equals_rebuild(spark, sf001):
    tables = read_catalog_tables(spark, sf001)
    got = upsert_catalog(spark, tables, _scratch(spark) + "/uc")
    _same(got, flatten_catalog(tables))


def _split_log(spark, base_dir: str, parts: int) -> str:
    """Copy the log into ``parts`` files in arrival order, plus a replay of the first slice."""
    folder = _scratch(spark) + "/audit_logs.parquet"
    os.makedirs(folder)
    table = pq.read_table(os.path.join(base_dir, "audit_logs.parquet"))
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    pq.write_table(table.slice(0, step), os.path.join(folder, f"part-{parts:03d}.parquet"))
    return folder


def test_interaction_stream_equals_batch_and_restarts(spark, sf001):
    folder = _scratch(spark) + "/audit_logs.parquet"
    table = pq.read_table(os.path.join(sf001, "audit_logs.parquet"))
    os.makedirs(folder)
    step = (table.num_rows + 3) // 4
    for i in range(2):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    root = _scratch(spark) + "/stream"
    source = streams.stream_source(spark, os.path.dirname(folder))
    streams.refresh_interactions_stream(spark, source, root, max_files_per_trigger=1, compact_every=2)
    # More files arrive, including a replay of the first; the restart resumes from the checkpoint.
    for i in range(2, 4):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    pq.write_table(table.slice(0, step), os.path.join(folder, "part-004.parquet"))
    got = streams.refresh_interactions_stream(spark, source, root, max_files_per_trigger=1, compact_every=2)
    _same(got, prepare_interactions(read_audit_logs(spark, sf001)))


def test_stream_job_resumes_with_new_files(spark, sf001):
    """The job takes up only what arrived since its last call, and ends with the batch result."""
    base = _scratch(spark)
    folder = os.path.join(base, "audit_logs.parquet")
    table = pq.read_table(os.path.join(sf001, "audit_logs.parquet"))
    os.makedirs(folder)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))
    _same(refresh_interactions_stream_job(spark, base), prepare_interactions(read_audit_logs(spark, base)))
    pq.write_table(table.slice(half), os.path.join(folder, "part-1.parquet"))
    _same(refresh_interactions_stream_job(spark, base), prepare_interactions(read_audit_logs(spark, sf001)))
    batches = os.listdir(os.path.join(workspace(spark, base), "streams", "interactions", "checkpoint", "commits"))
    assert len([b for b in batches if b.isdigit()]) == 2


@pytest.mark.parametrize("compact_every", [1, 2, 16])
def test_replaying_a_batch_is_a_no_op(spark, sf001, compact_every):
    log = read_audit_logs(spark, sf001)
    first = log.filter(F.col("updatedAt") < F.lit("2026-03-01"))
    second = log.filter(F.col("updatedAt") >= F.lit("2026-03-01"))
    refresher = streams.InteractionsRefresher(spark, _scratch(spark), compact_every=compact_every)
    refresher(first, 0)
    refresher(second, 1)
    refresher(second, 1)
    refresher(log, 2)
    _same(refresher.current(), prepare_interactions(log))


def test_derived_streams_equal_batch(spark, sf001):
    folder = _split_log(spark, sf001, 3)
    source = streams.stream_source(spark, os.path.dirname(folder))
    tables = read_catalog_tables(spark, sf001)
    log = read_audit_logs(spark, sf001)
    merged = restrict_to_catalog(prepare_interactions(log), flatten_catalog(tables))
    pop = streams.popularity_stream(spark, source, _scratch(spark), max_files_per_trigger=1)
    want_pop = prepare_interactions(log).groupBy("itemid").agg(F.count(F.lit(1)).cast("bigint").alias("users"))
    _same(pop, want_pop)
    trend = streams.trending_items_stream(spark, source, _scratch(spark), tables, max_files_per_trigger=1)
    _same(trend, item_trend(merged))
    feats = streams.user_features_stream(spark, source, _scratch(spark), tables, max_files_per_trigger=1)
    want = user_features(merged)
    got = {r.userId: r for r in feats.collect()}
    for r in want.collect():
        g = got.pop(r.userId)
        assert g.user_interaction_count == r.user_interaction_count
        assert g.user_avg_rating == pytest.approx(r.user_avg_rating, abs=1e-9)
        assert g.user_std_rating == pytest.approx(r.user_std_rating, abs=1e-9)
    assert not got


def test_merging_a_batch_twice_changes_nothing(spark, sf001):
    from cinerank.sources.incremental import merge_interactions
    log = read_audit_logs(spark, sf001)
    early = log.filter(F.col("updatedAt") < F.lit("2026-04-01"))
    late = log.filter(F.col("updatedAt") >= F.lit("2026-04-01"))
    once = merge_interactions(prepare_interactions(early), late)
    twice = merge_interactions(once, late)
    _same(once, twice)
    _same(once, prepare_interactions(log))


def test_catalog_refresh_without_changes_keeps_table(spark, sf001):
    from datetime import datetime
    from cinerank.sources.incremental import refresh_catalog
    tables = read_catalog_tables(spark, sf001)
    stored = flatten_catalog(tables)
    # A time after every update: nothing is touched, so nothing is replaced.
    _same(refresh_catalog(stored, tables, datetime(2100, 1, 1)), stored)
