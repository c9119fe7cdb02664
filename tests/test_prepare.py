import pytest
from pyspark.sql import functions as F

from cinerank.operators import profiling
from cinerank.operators.catalog import FLAT_CATALOG_SQL, flatten_catalog
from cinerank.operators.interactions import INTERACTIONS_SQL, prepare_interactions, rejected_signals
from cinerank.operators.merged import MERGED_CATALOG_SQL, MERGED_INTERACTIONS_SQL, REJECTED_SIGNALS_SQL
from cinerank.plans.prepare import load_prepared, prepare_frames
from cinerank.sources.tables import read_audit_logs, read_catalog_tables
from oracle import assert_same
from small import WORKED_CATALOG, WORKED_EVENTS, audit_frame, catalog_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_interactions_match_reference(spark, data_dir):
    assert_same(prepare_interactions(read_audit_logs(spark, data_dir)), INTERACTIONS_SQL, data_dir)


def test_flat_catalog_matches_reference(spark, data_dir):
    assert_same(flatten_catalog(read_catalog_tables(spark, data_dir)), FLAT_CATALOG_SQL, data_dir)


def test_merged_tables_match_reference(spark, data_dir):
    p = load_prepared(spark, data_dir)
    assert_same(p.merged_interactions, MERGED_INTERACTIONS_SQL, data_dir)
    assert_same(p.merged_catalog, MERGED_CATALOG_SQL, data_dir)


def test_rejected_signals_match_reference(spark, data_dir):
    catalog = flatten_catalog(read_catalog_tables(spark, data_dir))
    assert_same(rejected_signals(read_audit_logs(spark, data_dir), catalog), REJECTED_SIGNALS_SQL, data_dir)


def test_worked_example(spark):
    p = prepare_frames(audit_frame(spark, WORKED_EVENTS), catalog_tables(spark, WORKED_CATALOG))
    got = sorted((r.userId, r.itemid, r.rating, r.action) for r in p.merged_interactions.collect())
    # An unlike never cancels a like; the tie between two strong signals goes to the later one.
    assert got == [("u1", "m1", 5, "PLAY_MOVIE"), ("u1", "s1", 3, "ADD_SERIES_TO_WATCHLIST"),
                   ("u2", "m1", 5, "LIKE_MOVIE"), ("u3", "m2", 5, "PLAY_MOVIE")]
    overlap = profiling.item_overlap(p.interactions, p.catalog).first().asDict()
    assert overlap == {"log_items": 4, "catalog_items": 4, "both_items": 3, "log_only_items": 1,
                       "catalog_only_items": 1}
    sparsity = profiling.matrix_sparsity(p.merged_interactions).first()
    assert (sparsity.n_users, sparsity.n_items, sparsity.n_rated) == (3, 3, 4)
    assert sparsity.sparsity_pct == pytest.approx(100 * (1 - 4 / 9))


def test_negative_signals_when_requested(spark):
    rows = prepare_interactions(audit_frame(spark, WORKED_EVENTS), include_negative=True).collect()
    got = {(r.userId, r.itemid): r.rating for r in rows}
    assert got[("u2", "m2")] == 1          # only a negative signal
    assert got[("u1", "m1")] == 5          # the negative never wins over a positive


def test_rejection_reasons(spark):
    catalog = flatten_catalog(catalog_tables(spark, WORKED_CATALOG))
    rows = {r.id: r.reason for r in rejected_signals(audit_frame(spark, WORKED_EVENTS), catalog).collect()}
    assert rows == {"e0002": "negative_weight", "e0006": "negative_weight", "e0008": "not_in_catalog",
                    "e0009": "null_resource", "e0010": "zero_weight", "e0011": "not_item_type",
                    "e0012": "unmapped_weight"}


def test_replayed_rows_change_nothing(spark, sf001):
    log = read_audit_logs(spark, sf001)
    once = prepare_interactions(log)
    twice = prepare_interactions(log.unionByName(log).repartition(5))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_catalog_lists_sorted_and_distinct(spark):
    tables = catalog_tables(spark, WORKED_CATALOG, genres={"c1": ["Drama", "Action", "drama"]})
    row = flatten_catalog(tables).filter(F.col("itemid") == "m1").first()
    assert row.genres == "Action, Drama, drama"
    assert flatten_catalog(tables).filter(F.col("itemid") == "m2").first().genres is None
