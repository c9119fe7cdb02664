import pytest

from cinerank.operators import viewing
from cinerank.plans import jobs
from oracle import assert_same
from small import catalog_tables, ts
from cinerank.operators.catalog import flatten_catalog
from cinerank.sources.schemas import TABLE_SCHEMAS


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (jobs.continue_watching_job, viewing.CONTINUE_WATCHING_SQL),
    (jobs.watchlist_reminders_job, viewing.WATCHLIST_REMINDERS_SQL),
    (jobs.search_suggestions_job, viewing.SEARCH_SUGGESTIONS_SQL),
    (jobs.watch_next_job, viewing.WATCH_NEXT_SQL),
])
def test_jobs_equal_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), sql, path)


@pytest.fixture(scope="module")
def tables(spark):
    return catalog_tables(spark, [("c1", "a", "MOVIE", "A"), ("c2", "b", "MOVIE", "B"), ("c3", "s", "TVSERIES", "S")])


def log_of(spark, events):
    """Made-up events: (action, title, day, metadata), all of one user and session."""
    rows = [(f"e{n:03d}", "u", "s", action, None, item, 1, metadata, ts(day), ts(day), None)
            for n, (action, item, day, metadata) in enumerate(events)]
    return spark.createDataFrame(rows + rows[:1], TABLE_SCHEMAS["audit_logs"])


def test_only_whole_positions_count(spark, tables):
    """A movie lasts 90 minutes; events without a usable position are passed over."""
    events = [("PLAY_MOVIE", "a", 1, '{"positionSec": 2700}'), ("PLAY_MOVIE", "a", 2, '{"positionSec": "9"}'),
              ("PLAY_MOVIE", "a", 3, "no json"), ("PLAY_MOVIE", "a", 4, None), ("PLAY_MOVIE", "a", 5, '{"positionSec": -1}'),
              ("PLAY_MOVIE", "b", 1, '{"positionSec": 60}'), ("PLAY_MOVIE", "b", 2, '{"positionSec": 5400}')]
    rows = viewing.continue_watching(log_of(spark, events), flatten_catalog(tables), tables.movies).collect()
    assert [tuple(r) for r in rows] == [("u", 1, "a", "A", 2700, 0.5, ts(1))]


def test_reminders_start_with_the_first_open_add(spark, tables):
    add, end = "ADD_MOVIE_TO_WATCHLIST", "PLAY_MOVIE"
    events = [(add, "a", 1, None), (end, "a", 2, None), (add, "a", 3, None), (add, "a", 4, None),
              (add, "b", 5, None), (end, "b", 5, None), ("ADD_SERIES_TO_WATCHLIST", "s", 2, None)]
    rows = viewing.watchlist_reminders(log_of(spark, events), flatten_catalog(tables)).orderBy("rank").collect()
    assert [(r["itemid"], r["added_at"]) for r in rows] == [("s", ts(2)), ("a", ts(3))]


def test_plays_belong_to_the_latest_search(spark, tables):
    events = [("SEARCH", None, 1, '{"query": " Old\\t Sea "}'), ("PLAY_MOVIE", "a", 2, None), ("SEARCH", None, 2, '{"query": "x"}'),
              ("SEARCH", None, 3, '{"query": "  "}'), ("SEARCH", None, 3, '{"query": 7}'), ("PLAY_MOVIE", "b", 4, None)]
    rows = viewing.search_suggestions(log_of(spark, events), flatten_catalog(tables)).collect()
    assert {tuple(r) for r in rows} == {("old sea", 1, "a", "A", 1), ("x", 1, "b", "B", 1)}


def test_steps_cross_days_and_skip_repeats(spark, tables):
    play, episode = "PLAY_MOVIE", "PLAY_EPISODE_OF_SERIES"
    events = [(play, "a", 1, None), (episode, "s", 1, None), (episode, "s", 3, None), (play, "unknown", 3, None), (play, "b", 9, None)]
    rows = viewing.watch_next(log_of(spark, events), flatten_catalog(tables)).collect()
    assert {tuple(r) for r in rows} == {("a", 1, "s", "S", 1, 1.0), ("s", 1, "b", "B", 1, 1.0)}
