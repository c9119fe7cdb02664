import pytest

from cinerank.operators.funnel import SESSION_FUNNEL_SQL, followed_shares, session_funnel
from cinerank.plans.jobs import session_funnel_job
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_session_funnel_equals_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(session_funnel_job(spark, path), SESSION_FUNNEL_SQL, path)


def test_equal_times_do_not_follow(spark):
    """The events are made up."""
    rows = [("u", "a", "SEARCH", 1), ("u", "a", "PLAY_MOVIE", 1), ("u", "b", "SEARCH", 1), ("u", "b", "PLAY_MOVIE", 2),
            ("u", "c", "LIKE_MOVIE", None), ("u", None, None, 3)]
    found = session_funnel(spark.createDataFrame(rows, "userId string, sessionId string, action string, createdAt int"))
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("a", False, None, None), ("b", True, None, None), ("c", None, None, False), (None, None, None, None)}
    assert tuple(followed_shares(found).first()) == (0.5, None, 0.0)
