"""Which signals lead to viewing: per session, whether a play followed them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAYS = ["PLAY_MOVIE", "PLAY_EPISODE_OF_SERIES"]
SIGNALS = {
    "play_after_search": ["SEARCH"],
    "play_after_watchlist": ["ADD_MOVIE_TO_WATCHLIST", "ADD_SERIES_TO_WATCHLIST"],
    "play_after_like": ["LIKE_MOVIE", "LIKE_SERIES"],
}


def session_funnel(logs: DataFrame) -> DataFrame:
    """One row per user and session; a column is null where the session lacks its signal.

    Some play is later than some signal exactly if the last play is later than
    the first signal, so one partial aggregation answers all three questions.
    """
    def when(actions: list[str]):
        return F.when(F.col("action").isin(actions), F.col("createdAt"))

    firsts = [F.min(when(actions)).alias(f"first_{name}") for name, actions in SIGNALS.items()]
    seen = [F.coalesce(F.max(F.col("action").isin(actions)), F.lit(False)).alias(f"has_{name}")
            for name, actions in SIGNALS.items()]
    sessions = logs.groupBy("userId", "sessionId").agg(F.max(when(PLAYS)).alias("last_play"), *firsts, *seen)
    return sessions.select("userId", "sessionId", *[
        F.when(F.col(f"has_{name}"), F.coalesce(F.col("last_play") > F.col(f"first_{name}"), F.lit(False))).alias(name)
        for name in SIGNALS])


def followed_shares(funnel: DataFrame) -> DataFrame:
    """Per signal, the share of its sessions in which a play followed, as one row."""
    return funnel.agg(*[F.avg(F.col(name).cast("int")).alias(name) for name in SIGNALS])


SESSION_FUNNEL_SQL = """
WITH s AS (SELECT DISTINCT userId, sessionId FROM audit_logs),
kinds AS (
  SELECT userId, sessionId, createdAt, CASE
    WHEN action IN ('PLAY_MOVIE', 'PLAY_EPISODE_OF_SERIES') THEN 'play'
    WHEN action = 'SEARCH' THEN 'search'
    WHEN action IN ('ADD_MOVIE_TO_WATCHLIST', 'ADD_SERIES_TO_WATCHLIST') THEN 'watchlist'
    WHEN action IN ('LIKE_MOVIE', 'LIKE_SERIES') THEN 'like' END AS kind
  FROM audit_logs),
followed AS (
  SELECT a.userId, a.sessionId, a.kind, coalesce(bool_or(p.createdAt > a.createdAt), false) AS played
  FROM kinds a LEFT JOIN kinds p ON p.kind = 'play' AND p.userId IS NOT DISTINCT FROM a.userId
    AND p.sessionId IS NOT DISTINCT FROM a.sessionId
  WHERE a.kind <> 'play' GROUP BY ALL)
SELECT s.userId, s.sessionId, bool_or(played) FILTER (kind = 'search') AS play_after_search,
       bool_or(played) FILTER (kind = 'watchlist') AS play_after_watchlist,
       bool_or(played) FILTER (kind = 'like') AS play_after_like
FROM s LEFT JOIN followed f ON f.userId IS NOT DISTINCT FROM s.userId AND f.sessionId IS NOT DISTINCT FROM s.sessionId
GROUP BY ALL
"""
