"""Tiny hand-built inputs for edge cases.

All ids, titles and events here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession

from cinerank.sources.schemas import TABLE_SCHEMAS
from cinerank.sources.tables import CatalogTables

T0 = datetime(2024, 1, 1)


def ts(day: int) -> datetime:
    return datetime(2024, 1, day)


def audit_rows(events: list[tuple]) -> list[tuple]:
    """(userId, resourceId, resourceType, action, weight, day) -> full audit rows."""
    rows = []
    for n, (user, item, rtype, action, weight, day) in enumerate(events):
        rows.append((f"e{n:04d}", user, f"s-{user}", action, rtype, item, weight, None, ts(day), ts(day), None))
    return rows


# The worked example: movies m1, m2 and series s1, s2.
WORKED_EVENTS = [
    ("u1", "m1", "MOVIE", "ADD_MOVIE_TO_WATCHLIST", 1, 1),
    ("u1", "m1", "MOVIE", "PLAY_MOVIE", 2, 2),
    ("u1", "m1", "MOVIE", "UNLIKE_MOVIE", -1, 20),
    ("u1", "s1", "SERIES", "ADD_SERIES_TO_WATCHLIST", 1, 13),
    ("u2", "m1", "MOVIE", "PLAY_MOVIE", 2, 5),
    ("u2", "m1", "MOVIE", "LIKE_MOVIE", 2, 15),
    ("u2", "m2", "MOVIE", "UNLIKE_MOVIE", -1, 16),
    ("u3", "m2", "MOVIE", "PLAY_MOVIE", 2, 20),
    ("u3", "x9", "MOVIE", "PLAY_MOVIE", 2, 21),
    ("u3", None, "MOVIE", "PLAY_MOVIE", 2, 3),
    ("u4", "m1", "MOVIE", "SIGNUP", 0, 4),
    ("u4", "m1", "USER", "PLAY_MOVIE", 2, 4),
    ("u4", "m2", "MOVIE", "PLAY_MOVIE", 3, 4),
]


def audit_frame(spark: SparkSession, events: list[tuple]):
    return spark.createDataFrame(audit_rows(events), TABLE_SCHEMAS["audit_logs"])


def catalog_tables(spark: SparkSession, items: list[tuple], genres: dict | None = None) -> CatalogTables:
    """items: (content_id, item_id, type, title). genres: content_id -> list of names."""
    genres = genres or {}
    contents, movies, series = [], [], []
    for content_id, item_id, kind, title in items:
        contents.append((content_id, kind, title, "", date(2020, 1, 1), "t", "b", "tr", None, None, None, None,
                         T0, T0, None))
        if kind == "MOVIE":
            movies.append((item_id, 90, content_id, T0, T0, None))
        else:
            series.append((item_id, content_id, T0, T0, None))
    names = sorted({g for gs in genres.values() for g in gs})
    category = [(f"g{i}", name, T0, T0, None) for i, name in enumerate(names)]
    gid = {name: f"g{i}" for i, name in enumerate(names)}
    links = [(c, gid[g]) for c, gs in genres.items() for g in gs]

    def frame(name, rows):
        return spark.createDataFrame(rows, TABLE_SCHEMAS[name])

    return CatalogTables(
        contents=frame("contents", contents), movies=frame("movies", movies), tvseries=frame("tvseries", series),
        category=frame("category", category), tag=frame("tag", []), actor=frame("actor", []),
        director=frame("director", []), content_category=frame("content_category", links),
        content_tag=frame("content_tag", []), content_actor=frame("content_actor", []),
        content_director=frame("content_director", []))


WORKED_CATALOG = [
    ("c1", "m1", "MOVIE", "Movie One"),
    ("c2", "m2", "MOVIE", "Movie Two"),
    ("c3", "s1", "TVSERIES", "Series One"),
    ("c4", "s2", "TVSERIES", "Series Two"),
]
