"""What to show viewers next, straight from the event log.

Unfinished movies, forgotten watchlist titles, titles played after a search and
titles played after one another. All read the raw log, because the prepared
interactions keep one event per user and title. Events that come twice change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import rank_all_per_key, top_n_per_key
from ..functions.sql import with_ctes
from .catalog import FLAT_CATALOG_SQL
from .funnel import PLAYS, SIGNALS

WATCHLIST_ADDS = SIGNALS["play_after_watchlist"]
WATCHLIST_ENDS = ["REMOVE_MOVIE_FROM_WATCHLIST", "REMOVE_SERIES_FROM_WATCHLIST", *PLAYS]


def json_field(text: Column, name: str, kind: str) -> Column:
    """A field of a JSON object if its value has exactly this type, else null."""
    value = F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == kind.upper(), F.try_variant_get(value, "$", kind))


def title_events(logs: DataFrame, catalog: DataFrame, actions: list[str]) -> DataFrame:
    """Events with one of ``actions`` on a title of the catalog."""
    events = logs.filter(F.col("action").isin(actions)).withColumnRenamed("resourceId", "itemid")
    return events.join(catalog.select("itemid"), "itemid", "left_semi")


def continue_watching(logs: DataFrame, catalog: DataFrame, movies: DataFrame) -> DataFrame:
    """Movies whose latest known position is neither the start nor the end, latest first."""
    played = logs.filter(F.col("action") == "PLAY_MOVIE") \
        .select("userId", F.col("resourceId").alias("itemid"), "createdAt", "id",
                json_field(F.col("metadata"), "positionSec", "bigint").alias("position_sec")) \
        .filter("position_sec >= 0")
    latest = played.groupBy("userId", "itemid").agg(F.max(F.struct("createdAt", "id", "position_sec")).alias("last"))
    lengths = movies.select(F.col("id").alias("itemid"), (F.col("duration").cast("bigint") * 60).alias("length"))
    started = latest.join(lengths.join(catalog.select("itemid", "title"), "itemid"), "itemid") \
        .filter((F.col("last.position_sec") > 0) & (F.col("last.position_sec") < F.col("length"))) \
        .select("userId", "itemid", "title", "last.position_sec",
                (F.col("last.position_sec") / F.col("length")).alias("progress"), F.col("last.createdAt").alias("watched_at"))
    ranked = rank_all_per_key(started, ["userId"], [F.desc("watched_at"), F.asc("itemid")])
    return ranked.select("userId", "rank", "itemid", "title", "position_sec", "progress", "watched_at")


def watchlist_reminders(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Titles added to a watchlist and neither removed nor played since, longest wait first.

    The wait starts with the earliest add after the last end. Both steps
    aggregate before they shuffle, so a title toggled very often stays small.
    """
    pair = ["userId", "itemid"]
    events = title_events(logs, catalog, WATCHLIST_ADDS + WATCHLIST_ENDS)
    ends = events.filter(F.col("action").isin(WATCHLIST_ENDS)).groupBy(*pair).agg(F.max("createdAt").alias("ended_at"))
    adds = events.filter(F.col("action").isin(WATCHLIST_ADDS)).select(*pair, "createdAt").distinct()
    waiting = adds.join(ends, pair, "left").filter("ended_at IS NULL OR createdAt > ended_at") \
        .groupBy(*pair).agg(F.min("createdAt").alias("added_at"))
    ranked = rank_all_per_key(waiting, ["userId"], [F.asc("added_at"), F.asc("itemid")])
    return ranked.join(catalog.select("itemid", "title", "type"), "itemid") \
        .select("userId", "rank", "itemid", "title", "type", "added_at")


def search_suggestions(logs: DataFrame, catalog: DataFrame, top_n: int = 10) -> DataFrame:
    """Per searched text the titles that most users played after it in the same session.

    A play belongs to the latest search before it. One pass over each session
    in time order finds it; a play comes before a search of the same time.
    """
    query = F.regexp_replace(F.lower(json_field(F.col("metadata"), "query", "string")), r"[ \t\r\n]+", " ")
    searches = logs.filter(F.col("action") == "SEARCH") \
        .select("userId", "sessionId", "createdAt", "id", F.trim(query).alias("search_text"),
                F.lit(None).cast("string").alias("itemid")).filter("search_text <> ''")
    plays = title_events(logs, catalog, PLAYS) \
        .select("userId", "sessionId", "createdAt", "id", F.lit(None).cast("string").alias("search_text"), "itemid")
    session = Window.partitionBy("userId", "sessionId") \
        .orderBy("createdAt", F.col("search_text").isNotNull(), "id").rowsBetween(Window.unboundedPreceding, 0)
    found = searches.unionByName(plays) \
        .withColumn("search_text", F.last("search_text", ignorenulls=True).over(session)) \
        .filter("itemid IS NOT NULL AND search_text IS NOT NULL").select("search_text", "itemid", "userId").distinct()
    counts = found.groupBy("search_text", "itemid").agg(F.count("*").alias("users"))
    top = top_n_per_key(counts, ["search_text"], [F.desc("users"), F.asc("itemid")], top_n)
    return top.join(catalog.select("itemid", "title"), "itemid").select("search_text", "rank", "itemid", "title", "users")


def play_steps(plays: DataFrame) -> DataFrame:
    """Each user's successive plays of different titles: userId, itemid, next_itemid.

    Steps within a day and steps from one active day to the next are found
    apart, so that no task has to sort all plays of a very active account.
    """
    play = F.struct("createdAt", "id", "itemid")
    days = plays.select("userId", F.to_date("createdAt").alias("day"), play.alias("play"))
    in_day = Window.partitionBy("userId", "day").orderBy("play")
    within = days.select("userId", F.col("play.itemid").alias("itemid"), F.lead("play.itemid").over(in_day).alias("next_itemid"))
    ends = days.groupBy("userId", "day").agg(F.min("play").alias("first"), F.max("play").alias("last"))
    by_day = Window.partitionBy("userId").orderBy("day")
    between = ends.select("userId", F.col("last.itemid").alias("itemid"), F.lead("first.itemid").over(by_day).alias("next_itemid"))
    return within.unionByName(between).filter("itemid <> next_itemid")


def watch_next(logs: DataFrame, catalog: DataFrame, top_n: int = 20) -> DataFrame:
    """Per title the ``top_n`` titles that most of its viewers played right after it.

    ``share`` relates them to all users who played any other title next.
    """
    steps = play_steps(title_events(logs, catalog, PLAYS)).distinct()
    viewers = steps.select("userId", "itemid").distinct().groupBy("itemid").agg(F.count("*").alias("viewers"))
    counts = steps.groupBy("itemid", "next_itemid").agg(F.count("*").alias("users"))
    top = top_n_per_key(counts, ["itemid"], [F.desc("users"), F.asc("next_itemid")], top_n)
    titles = catalog.select(F.col("itemid").alias("next_itemid"), F.col("title").alias("next_title"))
    return top.join(viewers, "itemid").join(titles, "next_itemid") \
        .select("itemid", "rank", "next_itemid", "next_title", "users", (F.col("users") / F.col("viewers")).alias("share"))


# DuckDB reference SQL over the raw tables.
CONTINUE_WATCHING_SQL = with_ctes({"catalog": FLAT_CATALOG_SQL}, """
WITH p AS (
    SELECT userId, resourceId AS itemid, createdAt, id,
           CASE WHEN json_valid(metadata) AND json_type(metadata, '$.positionSec') IN ('UBIGINT', 'BIGINT')
                THEN json_extract(metadata, '$.positionSec')::BIGINT END AS position_sec
    FROM audit_logs WHERE action = 'PLAY_MOVIE'
), latest AS (
    SELECT * FROM p WHERE position_sec >= 0
    QUALIFY row_number() OVER (PARTITION BY userId, itemid ORDER BY createdAt DESC, id DESC) = 1
)
SELECT userId, row_number() OVER (PARTITION BY userId ORDER BY createdAt DESC, itemid)::INTEGER AS rank, itemid, title,
       position_sec, position_sec / (duration * 60)::DOUBLE AS progress, createdAt AS watched_at
FROM latest JOIN catalog USING (itemid) JOIN (SELECT id AS itemid, duration FROM movies) USING (itemid)
WHERE position_sec > 0 AND position_sec < duration * 60
""")

WATCHLIST_REMINDERS_SQL = with_ctes({"catalog": FLAT_CATALOG_SQL}, """
WITH e AS (
    SELECT userId, resourceId AS itemid, createdAt, action LIKE 'ADD%' AS is_add FROM audit_logs
    WHERE action IN ('ADD_MOVIE_TO_WATCHLIST', 'ADD_SERIES_TO_WATCHLIST', 'REMOVE_MOVIE_FROM_WATCHLIST',
                     'REMOVE_SERIES_FROM_WATCHLIST', 'PLAY_MOVIE', 'PLAY_EPISODE_OF_SERIES')
), open AS (
    SELECT userId, itemid, min(createdAt) AS added_at FROM e a
    WHERE is_add AND NOT EXISTS (
        SELECT 1 FROM e b WHERE NOT b.is_add AND b.userId = a.userId AND b.itemid = a.itemid AND b.createdAt >= a.createdAt)
    GROUP BY ALL
)
SELECT userId, row_number() OVER (PARTITION BY userId ORDER BY added_at, itemid)::INTEGER AS rank, itemid, title, type, added_at
FROM open JOIN catalog USING (itemid)
""")

SEARCH_SUGGESTIONS_SQL = with_ctes({"catalog": FLAT_CATALOG_SQL}, """
WITH s AS (
    SELECT userId, sessionId, createdAt, id, trim(regexp_replace(lower(CASE
        WHEN json_valid(metadata) AND json_type(metadata, '$.query') = 'VARCHAR' THEN metadata ->> '$.query' END),
        '[ \\t\\r\\n]+', ' ', 'g')) AS search_text
    FROM audit_logs WHERE action = 'SEARCH'
), p AS (
    SELECT DISTINCT id, userId, sessionId, createdAt, resourceId AS itemid FROM audit_logs
    WHERE action IN ('PLAY_MOVIE', 'PLAY_EPISODE_OF_SERIES')
), found AS (
    SELECT p.id, p.userId, p.itemid, arg_max(s.search_text, (s.createdAt, s.id)) AS search_text
    FROM p JOIN s ON s.userId = p.userId AND s.sessionId = p.sessionId AND s.createdAt < p.createdAt AND s.search_text <> ''
    GROUP BY ALL
), n AS (
    SELECT search_text, itemid, title, count(DISTINCT userId) AS users FROM found JOIN catalog USING (itemid) GROUP BY ALL
)
SELECT search_text, row_number() OVER (PARTITION BY search_text ORDER BY users DESC, itemid)::INTEGER AS rank, itemid, title, users
FROM n QUALIFY rank <= 10
""")

WATCH_NEXT_SQL = with_ctes({"catalog": FLAT_CATALOG_SQL}, """
WITH p AS (
    SELECT DISTINCT id, userId, createdAt, resourceId AS itemid FROM audit_logs
    WHERE action IN ('PLAY_MOVIE', 'PLAY_EPISODE_OF_SERIES') AND resourceId IN (SELECT itemid FROM catalog)
), steps AS (
    SELECT userId, itemid, lead(itemid) OVER (PARTITION BY userId ORDER BY createdAt, id) AS next_itemid FROM p
), kept AS (SELECT * FROM steps WHERE itemid <> next_itemid),
viewers AS (SELECT itemid, count(DISTINCT userId) AS viewers FROM kept GROUP BY itemid),
n AS (SELECT itemid, next_itemid, count(DISTINCT userId) AS users FROM kept GROUP BY ALL)
SELECT n.itemid, row_number() OVER (PARTITION BY n.itemid ORDER BY users DESC, next_itemid)::INTEGER AS rank,
       next_itemid, c.title AS next_title, users, users / viewers AS share
FROM n JOIN viewers USING (itemid) JOIN catalog c ON c.itemid = next_itemid QUALIFY rank <= 20
""")
