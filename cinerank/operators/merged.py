"""DuckDB reference SQL for the prepared tables, shared by the report queries.

Each statement runs over the raw tables registered as views under their own
names; the four prepared tables are CTEs so report statements can build on them.
"""

from __future__ import annotations

from ..functions.sql import with_ctes
from .catalog import FLAT_CATALOG_SQL
from .interactions import INTERACTIONS_SQL, REJECTED_SIGNALS_SQL_BODY

# DuckDB reference SQL: the four prepared tables as CTEs over the raw tables.

PREPARED_CTES = {
    "interactions": INTERACTIONS_SQL,
    "catalog": FLAT_CATALOG_SQL,
    "merged_interactions": """
        SELECT * FROM interactions WHERE itemid IN (SELECT itemid FROM catalog)
    """,
    "merged_catalog": """
        SELECT itemid, title, coalesce(genres, '') AS genres, coalesce(director, '') AS director,
               coalesce("cast", '') AS "cast", coalesce(keywords, '') AS keywords,
               coalesce(description, '') AS description, type
        FROM catalog WHERE itemid IN (SELECT itemid FROM interactions)
    """,
}

MERGED_INTERACTIONS_SQL = with_ctes(PREPARED_CTES, "SELECT * FROM merged_interactions")
MERGED_CATALOG_SQL = with_ctes(PREPARED_CTES, "SELECT * FROM merged_catalog")
RATING_MATRIX_SQL = with_ctes(
    PREPARED_CTES,
    "SELECT userId, itemid, max(rating) AS rating FROM merged_interactions GROUP BY userId, itemid")

REJECTED_SIGNALS_SQL = with_ctes(PREPARED_CTES, REJECTED_SIGNALS_SQL_BODY)
ITEM_POPULARITY_SQL = with_ctes(PREPARED_CTES, """
SELECT itemid, count(*)::BIGINT AS users FROM interactions GROUP BY itemid
""")
