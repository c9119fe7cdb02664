"""The flat catalog: one row per movie or series item with its name lists.

Each many-to-many relation is aggregated to one row per content *before* it
is joined, so the joins never multiply genres by tags by actors the way a
single multi-way join followed by one aggregate would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import CatalogTables

CATALOG_COLUMNS = ("itemid", "title", "genres", "director", "cast", "keywords", "description", "type")
TEXT_COLUMNS = ("title", "genres", "director", "cast", "keywords", "description")
FILLED_COLUMNS = ("genres", "director", "cast", "keywords", "description")
CATALOG_TYPES = ("MOVIE", "TVSERIES")


def name_list(junction: DataFrame, key: str, names: DataFrame, name_col: str, out: str) -> DataFrame:
    """Distinct linked names per content, sorted in binary order, joined by ', '."""
    linked = junction.join(names.select(F.col("id").alias(key), F.col(name_col).alias("_name")), key)
    return linked.groupBy("content_id").agg(
        F.array_join(F.array_sort(F.collect_set("_name")), ", ").alias(out))


def content_items(tables: CatalogTables) -> DataFrame:
    """(content_id, itemid): the movie rows of a content, else its series rows."""
    movies = tables.movies.filter(F.col("content_id").isNotNull()) \
        .select("content_id", F.col("id").alias("itemid"))
    series = tables.tvseries.filter(F.col("content_id").isNotNull()) \
        .select("content_id", F.col("id").alias("itemid"))
    series_only = series.join(movies.select("content_id"), "content_id", "left_anti")
    return movies.unionByName(series_only)


def flatten_catalog_with_content(tables: CatalogTables) -> DataFrame:
    """The flat catalog plus the ``content_id`` each item came from."""
    content = tables.contents.filter(F.col("type").isin(*CATALOG_TYPES)) \
        .select(F.col("id").alias("content_id"), "title", "description", "type")
    lists = [
        name_list(tables.content_category, "category_id", tables.category, "categoryName", "genres"),
        name_list(tables.content_director, "director_id", tables.director, "name", "director"),
        name_list(tables.content_actor, "actor_id", tables.actor, "name", "cast"),
        name_list(tables.content_tag, "tag_id", tables.tag, "tagName", "keywords"),
    ]
    flat = content.join(content_items(tables), "content_id")
    for names in lists:
        flat = flat.join(names, "content_id", "left")
    return flat.select("content_id", *CATALOG_COLUMNS)


def flatten_catalog(tables: CatalogTables) -> DataFrame:
    """One row per movie or series item: title, name lists, description, type."""
    return flatten_catalog_with_content(tables).select(*CATALOG_COLUMNS)


def merge_catalog(catalog: DataFrame, interactions: DataFrame) -> DataFrame:
    """Catalog items someone interacted with, missing text filled with ''."""
    touched = interactions.select("itemid")
    kept = catalog.join(touched, "itemid", "left_semi")
    return kept.fillna("", subset=list(FILLED_COLUMNS)).select(*CATALOG_COLUMNS)


# DuckDB reference SQL for the flat catalog.
FLAT_CATALOG_SQL = """
WITH content AS (
    SELECT id AS content_id, title, description, type FROM contents WHERE type IN ('MOVIE', 'TVSERIES')
), item_of AS (
    SELECT content_id, id AS itemid FROM movies WHERE content_id IS NOT NULL
    UNION ALL
    SELECT t.content_id, t.id FROM tvseries t
    WHERE t.content_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.content_id = t.content_id)
), genres AS (
    SELECT cc.content_id, string_agg(DISTINCT c.categoryName, ', ' ORDER BY c.categoryName) AS genres
    FROM content_category cc JOIN category c ON c.id = cc.category_id GROUP BY cc.content_id
), directors AS (
    SELECT cd.content_id, string_agg(DISTINCT d.name, ', ' ORDER BY d.name) AS director
    FROM content_director cd JOIN director d ON d.id = cd.director_id GROUP BY cd.content_id
), casts AS (
    SELECT ca.content_id, string_agg(DISTINCT a.name, ', ' ORDER BY a.name) AS "cast"
    FROM content_actor ca JOIN actor a ON a.id = ca.actor_id GROUP BY ca.content_id
), keywords AS (
    SELECT ct.content_id, string_agg(DISTINCT t.tagName, ', ' ORDER BY t.tagName) AS keywords
    FROM content_tag ct JOIN tag t ON t.id = ct.tag_id GROUP BY ct.content_id
)
SELECT i.itemid, c.title, g.genres, d.director, a."cast", k.keywords, c.description, c.type
FROM content c
JOIN item_of i ON i.content_id = c.content_id
LEFT JOIN genres g ON g.content_id = c.content_id
LEFT JOIN directors d ON d.content_id = c.content_id
LEFT JOIN casts a ON a.content_id = c.content_id
LEFT JOIN keywords k ON k.content_id = c.content_id
"""


def item_genre_links(tables: CatalogTables) -> DataFrame:
    """Distinct (itemid, genre) for catalog items, genres as exact category names."""
    content = tables.contents.filter(F.col("type").isin(*CATALOG_TYPES)).select(F.col("id").alias("content_id"))
    items = content_items(tables).join(content, "content_id", "left_semi")
    genres = tables.content_category.join(
        tables.category.select(F.col("id").alias("category_id"), F.col("categoryName").alias("genre")),
        "category_id")
    return items.join(genres, "content_id").select("itemid", "genre").distinct()
