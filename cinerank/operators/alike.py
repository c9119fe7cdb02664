"""Titles alike in genres, keywords, cast and directors, watched or not.

Rare attributes weigh most. A title is a sparse vector of its attributes'
weights, and its neighbours are found like those by ratings: a strip of the
product of all titles at a time, of which only the best of each title are kept.
Pairs that share a common genre are thereby never listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sql import with_ctes
from ..session import shared_root
from ..sources.tables import CatalogTables
from .catalog import CATALOG_TYPES, FLAT_CATALOG_SQL, content_items
from .similarity import NEIGHBOURS, nearest_by_cosine


def title_attributes(tables: CatalogTables) -> DataFrame:
    """Distinct names linked to each catalog title, by kind: itemid, kind, name."""
    content = tables.contents.filter(F.col("type").isin(*CATALOG_TYPES)).select(F.col("id").alias("content_id"))
    items = content_items(tables).join(content, "content_id", "left_semi")
    kinds = [("genre", tables.content_category, "category_id", tables.category, "categoryName"),
             ("keyword", tables.content_tag, "tag_id", tables.tag, "tagName"),
             ("cast", tables.content_actor, "actor_id", tables.actor, "name"),
             ("director", tables.content_director, "director_id", tables.director, "name")]
    linked = None
    for kind, junction, key, names, column in kinds:
        rows = junction.join(names.select(F.col("id").alias(key), F.col(column).alias("name")), key) \
            .select("content_id", F.lit(kind).alias("kind"), "name")
        linked = rows if linked is None else linked.union(rows)
    return items.join(linked, "content_id").select("itemid", "kind", "name").distinct()


def weighted_attributes(attributes: DataFrame, n_titles: int) -> DataFrame:
    """Each title's attributes with their weights, without those that all titles have: itemid, feature, r."""
    name = F.concat_ws(":", "kind", "name").alias("feature")
    weights = attributes.groupBy(name).agg(F.log(F.lit(float(max(n_titles, 1))) / F.count("*")).alias("r")).filter("r <> 0")
    return attributes.select("itemid", name).join(weights, "feature").select("itemid", "feature", "r")


def more_like_this(attributes: DataFrame, n_titles: int, n: int = NEIGHBOURS) -> DataFrame:
    """The ``n`` titles closest to each title by the cosine of their weighted attributes.

    An attribute that m of ``n_titles`` titles have weighs ln(n_titles / m).
    Titles without a shared attribute of any weight have no rows.
    """
    shared_root(attributes.sparkSession)
    return nearest_by_cosine(weighted_attributes(attributes, n_titles).checkpoint(), n) \
        .select("itemid", "rank", "neighbour", F.col("cosine").alias("similarity"))


MORE_LIKE_THIS_SQL = with_ctes({"catalog": FLAT_CATALOG_SQL}, """
WITH links AS (
    SELECT content_id, 'genre' AS kind, categoryName AS name FROM content_category JOIN category ON id = category_id
    UNION ALL SELECT content_id, 'keyword', tagName FROM content_tag JOIN tag ON id = tag_id
    UNION ALL SELECT content_id, 'cast', name FROM content_actor JOIN actor ON id = actor_id
    UNION ALL SELECT content_id, 'director', name FROM content_director JOIN director ON id = director_id
), ids AS (
    SELECT content_id, id AS itemid FROM movies UNION ALL SELECT content_id, id FROM tvseries
), a AS (
    SELECT DISTINCT itemid, kind, name FROM links JOIN ids USING (content_id) WHERE itemid IN (SELECT itemid FROM catalog)
), w AS (
    SELECT kind, name, pow(ln((SELECT count(*) FROM catalog) / count(*)), 2) AS w2 FROM a GROUP BY kind, name
), norms AS (SELECT itemid, sqrt(sum(w2)) AS norm FROM a JOIN w USING (kind, name) GROUP BY itemid),
pairs AS (
    SELECT a.itemid, b.itemid AS neighbour, sum(w2) AS dot
    FROM a JOIN a b ON a.kind = b.kind AND a.name = b.name AND a.itemid <> b.itemid
    JOIN w ON w.kind = a.kind AND w.name = a.name GROUP BY a.itemid, b.itemid HAVING sum(w2) > 0
), scored AS (
    SELECT p.itemid, p.neighbour, dot / (x.norm * y.norm) AS similarity
    FROM pairs p JOIN norms x ON x.itemid = p.itemid JOIN norms y ON y.itemid = p.neighbour
)
SELECT itemid, row_number() OVER (PARTITION BY itemid ORDER BY round(similarity, 6) DESC, neighbour)::INTEGER AS rank,
       neighbour, similarity
FROM scored QUALIFY rank <= 20
""")
