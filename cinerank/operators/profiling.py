"""Data-quality and exploration tables.

Every report reduces the fact table with partial (map-side) aggregation first,
so a heavy account or a hot title is combined before any shuffle. Results that
are naturally small (a handful of metrics, 30 bins, top-k lists) are the only
places a single-partition window or ``limit`` appears, and each is bounded by
its own construction, never by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import global_top_n, rank_all_per_key, top_n_per_key
from ..functions.sql import with_ctes
from .catalog import TEXT_COLUMNS
from .merged import PREPARED_CTES

HISTOGRAM_BINS = 30


def interaction_quality(interactions: DataFrame) -> DataFrame:
    """Rows, distinct users and items, and null ids of the interactions."""
    return interactions.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_interactions"),
        F.countDistinct("userId").cast("bigint").alias("n_users"),
        F.countDistinct("itemid").cast("bigint").alias("n_items"),
        F.count_if(F.col("userId").isNull()).cast("bigint").alias("null_user_ids"),
        F.count_if(F.col("itemid").isNull()).cast("bigint").alias("null_item_ids"),
    )


def catalog_missingness(catalog: DataFrame) -> DataFrame:
    """Per text column: catalog rows, null count and null share (``''`` is present)."""
    stats = catalog.agg(
        F.count(F.lit(1)).alias("n_items"),
        *[F.count_if(F.col(c).isNull()).alias(f"m_{c}") for c in TEXT_COLUMNS],
    )
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("n_missing"))
        for c in TEXT_COLUMNS
    ])
    return (
        stats.select("n_items", F.inline(rows))
        .select(
            "column_name",
            F.col("n_items").cast("bigint").alias("n_items"),
            F.col("n_missing").cast("bigint").alias("n_missing"),
            F.try_divide(F.col("n_missing") * F.lit(100.0), F.col("n_items")).alias("missing_pct"),
        )
    )


def item_overlap(interactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Items in the log, the catalog, both, and one side only, from one full join."""
    log_items = interactions.select("itemid").distinct().withColumn("in_log", F.lit(True))
    cat_items = catalog.select("itemid").distinct().withColumn("in_catalog", F.lit(True))
    both = log_items.join(cat_items, "itemid", "full")
    in_log = F.coalesce(F.col("in_log"), F.lit(False))
    in_cat = F.coalesce(F.col("in_catalog"), F.lit(False))
    return both.agg(
        F.count_if(in_log).cast("bigint").alias("log_items"),
        F.count_if(in_cat).cast("bigint").alias("catalog_items"),
        F.count_if(in_log & in_cat).cast("bigint").alias("both_items"),
        F.count_if(in_log & ~in_cat).cast("bigint").alias("log_only_items"),
        F.count_if(in_cat & ~in_log).cast("bigint").alias("catalog_only_items"),
    )


def _metric_rows(df: DataFrame, names: list[str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])
    return df.select(F.inline(rows))


def data_quality_report(interactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """The loading report as (metric, value) rows; built from three one-row aggregates."""
    quality = _metric_rows(interaction_quality(interactions),
                           ["n_interactions", "n_users", "n_items", "null_user_ids", "null_item_ids"])
    miss_stats = catalog.agg(
        F.count(F.lit(1)).alias("catalog_items"),
        *[F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in TEXT_COLUMNS],
    )
    for c in TEXT_COLUMNS:
        miss_stats = miss_stats.withColumn(
            f"missing_pct_{c}",
            F.coalesce(F.try_divide(F.col(f"missing_{c}") * F.lit(100.0), F.col("catalog_items")), F.lit(0.0)))
    missing = _metric_rows(
        miss_stats,
        ["catalog_items"] + [m for c in TEXT_COLUMNS for m in (f"missing_{c}", f"missing_pct_{c}")])
    overlap = _metric_rows(
        item_overlap(interactions, catalog).withColumnRenamed("catalog_items", "_c"),
        ["log_items", "both_items", "log_only_items", "catalog_only_items"])
    return quality.unionByName(missing).unionByName(overlap)


def rating_distribution(interactions: DataFrame) -> DataFrame:
    return interactions.groupBy("rating").agg(F.count(F.lit(1)).cast("bigint").alias("interactions"))


def user_activity(interactions: DataFrame) -> DataFrame:
    """Rows per user (partial aggregation absorbs a heavy account)."""
    return interactions.groupBy("userId").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def activity_histogram(interactions: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Interactions per user in ``bins`` equal-width bins over [min, max], empty bins included.

    Bin = least(bins-1, (n - lo) * bins div (hi - lo)) in exact integer arithmetic,
    or the middle bin when every user has the same count.
    """
    per_user = user_activity(interactions)
    stats = per_user.agg(F.min("n").alias("lo"), F.max("n").alias("hi"), F.avg("n").alias("mean_n"))
    # One row of stats, so the join below is a broadcast of a provably one-row side.
    binned = per_user.join(F.broadcast(stats), how="inner", on=F.lit(True)).select(
        F.when(F.col("hi") == F.col("lo"), F.lit(bins // 2))
        .otherwise(F.least(F.lit(bins - 1),
                           F.floor(((F.col("n") - F.col("lo")) * bins) / (F.col("hi") - F.col("lo")))
                           .cast("int"))).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).cast("bigint").alias("users"))
    span = F.col("hi") - F.col("lo")
    # An empty input has null bounds and yields no bins at all.
    all_bins = stats.filter(F.col("lo").isNotNull()) \
        .select("lo", "hi", "mean_n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    low = F.when(span == 0, F.col("lo") - F.lit(0.5) + F.col("bin") / F.lit(float(bins))) \
        .otherwise(F.col("lo") + F.col("bin") * span / F.lit(float(bins)))
    high = F.when(span == 0, F.col("lo") - F.lit(0.5) + (F.col("bin") + 1) / F.lit(float(bins))) \
        .otherwise(F.col("lo") + (F.col("bin") + 1) * span / F.lit(float(bins)))
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            low.cast("double").alias("bin_low"),
            high.cast("double").alias("bin_high"),
            F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
            F.col("mean_n").cast("double").alias("mean_interactions"),
        )
    )


def action_breakdown(interactions: DataFrame) -> DataFrame:
    counts = interactions.groupBy("action").agg(F.count(F.lit(1)).cast("bigint").alias("interactions"))
    total = interactions.agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(F.broadcast(total), how="inner", on=F.lit(True)).select(
        "action", "interactions", (F.col("interactions") * F.lit(100.0) / F.col("_total")).alias("pct"))


def top_users(interactions: DataFrame, top_n: int = 30) -> DataFrame:
    counts = user_activity(interactions).withColumnRenamed("n", "interactions")
    top = global_top_n(counts, [F.col("interactions").desc(), F.col("userId").asc()], top_n)
    return top.select(F.col("rank").cast("int"), "userId", "interactions")


def item_popularity(interactions: DataFrame) -> DataFrame:
    """Rows per item; one row per (user, item), so this is distinct users."""
    return interactions.groupBy("itemid").agg(F.count(F.lit(1)).cast("bigint").alias("interactions"))


def top_items(interactions: DataFrame, catalog: DataFrame, top_n: int = 20) -> DataFrame:
    top = global_top_n(item_popularity(interactions),
                       [F.col("interactions").desc(), F.col("itemid").asc()], top_n)
    titles = catalog.select("itemid", "title")
    return (
        top.join(titles, "itemid", "left")
        .select(F.col("rank").cast("int"), "itemid",
                F.coalesce(F.col("title"), F.substring("itemid", 1, 8)).alias("label"),
                "interactions")
    )


def top_titles_by_type(interactions: DataFrame, catalog: DataFrame, top_n: int = 10) -> DataFrame:
    counts = item_popularity(interactions)
    typed = catalog.select("itemid", "title", "type").join(counts, "itemid", "left") \
        .withColumn("interactions", F.coalesce(F.col("interactions"), F.lit(0)).cast("bigint"))
    top = top_n_per_key(typed, ["type"], [F.col("interactions").desc(), F.col("itemid").asc()], top_n)
    return top.select("type", F.col("rank").cast("int"), "itemid", "title", "interactions")


def matrix_sample(interactions: DataFrame, max_users: int = 50, max_items: int = 50) -> DataFrame:
    """The first users x first items corner of the rating matrix, zeros included.

    Both axes are distributed top-k selections collected into one bounded
    array each (at most ``max_users`` and ``max_items`` ids); the corner is
    their product, so its size is fixed by the parameters, not by the data.
    """
    users = interactions.select("userId").distinct().orderBy("userId").limit(max_users) \
        .agg(F.collect_list("userId").alias("users"))
    items = interactions.select("itemid").distinct().orderBy("itemid").limit(max_items) \
        .agg(F.collect_list("itemid").alias("items"))
    axes = users.join(items, how="inner", on=F.lit(True))
    grid = axes.select(F.explode("users").alias("userId"), "items") \
        .select("userId", F.explode("items").alias("itemid"))
    ratings = rating_matrix(interactions)
    return (
        grid.join(ratings, ["userId", "itemid"], "left")
        .select("userId", "itemid", F.coalesce(F.col("rating"), F.lit(0)).cast("int").alias("rating"))
    )


def matrix_sparsity(interactions: DataFrame) -> DataFrame:
    stats = interactions.agg(
        F.countDistinct("userId").cast("bigint").alias("n_users"),
        F.countDistinct("itemid").cast("bigint").alias("n_items"),
        F.count(F.lit(1)).cast("bigint").alias("n_rated"),
    )
    cells = F.col("n_users").cast("double") * F.col("n_items").cast("double")
    return stats.select(
        "n_users", "n_items", "n_rated",
        (F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.col("n_rated").cast("double"), cells))).alias("sparsity_pct"),
    )


def rating_matrix(interactions: DataFrame) -> DataFrame:
    """Sparse long form: the highest rating per (user, item); absent pairs are 0."""
    return interactions.groupBy("userId", "itemid").agg(F.max("rating").cast("int").alias("rating"))


def user_history(interactions: DataFrame) -> DataFrame:
    """Each user's titles, newest first. A user's rows are bounded by the catalog size."""
    ranked = rank_all_per_key(interactions, ["userId"], [F.col("createdAt").desc(), F.col("itemid").asc()])
    return ranked.select("userId", F.col("rank").cast("int"), "itemid", "rating", "action", "createdAt")


def item_genres(catalog_links: DataFrame) -> DataFrame:
    """Distinct (itemid, genre) pairs; ``catalog_links`` holds itemid and genre rows."""
    return catalog_links.select("itemid", "genre").distinct()


def genre_popularity(interactions: DataFrame, genres_of_items: DataFrame) -> DataFrame:
    """Interactions, distinct users and distinct items per genre.

    ``genres_of_items`` is catalog sized; the join key is the item, and adaptive
    execution broadcasts the small side or splits a hot title's partition.
    """
    joined = interactions.select("userId", "itemid").join(genres_of_items, "itemid")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).cast("bigint").alias("interactions"),
        F.countDistinct("userId").cast("bigint").alias("users"),
        F.countDistinct("itemid").cast("bigint").alias("items"),
    )


def approx_item_reach(rated: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per item from mergeable HLL sketches.

    The sketch keeps an exact coupon list for small items and a fixed-size
    register array (2^k) for large ones, so memory per item is bounded however
    hot the title is, and sketches can be merged across days or partitions.
    """
    return rated.groupBy("itemid").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_config_k)).cast("bigint").alias("users"))


def approx_activity_quantiles(interactions: DataFrame, quantiles=(0.5, 0.9, 0.99),
                              accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of interactions per user (Greenwald-Khanna summaries)."""
    per_user = user_activity(interactions)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = per_user.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return (
        values.filter(F.col("v").isNotNull())
        .select(F.inline(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("interactions"))))
        .select(F.col("quantile").cast("double"), F.col("interactions").cast("bigint"))
    )


# --- DuckDB reference SQL, each over the prepared CTEs -------------------------------------

INTERACTION_QUALITY_SQL = with_ctes(PREPARED_CTES, """
SELECT count(*)::BIGINT AS n_interactions, count(DISTINCT userId)::BIGINT AS n_users,
       count(DISTINCT itemid)::BIGINT AS n_items,
       count(*) FILTER (WHERE userId IS NULL)::BIGINT AS null_user_ids,
       count(*) FILTER (WHERE itemid IS NULL)::BIGINT AS null_item_ids
FROM interactions
""")

CATALOG_MISSINGNESS_SQL = with_ctes(PREPARED_CTES, """
SELECT column_name, n_items::BIGINT AS n_items, n_missing::BIGINT AS n_missing,
       CASE WHEN n_items = 0 THEN NULL ELSE 100.0 * n_missing / n_items END AS missing_pct
FROM (
    SELECT 'title' AS column_name, count(*) AS n_items, count(*) FILTER (WHERE title IS NULL) AS n_missing FROM catalog
    UNION ALL SELECT 'genres', count(*), count(*) FILTER (WHERE genres IS NULL) FROM catalog
    UNION ALL SELECT 'director', count(*), count(*) FILTER (WHERE director IS NULL) FROM catalog
    UNION ALL SELECT 'cast', count(*), count(*) FILTER (WHERE "cast" IS NULL) FROM catalog
    UNION ALL SELECT 'keywords', count(*), count(*) FILTER (WHERE keywords IS NULL) FROM catalog
    UNION ALL SELECT 'description', count(*), count(*) FILTER (WHERE description IS NULL) FROM catalog
)
""")

ITEM_OVERLAP_SQL = with_ctes(PREPARED_CTES, """
SELECT (SELECT count(DISTINCT itemid) FROM interactions)::BIGINT AS log_items,
       (SELECT count(DISTINCT itemid) FROM catalog)::BIGINT AS catalog_items,
       (SELECT count(*) FROM (SELECT DISTINCT itemid FROM interactions INTERSECT SELECT itemid FROM catalog))::BIGINT
           AS both_items,
       (SELECT count(*) FROM (SELECT DISTINCT itemid FROM interactions EXCEPT SELECT itemid FROM catalog))::BIGINT
           AS log_only_items,
       (SELECT count(*) FROM (SELECT DISTINCT itemid FROM catalog EXCEPT SELECT itemid FROM interactions))::BIGINT
           AS catalog_only_items
""")

RATING_DISTRIBUTION_SQL = with_ctes(PREPARED_CTES, """
SELECT rating, count(*)::BIGINT AS interactions FROM merged_interactions GROUP BY rating
""")

ACTIVITY_HISTOGRAM_SQL = with_ctes(PREPARED_CTES, """
WITH per_user AS (SELECT userId, count(*) AS n FROM merged_interactions GROUP BY userId),
stats AS (SELECT min(n) AS lo, max(n) AS hi, avg(n) AS mean_n FROM per_user),
binned AS (
    SELECT CASE WHEN hi = lo THEN 15 ELSE least(29, ((n - lo) * 30) // (hi - lo)) END AS bin
    FROM per_user, stats
),
counts AS (SELECT bin, count(*) AS users FROM binned GROUP BY bin)
SELECT b.bin::INTEGER AS bin,
       CASE WHEN hi = lo THEN lo - 0.5 + b.bin / 30.0 ELSE lo + b.bin * (hi - lo) / 30.0 END::DOUBLE AS bin_low,
       CASE WHEN hi = lo THEN lo - 0.5 + (b.bin + 1) / 30.0 ELSE lo + (b.bin + 1) * (hi - lo) / 30.0 END::DOUBLE
           AS bin_high,
       coalesce(c.users, 0)::BIGINT AS users, mean_n::DOUBLE AS mean_interactions
FROM stats, (SELECT range AS bin FROM range(30)) b LEFT JOIN counts c ON c.bin = b.bin
WHERE stats.lo IS NOT NULL
""")

ACTION_BREAKDOWN_SQL = with_ctes(PREPARED_CTES, """
SELECT action, count(*)::BIGINT AS interactions,
       100.0 * count(*) / (SELECT count(*) FROM merged_interactions) AS pct
FROM merged_interactions GROUP BY action
""")

TOP_USERS_SQL = with_ctes(PREPARED_CTES, """
SELECT row_number() OVER (ORDER BY interactions DESC, userId)::INTEGER AS rank, userId, interactions
FROM (SELECT userId, count(*)::BIGINT AS interactions FROM merged_interactions GROUP BY userId)
ORDER BY rank LIMIT 30
""")

TOP_ITEMS_SQL = with_ctes(PREPARED_CTES, """
WITH top AS (
    SELECT row_number() OVER (ORDER BY interactions DESC, itemid)::INTEGER AS rank, itemid, interactions
    FROM (SELECT itemid, count(*)::BIGINT AS interactions FROM merged_interactions GROUP BY itemid)
    ORDER BY rank LIMIT 20
)
SELECT t.rank, t.itemid, coalesce(c.title, substr(t.itemid, 1, 8)) AS label, t.interactions
FROM top t LEFT JOIN merged_catalog c ON c.itemid = t.itemid
""")

TOP_TITLES_BY_TYPE_SQL = with_ctes(PREPARED_CTES, """
SELECT type, rank, itemid, title, interactions FROM (
    SELECT c.type, row_number() OVER (PARTITION BY c.type ORDER BY coalesce(p.n, 0) DESC, c.itemid)::INTEGER AS rank,
           c.itemid, c.title, coalesce(p.n, 0)::BIGINT AS interactions
    FROM merged_catalog c
    LEFT JOIN (SELECT itemid, count(*) AS n FROM merged_interactions GROUP BY itemid) p ON p.itemid = c.itemid
) WHERE rank <= 10
""")

MATRIX_SAMPLE_SQL = with_ctes(PREPARED_CTES, """
WITH u AS (SELECT DISTINCT userId FROM merged_interactions ORDER BY userId LIMIT 50),
     i AS (SELECT DISTINCT itemid FROM merged_interactions ORDER BY itemid LIMIT 50),
     r AS (SELECT userId, itemid, max(rating) AS rating FROM merged_interactions GROUP BY userId, itemid)
SELECT u.userId, i.itemid, coalesce(r.rating, 0)::INTEGER AS rating
FROM u CROSS JOIN i LEFT JOIN r ON r.userId = u.userId AND r.itemid = i.itemid
""")

MATRIX_SPARSITY_SQL = with_ctes(PREPARED_CTES, """
SELECT count(DISTINCT userId)::BIGINT AS n_users, count(DISTINCT itemid)::BIGINT AS n_items,
       count(*)::BIGINT AS n_rated,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * (1 - count(*)::DOUBLE / (count(DISTINCT userId)::DOUBLE * count(DISTINCT itemid))) END
           AS sparsity_pct
FROM merged_interactions
""")

USER_HISTORY_SQL = with_ctes(PREPARED_CTES, """
SELECT userId, row_number() OVER (PARTITION BY userId ORDER BY createdAt DESC, itemid)::INTEGER AS rank,
       itemid, rating, action, createdAt
FROM merged_interactions
""")

GENRE_POPULARITY_SQL = with_ctes(PREPARED_CTES, """
WITH item_of AS (
    SELECT content_id, id AS itemid FROM movies WHERE content_id IS NOT NULL
    UNION ALL
    SELECT t.content_id, t.id FROM tvseries t
    WHERE t.content_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.content_id = t.content_id)
), item_genre AS (
    SELECT DISTINCT i.itemid, c.categoryName AS genre
    FROM item_of i
    JOIN contents ct ON ct.id = i.content_id AND ct.type IN ('MOVIE', 'TVSERIES')
    JOIN content_category cc ON cc.content_id = i.content_id
    JOIN category c ON c.id = cc.category_id
)
SELECT g.genre, count(*)::BIGINT AS interactions, count(DISTINCT m.userId)::BIGINT AS users,
       count(DISTINCT m.itemid)::BIGINT AS items
FROM merged_interactions m JOIN item_genre g ON g.itemid = m.itemid
GROUP BY g.genre
""")

DATA_QUALITY_REPORT_SQL = with_ctes(PREPARED_CTES, """
WITH q AS (
    SELECT count(*) AS n_interactions, count(DISTINCT userId) AS n_users, count(DISTINCT itemid) AS n_items,
           count(*) FILTER (WHERE userId IS NULL) AS null_user_ids,
           count(*) FILTER (WHERE itemid IS NULL) AS null_item_ids
    FROM interactions
), m AS (
    SELECT count(*) AS catalog_items,
           count(*) FILTER (WHERE title IS NULL) AS missing_title,
           count(*) FILTER (WHERE genres IS NULL) AS missing_genres,
           count(*) FILTER (WHERE director IS NULL) AS missing_director,
           count(*) FILTER (WHERE "cast" IS NULL) AS missing_cast,
           count(*) FILTER (WHERE keywords IS NULL) AS missing_keywords,
           count(*) FILTER (WHERE description IS NULL) AS missing_description
    FROM catalog
), l AS (SELECT DISTINCT itemid FROM interactions), c AS (SELECT DISTINCT itemid FROM catalog)
SELECT metric, value::DOUBLE AS value FROM (
    SELECT 'n_interactions' AS metric, n_interactions AS value FROM q
    UNION ALL SELECT 'n_users', n_users FROM q
    UNION ALL SELECT 'n_items', n_items FROM q
    UNION ALL SELECT 'null_user_ids', null_user_ids FROM q
    UNION ALL SELECT 'null_item_ids', null_item_ids FROM q
    UNION ALL SELECT 'catalog_items', catalog_items FROM m
    UNION ALL SELECT 'missing_title', missing_title FROM m
    UNION ALL SELECT 'missing_pct_title', CASE WHEN catalog_items = 0 THEN 0 ELSE 100.0 * missing_title / catalog_items END FROM m
    UNION ALL SELECT 'missing_genres', missing_genres FROM m
    UNION ALL SELECT 'missing_pct_genres', CASE WHEN catalog_items = 0 THEN 0 ELSE 100.0 * missing_genres / catalog_items END FROM m
    UNION ALL SELECT 'missing_director', missing_director FROM m
    UNION ALL SELECT 'missing_pct_director', CASE WHEN catalog_items = 0 THEN 0 ELSE 100.0 * missing_director / catalog_items END FROM m
    UNION ALL SELECT 'missing_cast', missing_cast FROM m
    UNION ALL SELECT 'missing_pct_cast', CASE WHEN catalog_items = 0 THEN 0 ELSE 100.0 * missing_cast / catalog_items END FROM m
    UNION ALL SELECT 'missing_keywords', missing_keywords FROM m
    UNION ALL SELECT 'missing_pct_keywords', CASE WHEN catalog_items = 0 THEN 0 ELSE 100.0 * missing_keywords / catalog_items END FROM m
    UNION ALL SELECT 'missing_description', missing_description FROM m
    UNION ALL SELECT 'missing_pct_description', CASE WHEN catalog_items = 0 THEN 0 ELSE 100.0 * missing_description / catalog_items END FROM m
    UNION ALL SELECT 'log_items', (SELECT count(*) FROM l)
    UNION ALL SELECT 'both_items', (SELECT count(*) FROM l WHERE itemid IN (SELECT itemid FROM c))
    UNION ALL SELECT 'log_only_items', (SELECT count(*) FROM l WHERE itemid NOT IN (SELECT itemid FROM c))
    UNION ALL SELECT 'catalog_only_items', (SELECT count(*) FROM c WHERE itemid NOT IN (SELECT itemid FROM l))
)
""")
