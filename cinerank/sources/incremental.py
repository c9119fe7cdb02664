"""Incremental maintenance of the interactions and flat-catalog tables.

Interactions: the strongest-signal rule is a maximum per (user, title), which
is associative, commutative and idempotent. A stored snapshot merged with the
ratings of newly arrived events therefore equals a full rebuild, for any split
point, and merging the same batch twice changes nothing.

Catalog: a run recomputes the flat rows, compares them with the stored table
and replaces only items whose content was touched after ``since`` or whose
row differs (which covers junction edits), adds new items and drops items
that no longer exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.catalog import CATALOG_COLUMNS, flatten_catalog_with_content
from ..operators.interactions import INTERACTION_COLUMNS, prepare_interactions, strongest_per_pair
from .schemas import FLAT_CATALOG, INTERACTIONS
from .table_store import VersionedTable
from .tables import CatalogTables


def merge_interactions(snapshot: DataFrame, new_events: DataFrame, include_negative: bool = False) -> DataFrame:
    """Snapshot plus the ratings of ``new_events``, strongest row per pair."""
    fresh = prepare_interactions(new_events, include_negative)
    return strongest_per_pair(snapshot.select(*INTERACTION_COLUMNS).unionByName(fresh))


def median_time(df: DataFrame, col: str):
    """The (approximate) median of a timestamp column, as a Python datetime."""
    row = df.select(F.percentile_approx(F.unix_micros(F.col(col).cast("timestamp")), 0.5, 10000).alias("m")).first()
    if row is None or row["m"] is None:
        return None
    return df.sparkSession.createDataFrame([(int(row["m"]),)], "m long") \
        .select(F.timestamp_micros("m").cast("timestamp_ntz").alias("t")).first()["t"]


def upsert_interactions(spark: SparkSession, audit_logs: DataFrame, table_path: str, cutoff=None) -> DataFrame:
    """Build the snapshot from events before ``cutoff`` and merge the rest into it.

    ``cutoff`` defaults to the median arrival time (``updatedAt``). Both the
    snapshot and the merged result are stored as versions of the same table.
    """
    if cutoff is None:
        cutoff = median_time(audit_logs, "updatedAt")
    table = VersionedTable(spark, table_path)
    if cutoff is None:
        early, late = audit_logs, audit_logs.limit(0)
    else:
        early = audit_logs.filter(F.col("updatedAt") < F.lit(cutoff))
        late = audit_logs.filter(F.col("updatedAt") >= F.lit(cutoff))
    table.write(prepare_interactions(early))
    stored = table.read(INTERACTIONS)
    table.write(merge_interactions(stored, late))
    return table.read(INTERACTIONS)


def _changed_contents(tables: CatalogTables, since) -> DataFrame:
    touched = tables.contents.filter(F.col("updatedAt") >= F.lit(since)).select(F.col("id").alias("content_id"))
    for side in (tables.movies, tables.tvseries):
        touched = touched.unionByName(
            side.filter((F.col("updatedAt") >= F.lit(since)) & F.col("content_id").isNotNull()).select("content_id"))
    return touched.distinct()


def _before(tables: CatalogTables, since) -> CatalogTables:
    return tables.replace(
        contents=tables.contents.filter(F.col("updatedAt") < F.lit(since)),
        movies=tables.movies.filter(F.col("updatedAt") < F.lit(since)),
        tvseries=tables.tvseries.filter(F.col("updatedAt") < F.lit(since)),
    )


def upsert_catalog(spark: SparkSession, tables: CatalogTables, table_path: str, since=None) -> DataFrame:
    """Store the catalog as of ``since``, then replace the items changed since then."""
    if since is None:
        since = median_time(tables.contents, "updatedAt")
    table = VersionedTable(spark, table_path)
    first = flatten_catalog_with_content(_before(tables, since) if since is not None else tables)
    table.write(first.select(*CATALOG_COLUMNS))
    stored = table.read(FLAT_CATALOG)
    result = refresh_catalog(stored, tables, since)
    table.write(result)
    return table.read(FLAT_CATALOG)


def refresh_catalog(stored: DataFrame, tables: CatalogTables, since) -> DataFrame:
    """Replace stored rows of touched or differing items; add new items; drop vanished ones."""
    fresh = flatten_catalog_with_content(tables)
    touched = _changed_contents(tables, since) if since is not None else fresh.select("content_id")
    old = stored.select(*[F.col(c).alias(f"_old_{c}") for c in CATALOG_COLUMNS])
    compared = fresh.join(old, F.col("itemid") == F.col("_old_itemid"), "left")
    same = F.lit(True)
    for c in CATALOG_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    changed = compared.join(touched.withColumn("_touched", F.lit(True)), "content_id", "left") \
        .filter(F.col("_touched").isNotNull() | ~same) \
        .select(*CATALOG_COLUMNS)
    keep = stored.join(changed.select("itemid"), "itemid", "left_anti") \
        .join(fresh.select("itemid"), "itemid", "left_semi")
    return keep.select(*CATALOG_COLUMNS).unionByName(changed)
