"""Structured Streaming jobs that keep derived tables current as events arrive.

Every job reads the audit log as a file stream with its declared schema, in
arrival (file) order, and handles each micro-batch in ``foreachBatch``:

* State lives in versioned tables keyed by the batch id. Batch ``b`` reads
  only versions committed *before* ``b`` and writes version ``b``. If a batch
  is replayed after a failure it recomputes exactly the same version, so
  restarts from the checkpoint neither lose nor double-count events.
* The interactions table is log-structured: each batch appends a delta of its
  own strongest rows and a compacted base is written every ``COMPACT_EVERY``
  batches, so a micro-batch never rewrites the whole table.
* The strongest signal per (user, title) is an all-time maximum, so there is
  no watermark: a late event is merged like any other and can still win.

The default trigger is every 15 minutes; ``available_now=True`` processes
everything present and stops.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from ..operators.catalog import flatten_catalog
from ..operators.features import item_trend
from ..operators.interactions import INTERACTION_COLUMNS, prepare_interactions, rated_signals, strongest_per_pair
from ..sources.schemas import AUDIT_LOGS, INTERACTIONS
from ..sources.table_store import VersionedTable, batch_version
from ..sources.tables import CatalogTables, table_path

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = "15 minutes"
# Deltas are folded into a new base every this many micro-batches (4 hours at the default trigger).
COMPACT_EVERY = 16

PAIR_SCHEMA = StructType([StructField("userId", StringType()), StructField("itemid", StringType())])
POPULARITY_SCHEMA = StructType([StructField("itemid", StringType()), StructField("users", LongType())])
TREND_SCHEMA = StructType([StructField("itemid", StringType()), StructField("interactions_7d", LongType()),
                           StructField("rank", IntegerType())])


def stream_source(spark: SparkSession, base_dir: str, name: str = "audit_logs") -> str:
    """A file-stream path for a table stored as one file or as a folder of files."""
    path = table_path(base_dir, name)
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    # A glob matching exactly the one file: file streams need a directory or a pattern.
    return path[:-1] + "[" + path[-1] + "]"


def read_audit_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    # By default Spark skips files a week older than the newest one, which would lose late copies.
    reader = spark.readStream.schema(AUDIT_LOGS).option("latestFirst", "false").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, trigger: str = DEFAULT_TRIGGER, name: str | None = None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _catalog_items(tables: CatalogTables | None) -> DataFrame | None:
    if tables is None:
        return None
    return flatten_catalog(tables).select("itemid").distinct().persist()


class InteractionsRefresher:
    """The interactions table kept as a compacted base plus per-batch deltas.

    A batch appends only its own strongest rows (a delta keyed by the batch
    id), so its write is proportional to the batch, not to the table. The
    current table is the strongest row per pair over the newest base and the
    deltas after it; every ``compact_every`` batches that state is written as a
    new base. The maximum is idempotent, so replaying a batch rewrites the same
    delta and the same base.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: CatalogTables | None = None,
                 compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.base = VersionedTable(spark, f"{root}/interactions")
        self.deltas = VersionedTable(spark, f"{root}/interaction_deltas")
        self.items = _catalog_items(catalog)
        self.compact_every = max(1, compact_every)

    def state(self, before: str | None = None) -> DataFrame:
        """Strongest row per pair over the base and the deltas committed before ``before``."""
        base_version, base_path = self.base.latest_commit(before)
        parts = self.deltas.read_all(INTERACTIONS, before=before, after=base_version)
        if base_path is not None:
            parts = self.spark.read.schema(INTERACTIONS).parquet(base_path).unionByName(parts)
        return strongest_per_pair(parts.select(*INTERACTION_COLUMNS))

    def merge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        version = batch_version(batch_id)
        fresh = prepare_interactions(batch)
        if self.items is not None:
            fresh = fresh.join(self.items, "itemid", "left_semi")
        self.deltas.write(fresh, version=version)
        through = batch_version(batch_id + 1)
        if (batch_id + 1) % self.compact_every == 0:
            self.base.write(self.state(before=through), version=version)
        return self.state(before=through)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(batch, batch_id)

    def current(self) -> DataFrame:
        return self.state()


def refresh_interactions_stream(spark: SparkSession, source: str, root: str, available_now: bool = True,
                                max_files_per_trigger: int | None = None, trigger: str = DEFAULT_TRIGGER,
                                compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Keep the interactions table current; returns the latest state."""
    refresher = InteractionsRefresher(spark, root, compact_every=compact_every)
    run_stream(read_audit_stream(spark, source, max_files_per_trigger), refresher, f"{root}/checkpoint",
               available_now, trigger)
    return refresher.current()


class PopularityUpdater:
    """Distinct users with a positive signal per item, updated from new pairs only.

    New (user, item) pairs of a batch are those not in the stored pair log;
    they are appended as that batch's delta and added to the per-item counts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.pairs = VersionedTable(spark, f"{root}/pairs")
        self.popularity = VersionedTable(spark, f"{root}/popularity")
        self.spark = spark

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        seen = self.pairs.read_all(PAIR_SCHEMA, before=version)
        fresh = rated_signals(batch).select("userId", "itemid").distinct()
        new_pairs = fresh.join(seen, ["userId", "itemid"], "left_anti")
        self.pairs.write(new_pairs, version=version)
        delta = self.pairs.read_version(version, PAIR_SCHEMA).groupBy("itemid") \
            .agg(F.count(F.lit(1)).cast("bigint").alias("users"))
        previous = self.popularity.read_or_empty(POPULARITY_SCHEMA, before=version)
        merged = previous.unionByName(delta).groupBy("itemid").agg(F.sum("users").cast("bigint").alias("users"))
        self.popularity.write(merged, version=version)

    def current(self) -> DataFrame:
        return self.popularity.read_or_empty(POPULARITY_SCHEMA)


def popularity_stream(spark: SparkSession, source: str, root: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None, trigger: str = DEFAULT_TRIGGER) -> DataFrame:
    updater = PopularityUpdater(spark, root)
    run_stream(read_audit_stream(spark, source, max_files_per_trigger), updater, f"{root}/checkpoint",
               available_now, trigger)
    return updater.current()


class TrendingUpdater:
    """Catalog interactions snapshot plus the 7-day trending table after each batch."""

    def __init__(self, spark: SparkSession, root: str, catalog: CatalogTables):
        self.refresher = InteractionsRefresher(spark, root, catalog)
        self.trending = VersionedTable(spark, f"{root}/trending")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        snapshot = self.refresher.merge(batch, batch_id)
        self.trending.write(item_trend(snapshot), version=batch_version(batch_id))

    def current(self) -> DataFrame:
        return self.trending.read_or_empty(TREND_SCHEMA)


def trending_items_stream(spark: SparkSession, source: str, root: str, catalog: CatalogTables,
                          available_now: bool = True, max_files_per_trigger: int | None = None,
                          trigger: str = DEFAULT_TRIGGER) -> DataFrame:
    updater = TrendingUpdater(spark, root, catalog)
    run_stream(read_audit_stream(spark, source, max_files_per_trigger), updater, f"{root}/checkpoint",
               available_now, trigger)
    return updater.current()


USER_SUMS_SCHEMA = StructType([
    StructField("userId", StringType()), StructField("n", LongType()),
    StructField("s", DoubleType()),
    StructField("ss", DoubleType()),
])


class UserFeatureUpdater:
    """Per-user rating count, sum and sum of squares, updated by changed pairs only.

    A pair whose strongest rating changed contributes (new - old) to the sums;
    a new pair also adds one to the count. Features follow from the sums.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: CatalogTables):
        self.refresher = InteractionsRefresher(spark, root, catalog)
        self.sums = VersionedTable(spark, f"{root}/user_sums")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        before = self.refresher.state(before=version)
        after = self.refresher.merge(batch, batch_id)
        keys = self.refresher.deltas.read_version(version, INTERACTIONS).select("userId", "itemid").distinct()
        old = before.join(keys, ["userId", "itemid"], "left_semi") \
            .select("userId", "itemid", F.col("rating").cast("double").alias("old"))
        changes = after.join(keys, ["userId", "itemid"], "left_semi") \
            .select("userId", "itemid", F.col("rating").cast("double").alias("new")) \
            .join(old, ["userId", "itemid"], "left") \
            .filter(F.col("old").isNull() | (F.col("old") != F.col("new")))
        delta = changes.groupBy("userId").agg(
            F.count_if(F.col("old").isNull()).cast("bigint").alias("n"),
            F.sum(F.col("new") - F.coalesce("old", F.lit(0.0))).alias("s"),
            F.sum(F.col("new") * F.col("new") - F.coalesce(F.col("old") * F.col("old"), F.lit(0.0))).alias("ss"))
        previous = self.sums.read_or_empty(USER_SUMS_SCHEMA, before=version)
        merged = previous.unionByName(delta).groupBy("userId").agg(
            F.sum("n").cast("bigint").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss"))
        self.sums.write(merged, version=version)

    def current(self) -> DataFrame:
        sums = self.sums.read_or_empty(USER_SUMS_SCHEMA)
        n = F.col("n").cast("double")
        var = (F.col("ss") - F.col("s") * F.col("s") / n) / (n - F.lit(1.0))
        return sums.select(
            "userId",
            F.col("n").cast("bigint").alias("user_interaction_count"),
            (F.col("s") / n).alias("user_avg_rating"),
            F.when(F.col("n") > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).otherwise(F.lit(0.0))
            .alias("user_std_rating"))


def user_features_stream(spark: SparkSession, source: str, root: str, catalog: CatalogTables,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         trigger: str = DEFAULT_TRIGGER) -> DataFrame:
    updater = UserFeatureUpdater(spark, root, catalog)
    run_stream(read_audit_stream(spark, source, max_files_per_trigger), updater, f"{root}/checkpoint",
               available_now, trigger)
    return updater.current()

