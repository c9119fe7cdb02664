"""Versioned tables: every write is a new folder, published by a commit record.

Writes go to ``<table>/v/<version>``; a one-line JSON commit is appended to
``<table>/_commits`` only after the data write succeeded. Readers take the
newest committed version, so a half-written version (a lost executor, a killed
driver) is never read, and a rerun publishes a fresh version instead of
overwriting or appending duplicates. Nothing is deleted.

Versions carry an ordering key: a UTC time stamp for batch jobs, or a
zero-padded batch number for streams, so a replayed batch finds the snapshot
that preceded it and recomputes the same result.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

COMMIT_SCHEMA = StructType([
    StructField("version", StringType()),
    StructField("path", StringType()),
    StructField("committed_at", TimestampNTZType()),
])


def time_version() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def batch_version(batch_id: int) -> str:
    return f"b{batch_id:012d}"


class VersionedTable:
    """A table stored as immutable versions plus a commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.path}/_commits"

    def _exists(self, path: str) -> bool:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return bool(p.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(p))

    def commits(self) -> DataFrame:
        if not self._exists(self.commits_path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).json(self.commits_path)

    def write(self, df: DataFrame, version: str | None = None, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version and commit it; returns the version key."""
        version = version or time_version()
        data_path = f"{self.path}/v/{version}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(data_path)
        commit = self.spark.createDataFrame(
            [(version, data_path, datetime.now(timezone.utc).replace(tzinfo=None))], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").json(self.commits_path)
        return version

    def latest_path(self, before: str | None = None) -> str | None:
        """Path of the newest committed version (strictly before ``before`` if given)."""
        commits = self.commits()
        if before is not None:
            commits = commits.filter(F.col("version") < before)
        row = commits.orderBy(F.col("version").desc(), F.col("committed_at").desc()).select("path").first()
        return row["path"] if row else None

    def path_of(self, version: str) -> str | None:
        row = self.commits().filter(F.col("version") == version) \
            .orderBy(F.col("committed_at").desc()).select("path").first()
        return row["path"] if row else None

    def read(self, schema: StructType | None = None, before: str | None = None) -> DataFrame | None:
        path = self.latest_path(before)
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def read_or_empty(self, schema: StructType, before: str | None = None) -> DataFrame:
        df = self.read(schema, before)
        return df if df is not None else self.spark.createDataFrame([], schema)

    def _latest_per_version(self, before: str | None = None) -> DataFrame:
        commits = self.commits()
        if before is not None:
            commits = commits.filter(F.col("version") < before)
        newest = commits.groupBy("version").agg(F.max_by("path", "committed_at").alias("path"))
        return newest

    def read_version(self, version: str, schema: StructType | None = None) -> DataFrame:
        path = self.path_of(version)
        if path is None:
            raise ValueError(f"no committed version {version} in {self.path}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def read_all(self, schema: StructType, before: str | None = None, after: str | None = None) -> DataFrame:
        """Union of every committed version (one commit per version key): an append-only log.

        ``before`` and ``after`` bound the version keys (both exclusive).
        """
        versions = self._latest_per_version(before)
        if after is not None:
            versions = versions.filter(F.col("version") > after)
        paths = [r["path"] for r in versions.collect()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def latest_commit(self, before: str | None = None) -> tuple[str | None, str | None]:
        """(version, path) of the newest committed version, optionally before a key."""
        commits = self.commits()
        if before is not None:
            commits = commits.filter(F.col("version") < before)
        row = commits.orderBy(F.col("version").desc(), F.col("committed_at").desc()).first()
        return (row["version"], row["path"]) if row else (None, None)
