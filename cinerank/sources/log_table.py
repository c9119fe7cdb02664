"""The stored, de-duplicated, date-partitioned audit log.

Replayed events are exact copies of an earlier row (same id, all columns
equal), so de-duplication keys on the id alone and keeps every column as
stored. The table is partitioned by ``event_date`` (calendar date of
``createdAt``) so time-bounded jobs prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import AUDIT_LOGS
from .table_store import VersionedTable

LOG_COLUMNS = tuple(f.name for f in AUDIT_LOGS.fields) + ("event_date",)


def deduplicate_events(audit_logs: DataFrame) -> DataFrame:
    """One row per event id with its stored values, plus ``event_date``.

    Copies share every column, so which copy survives cannot change the
    result; ``dropDuplicates`` combines copies map-side before the shuffle.
    """
    return audit_logs.dropDuplicates(["id"]).withColumn("event_date", F.to_date("createdAt"))


def ingest_audit_logs(spark: SparkSession, audit_logs: DataFrame, table_path: str) -> DataFrame:
    """Store the de-duplicated log as a new version partitioned by ``event_date``.

    Rows are gathered by date before the write, so a date has few files; a
    date with very many rows is split over several tasks. An empty log gives
    an empty table.
    """
    table = VersionedTable(spark, table_path)
    events = deduplicate_events(audit_logs)
    table.write(events.hint("rebalance", "event_date"), partition_by=["event_date"])
    return table.read(events.schema).select(*LOG_COLUMNS)
