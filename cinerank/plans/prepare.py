"""The shared load step: log and catalog in, cleaned fact and catalog tables out.

Everything here is lazy. Jobs that read the same prepared tables several times
persist them themselves and release them when done.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators.catalog import flatten_catalog, merge_catalog
from ..operators.interactions import prepare_interactions, restrict_to_catalog
from ..sources.tables import CatalogTables, read_audit_logs, read_catalog_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Prepared:
    """Interactions and catalog before and after the mutual restriction."""

    interactions: DataFrame          # strongest positive signal per (user, title)
    catalog: DataFrame               # flat catalog, unrestricted
    merged_interactions: DataFrame   # interactions on catalog items
    merged_catalog: DataFrame        # catalog items with interactions, text filled

    def persist(self) -> "Prepared":
        for df in (self.merged_interactions, self.merged_catalog):
            df.persist()
        return self

    def unpersist(self) -> None:
        for df in (self.merged_interactions, self.merged_catalog):
            df.unpersist()


def prepare_frames(audit_logs: DataFrame, tables: CatalogTables) -> Prepared:
    interactions = prepare_interactions(audit_logs, include_negative=False)
    catalog = flatten_catalog(tables)
    return Prepared(
        interactions=interactions,
        catalog=catalog,
        merged_interactions=restrict_to_catalog(interactions, catalog),
        merged_catalog=merge_catalog(catalog, interactions),
    )


def load_prepared(spark: SparkSession, base_dir: str) -> Prepared:
    """Read the log and the eleven catalog tables and prepare them."""
    return prepare_frames(read_audit_logs(spark, base_dir), read_catalog_tables(spark, base_dir))
