"""Readers for the raw tables with their declared schemas.

Each table is stored as Parquet at ``<base>/<name>.parquet`` (a file or a
folder of files). Reading with a declared schema lets Catalyst prune columns
and push filters into the scan without a schema-inference pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .schemas import CATALOG_TABLES, TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_audit_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "audit_logs")


@dataclass(frozen=True)
class CatalogTables:
    """The eleven normalised catalog tables the flat catalog is built from."""

    contents: DataFrame
    movies: DataFrame
    tvseries: DataFrame
    category: DataFrame
    tag: DataFrame
    actor: DataFrame
    director: DataFrame
    content_category: DataFrame
    content_tag: DataFrame
    content_actor: DataFrame
    content_director: DataFrame

    def replace(self, **tables: DataFrame) -> "CatalogTables":
        values = {name: getattr(self, name) for name in CATALOG_TABLES}
        values.update(tables)
        return CatalogTables(**values)


def read_catalog_tables(spark: SparkSession, base_dir: str) -> CatalogTables:
    return CatalogTables(**{name: read_table(spark, base_dir, name) for name in CATALOG_TABLES})


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None) -> DataFrame:
    """Read one raw table from a relational database and apply its declared schema.

    With ``partition_column`` (for the log, ``createdAt``) and bounds, Spark issues
    ``num_partitions`` range queries in parallel instead of one full scan; filters
    and the column list are pushed into each query.
    """
    options = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in options.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism)))
    df = reader.load()
    schema = TABLE_SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
