"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.session import shared_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


# With this setting Spark removes the shuffle files of an action once it has ended.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, in the folder all executors share.

    Nothing reads the shuffles behind it again, so their files don't stay.
    """
    spark = df.sparkSession
    shared_root(spark)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        return df.checkpoint()
    finally:
        spark.conf.set(CLEAN_UP, before)


def written(df: DataFrame) -> DataFrame:
    """Like ``stored``, but as Parquet: a checkpoint would compute the last stage twice."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/steps/{uuid.uuid4().hex}"
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that no column of ``df`` has, whatever its case."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    ``lower`` does that for pure ASCII text and is much faster than
    ``translate``, so only texts with other characters take the slow way.
    """
    return F.when(F.length(col) == F.octet_length(col), F.lower(col)) \
        .otherwise(F.translate(col, UPPER, UPPER.lower()))


def small_or_shuffled(df: DataFrame, most_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most_rows`` rows, else as it is."""
    return F.broadcast(df) if df.count() <= most_rows else df
