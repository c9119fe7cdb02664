"""Filter web captures by lists that change over time.

A list entry names a domain and the day it was added or removed. Entries become
validity intervals, and every capture is held against the intervals that were
open when it was fetched, for its host and all domains above it. The join runs
over distinct hosts; a host with many captures costs one lookup for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.text import fresh_name

HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL; null if there is none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))
    return F.when(host != "", host)


def entry_intervals(entries: DataFrame) -> DataFrame:
    """Validity intervals of dated entries: domain, list, valid_from, valid_to (null while open).

    ``entries`` has domain, list, listed (true: added, false: removed) and
    changed_at. If one moment has both, the entry is removed. Entries without a
    domain or time are ignored, and so is a repeated addition or removal.
    """
    clean = entries.select(F.lower(F.trim("domain")).alias("domain"), "list", "listed", "changed_at") \
        .filter("domain <> '' and changed_at is not null and listed is not null") \
        .groupBy("domain", "list", "changed_at").agg(F.min("listed").alias("listed"))
    order = Window.partitionBy("domain", "list").orderBy("changed_at")
    changes = clean.withColumn("was", F.coalesce(F.lag("listed").over(order), F.lit(False))).filter("listed <> was")
    return changes.withColumn("valid_to", F.lead("changed_at").over(order)).filter("listed") \
        .select("domain", "list", F.col("changed_at").alias("valid_from"), "valid_to")


def match_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """``captures`` with ``listed_by``: the entries (domain, list) that were active at fetch time.

    The array is empty for captures that pass, and for those without a host or
    a fetch time. Rows and other columns stay as they are.
    """
    host, intervals, name = (fresh_name(captures, n) for n in ("url_host", "intervals", "listed_by"))
    rows = captures.withColumn(host, url_host(F.col(f"`{url}`")))
    hosts = rows.select(F.col(host).alias("host")).filter("host is not null").distinct()
    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size("parts")), lambda i: F.array_join(
        F.slice("parts", i, F.size("parts")), "."))
    known = hosts.withColumn("parts", parts).select("host", F.explode(above).alias("domain")) \
        .join(entry_intervals(entries), "domain") \
        .groupBy("host").agg(F.sort_array(F.collect_set(F.struct("domain", "list", "valid_from", "valid_to")))
                             .alias(intervals)).withColumnRenamed("host", host + "_known")
    at = F.col(f"`{fetched}`")
    active = F.filter(intervals, lambda i: (i["valid_from"] <= at) & (i["valid_to"].isNull() | (at < i["valid_to"])))
    return rows.join(known, F.col(host) == F.col(host + "_known"), "left").select(
        *[f"`{c}`" for c in captures.columns],
        F.coalesce(F.transform(active, lambda i: F.struct(i["domain"].alias("domain"), i["list"].alias("list"))),
                   F.array().cast("array<struct<domain:string,list:string>>")).alias(name))


def keep_unlisted(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """The captures that no entry forbade when they were fetched."""
    matched = match_captures(captures, entries, url, fetched)
    return matched.filter(F.size(f"`{matched.columns[-1]}`") == 0).select(*[f"`{c}`" for c in captures.columns])
