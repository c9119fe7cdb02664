"""Weekly retention: who comes back in the weeks after their first one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weekly_retention(rated: DataFrame) -> DataFrame:
    """For each week in which users became active, how many are active again in each later week.

    ``rated`` has the rated signals. Weeks run from Monday in UTC. Each user is
    reduced to the set of their active weeks, counted from the first one, so
    only counts per cohort and week are left to join. Weeks without returning
    users are listed up to the last week in which anyone is active.
    """
    week = F.datediff(F.date_trunc("week", "createdAt"), F.lit("1970-01-05").cast("date")) / 7
    users = rated.select("userId", week.cast("int").alias("week")).groupBy("userId").agg(F.collect_set("week").alias("weeks")) \
        .select(F.array_min("weeks").alias("first"), "weeks", F.array_max("weeks").alias("last"))
    active = users.select("first", F.explode("weeks").alias("at")).groupBy("first", (F.col("at") - F.col("first")).alias("week")) \
        .agg(F.count("*").alias("active_users"))
    last = users.agg(F.max("last").alias("last_week"))
    # One row for each cohort and week.
    grid = active.filter("week = 0").select("first", F.col("active_users").alias("cohort_users")).join(F.broadcast(last), F.lit(True)) \
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.col("last_week") - F.col("first"))))
    return grid.join(active, ["first", "week"], "left").select(
        F.date_add(F.lit("1970-01-05").cast("date"), F.col("first") * 7).alias("cohort_week"), "week", "cohort_users",
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        (F.coalesce("active_users", F.lit(0)) / F.col("cohort_users")).alias("retention"))


WEEKLY_RETENTION_SQL = """
WITH a AS (
    SELECT DISTINCT userId, date_trunc('week', createdAt)::DATE AS week FROM audit_logs
    WHERE resourceType IN ('MOVIE', 'SERIES') AND resourceId IS NOT NULL AND signalWeight IN (1, 2)
), f AS (SELECT userId, min(week) AS cohort_week FROM a GROUP BY userId),
c AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY cohort_week),
g AS (
    SELECT cohort_week, cohort_users, unnest(range(0, (SELECT max(week) FROM a) - cohort_week + 1, 7)) // 7 AS week FROM c
)
SELECT g.cohort_week, g.week::INTEGER AS week, g.cohort_users, count(a.userId) AS active_users,
       count(a.userId) / g.cohort_users AS retention
FROM g JOIN f ON f.cohort_week = g.cohort_week
LEFT JOIN a ON a.userId = f.userId AND a.week = g.cohort_week + g.week::INTEGER * 7
GROUP BY g.cohort_week, g.week, g.cohort_users
"""
