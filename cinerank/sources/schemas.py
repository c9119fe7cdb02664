"""Declared schemas of the raw tables.

Every reader applies these instead of inferring types, so a stray file with a
different physical type fails loudly instead of silently changing results.
Timestamps are ``timestamp_ntz`` holding UTC wall time; ids are text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _audit_columns() -> list[StructField]:
    return [
        StructField("createdAt", TimestampNTZType(), False),
        StructField("updatedAt", TimestampNTZType(), False),
        StructField("deletedAt", TimestampNTZType(), True),
    ]


AUDIT_LOGS = StructType([
    StructField("id", StringType(), False),
    StructField("userId", StringType(), False),
    StructField("sessionId", StringType(), False),
    StructField("action", StringType(), False),
    StructField("resourceType", StringType(), True),
    StructField("resourceId", StringType(), True),
    StructField("signalWeight", ShortType(), False),
    StructField("metadata", StringType(), True),
    *_audit_columns(),
])

CONTENTS = StructType([
    StructField("id", StringType(), False),
    StructField("type", StringType(), False),
    StructField("title", StringType(), False),
    StructField("description", StringType(), False),
    StructField("releaseDate", DateType(), False),
    StructField("thumbnail", StringType(), False),
    StructField("banner", StringType(), False),
    StructField("trailer", StringType(), False),
    StructField("avgRating", DecimalType(3, 1), True),
    StructField("maturityRating", StringType(), True),
    StructField("imdbRating", DecimalType(3, 1), True),
    StructField("viewCount", IntegerType(), True),
    *_audit_columns(),
])

MOVIES = StructType([
    StructField("id", StringType(), False),
    StructField("duration", IntegerType(), False),
    StructField("content_id", StringType(), True),
    *_audit_columns(),
])

TVSERIES = StructType([
    StructField("id", StringType(), False),
    StructField("content_id", StringType(), True),
    *_audit_columns(),
])

CATEGORY = StructType([
    StructField("id", StringType(), False),
    StructField("categoryName", StringType(), False),
    *_audit_columns(),
])

TAG = StructType([
    StructField("id", StringType(), False),
    StructField("tagName", StringType(), False),
    *_audit_columns(),
])


def _person() -> StructType:
    return StructType([
        StructField("id", StringType(), False),
        StructField("name", StringType(), False),
        StructField("dateOfBirth", DateType(), True),
        StructField("gender", StringType(), True),
        StructField("bio", StringType(), True),
        StructField("profilePicture", StringType(), True),
        StructField("nationality", StringType(), True),
        *_audit_columns(),
    ])


ACTOR = _person()
DIRECTOR = _person()


def _junction(second: str) -> StructType:
    return StructType([
        StructField("content_id", StringType(), False),
        StructField(second, StringType(), False),
    ])


CONTENT_CATEGORY = _junction("category_id")
CONTENT_TAG = _junction("tag_id")
CONTENT_ACTOR = _junction("actor_id")
CONTENT_DIRECTOR = _junction("director_id")

TABLE_SCHEMAS: dict[str, StructType] = {
    "audit_logs": AUDIT_LOGS,
    "contents": CONTENTS,
    "movies": MOVIES,
    "tvseries": TVSERIES,
    "category": CATEGORY,
    "tag": TAG,
    "actor": ACTOR,
    "director": DIRECTOR,
    "content_category": CONTENT_CATEGORY,
    "content_tag": CONTENT_TAG,
    "content_actor": CONTENT_ACTOR,
    "content_director": CONTENT_DIRECTOR,
}

CATALOG_TABLES = tuple(name for name in TABLE_SCHEMAS if name != "audit_logs")

# The interactions fact table every downstream job reads.
INTERACTIONS = StructType([
    StructField("userId", StringType(), True),
    StructField("itemid", StringType(), True),
    StructField("rating", IntegerType(), True),
    StructField("action", StringType(), True),
    StructField("resourceType", StringType(), True),
    StructField("createdAt", TimestampNTZType(), True),
])

# The flat catalog: one row per movie or series item.
FLAT_CATALOG = StructType([
    StructField("itemid", StringType(), True),
    StructField("title", StringType(), True),
    StructField("genres", StringType(), True),
    StructField("director", StringType(), True),
    StructField("cast", StringType(), True),
    StructField("keywords", StringType(), True),
    StructField("description", StringType(), True),
    StructField("type", StringType(), True),
])
