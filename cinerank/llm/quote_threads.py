"""Turn messages that quote one another into ordered conversations.

Mail and forum replies carry the text they answer behind ``>`` marks, often cut
or with answers in between. Every quoted paragraph, in normal form, is looked up
among the messages that have it one level further out; the message that agrees
best is the parent. Following parents to the first message gives the
conversation and each message's place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.text import stored

MARKS = r"^((?:[ \t]?>)*)"


def normal_hash(text: Column) -> Column:
    """Hash of a passage without regard to case, punctuation and white space; null if nothing is left."""
    plain = F.regexp_replace(F.lower(text), r"[\s\p{Punct}]+", "")
    return F.when(plain != "", F.xxhash64(plain))


def quote_levels(messages: DataFrame, text: str = "text") -> DataFrame:
    """``messages`` with the columns own (text without quotes), held and quoted.

    Both are lists of (level, hash). ``quoted`` has every quoted paragraph, and
    ``held`` what others may quote: of every level the whole text and each
    passage, paragraph and line. A passage is a run of lines with equally many
    marks. An introduction such as "On Monday, Ann wrote:" stays in the own text.
    """
    lines = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), "[^>]", "")).alias("level"),
        F.regexp_replace(line, MARKS + " ?", "").alias("body")))

    def passages(level: Column) -> Column:
        # Lines of other levels become breaks between passages.
        runs = F.array_join(F.transform("lines", lambda x: F.when(x["level"] == level, x["body"])
                                        .otherwise(F.lit("\x1e"))), "\n")
        return F.filter(F.transform(F.split(runs, "\x1e"), lambda p: F.trim(p, F.lit("\n "))), lambda p: p != "")

    def paragraphs(found: Column) -> Column:
        return F.flatten(F.transform(found, lambda p: F.split(p, "\n\\s*\n")))

    def hashes(pieces: Callable[[Column], Column]) -> Column:
        each = F.flatten(F.transform("runs", lambda run: F.transform(
            F.array_distinct(pieces(run["passages"])), lambda p: F.struct(run["level"].alias("level"), normal_hash(p).alias("hash")))))
        return F.array_distinct(F.filter(each, lambda x: x["hash"].isNotNull()))

    def all_pieces(found: Column) -> Column:
        whole = F.array_join(found, "\n")
        return F.concat(F.array(whole), found, paragraphs(found), F.split(whole, "\n"))

    levels = F.array_distinct(F.transform("lines", lambda line: line["level"]))
    return messages.withColumn("lines", lines) \
        .withColumn("runs", F.transform(levels, lambda n: F.struct(n.alias("level"), passages(n).alias("passages")))) \
        .withColumn("own", F.array_join(passages(F.lit(0)), "\n")) \
        .withColumn("held", hashes(all_pieces)) \
        .withColumn("quoted", F.filter(hashes(paragraphs), lambda x: x["level"] > 0)).drop("lines", "runs")


def reply_parents(messages: DataFrame) -> DataFrame:
    """The message each message answers: thread, id, sent, role, own, parent (its sent and id).

    ``messages`` has thread, id, sent, role and text. A parent is the older
    message of the thread whose own text has most of the paragraphs quoted once.
    Among equals, the one that itself quotes most of the deeper paragraphs counts,
    then the latest. Without such a message the parent is null. Equal rows (same
    thread, id and time) count once.
    """
    split = stored(quote_levels(messages.select("thread", "id", "sent", "role", "text")
                                .dropDuplicates(["thread", "sent", "id"])).drop("text"))
    place = F.struct("sent", "id")
    held = split.select(F.col("thread").alias("held_thread"), place.alias("parent"), F.inline("held").alias("held_level", "held_hash"))
    asked = split.select("thread", place.alias("place"), F.inline("quoted").alias("level", "hash"))
    same = F.col("thread").eqNullSafe(F.col("held_thread")) & (F.col("hash") == F.col("held_hash")) \
        & (F.col("level") == F.col("held_level") + 1) & (F.col("parent") < F.col("place"))
    best = asked.join(held, same).groupBy("thread", "place", "parent") \
        .agg(F.count_if(F.col("level") == 1).alias("near"), F.count("*").alias("all")) \
        .groupBy(F.col("thread").alias("reply_thread"), "place").agg(F.max(F.struct("near", "all", "parent")).alias("best"))
    return split.join(best, split["thread"].eqNullSafe(F.col("reply_thread")) & (place == F.col("place")), "left") \
        .select("thread", "id", "sent", "role", "own", F.col("best.parent").alias("parent"))


def conversations(messages: DataFrame) -> DataFrame:
    """Messages without quotes in reply order: thread, conversation_id, position, id, role, text.

    A conversation is named by its first message; position counts the replies
    from there, and several answers to one message share a position. A message
    that quotes nothing known starts a conversation. Empty and null texts stay
    as empty messages. Equal rows (same thread, id and time) count once.
    """
    linked = stored(reply_parents(messages))
    node = F.struct("sent", "id")
    # Each round doubles the way that a message has come towards its first one.
    # Messages that have arrived take no part in later rounds, but others follow them.
    going = stored(linked.filter("parent is not null").select(
        "thread", node.alias("node"), F.col("parent").alias("top"), F.lit(1).alias("steps"), F.lit(False).alias("there")))
    arrived = going.limit(0)
    while not going.isEmpty():
        up = arrived.union(going).toDF("up_thread", "up_node", "up_top", "up_steps", "up_there")
        moved = stored(going.join(up, F.col("thread").eqNullSafe(F.col("up_thread")) & (F.col("top") == F.col("up_node")),
                                  "left").select(
            "thread", "node", F.coalesce("up_top", "top").alias("top"),
            (F.col("steps") + F.coalesce("up_steps", F.lit(0))).alias("steps"),
            F.coalesce("up_there", F.lit(True)).alias("there")))
        arrived, going = arrived.union(moved.filter("there")), moved.filter("not there")
    paths = arrived.drop("there")
    paths = paths.withColumnRenamed("thread", "path_thread")
    return linked.join(paths, linked["thread"].eqNullSafe(paths["path_thread"]) & (node == F.col("node")), "left") \
        .select("thread", F.coalesce("top.id", "id").alias("conversation_id"),
                F.coalesce("steps", F.lit(0)).alias("position"), "id", "role", F.col("own").alias("text"))
