"""Benchmark decontamination: find and remove test passages in training texts.

A benchmark item is known by its windows of ten consecutive words. Hashing
every window of a large corpus is not needed: any ten words hold one whole
block of six that starts at a multiple of five, so only those blocks are looked
up in the broadcast set of the items' six-word sequences. A hit brings along
the few words around it, whose windows are then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.text import ascii_lower, fresh_name, read_table

WINDOW = 10
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Rows of a benchmark's window table (about 100 bytes each) that may be
# broadcast; a larger one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def split_words(text: Column) -> Column:
    return F.coalesce(F.array_remove(F.split(text, GAPS), ""), F.array().cast("array<string>"))


def word_windows(words: Column, first: Column, last: Column, width: Column) -> Column:
    """The windows that start at words ``first`` to ``last``, as (start, end, window)."""
    starts = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(
        i.alias("start"), (i + width - 1).alias("end"), F.array_join(F.slice(words, i, width), " ").alias("window")))


def word_blocks(words: Column, starts: Column, width: int, size: int) -> Column:
    """Hashes of the ``size`` words at each start, as (at, width, block)."""
    return F.transform(starts, lambda i: F.struct(
        i.alias("at"), F.lit(width).alias("width"), F.xxhash64(F.slice(words, i, size)).alias("block")))


def item_windows(items: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Distinct windows of the benchmark: window, width, and the ids of its items as text."""
    words = items.select(F.col(f"`{key}`").cast("string").alias("item"),
                         split_words(ascii_lower(F.col(f"`{text}`"))).alias("words")).filter(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(width))
    return words.select("item", size.alias("width"), F.explode(
        word_windows(F.col("words"), F.lit(1), F.size("words") - size + 1, size)).alias("w")) \
        .groupBy("w.window", "width").agg(F.collect_set("item").alias("items"))


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text", width: int = WINDOW) -> DataFrame:
    """What each document shares with the benchmark.

    Returns ``key``, text_hash, n_words, spans (first and last word of each
    window found), item_ids (text) and copies (equal rows, given once). An item
    of fewer than ``width`` words is one window; one without words has none, as
    have null texts. Items without an id mark words but are not listed.
    """
    windows = item_windows(items, item_key, item_text, width)
    n_windows, widths = windows.agg(F.count("*"), F.collect_set("width")).first()

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if n_windows * width <= BROADCAST_ROWS else df

    words, n = F.col("words"), F.size("words")
    marker = "array(named_struct('at', 0, 'width', 0, 'block', 0L))"
    blocks, item_blocks = [F.expr(marker)], []
    for w in sorted(widths):
        step = (w + 1) // 2
        size = w - step + 1
        places = F.when(n >= size, F.sequence(F.lit(1), n - size + 1, F.lit(step))) \
            .otherwise(F.array().cast("array<int>"))
        blocks.append(word_blocks(words, places, w, size))
        item_blocks.append(F.when(F.col("width") == w, word_blocks(
            F.split("window", " "), F.sequence(F.lit(1), F.lit(w - size + 1)), w, size)))
    known = windows.select("width", F.explode(F.coalesce(*item_blocks)).alias("b")).select("width", "b.block") \
        .distinct() \
        .withColumn("known", F.lit(True)) if widths else \
        docs.sparkSession.createDataFrame([], "width int, block long, known boolean")

    scanned = docs.select(
        F.col(f"`{key}`").alias("key"), F.xxhash64(F.col(f"`{text}`")).alias("text_hash"),
        split_words(ascii_lower(F.col(f"`{text}`"))).alias("words"))
    found = scanned.select("*", F.explode(F.concat(*blocks)).alias("b")) \
        .select("key", "text_hash", "words", "b.*") \
        .join(small(known), ["width", "block"], "left").filter("known or at = 0")
    # The windows around a block start less than half a window before it.
    first = F.greatest(F.lit(1), F.col("at") - F.floor((F.col("width") + 1) / 2).cast("int") + 1)
    around = word_windows(words, first, F.least(F.col("at"), n - F.col("width") + 1), F.col("width"))
    none = F.expr("array(cast(null as struct<start:int,end:int,window:string>))")
    checked = found.select("key", "text_hash", "width", F.when(F.col("at") == 0, n).alias("n_words"),
                           F.explode(F.when(F.col("at") == 0, none).otherwise(around)).alias("w")) \
        .select("key", "text_hash", "width", "n_words", "w.*") \
        .join(small(windows), ["window", "width"], "left").filter("items is not null or n_words is not null")
    return checked.groupBy("key", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_set(F.when(F.col("items").isNotNull(), F.struct("start", "end"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("item_ids"),
        F.count("n_words").cast("int").alias("copies")).withColumnRenamed("key", key)


def words_in(spans: Column) -> Column:
    """Number of words that lie in any of the spans."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reach"))
    return F.aggregate(F.array_sort(spans), start, lambda acc, s: F.struct(
        (acc["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"] - 1, acc["reach"]))).alias("total"),
        F.greatest(acc["reach"], s["end"]).alias("reach")), lambda acc: acc["total"])


def _with_spans(docs: DataFrame, items: DataFrame, key: str, text: str, how: str, **options) -> tuple[DataFrame, str]:
    found = find_passages(docs, items, key, text, **options).filter(F.size("spans") > 0)
    names = [fresh_name(docs, n) for n in ("hit_key", "hit_hash", "hit_spans")]
    found = found.select(key, "text_hash", "spans").toDF(*names)
    return docs.join(found, docs[f"`{key}`"].eqNullSafe(found[names[0]])
                     & (F.xxhash64(docs[f"`{text}`"]) == found[names[1]]), how), names[2]


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                      **options) -> DataFrame:
    """``docs`` without the rows that hold any passage of the benchmark."""
    return _with_spans(docs, items, key, text, "left_anti", **options)[0]


def cut_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                 **options) -> DataFrame:
    """``docs`` with the benchmark's passages cut out of their texts.

    A word goes with the characters up to the next word; the rest stays as it is.
    """
    joined, spans = _with_spans(docs, items, key, text, "left", **options)
    raw = F.col(f"`{text}`")
    # As columns, the parts are split once and not for every word.
    parts = [fresh_name(docs, "words"), fresh_name(docs, "gaps")]
    joined = joined.withColumn(parts[0], F.array_remove(F.split(raw, GAPS), "")) \
        .withColumn(parts[1], F.split(raw, WORDS))
    words, gaps = map(F.col, parts)
    kept = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: ~F.exists(
        F.col(spans), lambda s: (s["start"] <= i) & (i <= s["end"])))
    rest = F.concat(F.get(gaps, F.lit(0)), F.array_join(
        F.transform(kept, lambda i: F.concat(F.get(words, i - 1), F.get(gaps, i))), ""))
    return joined.select(*[F.when(F.col(spans).isNull(), raw).otherwise(rest).alias(c) if c == text
                           else F.col(f"`{c}`") for c in docs.columns])


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words, benchmark words and benchmark items of every document."""
    found = find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    rows = found.select("*", words_in(F.col("spans")).alias("n_hit"), F.explode(F.sequence(F.lit(1), "copies")))
    return rows.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
