"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

A line's tokens are its five-word shingles. Two lines match if their token sets
have a Jaccard similarity of at least 0.8. The join is exact: with the tokens
of every line in one order, common ones last, two such lines must share a token
within a short prefix. Few lines do; only those are compared in full. A line
needs no more than one earlier match. Most find it in the first line that has
most of their prefix; the others take part in a semi join, which stops at the
first match and never lists the pairs of a large group.

A line of one to four words has its whole word sequence as its only token, so it
matches exact repeats alone. These are found by the hash of the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.text import fresh_name, read_table, small_or_shuffled, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BUCKETS = 1 << 18
# A bucket is common if it holds this many times its share of all tokens. That
# leaves at most BUCKETS / COMMON common ones, however large the corpus.
COMMON = 16
# A token holds the upper bits of its first word's hash above those of the whole
# shingle, so the hashes of the words alone tell which tokens come first.
WORD_BITS = 20
SHINGLE_BITS = 41
# Added to common tokens, it puts them after all others.
LATE = 1 << (WORD_BITS + SHINGLE_BITS)
BROADCAST_ROWS = 2_000_000


def place() -> Column:
    """Where a line stands. Rows with equal keys are told apart by the hash of their text."""
    return F.struct("key", "doc", "line")


def word_hashes(docs: DataFrame, key: str, text: str, places: DataFrame | None = None) -> DataFrame:
    """Every line with the hashes of its ``words`` and of their whole sequence: key, doc, line, words, set.

    With ``places`` (key, doc, line) only the lines that stand there.
    """
    # The text is hashed before its lines become rows, so once for each document.
    lines = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(f"`{text}`").alias("doc"),
                        F.split(F.lower(F.col(f"`{text}`")), "\n").alias("lines")) \
        .select("key", "doc", F.posexplode("lines").alias("line", "line_text"))
    if places is not None:
        wanted = small_or_shuffled(places.toDF("at_key", "at_doc", "at_line"), BROADCAST_ROWS)
        lines = lines.join(wanted, F.col("key").eqNullSafe(F.col("at_key")) & (F.col("doc") == F.col("at_doc"))
                           & (F.col("line") == F.col("at_line")), "left_semi")
    # Splitting at a plain space is several times faster than by pattern.
    spaced = F.replace(F.replace("line_text", F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))
    words = F.array_remove(F.split(spaced, " "), "")
    return lines.select("key", "doc", "line", words.alias("words")) \
        .select("key", "doc", "line", F.transform("words", lambda word: F.hash(word)).alias("words"), F.xxhash64("words").alias("set"))


def token_at(start: Column) -> Column:
    """The token of the shingle that starts at a position of ``words``."""
    words = [F.get("words", start + i) for i in range(SHINGLE_WORDS)]
    return F.shiftleft(F.shiftright(words[0], 32 - WORD_BITS).cast("long"), SHINGLE_BITS) \
        + F.xxhash64(*words).bitwiseAND(F.lit((1 << SHINGLE_BITS) - 1))


def bucket(token: Column) -> Column:
    return token.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def line_tokens(common: list[int] | None = None) -> Column:
    """The distinct tokens of ``words`` in order; those of the ``common`` buckets come last."""
    def late(token: Column) -> Column:
        return token + F.when(bucket(token).isin(common), F.lit(LATE)).otherwise(F.lit(0))

    tokens = F.array_distinct(F.transform(F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS), token_at))
    return F.sort_array(F.transform(tokens, late) if common else tokens)


def common_buckets(tokens: DataFrame) -> list[int]:
    """Hash buckets of the tokens that are frequent among all ``tokens``."""
    counts = written(tokens.groupBy(bucket(F.col("token")).alias("bucket")).count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    return sorted(r["bucket"] for r in counts.filter(F.col("count") > max(COMMON, COMMON * total / BUCKETS)).collect())


def prefix_length(size: Column, similarity: float) -> Column:
    return size - F.ceil(size * similarity - 1e-9).cast("int") + 1


def with_prefix(lines: DataFrame, common: list[int], similarity: float) -> DataFrame:
    """Replace ``words`` by a ``prefix`` of the ordered tokens that every match has to meet.

    Only the tokens with the lowest first words are built. That is enough
    unless some of them repeat or are common; such lines order all their tokens.
    Lines of fewer words than a shingle have an empty prefix.
    """
    # Short lines go through the same steps, so that all lines are read in one pass.
    n = F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(1))
    last = F.element_at(F.sort_array(F.slice("words", 1, n)), prefix_length(n, similarity)) \
        .bitwiseOR(F.lit((1 << (32 - WORD_BITS)) - 1))
    # Inside a one-element array the bound is computed once, not for every word.
    low = F.get(F.transform(F.array(last), lambda bound: F.filter(
        F.sequence(F.lit(0), n - 1), lambda i: F.get("words", i) <= bound)), F.lit(0))
    built = lines.withColumn("low", F.array_distinct(F.transform(low, token_at)))
    enough = F.size("low") >= prefix_length(n, similarity)
    if common:
        enough = enough & ~F.exists("low", lambda token: bucket(token).isin(common))
    ordered = built.withColumn("tokens", F.when(enough, F.sort_array("low")).otherwise(line_tokens(common))) \
        .withColumn("size", F.when(enough, n).otherwise(F.size("tokens")))
    prefix = F.slice("tokens", 1, prefix_length(F.col("size"), similarity))
    return ordered.withColumn("prefix", F.when(F.size("words") >= SHINGLE_WORDS, prefix).otherwise(F.array().cast("array<bigint>"))) \
        .drop("words", "low", "tokens", "size")


def alike(similarity: float) -> Column:
    """Whether the tokens of a later line ``a`` and an earlier line ``b`` match; lengths are compared first."""
    size_a, size_b = F.size("a.tokens"), F.size("b.tokens")
    return (F.col("b.place") < F.col("a.place")) \
        & (size_b >= size_a * similarity - 1e-9) & (size_a >= size_b * similarity - 1e-9) \
        & (F.size(F.array_intersect("a.tokens", "b.tokens")) >= needed(size_a, size_b, similarity))


def needed(size_a: Column, size_b: Column, similarity: float) -> Column:
    return (size_a + size_b) * (similarity / (1 + similarity)) - 1e-9


def near_matches(linked: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The classes of ``linked`` (set, first, shared) whose first line matches an earlier line nearly.

    ``lines`` has the words of these first lines.
    """
    full = written(lines.select("set", place().alias("place"), line_tokens().alias("tokens")))
    # Most of a match's tokens are in another linked line. Lines that share no more than a passage end here.
    every = full.select("set", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    held = written(every.groupBy("token").count().filter("count > 1").select("token"))
    covered = small_or_shuffled(written(
        every.join(small_or_shuffled(held, BROADCAST_ROWS), "token").groupBy("set", "size").count()
        .filter(F.col("count") >= F.col("size") * similarity - 1e-9).select("set")), BROADCAST_ROWS)
    full, linked = full.join(covered, "set"), linked.join(covered, "set")
    uses = linked.select("set", "first", F.explode("shared").alias("token"))
    ends = uses.groupBy("token").agg(F.min(F.struct("first", "set")).alias("low"))
    uses = written(uses.join(ends, "token"))

    likely = uses.filter("low.set <> set").groupBy("set").agg(F.mode("low.set").alias("other"))
    settled = written(full.join(likely, "set").alias("a")
                     .join(full.alias("b"), (F.col("a.other") == F.col("b.set")) & alike(similarity))
                     .select("a.set").distinct())

    asks = written(uses.filter("first > low.first").join(settled, "set", "left_anti").select("set", "first", "token"))
    asked = asks.groupBy("token").agg(F.max("first").alias("high"))
    answers = uses.join(asked, "token").filter("first < high").select("set", "token")

    def side(roles: DataFrame) -> DataFrame:
        unmarked = F.when(F.col("token") >= LATE // 2, F.col("token") - LATE).otherwise(F.col("token"))
        return full.join(roles.select("set", "token"), "set").withColumn("at", F.array_position("tokens", unmarked))

    a, b = side(asks).alias("a"), side(answers).alias("b")
    size_a, size_b = F.size("a.tokens"), F.size("b.tokens")
    within = F.least(size_a - F.col("a.at"), size_b - F.col("b.at")) + F.least("a.at", "b.at") \
        >= needed(size_a, size_b, similarity)
    found = a.join(b, (F.col("a.token") == F.col("b.token")) & within & alike(similarity), "left_semi")
    return settled.select("set").union(found.select("set")).distinct()


def prefix_index(docs: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """Every line with words and its prefix: key, doc, line, set, prefix.

    Tokens that are common among the prefixes move to the end of the order. That
    changes only the prefixes that hold one, so only their lines are read again.
    """
    index = written(with_prefix(word_hashes(docs, key, text).filter(F.size("words") > 0), [], similarity))
    common = common_buckets(index.select(F.explode("prefix").alias("token")))
    if not common:
        return index
    crowded = F.exists("prefix", lambda token: bucket(token).isin(common))
    again = word_hashes(docs, key, text, index.filter(crowded).select("key", "doc", "line"))
    return written(index.filter(~crowded).unionByName(with_prefix(again, common, similarity)))


def earlier_matches(docs: DataFrame, key: str, text: str, similarity: float = SIMILARITY) -> DataFrame:
    """Lines to remove: key, the hash ``doc`` of the text, and the positions ``removed`` from 0."""
    index = prefix_index(docs, key, text, similarity)

    # Lines with equal words are one class, known by its first line. The window moves each token once.
    token = Window.partitionBy("token")
    shared = written(index.select("set", F.explode("prefix").alias("token"))
                    .select("set", "token", F.min("set").over(token).alias("a"), F.max("set").over(token).alias("b"))
                    .filter("a <> b").groupBy("set").agg(F.collect_set("token").alias("shared")))
    linked = written(index.select("set", place().alias("place")).join(small_or_shuffled(shared, BROADCAST_ROWS), "set")
                    .groupBy("set").agg(F.min("place").alias("first"), F.first("shared").alias("shared")))
    lines = word_hashes(docs, key, text, linked.select("first.*"))
    near = written(near_matches(linked, lines, similarity)).withColumn("near", F.lit(True))

    repeated = index.groupBy("set").agg(F.min(place()).alias("first"), F.count("*").alias("n")) \
        .join(near, "set", "left").filter("n > 1 or near")
    return written(index.select("set", "key", "doc", "line").join(repeated, "set")
                  .filter(F.col("near").isNotNull() | ~place().eqNullSafe(F.col("first")))
                  .groupBy("key", "doc").agg(F.collect_set("line").alias("removed")))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the lines that match an earlier line, by key and position.

    Lines under five words go if they repeat an earlier line exactly. Lines
    without words and null texts stay.
    A document of which no word is left goes. A null key comes before all
    others. Rows that are equal in key and text cannot be told apart and keep
    or lose the same lines.
    """
    found = small_or_shuffled(earlier_matches(docs, key, text, similarity), BROADCAST_ROWS)
    names = [fresh_name(docs, n) for n in ("line_key", "line_doc", "removed")]
    raw = F.col(f"`{text}`")
    joined = docs.join(found.toDF(*names), F.col(f"`{key}`").eqNullSafe(F.col(names[0])) & (F.xxhash64(raw) == F.col(names[1])), "left")
    removed = F.col(names[2])
    kept = F.array_join(F.filter(F.split(raw, "\n"), lambda line, i: ~F.array_contains(removed, i)), "\n")
    return joined.select(*[F.when(removed.isNull(), raw).otherwise(kept).alias(c) if c == text else docs[f"`{c}`"]
                           for c in docs.columns], removed.isNotNull().alias(names[2])) \
        .filter(~F.col(names[2]) | F.col(f"`{text}`").rlike(r"\S")).select(*[f"`{c}`" for c in docs.columns])


def document_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document its number of lines and the positions of those that repeat an earlier line."""
    docs = read_table(spark, base_dir, "documents")
    found = small_or_shuffled(earlier_matches(docs, "doc_id", "text"), BROADCAST_ROWS).withColumnRenamed("key", "found_id")
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return lines.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("doc")), "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        F.sort_array(F.coalesce("removed", F.array().cast("array<int>"))).alias("removed"))
