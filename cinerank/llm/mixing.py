"""Mix sources to target weights with a hierarchical token budget.

The levels of the mix form a tree, such as domain, language and source. The
token budget flows from the top: the children of a node share its budget by
weight. What a child cannot fill, even by repeating its texts for the allowed
epochs, goes to its siblings first; only what a whole branch cannot fill goes
to the branches beside it. Each leaf then takes the head of its own texts in a
seeded order, epoch by epoch, until its budget is used up.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.rank_tokens import default_ranks, ranked_token_count
from cinerank.llm.text import fresh_name, read_table, stored

EPOCHS = 4
SEED = 7
# Slices of a leaf's seeded order. Only the slice in which a budget runs out is
# summed text by text, so a leaf with a third of all rows needs no large task.
SLICES = 4096
# Weights by tree path. Whatever is not listed weighs 1 beside its siblings.
WEIGHTS = {
    ("prose",): 9.0, ("table",): 1.0,
    ("prose", "en"): 6.0, ("prose", "de"): 2.0, ("prose", "fr"): 2.0, ("prose", "es"): 2.0,
    ("prose", "en", "src0"): 2.0,
}


def text_domain(text: Column) -> Column:
    """``table`` for texts with cells between bars, else ``prose``."""
    return F.when(F.contains(text, F.lit(" | ")), "table").otherwise("prose")


def share_budget(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, within their ``capacity``.

    Children are filled in the order of capacity for each unit of weight. The
    water level, tokens for each unit of weight, is the highest that any child
    sees once those before it are full.
    """
    ratio = F.col("capacity") / F.col("weight")
    order = Window.partitionBy(*parent).orderBy(ratio, "path")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))) / F.sum("weight").over(after)
    return nodes.withColumn("level", level) \
        .withColumn("level", F.max("level").over(Window.partitionBy(*parent))) \
        .withColumn("budget", F.least(F.col("capacity").cast("double"), F.col("weight") * F.col("level"))) \
        .drop("level")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], total: Column | None,
                 epochs: int) -> DataFrame:
    """The token budget of every leaf. ``leaves`` has the levels and ``tokens``."""
    listed = F.create_map(*[F.lit(x) for path, w in weights.items() for x in ("\x1f".join(path), float(w))]) \
        if weights else F.expr("map('', 1.0D)")
    budgets = leaves.groupBy().agg(
        (F.sum("tokens").cast("double") if total is None else F.first(total).cast("double")).alias("budget"))
    for depth in range(1, len(levels) + 1):
        keys = list(levels[:depth])
        path = F.concat_ws("\x1f", *[F.coalesce(F.col(k), F.lit("")) for k in keys])
        nodes = leaves.groupBy(*keys).agg(F.sum("tokens").alias("tokens")) \
            .withColumn("capacity", F.col("tokens") * epochs).withColumn("path", path) \
            .withColumn("weight", F.coalesce(F.try_element_at(listed, F.col("path")), F.lit(1.0))) \
            .filter("weight > 0 and capacity > 0")
        above = keys[:-1]
        nodes = nodes.join(budgets, above) if above else nodes.crossJoin(budgets)
        budgets = share_budget(nodes, above or [F.lit(0)]).select(*keys, "budget")
    return budgets


def mix_to_weights(docs: DataFrame, levels: Mapping[str, Column], tokens: Column,
                   weights: Mapping[tuple, float] = WEIGHTS, total_tokens: int | None = None, epochs: int = EPOCHS,
                   seed: int = SEED, key: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` for each epoch that uses them, with the columns epoch and n_tokens.

    ``levels`` names the tree's levels from the top, each with its value; a
    null value is a branch of its own. Without ``total_tokens`` the mix is as
    large as the input. Texts without tokens are in no mix. The text that
    crosses a leaf's budget is still taken, so each leaf exceeds its budget by
    less than one text. Rows that are equal in key and tokens, null keys
    included, follow one another in the order of the seed.
    """
    names = [fresh_name(docs, f"mix_{n}") for n in levels]
    # The columns of docs travel in one struct, so theirs and the mix's cannot clash.
    keys = [f"level_{i}" for i in range(len(names))]
    tokenised = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                            *[F.coalesce(c.cast("string"), F.lit("")).alias(k) for k, c in zip(keys, levels.values())],
                            tokens.cast("long").alias("n_tokens")).filter("n_tokens > 0")
    # Counting tokens is dear, and only stored rows have a number that stays the same.
    rows = stored(tokenised).withColumn("row", F.monotonically_increasing_id())
    place = F.xxhash64(F.lit(seed), F.col("doc")[key].cast("string"), "n_tokens")
    rows = rows.withColumn("place", F.struct(place.alias("hash"), "row")) \
        .withColumn("slot", F.pmod("place.hash", F.lit(SLICES)).cast("int"))
    slices = stored(rows.groupBy(*keys, "slot").agg(F.sum("n_tokens").alias("tokens")))
    leaves = slices.groupBy(*keys).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, keys, weights, None if total_tokens is None else F.lit(total_tokens), epochs)
    order = Window.partitionBy(*keys).orderBy("slot")
    # Whole epochs of the leaf, then the tokens wanted of one more.
    plan = slices.withColumn("before", F.sum("tokens").over(order) - F.col("tokens")) \
        .join(leaves.withColumnRenamed("tokens", "all_tokens"), keys).join(budgets, keys) \
        .withColumn("whole", F.least(F.lit(epochs), F.floor(F.col("budget") / F.col("all_tokens"))).cast("int")) \
        .withColumn("rest", F.when(F.col("whole") < epochs, F.col("budget") - F.col("whole") * F.col("all_tokens"))
                    .otherwise(0) - F.col("before")) \
        .select(*keys, "slot", "whole", "rest", (F.col("rest") >= F.col("tokens")).alias("full"))
    plan = stored(plan.filter("whole > 0 or rest > 0"))
    within = Window.partitionBy(*keys, "slot").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    edge = rows.select(*keys, "slot", "place", "n_tokens") \
        .join(plan.filter("rest > 0 and not full").select(*keys, "slot", "rest"), [*keys, "slot"]) \
        .withColumn("before", F.sum("n_tokens").over(within) - F.col("n_tokens")) \
        .filter("before < rest").groupBy(*keys, "slot").agg(F.max("place").alias("edge"))
    # A row is in the last epoch if its slice is full or it lies before the slice's edge.
    last = F.when(F.col("rest") <= 0, False).when(F.col("full"), True) \
        .otherwise(F.coalesce(F.col("place") <= F.col("edge"), F.lit(False)))
    uses = F.col("whole") + last.cast("int")
    mixed = rows.join(plan.join(edge, [*keys, "slot"], "left"), [*keys, "slot"]).withColumn("uses", uses).filter("uses > 0")
    return mixed.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("uses")))).select(
        *[F.col("doc")[c].alias(c) for c in docs.columns], *[F.col(k).alias(n) for k, n in zip(keys, names)],
        F.col("epoch").alias(fresh_name(docs, "epoch")), F.col("n_tokens").alias(fresh_name(docs, "n_tokens")))


def mix_documents(docs: DataFrame, columns: Sequence[str] | None = None, ranks_path: str | None = None,
                  total_tokens: int | None = None) -> DataFrame:
    """The production mix of documents by domain, language and source, in tokens of the vocabulary.

    ``columns`` are those of ``docs`` to keep, by default all.
    """
    text = F.col("text")
    kept = docs.select(*[f"`{c}`" for c in columns or docs.columns], *[
        c.alias(fresh_name(docs, n)) for n, c in (("mix_text_domain", text_domain(text)), ("mix_text_tokens", ranked_token_count(
            text, ranks_path or default_ranks())))])
    domain, tokens = kept.columns[-2:]
    return mix_to_weights(kept, {"domain": F.col(domain), "lang": F.col("lang"), "source": F.col("source")},
                          F.col(tokens), total_tokens=total_tokens).drop(domain, tokens)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents the training mix uses, once for each epoch."""
    return mix_documents(read_table(spark, base_dir, "documents"), ["doc_id", "lang", "source"]) \
        .select("doc_id", F.col("mix_domain").alias("domain"), "lang", "source", "epoch", "n_tokens")
