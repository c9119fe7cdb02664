"""Quality rules as a ledger of failure bits.

Every text is measured once and every rule is evaluated once. The ledger keeps
the measurements and one bit for each failed rule. A policy is a named, dated
choice of rules, so trying another policy or asking what a single rule costs
needs only bit operations on the ledger, never the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.text import fresh_name, read_table

WINDOW = 8
SYMBOLS = "#*$%&|<>"
ASCII_SPACES = " \t\n\v\f\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclaims",
            "n_upper", "n_lower"]
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words inside windows of ``width`` words that occur twice or more in the list."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return 0
    suspects = np.unique(np.concatenate([order[1:][same], order[:-1][same]])).tolist()
    # Equal hashes only name suspects; the words themselves decide.
    seen = Counter(tuple(words[i:i + width]) for i in suspects)
    total = reach = 0
    for i in suspects:
        if seen[tuple(words[i:i + width])] > 1:
            total += i + width - max(i, reach)
            reach = i + width
    return total


def measure_text(text: str | None) -> tuple[int, ...]:
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # for bytes, exactly the ASCII white space
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, ASCII_SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        text.count("!"),
        len(raw) - len(raw.translate(None, _UPPER)),
        len(raw) - len(raw.translate(None, _LOWER)),
    )


def measures(text: Column) -> Column:
    """A struct of the ``MEASURES`` of each text; a null text has zeros."""

    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure_text(t) for t in texts], columns=MEASURES)

    return measure.asNondeterministic()(text)  # keeps Spark from measuring again in every use


# name: the measurements that fail the rule. The order gives the bits, so new rules go last.
RULES = {
    "few_words": lambda m: m.n_words < 20,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > 3 * m.n_words,
    "repeated_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "exclaims": lambda m: 10 * m.n_exclaims > 3 * m.n_words,
    "shouting": lambda m: m.n_upper > m.n_lower,
    "word_length": lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 25 * m.n_words),
}
BIT = {name: 1 << i for i, name in enumerate(RULES)}
POLICIES = {
    "base-1": ["few_words", "repeated_words"],
    "prose-1": list(RULES),
}


def policy_mask(policy: str) -> int:
    return sum(BIT[name] for name in POLICIES[policy])


def rule_ledger(docs: DataFrame, text: str = "text", name: str = "quality") -> DataFrame:
    """``docs`` with a struct column of the measurements and the failure bits.

    The column is called ``name``; a trailing underscore is added if it is taken.
    """
    name, raw = fresh_name(docs, name), fresh_name(docs, "measured")
    measured = docs.withColumn(raw, measures(F.col(text)))

    class Fields:
        def __getattr__(self, field: str) -> Column:
            return F.col(f"`{raw}`.{field}")

    bits = sum((F.when(F.coalesce(fails(Fields()), F.lit(False)), BIT[rule]).otherwise(0)
                for rule, fails in RULES.items()), F.lit(0))
    return measured.withColumn(name, F.struct(f"`{raw}`.*", bits.cast("long").alias("failures"))).drop(raw)


def passes(failures: Column, policy: str) -> Column:
    return failures.bitwiseAND(F.lit(policy_mask(policy))) == 0


def keep_passing(docs: DataFrame, policy: str = "prose-1", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass every rule of the policy, with their columns as they are."""
    ledger = rule_ledger(docs, text)
    return ledger.filter(passes(F.col(f"`{ledger.columns[-1]}`.failures"), policy)).select(*docs.columns)


def rule_ablation(failures: DataFrame, policy: str = "prose-1") -> DataFrame:
    """What each rule of a policy does: texts that fail it, and texts that only it rejects.

    Takes a column ``failures``. Texts are first counted by their combination
    of bits, of which there are at most two to the power of the rules.
    """
    mask = policy_mask(policy)
    combos = failures.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(BIT[r]).cast("long").alias("bit"))
                                for r in POLICIES[policy]]))
    return combos.select("bits", "n", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements and verdict of every document.

    Null and empty texts have no words and fail. Repeated rows are judged one by one.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    bits = F.col("quality.failures")
    return rule_ledger(docs).select(
        "doc_id", *[f"quality.{m}" for m in MEASURES[:5]],
        (~passes(bits, "base-1")).alias("base_failed"),
        passes(bits, "prose-1").alias("kept"),
        bits.alias("failures"))
