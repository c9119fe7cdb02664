"""Toxicity scores by weak supervision.

Many weak voters look at a text: each says "toxic" if its word or word
beginning occurs, and nothing otherwise. A generative label model estimates
from the votes on all texts how often each voter is right and how far voters
repeat one another, and gives every text a posterior label. A linear classifier
learns those posteriors and gives the score.

The voters are a short list of insults and whatever words and word beginnings
stand out in texts that people marked as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.text import read_table, stored

# Common English insults.
INSULTS = ["asshole", "bastard", "bitch", "clown", "disgusting", "dumb", "fool", "idiot", "loser", "moron",
           "pathetic", "scum", "stupid", "trash", "worthless"]
PREFIXES = (4, 5)  # bytes of a word's beginning
LABELLED_ROWS = 40_000  # of the labelled texts, as many at most shape the voters
TRAINING_ROWS = 50_000  # of all texts, about as many at most train the classifier
ROUNDS = 8
PATTERNS_PER_TASK = 20_000
PAIRS_AT_ONCE = 2_000_000
ROWS_AT_ONCE = 4_000
_TO_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def text_terms(text: str | None) -> set[bytes]:
    """The distinct words of a text, and their beginnings with a ``*``."""
    words = set((text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).lower().split())
    return words | {w[:n] + b"*" for n in PREFIXES for w in words if len(w) > n}


def votes(text: Column, voters: list[bytes]) -> Column:
    """The positions of the voters that call a text toxic, in order."""
    place = {v: i for i, v in enumerate(voters)}

    @F.pandas_udf("array<int>")
    def cast(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sorted(place[v] for v in place.keys() & text_terms(t)) for t in texts])

    return cast(text)


def choose_voters(labelled: DataFrame) -> list[bytes]:
    """Insults, and the terms that occur in toxic texts far more than chance explains.

    ``labelled`` has ``text`` and ``toxic``. The measure is the log-likelihood
    ratio of a term's toxic share against that of all texts; it has to outweigh
    the number of terms that had a chance to look good by luck.
    """
    @F.pandas_udf("array<binary>")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([list(text_terms(t)) for t in texts])

    total, toxic = labelled.agg(F.count("*"), F.sum("toxic")).first()
    insults = [w.encode() for w in INSULTS]
    if not toxic or toxic == total:
        return insults
    share = toxic / total
    counts = labelled.select(F.explode(terms("text")).alias("term"), "toxic") \
        .groupBy("term").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).filter("t > 2 and t > 0.7 * n")
    clean = F.col("n") - F.col("t")
    ratio = F.col("t") * F.log(F.col("t") / F.col("n") / share) + F.when(clean > 0, clean * F.log(
        clean / F.col("n") / (1 - share))).otherwise(0)
    best = counts.withColumn("ratio", ratio).filter(F.col("ratio") > 7 + np.log(total) / 2) \
        .orderBy(F.desc("ratio"), "term").collect()
    return insults + [bytes(r["term"]) for r in best if bytes(r["term"]) not in insults]


class Votes(NamedTuple):
    """The votes on some texts, one after the other."""

    sizes: np.ndarray  # votes on each text
    rows: np.ndarray  # the text of each vote
    voters: np.ndarray

    @classmethod
    def of(cls, cast: pd.Series) -> Votes:
        sizes = np.fromiter(map(len, cast), np.int64, len(cast))
        voters = np.concatenate([np.empty(0, np.int64), *cast]).astype(np.int64)
        return cls(sizes, np.repeat(np.arange(len(cast)), sizes), voters)


class LabelModel(NamedTuple):
    base: float  # log odds of a text without a vote
    gains: np.ndarray  # what each vote adds

    def posterior(self, cast: Votes) -> np.ndarray:
        total = self.base + np.bincount(cast.rows, self.gains[cast.voters], len(cast.sizes))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def joint_votes(cast: Votes, weights: np.ndarray, n_voters: int) -> pd.Series:
    """Summed weights of the texts in which two voters meet, by ``first * n_voters + second``."""
    sums = pd.Series(dtype=float, index=pd.Index([], dtype=np.int64))
    starts = np.cumsum(cast.sizes) - cast.sizes
    partners = cast.sizes[cast.rows]  # of each vote, itself included
    part = np.cumsum(partners) // PAIRS_AT_ONCE
    for at in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
        n = partners[at]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        second = cast.voters[np.repeat(starts[cast.rows[at]], n) + nth]
        pairs = pd.Series(np.repeat(weights[cast.rows[at]], n), np.repeat(cast.voters[at], n) * n_voters + second)
        sums = pd.concat([sums, pairs.groupby(level=0).sum()]).groupby(level=0).sum()
    return sums


def fit_label_model(patterns: DataFrame, n_voters: int, prior: float, rounds: int = ROUNDS) -> LabelModel:
    """Accuracies and correlations of the voters by expectation maximisation.

    ``patterns`` has each combination of ``votes`` with its number of ``texts``.
    Every round sums, over all texts, the votes and joint votes among texts
    that the last model calls toxic, for those pairs of voters that meet. Voters that
    fire together more often than their accuracies explain share one vote.
    """
    model = LabelModel(np.log(prior / (1 - prior)) - 2, np.full(n_voters, 4.0))
    for _ in range(rounds):
        def sums(batches: Iterator[pd.DataFrame], model: LabelModel = model) -> Iterator[pd.DataFrame]:
            single, joint = np.zeros((2, n_voters + 1)), []
            for batch in batches:
                cast, texts = Votes.of(batch["votes"]), batch["texts"].to_numpy(float)
                toxic = model.posterior(cast) * texts
                joint.append(joint_votes(cast, toxic, n_voters))
                for row, weights in zip(single, (toxic, texts)):
                    row += np.append(np.bincount(cast.voters, weights[cast.rows], n_voters), weights.sum())
            if joint:
                pairs = pd.concat(joint).groupby(level=0).sum()
                yield pd.DataFrame({"place": np.append(pairs.index, n_voters ** 2 + np.arange(single.size)),
                                    "value": np.append(pairs, single)})

        parts = patterns.mapInPandas(sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
        total = parts.toPandas().astype({"place": np.int64}).sort_values("place")
        if not total["value"].any():
            break
        place, value = total["place"].to_numpy(), total["value"].to_numpy()
        pair = place < n_voters ** 2
        (first, second), joint = np.divmod(place[pair], n_voters), value[pair]
        (*toxic_votes, toxic), (*all_votes, texts) = value[~pair].reshape(2, -1)
        toxic_votes, all_votes = np.array(toxic_votes), np.array(all_votes)
        hit = (toxic_votes + 0.1) / (toxic + 1)
        miss = (all_votes - toxic_votes + 0.1) / (texts - toxic + 1)
        # Correlation among toxic texts, which independent voters would not have.
        spread = np.sqrt(hit * (1 - hit))
        related = np.clip((joint / max(toxic, 1) - hit[first] * hit[second]) / (spread[first] * spread[second]), 0, 1)
        used = all_votes > 0
        others = (related > 0.5) & (first != second)
        repeats = 1 + np.bincount(first[others], related[others], n_voters)
        gains = np.where(used, np.log(hit / miss), 4.0) / repeats
        base = np.log(prior / (1 - prior)) + (np.log((1 - hit) / (1 - miss)) * used / repeats).sum()
        model = LabelModel(float(base), gains)
    return model


def fit_classifier(cast: Votes, toxic: np.ndarray, texts: np.ndarray, n_voters: int, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on votes; the last one is the intercept."""
    w = np.zeros(n_voters + 1)
    ridge = np.append(np.full(n_voters, penalty), 1e-3)
    ends = np.cumsum(cast.sizes)
    for _ in range(25):
        curve, slope = np.diag(ridge), -ridge * w
        for low in range(0, len(ends), ROWS_AT_ONCE):
            rows = slice(low, low + ROWS_AT_ONCE)
            at = slice(ends[low] - cast.sizes[low], ends[rows][-1])
            x = np.zeros((len(ends[rows]), n_voters + 1))
            x[:, -1] = 1
            x[cast.rows[at] - low, cast.voters[at]] = 1
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            curve += (x * (texts[rows] * p * (1 - p))[:, None]).T @ x
            slope += x.T @ (texts[rows] * (toxic[rows] - p))
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def score_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) for each row of ``docs``.

    ``labels`` has ``key`` and ``toxic``; they choose the voters and the share
    of toxic texts, and are no input of a score. Null and empty texts get the
    score of a text without votes. Without labels, the list of insults votes.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    marked = labels.select(F.col(f"`{key}`").alias("key"), F.col("toxic").cast("int")).dropna()
    # LABELLED_ROWS bounds this table, so it can be sent to every executor.
    chosen = marked.orderBy(F.xxhash64("key"), "key", "toxic").limit(LABELLED_ROWS)
    labelled = rows.join(F.broadcast(chosen), "key").select("text", "toxic")
    voters = choose_voters(labelled)
    n, toxic = marked.agg(F.count("*"), F.sum("toxic")).first()
    prior = ((toxic or 0) + 1) / (n + 20)

    cast = stored(rows.select("key", votes(F.col("text"), voters).alias("votes")))
    patterns = stored(cast.groupBy("votes").agg(F.count("*").alias("texts")))
    n_patterns = patterns.count()
    # Each task of the label model returns sums for all voters, so small tasks would only add to them.
    model = fit_label_model(patterns.coalesce(1 + n_patterns // PATTERNS_PER_TASK), len(voters), prior)
    share = min(1.0, TRAINING_ROWS / max(1, n_patterns))
    sample = patterns.filter(F.pmod(F.xxhash64("votes"), F.lit(1 << 20)) < int(share * (1 << 20))).toPandas()
    sampled = Votes.of(sample["votes"])
    weights = fit_classifier(sampled, model.posterior(sampled), sample["texts"].to_numpy(float), len(voters))
    weight = F.lit([float(w) for w in weights])
    total = F.aggregate("votes", F.lit(float(weights[-1])), lambda acc, v: acc + F.get(weight, v))
    return cast.select(F.col("key").alias(key), (1 / (1 + F.exp(-total))).alias("score"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the keys is held out from learning."""
    def held_out(key: str) -> Column:
        return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))

    labels = read_table(spark, base_dir, "labels").filter(~held_out("doc_id"))
    scores = score_texts(read_table(spark, base_dir, "documents"), labels)
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
