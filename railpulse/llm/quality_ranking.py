"""Scores document quality with a Bradley-Terry model of pairwise preferences.

Of two labelled documents, the good one is preferred.  The model gives every
document a strength, linear in features of its text, such that the difference
of two strengths is the log-odds of the preference; it is fitted by logistic
loss on the feature differences of all pairs.  Good documents are also
preferred to copies of them with the characters shuffled, which teaches the
model what no label may show: that text has to read like the rest of the
corpus, letter after letter.  A quantile of the strengths
then separates good from bad: the one that agrees best with the labels.  Scores
are strengths on a scale from 0 to 1 on which that quantile lies at 0.7.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.llm.tables import documents, stored
from railpulse.llm.text_statistics import text_statistics

# Features of a text, as SQL over its statistics; a text without words counts as one of length one.
FEATURES = (
    "ln(1 + n_words)",
    "ln(1 + 20 * n_symbols / greatest(n_words, 1))",
    "n_repeat_words / greatest(n_words, 1)",
    "n_dup_lines / greatest(n_words, 1)",
    "n_distinct_words / greatest(n_words, 1)",
    "n_shouted / greatest(n_words, 1)",
    "least(word_chars / greatest(n_words, 1), 30) / 10",
    "familiarity",
)
# Steps of strength within which documents count as equally strong, while fitting and for the threshold.
FITTING_STEP, THRESHOLD_STEP = 0.05, 0.001
# Bytes whose pairs are counted at a time.
CHUNK = 1 << 20
# The score from which a document is predicted to be good.
GOOD_FROM = 0.7


class Ranking(NamedTuple):
    weights: list[float]
    threshold: float


def byte_pairs(data: bytes) -> np.ndarray:
    """Every two neighbouring bytes as one number."""
    codes = np.frombuffer(data, "u1").astype("u2")
    return codes[:-1] << 8 | codes[1:]


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(1 << 16, "int64")
    for batch in batches:
        for text in batch["text"]:
            data = (text or "").encode()
            for start in range(0, len(data) - 1, CHUNK):
                pairs, times = np.unique(byte_pairs(data[start : start + CHUNK + 1]), return_counts=True)
                counts[pairs] += times
    seen = np.flatnonzero(counts)
    yield pd.DataFrame({"pair": seen, "times": counts[seen]})


def pair_surprise(docs: DataFrame) -> np.ndarray:
    """How much more likely than on average each byte is after the one before, as a logarithm, in all texts of ``docs``.

    What comes to the driver is bounded by the number of byte pairs.
    """
    rows = docs.select("text").mapInPandas(_count_pairs, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    counts = np.zeros(1 << 16)
    for row in rows.collect():
        counts[row["pair"]] = row["times"]
    table = counts.reshape(256, 256)
    logs = np.log((table + 0.5) / (table.sum(axis=1, keepdims=True) + 128)).ravel()
    return logs - (logs @ counts) / max(counts.sum(), 1)


def familiarity(surprise: np.ndarray) -> Callable[[str], Column]:
    """A function for the mean of ``surprise`` over a text; it is 0 where a text has no pairs."""

    @F.pandas_udf(T.DoubleType())
    def mean(texts: pd.Series) -> pd.Series:
        return pd.Series([float(surprise[byte_pairs(t.encode())].mean()) if t and len(t) > 1 else 0.0 for t in texts], dtype="float64")

    return mean


@F.pandas_udf(T.StringType())
def shuffled(texts: pd.Series) -> pd.Series:
    """Each text with its characters shuffled and its white space left in place."""

    def shuffle(text: str | None) -> str:
        data = (text or "").encode()
        codes = np.frombuffer(data.decode().encode("utf-32-le"), "<u4").copy()
        inked = codes > ord(" ")
        codes[inked] = np.random.default_rng(zlib.crc32(data)).permutation(codes[inked])
        return codes.tobytes().decode("utf-32-le")

    return texts.map(shuffle)


def _strength(weights: Iterable[float]) -> Column:
    return sum((F.col(f"f{i}") * float(w) for i, w in enumerate(weights)), F.lit(0.0))


def _newton_step(good: np.ndarray, bad: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """One step towards the weights under which good rows beat bad ones in all their pairs.

    Rows are summed by strength: each has a count, the sums of all features and
    those of all products of two features.
    """
    size = len(weights)

    def parts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return rows[:, 0], rows[:, 1 : size + 1], rows[:, size + 1 :]

    (n_good, x_good, xx_good), (n_bad, x_bad, xx_bad) = parts(good), parts(bad)
    ahead = (x_good @ weights / n_good)[:, None] - (x_bad @ weights / n_bad)[None, :]
    wrong = 1 / (1 + np.exp(np.clip(ahead, -30, 30)))
    unsure, pairs = wrong * (1 - wrong), n_good.sum() * n_bad.sum()
    gradient = ((wrong @ n_bad) @ x_good - (n_good @ wrong) @ x_bad) / pairs - penalty * weights
    crossed = x_good.T @ unsure @ x_bad
    squares = ((unsure @ n_bad) @ xx_good + (n_good @ unsure) @ xx_bad).reshape(size, size)
    return np.linalg.solve((squares - crossed - crossed.T) / pairs + penalty * np.eye(size), gradient)


def fit_preferences(examples: DataFrame, penalty: float = 1e-3) -> np.ndarray:
    """Bradley-Terry weights from every pair of a good and a bad row of ``examples``, by Newton's method.

    ``examples`` has good, weight and the features f0, f1 and so on.  What a row
    adds depends on the others only through their strengths, so sums by strength
    stand for all pairs, and they are all that comes to the driver.
    """
    features = [F.col(f"f{i}") for i in range(len(FEATURES))]
    terms = [F.lit(1.0), *features, *[a * b for a in features for b in features]]
    sums = [F.sum(F.col("weight") * term).alias(f"s{i}") for i, term in enumerate(terms)]
    weights = np.zeros(len(FEATURES))
    for _ in range(25):
        level = F.round(_strength(weights) / FITTING_STEP).cast("long")
        rows = examples.groupBy("good", F.greatest(F.least(level, F.lit(2000)), F.lit(-2000)).alias("level")).agg(*sums).toPandas()
        good, values = rows["good"].to_numpy(bool), rows.drop(columns=["good", "level"]).to_numpy("float64")
        step = _newton_step(values[good], values[~good], weights, penalty)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def best_quantile(examples: DataFrame, weights: np.ndarray) -> float:
    """The strength at the quantile that classifies most of ``examples`` as labelled."""
    level = F.round(_strength(weights) / THRESHOLD_STEP).cast("long")
    level = F.greatest(F.least(level, F.lit(100_000)), F.lit(-100_000)).alias("level")
    good, bad = (F.sum(F.when(F.col("good") == is_good, F.col("weight")).otherwise(0.0)) for is_good in (True, False))
    rows = examples.groupBy(level).agg(good.alias("good"), bad.alias("bad")).toPandas().sort_values("level")
    ranked = rows["level"].to_numpy() * THRESHOLD_STEP
    # Rows below a cut count as bad: right are the bad ones before it and the good ones after it.
    right = np.concatenate([[0], np.cumsum(rows["bad"])]) + np.concatenate([np.cumsum(rows["good"][::-1])[::-1], [0]])
    best = np.flatnonzero(np.isclose(right, right.max(), rtol=1e-12))
    cut = int(best[len(best) // 2])
    return float((ranked[max(cut - 1, 0)] + ranked[min(cut, len(ranked) - 1)]) / 2)


def fit_ranking(labelled: DataFrame) -> Ranking:
    """Fits the model to all rows of ``labelled``: quality, the statistics, and those of a shuffled copy as ``spoilt``.

    Without both good and bad rows nothing can be preferred: then all strengths are
    equal and every document counts as good.
    """
    count = labelled.agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")).first()
    if not count["good"] or not count["bad"]:
        return Ranking([0.0] * len(FEATURES), 0.0)
    features = [F.expr(f).cast("double").alias(f"f{i}") for i, f in enumerate(FEATURES)]
    documents = labelled.where("quality in (0, 1)").select((F.col("quality") == 1).alias("good"), F.lit(1.0).alias("weight"), *features)
    # Copies weigh as much as the bad documents, so that either kind is in half of the pairs.
    weight = F.lit(count["bad"] / count["good"]).alias("weight")
    copies = labelled.where("quality = 1").select("spoilt.*").select(F.lit(False).alias("good"), weight, *features)
    examples = stored(documents.unionByName(copies), "ranking-examples")
    weights = fit_preferences(examples)
    return Ranking(weights.tolist(), best_quantile(examples, weights))


def score(ranking: Ranking) -> Column:
    """A document's score from its statistics, between 0 and 1."""
    strength = sum((F.expr(f) * w for f, w in zip(FEATURES, ranking.weights)), F.lit(0.0))
    return 1 / (1 + F.exp(-(strength - ranking.threshold + math.log(GOOD_FROM / (1 - GOOD_FROM)))))


def scored_documents(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Scores every text of ``docs`` (doc_id, text) after learning from ``labels`` (doc_id, quality).

    Rows for which ``held_out``, a condition on doc_id, holds are not learned
    from.  Null texts are empty and get a score too.
    """
    familiar = familiarity(pair_surprise(docs))

    def described(texts: DataFrame, text: str, *others: str) -> DataFrame:
        rows = texts.select(*others, text_statistics(text).alias("s"), familiar(text).alias("familiarity"))
        return rows.select(*others, "s.*", "familiarity")

    # Copies are made where texts are read, so no text is shuffled between tasks; only their statistics are kept.
    learned = ~F.coalesce(held_out, F.lit(True))
    texts = docs.select("doc_id", "text", shuffled(F.when(learned, F.col("text"))).alias("copy"))
    rows = described(texts, "copy", "doc_id", "text")
    spoilt = F.struct(*[F.col(c) for c in rows.columns[2:]]).alias("spoilt")
    rows = stored(described(rows.select("doc_id", "text", spoilt), "text", "doc_id", "spoilt"), "ranking-statistics")
    ranking = fit_ranking(rows.where(learned).join(labels.select("doc_id", "quality"), "doc_id"))
    return rows.select("doc_id", held_out.alias("held_out"), score(ranking).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int")
    )


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the whole documents table; a quarter of the ids is held out from training."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return scored_documents(documents(spark, data_dir), labels, held_out)
