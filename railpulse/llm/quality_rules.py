"""Rejects low-quality documents by rules whose cutoffs bound the risk for good ones.

Every rule compares one ratio of a text with a cutoff.  How strict a cutoff may
be is decided on labelled documents, separately for each stratum (language):
from lenient to strict, one cutoff after the other is tightened while an exact
binomial test shows that all rules together reject no more than the allowed
share of good documents.  The order is fixed beforehand and the first test that
fails ends it, so the sequence needs no correction of its own; only the error
level is divided among the strata.  With too few labels to prove anything, a
stratum's rules reject nothing.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.tables import documents, stored
from railpulse.llm.text_statistics import text_statistics

# Rules: the ratio that must not exceed the cutoff.
RULES = {
    "symbols": "n_symbols / n_words",
    "shouting": "n_shouted / n_words",
    "repetition": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_words",
}
# The order in which cutoffs are tightened.  Every rule gets lenient cutoffs before any gets strict ones, except
# repetition: the base rule has its lenient cutoff, and good texts repeat themselves too, so it comes last.
STEPS = (
    ("symbols", (3.0, 2.0, 1.0, 0.7, 0.5)),
    ("shouting", (0.9, 0.7, 0.5)),
    ("repeated_lines", (0.2, 0.1)),
    ("symbols", (0.3, 0.2, 0.1)),
    ("shouting", (0.4, 0.3, 0.2)),
    ("repeated_lines", (0.05, 0.03, 0.02)),
    ("repetition", (0.28, 0.25, 0.2, 0.15, 0.1)),
)
# At most this share of a stratum's good documents may be rejected, except with this probability.
ALLOWED_SHARE, ERROR_LEVEL = 0.02, 0.05


def base_failed() -> Column:
    """Texts too short to judge, or made of repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def binomial_tail(hits: int, trials: int, share: float) -> float:
    """Probability of ``hits`` or fewer among ``trials`` if each happens with probability ``share``."""
    if hits >= trials:
        return 1.0
    odds = math.log(share) - math.log1p(-share)
    log_term = trials * math.log1p(-share) + hits * odds
    log_term += math.lgamma(trials + 1) - math.lgamma(hits + 1) - math.lgamma(trials - hits + 1)
    term = total = math.exp(log_term)
    for k in range(hits, 0, -1):  # terms shrink towards zero hits wherever the tail is small
        term *= k / (trials - k + 1) * math.exp(-odds)
        total += term
        if term < total * 1e-12:
            break
    return min(total, 1.0)


def accepted_cutoffs(good: DataFrame, allowed: float = ALLOWED_SHARE, error: float = ERROR_LEVEL) -> DataFrame:
    """The strictest proven cutoff of every rule for each stratum; null where none is proven.

    ``good`` has the statistics of labelled good documents and their stratum.
    Its counts, one row per stratum, are all that comes to the driver.
    """
    sequence = [{}]
    for rule, cutoffs in STEPS:
        sequence += [sequence[-1] | {rule: cutoff} for cutoff in cutoffs]
    rejected = [
        F.count_if(reduce(Column.__or__, [F.expr(RULES[rule]) > cutoff for rule, cutoff in step.items()])).alias(f"step_{i}")
        for i, step in enumerate(sequence[1:], 1)
    ]
    strata = good.where("n_words > 0").groupBy("stratum").agg(F.count("*").alias("n"), *rejected).collect()
    level = error / max(1, len(strata))
    rows = []
    for counts in strata:
        proven = 0
        while proven + 1 < len(sequence) and binomial_tail(counts[f"step_{proven + 1}"], counts["n"], allowed) <= level:
            proven += 1
        rows.append((counts["stratum"], *[sequence[proven].get(rule) for rule in RULES]))
    columns = ", ".join(f"{rule} double" for rule in RULES)
    return good.sparkSession.createDataFrame(rows, f"stratum string, {columns}")


def with_verdict(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Adds base_failed and kept to ``rows`` (statistics and stratum)."""
    # One row per stratum, collected and counted above, so the broadcast is small.
    limits = F.broadcast(cutoffs.select(F.col("stratum").alias("of"), *[F.col(r).alias(f"max_{r}") for r in RULES]))
    broken = [F.coalesce(F.expr(ratio.replace("/ n_words", "/ nullif(n_words, 0)")) > F.col(f"max_{rule}"), F.lit(False)) for rule, ratio in RULES.items()]
    return (
        rows.join(limits, F.col("stratum").eqNullSafe(F.col("of")), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~reduce(Column.__or__, broken, F.col("base_failed")))
        .drop("of", *[f"max_{rule}" for rule in RULES])
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, stratum (the language) and the statistics of every text of ``docs``."""
    rows = docs.select("doc_id", F.col("lang").alias("stratum"), text_statistics("text").alias("s"))
    return stored(rows.select("doc_id", "stratum", "s.*"), "text-statistics")


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (doc_id, text, lang).

    ``labels`` (doc_id, quality) marks good documents with 1.  Null texts and
    texts without words fail the base rule; a null language is a stratum.
    """
    rows = document_statistics(docs)
    good = rows.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    return with_verdict(rows, accepted_cutoffs(good))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they are.

    Texts are judged where they are read, so none of them is shuffled.
    """
    rows = document_statistics(docs)
    good = rows.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    texts = docs.select(row, F.col("lang").alias("stratum"), text_statistics("text").alias("s"))
    return with_verdict(texts.select("row", "stratum", "s.*"), accepted_cutoffs(good)).where("kept").select("row.*")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules' verdict on the whole documents table."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judged_documents(documents(spark, data_dir), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
