"""Finds secrets in texts: known forms by pattern, unknown ones by character Markov models.

Patterns find assigned passwords and keys, access keys and long hexadecimal
strings.  Any other long run of key characters is scored by two first-order
Markov models, one of random strings and one of ordinary identifiers: it is a
secret if the random model explains it far better.  Both models are counts of
character pairs, learned from strings whose kind is known: all words of the
corpus, joined as identifiers and paths join them, and digests.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.tables import documents, stored

# Kind, pattern, the group that holds the secret and its least length, in the order in which kinds are listed.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
# What an assignment cannot do without; texts that lack it are not searched further.
ASSIGN_CUE = r"(?i)passw|secret|token|api_?key"
# Runs that the Markov models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
MODEL_KIND = "random"
# A run is a secret from this log-likelihood ratio per pair of characters on.  Long names collect
# unusual pairs, so the sum would grow with their length.
LEAST_RATIO = 1.1
# Characters of candidates lie between '+' and 'z'.
FIRST_CODE, N_CODES = ord("+"), ord("z") - ord("+") + 1
# Weight of the overall frequencies in a model, in pairs seen after each character.
PRIOR_PAIRS = 1.0
# Share of all pairs that follow no model, so that one unusual pair can't decide alone.
ANY_PAIR = 0.01
# Random strings are made, not found: this many fill the table of pairs, whatever the size of the corpus.
RANDOM_STRINGS = 5_000
# Words that the ordinary model learns from; longer runs may be secrets.
ORDINARY = r"(?<![A-Za-z0-9])[A-Za-z]{3,19}(?![A-Za-z0-9])"


def pair_counts(samples: DataFrame) -> DataFrame:
    """How often each pair of characters occurs in ``samples`` (value, is_random, times)."""
    places = F.sequence(F.lit(1), F.length("value") - 1)
    pairs = samples.where(F.length("value") > 1).select(
        "is_random", "times", F.explode(F.transform(places, lambda i: F.substring(F.col("value"), i, F.lit(2)))).alias("pair")
    )
    return pairs.groupBy("is_random", "pair").agg(F.sum("times").alias("count"))


def transition_logs(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each character given the one before, from pair counts.

    Where a character was seen little, the next one's overall frequency decides.
    """
    overall = counts.sum(axis=0) + 0.5
    overall /= overall.sum()
    next_one = (counts + PRIOR_PAIRS * overall) / (counts.sum(axis=1, keepdims=True) + PRIOR_PAIRS)
    return np.log((1 - ANY_PAIR) * next_one + ANY_PAIR / N_CODES)


def log_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of each character given the one before.

    The counts that come to the driver are bounded by the alphabet; strings
    with characters outside it are left out.
    """
    counts = {True: np.zeros((N_CODES, N_CODES)), False: np.zeros((N_CODES, N_CODES))}
    for row in pair_counts(samples.where(~F.col("value").rlike(r"[^+-z]"))).collect():
        first, second = (ord(c) - FIRST_CODE for c in row["pair"])
        counts[row["is_random"]][first, second] = row["count"]
    return (transition_logs(counts[True]) - transition_logs(counts[False])).ravel().tolist()


def randomness(value: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a string of candidate characters; above zero it looks random."""
    table = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")

    def code(i: Column) -> Column:
        return F.ascii(F.substring(value, i, F.lit(1))) - FIRST_CODE

    return F.aggregate(
        F.sequence(F.lit(1), F.length(value) - 1),
        F.lit(0.0),
        lambda total, i: total + F.get(table, code(i) * N_CODES + code(i + 1)),
    )


def _matches(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` from left to right: value, start and end (exclusive) in characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    none = F.array().cast("array<struct<value: string, start: int, stop: int>>")

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        stop = start + F.length(step["value"])
        match = F.struct(step["value"].alias("value"), start.alias("start"), stop.alias("stop"))
        return F.struct(stop.alias("at"), F.concat(done["all"], F.array(match)).alias("all"))

    steps = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("all")), add, lambda done: done["all"])


def pattern_matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of one kind of known secret that are long enough."""
    cue = ASSIGN_CUE if kind == "assign" else pattern
    secret = (lambda m: F.regexp_extract(m["value"], pattern, group)) if group else (lambda m: m["value"])
    long_enough = F.filter(_matches(text, pattern), lambda m: F.length(secret(m)) >= least)
    return F.when(text.rlike(cue), long_enough).otherwise(F.array().cast("array<struct<value: string, start: int, stop: int>>"))


def written_forms(word: Column) -> Column:
    """How identifiers and paths write a word: capitalised in a row, in capitals, and between their separators."""
    lower, name = F.lower(word), F.initcap(word)
    first = F.substring(name, 1, 1)
    joined = [F.concat(F.lit(mark), lower, F.lit(mark)) for mark in "/_-"]
    return F.array(lower, F.concat(name, first), F.concat(lower, first), F.concat(F.lit("_"), F.upper(word), F.lit("_")), *joined)


def training_samples(words: DataFrame, digests: DataFrame) -> DataFrame:
    """Labelled strings: value, is_random and times.

    Ordinary ones are the different ``words`` (word) in every written form, each
    once however frequent it is, because names are made of rare words too.
    Random ones are ``digests`` (value).
    """
    ordinary = words.distinct().select(F.explode(written_forms(F.col("word"))).alias("value"))
    return ordinary.select("value", F.lit(False).alias("is_random"), F.lit(1).alias("times")).union(
        digests.select("value", F.lit(True), F.lit(1))
    )


def _spans(kinds: list[str]) -> Column:
    """The matches in the columns ``kinds`` as kind:start:end, by start and then kind as listed."""

    def marked(rank: int, kind: str) -> Callable[[Column], Column]:
        return lambda m: F.struct(m["start"], F.lit(rank).alias("rank"), m["stop"], F.lit(kind).alias("kind"))

    lists = [F.transform(column, marked(rank, column)) for rank, column in enumerate(kinds)]
    texts = F.transform(
        F.array_sort(F.concat(*lists)),
        lambda m: F.concat_ws(":", m["kind"], m["start"].cast("string"), m["stop"].cast("string")),
    )
    return F.array_join(texts, ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets in every text of ``docs`` (doc_id, text).

    Returns doc_id, n_assign, n_access, n_hex, base_spans (what the patterns
    found) and spans (with what the models add), as kind:start:end in
    characters.  Runs that overlap a pattern's match are left to the pattern.
    A null text is empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = [pattern_matches(F.col("text"), *p).alias(p[0]) for p in PATTERNS]
    runs = F.when(F.col("text").rlike(CANDIDATE), _matches(F.col("text"), CANDIDATE)).alias("runs")
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("words")
    found = stored(docs.select("doc_id", *known, runs, words), "secret-matches")

    digest = F.base64(F.unhex(F.sha2(F.col("id").cast("string").cast("binary"), 512)))
    digests = docs.sparkSession.range(RANDOM_STRINGS).select(F.regexp_replace(digest, "[=\\s]", "").alias("value"))
    ratios = log_ratios(training_samples(found.select(F.explode("words").alias("word")), digests))
    base = F.concat(*[F.col(p[0]) for p in PATTERNS])
    apart = F.filter(
        F.coalesce("runs", F.array().cast("array<struct<value: string, start: int, stop: int>>")),
        lambda r: ~F.exists(base, lambda b: (b["start"] < r["stop"]) & (r["start"] < b["stop"])),
    )
    random = F.filter(apart, lambda r: randomness(r["value"], ratios) >= LEAST_RATIO * (F.length(r["value"]) - 1))
    names = [p[0] for p in PATTERNS]
    return found.withColumn(MODEL_KIND, random).select(
        "doc_id",
        *[F.size(p[0]).cast("long").alias(f"n_{p[0]}") for p in PATTERNS],
        _spans(names).alias("base_spans"),
        _spans([*names, MODEL_KIND]).alias("spans"),
    )


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the whole documents table, with a digest of the pattern matches."""
    found = secret_spans(documents(spark, data_dir))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans"
    )
