"""Mixes the sources of a corpus to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but no more
than ``max_epochs`` times the words it has; what a capped source cannot take
is shared among the others by weight until no source is above its cap.  A
source's target is then met with whole repetitions of all its documents and
one fractional repetition: documents in the order of seeded hashes, without
those that are too long for what is still missing.

The whole plan is one row per source, so it joins to the documents without
moving their texts, however the rows are spread over the sources.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.llm.tables import documents, stored, word_count

# Hash order is cut into this many ranges, so that only the one range in which
# a source's fractional repetition ends has to be sorted.
RANGE_BITS = 12
HASH_BITS = 63
# A source is full when less than this share of its target is missing, or after skipping so many documents
# that were too long, each shorter than the one before.
MISSING, SKIPS = 0.001, 6


def water_fill(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Adds ``target`` to ``sources`` (one row each: source, source_size, weight).

    Sources are ordered by the level at which they fill up, so the final level
    is the first one that stays below its own source's cap.  If ``total`` is
    more than all caps together, every source gets its cap.  A source without
    a positive weight gets nothing.
    """
    cap, weight = F.col("source_size") * F.lit(float(max_epochs)), F.col("weight")
    order = Window.orderBy(F.col("fills_at").asc_nulls_last(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        sources.withColumn("weight", F.greatest(F.coalesce(weight.cast("double"), F.lit(0.0)), F.lit(0.0)))
        .withColumns({"total": total.cast("double"), "cap": cap})
        .withColumn("fills_at", F.when(weight > 0, F.try_divide("cap", weight)))
        .withColumn("level", F.try_divide(left, F.sum("weight").over(onward)))
        .withColumn("final_level", F.max(F.when(F.col("level") < F.col("fills_at"), F.col("level"))).over(everywhere))
        .withColumn(
            "target",
            F.when(weight <= 0, 0.0).otherwise(
                F.least("cap", F.coalesce(F.col("final_level") * weight, F.col("cap")))
            ),
        )
        .select("source", "source_size", "target")
    )


def seeded_hash(id_column: str, seed: int) -> Column:
    """A repeatable position of each document in its source's draw order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column).cast("string")), 64 - HASH_BITS)


def next_stretch(sizes: DataFrame, gaps: DataFrame) -> DataFrame:
    """Goes on in each source's draw order until a document is longer than what is missing.

    ``sizes`` has source, size and draw.  ``gaps`` has, for each source that
    isn't full, target, missing (words), after (the last draw seen) and at_most:
    longer documents have been found too long.  Adds until, the last draw that
    still fits, and used, the words up to it.
    """
    shift = HASH_BITS - RANGE_BITS
    fits = F.col("at_most").isNull() | (F.col("size") <= F.col("at_most"))
    ahead = (
        sizes.alias("d")
        .join(gaps.alias("g"), F.col("d.source").eqNullSafe(F.col("g.source")) & (F.col("draw") > F.col("after")) & fits)
        .select("d.source", "draw", "size", "missing", F.shiftright("draw", shift).alias("range"))
    )
    so_far = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        ahead.groupBy("source", "range", "missing")
        .agg(F.sum("size").alias("range_size"))
        .withColumn("before", F.coalesce(F.sum("range_size").over(so_far), F.lit(0)))
        .where("before <= missing and missing < before + range_size")
        .select("source", "range", "before")
    )
    in_range = Window.partitionBy("source").orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_range = F.col("a.source").eqNullSafe(F.col("e.source")) & (F.col("a.range") == F.col("e.range"))
    last = (
        ahead.alias("a")
        .join(ends.alias("e"), same_range)
        .select("a.source", "draw", "size", "missing", "a.range", "before")
        .withColumn("used", F.col("before") + F.sum("size").over(in_range))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("used") <= F.col("missing"), F.struct("draw", "used"))).alias("fit"),
            F.struct((F.shiftleft(F.first("range"), shift) - 1).alias("draw"), F.first("before").alias("used")).alias("start"),
        )
        .select("source", F.coalesce("fit", "start").alias("end"))
    )
    return (
        gaps.alias("g")
        .join(last.alias("l"), F.col("g.source").eqNullSafe(F.col("l.source")), "left")
        .select("g.*", F.greatest("after", "end.draw").alias("until"), "end.used")
        # Where nothing was too long, all that is left fits.
        .withColumns({"until": F.when(F.col("used").isNull(), F.lit(2**HASH_BITS - 1)).otherwise(F.col("until"))})
    )


def mix_plan(sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """How often each source's documents are taken: one row per source.

    ``sizes`` has source, size and draw (the document's seeded hash);
    ``weights`` has source and weight.  The result has source, source_size,
    target, whole (repetitions of every document) and stretches: documents
    with a draw above ``after`` and up to ``until``, no longer than ``at_most``,
    are taken once more.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = F.sum("source_size").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    weighted = (
        by_source.alias("s")
        .join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
        .select("s.source", "source_size", "weight")
        .withColumn("total", total * F.lit(share))
    )
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = stored(water_fill(weighted, F.col("total"), max_epochs).withColumn("whole", F.floor(epochs)), "mix-targets")

    open_gap = (F.col("missing") >= 1) & (F.col("missing") > MISSING * F.col("target"))
    gaps = targets.select(
        "source",
        "target",
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("missing"),
        F.lit(-1).cast("long").alias("after"),
        F.lit(None).cast("long").alias("at_most"),
    ).where(open_gap)
    found = []
    while len(found) <= SKIPS and not gaps.isEmpty():
        found.append(stored(next_stretch(sizes, gaps), "mix-stretches"))
        left = F.col("missing") - F.col("used")
        gaps = (
            found[-1]
            .where("used is not null")
            .select("source", "target", left.alias("missing"), F.col("until").alias("after"), F.floor(left).alias("at_most"))
            .where(open_gap)
        )
    if not found:
        return targets.withColumn("stretches", F.expr("cast(array() as array<struct<after: long, until: long, at_most: long>>)"))
    stretches = reduce(DataFrame.union, found).groupBy("source").agg(F.collect_list(F.struct("after", "until", "at_most")).alias("stretches"))
    plan = (
        targets.alias("t")
        .join(stretches.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
        .select("t.*", F.coalesce("stretches", F.array()).alias("stretches"))
    )
    return stored(plan, "mix-plan")


def source_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Weights dealt to the distinct sources in code point order, null last, repeating ``cycle``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.select("source").distinct().withColumn("weight", F.get(weights, place % len(cycle)))


def repetitions(size: Column) -> Column:
    """Times a document of this ``size`` is taken, from its draw and its source's row of the plan."""

    def holds(stretch: Column) -> Column:
        inside = (F.col("draw") > stretch["after"]) & (F.col("draw") <= stretch["until"])
        return inside & (stretch["at_most"].isNull() | (size <= stretch["at_most"]))

    return (F.col("whole") + F.exists("stretches", holds).cast("long")).cast("int")


def document_takes(
    docs: DataFrame, cycle: tuple[float, ...], share: float = 1.0, max_epochs: float = 3.0, seed: int = 17
) -> DataFrame:
    """What the mix takes of every document of ``docs`` (doc_id, text, source).

    Returns doc_id, size (words), source_size, target, taken (words, repeats
    counted) and repeats.  A null text has no words; a null source is a source
    of its own; rows that share a doc_id have the same place in the draw.
    """
    sizes = stored(
        docs.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"), seeded_hash("doc_id", seed).alias("draw")
        ),
        "mix-sizes",
    )
    plan = mix_plan(sizes, source_weights(sizes, cycle), share, max_epochs)
    return (
        sizes.alias("d")
        .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .withColumn("repeats", repetitions(F.col("size")))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats")
    )


def mixed_documents(
    docs: DataFrame, cycle: tuple[float, ...], share: float = 1.0, max_epochs: float = 3.0, seed: int = 17
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as many times as the mix takes it.

    Columns and their order stay as they are.
    """
    draw = seeded_hash("doc_id", seed)
    sizes = stored(docs.select("source", word_count(F.col("text")).alias("size"), draw.alias("draw")), "mix-sizes")
    plan = mix_plan(sizes, source_weights(sizes, cycle), share, max_epochs)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "source", draw.alias("draw"))
    return (
        rows.alias("d")
        .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .select("row", F.explode(F.array_repeat(F.lit(1), repetitions(word_count(F.col("row.text"))))))
        .select("row.*")
    )


# Weights dealt to the sources of the documents table in turn.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of the whole documents table, as large as the table, takes of each document."""
    return document_takes(documents(spark, data_dir), SOURCE_WEIGHTS)
