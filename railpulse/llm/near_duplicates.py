"""Groups near-duplicate documents by an inverted join over MinHash coordinates.

A document is its set of distinct five-word shingles.  Documents with equal
sets are one node from the start.  Each node has a MinHash signature, and is
posted under its coordinate values.  Two nodes are compared if they agree in
enough coordinates for the similarity asked for.  To find those pairs, the values of a node
are put in order of how many nodes share them, and only as many of the rarest
are posted as any such pair must have one of in common; values nobody shares
are skipped.  Pairs are then counted over whole signatures and confirmed on the
full shingle sets.

No posting list is expanded into all its pairs.  Shingles that no other listed
document has bound a document's similarity to any other, which sets many aside.
Then every node of a list is compared with one pivot, the node with the fewest
shingles of its own: of many edited copies, the one nearest to their original.
What that links is one component, and only the nodes outside a list's largest
component are compared with the others in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.components import connected_components
from railpulse.llm.tables import documents, stored

SHINGLE_WORDS = 5
# Coordinates of a signature, and the probability up to which a pair that is just similar enough may be missed.
COORDINATES, MISSED = 48, 0.00004
# Documents are near-duplicates from this percentage of common shingles on, unless another is asked for.
SIMILAR_PERCENT = 85
# Shingles hashed at once for a signature, which bounds memory for very long texts.
BLOCK = 4096

_random = np.random.default_rng(20240229)
_WORD_FACTORS = _random.integers(1 << 62, size=SHINGLE_WORDS, dtype="uint64") * np.uint64(2) + np.uint64(1)
_FACTORS = _random.integers(1 << 62, size=(COORDINATES, 1), dtype="uint64") * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(1 << 62, size=(COORDINATES, 1), dtype="uint64")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct shingles, A to Z in lower case.

    A text with fewer than five words is one shingle, one without words none.
    """
    # Lower-casing and splitting bytes touches only ASCII letters and white space.
    words = (text or "").encode().lower().split()
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], "uint64")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "uint64", len(words))
    n = len(words) - SHINGLE_WORDS + 1
    total = np.zeros(n, "uint64")
    for i, factor in enumerate(_WORD_FACTORS):
        total += hashes[i : i + n] * factor
    return np.unique(_mixed(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash coordinates of a shingle set, each marked with its position."""
    least = np.full(COORDINATES, np.iinfo("uint64").max, "uint64")
    for i in range(0, len(shingles), BLOCK):
        least = np.minimum(least, (shingles[i : i + BLOCK] * _FACTORS + _SHIFTS).min(axis=1))
    return _mixed(least + _SHIFTS[:, 0]).view("int64")


def _set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            keys.append(_set_key(shingles))
            signatures.append(signature(shingles) if len(shingles) else None)
        columns = [batch.column("doc_id"), pa.array(sizes, "int64"), pa.array(keys, "binary"), pa.array(signatures, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "signature"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()) for text in batch.column("text")]
        columns = [pa.array([_set_key(s) for s in sets], "binary"), pa.array([s.view("int64") for s in sets], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["node", "shingles"])


def least_matches(percent: int) -> int:
    """How many coordinates must agree for a pair to be compared.

    Each agrees with the pair's similarity as its probability, so fewer agree
    by chance only, with a probability of at most ``MISSED`` from ``percent`` on.
    """
    share, missed = percent / 100, 0.0
    for matches in range(COORDINATES):
        missed += comb(COORDINATES, matches) * share**matches * (1 - share) ** (COORDINATES - matches)
        if missed > MISSED:
            return max(1, matches)
    return COORDINATES


def postings(nodes: DataFrame, matches: int) -> DataFrame:
    """The coordinate values under which each of ``nodes`` has to be looked up: value and node.

    A pair that agrees in ``matches`` coordinates has a common value among the
    first ``shared - matches + 1`` shared values of either node, in any order
    that is the same for all; rarest first keeps the lists short.
    """
    values = nodes.select("node", F.explode("signature").alias("value"))
    shared = values.groupBy("value").count().where("count > 1")
    ranked = (
        values.join(shared, "value")
        .groupBy("node")
        .agg(F.array_sort(F.collect_list(F.struct("count", "value"))).alias("shared"))
        .where(F.size("shared") >= matches)
    )
    prefix = F.slice("shared", F.lit(1), F.size("shared") - matches + 1)
    return ranked.select("node", F.explode(prefix.getField("value")).alias("value"))


def full_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The shingle sets of ``nodes`` (node, doc_id, signature), computed again from their texts."""
    texts = docs.alias("d").join(nodes.alias("n"), F.col("d.doc_id").eqNullSafe(F.col("n.doc_id")), "left_semi")
    sets = texts.select("text").mapInArrow(_full_sets, "node binary, shingles array<long>")
    return sets.dropDuplicates(["node"]).join(nodes, "node").select("node", "shingles", "signature")


def own_shingles(sets: DataFrame) -> DataFrame:
    """How many shingles each node shares with no other one: node, size and own."""
    single = (
        sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("node").alias("node"))
        .where("n = 1")
    )
    own = single.groupBy("node").agg(F.count("*").alias("own"))
    sizes = sets.select("node", F.size("shingles").alias("size"))
    return sizes.join(own, "node", "left").select("node", "size", F.coalesce("own", F.lit(0)).alias("own"))


def _can_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two nodes can reach the similarity, given the shingles that only they have."""
    most_common = F.least(F.col(f"{a}.size") - F.col(f"{a}.own"), F.col(f"{b}.size") - F.col(f"{b}.own"))
    least_union = F.col(f"{a}.size") + F.col(f"{b}.size") - most_common
    return 100 * most_common >= percent * least_union


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(f"{a}.node", f"{b}.node").alias("a"), F.greatest(f"{a}.node", f"{b}.node").alias("b")]


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) that agree in enough coordinates and whose full sets are similar enough."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    similar = (
        pairs.join(sets.toDF("a", "set_a", "signature_a"), "a")
        .join(sets.toDF("b", "set_b", "signature_b"), "b")
        .where(F.size(F.array_intersect("signature_a", "signature_b")) >= least_matches(percent))
        .where(100 * common >= percent * union)
        .select("a", "b")
    )
    return stored(similar, "near-links")


def similar_nodes(docs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Components of the similarity graph over ``nodes``: node and root."""
    lists = stored(postings(nodes, least_matches(percent)), "near-postings")
    lists = lists.join(lists.groupBy("value").count().where("count > 1").select("value"), "value")
    listed = stored(lists.select("node").distinct().join(nodes, "node").select("node", "doc_id", "signature"), "near-listed")
    sets = stored(full_sets(docs, listed), "near-sets")
    linkable = own_shingles(sets).where(100 * (F.col("size") - F.col("own")) >= percent * F.col("size"))
    lists = stored(lists.join(linkable, "node").select("value", "node", "size", "own"), "near-lists")

    pivots = lists.groupBy("value").agg(F.min(F.struct(F.col("own") / F.col("size"), "node", "size", "own")).alias("p"))
    pivots = pivots.select("value", "p.node", "p.size", "p.own").alias("p")
    to_pivot = (F.col("p.value") == F.col("m.value")) & (F.col("p.node") != F.col("m.node")) & _can_be_similar("p", "m", percent)
    with_pivot = stored(lists.alias("m").join(pivots, to_pivot).select(*_pair("p", "m")).distinct(), "near-pairs")
    links = confirmed(with_pivot, sets, percent)
    roots = connected_components(links)

    # Members of each list by component so far; those outside its largest one are compared with all others.
    members = lists.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = members.groupBy("value", "root").count()
    largest = parts.groupBy("value").agg(F.max(F.struct("count", "root")).alias("top"), F.count("*").alias("parts"))
    members = members.join(largest.where("parts > 1"), "value").withColumn("outside", F.col("root") != F.col("top.root"))
    in_lists = members.groupBy("node").agg(F.array_sort(F.collect_list("value")).alias("in_lists"))
    members = stored(members.drop("top", "parts").join(in_lists, "node"), "near-members")
    # A pair that meets in several lists is compared in the first of them only.
    first_common = F.get(F.array_intersect("o.in_lists", "m.in_lists"), F.lit(0))
    others = (
        (F.col("o.value") == F.col("m.value"))
        & (F.col("o.root") != F.col("m.root"))
        & ((F.col("o.node") < F.col("m.node")) | ~F.col("m.outside"))
        & _can_be_similar("o", "m", percent)
        & (first_common == F.col("o.value"))
    )
    rest = members.where("outside").alias("o").join(members.alias("m"), others).select(*_pair("o", "m"))
    more = confirmed(rest.join(with_pivot, ["a", "b"], "left_anti"), sets, percent)
    if more.isEmpty():
        return roots
    return connected_components(more.unionByName(roots.select(F.col("root").alias("a"), F.col("node").alias("b"))))


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The group of near-duplicates that every document of ``docs`` (doc_id, text) belongs to.

    Documents are linked if at least ``percent`` of their shingles are common.
    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to) and kept (whether that is the document itself).  Texts without
    words are linked with nothing.  Repeated rows are returned repeatedly; a
    null doc_id is kept only if its group has no other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(
        docs.mapInArrow(_sign, "doc_id long, n_shingles long, node binary, signature array<long>"), "near-signatures"
    )
    nodes = signed.where("n_shingles > 0").groupBy("node", "n_shingles", "signature").agg(F.min("doc_id").alias("doc_id"))
    nodes = stored(nodes, "near-nodes")
    roots = similar_nodes(docs, nodes, percent)
    placed = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = placed.join(least, "root").select("node", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "node")
        .join(groups, "node", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the one with the smallest doc_id."""
    kept = near_duplicate_groups(docs, percent).where("kept").select("doc_id").distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, F.col("doc_id").cast("long").alias("doc_id")).alias("d")
    return rows.join(kept.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")), "left_semi").select("row.*")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicate_groups(documents(spark, data_dir))
