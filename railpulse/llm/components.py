"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.tables import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction step over ``edges`` (node, root).

    Every node's larger neighbours (``large``) or smaller ones are linked to
    the smallest node next to it.  The minimum is combined on each task, so a
    node with very many neighbours costs one row per task.
    """
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root"))) if large else edges
    least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
    linked = both.join(least, "node")
    moved = linked.where(F.col("root") > F.col("node")) if large else linked
    links = moved.select(F.col("root").alias("node"), F.col("least").alias("root"))
    if not large:
        links = links.unionByName(least.select("node", F.col("least").alias("root")))
    return links.where("node != root").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b): columns node and root.

    Alternates steps over larger and smaller neighbours until every node
    points at its root; the number of steps grows with the logarithm of the
    graph's size.  Nodes that are their own root are left out.
    """

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root")
    links = stored(links.distinct(), "components")
    before = state(links)
    while before[0]:
        links = stored(_star(_star(links, large=True), large=False), "components")
        after = state(links)
        if after == before:
            break
        before = after
    return links
