"""The dashboard's reports over delay facts.

Reports look at late departures only (delay above zero), so ``num_trips``
counts late runs, not traffic.  Groups are formed on the stored values:
case and white space matter and NULL is a group of its own.  Rankings break
ties by the group key ascending with NULL first, and use ``orderBy`` +
``limit`` so Spark plans a top-k (``TakeOrderedAndProject``) rather than a
full sort.  The summary figures cover the fifteen-route report only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.labels import delay_label, round_delay, route_label

ROUTE_KEYS = ["departureStation", "destinationStation"]


def late_only(facts: DataFrame, threshold: int = 0) -> DataFrame:
    """Keeps departures strictly later than ``threshold`` whole minutes."""
    return facts.where(F.col("delay_minutes") > threshold)


def delay_by_type(facts: DataFrame) -> DataFrame:
    """Mean late delay per train type, every type with a late run."""
    return late_only(facts).groupBy("trainType").agg(F.avg("delay_minutes").alias("avg_delay"))


def top_delayed_types(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` train types with the highest mean late delay."""
    return delay_by_type(facts).orderBy(F.desc("avg_delay"), F.asc_nulls_first("trainType")).limit(k)


def route_stats(facts: DataFrame) -> DataFrame:
    """Mean, count and maximum late delay per directed station pair."""
    return (
        late_only(facts)
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.avg("delay_minutes").alias("avg_delay"),
            F.count(F.lit(1)).alias("num_trips"),
            F.max("delay_minutes").alias("max_delay"),
        )
        .select(
            *ROUTE_KEYS,
            route_label(F.col("departureStation"), F.col("destinationStation")).alias("route"),
            "avg_delay",
            "num_trips",
            "max_delay",
        )
    )


def frequent_routes(stats: DataFrame, min_trips: int = 3) -> DataFrame:
    """Routes with at least ``min_trips`` late runs."""
    return stats.where(F.col("num_trips") >= min_trips)


def route_order() -> list:
    """Highest mean first, then station codes ascending with NULL first."""
    return [F.desc("avg_delay"), F.asc_nulls_first("departureStation"), F.asc_nulls_first("destinationStation")]


def top_delayed_routes(facts: DataFrame, k: int = 15, min_trips: int = 3) -> DataFrame:
    """The ``k`` frequent routes with the highest mean late delay."""
    return frequent_routes(route_stats(facts), min_trips).orderBy(*route_order()).limit(k)


def ranked(top: DataFrame) -> DataFrame:
    """Adds ``rank`` (1 = first) to an already limited route report.

    The window has no partition key, so it is only used after ``limit``:
    it sees at most ``k`` rows.
    """
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*route_order())))


def route_chart_series(top: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of the route report, unrounded, with their rank."""
    return (
        ranked(top)
        .where(F.col("rank") <= k)
        .select(F.col("rank").cast("int").alias("rank"), "route", "avg_delay")
    )


def type_chart_series(top: DataFrame) -> DataFrame:
    """The rows of the limited type report, unrounded, with their rank."""
    order = Window.orderBy(F.desc("avg_delay"), F.asc_nulls_first("trainType"))
    return top.select(F.row_number().over(order).alias("rank"), "trainType", "avg_delay")


def route_summary(top: DataFrame) -> DataFrame:
    """The four summary figures over the route report, in one aggregate.

    ``overall_avg_delay`` is the unweighted mean of the route means.  With no
    route the figures are 0, NULL, NULL, 0, NULL.
    """
    order = F.struct(-F.col("avg_delay"), "departureStation", "destinationStation")
    return top.agg(
        F.count(F.lit(1)).alias("routes_analyzed"),
        F.min_by("route", order).alias("worst_route"),
        F.min_by("avg_delay", order).alias("worst_avg_delay"),
        F.coalesce(F.sum("num_trips"), F.lit(0)).cast("long").alias("delayed_trips"),
        F.avg("avg_delay").alias("overall_avg_delay"),
    )


def summary_labels(summary: DataFrame) -> DataFrame:
    """The text of the summary tiles."""
    has_route = F.col("routes_analyzed") > 0
    return summary.select(
        F.col("worst_route"),
        F.when(has_route, delay_label(F.col("worst_avg_delay"), prefix="↑ ")).alias("worst_label"),
        F.when(has_route, delay_label(F.col("overall_avg_delay"))).alias("overall_label"),
    )


def route_display(top: DataFrame) -> DataFrame:
    """The route table as displayed: rounded mean and integer counts."""
    return ranked(top).orderBy("rank").select(
        F.col("route").alias("Route"),
        round_delay(F.col("avg_delay")).cast("double").alias("Avg Delay (min)"),
        F.col("num_trips").cast("long").alias("Trips"),
        F.col("max_delay").cast("long").alias("Max Delay (min)"),
    )


DELAY_CLASSES = ["late", "on_time", "early"]


def delay_class_counts(facts: DataFrame) -> DataFrame:
    """Facts and mean delay of late, on-time and early departures.

    One global aggregate (combined on the map side) yields all three
    classes, which are then unpivoted; empty classes get 0 and NULL.
    """
    d = F.col("delay_minutes")
    conds = {"late": d > 0, "on_time": d == 0, "early": d < 0}
    totals = facts.agg(
        *[F.count_if(c).alias(f"n_{k}") for k, c in conds.items()],
        *[F.avg(F.when(c, d)).alias(f"a_{k}") for k, c in conds.items()],
    )
    pairs = ", ".join(f"'{k}', n_{k}, a_{k}" for k in DELAY_CLASSES)
    return totals.selectExpr(f"stack({len(DELAY_CLASSES)}, {pairs}) as (delay_class, n_facts, avg_delay)")
