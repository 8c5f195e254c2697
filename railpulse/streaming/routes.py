"""Per-route late-delay statistics maintained as facts are appended.

The aggregation keeps one state row per directed route (a bounded set), with
no watermark, so no fact is ever dropped for lateness; the checkpoint keeps
a restarted query from counting a fact twice.  Each micro-batch replaces the
queryable table with the complete current result, in one step
(``railpulse.streaming.live_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railpulse.functions.labels import route_label
from railpulse.operators.reports import ROUTE_KEYS, late_only
from railpulse.streaming import DEFAULT_TRIGGER
from railpulse.streaming.live_table import LiveTable


def route_stats_stream(facts: DataFrame) -> DataFrame:
    """Running mean, count and maximum of late delays per directed route."""
    return (
        late_only(facts)
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.avg("delay_minutes").alias("avg_delay"),
            F.count(F.lit(1)).alias("num_trips"),
            F.max("delay_minutes").alias("max_delay"),
        )
    )


def labelled(stats: DataFrame) -> DataFrame:
    """Adds the ``origin → destination`` label in the report's column order."""
    return stats.select(
        *ROUTE_KEYS,
        route_label(F.col("departureStation"), F.col("destinationStation")).alias("route"),
        "avg_delay",
        "num_trips",
        "max_delay",
    )


def start_route_stats(
    facts: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps the latest route statistics in the table at ``table_path``; read it with ``read_live_table``."""
    table = LiveTable(table_path)

    def replace(batch: DataFrame, batch_id: int) -> None:
        table.replace(labelled(batch))

    return (
        route_stats_stream(facts)
        .writeStream.foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .outputMode("complete")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
