"""Host metric periods and the CPU alarm over arriving readings.

Period means are a watermarked tumbling-window aggregation in append mode:
a period is emitted once, when the watermark (largest reading time seen
minus the allowed lateness) passes its end, and readings for a period
already closed are dropped.

The alarm needs the period before each closed period, and a streak can
cross micro-batches, so it is not computed inside a batch alone.  Every
micro-batch appends its closed periods to a table and then flags them, together
with the recent periods that earlier batches left behind.  Those are few: the
watermark only moves forward, so a period that closes later starts after all
that have closed, and its streak reaches back no further than its length.  The
tables are laid out by period date, then batch id (``streaming.batches``), so a
repeated batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from railpulse.functions.clock import utc_date
from railpulse.operators.alerts import PERIOD_SECONDS, period_means, sustained_breaches
from railpulse.streaming import DEFAULT_TRIGGER
from railpulse.streaming.batches import BATCH, batch_table_schema, read_batch_table, write_batch

LATENESS = "6 hours"


def period_means_stream(
    samples: DataFrame,
    lateness: str = LATENESS,
    period_seconds: int = PERIOD_SECONDS,
    keys=("host", "metric"),
) -> DataFrame:
    """Closed period means of a reading stream (append mode)."""
    return period_means(samples.withWatermark("ts", lateness), period_seconds, keys)


def start_period_means(
    samples: DataFrame,
    path: str,
    checkpoint: str,
    lateness: str = LATENESS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Appends each closed period to the Parquet table at ``path``."""
    return (
        period_means_stream(samples, lateness)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


PERIOD_DATE = "period_date"

# Closed periods and flagged periods as the alarm stores them.
CLOSED_PERIODS = batch_table_schema(
    T.StructType(
        [
            T.StructField("host", T.StringType()),
            T.StructField("period_start", T.TimestampType()),
            T.StructField("period_end", T.TimestampType()),
            T.StructField("n_samples", T.LongType()),
            T.StructField("avg_value", T.DoubleType()),
        ]
    ),
    PERIOD_DATE,
    T.DateType(),
)
# What a micro-batch hands on to the next.
RECENT_PERIODS = "host string, period_start timestamp, avg_value double"
FLAGGED_PERIODS = batch_table_schema(
    T.StructType(
        [
            T.StructField("host", T.StringType()),
            T.StructField("period_start", T.TimestampType()),
            T.StructField("period_end", T.TimestampType()),
            T.StructField("avg_value", T.DoubleType()),
            T.StructField("prev_avg_value", T.DoubleType()),
        ]
    ),
    PERIOD_DATE,
    T.DateType(),
)


def read_alarms(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Every flagged period the alarm has stored."""
    return read_batch_table(spark, alerts_path, FLAGGED_PERIODS).drop(PERIOD_DATE, BATCH)


def alarm_batch_writer(
    means_path: str,
    alerts_path: str,
    recent_path: str,
    threshold: float = 80.0,
    periods_in_row: int = 2,
    period_seconds: int = PERIOD_SECONDS,
):
    """The ``foreachBatch`` function of the alarm: store the closed periods, then flag them.

    Each micro-batch leaves the recent periods in a folder of ``recent_path``
    named by its id, where the next one finds them.
    """
    span = (periods_in_row - 1) * period_seconds

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        closed = batch.withColumn(PERIOD_DATE, utc_date(F.col("period_start"))).persist()
        try:
            write_batch(closed, means_path, batch_id, PERIOD_DATE)
            periods = closed.select("host", "period_start", "avg_value")
            if batch_id > 0:
                periods = periods.unionByName(spark.read.schema(RECENT_PERIODS).parquet(f"{recent_path}/{batch_id - 1}"))
            last = periods.select(F.max(F.unix_seconds("period_start"))).scalar()
            recent = periods.where(F.unix_seconds("period_start") > last - span)
            recent.coalesce(1).write.mode("overwrite").parquet(f"{recent_path}/{batch_id}")
            flagged = sustained_breaches(periods, threshold, periods_in_row, period_seconds).join(
                closed.select("host", "period_start"), ["host", "period_start"], "left_semi"
            )
            write_batch(
                flagged.withColumn(PERIOD_DATE, utc_date(F.col("period_start"))), alerts_path, batch_id, PERIOD_DATE
            )
        finally:
            closed.unpersist()

    return write


def start_cpu_alarm(
    samples: DataFrame,
    means_path: str,
    alerts_path: str,
    checkpoint: str,
    metric: str = "cpu_utilization",
    threshold: float = 80.0,
    periods_in_row: int = 2,
    lateness: str = LATENESS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Starts the alarm: closed CPU periods go to ``means_path``, flags to ``alerts_path``.

    The recent periods that streaks across batches need lie beside the checkpoint.
    """
    means = period_means_stream(samples.where(F.col("metric") == metric), lateness, keys=("host",))
    return (
        means.writeStream.foreachBatch(alarm_batch_writer(means_path, alerts_path, f"{checkpoint.rstrip('/')}-recent", threshold, periods_in_row))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
