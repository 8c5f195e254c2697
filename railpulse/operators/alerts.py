"""Host metric period means and the sustained-threshold alarm.

Periods are epoch-aligned tumbling windows ``[k*p, (k+1)*p)`` of the reading
time.  A period breaches when its mean is strictly above the threshold, and
is flagged when it and the ``n - 1`` periods right before it all breach; a
period without a mean (no reading, or only NULL values) ends a streak.

Consecutive periods are matched without a per-host window: every breaching
period vouches for itself and the next ``n - 1`` periods, and a grouping on
(host, period) counts the vouchers.  Work is spread by (host, period), so one
busy host never lands in a single task, and the same code runs over a table
that a stream keeps appending to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD_SECONDS = 300


def period_means(samples: DataFrame, period_seconds: int = PERIOD_SECONDS, keys=("host", "metric")) -> DataFrame:
    """Readings and mean value per key and period.

    ``n_samples`` counts every reading (NULL values too); ``avg_value`` is the
    mean of the non-NULL values, NULL when there is none.
    """
    window = F.window("ts", f"{period_seconds} seconds")
    return (
        samples.groupBy(*keys, window.alias("period"))
        .agg(F.count(F.lit(1)).alias("n_samples"), F.avg("value").alias("avg_value"))
        .select(
            *keys,
            F.col("period.start").alias("period_start"),
            F.col("period.end").alias("period_end"),
            "n_samples",
            "avg_value",
        )
    )


def sustained_breaches(
    periods: DataFrame,
    threshold: float = 80.0,
    periods_in_row: int = 2,
    period_seconds: int = PERIOD_SECONDS,
    keys=("host",),
) -> DataFrame:
    """Periods whose mean and the previous ``periods_in_row - 1`` means exceed ``threshold``.

    ``periods`` holds one row per key and period with ``period_start`` and
    ``avg_value``.  Returns the keys, ``period_start``, ``period_end``,
    ``avg_value`` and ``prev_avg_value`` (the mean of the period before).
    """
    if periods_in_row < 1:
        raise ValueError("periods_in_row must be at least 1")
    period_micros = period_seconds * 1_000_000
    hot = periods.where(F.col("avg_value") > threshold).select(*keys, "period_start", "avg_value")
    vouchers = hot.select(
        *keys,
        F.explode(F.sequence(F.lit(0), F.lit(periods_in_row - 1))).alias("lag"),
        "period_start",
        "avg_value",
    ).select(
        *keys,
        "lag",
        F.timestamp_micros(F.unix_micros("period_start") + F.col("lag") * period_micros).alias("target"),
        "avg_value",
    )
    vouchers = vouchers.withColumn("in_streak", F.lit(True))
    if periods_in_row == 1:
        # A lone breach still reports the mean before it, breaching or not.
        previous = periods.where(F.col("avg_value").isNotNull()).select(
            *keys,
            F.lit(1).alias("lag"),
            F.timestamp_micros(F.unix_micros("period_start") + period_micros).alias("target"),
            "avg_value",
            F.lit(False).alias("in_streak"),
        )
        vouchers = vouchers.unionByName(previous)
    return (
        vouchers.groupBy(*keys, "target")
        .agg(
            F.count_if(F.col("in_streak")).alias("n"),
            F.max(F.when(F.col("in_streak") & (F.col("lag") == 0), F.col("avg_value"))).alias("avg_value"),
            F.max(F.when(F.col("lag") == 1, F.col("avg_value"))).alias("prev_avg_value"),
        )
        .where((F.col("n") == periods_in_row) & F.col("avg_value").isNotNull())
        .select(
            *keys,
            F.col("target").alias("period_start"),
            F.timestamp_micros(F.unix_micros("target") + period_micros).alias("period_end"),
            "avg_value",
            "prev_avg_value",
        )
    )


def cpu_alarm(
    samples: DataFrame,
    metric: str = "cpu_utilization",
    threshold: float = 80.0,
    periods_in_row: int = 2,
    period_seconds: int = PERIOD_SECONDS,
) -> DataFrame:
    """Host periods breaching ``threshold`` for ``periods_in_row`` periods in a row."""
    means = period_means(samples.where(F.col("metric") == metric), period_seconds, keys=("host",))
    return sustained_breaches(means, threshold, periods_in_row, period_seconds, keys=("host",))
