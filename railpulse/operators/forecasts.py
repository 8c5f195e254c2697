"""Forecasts how late a train will reach each later stop, from how late it left.

Earlier runs teach one straight line per time ahead, in quarter hours: the delay
on arrival against the delay at the origin.  The sums behind the lines are
aggregated by Spark, so learning takes one pass, and the model has at most a
hundred rows, whatever it was learned from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.functions.stops import ARRIVAL, DEPARTURE
from railpulse.functions.times import parse_instant
from railpulse.operators.timetables import latest_value_per_run

QUARTER_HOUR = 15 * 60
# Stops further ahead than a day share one line.
MOST_QUARTERS = 96
# Fewer arrivals than this teach no line of their own.
FEWEST_ARRIVALS = 50


def _delay(stop: Column) -> Column:
    return F.unix_seconds(parse_instant(stop["actualTime"])) - F.unix_seconds(parse_instant(stop["scheduledTime"]))


def later_arrivals(timetables: DataFrame) -> DataFrame:
    """Every arrival after the origin in each run's latest timetable.

    Returns trainNumber, departureDate, origin_delay, stop_index,
    stationShortCode, quarters (scheduled quarter hours from the origin) and
    arrival_delay; delays are in seconds and NULL where a time is unknown.
    """
    stops = F.col("timeTableRows")
    place = F.array_position(F.transform(stops, lambda s: F.coalesce(s["type"], F.lit(""))), DEPARTURE).cast("int") - 1
    origin = F.get(stops, place)

    def arrival(stop: Column, index: Column) -> Column:
        ahead = F.unix_seconds(parse_instant(stop["scheduledTime"])) - F.unix_seconds(parse_instant(origin["scheduledTime"]))
        return F.when(
            (index > place) & (stop["type"] == ARRIVAL),
            F.struct(
                index.alias("stop_index"),
                stop["stationShortCode"].alias("stationShortCode"),
                F.when(ahead < 0, 0).when(ahead >= MOST_QUARTERS * QUARTER_HOUR, MOST_QUARTERS)
                .otherwise(F.floor(ahead / QUARTER_HOUR)).alias("quarters"),
                _delay(stop).alias("arrival_delay"),
            ),
        )

    later = F.when(place >= 0, F.filter(F.transform(stops, arrival), lambda a: a.isNotNull()))
    run = F.struct("trainNumber", "departureDate", _delay(origin).alias("origin_delay"), later.alias("later"))
    return latest_value_per_run(timetables, run, "run").select(
        "run.trainNumber", "run.departureDate", "run.origin_delay", F.inline("run.later")
    )


def learned_delays(arrivals: DataFrame) -> DataFrame:
    """The model: for each time ahead, and NULL for all together, slope and intercept of the arrival delay."""
    known = arrivals.where(F.col("origin_delay").isNotNull() & F.col("arrival_delay").isNotNull())
    slope = F.coalesce(F.regr_slope("arrival_delay", "origin_delay"), F.lit(0.0))
    return (
        known.rollup("quarters")
        .agg(
            F.count(F.lit(1)).alias("n_arrivals"),
            slope.alias("slope"),
            (F.avg("arrival_delay") - slope * F.avg("origin_delay")).alias("intercept"),
        )
        .where(F.col("quarters").isNull() | (F.col("n_arrivals") >= FEWEST_ARRIVALS))
        .groupBy("quarters")
        .agg(*[F.max_by(c, "n_arrivals").alias(c) for c in ("slope", "intercept")], F.max("n_arrivals").alias("n_arrivals"))
    )


def forecast_arrivals(arrivals: DataFrame, model: DataFrame) -> DataFrame:
    """``arrivals`` of runs that have left their origin, with forecast_seconds, how late each will be.

    A time ahead that the model doesn't know takes the line of all arrivals;
    without any model the delay at the origin is carried on.
    """
    lines = model.select(F.coalesce("quarters", F.lit(-1)).alias("line"), "slope", "intercept")
    # At most one row for each quarter hour of a day.
    own = F.broadcast(lines.select(F.col("line").alias("quarters"), F.struct("slope", "intercept").alias("own")))
    common = lines.where(F.col("line") == -1).select(F.struct("slope", "intercept")).scalar()
    left = arrivals.where(F.col("origin_delay").isNotNull()).join(own, "quarters", "left")
    line = F.coalesce("own", common, F.struct(F.lit(1.0).alias("slope"), F.lit(0.0).alias("intercept")))
    return left.withColumn("line", line).select(
        "trainNumber",
        "departureDate",
        "stop_index",
        "stationShortCode",
        (F.col("line.slope") * F.col("origin_delay") + F.col("line.intercept")).alias("forecast_seconds"),
        "origin_delay",
        "arrival_delay",
    )


def forecast_errors(forecasts: DataFrame, learned_from: DataFrame) -> DataFrame:
    """Mean absolute error in seconds of the forecasts, of carrying the origin's delay on, and of the mean delay learned."""
    mean = learned_from.select(F.avg("arrival_delay")).scalar()
    actual = F.col("arrival_delay")
    return forecasts.where(actual.isNotNull()).agg(
        F.count(F.lit(1)).alias("n_stops"),
        F.avg(F.abs(F.col("forecast_seconds") - actual)).alias("forecast_error"),
        F.avg(F.abs(F.col("origin_delay") - actual)).alias("carried_on_error"),
        F.avg(F.abs(mean - actual)).alias("mean_delay_error"),
    )
