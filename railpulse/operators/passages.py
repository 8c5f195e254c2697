"""Where trains were, measured against their timetables.

A stop counts once both its scheduled and its actual time are known.  Each run
is reduced to its counted stops in the order they were passed, and a sighting is
looked up among the stops of its own run.  So sightings and runs meet by an
equal key, and no range join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.stops import DEPARTURE
from railpulse.functions.times import delay_minutes, parse_instant
from railpulse.operators.runs import has_run_key
from railpulse.operators.timetables import RUN_DATE, RUN_TRAIN, latest_value_per_run
from railpulse.schemas import RUN_KEYS

# Sightings of one run that a task takes on; a run with more is shared out.
SHARE_ROWS = 1_000_000


def passed_stops(stops: Column) -> Column:
    """The counted stops in the order they were passed, those at the same instant in list order.

    Each has ``passed_at``, ``place`` (index in the list), ``station``,
    ``type``, ``delay`` in minutes and ``next_station`` (the next in the list).
    """

    def passage(stop: Column, place: Column) -> Column:
        actual, scheduled = parse_instant(stop["actualTime"]), parse_instant(stop["scheduledTime"])
        return F.struct(
            actual.alias("passed_at"),
            place.alias("place"),
            stop["stationShortCode"].alias("station"),
            stop["type"].alias("type"),
            delay_minutes(actual, scheduled).alias("delay"),
            F.get(stops, place + 1)["stationShortCode"].alias("next_station"),
        )

    known = F.filter(F.transform(stops, passage), lambda p: p["passed_at"].isNotNull() & p["delay"].isNotNull())
    return F.array_sort(known)


def last_passed(passages: Column, moment: Column) -> Column:
    """The last stop passed at or before ``moment``; NULL before the first one and for a NULL moment."""
    return F.try_element_at(F.filter(passages, lambda p: p["passed_at"] <= moment), F.lit(-1))


def run_passages(timetables: DataFrame) -> DataFrame:
    """The passed stops of every run's latest timetable, found before anything is shuffled."""
    return latest_value_per_run(timetables, passed_stops(F.col("timeTableRows")), "passages")


def with_last_passed(positions: DataFrame, timetables: DataFrame, share_rows: int = SHARE_ROWS) -> DataFrame:
    """Every row of ``positions`` with ``stop``, the last stop its train had passed at ``position_time``.

    A run with over ``share_rows`` sightings is split into shares, each with a
    copy of the run's few stops, so no task gets all of a busy train.  There is
    at most one such run for each ``share_rows`` rows, which keeps their list
    small enough to broadcast.  Rows that name no run are spread out as well.
    """
    runs = positions.where(has_run_key()).groupBy(*RUN_KEYS).agg(F.ceil(F.count(F.lit(1)) / share_rows).alias("_shares"))
    busy = F.broadcast(runs.where(F.col("_shares") > 1).select(F.struct(*RUN_KEYS).alias("_run"), "_shares"))

    spread = F.xxhash64("captured_at", "position_time")
    share = F.when(has_run_key(), F.pmod(spread, F.coalesce("_shares", F.lit(1)))).otherwise(spread)
    seen = (
        positions.join(busy, F.struct(*RUN_KEYS) == F.col("_run"), "left")
        .withColumn("_share", share)
        .drop("_run", "_shares")
    )
    stops = (
        run_passages(timetables)
        .join(busy, F.struct(F.col(RUN_TRAIN).alias("trainNumber"), F.col(RUN_DATE).alias("departureDate")) == F.col("_run"), "left")
        .select(
            RUN_TRAIN,
            RUN_DATE,
            "passages",
            F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_shares", F.lit(1)) - 1)).alias("_stops_share"),
        )
    )
    same = (
        (seen["trainNumber"] == stops[RUN_TRAIN])
        & (seen["departureDate"] == stops[RUN_DATE])
        & (seen["_share"] == stops["_stops_share"])
    )
    return (
        seen.join(stops, same, "left")
        .withColumn("stop", last_passed(F.col("passages"), F.col("position_time")))
        .drop(RUN_TRAIN, RUN_DATE, "passages", "_share", "_stops_share")
    )


def delay_at_positions(positions: DataFrame, timetables: DataFrame, share_rows: int = SHARE_ROWS) -> DataFrame:
    """How late each train was wherever it was seen; as many rows as ``positions``.

    The delay is that of the last stop passed, in whole minutes.  It is NULL
    before the first one, and for rows without a run, a time or a timetable.
    """
    coordinates = F.col("location.coordinates")
    columns = ["trainNumber", "departureDate", "captured_at", "position_time"]
    places = positions.select(*columns, F.get(coordinates, 0).alias("longitude"), F.get(coordinates, 1).alias("latitude"))
    return with_last_passed(places, timetables, share_rows).select(
        *columns,
        "longitude",
        "latitude",
        F.col("stop.station").alias("stationShortCode"),
        F.col("stop.delay").alias("delay_minutes"),
    )


def halts_between_stations(positions: DataFrame, timetables: DataFrame, share_rows: int = SHARE_ROWS) -> DataFrame:
    """Every halt on the open line: an unbroken series of sightings at speed 0 after one departure.

    Sightings of a run at the same instant are one, with their largest speed.
    They are combined before the shuffle, so repeated polls cost nothing there.
    """
    run = Window.partitionBy(*RUN_KEYS).orderBy("position_time")
    sightings = (
        positions.where(has_run_key() & F.col("position_time").isNotNull() & F.col("speed").isNotNull())
        .groupBy(*RUN_KEYS, "position_time")
        .agg(F.max("speed").alias("speed"))
        .withColumn("captured_at", F.col("position_time"))
    )
    halted = (F.col("speed") == 0) & (F.col("stop.type") == DEPARTURE)
    placed = with_last_passed(sightings, timetables, share_rows).withColumn("at", F.when(halted, F.col("stop.place")))
    # A series begins wherever the place after which the train stands still changes.
    begins = F.col("at").isNotNull() & ~F.col("at").eqNullSafe(F.lag("at").over(run))
    series = placed.withColumn("begins", begins).withColumn("halt", F.count_if("begins").over(run)).where(F.col("at").isNotNull())
    return (
        series.groupBy(*RUN_KEYS, "halt")
        .agg(
            F.min("position_time").alias("halt_start"),
            F.max("position_time").alias("halt_end"),
            F.count(F.lit(1)).alias("n_sightings"),
            F.any_value("stop.station").alias("fromStation"),
            F.any_value("stop.next_station").alias("toStation"),
        )
        .drop("halt")
    )
