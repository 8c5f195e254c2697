"""The network's sections: a departure and the arrival that follows it in a timetable."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.functions.stops import ARRIVAL, DEPARTURE
from railpulse.functions.times import parse_instant
from railpulse.operators.timetables import RUN_DATE, RUN_TRAIN, latest_value_per_run

# How long after an arrival a passenger can take the next train.
SHORTEST_CHANGE, LONGEST_CHANGE = dt.timedelta(minutes=5), dt.timedelta(minutes=60)


def run_sections(stops: Column) -> Column:
    """Every section of a stop list: its place, both stations, and the instants at which it was due and done.

    Times that are missing or malformed are NULL; an actual time is never
    replaced by the scheduled one.
    """

    def section(stop: Column, place: Column) -> Column:
        following = F.get(stops, place + 1)

        return F.when(
            (stop["type"] == DEPARTURE) & (following["type"] == ARRIVAL),
            F.struct(
                place.alias("place"),
                stop["stationShortCode"].alias("fromStation"),
                following["stationShortCode"].alias("toStation"),
                parse_instant(stop["scheduledTime"]).alias("departure_due"),
                parse_instant(stop["actualTime"]).alias("departed"),
                parse_instant(following["scheduledTime"]).alias("arrival_due"),
                parse_instant(following["actualTime"]).alias("arrived"),
            ),
        )

    return F.filter(F.transform(stops, section), lambda s: s.isNotNull())


def latest_sections(timetables: DataFrame) -> DataFrame:
    """One row per section of every run's latest timetable, with the run's key."""
    sections = latest_value_per_run(timetables, run_sections(F.col("timeTableRows")), "sections")
    return sections.select(RUN_TRAIN, RUN_DATE, F.inline("sections"))


def section_time_lost(timetables: DataFrame) -> DataFrame:
    """Trips and mean seconds lost between each station and the next, negative where time is made up.

    The time lost is the delay on arrival minus the delay on departure, each in
    whole seconds of the clock.
    Sections with an unknown time don't count; a NULL station is one of its own.
    """
    arrived, arrival_due, departed, departure_due = map(F.unix_seconds, ("arrived", "arrival_due", "departed", "departure_due"))
    lost = (arrived - arrival_due) - (departed - departure_due)
    return (
        latest_sections(timetables)
        .select("fromStation", "toStation", lost.alias("lost"))
        .where(F.col("lost").isNotNull())
        .groupBy("fromStation", "toStation")
        .agg(F.count(F.lit(1)).alias("n_trips"), F.avg("lost").alias("avg_lost_seconds"))
    )


def next_trains(sections: DataFrame) -> DataFrame:
    """The earliest train to each next station for every moment at which some train is due at a station.

    ``first`` is the earliest and ``other`` the earliest of another run, for
    passengers who arrive on the first one themselves.  Of the trains due at one
    moment only two can be either, so what an arrival looks through is
    bounded by the clock, however many trains there are.
    """

    def hour(moment: Column) -> Column:
        return F.floor(F.unix_seconds(moment) / 3600)

    def first_two(trains: Column) -> Column:
        """The first of sorted ``trains`` and the first of another run."""
        first = F.get(trains, 0)
        others = F.filter(trains, lambda t: (t[RUN_TRAIN] != first[RUN_TRAIN]) | (t[RUN_DATE] != first[RUN_DATE]))
        return F.filter(F.array(first, F.get(others, 0)), lambda t: t.isNotNull())

    train = F.struct("departure_due", RUN_TRAIN, RUN_DATE, "place", "departed")
    departures = (
        sections.where(F.col("departure_due").isNotNull())
        .groupBy(F.col("fromStation").alias("viaStation"), F.col("toStation").alias("onward"), "departure_due")
        .agg(F.array_sort(F.collect_list(train)).alias("trains"))
        .select("viaStation", "onward", first_two(F.col("trains")).alias("trains"), hour(F.col("departure_due")).alias("hour"))
        # A change can reach into the next hour, so each hour also has the trains of the one after.
        .select("viaStation", "onward", "trains", F.explode(F.array(F.col("hour"), F.col("hour") - 1)).alias("hour"))
        .groupBy("viaStation", "onward", "hour")
        .agg(F.array_sort(F.flatten(F.collect_list("trains"))).alias("trains"))
    )
    earliest, latest = F.col("arrival_due") + F.lit(SHORTEST_CHANGE), F.col("arrival_due") + F.lit(LONGEST_CHANGE)
    moments = (
        sections.where(F.col("arrival_due").isNotNull())
        .select(F.col("toStation").alias("viaStation"), "arrival_due")
        .distinct()
        .withColumn("hour", hour(earliest))
    )
    in_time = F.filter("trains", lambda t: t["departure_due"].between(earliest, latest))
    return (
        moments.join(departures, ["viaStation", "hour"])
        .select("viaStation", "arrival_due", "onward", in_time.alias("trains"))
        .select("viaStation", "arrival_due", "onward", first_two(F.col("trains")).alias("trains"))
        .where(F.size("trains") > 0)
        .select("viaStation", "arrival_due", "onward", F.get("trains", 0).alias("first"), F.get("trains", 1).alias("other"))
    )


def missed_connections(timetables: DataFrame) -> DataFrame:
    """How often passengers who change trains miss the next one, by where they come from, change and go.

    Whoever arrives can take another run's earliest train to each next station,
    due 5 to 60 minutes after the arrival was; ties go to the smaller train
    number, date and place.  The train is missed if it left before the arrival.
    """
    sections = latest_sections(timetables).where(F.col("fromStation").isNotNull() & F.col("toStation").isNotNull())
    arrivals = sections.where(F.col("arrived").isNotNull()).select(
        RUN_TRAIN, RUN_DATE, "fromStation", F.col("toStation").alias("viaStation"), "arrival_due", "arrived"
    )
    own = (F.col("first")[RUN_TRAIN] == F.col(RUN_TRAIN)) & (F.col("first")[RUN_DATE] == F.col(RUN_DATE))
    return (
        arrivals.join(next_trains(sections), ["viaStation", "arrival_due"])
        .where(F.col("fromStation") != F.col("onward"))
        .select("fromStation", "viaStation", "onward", "arrived", F.when(own, F.col("other.departed")).otherwise(F.col("first.departed")).alias("departed"))
        .where(F.col("departed").isNotNull())
        .groupBy("fromStation", "viaStation", F.col("onward").alias("toStation"))
        .agg(F.count(F.lit(1)).alias("n_connections"), F.count_if(F.col("departed") < F.col("arrived")).alias("n_missed"))
    )
