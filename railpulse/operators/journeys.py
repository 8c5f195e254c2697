"""From stored timetables to one departure-delay fact per run.

The delay of a run is measured at its origin: the first stop, by array
position, whose type is exactly ``DEPARTURE``.  The terminus (last exact
``ARRIVAL``) only supplies a station code.  A missing actual time falls back
to the schedule *before* parsing, so a run that never reported leaving looks
punctual, while a malformed actual time drops the run.

Stops are picked with higher-order array functions on each fetch before any
shuffle, so only a handful of small fields (not the stop arrays) travel
through the "latest fetch per run" aggregation and the join with sighted runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.functions.stops import first_departure, last_arrival
from railpulse.functions.times import actual_or_scheduled, delay_minutes, parse_instant
from railpulse.operators.runs import distinct_runs
from railpulse.operators.timetables import RUN_DATE, RUN_TRAIN, run_key_columns, sighted
from railpulse.schemas import FACT_COLUMNS, RUN_KEYS


def journey_summary(timetables: DataFrame) -> DataFrame:
    """Per fetch: run key, fetch time and the two selected stops."""
    stops = F.col("timeTableRows")
    return timetables.select(
        *run_key_columns(),
        "fetched_at",
        F.struct(
            "trainNumber",
            "trainType",
            "departureDate",
            "fetched_at",
            (F.coalesce(F.size(stops), F.lit(0)) > 0).alias("has_stops"),
            first_departure(stops).alias("origin"),
            last_arrival(stops).alias("terminus"),
        ).alias("journey"),
    )


def latest_journeys(timetables: DataFrame) -> DataFrame:
    """Per run: the stop selection of its latest fetch, one row per run."""
    return (
        journey_summary(timetables)
        .groupBy(RUN_TRAIN, RUN_DATE)
        .agg(F.max_by("journey", "fetched_at").alias("journey"))
        .select(RUN_TRAIN, RUN_DATE, "journey.*")
    )


def payload_journeys(payloads: DataFrame) -> DataFrame:
    """Per run: the stop selection of its latest successful lookup response.

    ``payloads`` holds successful responses with the requested run key, the
    request time, the response id and the decoded ``payload``; the latest
    request wins and ties go to the larger response id.
    """
    stops = F.col("payload.timeTableRows")
    journey = F.struct(
        F.col("payload.trainNumber").alias("trainNumber"),
        F.col("payload.trainType").alias("trainType"),
        F.col("payload.departureDate").alias("departureDate"),
        F.col("requested_at").alias("fetched_at"),
        (F.coalesce(F.size(stops), F.lit(0)) > 0).alias("has_stops"),
        first_departure(stops).alias("origin"),
        last_arrival(stops).alias("terminus"),
    )
    return (
        payloads.groupBy(RUN_TRAIN, RUN_DATE)
        .agg(F.max_by(journey, F.struct("requested_at", "response_id")).alias("journey"))
        .select(RUN_TRAIN, RUN_DATE, "journey.*")
    )


def is_valid_journey() -> Column:
    """Both a departure stop and an arrival stop were found.

    The structs are tested, not their station codes, so a NULL code passes.
    """
    return F.col("origin").isNotNull() & F.col("terminus").isNotNull()


def settled_runs(timetables: DataFrame) -> DataFrame:
    """Keys of the runs whose timetable gives a delay that rests on a reported departure.

    ``timetables`` has one row per run, as the archive does.
    """
    journeys = with_delay(valid_journeys(journey_summary(timetables).select(RUN_TRAIN, RUN_DATE, "journey.*")))
    settled = known_delays(journeys).where(F.col("origin.actualTime").isNotNull())
    return settled.select(F.col(RUN_TRAIN).alias("trainNumber"), F.col(RUN_DATE).alias("departureDate"))


def valid_journeys(journeys: DataFrame) -> DataFrame:
    """Keeps journeys with both a departure stop and an arrival stop."""
    return journeys.where(is_valid_journey())


def journey_endpoints(journeys: DataFrame) -> DataFrame:
    """Adds origin and destination station codes from the selected stops."""
    return journeys.withColumn("departureStation", F.col("origin.stationShortCode")).withColumn(
        "destinationStation", F.col("terminus.stationShortCode")
    )


def with_delay(journeys: DataFrame) -> DataFrame:
    """Adds parsed origin times and the whole-minute departure delay."""
    scheduled = F.col("origin.scheduledTime")
    actual = actual_or_scheduled(F.col("origin.actualTime"), scheduled)
    return (
        journey_endpoints(journeys)
        .withColumn("scheduled_time_ts", parse_instant(scheduled))
        .withColumn("actual_time_ts", parse_instant(actual))
        .withColumn("delay_minutes", delay_minutes(F.col("actual_time_ts"), F.col("scheduled_time_ts")))
    )


def known_delays(facts: DataFrame) -> DataFrame:
    """Drops runs whose delay could not be computed; zero and negative stay."""
    return facts.where(F.col("delay_minutes").isNotNull())


def project_facts(df: DataFrame, keep_date: bool = False) -> DataFrame:
    """The seven fact columns, plus the run's departure date when asked."""
    cols = list(FACT_COLUMNS)
    if keep_date:
        cols.append(F.col(RUN_DATE).alias("departureDate"))
    return df.select(*cols)


def facts_from_journeys(journeys: DataFrame, keep_date: bool = False) -> DataFrame:
    """Valid journeys with a known delay, as fact rows."""
    return project_facts(known_delays(with_delay(valid_journeys(journeys))), keep_date)


def delay_facts(positions: DataFrame, timetables: DataFrame, keep_date: bool = False) -> DataFrame:
    """One departure-delay fact per sighted run with a usable latest timetable."""
    journeys = sighted(latest_journeys(timetables), distinct_runs(positions))
    return facts_from_journeys(journeys, keep_date)


def endpoints_report(timetables: DataFrame) -> DataFrame:
    """Per run's latest fetch with both stops: station codes and raw origin times."""
    return valid_journeys(journey_endpoints(latest_journeys(timetables))).select(
        "trainNumber",
        "departureDate",
        "departureStation",
        "destinationStation",
        F.col("origin.scheduledTime").alias("origin_scheduled"),
        F.col("origin.actualTime").alias("origin_actual"),
    )


def rejection_reason() -> Column:
    """First reason a journey yields no fact, or NULL when it yields one."""
    return (
        F.when(~F.col("has_stops"), F.lit("no_stops"))
        .when(F.col("origin").isNull(), F.lit("no_departure"))
        .when(F.col("terminus").isNull(), F.lit("no_arrival"))
        .when(F.col("origin.scheduledTime").isNull(), F.lit("no_scheduled_time"))
        .when(F.col("delay_minutes").isNull(), F.lit("bad_time"))
    )


def invalid_journeys(timetables: DataFrame) -> DataFrame:
    """Runs whose latest timetable yields no fact, with the first reason why."""
    return (
        with_delay(latest_journeys(timetables))
        .withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("trainNumber", "departureDate", "reason")
    )


def run_outcomes(positions: DataFrame, timetables: DataFrame) -> DataFrame:
    """Per position key group: sightings, its latest journey and delay.

    Groups with a NULL key part are kept (they count as positions) but never
    match a timetable.  Grouping both sides by the run key lets the join
    reuse the aggregation's partitioning instead of shuffling again.
    """
    groups = positions.groupBy(*RUN_KEYS).agg(F.count(F.lit(1)).alias("n_positions"))
    journeys = with_delay(latest_journeys(timetables)).select(
        RUN_TRAIN,
        RUN_DATE,
        F.lit(True).alias("has_timetable"),
        is_valid_journey().alias("is_valid"),
        *[c for c in FACT_COLUMNS if c not in RUN_KEYS],
        F.col("trainNumber").alias("timetable_train"),
    )
    cond = (groups["trainNumber"] == journeys[RUN_TRAIN]) & (groups["departureDate"] == journeys[RUN_DATE])
    return groups.join(journeys, cond, "left").select(
        groups["trainNumber"].alias("run_train"),
        groups["departureDate"].alias("run_date"),
        "n_positions",
        F.coalesce(F.col("has_timetable"), F.lit(False)).alias("has_timetable"),
        F.coalesce(F.col("is_valid"), F.lit(False)).alias("is_valid"),
        F.col("timetable_train").alias("trainNumber"),
        *[c for c in FACT_COLUMNS if c not in RUN_KEYS],
    )


STAGES = ["positions", "distinct_runs", "timetables_found", "valid_journeys", "facts"]


def stage_totals(outcomes: DataFrame) -> DataFrame:
    """One row with the count of every stage, from ``run_outcomes``."""
    is_run = F.col("run_train").isNotNull() & F.col("run_date").isNotNull()
    return outcomes.agg(
        F.coalesce(F.sum("n_positions"), F.lit(0)).cast("long").alias("positions"),
        F.count_if(is_run).alias("distinct_runs"),
        F.count_if(is_run & F.col("has_timetable")).alias("timetables_found"),
        F.count_if(is_run & F.col("is_valid")).alias("valid_journeys"),
        F.count_if(is_run & F.col("is_valid") & F.col("delay_minutes").isNotNull()).alias("facts"),
    )


def stage_rows(totals: DataFrame) -> DataFrame:
    """Turns the one-row stage totals into (stage, n_rows) rows."""
    pairs = ", ".join(f"'{s}', {s}" for s in STAGES)
    return totals.selectExpr(f"stack({len(STAGES)}, {pairs}) as (stage, n_rows)")


def stage_counts(positions: DataFrame, timetables: DataFrame) -> DataFrame:
    """Row counts at each stage of the delay facts job, never increasing."""
    return stage_rows(stage_totals(run_outcomes(positions, timetables)))


def facts_of_outcomes(outcomes: DataFrame, keep_date: bool = False) -> DataFrame:
    """The fact rows of ``run_outcomes``."""
    facts = outcomes.where(
        F.col("run_train").isNotNull()
        & F.col("run_date").isNotNull()
        & F.col("is_valid")
        & F.col("delay_minutes").isNotNull()
    )
    cols = list(FACT_COLUMNS)
    if keep_date:
        cols.append(F.col("run_date").alias("departureDate"))
    return facts.select(*cols)


def refetch_pending_runs(timetables: DataFrame, horizon: str = "2 days") -> DataFrame:
    """Runs whose origin has no actual time yet and is recent enough to refetch.

    "Now" is the latest fetch time in the table, evaluated as a scalar
    subquery (a partial-then-final global max) inside the same plan.
    """
    now = timetables.select(F.max("fetched_at")).scalar()
    scheduled = parse_instant(F.col("origin.scheduledTime"))
    return (
        latest_journeys(timetables)
        .where(F.col("origin").isNotNull() & F.col("origin.actualTime").isNull())
        .withColumn("scheduled_time_ts", scheduled)
        .where(F.col("scheduled_time_ts") >= now - F.expr(f"INTERVAL {horizon}"))
        .select("trainNumber", "departureDate", "scheduled_time_ts", "fetched_at")
    )


__all__ = [
    "STAGES",
    "delay_facts",
    "endpoints_report",
    "facts_from_journeys",
    "facts_of_outcomes",
    "invalid_journeys",
    "journey_endpoints",
    "journey_summary",
    "known_delays",
    "latest_journeys",
    "payload_journeys",
    "project_facts",
    "refetch_pending_runs",
    "run_outcomes",
    "stage_counts",
    "stage_rows",
    "stage_totals",
    "valid_journeys",
    "with_delay",
]
