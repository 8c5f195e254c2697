"""The batch job: positions -> distinct runs -> stored timetables -> delay facts.

One pass computes, per position key group, the sightings, the latest
journey of the run and its delay (``run_outcomes``).  That per-run table is
checkpointed to the shared checkpoint folder, which cuts the lineage (a lost
executor does not rescan positions) and lets the stage counts and the facts
write both read it without recomputation.  The job refuses to write when no
run has a timetable, so a failed lookup never replaces good output with nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from railpulse.operators.journeys import (
    delay_facts,
    facts_from_journeys,
    facts_of_outcomes,
    is_valid_journey,
    payload_journeys,
    run_outcomes,
    stage_totals,
)
from railpulse.operators.lookup import Transport, fetch_into_log
from railpulse.operators.runs import distinct_runs, lookup_requests
from railpulse.operators.timetables import sighted, successful_payloads
from railpulse.schemas import POSITIONS, RESPONSES, TIMETABLES
from railpulse.sources.facts_store import empty_dates, stored_dates, write_facts, write_facts_by_date
from railpulse.sources.raw_positions import LANDED_OBJECT, scan_positions
from railpulse.storage import checkpoint_root, rows_with_keys

log = logging.getLogger(__name__)


class NothingToWrite(RuntimeError):
    """Raised before any write when no sighted run has a timetable."""


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Returns ``df`` when it has a row, else raises before anything is written."""
    if df.isEmpty():
        raise NothingToWrite(f"no {what}; output left as it was")
    return df


def read_positions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Positions with an explicit schema: a Parquet table or the raw JSON folder."""
    if fmt == "json":
        return scan_positions(spark, path, schema=LANDED_OBJECT)
    return spark.read.schema(POSITIONS).parquet(path)


def build_delay_facts(
    spark: SparkSession,
    positions_path: str,
    timetables_path: str,
    output_path: str,
    positions_format: str = "parquet",
) -> dict:
    """Builds the facts and overwrites ``output_path``; returns the stage counts."""
    checkpoint_root(spark)
    positions = read_positions(spark, positions_path, positions_format)
    timetables = spark.read.schema(TIMETABLES).parquet(timetables_path)
    outcomes = run_outcomes(positions, timetables).checkpoint()
    counts = stage_totals(outcomes).first().asDict()
    log.info("delay facts stages: %s", counts)
    if counts["timetables_found"] == 0:
        raise NothingToWrite("no sighted run has a stored timetable; output left as it was")
    write_facts(facts_of_outcomes(outcomes), output_path)
    return counts


def build_delay_facts_from_responses(
    spark: SparkSession,
    positions_path: str,
    responses_path: str,
    output_path: str,
    positions_format: str = "parquet",
) -> int:
    """The same facts from the stored lookup log; returns the number of runs answered.

    Each sighted run uses its latest successful response (ties go to the
    larger response id).  Runs with a NULL key are never matched.
    """
    checkpoint_root(spark)
    positions = read_positions(spark, positions_path, positions_format)
    responses = spark.read.schema(RESPONSES).parquet(responses_path)
    journeys = sighted(payload_journeys(successful_payloads(responses)), distinct_runs(positions)).checkpoint()
    require_rows(journeys, "sighted run has a successful lookup")
    write_facts(facts_from_journeys(journeys), output_path)
    return journeys.count()


def build_delay_facts_by_lookup(
    spark: SparkSession, raw_path: str, transport: Transport, log_path: str, output_path: str, partitions: int = 8
) -> dict:
    """The whole batch job: landed positions, one lookup for each run, the stored log, the facts.

    Every outcome is appended to the lookup log at ``log_path`` and the facts
    come from those stored rows, so nothing is requested twice.  Returns the
    counts of positions, runs, timetables found and valid journeys.
    """
    checkpoint_root(spark)
    seen = Observation()
    positions = scan_positions(spark, raw_path).observe(seen, F.count(F.lit(1)).alias("positions"))
    answers = fetch_into_log(spark, lookup_requests(positions), transport, log_path, partitions)
    journeys = payload_journeys(successful_payloads(answers)).checkpoint()
    found = journeys.agg(F.count(F.lit(1)).alias("found"), F.count_if(is_valid_journey()).alias("valid")).first()
    counts = {
        "positions": seen.get["positions"],
        "distinct_runs": answers.count(),
        "timetables_found": found["found"],
        "valid_journeys": found["valid"],
    }
    log.info("delay facts stages: %s", counts)
    require_rows(journeys, "lookup succeeded")
    write_facts(facts_from_journeys(journeys), output_path)
    return counts


def refresh_facts_by_date(positions: DataFrame, timetables: DataFrame, changed: DataFrame, path: str) -> DataFrame:
    """Rebuilds in full every departure date of ``changed`` fetches.

    Facts of those dates are recomputed from all of ``timetables`` and
    replace the date partitions whole; a stored date left without any fact
    is emptied; other dates keep their files.  Returns the dates rebuilt
    (column departureDate).
    """
    spark = positions.sparkSession
    checkpoint_root(spark)
    dates = changed.select("departureDate").where(F.col("departureDate").isNotNull()).distinct().checkpoint()
    facts = delay_facts(
        rows_with_keys(positions, "departureDate", dates),
        rows_with_keys(timetables, "departureDate", dates),
        keep_date=True,
    ).checkpoint()
    replace_facts_of_dates(facts, dates, path)
    return dates


def replace_facts_of_dates(facts: DataFrame, dates: DataFrame, path: str) -> None:
    """Stores ``facts`` in place of all stored facts of ``dates``; a date without any is emptied."""
    spark = facts.sparkSession
    write_facts_by_date(facts, path)
    vanished = stored_dates(spark, path, dates).join(facts.select("departureDate").distinct(), "departureDate", "left_anti")
    empty_dates(spark, path, vanished)


def upsert_facts_by_date(
    spark: SparkSession,
    positions: DataFrame,
    timetables: DataFrame,
    path: str,
    last_run: dt.datetime,
) -> DataFrame:
    """Incremental refresh: rebuild the dates touched by fetches after ``last_run``."""
    changed = timetables.where(F.col("fetched_at") > F.lit(last_run))
    return refresh_facts_by_date(positions, timetables, changed, path)
