"""The repeatable refresh: ask again about every run whose delay isn't certain yet.

A run is settled once its archived timetable gives a delay and the origin's
actual departure was reported.  All other runs seen so far are looked up: new
ones, those whose lookup failed, and those that had not left when last asked.
Answers replace the archived timetables, and the facts of their departure dates
are rebuilt, so a delay that was missing or assumed corrects itself.

The archive is written last.  A pass that is interrupted leaves its runs
unsettled there, and the next pass asks about them again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators.journeys import facts_from_journeys, latest_journeys, settled_runs
from railpulse.operators.lookup import Transport, fetch_into_log
from railpulse.operators.runs import lookup_requests
from railpulse.operators.timetables import RUN_DATE, RUN_TRAIN, successful_payloads
from railpulse.plans.delay_facts import replace_facts_of_dates
from railpulse.schemas import DATED_FACTS, RUN_KEYS, TIMETABLES
from railpulse.sources.archive import merged_dates, read_archive, replace_dates
from railpulse.storage import checkpoint_root, create_table

log = logging.getLogger(__name__)


def answered_timetables(answers: DataFrame) -> DataFrame:
    """Successful lookups as rows of the timetables table, under the run that was asked for."""
    return successful_payloads(answers).select(
        F.col(RUN_TRAIN).cast("int").alias("trainNumber"),
        F.col(RUN_DATE).alias("departureDate"),
        F.col("requested_at").alias("fetched_at"),
        "payload.trainType",
        "payload.timeTableRows",
    )


def refresh_unsettled_runs(
    spark: SparkSession,
    positions: DataFrame,
    transport: Transport,
    archive_path: str,
    log_path: str,
    facts_path: str,
    partitions: int = 8,
    batch: str | None = None,
) -> dict:
    """Looks up every unsettled run of ``positions`` and updates the archive and the facts by date.

    The archive, the lookup log and the facts are made where they don't exist
    yet.  ``batch`` names the pass, so that calling again after a crash with the
    same name repeats no stored request.  Dates without an answer stay as they
    are.  Returns how many runs were asked about and how many were answered.
    """
    checkpoint_root(spark)
    create_table(spark, TIMETABLES, archive_path, "departureDate")
    create_table(spark, DATED_FACTS, facts_path, "departureDate")
    settled = settled_runs(read_archive(spark, archive_path))
    unsettled = lookup_requests(positions).join(settled, RUN_KEYS, "left_anti")
    answers = fetch_into_log(spark, unsettled, transport, log_path, partitions, batch)
    answered = answered_timetables(answers).checkpoint()
    counts = {"requested": answers.count(), "answered": answered.count()}
    log.info("refresh: %s", counts)
    if counts["answered"]:
        merged = merged_dates(spark, archive_path, answered)
        dates = answered.select("departureDate").distinct()
        replace_facts_of_dates(facts_from_journeys(latest_journeys(merged), keep_date=True).checkpoint(), dates, facts_path)
        replace_dates(merged, archive_path)
    return counts
