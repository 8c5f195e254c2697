"""Train runs sighted in landed positions.

A run is the pair (trainNumber, departureDate).  Positions repeat a run many
times (one row per poll, re-delivered polls, stale re-reports), so every
operator here collapses sightings with a grouping that Spark combines on the
map side first: a run seen a million times costs one row per map task in the
shuffle, which keeps a hot train from landing on one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.schemas import RUN_KEYS

# A departure date is text of exactly this shape that names a real date.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def has_run_key() -> Column:
    """True when both parts of the run key are present."""
    return F.col("trainNumber").isNotNull() & F.col("departureDate").isNotNull()


def project_run_keys(positions: DataFrame) -> DataFrame:
    """Keep only the two key columns."""
    return positions.select(*RUN_KEYS)


def distinct_runs(positions: DataFrame) -> DataFrame:
    """One row per run with both key parts present, text compared as stored."""
    return project_run_keys(positions).where(has_run_key()).distinct()


def lookup_path(departure_date: Column, train_number: Column) -> Column:
    """Request path ``trains/<date>/<number>``, the number in plain decimal."""
    return F.concat(F.lit("trains/"), departure_date, F.lit("/"), train_number.cast("string"))


def lookup_requests(positions: DataFrame) -> DataFrame:
    """The request path the timetable lookup issues for every distinct run."""
    return distinct_runs(positions).withColumn(
        "request_path", lookup_path(F.col("departureDate"), F.col("trainNumber"))
    )


def is_calendar_date(text: Column) -> Column:
    """True for ``yyyy-MM-dd`` text naming a real calendar date."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.coalesce(
        text.rlike(ISO_DATE) & (F.date_format(parsed, "yyyy-MM-dd") == text), F.lit(False)
    )


def quarantine_positions(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split positions into (bad rows with a ``reason``, good rows unchanged).

    A row is bad when a key part is NULL (``missing_key``) or the departure
    date is not a real ``yyyy-MM-dd`` date (``bad_date``).  Both outputs are
    filters of one projection, so each is a single narrow pass.
    """
    reason = F.when(~has_run_key(), F.lit("missing_key")).when(
        ~is_calendar_date(F.col("departureDate")), F.lit("bad_date")
    )
    tagged = positions.withColumn("reason", reason)
    bad = tagged.where(F.col("reason").isNotNull())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    return bad, good


def capture_date_predicate(start: dt.date, end: dt.date) -> Column:
    """Predicate on the ``year``/``month``/``day`` landing partition columns.

    Written as one simple comparison group per calendar month so that it
    prunes partitions of a landed folder and pushes down to Parquet row
    groups of an unpartitioned table alike.
    """
    if end < start:
        return F.lit(False)
    terms = []
    cursor = start
    while cursor <= end:
        month_end = (cursor.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        last = min(end, month_end)
        terms.append(
            (F.col("year") == cursor.year)
            & (F.col("month") == cursor.month)
            & (F.col("day") >= cursor.day)
            & (F.col("day") <= last.day)
        )
        cursor = last + dt.timedelta(days=1)
    predicate = terms[0]
    for term in terms[1:]:
        predicate = predicate | term
    return predicate


def runs_for_capture_dates(positions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Runs sighted in landing partitions from ``start`` to ``end`` inclusive.

    Counts sightings and the first and last capture time per run.
    """
    return (
        positions.where(capture_date_predicate(start, end))
        .where(has_run_key())
        .groupBy(*RUN_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_sightings"),
            F.min("captured_at").alias("first_captured_at"),
            F.max("captured_at").alias("last_captured_at"),
        )
    )


def runs_without_timetable(positions: DataFrame, timetables: DataFrame) -> DataFrame:
    """Sighted runs with no stored timetable row at all, ready to be looked up."""
    stored = timetables.select(
        F.col("trainNumber").cast("long").alias("trainNumber"), "departureDate"
    ).distinct()
    return distinct_runs(positions).join(stored, RUN_KEYS, "left_anti")
