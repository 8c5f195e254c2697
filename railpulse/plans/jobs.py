"""Batch runners: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet dataset per table (``positions``,
``snapshots``, ``timetables``, ``responses``, ``delay_facts``,
``metric_samples``).  Runners that write put their output in a fresh folder
under the session's checkpoint folder and return it read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators import alerts, forecasts, journeys, passages, reports, runs, sections, timetables
from railpulse.operators.lookup import HttpTransport, UnconfiguredTransport, fetch_into_log
from railpulse.plans.delay_facts import (
    build_delay_facts,
    build_delay_facts_from_responses,
    refresh_facts_by_date,
)
from railpulse.schemas import (
    DATED_FACTS,
    METRIC_SAMPLES,
    POSITIONS,
    RESPONSES,
    SNAPSHOTS,
    TIMETABLES,
)
from railpulse.sources import archive, facts_store, snapshots
from railpulse.sources.compaction import compact_raw_store
from railpulse.sources.raw_positions import scan_positions
from railpulse.storage import read_table, table_path, work_dir

log = logging.getLogger(__name__)

UTC = dt.timezone.utc

# Parameters of the standard runs.
CAPTURE_RANGE = (dt.date(2026, 3, 10), dt.date(2026, 3, 16))
ARCHIVE_SPLIT = dt.datetime(2026, 3, 20, tzinfo=UTC)
REFRESH_CUTOFF = dt.datetime(2026, 3, 20, tzinfo=UTC)
FORECAST_FROM = "2026-03-22"
REFETCH_HORIZON = "2 days"
LOOKUP_SERVICE_CONF = "railpulse.lookup.baseUrl"


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positions table under ``data_dir``."""
    return read_table(spark, data_dir, "positions", POSITIONS)


def _timetables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored timetables under ``data_dir``."""
    return read_table(spark, data_dir, "timetables", TIMETABLES)


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lookup log under ``data_dir``."""
    return read_table(spark, data_dir, "responses", RESPONSES)


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The polled payloads under ``data_dir``."""
    return read_table(spark, data_dir, "snapshots", SNAPSHOTS)


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored delay facts under ``data_dir``."""
    return read_table(spark, data_dir, "delay_facts", DATED_FACTS)


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host metric readings under ``data_dir``."""
    return read_table(spark, data_dir, "metric_samples", METRIC_SAMPLES)


# ------------------------------------------------------------------ the job


def build_delay_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the batch job into a fresh folder and returns the facts written."""
    out = work_dir(spark, "delay-facts")
    build_delay_facts(spark, table_path(data_dir, "positions"), table_path(data_dir, "timetables"), out)
    return facts_store.read_facts(spark, out)


def build_delay_facts_from_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job fed from the stored lookup log; returns the facts written."""
    out = work_dir(spark, "delay-facts-from-responses")
    build_delay_facts_from_responses(
        spark, table_path(data_dir, "positions"), table_path(data_dir, "responses"), out
    )
    return facts_store.read_facts(spark, out)


def stage_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of the batch job (positions, runs, timetables found, valid journeys, facts)."""
    return journeys.stage_counts(_positions(spark, data_dir), _timetables(spark, data_dir))


def top_routes_from_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: positions and stored timetables to the fifteen most delayed routes."""
    facts = journeys.delay_facts(_positions(spark, data_dir), _timetables(spark, data_dir))
    return reports.top_delayed_routes(facts)


def upsert_facts_by_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run up to the cutoff, then a refresh of the dates fetched after it."""
    out = work_dir(spark, "facts-by-date")
    positions, tts = _positions(spark, data_dir), _timetables(spark, data_dir)
    first = journeys.delay_facts(positions, tts.where(F.col("fetched_at") <= F.lit(REFRESH_CUTOFF)), keep_date=True)
    facts_store.write_facts_by_date(first, out)
    refresh_facts_by_date(positions, tts, tts.where(F.col("fetched_at") > F.lit(REFRESH_CUTOFF)), out)
    return facts_store.read_facts_by_date(spark, out).select(
        "trainNumber",
        "departureDate",
        "trainType",
        "departureStation",
        "destinationStation",
        "scheduled_time_ts",
        "actual_time_ts",
        "delay_minutes",
    )


# ------------------------------------------------------------ runs, lookups


def distinct_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per train run sighted in positions."""
    return runs.distinct_runs(_positions(spark, data_dir))


def lookup_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request path the timetable lookup issues for every sighted run."""
    return runs.lookup_requests(_positions(spark, data_dir))


def quarantine_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits positions into a table of rows that name no run, which is returned, and one of all others."""
    bad, good = runs.quarantine_positions(_positions(spark, data_dir))
    out = work_dir(spark, "checked-positions")
    good.write.parquet(f"{out}/accepted")
    bad.write.parquet(f"{out}/quarantined")
    return spark.read.parquet(f"{out}/quarantined")


def runs_for_capture_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs sighted in the standard capture-date range, with sightings and first and last capture."""
    return runs.runs_for_capture_dates(_positions(spark, data_dir), *CAPTURE_RANGE)


def runs_without_timetable_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sighted runs with no stored timetable, to be looked up."""
    return runs.runs_without_timetable(_positions(spark, data_dir), _timetables(spark, data_dir))


def run_timetables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored timetable of every sighted run."""
    sighted_runs = runs.distinct_runs(_positions(spark, data_dir))
    return timetables.run_timetables(sighted_runs, _timetables(spark, data_dir))


def journey_endpoints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and terminus of each run's latest timetable, with the raw origin times."""
    return journeys.endpoints_report(_timetables(spark, data_dir))


def invalid_journeys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes runs rejected by the journey rules to a quarantine table."""
    out = work_dir(spark, "rejected-journeys")
    journeys.invalid_journeys(_timetables(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def refetch_pending_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose origin has no actual time yet and that are recent enough to look up again."""
    return journeys.refetch_pending_runs(_timetables(spark, data_dir), REFETCH_HORIZON)


def delay_at_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each train was at every polled position."""
    return passages.delay_at_positions(_positions(spark, data_dir), _timetables(spark, data_dir))


def halts_between_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every halt of a train between two stations."""
    return passages.halts_between_stations(_positions(spark, data_dir), _timetables(spark, data_dir))


def section_time_lost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time lost between each station and the next."""
    return sections.section_time_lost(_timetables(spark, data_dir))


def missed_connections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each connection between trains is missed."""
    return sections.missed_connections(_timetables(spark, data_dir))


def forecast_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learns from runs before ``FORECAST_FROM``, stores the model, and forecasts the arrivals of all others.

    Logs the error beside those of two simple forecasts, for stops whose actual time is known.
    """
    out = work_dir(spark, "arrival-forecast")
    forecasts.later_arrivals(_timetables(spark, data_dir)).write.parquet(f"{out}/arrivals")
    arrivals = spark.read.parquet(f"{out}/arrivals")
    earlier = arrivals.where(F.col("departureDate") < FORECAST_FROM)
    forecasts.learned_delays(earlier).coalesce(1).write.parquet(f"{out}/model")
    found = forecasts.forecast_arrivals(arrivals.where(F.col("departureDate") >= FORECAST_FROM), spark.read.parquet(f"{out}/model"))
    log.info("arrival forecast: %s", forecasts.forecast_errors(found, earlier).first().asDict())
    return found.drop("origin_delay", "arrival_delay")


def merge_timetable_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the archive from fetches up to the split, then merges the rest."""
    tts = _timetables(spark, data_dir)
    path = work_dir(spark, "timetable-archive")
    archive.write_archive(tts.where(F.col("fetched_at") <= F.lit(ARCHIVE_SPLIT)), path)
    archive.merge_into_archive(spark, path, tts.where(F.col("fetched_at") > F.lit(ARCHIVE_SPLIT)))
    return archive.read_archive(spark, path)


def decode_timetable_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful raw lookups decoded to typed timetables."""
    return timetables.decode_responses(_responses(spark, data_dir))


def lookup_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lookup requests and runs ended in each outcome, for monitoring."""
    return timetables.lookup_outcomes(_responses(spark, data_dir))


def lookup_failures_to_retry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs never answered with a usable timetable, with their attempt history."""
    return timetables.lookup_failures_to_retry(_responses(spark, data_dir))


def fetch_timetables_remote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Looks up every distinct sighted run from the configured timetable service.

    Every outcome (status, body or error) is stored once in a lookup log and
    returned from there.  The service base URL is read from the
    ``railpulse.lookup.baseUrl`` session setting; without it every request
    is recorded as failed.
    """
    base_url = spark.conf.get(LOOKUP_SERVICE_CONF, None)
    transport = HttpTransport(base_url, timeout=10.0) if base_url else UnconfiguredTransport()
    requests = runs.lookup_requests(_positions(spark, data_dir))
    log_path = work_dir(spark, "lookup-log")
    return fetch_into_log(spark, requests, transport, log_path, partitions=spark.sparkContext.defaultParallelism)


# ---------------------------------------------------------------- reports


def delay_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean late delay of every train type."""
    return reports.delay_by_type(_facts(spark, data_dir))


def top_delayed_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's ten most delayed train types."""
    return reports.top_delayed_types(_facts(spark, data_dir))


def route_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-delay statistics of every directed route."""
    return reports.route_stats(_facts(spark, data_dir))


def frequent_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes with at least three late runs."""
    return reports.frequent_routes(reports.route_stats(_facts(spark, data_dir)))


def top_delayed_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's fifteen most delayed routes."""
    return reports.top_delayed_routes(_facts(spark, data_dir))


def route_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's summary figures over the fifteen-route report."""
    return reports.route_summary(reports.top_delayed_routes(_facts(spark, data_dir)))


def route_chart_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten worst routes as the route chart plots them."""
    return reports.route_chart_series(reports.top_delayed_routes(_facts(spark, data_dir)))


def type_chart_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten train types with the highest mean delay as the type chart plots them."""
    return reports.type_chart_series(reports.top_delayed_types(_facts(spark, data_dir)))


def summary_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of the dashboard's summary tiles."""
    top = reports.top_delayed_routes(_facts(spark, data_dir))
    return reports.summary_labels(reports.route_summary(top))


def route_display_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen-route report as the dashboard table shows it."""
    return reports.route_display(reports.top_delayed_routes(_facts(spark, data_dir)))


def delay_class_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many departures left late, on time and early."""
    return reports.delay_class_counts(_facts(spark, data_dir))


# ----------------------------------------------------------------- alerts


def period_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute means of every host metric."""
    return alerts.period_means(_samples(spark, data_dir))


def cpu_alarm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host periods whose CPU mean stays above 80 for two periods in a row."""
    return alerts.cpu_alarm(_samples(spark, data_dir))


# -------------------------------------------------- collector and the store


def usable_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls worth landing: successful and with a non-empty array body."""
    return snapshots.usable_snapshots(_snapshots(spark, data_dir))


def decode_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reported train of every polled payload."""
    return snapshots.decode_snapshots(_snapshots(spark, data_dir))


def capture_partitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing partition values and file stamp of every poll."""
    return snapshots.capture_partition_values(_snapshots(spark, data_dir))


def landed_snapshot_rows(spark: SparkSession, path: str) -> DataFrame:
    """Landed polls read back in the columns of the collector's output."""
    return landed_positions_with_ids(spark, path).select(
        "snapshot_id", "captured_at", "trainNumber", "departureDate", "position_time", "year", "month", "day"
    )


def landed_positions_with_ids(spark: SparkSession, path: str) -> DataFrame:
    """Landed position objects under ``path`` with their poll id and capture date."""
    return scan_positions(spark, path).select(
        "snapshot_id",
        "captured_at",
        "trainNumber",
        "departureDate",
        "position_time",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("day").cast("int").alias("day"),
    )


def land_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands every usable poll once and returns the landed rows."""
    out = work_dir(spark, "raw-positions")
    snapshots.land_snapshots(_snapshots(spark, data_dir), out)
    return landed_snapshot_rows(spark, out)


def compact_raw_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands every usable poll and merges the small files, both twice, and returns what the store holds."""
    out = work_dir(spark, "raw-store")
    for _ in range(2):
        snapshots.land_snapshots(_snapshots(spark, data_dir), out)
        compact_raw_store(spark, out)
    coordinates = F.col("location.coordinates")
    return scan_positions(spark, out).select(
        "snapshot_id",
        "captured_at",
        "trainNumber",
        "departureDate",
        "position_time",
        "speed",
        "accuracy",
        F.get(coordinates, 0).alias("longitude"),
        F.get(coordinates, 1).alias("latitude"),
        "year",
        "month",
        "day",
    )


def export_facts_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the stored facts as CSV with a header and returns them read back."""
    out = work_dir(spark, "facts-csv")
    facts_store.export_csv(_facts(spark, data_dir), out)
    return facts_store.read_csv_export(spark, out)


def publish_facts_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers ``processed_data`` over the stored facts and reads it in full."""
    return facts_store.register_facts(spark, table_path(data_dir, "delay_facts"), "processed_data")


# What a caller of the SQL endpoint may ask: from which stations trains leave at least this many minutes late, by day.
LATE_DEPARTURES_SQL = """
SELECT date(scheduled_time_ts) AS day, departureStation, count(*) AS departures,
       count_if(delay_minutes >= :minutes) AS late, max(delay_minutes) AS longest_delay
FROM processed_data
GROUP BY ALL
HAVING late > 0
"""


def facts_sql_endpoint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs a caller's SQL over the registered facts table."""
    facts_store.register_facts(spark, table_path(data_dir, "delay_facts"), "processed_data")
    return facts_store.query_facts(spark, LATE_DEPARTURES_SQL, {"minutes": 5})

