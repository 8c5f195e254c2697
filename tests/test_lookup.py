"""Remote lookup with an in-process fake service; the lookup equals the stored log."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fake_service import FakeTransport, answers_for
from expected import normalise
from railpulse.operators import journeys
from railpulse.operators.lookup import decode_lookups, fetch_payloads, lookup_timetables
from railpulse.operators.runs import lookup_requests
from railpulse.operators.timetables import decode_responses
from railpulse.schemas import POSITIONS, RESPONSES
from railpulse.sources.facts_store import read_facts

DATE = "2026-03-05"
T = dt.datetime(2026, 3, 5, 9, tzinfo=dt.timezone.utc)


def positions(spark):
    rows = [(n, DATE, T, None, None, None, None, 2026, 3, 5) for n in range(1, 10)]
    rows += [(None, None, T, None, None, None, None, 2026, 3, 5), (1, None, T, None, None, None, None, 2026, 3, 5)]
    return spark.createDataFrame(rows * 2, POSITIONS)


def test_every_outcome_is_kept(spark):
    fetched = fetch_payloads(lookup_requests(positions(spark)), FakeTransport(answers_for(DATE)), partitions=3)
    rows = {r.trainNumber: (r.status, r.error) for r in fetched.collect()}
    assert sorted(rows) == list(range(1, 10))
    assert rows[6] == (429, None) and rows[8][0] is None and rows[8][1].startswith("ReadTimeout")
    assert rows[9] == (404, None)


def test_only_usable_first_objects_become_timetables(spark):
    tts = lookup_timetables(positions(spark), FakeTransport(answers_for(DATE)), partitions=2)
    got = {(r.trainNumber, r.trainType, len(r.timeTableRows)) for r in tts.collect()}
    assert got == {(1, "IC", 2), (2, "IC", 2)}


def test_remote_lookup_equals_stored_lookup_log(spark):
    fetched = fetch_payloads(lookup_requests(positions(spark)), FakeTransport(answers_for(DATE)), partitions=4)
    log = fetched.withColumn("response_id", F.monotonically_increasing_id())
    remote = decode_lookups(fetched)
    stored = decode_responses(log).drop("response_id").select("trainNumber", "trainType", "departureDate", "timeTableRows")
    assert normalise(remote.collect()) == normalise(stored.collect())


def test_lookup_feeds_the_delay_facts(spark):
    tts = lookup_timetables(positions(spark), FakeTransport(answers_for(DATE)), partitions=2).withColumn(
        "fetched_at", F.lit(T)
    )
    facts = {(r.trainNumber, r.delay_minutes) for r in journeys.delay_facts(positions(spark), tts).collect()}
    assert facts == {(1, 2), (2, 5)}


def test_stored_lookup_log_feeds_the_responses_job(spark, scratch):
    from railpulse.operators.lookup import fetch_into_log
    from railpulse.plans.delay_facts import build_delay_facts_from_responses
    from railpulse.schemas import RESPONSES

    log_path = f"{scratch}/log"
    log = fetch_into_log(spark, lookup_requests(positions(spark)), FakeTransport(answers_for(DATE)), log_path, 3)
    assert log.columns == RESPONSES.fieldNames()
    assert log.count() == 9
    positions_path, out = f"{scratch}/positions", f"{scratch}/facts"
    positions(spark).write.parquet(positions_path)
    build_delay_facts_from_responses(spark, positions_path, log_path, out)
    facts = {(r.trainNumber, r.departureStation, r.delay_minutes) for r in spark.read.parquet(out).collect()}
    assert facts == {(1, "AAA", 2), (2, "AAA", 5)}


def test_http_transport_records_unreachable_service(spark):
    from railpulse.operators.lookup import HttpTransport

    # ".invalid" never resolves, so no request leaves the machine
    transport = HttpTransport("http://timetables.invalid", timeout=2.0)
    fetched = fetch_payloads(lookup_requests(positions(spark)), transport, partitions=2).collect()
    assert len(fetched) == 9
    assert all(r.status is None and r.body is None and r.error for r in fetched)


def test_stored_lookup_does_not_request_again(spark, scratch):
    # counts requests through a made-up service that remembers nothing else
    counter = spark.sparkContext.accumulator(0)

    class CountingTransport(FakeTransport):
        def open(self):
            inner = FakeTransport.open(self)

            def get(path):
                counter.add(1)
                return inner(path)

            return get

    transport = CountingTransport(answers_for(DATE))
    tts = lookup_timetables(positions(spark), transport, partitions=2, log_path=f"{scratch}/log")
    first = sorted(r.trainNumber for r in tts.collect())
    second = sorted(r.trainNumber for r in tts.collect())
    assert first == second == [1, 2]
    assert counter.value == 9


def test_stop_fields_of_a_wrong_type_are_null(spark):
    # A made-up answer whose first station code is a number.
    body = '[{"trainNumber": 1, "timeTableRows": [{"stationShortCode": 5, "type": "DEPARTURE"}, null]}, 5]'
    log = spark.createDataFrame([(1, 1, DATE, T, 200, body, None)], RESPONSES)
    stops = decode_responses(log).first().timeTableRows
    assert (stops[0].stationShortCode, stops[0].type, stops[1]) == (None, "DEPARTURE", None)


def test_outcomes_are_stored_in_a_bounded_number_of_parts(spark, scratch, monkeypatch):
    from railpulse.operators import lookup

    monkeypatch.setattr(lookup, "TASK_REQUESTS", 1)
    requests = spark.range(40).selectExpr("id AS trainNumber", f"'{DATE}' AS departureDate", "concat('trains/', id) AS request_path")
    log = lookup.fetch_into_log(spark, requests, lookup.UnconfiguredTransport(), f"{scratch}/log", 1)
    assert log.count() == log.select("trainNumber").distinct().count() == 40
    assert 1 < len(log.inputFiles()) <= lookup.MOST_PARTS + 1  # one is of the empty table
