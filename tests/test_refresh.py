"""The repeatable refresh against a made-up service whose answers change between passes."""

import datetime as dt
import json

from tests.fake_service import FakeTransport, timetable
from expected import normalise
from railpulse.operators import lookup
from railpulse.operators.lookup import fetch_into_log
from railpulse.operators.runs import lookup_requests
from railpulse.plans.refresh import refresh_unsettled_runs
from railpulse.schemas import POSITIONS
from railpulse.sources.archive import read_archive
from railpulse.sources.facts_store import read_facts_by_date

SEEN = dt.datetime(2026, 3, 5, 9, tzinfo=dt.timezone.utc)
DAY, NEXT = "2026-03-05", "2026-03-06"


def positions(spark, runs):
    return spark.createDataFrame([(n, d, SEEN, None, None, None, None, 2026, 3, 5) for n, d in runs], POSITIONS)


def answer(number, date, delay_s=None, **changes):
    body = timetable(number, date, delay_s=delay_s or 0) | changes
    if delay_s is None and body["timeTableRows"]:
        del body["timeTableRows"][0]["actualTime"]
    return 200, json.dumps([body]), None


def test_missing_delays_correct_themselves(spark, scratch):
    places = [f"{scratch}/{name}" for name in ("archive", "log", "facts")]

    def refresh(runs, answers):
        service = FakeTransport({f"trains/{date}/{number}": reply for (number, date), reply in answers.items()})
        return refresh_unsettled_runs(spark, positions(spark, runs), service, *places, partitions=2)

    def facts():
        return {(r.trainNumber, r.departureDate): r.delay_minutes for r in read_facts_by_date(spark, places[2]).collect()}

    runs = [(1, DAY), (2, DAY), (3, DAY), (4, NEXT), (None, DAY)]
    assert refresh(runs, {}) == {"requested": 4, "answered": 0} and facts() == {}
    first = {(1, DAY): answer(1, DAY, 120), (2, DAY): answer(2, DAY), (4, NEXT): answer(4, NEXT)}
    assert refresh(runs, first) == {"requested": 4, "answered": 3}
    assert facts() == {(1, DAY): 2, (2, DAY): 0, (4, NEXT): 0}
    # Run 1 is settled, so its new answer is never asked for; run 4 is cancelled, which empties its date.
    second = {(1, DAY): answer(1, DAY, 540), (2, DAY): answer(2, DAY, 300), (3, DAY): answer(3, DAY, 60), (4, NEXT): answer(4, NEXT, timeTableRows=[])}
    assert refresh(runs, second) == {"requested": 3, "answered": 3}
    assert facts() == {(1, DAY): 2, (2, DAY): 5, (3, DAY): 1}
    before = normalise(read_archive(spark, places[0]).drop("fetched_at").collect())
    assert refresh(runs, second) == {"requested": 1, "answered": 1}
    assert facts() == {(1, DAY): 2, (2, DAY): 5, (3, DAY): 1}
    assert normalise(read_archive(spark, places[0]).drop("fetched_at").collect()) == before
    log = spark.read.parquet(places[1]).groupBy("status").count().collect()
    assert {r["status"]: r["count"] for r in log} == {404: 5, 200: 7}


def test_an_interrupted_lookup_repeats_no_stored_request(spark, scratch, monkeypatch):
    monkeypatch.setattr(lookup, "TASK_REQUESTS", 2)
    runs = positions(spark, [(n, DAY) for n in range(10)])
    asked = spark.sparkContext.accumulator(0)

    class Service(FakeTransport):
        """Answers every request and counts them; breaks down at train ``broken``."""

        def __init__(self, broken):
            object.__setattr__(self, "broken", broken)

        def open(self):
            def get(path):
                if path.endswith(f"/{self.broken}"):
                    raise RuntimeError("made-up breakdown")
                asked.add(1)
                return 404, None, None

            return get

    try:
        fetch_into_log(spark, lookup_requests(runs), Service(7), f"{scratch}/log", 2, batch="evening")
        raise AssertionError("the breakdown went unnoticed")
    except Exception as error:
        assert "made-up breakdown" in str(error)
    stored = spark.read.parquet(f"{scratch}/log").count()
    before = asked.value
    assert fetch_into_log(spark, lookup_requests(runs), Service(None), f"{scratch}/log", 2, batch="evening").count() == 10
    assert asked.value - before == 10 - stored
