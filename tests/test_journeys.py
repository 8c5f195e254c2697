"""Journey rules on hand-built timetables: which stop, which time, which delay."""

import datetime as dt

import pytest

from railpulse.operators import journeys
from railpulse.schemas import POSITIONS, TIMETABLES

DAY = "2024-03-01"
FETCHED = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)


def stop(kind, station, scheduled, actual):
    def at(t):
        return None if t is None else f"{DAY}T{t}Z" if "." in t or t == "junk" else f"{DAY}T{t}.000Z"

    types = {"D": "DEPARTURE", "A": "ARRIVAL"}
    actual_text = "junk" if actual == "junk" else at(actual)
    return (station, types[kind], at(scheduled), actual_text)


# (stops, expected (origin, destination, delay) or None when dropped, reason when dropped)
CASES = {
    1: ([stop("D", "AAA", "08:00:00", "08:05:00"), stop("A", "BBB", "09:00:00", "09:30:00")], ("AAA", "BBB", 5), None),
    2: (
        [
            stop("D", "AAA", "08:00:00", "08:02:00"),
            stop("A", "BBB", None, None),
            stop("D", "BBB", "08:32:00", "08:50:00"),
            stop("A", "CCC", None, None),
        ],
        ("AAA", "CCC", 2),
        None,
    ),
    3: ([stop("D", "AAA", "08:00:00", None), stop("A", "BBB", None, None)], ("AAA", "BBB", 0), None),
    4: ([stop("D", "AAA", "08:00:00", "08:00:59"), stop("A", "BBB", None, None)], ("AAA", "BBB", 0), None),
    5: ([stop("D", "AAA", "08:00:00", "08:01:59"), stop("A", "BBB", None, None)], ("AAA", "BBB", 1), None),
    6: ([stop("D", "AAA", "08:00:00", "07:58:01"), stop("A", "BBB", None, None)], ("AAA", "BBB", -1), None),
    7: ([stop("D", "AAA", "08:00:00.900", "08:01:00.100"), stop("A", "BBB", None, None)], ("AAA", "BBB", 1), None),
    8: ([stop("D", "AAA", "08:00:00", "08:05:00")], None, "no_arrival"),
    9: ([stop("A", "BBB", "09:00:00", "09:05:00")], None, "no_departure"),
    10: ([], None, "no_stops"),
    11: (None, None, "no_stops"),
    12: ([stop("D", "AAA", None, "08:05:00"), stop("A", "BBB", None, None)], None, "no_scheduled_time"),
    13: ([stop("D", "AAA", "08:00:00", "junk"), stop("A", "BBB", None, None)], None, "bad_time"),
    14: (
        [stop("D", "BBB", "09:00:00", "09:03:00"), stop("D", "AAA", "08:00:00", "08:10:00"), stop("A", "CCC", None, None)],
        ("BBB", "CCC", 3),
        None,
    ),
    15: ([stop("A", "AAA", None, None), stop("D", "AAA", "08:00:00", "08:01:00")], ("AAA", "AAA", 1), None),
    16: ([stop("D", None, "08:00:00", "08:04:00"), stop("A", "BBB", None, None)], (None, "BBB", 4), None),
    # lower-cased types are not departures or arrivals
    17: ([("AAA", "departure", f"{DAY}T08:00:00.000Z", None), stop("A", "BBB", None, None)], None, "no_departure"),
}


@pytest.fixture(scope="module")
def tables(spark):
    tts = spark.createDataFrame(
        [(n, DAY, FETCHED, "X", stops) for n, (stops, _, _) in CASES.items()], TIMETABLES
    )
    positions = spark.createDataFrame(
        [(n, DAY, FETCHED, None, None, None, None, 2024, 3, 1) for n in CASES] * 2, POSITIONS
    )
    return positions, tts


def test_facts_follow_the_journey_rules(tables):
    positions, tts = tables
    got = {
        r.trainNumber: (r.departureStation, r.destinationStation, r.delay_minutes)
        for r in journeys.delay_facts(positions, tts).collect()
    }
    expected = {n: exp for n, (_, exp, _) in CASES.items() if exp is not None}
    assert got == expected


def test_rejected_runs_carry_the_first_reason(tables):
    _, tts = tables
    got = {r.trainNumber: r.reason for r in journeys.invalid_journeys(tts).collect()}
    assert got == {n: reason for n, (_, exp, reason) in CASES.items() if exp is None}


def test_latest_fetch_wins(spark):
    early = dt.datetime(2024, 3, 1, 9, tzinfo=dt.timezone.utc)
    late = dt.datetime(2024, 3, 2, 9, tzinfo=dt.timezone.utc)
    rows = [
        (1, DAY, early, "X", [stop("D", "AAA", "08:00:00", None), stop("A", "BBB", None, None)]),
        (1, DAY, late, "X", [stop("D", "AAA", "08:00:00", "08:07:30"), stop("A", "BBB", None, None)]),
        (1, DAY, late, "X", [stop("D", "AAA", "08:00:00", "08:07:30"), stop("A", "BBB", None, None)]),
    ]
    tts = spark.createDataFrame(rows, TIMETABLES)
    positions = spark.createDataFrame([(1, DAY, late, None, None, None, None, 2024, 3, 1)], POSITIONS)
    facts = journeys.delay_facts(positions, tts).collect()
    assert [(f.trainNumber, f.delay_minutes) for f in facts] == [(1, 7)]


def test_stage_counts_never_increase(tables):
    positions, tts = tables
    counts = dict(journeys.stage_counts(positions, tts).collect())
    assert list(counts) == journeys.STAGES
    assert counts == {
        "positions": 2 * len(CASES),
        "distinct_runs": len(CASES),
        "timetables_found": len(CASES),
        "valid_journeys": 12,
        "facts": 10,
    }


def test_runs_without_key_are_never_runs(spark):
    positions = spark.createDataFrame(
        [
            (None, None, FETCHED, None, None, None, None, 2024, 3, 1),
            (5, None, FETCHED, None, None, None, None, 2024, 3, 1),
            (5, DAY, FETCHED, None, None, None, None, 2024, 3, 1),
        ],
        POSITIONS,
    )
    tts = spark.createDataFrame([(5, DAY, FETCHED, "X", CASES[1][0])], TIMETABLES)
    counts = dict(journeys.stage_counts(positions, tts).collect())
    assert counts["positions"] == 3 and counts["distinct_runs"] == 1 and counts["facts"] == 1
