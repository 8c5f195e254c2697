"""Positions, halts and sections against timetables on hand-built rows."""

import datetime as dt

from expected import normalise
from railpulse.operators.passages import delay_at_positions, halts_between_stations
from railpulse.operators.sections import latest_sections, missed_connections, next_trains, section_time_lost
from railpulse.schemas import POSITIONS, TIMETABLES

UTC = dt.timezone.utc


def at(minute, second=0.0):
    return dt.datetime(2026, 3, 5, 8, tzinfo=UTC) + dt.timedelta(minutes=minute, seconds=second)


def text(moment):
    return None if moment is None else moment.strftime("%Y-%m-%dT%H:%M:%S.") + f"{moment.microsecond // 1000:03}Z"


def stop(station, kind, due, done):
    return station, kind, text(due), done if isinstance(done, str) else text(done)


def timetable(spark, number, *stops, fetched=0):
    return spark.createDataFrame([(number, "2026-03-05", at(fetched), "IC", list(stops))], TIMETABLES)


def seen(number, minute, speed=50, date="2026-03-05"):
    moment = None if minute is None else at(minute)
    return number, date, at(600), moment, speed, None, ("Point", [24.5, 60.1]), 2026, 3, 5


def test_delay_is_that_of_the_last_stop_passed(spark):
    run = timetable(
        spark, 1, stop("A", "DEPARTURE", at(0), at(2)), stop("B", "ARRIVAL", at(10), at(13)),
        stop("B", "DEPARTURE", at(11), at(13)), stop("C", "ARRIVAL", at(20), "unknown"), stop("D", "ARRIVAL", at(30), at(29)),
    )
    minutes = [1, 2, 12.9, 13, 25, 29, 900, None]
    rows = [seen(1, m) for m in minutes] + [seen(2, 5), seen(None, 5), seen(1, 5, date=None), seen(1, 2)]
    positions = spark.createDataFrame(rows, POSITIONS)
    expected = [None, ("A", 2), ("A", 2), ("B", 2), ("B", 2), ("D", -1), ("D", -1), None, None, None, None, ("A", 2)]
    wanted = normalise([(r[0], r[1], r[2], r[3], 24.5, 60.1, *(e or (None, None))) for r, e in zip(rows, expected)])
    # The second call splits the run into shares of three sightings.
    for share_rows in (1_000_000, 3):
        assert normalise(delay_at_positions(positions, run, share_rows).collect()) == wanted
    assert delay_at_positions(positions.limit(0), run).isEmpty()
    assert delay_at_positions(positions, run.limit(0)).where("stationShortCode is not null").isEmpty()


def test_any_other_sighting_ends_a_halt(spark):
    run = timetable(
        spark, 1, stop("A", "DEPARTURE", at(0), at(0)), stop("B", "ARRIVAL", at(20), at(20)), stop("B", "DEPARTURE", at(25), at(25)),
    )
    speeds = [(3, 0), (4, 0), (4, 0), (5, 9), (6, 0), (7, 0), (7, 3), (8, 0), (21, 0), (26, 0), (27, None), (28, 0)]
    positions = spark.createDataFrame([seen(1, minute, speed) for minute, speed in reversed(speeds)], POSITIONS)
    for share_rows in (1_000_000, 2):
        halts = halts_between_stations(positions, run, share_rows).orderBy("halt_start").collect()
        assert [tuple(h)[2:] for h in halts] == [
            (h.halt_start, h.halt_end, n, a, b)
            for h, (n, a, b) in zip(halts, [(2, "A", "B"), (1, "A", "B"), (1, "A", "B"), (2, "B", None)], strict=True)
        ]
        assert [h.halt_start.minute for h in halts] == [3, 6, 8, 26]


def test_only_sections_with_all_four_times_count(spark):
    old = timetable(spark, 1, stop("A", "DEPARTURE", at(0), at(0)), stop("B", "ARRIVAL", at(9), at(30)))
    new = timetable(
        spark, 1, stop("A", "DEPARTURE", at(0), at(1, 0.9)), stop("B", "ARRIVAL", at(9), at(12, 0.1)), stop("B", "DEPARTURE", at(10), None),
        stop(None, "ARRIVAL", at(20), at(20)), stop(None, "DEPARTURE", at(21), at(21)), stop("A", "ARRIVAL", at(30), at(29)),
        stop("A", "departure", at(31), at(31)), stop("B", "ARRIVAL", at(40), at(40)), fetched=5,
    )
    assert {tuple(r) for r in section_time_lost(old.union(new)).collect()} == {("A", "B", 1, 120.0), (None, "A", 1, -60.0)}


def test_a_connection_is_missed_by_a_fraction_of_a_second(spark):
    def arrival(number, done):
        return timetable(spark, number, stop("A", "DEPARTURE", at(0), at(0)), stop("B", "ARRIVAL", at(10), done))

    def onward(number, due, done, station="C"):
        return timetable(spark, number, stop("B", "DEPARTURE", at(due), done), stop(station, "ARRIVAL", at(due + 30), at(due + 30)))

    trains = (
        arrival(1, at(20, 0.5)).union(arrival(2, at(20, 0.4))).union(arrival(3, "late"))
        .union(onward(11, 14, at(30))).union(onward(13, 15, at(20, 0.4))).union(onward(14, 15, at(50))).union(onward(15, 40, at(41)))
        .union(onward(16, 71, at(71), "D")).union(onward(17, 70, at(70), "E")).union(onward(18, 20, at(5), "A"))
    )
    assert {tuple(r) for r in missed_connections(trains).collect()} == {("A", "B", "C", 2, 1), ("A", "B", "E", 2, 0)}


def test_of_trains_due_together_only_two_can_be_next(spark):
    def train(number, *stations):
        places = [stop(s, kind, at(10 * i), at(10 * i)) for i, (s, kind) in enumerate(stations)]
        return number, "2026-03-05", at(0), "IC", places

    through = [train(n, ("A", "DEPARTURE"), ("B", "ARRIVAL"), ("B", "DEPARTURE"), ("C", "ARRIVAL")) for n in range(1, 31)]
    trains = spark.createDataFrame(through, TIMETABLES)
    (row,) = next_trains(latest_sections(trains).where("fromStation = 'A' or toStation = 'C'")).where("viaStation = 'B'").collect()
    assert (row.first._run_train, row.other._run_train) == (1, 2)
    # Whoever arrives on train 1 changes to train 2, all others to train 1.
    assert [tuple(r) for r in missed_connections(trains).collect()] == [("A", "B", "C", 30, 0)]
