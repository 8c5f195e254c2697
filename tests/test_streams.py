"""Streams on small made-up inputs: restarts, lateness and cross-batch streaks."""

import datetime as dt
import json
import os

from expected import normalise
from railpulse.operators import alerts, reports
from railpulse.operators.runs import distinct_runs
from railpulse.plans.jobs import landed_snapshot_rows
from railpulse.schemas import DATED_FACTS, FACTS, METRIC_SAMPLES, POSITIONS, SNAPSHOTS, TIMETABLES
from railpulse.storage import create_table
from railpulse.streaming import read_stream
from railpulse.streaming.batches import BATCH
from railpulse.streaming.collector import start_snapshot_ingest
from railpulse.streaming.live_table import LiveTable, read_live_table
from railpulse.streaming.metrics import read_alarms, start_cpu_alarm, start_period_means
from railpulse.streaming.routes import start_route_stats
from railpulse.streaming.runs import (
    RUNS,
    read_new_runs,
    read_stream_facts,
    run_journeys,
    start_delay_facts,
    start_new_runs,
    store_new_runs,
)

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, 6, tzinfo=UTC)
D = "2026-03-01"


def add_file(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    finished = query.awaitTermination(300)
    query.stop()
    assert finished, "the stream did not catch up"


def position(n, date, at):
    return (n, date, at, at, None, None, None, at.year, at.month, at.day)


def test_new_runs_survive_a_restart(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/runs", f"{scratch}/ckpt"
    start = lambda: start_new_runs(read_stream(spark, src, POSITIONS, 1), out, ckpt)
    add_file(spark, src, [position(1, D, T0), position(2, D, T0 + dt.timedelta(hours=1)), position(None, None, T0)], POSITIONS)
    run(start())
    add_file(spark, src, [position(1, D, T0 + dt.timedelta(hours=2)), position(3, D, T0 + dt.timedelta(days=3))], POSITIONS)
    run(start())
    # run 4 is more than two days behind everything read before it; run 2 is known for as long
    add_file(spark, src, [position(4, D, T0), position(2, D, T0 + dt.timedelta(days=3, hours=1))], POSITIONS)
    run(start())
    run(start())
    got = sorted(r.trainNumber for r in read_new_runs(spark, out).collect())
    assert got == [1, 2, 3, 4]


def test_a_busy_run_sends_one_row_per_task_and_a_repeated_batch_finds_the_same(spark, scratch):
    path = f"{scratch}/runs"
    create_table(spark, RUNS, path, "departureDate", BATCH)
    busy = spark.createDataFrame([position(1, D, T0)] * 1000 + [position(2, "", T0)], POSITIONS)
    plan = distinct_runs(busy)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") == 2  # combined before and after the exchange
    for _ in range(2):
        assert sorted(map(tuple, store_new_runs(busy, 5, path).collect())) == [(1, D), (2, "")]
    assert store_new_runs(busy, 6, path).isEmpty()
    assert read_new_runs(spark, path).count() == 2


def test_fact_stream_equals_batch_facts(spark, scratch):
    stops = [
        ("AAA", "DEPARTURE", f"{D}T08:00:00.000Z", f"{D}T08:03:10.000Z"),
        ("BBB", "ARRIVAL", f"{D}T09:00:00.000Z", None),
    ]
    tts = spark.createDataFrame([(n, D, T0, "IC", stops) for n in (1, 2, 3)], TIMETABLES)
    journeys = run_journeys(tts)
    src, out, ckpt = f"{scratch}/src", f"{scratch}/facts", f"{scratch}/ckpt"
    add_file(spark, src, [position(1, D, T0), position(1, D, T0), position(2, D, T0)], POSITIONS)
    run(start_delay_facts(read_stream(spark, src, POSITIONS, 1), journeys, out, ckpt))
    add_file(spark, src, [position(2, D, T0 + dt.timedelta(minutes=5)), position(5, D, T0)], POSITIONS)
    run(start_delay_facts(read_stream(spark, src, POSITIONS, 1), journeys, out, ckpt))
    run(start_delay_facts(read_stream(spark, src, POSITIONS, 1), journeys, out, ckpt))
    stored = read_stream_facts(spark, out)
    rows = sorted((r.trainNumber, r.departureStation, r.destinationStation, r.delay_minutes) for r in stored.collect())
    assert rows == [(1, "AAA", "BBB", 3), (2, "AAA", "BBB", 3)]
    assert stored.columns == FACTS.fieldNames()


def reading(i, host, at, value, metric="cpu_utilization"):
    return (i, host, metric, at, value, at)


def test_alarm_flags_streaks_across_batches_and_restarts(spark, scratch):
    means = [90, 81, 80, 95, None, 99, 99, 99]
    src, ckpt = f"{scratch}/src", f"{scratch}/ckpt"
    periods, flags = f"{scratch}/periods", f"{scratch}/alerts"
    rows = []
    for k, mean in enumerate(means):
        at = T0 + dt.timedelta(seconds=300 * k + 10)
        if mean is not None:
            rows.append([reading(k, "edge-1", at, float(mean)), reading(100 + k, "edge-1", at, None, "memory_used")])
    start = lambda: start_cpu_alarm(read_stream(spark, src, METRIC_SAMPLES, 1), periods, flags, ckpt)
    for batch in rows[:4]:
        add_file(spark, src, batch, METRIC_SAMPLES)
    run(start())
    for batch in rows[4:]:
        add_file(spark, src, batch, METRIC_SAMPLES)
    # made-up heartbeat reading that moves event time past the last period
    add_file(spark, src, [reading(999, None, T0 + dt.timedelta(days=1), None)], METRIC_SAMPLES)
    run(start())
    run(start())
    got = sorted((r.period_start, r.avg_value, r.prev_avg_value) for r in read_alarms(spark, flags).collect())
    start_of = lambda k: (T0 + dt.timedelta(seconds=300 * k)).replace(tzinfo=None)
    assert got == [(start_of(1), 81.0, 90.0), (start_of(6), 99.0, 99.0), (start_of(7), 99.0, 99.0)]
    batch_rows = [r for batch in rows for r in batch]
    batch = alerts.cpu_alarm(spark.createDataFrame(batch_rows, METRIC_SAMPLES))
    assert sorted((r.period_start, r.avg_value, r.prev_avg_value) for r in batch.collect()) == got


def test_period_means_count_late_readings_and_emit_each_period_once(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/periods", f"{scratch}/ckpt"
    add_file(spark, src, [reading(1, "h", T0, 10.0), reading(2, "h", T0 + dt.timedelta(hours=3), 20.0)], METRIC_SAMPLES)
    run(start_period_means(read_stream(spark, src, METRIC_SAMPLES, 1), out, ckpt))
    # 3 hours late: must count.  Later readings for the first period are
    # beyond the lateness: Spark may still count them while the period is
    # open, but never emits the period a second time.
    add_file(spark, src, [reading(3, "h", T0 + dt.timedelta(seconds=30), None), reading(4, "h", T0 + dt.timedelta(hours=20), 30.0)], METRIC_SAMPLES)
    add_file(spark, src, [reading(5, "h", T0 + dt.timedelta(seconds=60), 50.0)], METRIC_SAMPLES)
    add_file(spark, src, [reading(6, "h", T0 + dt.timedelta(days=2), 1.0)], METRIC_SAMPLES)
    add_file(spark, src, [reading(7, "h", T0 + dt.timedelta(seconds=90), 70.0)], METRIC_SAMPLES)
    run(start_period_means(read_stream(spark, src, METRIC_SAMPLES, 1), out, ckpt))
    run(start_period_means(read_stream(spark, src, METRIC_SAMPLES, 1), out, ckpt))
    got = sorted((r.period_start, r.n_samples, r.avg_value) for r in spark.read.parquet(out).collect())
    assert [g[0] for g in got] == [
        T0.replace(tzinfo=None),
        (T0 + dt.timedelta(hours=3)).replace(tzinfo=None),
        (T0 + dt.timedelta(hours=20)).replace(tzinfo=None),
    ]
    assert got[0][1:] in [(2, 10.0), (3, 30.0)]
    assert got[1:] == [
        ((T0 + dt.timedelta(hours=3)).replace(tzinfo=None), 1, 20.0),
        ((T0 + dt.timedelta(hours=20)).replace(tzinfo=None), 1, 30.0),
    ]


def poll(i, at, trains, status=200):
    body = json.dumps([{"trainNumber": n, "departureDate": D, "timestamp": "2026-03-01T06:00:00.000Z"} for n in trains])
    return (i, at, status, body)


def test_ingest_lands_each_poll_once(spark, scratch):
    src, landed, ckpt = f"{scratch}/src", f"{scratch}/landed", f"{scratch}/ckpt"
    start = lambda: start_snapshot_ingest(read_stream(spark, src, SNAPSHOTS, 1), landed, ckpt)
    add_file(spark, src, [poll(1, T0, [1, 2]), poll(2, T0 + dt.timedelta(minutes=1), [3]), poll(3, T0, [4], 503)], SNAPSHOTS)
    run(start())
    # poll 1 delivered again after the restart, and an older poll arriving late
    add_file(spark, src, [poll(1, T0, [1, 2]), poll(4, T0 - dt.timedelta(days=1), [5])], SNAPSHOTS)
    run(start())
    got = sorted((r.snapshot_id, r.trainNumber, r.day) for r in landed_snapshot_rows(spark, landed).collect())
    assert got == [(1, 1, 1), (1, 2, 1), (2, 3, 1), (4, 5, 28)]


def test_route_stats_stream_counts_each_fact_once(spark, scratch):
    t = T0
    facts = [(1, "IC", "AAA", "BBB", t, t, d, D) for d in (5, 7, 0)] + [(2, "IC", None, "BBB", t, t, 4, D)]
    src, table, ckpt = f"{scratch}/src", f"{scratch}/stats", f"{scratch}/ckpt"
    start = lambda: start_route_stats(read_stream(spark, src, DATED_FACTS, 1), table, ckpt)
    add_file(spark, src, facts[:2], DATED_FACTS)
    run(start())
    add_file(spark, src, facts[2:], DATED_FACTS)
    run(start())
    run(start())
    expected = reports.route_stats(spark.createDataFrame(facts, DATED_FACTS))
    assert normalise(read_live_table(spark, table).collect()) == normalise(expected.collect())


def test_readers_of_a_live_table_keep_their_version(spark, scratch):
    table, path = LiveTable(f"{scratch}/live"), f"{scratch}/live"
    table.replace(spark.range(1))
    opened = read_live_table(spark, path)
    for n in (2, 3):
        table.replace(spark.range(n))
        assert read_live_table(spark, path).count() == n and opened.count() == 1
    for n in range(4):
        table.replace(spark.range(n))
    assert len([p for p in os.listdir(path) if p.startswith("version-")]) == 3
