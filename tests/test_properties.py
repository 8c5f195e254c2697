"""Properties: repeated sightings change no fact; partitioning changes no result."""

import pytest
from pyspark.sql import functions as F

from expected import normalise
from railpulse.operators import alerts, journeys, reports, runs
from railpulse.plans import jobs


@pytest.fixture(scope="module")
def tables(spark, data_root):
    data_dir = f"{data_root}/odd"
    return jobs._positions(spark, data_dir), jobs._timetables(spark, data_dir), jobs._samples(spark, data_dir)


def test_repeating_positions_changes_no_fact(tables):
    positions, tts, _ = tables
    once = normalise(journeys.delay_facts(positions, tts).collect())
    thrice = normalise(journeys.delay_facts(positions.unionByName(positions).unionByName(positions), tts).collect())
    assert once == thrice


def test_repartitioning_changes_no_result(tables):
    positions, tts, samples = tables
    spread = positions.repartition(13, "captured_at")
    assert normalise(runs.distinct_runs(spread).collect()) == normalise(runs.distinct_runs(positions).collect())
    facts = journeys.delay_facts(positions, tts)
    assert normalise(reports.top_delayed_routes(facts.repartition(7)).collect()) == normalise(
        reports.top_delayed_routes(facts).collect()
    )
    assert normalise(alerts.period_means(samples.repartition(5)).collect()) == normalise(
        alerts.period_means(samples).collect()
    )


def test_sustained_breaches_match_a_brute_force_scan(spark, tables):
    _, _, samples = tables
    means = alerts.period_means(samples.where(F.col("metric") == "cpu_utilization"), keys=("host",))
    rows = means.collect()
    by_host = {}
    for r in rows:
        by_host.setdefault(r.host, {})[r.period_start] = r.avg_value
    import datetime as dt

    for threshold, n in [(80.0, 2), (60.0, 2), (60.0, 3), (50.0, 1)]:
        expected = set()
        for host, periods in by_host.items():
            for start, value in periods.items():
                streak = [periods.get(start - dt.timedelta(seconds=300 * i)) for i in range(n)]
                if all(v is not None and v > threshold for v in streak):
                    expected.add((host, start))
        got = {(r.host, r.period_start) for r in alerts.sustained_breaches(means, threshold, n).collect()}
        assert got == expected
