"""Report rules on hand-built facts: late runs only, ties, rounding, empty input."""

import pytest

from railpulse.operators import reports
from railpulse.schemas import FACTS

GROUPS = [
    ("X", "AAA", "BBB", [10, 20, 30, 0, -5]),
    ("Z", "CCC", "AAA", [20, 20, 20]),
    ("W", None, "BBB", [2, 2, 2]),
    ("Y", "BBB", "AAA", [1, 1, 1, 2]),
    ("Y", "AAA", "CCC", [90, 90, 0]),
]


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        (i, t, o, d, None, None, delay)
        for i, (t, o, d, delays) in enumerate(GROUPS)
        for delay in delays
    ]
    return spark.createDataFrame(rows, FACTS)


def test_route_report_ranks_late_runs(facts):
    rows = [tuple(r) for r in reports.top_delayed_routes(facts).collect()]
    assert rows == [
        ("AAA", "BBB", "AAA → BBB", 20.0, 3, 30),
        ("CCC", "AAA", "CCC → AAA", 20.0, 3, 20),
        (None, "BBB", None, 2.0, 3, 2),
        ("BBB", "AAA", "BBB → AAA", 1.25, 4, 2),
    ]


def test_route_display_rounds_half_to_even(facts):
    shown = [tuple(r) for r in reports.route_display(reports.top_delayed_routes(facts)).collect()]
    assert shown[-1] == ("BBB → AAA", 1.2, 4, 2)
    assert shown[0] == ("AAA → BBB", 20.0, 3, 30)


def test_type_report(facts):
    rows = [tuple(r) for r in reports.top_delayed_types(facts).collect()]
    assert rows == [("Y", 185 / 6), ("X", 20.0), ("Z", 20.0), ("W", 2.0)]


def test_summary_covers_the_report_only(facts):
    top = reports.top_delayed_routes(facts)
    summary = reports.route_summary(top).first().asDict()
    assert summary == {
        "routes_analyzed": 4,
        "worst_route": "AAA → BBB",
        "worst_avg_delay": 20.0,
        "delayed_trips": 13,
        "overall_avg_delay": 10.8125,
    }
    labels = reports.summary_labels(reports.route_summary(top)).first().asDict()
    assert labels == {"worst_route": "AAA → BBB", "worst_label": "↑ 20.0 min", "overall_label": "10.8 min"}


def test_chart_series_ranks(facts):
    rows = [tuple(r) for r in reports.route_chart_series(reports.top_delayed_routes(facts), k=2).collect()]
    assert rows == [(1, "AAA → BBB", 20.0), (2, "CCC → AAA", 20.0)]


def test_no_facts(spark):
    empty = spark.createDataFrame([], FACTS)
    top = reports.top_delayed_routes(empty)
    assert top.collect() == []
    assert reports.top_delayed_types(empty).collect() == []
    assert tuple(reports.route_summary(top).first()) == (0, None, None, 0, None)
    assert tuple(reports.summary_labels(reports.route_summary(top)).first()) == (None, None, None)
    classes = {r.delay_class: (r.n_facts, r.avg_delay) for r in reports.delay_class_counts(empty).collect()}
    assert classes == {"late": (0, None), "on_time": (0, None), "early": (0, None)}


def test_delay_classes(facts):
    classes = {r.delay_class: r.n_facts for r in reports.delay_class_counts(facts).collect()}
    assert classes == {"late": 15, "on_time": 2, "early": 1}


def test_frequent_routes_need_three_late_runs(facts):
    routes = {(r.departureStation, r.destinationStation) for r in reports.frequent_routes(reports.route_stats(facts)).collect()}
    assert ("AAA", "CCC") not in routes and len(routes) == 4
