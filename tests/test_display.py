"""The displayed route table against a brute-force computation in Python."""

from railpulse.operators import reports
from railpulse.plans import jobs


def brute_force_display(rows, k=15, min_trips=3):
    groups = {}
    for r in rows:
        if r.delay_minutes is not None and r.delay_minutes > 0:
            groups.setdefault((r.departureStation, r.destinationStation), []).append(r.delay_minutes)
    stats = [
        (o, d, sum(v) / len(v), len(v), max(v))
        for (o, d), v in groups.items()
        if len(v) >= min_trips
    ]
    null_first = lambda s: (s is not None, s or "")
    stats.sort(key=lambda s: (-s[2], null_first(s[0]), null_first(s[1])))
    out = []
    for o, d, mean, n, top in stats[:k]:
        label = None if o is None or d is None else f"{o} → {d}"
        rounded = round(mean * 10) / 10
        out.append((label, rounded, n, top))
    return out


def test_route_display_matches_brute_force(spark, data_root):
    for dataset in ("sf0.01", "odd"):
        facts = jobs._facts(spark, f"{data_root}/{dataset}")
        shown = [tuple(r) for r in reports.route_display(reports.top_delayed_routes(facts)).collect()]
        assert shown == brute_force_display(facts.collect())


def test_rounding_follows_the_scaled_binary_value(spark):
    from pyspark.sql import functions as F

    from railpulse.functions import round_delay

    values = [1.15, 1.25, 0.35, 2.675, 23 / 20, 185 / 6, 10.8125, -1.25, 0.05]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(round_delay(F.col("v"))).collect()] == [round(v * 10) / 10 for v in values]
