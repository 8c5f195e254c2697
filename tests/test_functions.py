"""Column functions: instants, delays, labels and UTC partition values."""

import datetime as dt
import random

from pyspark.sql import functions as F

from railpulse.functions import delay_label, delay_minutes, parse_instant


def test_parse_instant_is_strict(spark):
    texts = [
        ("2026-03-05T08:01:00.000Z", dt.datetime(2026, 3, 5, 8, 1)),
        ("2026-03-05T08:01:00.123456Z", dt.datetime(2026, 3, 5, 8, 1, 0, 123456)),
        ("2026-03-05T10:01:00+02:00", dt.datetime(2026, 3, 5, 8, 1)),
        ("2026-03-05T08:01:00Z", dt.datetime(2026, 3, 5, 8, 1)),
        ("2026-03-1", None),
        ("24:61", None),
        ("", None),
        ("unknown", None),
        ("2026-03-05T08:01:00", None),
        ("2026-13-05T08:01:00.000Z", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_instant(F.col("t"))).collect()]
    assert got == [e for _, e in texts]


def test_delay_truncates_toward_zero_after_dropping_fractions(spark):
    cases = [(0, 119, 1), (0, -119, -1), (0, 59, 0), (0, -59, 0), (0.9, 60.1, 1), (0, 120, 2), (0, -3600, -60)]
    base = dt.datetime(2026, 3, 5, 8, 0, tzinfo=dt.timezone.utc)
    rows = [(base + dt.timedelta(seconds=s), base + dt.timedelta(seconds=a)) for s, a, _ in cases]
    df = spark.createDataFrame(rows, "s timestamp, a timestamp")
    got = [r[0] for r in df.select(delay_minutes(F.col("a"), F.col("s"))).collect()]
    assert got == [e for _, _, e in cases]


def test_delay_label_rounds_the_exact_binary_value(spark):
    rng = random.Random(7)
    values = [1.15, 1.25, 0.25, 0.35, 2.675, 10.8125, 27.3333333, -1.25, 0.05, 1234567.25]
    values += [round(rng.uniform(-100, 100), rng.randint(1, 4)) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(delay_label(F.col("v"))).collect()]
    assert got == [f"{v:.1f} min" for v in values]
