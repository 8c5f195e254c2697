"""Randomized checks against plain Python: delay arithmetic and alarm streaks."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railpulse.functions import delay_minutes
from railpulse.operators.alerts import sustained_breaches

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 1, tzinfo=UTC)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

offsets = st.integers(min_value=-10 * 86_400_000_000, max_value=10 * 86_400_000_000)


@SLOW
@given(st.lists(st.tuples(offsets, offsets), min_size=1, max_size=200))
def test_delay_matches_python(spark, pairs):
    rows = [(BASE + dt.timedelta(microseconds=s), BASE + dt.timedelta(microseconds=a)) for s, a in pairs]
    df = spark.createDataFrame(rows, "s timestamp, a timestamp")
    got = [r[0] for r in df.select(delay_minutes(F.col("a"), F.col("s"))).collect()]

    def expected(s, a):
        seconds = math.floor(a.timestamp()) - math.floor(s.timestamp())
        return int(seconds / 60)

    assert got == [expected(s, a) for s, a in rows]


periods = st.dictionaries(
    keys=st.tuples(st.sampled_from(["h1", "h2", "h3"]), st.integers(min_value=0, max_value=30)),
    values=st.one_of(st.none(), st.floats(min_value=0, max_value=100, allow_nan=False)),
    max_size=60,
)


@SLOW
@given(periods, st.sampled_from([50.0, 80.0, 95.0]), st.integers(min_value=1, max_value=4))
def test_breaches_match_a_brute_force_scan(spark, means, threshold, n):
    start = lambda k: BASE + dt.timedelta(seconds=300 * k)
    rows = [(host, start(k), value) for (host, k), value in means.items()]
    df = spark.createDataFrame(rows, "host string, period_start timestamp, avg_value double")
    got = {
        (r.host, r.period_start.replace(tzinfo=None), r.avg_value, r.prev_avg_value)
        for r in sustained_breaches(df, threshold, n).collect()
    }

    def hot(host, k):
        v = means.get((host, k))
        return v is not None and v > threshold

    expected = {
        (host, start(k).replace(tzinfo=None), means[(host, k)], means.get((host, k - 1)))
        for (host, k) in means
        if all(hot(host, k - i) for i in range(n))
    }
    assert got == expected


def python_instant(text):
    """Plain-Python reading of the same rule: full instant text with a zone."""
    import re

    from railpulse.functions.times import ISO_INSTANT

    if text is None or not re.match(ISO_INSTANT, text):
        return None
    try:
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return parsed.astimezone(UTC).replace(tzinfo=None)


instant_texts = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
    st.integers(min_value=1970, max_value=2100),
    st.integers(min_value=1, max_value=13),
    st.integers(min_value=1, max_value=31),
    st.sampled_from(["T", " "]),
    st.integers(min_value=0, max_value=25),
    st.integers(min_value=0, max_value=59),
    st.integers(min_value=0, max_value=59),
    st.one_of(st.just(""), st.integers(min_value=1, max_value=6).flatmap(
        lambda n: st.integers(min_value=0, max_value=10**n - 1).map(lambda v: "." + str(v).zfill(n)))),
    st.sampled_from(["Z", "+02:00", "-05:30", "", "+0200"]),
)


@SLOW
@given(st.lists(st.one_of(instant_texts, st.text(max_size=12), st.none()), min_size=1, max_size=100))
def test_instant_parsing_matches_python(spark, texts):
    from railpulse.functions import parse_instant

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_instant(F.col("t"))).collect()]
    assert got == [python_instant(t) for t in texts]
