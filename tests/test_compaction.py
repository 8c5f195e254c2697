"""The raw store reads the same however often it is compacted, landed again or interrupted."""

import datetime as dt
import gzip
import json
from pathlib import Path

import pytest
from railpulse.schemas import SNAPSHOTS
from railpulse.sources.snapshots import decode_snapshots, land_snapshots

TIME = dt.datetime(2026, 3, 5, 23, 59, 50, tzinfo=dt.timezone.utc)
# Made-up polls over midnight: repeated elements, elements that are no objects, and a field of their own.
BODY = '[{"trainNumber": %d, "operator": "xx"}, {"trainNumber": 1}, {"trainNumber": 1}, null, "x", {"a": 1, "a": 2}]'


def polls(spark, first=0, last=20):
    return spark.createDataFrame([(n, TIME + dt.timedelta(seconds=n), 200, BODY % n) for n in range(first, last)], SNAPSHOTS)


def files(path):
    return [p for p in Path(path).glob("year=*/month=*/day=*/*") if p.name[0] not in "._"]


def test_only_whole_arrays_are_decoded(spark):
    bodies = ['[{"trainNumber": 1}] x', '[{"trainNumber": 1}],[{"trainNumber": 2}]', '{"trainNumber": 1}', ' [{"trainNumber": 3}]\n']
    snapshots = spark.createDataFrame([(n, TIME, 200, body) for n, body in enumerate(bodies)], SNAPSHOTS)
    assert [r.trainNumber for r in decode_snapshots(snapshots).collect()] == [3]
