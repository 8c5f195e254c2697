"""Payload decoding, raw landing and the raw scan on hand-built polls."""

import datetime as dt
import json
import os
from pathlib import Path

from pyspark.sql import functions as F

from railpulse.plans.jobs import landed_snapshot_rows
from railpulse.schemas import SNAPSHOTS
from railpulse.sources import snapshots

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 5, 23, 59, 58, tzinfo=UTC)


def element(n, date="2026-03-05", **extra):
    obj = {"trainNumber": n, "departureDate": date, "timestamp": "2026-03-05T23:59:40.250Z",
           "location": {"type": "Point", "coordinates": [24.9, 60.2]}, "speed": 80, "accuracy": 5}
    obj.update(extra)
    return obj


# Poll bodies made up for the test, healthy and broken.
POLLS = [
    (1, T0, 200, json.dumps([element(1), element(2, operator="xx")])),
    (1, T0, 200, json.dumps([element(1), element(2, operator="xx")])),
    (2, T0 + dt.timedelta(seconds=3), 503, "Service Unavailable"),
    (3, T0 + dt.timedelta(seconds=4), 200, "[]"),
    (4, T0 + dt.timedelta(seconds=5), 200, json.dumps(element(9))),
    (5, T0 + dt.timedelta(seconds=6), 200, json.dumps([element(7)])[:40]),
    (6, T0 + dt.timedelta(seconds=7), 200, None),
    (7, T0 + dt.timedelta(seconds=8), 429, json.dumps([element(8)])),
    (8, T0 + dt.timedelta(seconds=9), 200, json.dumps([{"trainNumber": "11", "departureDate": "2026-03-06"}, 5])),
]


def test_usable_snapshots(spark):
    df = spark.createDataFrame(POLLS, SNAPSHOTS)
    assert sorted(r.snapshot_id for r in snapshots.usable_snapshots(df).collect()) == [1, 1, 8]


def test_decode_snapshots_keeps_every_array_element(spark):
    df = spark.createDataFrame(POLLS, SNAPSHOTS)
    rows = sorted(
        ((r.snapshot_id, r.trainNumber, r.departureDate, r.speed, r.longitude)
         for r in snapshots.decode_snapshots(df).collect()),
        key=repr,
    )
    assert rows == [
        (1, 1, "2026-03-05", 80, 24.9),
        (1, 1, "2026-03-05", 80, 24.9),
        (1, 2, "2026-03-05", 80, 24.9),
        (1, 2, "2026-03-05", 80, 24.9),
        (7, 8, "2026-03-05", 80, 24.9),
        (8, None, "2026-03-06", None, None),
        (8, None, None, None, None),
    ]
    assert len(rows) == 7


def test_landing_is_idempotent_and_keeps_payload_fields(spark, scratch):
    df = spark.createDataFrame(POLLS, SNAPSHOTS)
    root = f"{scratch}/landed"
    snapshots.land_snapshots(df.where(F.col("snapshot_id") == 1), root)
    snapshots.land_snapshots(df, root)
    snapshots.land_snapshots(df, root)
    rows = sorted(((r.snapshot_id, r.trainNumber, r.year, r.month, r.day) for r in landed_snapshot_rows(spark, root).collect()), key=repr)
    assert rows == [(1, 1, 2026, 3, 5), (1, 2, 2026, 3, 5), (8, None, 2026, 3, 6), (8, None, 2026, 3, 6)]
    files = sorted(str(p.relative_to(root)) for p in Path(root).rglob("*") if p.is_file() and p.name[0] not in "._")
    assert files == ["year=2026/month=03/day=05/2026-03-05-23-59-58_1.json", "year=2026/month=03/day=06/2026-03-06-00-00-07_8.json"]
    text = "".join(Path(root, file).read_text() for file in files)
    assert '"operator":"xx"' in text and '"snapshot_id":1' in text


def test_text_fields_of_another_json_type_are_null(spark, scratch):
    from railpulse.operators.timetables import decode_responses
    from railpulse.schemas import RESPONSES

    # made-up payloads whose text fields hold numbers or objects
    body = json.dumps([element(1, date=20260305), element(2, date={"d": 1}), element(3)])
    polls = spark.createDataFrame([(1, T0, 200, body)], SNAPSHOTS)
    decoded = sorted((r.trainNumber, r.departureDate) for r in snapshots.decode_snapshots(polls).collect())
    assert decoded == [(1, None), (2, None), (3, "2026-03-05")]
    root = f"{scratch}/landed"
    snapshots.land_snapshots(polls, root)
    landed = sorted((r.trainNumber, r.departureDate) for r in landed_snapshot_rows(spark, root).collect())
    assert landed == decoded
    responses = spark.createDataFrame(
        [
            (1, 1, "2026-03-05", T0, 200, json.dumps([{"trainNumber": 1, "trainType": 5, "departureDate": "2026-03-05"}]), None),
            (2, 2, "2026-03-05", T0, 200, json.dumps([{"trainNumber": "2", "trainType": "IC", "departureDate": 5}]), None),
        ],
        RESPONSES,
    )
    rows = sorted(tuple(r)[:4] for r in decode_responses(responses).collect())
    assert rows == [(1, 1, None, "2026-03-05"), (2, None, "IC", None)]


def test_decode_keeps_requested_extra_fields(spark):
    from pyspark.sql import types as T

    from railpulse.schemas import POSITION_PAYLOAD

    wider = T.StructType(POSITION_PAYLOAD.fields + [T.StructField("operator", T.StringType())])
    df = spark.createDataFrame(POLLS[:1], SNAPSHOTS)
    rows = sorted((r.trainNumber, r.operator) for r in snapshots.decode_snapshots(df, wider).collect())
    assert rows == [(1, None), (2, "xx")]
    assert snapshots.decode_snapshots(df).columns[-1] == "latitude"
