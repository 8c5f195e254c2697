"""Schemas of the inputs, the landed raw files and the outputs."""

from __future__ import annotations

from pyspark.sql import types as T

RUN_KEYS = ["trainNumber", "departureDate"]

# One stop of a timetable as the timetable service lists it; times stay text.
STOP = T.StructType(
    [
        T.StructField("stationShortCode", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("scheduledTime", T.StringType()),
        T.StructField("actualTime", T.StringType()),
    ]
)

# The fixed schema applied to one timetable object of a lookup response.
# Fields the service adds (operator, category, version, ...) are not kept.
# Text fields are read as VARIANT so that a value of another JSON type can be
# told apart from text (``functions.payloads.strict_text``).
TIMETABLE_PAYLOAD = T.StructType(
    [
        T.StructField("trainNumber", T.IntegerType()),
        T.StructField("trainType", T.VariantType()),
        T.StructField("departureDate", T.VariantType()),
        T.StructField("timeTableRows", T.ArrayType(T.StructType([T.StructField(n, T.VariantType()) for n in STOP.names]))),
    ]
)

# Stored, decoded timetable lookups (one row per fetch).
TIMETABLES = T.StructType(
    [
        T.StructField("trainNumber", T.IntegerType()),
        T.StructField("departureDate", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("trainType", T.StringType()),
        T.StructField("timeTableRows", T.ArrayType(STOP)),
    ]
)

LOCATION = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ]
)

# The positions table as the landing step leaves it.
POSITIONS = T.StructType(
    [
        T.StructField("trainNumber", T.LongType()),
        T.StructField("departureDate", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("position_time", T.TimestampType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("accuracy", T.IntegerType()),
        T.StructField("location", LOCATION),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

# One position object of a polled payload.  ``timestamp`` is the train's own
# report time as ISO-8601 text; ``departureDate`` is read as VARIANT so that
# only JSON text counts as a date.
POSITION_PAYLOAD = T.StructType(
    [
        T.StructField("trainNumber", T.LongType()),
        T.StructField("departureDate", T.VariantType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("speed", T.LongType()),
        T.StructField("accuracy", T.LongType()),
        T.StructField("location", LOCATION),
    ]
)

SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("trainNumber", T.LongType()),
        T.StructField("departureDate", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

FACT_COLUMNS = [
    "trainNumber",
    "trainType",
    "departureStation",
    "destinationStation",
    "scheduled_time_ts",
    "actual_time_ts",
    "delay_minutes",
]

FACTS = T.StructType(
    [
        T.StructField("trainNumber", T.IntegerType()),
        T.StructField("trainType", T.StringType()),
        T.StructField("departureStation", T.StringType()),
        T.StructField("destinationStation", T.StringType()),
        T.StructField("scheduled_time_ts", T.TimestampType()),
        T.StructField("actual_time_ts", T.TimestampType()),
        T.StructField("delay_minutes", T.IntegerType()),
    ]
)

# Facts that keep the departure date of their run, as the date-partitioned
# store and the CSV export hold them.
DATED_FACTS = T.StructType(FACTS.fields + [T.StructField("departureDate", T.StringType())])

METRIC_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PERIOD_MEANS = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("period_start", T.TimestampType()),
        T.StructField("period_end", T.TimestampType()),
        T.StructField("n_samples", T.LongType()),
        T.StructField("avg_value", T.DoubleType()),
    ]
)
