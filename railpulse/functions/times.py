"""Instant parsing and whole-minute delay arithmetic.

Timetable times are ISO-8601 instants such as ``2026-03-05T08:01:00.000Z``.
Spark's lenient cast would also accept a bare date (``2026-03-1``) or a
time of day, so text must first look like a full instant with a zone; junk
such as ``""``, ``unknown`` or truncated text parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T', time with optional fraction, then 'Z' or a numeric offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def is_iso_instant(text: Column) -> Column:
    """True when ``text`` is a well-formed instant that Spark can parse."""
    return parse_instant(text).isNotNull()


def parse_instant(text: Column) -> Column:
    """Parse ISO-8601 instant text to a TIMESTAMP; malformed text gives NULL."""
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def actual_or_scheduled(actual: Column, scheduled: Column) -> Column:
    """The actual time text, or the scheduled text when there is none.

    The fallback happens before parsing: a missing actual time means "left
    on time", while malformed actual text stays malformed.
    """
    return F.coalesce(actual, scheduled)


def delay_minutes(actual: Column, scheduled: Column) -> Column:
    """Whole minutes between two instants, truncated toward zero.

    Fractions of a second are dropped from each instant before subtracting,
    so 08:00:00.9 -> 08:01:00.1 is one minute, and +-119 s is +-1.
    """
    seconds = F.unix_seconds(actual) - F.unix_seconds(scheduled)
    return (seconds / 60).cast("int")
