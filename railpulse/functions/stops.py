"""Pick the origin and terminus stops of a timetable by array position.

Stops are never ordered by time: the service's list order is authoritative,
so the terminus may precede the origin and both may share a station.  Type
codes compare exactly, so a lower-cased ``departure`` is not a departure.
The tolerant accessors give NULL when nothing matches instead of raising
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEPARTURE = "DEPARTURE"
ARRIVAL = "ARRIVAL"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_departure(stops: Column | str) -> Column:
    """First stop whose type is exactly ``DEPARTURE``, else NULL."""
    return F.get(F.filter(_col(stops), lambda s: s["type"] == DEPARTURE), 0)


def last_arrival(stops: Column | str) -> Column:
    """Last stop whose type is exactly ``ARRIVAL``, else NULL."""
    return F.try_element_at(F.filter(_col(stops), lambda s: s["type"] == ARRIVAL), F.lit(-1))
