"""Display helpers for the route and summary reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the two station codes of a directed route.
ROUTE_ARROW = " → "


def route_label(origin: Column, destination: Column) -> Column:
    """``origin → destination``; NULL when either code is NULL."""
    return F.concat(origin, F.lit(ROUTE_ARROW), destination)


def round_delay(value: Column) -> Column:
    """One decimal as the route table shows it: ``x * 10`` rounded half to even, over 10.

    The rounding applies to the double ``x * 10``: 1.25 gives 1.2, and 1.15,
    which scales to exactly 11.5, gives 1.2 as well.
    """
    return F.bround(value * 10, 0) / 10


def delay_label(value: Column, prefix: str = "") -> Column:
    """Delay text with exactly one decimal and a `` min`` suffix.

    The decimal is the one nearest the exact binary value of the double, so
    1.15 (stored as 1.1499...) reads ``1.1``.  NULL stays NULL.
    """
    return F.concat(F.lit(prefix), F.call_function("format_number", value, F.lit("0.0")), F.lit(" min"))
