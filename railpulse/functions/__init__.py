"""Column expressions shared by the operators.  None of them needs a UDF."""
from railpulse.functions.labels import delay_label, round_delay, route_label
from railpulse.functions.stops import first_departure, last_arrival
from railpulse.functions.times import actual_or_scheduled, delay_minutes, is_iso_instant, parse_instant

__all__ = [
    "actual_or_scheduled",
    "delay_label",
    "delay_minutes",
    "first_departure",
    "is_iso_instant",
    "last_arrival",
    "parse_instant",
    "round_delay",
    "route_label",
]
