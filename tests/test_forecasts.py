"""The arrival forecast on held-out runs, and on hand-built timetables."""

import datetime as dt

import pytest

from railpulse.operators.forecasts import forecast_arrivals, forecast_errors, later_arrivals, learned_delays
from railpulse.plans.jobs import FORECAST_FROM, forecast_arrivals_job
from railpulse.schemas import TIMETABLES
from railpulse.storage import read_table

T = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_forecast_beats_simple_ones_on_held_out_runs(spark, data_root, dataset):
    arrivals = later_arrivals(read_table(spark, f"{data_root}/{dataset}", "timetables", TIMETABLES))
    earlier = arrivals.where(f"departureDate < '{FORECAST_FROM}'")
    found = forecast_arrivals(arrivals.where(f"departureDate >= '{FORECAST_FROM}'"), learned_delays(earlier))
    errors = forecast_errors(found, earlier).first()
    assert errors["n_stops"] > 100
    assert errors["forecast_error"] <= 1.1 * min(errors["carried_on_error"], errors["mean_delay_error"]), errors
    rows = forecast_arrivals_job(spark, f"{data_root}/{dataset}")
    assert rows.columns == ["trainNumber", "departureDate", "stop_index", "stationShortCode", "forecast_seconds"]
    assert rows.where("forecast_seconds is null").isEmpty() and rows.count() == found.count()


def test_only_arrivals_after_a_known_departure_are_forecast(spark):
    day = "2026-03-05T"
    stops = [
        ("Z", "ARRIVAL", f"{day}07:00:00Z", None), ("A", "departure", None, None), ("A", "DEPARTURE", f"{day}08:00:00Z", f"{day}08:02:00Z"),
        ("B", "ARRIVAL", f"{day}08:20:00Z", f"{day}08:23:00Z"), ("B", "DEPARTURE", None, None), (None, "ARRIVAL", None, "unknown"),
    ]
    silent = [stops[2][:3] + (None,), stops[3]]
    rows = [(1, "2026-03-05", T, "IC", stops), (2, "2026-03-05", T, "IC", silent), (3, "2026-03-05", T, "IC", None), (4, "2026-03-05", T, "IC", stops[:2])]
    arrivals = later_arrivals(spark.createDataFrame(rows, TIMETABLES))
    got = {tuple(r) for r in arrivals.where("origin_delay is not null").drop("departureDate").collect()}
    assert got == {(1, 120, 3, "B", 1, 180), (1, 120, 5, None, None, None)}
    carried_on = forecast_arrivals(arrivals, learned_delays(arrivals.limit(0))).collect()
    assert sorted((r.stop_index, r.forecast_seconds) for r in carried_on) == [(3, 120.0), (5, 120.0)]
