"""Peaks and forecasts of demand, on incidents made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberflow.plans.demand import demand_forecast, peak_concurrent_incidents
from emberflow.schema import RAW_COLUMN_NAMES, RAW_SCHEMA


def incidents(spark, *rows):
    return spark.createDataFrame([tuple((dict.fromkeys(RAW_COLUMN_NAMES) | row)[c] for c in RAW_COLUMN_NAMES) for row in rows], RAW_SCHEMA)


def at(hour):
    return dt.datetime(2025, 1, 1) + dt.timedelta(hours=hour)


def span(start, end, units=None, battalion="B01"):
    return {"id": f"{start}-{end}-{units}", "battalion": battalion, "alarm_dttm": at(start), "close_dttm": at(end),
            "suppression_units": units, "ems_units": 0, "other_units": 0}


def test_peaks_carry_over_days_and_end_before_the_close(spark):
    rows = incidents(spark, span(0, 60, 1), span(20, 50, 1), span(50, 70, 9), span(50, 51), span(5, 5, 7), span(9, 8, 7),
                     span(0, 1, 5, None), span(3, 4, None, "B02"))
    assert sorted(map(tuple, peak_concurrent_incidents(rows).collect())) == [
        ("B01", 4, 3, at(50), 10, at(50)), ("B02", 1, 1, at(3), 0, at(3))]


def test_forecast_learns_from_the_past_alone(spark):
    first = dt.date(2024, 1, 1)
    day = lambda n, battalion="B01": {"id": f"{n}{battalion}", "battalion": battalion, "incident_date": first + dt.timedelta(n)}
    past = [day(n) for n in range(366)] + [day(-900, "B02")]
    start, end = dt.date(2025, 1, 1), dt.date(2025, 1, 14)
    forecast = lambda rows: sorted(map(tuple, demand_forecast(incidents(spark, *rows), start, end).collect()))
    found = forecast(past)
    assert found == forecast([*past, *(day(n, "B03") for n in range(366, 380)), day(370)])
    assert len(found) == 28 and {x[1] for x in found} == {start + dt.timedelta(n) for n in range(14)}
    assert all(x[2] == 0 for x in found if x[0] == "B02")
    assert sum(x[2] for x in found if x[0] == "B01") / 14 == pytest.approx(1, abs=0.2)


def test_no_incidents_give_no_rows(spark):
    none = incidents(spark, {"id": "1"}).where(F.lit(False))
    assert peak_concurrent_incidents(none).isEmpty() and demand_forecast(none).isEmpty()
