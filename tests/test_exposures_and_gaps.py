"""Exposures beside their parents, and filled location gaps, on rows made up for these tests."""

import datetime as dt

from emberflow.plans.gaps import fill_gaps, location_gaps, with_address_values
from emberflow.plans.profiles import exposure_response
from emberflow.schema import RAW_COLUMN_NAMES, RAW_SCHEMA


def incidents(spark, *rows):
    return spark.createDataFrame([tuple((dict.fromkeys(RAW_COLUMN_NAMES) | row)[c] for c in RAW_COLUMN_NAMES) for row in rows], RAW_SCHEMA)


def at(second):
    return dt.datetime(2025, 1, 1) + dt.timedelta(seconds=second)


def test_exposures_meet_their_first_parent(spark):
    units = {"suppression_units": 2, "ems_units": 1, "other_units": 0}
    rows = incidents(
        spark,
        {"id": "10", "incident_number": "1", "exposure_number": 0, "alarm_dttm": at(0), "arrival_dttm": at(60),
         "close_dttm": at(600), "number_of_alarms": 2},
        {"id": "10b", "incident_number": "1", "exposure_number": 0, "alarm_dttm": at(5)},
        {"id": "11", "incident_number": "1", "exposure_number": 1, "alarm_dttm": at(-30), "arrival_dttm": at(-40),
         "close_dttm": at(70)} | units,
        {"id": "21", "incident_number": "2", "exposure_number": 1, "alarm_dttm": at(0)},
        {"id": "31", "exposure_number": 2} | units)
    assert sorted(map(tuple, exposure_response(rows).collect())) == [
        ("11", "10", -30, None, 60, 100, 600, 3, 2),
        ("21", None, None, None, None, None, None, None, None),
        ("31", None, None, None, None, None, None, 3, None)]


def test_gaps_take_the_most_frequent_value_of_the_address(spark):
    full = dict(zipcode="1", battalion="B01", station_area="1", box="1", supervisor_district="1", neighborhood_district="n")
    rows = incidents(
        spark,
        full | {"id": "a", "address": "x", "city": "b"}, full | {"id": "b", "address": "x", "city": "a"},
        full | {"id": "c", "address": "x"}, full | {"id": "d", "address": "X"}, full | {"id": "e"},
        full | {"id": "f", "address": "x", "city": "c", "box": None})
    matched = with_address_values(rows)
    assert sorted(map(tuple, location_gaps(matched).collect()), key=str) == [
        ("c", "city", "a", 1), ("d", "city", None, 0), ("e", "city", None, 0), ("f", "box", "1", 3)]
    filled = {r.id: r for r in fill_gaps(matched).collect()}
    assert filled["c"].city == "a" and filled["f"].box == "1" and filled["a"].city == "b" and filled["d"].city is None
    assert list(filled["a"].asDict()) == RAW_COLUMN_NAMES
