"""Edge vectors of the column functions: code splitting, integer codes, keys,
coordinates, exact rounding, printed money and percentages, calendar names."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emberflow.functions.calendar import day_name, day_of_week, month_name
from emberflow.functions.codes import code_part, integer_code, label_part
from emberflow.functions.geo import latitude, longitude, point_coordinates
from emberflow.functions.keys import NULL_KEY_TEXT, surrogate_key
from emberflow.functions.numeric import rounded_ratio
from emberflow.plans.dimensions import calendar_dim


def test_code_split_on_both_delimiters(spark):
    cases = [
        ("11 - A", "11", "A", "11", " A"),
        ("11 A", "11 A", "", "11 A", ""),
        ("1 -A", "1 -A", "", "1", "A"),
        ("1 - A - B", "1", "A", "1", " A"),
        ("-", "-", "", "-", ""),
        ("", "", "", "", ""),
        (None, None, None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "v string")
    got = df.select(
        "v", code_part("v", " - "), label_part("v", " - "), code_part("v", " -"), label_part("v", " -")
    ).collect()
    assert [tuple(r) for r in got] == cases


def test_integer_codes(spark):
    df = spark.createDataFrame([(v,) for v in ["11", "007", "-5", "+5", " 5", "5\n", "1.0", "UU", "", None]], "c string")
    assert [r[0] for r in df.select(integer_code("c")).collect()] == [11, 7, -5, None, None, None, None, None, None, None]


def test_integer_code_out_of_range_fails(spark):
    df = spark.createDataFrame([("99999999999",)], "c string")
    with pytest.raises(Exception):
        df.select(integer_code("c")).collect()


def test_coordinates(spark):
    points = [
        '{"type": "Point", "coordinates": [-122.419415505, 37.774929505]}',
        '{"type": "Point", "coordinates": [1]}',
        "{}",
        None,
        '{"type": "Point", "coordinates": [0, 0]}',
    ]
    df = spark.createDataFrame([(p,) for p in points], "p string").withColumn("c", point_coordinates("p"))
    got = [tuple(r) for r in df.select(latitude(F.col("c")), longitude(F.col("c"))).collect()]
    assert got == [
        (Decimal("37.77492951"), Decimal("-122.41941551")),
        (None, Decimal("1.00000000")),
        (None, None),
        (None, None),
        (Decimal("0E-8"), Decimal("0E-8")),
    ]


def test_swapped_coordinates_fail(spark):
    df = spark.createDataFrame([('{"coordinates": [37.7, -122.4]}',)], "p string").withColumn("c", point_coordinates("p"))
    with pytest.raises(Exception):
        df.select(latitude(F.col("c")), longitude(F.col("c"))).collect()


def test_surrogate_key_null_empty_and_zero(spark):
    df = spark.createDataFrame([(None, Decimal("0")), ("", Decimal("0"))], "a string, lat decimal(10,8)")
    keys = [r[0] for r in df.select(surrogate_key("a", "lat")).collect()]
    assert keys[0] != keys[1]
    assert keys[0] == hashlib.md5(f"{NULL_KEY_TEXT}-0.00000000".encode()).hexdigest()
    assert keys[1] == hashlib.md5("-0.00000000".encode()).hexdigest()


def test_ambiguous_key_text_collides(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys[0] == keys[1]


def test_rounded_ratio_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(2300, 160, 2), (201, 200, 2), (-1, 8, 2), (1, 8, 2), (2, 0, 2), (None, 3, 1), (1, 3, 1),
         (50050, 10000, 2)],
        "a long, b long, p int",
    )
    got = [r[0] for r in df.select(rounded_ratio("a", "b", 2)).collect()]
    assert got == [Decimal("14.38"), Decimal("1.01"), Decimal("-0.13"), Decimal("0.13"), None, None,
                   Decimal("0.33"), Decimal("5.01")]


def test_rounded_ratio_of_loss_decimals(spark):
    df = spark.createDataFrame([(Decimal("10.0100"), 2), (Decimal("1700.5000"), 3)], "a decimal(18,4), n long")
    got = [r[0] for r in df.select(rounded_ratio("a", "n", 2, 4)).collect()]
    assert got == [Decimal("5.01"), Decimal("566.83")]


def test_calendar_vectors(spark):
    cal = calendar_dim(spark)
    assert cal.count() == 9496
    wanted = {
        dt.date(2000, 1, 1): (6, 1, 52, "January  ", "Saturday ", True),
        dt.date(2000, 1, 2): (0, 2, 52, "January  ", "Sunday   ", True),
        dt.date(2024, 2, 29): (4, 60, 9, "February ", "Thursday ", False),
        dt.date(2024, 12, 30): (1, 365, 1, "December ", "Monday   ", False),
        dt.date(2025, 12, 30): (2, 364, 1, "December ", "Tuesday  ", False),
    }
    rows = cal.where(F.col("date_day").isin(list(wanted))).collect()
    got = {r.date_day: (r.day_of_week, r.day_of_year, r.week_of_year, r.month_name, r.day_name, r.is_weekend)
           for r in rows}
    assert got == wanted
    assert cal.agg(F.min("date_day"), F.max("date_day")).first() == (dt.date(2000, 1, 1), dt.date(2025, 12, 30))


def test_calendar_name_helpers(spark):
    df = spark.createDataFrame([(dt.date(2024, 5, 1),)], "d date")
    assert tuple(df.select(day_of_week(F.col("d")), month_name(F.col("d")), day_name(F.col("d"))).first()) == (
        3, "May      ", "Wednesday")
