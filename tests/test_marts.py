"""The four marts and four reports on a seven-incident golden fixture.

The incidents are made up for the test; each exercises one rule: NULL
operands, a weekend day, an off-calendar date, a NULL group key, a NULL
casualty ratio.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import Row

from emberflow.plans.checks import StarSchema
from emberflow.plans.dimensions import calendar_days
from emberflow.plans.marts import battalion_summary, monthly_summary, neighborhood_risk, seasonal_patterns
from emberflow.plans.reports import busiest_battalions, deadliest_months, high_risk_neighborhoods, seasonal_peaks
from emberflow.schema import RAW_COLUMN_NAMES, RAW_SCHEMA

# id, date, battalion, neighborhood, units, personnel, losses, fatalities, injuries, alarms
FIXTURE = [
    ("a", dt.date(2024, 1, 5), "B01", "North", (2, 1, 0), (8, 2, 0), (D("1000"), D("500.50")), (0, 0), (0, 1), 1),
    ("b", dt.date(2024, 1, 6), "B01", "North", (4, 1, 1), (16, 2, 1), (None, D("200")), (0, 1), (2, 0), 2),
    ("c", dt.date(2024, 1, 8), "B01", "North", (1, None, 0), (4, None, 0), (None, None), (None, 1), (0, 0), 1),
    ("d", dt.date(2024, 5, 1), "B02", "South", (1, 0, 0), (4, 0, 0), (D("10"), D("0")), (0, 0), (0, 0), 1),
    ("e", dt.date(2025, 12, 31), "B02", "South", (3, 0, 0), (11, 0, 0), (D("0.01"), None), (0, 0), (0, 0), 3),
    ("f", dt.date(2024, 5, 5), None, "East", (1, 0, 0), (3, 0, 0), (None, None), (None, None), (0, 0), 1),
    ("g", None, "B03", None, (2, 0, 0), (7, 0, 0), (D("50"), D("25")), (0, 0), (1, 0), None),
]


@pytest.fixture(scope="module")
def star(spark):
    rows = []
    for i, date, bat, hood, units, pers, loss, fat, inj, alarms in FIXTURE:
        r = {c: None for c in RAW_COLUMN_NAMES}
        r.update(id=i, incident_date=date, battalion=bat, neighborhood_district=hood,
                 suppression_units=units[0], ems_units=units[1], other_units=units[2],
                 suppression_personnel=pers[0], ems_personnel=pers[1], other_personnel=pers[2],
                 estimated_property_loss=loss[0], estimated_contents_loss=loss[1],
                 fire_fatalities=fat[0], civilian_fatalities=fat[1], fire_injuries=inj[0], civilian_injuries=inj[1],
                 number_of_alarms=alarms, address=f"{i} Test St")
        rows.append(Row(**r))
    raw = spark.createDataFrame([tuple(r[c] for c in RAW_COLUMN_NAMES) for r in rows], RAW_SCHEMA)
    return StarSchema.from_raw(spark, raw)


def _sorted(df, key):
    return [tuple(r) for r in df.orderBy(key).collect()]


def test_battalion_summary(star):
    got = _sorted(battalion_summary(star.fact, star.locations), "battalion")
    assert got == [
        ("B01", 3, 2, 2, 1, 3, D("1700.50"), D("4.5"), D("14.5"), 2, D("1.33"), D("566.83"), D("133.33")),
        ("B02", 2, 0, 0, 0, 0, D("10.01"), D("2.0"), D("7.5"), 3, D("2.00"), D("5.01"), D("0.00")),
        ("B03", 1, 0, 1, 0, 1, D("75.00"), D("2.0"), D("7.0"), None, None, D("75.00"), D("100.00")),
    ]


def test_neighborhood_risk(star):
    got = _sorted(neighborhood_risk(star.fact, star.locations), "incident_rank")
    assert got == [
        ("North", 3, 2, 1, 3, D("1700.50"), D("1.33"), D("566.83"), D("133.33"), 1, 2),
        ("South", 2, 0, 0, 0, D("10.01"), D("2.00"), D("5.01"), D("0.00"), 2, 3),
        ("East", 1, 0, None, 0, D("0.00"), D("1.00"), D("0.00"), None, 3, 1),
    ]


def test_monthly_summary(star):
    got = _sorted(monthly_summary(star.fact, star.calendar, calendar_days()), ["year", "month"])
    assert got == [
        (2024, 1, "January  ", 3, 2, 2, 9, 29, D("1700.5000")),
        (2024, 5, "May      ", 2, 0, 0, 2, 7, D("10.0000")),
    ]


def test_seasonal_patterns(star):
    got = _sorted(seasonal_patterns(star.fact, star.calendar, calendar_days()).drop("month"),
                  ["quarter", "month_name", "day_type"])
    assert got == [
        (1, "January  ", "weekday", 2, D("3.0"), D("1500.50"), 1, D("750.25")),
        (1, "January  ", "weekend", 1, D("6.0"), D("200.00"), 1, D("200.00")),
        (2, "May      ", "weekday", 1, D("1.0"), D("10.00"), 0, D("10.00")),
        (2, "May      ", "weekend", 1, D("1.0"), D("0.00"), 0, D("0.00")),
    ]


def test_reports(star):
    days = calendar_days()
    busiest = [tuple(r) for r in busiest_battalions(battalion_summary(star.fact, star.locations)).collect()]
    assert busiest == [("B01", 3, D("14.5"), D("133.33")), ("B02", 2, D("7.5"), D("0.00")),
                       ("B03", 1, D("7.0"), D("100.00"))]
    peaks = [tuple(r) for r in seasonal_peaks(seasonal_patterns(star.fact, star.calendar, days)).collect()]
    assert peaks[0] == (1, "January  ", 2, D("3.0"), "$1,500.50")
    assert len(peaks) == 4
    risky = [tuple(r) for r in high_risk_neighborhoods(neighborhood_risk(star.fact, star.locations)).collect()]
    assert [r[0] for r in risky] == ["East", "North", "South"]
    deadly = [tuple(r) for r in deadliest_months(monthly_summary(star.fact, star.calendar, days)).collect()]
    assert deadly == [("January  ", 3, 2, 29, "66.67%"), ("May      ", 2, 0, 7, "0.00%")]
