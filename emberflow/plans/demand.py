"""How many incidents battalions had, and will have, to cope with at once or in a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberflow.functions.numeric import strict_sum
from emberflow.sources.tables import read_incidents

FORECAST_START = dt.date(2025, 1, 1)
FORECAST_END = dt.date(2025, 11, 30)
# Days before the forecast that set a battalion's level, and those that set the pattern of weekdays and months: one and four years.
LEVEL_DAYS = 366
PATTERN_DAYS = 1461
# Incidents as expected that each weekday and month is credited with, so that few incidents make no pattern.
PATTERN_PRIOR = 500.0


def peak_concurrent_incidents(raw: DataFrame) -> DataFrame:
    """Per battalion the most incidents, and the most units, committed at one moment, and when first.

    An incident counts from its alarm until just before it closes. Openings and
    closings are summed per moment, then per day; the days' running totals,
    a few thousand rows per battalion, carry each day's opening level, so no
    task has to order a battalion's whole history.
    """
    units = F.coalesce(strict_sum("suppression_units", "ems_units", "other_units"), F.lit(0)).cast("long")
    spans = raw.where("battalion is not null and close_dttm > alarm_dttm").select("battalion", "alarm_dttm", "close_dttm", units.alias("units"))
    change = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).alias("open"), (F.col("units") * sign).alias("units"))
    moments = (
        spans.select("battalion", F.inline(F.array(change("alarm_dttm", 1), change("close_dttm", -1))))
        .groupBy("battalion", F.to_date("at").alias("day"), "at")
        .agg(F.sum("open").alias("open"), F.sum("units").alias("units"), F.count_if(F.col("open") > 0).alias("incidents"))
    )
    earlier_days = Window.partitionBy("battalion").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("battalion", "day").agg(F.sum("open").alias("open"), F.sum("units").alias("units")).select(
        "battalion", "day", F.coalesce(F.sum("open").over(earlier_days), F.lit(0)).alias("open_before"),
        F.coalesce(F.sum("units").over(earlier_days), F.lit(0)).alias("units_before"))
    so_far = Window.partitionBy("battalion", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = moments.join(carried, ["battalion", "day"]).select(
        "battalion", "at", "incidents", (F.col("open_before") + F.sum("open").over(so_far)).alias("open"),
        (F.col("units_before") + F.sum("units").over(so_far)).alias("units"))
    first_peak = lambda x: F.min(F.when(F.col("open") > 0, F.struct((-F.col(x)).alias("less"), "at")))
    return levels.groupBy("battalion").agg(
        F.sum("incidents").alias("incidents"), first_peak("open").alias("o"), first_peak("units").alias("u")
    ).select("battalion", "incidents", (-F.col("o.less")).alias("peak_open"), F.col("o.at").alias("peak_open_at"),
             (-F.col("u.less")).alias("peak_units"), F.col("u.at").alias("peak_units_at"))


def _pattern(daily: DataFrame, days: DataFrame, part: str) -> DataFrame:
    """(part, factor): incidents on such days against those on an average day, drawn towards 1 where there are few."""
    seen = days.join(daily.groupBy("date_day").agg(F.sum("n").alias("n")), "date_day", "left").groupBy(part).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("days"))
    # At most one row per weekday or month.
    every = Window.partitionBy(F.lit(1))
    expected = F.sum("n").over(every) * F.col("days") / F.sum("days").over(every)
    return seen.select(part, ((F.col("n") + PATTERN_PRIOR) / (expected + PATTERN_PRIOR)).alias(f"{part}_factor"))


def demand_forecast(raw: DataFrame, start: dt.date = FORECAST_START, end: dt.date = FORECAST_END) -> DataFrame:
    """(battalion, date_day, expected_incidents) from ``start`` through ``end``, learnt from earlier incidents only.

    A battalion's average day of the last year, times the city's pattern of
    weekdays and months. A battalion without incidents in that year gets 0.
    """
    spark = raw.sparkSession

    def calendar(first: dt.date, days: int) -> DataFrame:
        day = F.date_add(F.lit(first), F.col("id").cast("int"))
        return spark.range(days).select(day.alias("date_day"), F.weekday(day).alias("weekday"), F.month(day).alias("month"))

    past = raw.where(F.col("battalion").isNotNull() & (F.col("incident_date") < F.lit(start)))
    daily = past.groupBy("battalion", F.col("incident_date").alias("date_day")).agg(F.count(F.lit(1)).alias("n"))
    recent = F.col("date_day") >= F.lit(start - dt.timedelta(LEVEL_DAYS))
    level = daily.groupBy("battalion").agg((F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)) / LEVEL_DAYS).alias("level"))
    seen = calendar(start - dt.timedelta(PATTERN_DAYS), PATTERN_DAYS)
    ahead = calendar(start, (end - start).days + 1)
    for part in ("weekday", "month"):
        ahead = ahead.join(_pattern(daily, seen, part), part)
    days = ahead.agg(F.collect_list(F.struct("date_day", (F.col("weekday_factor") * F.col("month_factor")).alias("factor"))).alias("days"))
    # One row holds the forecast's days; each battalion is unfolded over them.
    return level.join(F.broadcast(days), F.size("days") > 0).select("battalion", "level", F.inline("days")).select(
        "battalion", "date_day", (F.col("level") * F.col("factor")).alias("expected_incidents"))


def peak_concurrent_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_concurrent_incidents(read_incidents(spark, tables_dir))


def incident_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_forecast(read_incidents(spark, tables_dir))
