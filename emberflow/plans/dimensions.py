"""Star schema: code dimensions, location dimension, calendar and the incident fact.

The fact carries the location key computed from its own attributes (the same
hash the location dimension uses), so building it needs no join or shuffle.
Code dimensions read each coded pair once per row through ``inline`` rather
than one scan per slot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.functions.calendar import day_name, day_of_week, month_name
from emberflow.functions.codes import integer_code, is_integer_code
from emberflow.functions.keys import NULL_KEY_TEXT, surrogate_key
from emberflow.plans.staging import STAGED_INCIDENTS_SQL, stage
from emberflow.schema import FACT_COLUMNS, FACT_MEASURES, LOCATION_ATTRIBUTES
from emberflow.sources.tables import read_incidents

# Default calendar bounds, both included.
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2025, 12, 30)

# Code dimensions: output label column and the coded slots they collect.
ACTION_SLOTS = ["action_taken_primary", "action_taken_secondary", "action_taken_other"]
FACTOR_SLOTS = ["ignition_factor_primary", "ignition_factor_secondary"]
SITUATION_SLOTS = ["primary_situation"]


def code_dimension(staged: DataFrame, slots: list[str], label: str) -> DataFrame:
    """Distinct (id, label) pairs of integer codes found in the given coded slots.

    A code with two labels yields two rows; non-integer and NULL codes are dropped.
    """
    pairs = F.array(*[F.struct(F.col(f"{s}_id").alias("code"), F.col(s).alias("label")) for s in slots])
    return (
        staged.select(F.inline(pairs))
        .where(is_integer_code("code"))
        .select(integer_code("code").alias("id"), F.col("label").alias(label))
        .distinct()
    )


def action_dim(staged: DataFrame) -> DataFrame:
    return code_dimension(staged, ACTION_SLOTS, "action")


def factor_dim(staged: DataFrame) -> DataFrame:
    return code_dimension(staged, FACTOR_SLOTS, "factor")


def situation_dim(staged: DataFrame) -> DataFrame:
    return code_dimension(staged, SITUATION_SLOTS, "situation")


def location_dim(staged: DataFrame) -> DataFrame:
    """Each distinct tuple of the ten location attributes, keyed by its hash.

    The dimension has address grain and can approach the fact in size, so it
    is never forced into a broadcast. Duplicates collapse map-side before the
    shuffle on the tuple.
    """
    members = staged.select(*LOCATION_ATTRIBUTES).distinct()
    return members.select(surrogate_key(*LOCATION_ATTRIBUTES).alias("id"), *LOCATION_ATTRIBUTES)


def incident_fact(staged: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per staged incident: keys, 19 measures, the load stamp and ``extra`` staged columns."""
    return staged.select(
        "id",
        surrogate_key(*LOCATION_ATTRIBUTES).alias("location_id"),
        "incident_date",
        *FACT_MEASURES,
        "data_loaded_at",
        *(extra or []),
    )


def calendar_dim(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` through ``end`` inclusive, with calendar attributes."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    dow = day_of_week(F.col("date_day"))
    return (
        spark.range(0, days, numPartitions=1)
        .select(d.alias("date_day"))
        .select(
            "date_day",
            F.year("date_day").alias("year"),
            F.quarter("date_day").alias("quarter"),
            F.month("date_day").alias("month"),
            F.dayofmonth("date_day").alias("day"),
            dow.alias("day_of_week"),
            F.dayofyear("date_day").alias("day_of_year"),
            F.weekofyear("date_day").alias("week_of_year"),
            month_name(F.col("date_day")).alias("month_name"),
            day_name(F.col("date_day")).alias("day_name"),
            dow.isin(0, 6).alias("is_weekend"),
            (~dow.isin(0, 6)).alias("is_weekday"),
        )
    )


def calendar_days(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> int:
    """Row count of the calendar: known from its bounds, without reading data."""
    return (end - start).days + 1


def action_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return action_dim(stage(read_incidents(spark, tables_dir)))


def factor_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return factor_dim(stage(read_incidents(spark, tables_dir)))


def situation_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return situation_dim(stage(read_incidents(spark, tables_dir)))


def location_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_dim(stage(read_incidents(spark, tables_dir)))


def incident_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_fact(stage(read_incidents(spark, tables_dir)))


def calendar_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default calendar; it serves the incident fact but reads none of its rows."""
    return calendar_dim(spark)


def _code_dim_sql(slots: list[str], label: str) -> str:
    arms = " UNION ".join(f"SELECT {s}_id AS code, {s} AS label FROM staged" for s in slots)
    return (
        f"WITH staged AS ({STAGED_INCIDENTS_SQL}), pairs AS ({arms}) "
        f"SELECT DISTINCT CAST(CASE WHEN regexp_full_match(code, '-?[0-9]+') THEN code END AS INTEGER) AS id, "
        f"label AS {label} FROM pairs WHERE regexp_full_match(code, '-?[0-9]+')"
    )


def _key_sql(cols: list[str]) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '{NULL_KEY_TEXT}')" for c in cols)
    return f"md5(concat_ws('-', {parts}))"


# DuckDB SQL of the code dimensions over a view named incidents.
ACTION_DIM_SQL = _code_dim_sql(ACTION_SLOTS, "action")
FACTOR_DIM_SQL = _code_dim_sql(FACTOR_SLOTS, "factor")
SITUATION_DIM_SQL = _code_dim_sql(SITUATION_SLOTS, "situation")

# DuckDB SQL of the location dimension.
LOCATION_DIM_SQL = (
    f"WITH staged AS ({STAGED_INCIDENTS_SQL}), members AS (SELECT DISTINCT {', '.join(LOCATION_ATTRIBUTES)} FROM staged) "
    f"SELECT {_key_sql(LOCATION_ATTRIBUTES)} AS id, {', '.join(LOCATION_ATTRIBUTES)} FROM members"
)

# DuckDB SQL of the incident fact.
INCIDENT_FACT_SQL = (
    f"WITH staged AS ({STAGED_INCIDENTS_SQL}) "
    f"SELECT id, {_key_sql(LOCATION_ATTRIBUTES)} AS location_id, "
    + ", ".join(c for c in FACT_COLUMNS if c not in ("id", "location_id"))
    + " FROM staged"
)

# DuckDB SQL of the default calendar.
CALENDAR_DIM_SQL = f"""
SELECT CAST(d AS DATE) AS date_day, year(d) AS year, quarter(d) AS quarter, month(d) AS month,
       day(d) AS day, dayofweek(d) AS day_of_week, dayofyear(d) AS day_of_year, week(d) AS week_of_year,
       rpad(monthname(d), 9, ' ') AS month_name, rpad(dayname(d), 9, ' ') AS day_name,
       dayofweek(d) IN (0, 6) AS is_weekend, dayofweek(d) NOT IN (0, 6) AS is_weekday
FROM range(DATE '{CALENDAR_START}', DATE '{CALENDAR_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
"""
