"""Operational reports over the raw and staged incidents.

Workload, response and duration profiles, loss and casualty breakdowns, data
coverage and cleanliness. Each report is one aggregation whose partial sums
combine map-side; windows only run over already-aggregated rows (per group
and year, per day of the calendar), never over raw incidents.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberflow.functions.calendar import day_of_week
from emberflow.functions.geo import latitude, longitude, point_coordinates
from emberflow.functions.numeric import LOSS_SCALE, mean, rounded_ratio, strict_sum, total_loss, zero_sum
from emberflow.functions.text import normal_form, timestamp_text
from emberflow.operators.ranking import global_row_number
from emberflow.plans.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    INCIDENT_FACT_SQL,
    LOCATION_DIM_SQL,
    calendar_dim,
    incident_fact,
    location_dim,
)
from emberflow.plans.ingest import write_table
from emberflow.plans.marts import PERSONNEL, UNITS
from emberflow.plans.staging import STAGED_INCIDENTS_SQL, stage
from emberflow.schema import CASUALTY_COLUMNS, CURRENT_STATE_COLUMNS, LOCATION_ATTRIBUTES
from emberflow.sources.tables import read_incidents
from emberflow.storage import new_run_dir

MICROS_PER_SECOND = 1_000_000


def _count() -> Column:
    return F.count(F.lit(1))


def casualties() -> Column:
    """Per row: the four casualty counts with NULL taken as 0."""
    return zero_sum(*CASUALTY_COLUMNS)


def _any_casualty() -> Column:
    return F.greatest(*[F.coalesce(F.col(c), F.lit(0)) for c in CASUALTY_COLUMNS]) > 0


# ---------------------------------------------------------------- name variants

NAME_COLUMNS = ["city", "battalion", "neighborhood_district"]


def name_variants(raw: DataFrame) -> DataFrame:
    """Place names written in several ways that share one normal form.

    Rows are first counted per distinct raw value, so the Python normal form
    runs once per distinct name, not once per incident.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in NAME_COLUMNS])
    distinct_values = (
        raw.select(F.inline(values)).where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(_count().alias("rows"))
    )
    return (
        distinct_values.withColumn("normal_form", normal_form("value"))
        .groupBy("column_name", "normal_form")
        .agg(F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_list("value")).alias("variants"),
             F.sum("rows").alias("rows"))
        .where(F.col("_n") > 1)
        .select("column_name", "normal_form", "variants", F.col("rows").cast("long"))
    )


# ------------------------------------------------------------------- workloads

def battalion_monthly_workload(raw: DataFrame) -> DataFrame:
    d = F.col("incident_date")
    monthly = (
        raw.where(F.col("battalion").isNotNull() & d.isNotNull())
        .groupBy("battalion", F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(
            _count().alias("incidents"),
            F.coalesce(F.sum(strict_sum(*UNITS)), F.lit(0)).cast("long").alias("units"),
            F.coalesce(F.sum(strict_sum(*PERSONNEL)), F.lit(0)).cast("long").alias("personnel"),
            F.sum(total_loss()).cast("decimal(38,4)").alias("total_loss"),
        )
    )
    w = Window.partitionBy("battalion", "year").orderBy(F.col("incidents").desc(), F.col("month"))
    return monthly.withColumn("month_rank", F.row_number().over(w))


def neighborhood_yearly_trend(raw: DataFrame) -> DataFrame:
    d = F.col("incident_date")
    yearly = (
        raw.where(F.col("neighborhood_district").isNotNull() & d.isNotNull())
        .groupBy("neighborhood_district", F.year(d).alias("year"))
        .agg(_count().alias("incidents"), F.sum(casualties()).cast("long").alias("casualties"),
             F.sum(total_loss()).cast("decimal(38,4)").alias("total_loss"))
    )
    w = Window.partitionBy("neighborhood_district").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("incidents").over(w))
    return (
        yearly.withColumn("prev_incidents", prev)
        .withColumn("change_pct", rounded_ratio((F.col("incidents") - F.col("prev_incidents")) * 100,
                                                F.col("prev_incidents"), 2))
    )


def station_area_load(raw: DataFrame) -> DataFrame:
    """Per station area: incidents, active days, mean per active day and the busiest day."""
    per_day = (
        raw.where(F.col("station_area").isNotNull() & F.col("incident_date").isNotNull())
        .groupBy("station_area", "incident_date").agg(_count().alias("n"))
    )
    return per_day.groupBy("station_area").agg(
        F.sum("n").cast("long").alias("incidents"),
        _count().alias("active_days"),
        rounded_ratio(F.sum("n"), _count(), 2).alias("avg_per_active_day"),
        F.min_by("incident_date", F.struct((-F.col("n")).alias("k"), F.col("incident_date"))).alias("busiest_date"),
        F.max("n").cast("long").alias("busiest_date_incidents"),
    )


def mutual_aid_share(raw: DataFrame) -> DataFrame:
    aid = F.col("mutual_aid")
    return (
        raw.where(F.col("battalion").isNotNull())
        .groupBy("battalion")
        .agg(_count().alias("incidents"),
             F.count_if(aid.startswith("3")).alias("aid_given"),
             F.count_if(aid.startswith("1")).alias("aid_received"))
        .withColumn("aid_pct", rounded_ratio((F.col("aid_given") + F.col("aid_received")) * 100,
                                             F.col("incidents"), 2))
    )


# -------------------------------------------------------------- response times

def response_times_by_battalion(raw: DataFrame) -> DataFrame:
    r = F.timestamp_diff("MICROSECOND", F.col("alarm_dttm"), F.col("arrival_dttm"))
    timed = F.when(r >= 0, r)
    return (
        raw.where(F.col("battalion").isNotNull())
        .groupBy("battalion")
        .agg(
            _count().alias("incidents"),
            F.count(timed).alias("timed"),
            F.count_if(r < 0).alias("negative"),
            F.sum(timed).alias("_sum"),
            F.max(timed).alias("_max"),
            F.count_if(timed <= 300 * MICROS_PER_SECOND).alias("_fast"),
        )
        .select(
            "battalion", "incidents", "timed", "negative",
            rounded_ratio(F.col("_sum"), F.col("timed") * MICROS_PER_SECOND, 2).alias("mean_seconds"),
            F.floor(F.col("_max") / MICROS_PER_SECOND).cast("long").alias("max_seconds"),
            rounded_ratio(F.col("_fast") * 100, F.col("timed"), 2).alias("pct_within_300s"),
        )
    )


def incident_duration_by_situation(staged: DataFrame) -> DataFrame:
    dur = F.timestamp_diff("MICROSECOND", F.col("alarm_dttm"), F.col("close_dttm"))
    timed = F.when(dur >= 0, dur)
    per_minute = 60 * MICROS_PER_SECOND
    return (
        staged.groupBy(F.col("primary_situation_id").alias("code"))
        .agg(_count().alias("incidents"), F.count(timed).alias("timed"), F.sum(timed).alias("_sum"),
             F.max(timed).alias("_max"))
        .select(
            "code", "incidents", "timed",
            rounded_ratio(F.col("_sum"), F.col("timed") * per_minute, 2).alias("mean_minutes"),
            rounded_ratio(F.col("_max"), F.lit(per_minute), 2).alias("max_minutes"),
        )
    )


# ------------------------------------------------------------ loss and damage

def multi_alarm_fires(raw: DataFrame) -> DataFrame:
    d = F.col("incident_date")
    return (
        raw.where((F.col("number_of_alarms") >= 2) & d.isNotNull())
        .groupBy(F.year(d).alias("year"), F.col("number_of_alarms").alias("alarms"))
        .agg(_count().alias("incidents"), F.sum(total_loss()).cast("decimal(38,4)").alias("total_loss"),
             F.sum(casualties()).cast("long").alias("casualties"),
             F.max(zero_sum(*UNITS)).alias("max_units"))
    )


def loss_by_property_use(staged: DataFrame) -> DataFrame:
    recorded = F.col("estimated_property_loss").isNotNull() | F.col("estimated_contents_loss").isNotNull()
    return (
        staged.groupBy(F.col("property_use_id").alias("code"))
        .agg(_count().alias("incidents"), F.count_if(recorded).alias("with_loss"),
             F.sum(total_loss()).cast("decimal(38,4)").alias("total_loss"))
        .withColumn("avg_loss", rounded_ratio(F.col("total_loss"), F.col("with_loss"), 2, LOSS_SCALE))
    )


def detector_effectiveness(staged: DataFrame) -> DataFrame:
    return (
        staged.where(F.col("detectors_present_id").isNotNull())
        .groupBy(F.col("detectors_present_id").alias("detectors_present"),
                 F.col("detector_effectiveness_id").alias("detector_effectiveness"))
        .agg(_count().alias("incidents"), F.count_if(_any_casualty()).alias("casualty_incidents"),
             F.sum(casualties()).cast("long").alias("casualties"))
        .withColumn("casualty_rate_pct", rounded_ratio(F.col("casualty_incidents") * 100, F.col("incidents"), 2))
    )


def sprinkler_performance(staged: DataFrame) -> DataFrame:
    heavy = zero_sum("number_of_floors_with_heavy_damage", "number_of_floors_with_extreme_damage")
    return (
        staged.where(F.col("automatic_extinguishing_system_present_id").isNotNull())
        .groupBy(F.col("automatic_extinguishing_system_present_id").alias("system_present"),
                 F.col("automatic_extinguishing_sytem_perfomance_id").alias("performance"))
        .agg(
            _count().alias("incidents"),
            rounded_ratio(F.sum(total_loss()), _count(), 2, LOSS_SCALE).alias("avg_loss"),
            F.sum(heavy).cast("long").alias("heavy_floors"),
            mean("number_of_sprinkler_heads_operating", 2).alias("avg_heads"),
        )
    )


def ignition_cause_by_year(staged: DataFrame) -> DataFrame:
    d = F.col("incident_date")
    yearly = (
        staged.where(F.col("ignition_cause_id").isNotNull() & d.isNotNull())
        .groupBy(F.year(d).alias("year"), F.col("ignition_cause_id").alias("code"))
        .agg(_count().alias("incidents"), F.sum(total_loss()).cast("decimal(38,4)").alias("total_loss"),
             F.sum(casualties()).cast("long").alias("casualties"))
    )
    year_total = F.sum("incidents").over(Window.partitionBy("year"))
    return yearly.withColumn("share_pct", rounded_ratio(F.col("incidents") * 100, year_total, 2))


# ------------------------------------------------------------ time patterns

def daily_incident_counts(spark: SparkSession, raw: DataFrame, start: dt.date = CALENDAR_START,
                          end: dt.date = CALENDAR_END) -> DataFrame:
    """Zero-filled daily counts over the span of in-calendar dates, with a trailing 7-day mean.

    Counts are taken per date first, so the window runs over at most one row
    per calendar day.
    """
    d = F.col("incident_date")
    per_day = (
        raw.where(d.between(F.lit(start), F.lit(end)))
        .groupBy(d.alias("date_day")).agg(_count().alias("incidents"))
    )
    lo, hi = per_day.agg(F.min("date_day"), F.max("date_day")).first()
    if lo is None:
        return spark.createDataFrame([], "date_day date, incidents bigint, avg_7d decimal(38,2)")
    days = calendar_dim(spark, lo, hi).select("date_day")
    series = days.join(per_day, "date_day", "left").select(
        "date_day", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"))
    day_no = F.datediff(F.col("date_day"), F.lit(start))
    w = Window.orderBy(day_no).rangeBetween(-6, 0)
    return series.withColumn(
        "avg_7d", rounded_ratio(F.sum("incidents").over(w), F.count(F.lit(1)).over(w), 2))


def hourly_pattern(raw: DataFrame) -> DataFrame:
    a = F.col("alarm_dttm")
    cells = (
        raw.where(a.isNotNull())
        .groupBy(day_of_week(a).alias("day_of_week"), F.hour(a).alias("hour"))
        .agg(_count().alias("incidents"))
    )
    total = F.sum("incidents").over(Window.partitionBy())
    return cells.withColumn("share_pct", rounded_ratio(F.col("incidents") * 100, total, 3))


# --------------------------------------------------------- incidents and places

def casualty_incidents(raw: DataFrame) -> DataFrame:
    """Incidents that hurt anyone, numbered by people hurt (most first, then id)."""
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    hurt = (
        raw.select(
            "id", "incident_date", "battalion", "neighborhood_district",
            (z("fire_fatalities") + z("civilian_fatalities")).alias("fatalities"),
            (z("fire_injuries") + z("civilian_injuries")).alias("injuries"),
        )
        .withColumn("casualties", F.col("fatalities") + F.col("injuries"))
        .where(F.col("casualties") >= 1)
    )
    return global_row_number(hurt, [F.col("casualties").desc(), F.col("id")], "severity_rank")


REPEAT_TOP_K = 100


def repeat_locations(raw: DataFrame, k: int = REPEAT_TOP_K) -> DataFrame:
    per_address = (
        raw.where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(_count().alias("incidents"), F.min("incident_date").alias("first_date"),
             F.max("incident_date").alias("last_date"),
             F.count_distinct("neighborhood_district").alias("neighborhoods"))
    )
    top = per_address.orderBy(F.col("incidents").desc(), F.col("address")).limit(k)
    w = Window.orderBy(F.col("incidents").desc(), F.col("address"))
    return top.select(F.row_number().over(w).alias("rank"), "address", "incidents", "first_date",
                      "last_date", F.col("neighborhoods").cast("long"))


def exposure_groups(raw: DataFrame) -> DataFrame:
    return (
        raw.where(F.col("incident_number").isNotNull())
        .groupBy("incident_number")
        .agg(
            _count().alias("records"),
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.sort_array(F.collect_set("exposure_number")).alias("exposure_numbers"),
            F.sum(total_loss()).cast("decimal(38,4)").alias("total_loss"),
        )
        .where(F.col("records") >= 2)
    )


def coordinate_coverage(raw: DataFrame) -> DataFrame:
    coords = point_coordinates("point")
    lat, lon = latitude(coords), longitude(coords)
    status = (
        F.when(F.col("point").isNull(), "no_point")
        .when(lat.isNull() | lon.isNull(), "unusable")
        .when((lat == 0) & (lon == 0), "zero")
        .otherwise("located")
    )
    return (
        raw.select("neighborhood_district", status.alias("_s"))
        .groupBy("neighborhood_district")
        .agg(_count().alias("incidents"),
             *[F.count_if(F.col("_s") == s).alias(s) for s in ("no_point", "unusable", "zero", "located")])
        .withColumn("pct_located", rounded_ratio(F.col("located") * 100, F.col("incidents"), 2))
    )


DRIFT_ATTRIBUTES = [a for a in LOCATION_ATTRIBUTES if a != "address"]


def location_attribute_drift(locations: DataFrame, fact: DataFrame) -> DataFrame:
    """Addresses with several location members, the attributes that vary, and their fact rows.

    An attribute varies when its least and greatest values differ, or when it
    is NULL on some members and set on others; both tests combine map-side.
    """
    members = locations.where(F.col("address").isNotNull())
    aggs = [F.count_distinct("id").alias("members"), _count().alias("_rows")]
    for a in DRIFT_ATTRIBUTES:
        aggs += [F.min(a).alias(f"_min_{a}"), F.max(a).alias(f"_max_{a}"), F.count(a).alias(f"_n_{a}")]
    per_address = members.groupBy("address").agg(*aggs).where(F.col("members") >= 2)
    varies = [
        F.when((F.col(f"_min_{a}") != F.col(f"_max_{a}"))
               | ((F.col(f"_n_{a}") > 0) & (F.col(f"_n_{a}") < F.col("_rows"))), F.lit(a))
        for a in sorted(DRIFT_ATTRIBUTES)
    ]
    flagged = per_address.select("address", "members", F.filter(F.array(*varies), lambda x: x.isNotNull()).alias("varying"))
    fact_per_key = fact.groupBy(F.col("location_id").alias("id")).agg(_count().alias("n"))
    address_keys = members.join(flagged.select("address"), "address", "left_semi").select("address", "id").distinct()
    fact_rows = (
        address_keys.join(fact_per_key, "id", "left").groupBy("address")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("fact_rows"))
    )
    return flagged.join(fact_rows, "address", "left").select(
        "address", F.col("members").cast("long"), "varying", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"))


# -------------------------------------------------- exposures and their parents

def exposure_response(raw: DataFrame) -> DataFrame:
    """Response and duration of each exposure beside those of its parent incident.

    The parent is the row with the same incident_number and exposure number 0,
    of several the one with the smallest id. Negative times are NULL, except
    for the delay between the two alarms.
    """
    elapsed = lambda end: F.timestamp_diff("SECOND", F.col("alarm_dttm"), F.col(end))
    timed = raw.select(
        "id", "incident_number", "exposure_number", "alarm_dttm", "number_of_alarms",
        F.when(elapsed("arrival_dttm") >= 0, elapsed("arrival_dttm")).alias("response_seconds"),
        F.when(elapsed("close_dttm") >= 0, elapsed("close_dttm")).alias("duration_seconds"),
        strict_sum(*UNITS).cast("long").alias("units"))
    parents = timed.where("exposure_number = 0").groupBy("incident_number").agg(F.min(F.struct(
        "id", "alarm_dttm", "response_seconds", "duration_seconds", "number_of_alarms")).alias("parent"))
    return timed.where("exposure_number > 0").join(parents, "incident_number", "left").select(
        "id", F.col("parent.id").alias("parent_id"),
        F.timestamp_diff("SECOND", F.col("parent.alarm_dttm"), F.col("alarm_dttm")).alias("alarm_delay_seconds"),
        "response_seconds", F.col("parent.response_seconds").alias("parent_response_seconds"),
        "duration_seconds", F.col("parent.duration_seconds").alias("parent_duration_seconds"),
        "units", F.col("parent.number_of_alarms").alias("parent_alarms"))


# ----------------------------------------------------------------- the cursor

DEFAULT_CURSOR = "2025-11-15T02:00:00"


def raw_cursor(raw: DataFrame) -> DataFrame:
    """The load cursor: greatest load stamp, as a value and as the loader's ISO text."""
    return raw.agg(F.max("data_loaded_at").alias("cursor")).select(
        "cursor", timestamp_text(F.col("cursor")).alias("cursor_text"))


def changes_since(raw: DataFrame, cursor: str) -> DataFrame:
    """Rows loaded strictly after the cursor, all columns. NULL stamps never qualify."""
    return raw.where(F.col("data_loaded_at") > F.lit(cursor).cast("timestamp_ntz"))


# ------------------------------------------------------------------------ jobs

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_incidents(spark, tables_dir)


def name_variants_job(spark, tables_dir):
    return name_variants(_raw(spark, tables_dir))


def battalion_monthly_workload_job(spark, tables_dir):
    return battalion_monthly_workload(_raw(spark, tables_dir))


def neighborhood_yearly_trend_job(spark, tables_dir):
    return neighborhood_yearly_trend(_raw(spark, tables_dir))


def station_area_load_job(spark, tables_dir):
    return station_area_load(_raw(spark, tables_dir))


def mutual_aid_share_job(spark, tables_dir):
    return mutual_aid_share(_raw(spark, tables_dir))


def response_times_by_battalion_job(spark, tables_dir):
    return response_times_by_battalion(_raw(spark, tables_dir))


def incident_duration_by_situation_job(spark, tables_dir):
    return incident_duration_by_situation(stage(_raw(spark, tables_dir)))


def multi_alarm_fires_job(spark, tables_dir):
    return multi_alarm_fires(_raw(spark, tables_dir))


def loss_by_property_use_job(spark, tables_dir):
    return loss_by_property_use(stage(_raw(spark, tables_dir)))


def detector_effectiveness_job(spark, tables_dir):
    return detector_effectiveness(stage(_raw(spark, tables_dir)))


def sprinkler_performance_job(spark, tables_dir):
    return sprinkler_performance(stage(_raw(spark, tables_dir)))


def ignition_cause_by_year_job(spark, tables_dir):
    return ignition_cause_by_year(stage(_raw(spark, tables_dir)))


def daily_incident_counts_job(spark, tables_dir):
    return daily_incident_counts(spark, _raw(spark, tables_dir))


def hourly_pattern_job(spark, tables_dir):
    return hourly_pattern(_raw(spark, tables_dir))


def casualty_incidents_job(spark, tables_dir):
    return casualty_incidents(_raw(spark, tables_dir))


def repeat_locations_job(spark, tables_dir):
    return repeat_locations(_raw(spark, tables_dir))


def exposure_groups_job(spark, tables_dir):
    return exposure_groups(_raw(spark, tables_dir))


def exposure_response_job(spark, tables_dir):
    return exposure_response(_raw(spark, tables_dir))


def coordinate_coverage_job(spark, tables_dir):
    return coordinate_coverage(_raw(spark, tables_dir))


def location_attribute_drift_job(spark, tables_dir):
    staged = stage(_raw(spark, tables_dir))
    return location_attribute_drift(location_dim(staged), incident_fact(staged))


def raw_cursor_job(spark, tables_dir):
    return raw_cursor(_raw(spark, tables_dir))


def changes_since_cursor_job(spark, tables_dir, cursor: str = DEFAULT_CURSOR):
    """Deliver the changed rows with all their columns as a table; return their current state."""
    out = new_run_dir(spark, "changes")
    changes = write_table(changes_since(_raw(spark, tables_dir), cursor), os.path.join(out, "incidents"))
    return changes.select(*CURRENT_STATE_COLUMNS)


# ------------------------------------------------- DuckDB statements of results

def _duck_round(num: str, den: str, places: int) -> str:
    scale = 10**places
    return (f"(CASE WHEN ({den}) = 0 OR ({num}) IS NULL OR ({den}) IS NULL THEN NULL ELSE "
            f"sign({num}) * ((2 * abs(CAST({num} AS HUGEINT)) * {scale} + ({den})) // (2 * ({den}))) / {scale}.0 END)")


_LOSS = "coalesce(estimated_property_loss, 0) + coalesce(estimated_contents_loss, 0)"
_CAS = ("coalesce(fire_fatalities, 0) + coalesce(fire_injuries, 0) + coalesce(civilian_fatalities, 0)"
        " + coalesce(civilian_injuries, 0)")
_UNITS = "suppression_units + ems_units + other_units"
_PERSONNEL = "suppression_personnel + ems_personnel + other_personnel"

# DuckDB SQL of the monthly battalion workload over a view named incidents.
BATTALION_MONTHLY_WORKLOAD_SQL = f"""
WITH m AS (SELECT battalion, year(incident_date) AS year, month(incident_date) AS month, count(*) AS incidents,
           coalesce(sum({_UNITS}), 0) AS units, coalesce(sum({_PERSONNEL}), 0) AS personnel,
           sum({_LOSS}) AS total_loss
           FROM incidents WHERE battalion IS NOT NULL AND incident_date IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY battalion, year ORDER BY incidents DESC, month) AS month_rank FROM m
"""

# DuckDB SQL of the yearly neighborhood trend.
NEIGHBORHOOD_YEARLY_TREND_SQL = f"""
WITH y AS (SELECT neighborhood_district, year(incident_date) AS year, count(*) AS incidents,
           sum({_CAS}) AS casualties, sum({_LOSS}) AS total_loss
           FROM incidents WHERE neighborhood_district IS NOT NULL AND incident_date IS NOT NULL GROUP BY ALL)
SELECT a.*, b.incidents AS prev_incidents,
       {_duck_round('(a.incidents - b.incidents) * 100', 'b.incidents', 2)} AS change_pct
FROM y a LEFT JOIN y b ON a.neighborhood_district = b.neighborhood_district AND b.year = a.year - 1
"""

# DuckDB SQL of the station area load.
STATION_AREA_LOAD_SQL = f"""
WITH d AS (SELECT station_area, incident_date, count(*) AS n FROM incidents
           WHERE station_area IS NOT NULL AND incident_date IS NOT NULL GROUP BY ALL)
SELECT station_area, sum(n) AS incidents, count(*) AS active_days,
       {_duck_round('sum(n)', 'count(*)', 2)} AS avg_per_active_day,
       arg_min(incident_date, (-n, incident_date)) AS busiest_date, max(n) AS busiest_date_incidents
FROM d GROUP BY station_area
"""

# DuckDB SQL of the mutual aid share.
MUTUAL_AID_SHARE_SQL = f"""
WITH b AS (SELECT battalion, count(*) AS incidents,
           count(CASE WHEN starts_with(mutual_aid, '3') THEN 1 END) AS aid_given,
           count(CASE WHEN starts_with(mutual_aid, '1') THEN 1 END) AS aid_received
           FROM incidents WHERE battalion IS NOT NULL GROUP BY battalion)
SELECT *, {_duck_round('(aid_given + aid_received) * 100', 'incidents', 2)} AS aid_pct FROM b
"""

# DuckDB SQL of response times per battalion.
RESPONSE_TIMES_BY_BATTALION_SQL = f"""
WITH r AS (SELECT battalion, date_diff('microsecond', alarm_dttm, arrival_dttm) AS us FROM incidents
           WHERE battalion IS NOT NULL),
b AS (SELECT battalion, count(*) AS incidents, count(CASE WHEN us >= 0 THEN 1 END) AS timed,
      count(CASE WHEN us < 0 THEN 1 END) AS negative, sum(CASE WHEN us >= 0 THEN us END) AS s,
      max(CASE WHEN us >= 0 THEN us END) AS mx, count(CASE WHEN us >= 0 AND us <= 300000000 THEN 1 END) AS fast
      FROM r GROUP BY battalion)
SELECT battalion, incidents, timed, negative, {_duck_round('s', 'timed * 1000000', 2)} AS mean_seconds,
       mx // 1000000 AS max_seconds, {_duck_round('fast * 100', 'timed', 2)} AS pct_within_300s FROM b
"""

# DuckDB SQL of the multi-alarm fire trend.
MULTI_ALARM_FIRES_SQL = f"""
SELECT year(incident_date) AS year, number_of_alarms AS alarms, count(*) AS incidents, sum({_LOSS}) AS total_loss,
       sum({_CAS}) AS casualties,
       max(coalesce(suppression_units, 0) + coalesce(ems_units, 0) + coalesce(other_units, 0)) AS max_units
FROM incidents WHERE number_of_alarms >= 2 AND incident_date IS NOT NULL GROUP BY ALL
"""

# DuckDB SQL of the hourly alarm pattern.
HOURLY_PATTERN_SQL = f"""
WITH c AS (SELECT dayofweek(alarm_dttm) AS day_of_week, hour(alarm_dttm) AS hour, count(*) AS incidents
           FROM incidents WHERE alarm_dttm IS NOT NULL GROUP BY ALL)
SELECT *, {_duck_round('incidents * 100', '(SELECT sum(incidents) FROM c)', 3)} AS share_pct FROM c
"""

# DuckDB SQL of the casualty incident list.
CASUALTY_INCIDENTS_SQL = """
WITH h AS (SELECT id, incident_date, battalion, neighborhood_district,
           coalesce(fire_fatalities, 0) + coalesce(civilian_fatalities, 0) AS fatalities,
           coalesce(fire_injuries, 0) + coalesce(civilian_injuries, 0) AS injuries FROM incidents)
SELECT *, fatalities + injuries AS casualties,
       row_number() OVER (ORDER BY fatalities + injuries DESC, id) AS severity_rank
FROM h WHERE fatalities + injuries >= 1
"""

# DuckDB SQL of the repeat location ranking.
REPEAT_LOCATIONS_SQL = f"""
WITH a AS (SELECT address, count(*) AS incidents, min(incident_date) AS first_date, max(incident_date) AS last_date,
           count(DISTINCT neighborhood_district) AS neighborhoods FROM incidents WHERE address IS NOT NULL GROUP BY address)
SELECT row_number() OVER (ORDER BY incidents DESC, address) AS rank, * FROM a
ORDER BY incidents DESC, address LIMIT {REPEAT_TOP_K}
"""

# DuckDB SQL of the exposure groups.
EXPOSURE_GROUPS_SQL = f"""
SELECT incident_number, count(*) AS records, list_sort(list(id)) AS ids,
       list_sort(list(DISTINCT exposure_number) FILTER (WHERE exposure_number IS NOT NULL)) AS exposure_numbers,
       sum({_LOSS}) AS total_loss
FROM incidents WHERE incident_number IS NOT NULL GROUP BY incident_number HAVING count(*) >= 2
"""

# DuckDB SQL of the load cursor.
RAW_CURSOR_SQL = """
SELECT max(data_loaded_at) AS cursor,
       CASE WHEN max(data_loaded_at) IS NULL THEN NULL
            WHEN microsecond(max(data_loaded_at)) % 1000000 = 0 THEN strftime(max(data_loaded_at), '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(max(data_loaded_at), '%Y-%m-%dT%H:%M:%S.%f') END AS cursor_text
FROM incidents
"""

# DuckDB SQL of the rows loaded after the default cursor.
CHANGES_SINCE_CURSOR_SQL = (
    f"SELECT {', '.join(CURRENT_STATE_COLUMNS)} FROM incidents "
    f"WHERE data_loaded_at > TIMESTAMP '{DEFAULT_CURSOR.replace('T', ' ')}'"
)

_STAGED = f"staged AS ({STAGED_INCIDENTS_SQL})"

# DuckDB SQL of incident durations per situation code.
INCIDENT_DURATION_BY_SITUATION_SQL = f"""
WITH {_STAGED}, d AS (SELECT primary_situation_id AS code,
       CASE WHEN close_dttm >= alarm_dttm THEN date_diff('microsecond', alarm_dttm, close_dttm) END AS us FROM staged)
SELECT code, count(*) AS incidents, count(us) AS timed,
       {_duck_round('sum(us)', 'count(us) * 60000000', 2)} AS mean_minutes,
       {_duck_round('max(us)', '60000000', 2)} AS max_minutes
FROM d GROUP BY code
"""

# DuckDB SQL of losses per property use code.
LOSS_BY_PROPERTY_USE_SQL = f"""
WITH {_STAGED}, g AS (SELECT property_use_id AS code, count(*) AS incidents,
       count(CASE WHEN estimated_property_loss IS NOT NULL OR estimated_contents_loss IS NOT NULL THEN 1 END) AS with_loss,
       sum({_LOSS}) AS total_loss FROM staged GROUP BY property_use_id)
SELECT *, {_duck_round('CAST(total_loss * 10000 AS HUGEINT)', 'with_loss * 10000', 2)} AS avg_loss FROM g
"""

# DuckDB SQL of casualty outcomes by detector codes.
DETECTOR_EFFECTIVENESS_SQL = f"""
WITH {_STAGED}, g AS (SELECT detectors_present_id AS detectors_present, detector_effectiveness_id AS detector_effectiveness,
       count(*) AS incidents,
       count(CASE WHEN greatest(coalesce(fire_fatalities, 0), coalesce(fire_injuries, 0), coalesce(civilian_fatalities, 0),
                                coalesce(civilian_injuries, 0)) > 0 THEN 1 END) AS casualty_incidents,
       sum({_CAS}) AS casualties
       FROM staged WHERE detectors_present_id IS NOT NULL GROUP BY 1, 2)
SELECT *, {_duck_round('casualty_incidents * 100', 'incidents', 2)} AS casualty_rate_pct FROM g
"""

# DuckDB SQL of sprinkler performance.
SPRINKLER_PERFORMANCE_SQL = f"""
WITH {_STAGED}
SELECT automatic_extinguishing_system_present_id AS system_present,
       automatic_extinguishing_sytem_perfomance_id AS performance, count(*) AS incidents,
       {_duck_round(f'CAST(sum({_LOSS}) * 10000 AS HUGEINT)', 'count(*) * 10000', 2)} AS avg_loss,
       sum(coalesce(number_of_floors_with_heavy_damage, 0) + coalesce(number_of_floors_with_extreme_damage, 0)) AS heavy_floors,
       {_duck_round('sum(number_of_sprinkler_heads_operating)', 'count(number_of_sprinkler_heads_operating)', 2)} AS avg_heads
FROM staged WHERE automatic_extinguishing_system_present_id IS NOT NULL GROUP BY 1, 2
"""

# DuckDB SQL of ignition causes per year.
IGNITION_CAUSE_BY_YEAR_SQL = f"""
WITH {_STAGED}, g AS (SELECT year(incident_date) AS year, ignition_cause_id AS code, count(*) AS incidents,
       sum({_LOSS}) AS total_loss, sum({_CAS}) AS casualties
       FROM staged WHERE ignition_cause_id IS NOT NULL AND incident_date IS NOT NULL GROUP BY 1, 2)
SELECT *, {_duck_round('incidents * 100', 'sum(incidents) OVER (PARTITION BY year)', 2)} AS share_pct FROM g
"""

# DuckDB SQL of geolocation coverage per neighborhood.
COORDINATE_COVERAGE_SQL = f"""
WITH {_STAGED}, r AS (SELECT s.neighborhood_district,
       CASE WHEN i.point IS NULL THEN 'no_point' WHEN s.latitude IS NULL OR s.longitude IS NULL THEN 'unusable'
            WHEN s.latitude = 0 AND s.longitude = 0 THEN 'zero' ELSE 'located' END AS st
       FROM staged s JOIN incidents i ON s.id = i.id),
g AS (SELECT neighborhood_district, count(*) AS incidents, count(CASE WHEN st = 'no_point' THEN 1 END) AS no_point,
      count(CASE WHEN st = 'unusable' THEN 1 END) AS unusable, count(CASE WHEN st = 'zero' THEN 1 END) AS zero,
      count(CASE WHEN st = 'located' THEN 1 END) AS located FROM r GROUP BY neighborhood_district)
SELECT *, {_duck_round('located * 100', 'incidents', 2)} AS pct_located FROM g
"""

# DuckDB SQL of the zero-filled daily series.
DAILY_INCIDENT_COUNTS_SQL = f"""
WITH c AS (SELECT incident_date AS d, count(*) AS n FROM incidents
           WHERE incident_date BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}' GROUP BY 1),
s AS (SELECT CAST(x AS DATE) AS date_day FROM range((SELECT min(d) FROM c), (SELECT max(d) FROM c) + INTERVAL 1 DAY,
      INTERVAL 1 DAY) t(x)),
z AS (SELECT s.date_day, coalesce(c.n, 0) AS incidents FROM s LEFT JOIN c ON s.date_day = c.d)
SELECT date_day, incidents,
       {_duck_round('sum(incidents) OVER w', 'count(*) OVER w', 2)} AS avg_7d
FROM z WINDOW w AS (ORDER BY date_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

# DuckDB SQL of place names written in several ways.
NAME_VARIANTS_SQL = """
WITH v AS (SELECT 'city' AS column_name, city AS value FROM incidents
           UNION ALL SELECT 'battalion', battalion FROM incidents
           UNION ALL SELECT 'neighborhood_district', neighborhood_district FROM incidents),
d AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
f AS (SELECT *, lower(regexp_replace(trim(nfc_normalize(value)), '\\s+', ' ', 'g')) AS normal_form FROM d)
SELECT column_name, normal_form, list_sort(list(value)) AS variants, sum(n) AS rows
FROM f GROUP BY column_name, normal_form HAVING count(*) > 1
"""


def _varies(attr: str) -> str:
    return f"CASE WHEN count(DISTINCT {attr}) + CAST(bool_or({attr} IS NULL) AS INT) > 1 THEN '{attr}' END"


# DuckDB SQL of location attribute drift per address.
LOCATION_ATTRIBUTE_DRIFT_SQL = f"""
WITH loc AS ({LOCATION_DIM_SQL}), fact AS ({INCIDENT_FACT_SQL}),
a AS (SELECT address, count(DISTINCT id) AS members,
             list_filter([{', '.join(_varies(x) for x in sorted(DRIFT_ATTRIBUTES))}], lambda x: x IS NOT NULL) AS varying
      FROM loc WHERE address IS NOT NULL GROUP BY address HAVING count(DISTINCT id) >= 2),
k AS (SELECT DISTINCT address, id FROM loc WHERE address IS NOT NULL),
n AS (SELECT location_id AS id, count(*) AS n FROM fact GROUP BY location_id),
r AS (SELECT k.address, coalesce(sum(n.n), 0) AS fact_rows FROM k LEFT JOIN n ON k.id = n.id GROUP BY k.address)
SELECT a.address, a.members, a.varying, r.fact_rows FROM a JOIN r USING (address)
"""
