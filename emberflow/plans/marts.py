"""Analytics marts over the incident fact and its dimensions.

All four marts share one set of measures (counts, casualty totals, losses,
resource sums). The fact is first aggregated on the join key -- location key or
incident date -- so the join sees one row per key instead of one per incident.
A busy address or a hot date is then collapsed map-side by partial
aggregation, and the dimension join no longer carries the fact's skew. Sums,
counts and maxima recombine exactly; means are formed only at the end, from
combined sums and counts, and rounded once with exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberflow.functions.numeric import LOSS_SCALE, rounded_ratio, strict_sum, total_loss
from emberflow.plans.dimensions import (
    calendar_days,
    calendar_dim,
    incident_fact,
    location_dim,
)
from emberflow.plans.staging import stage
from emberflow.sources.tables import read_incidents
from emberflow.storage import publish

UNITS = ("suppression_units", "ems_units", "other_units")
PERSONNEL = ("suppression_personnel", "ems_personnel", "other_personnel")


def partial_measures(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Combinable per-key measures of the fact (sums, counts and maxima only)."""
    units = strict_sum(*UNITS)
    personnel = strict_sum(*PERSONNEL)
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("fire_fatalities") > 0) | (F.col("civilian_fatalities") > 0)).alias("fatal"),
        F.count_if((F.col("fire_injuries") > 0) | (F.col("civilian_injuries") > 0)).alias("injury"),
        F.sum(strict_sum("fire_fatalities", "civilian_fatalities")).alias("deaths"),
        F.sum(strict_sum("fire_injuries", "civilian_injuries")).alias("injuries"),
        F.sum(total_loss()).alias("loss"),
        F.sum(units).alias("units_sum"),
        F.count(units).alias("units_n"),
        F.sum(personnel).alias("personnel_sum"),
        F.count(personnel).alias("personnel_n"),
        F.max("number_of_alarms").alias("alarms_max"),
        F.sum("number_of_alarms").alias("alarms_sum"),
        F.count("number_of_alarms").alias("alarms_n"),
    )


def combine_measures(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregate partial measures on new keys; a sum stays NULL when all parts are NULL."""
    summed = [
        "n", "fatal", "injury", "deaths", "injuries", "loss", "units_sum", "units_n",
        "personnel_sum", "personnel_n", "alarms_sum", "alarms_n",
    ]
    return partials.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in summed], F.max("alarms_max").alias("alarms_max")
    )


def _casualty_rate() -> Column:
    return rounded_ratio((F.col("deaths") + F.col("injuries")) * 100, F.col("n"), 2)


def _loss_per_incident() -> Column:
    return rounded_ratio(F.col("loss"), F.col("n"), 2, LOSS_SCALE)


def _by_location_attribute(fact: DataFrame, locations: DataFrame, attribute: str) -> DataFrame:
    """Measures per location attribute value (NULL dropped).

    A fact row counts once per location member with its key, so colliding keys
    count twice, exactly as a row-level join would.
    """
    per_key = partial_measures(fact, ["location_id"])
    members = locations.select(F.col("id").alias("location_id"), attribute).where(F.col(attribute).isNotNull())
    return combine_measures(per_key.join(members, "location_id"), [attribute])


def _by_calendar(fact: DataFrame, calendar: DataFrame, keys: list[str], days: int) -> DataFrame:
    """Measures per calendar attributes; rows with NULL or off-calendar dates drop out.

    Both sides have a row per day at most.
    """
    per_day = partial_measures(fact.where(F.col("incident_date").isNotNull()), ["incident_date"])
    cal = calendar.withColumnRenamed("date_day", "incident_date")
    return combine_measures(per_day.join(cal, "incident_date"), keys)


def battalion_summary(fact: DataFrame, locations: DataFrame) -> DataFrame:
    return battalion_columns(_by_location_attribute(fact, locations, "battalion"))


def battalion_columns(m: DataFrame) -> DataFrame:
    return m.select(
        "battalion",
        F.col("n").alias("incident_count"),
        F.col("fatal").alias("fatal_incidents"),
        F.col("injury").alias("injury_incidents"),
        F.col("deaths").alias("total_fatalities"),
        F.col("injuries").alias("total_injuries"),
        F.round("loss", 2).cast("decimal(38,2)").alias("total_estimated_loss"),
        rounded_ratio("units_sum", "units_n", 1).alias("avg_units_per_incident"),
        rounded_ratio("personnel_sum", "personnel_n", 1).alias("avg_personnel_per_incident"),
        F.col("alarms_max").alias("max_alarms"),
        rounded_ratio("alarms_sum", "alarms_n", 2).alias("avg_alarms_per_incident"),
        _loss_per_incident().alias("avg_loss_per_incident"),
        _casualty_rate().alias("casualty_rate_percent"),
    )


def _exact_ratio_key(num: Column, den: Column) -> Column:
    """floor(num / den * 10^18) as an exact decimal: orders ratios of integers
    without rounding ties between distinct values."""
    a = num.cast("decimal(38,0)") * F.lit(10**18).cast("decimal(38,0)")
    b = den.cast("decimal(38,0)")
    return F.when(b != 0, ((a - a % b) / b).cast("decimal(38,0)"))


def neighborhood_risk(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Risk measures per neighborhood with a volume rank and a casualty-rate rank.

    Both ranks order the per-neighborhood rows (one per group, a small
    result), with the neighborhood name breaking ties.
    """
    m = _by_location_attribute(fact, locations, "neighborhood_district")
    ratio_key = _exact_ratio_key(F.col("deaths") + F.col("injuries"), F.col("n"))
    by_volume = Window.orderBy(F.col("n").desc(), F.col("neighborhood_district"))
    by_casualty = Window.orderBy(F.col("_ratio").desc_nulls_first(), F.col("neighborhood_district"))
    return (
        m.withColumn("_ratio", ratio_key)
        .select(
            "neighborhood_district",
            F.col("n").alias("incident_count"),
            F.col("fatal").alias("fatal_incidents"),
            F.col("deaths").alias("total_fatalities"),
            F.col("injuries").alias("total_injuries"),
            F.round("loss", 2).cast("decimal(38,2)").alias("total_estimated_loss"),
            rounded_ratio("alarms_sum", "alarms_n", 2).alias("avg_severity_score"),
            _loss_per_incident().alias("avg_loss_per_incident"),
            _casualty_rate().alias("casualty_rate_percent"),
            F.row_number().over(by_volume).cast("long").alias("incident_rank"),
            F.row_number().over(by_casualty).cast("long").alias("casualty_rank"),
        )
    )


def monthly_summary(fact: DataFrame, calendar: DataFrame, days: int) -> DataFrame:
    m = _by_calendar(fact, calendar, ["year", "month", "month_name"], days)
    return m.select(
        "year",
        "month",
        "month_name",
        F.col("n").alias("incident_count"),
        F.col("fatal").alias("fatal_incidents"),
        F.col("injury").alias("injury_incidents"),
        F.col("units_sum").cast("long").alias("total_units_deployed"),
        F.col("personnel_sum").cast("long").alias("total_personnel_deployed"),
        F.col("loss").cast("decimal(38,4)").alias("total_estimated_loss"),
    )


def seasonal_patterns(fact: DataFrame, calendar: DataFrame, days: int) -> DataFrame:
    m = _by_calendar(fact, calendar, ["quarter", "month", "month_name", "is_weekend"], days)
    return m.select(
        "quarter",
        "month_name",
        F.when(F.col("is_weekend"), "weekend").otherwise("weekday").alias("day_type"),
        F.col("n").alias("incident_count"),
        rounded_ratio("units_sum", "units_n", 1).alias("avg_units_required"),
        F.round("loss", 2).cast("decimal(38,2)").alias("total_loss"),
        F.col("fatal").alias("fatal_incidents"),
        _loss_per_incident().alias("avg_loss_per_incident"),
        "month",
    )


def _star(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    staged = stage(read_incidents(spark, tables_dir))
    return incident_fact(staged), location_dim(staged)


def battalion_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The battalion mart, stored as ``analytics.battalion_summary``."""
    return publish(battalion_summary(*_star(spark, tables_dir)), "analytics.battalion_summary")


def neighborhood_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The neighborhood risk mart, stored as ``analytics.neighborhood_risk``."""
    return publish(neighborhood_risk(*_star(spark, tables_dir)), "analytics.neighborhood_risk")


def monthly_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly mart, stored as ``analytics.monthly_summary``."""
    fact = incident_fact(stage(read_incidents(spark, tables_dir)))
    return publish(monthly_summary(fact, calendar_dim(spark), calendar_days()), "analytics.monthly_summary")


def seasonal_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seasonal mart, stored as ``analytics.seasonal_patterns``."""
    fact = incident_fact(stage(read_incidents(spark, tables_dir)))
    patterns = seasonal_patterns(fact, calendar_dim(spark), calendar_days()).drop("month")
    return publish(patterns, "analytics.seasonal_patterns")
