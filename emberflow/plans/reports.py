"""Analyst reports over the marts: top-k views with printed money and percentages.

Each report orders a mart (one row per group, a small table) and keeps the
first k rows, which Spark runs as a single top-k (TakeOrderedAndProject).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.functions.numeric import rounded_ratio
from emberflow.functions.text import money, percent_text
from emberflow.plans.dimensions import calendar_days, calendar_dim, incident_fact, location_dim
from emberflow.plans.marts import (
    battalion_summary,
    monthly_summary,
    neighborhood_risk,
    seasonal_patterns,
)
from emberflow.plans.staging import stage
from emberflow.sources.tables import read_incidents

TOP_K = 10


def busiest_battalions(summary: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k battalions with the most incidents, ties to the lower battalion name."""
    return (
        summary.orderBy(F.col("incident_count").desc(), F.col("battalion"))
        .limit(k)
        .select("battalion", "incident_count", "avg_personnel_per_incident", "casualty_rate_percent")
    )


def seasonal_peaks(patterns: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k busiest month and day-type groups; total loss printed as money.

    ``patterns`` must still hold the month number for the tie-break. The day
    type is not shown, so a month can appear twice.
    """
    return (
        patterns.orderBy(F.col("incident_count").desc(), F.col("month"), F.col("day_type"))
        .limit(k)
        .select(
            "quarter",
            "month_name",
            "incident_count",
            "avg_units_required",
            money(F.col("total_loss")).alias("total_loss"),
        )
    )


def high_risk_neighborhoods(risk: DataFrame, k: int = TOP_K) -> DataFrame:
    """Among the k busiest neighborhoods, presented by casualty rate (NULL first)."""
    return (
        risk.where(F.col("incident_rank") <= k)
        .select(
            "neighborhood_district",
            "incident_count",
            "casualty_rate_percent",
            "avg_loss_per_incident",
            "incident_rank",
        )
        .orderBy(F.col("casualty_rate_percent").desc_nulls_first(), F.col("neighborhood_district"))
    )


def deadliest_months(monthly: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k year-months with the highest rounded share of fatal incidents.

    Sorting is on the rounded number, so 10.00% ranks above 9.00%.
    """
    rate = rounded_ratio(F.col("fatal_incidents") * 100, F.col("incident_count"), 2)
    return (
        monthly.withColumn("_rate", rate)
        .orderBy(F.col("_rate").desc_nulls_last(), F.col("year"), F.col("month"))
        .limit(k)
        .select(
            "month_name",
            "incident_count",
            "fatal_incidents",
            "total_personnel_deployed",
            percent_text(F.col("_rate")).alias("fatality_rate_percent"),
        )
    )


def busiest_battalions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = stage(read_incidents(spark, tables_dir))
    return busiest_battalions(battalion_summary(incident_fact(staged), location_dim(staged)))


def seasonal_peaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = incident_fact(stage(read_incidents(spark, tables_dir)))
    return seasonal_peaks(seasonal_patterns(fact, calendar_dim(spark), calendar_days()))


def high_risk_neighborhoods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = stage(read_incidents(spark, tables_dir))
    return high_risk_neighborhoods(neighborhood_risk(incident_fact(staged), location_dim(staged)))


def deadliest_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = incident_fact(stage(read_incidents(spark, tables_dir)))
    return deadliest_months(monthly_summary(fact, calendar_dim(spark), calendar_days()))
