"""The warehouse build: stage, dimensions, fact, core tables and marts, gated by checks.

Staging and intermediate relations are exposed as temporary views; core and
analytics relations are stored as tables in the ``core`` and ``analytics``
namespaces, each write replacing the previous copy. The twelve checks run
with the build, and a relation is built only when everything it reads,
directly or not, was built and passed its own checks.

The orchestration is a straight line of DataFrame writes on the driver; all
data work runs in Spark jobs.
"""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.plans.checks import StarSchema, quality_gate
from emberflow.plans.dimensions import (
    ACTION_DIM_SQL,
    CALENDAR_DIM_SQL,
    LOCATION_DIM_SQL,
    calendar_days,
    calendar_dim,
)
from emberflow.plans.ingest import load_feed, write_table
from emberflow.plans.marts import (
    battalion_summary,
    monthly_summary,
    neighborhood_risk,
    seasonal_patterns,
)
from emberflow.sources.tables import read_feed, read_incidents
from emberflow.storage import ensure_namespace, new_run_dir, store_table

BUILD_STATUS_SCHEMA = "relation string, status string, row_count bigint"

# Relations built at the same time, each as its own Spark job.
BUILD_THREADS = 4

# What each relation reads, in build order.
RELATION_INPUTS: dict[str, list[str]] = {
    "staging": [],
    "actions": ["staging"],
    "factors": ["staging"],
    "situations": ["staging"],
    "locations": ["staging"],
    "fact": ["staging"],
    "calendar": [],
    "core.actions": ["actions"],
    "core.locations": ["locations"],
    "core.time": ["calendar"],
    "core.incidents": ["fact"],
    "battalion_summary": ["fact", "locations"],
    "neighborhood_risk": ["fact", "locations"],
    "monthly_summary": ["fact", "calendar"],
    "seasonal_patterns": ["fact", "calendar"],
}

# The checks each relation owns.
RELATION_CHECKS: dict[str, list[str]] = {
    "staging": ["staging.id.unique", "staging.id.not_null"],
    "actions": ["actions.id.unique", "actions.id.not_null"],
    "factors": ["factors.id.unique", "factors.id.not_null"],
    "situations": ["situations.id.unique", "situations.id.not_null"],
    "core.locations": ["locations.id.primary_key"],
    "core.time": ["time.date_day.primary_key"],
    "core.incidents": ["incidents.location_id.foreign_key", "incidents.incident_date.foreign_key"],
}


def publish_core_dimensions(spark: SparkSession, star: StarSchema) -> DataFrame:
    """Store actions, locations and the calendar in namespace core: (table_name, row_count)."""
    ensure_namespace(spark, "core")
    rows = [
        ("core.actions", store_table(star.actions, "core.actions")),
        ("core.locations", store_table(star.locations, "core.locations")),
        ("core.time", store_table(star.calendar, "core.time")),
    ]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def warehouse_build(spark: SparkSession, raw: DataFrame, threads: int = BUILD_THREADS) -> DataFrame:
    """Build, check and publish every relation; one status row per relation.

    Relations whose inputs are ready are built concurrently, ``threads`` jobs
    at a time, and all twelve checks run as one job. Staging is not
    persisted: each consumer computes only the staged columns it reads, which
    at scale is cheaper than materialising a 92-column copy of the raw table.
    """
    ensure_namespace(spark, "core")
    ensure_namespace(spark, "analytics")
    return _build(spark, StarSchema.from_raw(spark, raw), threads)


def _build(spark: SparkSession, star: StarSchema, threads: int) -> DataFrame:
    days = calendar_days(star.calendar_start, star.calendar_end)
    failures = {r.check_name: r.failures for r in quality_gate(star).collect()}
    producers = {
        "staging": lambda: _view(star.staged, "staging"),
        "actions": lambda: _view(star.actions, "actions"),
        "factors": lambda: _view(star.factors, "factors"),
        "situations": lambda: _view(star.situations, "situations"),
        "locations": lambda: _view(star.locations, "locations"),
        "fact": lambda: _view(star.fact, "fact"),
        "calendar": lambda: _view(star.calendar, "calendar"),
        "core.actions": lambda: store_table(star.actions, "core.actions"),
        "core.locations": lambda: store_table(star.locations, "core.locations"),
        "core.time": lambda: store_table(star.calendar, "core.time"),
        "core.incidents": lambda: store_table(star.fact, "core.incidents"),
        "battalion_summary": lambda: store_table(battalion_summary(star.fact, star.locations),
                                                 "analytics.battalion_summary"),
        "neighborhood_risk": lambda: store_table(neighborhood_risk(star.fact, star.locations),
                                                 "analytics.neighborhood_risk"),
        "monthly_summary": lambda: store_table(monthly_summary(star.fact, star.calendar, days),
                                               "analytics.monthly_summary"),
        "seasonal_patterns": lambda: store_table(
            seasonal_patterns(star.fact, star.calendar, days).drop("month"), "analytics.seasonal_patterns"),
    }
    status: dict[str, tuple[str, int | None]] = {}
    with ThreadPoolExecutor(max_workers=threads) as pool:
        for level in _levels():
            ready = [r for r in level if all(status[i][0] == "passed" for i in RELATION_INPUTS[r])]
            counts = dict(zip(ready, pool.map(lambda r: producers[r](), ready)))
            for relation in level:
                if relation not in counts:
                    status[relation] = ("skipped", None)
                    continue
                failed = any(failures[c] > 0 for c in RELATION_CHECKS.get(relation, []))
                status[relation] = ("failed" if failed else "passed", counts[relation])
    rows = [(r, *status[r]) for r in RELATION_INPUTS]
    return spark.createDataFrame(rows, BUILD_STATUS_SCHEMA)


def _levels() -> list[list[str]]:
    """Relations grouped so that each one's inputs lie in earlier groups."""
    levels: list[list[str]] = []
    placed: dict[str, int] = {}
    for relation, inputs in RELATION_INPUTS.items():
        level = 1 + max((placed[i] for i in inputs), default=-1)
        placed[relation] = level
        while len(levels) <= level:
            levels.append([])
        levels[level].append(relation)
    return levels


def _view(df: DataFrame, name: str) -> int:
    """Expose ``df`` as a temporary view without storing it; returns its row count."""
    df.createOrReplaceTempView(name)
    return df.count()


def daily_refresh(spark: SparkSession, stored: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """Load the feed with the cursor, then rebuild every model by full refresh and check it.

    When the load fails, its error is logged, the published table and cursor
    stay as they were, and only the calendar, which needs no load, is built.
    """
    try:
        loaded = load_feed(spark, stored, feed, out_dir)
    except Exception:
        logging.getLogger(__name__).exception("The feed was not loaded; only the calendar is built")
        ensure_namespace(spark, "core")
        calendar = calendar_dim(spark)
        built = {"calendar": _view(calendar, "calendar"), "core.time": store_table(calendar, "core.time")}
        rows = [("raw.incidents", "failed", None)] + [
            (r, "passed" if r in built else "skipped", built.get(r)) for r in RELATION_INPUTS]
        return spark.createDataFrame(rows, BUILD_STATUS_SCHEMA)
    raw_rows = loaded.raw.count()
    build = warehouse_build(spark, loaded.raw)
    raw_row = spark.createDataFrame([("raw.incidents", "passed", raw_rows)], BUILD_STATUS_SCHEMA)
    return raw_row.unionByName(build)


def warehouse_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse_build(spark, read_incidents(spark, tables_dir))


def daily_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "daily-refresh")
    return daily_refresh(spark, read_incidents(spark, tables_dir), read_feed(spark, tables_dir), out)


def publish_core_dimensions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_core_dimensions(spark, StarSchema.from_raw(spark, read_incidents(spark, tables_dir)))


def quality_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve checks over the build of the stored raw table, stored for audit."""
    results = quality_gate(StarSchema.from_raw(spark, read_incidents(spark, tables_dir)))
    out = new_run_dir(spark, "quality-gate")
    return write_table(results.withColumn("checked_at", F.current_timestamp()),
                       os.path.join(out, "check_results")).drop("checked_at")


# DuckDB SQL of the row counts publish_core_dimensions stores.
PUBLISH_CORE_DIMENSIONS_SQL = f"""
SELECT 'core.actions' AS table_name, (SELECT count(*) FROM ({ACTION_DIM_SQL})) AS row_count
UNION ALL SELECT 'core.locations', (SELECT count(*) FROM ({LOCATION_DIM_SQL}))
UNION ALL SELECT 'core.time', (SELECT count(*) FROM ({CALENDAR_DIM_SQL}))
"""
