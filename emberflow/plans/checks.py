"""The build's declared data checks, and reports that explain their failures.

Twelve checks guard the star schema: id unique and not null in staging and
the three code dimensions, primary keys of the location and calendar
dimensions, and the fact's two foreign keys.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.functions.codes import is_integer_code
from emberflow.operators.quality import (
    duplicate_keys,
    null_key_rows,
    orphan_keys,
    orphan_rows,
    primary_key_violations,
)
from emberflow.plans.dimensions import (
    ACTION_DIM_SQL,
    CALENDAR_DIM_SQL,
    CALENDAR_END,
    CALENDAR_START,
    FACTOR_DIM_SQL,
    INCIDENT_FACT_SQL,
    LOCATION_DIM_SQL,
    SITUATION_DIM_SQL,
    action_dim,
    calendar_dim,
    factor_dim,
    incident_fact,
    location_dim,
    situation_dim,
)
from emberflow.plans.staging import STAGED_CODE_PAIRS_SQL, STAGED_INCIDENTS_SQL, coded_pairs, stage
from emberflow.sources.tables import read_incidents


@dataclass
class StarSchema:
    """The relations of one build, all derived from one raw table."""

    staged: DataFrame
    actions: DataFrame
    factors: DataFrame
    situations: DataFrame
    locations: DataFrame
    calendar: DataFrame
    fact: DataFrame
    calendar_start: dt.date = CALENDAR_START
    calendar_end: dt.date = CALENDAR_END

    @classmethod
    def from_raw(cls, spark: SparkSession, raw: DataFrame, start: dt.date = CALENDAR_START,
                 end: dt.date = CALENDAR_END) -> "StarSchema":
        return cls.from_staged(spark, stage(raw), start, end)

    @classmethod
    def from_staged(cls, spark: SparkSession, staged: DataFrame, start: dt.date = CALENDAR_START,
                    end: dt.date = CALENDAR_END) -> "StarSchema":
        return cls(
            staged=staged,
            actions=action_dim(staged),
            factors=factor_dim(staged),
            situations=situation_dim(staged),
            locations=location_dim(staged),
            calendar=calendar_dim(spark, start, end),
            fact=incident_fact(staged),
            calendar_start=start,
            calendar_end=end,
        )

    def id_relations(self) -> dict[str, DataFrame]:
        """Relations whose ``id`` must be unique and not null."""
        return {"staging": self.staged, "actions": self.actions, "factors": self.factors,
                "situations": self.situations}


def _star(spark: SparkSession, tables_dir: str) -> StarSchema:
    return StarSchema.from_raw(spark, read_incidents(spark, tables_dir))


def check_unique(star: StarSchema) -> DataFrame:
    """(relation, value, occurrences) for every repeated non-NULL id."""
    parts = [
        duplicate_keys(df, "id").select(F.lit(name).alias("relation"), F.col("value").cast("string").alias("value"),
                                        "occurrences")
        for name, df in star.id_relations().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(star: StarSchema) -> DataFrame:
    """One row per relation: rows with a NULL id, and whether there are none."""
    parts = [
        null_key_rows(df, "id").select(F.lit(name).alias("relation"), "null_rows")
        for name, df in star.id_relations().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("null_rows") == 0)


def check_primary_keys(star: StarSchema) -> DataFrame:
    locations = primary_key_violations(star.locations, "id").select(F.lit("locations").alias("relation"), "*")
    time = primary_key_violations(star.calendar, "date_day").select(F.lit("time").alias("relation"), "*")
    return locations.unionByName(time)


def check_foreign_keys(star: StarSchema) -> DataFrame:
    """(id, column, value) for each fact row whose key has no parent."""
    by_location = orphan_rows(star.fact, "location_id", star.locations, "id").select(
        "id", F.lit("location_id").alias("column"), F.col("location_id").alias("value")
    )
    by_date = orphan_rows(star.fact, "incident_date", star.calendar, "date_day", small_parent=True).select(
        "id", F.lit("incident_date").alias("column"), F.date_format("incident_date", "yyyy-MM-dd").alias("value")
    )
    return by_location.unionByName(by_date)


CHECK_NAMES = [
    "staging.id.unique",
    "staging.id.not_null",
    "actions.id.unique",
    "actions.id.not_null",
    "factors.id.unique",
    "factors.id.not_null",
    "situations.id.unique",
    "situations.id.not_null",
    "locations.id.primary_key",
    "time.date_day.primary_key",
    "incidents.location_id.foreign_key",
    "incidents.incident_date.foreign_key",
]


def check_failures(star: StarSchema) -> dict[str, DataFrame]:
    """Each declared check as a one-row DataFrame of its failure count."""
    out: dict[str, DataFrame] = {}
    for name, df in star.id_relations().items():
        out[f"{name}.id.unique"] = duplicate_keys(df, "id").agg(F.count(F.lit(1)).alias("failures"))
        out[f"{name}.id.not_null"] = null_key_rows(df, "id").select(F.col("null_rows").alias("failures"))
    for name, df, key in (("locations", star.locations, "id"), ("time", star.calendar, "date_day")):
        v = primary_key_violations(df, key)
        out[f"{name}.{key}.primary_key"] = v.agg(
            F.coalesce(F.sum(F.when(F.col("problem") == "duplicate", 1).otherwise(F.col("occurrences"))), F.lit(0))
            .cast("long").alias("failures")
        )
    out["incidents.location_id.foreign_key"] = orphan_keys(star.fact, "location_id", star.locations, "id").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("failures"))
    out["incidents.incident_date.foreign_key"] = orphan_keys(
        star.fact, "incident_date", star.calendar, "date_day", small_parent=True
    ).agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("failures"))
    return out


def quality_gate(star: StarSchema) -> DataFrame:
    """The twelve checks: (check_name, failures, passed). Every check runs, whatever the others find."""
    failures = check_failures(star)
    parts = [failures[name].select(F.lit(name).alias("check_name"), F.col("failures").cast("long")) for name in CHECK_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def location_key_collisions(star: StarSchema) -> DataFrame:
    """Location keys held by several attribute tuples, with the fact rows they would multiply."""
    shared = star.locations.groupBy("id").agg(F.count(F.lit(1)).alias("tuples")).where(F.col("tuples") > 1)
    fact_rows = star.fact.groupBy(F.col("location_id").alias("id")).agg(F.count(F.lit(1)).alias("fact_rows"))
    return (
        shared.join(fact_rows, "id", "left")
        .select("id", "tuples", F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"))
    )


def code_label_conflicts(star: StarSchema) -> DataFrame:
    """Codes carrying two or more distinct labels in any coded column.

    Distinct (column, code, label) triples are counted first; only the codes
    found to conflict then gather their labels.
    """
    triples = (
        coded_pairs(star.staged)
        .where(F.col("code").isNotNull() & F.col("label").isNotNull())
        .groupBy("column_name", "code", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        triples.groupBy("column_name", "code")
        .agg(
            F.count(F.lit(1)).alias("label_count"),
            F.sum("rows").alias("rows"),
            F.sort_array(F.collect_list("label")).alias("labels"),
        )
        .where(F.col("label_count") > 1)
        .select("column_name", "code", "labels", "label_count", F.col("rows").cast("long"))
    )


def code_frequencies(star: StarSchema) -> DataFrame:
    """Rows per code in each coded column, and whether the code is an integer code."""
    return (
        coded_pairs(star.staged)
        .where(F.col("code").isNotNull())
        .groupBy("column_name", "code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("is_integer", is_integer_code("code"))
    )


def off_calendar_incidents(star: StarSchema) -> DataFrame:
    """Fact rows the calendar-based marts drop: NULL dates and dates outside the calendar."""
    d = F.col("incident_date")
    reason = (
        F.when(d.isNull(), "null_date")
        .when(d < F.lit(star.calendar_start), "before_calendar")
        .when(d > F.lit(star.calendar_end), "after_calendar")
    )
    return star.fact.select("id", "incident_date", reason.alias("reason")).where(F.col("reason").isNotNull())


def check_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_unique(_star(spark, tables_dir))


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_not_null(_star(spark, tables_dir))


def check_primary_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_primary_keys(_star(spark, tables_dir))


def check_foreign_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_foreign_keys(_star(spark, tables_dir))


def location_key_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_key_collisions(_star(spark, tables_dir))


def code_label_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_label_conflicts(_star(spark, tables_dir))


def code_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_frequencies(_star(spark, tables_dir))


def off_calendar_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return off_calendar_incidents(_star(spark, tables_dir))


_PAIRS = f"pairs AS ({STAGED_CODE_PAIRS_SQL})"

# DuckDB SQL of the code-label conflict report over a view named incidents.
CODE_LABEL_CONFLICTS_SQL = f"""
WITH {_PAIRS}, t AS (SELECT column_name, code, label, count(*) AS n FROM pairs
                     WHERE code IS NOT NULL AND label IS NOT NULL GROUP BY ALL)
SELECT column_name, code, list_sort(list(label)) AS labels, count(*) AS label_count, sum(n) AS rows
FROM t GROUP BY column_name, code HAVING count(*) > 1
"""

# DuckDB SQL of the code frequency profile.
CODE_FREQUENCIES_SQL = f"""
WITH {_PAIRS}
SELECT column_name, code, count(*) AS rows, regexp_full_match(code, '-?[0-9]+') AS is_integer
FROM pairs WHERE code IS NOT NULL GROUP BY column_name, code
"""

# DuckDB SQL of the off-calendar incident list.
OFF_CALENDAR_INCIDENTS_SQL = f"""
SELECT id, incident_date, CASE WHEN incident_date IS NULL THEN 'null_date'
       WHEN incident_date < DATE '{CALENDAR_START}' THEN 'before_calendar' ELSE 'after_calendar' END AS reason
FROM incidents
WHERE incident_date IS NULL OR incident_date < DATE '{CALENDAR_START}' OR incident_date > DATE '{CALENDAR_END}'
"""

# DuckDB SQL of the location key collision report.
LOCATION_KEY_COLLISIONS_SQL = f"""
WITH loc AS ({LOCATION_DIM_SQL}), fact AS ({INCIDENT_FACT_SQL}),
shared AS (SELECT id, count(*) AS tuples FROM loc GROUP BY id HAVING count(*) > 1)
SELECT s.id, s.tuples, (SELECT count(*) FROM fact f WHERE f.location_id = s.id) AS fact_rows FROM shared s
"""

# DuckDB SQL of the foreign-key check.
CHECK_FOREIGN_KEYS_SQL = f"""
WITH loc AS ({LOCATION_DIM_SQL}), fact AS ({INCIDENT_FACT_SQL})
SELECT id, 'location_id' AS "column", location_id AS value FROM fact
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM loc)
UNION ALL
SELECT id, 'incident_date', strftime(incident_date, '%Y-%m-%d') FROM fact
WHERE incident_date < DATE '{CALENDAR_START}' OR incident_date > DATE '{CALENDAR_END}'
"""

_STAGED = f"staged AS ({STAGED_INCIDENTS_SQL})"
_DIMS = (
    f"{_STAGED}, actions AS ({ACTION_DIM_SQL}), factors AS ({FACTOR_DIM_SQL}), situations AS ({SITUATION_DIM_SQL})"
)

# DuckDB SQL of the uniqueness check.
CHECK_UNIQUE_SQL = f"""
WITH {_DIMS}
SELECT 'staging' AS relation, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM staged
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'actions', CAST(id AS VARCHAR), count(*) FROM actions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'factors', CAST(id AS VARCHAR), count(*) FROM factors WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'situations', CAST(id AS VARCHAR), count(*) FROM situations WHERE id IS NOT NULL GROUP BY id
HAVING count(*) > 1
"""

# DuckDB SQL of the not-null check.
CHECK_NOT_NULL_SQL = f"""
WITH {_DIMS}, n AS (
  SELECT 'staging' AS relation, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM staged
  UNION ALL SELECT 'actions', count(*) FILTER (WHERE id IS NULL) FROM actions
  UNION ALL SELECT 'factors', count(*) FILTER (WHERE id IS NULL) FROM factors
  UNION ALL SELECT 'situations', count(*) FILTER (WHERE id IS NULL) FROM situations)
SELECT relation, null_rows, null_rows = 0 AS passed FROM n
"""

# DuckDB SQL of the primary-key check.
CHECK_PRIMARY_KEYS_SQL = f"""
WITH loc AS ({LOCATION_DIM_SQL}), cal AS ({CALENDAR_DIM_SQL})
SELECT 'locations' AS relation, 'duplicate' AS problem, id AS key_value, count(*) AS occurrences FROM loc
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'locations', 'null', NULL, count(*) FROM loc WHERE id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'time', 'duplicate', strftime(date_day, '%Y-%m-%d'), count(*) FROM cal
WHERE date_day IS NOT NULL GROUP BY date_day HAVING count(*) > 1
UNION ALL SELECT 'time', 'null', NULL, count(*) FROM cal WHERE date_day IS NULL HAVING count(*) > 0
"""

# DuckDB SQL of the twelve declared checks.
QUALITY_GATE_SQL = f"""
WITH {_DIMS}, loc AS ({LOCATION_DIM_SQL}), cal AS ({CALENDAR_DIM_SQL}), fact AS ({INCIDENT_FACT_SQL}),
f AS (
  SELECT 'staging.id.unique' AS check_name,
         (SELECT count(*) FROM (SELECT id FROM staged WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'staging.id.not_null', (SELECT count(*) FROM staged WHERE id IS NULL)
  UNION ALL SELECT 'actions.id.unique',
         (SELECT count(*) FROM (SELECT id FROM actions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'actions.id.not_null', (SELECT count(*) FROM actions WHERE id IS NULL)
  UNION ALL SELECT 'factors.id.unique',
         (SELECT count(*) FROM (SELECT id FROM factors WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'factors.id.not_null', (SELECT count(*) FROM factors WHERE id IS NULL)
  UNION ALL SELECT 'situations.id.unique',
         (SELECT count(*) FROM (SELECT id FROM situations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'situations.id.not_null', (SELECT count(*) FROM situations WHERE id IS NULL)
  UNION ALL SELECT 'locations.id.primary_key',
         (SELECT count(*) FROM (SELECT id FROM loc WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
         + (SELECT count(*) FROM loc WHERE id IS NULL)
  UNION ALL SELECT 'time.date_day.primary_key',
         (SELECT count(*) FROM (SELECT date_day FROM cal GROUP BY date_day HAVING count(*) > 1))
  UNION ALL SELECT 'incidents.location_id.foreign_key',
         (SELECT count(*) FROM fact WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM loc))
  UNION ALL SELECT 'incidents.incident_date.foreign_key',
         (SELECT count(*) FROM fact WHERE incident_date IS NOT NULL AND incident_date NOT IN (SELECT date_day FROM cal)))
SELECT check_name, failures, failures = 0 AS passed FROM f
"""
