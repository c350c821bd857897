"""Results of the declared checks after every successive build, from the changes between builds.

A build follows each successful loader run. Checking every build's tables anew
would cost as many full passes as there are builds. Instead, each version of an
incident counts from the build that first sees it to the one that sees the next,
and these changes are summed per key: rows for each id, distinct labels for each
code, distinct attributes for each location key. A key fails from the build on
at which it has more than one, until it no longer has.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberflow.functions.codes import integer_code, is_integer_code
from emberflow.functions.keys import surrogate_key
from emberflow.operators.quality import primary_key_violations
from emberflow.operators.upsert import upsert_history
from emberflow.plans.checks import CHECK_NAMES
from emberflow.plans.dimensions import ACTION_SLOTS, CALENDAR_END, CALENDAR_START, FACTOR_SLOTS, SITUATION_SLOTS, calendar_dim
from emberflow.plans.ingest import validated_feed
from emberflow.plans.staging import stage
from emberflow.schema import LOCATION_ATTRIBUTES, RAW_COLUMN_NAMES
from emberflow.sources.feed import valid_records
from emberflow.sources.tables import read_feed, read_fetch_log, read_incidents
from emberflow.storage import new_run_dir

CODE_SLOTS = {"actions": ACTION_SLOTS, "factors": FACTOR_SLOTS, "situations": SITUATION_SLOTS}
_USED = {"id", "incident_date", "point", "data_loaded_at", *LOCATION_ATTRIBUTES, *ACTION_SLOTS, *FACTOR_SLOTS, *SITUATION_SLOTS}
CHECKED_COLUMNS = [c for c in RAW_COLUMN_NAMES if c in _USED]


def first_build_with(runs: DataFrame, builds: DataFrame) -> DataFrame:
    """(run_id, build) for each run: the first build whose state holds it; runs after the last build are left out."""
    # A few rows per day of operation, so one task orders them all.
    following = Window.orderBy("run_id").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    both = builds.select("run_id", F.col("run_id").alias("build")).unionByName(runs.select("run_id", F.lit(None).cast("long").alias("build")))
    return both.select("run_id", F.min("build").over(following).alias("build")).distinct().where("build IS NOT NULL")


def row_changes(stored: DataFrame, validated: DataFrame, builds: DataFrame) -> DataFrame:
    """The checked columns of each incident version with ``build`` and ``change``: 1 where a build first has it, -1 where it no longer has."""
    history = upsert_history(stored, valid_records(validated), CHECKED_COLUMNS)
    versions = history.withColumn("next_run", F.lead("run_id").over(Window.partitionBy("id").orderBy("version")))
    moves = F.array(F.struct(F.col("run_id").alias("at"), F.lit(1).alias("change")), F.struct(F.col("next_run").alias("at"), F.lit(-1).alias("change")))
    changed = versions.select(*CHECKED_COLUMNS, F.inline(moves)).where("at IS NOT NULL")
    build_of = first_build_with(validated.select("run_id").distinct(), builds).withColumnRenamed("run_id", "at")
    first = builds.agg(F.min("run_id").alias("build")).where("build IS NOT NULL")
    start = stored.select(*CHECKED_COLUMNS, F.lit(1).alias("change")).join(F.broadcast(first))
    return start.unionByName(changed.join(build_of, "at").drop("at"))


def _switches(total: Column, step: Column, limit: int) -> Column:
    """1, -1 or 0: whether a running total passes ``limit`` upward, downward or not at this step."""
    return (total > limit).cast("int") - (total - step > limit).cast("int")


def _running(keys: list[str], step: str) -> Column:
    return F.sum(step).over(Window.partitionBy(*keys).orderBy("build").rowsBetween(Window.unboundedPreceding, Window.currentRow))


def failure_changes(changes: DataFrame) -> DataFrame:
    """(check_name, build, change): how each check's failures change from build to build."""
    staged = stage(changes, ["build", "change"])
    none = F.lit(None).cast("string")
    member = lambda relation, key, value: F.struct(F.lit(relation).alias("relation"), key.alias("key"), value.alias("member"))
    codes = [member(r, F.col(f"{s}_id"), F.col(s)) for r, slots in CODE_SLOTS.items() for s in slots]
    code_members = staged.select("build", "change", F.inline(F.array(*codes))).where(is_integer_code("key")).withColumn(
        "key", integer_code("key").cast("string"))
    others = [member("staging", F.col("id"), none), member("locations", surrogate_key(*LOCATION_ATTRIBUTES), F.to_json(F.struct(*LOCATION_ATTRIBUTES)))]
    members = code_members.unionByName(staged.select("build", "change", F.inline(F.array(*others))))

    by_member, by_key = ["relation", "key", "member"], ["relation", "key"]
    present = members.groupBy(*by_member, "build").agg(F.sum("change").alias("step")).withColumn("total", _running(by_member, "step"))
    # Ids count with every row, codes and locations with every distinct member.
    held = present.withColumn("held", F.when(F.col("relation") == "staging", F.col("step")).otherwise(_switches(F.col("total"), F.col("step"), 0)))
    keys = held.groupBy(*by_key, "build").agg(F.sum("held").alias("step")).withColumn("total", _running(by_key, "step"))
    no_key = F.col("key").isNull()
    name = F.when(F.col("relation") == "locations", "locations.id.primary_key").otherwise(
        F.concat("relation", F.when(no_key, ".id.not_null").otherwise(".id.unique")))
    of_keys = keys.select(name.alias("check_name"), "build", F.when(no_key, F.col("step")).otherwise(_switches(F.col("total"), F.col("step"), 1)).alias("change"))
    off_calendar = staged.where(~F.col("incident_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))).select(
        F.lit("incidents.incident_date.foreign_key").alias("check_name"), "build", "change")
    return of_keys.unionByName(off_calendar).groupBy("check_name", "build").agg(F.sum("change").alias("change"))


def check_history(stored: DataFrame, validated: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """(run_id, run_date, check_name, failures, passed, change): twelve rows for each successful run.

    The fact's location keys are computed from the attributes that make up the
    location dimension, so none can lack a parent; the calendar is the same in
    every build.
    """
    builds = fetch_log.where("status = 'success'").select("run_id", "run_date")
    steps = failure_changes(row_changes(stored, validated, builds))
    calendar = primary_key_violations(calendar_dim(stored.sparkSession), "date_day").count()
    every = builds.select("run_id", "run_date", F.explode(F.array(*[F.lit(x) for x in CHECK_NAMES])).alias("check_name"))
    order = Window.partitionBy("check_name").orderBy("run_id")
    own = F.when(F.col("check_name") == "time.date_day.primary_key", calendar)
    return (
        every.join(steps.select(F.col("build").alias("run_id"), "check_name", F.col("change").alias("step")), ["run_id", "check_name"], "left")
        .withColumn("failures", F.coalesce(own, F.sum(F.coalesce("step", F.lit(0))).over(order.rowsBetween(Window.unboundedPreceding, 0))).cast("long"))
        .select("run_id", "run_date", "check_name", "failures", (F.col("failures") == 0).alias("passed"),
                (F.col("failures") - F.lag("failures").over(order)).alias("change"))
    )


def check_results_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each build's check results in a folder of its own beside the others, and read them all."""
    results = check_history(read_incidents(spark, tables_dir), validated_feed(read_feed(spark, tables_dir)), read_fetch_log(spark, tables_dir))
    path = os.path.join(new_run_dir(spark, "check-history"), "check_results")
    results.repartition("run_id").write.partitionBy("run_id").parquet(path)
    return spark.read.schema(results.schema).parquet(path).select(*results.columns)
