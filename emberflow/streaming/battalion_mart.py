"""The battalion mart, kept current by the changes of each micro-batch.

Between the raw table and the mart lies a stored table of sums, one row for each
place and number of alarms. A changed incident takes its old version out of its
row there and puts the new one into its own, so corrections can lower a sum, and
a maximum falls when its last incident leaves. The mart adds those rows up; the
raw table is read only for the incidents that changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.functions.numeric import strict_sum, total_loss
from emberflow.plans.dimensions import incident_fact
from emberflow.plans.marts import PERSONNEL, UNITS, battalion_columns, combine_measures
from emberflow.plans.staging import stage
from emberflow.schema import LOCATION_ATTRIBUTES

# A row of sums: its key, its place, the place's key in the fact and battalion, and the number of alarms.
NAMES = ["key", "place", "location_id", "battalion", "number_of_alarms"]
COUNTS = ["n", "fatal", "injury"]
# Sums with the number of incidents that have a value, without which a sum is NULL.
SUMS = {"deaths": "bigint", "injuries": "bigint", "loss": "decimal(38,4)", "units_sum": "bigint", "personnel_sum": "bigint"}


def _added(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*NAMES).agg(
        *[F.sum(c).alias(c) for c in [*COUNTS, *[f"{c}_n" for c in SUMS]]], *[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()])


def place_sums(raw: DataFrame, sign: int = 1) -> DataFrame:
    """Sums of raw incidents per place and number of alarms; with ``sign`` -1 what taking them out changes."""
    fact = incident_fact(stage(raw), LOCATION_ATTRIBUTES)
    place = F.md5(F.to_json(F.struct(*LOCATION_ATTRIBUTES)))
    key = F.concat_ws("/", place, F.col("number_of_alarms").cast("string"))
    positive = lambda a, b: F.coalesce((F.col(a) > 0) | (F.col(b) > 0), F.lit(False)).cast("int") * sign
    values: dict[str, Column] = {
        "deaths": strict_sum("fire_fatalities", "civilian_fatalities"), "injuries": strict_sum("fire_injuries", "civilian_injuries"),
        "loss": total_loss(), "units_sum": strict_sum(*UNITS), "personnel_sum": strict_sum(*PERSONNEL)}
    return _added(fact.select(
        key.alias("key"), place.alias("place"), "location_id", "battalion", "number_of_alarms", F.lit(sign).alias("n"),
        positive("fire_fatalities", "civilian_fatalities").alias("fatal"), positive("fire_injuries", "civilian_injuries").alias("injury"),
        *[F.coalesce((v if sign > 0 else -v).cast(SUMS[c]), F.lit(0).cast(SUMS[c])).alias(c) for c, v in values.items()],
        *[F.when(v.isNull(), 0).otherwise(sign).alias(f"{c}_n") for c, v in values.items()]))


def changed_sums(sums: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of ``sums`` that change when the raw incidents ``before`` give way to ``after``, as they are then."""
    changes = reduce(DataFrame.unionByName, [place_sums(before, -1), place_sums(after)])
    held = sums.join(changes.select("key").distinct(), "key", "left_semi")
    return _added(held.unionByName(changes))


def battalion_mart(sums: DataFrame) -> DataFrame:
    """The battalion summary from sums per place; incidents count for every place that has their location key."""
    live = sums.where("n > 0")
    alarms = F.col("number_of_alarms")
    per_key = live.groupBy("location_id").agg(
        *[F.sum(c).alias(c) for c in COUNTS], *[F.when(F.sum(f"{c}_n") > 0, F.sum(c)).alias(c) for c in SUMS],
        F.sum("units_sum_n").alias("units_n"), F.sum("personnel_sum_n").alias("personnel_n"),
        F.max(alarms).alias("alarms_max"), F.sum(alarms * F.col("n")).alias("alarms_sum"), F.sum(F.when(alarms.isNotNull(), F.col("n")).otherwise(0)).alias("alarms_n"))
    members = live.where("battalion IS NOT NULL").select("place", "location_id", "battalion").distinct()
    return battalion_columns(combine_measures(per_key.join(members, "location_id"), ["battalion"]))
