"""Location attributes missing from incidents, filled from others at the same address.

Incidents are first counted per distinct combination of address and attributes,
so a busy address collapses before anything is shuffled. What most rows of an
address say is one small row per address, joined back to the incidents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.plans.ingest import write_table
from emberflow.sources.tables import read_incidents
from emberflow.storage import cut_lineage, new_run_dir

GAP_ATTRIBUTES = ["city", "zipcode", "battalion", "station_area", "box", "supervisor_district", "neighborhood_district"]


def with_address_values(raw: DataFrame) -> DataFrame:
    """``raw`` with ``known``: per attribute the value that most rows of the address hold, and how many do.

    Ties go to the smallest value. ``known`` is NULL for a NULL address, and
    lacks attributes that no row of the address has.
    """
    combinations = raw.where("address is not null").groupBy("address", *GAP_ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"))
    values = combinations.select("address", "n", F.inline(F.array(*[
        F.struct(F.lit(x).alias("column_name"), F.col(x).alias("value")) for x in GAP_ATTRIBUTES])))
    support = values.where("value is not null").groupBy("address", "column_name", "value").agg(F.sum("n").alias("support"))
    best = support.groupBy("address", "column_name").agg(F.min(F.struct((-F.col("support")).alias("less"), "value")).alias("first"))
    known = best.groupBy("address").agg(F.map_from_entries(F.collect_list(F.struct(
        "column_name", F.struct(F.col("first.value").alias("value"), (-F.col("first.less")).alias("support"))))).alias("known"))
    # Stored, so that the join shuffles both sides itself and adaptive execution can split a busy address.
    return raw.join(cut_lineage(known), "address", "left").select(*raw.columns, "known")


def fill_gaps(matched: DataFrame) -> DataFrame:
    """The incidents of with_address_values() with missing attributes filled and all else unchanged."""
    return matched.withColumns({x: F.coalesce(x, F.col("known")[x]["value"]) for x in GAP_ATTRIBUTES}).drop("known")


def location_gaps(matched: DataFrame) -> DataFrame:
    """(id, column_name, value, support): one row per missing attribute, filled or not."""
    gap = lambda x: F.when(F.col(x).isNull(), F.struct(
        F.lit(x).alias("column_name"), F.col("known")[x]["value"].alias("value"),
        F.coalesce(F.col("known")[x]["support"], F.lit(0)).cast("long").alias("support")))
    return matched.select("id", F.inline(F.array_compact(F.array(*map(gap, GAP_ATTRIBUTES)))))


def location_gap_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the incidents with their gaps filled; return what each gap was filled with."""
    matched = with_address_values(read_incidents(spark, tables_dir))
    write_table(fill_gaps(matched), os.path.join(new_run_dir(spark, "location-gaps"), "incidents"))
    return location_gaps(matched)
