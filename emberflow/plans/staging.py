"""Staging: split coded columns and extract coordinates from the raw table.

Staging filters nothing. Each coded column ``c`` becomes ``c_id`` (the code)
followed by ``c`` (the label); ``point`` becomes ``latitude, longitude``. All
other columns pass through unchanged, so the staged table has 92 columns.
Everything is a projection: no shuffle, and columns a consumer does not use
are pruned before the split is computed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.functions.codes import code_part, label_part
from emberflow.functions.geo import latitude, longitude, point_coordinates
from emberflow.schema import CODE_DELIMITERS, CODED_COLUMNS, RAW_COLUMN_NAMES
from emberflow.sources.tables import read_incidents
from emberflow.storage import new_run_dir


def stage(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The staged incidents: 92 columns in raw order, less those of raw columns that are not there, then ``extra`` columns as they are."""
    coords = F.col("_coords")
    exprs = []
    for name in [c for c in RAW_COLUMN_NAMES if c in raw.columns]:
        if name in CODE_DELIMITERS:
            delim = CODE_DELIMITERS[name]
            exprs += [code_part(name, delim).alias(f"{name}_id"), label_part(name, delim).alias(name)]
        elif name == "point":
            exprs += [latitude(coords).alias("latitude"), longitude(coords).alias("longitude")]
        else:
            exprs.append(F.col(name))
    return raw.withColumn("_coords", point_coordinates("point")).select(*exprs, *(extra or []))


def coded_pairs(staged: DataFrame) -> DataFrame:
    """Long form of the staged codes: one row per id and coded column."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}_id").alias("code"),
                F.col(c).alias("label"),
            )
            for c in CODED_COLUMNS
        ]
    )
    return staged.select("id", "latitude", "longitude", F.inline(pairs))


def stage_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the 92-column staged table, then return its codes in long form:
    (id, column_name, code, label, latitude, longitude), 25 rows per id."""
    path = os.path.join(new_run_dir(spark, "staging"), "staged_incidents")
    stage(read_incidents(spark, tables_dir)).write.parquet(path)
    staged = spark.read.parquet(path)
    return coded_pairs(staged).select("id", "column_name", "code", "label", "latitude", "longitude")


def _staged_select_sql() -> str:
    cols = []
    for name in RAW_COLUMN_NAMES:
        if name in CODE_DELIMITERS:
            d = CODE_DELIMITERS[name]
            cols.append(f"split_part({name}, '{d}', 1) AS {name}_id")
            cols.append(f"split_part({name}, '{d}', 2) AS {name}")
        elif name == "point":
            cols.append("CAST(json_extract_string(point, '$.coordinates[1]') AS DECIMAL(10,8)) AS latitude")
            cols.append("CAST(json_extract_string(point, '$.coordinates[0]') AS DECIMAL(11,8)) AS longitude")
        else:
            cols.append(name)
    return "SELECT " + ", ".join(cols) + " FROM incidents"


# DuckDB SQL of the staged table over a view named incidents.
STAGED_INCIDENTS_SQL = _staged_select_sql()

# DuckDB SQL of the long form returned by stage_incidents_job.
STAGED_CODE_PAIRS_SQL = (
    f"WITH staged AS ({STAGED_INCIDENTS_SQL}) "
    + " UNION ALL ".join(
        f"SELECT id, '{c}' AS column_name, {c}_id AS code, {c} AS label, latitude, longitude FROM staged"
        for c in CODED_COLUMNS
    )
)
