"""Generic data checks. Each returns the violations; an empty result passes.

Checks aggregate before they join: key counts are combined map-side, so a
key held by a third of all rows costs one partial count per task, not a hot
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values held by more than one row: (value, occurrences)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def null_key_rows(df: DataFrame, key: str) -> DataFrame:
    """One row: the number of rows whose key is NULL."""
    return df.agg(F.count_if(F.col(key).isNull()).alias("null_rows"))


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """(problem, key_value, occurrences): duplicated keys, then one 'null' row if any key is NULL."""
    dupes = duplicate_keys(df, key).select(
        F.lit("duplicate").alias("problem"),
        F.date_format("value", "yyyy-MM-dd").alias("key_value")
        if dict(df.dtypes)[key] == "date"
        else F.col("value").cast("string").alias("key_value"),
        "occurrences",
    )
    nulls = (
        null_key_rows(df, key)
        .where(F.col("null_rows") > 0)
        .select(F.lit("null").alias("problem"), F.lit(None).cast("string").alias("key_value"),
                F.col("null_rows").alias("occurrences"))
    )
    return dupes.unionByName(nulls)


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str, small_parent: bool = False) -> DataFrame:
    """Distinct non-NULL child keys with no parent, with the number of child rows holding each.

    Child keys are counted first (combined map-side), so the anti join sees
    one row per key. ``small_parent`` broadcasts a parent whose size is known
    to be small (such as a calendar fixed by its bounds).
    """
    keys = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_key")).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(pk).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    if small_parent:
        parents = F.broadcast(parents)
    return keys.join(parents, "_key", "left_anti")


def orphan_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str, small_parent: bool = False) -> DataFrame:
    """Child rows whose non-NULL key has no parent."""
    missing = orphan_keys(child, fk, parent, pk, small_parent).select(F.col("_key").alias(fk))
    return child.join(missing, fk, "left_semi")
