"""Readers for the stored tables a job starts from.

Each table is one Parquet dataset named ``<table>.parquet`` inside a tables
folder given by the caller. Reads apply the declared schema, so columns keep
their published types and a projection reads only the columns it needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from emberflow.schema import FEED_SCHEMA, FETCH_LOG_SCHEMA, RAW_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored raw incident table: one row per id, 66 columns."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(tables_dir, "incidents"))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed rows: (run_id, page_no, row_no, fetched_at, record)."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(tables_dir, "incident_feed"))


def read_fetch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per loader attempt."""
    return spark.read.schema(FETCH_LOG_SCHEMA).parquet(table_path(tables_dir, "fetch_log"))
