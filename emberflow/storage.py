"""Where jobs keep what they write.

Every job output (published tables, quarantine, history, stream checkpoints)
lives under the cluster's shared folder named by ``spark.checkpoint.dir``, so
that any executor can read it and lost executors do not lose it. Each run
writes below a fresh folder of its own and never touches paths it was given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for outputs and lineage cuts.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``). Where none
    is configured, it is a folder in the session's warehouse, which all
    executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return os.path.join(shared_root(spark), "emberflow", f"{job}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_namespace(spark: SparkSession, name: str) -> None:
    """Create namespace ``name`` under the shared folder when it does not exist."""
    location = os.path.join(shared_root(spark), "emberflow", "warehouse", f"{name}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def publish(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as table ``name`` (``namespace.table``) and read it back.

    The rows are written to a new folder, to which the table then points, so
    readers have the old copy until the new one is whole. A table whose columns
    change is kept under another name.
    """
    spark = df.sparkSession
    ensure_namespace(spark, name.split(".")[0])
    folder = new_run_dir(spark, f"tables/{name}")
    df.write.parquet(folder)
    stored = spark.read.parquet(folder)
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == stored.schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_{uuid.uuid4().hex[:12]}")
    spark.catalog.createTable(name, path=folder, source="parquet")
    return spark.table(name)


def store_table(df: DataFrame, name: str) -> int:
    """Publish ``df`` as table ``name``; returns the rows written."""
    return publish(df, name).count()
