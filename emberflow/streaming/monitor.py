"""Hourly monitoring of feed arrivals as a stream.

Per hour of arrival (``fetched_at`` truncated to the hour): rows landed
(repeats included), valid and quarantined positions, and distinct incidents
touched. Late or out-of-order rows are never dropped: each micro-batch logs
what it saw under its own epoch and then recomputes only the hours it
touched from that log, so a window's figures always equal the batch
computation, and replaying an epoch after a failure overwrites its own
folders instead of counting twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.schema import FEED_SCHEMA
from emberflow.sources.feed import FEED_REASONS_SQL, POSITION, validate_feed

def _hour():
    """Start of the arrival hour of a landed row."""
    return F.date_trunc("hour", F.col("fetched_at")).cast("timestamp_ntz")


def hourly_figures(landed_rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Figures per hour from landed-row counts and validated positions (both per hour)."""
    landed = landed_rows.groupBy("window_start").agg(F.sum("landed").cast("long").alias("landed"))
    distinct_positions = positions.dropDuplicates(POSITION)
    checked = distinct_positions.groupBy("window_start").agg(
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(~F.col("valid")).alias("quarantined"),
        F.count_distinct(F.when(F.col("valid"), F.col("id"))).alias("distinct_ids"),
    )
    return landed.join(checked, "window_start", "left").select(
        "window_start", "landed",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("valid", "quarantined", "distinct_ids")],
    )


def hourly_arrivals(feed: DataFrame) -> DataFrame:
    """The batch computation over a whole landed feed."""
    landed = feed.groupBy(_hour().alias("window_start")).agg(F.count(F.lit(1)).alias("landed"))
    checked = validate_feed(feed).select(
        _hour().alias("window_start"), *POSITION, F.col("reason").isNull().alias("valid"), "id")
    return hourly_figures(landed, checked)


class ArrivalState:
    def __init__(self, root: str):
        self.checkpoint = os.path.join(root, "checkpoint")
        self.landed = os.path.join(root, "landed")
        self.positions = os.path.join(root, "positions")
        self.hourly = os.path.join(root, "hourly")


def _apply(spark: SparkSession, state: ArrivalState, batch: DataFrame, epoch: int) -> None:
    """Log what micro-batch ``epoch`` saw, by hour, then recompute the hours it touched.

    Logs are partitioned by epoch and hour, so the recomputation reads only
    the touched hours' partitions, however long the stream has run.
    """
    part = f"epoch={epoch}"
    hour_key = F.date_format(_hour(), "yyyyMMddHH").alias("hour_key")
    batch.groupBy(_hour().alias("window_start"), hour_key).agg(F.count(F.lit(1)).alias("landed")) \
        .write.mode("overwrite").partitionBy("hour_key").parquet(os.path.join(state.landed, part))
    validate_feed(batch).select(_hour().alias("window_start"), hour_key, *POSITION,
                                F.col("reason").isNull().alias("valid"), "id") \
        .write.mode("overwrite").partitionBy("hour_key").parquet(os.path.join(state.positions, part))
    this_batch = spark.read.parquet(os.path.join(state.landed, part))
    touched = [r.hour_key for r in this_batch.select("hour_key").distinct().collect()]
    if not touched:
        return
    needed = (F.col("epoch") <= epoch) & F.col("hour_key").isin(touched)
    landed = spark.read.parquet(state.landed).where(needed)
    positions = spark.read.parquet(state.positions).where(needed)
    hourly_figures(landed, positions).write.mode("overwrite").parquet(os.path.join(state.hourly, part))


def run_arrival_monitor(spark: SparkSession, feed_path: str, state_root: str,
                        max_files_per_trigger: int | None = None) -> ArrivalState:
    """Consume what has landed at ``feed_path`` (a path or glob) and stop; resumes from the
    checkpoint under ``state_root``."""
    state = ArrivalState(state_root)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(feed_path).writeStream
        .foreachBatch(lambda df, epoch: _apply(spark, state, df, epoch))
        .option("checkpointLocation", state.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state


def current_hourly(spark: SparkSession, state: ArrivalState) -> DataFrame:
    """Per hour, the figures from the latest micro-batch that touched it."""
    rows = spark.read.parquet(state.hourly)
    latest = rows.groupBy("window_start").agg(F.max_by(F.struct(*[c for c in rows.columns if c not in ("window_start", "epoch")]), "epoch").alias("r"))
    return latest.select("window_start", "r.*")


def _hourly_arrivals_sql() -> str:
    return f"""
WITH r AS ({FEED_REASONS_SQL}),
l AS (SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS landed FROM incident_feed GROUP BY 1),
p AS (SELECT date_trunc('hour', fetched_at) AS window_start, count(*) FILTER (WHERE reason IS NULL) AS valid,
      count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined,
      count(DISTINCT CASE WHEN reason IS NULL THEN json_extract_string(record, '$.id') END) AS distinct_ids
      FROM r GROUP BY 1)
SELECT window_start, landed, coalesce(valid, 0) AS valid, coalesce(quarantined, 0) AS quarantined,
       coalesce(distinct_ids, 0) AS distinct_ids
FROM l LEFT JOIN p USING (window_start)
"""


# DuckDB SQL of the hourly arrival figures over a view named incident_feed.
FEED_HOURLY_ARRIVALS_SQL = _hourly_arrivals_sql()
