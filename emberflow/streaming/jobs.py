"""Streaming jobs over a tables folder: the landed feed and the stored raw table in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberflow.schema import CURRENT_STATE_COLUMNS
from emberflow.sources.tables import table_path
from emberflow.storage import new_run_dir
from emberflow.streaming.feed_stream import current_mart, current_table, run_feed_stream, stream_source_path
from emberflow.streaming.monitor import current_hourly, run_arrival_monitor


def feed_stream_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed feed into the stored raw table until everything landed is applied."""
    base = table_path(tables_dir, "incidents")
    state = run_feed_stream(spark, stream_source_path(table_path(tables_dir, "incident_feed")), base, new_run_dir(spark, "feed-stream"))
    return current_table(spark, state, base).select(*CURRENT_STATE_COLUMNS)


def stream_battalion_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The battalion mart kept current while the feed streams into the raw table."""
    base = table_path(tables_dir, "incidents")
    state = run_feed_stream(spark, stream_source_path(table_path(tables_dir, "incident_feed")), base,
                            new_run_dir(spark, "feed-stream-mart"), refresh_mart=True)
    return current_mart(spark, state, base)


def feed_hourly_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly arrival figures of the landed feed, computed as a stream."""
    state = run_arrival_monitor(spark, stream_source_path(table_path(tables_dir, "incident_feed")),
                                new_run_dir(spark, "feed-arrivals"))
    return current_hourly(spark, state)
