"""Streaming upserts of the landed feed into the raw incident table.

The feed is consumed with Structured Streaming (``trigger(availableNow)``:
process what has landed, then stop), and every micro-batch is applied with
``foreachBatch``. Progress lives in the stream checkpoint; table state lives in
versioned folders under a state root:

- ``landed/epoch=N``: the micro-batch's records, validated (invalid ones keep
  their reason: the quarantine);
- ``raw``: the raw table, a stored keyed table with a version for each micro-batch,
  which writes only the parts that hold changed incidents;
- ``versions/epoch=N``: which runs that table contains, and which runs micro-batch N landed.

A micro-batch may end in the middle of a run. Runs must apply whole, so each
micro-batch starts again from the newest table after which only later runs have
landed, itself included, and applies all records landed since. Every output of
micro-batch N carries its epoch, and a replay of N after a failure starts from
the same older version again: a replay is harmless and a crash before the
checkpoint commit loses nothing. No watermark is used, so
corrections of any age are applied.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.operators.keyed_table import KeyedTable
from emberflow.operators.upsert import upsert_batches
from emberflow.plans.ingest import write_table
from emberflow.schema import FEED_SCHEMA, RAW_COLUMN_NAMES, RAW_SCHEMA
from emberflow.sources.feed import POSITION, valid_records, validate_feed
from emberflow.streaming.battalion_mart import battalion_mart, changed_sums, place_sums

# Stands for the epoch of the table that the stream starts from.
BEFORE_FIRST = -1
VERSION_SCHEMA = "max_run bigint, landed_lo bigint, landed_hi bigint"


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for a landed table.

    The source watches a directory or a glob; a glob ending in ``[c]`` for the
    table's last character matches the table itself whether it is one file or
    a directory of landed page files.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


class FeedStreamState:
    """Folders of one streaming upsert under ``root``."""

    def __init__(self, root: str):
        self.root = root
        self.checkpoint = os.path.join(root, "checkpoint")
        self.landed = os.path.join(root, "landed")
        self.versions = os.path.join(root, "versions")
        self.marts = os.path.join(root, "marts", "battalion_summary")

    def raw_table(self, spark: SparkSession) -> KeyedTable:
        return KeyedTable(spark, os.path.join(self.root, "raw"))

    def place_sums(self, spark: SparkSession) -> KeyedTable:
        """What the mart adds up."""
        return KeyedTable(spark, os.path.join(self.root, "place_sums"), key="key", stamp=None)

    def new_folder(self, kind: str) -> str:
        return os.path.join(self.root, kind, uuid.uuid4().hex)

    def mart_path(self, epoch: int) -> str:
        return os.path.join(self.marts, f"epoch={epoch}")

    def version_rows(self, spark: SparkSession, before: int | None = None) -> list:
        """Committed table versions as (epoch, max_run), oldest first; one small row per micro-batch."""
        try:
            df = spark.read.parquet(self.versions)
        except AnalysisException as error:
            # Before the first micro-batch there is no folder yet; any other failure must not pass for that.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        if before is not None:
            df = df.where(F.col("epoch") < before)
        return sorted(df.collect(), key=lambda r: r["epoch"])

    def current_epoch(self, spark: SparkSession) -> int | None:
        rows = self.version_rows(spark)
        return rows[-1]["epoch"] if rows else None


def _landed_records(spark: SparkSession, state: FeedStreamState, epochs: list[int]) -> DataFrame:
    """Landed records of the given epochs (partition pruning on epoch); repeats do no harm to an upsert."""
    return spark.read.parquet(state.landed).where(F.col("epoch").isin(epochs)).drop("epoch")


def apply_micro_batch(spark: SparkSession, state: FeedStreamState, base_path: str, batch: DataFrame,
                      epoch: int, refresh_mart: bool = False) -> None:
    """Apply one micro-batch of landed feed rows; every write is keyed by ``epoch``."""
    validated = validate_feed(batch)
    validated.write.mode("overwrite").parquet(os.path.join(state.landed, f"epoch={epoch}"))
    this_batch = spark.read.parquet(os.path.join(state.landed, f"epoch={epoch}"))
    bounds = this_batch.agg(F.min("run_id").alias("lo"), F.max("run_id").alias("hi")).first()
    versions = state.version_rows(spark, before=epoch)
    if bounds["lo"] is None:
        return
    usable, earliest = [], bounds["lo"]
    for version in reversed(versions):
        if version["max_run"] < earliest:
            usable = [version]
            break
        earliest = min(earliest, version["landed_lo"])
    start = usable[-1]["epoch"] if usable else BEFORE_FIRST
    raw = state.raw_table(spark)
    base = raw.latest(start) or raw.create(spark.read.schema(RAW_SCHEMA).parquet(base_path), batch=BEFORE_FIRST)
    epochs = [v["epoch"] for v in versions if v["epoch"] > start] + [epoch]
    records = valid_records(_landed_records(spark, state, epochs))
    changes = write_table(upsert_batches(raw.read(base), records, RAW_COLUMN_NAMES, only_touched=True), state.new_folder("changes"))
    raw.merge(changes, epoch, base=base)
    max_run = max([bounds["hi"]] + [v["max_run"] for v in versions if v["max_run"] is not None])
    spark.createDataFrame([(max_run, bounds["lo"], bounds["hi"])], VERSION_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(state.versions, f"epoch={epoch}"))
    if refresh_mart:
        sums = state.place_sums(spark)
        held = sums.latest(start) or sums.create(place_sums(raw.read(base)), batch=start)
        before = raw.read(base).join(changes.select("id"), "id", "left_semi")
        sums.merge(write_table(changed_sums(sums.read(held), before, changes), state.new_folder("changes")), epoch, base=held)
        battalion_mart(sums.read()).write.mode("overwrite").parquet(state.mart_path(epoch))


def run_feed_stream(spark: SparkSession, feed_path: str, base_path: str, state_root: str,
                    max_files_per_trigger: int | None = None, refresh_mart: bool = False,
                    on_batch: Callable[[int], None] | None = None) -> FeedStreamState:
    """Consume what has landed at ``feed_path`` and stop; resumes from the checkpoint under ``state_root``.

    ``feed_path`` is a path or glob the file stream source watches (see
    ``stream_source_path`` for a table location).
    ``base_path`` is the raw table the stream starts from. ``on_batch`` is
    called with the epoch after each micro-batch has been applied and before
    it is committed.
    """
    state = FeedStreamState(state_root)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(feed_path)

    def handle(batch: DataFrame, epoch: int) -> None:
        apply_micro_batch(spark, state, base_path, batch, epoch, refresh_mart)
        if on_batch is not None:
            on_batch(epoch)

    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", state.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state


def current_table(spark: SparkSession, state: FeedStreamState, base_path: str) -> DataFrame:
    """The raw table as the stream last left it (the base table before any micro-batch)."""
    epoch = state.current_epoch(spark)
    if epoch is None:
        return spark.read.schema(RAW_SCHEMA).parquet(base_path)
    raw = state.raw_table(spark)
    return raw.read(raw.latest(epoch))


def current_mart(spark: SparkSession, state: FeedStreamState, base_path: str) -> DataFrame:
    """The battalion summary as refreshed after the last micro-batch (of the base table before any)."""
    epoch = state.current_epoch(spark)
    if epoch is None:
        return battalion_mart(place_sums(spark.read.schema(RAW_SCHEMA).parquet(base_path)))
    return spark.read.parquet(state.mart_path(epoch))


def quarantined(spark: SparkSession, state: FeedStreamState) -> DataFrame:
    """Invalid landed records seen by the stream so far."""
    landed = spark.read.parquet(state.landed).dropDuplicates(POSITION)
    return landed.where(F.col("reason").isNotNull()).select(*POSITION, "reason", "field")
