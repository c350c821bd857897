"""Daily loads that continue from what the load before them stored.

Landing validates feed records, sets bad ones aside and keeps, per loader run,
the record that counts for each incident. A load then finds the stored raw table
with its cursor, merges one run and commits table and cursor together. The
incident fact is a second stored table, into which each load merges the rows
stamped since its own high-water mark.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.operators.keyed_table import Commit, KeyedTable
from emberflow.operators.upsert import batch_winners, named_columns
from emberflow.plans.dimensions import incident_fact
from emberflow.plans.ingest import EMPTY_HIGH_WATER, current_state, write_table
from emberflow.plans.staging import stage
from emberflow.schema import CODE_DELIMITERS, FACT_COLUMNS, LOCATION_ATTRIBUTES, RAW_COLUMN_NAMES, RAW_SCHEMA
from emberflow.sources.feed import quarantine, spread, valid_records, validate_feed
from emberflow.sources.tables import read_feed, read_incidents
from emberflow.storage import new_run_dir

# Staged columns that the fact's source has gained since the fact was first stored.
GAINED_COLUMNS = ["action_taken_primary_id"]
# Groups of keys by which two tables are compared.
DRIFT_BUCKETS = 4096


class LandedRuns:
    """Validated loader runs under ``root``: their changes, bad records and named columns."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.quarantine_path, self._changes, self._runs = (os.path.join(root, x) for x in ("quarantine", "changes", "runs"))

    def land(self, feed: DataFrame) -> None:
        """Validate whole runs of the feed and add them to those landed before."""
        validated = write_table(validate_feed(spread(feed)), os.path.join(self.root, "validated", os.path.basename(new_run_dir(self.spark, "feed"))))
        quarantine(validated).write.mode("append").parquet(self.quarantine_path)
        valid = valid_records(validated)
        winners = batch_winners(valid, RAW_COLUMN_NAMES, "id", "data_loaded_at", "run_id", ["page_no", "row_no"])
        winners.hint("rebalance", "run_id").write.mode("append").partitionBy("run_id").parquet(self._changes)
        named = F.array_compact(F.array(*[F.when(F.col(f"named_{c}"), F.lit(c)) for c in RAW_COLUMN_NAMES]))
        runs = validated.select("run_id").distinct().join(
            named_columns(valid, RAW_COLUMN_NAMES, "run_id").select("run_id", named.alias("named")), "run_id", "left")
        runs.coalesce(1).write.mode("append").parquet(self._runs)

    def after(self, run_id: int | None) -> list:
        """(run_id, named) of the runs after ``run_id``, in order; ``named`` is None for a run without a valid record."""
        runs = self.spark.read.parquet(self._runs)
        if run_id is not None:
            runs = runs.where(F.col("run_id") > run_id)
        return runs.orderBy("run_id").collect()

    def changes(self, run_id: int) -> DataFrame:
        """The record that counts for each incident of one run, in the raw table's columns."""
        return self.spark.read.schema(RAW_SCHEMA).parquet(os.path.join(self._changes, f"run_id={run_id}"))


# A record replaces the stored row unless that one's load stamp is greater; no stamp is less than any.
NOT_OLDER = "_new.data_loaded_at >= data_loaded_at OR data_loaded_at IS NULL"


def load_run(raw: KeyedTable, landed: LandedRuns, run, newest: Commit | None = None) -> Commit:
    """Merge one landed run into the stored raw table, of which ``newest`` is the newest version (default: as stored).

    Without a valid record, table and cursor stay.
    """
    if run["named"] is None:
        return raw.skip(run["run_id"], newest)
    return raw.merge(landed.changes(run["run_id"]), run["run_id"], NOT_OLDER, run["named"], newest=newest)


def resume_loads(raw: KeyedTable, landed: LandedRuns) -> Iterator[tuple[object, Commit]]:
    """Load every landed run after the last that the stored table holds, one after another: (run, commit)."""
    newest = raw.latest()
    for run in landed.after(newest.batch):
        newest = load_run(raw, landed, run, newest)
        yield run, newest


def _start(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, KeyedTable, LandedRuns]:
    root = new_run_dir(spark, job)
    raw, landed = KeyedTable(spark, os.path.join(root, "raw")), LandedRuns(spark, os.path.join(root, "landed"))
    with ThreadPoolExecutor(max_workers=1) as landing:
        records = landing.submit(landed.land, read_feed(spark, tables_dir))
        raw.create(read_incidents(spark, tables_dir))
        records.result()
    return root, raw, landed


def resumed_daily_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each load did to the stored raw table and its cursor, as its commit records tell."""
    _, raw, landed = _start(spark, tables_dir, "daily-loads")
    for _ in resume_loads(raw, landed):
        pass
    return raw.log().where(F.col("batch").isNotNull()).select(
        F.col("batch").alias("run_id"), "cursor_before", "cursor_after", "inserted", "replaced", "outdated", "table_rows")


# ------------------------------------------------------------- the stored fact

def stamped_since(raw: DataFrame, mark: dt.datetime | None, extra: list[str], path: str) -> DataFrame:
    """The fact's rows of the raw rows stamped at or after ``mark`` (default: any stamp), stored at ``path``."""
    # Only what the fact takes gets staged: a plan of all columns takes longer to make than the rows of a small load.
    taken = {*FACT_COLUMNS, *LOCATION_ATTRIBUTES, "point", *extra, *[c for c in CODE_DELIMITERS if f"{c}_id" in extra]}
    recent = raw.where(F.col("data_loaded_at") >= F.lit(mark or EMPTY_HIGH_WATER).cast("timestamp_ntz"))
    return write_table(incident_fact(stage(recent.select(*[c for c in raw.columns if c in taken])), extra), path)


def merge_fact(fact: KeyedTable, raw: DataFrame, extra: list[str], folder: str, batch: int | None = None) -> Commit:
    """Merge the raw rows stamped at or after the stored fact's cursor into the fact.

    ``extra`` names staged columns that the source carries besides the fact's
    own; the stored fact gains them, and rows not merged since have NULL. The
    mark is a plain value, so Spark tests it while it reads the raw table.
    """
    before = fact.latest()
    changes = stamped_since(raw, before.cursor_after, extra, os.path.join(folder, f"changes-{before.version + 1}"))
    return fact.merge(changes, batch, newest=before)


def daily_fact(spark: SparkSession, tables_dir: str) -> tuple[KeyedTable, KeyedTable]:
    """The stored raw table and the stored fact after all daily loads."""
    root, raw, landed = _start(spark, tables_dir, "daily-merges")
    fact = KeyedTable(spark, os.path.join(root, "fact"))
    stored = fact.create(incident_fact(stage(raw.read())))

    def merge_next(run_id: int, changes: Future) -> None:
        nonlocal stored
        stored = fact.merge(changes.result(), run_id, newest=stored)

    # A version of the raw table stays as it is, so its rows are staged, and merged into the fact, while the next run loads.
    # The fact holds all that was stamped before the run's own cursor, at which its mark stands.
    with ThreadPoolExecutor(max_workers=1) as merges, ThreadPoolExecutor(max_workers=1) as staging:
        started = []
        for run, commit in resume_loads(raw, landed):
            if run["named"] is not None:
                mark, path = commit.cursor_before, os.path.join(root, "fact-changes", str(run["run_id"]))
                changes = staging.submit(stamped_since, raw.read(commit, mark), mark, GAINED_COLUMNS, path)
                started.append(merges.submit(merge_next, run["run_id"], changes))
    for merge in started:
        merge.result()
    return raw, fact


def core_incidents_daily_merges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact after every daily load merged its newly stamped rows."""
    _, fact = daily_fact(spark, tables_dir)
    return fact.read()


def _stored_fact(spark: SparkSession, tables_dir: str, job: str) -> tuple[KeyedTable, DataFrame, str]:
    """The stored fact as it was before the feed, the raw table after it, and a folder for this run."""
    stored, current = current_state(spark, tables_dir, job)
    root = new_run_dir(spark, job)
    fact = KeyedTable(spark, os.path.join(root, "fact"))
    fact.create(incident_fact(stage(stored)))
    return fact, current, root


def core_incidents_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact after one merge of what the feed brought."""
    fact, current, root = _stored_fact(spark, tables_dir, "core-incidents-incremental")
    merge_fact(fact, current, [], root)
    return fact.read()


def core_incidents_full_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact after its rows were all replaced by a rebuild from the raw table."""
    fact, current, _ = _stored_fact(spark, tables_dir, "core-incidents-full")
    fact.create(incident_fact(stage(current)))
    return fact.read()


def table_drift(stored: DataFrame, current: DataFrame, columns: list[str], key: str = "id", stamp: str = "data_loaded_at",
                buckets: int = DRIFT_BUCKETS) -> DataFrame:
    """Keys whose row in ``stored`` is missing or differs from ``current``: (key, difference, changed_columns, stamps).

    Both tables are first compared by a digest of each bucket of keys. Only
    rows in buckets whose digests differ are joined.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).alias("_bucket")
    digest = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])

    def digests(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy(bucket).agg(F.struct(F.bit_xor(digest), F.count(F.lit(1))).alias(name))

    differing = digests(stored, "_a").join(digests(current, "_b"), "_bucket", "full").where(
        ~F.col("_a").eqNullSafe(F.col("_b"))).select("_bucket")

    def rows(table: DataFrame, name: str) -> DataFrame:
        # One row per bucket at most, so the list of buckets is small by its definition.
        return table.select(key, bucket, F.struct(*columns).alias(name)).join(F.broadcast(differing), "_bucket", "left_semi").drop("_bucket")

    old, new = F.col("_old"), F.col("_new")
    changed = F.array_compact(F.array(*[F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in sorted(columns)]))
    missing = old.isNull()
    return (
        rows(current, "_new").join(rows(stored, "_old"), key, "left")
        .withColumn("changed_columns", F.when(missing, F.array().cast("array<string>")).otherwise(changed))
        .where(missing | (F.size("changed_columns") > 0))
        .select(key, F.when(missing, "missing").otherwise("outdated").alias("difference"), "changed_columns",
                old[stamp].alias("stored_loaded_at"), new[stamp].alias("current_loaded_at"))
    )


def core_incidents_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the fact merged day by day is behind a full rebuild from the raw table."""
    raw, fact = daily_fact(spark, tables_dir)
    return table_drift(fact.read(), incident_fact(stage(raw.read())), FACT_COLUMNS)
