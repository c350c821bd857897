"""Loading the landed feed into the raw incident table.

The load validates every landed record, writes the invalid ones to a
quarantine table, applies the valid ones run by run as keyed upserts, and
publishes the new current state as a fresh table. The cursor -- the greatest
load stamp of the published table -- is written only after the table
itself, so a failed load leaves the previous table and cursor in force.
Published data is never overwritten in place: a table is never rewritten
while it is being read.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.functions.text import timestamp_text
from emberflow.operators.upsert import upsert_batches, upsert_history
from emberflow.schema import CURRENT_STATE_COLUMNS, RAW_COLUMN_NAMES, RAW_SCHEMA
from emberflow.sources.feed import (
    FEED_REASONS_SQL,
    distinct_positions,
    quarantine,
    spread,
    unknown_fields,
    valid_records,
    validate_feed,
)
from emberflow.sources.tables import read_feed, read_fetch_log, read_incidents
from emberflow.storage import cut_lineage, new_run_dir

# The high-water mark of an empty target.
EMPTY_HIGH_WATER = dt.datetime(1900, 1, 1)


def validated_feed(feed: DataFrame) -> DataFrame:
    """Validated, converted feed records (every landed row), stored once as a table of which each consumer reads its columns."""
    return write_table(validate_feed(spread(feed)), new_run_dir(feed.sparkSession, "validated-feed"))


def apply_feed(current: DataFrame | None, validated: DataFrame) -> DataFrame:
    """The raw table after applying all valid records, run by run."""
    return upsert_batches(current, valid_records(validated), RAW_COLUMN_NAMES)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` (never over an existing one) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cursor_of(raw: DataFrame) -> DataFrame:
    """One row: the greatest load stamp and its ISO text."""
    return raw.agg(F.max("data_loaded_at").alias("cursor")).select(
        "cursor", timestamp_text(F.col("cursor")).alias("cursor_text"))


class LoadResult:
    """What one load published: the raw table, its cursor and the quarantine."""

    def __init__(self, raw: DataFrame, cursor: DataFrame, quarantined: DataFrame, changed: bool):
        self.raw = raw
        self.cursor = cursor
        self.quarantined = quarantined
        self.changed = changed


def load_feed(spark: SparkSession, current: DataFrame | None, feed: DataFrame, out_dir: str,
              validated: DataFrame | None = None, new_state: DataFrame | None = None) -> LoadResult:
    """Validate, quarantine, upsert and publish under ``out_dir``.

    ``validated`` may pass in the already validated feed and ``new_state`` the
    already computed table after the upsert. An empty batch (no valid record)
    changes neither the table nor the cursor.
    """
    validated = validated_feed(feed) if validated is None else validated
    quarantined = write_table(quarantine(validated), os.path.join(out_dir, "quarantine"))
    valid = valid_records(validated)
    if valid.isEmpty():
        raw = current if current is not None else spark.createDataFrame([], RAW_SCHEMA)
        return LoadResult(raw, cursor_of(raw), quarantined, changed=False)
    if new_state is None:
        new_state = upsert_batches(current, valid, RAW_COLUMN_NAMES)
    raw = write_table(new_state.select(*RAW_COLUMN_NAMES), os.path.join(out_dir, "raw_incidents"))
    cursor = write_table(cursor_of(raw), os.path.join(out_dir, "cursor"))
    return LoadResult(raw, cursor, quarantined, changed=True)


def high_water_mark(target: DataFrame) -> dt.datetime:
    """The target's greatest non-NULL load stamp, or 1900-01-01 when it has none (one aggregate)."""
    mark = target.agg(F.max("data_loaded_at")).first()[0]
    return EMPTY_HIGH_WATER if mark is None else mark


def since_high_water(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source rows stamped at or after the target's high-water mark (NULL stamps dropped).

    The mark is read once and applied as a literal filter, which Spark pushes
    into the source scan.
    """
    mark = high_water_mark(target)
    return source.where(F.col("data_loaded_at") >= F.lit(mark).cast("timestamp_ntz"))


# ------------------------------------------------------------------------ jobs

def feed_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid feed records with the reason, written as a table of their own."""
    out = new_run_dir(spark, "feed-quarantine")
    return write_table(quarantine(validated_feed(read_feed(spark, tables_dir))), os.path.join(out, "quarantine"))


def feed_initial_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load: no stored table and no cursor; every landed page is read."""
    out = new_run_dir(spark, "feed-initial-load")
    result = load_feed(spark, None, read_feed(spark, tables_dir), out)
    return result.raw.select(*CURRENT_STATE_COLUMNS)


def feed_incremental_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the feed to the stored raw table and publish the new current state."""
    out = new_run_dir(spark, "feed-upsert")
    result = load_feed(spark, read_incidents(spark, tables_dir), read_feed(spark, tables_dir), out)
    return result.raw.select(*CURRENT_STATE_COLUMNS)


def current_state(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    stored = read_incidents(spark, tables_dir)
    out = new_run_dir(spark, job)
    return stored, load_feed(spark, stored, read_feed(spark, tables_dir), out).raw


def since_high_water_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored, current = current_state(spark, tables_dir, "since-high-water")
    return since_high_water(current, stored).select("id", "data_loaded_at")


def feed_unknown_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_fields(read_feed(spark, tables_dir))


def run_ledger(fetch_log: DataFrame, feed: DataFrame, validated: DataFrame, stored: DataFrame) -> DataFrame:
    """One audit row per loader attempt: landed, valid, quarantined, ids touched and created, cursor."""
    landed = feed.groupBy("run_id").agg(F.count(F.lit(1)).alias("landed"))
    positions = distinct_positions(validated, ["reason", "data_loaded_at"]).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
        F.max(F.when(F.col("reason").isNull(), F.col("data_loaded_at"))).alias("max_loaded_at"),
    )
    valid = valid_records(validated).select("run_id", "id")
    ids = valid.distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("distinct_ids"))
    first_seen = valid.groupBy("id").agg(F.min("run_id").alias("run_id"))
    new_ids = (
        first_seen.join(stored.select("id").distinct(), "id", "left_anti")
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("new_ids"))
    )
    zero = F.lit(0).cast("long")
    return (
        fetch_log.select("run_id", "status", F.col("cursor_to").try_cast("timestamp_ntz").alias("cursor_to"))
        .join(landed, "run_id", "left").join(positions, "run_id", "left")
        .join(ids, "run_id", "left").join(new_ids, "run_id", "left")
        .select(
            "run_id", "status",
            *[F.coalesce(c, zero).alias(c) for c in
              ("landed", "positions", "valid", "quarantined", "distinct_ids", "new_ids")],
            "max_loaded_at", "cursor_to",
        )
    )


def feed_run_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_feed(spark, tables_dir)
    return run_ledger(read_fetch_log(spark, tables_dir), feed, validated_feed(feed), read_incidents(spark, tables_dir))


LAG_BUCKETS = ["no_date", "negative", "0-1", "2-7", "8-30", "31-365", "over_365"]


def lag_profile(validated: DataFrame) -> DataFrame:
    """Valid records per run, bucketed by days from incident date to load date."""
    lag = F.datediff(F.to_date("data_loaded_at"), F.col("incident_date"))
    bucket = (
        F.when(lag.isNull(), "no_date").when(lag < 0, "negative").when(lag <= 1, "0-1").when(lag <= 7, "2-7")
        .when(lag <= 30, "8-30").when(lag <= 365, "31-365").otherwise("over_365")
    )
    records = distinct_positions(valid_records(validated), ["id", "incident_date", "data_loaded_at"])
    return (
        records.select("run_id", "id", bucket.alias("bucket"))
        .groupBy("run_id", "bucket")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("distinct_ids"))
    )


def feed_lag_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lag_profile(validated_feed(read_feed(spark, tables_dir)))


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Per run: rows landed twice, and records already delivered by an earlier run.

    Record texts are compared exactly. Each distinct (run, record) pair is
    kept once before the texts are grouped, so repeated copies collapse
    map-side.
    """
    per_run = feed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_distinct("page_no", "row_no").alias("_positions"),
    )
    pairs = feed.select("run_id", "record").distinct()
    first_run = pairs.groupBy("record").agg(F.min("run_id").alias("_first"))
    records = (
        pairs.join(first_run, "record")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("distinct_records"),
             F.count_if(F.col("run_id") > F.col("_first")).alias("redelivered"))
    )
    return per_run.join(records, "run_id", "left").select(
        "run_id", "landed", (F.col("landed") - F.col("_positions")).alias("repeated_landings"),
        F.coalesce("distinct_records", F.lit(0)).cast("long").alias("distinct_records"),
        F.coalesce("redelivered", F.lit(0)).cast("long").alias("redelivered"),
    )


def duplicate_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_deliveries(read_feed(spark, tables_dir))


def canonical_json(c):
    """JSON text in one canonical form (sorted keys, normalised numbers), for comparing values."""
    return F.when(c.isNotNull(), F.to_json(F.try_parse_json(c)))


HISTORY_COLUMNS = ["id", "version", "data_loaded_at", "run_id", "changed_columns", "is_current", "valid_to"]


def _touched_history(stored: DataFrame, validated: DataFrame) -> DataFrame:
    """Full rows of every version of the ids the feed touches (all raw columns plus version fields)."""
    return upsert_history(stored, valid_records(validated), RAW_COLUMN_NAMES, compare={"point": canonical_json})


def _untouched(stored: DataFrame, validated: DataFrame) -> DataFrame:
    return stored.join(valid_records(validated).select("id").distinct(), "id", "left_anti")


def _first_versions(untouched: DataFrame) -> DataFrame:
    return untouched.select(
        "id", F.lit(1).alias("version"), "data_loaded_at", F.lit(None).cast("long").alias("run_id"),
        F.array().cast("array<string>").alias("changed_columns"), F.lit(True).alias("is_current"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def incident_versions(stored: DataFrame, validated: DataFrame) -> DataFrame:
    """Every version of each incident that became current, from the stored row through the feed runs."""
    touched = _touched_history(stored, validated)
    return touched.select(*HISTORY_COLUMNS).unionByName(_first_versions(_untouched(stored, validated)))


def incident_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed and write each incident's version history beside the new raw table.

    One history pass serves both: the current raw row of a touched id is its
    last version, so the upsert is not computed twice.
    """
    stored = read_incidents(spark, tables_dir)
    feed = read_feed(spark, tables_dir)
    validated = validated_feed(feed)
    touched = cut_lineage(_touched_history(stored, validated))
    untouched = _untouched(stored, validated)
    current = untouched.select(*RAW_COLUMN_NAMES).unionByName(
        touched.where(F.col("is_current")).select(*RAW_COLUMN_NAMES))
    out = new_run_dir(spark, "feed-load-history")
    load_feed(spark, stored, feed, out, validated=validated, new_state=current)
    history = touched.select(*HISTORY_COLUMNS).unionByName(_first_versions(untouched))
    return write_table(history, os.path.join(out, "incident_history"))


# DuckDB SQL of duplicate deliveries per run over a view named incident_feed.
DUPLICATE_DELIVERIES_SQL = """
WITH r AS (SELECT run_id, count(*) AS landed, count(*) - count(DISTINCT (page_no, row_no)) AS repeated_landings
           FROM incident_feed GROUP BY run_id),
p AS (SELECT DISTINCT run_id, record FROM incident_feed),
f AS (SELECT record, min(run_id) AS first_run FROM p GROUP BY record),
d AS (SELECT p.run_id, count(*) AS distinct_records, count(*) FILTER (WHERE p.run_id > f.first_run) AS redelivered
      FROM p JOIN f USING (record) GROUP BY p.run_id)
SELECT r.run_id, landed, repeated_landings, coalesce(distinct_records, 0) AS distinct_records,
       coalesce(redelivered, 0) AS redelivered
FROM r LEFT JOIN d USING (run_id)
"""

_VALID = f"""valid AS (SELECT run_id, page_no, row_no, json_extract_string(record, '$.id') AS id,
       CAST(TRY_CAST(replace(json_extract_string(record, '$.incident_date'), 'T', ' ') AS TIMESTAMP) AS DATE) AS incident_date,
       TRY_CAST(replace(json_extract_string(record, '$.data_loaded_at'), 'T', ' ') AS TIMESTAMP) AS data_loaded_at
       FROM ({FEED_REASONS_SQL}) WHERE reason IS NULL)"""

# DuckDB SQL of the lag profile over a view named incident_feed.
FEED_LAG_PROFILE_SQL = f"""
WITH {_VALID}, b AS (SELECT run_id, id, date_diff('day', incident_date, CAST(data_loaded_at AS DATE)) AS lag FROM valid)
SELECT run_id, CASE WHEN lag IS NULL THEN 'no_date' WHEN lag < 0 THEN 'negative' WHEN lag <= 1 THEN '0-1'
                    WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30' WHEN lag <= 365 THEN '31-365'
                    ELSE 'over_365' END AS bucket,
       count(*) AS records, count(DISTINCT id) AS distinct_ids
FROM b GROUP BY ALL
"""

# DuckDB SQL of the per-run ledger over views fetch_log, incident_feed and incidents.
FEED_RUN_LEDGER_SQL = f"""
WITH {_VALID}, r AS (SELECT * FROM ({FEED_REASONS_SQL})),
landed AS (SELECT run_id, count(*) AS landed FROM incident_feed GROUP BY run_id),
pos AS (SELECT run_id, count(*) AS positions, count(*) FILTER (WHERE reason IS NULL) AS valid,
        count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined FROM r GROUP BY run_id),
ids AS (SELECT run_id, count(DISTINCT id) AS distinct_ids, max(data_loaded_at) AS max_loaded_at FROM valid GROUP BY run_id),
firsts AS (SELECT id, min(run_id) AS run_id FROM valid GROUP BY id),
new AS (SELECT run_id, count(*) AS new_ids FROM firsts WHERE id NOT IN (SELECT id FROM incidents) GROUP BY run_id)
SELECT f.run_id, f.status, coalesce(landed, 0) AS landed, coalesce(positions, 0) AS positions,
       coalesce(valid, 0) AS valid, coalesce(quarantined, 0) AS quarantined,
       coalesce(distinct_ids, 0) AS distinct_ids, coalesce(new_ids, 0) AS new_ids, max_loaded_at,
       TRY_CAST(replace(f.cursor_to, 'T', ' ') AS TIMESTAMP) AS cursor_to
FROM fetch_log f LEFT JOIN landed USING (run_id) LEFT JOIN pos USING (run_id) LEFT JOIN ids USING (run_id)
LEFT JOIN new USING (run_id)
"""
