"""Streaming upserts and the hourly monitor equal their batch computations, across restarts."""

import os

from pyspark.sql import functions as F

from emberflow.plans import ingest
from emberflow.plans.marts import battalion_summary
from emberflow.plans.checks import StarSchema
from emberflow.schema import CURRENT_STATE_COLUMNS, RAW_COLUMN_NAMES, RAW_SCHEMA
from emberflow.sources.tables import read_feed, read_incidents, table_path
from emberflow.streaming.battalion_mart import battalion_mart, changed_sums, place_sums
from emberflow.streaming.feed_stream import current_mart, current_table, quarantined, run_feed_stream
from emberflow.streaming.monitor import current_hourly, hourly_arrivals, run_arrival_monitor


def _canon(df):
    return df.select(*CURRENT_STATE_COLUMNS).withColumn("point", F.to_json(F.try_parse_json("point")))


def _land(feed, landing, pages):
    for run_id, page_no in pages:
        feed.where((F.col("run_id") == run_id) & (F.col("page_no") == page_no)).coalesce(1) \
            .write.parquet(os.path.join(landing, f"page-{run_id}-{page_no:05d}"))


class _Crash(RuntimeError):
    pass


def test_restarted_stream_equals_batch_load(spark, sf001, tmp_path):
    feed = read_feed(spark, sf001)
    pages = [tuple(r) for r in feed.select("run_id", "page_no").distinct().orderBy("run_id", "page_no").collect()]
    landing, state_root = str(tmp_path / "landing"), str(tmp_path / "state")
    base = table_path(sf001, "incidents")
    half = len(pages) // 2
    _land(feed, landing, pages[:half])
    crashed = []

    def crash_once(epoch):
        if epoch == 1 and not crashed:
            crashed.append(epoch)
            raise _Crash("stopped after the batch was applied, before its commit")

    glob = os.path.join(landing, "*")
    try:
        run_feed_stream(spark, glob, base, state_root, max_files_per_trigger=5, on_batch=crash_once)
    except Exception:
        pass
    assert crashed
    run_feed_stream(spark, glob, base, state_root, max_files_per_trigger=5)
    _land(feed, landing, pages[half:])
    state = run_feed_stream(spark, glob, base, state_root, max_files_per_trigger=5)
    before_idle = state.current_epoch(spark)
    state = run_feed_stream(spark, glob, base, state_root, max_files_per_trigger=5)
    assert state.current_epoch(spark) == before_idle, "an idle restart changes nothing"
    streamed = current_table(spark, state, base)
    batch = ingest.apply_feed(read_incidents(spark, sf001), ingest.validated_feed(feed))
    assert _canon(streamed).exceptAll(_canon(batch)).count() == 0
    assert _canon(batch).exceptAll(_canon(streamed)).count() == 0
    assert quarantined(spark, state).count() == ingest.quarantine(ingest.validated_feed(feed)).count()


def test_stream_mart_reflects_current_state(spark, sf0001, tmp_path):
    base = table_path(sf0001, "incidents")
    from emberflow.streaming.feed_stream import stream_source_path
    state = run_feed_stream(spark, stream_source_path(table_path(sf0001, "incident_feed")), base,
                            str(tmp_path / "state"), refresh_mart=True)
    star = StarSchema.from_raw(spark, current_table(spark, state, base))
    want = battalion_summary(star.fact, star.locations)
    got = current_mart(spark, state, base)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_sums_take_back_old_versions(spark):
    # Made-up incidents: one changes battalion and alarms, one loses its values, one is new.
    at = {"id": "a", "battalion": "B01", "number_of_alarms": 5, "suppression_units": 2, "ems_units": 1, "other_units": 0, "fire_injuries": 1}
    stored = [at, {"id": "b", "battalion": "B01", "number_of_alarms": 1}, {"id": "c", "number_of_alarms": 9}]
    old = [at, stored[1]]
    new = [at | {"battalion": "B02", "number_of_alarms": 2}, {"id": "b", "battalion": "B01"}, {"id": "d", "battalion": "B01", "number_of_alarms": 3}]
    raw = lambda rows: spark.createDataFrame([[r.get(c) for c in RAW_COLUMN_NAMES] for r in rows], RAW_SCHEMA)
    sums = place_sums(raw(stored))
    changed = changed_sums(sums, raw(old), raw(new))
    after = sums.join(changed, "key", "left_anti").unionByName(changed)
    star = StarSchema.from_raw(spark, raw([stored[2], *new]))
    want = battalion_summary(star.fact, star.locations).collect()
    assert sorted(battalion_mart(after).collect()) == sorted(want)
    assert {r.battalion: r.max_alarms for r in want} == {"B01": 3, "B02": 2}


def test_hourly_monitor_equals_batch(spark, sf001, tmp_path):
    feed = read_feed(spark, sf001)
    landing = str(tmp_path / "landing")
    pages = [tuple(r) for r in feed.select("run_id", "page_no").distinct().orderBy("run_id", "page_no").collect()]
    _land(feed, landing, pages)
    state = run_arrival_monitor(spark, os.path.join(landing, "*"), str(tmp_path / "state"), max_files_per_trigger=9)
    got = current_hourly(spark, state)
    want = hourly_arrivals(feed)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
