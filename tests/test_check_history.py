"""Check results after each build equal the checks of that build's tables."""

import datetime as dt
import json

from emberflow.operators.upsert import upsert_batches
from emberflow.plans.check_history import check_history
from emberflow.plans.checks import CHECK_NAMES, StarSchema, quality_gate
from emberflow.plans.ingest import validated_feed
from emberflow.schema import FEED_SCHEMA, FETCH_LOG_SCHEMA, RAW_COLUMN_NAMES, RAW_SCHEMA
from emberflow.sources.feed import valid_records

AT = dt.datetime(2026, 1, 1)
# Two made-up places whose attributes read alike once they are joined.
ONE, OTHER = {"address": "N7 Wharf-9", "city": "Alder Bay"}, {"address": "N7 Wharf", "city": "9-Alder Bay"}


def test_history_equals_the_gate_of_each_build(spark):
    incidents = [
        {"id": "a", "action_taken_primary": "11 - Hose", "incident_date": dt.date(2025, 1, 1), **ONE},
        {"id": "b", "primary_situation": "32 - Smoke", "incident_date": dt.date(1900, 1, 1)}, {"id": "c", "primary_situation": "32 - Smoke"}]
    stored = spark.createDataFrame([[r.get(c) for c in RAW_COLUMN_NAMES] for r in incidents], RAW_SCHEMA)
    # Made-up runs: labels, places and dates come to conflict and are corrected; run 2 failed, run 4 brought nothing, run 6 is not built.
    brought = {
        1: [{"id": "d", "action_taken_other": "11 - Water", **OTHER}, {"id": "e", "incident_date": "2026-02-01T00:00:00"}],
        2: [{"id": "c", "primary_situation": "32 - Fumes"}, {"id": "f", "action_taken_secondary": "99 - Odd"}],
        3: [{"id": "g", "primary_situation": "32 - Haze"}], 4: [],
        5: [{"id": "d", "action_taken_other": "11 - Hose", "address": "Elsewhere", "city": None}, {"id": "c", "primary_situation": "UU - Unknown"}],
        6: [{"id": "h", "incident_date": "2026-02-01T00:00:00"}]}
    rows = [(run, 0, i, AT, json.dumps({"data_loaded_at": f"2026-01-{run:02d}T00:00:00"} | r)) for run, x in brought.items() for i, r in enumerate(x)]
    validated = validated_feed(spark.createDataFrame(rows + rows[:2], FEED_SCHEMA))
    log = spark.createDataFrame([(run, dt.date(2026, 1, run), 1, AT, AT, "failed" if run == 2 else "success", "incremental", None, None, None)
                                 for run in range(1, 6)], FETCH_LOG_SCHEMA)
    got = {(r.run_id, r.check_name): r for r in check_history(stored, validated, log).collect()}
    assert len(got) == 48
    before = {}
    for build in (1, 3, 4, 5):
        raw = upsert_batches(stored, valid_records(validated).where(f"run_id <= {build}"), RAW_COLUMN_NAMES)
        want = {r.check_name: r.failures for r in quality_gate(StarSchema.from_raw(spark, raw)).collect()}
        assert {x: got[build, x].failures for x in CHECK_NAMES} == want
        assert all(got[build, x].change == (want[x] - before[x] if before else None) for x in CHECK_NAMES)
        assert all(got[build, x].passed == (want[x] == 0) for x in CHECK_NAMES)
        before = want
    assert got[1, "actions.id.unique"].failures == 1 and got[5, "actions.id.unique"].failures == 0
