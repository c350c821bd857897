"""Incident version history against replaying the feed run by run in plain Python."""

import os

import duckdb

from emberflow.plans import ingest
from emberflow.schema import RAW_COLUMN_NAMES
from emberflow.sources.tables import read_feed, read_incidents
from feed_rules import history_runs


def test_versions_match_run_by_run_replay(spark, sf001):
    con = duckdb.connect()
    stored = {r[2]: dict(zip(RAW_COLUMN_NAMES, r))
              for r in con.execute(f"SELECT * FROM '{os.path.join(sf001, 'incidents.parquet')}'").fetchall()}
    landed = con.execute(
        f"SELECT run_id, page_no, row_no, record FROM '{os.path.join(sf001, 'incident_feed.parquet')}'").fetchall()
    want = history_runs(stored, landed)
    got_rows = ingest.incident_versions(read_incidents(spark, sf001),
                                        ingest.validated_feed(read_feed(spark, sf001))).collect()
    got: dict = {}
    for r in got_rows:
        got.setdefault(r.id, []).append((r.version, r.data_loaded_at, r.run_id, list(r.changed_columns)))
    got = {k: sorted(v) for k, v in got.items()}
    assert set(got) == set(want)
    diffs = [k for k in want if got[k] != want[k]]
    assert not diffs, (diffs[:3], [(got[k], want[k]) for k in diffs[:2]])
    current = {r.id: (r.is_current, r.valid_to) for r in got_rows if r.is_current}
    assert len(current) == len(want)
