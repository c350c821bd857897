"""Feed validation, keyed upserts and feed audits against a plain-Python statement of the rules."""

import datetime as dt
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from emberflow.operators.upsert import upsert_batches
from emberflow.plans import ingest
from emberflow.schema import CURRENT_STATE_COLUMNS, FEED_SCHEMA, RAW_COLUMN_NAMES, RAW_SCHEMA
from emberflow.sources.feed import quarantine, unknown_fields, validate_feed
from emberflow.sources.tables import read_feed, read_fetch_log, read_incidents
from feed_rules import apply_runs, validate


def _landed(tables_dir):
    return duckdb.sql(
        f"SELECT run_id, page_no, row_no, record FROM '{os.path.join(tables_dir, 'incident_feed.parquet')}'"
    ).fetchall()


def _stored(tables_dir):
    con = duckdb.connect()
    rows = con.execute(f"SELECT * FROM '{os.path.join(tables_dir, 'incidents.parquet')}'").fetchall()
    return {r[2]: dict(zip(RAW_COLUMN_NAMES, r)) for r in rows}


def _norm(row: dict) -> tuple:
    out = []
    for c in CURRENT_STATE_COLUMNS:
        v = row[c]
        if c == "point" and v is not None:
            v = json.dumps(json.loads(v) if isinstance(v, str) else v, sort_keys=True)
        elif hasattr(v, "normalize"):
            v = float(v)
        out.append(v)
    return tuple(out)


def test_quarantine_matches_rules(spark, odd):
    want = {}
    for run, page, row, rec in set(_landed(odd)):
        reason, field, _, _ = validate(rec)
        if reason:
            want[(run, page, row)] = (reason, field)
    got = {(r.run_id, r.page_no, r.row_no): (r.reason, r.field)
           for r in quarantine(validate_feed(read_feed(spark, odd))).collect()}
    assert got == want
    assert {r for r, _ in want.values()} == {"malformed_json", "missing_id", "bad_value"}


def test_made_up_bad_records(spark):
    # Records made up for the test: each breaks one validation rule.
    records = [
        '{"id": "1", "exposure_number": "two"}',
        '{"id": "2", "estimated_property_loss": "1,250.00"}',
        '{"id": "3", "alarm_dttm": "2025-02-30T00:00:00"}',
        '{"id": "4", "estimated_property_loss": "1.12345"}',
        '{"id": "  "}',
        '{"id": "6", "point": "not an object"}',
        '{"id": "7", "alarm_dttm": "2025-12-03T14:22:05.000", "exposure_number": null, "extra": 1}',
        '{"id": "8"',
        '[1, 2]',
        '{"id": "9", "exposure_number": "1.5", "estimated_property_loss": "x"}',
    ]
    feed = spark.createDataFrame(
        [(1, 0, i, dt.datetime(2025, 12, 2), r) for i, r in enumerate(records)], FEED_SCHEMA)
    got = {r.row_no: (r.reason, r.field) for r in quarantine(validate_feed(feed)).collect()}
    assert got == {
        0: ("bad_value", "exposure_number"), 1: ("bad_value", "estimated_property_loss"),
        2: ("bad_value", "alarm_dttm"), 3: ("bad_value", "estimated_property_loss"),
        4: ("missing_id", None), 5: ("bad_value", "point"), 7: ("malformed_json", None),
        8: ("malformed_json", None), 9: ("bad_value", "exposure_number"),
    }


@pytest.mark.parametrize("with_stored", [False, True])
def test_upsert_matches_rules(spark, odd, with_stored):
    stored = _stored(odd) if with_stored else {}
    want = {k: _norm(v) for k, v in apply_runs(stored, _landed(odd)).items()}
    current = read_incidents(spark, odd) if with_stored else None
    got_df = upsert_batches(current, ingest.valid_records(ingest.validated_feed(read_feed(spark, odd))), RAW_COLUMN_NAMES)
    got = {r["id"]: _norm(r.asDict()) for r in got_df.select(*CURRENT_STATE_COLUMNS).collect()}
    assert len(got) == len(want)
    assert got == want


def _batch(spark, run, rows, columns):
    """Landed records naming only ``columns``, as the validated feed presents them."""
    data = []
    for row_no, values in enumerate(rows):
        full = {c: None for c in RAW_COLUMN_NAMES}
        full.update(values)
        data.append((run, 0, row_no, *[full[c] for c in RAW_COLUMN_NAMES], *[c in columns for c in RAW_COLUMN_NAMES]))
    schema = "run_id bigint, page_no int, row_no int, " + ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields) + ", " + ", ".join(
        f"has_{c} boolean" for c in RAW_COLUMN_NAMES)
    return spark.createDataFrame(data, schema)


def test_change_sequence(spark):
    t1, t2, t3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    cols = {"id", "battalion", "number_of_alarms", "data_loaded_at"}
    view = ["id", "battalion", "number_of_alarms", "data_loaded_at"]

    def apply(current, records):
        out = upsert_batches(current, records, RAW_COLUMN_NAMES)
        return spark.createDataFrame(out.collect(), RAW_SCHEMA)

    def rows(df):
        return sorted((tuple(r) for r in df.select(*view).collect()), key=lambda r: r[0])

    first = _batch(spark, 1, [dict(id="a", battalion="B01", number_of_alarms=1, data_loaded_at=t1),
                              dict(id="b", battalion="B02", number_of_alarms=1, data_loaded_at=t1)], cols)
    table = apply(None, first)
    assert rows(table) == [("a", "B01", 1, t1), ("b", "B02", 1, t1)]
    second = _batch(spark, 2, [dict(id="a", battalion=None, number_of_alarms=2, data_loaded_at=t2),
                               dict(id="c", battalion="B03", number_of_alarms=1, data_loaded_at=t2)], cols)
    table = apply(table, second)
    expected = [("a", None, 2, t2), ("b", "B02", 1, t1), ("c", "B03", 1, t2)]
    assert rows(table) == expected
    assert rows(apply(table, second)) == expected, "a replayed batch changes nothing"
    partial = _batch(spark, 3, [dict(id="b", number_of_alarms=3, data_loaded_at=t3)], cols - {"battalion"})
    table = apply(table, partial)
    assert rows(table) == [("a", None, 2, t2), ("b", "B02", 3, t3), ("c", "B03", 1, t2)]
    stale = _batch(spark, 4, [dict(id="b", battalion="B09", number_of_alarms=9, data_loaded_at=t1)], cols)
    assert rows(apply(table, stale)) == rows(table)
    cursor = "2024-01-03T00:00:00"
    from emberflow.plans.profiles import changes_since
    assert changes_since(table, cursor).count() == 0
    assert [r.id for r in ingest.since_high_water(table, table).collect()] == ["b"]


def test_empty_batch_changes_nothing(spark, odd, tmp_path):
    # A made-up feed holding only a malformed record: nothing valid to apply.
    feed = spark.createDataFrame([(1, 0, 0, dt.datetime(2025, 12, 2), '{"id": "1"')], FEED_SCHEMA)
    stored = read_incidents(spark, odd)
    result = ingest.load_feed(spark, stored, feed, str(tmp_path / "load"))
    assert not result.changed
    assert result.raw is stored
    assert result.quarantined.count() == 1
    assert not (tmp_path / "load" / "raw_incidents").exists()


def test_load_publishes_table_then_cursor(spark, sf001, tmp_path):
    result = ingest.load_feed(spark, read_incidents(spark, sf001), read_feed(spark, sf001), str(tmp_path / "load"))
    assert result.changed
    cursor = result.cursor.first()
    assert cursor.cursor == result.raw.agg(F.max("data_loaded_at")).first()[0]
    assert cursor.cursor_text.startswith(cursor.cursor.strftime("%Y-%m-%dT%H:%M:%S"))
    assert len(result.raw.columns) == 66


def test_unknown_fields(spark, odd):
    want = {}
    for run, _, _, rec in _landed(odd):
        reason, _, _, _ = validate(rec)
        if reason == "malformed_json":
            continue
        for k in set(json.loads(rec)) - set(RAW_COLUMN_NAMES):
            want[(run, k)] = want.get((run, k), 0) + 1
    got = {(r.run_id, r.field): r.rows for r in unknown_fields(read_feed(spark, odd)).collect()}
    assert got == want


def test_duplicate_deliveries(spark, odd):
    landed = _landed(odd)
    runs = sorted({r[0] for r in landed})
    first = {}
    for run, _, _, rec in sorted(landed):
        first.setdefault(rec, run)
    want = {}
    for run in runs:
        rows = [x for x in landed if x[0] == run]
        texts = {x[3] for x in rows}
        want[run] = (len(rows), len(rows) - len({(x[1], x[2]) for x in rows}), len(texts),
                     sum(1 for t in texts if first[t] < run))
    got = {r.run_id: (r.landed, r.repeated_landings, r.distinct_records, r.redelivered)
           for r in ingest.duplicate_deliveries(read_feed(spark, odd)).collect()}
    assert got == want


def test_run_ledger_counts(spark, odd):
    feed = read_feed(spark, odd)
    ledger = ingest.run_ledger(read_fetch_log(spark, odd), feed, ingest.validated_feed(feed),
                               read_incidents(spark, odd))
    rows = {r.run_id: r for r in ledger.collect()}
    log_runs = {r[0] for r in duckdb.sql(f"SELECT run_id FROM '{odd}/fetch_log.parquet'").fetchall()}
    assert set(rows) == log_runs
    landed = _landed(odd)
    stored_ids = set(_stored(odd))
    seen = set()
    for run in sorted(log_runs):
        mine = {(p, n): rec for r, p, n, rec in landed if r == run}
        valid_ids = set()
        for rec in mine.values():
            reason, _, values, _ = validate(rec)
            if not reason:
                valid_ids.add(values["id"])
        r = rows[run]
        assert r.landed == sum(1 for x in landed if x[0] == run)
        assert r.positions == len(mine)
        assert r.valid + r.quarantined == r.positions
        assert r.distinct_ids == len(valid_ids)
        assert r.new_ids == len(valid_ids - stored_ids - seen)
        seen |= valid_ids


def test_checked_feed_is_a_table_of_columns(spark):
    # Made-up record; a consumer that needs one column must not read all of them.
    checked = ingest.validated_feed(spark.createDataFrame([(1, 0, 0, dt.datetime(2026, 1, 1), '{"id": "a"}')], FEED_SCHEMA))
    assert checked.select("id").collect() == [("a",)]
    assert checked.inputFiles()
