"""Stored tables that successive loads continue from, checked against the rules in plain Python."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from emberflow.operators.keyed_table import KeyedTable
from emberflow.plans.daily_loads import LandedRuns, merge_fact, resume_loads, table_drift
from emberflow.plans.dimensions import incident_fact
from emberflow.plans.staging import stage
from emberflow.schema import FACT_COLUMNS, FEED_SCHEMA, RAW_COLUMN_NAMES, RAW_SCHEMA
from feed_rules import apply_runs

AT = dt.datetime(2026, 1, 1)


def made_up_feed(runs):
    """Made-up records of a few incidents: ties, old stamps, missing stamps, omitted fields and a bad number."""
    rng = random.Random(8)
    rows = []
    for run in runs:
        for row in range(12):
            record = {"id": f"i{rng.randrange(25)}", "city": f"{run}-{row}"}
            if rng.random() < 0.9:
                record["data_loaded_at"] = f"2026-01-{rng.randint(1, 9):02d}T00:00:00"
            if run % 2 and rng.random() < 0.7:
                record["battalion"] = rng.choice(["B01", None])
            if rng.random() < 0.1:
                record["number_of_alarms"] = "two"
            rows.append((run, row // 5, row % 5, AT, json.dumps(record)))
    return rows


def test_each_load_continues_from_the_stored_table(spark, tmp_path):
    first, later = made_up_feed([1, 2]), [*made_up_feed([3]), (4, 0, 0, AT, "not a record"), *made_up_feed([5])]
    root = str(tmp_path / "raw")
    stored = [{"id": f"i{i}", "city": "old", "data_loaded_at": dt.datetime(2026, 1, 3) if i % 3 else None} for i in range(10)]
    KeyedTable(spark, root).create(spark.createDataFrame([[r.get(c) for c in RAW_COLUMN_NAMES] for r in stored], RAW_SCHEMA), parts=5)
    landed = LandedRuns(spark, str(tmp_path / "landed"))
    state = {r["id"]: {c: r.get(c) for c in RAW_COLUMN_NAMES} for r in stored}
    for rows in (first, later):
        landed.land(spark.createDataFrame(rows, FEED_SCHEMA))
        # A new object knows nothing but the folder.
        for run, commit in resume_loads(KeyedTable(spark, root), landed):
            before = state
            state = apply_runs(state, [(r[0], r[1], r[2], r[4]) for r in rows if r[0] == run["run_id"]])
            stamps = lambda rows: max(r["data_loaded_at"] for r in rows.values() if r["data_loaded_at"])
            assert (commit.cursor_before, commit.cursor_after) == (stamps(before), stamps(state))
            assert (commit.inserted, commit.table_rows) == (len(state) - len(before), len(state))
            assert commit.replaced + commit.outdated <= 12 and (run["run_id"] != 4 or commit.replaced == commit.outdated == 0)
    got = {r.id: (r.city, r.battalion, r.data_loaded_at) for r in KeyedTable(spark, root).read().collect()}
    assert got == {k: (r["city"], r["battalion"], r["data_loaded_at"]) for k, r in state.items()}
    assert list(resume_loads(KeyedTable(spark, root), landed)) == []
    assert spark.read.parquet(landed.quarantine_path).where("run_id = 4").count() == 1


ROWS = "id string, city string, data_loaded_at timestamp_ntz"


def changes(spark, tmp_path, rows, schema=ROWS):
    path = str(tmp_path / f"changes-{len(os.listdir(tmp_path))}")
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.parquet(path)


def test_a_merge_rewrites_only_the_parts_it_touches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"))
    before = table.create(spark.createDataFrame([(f"k{i}", "a", AT) for i in range(200)], ROWS), parts=8)
    after = table.merge(changes(spark, tmp_path, [("k7", "b", AT)]))
    assert sum(a != b for a, b in zip(before.folders, after.folders, strict=True)) == 1
    assert table.read(before).where("city = 'b'").count() == 0 and table.read().where("city = 'b'").count() == 1
    assert table.read().count() == table.read().select("id").distinct().count() == 200


def test_a_failed_write_leaves_the_version_before(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"))
    table.create(spark.createDataFrame([("a", "old", AT), ("b", "old", None)], ROWS), parts=2)
    broken = changes(spark, tmp_path, [("a", "new", AT), ("c", "new", AT)])
    with pytest.raises(Exception, match="made to fail"):
        table.merge(broken, replaces="raise_error('made to fail') IS NULL")
    assert sorted(table.read().select("id", "city").collect()) == [("a", "old"), ("b", "old")]
    assert table.merge(broken).table_rows == 3


def test_the_fact_gains_a_column_and_drifts(spark, tmp_path):
    def raw(rows):
        return spark.createDataFrame([[dict(zip(("id", "action_taken_primary", "number_of_alarms", "data_loaded_at"), r, strict=True)).get(c)
                                       for c in RAW_COLUMN_NAMES] for r in rows], RAW_SCHEMA)

    day = lambda n: dt.datetime(2026, 1, n)
    fact = KeyedTable(spark, str(tmp_path / "fact"))
    fact.create(incident_fact(stage(raw([("a", "11 - Hose", 1, day(2)), ("b", None, 1, day(1)), ("c", None, 1, None)]))))
    # b is corrected with an old stamp, d arrives with one: both wait for a later stamp or a full refresh.
    now = raw([("a", "12 - Foam", 2, day(2)), ("b", "13 - Sand", 3, day(1)), ("c", None, 1, None), ("d", None, 1, day(1)), ("e", None, 1, day(4))])
    merge_fact(fact, now, ["action_taken_primary_id"], str(tmp_path / "merges"))
    stored = fact.read()
    assert stored.columns == [*FACT_COLUMNS, "action_taken_primary_id"]
    got = {r.id: (r.number_of_alarms, r.action_taken_primary_id) for r in stored.collect()}
    assert got == {"a": (2, "12"), "b": (1, None), "c": (1, None), "e": (1, None)}
    drift = table_drift(stored, incident_fact(stage(now)), FACT_COLUMNS)
    assert sorted(map(tuple, drift.collect())) == [
        ("b", "outdated", ["number_of_alarms"], day(1), day(1)), ("d", "missing", [], None, day(1))]
    assert table_drift(stored, stored.withColumn("city", F.lit(1)), FACT_COLUMNS).count() == 0


def test_a_merge_writes_only_the_rows_that_change(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"))
    table.create(spark.createDataFrame([(f"k{i}", "a", AT) for i in range(200)], ROWS))
    written = lambda: spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "table" / "data")).count()
    before = written()
    table.merge(changes(spark, tmp_path, [("k7", "b", AT), ("new", "b", None)]))
    table.merge(changes(spark, tmp_path, [("k7", "c", AT)]))
    assert written() == before + 3
    assert {r.id: r.city for r in table.read().where("city != 'a'").collect()} == {"k7": "c", "new": "b"}
    assert table.read().count() == 201


def test_rows_since_a_stamp_are_found_in_old_and_new_files(spark, tmp_path):
    day = lambda n: dt.datetime(2026, 1, n)
    table = KeyedTable(spark, str(tmp_path / "table"))
    table.create(spark.createDataFrame([("a", "1", day(1)), ("b", "1", day(3)), ("c", "1", None), ("d", "1", day(5))], ROWS))
    table.merge(changes(spark, tmp_path, [("a", "2", day(4)), ("b", "2", day(3)), ("e", "2", day(2))]))
    table.merge(changes(spark, tmp_path, [("b", "3", day(6))]))
    assert sorted((r.id, r.city) for r in table.read(since=day(4)).collect()) == [("a", "2"), ("b", "3"), ("d", "1")]
    assert sorted((r.id, r.city) for r in table.read().collect()) == [("a", "2"), ("b", "3"), ("c", "1"), ("d", "1"), ("e", "2")]


def test_records_of_one_file_are_checked_by_several_tasks(spark, tmp_path):
    landed = LandedRuns(spark, str(tmp_path / "landed"))
    landed.land(spark.createDataFrame(made_up_feed(range(1, 9)), FEED_SCHEMA).coalesce(1))
    files = {os.path.basename(x) for x in spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "landed" / "validated")).inputFiles()}
    assert len(files) > 1


def test_loads_in_a_row_read_the_commit_records_once(spark, tmp_path, monkeypatch):
    landed, raw = LandedRuns(spark, str(tmp_path / "landed")), KeyedTable(spark, str(tmp_path / "raw"))
    landed.land(spark.createDataFrame(made_up_feed([1, 2, 3]), FEED_SCHEMA))
    raw.create(spark.createDataFrame([], RAW_SCHEMA))
    read, latest = [], KeyedTable.latest
    monkeypatch.setattr(KeyedTable, "latest", lambda *given: read.append(1) or latest(*given))
    assert [commit.version for _, commit in resume_loads(raw, landed)] == [1, 2, 3]
    assert len(read) == 1
