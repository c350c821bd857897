"""Records and pages that must not load, and streams whose micro-batches cut runs."""

import datetime as dt
import json

import pytest

from emberflow.functions.geo import latitude, point_coordinates
from emberflow.operators.upsert import upsert_batches
from emberflow.plans.ingest import validated_feed
from emberflow.schema import FEED_SCHEMA, RAW_COLUMN_NAMES, RAW_SCHEMA
from emberflow.sources.feed import read_json_pages, valid_records, validate_feed
from emberflow.streaming.feed_stream import FeedStreamState, apply_micro_batch, current_table

AT = dt.datetime(2026, 1, 1)


def test_records_that_are_not_one_object_are_set_aside(spark):
    # Deliberately malformed records, made up for the test.
    texts = ['{"id":"1"} trailing', '{"id":"1"}{"id":"2"}', "{'id':'x'}", '{"id":" "}', '{"id":"1"}']
    feed = spark.createDataFrame([(1, 0, i, AT, x) for i, x in enumerate(texts)], FEED_SCHEMA)
    got = {r.row_no: r.reason for r in validate_feed(feed).select("row_no", "reason").collect()}
    assert got == {0: "malformed_json", 1: "malformed_json", 2: "malformed_json", 3: "missing_id", 4: None}


def test_an_unreadable_page_is_kept_as_a_bad_record(spark, tmp_path):
    (tmp_path / "7-0.json").write_text('[{"id":"1"}, {"id":')
    rows = validate_feed(read_json_pages(spark, str(tmp_path))).select("run_id", "reason").collect()
    assert [(r.run_id, r.reason) for r in rows] == [(7, "malformed_json")]


def test_an_oversized_coordinate_fails(spark):
    point = spark.createDataFrame([('{"coordinates": [-122.1, 1e30]}',)], "p string")
    with pytest.raises(Exception, match="OUT_OF_RANGE|CANNOT_CHANGE_DECIMAL"):
        point.select(latitude(point_coordinates("p"))).collect()


def test_micro_batches_that_cut_runs_equal_whole_runs(spark, tmp_path):
    def record(run, page, key, stamp):
        text = json.dumps({"id": key, "city": f"{run}-{page}", "data_loaded_at": f"2026-01-{stamp:02d}T00:00:00"})
        return run, page, 0, AT, text

    # Made-up runs: each micro-batch ends inside a run, and the last one brings a late page of the first run.
    batches = [
        [record(1, 0, "a", 1)], [record(1, 1, "b", 1), record(2, 0, "c", 2)], [record(2, 1, "d", 2), record(1, 2, "e", 1)],
    ]
    base, state = str(tmp_path / "base"), FeedStreamState(str(tmp_path / "state"))
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(base)
    for epoch, rows in enumerate(batches):
        apply_micro_batch(spark, state, base, spark.createDataFrame(rows, FEED_SCHEMA), epoch)
    streamed = current_table(spark, state, base).select("id", "city").collect()
    every = spark.createDataFrame([row for rows in batches for row in rows], FEED_SCHEMA)
    whole = upsert_batches(spark.read.parquet(base), valid_records(validated_feed(every)), RAW_COLUMN_NAMES).select("id", "city").collect()
    assert sorted(streamed) == sorted(whole)
    assert {r.id for r in streamed} == set("abcde")


def test_values_that_only_look_right_are_set_aside(spark):
    # Made-up records whose faults hide from a look at all values at once.
    good = r'{"id": "a", "number_of_alarms": "2", "point": {"coordinates": ["1", "2"]}, "incident_date": "2024-02-29T00:00:00"}'
    bad = {
        "number_of_alarms": r'{"id": "a", "number_of_alarms": "1\n2"}',
        "exposure_number": r'{"id": "a", "exposure_number": ""}',
        "city": r'{"id": "a", "city": true}',
        "address": r'{"id": "a", "address": ["x"], "city": "y"}',
        "point": r'{"id": "a", "other": {"point": {}}, "point": "{}"}',
        "incident_date": r'{"id": "a", "incident_date": "2023-02-29T00:00:00"}',
        "ems_units": r'{"id": "a", "ems_units": "x", "ems_units": "1"}',
    }
    rows = [(1, 0, i, AT, record) for i, record in enumerate([good, *bad.values()])]
    checked = validate_feed(spark.createDataFrame(rows, FEED_SCHEMA)).orderBy("row_no").collect()
    assert [r.field for r in checked] == [None, *bad]
    assert checked[0].number_of_alarms == 2 and checked[0].has_point and not checked[0].has_city
