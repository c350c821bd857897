"""Landed JSON page files, NaN clean-up and published tables."""

import json
import math
import uuid

import pytest

from emberflow.functions.numeric import nan_to_null
from emberflow.sources.feed import read_json_pages, validate_feed
from emberflow.storage import publish


def test_json_pages_read_as_landed_rows(spark, tmp_path):
    # Two made-up pages of one run; the second holds a record without an id.
    pages = {
        "2025120201-0.json": [{"id": "10", "battalion": "B01", "point": {"type": "Point", "coordinates": [1.5, 2.5]}},
                              {"id": "20", "number_of_alarms": "2"}],
        "2025120201-1.json": [{"battalion": "B02"}],
    }
    for name, records in pages.items():
        (tmp_path / name).write_text(json.dumps(records))
    rows = read_json_pages(spark, str(tmp_path)).orderBy("page_no", "row_no").collect()
    assert [(r.run_id, r.page_no, r.row_no) for r in rows] == [(2025120201, 0, 0), (2025120201, 0, 1), (2025120201, 1, 0)]
    assert json.loads(rows[0].record)["point"]["coordinates"] == [1.5, 2.5]
    checked = {r.row_no + 10 * r.page_no: r.reason for r in validate_feed(read_json_pages(spark, str(tmp_path))).collect()}
    assert checked == {0: None, 1: None, 10: "missing_id"}


def test_nan_to_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c")], "x double, s string")
    got = [tuple(r) for r in nan_to_null(df).collect()]
    assert got == [(1.0, "a"), (None, "b"), (None, "c")]
    assert not any(isinstance(v, float) and math.isnan(v) for r in got for v in r)


def test_a_failed_write_leaves_readers_the_old_table(spark):
    name = f"core.kept_{uuid.uuid4().hex[:8]}"
    publish(spark.range(3), name)
    with pytest.raises(Exception, match="made to fail"):
        publish(spark.range(9).selectExpr("IF(id = 5, raise_error('made to fail'), id) AS id"), name)
    assert spark.table(name).count() == 3
    assert publish(spark.range(4), name).count() == 4
    assert publish(spark.range(2).withColumnRenamed("id", "other"), name).columns == spark.table(name).columns == ["other"]
