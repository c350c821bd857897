"""Generic operators on made-up rows, including a hot key holding a third of the rows."""

import datetime as dt

from pyspark.sql import functions as F

from emberflow.operators import components
from emberflow.operators.components import connected_components
from emberflow.operators.quality import duplicate_keys, orphan_keys, orphan_rows, primary_key_violations
from emberflow.operators.ranking import global_row_number
from emberflow.operators.upsert import upsert_batches


def test_global_row_number_matches_sorting(spark):
    rows = [(i, (i * 7919) % 13) for i in range(3000)] + [(3000 + i, 5) for i in range(1500)]
    df = spark.createDataFrame(rows, "id long, score int")
    got = global_row_number(df, [F.col("score").desc(), F.col("id")], "rank", partitions=7).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r.rank, r.id) for r in got) == [(i + 1, r[0]) for i, r in enumerate(want)]


def test_components_on_a_chain_and_a_hub(spark):
    chain = [(f"n{i:03d}", f"k{i}") for i in range(400)] + [(f"n{i + 1:03d}", f"k{i}") for i in range(400)]
    hub = [(f"h{i:03d}", "hot") for i in range(300)]
    lonely = [("z", None)]
    nodes = spark.createDataFrame([(n,) for n, _ in chain + hub + lonely], "node string").distinct()
    links = spark.createDataFrame([r for r in chain + hub if r[1] is not None], "node string, key string")
    got = {r.node: r.component for r in connected_components(nodes, links).collect()}
    assert {got[f"n{i:03d}"] for i in range(401)} == {"n000"}
    assert {got[f"h{i:03d}"] for i in range(300)} == {"h000"}
    assert got["z"] == "z"


def test_nodes_alone_with_their_keys_are_not_linked(spark, monkeypatch):
    linked, link_components = [], components.link_components
    monkeypatch.setattr(components, "link_components", lambda links: linked.extend(links.collect()) or link_components(links))
    memberships = spark.createDataFrame([("a", "1"), ("b", "1"), ("b", "2"), ("c", "3"), ("d", None)], "node string, key string")
    found = connected_components(memberships.select("node"), memberships).collect()
    assert sorted(map(tuple, found)) == [("a", "a"), ("b", "a"), ("c", "c"), ("d", "d")]
    assert {frozenset(link) for link in linked} == {frozenset("ab")}


def test_upsert_with_one_hot_id(spark):
    # Made-up records: a third of them are versions of one id inside one run.
    cols = ["id", "v", "stamp"]
    recs = [(1, 0, i, "hot", i, dt.datetime(2024, 1, 1, 0, 0, i % 60), True, True, True) for i in range(300)]
    recs += [(1, 0, 300 + i, f"id{i}", i, dt.datetime(2024, 1, 1), True, True, True) for i in range(600)]
    df = spark.createDataFrame(
        recs, "run_id long, page_no int, row_no int, id string, v int, stamp timestamp_ntz, "
              "has_id boolean, has_v boolean, has_stamp boolean")
    out = {r.id: r for r in upsert_batches(None, df, cols, stamp="stamp").collect()}
    assert len(out) == 601
    # Greatest stamp wins (second 59); among equal stamps the later row wins.
    assert out["hot"].v == max(i for i in range(300) if i % 60 == 59)


def test_upsert_takes_columns_named_alike_together(spark, capsys):
    # Made-up runs: the second never names w, its record for b is too old, and one stored row has no key.
    cols = ["id", "v", "w", "x", "y", "stamp"]
    at = lambda n: dt.datetime(2024, 1, n)
    stored = spark.createDataFrame(
        [("a", 0, 0, 0, 0, at(1)), ("b", 0, 0, 0, 0, at(5)), (None, 7, 7, 7, 7, at(1))], "id string, v int, w int, x int, y int, stamp timestamp_ntz")
    records = spark.createDataFrame(
        [(1, 0, 0, "a", 1, 1, 1, 1, at(2), *[True] * 6), (2, 0, 0, "a", 2, None, None, 2, at(3), True, True, False, True, True, True),
         (2, 0, 1, "b", 2, None, 2, 2, at(3), True, True, False, True, True, True)],
        "run_id long, page_no int, row_no int, id string, v int, w int, x int, y int, stamp timestamp_ntz, " + ", ".join(f"has_{c} boolean" for c in cols))
    after = upsert_batches(stored, records, cols, stamp="stamp")
    assert {tuple(r)[:5] for r in after.collect()} == {("a", 2, 1, None, 2), ("b", 0, 0, 0, 0), (None, 7, 7, 7, 7)}
    capsys.readouterr()
    after.groupBy().agg(*[F.max(c) for c in cols]).explain("extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    # One for the winners of a run, one for w and one for all other columns.
    assert optimized.count("max_by(") == 3


def test_checks_find_planted_faults(spark):
    # Made-up relations with one fault of each kind.
    loc = spark.createDataFrame([("k1", "a"), ("k1", "b"), (None, "c"), ("k2", "d")], "id string, x string")
    assert sorted(tuple(r) for r in duplicate_keys(loc, "id").collect()) == [("k1", 2)]
    assert sorted((tuple(r) for r in primary_key_violations(loc, "id").collect()), key=str) == [
        ("duplicate", "k1", 2), ("null", None, 1)]
    fact = spark.createDataFrame([("f1", "k1"), ("f2", "k9"), ("f3", None), ("f4", "k9")], "id string, loc string")
    assert sorted(r.id for r in orphan_rows(fact, "loc", loc, "id").collect()) == ["f2", "f4"]
    assert [tuple(r) for r in orphan_keys(fact, "loc", loc, "id").collect()] == [("k9", 2)]
