"""Every stage of the corpus pipeline on made-up odd rows: repeated and null ids, clashing columns, empty tables."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, row int, domain string, prediction double, _words string, ids string"


@pytest.fixture
def tables(spark, tmp_path):
    labels = [(1, 0), (2, 0), (90, 1), (None, 1), (3, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def rows(spark, texts):
    """Rows under the doc_ids that ``texts`` names, with columns that operators could confuse with their own."""
    return spark.createDataFrame([(i, text, "en", 7, "x", 0.5, "w", "mine") for i, text in texts], COLUMNS)


def text(seed):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randint(0, 9999)}" for _ in range(80))


def test_stages_judge_rows_not_ids(spark, tables):
    docs = rows(spark, [(1, text(1)), (1, text(1)), (2, text(2)), (2, "short"), (None, text(3)), (None, text(4)), (5, None), (6, "")])
    docs.write.parquet(f"{tables}/docs")
    docs = spark.read.parquet(f"{tables}/docs")
    texts = lambda found: sorted((x.text or "") for x in found.collect())
    good = sorted([text(1), text(1), text(2), text(3), text(4)])
    poor, toxic, copies, mixed, tokens = [stage(spark, docs, tables) for _, stage in corpus_pipeline.STAGES]
    assert texts(poor) == good
    assert texts(toxic) == sorted(["", "", "short", *good])
    assert texts(copies) == sorted(["", "", "short", *map(text, (1, 2, 3, 4))])
    assert set(texts(mixed)) <= set(texts(docs))
    assert all(x.columns == docs.columns for x in (poor, toxic, copies, mixed))
    found = tokens.collect()
    assert len(found) == 8 and all(x.restored and x.ids == "mine" and bool(x.ids_) == bool(x.text) for x in found)


def test_stages_take_empty_tables(spark, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, rows(spark, []), tables).count() == 0
