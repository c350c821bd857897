"""Prepares a corpus in stages: quality, toxicity, near-duplicates, language mix, tokens.

Each stage takes (spark, docs, tables_dir) and gets all rows that the one
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm import byte_pieces, mixing, near_duplicates, repetition, toxicity
from emberflow.storage import new_run_dir


def _unused(name: str, docs: DataFrame) -> str:
    """``name``, followed by as many underscores as it takes to differ from the columns of ``docs``."""
    taken = {x.lower() for x in docs.columns}
    while name in taken:
        name += "_"
    return name


def _chosen(docs: DataFrame, judge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` returns.

    ``judge`` gets the texts (doc_id, text) under a number for each row, and
    those numbers with the documents' own ids (row, doc_id), so that a verdict
    concerns one row, also where doc_ids are null or repeated. ``docs`` must
    be stored, or rows would be numbered differently when they are read again.
    """
    row = _unused("row", docs)
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    chosen = judge(numbered.select(F.col(row).alias("doc_id"), "text"), numbered.select(F.col(row).alias("row"), "doc_id"))
    return numbered.join(chosen.select(F.col("doc_id").alias(row)), row, "left_semi").select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that meet the quality rules; null and empty texts do not."""
    return _chosen(docs, lambda texts, _: repetition.text_quality(texts).where("kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents not predicted to be toxic, as learnt from the labels of those that are here; all, if none is labelled toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")

    def clean(texts: DataFrame, rows: DataFrame) -> DataFrame:
        labelled = rows.join(labels, "doc_id").select(F.col("row").alias("doc_id"), "toxic")
        return toxicity.score_toxicity(texts, labelled).where("predicted = 0")

    return _chosen(docs, clean)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and all without words."""
    return _chosen(docs, lambda texts, _: near_duplicates.near_duplicate_groups(texts).where("kept"))


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the language shares ask for; once, if no language is known."""
    labelled = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    return mixing.mix(docs, labelled, mixing.LANGUAGE_SHARES)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' columns with the ids of their texts, and whether these decode to the text again.

    A null text has no ids. The new columns are ``ids`` and ``restored``, with
    underscores added if the documents have such columns already.
    """
    codec = byte_pieces.codec_from(os.path.join(os.environ["TOKENIZER_DIR"], byte_pieces.RANK_FILE))
    ids, restored = _unused("ids", docs), _unused("restored", docs)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn(ids, byte_pieces.encode_column(text, codec)).withColumn(
        restored, byte_pieces.decode_column(F.col(ids), codec) == text.cast("binary"))


STAGES = [
    ("quality rules", drop_poor),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_copies),
    ("language mix", mix_languages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    out = new_run_dir(spark, f"corpus-{uuid.uuid4().hex[:8]}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
