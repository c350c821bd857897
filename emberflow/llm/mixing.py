"""Mixing texts so that domains reach target shares of all tokens.

A classifier learnt from labelled texts gives each text a probability for every
domain. Each text then gets a rate, the number of times it should occur, such
that the expected tokens per domain come as close as possible, in least
squares, to their targets. Rates start at 1 and are found by projected gradient
steps: a step needs only one sum per domain over all texts, and moves each
text's rate on its own, never below 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.storage import cut_lineage

# Labelled texts per domain that the classifier learns from, at most.
LABELLED_TEXTS = 500
FEATURES = 1 << 13
SPACE = r"[\x20\x09-\x0D]+"
# Steps go on while they lower the squared distance from the targets by more than this share.
IMPROVEMENT = 1e-3
# Shares of tokens wanted of each language.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def fit_domains(labelled: DataFrame, domains: Sequence[str]) -> PipelineModel | None:
    """A classifier of ``text`` learnt from ``labelled`` (doc_id, text, domain); classes are numbered as in ``domains``.

    None if no row is labelled with one of them.
    """
    ids = labelled.select("doc_id", "domain").where("doc_id is not null")
    picked = reduce(DataFrame.unionByName, [
        ids.where(F.col("domain") == name).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS)
        .select("doc_id", F.lit(float(number)).alias("_class"))
        for number, name in enumerate(domains)
    ])
    texts = labelled.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    rows = cut_lineage(texts.join(F.broadcast(picked), "doc_id"))
    if rows.isEmpty():
        return None
    stages = [
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=SPACE),
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="_counts", labelCol="_class", probabilityCol="_chances", family="multinomial",
                           regParam=0.01, maxIter=30),
    ]
    return Pipeline(stages=stages).fit(rows)


def with_chances(documents: DataFrame, model: PipelineModel | None, domains: Sequence[str]) -> DataFrame:
    """_row, a row of ``documents``, with _tokens, the number of words, and _chances, an array with a probability per domain."""
    texts = documents.select(F.struct("*").alias("_row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("_text"))
    tokens = F.size(F.filter("_words", lambda x: x != "")).cast("double").alias("_tokens")
    if model is None:
        words = texts.withColumn("_words", F.split("_text", SPACE))
        return words.select("_row", tokens, F.array(*[F.lit(0.0) for _ in domains]).alias("_chances"))
    chances = vector_to_array("_chances")
    # Classes beyond the last one seen in training are missing from the vector.
    every = F.array(*[F.coalesce(F.try_element_at(chances, F.lit(k + 1)), F.lit(0.0)) for k in range(len(domains))])
    return model.transform(texts).select("_row", tokens, every.alias("_chances"))


def _rate(steps: Sequence[Sequence[float]]) -> Column:
    """The rate after the given steps, each a slope per domain."""
    if not steps:
        return F.lit(1.0)
    slopes = F.array(*[F.array(*map(F.lit, step)) for step in steps])
    slope = lambda step: F.aggregate(F.zip_with("_chances", step, lambda p, g: p * g), F.lit(0.0), lambda a, x: a + x)
    return F.aggregate(slopes, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - slope(step)))


def solve_rates(chances: DataFrame, shares: Sequence[float]) -> list[list[float]]:
    """The gradient steps that bring expected tokens per domain to ``shares`` of all; ``chances`` has _tokens and _chances."""
    numbers = range(len(shares))

    def tokens(rate: Column) -> list[float]:
        sums = chances.agg(*[F.sum(rate * F.col("_tokens") * F.col("_chances")[k]).alias(str(k)) for k in numbers]).first()
        return [sums[k] or 0.0 for k in numbers]

    present = tokens(F.lit(1.0))
    goals = [sum(present) * share / sum(shares) for share in shares]
    scale = [max(x, 1.0) for x in present]
    steps: list[list[float]] = []
    now, distance = present, float("inf")
    while True:
        off = [a - b for a, b in zip(now, goals, strict=True)]
        squares = sum(x * x / s for x, s in zip(off, scale, strict=True))
        if squares >= distance * (1 - IMPROVEMENT) or squares <= 1e-9 * sum(goals):
            return steps
        distance = squares
        steps.append([x / s for x, s in zip(off, scale, strict=True)])
        now = tokens(_rate(steps))


def document_rates(documents: DataFrame, labelled: DataFrame, shares: Mapping[str, float]) -> DataFrame:
    """(doc_id, n_tokens, chances, rate) for every row of ``documents`` (doc_id, text).

    ``labelled`` has doc_id, text and domain; ``shares`` gives each domain's
    target share. ``chances`` maps domains to probabilities. Null and empty
    texts have no tokens and keep a rate by their chances. Domains without any
    labelled text have probability 0; without any labelled text at all, every
    rate is 1. Repeated rows get equal rates; further columns are ignored.
    """
    domains = list(shares)
    model = fit_domains(labelled, domains)
    narrow = cut_lineage(with_chances(documents.select("doc_id", "text"), model, domains).select(
        "_row.doc_id", "_tokens", "_chances"))
    steps = solve_rates(narrow, list(shares.values()))
    return narrow.select("doc_id", F.col("_tokens").cast("long").alias("n_tokens"),
                         F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("_chances")).alias("chances"),
                         _rate(steps).alias("rate"))


def mix(documents: DataFrame, labelled: DataFrame, shares: Mapping[str, float]) -> DataFrame:
    """``documents`` with each row as often as its rate says: the whole part, and once more by chance of the rest.

    The chance depends on doc_id and text alone, so a repeated run gives the
    same rows, and repeated rows occur equally often. Without labelled texts
    every row occurs once. Further columns may have any names.
    """
    domains = list(shares)
    model = fit_domains(labelled, domains)
    scored = cut_lineage(with_chances(documents, model, domains))
    steps = solve_rates(scored.select("_tokens", "_chances"), list(shares.values()))
    part = F.pmod(F.xxhash64("_row.doc_id", "_row.text", F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    times = F.floor(_rate(steps) + part).cast("int")
    return scored.where(times > 0).select("_row", F.explode(F.array_repeat(F.lit(0), times))).select("_row.*")


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate of every document for LANGUAGE_SHARES; languages are learnt from the documents' own marks."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return document_rates(documents, documents.select("doc_id", "text", F.col("lang").alias("domain")), LANGUAGE_SHARES)
