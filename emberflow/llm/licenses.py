"""Licence notices in texts by a trained paragraph classifier.

The classifier is a logistic regression over the words and word pairs that
standard notices use. It learns each licence family from its notices, alone and
amid other text, and the class of unknown paragraphs from the corpus itself. A
predicted family counts only if the paragraph also holds enough of the word
pairs of one of the family's notices. Paragraphs are single lines and, for
notices wrapped at any usual width, lines joined with what follows them.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberflow.storage import cut_lineage

# Notices by which licences are commonly declared.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("Apache", "Licensed under the Apache License, Version 2.0."),
    ("Apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("LGPL", "Licensed under the GNU Lesser General Public License."),
    ("AGPL", "Licensed under the GNU Affero General Public License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("BSD", "Licensed under the BSD 3-Clause License."),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC BY", "Licensed under CC BY 4.0."),
    ("CC BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0", "Dedicated to the public domain under CC0 1.0."),
    ("Reserved", "All rights reserved."),
)
FAMILIES = tuple(dict.fromkeys(family for family, _ in NOTICES))
# Paragraphs of the corpus from which the unknown class is learnt, at most, and notices put amid each number of them.
UNKNOWN_PARAGRAPHS = 4000
EMBEDDED = 40
# Share of a notice's word pairs that a paragraph must hold, and least probability of the family.
CONFIRMED = 0.6
CERTAIN = 0.5
# Lines that are joined to a line, and characters of them: more than the longest notice has.
JOINED_LINES = 7
JOINED_CHARS = 300


def _grams(text: Column) -> Column:
    """The distinct words of a text in lower case, and its pairs of neighbouring words."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda x: x != "")
    pairs = lambda w: F.when(F.size(w) > 1, F.zip_with(
        F.slice(w, F.lit(1), F.size(w) - 1), F.slice(w, F.lit(2), F.size(w) - 1), lambda a, b: F.concat(a, F.lit(" "), b))
    ).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.flatten(F.transform(F.array(words), lambda w: F.concat(w, pairs(w)))))


def _paragraphs(documents: DataFrame) -> DataFrame:
    """(doc_id, paragraph): the lines of every text that hold something."""
    return documents.select(F.col("doc_id"), F.explode(F.split(F.col("text").cast("string"), "\n")).alias("paragraph")).where(
        "trim(paragraph) != ''")


def _known_grams(text: Column, known: list[str]) -> Column:
    """What ``_grams`` gives, of ``known`` words and pairs of them only."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda x: x != "")
    pairs = lambda w: F.zip_with(w, F.slice(w, 2, 1 << 30), lambda a, b: F.when(
        a.isin(known) & b.isin(known), F.concat(a, F.lit(" "), b)))
    return F.array_distinct(F.flatten(F.transform(F.array(words), lambda w: F.concat(
        F.filter(w, lambda x: x.isin(known)), F.array_compact(pairs(w))))))


def _passages(documents: DataFrame, known: list[str]) -> DataFrame:
    """(row, doc_id, at, joined, grams): each line that holds a word, alone, and its end joined with the beginning of what follows."""
    lines = F.filter(F.split(F.col("text").cast("string"), "\n"), lambda x: x.rlike(r"[\p{L}\p{N}]"))
    after = lambda i: F.substring(F.array_join(F.slice("lines", i + 2, JOINED_LINES), " "), 1, JOINED_CHARS)
    both = F.flatten(F.transform("lines", lambda x, i: F.array(
        F.struct(i.alias("at"), F.lit(False).alias("joined"), x.alias("paragraph")),
        F.struct(i.alias("at"), F.lit(True).alias("joined"),
                 F.concat(F.substring(x, -JOINED_CHARS, JOINED_CHARS), F.lit(" "), after(i)).alias("paragraph")))))
    # Built within the generator, the grams are not computed again by a filter on them.
    grams = F.transform(both, lambda x: F.struct(x["at"].alias("at"), x["joined"].alias("joined"),
                                                 _known_grams(x["paragraph"], known).alias("grams")))
    return documents.select("doc_id", lines.alias("lines")).withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", F.inline(grams))


def _notices_once(found: DataFrame) -> DataFrame:
    """``found`` without joined lines whose notice a line has alone, or a later joining has as well."""
    line = Window.partitionBy("row", "family").orderBy("at")
    alone = F.max(~F.col("joined")).over(line.rangeBetween(0, JOINED_LINES))
    later = F.max("joined").over(line.rangeBetween(1, JOINED_LINES))
    return found.withColumns({"alone": alone, "later": F.coalesce(later, F.lit(False))}).where("not joined or not (alone or later)")


def fit_families(documents: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """The classifier, and the notices as (family, grams, pairs)."""
    spark = documents.sparkSession
    notices = cut_lineage(spark.createDataFrame(NOTICES, "family string, notice string").select(
        "family", "notice", _grams(F.col("notice")).alias("grams")))
    vocabulary = sorted(row.gram for row in notices.select(F.explode("grams").alias("gram")).distinct().collect())
    telling = F.array(*[F.lit(x) for x in vocabulary if " " in x])
    plain = cut_lineage(
        _paragraphs(documents.orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id", "text").limit(UNKNOWN_PARAGRAPHS))
        .withColumn("grams", _grams(F.col("paragraph")))
        .orderBy(F.xxhash64("doc_id", "paragraph")).limit(UNKNOWN_PARAGRAPHS))
    unknown = plain.where(F.size(F.array_intersect("grams", telling)) < 2).select(F.lit(float(len(FAMILIES))).alias("class"), "grams")
    amid = plain.where(F.size("grams") < 400).limit(EMBEDDED).select(F.col("grams").alias("around"))
    number = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")).cast("double") - 1
    alone = notices.select(number.alias("class"), "grams")
    # A fixed number of notices meets a fixed number of paragraphs.
    embedded = notices.join(F.broadcast(amid), F.size("around") > 0).select(
        number.alias("class"), F.array_union("grams", "around").alias("grams"))
    counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="grams", outputCol="features")
    counter.setBinary(True)
    rows = alone.unionByName(embedded).unionByName(unknown)
    weighted = cut_lineage(rows.withColumn("weight", F.when(F.col("class") < len(FAMILIES), F.lit(5.0)).otherwise(F.lit(1.0))))
    model = LogisticRegression(labelCol="class", weightCol="weight", family="multinomial", regParam=1e-3, maxIter=60,
                               probabilityCol="chances").fit(counter.transform(weighted))
    return PipelineModel([counter, model]), notices


def find_licenses(documents: DataFrame) -> DataFrame:
    """(doc_id, licenses, n_notices, certainty) for every doc_id in ``documents`` (doc_id, text).

    ``licenses`` are the families declared in the text, in order, ``n_notices``
    the paragraphs that declare one and ``certainty`` the highest probability
    among them, null without any. Null and empty texts declare nothing. Rows
    with the same doc_id are one document; further columns are ignored.
    """
    model, notices = fit_families(documents)
    pairs = {}
    for row in notices.collect():
        pairs.setdefault(row.family, []).append([x for x in row.grams if " " in x])
    # Every notice has a pair of words, so a paragraph without any of their pairs declares nothing.
    telling = sorted({x for texts in pairs.values() for notice in texts for x in notice})
    known_words = sorted({word for x in telling for word in x.split(" ")})
    scored = model.transform(_passages(documents, known_words).where(F.exists("grams", lambda x: x.isin(telling))))
    known = scored.where(F.col("prediction") < len(FAMILIES)).select(
        "row", "doc_id", "at", "joined", "grams", F.try_element_at(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int") + 1).alias("family"),
        F.array_max(F.slice(vector_to_array("chances"), 1, len(FAMILIES))).alias("certainty"))
    held = lambda notice: F.size(F.array_intersect("grams", F.array(*map(F.lit, notice)))) >= CONFIRMED * len(notice)
    confirmed = F.lit(False)
    for family, texts in pairs.items():
        for notice in texts:
            confirmed = confirmed | ((F.col("family") == family) & held(notice))
    found = _notices_once(known.where((F.col("certainty") >= CERTAIN) & confirmed)).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("family")).alias("licenses"), F.count(F.lit(1)).alias("n_notices"),
        F.max("certainty").alias("certainty"))
    return documents.select("doc_id").distinct().join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"), "certainty")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document declares."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
