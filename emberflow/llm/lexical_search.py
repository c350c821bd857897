"""The documents that match each of many texts best, by weighted common terms.

A term is a run of letters and digits, only A to Z lower-cased. A document's
score for an item adds up, over the item's terms, the term's weight (higher for
terms in few documents) times its impact (higher the more often the document
holds it, lower the longer the document is). Scores are whole numbers.

Documents become vectors of impacts, scaled so that a score is an inner
product. Each task orders vectors by length and takes them in buckets from the
longest on. No vector of a bucket can score more than its greatest length times
the item's, so most items are done before the short vectors. Inside a bucket an
item's rarest terms are added up first; with the lengths of what is left of both
vectors they bound the score, and only vectors that can still reach the item's
best are scored in full. The scores to beat come from the longest vectors of the
whole corpus and grow in each task with what it finds.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberflow.llm.words import list_array, split_words, text_slices
from emberflow.storage import new_run_dir

TOP = 50
# Items whose terms and best scores are sent to the tasks at a time.
ITEMS_AT_ONCE = 1000
# Longest vectors of the corpus, whose scores the others have to beat.
FIRST_VECTORS = 4000
BUCKET = 2048
FOCUS_TERMS = 6
NO_ID = -(2**63)

_TERM = np.frombuffer(bytes(i if i >= 0x80 or chr(i).isalnum() else 0x20 for i in range(256)), dtype=np.uint8)
VECTOR_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"
HIT_SCHEMA = "item int, doc_id long, score long"


def text_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, hashes of all terms, text of each term) for runs of texts; null has none."""
    for low, high, data, offsets in text_slices(texts):
        words = split_words(_TERM[data], offsets, lower=True)
        yield low, high, words.hashes, words.text_of_word()


@dataclass
class Items:
    """Texts to search for: their terms as places in the sorted vocabulary."""

    ids: list
    vocabulary: np.ndarray      # sorted hashes of all terms
    terms: list[np.ndarray]

    @classmethod
    def of(cls, rows: list) -> Items:
        found = [np.empty(0, dtype=np.uint64)] * len(rows)
        for low, _, hashes, text in text_terms(pa.array([r.text for r in rows], pa.string())):
            for i in np.unique(text).tolist():
                found[low + i] = np.unique(hashes[text == i])
        vocabulary = np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *found]))
        return cls([r.item_id for r in rows], vocabulary, [np.searchsorted(vocabulary, x) for x in found])


@dataclass
class Weights:
    """What the whole corpus says: documents with terms, all their terms, and a weight for each term of the vocabulary."""

    documents: int
    all_terms: int
    weights: np.ndarray

    def impacts(self, counts: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        """Whole-number impacts of terms found ``counts`` times in documents of ``n_terms`` terms."""
        size = 50 + 50 * n_terms * self.documents // self.all_terms
        return 1_000_000_000 * counts // (1000 * counts + 20 * size)


def term_vectors(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n_terms, terms, counts) for every document with a term: which of the vocabulary it holds, and how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, hashes, text in text_terms(batch.column(1)):
                place = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
                known = vocabulary[place] == hashes if len(vocabulary) else np.zeros(len(hashes), dtype=bool)
                pairs, counts = np.unique(text[known] * len(vocabulary) + place[known], return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(high - low + 1) * len(vocabulary))
                n_terms = np.bincount(text, minlength=high - low)
                kept = np.flatnonzero(n_terms)
                spans = [slice(cuts[i], cuts[i + 1]) for i in kept.tolist()]
                terms = pairs % max(len(vocabulary), 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(low, high - low).take(pa.array(kept)), pa.array(n_terms[kept]),
                    list_array([terms[x] for x in spans], pa.int32()), list_array([counts[x] for x in spans], pa.int32()),
                ], names=["doc_id", "n_terms", "terms", "counts"])

    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        count, VECTOR_SCHEMA)


def term_weights(vectors: DataFrame, n_vocabulary: int) -> Weights:
    """Weights from all vectors; each task sends one row per term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(n_vocabulary, dtype=np.int64)
        for batch in batches:
            holding += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_vocabulary)
        term = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(holding[term])], names=["term", "documents"])

    n, total = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = dict(vectors.select("terms").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents")).collect())
    return Weights(n, total, np.array([floor(1000 * log((2 * n + 2) / (2 * held.get(i, 0) + 1))) for i in range(n_vocabulary)], dtype=np.int64))


class Search:
    """The best documents for every item among those seen so far, at most ``top`` each, all scoring at least ``least``."""

    def __init__(self, items: Items, weights: Weights, least: np.ndarray, top: int):
        self.weights, self.top = weights, top
        self.least = least.copy()
        self.scores = [np.empty(0, dtype=np.int64) for _ in items.ids]
        self.documents = [np.empty(0, dtype=np.int64) for _ in items.ids]
        # Terms from the heaviest on; those without weight add nothing.
        ordered = [x[np.argsort(-weights.weights[x], kind="stable")] for x in items.terms]
        self.terms = [x[weights.weights[x] > 0] for x in ordered]
        self.lengths = np.array([np.sqrt(weights.weights[x].sum()) for x in self.terms])
        self.rest_lengths = np.array([np.sqrt(weights.weights[x[FOCUS_TERMS:]].sum()) for x in self.terms])

    def add(self, batch: pa.RecordBatch) -> None:
        """Search vectors (doc_id, n_terms, terms, counts)."""
        doc_id, n_terms = (batch.column(i).to_numpy() for i in (0, 1))
        sizes = batch.column(2).value_lengths().to_numpy()
        row = np.repeat(np.arange(len(doc_id)), sizes)
        term, counts = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
        impact = self.weights.impacts(counts, n_terms[row])
        squares = self.weights.weights[term] * impact.astype(np.float64) ** 2
        length = np.sqrt(np.bincount(row, squares, len(doc_id)))
        longest_first = np.argsort(-length, kind="stable")
        place = np.empty(len(doc_id), dtype=np.int64)
        place[longest_first] = np.arange(len(doc_id))
        # Entries of one bucket stand together, by term.
        order = np.lexsort((term, place[row] // BUCKET))
        row, term, impact, squares = place[row][order], term[order], impact[order], squares[order]
        for low in range(0, len(doc_id), BUCKET):
            rows = longest_first[low:low + BUCKET]
            active = np.flatnonzero(_reaches(self.lengths * length[rows[0]], self.least))
            if not len(active):
                break
            a, b = np.searchsorted(row // BUCKET, (low // BUCKET, low // BUCKET + 1))
            self._search_bucket(active.tolist(), doc_id[rows], length[rows], row[a:b] - low, term[a:b], impact[a:b], squares[a:b])

    def _search_bucket(self, active: list[int], doc_id: np.ndarray, length: np.ndarray, row: np.ndarray, term: np.ndarray,
                       impact: np.ndarray, squares: np.ndarray) -> None:
        begin = np.searchsorted(term, np.arange(len(self.weights.weights) + 1)).tolist()
        weights = self.weights.weights.tolist()
        for item in active:
            score = np.zeros(len(doc_id), dtype=np.int64)
            rest = length ** 2
            terms = self.terms[item].tolist()
            for t in terms[:FOCUS_TERMS]:
                span = slice(begin[t], begin[t + 1])
                score[row[span]] += weights[t] * impact[span]
                rest[row[span]] -= squares[span]
            bound = score + self.rest_lengths[item] * np.sqrt(np.maximum(rest, 0))
            survivors = np.flatnonzero(_reaches(bound, self.least[item]))
            if not len(survivors):
                continue
            for t in terms[FOCUS_TERMS:]:
                span = slice(begin[t], begin[t + 1])
                score[row[span]] += weights[t] * impact[span]
            survivors = survivors[score[survivors] >= self.least[item]]
            if len(survivors):
                self._keep(item, score[survivors], doc_id[survivors])

    def _keep(self, item: int, scores: np.ndarray, documents: np.ndarray) -> None:
        scores, documents = np.concatenate((self.scores[item], scores)), np.concatenate((self.documents[item], documents))
        best = np.lexsort((documents, -scores))[:self.top]
        self.scores[item], self.documents[item] = scores[best], documents[best]
        if len(best) == self.top:
            self.least[item] = max(self.least[item], self.scores[item][-1])

    def rows(self) -> pa.RecordBatch:
        item = np.repeat(np.arange(len(self.scores)), [len(x) for x in self.scores])
        return pa.RecordBatch.from_arrays([
            pa.array(item, pa.int32()), pa.array(np.concatenate(self.documents)), pa.array(np.concatenate(self.scores))], names=["item", "doc_id", "score"])


def _reaches(bound: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Whether a bound in floating point may stand for a score of at least ``least``."""
    return bound * (1 + 1e-9) + 1 >= least


def _search(vectors: DataFrame, items: Items, weights: Weights, least: np.ndarray, top: int) -> DataFrame:
    """(item, doc_id, score): the best documents of each task for each item."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(items, weights, least, top)
        for batch in batches:
            if batch.num_rows:
                found.add(batch)
        if items.ids:
            yield found.rows()

    return vectors.mapInArrow(search, HIT_SCHEMA)


def _best(hits: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _longest(vectors: DataFrame, weights: Weights, n: int) -> DataFrame:
    """The ``n`` longest vectors, and others as long as the last of them; only lengths are ordered."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy()
            impact = weights.impacts(batch.column(3).flatten().to_numpy().astype(np.int64), np.repeat(batch.column(1).to_numpy(), sizes))
            squares = weights.weights[batch.column(2).flatten().to_numpy()] * impact.astype(np.float64) ** 2
            length = np.bincount(np.repeat(np.arange(len(sizes)), sizes), squares, len(sizes))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(length, pa.float64())], names=[*batch.schema.names, "length"])

    measured = vectors.mapInArrow(measure, f"{VECTOR_SCHEMA}, length double")
    last = measured.select("length").orderBy(F.desc("length")).limit(n).agg(F.min("length")).first()[0]
    return measured.where(F.col("length") >= F.lit(last)).drop("length")


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item the ``top`` documents with the highest scores above 0.

    ``documents`` has doc_id and text, ``items`` item_id and text; further
    columns are ignored. Equal scores are ranked by doc_id, a null one first.
    Null and empty texts have no terms: such documents match nothing and are not
    counted, such items give no row. Repeated items count once; repeated
    documents are documents of their own. Texts of any length are used whole.
    """
    spark = documents.sparkSession
    items = items.select("item_id", F.col("text").cast("string")).distinct()
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    results = []
    for block in range(blocks):
        mine = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        chosen = Items.of(items.where(mine).collect())
        path = new_run_dir(spark, "term-vectors")
        term_vectors(documents, chosen.vocabulary).write.parquet(path)
        vectors = spark.read.schema(VECTOR_SCHEMA).parquet(path)
        weights = term_weights(vectors, len(chosen.vocabulary))
        least = np.ones(len(chosen.ids), dtype=np.int64)
        first = _best(_search(_longest(vectors, weights, FIRST_VECTORS), chosen, weights, least, top), top).where(F.col("rank") == top)
        for row in first.select("item", "score").collect():
            least[row.item] = row.score
        names = spark.createDataFrame(list(enumerate(chosen.ids)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        results.append(_best(_search(vectors, chosen, weights, least, top), top).join(names, "item").select(
            "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, results)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    return rank_documents(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")),
                          spark.read.parquet(os.path.join(tables_dir, "benchmark.parquet")))
