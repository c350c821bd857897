"""Toxicity of texts by a support vector machine over a subsequence string kernel.

Labels belong to whole texts, yet an insult is a word or two. So the machine
learns words: of each toxic text, the one whose beginning is most typical of
toxic texts, against the words of clean texts. Its kernel counts the triples of
letters that two words share in order, gaps between them at a discount, so that
``id-iot``, ``idxiot`` and ``i d i o t`` stay close to ``idiot``. Kernel values
with a number of landmark words (Nystroem's method) give the features of a linear
machine. As the kernel is a sum over triples, the trained machine is a table of
weights per triple, and a text costs one look-up per letter and gap pattern. A
text is as toxic as its worst word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm.words import Words, word_slices

# Labelled texts of each class that the machine learns from, at most.
TRAINING_TEXTS = 2000
LANDMARKS = 384
DECAY = 0.6
# Letters from the first of a triple to its last.
SPAN = 6
STEM_LETTERS = (4, 5, 6, 7)
MINING_ROUNDS = 4
# Triples whose kernel values with all landmarks are held at the same time while learning.
TRIPLES_AT_ONCE = 4096

# Letters of a word: a-z, other alphabets by the last bytes of their letters, and one sign for the word's beginning.
_KINDS = 60
_LETTER = np.zeros(256, dtype=np.int32)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_LETTER[0x80:0xC0] = 27 + np.arange(64) % 32
_BEGINNING = 59
_STEPS = [(j, k) for k in range(2, SPAN) for j in range(1, k)]


@dataclass
class Pieces:
    """Words as letters, each with its beginning sign and followed by room that no triple crosses."""

    letters: np.ndarray
    first: np.ndarray
    length: np.ndarray

    def triples(self) -> Iterator[tuple[np.ndarray, float]]:
        """For each gap pattern the code of the triple that begins at each letter, and the pattern's weight."""
        x = self.letters
        n = len(x) - SPAN
        for j, k in _STEPS:
            whole = (x[:n] > 0) & (x[j:n + j] > 0) & (x[k:n + k] > 0)
            yield np.where(whole, (x[:n] * _KINDS + x[j:n + j]) * _KINDS + x[k:n + k], 0), DECAY ** (k - 2)

    def norms(self) -> np.ndarray:
        squares = sum(np.maximum(self.length - k, 0) * DECAY ** (2 * (k - 2)) for _, k in _STEPS)
        return np.sqrt(np.maximum(squares, 1e-9))


def pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Pieces:
    """The letters of data[start:end]; whatever is no letter is passed over."""
    letters = _LETTER[data]
    solid = letters > 0
    place = np.concatenate(([0], np.cumsum(solid)))
    letters = letters[solid]
    low, count = place[start], place[end] - place[start]
    first = np.concatenate(([0], np.cumsum(count + 1 + SPAN)))
    flat = np.zeros(first[-1] + SPAN, dtype=np.int32)
    flat[first[:-1]] = _BEGINNING
    of = np.repeat(np.arange(len(start)), count)
    within = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    flat[first[:-1][of] + 1 + within] = letters[low[of] + within]
    return Pieces(flat, first[:-1], count + 1)


def word_pieces(words: list[bytes]) -> Pieces:
    at = np.concatenate(([0], np.cumsum([len(x) for x in words]))).astype(np.int64)
    return pieces(np.frombuffer(b"".join(words), dtype=np.uint8), at[:-1], at[1:])


@dataclass
class Machine:
    """The weights of triples, and how a text's worst word becomes a score."""

    weights: np.ndarray
    bias: float
    slope: float = 4.0
    middle: float = 0.0

    def margins(self, words: Pieces) -> np.ndarray:
        if not len(words.first):
            return np.zeros(0)
        total = sum(self.weights[code] * weight for code, weight in words.triples())
        return np.add.reduceat(total, words.first) / words.norms() + self.bias

    def worst(self, words: Words) -> np.ndarray:
        """The margin of each text's worst word; runs of single letters are taken as one word, too."""
        texts = len(words.first) - 1
        worst = np.full(texts, -10.0)
        if not len(words.hashes):
            return worst
        _, index, kind = np.unique(words.hashes, return_index=True, return_inverse=True)
        margins = self.margins(pieces(words.data, words.start[index], words.end[index]))[kind]
        text = words.text_of_word()
        np.maximum.at(worst, text, margins)
        heads = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
        single = (heads[words.end] - heads[words.start] == 1).astype(np.int8)
        cut = np.flatnonzero(np.diff(text)) + 1
        edges = np.diff(np.insert(single, cut, 0), prepend=0, append=0)
        shift = np.searchsorted(cut + np.arange(len(cut)), np.arange(len(edges)))
        opens, closes = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        opens, closes = opens - shift[opens], closes - shift[closes]
        long_ = closes - opens >= 3
        opens, closes = opens[long_], closes[long_]
        if len(opens):
            np.maximum.at(worst, text[opens], self.margins(pieces(words.data, words.start[opens], words.end[closes - 1])))
        return worst

    def score(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (worst - self.middle), -50, 50)))


def _features(words: Pieces, columns: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of words with landmarks, whose triples stand in the rows of ``landmarks`` that ``columns`` names."""
    found = np.zeros((len(words.first), landmarks.shape[1]))
    owner = np.repeat(np.arange(len(words.first)), np.diff(np.append(words.first, len(words.letters) - SPAN)))
    for code, weight in words.triples():
        column = columns[code]
        at = np.flatnonzero(column)
        for low in range(0, len(at), TRIPLES_AT_ONCE):
            part = at[low:low + TRIPLES_AT_ONCE]
            own, begin = np.unique(owner[part], return_index=True)
            found[own] += np.add.reduceat(landmarks[column[part]], begin, axis=0) * weight
    return found / words.norms()[:, None]


def _train(toxic: list[bytes], clean: list[bytes]) -> Machine:
    """Fit the machine to toxic words and to those clean ones that come closest to them."""
    rng = np.random.default_rng(7)
    bad = word_pieces(toxic)
    others = word_pieces(clean)
    chosen = rng.permutation(len(clean))[:4000]
    marks = [toxic[i] for i in rng.permutation(len(toxic))[:LANDMARKS // 2]]
    marks += [clean[i] for i in chosen[:LANDMARKS - len(marks)]]
    at = word_pieces(marks)
    codes = np.unique(np.concatenate([code for code, _ in at.triples()]))
    codes = codes[codes > 0]
    columns = np.zeros(_KINDS ** 3, dtype=np.int64)
    columns[codes] = np.arange(1, len(codes) + 1)
    table = np.zeros((len(codes) + 1, len(marks)))
    owner = np.repeat(np.arange(len(marks)), np.diff(np.append(at.first, len(at.letters) - SPAN)))
    for code, weight in at.triples():
        np.add.at(table, (columns[code], owner), weight)
    table[0] = 0
    table /= at.norms()
    values, vectors = np.linalg.eigh(table.T @ table)
    good = values > 1e-6 * values[-1]
    root = vectors[:, good] / np.sqrt(values[good])
    positive = _features(bad, columns, table) @ root
    machine = Machine(np.zeros(_KINDS ** 3), 0.0)
    for _ in range(MINING_ROUNDS):
        near = word_pieces([clean[i] for i in chosen])
        x = np.ones((len(toxic) + len(chosen), positive.shape[1] + 1))
        x[:len(toxic), :-1] = positive
        x[len(toxic):, :-1] = _features(near, columns, table) @ root
        y = np.concatenate((np.ones(len(toxic)), -np.ones(len(chosen))))
        cost = 50.0 * np.where(y > 0, max(1.0, len(chosen) / len(toxic) / 4), 1.0)
        w = np.zeros(x.shape[1])
        for _ in range(30):
            wrong = y * (x @ w) < 1
            held = x[wrong] * np.sqrt(cost[wrong, None])
            new = np.linalg.solve(held.T @ held + np.eye(len(w)), held.T @ (np.sqrt(cost[wrong]) * y[wrong]))
            if np.allclose(new, w, atol=1e-6):
                break
            w = new
        weights = np.zeros(_KINDS ** 3)
        weights[codes] = table[1:] @ (root @ w[:-1])
        machine = Machine(weights, float(w[-1]))
        hard = np.argsort(-machine.margins(others))[:4000]
        chosen = np.union1d(chosen, hard)
    return machine


def _stems(word: bytes) -> list[bytes]:
    return [word[:n] for n in STEM_LETTERS if n < len(word)] + [word + b"$"]


def fit(labelled: DataFrame) -> Machine | None:
    """Learn from ``labelled`` (text, toxic 0 or 1), at most TRAINING_TEXTS texts of each class; None without toxic ones."""

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words in word_slices(batch.column(0), lower=True):
                data, text = words.data.tobytes().lower(), words.text_of_word()
                _, index = np.unique(words.hashes + text.astype(np.uint64), return_index=True)
                per_text: list[list[bytes]] = [[] for _ in range(high - low)]
                for i, a, b in zip(text[index].tolist(), words.start[index].tolist(), words.end[index].tolist(), strict=True):
                    per_text[i].append(data[a:b].strip(b".,;:!?\"'()"))
                yield pa.RecordBatch.from_arrays([pa.array(per_text, pa.list_(pa.binary())), batch.column(1)[low:high]], names=["words", "toxic"])

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for words, toxic in zip(*batch.columns, strict=True):
                counts[toxic.as_py()].update({stem for word in words.as_py() if len(word) > 2 for stem in _stems(word)})
            for kind in (0, 1):
                n = pa.array(list(counts[kind].values()), pa.int64())
                none = pa.array(np.zeros(len(n), dtype=np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(list(counts[kind]), pa.binary()), n if kind else none, none if kind else n],
                                                 names=["stem", "in_toxic", "in_clean"])

    words = labelled.select("text", "toxic").mapInArrow(distinct_words, "words array<binary>, toxic int").persist()
    evidence = (
        words.mapInArrow(count_stems, "stem binary, in_toxic long, in_clean long").groupBy("stem")
        .agg(F.sum("in_toxic").alias("a"), F.sum("in_clean").alias("b"))
        .select("stem", (F.col("a") / (1 + 20 * F.col("b"))).alias("evidence")).where("evidence >= 2").toPandas()
    )
    typical = dict(zip(map(bytes, evidence["stem"]), evidence["evidence"].tolist(), strict=True))

    def worst_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own in batch.column(0).to_pylist():
                ranked = [(max((typical.get(x, 0), x[-1:] == b"$") for x in _stems(word)), word) for word in own if len(word) > 2]
                if ranked and (best := max(ranked))[0][0]:
                    found.append(best[1])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["word"])

    toxic = words.where("toxic = 1").select("words").mapInArrow(worst_words, "word binary").distinct().toPandas()["word"]
    clean = words.where("toxic = 0").select(F.explode("words").alias("word")).where("length(word) > 2").distinct().toPandas()["word"]
    words.unpersist()
    toxic, clean = sorted(map(bytes, toxic)), sorted(map(bytes, clean))
    return _train(toxic, clean) if toxic and clean else None


def _margins(texts: DataFrame, machine: Machine, key: str) -> DataFrame:
    """(key, worst): the margin of each text's worst word."""
    shared = texts.sparkSession.sparkContext.broadcast(machine)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words in word_slices(batch.column(1), lower=True):
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], pa.array(shared.value.worst(words))], names=[key, "worst"])

    return texts.select(F.col(key).cast("long"), F.col("text").cast("string")).mapInArrow(measure, f"{key} long, worst double")


def _calibrated(machine: Machine, labelled: DataFrame) -> Machine:
    """Set the machine's slope and middle so that scores match the labels of whole texts (Platt's method)."""
    rows = _margins(labelled, machine, "toxic").toPandas()
    x, y = rows["worst"].to_numpy(), rows["toxic"].to_numpy()
    n1, n0 = (y == 1).sum(), (y == 0).sum()
    goal = np.where(y == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    design = np.stack((x, np.ones(len(x))), axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2) * 1e-3
        w = w - np.linalg.solve(hessian, design.T @ (p - goal) + 1e-3 * w)
    slope = max(w[0], 0.5)
    return Machine(machine.weights, machine.bias, float(slope), float(np.clip(-w[1] / slope, -1.0, 1.0)))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``documents`` (doc_id, text), learnt from ``labels`` (doc_id, toxic).

    Scores run from 0 to 1 and depend on the text alone; predicted is 1 from 0.5
    on. Null texts and texts without words score near 0, and so does every text
    if no labelled one is toxic. Labels that are null or not 0 or 1 are passed
    over. Repeated rows get equal scores; further columns are ignored.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    picked = [
        usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS) for kind in (0, 1)
    ]
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("text", "toxic").persist()
    machine = fit(labelled)
    machine = _calibrated(machine, labelled) if machine else Machine(np.zeros(_KINDS ** 3), -10.0)
    labelled.unpersist()
    score = 1 / (1 + F.exp(F.lit(-machine.slope) * (F.col("worst") - machine.middle)))
    return _margins(documents, machine, "doc_id").select("doc_id", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; one label in five, by a checksum of doc_id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scores = score_toxicity(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
