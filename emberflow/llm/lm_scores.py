"""Language-model scores from a log-frequency Bloom filter.

Words and pairs of words are counted over all training texts. A count is
stored as its logarithm q, by putting the pair into the filter q times, each
time with another number. Probing for 1, 2, 3, ... until a probe fails gives q
back, never too low. The filter is cut into segments of a fixed size that are
built where the counts are, as many as the distinct words and pairs ask for,
so the chance of a false probe is the same for every size of corpus. A filter
of moderate size is broadcast; of a larger one, each segment meets only what
is looked up in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm.words import Words, mix, word_slices
from emberflow.storage import cut_lineage

# Bits of one segment, bits in the filter for each distinct word or pair, and bits set for one number of one of them.
SEGMENT_BITS = 1 << 16
ENTRY_BITS = 10
PROBES = 3
# Segments that are broadcast, at most (96 MB).
BROADCAST_SEGMENTS = 12 << 10
# One in so many pairs is counted to find the size of the filter.
PAIR_SAMPLE = 64
# Counts are stored as logarithms to this base.
COUNT_BASE = 1.5
# Weight, in occurrences of the preceding word, of the single-word model in the smoothed probability.
PRIOR = 20.0
# Words whose exact counts are broadcast; those of all others are joined.
COMMON_WORDS = 1 << 19
# Stands for the end of a text, and precedes its first word.
END = np.uint64(0x5BD1E9955BD1E995)
# Parts by which word counts are dealt to tasks.
_WORD_PARTS = 1 << 10


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's words and then its end, and the number of the text of each."""
    texts = np.arange(len(words.first) - 1)
    return np.insert(words.hashes, words.first[1:], END), np.insert(words.text_of_word(), words.first[1:], texts)


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """A hash for each token with the one before it."""
    before = np.concatenate(([END], tokens[:-1])) if len(tokens) else tokens
    return mix(before * np.uint64(3) + np.uint64(1)) ^ (tokens * np.uint64(0x9E3779B97F4A7C15))


def _places(hashes: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    """Bit places of (hash, level) within its segment, one column per probe."""
    seed = mix(hashes + np.uint64(0x632BE59BD9B4E019) * np.asarray(level, dtype=np.uint64))
    step = (seed >> np.uint64(32)) | np.uint64(1)
    return np.stack([(seed + np.uint64(i) * step) % np.uint64(SEGMENT_BITS) for i in range(PROBES)], axis=1).astype(np.int64)


def quantise(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(COUNT_BASE) + 1e-9).astype(np.int64)


def middle(level: np.ndarray) -> np.ndarray:
    """The middle of the range of counts that each level stands for; 0 for level 0."""
    low = np.ceil(COUNT_BASE ** (level - 1.0) - 1e-9)
    high = np.maximum(low, np.ceil(COUNT_BASE ** level.astype(float) - 1e-9) - 1)
    return np.where(level > 0, np.sqrt(low * high), 0.0)


class CountFilter:
    """Looks up quantised counts in the bytes of segments, of which each has a highest level."""

    def __init__(self, bits: np.ndarray, highest: np.ndarray):
        self.bits, self.highest = bits, highest

    def levels(self, hashes: np.ndarray, segment: np.ndarray | None = None) -> np.ndarray:
        """The level that each hash was stored with; 0 for one that was not."""
        if segment is None:
            segment = np.mod(hashes.view(np.int64), len(self.highest))
        level, highest = np.zeros(len(hashes), dtype=np.int64), self.highest[segment]
        live = np.flatnonzero(highest)
        while len(live):
            places = _places(hashes[live], level[live] + 1) + segment[live, None] * SEGMENT_BITS
            live = live[(self.bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).all(axis=1)]
            level[live] += 1
            live = live[level[live] < highest[live]]
        return level


def _occurrences(documents: DataFrame, sample: int) -> DataFrame:
    """(hash, pair, n): words, and one in ``sample`` of the word pairs, not yet summed over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [with_ends(words)[0] for _, _, words in word_slices(batch.column(0), lower=True)]
            if tokens:
                pairs = np.concatenate([pair_hashes(x) for x in tokens])
                if sample > 1:
                    pairs = pairs[pairs % np.uint64(sample) == 0]
                for pair, hashes in ((False, np.concatenate(tokens)), (True, pairs)):
                    found, n = np.unique(hashes, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), pa.array(np.full(len(n), pair)), pa.array(n)], names=["hash", "pair", "n"])

    return documents.select(F.col("text").cast("string")).mapInArrow(count, "hash long, pair boolean, n long")


def _sums(occurrences: DataFrame, segments: int, *by: str) -> DataFrame:
    """(segment, *by, n) summed over all texts; a segment's rows lie in one partition."""
    segment = F.pmod("hash", F.lit(segments).cast("long")).cast("int")
    return occurrences.withColumn("segment", segment).repartition("segment").groupBy("segment", *by).agg(F.sum("n").alias("n"))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bits and the highest level of each segment; all counts of a segment come to one task."""
    slots: dict[int, int] = {}
    bits, highest = np.zeros((0, SEGMENT_BITS // 8), dtype=np.uint8), np.zeros(0, dtype=np.int64)
    for batch in batches:
        segment, hashes, n = (x.to_numpy(zero_copy_only=False) for x in batch.columns)
        level = quantise(n)
        kinds, kind = np.unique(segment, return_inverse=True)
        slot = np.array([slots.setdefault(x, len(slots)) for x in kinds.tolist()], dtype=np.int64)[kind]
        if len(slots) > len(bits):
            more = max(len(slots) - len(bits), len(bits))
            bits = np.concatenate((bits, np.zeros((more, bits.shape[1]), dtype=np.uint8)))
            highest = np.concatenate((highest, np.zeros(more, dtype=np.int64)))
        np.maximum.at(highest, slot, level)
        for number in range(1, int(level.max(initial=0)) + 1):
            at = level >= number
            places = (_places(hashes[at].view(np.uint64), number) + slot[at, None] * SEGMENT_BITS).ravel()
            np.bitwise_or.at(bits.reshape(-1), places >> 3, (1 << (places & 7)).astype(np.uint8))
    if slots:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(slots), pa.int32()), pa.array([bits[x].tobytes() for x in slots.values()]), pa.array(highest[:len(slots)])],
            names=["segment", "bits", "highest"])


def _filter_rows(counts: DataFrame) -> DataFrame:
    return counts.select("segment", "hash", "n").mapInArrow(_segments, "segment int, bits binary, highest long")


def fit_filter(training: DataFrame, segments: int) -> CountFilter:
    """The filter with the counts of the words and of the word pairs in ``training`` (text)."""
    counts = _sums(_occurrences(training, 1).drop("pair"), segments, "hash")
    bits, highest = np.zeros((segments, SEGMENT_BITS // 8), dtype=np.uint8), np.zeros(segments, dtype=np.int64)
    for row in _filter_rows(counts).toLocalIterator():
        bits[row.segment], highest[row.segment] = np.frombuffer(row.bits, dtype=np.uint8), row.highest
    return CountFilter(bits.reshape(-1), highest)


def segments_for(words: int, sampled_pairs: int) -> int:
    """Segments for so many distinct words and counted pairs, of which one in PAIR_SAMPLE is counted."""
    return 1 + (words + PAIR_SAMPLE * sampled_pairs) * ENTRY_BITS // SEGMENT_BITS


def _among(hashes: np.ndarray, common: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in ``common``, which is in order, and their counts, 0 for the others."""
    if not len(common):
        return np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes), dtype=np.int64)
    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    exact = common[at] == hashes
    return exact, np.where(exact, counts[at], 0)


def _distinct(tokens: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct words and pairs by hash, the text of each, and where all words and then all pairs are among them."""
    hashes, of = np.concatenate((tokens, pair_hashes(tokens))), np.concatenate((text, text))
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])))[:len(order)]
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    return hashes[new], of[new], place


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Levels of what is looked up; rows come by segment, its bits before what is looked up in it."""
    held: dict[int, tuple[np.ndarray, int]] = {}
    for batch in batches:
        segment = batch.column(0).to_numpy()
        for i in np.flatnonzero(batch.column(4).is_valid().to_numpy(zero_copy_only=False)).tolist():
            held[int(segment[i])] = np.frombuffer(batch.column(4)[i].as_py(), dtype=np.uint8), batch.column(5)[i].as_py()
        asked = batch.filter(batch.column(1).is_valid())
        if asked.num_rows:
            kinds, kind = np.unique(asked.column(0).to_numpy(), return_inverse=True)
            empty = np.zeros(SEGMENT_BITS // 8, dtype=np.uint8), 0
            bits, highest = zip(*(held.get(x, empty) for x in kinds.tolist()), strict=True)
            level = CountFilter(np.concatenate(bits), np.array(highest)).levels(asked.column(3).to_numpy().view(np.uint64), kind)
            yield pa.RecordBatch.from_arrays(
                [asked.column(1), pa.array(asked.column(2).to_numpy() << 8 | level)], names=["row", "found"])
        held = {x: held[x] for x in segment[-1:].tolist() if x in held}


def _look_up_by_segment(texts: DataFrame, counts: DataFrame, segments: int, frequent: Broadcast) -> DataFrame:
    """``texts`` (row, doc_id, text) with the levels of each one's distinct words and pairs that are not ``frequent``."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for low, _, slice_ in word_slices(batch.column(1), lower=True):
                hashes, of, _ = _distinct(*with_ends(slice_))
                asked = np.flatnonzero(~_among(hashes, *frequent.value)[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[low + of[asked]]), pa.array(asked), pa.array(hashes[asked].view(np.int64))],
                    names=["row", "place", "hash"])

    asked = texts.select("row", "text").mapInArrow(ask, "row long, place long, hash long").withColumn(
        "segment", F.pmod("hash", F.lit(segments).cast("long")).cast("int"))
    met = asked.unionByName(_filter_rows(counts), allowMissingColumns=True).select("segment", "row", "place", "hash", "bits", "highest")
    levels = met.repartition("segment").sortWithinPartitions("segment", F.col("row").asc_nulls_first()).mapInArrow(
        _answers, "row long, found long").groupBy("row").agg(F.sort_array(F.collect_list("found")).alias("levels"))
    return texts.join(levels, "row", "left").select("doc_id", "text", "levels")


def _common(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, and counts of the most frequent words, at most COMMON_WORDS."""
    by_size = words.groupBy(F.floor(F.log2("n") * 8).alias("size")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least"))
    least, total = None, 0
    for row in by_size.orderBy(F.desc("size")).collect():
        total += row.words
        if total > COMMON_WORDS:
            break
        least = row.least
    chosen = words.where(F.col("n") >= least if least is not None else F.lit(False)).select("hash", "n").toPandas()
    hashes, n = chosen["hash"].to_numpy(np.int64).view(np.uint64), chosen["n"].to_numpy(np.int64)
    order = np.argsort(hashes)
    return hashes[order], n[order]


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of whole texts, one row per row of ``documents`` (doc_id, text), under a model of ``training`` (text).

    Words are compared with A-Z in lower case; each text ends with a token of
    its own, so an empty or null text has one token. Returns n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (single words, counts
    plus one half) and score (word pairs smoothed by single words, all from
    the filter). Without training rows every count is 0. Repeated rows get
    equal results; further columns are ignored.
    """
    spark = documents.sparkSession
    counted = cut_lineage(_sums(_occurrences(training, PAIR_SAMPLE), _WORD_PARTS, "hash", "pair"))
    words = counted.where(~F.col("pair"))
    size = counted.agg(F.coalesce(F.sum(F.when(~F.col("pair"), F.col("n"))), F.lit(0)).alias("tokens"),
                       F.count_if(~F.col("pair")).alias("kinds"), F.count_if("pair").alias("pairs")).first()
    total = size.tokens + 0.5 * (size.kinds + 1)
    segments = segments_for(size.kinds, size.pairs)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    whole = segments <= BROADCAST_SEGMENTS
    if whole:
        stored = spark.sparkContext.broadcast(fit_filter(training, segments))
    else:
        counts = cut_lineage(_sums(_occurrences(training, 1).drop("pair"), segments, "hash"))
        stored = spark.sparkContext.broadcast(_common(counts))
        texts = _look_up_by_segment(cut_lineage(texts.withColumn("row", F.monotonically_increasing_id())), counts, segments, stored)
    shared = spark.sparkContext.broadcast(_common(words))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, slice_ in word_slices(batch.column(1), lower=True):
                tokens, text = with_ends(slice_)
                kinds, kind = np.unique(tokens, return_inverse=True)
                exact, n = _among(kinds, *shared.value)
                base = np.where(exact, np.log10((n + 0.5) / total), 0.0)
                if whole:
                    single, pairs = stored.value.levels(kinds)[kind], stored.value.levels(pair_hashes(tokens))
                else:
                    hashes, _, place = _distinct(tokens, text)
                    frequent, times = _among(hashes, *stored.value)
                    level = quantise(np.maximum(times, 1))
                    level[~frequent] = batch.column(2)[low:high].flatten().to_numpy() & 255
                    single, pairs = np.split(level[place], 2)
                single = middle(single)
                # The last token is an end, which also stands before the first word of each text.
                opens = np.concatenate(([True], text[1:] != text[:-1]))
                before = np.where(opens, single[-1], np.roll(single, 1))
                pairs = np.minimum(middle(pairs), np.minimum(single, before))
                chance = (pairs + PRIOR * (single + 0.5) / total) / (before + PRIOR)
                sums = lambda x: np.bincount(text, x, minlength=high - low)
                rare = np.flatnonzero(~exact[kind])
                cut = np.searchsorted(text[rare], np.arange(high - low + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[low:high],
                    pa.array(np.bincount(text, minlength=high - low)),
                    pa.array(sums(exact[kind]).astype(np.int64)),
                    pa.array(sums(base[kind])),
                    pa.array(sums(np.log10(chance))),
                    pa.ListArray.from_arrays(pa.array(cut), pa.array(tokens[rare].view(np.int64))),
                ], names=["doc_id", "n_tokens", "n_common", "common_score", "score", "rare"])

    scored = cut_lineage(texts.mapInArrow(
        score, "doc_id long, n_tokens long, n_common long, common_score double, score double, rare array<long>"
    ).withColumn("row", F.monotonically_increasing_id()))
    shared.destroy()
    stored.destroy()
    rare = (
        scored.select("row", F.explode("rare").alias("hash")).groupBy("row", "hash").agg(F.count(F.lit(1)).alias("times"))
        .join(words.select("hash", "n"), "hash", "left").groupBy("row").agg(
            F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("n_rare"),
            F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.5) / total)).alias("rare_score"))
    )
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(size.tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document under a model of those that are not held out (one in five, by a checksum of doc_id)."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = score_texts(documents, documents.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
