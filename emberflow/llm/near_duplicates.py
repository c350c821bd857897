"""Near-duplicate texts by bottom-k sketches of their word shingles.

One hash function serves all: the smallest hashes of a text's shingle set are
its sketch. Texts with equal sets become one class first, however many there
are. Classes are then found in inverted lists of retained hashes:

* Similar sets share at least half of their short sketches, so it is enough to
  list a class under its rarest shared hashes, as many as it takes to meet any
  such partner in one of them. Passages that very many texts quote thus list
  only texts that consist largely of them.
* Each list first links its members to its smallest one, where full sets
  confirm it. That settles large groups of near copies at a cost linear in
  their size.
* Members of one list that are still apart are compared by union sketches, in
  blocks. Where that leaves doubt, the members meet once more with their full
  sets, in the first list that they share. Blocks give back one link per
  member at most, never the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm.blocks import block_heads, deal_blocks, each_block, gather_blocks, list_column, shared_counts
from emberflow.llm.words import list_array, shingle_sets, word_slices
from emberflow.operators.components import link_components
from emberflow.storage import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# Retained hashes for estimates, and the smallest of them, under which classes are listed.
SKETCH = 96
LISTED = 48
# Four standard deviations of an estimate from SKETCH hashes at the similarity sought.
MARGIN = 0.177
# Bits by which the second reading of the texts passes over those that no list holds.
MARKS = 1 << 24
# Shingles that a member of a block of full sets may hold on average before the block is split further.
BLOCK_SHINGLES = 1024


def _mark(ids: Column | np.ndarray) -> Column | np.ndarray:
    """The bit of each id, for a column or an array; ids numbered anew in each of many partitions spread as well."""
    number, partition = (F.pmod(ids, F.lit(MARKS)), F.pmod(F.shiftright(ids, 33), F.lit(MARKS))) if isinstance(
        ids, Column) else (ids % MARKS, (ids >> 33) % MARKS)
    return (number + partition * 10368889) % MARKS


def _marked(ids: DataFrame) -> np.ndarray:
    """A table of MARKS bits in which the bit of each id (doc_id) is set; other ids may share a bit."""
    bit = _mark(F.col("doc_id"))
    words = ids.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))).alias("bits"))
    table = np.zeros(MARKS // 64, dtype=np.int64)
    rows = words.toPandas()
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return table


def _sets(batches: Iterator[pa.RecordBatch], sketch: int | None, marks: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """doc_id with its shingle set, if it is marked, or with the set's size, digest and ``sketch`` smallest hashes."""
    for batch in batches:
        if marks is not None:
            batch = batch.filter(batch.column(0).is_valid())
            bit = _mark(batch.column(0).to_numpy())
            batch = batch.filter(pa.array((marks[bit >> 6] >> (bit & 63) & 1) == 1))
        for low, high, words in word_slices(batch.column(1), lower=True):
            ids = batch.column(0)[low:high]
            sets = list(shingle_sets(words, SHINGLE_WORDS))
            if sketch is None:
                yield pa.RecordBatch.from_arrays(
                    [ids, list_array([x.view(np.int64) for x in sets], pa.int64())], names=["doc_id", "shingles"])
            else:
                digests = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([len(x) for x in sets], pa.int64()), pa.array(digests, pa.binary()),
                     list_array([x[:sketch].view(np.int64) for x in sets], pa.int64())],
                    names=["doc_id", "n_shingles", "digest", "sketch"])


def _listed(classes: DataFrame) -> DataFrame:
    """(key, doc_id): each class under those hashes where every class as similar as sought must meet it."""
    rows = classes.select("doc_id", F.explode(F.slice("sketch", 1, LISTED)).alias("key"))
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    kept = rows.join(shared, "key").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("keys"))
    needed = F.ceil(F.least("n_shingles", F.lit(LISTED)) / 2)
    return (
        kept.join(classes.select("doc_id", "n_shingles"), "doc_id")
        .withColumn("listed", F.size("keys") - needed + 1).where("listed > 0")
        .select("doc_id", F.explode(F.slice("keys", F.lit(1), F.col("listed").cast("int"))).alias("at"))
        .select(F.col("at.key").alias("key"), "doc_id")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    both = (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    )
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * shared >= SIMILARITY_PERCENT * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _estimated(groups: np.ndarray, side: np.ndarray, sizes: np.ndarray,
               sketches: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (a, b) of different groups that may be similar enough, and whether that is sure.

    It is sure where both sketches hold complete sets. Two parts of a block are compared with each other only.
    """
    length = np.array([len(x) for x in sketches])
    row, flat = np.repeat(np.arange(len(groups)), length), np.concatenate(sketches)
    shared = shared_counts(row, flat, len(groups))
    least = SIMILARITY_PERCENT / 100 - MARGIN
    may = (shared >= 0.5 * np.minimum(length[:, None], length[None, :])) & (groups[:, None] != groups[None, :])
    may &= 100 * np.minimum(sizes[:, None], sizes[None, :]) >= SIMILARITY_PERCENT * np.maximum(sizes[:, None], sizes[None, :])
    if side.any():
        may &= side[:, None] != side[None, :]
    a, b = np.nonzero(np.triu(may, 1))
    whole = sizes <= length
    # Below the smaller of two sketches' largest hashes, both are complete: a sketch of the union.
    values, column = np.unique(flat, return_inverse=True)
    last = np.array([np.uint64(2**64 - 1) if w else x[-1] for w, x in zip(whole, sketches, strict=True)], dtype=np.uint64)
    rank = np.searchsorted(values, last, side="right")
    width = np.int64(len(values) + 1)
    keys, starts = row * width + column, np.cumsum(length) - length
    reach = np.minimum(rank[a], rank[b])
    below = np.searchsorted(keys, a * width + reach) - starts[a] + np.searchsorted(keys, b * width + reach) - starts[b]
    similar = shared[a, b] / (below - shared[a, b])
    sure = whole[a] & whole[b]
    good = similar >= np.where(sure, SIMILARITY_PERCENT / 100 - 1e-9, least)
    return a[good], b[good], sure[good]


def _compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For members of a block a sure link to ``head``, or a null one if full sets must tell, in the first list that a pair shares."""
    for rows in each_block(batches, ["key"]):
        ids, groups = rows["doc_id"].to_numpy(), rows["component"].to_numpy()
        if len(ids) < 2 or (groups == groups[0]).all():
            continue
        flat, at = list_column(rows["sketch"])
        flat, at = flat.view(np.uint64), at.tolist()
        a, b, sure = _estimated(groups, rows["side"].to_numpy(), rows["n_shingles"].to_numpy(),
                                [flat[x:y] for x, y in zip(at[:-1], at[1:], strict=True)])
        head = block_heads(len(ids), a[sure], b[sure])
        linked = np.flatnonzero(head != np.arange(len(ids)))
        a, b = a[~sure], b[~sure]
        open_pairs = head[a] != head[b]
        a, b = a[open_pairs], b[open_pairs]
        key = rows["key"][0].as_py()
        if len(a):
            keys, ends = list_column(rows["keys"])
            row, before = np.repeat(np.arange(len(ids)), np.diff(ends)), keys < key
            first = shared_counts(row[before], keys[before], len(ids))[a, b] == 0
            a, b = a[first], b[first]
        doubtful = np.union1d(a, b).astype(np.int64)
        if len(linked) or len(doubtful):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(linked) + len(doubtful), key)), pa.array(ids[np.concatenate((linked, doubtful))]),
                 pa.concat_arrays([pa.array(ids[head[linked]], pa.int64()), pa.nulls(len(doubtful), pa.int64())])],
                names=["key", "doc_id", "head"])


def _compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that join the members of a block whose full sets are similar enough."""
    for rows in each_block(batches, ["key"]):
        ids = rows["doc_id"].to_numpy()
        flat, at = list_column(rows["shingles"])
        size = np.diff(at)
        shared = shared_counts(np.repeat(np.arange(len(ids)), size), flat, len(ids)).astype(np.int64)
        a, b = np.nonzero(np.triu(100 * shared >= SIMILARITY_PERCENT * (size[:, None] + size[None, :] - shared), 1))
        head = block_heads(len(ids), a, b)
        linked = np.flatnonzero(head != np.arange(len(ids)))
        if len(linked):
            yield pa.RecordBatch.from_arrays([pa.array(ids[head[linked]]), pa.array(ids[linked])], names=["a", "b"])


def _links_apart(listed: DataFrame, classes: DataFrame, sets: DataFrame, components: DataFrame) -> DataFrame:
    """Links (a, b) between different components within the same list."""
    member = listed.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    open_lists = member.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low < high")
    blocks = deal_blocks(member, open_lists.select("key", "n"), ["key"], "doc_id")
    known = classes.select("doc_id", "n_shingles", "sketch").join(
        listed.groupBy("doc_id").agg(F.collect_list("key").alias("keys")), "doc_id")
    compared = cut_lineage(gather_blocks(blocks.join(known, "doc_id"), ["key"]).mapInArrow(
        _compare_sketches, "key long, doc_id long, head long"))
    doubtful = compared.where("head is null").select("key", "doc_id").distinct()
    sizes = doubtful.join(classes.select("doc_id", "n_shingles"), "doc_id").groupBy("key").agg(
        F.greatest(F.count(F.lit(1)), F.sum("n_shingles") / BLOCK_SHINGLES).alias("n"))
    confirmed = gather_blocks(deal_blocks(doubtful, sizes, ["key"], "doc_id").join(sets, "doc_id"), ["key"]).mapInArrow(
        _compare_sets, "a long, b long")
    return compared.where("head is not null").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).unionByName(confirmed)


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Groups of near-duplicate texts, one row per row of ``documents`` (doc_id, text).

    Returns doc_id, n_shingles (size of the text's set of five-word shingles),
    component_id (the smallest doc_id reachable over links between sets of at
    least SIMILARITY_PERCENT Jaccard similarity) and kept (whether that is the
    row's own doc_id). Null texts and texts without words have no shingles and
    link with nothing; shorter texts are one shingle. Rows with the same doc_id
    are compared like others; further columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    read = cut_lineage(texts.mapInArrow(lambda x: _sets(x, SKETCH),
                                        "doc_id long, n_shingles long, digest binary, sketch array<long>"))
    members = read.select("doc_id", "n_shingles", "digest")
    classes = cut_lineage(read.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))
    listed = cut_lineage(_listed(classes))
    heads = listed.groupBy("key").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = listed.join(heads, "key").where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    marks = _marked(listed)
    sets = cut_lineage(texts.mapInArrow(lambda x: _sets(x, None, marks), "doc_id long, shingles array<long>"))
    links = cut_lineage(_confirmed(candidates, sets))
    found = link_components(links.unionByName(_links_apart(listed, classes, sets, link_components(links))))
    names = (
        classes.select("digest", "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("digest", F.coalesce("component", "doc_id").alias("class_id"))
    )
    return members.join(names, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("component_id") == F.col("doc_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document, and whether the document represents it."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
