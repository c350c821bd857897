"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms, and hashed to
the axes, with their signs, to which it is then closest. Two such functions
together name a bucket; each vector enters the buckets of its nearest axes and
of the runners-up, in several tables, so that vectors as similar as sought
practically always meet. Equal vectors enter once, with their number. All pairs
in a bucket are compared exactly, in blocks, and every linked pair is counted
in the first bucket where it meets; a bucket gives back a count and one link
per vector, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm.blocks import deal_blocks, each_block, gather_blocks, list_column
from emberflow.operators.components import link_components
from emberflow.storage import cut_lineage

COSINE = 0.93
# At COSINE two vectors miss each other in a table with a chance of 0.23, in all with one of 1e-5.
TABLES = 8
NEAREST = 2


def _hadamard(x: np.ndarray) -> np.ndarray:
    n, size = x.shape
    half = 1
    while half < size:
        x = x.reshape(n, -1, 2, half)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2)
        half *= 2
    return x.reshape(n, size)


def buckets(vectors: np.ndarray) -> np.ndarray:
    """The buckets of each vector (rows), NEAREST**2 in each table, as numbers that also name table and dimension."""
    n, dimension = vectors.shape
    size = 1 << max(1, (dimension - 1).bit_length())
    padded = np.zeros((n, size))
    padded[:, :dimension] = vectors
    signs = np.random.Generator(np.random.PCG64(size)).choice([-1.0, 1.0], (TABLES, 2, 3, size))
    found = []
    for table in range(TABLES):
        axes = []
        for turn in signs[table]:
            x = padded
            for flips in turn:
                x = _hadamard(x * flips)
            near = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :NEAREST]
            axes.append(near * 2 + (np.take_along_axis(x, near, axis=1) > 0))
        both = axes[0][:, :, None] * (2 * size) + axes[1][:, None, :]
        found.append((dimension * TABLES + table) * (4 * size * size) + both.reshape(n, -1))
    return np.concatenate(found, axis=1).astype(np.int64)


def _unit_rows(column: pa.ChunkedArray) -> np.ndarray:
    flat, at = list_column(column)
    vectors = flat.reshape(len(at) - 1, -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(vec_id, buckets) of vectors, which may differ in dimension."""
    for batch in batches:
        sizes = batch["embedding"].value_lengths().to_numpy()
        for size in np.unique(sizes).tolist():
            rows = batch.filter(pa.array(sizes == size))
            found = buckets(_unit_rows(pa.chunked_array([rows["embedding"]])))
            at = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [rows["vec_id"], pa.ListArray.from_arrays(pa.array(at), pa.array(found.ravel()))], names=["vec_id", "buckets"])


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector of a block its links that no earlier bucket counts, and the smallest vector it hangs together with."""
    for rows in each_block(batches, ["label", "bucket"]):
        if len(rows) < 2:
            continue
        rows = rows.sort_by("vec_id")
        vectors, ids, copies, side = (_unit_rows(rows["embedding"]), *(rows[x].to_numpy() for x in ("vec_id", "copies", "side")))
        near = vectors @ vectors.T >= COSINE
        np.fill_diagonal(near, False)
        if side.any():
            near &= side[:, None] != side[None, :]
        a, b = np.nonzero(near)
        if not len(a):
            continue
        head = np.arange(len(ids))
        while True:
            least = head.copy()
            np.minimum.at(least, a, head[b])
            least = least[least]
            if (least == head).all():
                break
            head = least
        here = rows["bucket"][0].as_py()
        own = buckets(vectors)
        first = np.ones(len(a), dtype=bool)
        per_table = NEAREST * NEAREST
        for table in range(TABLES):
            codes = own[:, table * per_table:(table + 1) * per_table]
            if codes.min() > here:
                break
            live = np.flatnonzero(first)
            x, y = codes[a[live]], codes[b[live]]
            earlier = np.zeros(len(live), dtype=bool)
            for k in range(per_table):
                earlier |= (x[:, k] < here) & (y == x[:, k, None]).any(axis=1)
            first[live[earlier]] = False
        links = np.bincount(a[first], copies[b[first]], minlength=len(ids)).astype(np.int64)
        linked = np.unique(a)
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[head[linked]])],
                                         names=["vec_id", "links", "head"])


def near_vector_groups(vectors: DataFrame) -> DataFrame:
    """Links among near-duplicate vectors, one row per row of ``vectors`` (vec_id, embedding, label).

    Two vectors link when their labels are equal and not null and their cosine
    is COSINE or more. Returns vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id reachable) and kept (whether that is the
    row's own). Vectors that are null, empty or zero, or hold null or
    non-finite numbers, and those of other dimensions, link with nothing.
    Further columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    usable = (
        F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    named = rows.withColumn("digest", F.when(usable, F.sha2(F.concat_ws(",", F.col("embedding").cast("array<string>")), 256)))
    classes = cut_lineage(named.where("digest is not null").groupBy("label", "digest").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")))
    places = cut_lineage(
        classes.select("vec_id", "embedding").mapInArrow(_hash_vectors, "vec_id long, buckets array<long>")
        .join(classes.select("vec_id", "label"), "vec_id").select("vec_id", "label", F.explode("buckets").alias("bucket")))
    sizes = places.groupBy("label", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = deal_blocks(places, sizes, ["label", "bucket"], "vec_id").join(
        classes.select("vec_id", "copies", "embedding"), "vec_id")
    compared = cut_lineage(gather_blocks(blocks, ["label", "bucket"]).mapInArrow(
        _compare_buckets, "vec_id long, links long, head long"))
    found = link_components(compared.select(F.col("vec_id").alias("a"), F.col("head").alias("b")).distinct())
    links = compared.groupBy("vec_id").agg(F.sum("links").alias("links"))
    result = (
        classes.drop("embedding").join(links, "vec_id", "left")
        .join(found.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("group_id"))
    )
    return named.drop("embedding").join(result, ["label", "digest"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("group_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("component_id") == F.col("vec_id"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of every embedding."""
    return near_vector_groups(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
