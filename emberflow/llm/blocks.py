"""Comparing the members of groups in blocks of bounded size.

The members of a group are dealt into parts by a hash, and a block holds two
parts, or one with itself. Any two members meet in exactly one block, so a
large group becomes many bounded tasks instead of a single one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = 1024
# Values that more members hold are counted by products of matrices of WIDTH columns, others pair by pair.
FREQUENT = 24
WIDTH = 2048


def deal_blocks(members: DataFrame, sizes: DataFrame, keys: list[str], member: str) -> DataFrame:
    """``members`` of the groups in ``sizes`` (keys, n), one row per block that they are in, with columns i, j and side.

    ``side`` is 1 for the second part of a block of two parts, else 0.
    """
    parts = sizes.select(*keys, F.ceil(F.col("n") / PART).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64(member), F.col("parts")).cast("int")
    return (
        members.join(parts, keys).withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"i": F.least("mine", "other"), "j": F.greatest("mine", "other"),
                      "side": (F.col("mine") > F.col("other")).cast("int")})
        .drop("parts", "mine", "other")
    )


def gather_blocks(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of each block together and in order, as each_block() needs them."""
    names = [*keys, "i", "j"]
    return blocks.repartition(*names).sortWithinPartitions(*names)


def each_block(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of one block after another."""
    held: list[pa.Table] = []
    block = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        names = np.stack([table[x].to_numpy() for x in (*keys, "i", "j")], axis=1)
        cuts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1).tolist(), len(names)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            name = tuple(names[low].tolist())
            if held and name != block:
                yield pa.concat_tables(held)
                held = []
            block = name
            held.append(table.slice(low, high - low))
    if held:
        yield pa.concat_tables(held)


def list_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in a row, and where each list begins, with the end last."""
    lists = column.combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    return lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))


def shared_counts(member: np.ndarray, value: np.ndarray, members: int) -> np.ndarray:
    """How many values each two of ``members`` share; ``member[i]`` holds ``value[i]``, and nobody holds a value twice.

    The diagonal has no meaning.
    """
    order = np.argsort(value, kind="stable")
    member, value = member[order], value[order]
    starts = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1]))) if len(value) else np.empty(0, dtype=np.int64)
    counts = np.diff(np.append(starts, len(value)))
    shared = np.zeros((members, members), dtype=np.float32)

    often = counts > FREQUENT
    holders, column = member[np.repeat(often, counts)], np.repeat(np.arange(often.sum()), counts[often])
    for low in range(0, int(often.sum()), WIDTH):
        x, y = np.searchsorted(column, (low, low + WIDTH))
        held = np.zeros((members, column[y - 1] - low + 1), dtype=np.float32)
        held[holders[x:y], column[x:y] - low] = 1
        shared += held @ held.T

    starts, counts = starts[~often], counts[~often]
    for far in range(1, FREQUENT):
        starts, counts = starts[counts > far], counts[counts > far]
        if not len(starts):
            break
        left = np.repeat(starts - np.cumsum(counts - far) + counts - far, counts - far) + np.arange((counts - far).sum())
        a, b = member[left], member[left + far]
        pairs, times = np.unique(np.minimum(a, b) * members + np.maximum(a, b), return_counts=True)
        shared[pairs // members, pairs % members] += times
        shared[pairs % members, pairs // members] += times
    return shared


def block_heads(members: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each member the first one that it hangs together with over links between ``a`` and ``b``."""
    head = np.arange(members)
    while True:
        least = head.copy()
        np.minimum.at(least, a, head[b])
        np.minimum.at(least, b, head[a])
        least = least[least]
        if (least == head).all():
            return head
        head = least
