"""Connected components of graphs whose nodes are numbered or named.

Every node keeps a pointer to a smaller node of its component. In each round a
node, and the node it points to, take the smallest grandparent among their
neighbours, and every pointer jumps to its grandparent, so a chain of n links
settles in about log(n) rounds. A round consists of grouped minima, combined
before they are shuffled, and equi-joins, whose oversized partitions adaptive
execution splits. Rounds run until no pointer moves. Each is written to the
shared checkpoint folder, from which a lost executor's work is recovered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.storage import cut_lineage

# Shares into which the members of one key are dealt when they are linked.
KEY_SHARES = 64


def link_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); component is the smallest node reachable.

    Repeated links and links of a node to itself are fine; rows with a null end are ignored.
    """
    ends = links.select("a", "b").dropna()
    edges = cut_lineage(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    state = edges.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("up"))
    state = cut_lineage(_with_grandparent(state))
    while True:
        near = (
            edges.join(state.select(F.col("node").alias("b"), "top"), "b")
            .groupBy("a").agg(F.min("top").alias("near"))
        )
        seen = state.join(near.withColumnRenamed("a", "node"), "node")
        moves = (
            seen.select(F.col("up").alias("node"), F.least("near", "top").alias("up"))
            .unionByName(seen.select("node", F.least("near", "top", "up").alias("up")))
            .groupBy("node").agg(F.min("up").alias("up"))
        )
        after = cut_lineage(_with_grandparent(moves).join(
            state.select("node", F.col("top").alias("was")), "node"))
        state = after.drop("was")
        if after.where((F.col("top") != F.col("was")) | (F.col("top") != F.col("up"))).isEmpty():
            return state.select("node", F.col("top").alias("component"))


def _with_grandparent(state: DataFrame) -> DataFrame:
    """``state`` (node, up) with ``top``, the pointer of the node that ``up`` names."""
    return state.join(state.select(F.col("node").alias("up"), F.col("up").alias("top")), "up").select("node", "up", "top")


def key_links(memberships: DataFrame) -> DataFrame:
    """Links (a, b) that join all nodes sharing a key, one per membership and a few per key.

    ``memberships`` has ``node`` and ``key``. The members of a key are dealt
    into shares; each links to the smallest member of its share, and those
    link to the smallest of the key. So no task gets all members of a busy key.
    """
    share: Column = F.pmod(F.xxhash64("node"), F.lit(KEY_SHARES))
    members = memberships.select("node", "key").dropna().withColumn("share", share)
    firsts = members.groupBy("key", "share").agg(F.min("node").alias("first"))
    heads = firsts.groupBy("key").agg(F.min("first").alias("head"))
    within = members.join(firsts, ["key", "share"]).select(F.col("first").alias("a"), F.col("node").alias("b"))
    return within.unionByName(firsts.join(heads, "key").select(F.col("head").alias("a"), F.col("first").alias("b")))


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node connected to it.

    ``nodes`` has column ``node``; ``memberships`` has ``node`` and ``key``, and
    nodes that share a key are linked. Nodes without memberships are components
    of their own.
    """
    # The first member of a share links to itself, as does one alone with its key. That joins nothing, so it takes no part in the rounds.
    found = link_components(key_links(memberships).where("a <> b"))
    return nodes.select("node").distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
