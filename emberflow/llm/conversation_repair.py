"""The cheapest edits that give damaged conversations a well-formed structure.

A well-formed conversation has one optional system turn, then pairs of a user
and an assistant turn, or no turns at all. Each turn can be kept, given the
role that its place asks for, or deleted; empty turns can be inserted. Blank and
repeated turns must go, and a turn that breaks off costs extra where it stays.
Of equally cheap repairs the one whose edits read least in ASCII is taken.

The edits come from a shortest-path computation over the states of that
structure. It runs backward and keeps the states' costs only at checkpoints, a
square root of the number of turns apart; walking forward, it computes the costs
of one block again at a time. A task holds one byte for each turn of a
conversation, as long as the edits that it returns; texts only stream through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.storage import cut_lineage

WORD = r"[^\x20\x09-\x0D]"
RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
DELETE, INSERT, KEEP, RELABEL = "DIKR"
# What a turn is for the repair: its role's initial (s, u, a or another) and its fault.
ROLES, FAULTS = "sua?", ("", "blank", "duplicate", "truncated")
USER, ASSISTANT = 1, 2

# States of the structure: nothing yet, after the system turn, after a user turn, after an assistant turn.
# Each expects one role next and leads on to one state; the first also takes a system turn.
EXPECTED = (USER, USER, ASSISTANT, USER)
NEXT = (2, 2, 3, 2)
FINAL_COSTS = (0, 2 * INSERT_COST, INSERT_COST, 0)

PLAN_SCHEMA = "conv_id long, turns long, blank long, duplicate long, truncated long, illegal long, cost long, edits string"


def _options(code: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) for a turn, edits in ASCII order."""
    role, fault = divmod(code, 4)
    found = [(DELETE, DELETE_COST, state)]
    if fault in (1, 2):
        return found
    extra = TRUNCATED_COST if fault == 3 else 0
    if role == 0 and state == 0:
        found.append((KEEP, extra, 1))
    elif role == EXPECTED[state]:
        found.append((KEEP, extra, NEXT[state]))
    return [*found, (RELABEL, RELABEL_COST + extra, NEXT[state])]


OPTIONS = [[_options(code, state) for state in range(4)] for code in range(16)]


def _costs_before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost from each state on before a turn, given those after it."""
    own = [min(cost + after[to] for _, cost, to in OPTIONS[code][state]) for state in range(4)]
    # Two insertions lead back to where a third would begin.
    return tuple(min(own[s], INSERT_COST + own[NEXT[s]], 2 * INSERT_COST + own[NEXT[NEXT[s]]]) for s in range(4))


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The cost and the edits of the cheapest repair of a conversation, one code a turn (4 * role + fault)."""
    n = len(codes)
    step = isqrt(n) + 1
    costs = FINAL_COSTS
    checkpoints = {n: costs}
    for i in range(n - 1, -1, -1):
        costs = _costs_before(codes[i], costs)
        if i % step == 0:
            checkpoints[i] = costs
    total, state, edits = costs[0], 0, []
    for low in range(0, n, step):
        high = min(low + step, n)
        block = [checkpoints[high]]
        for i in range(high - 1, low - 1, -1):
            block.append(_costs_before(codes[i], block[-1]))
        block.reverse()
        for i in range(low, high):
            here, after = block[i - low], block[i - low + 1]
            while True:
                tight = {edit: to for edit, cost, to in OPTIONS[codes[i]][state] if cost + after[to] == here[state]}
                if DELETE not in tight and INSERT_COST + here[NEXT[state]] == here[state]:
                    edits.append(INSERT)
                    state = NEXT[state]
                    continue
                edit = min(tight)
                edits.append(edit)
                state = tight[edit]
                break
    edits.append(INSERT * (FINAL_COSTS[state] // INSERT_COST))
    return total, "".join(edits)


def _ordered_turns(conversations: DataFrame) -> DataFrame:
    """Turns with what orders them in their conversation: turn (null first), role, digest of the text."""
    return conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"),
    ).withColumn("digest", F.md5("text"))


ORDER = ("conv_id", "turn", "role", "digest")


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns, blank, duplicate, truncated, illegal, cost, edits) for each conversation.

    ``conversations`` has conv_id, turn, role and text; further columns are
    ignored. Turns stand in order, a null turn first and equal ones by role and
    text. Null roles and texts count as one space. ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault: no word, the same role and
    text as an earlier turn, or a last word that ends no sentence. ``illegal``
    counts neighbours whose roles may not follow each other. ``edits`` has one
    letter for each turn (Keep, Relabel, Delete) and each Insert.
    """
    turns = _ordered_turns(conversations)
    fault = F.when(~F.col("text").rlike(WORD), 1).when(~F.col("text").rlike(rf"[.!?][\x20\x09-\x0D]*\z"), 3).otherwise(0)
    # Equal rows are counted before they are moved, and only digests of texts are.
    distinct = turns.select(*ORDER, fault.alias("fault")).groupBy(*ORDER).agg(
        F.max("fault").alias("fault"), F.count(F.lit(1)).alias("copies"))
    first = distinct.groupBy("conv_id", "role", "digest").agg(
        F.min(F.struct(F.col("turn").isNotNull().alias("has_turn"), "turn")).alias("at")).select(
        F.col("conv_id").alias("_conv_id"), F.col("at.turn").alias("_turn"), F.col("role").alias("_role"),
        F.col("digest").alias("_digest"), F.lit(True).alias("first"))
    same = [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in ORDER]
    marked = distinct.join(first, same, "left").select(*ORDER, "fault", "copies", F.col("first").isNotNull().alias("first"))
    role = F.position(F.substring("role", 1, 1), F.lit("sua"))
    role = F.when((role == 0) | (F.col("role") == ""), 3).otherwise(role - 1)
    gathered = marked.select(*ORDER, role.cast("int").alias("initial"), "fault", "copies", "first").repartition(
        "conv_id").sortWithinPartitions(*ORDER)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, codes, done = None, bytearray(), []
        for batch in batches:
            for conv_id, initial, fault, copies, first in zip(*[x.to_pylist() for x in batch.columns], strict=True):
                if codes and conv_id != current:
                    done.append(_planned(current, bytes(codes)))
                    codes = bytearray()
                current = conv_id
                repeated = 4 * initial + (fault if fault == 1 else 2)
                codes.append(4 * initial + fault if first else repeated)
                codes += bytes([repeated]) * (copies - 1)
            if done:
                yield _batch(done, PLAN_NAMES)
                done = []
        if codes:
            yield _batch([_planned(current, bytes(codes))], PLAN_NAMES)

    return gathered.select("conv_id", "initial", "fault", "copies", "first").mapInArrow(plan, PLAN_SCHEMA)


PLAN_NAMES = [x.split()[0] for x in PLAN_SCHEMA.split(", ")]
LEGAL = {(0, 1), (1, 2), (2, 1)}


def _planned(conv_id: int, codes: bytes) -> tuple:
    counts = [sum(codes.count(4 * role + fault) for role in range(4)) for fault in (1, 2, 3)]
    illegal = sum((a // 4, b // 4) not in LEGAL for a, b in zip(codes[:-1], codes[1:], strict=True))
    cost, edits = cheapest_edits(codes)
    return conv_id, len(codes), *counts, illegal, cost, edits


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))


REPAIRED_SCHEMA = "conv_id long, place long, edit string, role string, text string"


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text): the turns that are left or new after the planned repairs, in order.

    ``conversations`` must be what ``plans`` was made from. The turns of a
    conversation stream through one task behind its plan, in order and within
    one partition, so what follows can read them without another shuffle.
    """
    steps = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                         F.lit(None).cast("string").alias("digest"), F.col("edits").alias("text"))
    turns = _ordered_turns(conversations).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "digest", "text")
    stream = steps.unionByName(turns).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, edits, at, place, state = None, "", 0, 0, 0
        for batch in batches:
            rows = []
            for own, kind, role, text in zip(*[x.to_pylist() for x in batch.columns], strict=True):
                if kind == 0:
                    conv_id, edits, at, place, state = own, text, 0, 0, 0
                else:
                    edit = edits[at]
                    at += 1
                    if edit != DELETE:
                        system = edit == KEEP and state == 0 and role[:1] == "s"
                        rows.append((conv_id, place, edit, role if edit == KEEP else _role(state), text))
                        state, place = 1 if system else NEXT[state], place + 1
                # Empty turns stand before the next turn or at the end.
                while edits[at:at + 1] == INSERT:
                    rows.append((conv_id, place, INSERT, _role(state), ""))
                    state, place, at = NEXT[state], place + 1, at + 1
            if rows:
                yield _batch(rows, REPAIRED_NAMES)

    return stream.select("conv_id", "kind", "role", "text").mapInArrow(repair, REPAIRED_SCHEMA)


REPAIRED_NAMES = [x.split()[0] for x in REPAIRED_SCHEMA.split(", ")]


def _role(state: int) -> str:
    return "user" if EXPECTED[state] == USER else "assistant"


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of ``repaired_turns``: SHA-256 of its ``role:text`` lines; conversations left empty are missing."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha, done = None, None, []
        for batch in batches:
            for conv_id, role, text in zip(*[x.to_pylist() for x in batch.columns], strict=True):
                line = f"{role}:{text}".encode()
                if sha is not None and conv_id == current:
                    sha.update(b"\n" + line)
                    continue
                if sha is not None:
                    done.append((current, sha.hexdigest()))
                current, sha = conv_id, hashlib.sha256(line)
            if done:
                yield _batch(done, ["conv_id", "repaired_sha256"])
                done = []
        if sha is not None:
            yield _batch([(current, sha.hexdigest())], ["conv_id", "repaired_sha256"])

    return repaired.select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")


def turn_gaps(conversations: DataFrame) -> DataFrame:
    """(conv_id, gaps): how many turn numbers are missing between a conversation's first and last; null turns don't count."""
    return conversations.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cost, edits (``audit``) and digest of the repaired turns for every conv_id of ``conv_ids``; zeros where it has no turns."""
    plans = cut_lineage(plan_repairs(conversations))
    digests = repaired_digests(repaired_turns(conversations, plans))
    zero, text = F.lit(0).cast("long"), F.lit("")
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        conv_ids.select(F.col("conv_id").cast("long")).distinct()
        .join(turn_gaps(conversations), "conv_id", "left").join(plans, "conv_id", "left").join(digests, "conv_id", "left")
        .select("conv_id", F.coalesce("gaps", zero).alias("gaps"), *[F.coalesce(x, zero).alias(x) for x in counts],
                F.coalesce("edits", text).alias("audit"),
                F.coalesce("repaired_sha256", F.sha2(text, 256)).alias("repaired_sha256"))
    )
