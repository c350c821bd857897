"""Repairs of conversations against every possible edit sequence, on small made-up turns."""

import hashlib
import itertools
import random
import re

from emberflow.llm.conversation_repair import cheapest_edits, plan_repairs, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
WELL_FORMED = re.compile(r"(s?(ua)+)?")


def best_by_trying_all(codes):
    """The cheapest edits, least in ASCII, of all ways to edit turns and to insert up to two between them."""
    best = None
    inserts = ["", "u", "a", "ua", "au"]
    choices = []
    for code in codes:
        role, fault = divmod(code, 4)
        stays = [] if fault in (1, 2) else [("K", "sua?"[role], 5 * (fault == 3))] + [("R", x, 1 + 5 * (fault == 3)) for x in "ua"]
        choices.append([("D", "", 2), *stays])
    for gaps in itertools.product(inserts, repeat=len(codes) + 1):
        for picked in itertools.product(*choices):
            roles = gaps[0] + "".join(r + g for (_, r, _), g in zip(picked, gaps[1:], strict=True))
            if WELL_FORMED.fullmatch(roles):
                cost = sum(c for _, _, c in picked) + 5 * sum(map(len, gaps))
                edits = "I" * len(gaps[0]) + "".join(e + "I" * len(g) for (e, _, _), g in zip(picked, gaps[1:], strict=True))
                best = min(best or (cost, edits), (cost, edits))
    return best


def test_edits_are_cheapest_and_least():
    rng = random.Random(5)
    for n in range(5):
        for _ in range(12):
            codes = bytes(4 * rng.randrange(4) + rng.choice([0, 0, 0, 3, 1, 2]) for _ in range(n))
            assert cheapest_edits(codes) == best_by_trying_all(codes), list(codes)


def test_a_long_conversation_is_repaired_by_blocks():
    codes = bytes([4, 8] * 50_000)
    assert cheapest_edits(codes) == (0, "K" * 100_000)
    assert cheapest_edits(codes + bytes([5])) == (2, "K" * 100_000 + "D")


def test_faults_and_repaired_turns(spark):
    # Made-up turns: a repeated row, a blank text, one that breaks off, null roles, texts and turns.
    rows = [
        (1, 0, "user", "Hi there.", "x"), (1, 1, "assistant", "Yes?", "x"), (1, 1, "assistant", "Yes?", "x"), (1, 4, "user", " \t", "x"),
        (2, None, "system", "Be kind.", "x"), (2, 3, "user", "and then", "x"), (2, 5, "assistant", "Fine.", "x"),
        (3, None, None, None, "x"),
        (4, 2, "user", "Same.", "x"), (4, 4, "user", "Same.", "x"), (4, 5, "assistant", "Done.", "x"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 9, 9)], "conv_id long")
    got = {r.conv_id: r for r in repair_report(turns, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    plain = {k: tuple(v)[1:8] for k, v in got.items()}
    assert plain == {
        1: (2, 1, 1, 0, 1, 4, "KKDD"), 2: (1, 0, 0, 1, 0, 3, "RDK"), 3: (0, 1, 0, 0, 0, 2, "D"),
        4: (1, 0, 1, 0, 1, 2, "KDK"), 9: (0, 0, 0, 0, 0, 0, "")}
    assert got[1].repaired_sha256 == digest("user:Hi there.", "assistant:Yes?")
    assert got[2].repaired_sha256 == digest("user:Be kind.", "assistant:Fine.")
    assert got[3].repaired_sha256 == got[9].repaired_sha256 == hashlib.sha256(b"").hexdigest()


def test_inserted_and_relabelled_turns(spark):
    turns = spark.createDataFrame([(1, 0, "system", "Rules.", ""), (1, 1, "tool", "Look.", ""), (1, 2, "assistant", "So.", "")], SCHEMA)
    plans = plan_repairs(turns)
    assert [(r.edits, r.cost) for r in plans.collect()] == [("KRK", 1)]
    assert [(r.place, r.role, r.text) for r in repaired_turns(turns, plans).orderBy("place").collect()] == [
        (0, "system", "Rules."), (1, "user", "Look."), (2, "assistant", "So.")]
    assert plan_repairs(turns.limit(0)).count() == repaired_turns(turns.limit(0), plans.limit(0)).count() == 0
