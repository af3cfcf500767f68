"""Conversation repairs against every possible edit list of small, made-up
conversations."""

import hashlib
import itertools
import random

from tripkit.llm import conversation_repair as repair

ROLES = {"s": "system", "u": "user", "a": "assistant"}


def apply(turns: str, edits: str) -> tuple[int, str] | None:
    """Cost and role initials of an edit list, or None if it isn't possible."""
    cost, roles, at = 0, "", 0
    for edit in edits:
        cost += {"K": 0, "R": 3, "D": 4, "I": 3}[edit]
        after = "a" if roles[-1:] == "u" else "u"
        if edit == "I":
            roles += after
            continue
        if at == len(turns) or (turns[at] == "x" and edit != "D"):
            return None
        cost += 3 if turns[at].isupper() and edit != "D" else 0
        roles += {"K": turns[at].lower(), "R": after, "D": ""}[edit]
        at += 1
    pairs = roles.removeprefix("s")
    legal = pairs == "ua" * (len(pairs) // 2) and (pairs or not roles)
    return (cost, roles) if at == len(turns) and legal else None


def cheapest(turns: str) -> tuple[int, str]:
    lists = ("".join(e) for n in range(len(turns), len(turns) + 4) for e in itertools.product("DIKR", repeat=n))
    return min((found[0], e) for e in lists if (found := apply(turns, e)))


def test_every_edit_list_of_short_conversations():
    rng = random.Random(1)
    for n in range(5):
        for _ in range(12):
            turns = "".join(rng.choices("suaxSUAT-", k=n))
            assert repair.cheapest_repair(turns) == cheapest(turns), turns


def test_segments_give_the_repair_of_the_whole(monkeypatch):
    rng = random.Random(2)
    turns = ["".join(rng.choices("uauauasxUA-", k=40)) for _ in range(20)]
    whole = [repair.cheapest_repair(t) for t in turns]
    monkeypatch.setattr(repair, "SEGMENT", 3)
    assert [repair.cheapest_repair(t) for t in turns] == whole


def test_repaired_turns_and_summaries(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
        (2, 0, "user", "Same."), (2, 0, "user", "Same."), (2, 4, "assistant", "cut o"),
        (3, None, None, "Odd."), (3, 2, "assistant", None), (3, 3, "assistant", "Yes. \n"),
        (4, 1, "user", "  "),
    ]
    schema = "conv_id long, turn int, role string, text string, edit string, part string"
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], schema)
    ids = spark.createDataFrame([(i, 0) for i in (1, 2, 3, 4, 5, 5)], "conv_id long, part int")
    got = {r.conv_id: r for r in repair.repair_summaries(turns, ids).collect()}
    counts = {i: tuple(r)[1:8] for i, r in got.items()}
    assert counts == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (3, 0, 1, 1, 1, 7, "KDK"),
        3: (0, 1, 0, 0, 2, 7, "RDK"),
        4: (0, 1, 0, 0, 0, 4, "D"),
        5: (0, 0, 0, 0, 0, 0, ""),
    }
    repaired = repair.repair_conversations(turns).orderBy("conv_id", "position").collect()
    for conv_id, row in got.items():
        lines = "\n".join(f"{r.role}:{r.text}" for r in repaired if r.conv_id == conv_id)
        assert hashlib.sha256(lines.encode()).hexdigest() == row.repaired_sha256
    assert [(r.role, r.edit) for r in repaired if r.conv_id == 3] == [("user", "R"), ("assistant", "K")]


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair.repair_summaries(none).count() == 0
    assert repair.repair_conversations(none).count() == 0
