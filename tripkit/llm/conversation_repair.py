"""Repair the order of roles in chat conversations at the least cost.

Chat training expects an optional system turn and then pairs of a user and an
assistant turn. A repair keeps, re-roles or deletes each turn and inserts empty
ones. Every repair of the first turns that ends on some role is an item;
deductions extend items by one edit and never make them cheaper. An agenda pops
the item with the smallest cost and edit list first, so each item is final when
it is popped, and the search ends with the first repair of the whole
conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What an undeleted turn adds that breaks off in the middle of a sentence.
TRUNCATED_COST = 3
#: Role initials that may follow each one; "" is the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
NAMES = {"u": "user", "a": "assistant"}
#: Turns that one agenda works on. Longer conversations chain several.
SEGMENT = 256

_BLANK = r"[\x20\x09-\x0D]"


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, start: str, whole: bool) -> dict[str, tuple[int, str]]:
    """Cost and edit list of the cheapest repair per role that it ends on.

    ``turns`` has one character for each turn: its role's initial, in upper
    case if the text is truncated, or "x" if the turn must go. ``start`` is the
    initial of the turn before. With ``whole``, the search stops at the first
    complete repair.
    """
    agenda, final, found = [(0, "", 0, start)], set(), {}
    while agenda:
        cost, edits, at, role = heappop(agenda)
        if (at, role) in final:
            continue
        final.add((at, role))
        if at == len(turns):
            found[role] = cost, edits
            if whole and role in ENDS:
                return {role: found[role]}
        for after in NEXT[role]:
            if after != "s":
                heappush(agenda, (cost + COST[INSERT], edits + INSERT, at, after))
        if at == len(turns):
            continue
        turn = turns[at]
        heappush(agenda, (cost + COST[DELETE], edits + DELETE, at + 1, role))
        if turn == "x":
            continue
        kept = cost + (TRUNCATED_COST if turn.isupper() else 0)
        for after in NEXT[role]:
            if turn.lower() == after:
                heappush(agenda, (kept, edits + KEEP, at + 1, after))
            elif after != "s":
                heappush(agenda, (kept + COST[REROLE], edits + REROLE, at + 1, after))
    return found


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and edit list of the cheapest repair of a whole conversation; of
    equally cheap ones, the first in ASCII order.

    Equal costs mean that neither list begins with the other, as each further
    edit of the same turns costs something. So the order of two lists stays
    when both are continued, and segments can be repaired one after another.
    """
    ends = {"": (0, "")}
    for at in range(0, len(turns), SEGMENT):
        last = at + SEGMENT >= len(turns)
        longer: dict[str, tuple[int, str]] = {}
        for start, (cost, edits) in ends.items():
            for role, (more, added) in cheapest_edits(turns[at : at + SEGMENT], start, last).items():
                longer[role] = min(longer.get(role, (cost + more, "~")), (cost + more, edits + added))
        ends = longer
    return min(repair for role, repair in ends.items() if role in ENDS)


class Conversation:
    """One conversation, first its turns' facts, then their texts."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.turns: list[str] = []
        self.counts = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.first_turn = self.last_turn = self.role = None
        self.cost, self.edits = 0, ""
        self.planned = False
        self.at, self.position, self.before = 0, 0, ""
        self.digest = hashlib.sha256()

    def note(self, turn: int | None, role: str, fault: str | None) -> None:
        """Take in the facts of the next turn."""
        if turn is not None:
            if self.last_turn is None:
                self.first_turn = turn
            elif turn != self.last_turn:
                self.counts["gaps"] += turn - self.last_turn - 1
            self.last_turn = turn
        initial = role[:1]
        if self.role is not None and self.role + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.role = initial
        if fault:
            self.counts[fault] += 1
        known = initial if initial in ("s", "u", "a") else "-"
        if fault in ("blank", "duplicate"):
            self.turns.append("x")
        elif fault == "truncated":
            self.turns.append(known.upper() if known != "-" else "T")
        else:
            self.turns.append(known)

    def plan(self) -> None:
        if not self.planned:
            self.cost, self.edits = cheapest_repair("".join(self.turns))
            self.planned = True

    def _emit(self, edit: str, role: str, text: str) -> tuple:
        self.digest.update(f"{chr(10) if self.position else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        self.position += 1
        self.before = role[:1]
        return self.conv_id, self.position - 1, edit, role, text

    def inserted(self) -> Iterator[tuple]:
        """The turns to insert before the next one that exists."""
        while self.edits[self.at : self.at + 1] == INSERT:
            self.at += 1
            yield self._emit(INSERT, NAMES[NEXT[self.before][-1]], "")

    def repaired(self, role: str, text: str) -> Iterator[tuple]:
        """What the next turn becomes: position, edit, role and text."""
        self.plan()
        yield from self.inserted()
        edit = self.edits[self.at]
        self.at += 1
        if edit == KEEP:
            yield self._emit(edit, role, text)
        elif edit == REROLE:
            yield self._emit(edit, NAMES[NEXT[self.before][-1]], text)

    def summary(self) -> tuple:
        return (self.conv_id, *self.counts.values(), self.cost, self.edits, self.digest.hexdigest())


TURN = "position long, edit string, role string, text string"
SUMMARY = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)
_ARROW = {"long": pa.int64(), "string": pa.string()}


def _turn_facts(turns: DataFrame) -> DataFrame:
    """``turns`` with the first fault of each: blank, duplicate or truncated."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return rows.withColumn("copy", F.row_number().over(same)).withColumn(
        "fault",
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?]{_BLANK}*+\z"), "truncated"),
    )


def _streamed(turns: DataFrame, conversations: DataFrame | None, whole_turns: bool) -> DataFrame:
    facts = _turn_facts(turns)
    # Each conversation's facts arrive before its texts, so that no text has to
    # wait in memory for the end of its conversation.
    parts = F.explode(F.array(F.lit(1), F.lit(2))).alias("part")
    rows = facts.select("*", F.xxhash64("text").alias("text_key"), parts).select(
        "conv_id", "part", "turn", "role", "fault", "text_key", "copy",
        F.when(F.col("part") == 2, F.col("text")).alias("text"),
    )
    if conversations is not None:
        ids = conversations.select("conv_id").distinct().withColumn("part", F.lit(0))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "text_key", "copy")
    fields = TURN if whole_turns else SUMMARY

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, schema = None, None

        def finish() -> list[tuple]:
            if current is None:
                return []
            current.plan()
            last = list(current.inserted())
            return last if whole_turns else [current.summary()]

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found, strict=True) if found else [[]] * len(schema)
            arrays = [pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, schema=schema)

        for batch in batches:
            if schema is None:
                named = [f.split() for f in fields.split(", ")]
                schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), *[(n, _ARROW[t]) for n, t in named]])
            out: list[tuple] = []
            columns = {name: batch.column(name).to_pylist() for name in ("conv_id", "part", "turn", "role", "fault", "text")}
            for conv_id, part, turn, role, fault, text in zip(*columns.values(), strict=True):
                if current is None or conv_id != current.conv_id:
                    out += finish()
                    current = Conversation(conv_id)
                if part == 1:
                    current.note(turn, role, fault)
                elif part == 2:
                    changed = list(current.repaired(role, text))
                    out += changed if whole_turns else []
            yield batch_of(out)
        if schema is not None:
            yield batch_of(finish())

    id_type = turns.select("conv_id").schema[0].dataType
    return rows.mapInArrow(repair, f"conv_id {id_type.simpleString()}, {fields}")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``position`` from
    0, ``edit`` (K kept, R re-roled, I inserted), ``role`` and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read. Turns are ordered by ``turn``, those without one first; ties
    go by role, then by a hash of the text. Null and blank texts and repeated
    messages are deleted. A null role is an unknown one and must change.
    """
    return _streamed(turns, None, whole_turns=True)


def repair_summaries(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what was wrong and how it was repaired.

    * ``gaps``: turn numbers missing between the first and the last
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault
    * ``illegal``: neighbours whose roles may not follow each other
    * ``cost`` and ``audit``: the cheapest edits, a letter for each
    * ``repaired_sha256``: digest of the repaired ``role:text`` lines

    ``conversations`` may name ids to report even if they have no turns. A
    conversation streams through one task, as its digest needs all texts in
    order; only a character for each turn is held in memory.
    """
    return _streamed(turns, conversations, whole_turns=False)
