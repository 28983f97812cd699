"""Repair the turns of conversations with the cheapest edits.

A repaired conversation has at most one system turn, at its start, and then
pairs of a user and an assistant turn; it may also be empty. Turns can be kept,
deleted, given another role, or inserted.

All turns of a conversation meet in one task, in order, but it is never held
there. One pass goes over the turns from last to first: for each turn and each
state that the repaired turns before it can be in, it finds the best next edit.
These choices take one byte and stay with their turn, so Spark's sort, which
spills to disk, keeps them while it turns the order round. A second pass
then follows the choices from first to last.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = range(4)  # in the order of their initials
INITIALS = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3

# States by the last repaired turn: none yet, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIAL_STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# What it still costs to end well from each state.
END_COSTS = (0, 2 * COST[INSERT], COST[INSERT], 0)

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
FAULTS = ("none", "blank", "duplicate", "truncated")
LEGAL_PAIRS = {"su", "ua", "au"}

WORD = r"[^ \t-\r]"
TURNS = "conv_id long, place long, turn long, edit string, fault string, role string, text string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


@functools.cache
def choose(initial: str, fault: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs from each state before a turn, less the smallest, and the best edits as two bits for each state.

    ``after`` has the costs from each state behind the turn. Of equally cheap
    edits, the one with the smaller initial is taken, which makes the string of
    all edits the smallest as well.
    """
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    options: list[dict[int, int]] = []
    for state, follows in FOLLOWS.items():
        found = {DELETE: COST[DELETE] + after[state]}
        if fault not in (BLANK, DUPLICATE):
            kept = INITIAL_STATES.get(initial)
            if kept == follows or kept == SYSTEM and state == NONE:
                found[KEEP] = extra + after[kept]
            found[REROLE] = COST[REROLE] + extra + after[follows]
        options.append(found)
    # Two inserted turns in a row lead back to the same state, so one round settles user and assistant.
    without = [min(found.values()) for found in options]
    costs = list(without)
    for state in (USER, ASSISTANT, NONE, SYSTEM):
        ahead = without[FOLLOWS[state]] if state in (USER, ASSISTANT) else costs[USER]
        options[state][INSERT] = COST[INSERT] + ahead
        costs[state] = min(without[state], COST[INSERT] + ahead)
    edits = [min(e for e, cost in found.items() if cost == costs[state]) for state, found in enumerate(options)]
    return tuple(c - min(costs) for c in costs), sum(e << 2 * state for state, e in enumerate(edits))


def _with_choices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the best edits to turns that come from last to first."""
    conversation, costs = (), END_COSTS
    for batch in batches:
        found = []
        for conv_id, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "initial", "fault"))):
            if conversation != (conv_id,):
                conversation, costs = (conv_id,), END_COSTS
            edits = 0
            if fault is not None:
                costs, edits = choose(initial if initial in INITIAL_STATES else "", fault, costs)
            found.append(edits)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int16())], names=[*batch.schema.names, "edits"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Edited turns, from first to last: conv_id, turn, edit, fault, role before, role and text after.

    Inserted turns have no fault and no role before. A conversation begins
    with a row that has no edit and ends with its last inserted turns.
    """

    def insert(state: int) -> tuple:
        return conversation[0], None, INSERT, None, None, ROLES[FOLLOWS[state]], ""

    conversation, state = (), NONE
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "edits"))
        for conv_id, turn, role, text, fault, edits in zip(*columns):
            if conversation != (conv_id,):
                while conversation and END_COSTS[state]:
                    yield insert(state)
                    state = FOLLOWS[state]
                conversation, state = (conv_id,), NONE
                yield conv_id, None, None, None, None, None, None
            if fault is None:
                continue
            while (edit := edits >> 2 * state & 3) == INSERT:
                yield insert(state)
                state = FOLLOWS[state]
            after = role
            if edit == KEEP:
                state = INITIAL_STATES[role[0]]
            elif edit == REROLE:
                state = FOLLOWS[state]
                after = ROLES[state]
            yield conv_id, turn, edit, fault, role, after, text
    while conversation and END_COSTS[state]:
        yield insert(state)
        state = FOLLOWS[state]


def _chosen(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """The turns with their faults and best edits, in order within partitions that hold whole conversations."""
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("real"),
    )
    if conversations is not None:
        none = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))]
        rows = rows.unionAll(conversations.select("conv_id", *none, F.lit(False).alias("real")))
    order = [F.asc_nulls_first("turn"), "role", "text"]
    same = Window.partitionBy("conv_id", "real", F.xxhash64("role", "text")).orderBy(*order)
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    fault = (
        F.when(~F.col("real"), None)
        .when(~F.col("text").rlike(WORD), BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][ \t-\r]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    judged = rows.select("conv_id", "real", "turn", "role", "text", "copy", fault.cast("short").alias("fault"), F.substring("role", 1, 1).alias("initial"))
    backwards = [F.desc("real"), F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("copy")]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in judged.schema.fields)
    chosen = judged.sortWithinPartitions("conv_id", *backwards).mapInArrow(_with_choices, f"{fields}, edits short")
    return chosen.sortWithinPartitions("conv_id", "real", *order, "copy")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its edit, and the turns to insert, as rows of TURNS.

    ``turns`` has conv_id, turn, role and text. They stand in the order of
    turn (null first), then of role and text. ``place`` counts a repaired
    conversation's turns from 0; a deleted turn has none. A fault is blank (no
    word), duplicate (role and text occurred before) or truncated (the last word
    doesn't end in a full stop, exclamation or question mark), whichever is met
    first. Blank and duplicate turns are always deleted.

    A null role or text counts as empty, and turns with a null conv_id are a
    conversation. A role is known by its first letter. An empty table gives no
    rows; other columns are not read.
    """

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, place = [], 0, 0

        def table() -> pa.RecordBatch:
            types = (pa.int64(), pa.int64(), pa.int64(), *[pa.string()] * 4)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=[f.split()[0] for f in TURNS.split(", ")])

        for conv_id, turn, edit, fault, _, role, text in _edited(batches):
            if edit is None:
                place = 0
                continue
            held.append((conv_id, None if edit == DELETE else place, turn, INITIALS[edit], FAULTS[fault or SOUND], role, text))
            place += edit != DELETE
            size += len(text) + 100
            if size >= 4 << 20:
                yield table()
                held, size = [], 0
        if held:
            yield table()

    return _chosen(turns, None).mapInArrow(edited, TURNS)


class _Report:
    """What is said about one conversation, gathered turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns: tuple[int, int, int] | None = None  # first, last, different ones
        self.faults = [0] * len(FAULTS)
        self.illegal = self.cost = 0
        self.before: str | None = None
        self.audit = bytearray()
        self.digest, self.begun = hashlib.sha256(), False

    def add(self, turn: int | None, edit: int, fault: int | None, was: str | None, role: str, text: str) -> None:
        if edit != INSERT:
            self.faults[fault] += 1
            self.illegal += self.before is not None and self.before + was[:1] not in LEGAL_PAIRS
            self.before = was[:1]
            if turn is not None:
                first, last, different = self.turns or (turn, turn, 1)
                self.turns = first, turn, different + (turn != last)
        self.cost += COST[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
        self.audit += INITIALS[edit].encode()
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.begun else ''}{role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        first, last, different = self.turns or (0, 0, 1)
        return self.conv_id, last - first + 1 - different, *self.faults[1:], self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row of REPORT per conversation: its faults, the edits that mend it, and a digest of the result.

    ``gaps`` counts the numbers missing between the first and last turn,
    ``illegal`` the neighbours that can't follow each other before the repair.
    ``audit`` has the initials of all edits (Keep, Rerole, Delete, Insert) and
    ``cost`` what they cost; ``repaired_sha256`` is the digest of the repaired
    turns as ``role:text`` lines. ``conversations`` may name further conv_ids,
    which are reported even without turns. Odd input is treated as
    in ``repaired_turns``.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now = [], None
        types = (pa.int64(),) * 7 + (pa.string(),) * 2

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=[f.split()[0] for f in REPORT.split(", ")])

        for conv_id, turn, edit, fault, was, role, text in _edited(batches):
            if edit is not None:
                now.add(turn, edit, fault, was, role, text)
                continue
            if now:
                held.append(now.row())
            now = _Report(conv_id)
            if len(held) >= 10_000:
                yield table()
                held = []
        if now:
            held.append(now.row())
            yield table()

    return _chosen(turns, conversations).mapInArrow(report, REPORT)
