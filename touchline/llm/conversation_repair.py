"""Repair the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Turns may be kept, deleted or given another role, and
empty turns may be inserted, each at a cost. Blank and repeated turns must go.

The cheapest edits come from a table in the manner of the Four Russians. From
the end of a conversation backwards, the state is a vector: the cost of the rest
for each of the four places of the pattern (start, after system, after user,
after assistant). Less their least value, only few vectors exist. So the step
over any block of ``BLOCK`` turns is worked out once per vector and then looked
up. To trace the edits, blocks are opened again from their end, and of equally
cheap edits the first in the alphabet is taken at every place.

A conversation's rows are read in order and never held: one byte per turn is
kept to choose the edits, and texts pass by in a second reading.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import stored

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, CUT_OFF_COST = 3, 2, 2, 1
BLOCK = 3
BLANK = r"^[\x20\x09-\x0D]*$"
UNFINISHED = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*$"

# Places of the pattern, and where a user or assistant turn leads from each.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "": {}}
NEEDED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
# Kinds of turns: one that must go, or the role's initial ("" for others) and whether the text breaks off.
MUST_GO = 0
KINDS: list[tuple[str, bool] | None] = [None, *product(AFTER, (False, True))]
LAWFUL = {"su", "ua", "au"}

Vector = tuple[int, int, int, int]


def _next(place: int) -> int:
    return AFTER[NEEDED[place]][place]


def _settled(costs: list[int]) -> Vector:
    """Allow insertions: from any place, an empty turn leads to the next one."""
    for place in (USER, ASSISTANT, USER, START, SYSTEM):
        costs[place] = min(costs[place], INSERT_COST + costs[_next(place)])
    return tuple(costs)


END = _settled([0, 99, 99, 0])


@cache
def step(after: Vector, kind: int) -> tuple[Vector, int]:
    """The vector before a turn, from the one after it: (less its least value, that value)."""
    costs = [DELETE_COST + c for c in after]
    if kind != MUST_GO:
        initial, cut_off = KINDS[kind]
        for place in range(4):
            ways = [REROLE_COST + after[_next(place)]]
            if place in AFTER[initial]:
                ways.append(after[AFTER[initial][place]])
            costs[place] = min(costs[place], cut_off * CUT_OFF_COST + min(ways))
    settled = _settled(costs)
    least = min(settled)
    return tuple(c - least for c in settled), least


@cache
def block_step(after: Vector, block: bytes) -> tuple[Vector, int]:
    """``step`` over all turns of a block."""
    total = 0
    for kind in reversed(block):
        after, least = step(after, kind)
        total += least
    return after, total


@cache
def turn_edits(after: Vector, kind: int, place: int) -> tuple[str, int]:
    """The first of the cheapest edits at a turn, insertions before it included, and the place it leads to."""
    before, least = step(after, kind)
    edits = ""
    while True:
        left = before[place] + least
        if DELETE_COST + after[place] == left:
            return edits + DELETE, place
        if INSERT_COST + before[_next(place)] + least == left:
            edits, place = edits + INSERT, _next(place)
            continue
        initial, cut_off = KINDS[kind]
        kept = AFTER[initial].get(place)
        if kept is not None and cut_off * CUT_OFF_COST + after[kept] == left:
            return edits + KEEP, kept
        return edits + REROLE, _next(place)


@cache
def block_edits(after: Vector, block: bytes, place: int) -> tuple[str, int]:
    """``turn_edits`` over all turns of a block, whose inner vectors are found from its end."""
    inner = [after]
    for kind in reversed(block[1:]):
        inner.append(step(inner[-1], kind)[0])
    edits = ""
    for kind, vector in zip(block, reversed(inner), strict=True):
        added, place = turn_edits(vector, kind, place)
        edits += added
    return edits, place


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and initials, in order, of the cheapest edits that make a conversation sound."""
    vector, total, vectors = END, 0, []
    blocks = [bytes(kinds[i:i + BLOCK]) for i in range(0, len(kinds), BLOCK)]
    for block in reversed(blocks):
        vectors.append(vector)
        vector, least = block_step(vector, block)
        total += least
    place, edits = START, []
    for block in blocks:
        added, place = block_edits(vectors.pop(), block, place)
        edits.append(added)
    while place not in (START, ASSISTANT):
        edits.append(INSERT)
        place = _next(place)
    return total + vector[START], "".join(edits)


def _keyed(turns: DataFrame) -> DataFrame:
    """The turns with the columns that put them in order: turn, role and a 128-bit hash of the text."""
    clean = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return clean.withColumns({"h1": F.xxhash64("text"), "h2": F.xxhash64(F.lit(1), "text")})


# Spark puts NULL first.
ORDER = ["conv_id", "turn", "role", "h1", "h2"]
_AUDIT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


class _Audit:
    """The turns of one conversation as they are read, in order."""

    def __init__(self, conv_id: int):
        self.conv_id, self.kinds, self.last_initial = conv_id, bytearray(), None
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first_turn = self.last_turn = None

    def add(self, turn: int | None, initial: str, new: bool, blank: bool, unfinished: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        if self.last_initial is not None and self.last_initial + initial not in LAWFUL:
            self.illegal += 1
        self.last_initial = initial
        if blank or not new:
            self.blank, self.duplicate = self.blank + blank, self.duplicate + (not blank)
            self.kinds.append(MUST_GO)
        else:
            self.truncated += unfinished
            self.kinds.append(KINDS.index((initial if initial in AFTER else "", unfinished)))

    def row(self) -> tuple:
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal,
                *cheapest_edits(bytes(self.kinds)))


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation with at least one row.

    Columns: ``conv_id``; ``gaps``, the numbers missing between the least and
    greatest turn; ``blank``, ``duplicate`` and ``truncated`` turns, each counted
    for its first fault; ``illegal``, neighbours whose roles may not follow each
    other; ``cost`` and ``audit``, the edits' initials.

    Turns are ordered by ``turn``, NULL first, and turns of equal number by role
    and a hash of the text. A NULL role or text counts as one space. Rows without
    a ``conv_id`` are left out, other columns are ignored.
    """
    rows = _keyed(turns).select(
        "conv_id", "turn", "role", "h1", "h2", F.col("text").rlike(BLANK).alias("blank"),
        F.col("text").rlike(UNFINISHED).alias("unfinished"), F.lit(1).alias("is_row"))
    # The first place of each distinct role and text, put right before the row itself:
    # a row without this mark has been seen earlier.
    marks = rows.groupBy("conv_id", "role", "h1", "h2").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("m"))
    marks = marks.select("conv_id", F.col("m.turn").alias("turn"), "role", "h1", "h2",
                         F.lit(False).alias("blank"), F.lit(False).alias("unfinished"), F.lit(0).alias("is_row"))
    names = [c.split()[0] for c in _AUDIT.split(", ")]
    types = [pa.string() if c.endswith("string") else pa.int64() for c in _AUDIT.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, new = None, False
        for batch in batches:
            done = []
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "blank", "unfinished", "is_row")]
            for conv_id, turn, initial, blank, unfinished, is_row in zip(*columns, strict=True):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = _Audit(conv_id)
                if is_row:
                    current.add(turn, initial, new, blank, unfinished)
                new = not is_row
            yield _table(done, names, types)
        if current is not None:
            yield _table([current.row()], names, types)

    ordered = rows.unionByName(marks).repartition("conv_id").sortWithinPartitions(*ORDER, "is_row")
    return ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "blank", "unfinished",
                          "is_row").mapInArrow(run, _AUDIT)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None, str | None]]:
    """(conv_id, role, text) of each repaired turn; a conversation begins with a row without role and text."""
    conv_id, audit, at, place = None, "", 0, START

    def inserted() -> Iterator[tuple[int, str, str]]:
        nonlocal at, place
        while audit[at:at + 1] == INSERT:
            yield conv_id, ROLES[NEEDED[place]], ""
            at, place = at + 1, _next(place)

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")]
        for new_id, new_audit, role, text in zip(*columns, strict=True):
            if new_audit is not None:
                yield from inserted()
                conv_id, audit, at, place = new_id, new_audit, 0, START
                yield conv_id, None, None
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit == REROLE:
                role, place = ROLES[NEEDED[place]], _next(place)
            elif edit == KEEP:
                place = AFTER[role[:1]][place]
            if edit != DELETE:
                yield conv_id, role, text
    yield from inserted()


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation's audit, then its turns in order."""
    nothing = F.lit(None)
    rows = _keyed(turns).withColumn("audit", nothing.cast("string"))
    heads = audits.select("conv_id", nothing.cast("long").alias("turn"), nothing.cast("string").alias("role"),
                          nothing.cast("string").alias("text"), nothing.cast("long").alias("h1"),
                          nothing.cast("long").alias("h2"), "audit")
    return rows.unionByName(heads).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), *ORDER[1:]).select("conv_id", "audit", "role", "text")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The sound conversations: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``.

    ``audits`` comes from ``audit_conversations`` over the same ``turns``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, turn = [], 0
        names, types = ["conv_id", "turn", "role", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string()]
        for conv_id, role, text in _edited(batches):
            if role is None:
                turn = 0
                continue
            rows.append((conv_id, turn, role, text))
            turn += 1
            if len(rows) == 1000:
                yield _table(rows, names, types)
                rows = []
        yield _table(rows, names, types)
    return _with_audits(turns, audits).mapInArrow(run, "conv_id long, turn long, role string, text string")


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of each sound conversation, its turns as ``role:text`` joined by newlines."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        names, types = ["conv_id", "repaired_sha256"], [pa.int64(), pa.string()]
        current, digest, first = None, hashlib.sha256(), True
        for conv_id, role, text in _edited(batches):
            if role is None:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest, first = conv_id, hashlib.sha256(), True
                if len(done) >= 1000:
                    yield _table(done, names, types)
                    done = []
                continue
            digest.update(("" if first else "\n").encode() + f"{role}:{text}".encode())
            first = False
        if current is not None:
            done.append((current, digest.hexdigest()))
        yield _table(done, names, types)
    return _with_audits(turns, audits).mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``audit_conversations`` with the digest of each repaired conversation.

    Conversations of ``ids`` (``conv_id``) without any row are reported as sound and empty.
    """
    audits = stored(audit_conversations(turns), "conversation-audits")
    report = audits.join(repaired_digests(turns, audits), "conv_id")
    if ids is None:
        return report
    counts = [c.split()[0] for c in _AUDIT.split(", ") if c.endswith("long")][1:]
    known = ids.where("conv_id IS NOT NULL").select("conv_id").distinct()
    return known.join(report, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
