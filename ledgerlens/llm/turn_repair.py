"""Repair the turn order of conversations with the cheapest list of edits.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn, or nothing at all.  Every given turn is kept (K, free), given the role
that is due (R, 2) or deleted (D, 3), and turns without text may be inserted anywhere
(I, 2).  Blank turns and repetitions of an earlier turn must go; a truncated turn, whose
last visible character ends no sentence, costs 1 more if it stays.  Of the cheapest edit
lists the one that sorts first wins, so a result never depends on how the work was split.

A conversation's state is what its turns so far end with: nothing, a system, a user or an
assistant turn.  Hirschberg's method finds the edits: costs of reaching each state from
the front and of finishing from it at the back meet in the middle of a conversation, the
best crossing splits it in two, and both halves are solved in the same way.  Only one byte
a turn is held, whatever the texts' size.  Texts stream past twice: once to be judged, once
to be written with their edits.

Turns are ordered by number (missing ones first), then role, then text.  Missing roles and
texts count as one space.  Only a role's first letter decides whether it is in order.  Rows
without a conversation id are dropped; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\r\v\f"
SENTENCE_ENDS = (".", "!", "?")
FAULTS = (None, "blank", "duplicate", "truncated")
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3

REROLE, DELETE, INSERT, TRUNCATION = 2, 3, 2, 1
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
DUE = (USER, USER, ASSISTANT, USER)
# Edits that finish a conversation in each state.
CLOSING = ("", "II", "I", "")

EDITS = "conv_id long, edit string, turn long, role string, fault string, new_role string, text string"
FINDINGS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)

Move = tuple[int, int, int, str]


def moves(code: int) -> list[Move]:
    """Ways to pass one turn: (state before, state after, cost, edits), the best for each pair."""
    role, fault = divmod(code, 4)
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in STATES:
        state, cost, edits = before, 0, ""
        for _ in range(3):
            steps = [(state, DELETE, "D")]
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATION if fault == TRUNCATED else 0
                steps.append((DUE[state], REROLE + extra, "R"))
                if role == DUE[state] or (role == SYSTEM and state == START):
                    steps.append((role, extra, "K"))
            for after, price, edit in steps:
                way = (cost + price, edits + edit)
                best[before, after] = min(best.get((before, after), way), way)
            state, cost, edits = DUE[state], cost + INSERT, edits + "I"
    return [(before, after, *way) for (before, after), way in best.items()]


MOVES = [moves(code) for code in range(16)]
FAR = 1 << 60


def forward(codes: bytearray, first: int, last: int, start: int) -> tuple[list[int], list[int]]:
    """Cost of reaching each state after turns first to last, and how its edits sort among the four."""
    costs, ranks = [FAR] * 4, [0] * 4
    costs[start] = 0
    for i in range(first, last):
        best = [(FAR, 0, "")] * 4
        for before, after, price, edits in MOVES[codes[i]]:
            way = (costs[before] + price, ranks[before], edits)
            if way < best[after]:
                best[after] = way
        order = sorted(STATES, key=lambda state: best[state][1:])
        costs = [way[0] for way in best]
        for rank, state in enumerate(order):
            ranks[state] = rank
    return costs, ranks


def backward(codes: bytearray, first: int, last: int, end: int) -> list[int]:
    """Cost of getting from each state before turn first to the state ``end`` after the last."""
    costs = [FAR] * 4
    costs[end] = 0
    for i in range(last - 1, first - 1, -1):
        best = [FAR] * 4
        for before, after, price, _ in MOVES[codes[i]]:
            best[before] = min(best[before], price + costs[after])
        costs = best
    return costs


def edits_between(codes: bytearray, first: int, last: int, start: int, end: int, out: list[str]) -> None:
    """Append the edits that lead from ``start`` to ``end``, one entry per turn."""
    if last - first == 1:
        out.extend(edits for before, after, _, edits in MOVES[codes[first]] if (before, after) == (start, end))
    elif last > first:
        middle = (first + last) // 2
        reached, ranks = forward(codes, first, middle, start)
        left = backward(codes, middle, last, end)
        crossing = min(STATES, key=lambda state: (reached[state] + left[state], ranks[state]))
        edits_between(codes, first, middle, start, crossing, out)
        edits_between(codes, middle, last, crossing, end, out)


def cheapest_edits(codes: bytearray) -> list[str]:
    """Per turn the edits up to and including its own, then those after the last turn."""
    costs, ranks = forward(codes, 0, len(codes), START)
    end = min(STATES, key=lambda state: (costs[state] + INSERT * len(CLOSING[state]), ranks[state]))
    out: list[str] = []
    edits_between(codes, 0, len(codes), START, end, out)
    return [*out, CLOSING[end]]


def fault_of(text: str, repeated: bool) -> int:
    """The first fault that applies, as a place in ``FAULTS``."""
    visible = text.rstrip(SPACES)
    if not visible:
        return BLANK
    if repeated:
        return DUPLICATE
    return 0 if visible.endswith(SENTENCE_ENDS) else TRUNCATED


class _Repair:
    """One conversation while its turns stream past, first to be judged, then to be edited."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id = conv_id
        self.codes = bytearray()
        self.before: tuple | None = None
        self.edits: list[str] | None = None
        self.done = 0
        self.state = START

    def judge(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        now = (turn, role, text)
        fault = fault_of(text, repeated or now == self.before)
        self.before = now
        self.codes.append(INITIALS.get(role[:1], 0) * 4 + fault)

    def inserted(self, edits: str) -> Iterator[tuple]:
        for _ in edits:
            self.state = DUE[self.state]
            yield self.conv_id, "I", None, None, None, ROLES[self.state], ""

    def edit(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        if self.edits is None:
            self.edits = cheapest_edits(self.codes)
        edits, code = self.edits[self.done], self.codes[self.done]
        self.done += 1
        yield from self.inserted(edits[:-1])
        new_role = None
        if edits[-1] == "K":
            self.state, new_role = code // 4, role
        elif edits[-1] == "R":
            self.state = DUE[self.state]
            new_role = ROLES[self.state]
        yield self.conv_id, edits[-1], turn, role, FAULTS[code % 4], new_role, text

    def finish(self) -> Iterator[tuple]:
        yield from self.inserted(self.edits[-1])


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in EDITS.split(", ")]
    current: _Repair | None = None

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"turn": "Int64"})

    for batch in batches:
        rows: list[tuple] = []
        for conv_id, judged, turn, role, text, repeated in batch.itertuples(index=False, name=None):
            turn = None if pd.isna(turn) else int(turn)
            if current is None or conv_id != current.conv_id:
                if current:
                    rows.extend(current.finish())
                current = _Repair(conv_id)
            if judged:
                rows.extend(current.edit(turn, role, text))
            else:
                current.judge(turn, role, text, repeated)
        yield table(rows)
    if current:
        yield table(list(current.finish()))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """All turns in order with their edits: what each was, its fault, and its role afterwards.

    Deleted turns have no ``new_role``; the others, read in order, are the repaired
    conversation.  Inserted turns have no number, role or fault of their own.
    """
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    same = ["conv_id", "role", "digest"]
    told = turns.withColumn("digest", F.sha2("text", 256))
    # Missing numbers sort first, and so do their repetitions.
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    repeated = (
        told.groupBy(*same)
        .agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    marked = told.join(repeated, same, "left").select(
        "conv_id", "turn", "role", "text", F.coalesce(place > F.col("first"), F.lit(False)).alias("repeated")
    )
    twice = marked.select(
        "conv_id",
        F.explode(F.array(F.lit(False), F.lit(True))).alias("judged"),
        "turn",
        "role",
        "text",
        "repeated",
    )
    ordered = twice.repartition("conv_id").sortWithinPartitions("conv_id", "judged", "turn", "role", "text")
    return ordered.mapInPandas(_repair, EDITS)


class _Findings:
    """Counts, edits and digest of one conversation, read from its edited turns."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id = conv_id
        self.faults = dict.fromkeys(FAULTS, 0)
        self.illegal = self.cost = self.numbers = 0
        self.lowest = self.highest = None
        self.role: str | None = None
        self.audit: list[str] = []
        self.repaired = hashlib.sha256()
        self.written = False

    def add(self, edit: str, turn: int | None, role: str, fault: str | None, new_role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            self.faults[fault] += 1
            self.cost += TRUNCATION if fault == "truncated" and edit != "D" else 0
            if self.role is not None:
                self.illegal += self.role[:1] + role[:1] not in ("su", "ua", "au")
            self.role = role
            if turn is not None and turn != self.highest:
                self.numbers += 1
                self.lowest = turn if self.lowest is None else self.lowest
                self.highest = turn
        if edit != "D":
            self.repaired.update(("\n" if self.written else "").encode() + f"{new_role}:{text}".encode())
            self.written = True

    def row(self) -> tuple:
        gaps = self.highest - self.lowest + 1 - self.numbers if self.numbers else 0
        faults = [self.faults[fault] for fault in FAULTS[1:]]
        audit, digest = "".join(self.audit), self.repaired.hexdigest()
        return self.conv_id, gaps, *faults, self.illegal, self.cost, audit, digest


def _read_findings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in FINDINGS.split(", ")]
    current: _Findings | None = None
    for batch in batches:
        done = []
        for conv_id, edit, turn, role, fault, new_role, text in batch.itertuples(index=False, name=None):
            if current is None or conv_id != current.conv_id:
                if current:
                    done.append(current.row())
                current = _Findings(conv_id)
            turn = None if pd.isna(turn) else int(turn)
            current.add(edit, turn, role, None if pd.isna(fault) else fault, new_role, text)
        yield pd.DataFrame(done, columns=columns)
    if current:
        yield pd.DataFrame([current.row()], columns=columns)


def conversation_findings(edited: DataFrame) -> DataFrame:
    """One row per conversation from its turns as ``repair_conversations`` left them.

    ``gaps`` counts missing turn numbers, ``illegal`` pairs of neighbouring turns whose
    roles are out of order, and ``audit`` lists the edits.
    """
    return edited.mapInPandas(_read_findings, FINDINGS)
