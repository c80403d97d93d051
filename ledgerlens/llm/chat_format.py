"""Chat transcripts as training text, with the spans that a model should learn marked.

A declarative template says how each role's turn is written, which role may
follow which, and whose words carry loss.  A finite-state machine, whose state is
the role that spoke last, walks through a conversation's turns in order, checks
every change of role and emits segments of text, each under the loss or not.
Joined, a conversation's segments are its formatted text.

A turn reads ``### Name: text</turn>`` and a newline.  Wherever one of the marks
``###`` and ``</turn>`` begins inside a text, and before every backslash, a
backslash is put, so the text can be read back exactly and cannot pose as a turn.

Turns are ordered by number, then role, then text.  Null texts are empty; turns of
unknown or missing roles are written with ``=`` before the role's own name.
Conversations out of order are formatted all the same and are marked ``in_order``
false, so that a caller can drop them.  Rows without a conversation id are dropped.

Turns stream through a task in order; a conversation is never held as a whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Role:
    """How a role is called in the text, whom it may follow, and whether a model learns its words."""

    name: str
    follows: tuple[str | None, ...]
    learnt: bool = False


# None stands for the start of a conversation.
TEMPLATE = {
    "system": Role("System", follows=(None,)),
    "user": Role("User", follows=(None, "system", "assistant")),
    "assistant": Role("Assistant", follows=("user",), learnt=True),
}

TURN, TURN_END = "### ", "</turn>\n"
CONTROL = re.compile(r"(\\|#(?=##)|<(?=/turn>))")
CONTROL_IN_NAME = re.compile(r"([\\#<:])")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
WRITTEN_TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\])*?)</turn>\n", re.DOTALL)

SEGMENTS = "conv_id long, turn long, text string, loss boolean, in_order boolean"
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, in_order boolean"
)


def turn_segments(role: str | None, text: str | None, template: dict[str, Role]) -> list[tuple]:
    """The text of one turn in pieces, each with its loss flag."""
    known = template.get(role)
    name = known.name if known else "=" + CONTROL_IN_NAME.sub(r"\\\1", role or "")
    learnt = bool(known and known.learnt)
    return [
        (f"{TURN}{name}: ", False),
        (CONTROL.sub(r"\\\1", text or ""), learnt),
        (TURN_END, False),
    ]


def read_turn(written: str, template: dict[str, Role]) -> tuple[str, str]:
    """Role and text of one written turn."""
    name, text = WRITTEN_TURN.fullmatch(written).groups()
    roles = {role.name: key for key, role in template.items()}
    role = roles.get(name) or ESCAPED.sub(r"\1", name.removeprefix("="))
    return role, ESCAPED.sub(r"\1", text)


def format_conversations(
    conversations: DataFrame, template: dict[str, Role] | None = None
) -> DataFrame:
    """Rows of conv_id, turn, text, loss and in_order, in the order of the text.

    ``in_order`` tells whether the turn may follow the one before it.
    """
    template = template or TEMPLATE

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "turn", "text", "loss", "in_order"]
        conversation, state = None, None
        for batch in batches:
            rows = []
            for conv_id, turn, role, text in batch.itertuples(index=False, name=None):
                role = None if pd.isna(role) else role
                if conv_id != conversation:
                    conversation, state = conv_id, None
                allowed = role in template and state in template[role].follows
                state = role if role is not None else ""
                for part, loss in turn_segments(role, None if pd.isna(text) else text, template):
                    rows.append((conv_id, turn, part, loss, allowed))
            yield pd.DataFrame(rows, columns=columns).astype({"turn": "Int64"})

    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", "role", "text"
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(walk, SEGMENTS)


class _Digest:
    """What the formatted text of one conversation says, read back turn by turn."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.in_order = True
        self.written = ""

    def add(self, text: str, loss: bool, in_order: bool, template: dict[str, Role]) -> None:
        self.chars += len(text)
        self.in_order &= in_order
        self.written += text
        if loss:
            learnt = ESCAPED.sub(r"\1", text)
            self.loss.update(learnt.encode())
            self.loss_chars += len(learnt)
        if text == TURN_END:
            role, said = read_turn(self.written, template)
            self.turns.update(f"{role}\n{said}\n".encode())
            self.n_turns += 1
            self.written = ""

    def row(self, conv_id: int) -> tuple:
        turns, loss = self.turns.hexdigest(), self.loss.hexdigest()
        return conv_id, self.n_turns, turns, self.loss_chars, loss, self.chars, self.in_order


def conversation_digests(
    segments: DataFrame, template: dict[str, Role] | None = None
) -> DataFrame:
    """One row per conversation, read back from its segments as ``format_conversations`` left them."""
    template = template or TEMPLATE

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in DIGESTS.split(", ")]
        conversation, digest = None, None
        for batch in batches:
            done = []
            for conv_id, _, text, loss, in_order in batch.itertuples(index=False, name=None):
                if conv_id != conversation:
                    if digest:
                        done.append(digest.row(conversation))
                    conversation, digest = conv_id, _Digest()
                digest.add(text, loss, in_order, template)
            yield pd.DataFrame(done, columns=columns)
        if digest:
            yield pd.DataFrame([digest.row(conversation)], columns=columns)

    return segments.mapInPandas(read, DIGESTS)
