"""Turn conversations into training windows of at most a budget of tokens."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import record_batch
from chatlens.llm.tokens import default_tokenizer, encode

WINDOWS = (
    "conv_id long, window long, text string, repeated int, "
    "loss_spans array<struct<start:int,stop:int>>, tokens long"
)
_SPAN = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
_ARROW = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("repeated", pa.int32()),
                    ("loss_spans", pa.list_(_SPAN)), ("tokens", pa.int64())])
TURN = re.compile(r"<s>([^\n]*)\n([^<]*)</s>")
"""A formatted turn: its role, a line end and its text; escaped text holds no ``<``."""

_ESCAPES = {"\\": "\\\\", "<": "\\l", "[": "\\b"}
_PLAIN = {"\\": "\\", "l": "<", "b": "[", "n": "\n"}


def escape(text: str) -> str:
    """``text`` without the characters that open a control string; ``unescape`` restores it."""
    return re.sub(r"[\\<\[]", lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: _PLAIN[m[1]], text)


def format_turn(role: str, text: str) -> str:
    return f"<s>{escape(role).replace(chr(10), chr(92) + 'n')}\n{escape(text)}</s>"


@dataclass
class Turn:
    role: str
    formatted: str
    tokens: int


@dataclass
class Windows:
    """Cuts one conversation, turn by turn, into windows.

    ``total`` is the running sum of token counts.  A window takes turns until the next one would
    pass ``budget``.  The one after starts with the system turn and as many of the last turns as
    fit into ``history`` tokens and still leave room for the next turn."""

    conv_id: int | None
    budget: int
    history: int
    system: Turn | None = None
    turns: list[Turn] = field(default_factory=list)
    repeated: int = 0
    total: int = 0
    number: int = 0

    def add(self, turn: Turn) -> Iterator[tuple]:
        if len(self.turns) > self.repeated and self.total + turn.tokens > self.budget:
            yield self.row()
            self._start_next(turn.tokens)
        if self.system is None and self.number == 0 and not self.turns and turn.role == "system":
            self.system = turn
        self.turns.append(turn)
        self.total += turn.tokens

    def _start_next(self, coming: int) -> None:
        head = [self.system] if self.system else []
        room = self.budget - coming - sum(turn.tokens for turn in head)
        room, kept = min(room, self.history), deque()
        for turn in reversed(self.turns):
            if turn is self.system or turn.tokens > room:
                break
            kept.appendleft(turn)
            room -= turn.tokens
        self.turns = [*head, *kept]
        self.repeated, self.total = len(self.turns), sum(turn.tokens for turn in self.turns)
        self.number += 1

    def row(self) -> tuple:
        """The window: its text, and the spans of new assistant texts, which alone bear loss."""
        spans, at = [], 0
        for place, turn in enumerate(self.turns):
            if place >= self.repeated and turn.role == "assistant":
                start = at + turn.formatted.index("\n") + 1
                spans.append({"start": start, "stop": at + len(turn.formatted) - len("</s>")})
            at += len(turn.formatted)
        text = "".join(turn.formatted for turn in self.turns)
        return self.conv_id, self.number, text, self.repeated, spans, self.total


def format_chats(conversations: DataFrame, budget: int = 2048, history: int = 512,
                 tokenizer: str | None = None) -> DataFrame:
    """Windows of whole turns, each of at most ``budget`` tokens.

    Each turn becomes ``<s>role``, a line end, its text and ``</s>``; what could open a control
    string inside a role or text is escaped reversibly.  A window repeats the system turn and up
    to ``history`` tokens of what came before; ``repeated`` counts these turns, which bear no
    loss, so each assistant text is a target once.  A single turn over the budget has a window
    of its own beside the system turn and is not cut.

    Turns are taken by ``turn``, null first, ties by role and text; repeated rows stay.  Null
    roles and texts are empty.  A null ``conv_id`` is a conversation of its own.  Rows stream
    through in order, so even one huge conversation needs the memory of a window only."""
    path = tokenizer or default_tokenizer()

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, size = None, [], 0
        for batch in batches:
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        rows.append(current.row())
                    current = Windows(conv_id, budget, history)
                formatted = format_turn(role, text)
                for row in current.add(Turn(role, formatted, len(encode(path, formatted)))):
                    rows.append(row)
                size += len(formatted)
                if size > 4_000_000:
                    yield record_batch(rows, _ARROW)
                    rows, size = [], 0
        if current is not None:
            rows.append(current.row())
        if rows:
            yield record_batch(rows, _ARROW)

    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(windows, WINDOWS)


def read_turns(text: str, repeated: int = 0) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted window, without the first ``repeated``."""
    return [(unescape(role), unescape(said)) for role, said in TURN.findall(text)[repeated:]]
