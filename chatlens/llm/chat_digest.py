"""Read formatted windows back and sum up each conversation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from chatlens.llm.chat_format import read_turns, unescape
from chatlens.llm.frames import record_batch

DIGEST = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, windows long"
)
_ARROW = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in map(str.split, DIGEST.split(", "))])


class Digest:
    """Running digests of one conversation's turns and of its text under the loss mask."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = self.windows = 0

    def add(self, text: str, repeated: int, spans: Iterable) -> None:
        for role, said in read_turns(text, repeated):
            self.turns.update(f"{role}\n{said}\n".encode())
            self.n_turns += 1
        for span in spans:
            target = unescape(text[span["start"]:span["stop"]])
            self.loss.update(target.encode())
            self.loss_chars += len(target)
        self.formatted_chars += len(text)
        self.windows += 1

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.formatted_chars, self.windows)


def digest_chats(windows: DataFrame) -> DataFrame:
    """One row per conversation, from its windows alone: a proof that formatting lost nothing.

    Takes windows in the order and partitions in which ``format_chats`` makes them."""

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            rows = []
            columns = (batch.column(name).to_pylist() for name in ("conv_id", "text", "repeated", "loss_spans"))
            for conv_id, text, repeated, spans in zip(*columns, strict=True):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        rows.append(current.row())
                    current = Digest(conv_id)
                current.add(text, repeated, spans)
            yield record_batch(rows, _ARROW)
        if current is not None:
            yield record_batch([current.row()], _ARROW)

    return windows.mapInArrow(digests, DIGEST)
