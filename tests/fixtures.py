"""Small hand-built inputs.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from chatlens.schemas import MESSAGE_SCHEMA


def at(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-01 {clock}")


MESSAGES = [
    (at("00:00:05"), "alpha", "ann", "Hello  world"),
    (at("00:00:40"), "alpha", "bob", "  hello\tthe\nWorld "),
    (at("00:00:59"), "alpha", "ann", "GG GG GG"),
    (at("00:01:00"), "alpha", "cy", "The the THE"),
    (at("00:04:59"), "alpha", "ann", "   "),
    (at("00:05:00"), "alpha", "bob", "GG gg!"),
    (at("00:06:10"), "alpha", "dee", "i'm don't the,"),
    (at("00:09:59"), "alpha", "bob", "GG"),
    (at("00:10:00"), "beta", "ann", "café olé 🎉"),
    (at("00:10:30"), "beta", "eve", None),
]


def messages_df(spark, rows=MESSAGES):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
