"""Folder layouts that replace, merge or deduplicate data while it is read and written.

Serving tables: every write is a folder ``write=<id>/base=<kind>``.  An append is of kind ``false``;
an overwrite (``true``) and a merge of earlier writes (``merged``) are *bases*.  Readers keep the newest
finished base and every append after it, so earlier rows stop counting while their files stay in
place for reads that have begun.

Per-micro-batch outputs: each attempt at a batch goes to
``batch=<epoch>/attempt=<id>``; readers keep the newest attempt of each batch,
so a batch replayed after a failure replaces its earlier output.

Ids are nanosecond clock readings, so later writes sort after earlier ones.
"""

from __future__ import annotations

import re
import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.sources import files

WRITE, BASE, BATCH, ATTEMPT = "write", "base", "batch", "attempt"
APPEND, OVERWRITE, MERGED = "false", "true", "merged"

_made: dict[str, list[int]] = {}
"""Ids of the writes that this process began, by table; only these are ever removed."""


def _new_id() -> int:
    return time.time_ns()


def begin_write(spark: SparkSession, path: str, replace: bool) -> str:
    """Folder for one write to a table.  It exists from now on, so that a merge of the table's
    writes sees that this one is under way."""
    path, number = path.rstrip("/"), _new_id()
    folder = f"{path}/{WRITE}={number}/{BASE}={OVERWRITE if replace else APPEND}"
    files.make_folder(spark, folder)
    _made.setdefault(path, []).append(number)
    return folder


class Write(NamedTuple):
    number: int
    kind: str


_FOLDER = re.compile(rf"/{WRITE}=(\d+)/{BASE}=(\w+)(?:/_SUCCESS)?$")


def _writes(spark: SparkSession, path: str, kind: str, ending: str = "") -> dict[Write, int]:
    found = files.find(spark, f"{path.rstrip('/')}/{WRITE}=*/{BASE}={kind}{ending}")
    return {Write(int(m.group(1)), m.group(2)): at for name, at in found.items() if (m := _FOLDER.search(name))}


def finished_writes(spark: SparkSession, path: str) -> list[int]:
    """Ids of all writes that have ended well."""
    return sorted(write.number for write in _writes(spark, path, "*", "/_SUCCESS"))


def newest_writes(rows: DataFrame, finished: list[int], key: str) -> DataFrame:
    """Rows of a table whose writes replace each other by ``key``, which has few values: each value's
    newest finished write."""
    rows = rows.where(F.col(WRITE).isin(finished))
    newest = rows.groupBy(key).agg(F.max(WRITE).alias(WRITE))
    return rows.join(F.broadcast(newest), [key, WRITE], "left_semi")


def newest_base(spark: SparkSession, path: str) -> int:
    """Id of the newest finished base, 0 if there is none.

    Ask before listing the table's files: then all files of that base are in the list."""
    kinds = f"{{{OVERWRITE},{MERGED}}}"
    return max((write.number for write in _writes(spark, path, kinds, "/_SUCCESS")), default=0)


def counts_after(base: int) -> Column:
    """Whether a stored row counts: it is of the base, or was appended after it."""
    return (F.col(WRITE) >= F.lit(base)) & ((F.col(BASE) == APPEND) | (F.col(WRITE) == F.lit(base)))


def writes_to_merge(spark: SparkSession, path: str, given_up_hours: float) -> tuple[int, int] | None:
    """The base and the last write that a merge can cover, None if there is nothing to merge.

    A write still under way, and all after it, stay out: the merged base must not hide them.  One begun
    more than ``given_up_hours`` ago and never finished is taken for dead."""
    base, alive = newest_base(spark, path), _new_id() - given_up_hours * 3600e9
    done = {write.number for write in _writes(spark, path, "*", "/_SUCCESS") if write.kind != MERGED or write.number == base}
    begun = {write.number for write in _writes(spark, path, "*") if write.kind != MERGED}
    open_writes = [number for number in begun - done if number > alive]
    ready = [number for number in done if number >= base and number < min(open_writes, default=_new_id())]
    return (base, max(ready)) if len(ready) > 1 else None


def merged_path(path: str, last: int) -> str:
    """Folder for a merge of all writes up to ``last``: it sorts right after that one."""
    return f"{path.rstrip('/')}/{WRITE}={last + 1 + _new_id() % 1000}/{BASE}={MERGED}"


def remove_replaced(spark: SparkSession, path: str, settled_seconds: float, given_up_hours: float = 24) -> list[str]:
    """Remove the appends and overwrites of this process that a base has replaced, and nothing else.

    The base must have been finished for ``settled_seconds``, so that reads begun before it can end."""
    path = path.rstrip("/")
    settled = (time.time() - settled_seconds) * 1000
    done = _writes(spark, path, "*", "/_SUCCESS")
    base = max((write.number for write, at in done.items() if write.kind != APPEND and at <= settled), default=0)
    ended = {write.number for write in done}
    gone = [number for number in _made.get(path, ())
            if number < base and (number in ended or number < _new_id() - given_up_hours * 3600e9)]
    removed = [folder for number in gone if files.remove_folder(spark, folder := f"{path}/{WRITE}={number}")]
    _made[path] = [number for number in _made.get(path, ()) if number not in set(gone)]
    return removed


def new_attempt() -> int:
    """Id of one attempt at writing a micro-batch."""
    return _new_id()


def attempt_path(root: str, epoch: int) -> str:
    """Folder for one attempt at writing micro-batch ``epoch``."""
    return f"{root.rstrip('/')}/{BATCH}={epoch}/{ATTEMPT}={new_attempt()}"


def latest_attempts(rows: DataFrame) -> DataFrame:
    """Rows of the newest attempt at each micro-batch (``batch`` is kept).

    The list of attempts is sent to the rows: dealt out by batch, all rows of one would meet in one task."""
    if ATTEMPT not in rows.columns:
        return rows
    latest = rows.groupBy(BATCH).agg(F.max(ATTEMPT).alias(ATTEMPT))
    return rows.join(F.broadcast(latest), [BATCH, ATTEMPT], "left_semi").drop(ATTEMPT)
