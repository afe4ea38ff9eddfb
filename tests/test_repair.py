"""Repair of windowed archives from the message archive.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from chatlens.plans import repair
from chatlens.sources.archive import ARCHIVE_SCHEMAS, read_archive
from chatlens.streaming.live import LiveConfig


def at(minute: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 12) + dt.timedelta(minutes=minute)


def archived(spark, cfg):
    names = {"words_per_minute": "rate", "word_windows": "words", "user_windows": "users"}
    return {tuple(row) for row in repair.archived_windows(spark, cfg, names).collect()}


def test_closed_windows_get_their_full_counts(spark, scratch):
    cfg = LiveConfig(scratch)
    write = lambda dataset, rows: spark.createDataFrame(rows, ARCHIVE_SCHEMAS[dataset]).write.mode("append").parquet(cfg.archive(dataset))
    write("messages", [
        (at(0), "c", "ann", "gg wp", 2), (at(0.5), "c", "bob", "late gg", 2), (at(0.5), None, "bob", "the", 1),  # first window
        (at(3), "d", "cy", "gg", 1),  # a minute of late messages alone
        (at(6), "c", "ann", "hi", 1), (at(8), "c", "ann", None, None), (None, "c", "ann", "x", 1)])  # open windows, no time
    write("words_per_minute", [("c", at(0), 2), ("c", at(6), 1)])
    write("word_windows", [("c", "gg", 1, at(0), at(5)), ("c", "wp", 1, at(0), at(5))])
    write("user_windows", [("c", "ann", 1, at(0), at(5))])

    before = archived(spark, cfg)
    assert repair.repair_archives(spark, cfg) == {"words_per_minute": 2, "word_windows": 0, "user_windows": 1}
    rates = {("rate", "c", None, at(0), 4), ("rate", None, None, at(0), 1), ("rate", "d", None, at(3), 1), ("rate", "c", None, at(6), 1)}
    users = {("users", "c", "ann", at(0), 1), ("users", "c", "bob", at(0), 1), ("users", None, "bob", at(0), 1), ("users", "d", "cy", at(0), 1)}
    # The last message with a kept word comes at minute 6, so the words' first window is still open.
    assert archived(spark, cfg) == rates | users | {row for row in before if row[0] == "words"}
    assert repair.repair_archives(spark, cfg) == {"words_per_minute": 0, "word_windows": 0, "user_windows": 0}

    write("messages", [(at(9), "c", "ann", "later", 1), (at(0.2), "c", "eve", "wow", 1)])
    assert repair.repair_archive(spark, cfg, "word_windows") == 1
    words = {(word, value) for kind, channel, word, _, value in archived(spark, cfg) if kind == "words" and channel == "c"}
    assert words == {("gg", 2), ("wp", 1), ("late", 1), ("wow", 1)}
    assert repair.repair_archive(spark, cfg, "words_per_minute", last_day="2023-12-31") == 0
    assert repair.repair_archive(spark, cfg, "words_per_minute") == 1
    assert read_archive(spark, cfg.archive(""), "words_per_minute").where("channel = 'c' and wordcount = 5").count() == 1
