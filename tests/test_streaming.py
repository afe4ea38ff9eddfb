"""Watermark, late data, update and append output, and restarts, on a small
hand-built topic: one channel, one-word messages, one file per micro-batch.

The messages are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from chatlens.sources import archive, serving
from chatlens.sources.wire import read_wire_stream
from chatlens.streaming import live

# Event times of each file, in arrival order (one file per micro-batch).
BATCHES = [
    ["00:00:10", "00:00:50"],
    ["00:02:00"],
    ["00:00:20"],
    ["00:00:30", "00:01:30"],
    ["00:04:00"],
]


def _record(clock: str) -> str:
    return json.dumps(
        {"timestamp": f"2024-01-01 {clock}", "channel": "alpha", "author": "ann", "content": "gg"}
    )


def _write_topic(folder: str, batches) -> None:
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i, clocks in enumerate(batches):
        path = os.path.join(folder, f"part-{i:03d}.json")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(_record(c) for c in clocks) + "\n")
        os.utime(path, (base + i * 10, base + i * 10))


def _minute(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-01 {clock}")


def _stream(spark, topic):
    records = read_wire_stream(spark, topic, "text", maxFilesPerTrigger=1)
    return live.clean_messages(records)


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*[F.col(c).cast("timestamp_ntz") if c == "timestamp" else F.col(c) for c in cols]).collect())


def test_update_trace_and_late_drop(spark, scratch):
    topic = f"{scratch}/topic"
    _write_topic(topic, BATCHES)
    cfg = live.LiveConfig(f"{scratch}/job").all_triggers({"availableNow": True})
    table, trace = cfg.serving("wordcount"), f"{scratch}/trace"
    rate = live.word_rate(_stream(spark, topic), cfg)
    serving.serve_stream(rate, table, cfg.checkpoint("wordcount"), cfg.word_rate_trigger, trace=trace).awaitTermination()
    got = _rows(serving.read_trace(spark, trace), "batch", "timestamp", "wordcount")
    assert got == [
        (0, _minute("00:00:00"), 2),
        (1, _minute("00:02:00"), 1),
        (2, _minute("00:00:00"), 3),
        (3, _minute("00:01:00"), 1),
        (4, _minute("00:04:00"), 1),
    ]


def test_append_emits_closed_windows_once(spark, scratch):
    topic = f"{scratch}/topic"
    _write_topic(topic, BATCHES)
    cfg = live.LiveConfig(f"{scratch}/job").all_triggers({"availableNow": True})
    rate = live.word_rate(_stream(spark, topic), cfg)
    archive.archive_stream(rate, cfg.archive("words_per_minute"), cfg.checkpoint("a"), cfg.archive_trigger).awaitTermination()
    got = _rows(archive.read_archive(spark, cfg.archive(""), "words_per_minute"), "timestamp", "wordcount")
    assert got == [(_minute("00:00:00"), 3), (_minute("00:01:00"), 1), (_minute("00:02:00"), 1)]


def test_append_after_restart_closes_earlier(spark, scratch):
    topic = f"{scratch}/topic"
    _write_topic(topic, BATCHES[:2])
    cfg = live.LiveConfig(f"{scratch}/job").all_triggers({"availableNow": True})

    def run():
        rate = live.word_rate(_stream(spark, topic), cfg)
        archive.archive_stream(rate, cfg.archive("words_per_minute"), cfg.checkpoint("a"), cfg.archive_trigger).awaitTermination()

    run()
    base = time.time() + 100
    for i, clocks in enumerate(BATCHES[2:], start=2):
        path = os.path.join(topic, f"part-{i:03d}.json")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(_record(c) for c in clocks) + "\n")
        os.utime(path, (base + i, base + i))
    run()
    got = _rows(archive.read_archive(spark, cfg.archive(""), "words_per_minute"), "timestamp", "wordcount")
    assert got == [(_minute("00:00:00"), 2), (_minute("00:01:00"), 1), (_minute("00:02:00"), 1)]


def test_totals_and_message_archive_keep_late_rows(spark, scratch):
    topic = f"{scratch}/topic"
    _write_topic(topic, BATCHES)
    cfg = live.LiveConfig(f"{scratch}/job").all_triggers({"availableNow": True})
    for table in ("wordcount", "wordfreq", "msgperuser"):
        serving.empty_table(spark, cfg.serving(table), table)
    live.await_all(live.start_live(spark, read_wire_stream(spark, topic, "text", maxFilesPerTrigger=1), cfg))
    words = serving.read_serving(spark, cfg.serving("wordfreq"), "wordfreq")
    assert words.groupBy("channel", "word").agg(F.max("count")).collect()[0][2] == 7
    users = serving.read_serving(spark, cfg.serving("msgperuser"), "msgperuser")
    assert users.agg(F.max("msgcount")).collect()[0][0] == 7
    assert archive.read_archive(spark, cfg.archive(""), "messages").count() == 7


@pytest.mark.parametrize("splits", [[7], [3, 4], [1, 1, 1, 1, 1, 1, 1]])
def test_totals_do_not_depend_on_batching(spark, scratch, splits):
    clocks = [c for batch in BATCHES for c in batch]
    batches, start = [], 0
    for size in splits:
        batches.append(clocks[start : start + size])
        start += size
    topic = f"{scratch}/topic"
    _write_topic(topic, batches)
    cfg = live.LiveConfig(f"{scratch}/job").all_triggers({"availableNow": True})
    serving.empty_table(spark, cfg.serving("msgperuser"), "msgperuser")
    totals = live.user_totals(_stream(spark, topic), cfg)
    serving.serve_stream(totals, cfg.serving("msgperuser"), cfg.checkpoint("u"), cfg.totals_trigger).awaitTermination()
    view = serving.read_serving(spark, cfg.serving("msgperuser"), "msgperuser").agg(F.max("msgcount"))
    assert view.collect()[0][0] == 7


def test_archive_by_day_prunes_days(spark, scratch):
    topic = f"{scratch}/topic"
    _write_topic(topic, [["00:00:10", "00:00:50"], ["00:02:00"], ["00:04:00"]])
    cfg = live.LiveConfig(f"{scratch}/job", archive_by_day=True).all_triggers({"availableNow": True})
    for table in ("wordcount", "wordfreq", "msgperuser"):
        serving.empty_table(spark, cfg.serving(table), table)
    live.await_all(live.start_live(spark, read_wire_stream(spark, topic, "text", maxFilesPerTrigger=1), cfg))
    messages = archive.read_archive(spark, cfg.archive(""), "messages")
    assert messages.columns == ["timestamp", "channel", "author", "content", "word_count"]
    assert messages.count() == 4
    assert archive.read_archive(spark, cfg.archive(""), "messages", first_day="2024-01-02").count() == 0
    assert archive.read_archive(spark, cfg.archive(""), "messages", "2024-01-01", "2024-01-01").count() == 4
    assert os.path.isdir(f"{cfg.archive('messages')}/event_date=2024-01-01")
    plan = archive.read_archive(spark, cfg.archive(""), "messages", first_day="2024-01-02")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
