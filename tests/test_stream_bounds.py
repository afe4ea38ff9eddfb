"""Windowed streams replayed in receive order over several micro-batches: every
value lies between the total over rows that cannot be dropped as late and the
total over all rows, and exactly the closed windows are archived."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from chatlens.operators import delivery, words
from chatlens.operators import messages as msg
from chatlens.plans import queries as Q
from chatlens.sources import archive, serving
from chatlens.sources.tables import read_table
from chatlens.sources.wire import read_wire_stream
from chatlens.streaming import live

PARTS = 6


def stage_topic(spark, root, folder):
    """Split the recorded topic into files by receive time, oldest first."""
    records = read_table(spark, root, "chat_wire")
    bounds = records.agg(F.min("received_at"), F.max("received_at")).collect()[0]
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) / PARTS
    base = time.time() - 10_000
    for i in range(PARTS):
        start = lo + step * i
        part = records.where(F.col("received_at") >= F.lit(start))
        if i < PARTS - 1:
            part = part.where(F.col("received_at") < F.lit(start + step))
        target = f"{folder}/part{i}"
        part.coalesce(1).write.parquet(target)
        for name in os.listdir(target):
            os.utime(os.path.join(target, name), (base + i * 10, base + i * 10))
    return [f"{folder}/part{i}" for i in range(PARTS)]


def run_stream(spark, parts, build, sink):
    topic = os.path.dirname(parts[0])
    records = read_wire_stream(spark, f"{topic}/part*", "parquet", maxFilesPerTrigger=1)
    return sink(build(live.clean_messages(records)))


def decoded(spark, root):
    return msg.normalize_messages(msg.decode_messages(Q.chat_wire(spark, root), keep=["received_at"]))


def bounds(rows, keys, window, delay, value=None):
    flagged = delivery.late_flags(rows, window, delay)
    measure = F.col(value) if value else F.lit(1)
    grouped = flagged.groupBy(*keys, F.window("timestamp", window).start.alias("start")).agg(
        F.sum(measure).alias("upper"), F.sum(F.when(~F.col("late"), measure)).alias("lower"),
        F.count(F.when(~F.col("late"), 1)).alias("kept_rows"),
    )
    return {tuple(r[k] for k in keys) + (r.start,): (r.lower, r.upper, r.kept_rows) for r in grouped.collect()}


def check(result, expected, window_end_limit, window_seconds):
    for key, value in result.items():
        assert key in expected, key
        lower, upper, _ = expected[key]
        assert (lower or 0) <= value <= upper, (key, value, lower, upper)
    for key, (_, _, kept) in expected.items():
        closes = key[-1].timestamp() + window_seconds <= window_end_limit.timestamp()
        if kept and closes:
            assert key in result, key
        if not closes:
            assert key not in result, key


@pytest.fixture(scope="module", params=["sf01", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def staged(spark, source, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("topic"))
    return stage_topic(spark, source, folder)


def test_archived_word_rate(spark, source, staged, tmp_path):
    cfg = live.LiveConfig(str(tmp_path)).all_triggers({"availableNow": True})

    def sink(messages):
        archive.archive_stream(live.word_rate(messages, cfg), cfg.archive("words_per_minute"), cfg.checkpoint("a"),
                               cfg.archive_trigger).awaitTermination()
        return archive.read_archive(spark, cfg.archive(""), "words_per_minute")

    got = {(r.channel, r.timestamp): r.wordcount for r in run_stream(spark, staged, lambda m: m, sink).collect()}
    rows = decoded(spark, source).where(F.col("word_count").isNotNull())
    expected = bounds(rows, ["channel"], "1 minute", "1 minute", "word_count")
    latest = decoded(spark, source).agg(F.max("timestamp")).collect()[0][0]
    check(got, expected, latest - dt.timedelta(minutes=1), 60)


def test_archived_user_windows(spark, source, staged, tmp_path):
    cfg = live.LiveConfig(str(tmp_path)).all_triggers({"availableNow": True})

    def sink(messages):
        archive.archive_stream(live.user_windows(messages, cfg), cfg.archive("user_windows"), cfg.checkpoint("u"),
                               cfg.archive_trigger).awaitTermination()
        return archive.read_archive(spark, cfg.archive(""), "user_windows")

    got = {(r.channel, r.user, r.window_start): r.msgcount for r in run_stream(spark, staged, lambda m: m, sink).collect()}
    rows = decoded(spark, source).withColumnRenamed("author", "user")
    expected = bounds(rows, ["channel", "user"], "5 minutes", "2 minutes")
    latest = rows.agg(F.max("timestamp")).collect()[0][0]
    check(got, expected, latest - dt.timedelta(minutes=2), 300)


def test_archived_word_windows(spark, source, staged, tmp_path):
    cfg = live.LiveConfig(str(tmp_path)).all_triggers({"availableNow": True})

    def sink(messages):
        archive.archive_stream(live.word_windows(messages, cfg), cfg.archive("word_windows"), cfg.checkpoint("w"),
                               cfg.archive_trigger).awaitTermination()
        return archive.read_archive(spark, cfg.archive(""), "word_windows")

    got = {(r.channel, r.word, r.window_start): r["count"] for r in run_stream(spark, staged, lambda m: m, sink).collect()}
    clean = decoded(spark, source)
    token_rows = words.drop_stop_words(
        clean.select("received_at", "timestamp", "channel", F.explode(F.split("content", " ")).alias("word"))
        .where(F.col("word") != "")
    )
    expected = bounds(token_rows, ["channel", "word"], "5 minutes", "2 minutes")
    latest = token_rows.agg(F.max("timestamp")).collect()[0][0]
    check(got, expected, latest - dt.timedelta(minutes=2), 300)


def test_live_word_rate_within_bounds(spark, source, staged, tmp_path):
    cfg = live.LiveConfig(str(tmp_path)).all_triggers({"availableNow": True})

    def sink(messages):
        serving.empty_table(spark, cfg.serving("wordcount"), "wordcount")
        serving.serve_stream(live.word_rate(messages, cfg), cfg.serving("wordcount"), cfg.checkpoint("s"),
                             cfg.word_rate_trigger).awaitTermination()
        return serving.read_serving(spark, cfg.serving("wordcount"), "wordcount").groupBy("channel", "timestamp").agg(
            F.max("wordcount").alias("wordcount"))

    got = {(r.channel, r.timestamp): r.wordcount for r in run_stream(spark, staged, lambda m: m, sink).collect()}
    rows = decoded(spark, source).where(F.col("channel").isNotNull() & F.col("word_count").isNotNull())
    expected = bounds(rows, ["channel"], "1 minute", "1 minute", "word_count")
    for key, value in got.items():
        lower, upper, _ = expected[key]
        assert (lower or 0) <= value <= upper, key
    for key, (_, _, kept) in expected.items():
        if kept:
            assert key in got, key


def test_word_rate_counts_a_null_channel(spark, tmp_path):
    noon = dt.datetime(2024, 1, 1, 12)
    rows = [(noon, None, "a", "x", 3), (noon, None, "b", "y", 2), (noon, "c", "a", None, None), (None, None, "a", "x", 1)]
    messages = spark.createDataFrame(rows, "timestamp timestamp, channel string, author string, content string, word_count int")
    assert [tuple(r) for r in live.word_rate(messages, live.LiveConfig(str(tmp_path))).collect()] == [(None, noon, 5)]
