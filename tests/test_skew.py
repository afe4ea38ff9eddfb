"""Results stay exact when one channel, one author or one payload dominates, and
the aggregations combine partially before their shuffle.  All rows are made up
for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from chatlens.operators import activity, metrics, rankings, words
from chatlens.operators import messages as msg
from chatlens.schemas import MESSAGE_SCHEMA

START = dt.datetime(2024, 1, 1)
VOCAB = ["gg", "GG", "lol", "pog", "the", "wp", "nice", "clip", "hype", "ez"]


def skewed_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            author, channel = "spambot", "hot"
        else:
            author = f"u{rng.randint(0, 40)}"
            channel = "hot" if rng.random() < 0.7 else f"c{rng.randint(0, 5)}"
        text = " ".join(rng.choice(VOCAB) for _ in range(rng.randint(0, 6)))
        rows.append((START + dt.timedelta(seconds=rng.randint(0, 3600)), channel, author, text))
    return rows


def test_hot_channel_and_author_rankings(spark):
    rows = skewed_rows()
    df = msg.normalize_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    windows = defaultdict(Counter)
    for ts, channel, author, _ in rows:
        start = ts - dt.timedelta(minutes=ts.minute % 5, seconds=ts.second)
        windows[(channel, author)][start] += 1
    peaks = {key: max(c.values()) for key, c in windows.items()}
    expected = []
    for channel in sorted({c for c, _ in peaks}):
        ranked = sorted(((a, p) for (c, a), p in peaks.items() if c == channel), key=lambda x: (-x[1], x[0]))
        expected += [(channel, a, p) for a, p in ranked[:3]]
    got = rankings.top_users(rankings.peak_user_activity(metrics.user_activity(df, "5 minutes")), 3, ordered=True)
    assert [tuple(r) for r in got.collect()] == expected


def test_hot_channel_word_totals(spark):
    rows = skewed_rows()
    df = msg.normalize_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    expected = Counter()
    for _, channel, _, text in rows:
        for word in text.split(" "):
            if word and word.lower() not in {"the"}:
                expected[(channel, word)] += 1
    got = {(r.channel, r.word): r["count"] for r in metrics.word_frequencies(words.content_words(df)).collect()}
    assert got == dict(expected)
    plan = metrics.word_frequencies(words.content_words(df))._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_hot_author_reach(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    channels = defaultdict(set)
    volume = Counter()
    for _, channel, author, _ in rows:
        channels[author].add(channel)
        volume[author] += 1
    expected = {(a, len(c), volume[a]) for a, c in channels.items() if len(c) >= 2}
    got = {tuple(r) for r in activity.cross_channel_chatters(df).collect()}
    assert got == expected


def test_hot_payload_keeps_first_copy(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, i % 4, t0 + dt.timedelta(milliseconds=1000 - i), b"same spam") for i in range(600)]
    rows += [(1000 + i, 0, t0, f"other {i}".encode()) for i in range(50)]
    df = spark.createDataFrame(rows, "offset long, partition int, received_at timestamp, value binary")
    kept = msg.first_copies(df)
    spam = kept.where(F.col("value") == F.lit(b"same spam")).collect()
    assert len(spam) == 1 and spam[0].offset == 599 and kept.count() == 51
    assert "partial_min" in kept._jdf.queryExecution().executedPlan().toString()
