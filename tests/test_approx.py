"""Approximate queries stay inside their error bounds against exact answers."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from chatlens.plans import queries as Q


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_chatters_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    approx = {(r.channel, r.window_start): r.chatters for r in Q.approx_distinct_chatters(spark, root).collect()}
    exact_df = (
        Q.chat_messages(spark, root)
        .where(F.col("channel").isNotNull() & F.col("author").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("channel", F.window("timestamp", "5 minutes").start.alias("window_start"))
        .agg(F.count_distinct("author").alias("n"))
    )
    exact = {(r.channel, r.window_start): r.n for r in exact_df.collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n <= 10:
            assert approx[key] == n, key
        else:
            assert abs(approx[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_top_words_within_bounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = {}
    for r in Q.word_frequencies(spark, root).where(F.col("channel").isNotNull()).collect():
        exact.setdefault(r.channel, {})[r.word] = r["count"]
    got = {}
    for r in Q.approx_top_words(spark, root).collect():
        got.setdefault(r.channel, {})[r.word] = r["count"]
    assert got.keys() == exact.keys()
    for channel, counts in exact.items():
        total = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        tenth = ranked[9] if len(ranked) >= 10 else 0
        returned = got[channel]
        assert len(returned) <= 10
        for word, estimate in returned.items():
            assert abs(estimate - counts[word]) <= 0.001 * total
            assert counts[word] >= tenth - 0.002 * total
        for word, true in counts.items():
            if true > tenth + 0.002 * total:
                assert word in returned, (channel, word)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_quantiles_within_rank_error(spark, request, folder):
    root = request.getfixturevalue(folder)
    values = {}
    for r in Q.words_per_minute(spark, root).where(F.col("channel").isNotNull() & F.col("wordcount").isNotNull()).collect():
        values.setdefault(r.channel, []).append(r.wordcount)
    rows = Q.approx_word_rate_quantiles(spark, root).collect()
    assert {r.channel for r in rows} == values.keys()
    for r in rows:
        ordered = sorted(values[r.channel])
        n = len(ordered)
        for target, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, upto = bisect.bisect_left(ordered, value), bisect.bisect_right(ordered, value)
            assert below < upto, "returned value is not in the list"
            # The value spans ranks (below, upto]; its rank fraction is the
            # interval [below / n, upto / n] where the empirical CDF jumps.
            gap = max(below / n - target, target - upto / n, 0.0)
            assert gap <= 0.01, (r.channel, target, value, below, upto, n)
