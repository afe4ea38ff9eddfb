"""Hourly summaries answer any range of hours within their error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chatlens.operators import messages as msg
from chatlens.operators import words
from chatlens.plans import queries as Q
from chatlens.sources import summaries


@pytest.fixture(scope="module", params=["sf01", "odd"])
def week(request, spark, tmp_path_factory):
    messages = Q.week_messages(spark, request.getfixturevalue(request.param)).cache()
    table = str(tmp_path_factory.mktemp("hours"))
    cut = F.lit("2024-06-11 12:00:00").cast("timestamp")
    summaries.store_hours(summaries.summarize_hours(messages.where(F.col("timestamp") < cut)), table)
    summaries.store_hours(summaries.summarize_hours(messages.where(F.col("timestamp") >= cut)), table)
    summaries.store_hours(summaries.summarize_hours(messages.where("date(timestamp) = '2024-06-13'")), table)  # again
    return messages, table


@pytest.mark.parametrize("hours", [(None, None), ("2024-06-09 12:00:00", "2024-06-12 12:00:00"), ("2024-06-10 21:00:00", "2024-06-10 22:00:00")])
def test_ranges_stay_within_bounds(spark, week, hours):
    messages, table = week
    inside = messages.where("timestamp is not null and channel is not null")
    for bound, test in zip(hours, ("timestamp >= timestamp'{}'", "timestamp < timestamp'{}'"), strict=True):
        inside = inside.where(test.format(bound)) if bound else inside
    authors = {r.channel: r.n for r in inside.groupBy("channel").agg(F.count_distinct("author").alias("n")).collect() if r.n}
    counts = defaultdict(Counter)
    for row in words.content_words(msg.normalize_messages(inside)).groupBy("channel", "word").count().collect():
        counts[row.channel][row.word] = row["count"]

    chatters, top = {}, defaultdict(dict)
    for measure, channel, item, value in summaries.read_range(spark, table, *hours).collect():
        if measure == "chatters":
            chatters[channel] = value
        else:
            top[channel][item] = value
    assert chatters.keys() == authors.keys() and top.keys() == counts.keys()
    assert all(abs(chatters[c] - n) <= (0.05 * n if n > 10 else 0) for c, n in authors.items())
    for channel, true in counts.items():
        total, ordered = sum(true.values()), [n for _, n in true.most_common()]
        tenth = ordered[min(9, len(ordered) - 1)]
        assert len(top[channel]) == min(10, len(true))
        assert all(abs(value - true[word]) <= 0.001 * total for word, value in top[channel].items())
        assert all(word in top[channel] for word, n in true.items() if n > tenth + 0.002 * total)
        assert all(true[word] >= tenth - 0.002 * total for word in top[channel])
