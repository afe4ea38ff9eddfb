"""Sessions, retention, moves, communities and trends on hand-worked rows.
Channels, authors and messages are made up for the test."""

from __future__ import annotations

import datetime as dt

from chatlens.operators import activity, audience
from chatlens.schemas import MESSAGE_SCHEMA

NOON = dt.datetime(2024, 1, 1, 12)


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def frame(spark, rows):
    """Messages from (minutes after noon, channel, author)."""
    return spark.createDataFrame([(None if m is None else at(m), channel, author, "x") for m, channel, author in rows], MESSAGE_SCHEMA)


def test_a_pause_of_the_gap_ends_no_session(spark):
    rows = [(0, "c", "a"), (10, "c", "a"), (10, "c", "a"), (20.1, "c", "a"), (5, "d", "a"), (None, "c", "a"), (5, None, "a"), (5, "c", None)]
    found = audience.chat_sessions(frame(spark, rows)).collect()
    assert {tuple(row) for row in found} == {("c", "a", at(0), at(10), 3), ("c", "a", at(20.1), at(20.1), 1), ("d", "a", at(5), at(5), 1)}


def test_sessions_of_a_stream_equal_the_table(spark, scratch):
    # The second part's first message is late and joins two sessions; the last row only moves time on.
    parts = [[(0, "c", "a"), (3, "c", "b"), (15, "c", "a")], [(8, "c", "a"), (25, "c", "a"), (40, "d", "b")], [(500, "z", "z")]]
    for number, rows in enumerate(parts):
        frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/in")
        query = audience.chat_sessions(stream, delay="30 minutes").writeStream.format("parquet").outputMode("append").option(
            "checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start(f"{scratch}/out")
        query.awaitTermination()
    expected = audience.chat_sessions(frame(spark, parts[0] + parts[1]))
    assert sorted(spark.read.parquet(f"{scratch}/out").collect()) == sorted(expected.collect())
    assert ("c", "a", at(0), at(25), 4) in [tuple(row) for row in expected.collect()]


def test_an_evening_past_midnight_is_one_day(spark):
    day = 24 * 60
    rows = [(600, "c", "a"), (800, "c", "a"), (day, "c", "a"), (600, "c", "b"), (600, "c", "b"), (day + 1, "c", "new"), (3 * day, "c", "b")]
    found = {tuple(row) for row in audience.chatter_retention(frame(spark, rows)).collect()}
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert found == {("c", first, 0, 2, 1.0), ("c", first, 1, 1, 0.5), ("c", first, 3, 1, 0.5), ("c", second, 0, 1, 1.0)}


def test_only_whole_moves_count(spark):
    moved = [row for name in "abc" for row in ((1, "x", name), (2, "x", name), (6, "y", name))]
    others = [(1, "x", "stays"), (6, "x", "stays"), (1, "x", "both"), (1, "y", "both"), (6, "y", "both"), (1, "x", "late"), (11, "y", "late")]
    found = audience.audience_flow(frame(spark, moved + others)).collect()
    assert [tuple(row) for row in found] == [("x", "y", at(5), 3, 3 / 6)]


def test_chains_of_links_form_communities(spark):
    rows = [(0, channel, f"{pair}{i}") for pair, size in {"ab": 9, "bc": 8, "cd": 7, "de": 6, "xy": 5}.items() for channel in pair for i in range(size)]
    for channel in "abcdexy":  # sets of equal size, so that the number shared decides
        rows += [(0, channel, f"{channel}only{i}") for i in range(30 - len([row for row in rows if row[1] == channel]))]
    rows += [(0, channel, "bot") for channel in "abcdexyz"] + [(0, "z", None), (0, None, "bot")]
    found = {row.channel: (row.community, row.channels) for row in audience.channel_communities(frame(spark, rows), 3).collect()}
    assert found == {**{c: ("a", 5) for c in "abcde"}, "x": ("x", 2), "y": ("x", 2), "z": ("z", 1)}
    assert audience.channel_communities(frame(spark, []), 3).count() == 0


def test_doubled_messages_change_no_gain(spark):
    rows = [(at(m), "c", "a", word) for m, word in [(0, "old"), (1, "new"), (60, "new"), (61, "new"), (62, "old"), (63, "gg"), (200, "gone")]]
    words = spark.createDataFrame(rows, "timestamp timestamp, channel string, author string, word string")
    found = {row.word: row for row in activity.trending_words(words).collect()}
    assert {word: (row["count"], row.share, row.gain) for word, row in found.items()} == {"gg": (1, 0.25, 0.25)}
    twice = activity.trending_words(words.union(words)).collect()
    assert [(row.word, row["count"], row.gain) for row in twice] == [("gg", 2, 0.25)]
