"""Hand-worked results for rows at the edge.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from chatlens.operators import activity, approx, channels
from chatlens.operators.messages import decode_messages
from chatlens.sources.archive import read_archive
from tests.fixtures import at, messages_df

NOON = dt.datetime(2024, 1, 1, 12)


@pytest.mark.parametrize(("time", "expected"), [
    ('"2024-01-01 12:00:00"', NOON),
    ('"2024-01-01T14:00:00+02:00"', NOON),
    ('"2024-01-01T14:00:00+0200"', NOON),
    ('"2024-01-01T14:00:00+02"', NOON),
    ('"2024-01-01T12:00:00Z"', NOON),
    ("1704110400", NOON),
    ("1704110400.5", NOON.replace(microsecond=500000)),
    ("1.7041104e9", NOON),
    ('"2024-01-01 12:00:0\\u0030"', NOON),
    ('"2024-01-01"', None),
    ('"12:00:00"', None),
    ('"1704110400"', None),
    ('"2024-13-01 12:00:00"', None),
    ("99999999999999999", None),
    ("null", None),
    ("true", None),
])
def test_wire_times(spark, time, expected):
    payload = f'{{"badge": {{"timestamp": "17:00:00"}}, "timestamp": {time}, "channel": "a", "author": 7, "content": "x"}}'
    row = decode_messages(spark.createDataFrame([(bytearray(payload.encode()),)], "value binary")).first()
    assert tuple(row) == (expected, "a", "7", "x")


@pytest.mark.parametrize("payload", [
    b"", b"null", b"[]", b"not json", b'{"channel": "a"', b'{"channel": "a"} xyz', b'{"channel": "a"}, {"channel": "b"}',
    b"{'channel': 'a'}", b'{"channel": "a\xff"}', b'[{"channel": "a"}]', b'"text"', None,
])
def test_payloads_that_are_no_object(spark, payload):
    value = None if payload is None else bytearray(payload)
    assert tuple(decode_messages(spark.createDataFrame([(value,)], "value binary")).first()) == (None,) * 4


def test_broadcasters_are_keyed_by_login(spark):
    schema = "stream_id long, user_login string, user_name string, game_id long, language string, viewer_count long"
    rows = [(1, "ann", "Ann", 1, "en", 50), (1, "bob", "Bob", 1, "en", 40), (2, "cy", "Cy", 1, "en", 30), (3, "cy", "Cy", 2, "en", 60)]
    chosen = channels.select_channels(spark.createDataFrame(rows, schema)).collect()
    assert [(row.user_login, row.viewer_count) for row in chosen] == [("cy", 60), ("ann", 50), ("bob", 40)]


@pytest.mark.parametrize("dated", [True, False])
def test_archive_day_range(spark, scratch, dated):
    path = f"{scratch}/words_per_minute"
    rows = spark.createDataFrame([("a", dt.datetime(2024, 1, day, 5), day) for day in (1, 2, 3)], "channel string, timestamp timestamp, wordcount bigint")
    (rows.selectExpr("*", "to_date(timestamp) event_date").write.partitionBy("event_date") if dated else rows.write).parquet(path)
    assert [row.wordcount for row in read_archive(spark, scratch, "words_per_minute", "2024-01-02", "2024-01-02").collect()] == [2]


def test_archive_without_a_closed_window_is_empty(spark, tmp_path):
    (tmp_path / "word_windows" / "_spark_metadata").mkdir(parents=True)
    (tmp_path / "word_windows" / "_spark_metadata" / "0").write_text("v1")
    assert read_archive(spark, str(tmp_path), "word_windows").count() == 0


def test_empty_names_and_null_words_count(spark):
    rows = messages_df(spark, [(at("00:00:01"), "a", "", None), (at("00:00:02"), "a", "x", None)]).selectExpr("*", "cast(null as int) word_count")
    assert approx.approx_distinct_chatters(rows).first().chatters == 2
    assert activity.channel_summary(rows).first().words == 0


def test_spikes_need_a_full_history(spark):
    minutes = [("a", at(f"00:{minute:02}:00"), 100 if minute in (3, 15) else 10) for minute in range(20)]
    found = activity.word_rate_spikes(spark.createDataFrame(minutes, "channel string, timestamp timestamp, wordcount bigint")).collect()
    assert [(row.timestamp, row.trailing_avg) for row in found] == [(at("00:15:00"), 10.0)]


def test_engagement_follows_the_audience(spark):
    minutes = spark.createDataFrame(
        [("a", at(f"00:0{i}:00"), 10) for i in range(5)] + [("b", at("00:00:00"), 3), ("a", at("00:09:00"), None)],
        "channel string, timestamp timestamp, wordcount bigint")
    samples = spark.createDataFrame(
        [(at("00:01:30"), 5), (at("00:01:30"), 4), (at("00:03:00"), 0), (at("00:04:59"), 2)], "sampled_at timestamp, viewer_count long"
    ).selectExpr("*", "'a' user_login")
    found = sorted(map(tuple, activity.engagement_per_viewer(minutes, samples).collect()))
    assert found == [("a", at("00:00:00"), 10, None, None), ("a", at("00:01:00"), 10, 5, 2.0), ("a", at("00:02:00"), 10, 5, 2.0),
                     ("a", at("00:03:00"), 10, 0, None), ("a", at("00:04:00"), 10, 2, 5.0), ("b", at("00:00:00"), 3, None, None)]
