"""Decoding topic payloads, encoding messages, and removing repeated records.
All payloads are made up for the test, including the malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chatlens.operators import messages as msg
from tests.fixtures import MESSAGES, at, messages_df

GOOD = '{"timestamp": "2024-01-01 00:00:05", "channel": "alpha", "author": "ann", "content": "hi"}'


def decode(spark, payloads):
    raw = spark.createDataFrame([(p,) for p in payloads], "value string")
    raw = raw.select(F.col("value").cast("binary").alias("value"))
    return [tuple(r) for r in msg.decode_messages(raw).collect()]


def test_valid_and_extra_fields(spark):
    extra = GOOD[:-1] + ', "badges": ["vip/1"], "color": "#fff"}'
    assert decode(spark, [GOOD, extra]) == [(at("00:00:05"), "alpha", "ann", "hi")] * 2


def test_time_forms(spark):
    iso = GOOD.replace("2024-01-01 00:00:05", "2024-01-01T02:00:05+02:00")
    epoch = GOOD.replace('"2024-01-01 00:00:05"', "1704067205")
    bad = GOOD.replace("2024-01-01 00:00:05", "nope")
    missing = '{"channel": "alpha", "author": "ann", "content": "hi"}'
    got = decode(spark, [iso, epoch, bad, missing])
    assert [r[0] for r in got] == [at("00:00:05"), at("00:00:05"), None, None]
    assert all(r[1:] == ("alpha", "ann", "hi") for r in got)


def test_numeric_author_keeps_json_text(spark):
    got = decode(spark, [GOOD.replace('"ann"', "7")])
    assert got[0][2] == "7"


def test_malformed_payloads_give_nulls(spark):
    raw = spark.createDataFrame(
        [("not json",), ("",), (GOOD[:20],), ("null",), ("[1,2]",), (None,)], "value string"
    ).select(F.col("value").cast("binary").alias("value"))
    assert [tuple(r) for r in msg.decode_messages(raw).collect()] == [(None, None, None, None)] * 6


def test_numbers_keep_their_digits(spark):
    typed = ["7.10", "1e5", "-0.50", "12345678901234567890123", "7E+2", '"7.10"', '"1e5"']
    got = decode(spark, [GOOD.replace('"ann"', text) for text in typed])
    assert [r[2] for r in got] == [text.strip('"') for text in typed]
    inside = GOOD.replace('"hi"', '"7.1"').replace('"ann"', '"said \\"content\\": 9.90"')
    assert decode(spark, [inside])[0][2:] == ('said "content": 9.90', "7.1")


def test_text_around_the_object_makes_a_payload_invalid(spark):
    broken = [GOOD + "]", GOOD + "] xyz", GOOD + "," + GOOD, GOOD + ',{"channel":"x"}]', GOOD + " x", "[" + GOOD,
              GOOD.replace('"ann"', "NaN"), GOOD.replace('"ann"', "Infinity"), GOOD.replace('"', "'")]
    assert decode(spark, broken) == [(None,) * 4] * len(broken)
    assert decode(spark, [f" {GOOD}\n "]) == decode(spark, [GOOD])


def test_escapes_are_decoded(spark):
    payload = '{"timestamp": "2024-01-01 00:00:05", "channel": "a", "author": "b", "content": "x\\u3000y\\n\\"z\\""}'
    assert decode(spark, [payload])[0][3] == 'x　y\n"z"'


def test_round_trip_changes_nothing(spark):
    rows = MESSAGES + [(None, None, None, None), (at("00:00:01"), "c", "a", " \t tab\u000bvt\r\nx ")]
    df = messages_df(spark, rows)
    back = msg.decode_messages(msg.encode_messages(df))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_encoded_nulls_are_written(spark):
    value = msg.encode_messages(messages_df(spark, [(None, "c", None, None)])).collect()[0].value
    text = bytes(value).decode("utf-8")
    assert '"timestamp":null' in text and '"author":null' in text and '"content":null' in text


def test_status(spark):
    payloads = [GOOD, GOOD.replace('"2024-01-01 00:00:05"', '"nope"'), "not json",
                GOOD.replace('"hi"', "null")]
    raw = spark.createDataFrame([(p,) for p in payloads], "value string").select(
        F.lit(0).alias("partition"), F.lit(1).cast("long").alias("offset"),
        F.col("value").cast("binary").alias("value"))
    got = [r.status for r in msg.decode_with_status(raw, keep=["partition", "offset"]).collect()]
    assert got == ["ok", "incomplete", "undecodable", "ok"]


def test_first_copies(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        (5, 0, t0 + dt.timedelta(seconds=2), b"a"),
        (1, 1, t0 + dt.timedelta(seconds=1), b"a"),
        (1, 1, t0 + dt.timedelta(seconds=1), b"a"),
        (0, 2, t0 + dt.timedelta(seconds=1), b"a"),
        (3, 0, t0, b"b"),
        (4, 0, t0, None),
    ]
    df = spark.createDataFrame(rows, "offset long, partition int, received_at timestamp, value binary")
    got = sorted((bytes(r.value), r.partition, r.offset) for r in msg.first_copies(df).collect())
    assert got == [(b"a", 1, 1), (b"b", 0, 3)]


def test_loose_time_text_is_rejected(spark):
    loose = ["2024-06-14", "2024-06-14T17:00:00", "2024-06-14 17:00", "2024-06-14 17:00:00.5", "17:00:00", "1718384400"]
    payloads = [GOOD.replace("2024-01-01 00:00:05", text) for text in loose]
    assert [r[0] for r in decode(spark, payloads)] == [None] * len(loose)
    zulu = GOOD.replace("2024-01-01 00:00:05", "2024-01-01T00:00:05Z")
    fraction = GOOD.replace("2024-01-01 00:00:05", "2024-01-01T01:00:05.000+01:00")
    assert [r[0] for r in decode(spark, [zulu, fraction])] == [at("00:00:05")] * 2


def test_time_key_inside_text_is_not_taken(spark):
    payload = ('{"content": "my \\"timestamp\\": \\"17:00:00\\"", "channel": "c", "author": "a", '
               '"timestamp": "2024-01-01 00:00:05"}')
    assert decode(spark, [payload])[0][0] == at("00:00:05")
