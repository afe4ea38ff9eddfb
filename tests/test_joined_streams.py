"""Streams that remember: resent payloads, and chat joined with viewer samples.
Records and samples are made up for the test, but for the recorded tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chatlens.operators import activity
from chatlens.operators import messages as msg
from chatlens.plans import queries as Q
from chatlens.plans import streams as S
from chatlens.schemas import WIRE_SCHEMA
from chatlens.sources.tables import read_table
from chatlens.sources.wire import read_wire_stream
from chatlens.streaming import engagement, live, resends
from tests.compare import assert_same_rows, spark_rows

NOW = {"availableNow": True}


def at(minute: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 12) + dt.timedelta(minutes=minute)


def records(*rows):
    return [(offset, 0, at(minute), None if value is None else value.encode()) for offset, (minute, value) in enumerate(rows)]


def test_payloads_come_once_within_the_delay(spark, scratch):
    made = records((0, "a"), (0, "b"), (1, "a"), (9, "a"), (9.5, None), (10, "b"), (10.1, "c"), (58, "d"), (63, "d"), (75, "a"))
    for low, high in ((0, 3), (3, 6), (6, 8), (8, 10)):  # each part arrives while the stream is stopped
        spark.createDataFrame(made[low:high], WIRE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        query = resends.pass_on_once(read_wire_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint")
        query.awaitTermination()
    found = sorted((r.offset, bytes(r.value)) for r in resends.read_passed_on(spark, f"{scratch}/out").collect())
    assert found == [(0, b"a"), (1, b"b"), (6, b"c"), (7, b"d"), (9, b"a")]


def test_one_batch_equals_the_table(spark, sf01, odd):
    for root in (sf01, odd):
        assert_same_rows(spark_rows(S.stream_resend_dedup(spark, root)), spark_rows(Q.wire_resend_dedup(spark, root)))


def payload(minute: float, channel: str, content: str) -> str:
    return f'{{"timestamp": "{at(minute):%Y-%m-%d %H:%M:%S}", "channel": "{channel}", "author": "a", "content": "{content}"}}'


def test_minutes_wait_for_both_streams(spark, scratch):
    cfg = live.LiveConfig(f"{scratch}/job").all_triggers(NOW)
    chat = [[(0, "c", "one two"), (1, "d", "x")], [(2, "c", "y"), (6, "c", "z z z")], [(20, "c", "end")], []]
    seen = [[(1, "c", -1, 5)], [(1, "c", 1.5, 4), (2, "c", 1.5, 8)], [(1, "c", 3, 0)], [(3, "d", 30, 9)]]
    written, offset = [], 0
    for rows, samples in zip(chat, seen, strict=True):
        made = records(*((0, payload(*row)) for row in rows))
        if made:
            spark.createDataFrame(made, WIRE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/chat")
        spark.createDataFrame([(i, c, at(m), n) for i, c, m, n in samples], engagement.SAMPLES).coalesce(1).write.mode("append").parquet(f"{scratch}/seen")
        viewers = spark.readStream.schema(engagement.SAMPLES).parquet(f"{scratch}/seen")
        live.await_all(engagement.start_inputs(read_wire_stream(spark, f"{scratch}/chat"), viewers, cfg))
        engagement.start_engagement(spark, cfg).awaitTermination()
        written.append(sorted(tuple(row) for row in engagement.read_engagement(spark, cfg).collect()))
    first = [("c", at(0), 2, 5, 0.4), ("d", at(1), 1, None, None), ("c", at(2), 1, 8, 0.125)]
    assert written == [[], first[:1], sorted(first), sorted([*first, ("c", at(6), 3, 0, None)])]


def test_closed_minutes_equal_the_table(spark, sf01, odd):
    for root in (sf01, odd):
        got = S.live_engagement(spark, root)
        per_minute = live.word_rate(msg.normalize_messages(msg.decode_messages(Q.chat_wire(spark, root))), live.LiveConfig(""))
        latest = msg.decode_messages(Q.chat_wire(spark, root)).agg(F.max("timestamp")).first()[0]
        samples = read_table(spark, root, "viewer_samples")
        end = min(latest - dt.timedelta(minutes=1), samples.agg(F.max("sampled_at")).first()[0])
        closed = per_minute.where(F.col("timestamp") + F.expr("interval 1 minute") <= F.lit(end))
        assert_same_rows(spark_rows(got), spark_rows(activity.engagement_per_viewer(closed, samples)), context=root)
        assert got.count() > 0
