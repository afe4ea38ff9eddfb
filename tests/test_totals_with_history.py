"""Running totals that start from history: served first, counted once, never lower."""

from __future__ import annotations

import json
from datetime import datetime

from chatlens.sources.wire import read_wire_stream
from chatlens.streaming import history, live


def test_history_is_served_first_and_counted_once(spark, scratch):
    cfg = live.LiveConfig(f"{scratch}/job").all_triggers({"availableNow": True})

    def write(path, *said):  # chat turns made up for the test
        rows = [(i, 0, datetime(2024, 6, 14, 20), bytearray(json.dumps(
            {"timestamp": "2024-06-14 19:59:00", "channel": channel, "author": author, "content": content}).encode()))
            for i, (channel, author, content) in enumerate(said)]
        spark.createDataFrame(rows, "offset long, partition int, received_at timestamp, value binary").coalesce(1).write.parquet(f"{scratch}/{path}")

    def run():
        stream = lambda path: read_wire_stream(spark, f"{scratch}/{path}", "parquet")
        past = spark.read.parquet(f"{scratch}/week/part*")
        queries = history.start_totals(spark, past, stream("week/part*"), stream("topic/part*"), cfg)
        first = totals()
        live.await_all(queries)
        return first

    def totals():
        return {(r.total, r.channel, r.item): r.value for r in history.read_totals(spark, cfg).collect()}

    write("week/part0", ("one", "ann", "hello hello"), ("one", "bob", "farewell"), (None, "bob", "lost"), ("one", None, "hello"))
    write("topic/part0")
    week = {("words", "one", "hello"): 3, ("words", "one", "farewell"): 1, ("users", "one", "ann"): 1, ("users", "one", "bob"): 1}
    assert run() == week == totals()

    write("topic/part1", ("one", "ann", "hello"), ("two", "ann", "Hello"))
    after = week | {("words", "one", "hello"): 4, ("users", "one", "ann"): 2, ("words", "two", "Hello"): 1, ("users", "two", "ann"): 1}
    run()
    assert totals() == after
    run()
    assert totals() == after
