"""Quarantine routing and the message archive across a stop and a restart from
the checkpoint: nothing lost, nothing repeated, copies kept."""

from __future__ import annotations

from pyspark.sql import functions as F

from chatlens.operators import messages as msg
from chatlens.plans import reference_sql
from chatlens.sources import archive, quarantine
from chatlens.sources.wire import read_wire_stream
from chatlens.streaming import live
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.test_stream_bounds import stage_topic


def test_quarantine_and_archive_survive_restart(spark, sf01, tmp_path):
    staged = stage_topic(spark, sf01, f"{tmp_path}/staged")
    topic = f"{tmp_path}/topic"
    routed, checkpoint = f"{tmp_path}/routed", f"{tmp_path}/ckpt"
    cfg = live.LiveConfig(f"{tmp_path}/job").all_triggers({"availableNow": True})

    def run():
        records = read_wire_stream(spark, f"{topic}/part*", "parquet", maxFilesPerTrigger=1)
        checked = msg.decode_with_status(records, keep=["partition", "offset", "received_at"])
        quarantine.route_stream(checked, routed, checkpoint).awaitTermination()
        archive.archive_stream(
            live.clean_messages(records), cfg.archive("messages"), cfg.checkpoint("archive_messages"),
            cfg.archive_trigger,
        ).awaitTermination()

    for i, part in enumerate(staged):
        spark.read.parquet(part).write.parquet(f"{topic}/part{i}")
        if i in (2, 5):
            run()
    passed = quarantine.read_messages(spark, routed).select("partition", "offset", F.lit("ok").alias("status"))
    held = quarantine.read_quarantine(spark, routed).select("partition", "offset", "status")
    expected = duck_rows(sf01, reference_sql.load("decode_quarantine"))
    assert_same_rows(spark_rows(passed.unionByName(held)), expected, context="statuses")
    messages = archive.read_archive(spark, cfg.archive(""), "messages")
    assert_same_rows(spark_rows(messages), duck_rows(sf01, reference_sql.load("archive_messages")), context="archive")
