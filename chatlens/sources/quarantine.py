"""Routing validated records: complete messages to the message table, the
rest, raw as received and with their status, to the quarantine.

Records are written once, partitioned by ``status``: the ``status=ok`` folder
is the message table and the other status folders are the quarantine.  One
write decodes each payload once; filtering into two separate writes would scan
and decode the topic twice.  Quarantined rows keep the raw ``value`` (and
their partial decoding, for diagnosis); message rows drop it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.operators.messages import STATUS_OK
from chatlens.schemas import MESSAGE_COLUMNS
from chatlens.sources.layout import attempt_path, latest_attempts

MESSAGE_TABLE_COLUMNS = ["partition", "offset"] + MESSAGE_COLUMNS
QUARANTINE_COLUMNS = ["partition", "offset", "received_at", "value", "status"]
ROUTED_COLUMNS = ["partition", "offset", "received_at"] + MESSAGE_COLUMNS + ["value", "status"]


def _routed(checked: DataFrame) -> DataFrame:
    keep_raw = F.when(F.col("status") != F.lit(STATUS_OK), F.col("value"))
    return checked.withColumn("value", keep_raw).select(*ROUTED_COLUMNS)


def route_records(checked: DataFrame, root: str) -> None:
    """Append ``decode_with_status`` output under ``root``, one folder per status."""
    _routed(checked).write.mode("append").partitionBy("status").parquet(root)


def route_stream(checked: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Route a stream of checked records, exactly once per micro-batch.

    Each attempt at a micro-batch goes to its own folder under
    ``root/batch=<id>``; readers keep the newest attempt, so a batch replayed
    after a failure replaces its earlier output instead of adding to it, and
    no file is deleted.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        _routed(batch).write.mode("append").partitionBy("status").parquet(attempt_path(root, epoch))

    return (
        checked.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(write)
        .start()
    )


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The message table: the ``ok`` records (partition pruning skips the rest)."""
    rows = latest_attempts(spark.read.parquet(root))
    return rows.where(F.col("status") == F.lit(STATUS_OK)).select(*MESSAGE_TABLE_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined raw records with their status."""
    rows = latest_attempts(spark.read.parquet(root))
    return rows.where(F.col("status") != F.lit(STATUS_OK)).select(*QUARANTINE_COLUMNS)
