"""Pass each payload of the topic on once, though producers resend and readers read again.

What has been passed on is the memory: each micro-batch is compared with the cleaned records of the
last while, which lie in folders by hour of receipt.  So the rows compared follow the delay and not the
length of the stream, and a restart needs nothing but the checkpoint and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.operators.delivery import duration_seconds
from chatlens.operators.messages import first_copies
from chatlens.schemas import WIRE_SCHEMA
from chatlens.sources import files
from chatlens.sources.layout import ATTEMPT, BATCH, latest_attempts, new_attempt

HOUR = "received_hour"


def _hour(seconds) -> int:
    return int(seconds // 3600)


def _recent(spark: SparkSession, path: str, since: float, epoch: int) -> DataFrame | None:
    """Records passed on since a time, by batches before ``epoch``."""
    folders = [name for name in files.find(spark, f"{path}/{HOUR}=*") if int(name.rpartition("=")[2]) >= _hour(since)]
    if not folders:
        return None
    rows = latest_attempts(spark.read.option("basePath", path).parquet(*folders).where(F.col(BATCH) < F.lit(epoch)))
    return rows.where(F.unix_micros("received_at") >= F.lit(int(since * 1e6)))


def pass_on_once(records: DataFrame, path: str, checkpoint: str, delay: str = "10 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Write the first record of each distinct payload of a stream in receive order to ``path``.

    A later equal record is left out if one was passed on at most ``delay`` before; after that it may
    come again.  Null payloads are dropped.  Stops, restarts and replayed batches lose no payload."""
    path = path.rstrip("/")

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        fresh = first_copies(batch)
        earliest = batch.agg(F.min(F.unix_micros("received_at"))).first()[0]
        seen = None if earliest is None else _recent(spark, path, earliest / 1e6 - duration_seconds(delay), epoch)
        if seen is not None:
            fresh = fresh.join(seen.select("value"), "value", "left_anti")
        hour = F.floor(F.unix_seconds("received_at") / 3600)
        fresh.withColumns({HOUR: hour, BATCH: F.lit(epoch), ATTEMPT: F.lit(new_attempt())}).write.mode("append").partitionBy(
            HOUR, BATCH, ATTEMPT).parquet(path)

    return records.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).foreachBatch(write).start()


def read_passed_on(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned topic written by ``pass_on_once``, with the columns of the records."""
    return latest_attempts(spark.read.parquet(path)).select(WIRE_SCHEMA.fieldNames())
