"""The chat topic: reading records as a stream and publishing messages.

A record is ``partition, offset, received_at, value`` with the UTF-8 JSON
payload in ``value``.  The live source is Kafka; a recorded topic (a Parquet
table of records) or a folder of text records replays the same stream offline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.schemas import WIRE_SCHEMA
from chatlens.sources.tables import stream_path

RECORD_COLUMNS = ["partition", "offset", "received_at", "value"]


def _records_from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").cast("int"),
        F.col("offset").cast("long"),
        F.col("timestamp").alias("received_at"),
        F.col("value"),
    )


def _records_from_text(df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.col("value").cast("binary").alias("value"),
    )


def read_wire_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet", **options) -> DataFrame:
    """Chat topic records as a streaming DataFrame.

    ``fmt="kafka"`` subscribes through the Kafka source (pass
    ``kafka.bootstrap.servers``, ``subscribe`` and ``startingOffsets``);
    ``"parquet"`` replays a recorded topic table; ``"text"`` reads one record
    per line.  ``options`` go to the source, for example ``maxFilesPerTrigger``
    or ``maxOffsetsPerTrigger``.
    """
    reader = spark.readStream.options(**options)
    if fmt == "kafka":
        return _records_from_kafka(reader.format("kafka").load())
    if fmt == "text":
        return _records_from_text(reader.text(stream_path(path)))
    if fmt == "parquet":
        return reader.schema(WIRE_SCHEMA).parquet(stream_path(path)).select(*RECORD_COLUMNS)
    raise ValueError(f"unsupported topic format: {fmt}")


def read_wire(spark: SparkSession, path: str | None = None, fmt: str = "parquet", **options) -> DataFrame:
    """Chat topic records as a batch DataFrame (same formats as the stream)."""
    reader = spark.read.options(**options)
    if fmt == "kafka":
        return _records_from_kafka(reader.format("kafka").load())
    if fmt == "text":
        return _records_from_text(reader.text(path))
    if fmt == "parquet":
        return reader.schema(WIRE_SCHEMA).parquet(path).select(*RECORD_COLUMNS)
    raise ValueError(f"unsupported topic format: {fmt}")


def publish_records(records: DataFrame, path: str | None = None, fmt: str = "text", **options) -> None:
    """Publish encoded records (a binary ``value`` column) to the topic or a folder.

    ``fmt="kafka"`` needs ``kafka.bootstrap.servers`` and ``topic`` options;
    ``"text"`` writes one JSON record per line (JSON escapes line breaks inside
    text, so a record never spans lines); ``"parquet"`` keeps the bytes.
    Records are always appended.
    """
    if fmt == "kafka":
        records.select("value").write.format("kafka").options(**options).save()
    elif fmt == "text":
        records.select(F.col("value").cast("string").alias("value")).write.mode("append").options(**options).text(path)
    elif fmt == "parquet":
        records.select("value").write.mode("append").options(**options).parquet(path)
    else:
        raise ValueError(f"unsupported topic format: {fmt}")


def publish_stream(
    records: DataFrame, checkpoint: str, path: str | None = None, fmt: str = "text",
    trigger: dict | None = None, **options
) -> StreamingQuery:
    """Publish a stream of encoded records, resumable from ``checkpoint``."""
    out = records.select("value")
    if fmt == "text":
        out = out.select(F.col("value").cast("string").alias("value"))
    writer = out.writeStream.format(fmt).option("checkpointLocation", checkpoint).options(**options)
    if path:
        writer = writer.option("path", path)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_published(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Records published to a folder, as a binary ``value`` column."""
    if fmt == "text":
        return spark.read.text(path).select(F.col("value").cast("binary").alias("value"))
    return spark.read.parquet(path).select("value")
