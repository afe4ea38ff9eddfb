"""Message decoding, validation, cleaning and encoding.

Each function maps a DataFrame to a DataFrame with built-in expressions only,
so the same call works on a batch table and on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.text import clean_content, word_count
from chatlens.functions.wire import encode_payload, only_object, parse_payload, payload_text, wire_text, wire_time
from chatlens.schemas import MESSAGE_COLUMNS

STATUS_OK = "ok"
STATUS_INCOMPLETE = "incomplete"
STATUS_UNDECODABLE = "undecodable"


def decode_messages(raw: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Wire records (a ``value`` column) -> typed message rows.

    ``keep`` names record columns to carry in front, such as ``partition`` and
    ``offset``.  Malformed payloads decode to four nulls, never an error.
    """
    text = F.col("_text")
    parsed = raw.select(*keep, payload_text(F.col("value")).alias("_text"))
    parsed = parsed.select(*keep, "_text", parse_payload(text).alias("_parsed"))
    message = parsed.select(*keep, "_text", only_object(text, F.col("_parsed")).alias("_msg"))
    fields = [wire_text(text, F.col(f"_msg.{c}"), c).alias(c) for c in MESSAGE_COLUMNS if c != "timestamp"]
    return message.select(*keep, wire_time(text, F.col("_msg.timestamp")).alias("timestamp"), *fields)


def with_status(decoded: DataFrame) -> DataFrame:
    """Add ``status``: ok when time, channel and author are all set, undecodable
    when all four fields are null, incomplete otherwise."""
    ts, ch, au, co = (F.col(c) for c in MESSAGE_COLUMNS)
    status = (
        F.when(ts.isNotNull() & ch.isNotNull() & au.isNotNull(), F.lit(STATUS_OK))
        .when(ts.isNull() & ch.isNull() & au.isNull() & co.isNull(), F.lit(STATUS_UNDECODABLE))
        .otherwise(F.lit(STATUS_INCOMPLETE))
    )
    return decoded.withColumn("status", status)


def decode_with_status(raw: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Decode records and classify each one; record columns in ``keep`` and the
    raw ``value`` are carried so rejected records can be quarantined as they came."""
    carried = [c for c in keep if c != "value"] + ["value"]
    return with_status(decode_messages(raw, keep=carried))


def normalize_content(messages: DataFrame) -> DataFrame:
    """Collapse each whitespace run in ``content`` to one space and trim the ends."""
    return messages.withColumn("content", clean_content(F.col("content")))


def with_word_count(messages: DataFrame) -> DataFrame:
    """Add ``word_count``: space-separated pieces of the cleaned content, stop
    words included; empty content counts 1, null content gives null."""
    return messages.withColumn("word_count", word_count(F.col("content")))


def normalize_messages(messages: DataFrame) -> DataFrame:
    """Clean ``content`` whitespace and add ``word_count`` (stop words included).

    The four message columns come first, then ``word_count``, then any other
    columns the input carries (such as ``received_at``).
    """
    out = with_word_count(normalize_content(messages))
    front = [c for c in MESSAGE_COLUMNS if c in out.columns]
    rest = [c for c in out.columns if c not in front and c != "word_count"]
    return out.select(*front, "word_count", *rest)


def encode_messages(messages: DataFrame) -> DataFrame:
    """Message rows -> one wire record per row, as a binary ``value`` column."""
    return messages.select(
        encode_payload(F.col("timestamp"), F.col("channel"), F.col("author"), F.col("content")).alias(
            "value"
        )
    )


def first_copies(records: DataFrame) -> DataFrame:
    """Drop re-read copies and producer resends: one row per distinct payload.

    Records are equal when their value bytes are equal; the kept record is the
    one received first (ties by partition, then offset).  Null payloads are
    dropped.  The aggregate is partial per task before the shuffle, so a payload
    repeated millions of times collapses early instead of piling on one task.
    """
    first = F.min(F.struct("received_at", "partition", "offset")).alias("_first")
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(first)
        .select(
            F.col("_first.offset").alias("offset"),
            F.col("_first.partition").alias("partition"),
            F.col("_first.received_at").alias("received_at"),
            "value",
        )
    )
