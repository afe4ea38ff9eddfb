"""Schemas of the message data and keys of the serving tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The four fields a chat message carries on the wire and in the message table.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# A message after cleaning: the four fields plus its word count.
CLEAN_MESSAGE_COLUMNS = MESSAGE_COLUMNS + ["word_count"]

# One record of the chat topic as kept in a recorded topic table.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Serving tables keep every value ever written: all columns form the key and
# the last column is the measure whose largest value is the current one.
SERVING_TABLES = {
    "wordcount": ("channel", "timestamp", "wordcount"),
    "wordfreq": ("channel", "word", "count"),
    "msgperuser": ("channel", "user", "msgcount"),
    "wordcount_batch": ("channel", "timestamp", "wordcount"),
    "wordfreq_batch": ("channel", "word", "count"),
    "msgperuser_batch": ("channel", "user", "msgcount"),
}
