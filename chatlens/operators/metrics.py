"""Per-channel metrics over messages or words, batch or streaming.

Windows are tumbling, epoch-aligned and half-open; an empty window has no row.
With ``delay`` set, a watermark bounds the state of a streaming query (rows for
windows already closed are dropped); on batch input the watermark is a no-op.
Every aggregate here is decomposable, so Spark aggregates partially inside
each task before the shuffle and a hot channel collapses early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _watermarked(df: DataFrame, delay: str | None) -> DataFrame:
    return df.withWatermark("timestamp", delay) if delay else df


def words_per_window(
    messages: DataFrame, window: str = "1 minute", delay: str | None = None
) -> DataFrame:
    """Words typed per channel and window (stop words and blank messages included).

    ``messages`` are normalised messages with ``word_count``.  Result:
    ``channel, timestamp, wordcount`` with ``timestamp`` the window start.
    """
    return (
        _watermarked(messages, delay)
        .groupBy("channel", F.window("timestamp", window).alias("w"))
        .agg(F.sum("word_count").alias("wordcount"))
        .select("channel", F.col("w.start").alias("timestamp"), "wordcount")
    )


def word_frequencies(
    words: DataFrame, window: str | None = None, delay: str | None = None
) -> DataFrame:
    """Occurrences per channel and word; per window as well when ``window`` is set.

    ``words`` are content words (``timestamp, channel, word``).  Result:
    ``channel, word, count`` plus ``window_start, window_end`` when windowed.
    """
    if window is None:
        return words.groupBy("channel", "word").agg(F.count(F.lit(1)).alias("count"))
    return (
        _watermarked(words, delay)
        .groupBy("channel", "word", F.window("timestamp", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            "channel",
            "word",
            "count",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
        )
    )


def user_activity(
    messages: DataFrame, window: str | None = None, delay: str | None = None
) -> DataFrame:
    """Messages per channel and author (as ``user``); per window when ``window`` is set.

    Every message counts, blank or null content included.
    """
    if window is None:
        return messages.groupBy("channel", F.col("author").alias("user")).agg(
            F.count(F.lit(1)).alias("msgcount")
        )
    return (
        _watermarked(messages, delay)
        .groupBy("channel", F.col("author").alias("user"), F.window("timestamp", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("msgcount"))
        .select(
            "channel",
            "user",
            "msgcount",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
        )
    )
