"""Hourly summaries per channel: sketches small enough to keep for ever and to merge for any range.

Each channel and hour keeps a sketch of its distinct authors and one of its frequent words, both of
bounded size.  New hours are added without reading old messages, and an hour written again replaces
its earlier summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.text import STOP_WORDS, clean_content, is_stop_word, split_words
from chatlens.sources import layout

AUTHOR_BITS = 14
"""Size of the author sketch as a power of two; the standard error is about 0.8%."""
TRACKED_WORDS = 10000
"""Words tracked in a sketch; counts are off by less than 1/2,000 of a channel's words."""


def summarize_hours(messages: DataFrame, stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """``hour, channel, authors, words`` of messages with a time and a channel.

    ``authors`` is null where no message names one, ``words`` where none has a word that counts."""
    hour = F.window("timestamp", "1 hour").start.alias("hour")
    placed = messages.where("timestamp is not null and channel is not null")
    # Sketches skip empty text, so names get a first character.
    authors = placed.where("author is not null").groupBy(hour, "channel").agg(
        F.hll_sketch_agg(F.concat(F.lit("@"), "author"), AUTHOR_BITS).alias("authors"))
    tokens = placed.select("timestamp", "channel", F.explode(split_words(clean_content(F.col("content")))).alias("word"))
    tokens = tokens.where((F.col("word") != "") & ~is_stop_word(F.col("word"), stop_words))
    words = tokens.groupBy(hour, "channel").agg(F.expr(f"approx_top_k_accumulate(word, {TRACKED_WORDS})").alias("words"))
    return authors.join(words, ["hour", "channel"], "full")


def store_hours(summaries: DataFrame, path: str) -> None:
    """Add hours to the summary table at ``path``, or replace those it has."""
    summaries.write.mode("append").parquet(layout.begin_write(summaries.sparkSession, path, replace=False))


def _in_range(first_hour: str | None, end_hour: str | None) -> Column:
    inside = F.lit(True)
    if first_hour is not None:
        inside = inside & (F.col("hour") >= F.lit(first_hour).cast("timestamp"))
    if end_hour is not None:
        inside = inside & (F.col("hour") < F.lit(end_hour).cast("timestamp"))
    return inside


def read_range(spark: SparkSession, path: str, first_hour: str | None = None, end_hour: str | None = None, k: int = 10) -> DataFrame:
    """Distinct authors and top words per channel from ``first_hour`` up to ``end_hour``, from the
    stored summaries alone: ``measure`` (``chatters`` or ``words``), ``channel, item, value``."""
    rows = spark.read.parquet(path).where(_in_range(first_hour, end_hour))
    rows = layout.newest_writes(rows, layout.finished_writes(spark, path), "hour")
    chatters = rows.where("authors is not null").groupBy("channel").agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("value"))
    top = F.expr(f"approx_top_k_estimate(approx_top_k_combine(words, {TRACKED_WORDS}), {int(k)})")
    words = rows.where("words is not null").groupBy("channel").agg(top.alias("top")).select("channel", F.explode("top").alias("found"))
    return chatters.select(F.lit("chatters").alias("measure"), "channel", F.lit(None).cast("string").alias("item"), "value").unionByName(
        words.select(F.lit("words").alias("measure"), "channel", F.col("found.item").alias("item"), F.col("found.count").alias("value")))
