"""Correct the windowed archives from the message archive.

A windowed stream drops messages that come after their window has closed; the message archive keeps
them.  A repair compares the totals of each closed window first, which needs no count by word or user,
and recounts only the windows that lack something.  Those are written beside the archive as whole
windows, and ``read_archive`` puts them in the place of the old ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.time import window_start
from chatlens.operators import words
from chatlens.operators.delivery import duration_seconds
from chatlens.session import kept
from chatlens.sources.archive import ARCHIVE_SCHEMAS, DATE_SOURCE, correct_archive, read_archive
from chatlens.streaming.live import LiveConfig

MEASURES = {"words_per_minute": "wordcount", "word_windows": "count", "user_windows": "msgcount"}


def _rows_counted(messages: DataFrame, dataset: str, cfg: LiveConfig) -> DataFrame:
    """The rows that move an archive's event time on, with the value each adds (null: none)."""
    if dataset == "words_per_minute":
        return messages.select("timestamp", "channel", F.col("word_count").cast("long").alias("value"))
    one = F.lit(1).cast("long").alias("value")
    if dataset == "user_windows":
        return messages.select("timestamp", "channel", F.col("author").alias("user"), one)
    return words.content_words(messages, cfg.stop_words).select("timestamp", "channel", "word", one)


def repair_archive(spark: SparkSession, cfg: LiveConfig, dataset: str, first_day: str | None = None,
                   last_day: str | None = None) -> int:
    """Give every closed window of one archive its full count; returns how many windows changed.

    Windows all of whose messages were late are added; open ones stay out.  ``first_day`` and
    ``last_day`` limit the repair to a range of days.  No value falls, and a repair with nothing to
    correct writes nothing, so it can be repeated at any time, also after one that broke off."""
    start, measure = DATE_SOURCE[dataset], MEASURES[dataset]
    window, delay = (cfg.word_rate_window, cfg.word_rate_delay) if dataset == "words_per_minute" else (cfg.windows, cfg.windows_delay)
    everything = _rows_counted(read_archive(spark, cfg.archive(""), "messages"), dataset, cfg)
    latest = everything.agg(F.max("timestamp")).first()[0]
    if latest is None:
        return 0
    rows = _rows_counted(read_archive(spark, cfg.archive(""), "messages", first_day, last_day), dataset, cfg)
    rows = rows.dropna(subset=["timestamp", "value"]).withColumn("start", window_start(F.col("timestamp"), duration_seconds(window)))
    full = rows.groupBy("start").agg(F.sum("value").alias("full"))
    stored = read_archive(spark, cfg.archive(""), dataset, first_day, last_day).groupBy(F.col(start).alias("start")).agg(
        F.sum(measure).alias("stored"))
    closed = F.col("start") + F.expr(f"interval {window}") + F.expr(f"interval {delay}") <= F.lit(latest)
    short = kept(full.join(stored, "start", "left").where(closed & ~F.col("full").eqNullSafe(F.col("stored"))).select("start"))
    changed = short.count()
    if changed:
        # One row for each window of time, however many messages it holds.
        found = rows.join(F.broadcast(short), "start", "left_semi")
        keys = [name for name in ("channel", "word", "user") if name in rows.columns]
        found = found.groupBy(*keys, "start").agg(F.sum("value").alias(measure))
        found = found.withColumn("window_end", F.col("start") + F.expr(f"interval {window}")).withColumnRenamed("start", start)
        correct_archive(found.select(*[column.split()[0] for column in ARCHIVE_SCHEMAS[dataset].split(", ")]), cfg.archive(dataset))
    return changed


def repair_archives(spark: SparkSession, cfg: LiveConfig, first_day: str | None = None, last_day: str | None = None) -> dict[str, int]:
    """Repair the three windowed archives; returns the number of windows changed in each."""
    return {dataset: repair_archive(spark, cfg, dataset, first_day, last_day) for dataset in MEASURES}


def archived_windows(spark: SparkSession, cfg: LiveConfig, names: dict[str, str]) -> DataFrame:
    """The three windowed archives as one table: ``archive`` (named by ``names``), ``channel, item,
    window_start, value``."""
    item: dict[str, Column] = {"words_per_minute": F.lit(None).cast("string"), "word_windows": F.col("word"), "user_windows": F.col("user")}
    parts = [
        read_archive(spark, cfg.archive(""), dataset).select(
            F.lit(name).alias("archive"), "channel", item[dataset].alias("item"),
            F.col(DATE_SOURCE[dataset]).alias("window_start"), F.col(MEASURES[dataset]).alias("value"))
        for dataset, name in names.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
