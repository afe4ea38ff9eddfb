"""The batch ranking job: per channel 10-minute word peaks, top users and top
words, written to three batch serving tables.

It reads either the message data in full (computing the windowed counts
itself, every window included) or the windowed archive written by the live
job.  Results are written in the serving tables' append mode by default, so
former top entries stay; ``mode="overwrite"`` replaces them.  No global sort
precedes a write: ordering is only for display.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.text import STOP_WORDS, is_stop_word
from chatlens.functions.time import window_start
from chatlens.operators import messages as msg
from chatlens.operators import metrics, rankings, words
from chatlens.session import checkpoint_root
from chatlens.sources.archive import read_archive
from chatlens.sources.serving import serve_batch


@dataclass
class Rankings:
    """The three results of the ranking job."""

    peak_word_rate: DataFrame
    top_users: DataFrame
    top_words: DataFrame


def rank_windows(per_minute: DataFrame, user_windows: DataFrame, word_windows: DataFrame,
                 users: int = 3, top: int = 5) -> Rankings:
    """Rankings from windowed counts; rows with a null key are left out."""
    peaks = rankings.peak_word_rate(
        per_minute.where(F.col("channel").isNotNull() & F.col("wordcount").isNotNull()), "10 minutes"
    )
    user_peaks = rankings.peak_user_activity(user_windows)
    word_peaks = rankings.peak_word_frequencies(word_windows)
    return Rankings(peaks, rankings.top_users(user_peaks, users), rankings.top_words(word_peaks, top))


def _fact(kind: str, key, start, value):
    return F.struct(
        F.lit(kind).alias("kind"), key.cast("string").alias("key"), start.alias("start"),
        value.cast("long").alias("value"),
    )


def windowed_counts(messages: DataFrame, stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """The three windowed tables of the ranking job in one pass over the messages.

    Each message with a time is split into its words (``posexplode``; an empty
    message gives one empty word).  Every resulting row emits up to three typed
    facts: on the first word, the message's words for its minute (``rate``) and
    one message for its author's 5-minute window (``user``); on every kept
    word, one occurrence for the word's 5-minute window (``word``).  They are
    summed as ``kind, channel, key, start, value``.  Messages are first brought
    together by channel and 5-minute window, so each task sums whole windows and
    its memory follows its share of the shuffle, not the size of an input split.
    The message text is scanned and cleaned once instead of once per ranking,
    and everything stays in generated code (no per-element lambdas).
    """
    five = window_start(F.col("timestamp"), 300)
    together = messages.where(F.col("timestamp").isNotNull()).withColumn("five", five).repartition("channel", "five")
    clean = msg.normalize_messages(together)
    rows = clean.select(
        "channel",
        "author",
        "word_count",
        window_start(F.col("timestamp"), 60).alias("minute"),
        "five",
        F.posexplode(F.split(F.coalesce(F.col("content"), F.lit("")), " ")).alias("pos", "word"),
    )
    first = F.col("pos") == F.lit(0)
    kept = (F.col("word") != F.lit("")) & ~is_stop_word(F.col("word"), stop_words)
    facts = F.array(
        F.when(first, _fact("rate", F.lit(None), F.col("minute"), F.col("word_count"))),
        F.when(first, _fact("user", F.col("author"), F.col("five"), F.lit(1))),
        F.when(kept, _fact("word", F.col("word"), F.col("five"), F.lit(1))),
    )
    exploded = rows.select("channel", "five", F.explode(facts).alias("f")).where(F.col("f").isNotNull())
    sums = exploded.groupBy("channel", "five", "f.kind", "f.key", "f.start").agg(F.sum("f.value").alias("value"))
    return sums.select("kind", "channel", "key", "start", "value")


def rank_messages(messages: DataFrame, stop_words: tuple[str, ...] = STOP_WORDS) -> Rankings:
    """All three rankings over raw message rows (every window counted, none
    dropped), for the job that writes all three tables.  A single ranking is
    cheaper through ``peak_rate_of_messages``, ``top_users_of_messages`` or
    ``top_words_of_messages``, which read only the columns they need.

    The windowed counts are computed once and kept with a reliable checkpoint
    in the session's shared checkpoint folder, so the three rankings (and
    their three writes) read that small aggregate instead of the messages.
    """
    checkpoint_root(messages.sparkSession)
    counts = windowed_counts(messages, stop_words).checkpoint()
    kind = F.col("kind")
    per_minute = counts.where(kind == "rate").select(
        "channel", F.col("start").alias("timestamp"), F.col("value").alias("wordcount")
    )
    user_windows = counts.where(kind == "user").select(
        "channel", F.col("key").alias("user"), F.col("value").alias("msgcount"), F.col("start").alias("window_start")
    )
    word_windows = counts.where(kind == "word").select(
        "channel", F.col("key").alias("word"), F.col("value").alias("count"), F.col("start").alias("window_start")
    )
    return rank_windows(per_minute, user_windows, word_windows)


def peak_rate_of_messages(messages: DataFrame) -> DataFrame:
    """10-minute word peaks straight from messages (reads no author column)."""
    per_minute = metrics.words_per_window(msg.normalize_messages(messages), "1 minute")
    return rankings.peak_word_rate(
        per_minute.where(F.col("channel").isNotNull() & F.col("wordcount").isNotNull()), "10 minutes"
    )


def top_users_of_messages(messages: DataFrame, k: int = 3) -> DataFrame:
    """Top users by best 5-minute window straight from messages (reads no text)."""
    return rankings.top_users(rankings.peak_user_activity(metrics.user_activity(messages, "5 minutes")), k)


def top_words_of_messages(messages: DataFrame, k: int = 5, stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Top words by best 5-minute window straight from messages."""
    words_of = words.content_words(msg.normalize_messages(messages), stop_words)
    return rankings.top_words(rankings.peak_word_frequencies(metrics.word_frequencies(words_of, "5 minutes")), k)


def rank_archive(spark: SparkSession, archive_root: str, first_day: str | None = None,
                 last_day: str | None = None) -> Rankings:
    """Rankings over the windowed archive of the live job (closed windows only);
    on an archive laid out by day, only the days in range are read."""
    return rank_windows(
        read_archive(spark, archive_root, "words_per_minute", first_day, last_day),
        read_archive(spark, archive_root, "user_windows", first_day, last_day),
        read_archive(spark, archive_root, "word_windows", first_day, last_day),
    )


def serving_paths(serving_root: str) -> dict[str, str]:
    """Locations of the three batch serving tables under ``serving_root``."""
    return {
        "wordcount_batch": f"{serving_root}/wordcount_batch",
        "msgperuser_batch": f"{serving_root}/msgperuser_batch",
        "wordfreq_batch": f"{serving_root}/wordfreq_batch",
    }


def write_rankings(result: Rankings, serving_root: str, mode: str = "append") -> dict[str, str]:
    """Write the three rankings to their batch serving tables."""
    paths = serving_paths(serving_root)
    serve_batch(result.peak_word_rate, paths["wordcount_batch"], mode)
    serve_batch(result.top_users, paths["msgperuser_batch"], mode)
    serve_batch(result.top_words, paths["wordfreq_batch"], mode)
    return paths


def run_batch(messages: DataFrame, serving_root: str, mode: str = "append") -> dict[str, str]:
    """Read the message data in full, rank it and write the batch serving tables."""
    return write_rankings(rank_messages(messages), serving_root, mode)
