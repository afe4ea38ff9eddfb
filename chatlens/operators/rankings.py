"""Peaks and rankings over per-window metrics.

``peak_by`` keeps a key's best window; ``top_k_per_group`` keeps the k best
rows per group with ``row_number`` filtered against a literal, which Spark
plans as a partial ``WindowGroupLimit`` before the shuffle: each task forwards
at most k rows per group, so a channel with a huge vocabulary never lands on
one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def peak_by(df: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """Largest ``measure`` per key, over all windows (a peak, not a total)."""
    return df.groupBy(*keys).agg(F.max(measure).alias(measure))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``; the rank is not returned."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= F.lit(k)).drop("_rank")


def peak_word_rate(per_minute: DataFrame, window: str = "10 minutes", ordered: bool = False) -> DataFrame:
    """Per channel and window, the busiest minute's word count (the max, not the sum)."""
    out = (
        per_minute.groupBy("channel", F.window("timestamp", window).alias("w"))
        .agg(F.max("wordcount").alias("wordcount"))
        .select("channel", F.col("w.start").alias("timestamp"), "wordcount")
    )
    return out.orderBy("channel", "timestamp") if ordered else out


def peak_user_activity(user_windows: DataFrame) -> DataFrame:
    """Each user's best window per channel (``channel, user, msgcount``); never above the total."""
    return peak_by(user_windows, ["channel", "user"], "msgcount")


def peak_word_frequencies(word_windows: DataFrame) -> DataFrame:
    """Each word's best window per channel (``channel, word, count``); never above the total."""
    return peak_by(word_windows, ["channel", "word"], "count")


def top_ranked(
    scores: DataFrame, key: str, measure: str, k: int, group: str = "channel", ordered: bool = False
) -> DataFrame:
    """At most ``k`` keys per group by ``measure`` descending, ties by key ascending.

    Rows with a null group or key are left out before ranking.
    """
    valid = scores.where(F.col(group).isNotNull() & F.col(key).isNotNull())
    top = top_k_per_group(valid, [group], [F.desc(measure), F.asc(key)], k).select(group, key, measure)
    return top.orderBy(F.asc(group), F.desc(measure), F.asc(key)) if ordered else top


def top_users(peaks: DataFrame, k: int = 3, ordered: bool = False) -> DataFrame:
    """Each channel's ``k`` most active users (by peak window or by total)."""
    return top_ranked(peaks, "user", "msgcount", k, ordered=ordered)


def top_words(peaks: DataFrame, k: int = 5, ordered: bool = False) -> DataFrame:
    """Each channel's ``k`` most frequent words (by peak window or by total)."""
    return top_ranked(peaks, "word", "count", k, ordered=ordered)


def busiest_window(per_window: DataFrame, group: str = "channel", measure: str = "wordcount",
                   time: str = "timestamp") -> DataFrame:
    """Each group's single busiest window; ties go to the earliest."""
    valid = per_window.where(F.col(group).isNotNull() & F.col(measure).isNotNull())
    return top_k_per_group(valid, [group], [F.desc(measure), F.asc(time)], 1).select(group, time, measure)
