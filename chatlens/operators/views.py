"""Dashboard views over serving-table history.

A serving table keeps every value ever written for a key, so the current value
is the largest one and a replayed write changes nothing.  Filters are applied
before aggregating so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_values(history: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """The largest value written per key."""
    return history.groupBy(*keys).agg(F.max(measure).alias(measure))


def word_count_series(
    history: DataFrame,
    until: dt.datetime | str | None = None,
    lookback: str = "30 minutes",
    ordered: bool = True,
) -> DataFrame:
    """Current words per channel and minute, optionally only the trailing range
    ``[until - lookback, until]``."""
    if until is not None:
        end = F.lit(until).cast("timestamp")
        start = end - F.expr(f"INTERVAL {lookback}")
        history = history.where(F.col("timestamp").between(start, end))
    out = current_values(history, ["channel", "timestamp"], "wordcount")
    return out.orderBy("channel", "timestamp") if ordered else out


def leaderboard(
    history: DataFrame, key: str, measure: str, channel: str | None = None, ordered: bool = True
) -> DataFrame:
    """Current count per channel and key, largest first, optionally one channel."""
    if channel is not None:
        history = history.where(F.col("channel") == F.lit(channel))
    out = current_values(history, ["channel", key], measure)
    return out.orderBy(F.desc(measure), F.asc("channel"), F.asc(key)) if ordered else out


def word_leaderboard(history: DataFrame, channel: str | None = None, ordered: bool = True) -> DataFrame:
    """Current count per channel and word, largest first, optionally one channel."""
    return leaderboard(history, "word", "count", channel, ordered)


def user_leaderboard(history: DataFrame, channel: str | None = None, ordered: bool = True) -> DataFrame:
    """Current message count per channel and user, largest first, optionally one channel."""
    return leaderboard(history, "user", "msgcount", channel, ordered)
