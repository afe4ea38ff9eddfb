"""Delivery timing of the chat topic: late records and receive lag.

A windowed stream with watermark delay ``D`` may drop a record for window
``[s, s + W)`` only if a record received strictly earlier carries an event time
at or after ``s + W + D``.  Deciding that for every record is a running maximum
over receive order, which a global sort would funnel through one task.  It is
computed instead from a per-time-bucket summary: for each threshold ``T`` on
the grid of ``gcd(W, D)``, the earliest receive time of any record with event
time at or after ``T``.  That summary has one row per bucket of event time, so
its size follows the time span, not the data volume, and each record only
needs a lookup of its threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def duration_seconds(text: str) -> int:
    """Whole seconds of a duration such as ``"1 minute"`` or ``"5 minutes"``."""
    amount, unit = text.split()
    return int(amount) * _UNITS[unit.lower().rstrip("s")]


def _floor_micros(ts_micros, step_micros: int):
    return ts_micros - F.pmod(ts_micros, F.lit(step_micros))


def late_flags(records: DataFrame, window: str = "1 minute", delay: str = "1 minute") -> DataFrame:
    """Add ``late``: whether a windowed stream with this ``window`` and ``delay``
    may drop the record.  ``records`` carry ``received_at`` and decoded
    ``timestamp``; records without a time are never late."""
    w_us = duration_seconds(window) * 1_000_000
    d_us = duration_seconds(delay) * 1_000_000
    grid = math.gcd(w_us, d_us)
    event = F.unix_micros("timestamp")
    recv = F.unix_micros("received_at")

    # One pass over the records: the earliest receive time per event-time
    # bucket.  Rows without a time form a null bucket, which is kept rather than
    # filtered (a filter would be pushed into the scan and decode each payload
    # twice): it sorts after every point in the suffix below and never matches
    # a threshold.
    buckets = records.groupBy(_floor_micros(event, grid).alias("point")).agg(F.min(recv).alias("first_recv"))
    # Each bucket also contributes its window's threshold as a point of its own.
    threshold_of_point = _floor_micros(F.col("point"), w_us) + F.lit(w_us + d_us)
    points = buckets.select(
        F.explode(
            F.array(
                F.struct(F.col("point"), F.col("first_recv")),
                F.struct(threshold_of_point.alias("point"), F.lit(None).cast("long").alias("first_recv")),
            )
        ).alias("p")
    ).select("p.*")
    # Earliest receive time among records with event time at or after each point.
    suffix = Window.orderBy(F.desc("point")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earliest = (
        points.groupBy("point")
        .agg(F.min("first_recv").alias("first_recv"))
        .select(F.col("point").alias("_threshold"), F.min("first_recv").over(suffix).alias("_earliest"))
    )
    threshold = _floor_micros(event, w_us) + F.lit(w_us + d_us)
    keyed = records.withColumn("_threshold", threshold)
    joined = keyed.join(earliest, "_threshold", "left")
    late = F.coalesce(F.col("_earliest") < recv, F.lit(False)) & F.col("timestamp").isNotNull()
    return joined.withColumn("late", late).drop("_threshold", "_earliest")


def late_row_report(records: DataFrame, window: str = "1 minute", delay: str = "1 minute") -> DataFrame:
    """Per channel: decoded records, records with a time, and records a windowed
    stream may drop as late."""
    flagged = late_flags(records, window, delay)
    return flagged.groupBy("channel").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("timestamp").alias("timed"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
    )


def lag_profile(records: DataFrame, percentiles: dict[str, int] | None = None) -> DataFrame:
    """Receive lag (``received_at`` minus event time, seconds) per channel:
    record count, exact nearest-rank percentiles and the maximum.

    Lags are first counted per distinct value (partial aggregation absorbs a
    hot channel), and the cumulative counts run over distinct values only.
    """
    percentiles = percentiles or {"p50_lag": 50, "p99_lag": 99}
    # No filter before aggregating: one on decoded fields would be pushed into
    # the scan and decode every payload twice.  Rows without a time count zero
    # (``count`` of a null lag) and sort first, so they change no rank.
    lags = records.select("channel", (F.unix_micros("received_at") - F.unix_micros("timestamp")).alias("lag_us"))
    counts = lags.groupBy("channel", "lag_us").agg(F.count("lag_us").alias("n"))
    running = Window.partitionBy("channel").orderBy("lag_us").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy("channel")
    cum = counts.select(
        "channel",
        "lag_us",
        F.sum("n").over(running).alias("cum"),
        F.sum("n").over(whole).alias("total"),
    )
    aggs = [F.max("total").alias("records")]
    for name, p in percentiles.items():
        reached = F.col("cum") * F.lit(100) >= F.col("total") * F.lit(p)
        aggs.append((F.min(F.when(reached, F.col("lag_us"))) / F.lit(1e6)).alias(name))
    aggs.append((F.max("lag_us") / F.lit(1e6)).alias("max_lag"))
    profile = cum.groupBy("channel").agg(*aggs)
    # One predicate over the channel and the count, so it stays above the aggregate.
    return profile.where(F.when(F.col("channel").isNotNull(), F.col("records")) > F.lit(0))
