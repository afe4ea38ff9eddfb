"""Time bucketing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``.

    The same value as ``F.window(ts, ...).start`` for a tumbling window, usable
    where several window lengths are needed in one projection.
    """
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))
