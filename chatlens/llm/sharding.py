"""Cut a corpus into shards of near equal bytes that keep equal texts together."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import numbered, saved

BUCKET_BITS = 16


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The least capacity at which ``shards`` contiguous runs hold all ``sizes``."""
    ends = [0, *accumulate(sizes)]
    low, high = max([0, *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if runs_needed(ends, 0, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def runs_needed(ends: Sequence[int], start: int, capacity: int) -> int:
    """Runs that a greedy pass from ``start`` fills, given the running totals ``ends``."""
    runs = 0
    while start < len(ends) - 1:
        start = bisect_right(ends, ends[start] + capacity) - 1
        runs += 1
    return runs


def cut_points(sizes: Sequence[int], shards: int) -> list[int]:
    """Where each shard ends, for the smallest feasible capacity.

    Many cuts reach that capacity.  Each is put where the shard comes nearest to an equal part
    of what is left, or as little later as lets the rest fit."""
    ends = [0, *accumulate(sizes)]
    capacity, start, cuts = smallest_capacity(sizes, shards), 0, []
    for left in range(shards - 1, -1, -1):
        last = bisect_right(ends, ends[start] + capacity) - 1
        fair = ends[start] + (ends[-1] - ends[start]) / (left + 1)
        stop = min(max(bisect_right(ends, fair) - 1, start), last)
        if stop < last and ends[stop + 1] - fair < fair - ends[stop]:
            stop += 1
        low, high = stop, last
        while low < high:
            middle = (low + high) // 2
            if runs_needed(ends, middle, capacity) <= left:
                high = middle
            else:
                low = middle + 1
        start = low
        cuts.append(start)
    return cuts


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Give every document a shard and a gapless slot in it.

    Documents are ordered by a hash of their text.  All texts that share the hash's first
    16 bits are one atomic group, so equal texts always meet, and the sizes of at most 65,536
    groups, at any input size, are all that reaches the driver.  There a binary search finds
    the smallest capacity at which ``shards`` contiguous runs of groups suffice.

    A document's size is its text's UTF-8 bytes plus 16.  Null text has none and CRC 0.
    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``; repeated rows keep a
    slot each.  A text that fills more than a shard's part makes its shard that much larger."""
    rows = saved(docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64("text"), 64 - BUCKET_BITS).cast("int").alias("_group"),
    ))
    sizes = [0] * (1 << BUCKET_BITS)
    for group, size in rows.groupBy("_group").agg(F.sum("size")).collect():
        sizes[group] = size
    cuts = F.array(*[F.lit(cut) for cut in cut_points(sizes, shards)])
    placed = rows.withColumn("_cuts", cuts).withColumn(
        "shard", F.size(F.filter("_cuts", lambda cut: cut <= F.col("_group"))).cast("int")
    )
    placed = placed.drop("_cuts", "_group")
    return numbered(placed, "shard", ["doc_id", "text_crc32"], "slot")
