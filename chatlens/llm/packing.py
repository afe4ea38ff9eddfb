"""Pack tokenized documents into sequences by linear grouping and best fit.

The plan needs only how many pieces have each length.  That is at most one number for each
length up to the capacity, whatever the size of the corpus; Spark counts the lengths, numbers
the pieces of each, and looks up where the plan puts them."""

from __future__ import annotations

import struct
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.frames import numbered, record_batch, saved
from chatlens.llm.tokens import default_tokenizer, encode

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
END = 0
"""The id that closes every document."""


class Placement(NamedTuple):
    """Pieces ``first`` to ``last - 1`` of a length go to ``width`` sequences in turn."""

    length: int
    first: int
    last: int
    sequence: int
    width: int


def token_pieces(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Each document's ids and an end id, in pieces of at most ``capacity``.

    Only longer documents are cut, from the end, so that the first piece alone may be short.
    Null texts are empty: one piece of the end id.  With ``keep_ids`` the ids come along."""
    path = tokenizer or default_tokenizer()
    arrow = _ARROW.append(pa.field("ids", pa.list_(pa.int32()))) if keep_ids else _ARROW

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids = encode(path, text)
                ids.append(END)
                packed = struct.pack(f"<{len(ids)}I", *ids)
                start, stop = 0, (len(ids) - 1) % capacity + 1
                for piece in range(-(-len(ids) // capacity)):
                    row = (doc_id, piece, start, stop - start, zlib.crc32(packed[4 * start:4 * stop]))
                    rows.append((*row, ids[start:stop]) if keep_ids else row)
                    start, stop = stop, stop + capacity
            yield record_batch(rows, arrow)

    schema = PIECES + ", ids array<int>" * keep_ids
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pieces, schema)


def _fullest(sizes: list[int], left: Mapping[int, int], capacity: int) -> Counter:
    """A configuration: the largest size left, and others that fill the rest as far as possible."""
    largest = sizes[0]
    chosen, room = Counter([largest]), capacity - largest
    sums = 1
    for size in sizes:
        if size <= room:
            for _ in range(min(left[size] - (size == largest), room // size)):
                grown = (sums | sums << size) & ((2 << room) - 1)
                if grown == sums:
                    break
                sums = grown
    total = sums.bit_length() - 1
    while total:
        for size in sizes:
            if size <= total and sums >> (total - size) & 1 and chosen[size] < left[size]:
                chosen[size] += 1
                total -= size
                break
        else:
            break
    return chosen


def plan_packing(lengths: Mapping[int, int], capacity: int, groups: int = 128) -> list[Placement]:
    """Where the pieces of each length go, given how many there are.

    Pieces over an eighth of the capacity are ranked by length and cut into ``groups`` groups of
    equal count, each rounded up to its longest.  Configurations of these few sizes are chosen,
    fullest first, and used as often as the counts allow.  The pieces themselves then take the
    places, which leaves each sequence some room, known from the ranks.  Smaller pieces go, from
    the longest, where the least room is left that holds them, or into new sequences."""
    large = sorted((length for length in lengths if length > capacity // 8), reverse=True)
    small = sorted((length for length in lengths if length <= capacity // 8), reverse=True)
    ends = [0, *accumulate(lengths[length] for length in large)]
    count, plan, next_sequence = ends[-1], [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: first sequence, how many

    edges = sorted({count * g // groups for g in range(groups + 1)})
    left, ranks = Counter(), defaultdict(list)  # of each rounded size: pieces left, their ranks
    for start, stop in zip(edges, edges[1:], strict=False):
        size = large[bisect_right(ends, start) - 1]
        left[size] += stop - start
        ranks[size].append([start, stop])

    def take(size: int, times: int) -> Iterator[tuple[int, int]]:
        while times:
            span = ranks[size][0]
            stop = min(span[1], span[0] + times)
            yield span[0], stop
            times -= stop - span[0]
            span[0] = stop
            if span[0] == span[1]:
                ranks[size].pop(0)

    while sizes := sorted((size for size in left if left[size]), reverse=True):
        chosen = _fullest(sizes, left, capacity)
        times = min(left[size] // uses for size, uses in chosen.items())
        used = [(0, times, 0)]  # runs of sequences: from, to, tokens in each
        for size in chosen.elements():
            left[size] -= times
            at, runs = 0, []
            for start, stop in take(size, times):
                while start < stop:
                    k = bisect_right(ends, start) - 1
                    end = min(stop, ends[k + 1])
                    plan.append(Placement(large[k], start - ends[k], end - ends[k], next_sequence + at, end - start))
                    runs.append((at, at + end - start, large[k]))
                    at, start = at + end - start, end
            used = _add_runs(used, runs)
        for start, stop, tokens in used:
            room[capacity - tokens].append((next_sequence + start, stop - start))
        next_sequence += times

    for length in small:
        placed = 0
        while placed < lengths[length]:
            fits = next((r for r in range(length, capacity + 1) if room.get(r)), None)
            if fits is None:
                opened = -(-(lengths[length] - placed) // (capacity // length))
                fits = capacity
                room[fits].append((next_sequence, opened))
                next_sequence += opened
            first, width = room[fits].pop()
            taken = min(width, lengths[length] - placed)
            plan.append(Placement(length, placed, placed + taken, first, taken))
            room[fits - length].append((first, taken))
            if taken < width:
                room[fits].append((first + taken, width - taken))
            placed += taken
    return plan


def _add_runs(one: list[tuple[int, int, int]], other: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The sum of two step functions over the same range."""
    out, i, j, at = [], 0, 0, 0
    while i < len(one):
        stop = min(one[i][1], other[j][1])
        out.append((at, stop, one[i][2] + other[j][2]))
        i, j, at = i + (one[i][1] == stop), j + (other[j][1] == stop), stop
    return out


def pack_pieces(pieces: DataFrame, capacity: int = 2048, groups: int = 128) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id``, ``piece``, ``length`` of 1 to
    ``capacity``).  No sequence holds more than ``capacity`` tokens, and its offsets have no gap.
    Repeated rows are packed each.  ``pieces`` are read twice: pass a saved table."""
    lengths = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_packing(lengths, capacity, groups), "length long, _first long, _last long, _sequence long, _width long"
    )
    rows = numbered(pieces, "length", ["doc_id", "piece"], "_number").alias("rows")
    placed = rows.join(F.broadcast(plan.alias("plan")), (F.col("rows.length") == F.col("plan.length"))
                       & (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_last")))
    placed = placed.select("rows.*", (F.col("_sequence") + F.col("_number") - F.col("_first")).alias("sequence_id")).drop("_number")
    before = Window.partitionBy("sequence_id").orderBy(F.col("length").desc(), "doc_id", "piece")
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def pack_documents(docs: DataFrame, capacity: int = 2048, groups: int = 128, tokenizer: str | None = None) -> DataFrame:
    """The layout of a packed corpus: which piece of which document lies where.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``.  Texts are tokenized once; an empty table gives an empty layout."""
    return pack_pieces(saved(token_pieces(docs, capacity, tokenizer)), capacity, groups)


def fill_sequences(docs: DataFrame, layout: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and its ``ids``, joined as the layout says.
    Needs a ``doc_id`` that names one document."""
    ids = token_pieces(docs, capacity, tokenizer, keep_ids=True).select("doc_id", "piece", "ids")
    parts = layout.join(ids, ["doc_id", "piece"]).groupBy("sequence_id")
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.agg(F.flatten(F.transform(in_order, lambda part: part["ids"])).alias("ids"))
