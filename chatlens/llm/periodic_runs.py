"""Periodic runs of words, found by internal pattern matching.

A run is a stretch of words that repeats with some period at least twice.  Its first period holds
a block of a power-of-two length at a regular place, and the same block starts again one period
later.  So each block asks where it occurs in the window just ahead: its occurrences are a stretch
of the suffix array, and a wavelet tree over that array names those within the window.  Occurrences
that crowd a window form a progression, so its first, second and number give all of them.  Each
distance is a candidate period, which the longest common extensions to both sides confirm.

Texts are worked on in blocks, each text in one task; memory follows the block, or the longest text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.rolling import SPACE, Block, Rolling, mix, text_blocks

FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
SHORTEST = 12
"""Least length of a run, in words.  The shortest blocks, and their spacing, rest on it."""


class Wavelet:
    """A wavelet tree, one level per bit, over whole numbers from 0."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels: list[tuple[int, np.ndarray]] = []
        for bit in reversed(range(max(1, int(len(values)).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~ones)])))
            values = np.concatenate([values[~ones], values[ones]])

    def smaller(self, left: np.ndarray, right: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many numbers at places ``left`` to ``right`` are below ``bound``."""
        count = np.zeros(len(left), np.int64)
        for bit, zeros in self.levels:
            low, high = zeros[left], zeros[right]
            one = (bound >> bit & 1).astype(bool)
            count += np.where(one, high - low, 0)
            left, right = np.where(one, zeros[-1] + left - low, low), np.where(one, zeros[-1] + right - high, high)
        return count

    def smallest(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number of that ``rank`` (from 0) in size among those at ``left`` to ``right``."""
        value = np.zeros(len(left), np.int64)
        for bit, zeros in self.levels:
            low, high = zeros[left], zeros[right]
            one = rank >= high - low
            value += one.astype(np.int64) << bit
            rank = np.where(one, rank - (high - low), rank)
            left, right = np.where(one, zeros[-1] + left - low, low), np.where(one, zeros[-1] + right - high, high)
        return value


class Extensions:
    """Longest common extensions of two places of a row of symbols, from sums modulo two primes."""

    PRIMES = ((1 << 31) - 1, 1_000_003), ((1 << 31) - 19, 777_767_777)

    def __init__(self, symbols: np.ndarray) -> None:
        self.size, self.tables = len(symbols), []
        for number, (prime, base) in enumerate(self.PRIMES, 1):
            powers = np.ones(1, np.uint64)
            while len(powers) <= self.size:
                powers = np.concatenate([powers, powers * (powers[-1] * np.uint64(base) % np.uint64(prime)) % np.uint64(prime)])
            terms = mix(symbols * np.uint64(2 * number + 1)) % np.uint64(prime) * powers[:self.size] % np.uint64(prime)
            self.tables.append((np.uint64(prime), powers, np.concatenate([[np.uint64(0)], np.cumsum(terms) % np.uint64(prime)])))

    def _equal(self, one: np.ndarray, other: np.ndarray, length: int) -> np.ndarray:
        same = np.ones(len(one), bool)
        for prime, powers, sums in self.tables:
            first = (sums[one + length] + prime - sums[one]) % prime * powers[other - one] % prime
            same &= first == (sums[other + length] + prime - sums[other]) % prime
        return same

    def _extend(self, one: np.ndarray, other: np.ndarray, forward: bool) -> np.ndarray:
        found = np.zeros(len(one), np.int64)
        for bit in reversed(range(int(self.size).bit_length())):
            step = 1 << bit
            room = other + found + step <= self.size if forward else one - found - step >= 0
            rows = np.flatnonzero(room)
            shift = found[rows] if forward else -found[rows] - step
            found[rows[self._equal(one[rows] + shift, other[rows] + shift, step)]] += step
        return found

    def ahead(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Equal symbols from ``one`` and from the later ``other`` on."""
        return self._extend(one, other, True)

    def behind(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Equal symbols just before both."""
        return self._extend(one, other, False)


class Blocks(NamedTuple):
    """Blocks of one length that occur again, each with its stretch of the suffix array."""

    length: int
    starts: np.ndarray
    left: np.ndarray
    right: np.ndarray


def repeated_blocks(symbols: np.ndarray) -> tuple[np.ndarray, list[Blocks]]:
    """The suffix array of ``symbols``, by doubling the part compared, and the blocks met on the way.

    After each doubling, suffixes that share their first symbols lie side by side; only those
    that still do are compared further."""
    size = len(symbols)
    suffixes = np.argsort(symbols, kind="stable")
    rank, keys = np.empty(size, np.int64), symbols[suffixes]
    slots, active, covered, blocks = np.arange(size), suffixes.copy(), 1, []
    while True:
        begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
        counts = np.diff(np.append(begins, len(keys)))
        rank[active] = np.repeat(slots[begins], counts)
        again = np.repeat(counts, counts) > 1
        active, slots, counts = active[again], slots[again], np.repeat(counts, counts)[again]
        if not len(active):
            return suffixes, blocks
        if covered >= 4:
            chosen = active % (3 if covered == 4 else covered) == 0
            left = rank[active[chosen]]
            blocks.append(Blocks(covered, active[chosen], left, left + counts[chosen]))
        ahead = active + covered
        keys = rank[active] * (size + 1) + np.where(ahead < size, rank[np.minimum(ahead, size - 1)] + 1, 0)
        order = np.argsort(keys, kind="stable")
        active, keys = active[order], keys[order]
        suffixes[slots] = active
        covered *= 2


def candidate_periods(tree: Wavelet, blocks: Blocks, extensions: Extensions) -> tuple[np.ndarray, np.ndarray]:
    """Places of blocks and the distances at which they occur again in the window ahead.

    A window holds starts up to a block's length apart, so three or more form a progression.
    Of those within one run of the progression's own step, only the step itself can be its period."""
    length, last = blocks.length, extensions.size
    nearest, furthest = (1, 14) if length == 4 else (2 * length - 1, 4 * length - 2)
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for low in range(nearest, furthest + 1, length):
        high = min(low + length - 1, furthest)
        starts, left, right = blocks[1:]
        before = tree.smaller(left, right, np.minimum(starts + low, last))
        count = tree.smaller(left, right, np.minimum(starts + high + 1, last)) - before
        some = count > 0
        starts, left, right, before, count = starts[some], left[some], right[some], before[some], count[some]
        first = tree.smallest(left, right, before)
        second = np.where(count > 1, tree.smallest(left, right, before + (count > 1)), first)
        step = second - first
        row = np.repeat(np.arange(len(starts)), count)
        member = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        found = first[row] + member * step[row]
        many = np.flatnonzero(count > 2)
        reach = np.zeros(len(starts), np.int64)
        reach[many] = starts[many] + step[many] + extensions.ahead(starts[many], starts[many] + step[many])
        fresh = (found + length > reach[row]) | (found - starts[row] == step[row])
        places.append(starts[row[fresh]])
        periods.append((found - starts[row])[fresh])
    return np.concatenate(places), np.concatenate(periods)


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """All runs of at least twelve symbols as rows ``start, stop, period``, by start and period.

    A run is as long as its smallest period holds, which fits in at least twice."""
    if len(symbols) < SHORTEST:
        return np.empty((0, 3), np.int64)
    suffixes, levels = repeated_blocks(symbols)
    if not levels:
        return np.empty((0, 3), np.int64)
    tree, extensions, found = Wavelet(suffixes), Extensions(symbols), []
    for blocks in levels:
        place, period = candidate_periods(tree, blocks, extensions)
        start = place - extensions.behind(place, place + period)
        stop = place + period + extensions.ahead(place, place + period)
        long = stop - start >= np.maximum(SHORTEST, 2 * period)
        found.append(np.stack([start, stop, period], axis=1)[long])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _describe(block: Block) -> pa.RecordBatch:
    """Runs and the collapsed text of each text in a block."""
    data, limits = block.data, block.starts
    solid = ~SPACE[data]
    joint = np.zeros(len(data) + 1, bool)  # before a byte: both neighbours in one word
    joint[1:-1] = solid[1:] & solid[:-1]
    joint[limits] = False
    begins, ends = np.flatnonzero(solid & ~joint[:-1]), np.flatnonzero(solid & ~joint[1:]) + 1
    firsts = np.searchsorted(begins, limits)  # each text's first word
    texts = np.repeat(np.arange(len(limits) - 1), np.diff(firsts))
    names = Rolling(data).spans(begins, ends) if len(begins) else np.empty(0, np.uint64)
    runs = find_runs(mix(names ^ mix(texts.astype(np.uint64) + np.uint64(1))))

    edges = np.zeros(len(begins) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    # Kept words move together, each behind one space but the first of its text.
    inner = np.append(False, texts[kept][1:] == texts[kept][:-1])[:len(kept)]
    lengths = ends[kept] - begins[kept] + inner
    stops = np.cumsum(lengths)
    source = np.repeat(begins[kept] - inner - (stops - lengths), lengths) + np.arange(stops[-1] if len(stops) else 0)
    words = data[source]
    words[(stops - lengths)[inner]] = 0x20
    offsets = np.append(0, stops)[np.searchsorted(texts[kept], np.arange(len(limits)))]
    collapsed = pa.LargeStringArray.from_buffers(len(limits) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words))

    owner = np.searchsorted(firsts, runs[:, 0], "right") - 1
    rows = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - firsts[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(limits))), pa.int32()), rows)
    return pa.RecordBatch.from_arrays([lists, collapsed.cast(pa.string())], ["runs", "collapsed"])


def _runs_of(texts: pa.Array) -> pa.Array:
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    found = [_describe(block).to_struct_array() for block in text_blocks([batch])]
    return pa.concat_arrays(found)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each row as ``document`` with the periodic runs of its ``text`` and the text ``collapsed``.

    Words are parted by ASCII white space and numbered from 0.  ``runs`` lists ``start``, ``length``
    and ``period``, by start and period.  ``collapsed`` joins with one space the words that lie in
    no run beyond its first period.  Null and empty texts have no run and collapse to an empty text;
    repeated rows each get their own result.  Word equality rests on 64-bit hashes."""
    found = docs.select(F.struct("*").alias("document"), F.arrow_udf(_runs_of, FOUND)("text").alias("found"))
    return found.select("document", "found.runs", "found.collapsed")
