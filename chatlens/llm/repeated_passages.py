"""Remove passages that occur more than once, by grouping equal strings one bucket at a time.

Two equal strings of ``length`` bytes choose the same seed inside them: the stretch of ``SEED``
bytes with the least hash.  So only strings whose seed occurs twice can repeat, and all copies
of one meet in the bucket of their seed.  There a hash of three parts tells strings apart: their
first bytes, their last bytes, and for what lies between a number given beforehand to samples at
a difference cover of the positions.  Positions count from the seed, which equal strings hold
at the same place, so the difference of two that tie is 0, and every ``PERIOD``-th position is a cover.

A common line has as many surroundings as texts that hold it, so a bucket could outgrow a task.
The strings of such a seed get a bucket each, named by all their bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import saved
from chatlens.llm.rolling import Block, Rolling, mix, text_blocks

SEED, PERIOD = 40, 64
MANY = 1024
"""Runs that one seed's bucket holds at most; the strings of more frequent seeds are dealt out singly."""
_PLACE = np.uint64(0xFFFFFFFF)
STRETCHES = "seed long, doc_id long, content long, first long, ahead int, bytes binary"


class Seeds(NamedTuple):
    """Runs of neighbouring strings that share a seed: where the first starts, how many, the
    seed's place, its hash and the number of the text."""

    first: np.ndarray
    count: np.ndarray
    place: np.ndarray
    seed: np.ndarray
    text: np.ndarray


def find_seeds(data: np.ndarray, starts: np.ndarray, length: int) -> Seeds:
    """The seed of every string of ``length`` bytes that lies within one text."""
    seeds = Rolling(data).windows(SEED)
    begins = len(data) - length + 1
    if begins <= 0:
        return Seeds(*[np.empty(0, np.int64)] * 3, np.empty(0, np.uint64), np.empty(0, np.int64))
    least = (seeds & ~_PLACE) | np.arange(len(seeds), dtype=np.uint64)
    covered, width = 1, length - SEED + 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    place = (least & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:begins]
    whole = np.arange(begins) + length <= starts[text + 1]
    new = np.ones(begins, bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, begins))
    first, count = first[whole[first]], count[whole[first]]
    return Seeds(first, count, place[first], seeds[place[first]], text[first])


def run_names(data: np.ndarray, found: Seeds, length: int) -> np.ndarray:
    """A hash of each run's bytes and of the seed's place in it."""
    stops = found.first + found.count + length - 1
    return mix(Rolling(data).spans(found.first, stops) + (found.place - found.first).astype(np.uint64))


def repeated_seeds(docs: DataFrame, length: int) -> DataFrame:
    """``seed`` of those that occur at least twice, and ``runs``, how many its bucket would hold."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = find_seeds(block.data, block.starts, length)
            seeds, which, times = np.unique(found.seed, return_inverse=True, return_counts=True)
            _, heads = np.unique(run_names(block.data, found, length), return_index=True)
            runs = np.bincount(which[heads], minlength=len(seeds))
            yield pa.RecordBatch.from_arrays(
                [pa.array(seeds.view(np.int64)), pa.array(np.minimum(times, 2)), pa.array(runs)], names=["seed", "times", "runs"])

    counts = docs.select("text").mapInArrow(count, "seed long, times long, runs long").groupBy("seed")
    return counts.agg(F.sum("times").alias("times"), F.sum("runs").alias("runs")).where("times > 1").select("seed", "runs")


def frequent_seeds(seeds: DataFrame) -> np.ndarray:
    """Seeds of more than ``MANY`` runs, in order: at most one for so many runs of the corpus."""
    found = seeds.where(F.col("runs") > MANY).select("seed").toArrow().column("seed")
    return np.sort(found.to_numpy().astype(np.int64).view(np.uint64))


def seed_filter(seeds: DataFrame, most_bits: int = 1 << 30) -> np.ndarray:
    """A bit for each repeated seed at its hash's place, as 64-bit words.

    It has some sixteen bits a seed but never over ``most_bits``, so what is sent to the executors
    is bounded.  A fuller filter lets more strings through to the sort; the result stays the same."""
    bits = min(most_bits, 1 << max(16, int(16 * seeds.count()).bit_length()))
    place = F.col("seed").bitwiseAND(bits - 1)
    words = seeds.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast((seed & {bits - 1}) % 64 as int))")).alias("bits")).toArrow().to_pandas()
    out = np.zeros(bits // 64, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def candidate_stretches(docs: DataFrame, length: int, marks: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """The bytes of all strings whose seed may be repeated, a row for each run that shares one.

    Of runs that are equal in a block, as in copies or in text that repeats itself, one brings
    its bytes.  All of them are known to be repeated: each has a row without bytes, whose
    ``ahead`` is the number of its strings.

    Each string of a ``frequent`` seed has a row of its own with empty bytes.  Its ``seed`` is a
    hash of the whole string and its ``ahead`` a part of the seed; equal strings share both."""
    shared = docs.sparkSession.sparkContext.broadcast((marks, frequent))

    def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, frequent = shared.value
        for block in text_blocks(batches):
            found = find_seeds(block.data, block.starts, length)
            place = found.seed & np.uint64(64 * len(marks) - 1)
            on = marks[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1) > 0
            often = np.isin(found.seed, frequent)
            yield from single_strings(block, Seeds(*[part[often] for part in found]))
            found = Seeds(*[part[on & ~often] for part in found])
            _, heads, which, times = np.unique(run_names(block.data, found, length), return_index=True, return_inverse=True, return_counts=True)
            known = Seeds(*[part[times[which] > 1] for part in found])
            yield rows(block, known.seed, known.first, known.text, known.count, pa.nulls(len(known.seed), pa.binary()))
            sizes = found.count + length - 1
            for part in np.split(heads, np.flatnonzero(np.diff(np.cumsum(sizes[heads]) // (1 << 22))) + 1):
                yield rows(block, found.seed[part], found.first[part], found.text[part], (found.place - found.first)[part],
                           cut_out(block.data, found.first[part], sizes[part]))

    def single_strings(block: Block, found: Seeds) -> Iterator[pa.RecordBatch]:
        run = np.repeat(np.arange(len(found.seed)), found.count)
        first = found.first[run] + np.arange(len(run)) - (np.cumsum(found.count) - found.count)[run]
        names, heads, which, times = np.unique(Rolling(block.data).spans(first, first + length), return_index=True, return_inverse=True, return_counts=True)
        known = np.flatnonzero(times[which] > 1)
        begins = np.flatnonzero((np.diff(first[known], prepend=-2) != 1) | (np.diff(run[known], prepend=-1) != 0))
        at = known[begins]
        yield rows(block, names[which[at]], first[at], found.text[run[at]], np.diff(np.append(begins, len(known))), pa.nulls(len(at), pa.binary()))
        for low in range(0, len(heads), 1 << 16):
            at = heads[low:low + (1 << 16)]
            yield rows(block, names[low:low + len(at)], first[at], found.text[run[at]], found.seed[run[at]] >> np.uint64(33),
                       cut_out(block.data, first[at], np.zeros(len(at), np.int64)))

    def cut_out(data: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(first - offsets[:-1], sizes) + np.arange(offsets[-1])
        return pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])])

    def rows(block: Block, seed: np.ndarray, first: np.ndarray, text: np.ndarray, ahead: np.ndarray, data: pa.Array) -> pa.RecordBatch:
        which = pa.array(text)
        return pa.RecordBatch.from_arrays([
            pa.array(seed.view(np.int64)), block.rows.column("doc_id").take(which), block.rows.column("content").take(which),
            pa.array(first - block.starts[text]), pa.array(ahead.astype(np.int32)), data,
        ], names=[part.split()[0] for part in STRETCHES.split(", ")])

    return docs.select("doc_id", "content", "text").mapInArrow(stretches, STRETCHES)


def repeated_strings(seed: np.ndarray, ahead: np.ndarray, data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Say which strings of ``length`` bytes equal another one of their bucket, for some whole buckets.

    Stretch i is ``data[starts[i]:starts[i + 1]]`` and has its seed ``ahead[i]`` bytes in.
    Returns each string's stretch, its place there, and whether another one equals it."""
    counts = np.diff(starts) - length + 1
    stretch = np.repeat(np.arange(len(seed)), counts)
    place = np.arange(len(stretch)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin, phase = starts[stretch] + place, ahead[stretch] - place
    names = Rolling(data)
    cover = begin + phase % PERIOD
    samples, which = np.unique(cover, return_inverse=True)
    _, ranks = np.unique(names.spans(samples, samples + length - PERIOD), return_inverse=True)
    head, tail = names.spans(begin, begin + PERIOD), names.spans(begin + length - PERIOD, begin + length)
    bucket = mix(seed[stretch] + phase.astype(np.uint64))
    suffix = mix(mix(mix(bucket ^ head) + ranks[which].astype(np.uint64)) ^ tail)
    order = np.argsort(suffix)
    in_order = suffix[order]
    ties = np.zeros(len(order) + 1, bool)
    ties[1:-1] = in_order[1:] == in_order[:-1]
    repeated = np.empty(len(order), bool)
    repeated[order] = ties[1:] | ties[:-1]
    return stretch, place, repeated


def repeated_spans(stretches: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``content`` and ``span`` (start and stop byte in one number) of repeated strings."""
    schema = "doc_id long, content long, span long"

    def spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            known = table.filter(pc.is_null(table["bytes"]))
            start = known["first"].to_numpy()
            yield pa.RecordBatch.from_arrays([
                known["doc_id"].combine_chunks(), known["content"].combine_chunks(),
                pa.array(start * (1 << 32) + start + known["ahead"].to_numpy() - 1 + length)], names=["doc_id", "content", "span"])
            table = table.filter(pc.is_valid(table["bytes"]))
            single = pc.equal(pc.binary_length(table["bytes"]), 0)
            yield equal_names(table.filter(single))
            table = table.filter(pc.invert(single))
            if not len(table):
                continue
            seed = table["seed"].to_numpy().view(np.uint64)
            values = table["bytes"].cast(pa.large_binary()).combine_chunks()
            starts = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
            data = np.frombuffer(values.buffers()[2], np.uint8)[starts[0]:starts[-1]]
            stretch, place, repeated = repeated_strings(seed, table["ahead"].to_numpy(), data, starts - starts[0], length)
            new = np.ones(len(stretch), bool)
            new[1:] = (stretch[1:] != stretch[:-1]) | (repeated[1:] != repeated[:-1])
            heads = np.flatnonzero(new)
            lengths = np.diff(np.append(heads, len(stretch)))[repeated[heads]]
            heads = heads[repeated[heads]]
            start = table["first"].to_numpy()[stretch[heads]] + place[heads]
            rows = pa.array(stretch[heads])
            yield pa.RecordBatch.from_arrays([
                table["doc_id"].combine_chunks().take(rows), table["content"].combine_chunks().take(rows),
                pa.array(start * (1 << 32) + start + lengths - 1 + length)], names=["doc_id", "content", "span"])

    def equal_names(table: pa.Table) -> pa.RecordBatch:
        seed, ahead = table["seed"].to_numpy(), table["ahead"].to_numpy()
        order = np.lexsort((ahead, seed))
        same = (np.diff(seed[order]) == 0) & (np.diff(ahead[order]) == 0)
        rows = order[np.append(same, False)[:len(order)] | np.append(False, same)[:len(order)]]
        start = table["first"].to_numpy()[rows]
        return pa.RecordBatch.from_arrays([
            table["doc_id"].combine_chunks().take(pa.array(rows)), table["content"].combine_chunks().take(pa.array(rows)),
            pa.array(start * (1 << 32) + start + length)], names=["doc_id", "content", "span"])

    bucket = F.when(F.col("bytes").isNotNull(), F.col("seed")).otherwise(F.xxhash64("doc_id", "first"))
    return stretches.repartition(bucket).sortWithinPartitions("seed").mapInArrow(spans, schema)


def whole_buckets(batches: Iterable[pa.RecordBatch], limit: int = 1 << 20) -> Iterator[pa.Table]:
    """Rows in order of ``seed`` as tables of about ``limit`` bytes that split no seed."""
    held, size = [], 0
    for batch in batches:
        low = 0
        while low < len(batch):
            part = batch.slice(low, 1024)
            low += len(part)
            if size > limit:
                seeds = part.column("seed").to_numpy()
                same = int(np.argmax(seeds != last)) if (seeds != last).any() else len(seeds)
                if same < len(seeds):
                    yield pa.Table.from_batches([*held, part.slice(0, same)])
                    held, size, part = [], 0, part.slice(same)
            held.append(part)
            size += part.nbytes
            last = part.column("seed")[-1].as_py()
    if held:
        yield pa.Table.from_batches(held)


def cut_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """``kept`` bytes of a text without ``spans``, with ``n_bytes``, ``n_removed``, ``n_spans``.
    With ``whole_characters`` a character goes if any of its bytes does, so the rest is UTF-8."""

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for data, found in zip(texts, spans, strict=True):
            kept, at, runs = [], 0, 0
            for span in found if found is not None else ():
                start, stop = int(span) >> 32, int(span) & 0xFFFFFFFF
                while whole_characters and data[start] & 0xC0 == 0x80:
                    start -= 1
                while whole_characters and stop < len(data) and data[stop] & 0xC0 == 0x80:
                    stop += 1
                if start > at or not runs:
                    kept.append(data[at:start])
                    runs += 1
                at = max(at, stop)
            kept = b"".join([*kept, data[at:]])
            rows.append((kept, len(data), len(data) - len(kept), runs))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return cut(text, spans)


def remove_repeats(docs: DataFrame, length: int = 200, whole_characters: bool = False) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also starts elsewhere, in
    the same text or another; overlapping copies count.  All is judged on the texts as given.

    Returns ``document`` (the row as a struct) and ``cut``: ``kept`` (UTF-8 bytes; a cut can fall
    within a character unless ``whole_characters`` is set), ``n_bytes``, ``n_removed`` and ``n_spans``, the maximal runs removed.
    Null texts are empty.  Rows repeated in full are copies of each other and lose their text,
    if it is long enough."""
    rows = docs.select(
        F.struct("*").alias("document"), F.coalesce("doc_id", F.lit(-1 << 63)).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("content"))
    seeds = saved(repeated_seeds(rows, length))
    stretches = candidate_stretches(rows, length, seed_filter(seeds), frequent_seeds(seeds))
    spans = repeated_spans(stretches, length)
    spans = spans.groupBy("doc_id", "content").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    joined = rows.drop("text").join(spans, ["doc_id", "content"], "left")
    text = F.coalesce(F.col("document.text"), F.lit("")).cast("binary")
    return joined.select("document", cut_spans(text, F.col("spans"), whole_characters).alias("cut"))
