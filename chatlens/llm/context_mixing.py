"""Score texts with a bitwise context-mixing model learnt from the corpus."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import saved
from chatlens.llm.rolling import LOWER, SPACE, Block, Rolling, text_blocks, words

SLOT_BITS = (14, 17, 18)
"""Predictors see the last two bytes, the last four, or the present word so far in lower case;
each context is hashed to one of so many slots."""
DECISIONS = 48
"""The most frequent decisions, which every slot learns apart; others are learnt without context."""
LEVELS = 4
STOP = 255
"""Closes every text; no UTF-8 text holds this byte."""
END_TOKEN = 1
CACHE_BITS = 20
COUNTED = "kind int, key long, count long"
SMALL, LARGE = 1 << 18, 1 << 22
"""Bytes of text for which wide arrays are held at once, and of the texts that are mixed side by side."""
STEP = 4
"""Bytes of a text after which its weights change."""
RATE = 0.006
ONE, BOUND, TURN = np.float32(1), np.float32(15), np.float32(0.2)
"""One, the largest log-odds of a mix, and the largest change of a weight."""
TUNING = 16
"""One in so many training texts is kept from the first counts, to learn the first weights on."""

#: Weights of each predictor for a word so far that is new, rare, common or very common, where
#: training texts don't tell.
START = ((0.45, 0.45, 0.3, 0.1), (0.7, 0.7, 0.6, 0.6), (0.0, 0.35, 0.45, 0.4))


class Code(NamedTuple):
    """A prefix code: byte b is decided at ``nodes`` [at[b], at[b] + length[b]) as ``signs`` say."""

    at: np.ndarray
    length: np.ndarray
    nodes: np.ndarray
    signs: np.ndarray


def prefix_code(counts: np.ndarray) -> Code:
    """Few binary decisions for frequent bytes, by Huffman's method.  Decisions are numbered
    from the most frequent one."""
    heap = [(int(n) + 1, b, [b]) for b, n in enumerate(counts)]
    paths: list[list[tuple[int, int]]] = [[] for _ in heap]
    heapq.heapify(heap)
    for node in range(len(heap) - 1):
        (n, _, left), (m, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        for members, sign in ((left, -1), (right, 1)):
            for b in members:
                paths[b].append((254 - node, sign))
        heapq.heappush(heap, (n + m, 256 + node, left + right))
    length = np.array([len(path) for path in paths])
    flat = [step for path in paths for step in reversed(path)]
    return Code(np.cumsum(length) - length, length, np.array([n for n, _ in flat]), np.array([s for _, s in flat], np.float32))


def plain(block: Block) -> Block:
    """The tokens of each text, A-Z in lower case, with one space between two."""
    data = LOWER[block.data]
    keep = ~SPACE[data]
    begins = np.flatnonzero(keep[1:] & ~keep[:-1]) + 1
    first = np.searchsorted(begins, block.starts)
    inner = np.ones(len(begins), bool)
    solid = np.concatenate([[0], np.cumsum(keep)])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inner[:first[0]] = False
    starts = block.starts[text]
    inner[first[0]:first[-1]] = solid[begins[first[0]:first[-1]]] > solid[starts]
    keep[begins[inner] - 1] = True
    data[SPACE[data]] = 0x20
    return Block(block.rows, data[keep], np.concatenate([[0], np.cumsum(keep)])[block.starts])


def contexts(block: Block) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Every byte and stop of a block, the number of its text, and its slot for each predictor."""
    sizes = np.diff(block.starts) + 1
    stops = np.cumsum(sizes) - 1
    data = np.full(int(stops[-1]) + 1, STOP, np.uint8)
    inside = np.ones(len(data), bool)
    inside[stops] = False
    data[inside] = block.data
    last = np.zeros(len(data), np.uint32)
    for back in range(1, 5):
        last[back:] |= data[:-back].astype(np.uint32) << np.uint32(32 - 8 * back)
    begins = stops - sizes + 1
    for place in range(4):  # a text sees nothing of the one before it in the block
        at = begins[sizes > place] + place
        last[at] &= np.uint32(0xFFFFFFFF << (32 - 8 * place) & 0xFFFFFFFF)
    word = np.zeros(len(data), np.int64)
    breaks = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == STOP)) + 1
    word[breaks] = breaks
    np.maximum.accumulate(word, out=word)
    so_far = Rolling(data).spans(word, np.arange(len(data)))
    spread = np.uint32(0x9E3779B1)
    slots = [((last >> np.uint32(16)) * spread) >> np.uint32(32 - SLOT_BITS[0]), (last * spread) >> np.uint32(32 - SLOT_BITS[1]),
             so_far >> np.uint64(64 - SLOT_BITS[2])]
    return data, np.repeat(np.arange(len(sizes)), sizes), [slot.astype(np.int64) for slot in slots]


def corpus_counts(docs: DataFrame) -> DataFrame:
    """``kind``, ``key``, ``count`` over all texts: kind -1 counts tokens, kind k the bytes that
    follow each slot of the k-th predictor."""
    return token_counts(docs).union(slot_counts(docs))


def token_counts(docs: DataFrame) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for number, block in enumerate(text_blocks(batches), 1):
            tokens = np.append(words(block).hashes, np.full(len(block.rows), END_TOKEN, np.uint64))
            held.append(_runs(np.sort(tokens.view(np.int64))))
            if number % 16 == 0:
                yield _counted(-1, *_merged(held))
        if held:
            yield _counted(-1, *_merged(held))

    return docs.select("text").mapInArrow(count, COUNTED).groupBy("kind", "key").agg(F.sum("count").alias("count"))


def slot_counts(docs: DataFrame) -> DataFrame:
    """Bytes after each slot.  Tasks send their counts as one row for every 256 slots, not one for every
    slot and byte, and these rows are added up one span of slots after the other."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list] = [[] for _ in SLOT_BITS]
        for number, block in enumerate(text_blocks(batches), 1):
            symbols, _, slots = contexts(plain(block))
            for runs, slot in zip(held, slots, strict=True):
                runs.append(_runs(np.sort((slot << 8 | symbols).astype(np.int32))))
            if number % 16 == 0:
                yield from (_by_span(kind, *_merged(runs)) for kind, runs in enumerate(held))
        yield from (_by_span(kind, *_merged(runs)) for kind, runs in enumerate(held) if runs)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sums = None, np.zeros(1 << 16, np.int64)
        for batch in batches:
            for kind, span, keys, counts in zip(
                    batch["kind"].to_pylist(), batch["span"].to_pylist(), batch["keys"], batch["counts"], strict=True):
                if now != (kind, span):
                    if now:
                        yield _span_sums(*now, sums)
                    now = kind, span
                    sums[:] = 0
                sums[np.frombuffer(keys.as_buffer(), np.uint16)] += np.frombuffer(counts.as_buffer(), np.uint32)
        if now:
            yield _span_sums(*now, sums)

    sent = docs.select("text").mapInArrow(count, "kind int, span int, keys binary, counts binary")
    return sent.repartition("kind", "span").sortWithinPartitions("kind", "span").mapInArrow(add, COUNTED)


def _runs(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array and the sum of their counts."""
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[heads], np.diff(np.append(heads, len(keys))) if counts is None else np.add.reduceat(counts, heads)


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(part) for part in zip(*held, strict=True))
    held.clear()
    order = np.argsort(keys, kind="stable")
    return _runs(keys[order], counts[order])


def _counted(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.astype(np.int64)), pa.array(counts)], names=["kind", "key", "count"])


def _by_span(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted keys and their counts as one row for each 2^16 possible keys."""
    spans, sizes = _runs(keys >> 16)
    ends = np.append(0, np.cumsum(sizes))
    packed = [pa.Array.from_buffers(pa.binary(), len(spans), [None, pa.py_buffer((ends * part.itemsize).astype(np.int32)), pa.py_buffer(part)])
              for part in (keys.astype(np.uint16), counts.astype(np.uint32))]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(spans), kind, np.int32)), pa.array(spans.astype(np.int32)), *packed], names=["kind", "span", "keys", "counts"])


def _span_sums(kind: int, span: int, sums: np.ndarray) -> pa.RecordBatch:
    keys = np.flatnonzero(sums)
    return _counted(kind, keys + (span << 16), sums[keys])


class Model(NamedTuple):
    """Log-odds of each decision in each slot, how well known a word is, frequent tokens, and the
    weights of each predictor and level that a text starts with."""

    code: Code
    odds: list[np.ndarray]
    levels: np.ndarray
    tokens: np.ndarray
    token_logs: np.ndarray
    weights: np.ndarray = np.array(START, np.float32)


def log_odds(keys: np.ndarray, counts: np.ndarray, slots: int, code: Code, step: int = 1 << 13) -> np.ndarray:
    """From how often bytes follow slots: each slot's decisions, then all without context.
    Counts are added up for ``step`` slots at a time, to keep the driver's memory small."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    out, free = np.empty(slots * DECISIONS + 256, np.float16), np.full((2, 256), 0.4)
    for first in range(0, slots, step):
        low, high = np.searchsorted(keys, [first << 8, (first + step) << 8])
        slot, symbol, n = (keys[low:high] >> 8) - first, keys[low:high] & 255, counts[low:high]
        sums = np.full((2, step * DECISIONS), 0.4, np.float32)
        for depth in range(code.length.max()):
            on = np.flatnonzero(code.length[symbol] > depth)
            at = code.at[symbol[on]] + depth
            node, right = code.nodes[at], (code.signs[at] > 0).astype(np.int64)
            np.add.at(free, (right, node), n[on])
            near = node < DECISIONS
            np.add.at(sums, (right[near], slot[on][near] * DECISIONS + node[near]), n[on][near])
        out[first * DECISIONS:(first + step) * DECISIONS] = np.log(sums[1] / sums[0])
    out[-256:] = np.log(free[1] / free[0])
    return out


def fit(counts: DataFrame) -> Model:
    """Collect the model: tables of a fixed size, whatever the corpus, and of the tokens that
    share a place in the cache the most frequent one."""
    code, odds = None, []
    for kind, bits in enumerate(SLOT_BITS):
        rows = counts.where(F.col("kind") == kind).select(F.col("key").cast("int"), F.col("count").cast("float")).toArrow().to_pandas()
        keys, times = rows["key"].to_numpy(np.int32), rows["count"].to_numpy(np.float32)
        code = code or prefix_code(np.bincount(keys & 255, times, 256))
        odds.append(log_odds(keys, times, 1 << bits, code))
    known = np.bincount(keys >> 8, times, 1 << SLOT_BITS[-1])
    levels = np.digitize(known, [1, 30, 1000]).astype(np.int32)
    del rows, keys, times
    place = F.col("key").bitwiseAND((1 << CACHE_BITS) - 1)
    best = counts.where("kind = -1").groupBy(place.alias("place")).agg(F.max(F.struct("count", "key")).alias("top"))
    best = best.select("place", "top.key", "top.count").toArrow().to_pandas()
    tokens, logs = np.zeros(1 << CACHE_BITS, np.int64), np.zeros(1 << CACHE_BITS)
    tokens[best["place"]], logs[best["place"]] = best["key"], np.log10(best["count"] + 1)
    return Model(code, odds, levels, tokens.view(np.uint64), logs)


def outcomes(symbols: np.ndarray, slots: list[np.ndarray], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """For each predictor, the log-odds of what was decided for some bytes; and the decisions per byte."""
    code, lengths = model.code, model.code.length[symbols]
    path = np.repeat(code.at[symbols] - np.cumsum(lengths) + lengths, lengths)
    path += np.arange(len(path))
    node, sign = code.nodes[path], code.signs[path]
    free, odds = np.flatnonzero(node >= DECISIONS), np.empty((len(slots), len(path)), np.float32)
    for x, table, slot in zip(odds, model.odds, slots, strict=True):
        at = np.repeat(slot.astype(np.int64) * DECISIONS, lengths)
        at[free] = len(table) - 256
        at += node
        np.multiply(table[at], sign, out=x)
    return odds, lengths


class Texts(NamedTuple):
    """The bytes and stops of whole texts, one text after the other, and their slots for each predictor."""

    symbols: np.ndarray
    slots: list[np.ndarray]
    levels: np.ndarray
    sizes: np.ndarray


def with_contexts(block: Block, model: Model) -> Texts:
    """The texts of a large block, prepared in small ones: what is kept is compact, the way to it is not."""
    count = len(block.data) + len(block.rows)
    symbols, levels = np.empty(count, np.uint8), np.empty(count, np.int8)
    slots, sizes, end = [np.empty(count, np.uint16 if bits <= 16 else np.uint32) for bits in SLOT_BITS], [], 0
    for part in text_blocks([block.rows], limit=SMALL):
        data, text, found = contexts(plain(part))
        here, end = slice(end, end + len(data)), end + len(data)
        symbols[here], levels[here] = data, model.levels[found[-1]]
        for held, slot in zip(slots, found, strict=True):
            held[here] = slot
        sizes.append(np.bincount(text))
    return Texts(symbols[:end], [held[:end] for held in slots], levels[:end], np.concatenate(sizes))


class Decisions(NamedTuple):
    """Decisions in the order in which they are mixed: by stretch of ``STEP`` bytes, then by text and
    level.  Those of one stretch, text and level are a run and share weights."""

    odds: np.ndarray
    """For each predictor, the log-odds of what was decided."""
    begins: np.ndarray
    groups: np.ndarray
    """Of each run, ``LEVELS`` times its text plus its level."""
    steps: np.ndarray
    """The first run of each stretch, and the number of runs."""


def decisions(texts: Texts, model: Model) -> Iterator[Decisions]:
    """All decisions of some texts, a few stretches of every text at a time."""
    order = np.argsort(-texts.sizes, kind="stable")
    sizes, starts = texts.sizes[order], (np.cumsum(texts.sizes) - texts.sizes)[order]
    done, inside = 0, np.arange(STEP, dtype=np.int8)
    while count := int(np.searchsorted(-sizes, -done)):  # the texts that go on
        ends = np.arange(done, done + max(1, SMALL // (count * STEP)) * STEP, STEP)[:, None]
        left = (sizes[:count] - ends).ravel()
        first = (starts[:count] + ends).ravel()
        near = np.minimum(first[:, None] + inside, len(texts.levels) - 1)
        ranks = np.where(left[:, None] > inside, texts.levels[near] * STEP + inside, LEVELS * STEP)
        ranks.sort(axis=1)  # by level within a stretch of a text; what lies behind its end comes last
        ranks = ranks.ravel()
        place = np.flatnonzero(ranks < LEVELS * STEP)
        cell, (level, byte) = place // STEP, np.divmod(ranks[place], STEP)
        at, runs = first[cell] + byte, cell * LEVELS + level
        odds, lengths = outcomes(texts.symbols[at], [slot[at] for slot in texts.slots], model)
        heads = np.flatnonzero(np.diff(runs, prepend=-1))
        step, group = np.divmod(runs[heads], count * LEVELS)
        begins = np.append((np.cumsum(lengths) - lengths)[heads], odds.shape[1])
        groups = order[group // LEVELS] * LEVELS + group % LEVELS
        yield Decisions(odds, begins, groups, np.append(np.flatnonzero(np.diff(step, prepend=-1)), len(heads)))
        done += len(ends) * STEP


def text_scores(block: Block, model: Model) -> np.ndarray:
    """The log10 probability of each whole text of a block, that is of its tokens and its end.

    Each byte is a few binary decisions.  For each, the predictors' log-odds are added up under
    weights that the text has for the present level of knowledge.  After every few bytes the
    weights follow the slope of their coding cost, in all texts of the block at once, so they are
    refined as the text goes on, and only by what came before."""
    count = len(block.starts) - 1
    weights, total = np.tile(model.weights, count), np.zeros(count)
    for odds, begins, groups, steps in decisions(with_contexts(block, model), model):
        own = np.repeat(groups, np.diff(begins))
        mixed = np.empty(len(own), np.float32)
        edges, cuts = begins[steps].tolist(), steps.tolist()
        for low, high, first, last in zip(edges, edges[1:], cuts, cuts[1:], strict=False):
            x, now = odds[:, low:high], mixed[low:high]
            parts = weights.take(own[low:high], 1)
            parts *= x
            np.add.reduce(parts, 0, out=now)
            np.maximum(now, -BOUND, out=now)
            np.minimum(now, BOUND, out=now)
            against = np.exp(now)
            against += ONE
            np.divide(x, against, out=parts)
            change = np.add.reduceat(parts, begins[first:last] - low, 1)
            change *= RATE
            np.maximum(change, -TURN, out=change)
            np.minimum(change, TURN, out=change)
            change += weights.take(groups[first:last], 1)
            weights[:, groups[first:last]] = change
        costs = np.log1p(np.exp(-mixed))
        total += np.bincount(groups // LEVELS, np.add.reduceat(costs, begins[:-1]), count)
    return -total / np.log(10)


def first_weights(docs: DataFrame, model: Model) -> np.ndarray:
    """The weights under which the texts of ``docs``, which ``model`` has not seen, cost least.

    Each block finds its own by Newton's method; they are averaged by how sure each block is."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=SMALL):
            symbols, _, slots = contexts(plain(block))
            odds, lengths = outcomes(symbols, slots, shared.value)
            level = np.repeat(shared.value.levels[slots[-1]], lengths)
            for number in range(LEVELS):
                x, weights = odds[:, level == number].astype(float), np.array(START)[:, number]
                for _ in range(6):
                    miss = 1 / (1 + np.exp(np.clip(weights @ x, -15, 15)))
                    bend = (x * (miss * (1 - miss))) @ x.T
                    weights = weights + np.clip(np.linalg.solve(bend + np.eye(len(x)), x @ miss - weights + np.array(START)[:, number]), -0.5, 0.5)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([[*bend.ravel(), *(bend @ weights)]])], names=["level", "sums"])

    size = len(SLOT_BITS)
    found = docs.select("text").mapInArrow(learn, "level long, sums array<double>").groupBy("level").agg(
        F.array(*[F.sum(F.col("sums")[i]) for i in range(size * size + size)]).alias("sums"))
    out = np.array(START, np.float32)
    for row in found.collect():
        bend, pull = np.split(np.array(row.sums), [size * size])
        out[:, row.level] = np.linalg.solve(bend.reshape(size, size) + np.eye(size), pull + out[:, row.level])
    return out


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score``, ``n_tokens``, and of the tokens in the cache how many and the sum of
    log10(count + 1); ``rare`` holds the other tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for large in text_blocks(batches, limit=LARGE, most=10_000):
            scores, done = text_scores(large, model), 0
            for block in text_blocks([large.rows], limit=SMALL):
                found = words(block)
                place = (found.hashes & np.uint64((1 << CACHE_BITS) - 1)).astype(np.int64)
                hit = model.tokens[place] == found.hashes
                count = len(block.rows)
                rare = np.bincount(found.texts[~hit], minlength=count)
                offsets = np.concatenate([[0], np.cumsum(rare)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    block.rows.column("doc_id"), pa.array(scores[done:done + count]), pa.array(found.counts + 1),
                    pa.array(np.bincount(found.texts[hit], minlength=count)),
                    pa.array(np.bincount(found.texts[hit], model.token_logs[place[hit]], count).astype(float)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.hashes[~hit].view(np.int64))),
                ], names=["doc_id", "score", "n_tokens", "known", "logs", "rare"])
                done += count

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, score double, n_tokens long, known long, logs double, rare array<long>")


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` by what ``training`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those that occur in
    training), ``train_tokens``, ``base_score`` (log10 probability of the tokens by their add-one
    frequency) and ``score`` (that of the text's bytes by context mixing).  Null texts are empty and score their end alone.  Repeated rows are
    scored each.  Without training rows all predictors are undecided."""
    tuning = F.pmod(F.xxhash64("doc_id", "text"), F.lit(TUNING)) == 0
    seen = saved(corpus_counts(training.where(~tuning)))
    weights = first_weights(training.where(tuning), fit(seen))
    counts = seen.union(corpus_counts(training.where(tuning))).groupBy("kind", "key").agg(F.sum("count").alias("count"))
    counts = saved(counts)
    tokens = counts.where("kind = -1").select(F.col("key").alias("token"), "count")
    total = tokens.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v"),
                       F.coalesce(F.max(F.when(F.col("token") == END_TOKEN, F.col("count"))), F.lit(0)).alias("ends")).first()
    scored = saved(score_texts(docs, fit(counts)._replace(weights=weights))).withColumn("row", F.monotonically_increasing_id())
    rare = scored.select("row", F.explode("rare").alias("token")).join(tokens, "token")
    rare = rare.groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs"))
    scored = scored.join(rare, "row", "left").fillna(0, ["more_known", "more_logs"])
    logs = F.col("logs") + F.col("more_logs") + float(np.log10(total.ends + 1))
    return scored.select(
        "doc_id", "n_tokens", (F.col("known") + F.col("more_known") + int(total.ends > 0)).alias("n_known"),
        F.lit(total.n).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total.n + total.v + 1))).alias("base_score"), "score")
