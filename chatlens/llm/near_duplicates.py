"""Near-duplicate documents by ProbMinHash sketches, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.repeated_passages import whole_buckets
from chatlens.llm.rolling import Block, mix, text_blocks, words
from chatlens.session import stored

SHINGLE = 5
BANDS, ROWS = 40, 6
"""Texts of similarity 0.8 share one of 40 bands of 6 registers with probability 0.999995."""
PARITIES, TABLES = 2048, 2
"""Each distinct shingle of a text flips one of 2,048 bits in either of two tables."""
BLOCK, LARGEST = 2048, 3
"""Members of a bucket that are compared at once, and a member's buckets that are searched first."""


SEARCHES = 2
"""Searches for likely partners before all that is left apart is compared."""


def weighted_shingles(block: Block, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: its number, the shingle's hash and how often it occurs.

    A text of fewer than ``size`` words has one shingle of all its words."""
    found = words(block)
    before = np.cumsum(found.counts) - found.counts
    hashes = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    place = np.arange(len(found.texts)) - before[found.texts]
    left = found.counts[found.texts] - place
    heads = np.flatnonzero((left >= size) | (place == 0))
    shingles = np.zeros(len(heads), np.uint64)
    for k in range(size):
        inside = left[heads] > k
        shingles = mix(shingles * np.uint64(3) + np.where(inside, hashes[heads + k], np.uint64(1)))
    texts = found.texts[heads]
    order = np.lexsort((shingles, texts))
    texts, shingles = texts[order], shingles[order]
    new = np.ones(len(texts), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (shingles[1:] != shingles[:-1])
    firsts = np.flatnonzero(new)
    return texts[firsts], shingles[firsts], np.diff(np.append(firsts, len(texts)))


def prob_min_hash(texts: np.ndarray, shingles: np.ndarray, weights: np.ndarray, count: int,
                  registers: int = BANDS * ROWS) -> np.ndarray:
    """A sketch of ``registers`` shingles for each of ``count`` texts.

    Every shingle arrives again and again as a Poisson process whose rate is its weight; each
    arrival is thrown at one register, which keeps the shingle that came first.  Two texts agree
    in a register with the probability Jaccard similarity of their weights.  A shingle stops as
    soon as its next arrival is later than all its text's registers are taken."""
    times = np.full(count * registers, np.inf)
    sketch = np.zeros(count * registers, np.uint64)
    arrival, weights, done = np.zeros(len(texts)), weights.astype(float), 0
    while len(texts):  # texts without shingles keep empty registers
        ahead = min(64, 1 + (1 << 14) // len(texts)) if done else 1
        turns = np.arange(done + 1, done + ahead + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        state = mix(shingles[:, None] + turns)
        waits = -np.log(((state >> np.uint64(32)).astype(float) + 0.5) / 2**32) / weights[:, None]
        waits[:, 0] += arrival
        arrivals = np.cumsum(waits, axis=1)
        slot = texts[:, None] * registers + ((state & np.uint64(0xFFFFFFFF)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(times, slot.ravel(), arrivals.ravel())
        won = times[slot] == arrivals
        sketch[slot[won]] = shingles[np.nonzero(won)[0]]
        latest = times.reshape(count, registers).max(axis=1)
        arrival, done = arrivals[:, -1], done + ahead
        on = arrival < latest[texts]
        texts, shingles, weights, arrival = texts[on], shingles[on], weights[on], arrival[on]
    return sketch.reshape(count, registers)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``content`` (a hash of the words in order) and ``bands`` of every document that has words."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = words(block)
            present = np.flatnonzero(found.counts)
            if not len(present):
                continue
            texts, shingles, weights = weighted_shingles(block)
            registers = prob_min_hash(np.searchsorted(present, texts), shingles, weights, len(present))
            bands = np.zeros((len(present), BANDS), np.uint64)
            for row in range(ROWS):
                bands = mix(bands + registers[:, row::ROWS])
            order = np.arange(len(found.texts), dtype=np.uint64)
            first = np.cumsum(found.counts) - found.counts
            order -= first[found.texts].astype(np.uint64)
            content = np.add.reduceat(mix(found.hashes + mix(order)), first[present])
            yield pa.RecordBatch.from_arrays([
                block.rows.column("doc_id").take(pa.array(present)), pa.array(content.view(np.int64)),
                _lists(bands.view(np.int64)),
            ], names=["doc_id", "content", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, content long, bands array<long>")


def parities(docs: DataFrame) -> DataFrame:
    """``node``, ``size`` (its shingles, repeats counted), ``repeats`` (how many those are) and ``signs``: bits that say whether an
    odd number of the distinct shingles falls on each.  A shingle that only one of two texts has
    changes one bit, so texts differ in at least as many shingles as bits."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts, shingles, weights = weighted_shingles(block)
            count = len(block.rows)
            odd = []
            for table in range(TABLES):
                place = texts * PARITIES + (mix(shingles + np.uint64(table)) % np.uint64(PARITIES)).astype(np.int64)
                odd.append((np.bincount(place, minlength=count * PARITIES) & 1).astype(np.uint8).reshape(count, PARITIES))
            yield pa.RecordBatch.from_arrays([
                block.rows.column("doc_id"), pa.array(np.bincount(texts, weights, count).astype(np.int64)),
                pa.array(np.bincount(texts, weights - 1, count).astype(np.int64)),
                pa.array([row.tobytes() for row in np.packbits(np.concatenate(odd, axis=1), axis=1)], pa.binary())],
                names=["node", "size", "repeats", "signs"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "node long, size long, repeats long, signs binary")


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def similarities(pairs: DataFrame) -> DataFrame:
    """``one``, ``other`` and the exact probability Jaccard ``similarity`` of their shingles,
    for pairs that bring ``text_one`` and ``text_other``."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sides = []
                for column in ("text_one", "text_other"):
                    parts = [(b, *weighted_shingles(b)) for b in text_blocks([part], column)]
                    shift = np.cumsum([0, *(len(b.rows) for b, *_ in parts)])
                    sides.append([np.concatenate(x) for x in zip(*((t + at, s, w) for (_, t, s, w), at in zip(parts, shift, strict=False)), strict=True)])
                values = [probability_jaccard(*_both(sides, i)) for i in range(len(part))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("one"), part.column("other"), pa.array(values, pa.float64())], names=["one", "other", "similarity"])

    return pairs.select("one", "other", "text_one", "text_other").mapInArrow(compare, "one long, other long, similarity double")


def _both(sides: list, i: int) -> Iterator[np.ndarray]:
    for texts, shingles, weights in sides:
        low, high = np.searchsorted(texts, [i, i + 1])
        yield shingles[low:high]
        yield weights[low:high].astype(float)


def probability_jaccard(one: np.ndarray, a: np.ndarray, other: np.ndarray, b: np.ndarray) -> float:
    """The sum over shared items of 1 / sum(max(a_i / a, b_i / b)): the chance that both texts'
    first arrival is the same item."""
    shared, i, j = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    if not len(shared):
        return 0.0
    x, y = a[i], b[j]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    # max(x_k / x_i, y_k / y_i) is x_k / x_i where x_k / y_k is the larger ratio
    high = np.append(np.cumsum(x[::-1])[::-1], 0.0)[1:] + a.sum() - x.sum()
    low = np.cumsum(y) + b.sum() - y.sum()
    return float(np.sum(1 / (high / x + low / y)))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``cluster``, the least node it is connected to, for links (``one``, ``other``).

    Each node takes the least label among itself and its neighbours, then that label's label,
    until nothing changes; paths halve, so that this takes few rounds."""
    edges = stored(links.select("one", "other").union(links.select("other", "one")).distinct())
    labels = stored(edges.groupBy(F.col("one").alias("node")).agg(F.least("node", F.min("other")).alias("cluster")))
    while True:
        near = edges.join(labels.withColumnRenamed("node", "other"), "other").groupBy(F.col("one").alias("node")).agg(F.min("cluster").alias("near"))
        jump = labels.select(F.col("node").alias("cluster"), F.col("cluster").alias("next"))
        new = labels.join(near, "node").join(jump, "cluster").select(
            "node", F.least("near", "next").alias("cluster"), (F.least("near", "next") < F.col("cluster")).alias("moved"))
        new = stored(new)
        moved = new.where("moved").limit(1).count()
        labels = new.select("node", "cluster")
        if not moved:
            return labels


def joined_clusters(clusters: DataFrame, links: DataFrame) -> DataFrame:
    """``clusters`` (``node``, ``cluster``) after further ``links``; a node they don't hold stood alone.

    Only the clusters that links touch are walked through again, not their members."""
    ends = links.join(clusters.toDF("one", "a"), "one", "left").join(clusters.toDF("other", "b"), "other", "left")
    merged = components(ends.select(F.coalesce("a", "one").alias("one"), F.coalesce("b", "other").alias("other")))
    held = clusters.join(merged.toDF("cluster", "least"), "cluster", "left").select("node", F.coalesce("least", "cluster").alias("cluster"))
    return stored(held.unionByName(merged.join(clusters, "node", "left_anti")))


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``cluster`` (its least ``doc_id``) for every document.

    Documents are linked if the probability Jaccard similarity of their five-word shingles,
    weighted by count, is at least ``threshold``; a cluster is what links connect.  ASCII case and
    white space do not matter.  Equal word sequences form one class, and one document stands for
    it.  Candidates share a band.  In each band's bucket all are first compared with one centre.
    Members of buckets that still hold several clusters are then compared with the likeliest one of
    another cluster, in a block of each of their largest buckets.  At last all members of all buckets are
    searched for partners in other clusters that they can be linked to at all.  So members of a large group of copies cost a few exact comparisons each,
    and no link between clusters is passed over.

    Documents without words, null ones too, stand alone.  Repeated ``doc_id`` rows count once."""
    every = stored(sketches(docs))
    classes = every.groupBy("content").agg(F.min("doc_id").alias("node"))
    heads = every.join(classes, (every.content == classes.content) & (every.doc_id == classes.node), "left_semi").dropDuplicates(["doc_id"])
    banded = heads.select(F.col("doc_id").alias("node"), F.posexplode("bands").alias("band", "key"))
    centres = banded.groupBy("band", "key").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    mates = stored(banded.join(centres, ["band", "key"]))
    wanted = mates.select(F.col("node").alias("doc_id")).distinct()
    texts = stored(docs.select("doc_id", "text").join(wanted, "doc_id").dropDuplicates(["doc_id"]))
    pairs = stored(mates.where("node > centre").select(F.col("centre").alias("one"), F.col("node").alias("other")).distinct())
    clusters, signs = components(stored(_verified(pairs, texts, threshold))), None
    for search in range(SEARCHES + 1):
        mates = _still_apart(mates, clusters)
        if signs is None:
            signs = stored(parities(texts.join(mates.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")))
        found = _likeliest(mates, signs, threshold, search) if search < SEARCHES else _everywhere(mates, signs, threshold)
        found = stored(found.distinct().join(pairs, ["one", "other"], "left_anti"))
        new = stored(_verified(found, texts, threshold))
        pairs = pairs.unionByName(found)
        if not new.isEmpty():
            clusters = joined_clusters(clusters, new)

    members = every.select("doc_id", "content").distinct().join(classes, "content")
    members = members.join(clusters, "node", "left").select("doc_id", F.coalesce("cluster", "node").alias("cluster"))
    alone = docs.select("doc_id").distinct().join(members, "doc_id", "left")
    return alone.select("doc_id", F.coalesce("cluster", "doc_id").alias("cluster"))


def _still_apart(mates: DataFrame, clusters: DataFrame) -> DataFrame:
    """Members of those buckets that hold more than one cluster, each with its ``cluster`` and the
    bucket's number of ``members``.  Of buckets with the same members one is enough."""
    mates = mates.select("band", "key", "node").join(clusters, "node", "left").withColumn("cluster", F.coalesce("cluster", "node"))
    mixed = mates.groupBy("band", "key").agg(
        F.min("cluster").alias("a"), F.max("cluster").alias("b"), F.count("*").alias("members"),
        F.bit_xor(F.xxhash64("node")).alias("same"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("too")).where("a < b")
    mixed = mixed.groupBy("members", "same", "too").agg(F.min(F.struct("band", "key")).alias("bucket"))
    return stored(mates.join(mixed.select("bucket.*", "members"), ["band", "key"]))


def _block(salt: int) -> Column:
    """One of the blocks into which a bucket of more than ``BLOCK`` members is dealt."""
    return F.pmod(F.xxhash64("node", F.lit(salt)), F.ceil(F.col("members") / BLOCK)).cast("int")


def _likeliest(mates: DataFrame, signs: DataFrame, threshold: float, search: int) -> DataFrame:
    """Each member with its likeliest partner of another cluster, in one block of each of its largest
    buckets; every search deals the blocks anew."""
    largest = Window.partitionBy("node").orderBy(F.desc("members"), "band")
    rows = mates.withColumn("place", F.row_number().over(largest)).where(F.col("place") <= LARGEST)
    rows = rows.select("node", "cluster", F.lit(0).alias("block"), F.xxhash64("band", "key", _block(search)).alias("seed"))
    return _compared(rows.join(signs.withColumn("signs", F.substring("signs", 1, PARITIES // 8)), "node"), threshold, False)


def _everywhere(mates: DataFrame, signs: DataFrame, threshold: float) -> DataFrame:
    """All pairs of members of different clusters that can be linked, each once; every two blocks of
    a bucket meet in one place."""
    mates = mates.withColumn("bucket", F.xxhash64("band", "key"))
    signs = signs.join(mates.groupBy("node").agg(F.collect_set("bucket").alias("buckets")), "node")
    rows = mates.withColumn("block", _block(0)).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.ceil(F.col("members") / BLOCK).cast("int") - 1)))
    seed = F.xxhash64("bucket", F.least("block", "with"), F.greatest("block", "with"))
    return _compared(rows.select("node", "cluster", "block", "bucket", seed.alias("seed")).join(signs, "node"), threshold, True)


def _met_before(bucket: int, buckets: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether rows ``one`` and ``other`` also share a bucket of a lower number than ``bucket``."""
    lower = {i: set(buckets[i][buckets[i] < bucket].tolist()) for i in np.unique(np.concatenate([one, other])).tolist()}
    return np.array([not lower[i].isdisjoint(lower[j]) for i, j in zip(one.tolist(), other.tolist(), strict=True)], bool)


def _compared(rows: DataFrame, threshold: float, final: bool) -> DataFrame:
    """Pairs of rows with one ``seed`` that lie in different clusters and may be linked: all of them
    in the ``final`` pass, before it the likeliest one of each row."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            seeds, node, cluster, block = (table[c].to_numpy() for c in ("seed", "node", "cluster", "block"))
            sizes = np.stack([table["size"].to_numpy(), table["repeats"].to_numpy()])
            bits = np.frombuffer(b"".join(table["signs"].to_pylist()), np.uint64).reshape(len(table), -1)
            edges = [0, *(np.flatnonzero(np.diff(seeds)) + 1), len(seeds)]
            if final:
                bucket, lists = table["bucket"].to_numpy(), table["buckets"].combine_chunks()
                buckets = np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1])
            pairs = [np.empty((0, 2), np.int64)]
            for low, high in zip(edges, edges[1:], strict=False):
                own = np.arange(low, high)
                split = block[low] != block[low:high]
                ones, others = (own[~split], own[split]) if split.any() else (own, own)
                for at in range(0, len(ones), 64):
                    one = ones[at:at + 64]
                    near = likely_links(bits[one], bits[others], sizes[:, one], sizes[:, others], threshold, final)
                    near[cluster[one][:, None] == cluster[others]] = np.inf
                    if final:
                        i, j = np.nonzero(near < np.inf)
                        new = ~_met_before(bucket[low], buckets, one[i], others[j])
                        i, j = i[new], j[new]
                    else:
                        i, j = np.arange(len(one)), near.argmin(axis=1)
                        i, j = i[near[i, j] < np.inf], j[near[i, j] < np.inf]
                    pairs.append(np.stack([node[one[i]], node[others[j]]], axis=1))
            found = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["one", "other"])

    return rows.repartition("seed").sortWithinPartitions("seed").mapInArrow(compare, "one long, other long")


def likely_links(one: np.ndarray, other: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray, threshold: float,
                 final: bool) -> np.ndarray:
    """How far apart texts are by their parities, infinite for those that can't be linked.

    Without repeated shingles, two texts at the threshold differ in (1 - threshold) / (1 + threshold) of
    all their shingles.  With repeats, let a and b be the shares of either text's shingles that the other
    lacks.  Their similarity is at most the mean of (1 - a) / (1 + a) and (1 - b) / (1 + b), so linked
    texts differ in no more than (1 - threshold) / threshold times the larger one's shingles.  Those
    bounds lose no link; the second is for the ``final`` pass alone."""
    width = PARITIES // 64
    differ = np.bitwise_count(one[:, None, :width] ^ other[:, :width]).sum(axis=2, dtype=np.int64)
    if final:  # shingles that cancel out in one table seldom do in the other
        differ = np.maximum(differ, np.bitwise_count(one[:, None, width:] ^ other[:, width:]).sum(axis=2, dtype=np.int64))
    (size, repeats), (other_size, other_repeats) = sizes[:, :, None], other_sizes
    both = size + other_size
    most = both * ((1 - threshold) / (1 + threshold)) + 1e-6
    if final:
        most = np.where(repeats + other_repeats > 0, np.maximum(size, other_size) * ((1 - threshold) / threshold) + 1e-6, most)
    return np.where(differ <= most, differ / np.maximum(both, 1), np.inf)


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those pairs whose exact similarity reaches the threshold."""
    with_texts = pairs.join(texts.toDF("one", "text_one"), "one").join(texts.toDF("other", "text_other"), "other")
    return similarities(with_texts).where(F.col("similarity") >= threshold)
