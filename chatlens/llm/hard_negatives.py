"""Hard negatives: rows of another label whose score comes close to that of a positive.

Every block of vectors stores the angles of its rows to a few reference directions of its own.  The
angle of a row to an anchor lies between the difference and the sum of their angles to a reference,
so its cosine lies in an interval; times both norms, that bounds the score.  Only rows whose
bounds overlap the wanted window, and that can still enter the best few, are scored exactly."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.frames import saved

MET = "anchor_id long, place int, vec_id long, score long"
DIRECTIONS = 16


def _matrices(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows by the length of their vector: their numbers and their matrix."""
    vectors = rows["vector"].combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values, starts = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        found = np.flatnonzero(sizes == size)
        yield found, values[starts[found][:, None] + np.arange(size)]


class AngleIndex:
    """Vectors of one length with their cosines and sines to reference directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.norms = np.linalg.norm(self.vectors, axis=1)
        unit = self._unit(self.vectors, self.norms)
        # Each next reference is the row that is least like those chosen so far.
        chosen, closest = [], np.where(self.norms > 0, -1.0, 2.0)
        while len(chosen) < DIRECTIONS and len(closest) and closest.min() < 0.999:
            chosen.append(unit[int(np.argmin(closest))])
            closest = np.maximum(closest, np.abs(unit @ chosen[-1]))
        self.references = np.array(chosen).reshape(len(chosen), self.vectors.shape[1])
        self.cosines, self.sines = self._angles(unit)

    @staticmethod
    def _unit(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return vectors / np.where(norms > 0, norms, 1)[:, None]

    def _angles(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cosines = np.clip(unit @ self.references.T, -1, 1)
        return cosines, np.sqrt(1 - cosines ** 2)

    def bounds(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each row can have, wide enough for rounding."""
        norm = np.linalg.norm(anchor)
        cosine, sine = self._angles(self._unit(anchor[None], norm[None]))
        near, far = self.cosines * cosine, self.sines * sine
        low = (near - far).max(axis=1, initial=-1.0) * self.norms * norm
        high = (near + far).min(axis=1, initial=1.0) * self.norms * norm
        slack = 1e-6 * self.norms * norm + 1
        return low - slack, high + slack

    def best(self, anchor: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], allowed: np.ndarray,
             least: float, most: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the first ``k`` allowed rows that score from ``least`` to ``most``."""
        low, high = bounds
        rows = np.flatnonzero(allowed & (high >= least) & (low <= most))
        sure = low[rows][(low[rows] >= least) & (high[rows] <= most)]
        if len(sure) > k:
            rows = rows[high[rows] >= np.partition(sure, len(sure) - k)[len(sure) - k]]
        scores = self.vectors[rows] @ anchor
        inside = (scores >= least) & (scores <= most)
        rows, scores = rows[inside], scores[inside]
        first = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[first]], scores[first]


def _meet(vectors: DataFrame, anchors: DataFrame, k: int, same: bool, rows_per_block: int) -> DataFrame:
    """The first ``k`` rows in each block of ``vectors`` for each window of each anchor.

    ``anchors`` have ``windows``, an array of the least and greatest score wanted.  ``same`` asks for
    rows of the anchor's label, else for those of others.  Vectors stay in one block each; anchors go
    to all, and stream past it, so a task holds one block and one batch."""
    count = max(1, -(-vectors.count() // rows_per_block))
    window = "array<struct<least: double, most: double>>"
    held = vectors.select("vec_id", "label", "vector", F.lit(None).cast(window).alias("windows"), F.lit(False).alias("asks"),
                          F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias("block"))
    asking = anchors.select("vec_id", "label", "vector", F.col("windows").cast(window), F.lit(True).alias("asks"),
                            F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"))

    def answers(indexes: dict[int, AngleIndex], asks: pa.Table) -> pa.RecordBatch:
        found = [(np.empty(0, np.int64),) * 4]
        ids, labels, windows = asks["vec_id"].to_numpy(), asks["label"].to_numpy(), asks["windows"].to_pylist()
        for rows, matrix in _matrices(asks):
            index = indexes.get(matrix.shape[1])
            for row, anchor in zip(rows, matrix, strict=True) if index else ():
                allowed = (index.labels == labels[row]) == same
                allowed &= index.ids != ids[row]
                bounds = index.bounds(anchor)
                for place, limits in enumerate(windows[row]):
                    near, scores = index.best(anchor, bounds, allowed, limits["least"], limits["most"], k)
                    found.append((np.full(len(near), ids[row]), np.full(len(near), place), near, scores.astype(np.int64)))
        anchor_id, place, near, scores = (np.concatenate(part) for part in zip(*found, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(anchor_id), pa.array(place.astype(np.int32)), pa.array(near), pa.array(scores)],
                                          names=["anchor_id", "place", "vec_id", "score"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, indexes = None, [], {}
        for batch in batches:
            kind = 2 * batch.column("block").to_numpy() + batch.column("asks").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(kind)) + 1), len(batch)]
            for low, high in zip(edges, edges[1:], strict=False):
                if low == high:
                    continue
                part = pa.Table.from_batches([batch.slice(low, high - low)])
                if number != kind[low] // 2:
                    number, waiting, indexes = kind[low] // 2, [], {}
                if kind[low] % 2 == 0:
                    waiting.append(part)
                    continue
                if waiting:
                    rows = pa.concat_tables(waiting)
                    ids, labels, waiting = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), []
                    indexes = {matrix.shape[1]: AngleIndex(ids[own], labels[own], matrix) for own, matrix in _matrices(rows)}
                yield answers(indexes, part)

    return held.unionByName(asking).repartition("block").sortWithinPartitions("block", "asks").mapInArrow(search, MET)


def _first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def labelled_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of ``floor(scale * x)``.

    Rows with a null id, label or vector, or with a null, infinite or not-a-number component, are
    left out.  Of several rows with one id, the least by label and vector takes part."""
    as_double = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(as_double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
    vector = F.transform(as_double, lambda x: F.floor(x * scale).cast("double"))
    row = F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))).alias("row")
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row).select("vec_id", "row.label", "row.vector")


def mine_hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90, rows_per_block: int = 8192) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the first
    ``negatives`` rows of other labels that score within a share of the positive's score.

    Both tables come from ``labelled_vectors``.  Scores are inner products, exact below 2^46; higher
    ones come first, ties by the smaller id, and a row is never its own partner.  Only vectors of equal
    length meet.  A positive with a negative score has an empty window.  Fewer rows give them all; an
    anchor without a positive gives none.  Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``."""
    everything = F.array(F.struct(F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most")))
    near = _first(_meet(vectors, anchors.withColumn("windows", everything), positives, True, rows_per_block), positives)
    near = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    asking = saved(anchors.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))
    window = F.transform("positives", lambda p: F.struct(
        (-F.floor(-p.score * least_percent / 100)).cast("double").alias("least"),
        F.floor(p.score * most_percent / 100).cast("double").alias("most")))
    found = _first(_meet(vectors, asking.withColumn("windows", window), negatives, False, rows_per_block), negatives)
    own = asking.select(F.col("vec_id").alias("anchor_id"), F.posexplode("positives").alias("place", "positive"))
    return found.join(own, ["anchor_id", "place"]).select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"), F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
