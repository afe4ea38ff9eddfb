"""Mix the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.frames import numbered, packed

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Runs of anything but ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                 most: float = 2.0) -> DataFrame:
    """Share ``share`` times the total of ``sizes`` (source, source_size) by weight.

    Sources take the weights in turn, by code point, null last.  No target passes ``most``
    times its source's size; what is cut off goes to the other sources by weight.  This is
    water filling: one level times the weight, or the limit where that is lower.  It orders
    one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = sizes.withColumn("weight", weight).withColumn("_limit", most * F.col("source_size"))
    by_limit = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everything) - full) / open_weight
    sources = sources.withColumn("_level", level)
    fits = F.when(F.col("_level") * F.col("weight") <= F.col("_limit"), F.col("_level"))
    return (
        sources.withColumn("_level", F.max(fits).over(everything))
        .withColumn("target", F.coalesce(F.least(F.col("_limit"), F.col("_level") * F.col("weight")), F.col("_limit")))
        .drop("_limit", "_level")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 1) -> DataFrame:
    """How often the mix takes each document, so that sources come near their target sizes.

    Every document of a source is expected ``target / source_size`` times.  With the source's
    documents in order, the running sum of these expectations starts at one random offset, and
    a document is taken once for each whole number that its own step crosses: never more than
    ``ceil(most)`` times.  The order is by size, so that short and long documents are drawn
    alike and the words taken stay near the target.  The offset depends on ``seed`` and the
    source alone: reruns agree.

    Returns ``document`` (the row as a struct), ``size``, ``source_size``, ``weight``,
    ``target`` and ``copies``.  Null and empty texts have size 0; a source of such texts has
    target 0 and is not taken.  Null is a source of its own.  Repeated rows count each."""
    rows = packed(docs).select(
        "document",
        F.col("document.source").alias("source"),
        F.to_json(F.struct("document.source")).alias("_source"),
        word_count("document.text").alias("size"),
        F.col("document.doc_id").alias("_id"),
    )
    sizes = rows.groupBy("_source", "source").agg(F.sum("size").alias("source_size"))
    targets = target_sizes(sizes, weights, share, most).drop("source")
    stratum = F.floor(4 * F.log2(F.col("size") + 1)).cast("int")
    rows = numbered(rows, "_source", ["size", "_id"], "_place", strata=stratum).join(targets, "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(65536)) / 65536
    crossed = F.floor(offset + (F.col("_place") + 1) * rate) - F.floor(offset + F.col("_place") * rate)
    return rows.select(
        "document", "size", "source_size", "weight", "target", F.least(crossed, F.ceil(rate)).cast("long").alias("copies")
    )


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mixed corpus: every document as many times as ``copies`` says."""
    return (
        mixed.where("copies > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("document.*")
    )
