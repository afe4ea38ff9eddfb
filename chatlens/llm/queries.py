"""Named corpus queries: each takes ``(spark, root)`` and covers its whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import context_mixing, divergence, mixing, near_duplicates, packing, repeated_passages, sharding, top_k, toxicity
from chatlens.sources.tables import read_table


def held_out(parts: int) -> Column:
    """Whether a document is kept out of training: one in ``parts``, by its id's CRC."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of weighted sources takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents"))
    return mixed.select("document.doc_id", "document.source", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a model of six sevenths of the corpus."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = context_mixing.score_documents(docs, docs.where(~held_out(7)))
    return scored.withColumn("held_out", held_out(7))


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur twice in the corpus."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    cut = repeated_passages.remove_repeats(docs, 200)
    return cut.select("document.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def near_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the least id of those it is a near copy of, directly or by a chain."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = top_k.integer_vectors(read_table(spark, root, "embeddings"))
    return top_k.top_inner_products(vectors.where("vec_id % 100 = 0"), vectors)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic; a quarter of the labels is held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity.fit(docs, labels.where(~held_out(4)))
    scored = toxicity.toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(4).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of near equal bytes, equal texts together."""
    placed = sharding.shard_documents(read_table(spark, root, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048."""
    return packing.pack_documents(read_table(spark, root, "documents"), 2048)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and verdict by the quality rules of its language."""
    docs = read_table(spark, root, "documents")
    judged = divergence.judge_quality(docs.select("doc_id", "text", "lang"), divergence.language_profiles(docs))
    return judged.select("document.doc_id", "quality.*")
