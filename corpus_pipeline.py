"""From raw documents to packed training sequences, in five stages.

Toxic documents go; one of each group of near copies stays; passages that still repeat are cut
out; sources are mixed to their target weights; and what is left is packed into sequences.  Each
stage reads all rows that the one before wrote as Parquet.  All but the last keep the columns of
``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import mixing, near_duplicates, packing, repeated_passages, toxicity
from chatlens.llm.frames import packed
from chatlens.llm.queries import held_out
from chatlens.session import job_folder
from chatlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below 0.3; null and empty texts stay."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels").where(~held_out(4)))
    rows = packed(docs).withColumn("text", F.col("document.text"))
    return toxicity.toxicity(rows, model).where("score < 0.3").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, that of the least id, and all that have none.

    Rows are told apart by their place in the Parquet files, as ids can be null or repeated."""
    rows = docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_row"))
    groups = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).toDF("_row", "_group")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = rows.select("_row", "doc_id").join(groups, "_row").groupBy("_group").agg(F.min(order).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the strings of 200 bytes that occur twice; no document goes."""
    rows = repeated_passages.remove_repeats(docs, 200, whole_characters=True)
    text = F.when(F.col("document.text").isNotNull(), F.col("cut.kept").cast("string"))
    changed = {"text": text, "n_chars": F.coalesce(F.char_length(text), F.lit(0)).cast("long")}
    return rows.select(*[changed.get(name, F.col("document")[name]).alias(name) for name in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of weighted sources takes them."""
    return mixing.take_copies(mixing.mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048."""
    return packing.pack_documents(docs, 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed layout."""
    folder, docs = job_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
