"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """``rows`` as an Arrow batch, where whole numbers stay exact beside nulls."""
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def packed(docs: DataFrame) -> DataFrame:
    """Each row as one struct ``document``: result columns can't clash with the input's."""
    return docs.select(F.struct("*").alias("document"))


def numbered(df: DataFrame, key: str, order: list[str | Column], name: str, salts: int = 128,
             strata: Column | None = None) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps in column ``name``.

    A key's rows are dealt over ``salts`` groups by a hash of ``order`` (and over ``strata``,
    which come in their order), numbered within each group and moved up by the rows of the
    groups before.  Only the counts of groups meet in one place, so a hot key is no hot task."""
    level = F.lit(0) if strata is None else strata
    df = df.withColumns({"_level": level, "_salt": F.pmod(F.xxhash64(*order), F.lit(salts))})
    groups = df.groupBy(key, "_level", "_salt").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(key).orderBy("_level", "_salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(key, "_level", "_salt", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(key, "_level", "_salt").orderBy(*order)
    return (
        df.join(groups, [key, "_level", "_salt"])
        .withColumn(name, F.col("_before") + F.row_number().over(within) - 1)
        .drop("_level", "_salt", "_before")
    )
