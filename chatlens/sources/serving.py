"""Serving tables with set semantics.

Every column of a serving table is part of its key, so writing a changed count
adds a row and writing an identical row changes nothing.  Tables are folders of
Parquet files laid out in write generations (``chatlens.sources.layout``):
writes append, an overwrite or a compaction starts a new generation instead of deleting files,
and reads take the distinct rows of the current generation, which makes a
replayed micro-batch harmless.  Only ``remove_replaced`` deletes, as a step of its own.  Rows with a null key column are never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.schemas import SERVING_TABLES
from chatlens.sources import layout
from chatlens.sources.layout import attempt_path, begin_write, latest_attempts

SERVING_SCHEMAS = {
    "wordcount": "channel string, timestamp timestamp, wordcount bigint",
    "wordfreq": "channel string, word string, count bigint",
    "msgperuser": "channel string, user string, msgcount bigint",
}
SERVING_SCHEMAS["wordcount_batch"] = SERVING_SCHEMAS["wordcount"]
SERVING_SCHEMAS["wordfreq_batch"] = SERVING_SCHEMAS["wordfreq"]
SERVING_SCHEMAS["msgperuser_batch"] = SERVING_SCHEMAS["msgperuser"]


def _keyed(df: DataFrame) -> DataFrame:
    condition = None
    for name in df.columns:
        clause = F.col(name).isNotNull()
        condition = clause if condition is None else condition & clause
    return df.where(condition)


def serve_batch(df: DataFrame, path: str, mode: str = "append", fmt: str = "parquet", **options) -> None:
    """Write a batch result into a serving table.

    ``mode="append"`` upserts (history is kept, former rows stay);
    ``mode="overwrite"`` replaces the table's rows by starting a new write
    generation, leaving the earlier files in place.  ``fmt`` and ``options``
    select another store, for example a Cassandra connector with its table
    and keyspace options, which takes appends only (its upserts give the same
    set semantics).
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unsupported serving write mode: {mode}")
    if fmt != "parquet" and mode != "append":
        raise ValueError("only Parquet serving tables can be replaced; other stores take appends")
    if fmt == "parquet":
        target = begin_write(df.sparkSession, path, replace=mode == "overwrite")
        _keyed(df).write.mode("append").options(**options).parquet(target)
        return
    _keyed(df).write.mode("append").format(fmt).options(**options).save()


def serve_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "update",
    query_name: str | None = None,
    fmt: str = "parquet",
    trace: str | None = None,
    files_per_trigger: int | None = None,
    compact_every: int | None = None,
    **options,
) -> StreamingQuery:
    """Upsert each trigger's changed rows of a streaming aggregate into a serving table.

    The checkpoint makes the query resume where it stopped; if a micro-batch is
    replayed after a failure its rows are appended again, which set semantics
    absorb.  With ``trace`` set, each trigger's rows are also kept in that
    folder under ``batch=<id>``; a replayed batch's newer attempt replaces the
    earlier one when read with ``read_trace``.
    ``files_per_trigger`` bounds the files each trigger adds (a long-running
    stream otherwise adds one per state partition with changes, every trigger).
    With ``compact_every`` the table is compacted after each so many triggers, so the files that a
    read opens don't grow in number with the triggers.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        write_rows(batch, epoch)
        if compact_every and (epoch + 1) % compact_every == 0:
            compact_in_place(batch.sparkSession, path)

    def write_rows(batch: DataFrame, epoch: int) -> None:
        if files_per_trigger:
            batch = batch.repartition(files_per_trigger)
        if trace is None:
            serve_batch(batch, path, "append", fmt, **options)
            return
        batch.persist()
        try:
            serve_batch(batch, path, "append", fmt, **options)
            _keyed(batch).write.mode("append").parquet(attempt_path(trace, epoch))
        finally:
            batch.unpersist()

    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(write).start()


def read_serving(
    spark: SparkSession,
    path: str | None,
    table: str | None = None,
    limit: int | None = None,
    fmt: str = "parquet",
    **options,
) -> DataFrame:
    """A serving table as a set: each stored row once, optionally only ``limit`` rows.

    ``fmt`` and ``options`` read another store (for example a Cassandra
    connector with table and keyspace options) instead of a Parquet folder.
    """
    reader = spark.read.format(fmt).options(**options)
    if table in SERVING_SCHEMAS and fmt != "parquet":
        reader = reader.schema(SERVING_SCHEMAS[table])
    base = layout.newest_base(spark, path) if fmt == "parquet" else 0
    rows = reader.load(path) if path else reader.load()
    if fmt == "parquet":
        if layout.WRITE in rows.columns:
            rows = rows.where(layout.counts_after(base)).drop(layout.WRITE, layout.BASE)
        if table in SERVING_SCHEMAS:
            rows = rows.select(*[c.split()[0] for c in SERVING_SCHEMAS[table].split(", ")])
    rows = rows.distinct()
    return rows.limit(limit) if limit is not None else rows


def read_trace(spark: SparkSession, trace: str) -> DataFrame:
    """Rows recorded by ``serve_stream(trace=...)``, newest attempt of each batch."""
    return latest_attempts(spark.read.parquet(trace))


def compact_serving(
    spark: SparkSession, path: str, out_path: str, table: str, current_only: bool = False
) -> None:
    """Write a compacted copy of a serving table to ``out_path``.

    The copy holds each stored row once (the full history, so every view is
    unchanged) or, with ``current_only``, only the largest value per key, which
    is all the dashboard views read.  Adaptive execution sizes the files.  The
    source is left as it is; point readers at the copy once it is written.
    """
    keys = list(SERVING_TABLES[table][:-1])
    measure = SERVING_TABLES[table][-1]
    rows = read_serving(spark, path, table)
    if current_only:
        rows = rows.groupBy(*keys).agg(F.max(measure).alias(measure))
    rows.repartition(*keys).write.mode("append").parquet(begin_write(spark, out_path, replace=True))


def compact_in_place(spark: SparkSession, path: str, given_up_hours: float = 24) -> bool:
    """Merge the files and repeated rows of a table that may be in use; false if there was nothing to do.

    The merged rows become the table's new base.  Writes that are under way or begin later stay beside
    it, and reads that have begun go on with the files they know.  A merge that breaks off is ignored
    by readers, and the next one starts anew."""
    span = layout.writes_to_merge(spark, path, given_up_hours)
    if span is None:
        return False
    base, last = span
    rows = spark.read.parquet(path)
    rows = rows.where(layout.counts_after(base) & (F.col(layout.WRITE) <= F.lit(last))).drop(layout.WRITE, layout.BASE)
    rows.distinct().write.parquet(layout.merged_path(path, last))
    return True


def remove_replaced(spark: SparkSession, path: str, settled_seconds: float = 3600) -> list[str]:
    """Operator step: remove stored writes that the table's newest overwrite or compaction replaced.

    Nothing goes until that was finished ``settled_seconds`` ago, so that running reads can end.  Only
    writes that this process made are removed; folders left by earlier runs stay for the storage's own
    expiry rules.  Returns the removed folders."""
    return layout.remove_replaced(spark, path, settled_seconds)


def empty_table(spark: SparkSession, path: str, table: str) -> None:
    """Create an empty serving table so that readers find its schema."""
    spark.createDataFrame([], SERVING_SCHEMAS[table]).write.mode("append").parquet(begin_write(spark, path, False))
