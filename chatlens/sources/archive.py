"""The columnar archive: append-only Parquet datasets fed by streaming queries.

Windowed aggregates are archived in append mode, so each window is written
once, after the watermark closes it, and never changed.  The file sink commits
files through its own log, which makes the archive exactly-once across
restarts from the checkpoint.

Windows corrected later lie in a folder beside the dataset.  Readers take a corrected window whole, in
the place of the archived one, so the stream's own files are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.sources import layout

ARCHIVE_SCHEMAS = {
    "words_per_minute": "channel string, timestamp timestamp, wordcount bigint",
    "word_windows": "channel string, word string, count bigint, window_start timestamp, window_end timestamp",
    "user_windows": "channel string, user string, msgcount bigint, window_start timestamp, window_end timestamp",
    "messages": "timestamp timestamp, channel string, author string, content string, word_count int",
}

# The event-time column that dates each archived row when the archive is laid
# out by day.
DATE_SOURCE = {
    "words_per_minute": "timestamp",
    "word_windows": "window_start",
    "user_windows": "window_start",
    "messages": "timestamp",
}
DATE_COLUMN = "event_date"
CORRECTIONS = "_corrections"


def with_event_date(df: DataFrame, dataset: str) -> DataFrame:
    """Add the UTC day of each row, the partition column of a dated archive."""
    return df.withColumn(DATE_COLUMN, F.to_date(F.col(DATE_SOURCE[dataset])))


def archive_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
    partition_by: list[str] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream to an archive dataset; ``partition_by`` (for example an
    event date column) lets later scans prune partitions."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode(output_mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def read_archive(
    spark: SparkSession, root: str, dataset: str, first_day: str | None = None, last_day: str | None = None
) -> DataFrame:
    """Scan one archive dataset with its fixed schema.

    ``first_day``/``last_day`` (``yyyy-MM-dd``, inclusive) keep a range of UTC days.  On an
    archive laid out by day they prune whole folders before any file is opened.  A dataset
    without any file yet is empty.
    """
    path, schema = f"{root.rstrip('/')}/{dataset}", ARCHIVE_SCHEMAS[dataset]
    columns, start = [column.split()[0] for column in schema.split(", ")], DATE_SOURCE[dataset]

    def in_range(rows: DataFrame) -> DataFrame:
        day = F.col(DATE_COLUMN) if DATE_COLUMN in rows.columns else F.to_date(F.col(start))
        if first_day is not None:
            rows = rows.where(day >= F.lit(first_day).cast("date"))
        if last_day is not None:
            rows = rows.where(day <= F.lit(last_day).cast("date"))
        return rows

    finished = layout.finished_writes(spark, path + CORRECTIONS)
    rows = in_range(spark.read.schema(schema).parquet(path)).select(columns)  # day folders add their column
    if not finished:
        return rows
    fixed = layout.newest_writes(in_range(spark.read.schema(schema).parquet(path + CORRECTIONS)), finished, start)
    # Windows of time are few, and each may hold a large part of the rows.
    return rows.join(F.broadcast(fixed.select(start).distinct()), start, "left_anti").select(columns).unionByName(fixed.select(columns))


def correct_archive(windows: DataFrame, path: str) -> None:
    """Put whole windows in the place of those that start at the same time in the archive at ``path``."""
    windows.write.mode("append").parquet(layout.begin_write(windows.sparkSession, path + CORRECTIONS, replace=False))
