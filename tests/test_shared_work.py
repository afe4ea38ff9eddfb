"""Work that tasks share: no step deals all rows of a batch or a split to one task, or reads its input twice.
All rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chatlens.operators.activity import channel_chatter_overlap
from chatlens.plans.batch import windowed_counts
from chatlens.schemas import MESSAGE_SCHEMA
from chatlens.sources import layout
from tests.fixtures import at


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables that are too large to be sent around."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_rows_of_a_batch_stay_apart(spark, large_tables):
    rows = spark.range(6).select("id", F.lit(0).alias("batch"), (F.col("id") % 2).alias("attempt"))
    newest = layout.latest_attempts(rows)
    assert "SortMergeJoin" not in _plan(newest)
    assert sorted(r.id for r in newest.collect()) == [1, 3, 5]


def test_rows_of_a_corrected_window_stay_apart(spark, large_tables):
    rows = spark.range(6).select("id", F.lit("w").alias("start"), (F.col("id") % 3).alias("write"))
    newest = layout.newest_writes(rows, [0, 1], "start")
    assert "SortMergeJoin" not in _plan(newest)
    assert sorted(r.id for r in newest.collect()) == [1, 4]


def test_whole_windows_are_summed_in_one_place(spark):
    rows = [(at("00:00:01"), "a", "u", "Pog Pog"), (at("00:06:00"), "a", "u", "Pog"), (None, "a", "u", "Pog")]
    counts = windowed_counts(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    exchanges = [line for line in _plan(counts).splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "hashpartitioning(channel" in exchanges[0] and "five" in exchanges[0]
    assert sorted(r.value for r in counts.where("kind = 'word'").collect()) == [1, 2]


def test_overlap_reads_the_messages_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [(at("00:00:01"), channel, f"u{i}", "hi") for i in range(5) for channel in ("a", "b")]
    messages = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), MESSAGE_SCHEMA)
    found = channel_chatter_overlap(messages, 2).collect()
    assert [tuple(r) for r in found] == [("a", "b", 5, 1.0)]
    assert read.value == len(rows)
