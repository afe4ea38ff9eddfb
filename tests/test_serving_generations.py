"""Compaction and clean-up of serving tables that are in use.  All rows are made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chatlens.sources import layout, serving
from chatlens.sources.serving import SERVING_SCHEMAS


def words(spark, *rows):
    return spark.createDataFrame(rows, SERVING_SCHEMAS["wordfreq"])


def read(spark, path):
    return sorted(tuple(row) for row in serving.read_serving(spark, path, "wordfreq").collect())


def opened(spark, path):
    rows = spark.read.parquet(path).where(layout.counts_after(layout.newest_base(spark, path)))
    return rows.select(F.input_file_name()).distinct().count()


def test_compaction_changes_no_view_and_merges_files(spark, scratch):
    for n in range(5):
        serving.serve_batch(words(spark, ("c", "w", 1), ("c", "w", n)), scratch)
    before, files = read(spark, scratch), opened(spark, scratch)
    begun = serving.read_serving(spark, scratch, "wordfreq")
    assert serving.compact_in_place(spark, scratch)
    assert read(spark, scratch) == before == sorted(tuple(row) for row in begun.collect())
    assert opened(spark, scratch) < files
    assert not serving.compact_in_place(spark, scratch)
    serving.serve_batch(words(spark, ("c", "new", 1)), scratch)
    assert serving.compact_in_place(spark, scratch) and read(spark, scratch) == sorted([*before, ("c", "new", 1)])


def test_a_write_that_began_before_the_compaction_is_kept(spark, scratch):
    serving.serve_batch(words(spark, ("c", "a", 1)), scratch)
    serving.serve_batch(words(spark, ("c", "b", 1)), scratch)
    slow = layout.begin_write(spark, scratch, replace=False)
    serving.serve_batch(words(spark, ("c", "d", 1)), scratch)
    assert serving.compact_in_place(spark, scratch)
    words(spark, ("c", "slow", 1)).write.mode("append").parquet(slow)
    assert read(spark, scratch) == [("c", name, 1) for name in ("a", "b", "d", "slow")]
    assert serving.compact_in_place(spark, scratch)
    assert read(spark, scratch) == [("c", name, 1) for name in ("a", "b", "d", "slow")]


def test_an_overwrite_under_way_is_not_hidden(spark, scratch):
    serving.serve_batch(words(spark, ("c", "a", 1)), scratch)
    serving.serve_batch(words(spark, ("c", "b", 1)), scratch)
    slow = layout.begin_write(spark, scratch, replace=True)
    serving.serve_batch(words(spark, ("c", "after", 1)), scratch)
    assert serving.compact_in_place(spark, scratch)
    words(spark, ("c", "whole", 1)).write.mode("append").parquet(slow)
    assert read(spark, scratch) == [("c", "after", 1), ("c", "whole", 1)]


def test_a_compaction_that_broke_off_is_ignored(spark, scratch):
    for name in "ab":
        serving.serve_batch(words(spark, ("c", name, 1)), scratch)
    _, last = layout.writes_to_merge(spark, scratch, 24)
    broken = layout.merged_path(scratch, last)
    words(spark, ("c", "a", 1)).write.parquet(broken)
    os.remove(f"{broken}/_SUCCESS")
    assert read(spark, scratch) == [("c", "a", 1), ("c", "b", 1)]
    assert serving.compact_in_place(spark, scratch) and read(spark, scratch) == [("c", "a", 1), ("c", "b", 1)]


@pytest.mark.parametrize("settled", [0, 3600])
def test_clean_up_removes_only_what_was_replaced(spark, scratch, settled):
    serving.serve_batch(words(spark, ("c", "old", 1)), scratch)
    assert serving.remove_replaced(spark, scratch, 0) == []
    serving.serve_batch(words(spark, ("c", "whole", 1)), scratch, mode="overwrite")
    serving.serve_batch(words(spark, ("c", "later", 1)), scratch)
    before, folders = read(spark, scratch), sorted(os.listdir(scratch))
    removed = serving.remove_replaced(spark, scratch, settled)
    assert [os.path.basename(folder) for folder in removed] == (folders[:1] if settled == 0 else [])
    assert read(spark, scratch) == before == [("c", "later", 1), ("c", "whole", 1)]
    assert serving.remove_replaced(spark, scratch, settled) == []


def test_clean_up_leaves_writes_of_other_processes(spark, scratch):
    serving.serve_batch(words(spark, ("c", "old", 1)), scratch)
    layout._made.clear()  # as in a process started later
    serving.serve_batch(words(spark, ("c", "whole", 1)), scratch, mode="overwrite")
    assert serving.remove_replaced(spark, scratch, 0) == [] and len(os.listdir(scratch)) == 2
