"""Serving tables as sets, dashboard views, and the channel directory.
All rows are made up for the test."""

from __future__ import annotations

import glob

from chatlens.operators import channels, views
from chatlens.sources import serving
from tests.fixtures import MESSAGES, messages_df


def test_serving_history_and_replay(spark, scratch):
    path = f"{scratch}/wordfreq"
    schema = serving.SERVING_SCHEMAS["wordfreq"]
    serving.serve_batch(spark.createDataFrame([("alpha", "GG", 3)], schema), path)
    second = spark.createDataFrame([("alpha", "GG", 5), ("alpha", "hi", 1), (None, "x", 1)], schema)
    serving.serve_batch(second, path)
    serving.serve_batch(second, path)
    stored = serving.read_serving(spark, path, "wordfreq")
    assert sorted(map(tuple, stored.collect())) == [("alpha", "GG", 3), ("alpha", "GG", 5), ("alpha", "hi", 1)]
    board = views.word_leaderboard(stored).collect()
    assert [(r.word, r["count"]) for r in board] == [("GG", 5), ("hi", 1)]
    assert serving.read_serving(spark, path, "wordfreq", limit=2).count() == 2


def test_overwrite_replaces_rows(spark, scratch):
    path = f"{scratch}/wordfreq_batch"
    schema = serving.SERVING_SCHEMAS["wordfreq"]
    serving.serve_batch(spark.createDataFrame([("alpha", "old", 9)], schema), path)
    serving.serve_batch(spark.createDataFrame([("alpha", "new", 1)], schema), path, mode="overwrite")
    assert [tuple(r) for r in serving.read_serving(spark, path, "wordfreq").collect()] == [("alpha", "new", 1)]


DIRECTORY = [
    (1, "alpha", "alpha", 1, "en", 900),
    (2, "beta", "beta", 1, "fr", 800),
    (3, "gamma", "gamma", 2, "en", 700),
    (4, "delta", "delta", 1, "en", 100),
    (5, "omega", "omega", 1, "en", 100),
    (4, "delta", "delta", 1, "en", 90),
    (6, "zed", "zed", None, "en", 5000),
]
DIRECTORY_SCHEMA = "stream_id long, user_login string, user_name string, game_id long, language string, viewer_count long"


def test_select_channels(spark):
    streams = spark.createDataFrame(DIRECTORY, DIRECTORY_SCHEMA)
    chosen = channels.select_channels(streams, game_id=1, language="en", first=2).collect()
    assert [(r.user_login, r.viewer_count) for r in chosen] == [("alpha", 900), ("delta", 100)]
    unfiltered = channels.select_channels(streams, first=2).collect()
    assert [r.user_login for r in unfiltered] == ["zed", "alpha"]


def test_restrict_to_channels(spark):
    streams = spark.createDataFrame(DIRECTORY, DIRECTORY_SCHEMA)
    chosen = channels.select_channels(streams, game_id=1, language="en", first=2)
    kept = channels.restrict_to_channels(messages_df(spark), chosen)
    assert kept.count() == sum(1 for m in MESSAGES if m[1] == "alpha")


def test_compaction_keeps_the_views(spark, scratch):
    path = f"{scratch}/wordfreq"
    schema = serving.SERVING_SCHEMAS["wordfreq"]
    for batch in ([("a", "gg", 1), ("a", "hi", 1)], [("a", "gg", 2)], [("a", "gg", 3), ("b", "gg", 1)], [("a", "gg", 3)]):
        serving.serve_batch(spark.createDataFrame(batch, schema), path)
    serving.compact_serving(spark, path, f"{scratch}/full", "wordfreq")
    serving.compact_serving(spark, path, f"{scratch}/current", "wordfreq", current_only=True)
    history = sorted(map(tuple, serving.read_serving(spark, path, "wordfreq").collect()))
    assert sorted(map(tuple, serving.read_serving(spark, f"{scratch}/full", "wordfreq").collect())) == history
    current = sorted(map(tuple, serving.read_serving(spark, f"{scratch}/current", "wordfreq").collect()))
    assert current == [("a", "gg", 3), ("a", "hi", 1), ("b", "gg", 1)]
    assert sorted(map(tuple, views.word_leaderboard(serving.read_serving(spark, path, "wordfreq")).collect())) == current


def test_overwrite_keeps_files_and_prunes_old_generations(spark, scratch):
    path = f"{scratch}/wordfreq_batch"
    schema = serving.SERVING_SCHEMAS["wordfreq"]
    serving.serve_batch(spark.createDataFrame([("alpha", "old", 9)], schema), path)
    before = set(glob.glob(f"{path}/**/*.parquet", recursive=True))
    serving.serve_batch(spark.createDataFrame([("alpha", "new", 1)], schema), path, mode="overwrite")
    serving.serve_batch(spark.createDataFrame([("alpha", "later", 2)], schema), path)
    assert before <= set(glob.glob(f"{path}/**/*.parquet", recursive=True))
    rows = serving.read_serving(spark, path, "wordfreq")
    assert sorted(map(tuple, rows.collect())) == [("alpha", "later", 2), ("alpha", "new", 1)]
    assert "PartitionFilters: [isnotnull(write" in rows._jdf.queryExecution().executedPlan().toString()


def test_empty_overwrite_hides_earlier_rows(spark, scratch):
    path = f"{scratch}/wordfreq_batch"
    schema = serving.SERVING_SCHEMAS["wordfreq"]
    serving.serve_batch(spark.createDataFrame([("alpha", "old", 9)], schema), path)
    serving.serve_batch(spark.createDataFrame([], schema), path, mode="overwrite")
    assert serving.read_serving(spark, path, "wordfreq").count() == 0
    serving.serve_batch(spark.createDataFrame([("alpha", "new", 1)], schema), path)
    assert [tuple(r) for r in serving.read_serving(spark, path, "wordfreq").collect()] == [("alpha", "new", 1)]
