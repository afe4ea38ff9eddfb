"""Laws of the queries whose output is not fixed row by row: the published
records decode back to the messages, and each job's outputs agree with the
single-purpose queries and the reference SQL."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from chatlens.operators import messages as msg
from chatlens.operators import metrics, rankings, words
from chatlens.plans import batch
from chatlens.plans import queries as Q
from chatlens.plans import reference_sql
from chatlens.plans import streams as S
from chatlens.sources import archive, serving
from chatlens.streaming import live
from tests.compare import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_published_records_decode_to_the_messages(spark, request, folder):
    root = request.getfixturevalue(folder)
    published = Q.publish_chat_messages(spark, root)
    back = msg.decode_messages(published)
    assert_same_rows(spark_rows(back), spark_rows(Q.chat_messages(spark, root)), context=folder)
    for row in published.select(F.col("value").cast("string").alias("text")).collect():
        record = json.loads(row.text)
        assert sorted(record) == ["author", "channel", "content", "timestamp"]


def test_batch_job_report_matches_single_queries(spark, sf01):
    report = Q.batch_rankings_job(spark, sf01)
    peaks = spark_rows(report.where(F.col("report") == "peak_word_rate").select("channel", "item", "value"))
    expected_peaks = spark_rows(
        Q.batch_peak_word_rate_serving(spark, sf01).select(
            "channel", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss"), "wordcount"
        )
    )
    assert_same_rows(peaks, expected_peaks, context="peaks")
    users = spark_rows(report.where(F.col("report") == "top_users").select("channel", "item", "value"))
    assert_same_rows(users, spark_rows(Q.batch_top_users_serving(spark, sf01)), context="users")
    words = spark_rows(report.where(F.col("report") == "top_words").select("channel", "item", "value"))
    assert_same_rows(words, spark_rows(Q.batch_top_words_serving(spark, sf01)), context="words")


@pytest.mark.parametrize("decode_once,by_day", [(False, False), (True, False), (True, True)])
def test_live_job_outputs(spark, sf01, decode_once, by_day):
    cfg = S.job_config(spark, "live_job_test")
    cfg.decode_once = decode_once
    cfg.archive_by_day = by_day
    for table in ("wordcount", "wordfreq", "msgperuser"):
        serving.empty_table(spark, cfg.serving(table), table)
    live.await_all(live.start_live(spark, S.topic_stream(spark, sf01), cfg))
    words = serving.read_serving(spark, cfg.serving("wordfreq"), "wordfreq").groupBy("channel", "word").agg(F.max("count"))
    assert_same_rows(spark_rows(words), duck_rows(sf01, reference_sql.load("live_word_totals_serving")), context="wordfreq")
    users = serving.read_serving(spark, cfg.serving("msgperuser"), "msgperuser").groupBy("channel", "user").agg(F.max("msgcount"))
    assert_same_rows(spark_rows(users), duck_rows(sf01, reference_sql.load("live_user_totals_serving")), context="users")
    messages = archive.read_archive(spark, cfg.archive(""), "messages")
    assert_same_rows(spark_rows(messages), duck_rows(sf01, reference_sql.load("archive_messages")), context="messages")
    rate = serving.read_serving(spark, cfg.serving("wordcount"), "wordcount").groupBy("channel", "timestamp").agg(F.max("wordcount"))
    assert_same_rows(spark_rows(rate), spark_rows(S.live_word_rate_serving(spark, sf01)), context="wordcount")
    archived_rate = archive.read_archive(spark, cfg.archive(""), "words_per_minute")
    assert_same_rows(spark_rows(archived_rate), spark_rows(S.archive_word_rate(spark, sf01)), context="archive rate")


def test_update_trace_ends_at_the_serving_view(spark, sf01):
    trace = S.live_update_trace(spark, sf01)
    latest = trace.groupBy("channel", "timestamp").agg(F.max("wordcount").alias("wordcount"))
    assert_same_rows(spark_rows(latest), spark_rows(S.live_word_rate_serving(spark, sf01)), context="trace")


def test_archive_rankings_follow_archived_windows(spark, sf01):
    report = S.archive_rankings_refresh(spark, sf01)
    users = report.where(F.col("report") == "top_users").select("channel", "item", "value")
    windows = S.archive_user_windows(spark, sf01)
    expected = rankings.top_users(rankings.peak_by(windows, ["channel", "user"], "msgcount"), 3)
    assert_same_rows(spark_rows(users), spark_rows(expected), context="archive top users")


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_single_pass_counts_equal_separate_operators(spark, request, folder):
    root = request.getfixturevalue(folder)
    messages = Q.chat_messages(spark, root)
    counts = batch.windowed_counts(messages)
    clean = msg.normalize_messages(messages)
    kinds = {
        "rate": metrics.words_per_window(clean, "1 minute").select(
            "channel", F.lit(None).cast("string"), "timestamp", "wordcount"),
        "user": metrics.user_activity(clean, "5 minutes").select("channel", "user", "window_start", "msgcount"),
        "word": metrics.word_frequencies(words.content_words(clean), "5 minutes").select(
            "channel", "word", "window_start", "count"),
    }
    for kind, expected in kinds.items():
        got = counts.where(F.col("kind") == kind).select("channel", "key", "start", "value")
        assert_same_rows(spark_rows(got), spark_rows(expected), context=f"{kind}@{folder}")
