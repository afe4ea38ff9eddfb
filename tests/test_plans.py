"""Plan shape of the batch queries: everything stays in the JVM, scans read only
the columns a query needs, and grouped top-k limits rows before its shuffle."""

from __future__ import annotations

import pytest

from chatlens.plans import queries as Q

BATCH_QUERIES = [
    "normalized_messages", "message_tokens", "content_words", "words_per_minute", "word_frequencies",
    "word_frequencies_windowed", "user_activity", "user_activity_windowed", "peak_word_rate",
    "peak_user_activity", "peak_word_frequencies", "top_users", "top_words", "top_users_by_total",
    "top_words_by_total", "decode_wire_records", "wire_round_trip", "wire_resend_dedup",
    "channel_selection", "selected_channel_messages", "word_count_series", "word_leaderboard",
    "user_leaderboard", "serving_distinct_rows", "channel_activity_summary", "cross_channel_chatters",
    "spam_repeats", "message_length_distribution", "word_rate_rollup", "first_time_chatters",
    "busiest_minute_per_channel", "word_rate_by_game", "top_words_per_game", "global_top_words",
    "approx_distinct_chatters", "approx_top_words", "approx_word_rate_quantiles", "late_row_report",
    "delivery_lag_profile", "word_rate_spikes", "channel_chatter_overlap",
]
PYTHON_NODES = ("EvalPython", "InPandas", "PythonUDF", "PythonMapInArrow", "FlatMapGroupsInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(getattr(Q, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["top_users", "top_words", "top_users_by_total", "top_words_by_total",
                                  "top_words_per_game", "busiest_minute_per_channel"])
def test_grouped_top_k_limits_before_shuffle(spark, sf001, name):
    plan = _plan(getattr(Q, name)(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan, name


def test_scans_are_pruned(spark, sf001):
    plan = _plan(Q.user_activity(spark, sf001))
    assert "ReadSchema: struct<channel:string,author:string>" in plan
    plan = _plan(Q.words_per_minute(spark, sf001))
    assert "author" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_payload_decoded_once_per_pass(spark, sf001):
    for name in ("decode_wire_records", "delivery_lag_profile"):
        assert _plan(getattr(Q, name)(spark, sf001)).count("from_json") == 1, name
    assert _plan(Q.late_row_report(spark, sf001)).count("from_json") == 2
