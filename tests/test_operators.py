"""Each operator on small hand-built messages with known answers; every message
here is made up for the test."""

from __future__ import annotations

from chatlens.operators import messages as msg
from chatlens.operators import metrics, rankings, words
from tests.fixtures import at, messages_df

NBSP = " "


def clean(spark):
    return msg.normalize_messages(messages_df(spark))


def as_dict(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def test_normalize_counts_words(spark):
    rows = clean(spark).select("content", "word_count").collect()
    got = [(r.content, r.word_count) for r in rows]
    assert got == [
        ("Hello world", 2), ("hello the World", 3), ("GG GG GG", 3), ("The the THE", 3), ("", 1),
        ("GG gg!", 2), ("i'm don't the,", 3), ("GG", 1), (f"café{NBSP}olé 🎉", 2), (None, None),
    ]


def test_words_per_minute(spark):
    got = as_dict(metrics.words_per_window(clean(spark), "1 minute"), ["channel", "timestamp"], "wordcount")
    assert got == {
        ("alpha", at("00:00:00")): 8, ("alpha", at("00:01:00")): 3, ("alpha", at("00:04:00")): 1,
        ("alpha", at("00:05:00")): 2, ("alpha", at("00:06:00")): 3, ("alpha", at("00:09:00")): 1,
        ("beta", at("00:10:00")): 2,
    }


def test_word_totals_keep_case_and_punctuation(spark):
    got = as_dict(metrics.word_frequencies(words.content_words(clean(spark))), ["channel", "word"], "count")
    assert got == {
        ("alpha", "GG"): 5, ("alpha", "Hello"): 1, ("alpha", "World"): 1, ("alpha", "gg!"): 1,
        ("alpha", "hello"): 1, ("alpha", "i'm"): 1, ("alpha", "the,"): 1, ("alpha", "world"): 1,
        ("beta", f"café{NBSP}olé"): 1, ("beta", "🎉"): 1,
    }


def test_word_windows(spark):
    df = metrics.word_frequencies(words.content_words(clean(spark)), "5 minutes")
    got = as_dict(df, ["channel", "window_start", "word"], "count")
    assert got[("alpha", at("00:00:00"), "GG")] == 3
    assert got[("alpha", at("00:05:00"), "GG")] == 2
    assert got[("alpha", at("00:05:00"), "the,")] == 1
    assert ("alpha", at("00:00:00"), "The") not in got
    assert all(r.window_end - r.window_start == (at("00:05:00") - at("00:00:00")) for r in df.collect())


def test_user_totals_and_windows(spark):
    totals = as_dict(metrics.user_activity(clean(spark)), ["channel", "user"], "msgcount")
    assert totals == {("alpha", "ann"): 3, ("alpha", "bob"): 3, ("alpha", "cy"): 1, ("alpha", "dee"): 1,
                      ("beta", "ann"): 1, ("beta", "eve"): 1}
    windows = as_dict(metrics.user_activity(clean(spark), "5 minutes"), ["channel", "window_start", "user"], "msgcount")
    assert windows[("alpha", at("00:00:00"), "ann")] == 3
    assert windows[("alpha", at("00:05:00"), "bob")] == 2


def test_peak_is_max_not_sum(spark):
    per_minute = metrics.words_per_window(clean(spark), "1 minute")
    got = as_dict(rankings.peak_word_rate(per_minute, "10 minutes"), ["channel", "timestamp"], "wordcount")
    assert got == {("alpha", at("00:00:00")): 8, ("beta", at("00:10:00")): 2}


def test_top_users_break_ties_by_name(spark):
    windows = metrics.user_activity(clean(spark), "5 minutes")
    peaks = rankings.peak_by(windows, ["channel", "user"], "msgcount")
    assert as_dict(peaks, ["channel", "user"], "msgcount")[("alpha", "bob")] == 2
    top = rankings.top_users(peaks, 3, ordered=True).collect()
    assert [(r.channel, r.user, r.msgcount) for r in top] == [
        ("alpha", "ann", 3), ("alpha", "bob", 2), ("alpha", "cy", 1), ("beta", "ann", 1), ("beta", "eve", 1)
    ]


def test_top_words_by_peak(spark):
    windows = metrics.word_frequencies(words.content_words(clean(spark)), "5 minutes")
    peaks = rankings.peak_by(windows, ["channel", "word"], "count")
    top = rankings.top_words(peaks, 5, ordered=True).collect()
    assert [(r.word, r["count"]) for r in top if r.channel == "alpha"] == [
        ("GG", 3), ("Hello", 1), ("World", 1), ("gg!", 1), ("hello", 1)
    ]


def test_null_time_rows_skip_windows_but_count_in_totals(spark):
    rows = [(None, "alpha", "ann", "hi there"), (at("00:00:01"), "alpha", "ann", "hi")]
    df = msg.normalize_messages(messages_df(spark, rows))
    assert metrics.words_per_window(df, "1 minute").collect()[0].wordcount == 1
    assert metrics.user_activity(df).collect()[0].msgcount == 2


def test_null_channel_forms_its_own_group(spark):
    rows = [(None, None, None, None), (None, None, None, None), (at("00:00:01"), None, "x", "yo")]
    df = msg.normalize_messages(messages_df(spark, rows))
    got = as_dict(metrics.user_activity(df), ["channel", "user"], "msgcount")
    assert got == {(None, None): 2, (None, "x"): 1}


def test_stop_words_compare_in_lower_case(spark):
    rows = [(at("00:00:01"), "c", "a", "DON'T Don't don't THE i'm İT it")]
    got = [r.word for r in words.content_words(msg.normalize_messages(messages_df(spark, rows))).collect()]
    assert got == ["i'm", "İT"]


def test_rank_plan_limits_before_shuffle(spark):
    windows = metrics.word_frequencies(words.content_words(clean(spark)), "5 minutes")
    top = rankings.top_words(rankings.peak_by(windows, ["channel", "word"], "count"), 5)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "BatchEvalPython" not in plan and "ArrowEval" not in plan
