"""Query parameters against brute-force filters of the parameterless results."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from chatlens.plans import queries as Q
from tests.compare import spark_rows

UNTIL = dt.datetime(2024, 6, 14, 20, 0, 0)


def test_series_trailing_range(spark, sf01):
    everything = spark_rows(Q.word_count_series(spark, sf01))
    recent = spark_rows(Q.word_count_series(spark, sf01, until="2024-06-14 20:00:00"))
    start = UNTIL - dt.timedelta(minutes=30)
    assert recent == [r for r in everything if start <= r[1] <= UNTIL]
    assert recent


@pytest.mark.parametrize("query", [Q.word_leaderboard, Q.user_leaderboard])
def test_leaderboard_for_one_channel(spark, sf01, query):
    everything = spark_rows(query(spark, sf01))
    one = spark_rows(query(spark, sf01, channel="rivenvault"))
    assert one == [r for r in everything if r[0] == "rivenvault"]
    assert one


def _directory(root):
    con = duckdb.connect()
    rows = con.execute(
        f"select stream_id, user_login, user_name, game_id, language, viewer_count "
        f"from read_parquet('{root}/live_streams.parquet')"
    ).fetchall()
    con.close()
    best = {}
    for row in rows:
        if row[1] not in best or row[5] > best[row[1]][5]:
            best[row[1]] = row
    return list(best.values())


@pytest.mark.parametrize("game_id,language,first", [(None, None, 20), (771203, "en", 10), (771203, None, 3), (None, "en", 5)])
def test_channel_selection_brute_force(spark, sf01, game_id, language, first):
    listed = [
        r for r in _directory(sf01)
        if (game_id is None or r[3] == game_id) and (language is None or r[4] == language)
    ]
    listed.sort(key=lambda r: (-r[5], r[2].encode("utf-8")))
    expected = [(r[1], r[2], r[5]) for r in listed[:first]]
    got = [tuple(r) for r in Q.channel_selection(spark, sf01, game_id, language, first).collect()]
    assert sorted(got) == sorted(expected)


def test_selected_messages_without_filters(spark, sf01):
    chosen = {r.user_login for r in Q.channel_selection(spark, sf01, None, None, 20).collect()}
    got = spark_rows(Q.selected_channel_messages(spark, sf01, None, None, 20))
    everything = spark_rows(Q.chat_messages(spark, sf01))
    assert sorted(got, key=repr) == sorted([r for r in everything if r[1] in chosen], key=repr)


@pytest.mark.parametrize("min_repeats", [1, 2, 3])
def test_spam_threshold(spark, sf01, min_repeats):
    all_groups = spark_rows(Q.spam_repeats(spark, sf01, 1))
    got = spark_rows(Q.spam_repeats(spark, sf01, min_repeats))
    assert sorted(got, key=repr) == sorted([r for r in all_groups if r[3] >= min_repeats], key=repr)


@pytest.mark.parametrize("lookback,factor,min_words", [(10, 3.0, 20), (5, 2.0, 5), (1, 1.5, 1)])
def test_word_rate_spikes_brute_force(spark, sf01, lookback, factor, min_words):
    per_minute = {}
    for r in Q.words_per_minute(spark, sf01).collect():
        if r.channel is not None and r.wordcount is not None:
            per_minute.setdefault(r.channel, {})[r.timestamp] = r.wordcount
    expected = set()
    for channel, minutes in per_minute.items():
        for ts, count in minutes.items():
            before = sum(
                minutes.get(ts - dt.timedelta(minutes=k), 0) for k in range(1, lookback + 1)
            )
            average = before / lookback
            full = ts - min(minutes) >= dt.timedelta(minutes=lookback)
            if full and count >= min_words and count >= factor * average:
                expected.add((channel, ts, count, round(average, 9)))
    got = {
        (r.channel, r.timestamp, r.wordcount, round(r.trailing_avg, 9))
        for r in Q.word_rate_spikes(spark, sf01, lookback, factor, min_words).collect()
    }
    assert got == expected
