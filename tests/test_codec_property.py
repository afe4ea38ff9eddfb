"""Encoding then decoding gives back any message, whatever its text.
The generated messages are made up for the test."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chatlens.operators import messages as msg
from chatlens.schemas import MESSAGE_SCHEMA

TEXT = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",)),
    max_size=40,
)
TIMES = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
    lambda t: t.replace(microsecond=0)
)
ROWS = st.lists(
    st.tuples(st.none() | TIMES, st.none() | TEXT, st.none() | TEXT, st.none() | TEXT), min_size=1, max_size=60
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_round_trip_property(spark, rows):
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    back = msg.decode_messages(msg.encode_messages(df))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
