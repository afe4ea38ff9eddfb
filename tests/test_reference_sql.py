"""Every query with reference SQL returns exactly the rows the SQL states; where
the query fixes an order, the order matches too."""

from __future__ import annotations

import pytest

from chatlens.plans import queries as Q
from chatlens.plans import reference_sql
from chatlens.plans import streams as S
from tests.compare import assert_same_rows, duck_rows, spark_rows

ORDERED = {
    "peak_word_rate",
    "top_users",
    "top_words",
    "top_users_by_total",
    "top_words_by_total",
    "word_count_series",
    "word_leaderboard",
    "user_leaderboard",
    "global_top_words",
}


@pytest.mark.parametrize("name", reference_sql.names())
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_query_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    query = getattr(Q, name, None) or getattr(S, name)
    actual = spark_rows(query(spark, root))
    expected = duck_rows(root, reference_sql.load(name))
    assert_same_rows(actual, expected, ordered=name in ORDERED, context=f"{name}@{folder}")
