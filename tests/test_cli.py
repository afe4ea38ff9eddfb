"""Command-line parsing helpers (no Spark session needed)."""

from __future__ import annotations

import pytest

from chatlens import cli
from chatlens.plans import queries, streams


def test_options_split_on_first_equals():
    assert cli._options(["a=1", "spark.x=y=z", "flag="]) == {"a": "1", "spark.x": "y=z", "flag": ""}
    assert cli._options(None) == {}


def test_named_queries_resolve_in_both_modules():
    assert cli._named_query("top_words") is queries.top_words
    assert cli._named_query("live_word_totals_serving") is streams.live_word_totals_serving


def test_unknown_query_exits():
    with pytest.raises(SystemExit):
        cli._named_query("no_such_query")


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    out = capsys.readouterr().out
    for command in ("live", "batch", "batch-archive", "query"):
        assert command in out
