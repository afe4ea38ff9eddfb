"""Reference SQL for DuckDB that states what a named query returns.

Each ``<name>.sql`` file beside the query code computes the same rows as the query of that name
over the same tables registered as views under their own names, with times
returned as UTC ``TIMESTAMP`` values.  The tests compare each query with it.
"""

from __future__ import annotations

from importlib import resources

from chatlens.functions.text import STOP_WORDS


def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def stop_word_list() -> str:
    """The stop words as a SQL list of string literals."""
    return ", ".join(_sql_literal(w) for w in STOP_WORDS)


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("chatlens.plans")
    return sorted(
        p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def _read(name: str) -> str:
    return resources.files("chatlens.plans").joinpath(f"{name}.sql").read_text("utf-8")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def load(name: str) -> str:
    """The reference SQL of query ``name``, ready to run.

    ``{stop_words}`` expands to the stop-word list and ``{decoded_wire}`` to the
    shared common table expression that decodes topic records, ``{decoded_week}`` to the same over
    the week's topic, and ``{archived_windows}`` to the counts of all closed windows.
    """
    text = _read(name)
    if "{archived_windows}" in text:
        text = text.replace("{archived_windows}", _strip_comments(_read("_archived_windows")))
    if "{decoded_wire}" in text or "{decoded_week}" in text:
        decoded = _strip_comments(_read("_decoded_wire"))
        text = text.replace("{decoded_wire}", decoded).replace("{decoded_week}", decoded.replace("from chat_wire", "from chat_wire_week"))
    return text.replace("{stop_words}", stop_word_list())


def all_sql() -> dict[str, str]:
    """Every query name with its reference SQL."""
    return {name: load(name) for name in names()}
