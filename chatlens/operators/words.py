"""Word streams: one row per word occurrence of cleaned messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.text import STOP_WORDS, is_stop_word, split_words


def tokenize(messages: DataFrame, carry: tuple[str, ...] = ("timestamp", "channel", "author")) -> DataFrame:
    """Cleaned messages -> one row per non-empty space-separated word.

    Case, punctuation and repeats are kept as typed; empty and blank messages
    yield no row.  ``carry`` names the message columns kept on each word.
    """
    return (
        messages.select(*carry, F.explode(split_words(F.col("content"))).alias("word"))
        .where(F.col("word") != "")
    )


def drop_stop_words(words: DataFrame, stop_words: tuple[str, ...] | list[str] = STOP_WORDS) -> DataFrame:
    """Keep words whose lower-case form is not a stop word; the kept word keeps its case."""
    return words.where(~is_stop_word(F.col("word"), stop_words))


def content_words(messages: DataFrame, stop_words: tuple[str, ...] | list[str] = STOP_WORDS) -> DataFrame:
    """The words the rankings count: tokens of cleaned messages minus stop words."""
    return drop_stop_words(tokenize(messages), stop_words)
