"""Text expressions: whitespace cleaning, word counting and stop words.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.  No-break
# and ideographic spaces are deliberately not in the set: they stay inside words.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def _load_stop_words() -> tuple[str, ...]:
    text = resources.files("chatlens.functions").joinpath("stop_words.txt").read_text("utf-8")
    return tuple(
        line.strip() for line in text.splitlines() if line.strip() and not line.startswith("#")
    )


STOP_WORDS: tuple[str, ...] = _load_stop_words()


def clean_content(content: Column) -> Column:
    """Collapse each whitespace run to one space and strip the ends."""
    return F.trim(F.regexp_replace(content, WHITESPACE_RUN, " "))


def word_count(clean: Column) -> Column:
    """Pieces of cleaned content split at each space: 1 plus its spaces.

    Empty content counts 1 and null content gives null.  Counting spaces avoids
    building an array per message.
    """
    spaces = F.length(clean) - F.length(F.replace(clean, F.lit(" "), F.lit("")))
    return (spaces + F.lit(1)).cast("int")


def split_words(clean: Column) -> Column:
    """The space-separated pieces of cleaned content, as an array."""
    return F.split(clean, " ")


def is_stop_word(word: Column, stop_words: tuple[str, ...] | list[str] = STOP_WORDS) -> Column:
    """True when the word's lower-case form is a stop word (a hash-set lookup)."""
    return F.lower(word).isin(list(stop_words))
