"""Column expressions shared by the operators: text cleaning and wire codecs."""

from chatlens.functions.text import (
    STOP_WORDS,
    clean_content,
    is_stop_word,
    split_words,
    word_count,
)
from chatlens.functions.wire import encode_payload

__all__ = [
    "STOP_WORDS",
    "clean_content",
    "encode_payload",
    "is_stop_word",
    "split_words",
    "word_count",
]
