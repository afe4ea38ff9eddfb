"""Byte-level BPE token ids from a public tokenizer file."""

from __future__ import annotations

import json
import os
from functools import cache

import tiktoken

#: How this vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _printable_bytes() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character: those that print
    stand for themselves, the others take the code points from 256 on, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a tokenizer file, loaded once a process.

    It gives the ids that the file's own library gives, several times faster."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    to_byte = _printable_bytes()
    ranks = {
        bytes(to_byte[c] for c in token): number
        for token, number in content["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(path: str, text: str) -> list[int]:
    """Ids of ``text``; the vocabulary's special tokens count as such where they stand in it."""
    tokens = encoder(path)
    if any(mark in text for mark in tokens.special_tokens_set):
        return tokens.encode(text, allowed_special="all")
    return tokens.encode_ordinary(text)
