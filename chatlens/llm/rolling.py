"""Blocks of whole texts as bytes, and hashes of any stretch of them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Block(NamedTuple):
    """Some rows of a batch and their texts' bytes; text i is ``data[starts[i]:starts[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    starts: np.ndarray


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 1 << 20, most: int = 1000) -> Iterator[Block]:
    """Whole texts in blocks of about ``limit`` bytes and ``most`` rows; a longer text is a block of its own."""
    for rows in (batch.slice(start, most) for batch in batches for start in range(0, len(batch), most)):
        texts = pc.fill_null(rows.column(column), "").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(ends, ends[low] + limit, "right")) - 1)
            yield Block(rows.slice(low, high - low), data[ends[low]:ends[high]], ends[low:high + 1] - ends[low])
            low = high


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    out = []
    for base in (_BASE, _INVERSE):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Hashes of stretches of ``data`` from one running sum; equal bytes give equal hashes."""

    def __init__(self, data: np.ndarray) -> None:
        self.forward, self.back = _powers(1 << max(20, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUE[data] * self.forward[:len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.back[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every stretch of ``width`` bytes."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.back[:n]) if n > 0 else np.empty(0, np.uint64)


class Words(NamedTuple):
    """Words of a block: runs of bytes other than ASCII white space, within one text."""

    hashes: np.ndarray
    texts: np.ndarray
    counts: np.ndarray


def words(block: Block) -> Words:
    """Hashes of all words with A-Z in lower case, the text of each, and the words per text."""
    data = LOWER[block.data]
    if not len(data):
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(block.starts) - 1, np.int64))
    solid = ~SPACE[data]
    joint = np.zeros(len(data) + 1, bool)  # before a byte: both neighbours in one word
    joint[1:-1] = solid[1:] & solid[:-1]
    joint[block.starts] = False
    begins, ends = np.flatnonzero(solid & ~joint[:-1]), np.flatnonzero(solid & ~joint[1:]) + 1
    texts = np.searchsorted(block.starts, begins, "right") - 1
    return Words(Rolling(data).spans(begins, ends), texts, np.bincount(texts, minlength=len(block.starts) - 1))
