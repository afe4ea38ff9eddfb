"""Document fingerprints by winnowing, in built-in column functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = r"[^\x20\x09-\x0D]{1,12}"
"""A gram's unit: a word, or each next twelve characters of a longer run."""

_PLACE_BITS = 31


def _slide(df: DataFrame, name: str, width: int, join) -> DataFrame:
    """Fold every window of ``width`` neighbours of array ``name`` with ``join``, doubling the
    part covered each time; an array shorter than the window keeps the folds that fit."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        array = F.col(name)
        rest = F.size(array) - step
        df = df.withColumn(name, F.when(
            rest > 0, F.zip_with(F.slice(array, F.lit(1), rest), F.slice(array, F.lit(step + 1), rest), join)
        ).otherwise(array))
        covered += step
    return df


def winnow(docs: DataFrame, text: str, name: str, gram: int = 4, window: int = 8) -> DataFrame:
    """Add ``name``: the fingerprint of the whole of ``text`` as an array of longs.

    Hashes of ``gram`` neighbouring pieces are built by doubling; of every ``window`` hashes in
    a row the least is chosen, the rightmost where several tie.  An entry holds 32 bits of hash
    above 31 bits of position (see ``hashes`` and ``positions``).  Two texts that share
    ``gram + window - 1`` pieces in a row always share a hash.  Null and empty texts have an
    empty fingerprint; a text too short for a whole gram or window has its parts' entries."""
    pieces = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(PIECE), F.lit(0))
    df = docs.withColumn(name, F.transform(pieces, lambda piece: F.xxhash64(piece)))
    df = _slide(df, name, gram, lambda a, b: F.xxhash64(a, b))
    top = F.lit((1 << _PLACE_BITS) - 1)
    df = df.withColumn(name, F.transform(name, lambda gram_hash, place: F.shiftleft(
        F.shiftrightunsigned(gram_hash, 32), _PLACE_BITS).bitwiseOR(top - place)))
    df = _slide(df, name, window, lambda a, b: F.least(a, b))
    return df.withColumn(name, F.array_distinct(name))


def hashes(fingerprint: str | Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, _PLACE_BITS)))


def positions(fingerprint: str | Column) -> Column:
    """The piece at which each chosen gram starts."""
    top = F.lit((1 << _PLACE_BITS) - 1)
    return F.transform(fingerprint, lambda x: (top - x.bitwiseAND(top)).cast("int"))


def likeness(one: str, other: str) -> Column:
    """Shared part of two arrays of distinct hashes, from 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(one, other))
    total = F.size(one) + F.size(other) - shared
    return F.when(total == 0, F.lit(1.0)).otherwise(shared / total)


def printed(fingerprint: str | Column) -> Column:
    """A fingerprint as text: ``hash:position`` in hex, in order of position."""
    top = F.lit((1 << _PLACE_BITS) - 1)
    return F.array_join(F.transform(fingerprint, lambda x: F.concat(
        F.hex(F.shiftright(x, _PLACE_BITS)), F.lit(":"), F.hex(top - x.bitwiseAND(top)))), " ")
