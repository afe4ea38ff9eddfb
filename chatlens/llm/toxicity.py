"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon, learnt from labelled rows, says which words insult.  Small transducers then read a
clause's telling words in turn: each rewrites the symbols that concern it, and their composition
is one table of states.  A matched clause thus counts as a plain or an aimed insult or threat,
as a denied one or as reported speech, each with a weight of its own."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import saved

#: Words of the grammar in English, German, French and Spanish.
CUES = {
    "target": "you your you're u he she they him her them du dich dir ihr euch tu toi vous te tú vosotros usted ustedes",
    "negation": "not never isn't aren't don't nicht kein keine niemals jamais pas ningún nunca jamás",
    "report": "said says wrote called quote quoted sagte schrieb nannte zitat disait écrit citation dijo escribió llamó cita",
    "threat": "kill hurt murder destroy töten umbringen verletzen tuer frapper matar golpear",
}
KINDS = ("insult", "aimed", "denied", "reported", "threat")
PRIOR = np.array([1.0, 1.3, 0.6, 0.6, 1.0])
_TOKENS = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.!?;:\n]")
_CLAUSE_END = "."
STEMS = range(3, 7)


class Transducer(NamedTuple):
    """Moves by (state, symbol) to (state, symbol put out); others pass unchanged.  It starts in 0."""

    moves: Mapping[tuple[int, str], tuple[int, str]]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.moves.get((state, symbol), (state, symbol))


def _marks(cue: str, changes: Mapping[str, str]) -> Transducer:
    """After ``cue``, rewrites symbols as ``changes`` says until the clause ends."""
    moves = {(0, cue): (1, cue), (1, _CLAUSE_END): (0, _CLAUSE_END)}
    return Transducer(moves | {(1, old): (1, new) for old, new in changes.items()})


THREAT = Transducer({(0, "threat"): (1, "intent"), (1, "target"): (0, "threat"), (1, _CLAUSE_END): (0, _CLAUSE_END)})
TARGET = _marks("target", {"insult": "aimed"})
NEGATION = _marks("negation", {"insult": "denied", "aimed": "denied", "threat": "denied"})
REPORT = _marks("report", {"insult": "reported", "aimed": "reported", "threat": "reported"})


def compose(*transducers: Transducer) -> dict[tuple[int, str], tuple[int, str]]:
    """One table for transducers that each read what the one before puts out."""
    symbols = [*CUES, "insult", _CLAUSE_END]
    numbers, table = {(0,) * len(transducers): 0}, {}
    for states in (waiting := [*numbers]):
        for symbol in symbols:
            after, out = [], symbol
            for transducer, state in zip(transducers, states, strict=True):
                state, out = transducer.step(state, out)
                after.append(state)
            if (key := tuple(after)) not in numbers:
                numbers[key] = len(numbers)
                waiting.append(key)
            table[numbers[states], symbol] = numbers[key], out
    return table


GRAMMAR = compose(THREAT, TARGET, NEGATION, REPORT)


class Lexicon(dict):
    """The grammar's symbol and weight of each word, remembered for words met before."""

    def __init__(self, stems: Mapping[str, float]) -> None:
        super().__init__()
        self.stems = stems
        self.cues = {word: (symbol, 1.0) for symbol, words in CUES.items() for word in words.split()}
        self.cues |= {mark: (_CLAUSE_END, 0.0) for mark in ".!?;:\n"}

    def __missing__(self, word: str) -> tuple[str, float] | None:
        if len(self) > 300_000:
            self.clear()
        weight = max((self.stems.get(stem, 0.0) for stem in stems(word)), default=0.0)
        self[word] = found = ("insult", weight) if weight else self.cues.get(word)
        return found


def stems(word: str) -> list[str]:
    """The word with an end mark, and its first letters."""
    return [word + "$", *(word[:n] for n in STEMS if n <= len(word))]


def clause_weights(text: str, lexicon: Lexicon) -> np.ndarray:
    """The weight that the grammar finds of each kind in a whole text."""
    state, found = 0, dict.fromkeys(KINDS, 0.0)
    for symbol, weight in filter(None, map(lexicon.__getitem__, _TOKENS.findall(text.lower()))):
        state, out = GRAMMAR[state, symbol]
        if out in found:
            found[out] += weight
    return np.array([*found.values()])


class Model(NamedTuple):
    stems: dict[str, float]
    weights: np.ndarray
    bias: float


def fit(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> Model:
    """Learn from ``labels`` (``doc_id``, ``toxic``), from at most ``rows`` of them, picked by hash.

    A word or stem enters the lexicon if it marks toxic texts so clearly that chance would
    hardly produce it among all stems tried.  Copies of a text count once."""
    picked = labels.where("toxic is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    picked = picked.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    sample = saved(sample.groupBy(F.xxhash64("text").alias("copy")).agg(F.max_by("text", "doc_id").alias("text"), F.max_by("toxic", "doc_id").alias("toxic")))
    totals = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Model({}, PRIOR, -3.0 if clean else 0.0)

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                words = set(_TOKENS.findall(text.lower()))
                counts[label].update({stem for word in words for stem in stems(word)})
        every = [*(counts[0] | counts[1])]
        yield pd.DataFrame({"stem": every, "clean": [counts[0][s] for s in every], "toxic": [counts[1][s] for s in every]})

    seen = sample.mapInPandas(count, "stem string, clean long, toxic long").groupBy("stem").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = toxic / (toxic + clean)
    both = F.col("toxic") + F.col("clean")
    gain = F.col("toxic") * F.log(F.col("toxic") / (both * share))
    gain += F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0.0)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    telling = seen.where("toxic > 2").withColumns({"gain": gain, "odds": odds}).where("gain > 12 and odds > 2.5")
    lexicon = {row.stem: row.odds for row in telling.select("stem", "odds").collect()}

    found = sample.select(clauses("text", lexicon).alias("found"), "toxic").toArrow().to_pandas()
    return Model(lexicon, *_logistic(np.log1p(np.stack(found["found"].to_numpy())), found["toxic"].to_numpy(float)))


def _logistic(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Newton steps for a logistic model whose weights are drawn towards ``PRIOR``."""
    x = np.column_stack([features, np.ones(len(features))])
    prior, pull = np.append(PRIOR, 0.0), np.append(np.ones(len(PRIOR)), 1e-3)
    weights = np.append(PRIOR, -3.0)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - pull * (weights - prior)
        weights = weights + np.clip(np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(pull), slope), -2, 2)
    return np.maximum(weights[:-1], 0.0), float(weights[-1])


def clauses(text: str, lexicon: Mapping[str, float]) -> Column:
    """The weight of each kind of clause in the whole of column ``text``; null text has none."""

    @F.pandas_udf("array<double>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = Lexicon(lexicon)
        for batch in batches:
            yield pd.Series([clause_weights(said or "", words) for said in batch])

    return read(text)


def toxicity(docs: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability, from 0 to 1, that the whole of ``text`` is toxic.

    Null and empty texts get the probability of a text without any matched clause."""
    docs = docs.withColumn(name, clauses(text, model.stems))
    logit = sum((F.log1p(F.col(name)[i]) * float(w) for i, w in enumerate(model.weights)), F.lit(model.bias))
    return docs.withColumn(name, 1 / (1 + F.exp(-logit)))
