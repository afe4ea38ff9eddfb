"""A small corpus with odd rows.  All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, score double, cluster long"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("ba ko lu mi né ta ri".split()) for _ in range(rng.randint(1, 4))) for _ in range(words))


def rows() -> list[tuple]:
    """Documents whose extra columns bear the names of results, with nulls, copies and long runs."""
    base, shared = sentence(1, 120), sentence(2, 70)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), None, "", "   \n", "a" * 900, "ab" * 300, "one", sentence(3, 9000),
             f"{sentence(4, 80)} {shared} {sentence(5, 30)}", f"{sentence(6, 20)}\n{shared}", "É" * 150 + " é ∑"]
    texts += [sentence(10 + i, 20 + i % 50) for i in range(120)]
    found = [(i, text, None if i % 7 else "en", [None, "", "web", "news"][min(i % 5, 3)], None if i % 3 else len(text or ""), 5, 0.5, 1)
             for i, text in enumerate(texts)]
    return [*found, found[10], found[10]]


def docs(spark, some=None):
    return spark.createDataFrame(rows() if some is None else some, SCHEMA)
