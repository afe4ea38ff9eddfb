"""Quality rules, hard negatives and periodic runs, against plain recomputation."""

import math
import random
import re
from collections import Counter

import numpy as np

from chatlens.llm import divergence, hard_negatives, periodic_runs
from tests.llm.corpus import docs, rows, sentence

WORD = r"[^\x20\x09-\x0D]+"


def repeated_words(words: list[str]) -> int:
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(grams)
    return len({i + j for i, gram in enumerate(grams) if often[gram] > 1 for j in range(3)})


def test_quality_counts_and_base_rules(spark):
    noise = ["x y z " * 30, "one two three four one two three", "a\n\n a\na\na\x0b\n#*&\n#*&", "É<>|é\x1cé  \t%$ b"]
    made = [*rows(), *((900 + i, text, "xx", None, 1, 1, 1.0, 1) for i, text in enumerate(noise))]
    frame = docs(spark, made)
    judged = divergence.judge_quality(frame, divergence.language_profiles(frame)).collect()
    assert len(judged) == len(made)
    for row in judged:
        text, found = row.document.text or "", row.quality
        words = re.findall(WORD, text)
        lines = Counter(line for line in text.split("\n") if re.search(WORD, line))
        assert found.n_words == len(words) and found.word_chars == sum(map(len, words))
        assert found.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert found.n_dup_lines == sum(lines.values()) - len(lines)
        assert found.n_repeat_words == repeated_words(words), text
        assert found.base_failed == (len(words) < 50 or 100 * found.n_repeat_words > 50 * len(words))
        assert not (found.base_failed and found.kept)
    assert divergence.judge_quality(frame.limit(0), divergence.language_profiles(frame.limit(0))).count() == 0


def test_noise_is_far_from_its_language(spark):
    prose = [" ".join("the of and to".split()[i % 4] + " " + word for i, word in enumerate(sentence(n, 90).split())) for n in range(40)]
    odd = [prose[0].upper(), " | ".join(sentence(90, 150).split()), " ".join(w + "$$" for w in prose[1].split())]
    frame = docs(spark, [(i, text, "en", None, 1, 1, 1.0, 1) for i, text in enumerate(prose + odd)])
    profiles = divergence.language_profiles(frame, common=4)
    found = {row.document.doc_id: row.quality for row in divergence.judge_quality(frame, profiles).collect()}
    assert [i for i in found if not found[i].kept] == [40, 41, 42]

    profile = profiles.where("profile = 'en'").first()
    words = prose[3].split()
    share = [words.count(w) / len(words) for w in profile.words]
    share.append(1 - sum(share))
    middle = [(p + q) / 2 for p, q in zip(share, profile.shares, strict=True)]
    bits = sum(x / 2 * math.log2(x / m) for part in (share, profile.shares) for x, m in zip(part, middle, strict=True) if x > 0)
    assert abs(found[3].word_distance - math.sqrt(max(0, bits - 4 / (8 * 0.6931 * len(words))))) < 1e-6


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    best = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(12, 2 * period):
                best.setdefault((start, stop + period - start), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in best.items())


def test_all_runs_are_found(spark):
    rng, made = random.Random(4), ["", None, " \n", "a " * 11, "a " * 12, "é\x0bb " * 6, "A a " * 9 + "a A " * 9]
    for _ in range(250):
        words = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 150))]
        for _ in range(rng.randint(0, 3)):
            start, period = rng.randrange(len(words)), rng.randint(1, 40)
            for i in range(start + period, min(len(words), start + 4 * period)):
                words[i] = words[i - period]
        made.append("  ".join(words) + "\n")
    frame = docs(spark, [*rows(), *((i, text, None, None, 1, 1, 1.0, 1) for i, text in enumerate(made))])
    found = periodic_runs.periodic_runs(frame).collect()
    assert len(found) == len(rows()) + len(made)
    for row in found:
        words = re.findall(WORD, row.document.text or "")
        runs = plain_runs(words) if len(words) < 2000 else []
        assert [tuple(run) for run in row.runs] == sorted(runs, key=lambda run: (run[0], run[2])), row.document.text
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)
    assert periodic_runs.periodic_runs(frame.limit(0)).count() == 0


def test_hard_negatives_are_exact(spark):
    rng, far = np.random.default_rng(6), 1 << 60
    vectors = [[float(x) for x in row] for row in rng.integers(-3, 5, (300, 5)) / 4]
    made = [(far + i, vector, i % 3) for i, vector in enumerate(vectors)]
    odd = [(None, vectors[0], 1), (far + 900, None, 1), (far + 901, vectors[1], None), (far + 902, [float("nan")] * 5, 1),
           (far + 903, [1.0, None, 1.0, 1.0, 1.0], 1), (far + 904, [0.0] * 5, 1), (far + 905, [1.0], 2), (far + 906, [], 2), made[4]]
    frame = hard_negatives.labelled_vectors(spark.createDataFrame(made + odd, "vec_id long, embedding array<float>, label int"))
    found = hard_negatives.mine_hard_negatives(frame.where("vec_id % 20 = 4"), frame, rows_per_block=70).collect()

    sound = {i: (np.floor(np.array(v) * 256).astype(int), label) for i, v, label in [*made, odd[5]]}
    expected = set()
    for anchor, (vector, label) in sound.items():
        if anchor % 20 == 4:
            scores = sorted((-int(vector @ other), i, of) for i, (other, of) in sound.items() if i != anchor)
            for score, positive, _ in [row for row in scores if row[2] == label][:5]:
                fit = [row for row in scores if row[2] != label and 30 * -score <= 100 * -row[0] <= 90 * -score][:10]
                expected |= {(anchor, positive, rank, i, -score, -low) for rank, (low, i, _) in enumerate(fit, 1)}
    assert expected and {tuple(row) for row in found} == expected and len(found) == len(expected)
    assert hard_negatives.mine_hard_negatives(frame.limit(0), frame.limit(0)).count() == 0
