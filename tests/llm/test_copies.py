"""Copies, near copies, repeated passages and fingerprints against brute force."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from chatlens.llm import near_duplicates, repeated_passages, winnowing
from tests.llm.corpus import docs, rows, sentence


def shingles(text: str) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_clusters_are_what_links_connect(spark):
    chain, words = [], sentence(50, 200).split()
    for step in range(12):  # each is near the next, the ends are far apart
        words[step * 16] = f"edit{step}"
        chain.append((1000 + step, " ".join(words), "en", "web", 1, 1, 1.0, 1))
    every = rows() + chain
    found = {row.doc_id: row.cluster for row in near_duplicates.near_duplicates(docs(spark, every)).collect()}
    sets, parent = {row[0]: shingles(row[1]) for row in every}, {row[0]: row[0] for row in every}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    assert found == {i: root(i) for i in sets}
    assert found[1] == found[2] == 0 and found[1011] == 1000 and found[4] == 4


def test_registers_agree_with_the_similarity():
    one, other = np.arange(1, 81, dtype=np.uint64), np.arange(21, 101, dtype=np.uint64)
    a, b = np.tile([1.0, 3.0], 40), np.tile([1.0, 3.0], 40)
    mixed = near_duplicates.mix(np.concatenate([one, other]))
    sketch = near_duplicates.prob_min_hash(np.repeat([0, 1], 80), mixed, np.concatenate([a, b]), 2, 6000)
    exact = near_duplicates.probability_jaccard(one, a, other, b)
    assert abs((sketch[0] == sketch[1]).mean() - exact) < 0.03
    assert abs(exact - 0.6) < 1e-9


def test_differing_parities_pass_over_no_link(spark):
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in rng.integers(0, 10**6, 400)]
    texts = []  # made-up words, with more and more of them replaced, and some texts that repeat a part
    for changed in range(0, 24):
        row = list(base)
        for place in rng.integers(0, 400, changed):
            row[place] = f"x{rng.integers(0, 10**6)}"
        texts.append(" ".join(row + row[:100] * (changed % 3)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    signs = near_duplicates.parities(docs).orderBy("node").collect()
    bits = np.frombuffer(b"".join(row.signs for row in signs), np.uint64).reshape(len(signs), -1)
    sizes = np.array([[row["size"] for row in signs], [row.repeats for row in signs]])
    apart = near_duplicates.likely_links(bits, bits, sizes, sizes, 0.8, final=True)
    passed = {(int(i), int(j)) for i, j in zip(*np.nonzero(apart < np.inf), strict=True) if i < j}
    sides = docs.toDF("one", "text_one").join(docs.toDF("other", "text_other"), F.col("one") < F.col("other"))
    linked = {(r.one, r.other) for r in near_duplicates.similarities(sides).where("similarity >= 0.8").collect()}
    assert linked and linked <= passed
    assert len(passed) < 24 * 23 // 2


def test_split_buckets_compare_all_their_members(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    rng, base, made = random.Random(8), sentence(70, 100).split(), []
    for i in range(60):  # copies with one to five changed words: some are linked only by a chain
        row = list(base)
        for place in rng.sample(range(100), 1 + i % 5):
            row[place] = f"new{i}x{place}"
        made.append((i, " ".join(row), None, None, 1, 1, 1.0, 1))
    sets = [{tuple(row[1].split()[i:i + 5]) for i in range(96)} for row in made]
    cluster = list(range(60))
    for _ in range(60):
        cluster = [min(cluster[j] for j in range(60) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])) for i in range(60)]
    found = {row.doc_id: row.cluster for row in near_duplicates.near_duplicates(docs(spark, made)).collect()}
    assert found == dict(enumerate(cluster)) and 1 < len(set(cluster)) < 60


def test_further_links_join_clusters(spark):
    links = lambda *pairs: spark.createDataFrame(pairs, "one long, other long")
    first = [(1, 2), (2, 3), (5, 6), (8, 9)]
    more = [(3, 6), (4, 9), (20, 21), (1, 5), (4, 9)]
    found = near_duplicates.joined_clusters(near_duplicates.components(links(*first)), links(*more))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, near_duplicates.components(links(*first, *more)).collect()))
    assert {row.node: row.cluster for row in found.collect()} == {1: 1, 2: 1, 3: 1, 5: 1, 6: 1, 4: 4, 8: 4, 9: 4, 20: 20, 21: 20}


def match_brute_force(spark, every, length=200):
    texts = [(row[1] or "").encode() for row in every]
    starts = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    found = repeated_passages.remove_repeats(docs(spark, every), length).select("document.doc_id", "cut.*").collect()
    expected = Counter()
    for row, text in zip(every, texts, strict=True):
        gone = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - length + 1):
            if starts[text[i:i + length]] > 1:
                gone[i + 1:i + length + 1] = True
        kept = bytes(b for b, out in zip(text, gone[1:], strict=False) if not out)
        expected[row[0], kept, len(text), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum())] += 1
    assert Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found) == expected


def test_repeats_match_brute_force(spark):
    match_brute_force(spark, rows())


def test_no_bucket_grows_with_a_common_line(spark):
    line, texts = sentence(400, 30)[:150], []  # made up: one line in many surroundings, some of which repeat
    for i in range(3000):
        before, after = sentence(10_000 + i - i % 50 // 49, 20)[:90], sentence(20_000 + i - i % 70 // 69, 20)[:90]
        texts.append(f"{before} {line} {after}")
    texts[7] = texts[8] = texts[9] * 2
    every = [(i, text, "en", "web", 1, 1, 1.0, 1) for i, text in enumerate(texts)]
    match_brute_force(spark, every)

    whole = docs(spark, every).withColumn("content", F.xxhash64("text"))
    seeds = repeated_passages.repeated_seeds(whole, 200)
    assert seeds.agg(F.max("runs")).first()[0] > repeated_passages.MANY
    found = repeated_passages.candidate_stretches(whole, 200, repeated_passages.seed_filter(seeds), repeated_passages.frequent_seeds(seeds))
    sizes = found.where("bytes is not null").groupBy("seed").count()
    assert sizes.agg(F.max("count")).first()[0] <= repeated_passages.MANY


def test_whole_characters_leave_valid_text(spark):
    twice = [(i, "x" * i + "é" * 101 + "é" * i, "fr", "web", 1, 1, 1.0, 1) for i in (1, 2)]
    cut = repeated_passages.remove_repeats(docs(spark, twice), 201, whole_characters=True)
    assert all(bytes(row.kept).decode() is not None for row in cut.select("cut.kept").collect())


def test_winnowing_keeps_its_guarantee(spark):
    shared = sentence(70, 11)
    pair = [(i, f"{sentence(80 + i, 40)} {shared} {sentence(90 + i, 40)}") for i in range(2)]
    both = winnowing.winnow(spark.createDataFrame(pair, "doc_id long, text string"), "text", "print").withColumn("h", winnowing.hashes("print"))
    one, other = (set(row.h) for row in both.collect())
    assert one & other


def test_fingerprints_of_odd_texts(spark):
    found = winnowing.winnow(docs(spark), "text", "print").withColumn("h", winnowing.hashes("print"))
    found = found.select("doc_id", "print", "h", winnowing.positions("print").alias("at"), winnowing.likeness("h", "h").alias("self"), F.col("text")).collect()
    by_text = {}
    for row in found:
        assert row.self == 1.0 and row.at == sorted(row.at)
        assert bool(row.print) == bool((row.text or "").strip())
        assert by_text.setdefault(row.text, row.print) == row.print


def test_empty_tables(spark):
    none = docs(spark, [])
    assert near_duplicates.near_duplicates(none).count() == repeated_passages.remove_repeats(none).count() == 0
