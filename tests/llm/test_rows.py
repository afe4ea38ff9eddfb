"""Mixing, shards and packing: what each row gets, against plain recomputation."""

import os
import re
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from chatlens.llm import mixing, packing, sharding
from tests.llm.corpus import docs, rows


def test_mix_meets_targets_and_limits(spark):
    mixed = mixing.mix_sources(docs(spark))
    found = mixed.select("document.*", "copies", mixed["size"].alias("words"), "source_size", "target").collect()
    assert len(found) == len(rows())
    taken, sizes, targets = defaultdict(int), defaultdict(int), {}
    for row in found:
        assert row.words == len(re.findall(r"[^\x20\x09-\x0D]+", row.text or ""))
        assert 0 <= row.copies <= 2
        taken[row.source] += row.words * row.copies
        sizes[row.source] += row.words
        targets[row.source] = row.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source]
        assert abs(taken[source] - target) <= max([row.words for row in found if row.source == source])


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    found = {row.source: row.target for row in mixing.target_sizes(sizes).collect()}
    assert found == {"a": 20.0, "b": pytest.approx(2995 * 2 / 3), "c": pytest.approx(2995 / 3), None: 0.0}


def test_copies_repeat_whole_rows(spark):
    mixed = mixing.mix_sources(docs(spark))
    copies = mixed.selectExpr("sum(copies)").first()[0]
    again = mixing.take_copies(mixed)
    assert again.columns == docs(spark).columns and again.count() == copies


def test_cuts_are_minimal():
    assert sharding.smallest_capacity([5, 5, 5, 5], 2) == 10
    assert sharding.cut_points([1, 1, 1, 9, 1, 1], 3) == [3, 4, 6]
    assert sharding.cut_points([], 2) == [0, 0]


def test_shards_keep_equal_texts_and_fill_slots(spark):
    found = sharding.shard_documents(docs(spark), 5).collect()
    texts = {row[0]: row[1] for row in rows()}
    homes, slots, sizes = defaultdict(set), defaultdict(list), defaultdict(int)
    for row in found:
        text = texts[row.doc_id]
        assert row.size == len((text or "").encode()) + 16 and row.text_crc32 == zlib.crc32((text or "").encode())
        homes[text].add(row.shard)
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(len(shards) == 1 for shards in homes.values())
    assert all(sorted(taken) == [*range(len(taken))] for taken in slots.values())
    assert set(slots) <= set(range(5)) and len(found) == len(rows())


def test_packing_loses_no_token(spark):
    layout = packing.pack_documents(docs(spark), 256)
    file = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, texts = defaultdict(int), [row[1] or "" for row in rows()]
    for text in texts:
        expected[len(file.encode(text, add_special_tokens=False).ids) + 1] += 1
    found, sequences, whole = layout.collect(), defaultdict(list), defaultdict(int)
    for row in found:
        assert 0 < row.length <= 256 and (row.piece == 0 or row.length == 256)
        sequences[row.sequence_id].append((row.offset, row.length))
        whole[row.doc_id] += row.length
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    total = sum(n * count for n, count in expected.items())
    assert sum(whole.values()) == total
    assert len(sequences) <= 1.03 * total / 256 + 1


def test_sequences_hold_the_ids(spark):
    some = docs(spark, rows()[:12])
    layout = packing.pack_documents(some, 128)
    ids = {row.sequence_id: row.ids for row in packing.fill_sequences(some, layout, 128).collect()}
    file = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    back = defaultdict(list)
    for row in sorted(layout.collect(), key=lambda row: (row.doc_id, row.piece)):
        assert row.start == len(back[row.doc_id])
        back[row.doc_id] += ids[row.sequence_id][row.offset:row.offset + row.length]
    for doc_id, text, *_ in rows()[:12]:
        assert back[doc_id] == [*file.encode(text or "", add_special_tokens=False).ids, 0]


def test_empty_tables(spark):
    none = docs(spark, [])
    assert mixing.mix_sources(none).count() == sharding.shard_documents(none).count() == packing.pack_documents(none).count() == 0
