"""Channel chatter overlap against a brute-force count of shared chatters.
Channels and authors are made up for the test; two bots chat everywhere."""

from __future__ import annotations

import itertools
import random

import pytest

from chatlens.operators.activity import channel_chatter_overlap
from chatlens.schemas import MESSAGE_SCHEMA
from tests.fixtures import at


def _rows(seed: int):
    rng = random.Random(seed)
    channels = [f"ch{i}" for i in range(9)]
    rows = []
    for bot in ("bot1", "bot2"):
        rows += [(at("00:00:01"), ch, bot, "hi") for ch in channels]
    for i in range(60):
        for ch in rng.sample(channels, rng.randint(1, 4)):
            rows += [(at("00:00:02"), ch, f"u{i}", "yo")] * rng.randint(1, 3)
    rows += [(at("00:00:03"), None, "u1", "x"), (at("00:00:03"), "ch1", None, "x")]
    return rows


def _brute(rows, min_shared):
    members = {}
    for _, ch, au, _ in rows:
        if ch is not None and au is not None:
            members.setdefault(ch, set()).add(au)
    out = set()
    for a, b in itertools.combinations(sorted(members), 2):
        shared = len(members[a] & members[b])
        if shared >= min_shared:
            out.add((a, b, shared, round(shared / len(members[a] | members[b]), 9)))
    return out


@pytest.mark.parametrize("min_shared", [1, 2, 3, 6, 12])
@pytest.mark.parametrize("seed", [1, 2])
def test_overlap_matches_brute_force(spark, seed, min_shared):
    rows = _rows(seed)
    df = channel_chatter_overlap(spark.createDataFrame(rows, MESSAGE_SCHEMA), min_shared)
    got = {(r.channel_a, r.channel_b, r.shared, round(r.jaccard, 9)) for r in df.collect()}
    assert got == _brute(rows, min_shared)
