"""SimHash groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from commentsense.llm import near_duplicates as N
from commentsense.llm.components import connected_components


def _groups(values: list[int], distance: int) -> list[int]:
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(values):
            for j, y in enumerate(values):
                if (x ^ y).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def _plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_brute_force(make_docs):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(400)]
    texts = [None, "", " \n", "One", "one", "a b c d", "É a\x1cb", "x " * 5000]
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randrange(0, 4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    prints = [_plain_simhash(t) for t in texts]
    rows = N.near_duplicate_groups(make_docs(texts, fingerprint="clash", node=1, a=2)).collect()
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows}
    assert got == dict(enumerate(zip(prints, _groups(prints, 4))))
    assert len({c for _, c in got.values()}) < len(texts) - 10


def test_equal_bytes_are_tallied_by_position():
    rng = random.Random(4)
    pairs = [(a := rng.getrandbits(64), a ^ sum(rng.choice([0, 0, 1, 128, 255]) << (8 * p) for p in range(8))) for _ in range(500)]
    a, b = (np.array(side, np.uint64) for side in zip(*pairs))
    expected = [sum(x == y for x, y in zip(p.to_bytes(8), q.to_bytes(8))) for p, q in pairs]
    assert N.shared_bytes(a ^ b).tolist() == expected


@pytest.mark.parametrize("crowd", [5, 90])
def test_links_join_every_near_pair(spark, crowd):
    rng = random.Random(crowd)
    values = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(crowd):
            flips = rng.sample(range(64), rng.randrange(0, 7))
            values.add(centre ^ sum(1 << f for f in flips))
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(v, i) for i, v in enumerate(signed)], "fingerprint long, node long")
    found = {r.node: r.component for r in connected_components(N.near_links(df)).collect()}
    assert [found.get(i, i) for i in range(len(values))] == _groups(values, 4)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(0, 50)] + [(7, 7), (3, 2)]
    df = spark.createDataFrame(chain, "a long, b long")
    found = {r.node: r.component for r in connected_components(df).collect()}
    assert {found.get(i, i) for i in range(61)} == {0}
    assert {found.get(100 + i, 100) for i in range(50)} == {100}


def test_empty_table(make_docs):
    assert N.near_duplicate_groups(make_docs([])).collect() == []
