"""The trie's nodes against a plain table of all beginnings; the conversations are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from commentsense.llm.conversation_trie import conversation_trie, shared_beginnings, two_fattest


def plain(talks: dict[int, tuple]) -> dict[tuple, tuple]:
    """Figures of every beginning: (smallest, parent's smallest, members, children, leaves, saved words)."""
    members = defaultdict(set)
    for conv, path in talks.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
    kids = {p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p] for p in members}
    out = {}
    for path in sorted(members, key=len, reverse=True):
        words = len(path[-1][1].split()) if path else 0
        leaves = sum(out[q][4] for q in kids[path]) or 1
        saved = (len(members[path]) - 1) * words + sum(out[q][5] for q in kids[path])
        above = min(members[path[:-1]]) if path else None
        out[path] = (min(members[path]), above, len(members[path]), len(kids[path]), leaves, saved)
    return out


@pytest.mark.parametrize("batch_turns", [5, 200_000])
def test_equals_plain_trie(spark, batch_turns):
    rng = random.Random(11)
    turn = lambda: (rng.choice("ua"), rng.choice(["hi", "hi there", "", "so be it"]))
    talks = {}
    for conv in rng.sample(range(1000), 150):
        base = talks[rng.choice(list(talks))] if talks and rng.random() < 0.8 else ()
        talks[conv] = base[: rng.randrange(len(base) + 1)] + tuple(turn() for _ in range(rng.choice([0, 0, 1, 2, 9])))
    rows = [(c, i, r or None, t or None, 1) for c, path in talks.items() for i, (r, t) in enumerate(path)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(3)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    nodes, ends = conversation_trie(turns, ids, batch_turns=batch_turns)
    nodes, ends = {r.node: r for r in nodes.collect()}, {r.conv: r.node for r in ends.collect()}
    want = plain(talks)
    assert len(nodes) == len(want) and set(ends) == set(talks)
    for conv, path in talks.items():
        node = nodes[ends[conv]]
        while True:
            assert node.depth == len(path)
            assert (node.conv, node.parent_conv, node.n_convs, node.n_children, node.n_leaves, node.saved_words) == want[path]
            if not path:
                break
            node, path = nodes[node.parent], path[:-1]


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(None, 0, "u", "x"), (2, 1, "u", "b"), (2, None, "u", "a"), (5, 0, "u", "a")], schema)
    nodes, _ = conversation_trie(turns)
    assert sorted((r.depth, r.conv, r.n_convs) for r in nodes.collect()) == [(0, 2, 2), (1, 2, 2), (2, 2, 1)]
    assert conversation_trie(turns.limit(0))[0].count() == 0


def test_two_fattest():
    for low in range(40):
        for high in range(low + 1, 41):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


def test_report_digests_members(spark):
    rows = [(c, 0, "u", "same" if c < 11 else "other") for c in range(12)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    ids = spark.range(12, 14).withColumnRenamed("id", "conv_id")
    got = {(r.conv_id, r.depth): r.ends_sha256 for r in shared_beginnings(turns, ids).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert got == {(0, 0): digest("12,13"), (0, 1): digest("0,1,2,3,4,5,6,7,8,9,10"), (11, 1): digest("11")}
