"""Reply depths against following each chain by hand; the comments are made up for the test."""

from __future__ import annotations

import random

from commentsense.operators.replies import reply_depths, sentiment_by_reply_depth


def test_depths_of_chains_circles_and_orphans(spark):
    rng = random.Random(2)
    parents = {"a": "t3_x", "b": "x", "c": None, "lost": "t1_gone", "under_lost": "t1_lost", "self": "t1_self", "bare": "t1_"}
    parents |= {"r0": "t1_r2", "r1": "t1_r0", "r2": "t1_r1", "below_ring": "t1_r1"}
    parents |= {f"k{i}": f"t1_k{i - 1}" if i else "t3_x" for i in range(70)}
    parents |= {f"m{i}": "t1_" + rng.choice(["k3", "a", "lost", *(f"m{j}" for j in range(i))]) for i in range(60)}

    def depth(key, seen=()):
        parent = parents[key]
        if not (parent or "").startswith("t1_"):
            return 0
        if key in seen or parent[3:] not in parents:
            return None
        above = depth(parent[3:], (*seen, key))
        return None if above is None else above + 1

    rows = list(parents.items())
    rng.shuffle(rows)
    got = reply_depths(spark.createDataFrame(rows, "id string, parent_id string")).collect()
    assert {r.id: r.depth for r in got} == {key: depth(key) for key in parents} and len(got) == len(parents)


def test_latest_version_counts_and_uncounted_ones_keep_their_place(spark):
    rows = [
        ("a", "t3_x", 1, True, 0.0, 0.0), ("a", "t3_x", 2, False, 1.0, 1.0), ("a", "t3_x", 2, False, 1.0, 1.0),
        ("b", "t1_a", 1, True, 1.0, 0.0), ("c", "t1_a", 1, True, 0.0, 0.0), ("d", "t1_z", 1, True, 1.0, 1.0),
    ]
    schema = "id string, parent_id string, retrieved_on long, kept boolean, pos double, neg double"
    got = {tuple(r) for r in sentiment_by_reply_depth(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(1, 2, 50.0, 0.0), (None, 1, 100.0, 100.0)}
