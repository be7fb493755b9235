"""Fingerprints and radius search against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from commentsense.llm import fingerprints as P
from commentsense.llm.common import with_next


def test_equal_texts_match_and_odd_texts_have_prints(make_docs):
    long_text = " ".join(f"word{i}" for i in range(9000))
    texts = [None, "", " \n", "Same text here", "Same text here", long_text, long_text + " end", "東京 É"]
    rows = P.fingerprints(make_docs(texts, print=1), ["doc_id", "source"]).collect()
    got = {r.doc_id: r.print for r in rows}
    assert len(rows) == len(texts)
    assert got[0] == got[1] == got[2] == [0, 0]
    assert got[3] == got[4] != got[5]
    assert sum(((a ^ b) % 2**64).bit_count() for a, b in zip(got[5], got[6])) < 5
    assert P.fingerprints(make_docs([]), ["doc_id"]).collect() == []


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_radius_search_equals_brute_force(spark, radius):
    rng = random.Random(radius)
    values = []
    for _ in range(30):
        centre = rng.getrandbits(128)
        for _ in range(8):
            flips = rng.sample(range(128), rng.randrange(0, radius + 2))
            values.append(centre ^ sum(1 << f for f in flips))
    values += values[:5]
    signed = [[(v >> 64 * p) % 2**64 - (((v >> 64 * p) >> 63 & 1) << 64) for p in (0, 1)] for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "print array<long>")
    found = P.count_near(prints, prints.limit(len(values)), radius).collect()
    got = {tuple(r["print"]): r.n_near for r in found}
    for value, parts in zip(values, signed):
        assert got[tuple(parts)] == sum((value ^ other).bit_count() <= radius for other in values)


def test_next_row_over_uneven_ranges(spark, monkeypatch):
    monkeypatch.setattr("commentsense.llm.common.DOCUMENTS_PER_RANGE", 3)
    ids = [5, 6, 7, 8, 9, 10, 11, 4000, -3, 90000, 90001]
    rows = [(i, f"t{i}" if i % 2 else None) for i in ids]
    df = spark.createDataFrame(rows, "k long, v string").repartition(4)
    got = {r.k: (r.nk, r.nv) for r in with_next(df, "k", "v", "nk", "nv").collect()}
    ids.sort()
    texts = dict(rows)
    assert got == {a: (b, texts[b]) for a, b in zip(ids, ids[1:] + ids[:1])}
    single = with_next(df.where(F.col("k") == 5), "k", "v", "nk", "nv").collect()
    assert [(r.nk, r.nv) for r in single] == [(5, "t5")]
    assert with_next(df.where("k = 1"), "k", "v", "nk", "nv").collect() == []
