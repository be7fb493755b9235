"""ROC curve and AUC: the hand case, laws, and a brute-force comparison."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from commentsense.operators import roc

PAIRS = [(0.9, 1), (0.8, 1), (0.8, 0), (0.4, 1), (0.3, 0), (0.1, 0)]


def _df(spark, pairs):
    return spark.createDataFrame([(float(s), int(l)) for s, l in pairs], "score double, label int")


def test_curve_hand_case(spark):
    pts = sorted(
        ((r.threshold is None, -(r.threshold or 0.0), r.fpr, r.tpr) for r in roc.roc_curve(_df(spark, PAIRS)).collect()),
        key=lambda x: (not x[0], x[1]),
    )
    got = [v for p in pts for v in (p[2], p[3])]
    want = [(0, 0), (0, 1 / 3), (1 / 3, 2 / 3), (1 / 3, 1), (2 / 3, 1), (1, 1)]
    assert got == pytest.approx([v for p in want for v in p])


def test_auc_hand_case_and_flip(spark):
    r = roc.roc_auc(_df(spark, PAIRS)).first()
    assert (r.positives, r.negatives) == (3, 3) and r.auc == pytest.approx(5 / 6)
    flipped = [(1 - s, 1 - l) for s, l in PAIRS]
    assert roc.roc_auc(_df(spark, flipped)).first().auc == pytest.approx(5 / 6)


def test_absent_class_gives_null(spark):
    r = roc.roc_auc(_df(spark, [(0.5, 1), (0.2, 1)])).first()
    assert r.auc is None and r.negatives == 0
    assert roc.roc_auc_binned(_df(spark, [(0.5, 0)])).first().auc is None
    curve = roc.roc_curve(_df(spark, [(0.5, 1)])).collect()
    assert all(row.fpr is None for row in curve)


def _brute_auc(pairs):
    pos = [s for s, l in pairs if l == 1]
    neg = [s for s, l in pairs if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force_across_many_ranges(spark, seed):
    rnd = random.Random(seed)
    pairs = [(round(rnd.random(), 3), int(rnd.random() < 0.3)) for _ in range(3000)]
    df = _df(spark, pairs).repartition(5)
    assert roc.roc_auc(df).first().auc == pytest.approx(_brute_auc(pairs), abs=1e-12)
    curve = roc.roc_curve(df).collect()
    assert len(curve) == len({s for s, _ in pairs}) + 1
    points = sorted((r.fpr, r.tpr) for r in curve)
    assert points[0] == (0.0, 0.0) and points[-1] == (1.0, 1.0)
    assert roc.roc_auc_binned(df).first().auc == pytest.approx(_brute_auc(pairs), abs=0.01)


def test_binned_curve_has_at_most_the_given_points(spark, monkeypatch):
    rnd = random.Random(9)
    pairs = [(i / 2000, int(rnd.random() < i / 2000)) for i in range(1999)]
    seen = []
    whole = roc.auc_from_points
    monkeypatch.setattr(roc, "auc_from_points", lambda points, p, n: seen.append(points.count()) or whole(points, p, n))
    assert roc.roc_auc_binned(_df(spark, pairs)).first().auc == pytest.approx(_brute_auc(pairs), abs=0.01)
    assert 900 < seen[0] + 1 <= 1000


def test_few_ranges_same_answer(spark):
    df = _df(spark, PAIRS * 7)
    cum_a, p, n = roc.cumulative_counts(roc.score_counts(df), ranges=1)
    cum_b, _, _ = roc.cumulative_counts(roc.score_counts(df), ranges=64)
    assert sorted(cum_a.collect()) == sorted(cum_b.collect())
    assert (p, n) == (21, 21)


def _brute_error(pairs):
    pos, neg = ([s for s, l in pairs if l == k] for k in (1, 0))
    beats = lambda p, n: 1.0 if p > n else 0.5 if p == n else 0.0
    wins = [statistics.fmean(beats(p, n) for n in neg) for p in pos]
    losses = [statistics.fmean(beats(p, n) for p in pos) for n in neg]
    return math.sqrt(statistics.variance(wins) / len(pos) + statistics.variance(losses) / len(neg))


def test_areas_and_errors_of_many_groups(spark):
    rnd = random.Random(4)
    groups = {g: [(round(rnd.random() ** (1 + g), 2), int(rnd.random() < 0.4)) for _ in range(40 * g + 5)] for g in range(1, 6)}
    groups[7] = [(0.9, 1), (0.4, 1), (0.5, 0), (0.1, 0)]
    groups[8] = [(0.9, 1), (0.4, 0), (0.5, 0)]
    groups[9] = [(0.9, 1)]
    rows = [(g, s, l) for g, pairs in groups.items() for s, l in pairs]
    df = spark.createDataFrame(rows, "g int, score double, label int")
    for ranges in (2, 256):
        got = {r.g: r for r in roc.auc_by(df, ["g"], ranges=ranges).collect()}
        for g in (1, 2, 3, 4, 5, 7):
            assert got[g].auc == pytest.approx(_brute_auc(groups[g]), abs=1e-12)
            assert got[g].std_error == pytest.approx(_brute_error(groups[g]), abs=1e-12)
        assert (got[7].auc, got[7].std_error) == pytest.approx((0.75, math.sqrt(0.125)))
        assert got[8].auc == 1.0 and got[8].std_error is None
        assert (got[9].positives, got[9].negatives, got[9].auc) == (1, 0, None)
    assert roc.auc_by(df.limit(0), ["g"]).count() == 0
