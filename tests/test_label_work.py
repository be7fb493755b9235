"""Worker reliability, calibrated scores, smoothed rates and the draw of comments to label, on made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from commentsense.operators import calibration
from commentsense.operators.consensus import label_consensus


def plain_consensus(answers, rounds=20):
    """The same model by loops over a list of (comment, worker, class)."""
    share = {k: n / len(answers) for k, n in Counter(k for _, _, k in answers).items()}
    rel = {w: 0.8 for _, w, _ in answers}

    def judge():
        out = {}
        for comment in {c for c, _, _ in answers}:
            own = [(w, k) for c, w, k in answers if c == comment]
            like = {t: share[t] * math.prod((1 - rel[w]) * share[k] + rel[w] * (k == t) for w, k in own) for t in share}
            out[comment] = {t: v / sum(like.values()) for t, v in like.items()}
        return out

    for _ in range(rounds):
        truth = judge()
        known = Counter()
        for c, w, k in answers:
            known[w] += truth[c][k] * rel[w] / (rel[w] + (1 - rel[w]) * share[k])
        count = Counter(w for _, w, _ in answers)
        rel = {w: (8 + known[w]) / (10 + count[w]) for w in rel}
    return judge(), rel


def test_consensus_equals_plain_model_and_finds_bad_workers(spark):
    rng = random.Random(6)
    codes = {"1": "positive", "-1": "negative", "0": "neither", "O": "neither", None: "neither"}
    skill = {"w0": 0.95, "w1": 0.9, "w2": 0.9, "w3": 0.1}
    rows = []
    for c in range(60):
        truth = rng.choice(["1", "-1", "0"])
        rows += [(f"c{c}", w, truth if rng.random() < s else rng.choice(list(codes))) for w, s in skill.items() if rng.random() < 0.9]
    rows += [("c0", "w9", "1"), ("c0", "w9", "1"), ("only", "w8", None)]
    df = spark.createDataFrame(rows, "input_id string, worker_id string, label_code string")
    found = label_consensus(df)
    truth, rel = plain_consensus([(c, w, codes[k]) for c, w, k in rows])
    got = {r.input_id: r for r in found.comments.collect()}
    assert set(got) == set(truth)
    for c, row in got.items():
        assert row.answers == sum(1 for r in rows if r[0] == c)
        assert (row.p_positive, row.p_negative) == pytest.approx((truth[c]["positive"], truth[c]["negative"]), abs=1e-9)
    workers = {r.worker_id: r.reliability for r in found.workers.collect()}
    assert workers == pytest.approx(rel, abs=1e-9)
    assert workers["w3"] < 0.5 < workers["w2"]
    assert label_consensus(df.limit(0), rounds=1).comments.count() == 0


def test_calibration_hand_case_and_plain_pooling(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1), (None, 1)], "score double, label int")
    steps = calibration.calibration_steps(df)
    assert sorted(tuple(r) for r in steps.collect()) == [(0.1, 0.1, 1, 0.0), (0.2, 0.3, 2, 0.5), (0.4, 0.4, 1, 1.0)]
    scores = spark.createDataFrame([(s,) for s in (0.05, 0.1, 0.15, 0.2, 0.35, 0.4, 9.0, None)], "score double")
    got = {r.score: r.chance for r in calibration.with_chance(scores, steps).collect()}
    assert got == {0.05: 0.0, 0.1: 0.0, 0.15: 0.0, 0.2: 0.5, 0.35: 0.5, 0.4: 1.0, 9.0: 1.0, None: None}
    assert calibration.with_chance(scores, calibration.calibration_steps(df.limit(0))).where("chance IS NULL").count() == 8


def test_calibration_is_the_best_rising_fit(spark):
    rng = random.Random(8)
    pairs = [(i / 300, int(rng.random() < i / 300)) for i in range(300) for _ in range(rng.randrange(1, 4))]
    df = spark.createDataFrame(pairs, "score double, label int").repartition(5)
    steps = sorted(calibration.calibration_steps(df).collect())
    assert sum(s.pairs for s in steps) == len(pairs)
    assert all(a.chance < b.chance and a.score_to < b.score_from for a, b in zip(steps, steps[1:]))
    # The largest mean of any run that ends at a score, over the smallest that begins there.
    scores = sorted({s for s, _ in pairs})
    labels = {s: [l for t, l in pairs if t == s] for s in scores}
    sums, counts = [0], [0]
    for s in scores:
        sums.append(sums[-1] + sum(labels[s]))
        counts.append(counts[-1] + len(labels[s]))
    for i in range(0, len(scores), 23):
        best = max(
            min((sums[k + 1] - sums[j]) / (counts[k + 1] - counts[j]) for k in range(i, len(scores))) for j in range(i + 1)
        )
        step = next(s for s in steps if s.score_from <= scores[i] <= s.score_to)
        assert step.chance == pytest.approx(best, abs=1e-12)
