"""Smoothed, corrected and split rates, and the weighted draw, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from statistics import fmean

import pytest

from commentsense.operators import rates
from commentsense.plans.labeling import weighted_draw


def test_small_titles_are_drawn_to_the_overall_rate(spark):
    rng = random.Random(1)
    groups = {f"t{i}": [float(rng.random() < i / 12) for _ in range(rng.choice([1, 2, 200]))] for i in range(12)}
    groups[None] = [1.0]
    rows = [(t, v, 1.0) for t, values in groups.items() for v in values]
    got = {r.title: r for r in rates.smoothed_title_rates(spark.createDataFrame(rows, "title string, pos double, neg double")).collect()}
    overall = fmean(r[1] for r in rows)
    n, titles = len(rows), len(groups)
    between = sum(len(v) * (fmean(v) - overall) ** 2 for v in groups.values()) / (titles - 1)
    within = sum(len(v) * fmean(v) * (1 - fmean(v)) for v in groups.values()) / (n - titles)
    size = (n - sum(len(v) ** 2 for v in groups.values()) / n) / (titles - 1)
    q = max(0, (between - within) / (between + (size - 1) * within))
    assert 0 < q < 1
    for title, values in groups.items():
        w = len(values) * q / (1 + (len(values) - 1) * q)
        assert got[title].Positive == pytest.approx(100 * (w * fmean(values) + (1 - w) * overall), abs=1e-9)
        assert got[title].Negative == 100.0 and got[title].comments == len(values)
    one = rates.smoothed_title_rates(spark.createDataFrame([("a", 1.0, 0.0)], "title string, pos double, neg double"))
    assert [tuple(r) for r in one.collect()] == [("a", 1, 100.0, 0.0)]


def test_corrected_rates(spark):
    scored = spark.createDataFrame([(0, 1.0, 0.0), (1, 1.0, 0.0), (2, 0.0, 0.0), (86_400, 0.0, 1.0)], "time long, pos double, neg double")
    # Hits 3 of 4, false alarms 1 of 4; nothing is known of negative comments with label 1.
    unseen = [("positive", 1, 1.0)] * 3 + [("positive", 1, 0.0)] + [("positive", 0, 1.0)] + [("positive", 0, 0.0)] * 3 + [("negative", 0, 0.0)]
    got = rates.corrected_daily_rates(scored, spark.createDataFrame(unseen, "target string, label int, flagged double"))
    rows = {(r.target, r.date.day): tuple(r)[2:] for r in got.collect()}
    assert rows[("positive", 1)] == pytest.approx((3, 200 / 3, 0.75, 0.25, 100 * (2 / 3 - 0.25) / 0.5))
    assert rows[("positive", 2)] == (1, 0.0, 0.75, 0.25, 0.0)
    assert rows[("negative", 2)] == (1, 100.0, None, 0.0, None)


def test_monthly_change(spark):
    day = lambda y, m, d: int(dt.datetime(y, m, d, tzinfo=dt.timezone.utc).timestamp())
    rows = [
        ("stay", day(2018, 12, 3), 0.0, 0.0), ("stay", day(2018, 12, 31), 1.0, 0.0), ("left", day(2018, 12, 1), 0.0, 1.0),
        ("stay", day(2019, 1, 1), 1.0, 0.0), ("new", day(2019, 1, 31), 0.0, 1.0), ("back", day(2019, 2, 1), 1.0, 0.0),
        ("stay", day(2019, 4, 1), 1.0, 0.0),
    ]
    got = rates.monthly_change_by_authors(spark.createDataFrame(rows, "author string, created_utc long, pos double, neg double"))
    got = {(r.target, r.month.month): tuple(r)[2:] for r in got.collect()}
    assert set(got) == {(t, m) for t in ("positive", "negative") for m in (1, 2)}
    assert got[("positive", 1)] == pytest.approx((1, 50 - 100 / 3, 50, -50, 50 - 100 / 3))
    assert got[("positive", 2)] == (0, 50.0, None, None, None)


def test_draw_follows_weights(spark):
    rows = [(f"k{i}", float(i % 4)) for i in range(4000)]
    df = spark.createDataFrame(rows, "id string, w double").repartition(5)
    drawn = weighted_draw(df, "w", "id", 600, seed=1).collect()
    assert sorted(r.draw for r in drawn) == list(range(1, 601)) and len({r.id for r in drawn}) == 600
    share = {w: sum(r.w == w for r in drawn) / 600 for w in (0.0, 1.0, 2.0, 3.0)}
    # Nearly in proportion to the weights, as few of each kind are taken.
    assert share[0.0] == 0 and share[1.0] == pytest.approx(1 / 6, abs=0.06) and share[3.0] == pytest.approx(1 / 2, abs=0.07)
    assert sorted(weighted_draw(df.repartition(2), "w", "id", 600, seed=1).collect()) == sorted(drawn)
    assert {r.id for r in weighted_draw(df, "w", "id", 600, seed=2).collect()} != {r.id for r in drawn}
    last = sorted(weighted_draw(df, "w", "id", 9999, seed=1).collect(), key=lambda r: r.draw)
    assert len(last) == 4000 and {r.w for r in last[3000:]} == {0.0}
