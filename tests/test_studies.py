"""Funnel, correlations, replies, thresholds and day terms on hand-worked rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from commentsense.operators import studies


def test_funnel(spark):
    rows = [
        ("a", "t3_x", "hi", "Ohio"), ("a", "t3_x", "hi", "Ohio"), ("b", "t3_x", "hi", "ohio"), ("c", "t3_z", "hi", "Ohio"),
        ("d", "t3_x", "fun /s", "Ohio"), ("e", "t3_x", "&gt no", None), ("f", "t3_x", None, None),
    ]
    comments = spark.createDataFrame(rows, "id string, link_id string, body string, author_flair_text string")
    threads = spark.createDataFrame([("x",), ("x",)], "id string")
    got = [tuple(r) for r in studies.comment_funnel(comments, threads).collect()]
    assert got == [
        (1, "stored", 7, 6, 0), (2, "has_body", 6, 5, 1), (3, "not_quoted", 5, 4, 1),
        (4, "not_sarcasm", 4, 3, 1), (5, "has_thread", 3, 2, 1), (6, "valid_state", 2, 1, 1),
    ]
    empty = studies.comment_funnel(comments.where("id = 'none'"), threads).collect()
    assert len(empty) == 6 and all(r.comment_rows == r.comment_ids == 0 for r in empty)


def test_correlation(spark):
    rows = [(1, 5, 0, 0, 1.0, 0.0), (2, 5, 0, 86400, 1.0, 1.0), (3, 5, 1, 2 * 86400, 0.0, 1.0)]
    scored = spark.createDataFrame(rows, "comment_score long, story_score long, gilded long, time long, pos double, neg double")
    got = {r.measure: r for r in studies.sentiment_correlation(scored).collect()}
    assert got["comment_score"].Positive == pytest.approx(-math.sqrt(3) / 2)
    assert got["day"].Negative == pytest.approx(math.sqrt(3) / 2) and got["day"].comments == 3
    assert got["story_score"].Positive is None and got["gilded"].Positive == pytest.approx(-1)


def test_replies(spark):
    rows = [
        ("a", "t3_x", 1, True, 0.0, 0.0), ("a", "t3_x", 2, True, 1.0, 0.0), ("b", "t1_a", 1, True, 0.0, 1.0),
        ("c", "t1_a", 1, True, 1.0, 1.0), ("c", "t1_a", 1, True, 1.0, 1.0), ("d", "t1_b", 1, False, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "id string, parent_id string, retrieved_on long, kept boolean, pos double, neg double")
    assert [tuple(r) for r in studies.reply_sentiment(df).collect()] == [(1.0, 0.0, 2, 50.0, 100.0)]


def test_thresholds(spark):
    df = spark.createDataFrame([("p", 0.05, 1), ("p", 0.5, 0), ("p", 0.97, 1)], "target string, score double, label int")
    got = {(r.target, r.threshold_pct): r for r in studies.threshold_report(df, ("p", "q")).collect()}
    assert len(got) == 38
    assert tuple(got[("p", 5)])[2:] == (1, 1, 1, 0, 0.5, 0.5)
    assert tuple(got[("p", 95)])[2:] == (1, 0, 1, 1, 1.0, 0.5)
    assert tuple(got[("q", 50)])[2:] == (0, 0, 0, 0, None, None)


def test_day_terms(spark):
    rows = [(0, ["a", "a", "b"]), (1, ["a"]), (86400, ["b"]), (86401, [])]
    df = spark.createDataFrame(rows, "created_utc long, terms array<string>")
    got = [tuple(r) for r in studies.day_terms(df).orderBy("date", "rank").collect()]
    assert [r[:4] for r in got] == [(dt.date(1970, 1, 1), 1, "a", 2)]
    assert got[0][4] == pytest.approx(4 * math.log(2))
