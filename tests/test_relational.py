"""Filters, joins, labels, keys and the report operators on small built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from commentsense.functions.keys import epoch_to_date, parse_report_date, strip_id_prefix
from commentsense.operators import filters, quality, reports
from commentsense.operators.joins import (
    join_map_regions,
    join_predictions,
    join_submissions,
    join_valid_states,
)
from commentsense.operators.labels import binarize_labels
from commentsense.operators.states import state_dimension
from commentsense.plans.model import apply_thresholds


def test_binarize_labels(spark):
    labels = ["1", "-1", "0", "-99", None, "x", " 1", "+1", "1.0", "pos", "O", "2", "", "-1 "]
    df = spark.createDataFrame([(l,) for l in labels], "label_code string")
    got = [(r.positive, r.negative) for r in binarize_labels(df).collect()]
    assert got == [(1, 0), (0, 1), (0, 0), (0, 0), (0, 0), (0, 0), (1, 0), (1, 0), (0, 0), (0, 0),
                   (0, 0), (0, 0), (0, 0), (0, 1)]


def test_filter_quoted_and_marker(spark):
    df = spark.createDataFrame([("&gt; hi",), ("a &gt; b",), ("> hi",), (None,)], "body string")
    assert sorted(r.body for r in filters.filter_quoted(df).collect()) == ["> hi", "a &gt; b"]
    df = spark.createDataFrame([("great /s",), ("yes",), ("YES",), ("no",)], "body string")
    assert [r.body for r in filters.filter_marker(df).collect()] == ["yes", "YES", "no"]
    assert [r.body for r in filters.filter_marker(df, marker="s").collect()] == ["YES", "no"]


def test_strip_prefix_and_dates(spark):
    df = spark.createDataFrame([("t3_abc",), ("ab",), (None,), ("T3_x",), ("",)], "l string")
    assert [r[0] for r in df.select(strip_id_prefix("l")).collect()] == ["abc", "", None, "x", ""]
    for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        d = spark.createDataFrame([(1546300799,), (1546300800,), (None,)], "t long")
        assert [r[0] for r in d.select(epoch_to_date("t")).collect()] == [
            dt.date(2018, 12, 31), dt.date(2019, 1, 1), None
        ]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    t = spark.createDataFrame([("2018-12-31",), ("2018-13-01",), ("x",), (None,)], "s string")
    assert [r[0] for r in t.select(parse_report_date("s")).collect()] == [dt.date(2018, 12, 31), None, None, None]


def test_join_predictions_multiplies(spark):
    pos = spark.createDataFrame([("a", 1.0), ("a", 1.0)], "id string, pos double")
    neg = spark.createDataFrame([("a", 0.0), ("a", 0.0)], "id string, neg double")
    assert join_predictions(pos, neg).count() == 4


def test_join_valid_states(spark):
    df = spark.createDataFrame([("Texas",), ("texas",), ("Canada",), (None,), (" Texas ",)], "state string")
    assert [r.state for r in join_valid_states(df, state_dimension(spark)).collect()] == ["Texas"]


def test_join_submissions_drops_orphans(spark):
    c = spark.createDataFrame([("c1", "t3_a"), ("c2", "t3_zz"), ("c3", "t3"), ("c4", None)], "id string, link_id string")
    t = spark.createDataFrame([("a", "A", 5), ("a", "A", 7)], "id string, title string, score long")
    got = sorted((r.id, r.story_score) for r in join_submissions(c, t).collect())
    assert got == [("c1", 5), ("c1", 7)]


def _scored(spark, rows):
    return spark.createDataFrame(rows, "id string, state string, gilded long, time long, title string, "
                                       "comment_score long, story_score long, pos double, neg double")


def test_rates(spark):
    rows = [(f"c{i}", "Ohio", 0, 0, "T", 1, 2, float(p), float(n)) for i, (p, n) in enumerate([(1, 1), (0, 1), (0, 1), (1, 0)])]
    scored = _scored(spark, rows)
    for fn in (reports.sentiment_by_title, reports.sentiment_by_day, reports.sentiment_by_state,
               reports.sentiment_by_comment_score, reports.sentiment_by_submission_score,
               reports.sentiment_by_gilded):
        r = fn(scored).first()
        assert (r.Positive, r.Negative) == (50.0, 75.0)
    assert reports.net_sentiment(reports.sentiment_by_state(scored)).first().Difference == -25.0


def test_null_key_is_its_own_group(spark):
    scored = _scored(spark, [("a", None, None, 0, None, None, None, 1.0, 0.0), ("b", "Ohio", 0, 0, "T", 1, 1, 0.0, 0.0)])
    assert reports.sentiment_by_title(scored).count() == 2
    assert reports.sentiment_by_gilded(scored).count() == 2
    assert reports.sentiment_by_state(scored).count() == 1


def test_daily_series_leaves_gaps_null(spark):
    daily = spark.createDataFrame(
        [(dt.date(2019, 1, 1), 10.0, 20.0), (dt.date(2019, 1, 3), 30.0, 40.0)],
        "date date, Positive double, Negative double",
    )
    got = [tuple(r) for r in reports.daily_series(daily).collect()]
    assert got == [(dt.date(2019, 1, 1), 10.0, 20.0), (dt.date(2019, 1, 2), None, None), (dt.date(2019, 1, 3), 30.0, 40.0)]
    rng = reports.date_range(daily).first()
    assert (rng.start, rng.end) == (dt.date(2019, 1, 1), dt.date(2019, 1, 3))


def test_filter_bad_dates(spark):
    daily = spark.createDataFrame([(dt.date(2018, 12, 30),), (dt.date(2018, 12, 31),), (None,)], "date date")
    assert filters.filter_bad_dates(daily).count() == 2


def test_gilded_comparison_regroups_rows(spark):
    rows = [("a", "x", 1, 0, "T", 0, 0, 1.0, 0.0), ("b", "x", 1, 0, "T", 0, 0, 0.0, 0.0),
            ("c", "x", 1, 0, "T", 0, 0, 0.0, 0.0), ("d", "x", 2, 0, "T", 0, 0, 1.0, 0.0)]
    got = {(r.is_gilded, r.sentiment): r.pct for r in reports.gilded_comparison(_scored(spark, rows)).collect()}
    assert got[(True, "Positive")] == 50.0 and got[(True, "Negative")] == 0.0


def test_six_reports_match_single_reports(spark):
    rows = [("a", "Ohio", 0, 86400, "T1", 3, 7, 1.0, 0.0), ("b", "ohio", 1, 86400, "T1", 3, 7, 0.0, 1.0),
            ("c", None, 2, 2 * 86400, "T2", -1, 8, 1.0, 1.0), ("d", "Texas", 0, 0, None, None, 7, 0.0, 0.0)]
    scored = _scored(spark, rows)
    long_form = {(r.report, r.key): (r.comments, r.Positive, r.Negative) for r in reports.six_reports(scored).collect()}
    assert long_form[("title", "T1")] == (2, 50.0, 50.0)
    assert long_form[("title", None)] == (1, 0.0, 0.0)
    assert long_form[("date", "1970-01-02")] == (2, 50.0, 50.0)
    assert ("state", "ohio") not in long_form and long_form[("state", "Ohio")] == (1, 100.0, 0.0)
    assert long_form[("comment_score", "-1")] == (1, 100.0, 100.0)
    assert long_form[("submission_score", "7")] == (3, 100.0 * 1 / 3, 100.0 * 1 / 3)
    assert long_form[("gilded", "2")] == (1, 100.0, 100.0)
    assert sum(1 for k in long_form if k[0] == "state") == 2


def test_thresholds_are_strict(spark):
    df = spark.createDataFrame([(0.2, 0.2), (0.25, 0.25), (0.3, 0.3)], "p_pos double, p_neg double")
    assert [(r.pos, r.neg) for r in apply_thresholds(df).collect()] == [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0)]


def test_map_regions_right_join(spark):
    report = spark.createDataFrame([("Alaska", 1.0, 2.0), ("Ohio", 3.0, 4.0)], "state string, Positive double, Negative double")
    regions = spark.createDataFrame([("ohio",), ("texas",)], "region string")
    got = sorted((r.region, r.state, r.Positive) for r in join_map_regions(report, regions).collect())
    assert got == [("ohio", "Ohio", 3.0), ("texas", None, None)]


def test_order_by_day(spark):
    daily = spark.createDataFrame([(dt.date(2019, 1, d),) for d in (3, 1, 2)], "date date")
    assert [r.date.day for r in reports.order_by_day(daily).collect()] == [1, 2, 3]


def test_sample_with_replacement_is_seeded(spark):
    df = spark.range(20000).repartition(4)
    a = filters.sample_with_replacement(df, 0.2, seed=5)
    b = filters.sample_with_replacement(df, 0.2, seed=5)
    n = 20000 * 0.2
    assert abs(a.count() - n) <= 5 * n ** 0.5
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    assert a.groupBy("id").count().where(F.col("count") > 1).count() > 0


def test_six_reports_equal_single_reports_on_random_rows(spark):
    import random

    rnd = random.Random(11)
    states = ["Ohio", "Texas", "texas", None, "Canada"]
    rows = [
        (f"c{i}", rnd.choice(states), rnd.choice([0, 1, 2, None]), rnd.randrange(0, 10 * 86400),
         rnd.choice(["A", "B", None]), rnd.randrange(-3, 4), rnd.choice([1, 2, None]),
         float(rnd.random() < 0.4), float(rnd.random() < 0.3))
        for i in range(500)
    ]
    scored = _scored(spark, rows)
    long_form = {(r.report, r.key): (r.Positive, r.Negative) for r in reports.six_reports(scored).collect()}
    singles = {
        "title": reports.sentiment_by_title(scored),
        "date": reports.sentiment_by_day(scored),
        "state": reports.sentiment_by_state(scored),
        "comment_score": reports.sentiment_by_comment_score(scored),
        "submission_score": reports.sentiment_by_submission_score(scored),
        "gilded": reports.sentiment_by_gilded(scored),
    }
    expected = {}
    for name, df in singles.items():
        for r in df.collect():
            key = None if r[0] is None else str(r[0])
            expected[(name, key)] = (r.Positive, r.Negative)
    assert long_form == expected


def test_thread_join_is_the_same_with_and_without_broadcast(spark):
    c = spark.createDataFrame([(f"c{i}", f"t3_{i % 7}") for i in range(100)], "id string, link_id string")
    t = spark.createDataFrame([(str(i), f"T{i}", i) for i in range(5)], "id string, title string, score long")
    small = sorted(join_submissions(c, t).collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(join_submissions(c, t).collect()) == small
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_latest_version_of_each_comment(spark):
    # Made-up comments: one re-fetched and copied, one stored once, one without an id.
    rows = [("a", "old", 1), ("a", "new", 5), ("a", "new", 5), ("b", None, 2), (None, "x", 3)]
    df = spark.createDataFrame(rows, "id string, body string, retrieved_on long")
    got = sorted(tuple(r) for r in quality.latest_versions(df).collect())
    assert got == [("a", "new", 5, 3), ("b", None, 2, 1)]


def test_label_agreement_counts_other_workers_only(spark):
    # Made-up answers: w1 answers c1 twice alone; w1 and w2 agree on c2 and differ on c3.
    rows = [("w1", "c1", "1"), ("w1", "c1", "1"), ("w1", "c2", "1"), ("w2", "c2", " 1"), ("w1", "c3", "-1"), ("w2", "c3", "0")]
    df = spark.createDataFrame(rows, "worker_id string, input_id string, label_code string")
    got = sorted(tuple(r) for r in quality.worker_agreement(df).collect())
    assert got == [("w1", 4, 2, 1, 50.0), ("w2", 2, 2, 1, 50.0)]
    votes = sorted(tuple(r) for r in quality.label_agreement(df).collect())
    assert votes == [("c1", 2, 2, 0, True), ("c2", 2, 2, 0, True), ("c3", 2, 0, 1, False)]
