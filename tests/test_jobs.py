"""End-to-end jobs over the small tables: the whole report job and the model-based reports."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentsense.plans import jobs
from commentsense.plans import table_jobs as Q
from commentsense.sources import tables
from commentsense.sources.csv_io import read_csv_folder, report_schema


def test_whole_job_writes_consistent_reports(spark, sf001, tmp_path):
    folder = str(tmp_path / "job")
    report = jobs.sentiment_report_job(
        spark,
        tables.read_comments(spark, sf001),
        tables.read_threads(spark, sf001),
        tables.read_labels(spark, sf001),
        folder,
    )
    long_form = report.collect()
    assert {r.report for r in long_form} == {"title", "date", "state", "comment_score", "submission_score", "gilded"}
    assert all(0 <= r.Positive <= 100 and 0 <= r.Negative <= 100 for r in long_form)
    scored = spark.read.parquet(f"{folder}/scored")
    n = scored.count()
    for name in ("title", "date", "comment_score", "submission_score", "gilded"):
        assert sum(r.comments for r in long_form if r.report == name) == n
    for name, dirname in (("title", "total"), ("date", "day"), ("state", "state"),
                          ("comment_score", "comment_score"), ("submission_score", "story_score"),
                          ("gilded", "gilded")):
        path = f"{folder}/reports/{dirname}"
        files = [f for f in os.listdir(path) if f.endswith(".csv")]
        assert len(files) == 1 or name == "title"
        back = read_csv_folder(spark, path, report_schema(name, T.StringType())).collect()
        want = sorted((r.key, r.Positive, r.Negative) for r in long_form if r.report == name)
        assert sorted((r[0], r.Positive, r.Negative) for r in back) == want
    days = [r.date for r in read_csv_folder(spark, f"{folder}/reports/day", report_schema("date", T.DateType())).collect()]
    assert days == sorted(days)
    evaluation = {r.target: r for r in spark.read.parquet(f"{folder}/evaluation").collect()}
    assert set(evaluation) == {"positive", "negative"}
    # one output row per eligible comment row and matching thread row: no self-join growth
    assert n == scored.select("id", "time", "title", "story_score").count()


def test_saved_models_score_held_out_rows_and_the_corpus(spark, sf001, tmp_path):
    comments, threads = tables.read_comments(spark, sf001), tables.read_threads(spark, sf001)
    trained = jobs.train_sentiment_models(spark, comments, tables.read_labels(spark, sf001), str(tmp_path / "t"))
    held_out = jobs.holdout_scores(spark, trained).collect()
    assert all(0 <= r.score <= 1 and r.label in (0.0, 1.0) for r in held_out)
    for r in jobs.evaluate(spark, trained).collect():
        own = [h for h in held_out if h.target == r.target]
        assert (r.test_rows, r.test_positives) == (len(own), sum(h.label for h in own))
        assert {h.id for h in own}.isdisjoint(
            x.id for x in spark.read.parquet(str(tmp_path / "t" / f"train_{r.target}")).select("id").collect()
        )
    eligible = jobs.score_comments(comments, threads, trained.model()).count()
    for rows in (Q.score_corpus(spark, sf001), Q.model_save_load(spark, sf001)):
        scores = rows.collect()
        assert len(scores) == eligible and all(0 < r.p_pos < 1 and 0 < r.p_neg < 1 for r in scores)


def test_model_based_reports(spark, sf001):
    threads = Q.sentiment_by_thread(spark, sf001).collect()
    assert threads and all(0 <= r.Positive <= 100 and 0 <= r.Negative <= 100 for r in threads)
    assert len({r.thread_id for r in threads}) == len(threads)
    terms = Q.top_terms(spark, sf001, k=5)
    counts = {(r.target, r.direction): r["count"] for r in terms.groupBy("target", "direction").count().collect()}
    assert set(counts.values()) == {5} and len(counts) == 4
    ups = terms.where(F.col("direction") == "up").collect()
    downs = terms.where(F.col("direction") == "down").collect()
    for target in ("positive", "negative"):
        assert min(r.weight for r in ups if r.target == target) >= max(r.weight for r in downs if r.target == target)


def test_daily_sentiment_over_latest_versions(spark, sf001, tmp_path):
    import datetime as dt

    comments = tables.read_comments(spark, sf001, tables.COMMENT_COLUMNS + ["retrieved_on"])
    threads = tables.read_threads(spark, sf001)
    model = jobs.fit_once(spark, comments, tables.read_labels(spark, sf001), str(tmp_path / "fit"))
    base = jobs.daily_sentiment_latest(comments, threads, model)

    # brute force over the driver-side copy of the small table: latest fetch per id,
    # both scoring filters, a thread behind the link id, grouped by UTC day
    rows = comments.toPandas()
    thread_ids = set(threads.toPandas()["id"])
    latest = rows.sort_values("retrieved_on").groupby("id").tail(1).set_index("id")
    versions = rows.groupby("id").size()
    kept = latest[
        latest["body"].notna()
        & ~latest["body"].fillna("").str.startswith("&gt")
        & ~latest["body"].fillna("").str.contains("/s", regex=False)
        & latest["link_id"].str[3:].isin(thread_ids)
    ]
    want = {}
    for cid, r in kept.iterrows():
        day = dt.datetime.fromtimestamp(int(r["created_utc"]), dt.timezone.utc).date()
        n, v = want.get(day, (0, 0))
        want[day] = (n + 1, v + int(versions[cid]))
    got = {r.date: r for r in base.collect()}
    assert {d: (r.comments, r.versions) for d, r in got.items()} == want

    from commentsense.functions.lexicon import STATE_NAMES

    want_states = {}
    for cid, r in kept[kept["author_flair_text"].isin(list(STATE_NAMES))].iterrows():
        n, v = want_states.get(r["author_flair_text"], (0, 0))
        want_states[r["author_flair_text"]] = (n + 1, v + int(versions[cid]))
    states = jobs.state_sentiment_latest(comments, threads, model).collect()
    assert {r.state: (r.comments, r.versions) for r in states} == want_states
    assert all(0 <= r.Positive <= 100 and 0 <= r.Negative <= 100 for r in states)

    thread_rows = threads.toPandas()
    want_titles = {}
    for cid, r in kept.iterrows():
        for title in set(thread_rows.loc[thread_rows["id"] == r["link_id"][3:], "title"]):
            n, v = want_titles.get(title, (0, 0))
            want_titles[title] = (n + 1, v + int(versions[cid]))
    titles = jobs.title_sentiment_latest(comments, threads, model).collect()
    assert {r.title: (r.comments, r.versions) for r in titles} == want_titles

    # Made-up re-fetches for the test: an older version with other text and an exact
    # copy of the latest row for some comments. Rates and comment counts stay put.
    sample = comments.where(F.col("body").isNotNull()).orderBy("id", "retrieved_on").limit(40)
    older = sample.withColumn("retrieved_on", F.col("retrieved_on") - 1).withColumn(
        "body", F.lit("an older made-up version of this comment, great great great")
    )
    grown = comments.unionByName(older).unionByName(sample)
    again = {r.date: r for r in jobs.daily_sentiment_latest(grown, threads, model).collect()}
    assert set(again) == set(got)
    for day, r in got.items():
        assert (again[day].comments, again[day].Positive, again[day].Negative) == (r.comments, r.Positive, r.Negative)
    # each sampled row adds two stored rows to its comment
    sampled_ids = [s.id for s in sample.collect()]
    assert sum(r.versions for r in again.values()) - sum(r.versions for r in got.values()) == sum(
        2 for cid in sampled_ids if cid in kept.index
    )
