"""Optional behaviours: compressed JSON files, Unicode edges, time zones,
strict vocabularies, the class-0 view of ROC, and plan shapes."""

from __future__ import annotations

import bz2
import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from commentsense.functions import text as T
from commentsense.functions.keys import epoch_to_date
from commentsense.operators.roc import roc_auc
from commentsense.operators.split import train_test_split
from commentsense.plans import jobs
from commentsense.sources import tables
from commentsense.sources.json_lines import read_comment_json


def test_reads_bzip2_json_lines(spark, tmp_path):
    # Made-up dump lines for the test, one of them truncated.
    lines = ['{"id":"a","body":"hello there","score":3}', '{"id":"b","body":"cut', "", '{"id":"c","gilded":1}']
    (tmp_path / "dump.json.bz2").write_bytes(bz2.compress(("\n".join(lines) + "\n").encode()))
    (tmp_path / "plain.json").write_text('{"id":"d","body":"plain file"}\n')
    records, bad = read_comment_json(spark, str(tmp_path))
    got = sorted((r.id, r.body, r.score) for r in records.collect())
    assert got == [("a", "hello there", 3), ("c", None, None), ("d", "plain file", None)]
    assert [r.line for r in bad.collect()] == ['{"id":"b","body":"cut']


def test_unicode_edges_option(spark):
    df = spark.createDataFrame([("Café señor",)], "body string")
    assert df.select(T.clean_tokens("body")).first()[0] == ["caf", "é", "señor"]
    assert df.select(T.clean_tokens("body", unicode_edges=True)).first()[0] == ["café", "señor"]


def test_days_in_other_time_zones(spark):
    df = spark.createDataFrame([(1546300799,), (1546300800,)], "t long")
    for session_tz in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", session_tz)
        got = [r[0] for r in df.select(epoch_to_date("t", "America/New_York")).collect()]
        assert got == [dt.date(2018, 12, 31), dt.date(2018, 12, 31)]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_random_split_without_key(spark):
    df = spark.range(1000)
    train, test = train_test_split(df, "positive", seed=3, id_col=None)
    assert train.count() + test.count() == 1000
    assert train.join(test, "id").count() == 0


def test_auc_matches_spark_evaluator_and_class_zero_view(spark):
    rows = [(0.9, 1.0), (0.8, 1.0), (0.8, 0.0), (0.4, 1.0), (0.3, 0.0), (0.1, 0.0), (0.3, 1.0)]
    df = spark.createDataFrame(rows, "score double, label double")
    ours = roc_auc(df).first().auc
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    assert ours == pytest.approx(evaluator.evaluate(df), abs=1e-12)
    flipped = df.select((1 - F.col("score")).alias("score"), (1 - F.col("label")).alias("label"))
    assert roc_auc(flipped).first().auc == pytest.approx(ours)


def test_strict_vocabulary_and_class_zero_evaluation(spark, sf001, tmp_path):
    comments = tables.read_comments(spark, sf001)
    labels = tables.read_labels(spark, sf001)
    trained = jobs.train_sentiment_models(
        spark, comments, labels, str(tmp_path / "t"), vocabulary_from="train"
    )
    summary = {r.target: r for r in trained.summary(spark).collect()}
    training_rows = spark.read.parquet(str(tmp_path / "t" / "training")).count()
    for r in summary.values():
        assert r.train_rows + r.test_rows == training_rows
        assert r.test_auc is None or 0.0 <= r.test_auc <= 1.0
    one = {r.target: r.auc for r in jobs.evaluate(spark, trained).collect()}
    zero = {r.target: r.auc for r in jobs.evaluate(spark, trained, positive_class=0).collect()}
    for t in one:
        assert (one[t] is None and zero[t] is None) or one[t] == pytest.approx(zero[t])


def test_scoring_plan_has_no_self_join_or_python(spark, sf001, tmp_path):
    comments = tables.read_comments(spark, sf001)
    threads = tables.read_threads(spark, sf001)
    labels = tables.read_labels(spark, sf001)
    model = jobs.fit_once(spark, comments, labels, str(tmp_path / "fit"))
    plan = jobs.score_comments(comments, threads, model)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
