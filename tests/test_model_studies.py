"""Laws of the model studies, on comments made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from commentsense.plans import jobs, model_studies
from commentsense.plans import model as M

MONTH = 31 * 86_400


@pytest.fixture(scope="module")
def forum(spark):
    """Four months in which 'good' and 'bad' words go with labels, and high scores with positive ones."""
    rng = random.Random(10)
    comments, labels = [], []
    for i in range(240):
        label = rng.choice(["1", "-1", "0"])
        word = {"1": "good", "-1": "bad", "0": "so"}[label] if rng.random() < 0.7 else rng.choice(["good", "bad", "so"])
        score = 50 + i % 7 if label == "1" else i % 7
        comments.append((f"c{i}", f"t3_{i % 3}", f"{word} w{i % 5}", None, i % 4 * MONTH, 0, score))
        labels.append((f"c{i}", f"a{i}", label))
    schema = "id string, link_id string, body string, author_flair_text string, created_utc long, gilded long, score long"
    threads = [(str(i), f"T{i}", i) for i in range(3)]
    return (
        spark.createDataFrame(comments, schema),
        spark.createDataFrame(threads, "id string, title string, score long"),
        spark.createDataFrame(labels, "input_id string, assignment_id string, label_code string"),
    )


def test_later_months_do_not_change_earlier_areas(forum):
    comments, _, labels = forum
    got = {(r.target, r.month.month): r for r in model_studies.evaluate_over_time(comments, labels).collect()}
    assert {m for _, m in got} == {2, 3, 4} and len(got) == 6
    assert all(r.auc > 0.6 and r.test_rows == 60 for r in got.values())
    assert got[("positive", 4)].train_rows == 180
    last = F.col("created_utc") == 3 * MONTH
    changed = comments.withColumn("body", F.when(last, F.lit("good bad new")).otherwise(F.col("body")))
    again = {(r.target, r.month.month): r.auc for r in model_studies.evaluate_over_time(changed, labels).collect()}
    for key, row in got.items():
        assert again[key] == (pytest.approx(0.5) if key[1] == 4 else pytest.approx(row.auc, abs=1e-12))


def test_missing_class_or_vocabulary_gives_no_area(forum):
    comments, _, labels = forum
    one_sided = labels.withColumn("label_code", F.lit("1"))
    rows = model_studies.evaluate_over_time(comments, one_sided).collect()
    assert len(rows) == 6 and all(r.auc is None for r in rows)
    rare = comments.withColumn("body", F.col("id"))
    assert all(r.auc is None for r in model_studies.evaluate_over_time(rare, labels).collect())
    assert model_studies.evaluate_over_time(comments.limit(0), labels).count() == 0


def test_a_telling_score_gains(forum):
    comments, threads, labels = forum
    got = {(r.target, r.features): r for r in model_studies.score_feature_study(comments, threads, labels).collect()}
    assert len(got) == 8
    for target in M.TARGETS:
        rows = [got[(target, name)] for name in model_studies.FEATURE_SETS]
        assert {(r.train_rows, r.test_rows) for r in rows} == {(rows[0].train_rows, 240 - rows[0].train_rows)}
        assert rows[0].gain == 0.0 and all(r.gain == pytest.approx(r.auc - rows[0].auc) for r in rows)
    assert got[("positive", "terms+comment_score")].gain > 0.05
    assert abs(got[("positive", "terms+story_score")].gain) < 0.05


def test_compared_models(spark, forum, tmp_path):
    comments, threads, labels = forum
    model = jobs.fit_once(spark, comments, labels, str(tmp_path / "fit"))
    same = model_studies.compare_models(comments, threads, model, model)
    assert same.where("gained > 0 OR lost > 0 OR current_rate != new_rate").isEmpty()
    reports = jobs.six_reports(jobs.score_comments(comments, threads, model))
    assert same.count() == 2 * reports.count()
    # With one label in ten, few comments pass the thresholds.
    few = labels.withColumn("label_code", F.when(F.col("input_id").endswith("0"), F.col("label_code")).otherwise("0"))
    other = jobs.fit_once(spark, comments, few, str(tmp_path / "other"))
    rows = model_studies.compare_models(comments, threads, model, other).collect()
    back = model_studies.compare_models(comments, threads, other, model).collect()
    assert sum(r.lost for r in rows) == sum(r.gained for r in back) > 0
    assert all(r.new_rate - r.current_rate == pytest.approx(100 * (r.gained - r.lost) / r.comments) for r in rows)
