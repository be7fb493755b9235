"""Vocabulary, vectors, classifiers, folds, splits and model persistence."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from commentsense.operators.split import assign_folds, half_of
from commentsense.plans import model as M


def test_vocabulary_counts_rows_not_repeats(spark):
    rows = [(["a", "x"],)] * 5 + [(["b"] * 9,)] * 4
    df = spark.createDataFrame(rows, "terms array<string>")
    vocab = {r.term: r.rows for r in M.fit_vocabulary(df).collect()}
    assert vocab == {"a": 5, "x": 5}


def test_vocabulary_cap_keeps_most_frequent(spark):
    rows = [(["a", "b", "c"],)] * 6 + [(["a", "b"],)] * 2 + [(["a"],)]
    df = spark.createDataFrame(rows, "terms array<string>")
    assert [r.term for r in M.fit_vocabulary(df, vocab_size=2).collect()] == ["a", "b"]


def test_binary_vector_ignores_repeats_and_unknown(spark):
    vocab = spark.createDataFrame([("a", 5)], "term string, rows long")
    model = M.vocabulary_model(vocab)
    df = spark.createDataFrame([(["a", "a", "z"],)], "terms array<string>")
    assert model.transform(df).select(vector_to_array("features")).first()[0] == [1.0]


def test_empty_vocabulary_raises(spark):
    vocab = spark.createDataFrame([], "term string, rows long")
    with pytest.raises(ValueError):
        M.vocabulary_model(vocab)


def _separable(spark, n=60):
    rows = []
    for i in range(n):
        label = i % 2
        terms = ["good", f"w{i % 7}"] if label else ["bad", f"w{i % 5}"]
        rows.append((f"id{i}", f"a{i}", terms, label, 1 - label))
    return spark.createDataFrame(rows, "id string, assignment_id string, terms array<string>, positive int, negative int")


def test_small_training_tables_are_fitted_in_one_partition(spark, monkeypatch):
    """However finely the rows were dealt, each iteration of a fit sends one gradient."""
    vec = M.vocabulary_model(M.fit_vocabulary(_separable(spark), min_df=1)).transform(_separable(spark)).repartition(40)
    made, partitions = M.classifier, []

    class Recording:
        def __init__(self, *settings):
            self.made = made(*settings)

        def fit(self, data):
            partitions.append(data.rdd.getNumPartitions())
            return self.made.fit(data)

    monkeypatch.setattr(M, "classifier", Recording)
    assert M.cross_validate(vec, "positive").mean_auc == pytest.approx(1.0)
    assert partitions == [1] * 6


def test_separable_data_gives_auc_one_and_sigmoid_law(spark):
    df = _separable(spark)
    vocab = M.vocabulary_model(M.fit_vocabulary(df, min_df=1))
    vec = vocab.transform(df)
    pos = M.train_classifier(vec, "positive")
    neg = M.train_classifier(vec, "negative")
    cv = M.cross_validate(vec, "positive")
    assert cv.mean_auc == pytest.approx(1.0)
    assert len(cv.fold_aucs) == 5 and all(a is not None for a in cv.fold_aucs)
    model = M.sentiment_pipeline(vocab, pos, neg)
    probs = M.probabilities(df, model).select("terms", "p_pos", "p_neg").collect()
    weights = dict(zip(vocab.vocabulary, pos.coefficients.toArray()))
    for r in probs:
        z = pos.intercept + sum(weights[t] for t in set(r.terms) if t in weights)
        assert r.p_pos == pytest.approx(1 / (1 + math.exp(-z)), abs=1e-9)


def test_saved_model_gives_identical_probabilities(spark, tmp_path):
    df = _separable(spark)
    vocab = M.vocabulary_model(M.fit_vocabulary(df, min_df=1))
    vec = vocab.transform(df)
    model = M.sentiment_pipeline(vocab, M.train_classifier(vec, "positive"), M.train_classifier(vec, "negative"))
    before = sorted(M.probabilities(df, model).select("id", "p_pos", "p_neg").collect())
    M.save_model(model, str(tmp_path / "m"))
    after = sorted(M.probabilities(df, M.load_model(str(tmp_path / "m"))).select("id", "p_pos", "p_neg").collect())
    assert before == after
    with pytest.raises(Exception):
        M.save_model(model, str(tmp_path / "m"))


def test_folds_are_stratified_disjoint_and_complete(spark):
    rows = [(f"id{i}", f"a{i}", 1.0 if i < 12 else 0.0) for i in range(200)]
    df = spark.createDataFrame(rows, "id string, assignment_id string, label double")
    folded = assign_folds(df, "label", folds=5, seed=3).collect()
    assert len(folded) == 200 and len({(r.id, r.assignment_id) for r in folded}) == 200
    for k in range(5):
        labels = [r.label for r in folded if r.fold == k]
        assert 1.0 in labels and 0.0 in labels
    again = assign_folds(df.repartition(3), "label", folds=5, seed=3).collect()
    assert sorted((r.id, r.fold) for r in folded) == sorted((r.id, r.fold) for r in again)


def test_folds_keep_copies_together_and_ignore_row_order(spark):
    # Made-up re-fetches: the same comment and answer with another text.
    rows = [(f"id{i % 400}", f"text {i}", float(i % 7 == 0)) for i in range(1200)]
    df = spark.createDataFrame(rows, "id string, body string, label double")
    folded = assign_folds(df, "label").collect()
    assert len(folded) == 1200
    fold_of = {r.id: r.fold for r in folded}
    assert all(fold_of[r.id] == r.fold for r in folded)
    positive = {r.id for r in folded if r.label}
    for ids in (positive, set(fold_of) - positive):
        sizes = [sum(fold_of[i] == k for i in ids) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1
    again = assign_folds(df.orderBy(F.rand(3)).repartition(7), "label").collect()
    assert {r.body: r.fold for r in again} == {r.body: r.fold for r in folded}


def test_grid_picks_and_refits_the_better_setting(spark):
    df = _separable(spark)
    vec = M.vocabulary_model(M.fit_vocabulary(df, min_df=1)).transform(df)
    # Such a strong penalty leaves equal scores and an area of one half.
    cv = M.cross_validate(vec, "positive", grid=((1e12, 10), (0.1, 10)))
    assert cv.reg_param == 0.1 and cv.mean_auc == pytest.approx(1.0)
    assert any(abs(c) > 1e-6 for c in cv.model.coefficients.toArray())


def test_halves_keep_copies_together(spark):
    rows = [(f"id{i % 300}",) for i in range(1200)]
    df = spark.createDataFrame(rows, "id string").withColumn("half", half_of(F.col("id"), "positive", 42))
    per_id = df.groupBy("id").agg(F.countDistinct("half").alias("n")).where("n > 1").count()
    assert per_id == 0
    train = df.where("half = 'train'").count()
    assert abs(train - 600) <= 3 * (1200 ** 0.5) / 2 + 4
    other = df.withColumn("h2", half_of(F.col("id"), "negative", 42))
    assert other.where("half != h2").count() > 0


def test_vocabulary_cap_is_exact_with_ties(spark):
    rows = [([f"t{j}" for j in range(40)],)] * 6 + [([f"u{j}" for j in range(30)],)] * 5
    df = spark.createDataFrame(rows, "terms array<string>")
    vocab = M.fit_vocabulary(df, vocab_size=50).collect()
    assert len(vocab) == 50
    assert sum(1 for r in vocab if r.term.startswith("t")) == 40
    again = M.fit_vocabulary(df.repartition(4), vocab_size=50).collect()
    assert sorted(vocab) == sorted(again)


def test_first_k_by_hash_exact(spark):
    from commentsense.operators.ranking import first_k_by_hash

    df = spark.range(5000).withColumnRenamed("id", "k").repartition(6)
    for k in (0, 1, 999, 5000, 7000):
        got = first_k_by_hash(df, k, ["k"]).collect()
        assert len(got) == min(k, 5000) and len({r.k for r in got}) == len(got)


def test_held_out_auc_on_full_tables(spark, data_root, tmp_path):
    """Trained on the sf0.1 tables, both classifiers rank held-out rows well above chance."""
    from commentsense.plans import jobs
    from commentsense.sources import tables

    folder = f"{data_root}/sf0.1"
    trained = jobs.train_sentiment_models(
        spark, tables.read_comments(spark, folder), tables.read_labels(spark, folder), str(tmp_path / "t")
    )
    summary = {r.target: r for r in trained.summary(spark).collect()}
    for target in M.TARGETS:
        assert summary[target].test_auc > 0.6
        assert 0.5 < summary[target].cv_auc <= 1.0
