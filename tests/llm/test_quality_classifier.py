"""Weak-label quality: recovered accuracies, and agreement with held-back labels."""

from __future__ import annotations

import numpy as np
import pytest

from commentsense.llm import quality_classifier as Q
from commentsense.llm.common import read_documents


def test_accuracies_are_recovered_from_votes_alone():
    rng = np.random.default_rng(2)
    right = np.array([0.95, 0.9, 0.8, 0.7, 0.85])
    good = rng.random(50_000) < 0.7
    correct = rng.random((50_000, 5)) < right
    votes = np.where(correct == good[:, None], 1, -1) * (rng.random((50_000, 5)) < 0.8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert Q.fit_labellers(patterns, counts)["accuracy"] == pytest.approx(right, abs=0.03)


def test_scores_agree_with_unseen_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = read_documents(spark, folder).select("doc_id", "text")
    scored = Q.score(docs, Q.train(docs), out="score")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.join(labels, "doc_id").collect()
    assert sum((r.score >= 0.5) == bool(r.quality) for r in rows) > 0.95 * len(rows)


def test_null_texts_and_copies_do_not_crowd_the_sample(make_docs, monkeypatch):
    drawn = []
    fit = Q.fit_scorer
    monkeypatch.setattr(Q, "fit_scorer", lambda rows, targets: drawn.extend(rows) or fit(rows, targets))
    texts = [None] * 300 + ["The same sentence again."] * 200 + [f"Sentence {'x' * i} is new." for i in range(200)]
    Q.train(make_docs(texts), max_documents=60)
    sizes = [len(numbers) for numbers, _ in drawn]
    assert len(drawn) == 60 and min(sizes) > 0
    copies = sum(np.array_equal(n, m) for n, _ in drawn for m, _ in drawn) - 60
    assert 0 < copies < 50 * 49


def test_odd_rows(make_docs):
    docs = make_docs([None, "", "A plain sentence.", "A plain sentence.", "x### y$$$ " * 20000], quality=7)
    rows = Q.score(docs, Q.train(docs)).orderBy("doc_id").collect()
    assert rows[0].quality == rows[1].quality == 0 and rows[2].quality == rows[3].quality
    assert Q.score(make_docs([]), Q.train(make_docs([]))).collect() == []
