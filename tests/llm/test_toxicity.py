"""Class-conditional Kneser-Ney models: hand-worked probabilities and held-out labels.

The expressions and labels are made up for the test.
"""

from __future__ import annotations

import random

import numpy as np

from commentsense.llm import toxicity as T


def test_ngrams_stay_inside_words():
    codes, owner = T.ngrams([b"abc", b"b"])
    assert owner.tolist() == [0, 0, 0, 0, 1, 1]
    assert codes[0] == int.from_bytes(b"\x01" * 5 + b"a", "big")
    assert codes[4] == int.from_bytes(b"\x01" * 5 + b"b", "big")


def test_shared_probability_of_a_small_vocabulary():
    # After "a" come b (after one longer context) and c (after two): continuation
    # counts 1 and 2, discounted by 0.75 and filled up from the even distribution.
    grams = np.array([int.from_bytes(x, "big") for x in (b"xab", b"xac", b"yac")])
    assert np.allclose(T._shared(grams, 2)[:2] * 3 - 1.5 * T._shared(grams, 1)[:2], [0.25, 1.25])


def test_equal_classes_cannot_be_told_apart():
    counts = np.array([3.0, 1.0, 7.0])
    model = T.fit([b"one", b"two", b"three"], counts, counts)
    assert np.allclose(T.word_ratios(model, [b"one", b"twofold", b"zzz", b"three"]), 0)


def test_passages_are_compared_by_their_ratio_per_letter():
    ratios, letters = np.array([4.0, -1.0, 3.0, 3.0]), np.array([2.0, 8.0, 3.0, 2.0])
    assert T.passage_ratio(ratios, letters, 1) == 2.0
    assert T.passage_ratio(ratios, letters, 2) == 6 / 5
    assert T.passage_ratio(ratios, letters, 9) == 9 / 15
    assert T.passage_ratio(ratios[:0], letters[:0]) == 0.0


def _labelled(spark, n, seed):
    rng = random.Random(seed)
    plain = ["".join(rng.choice("etaoinsr") for _ in range(rng.randrange(2, 9))) for _ in range(300)]
    rows = []
    for i in range(n):
        words = [rng.choice(plain) for _ in range(rng.randrange(5, 200))]
        if toxic := int(i % 5 == 0):
            words[rng.randrange(len(words))] = "zwork" + rng.choice(plain)[:3]
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_new_forms_of_a_known_expression_are_found(spark):
    table = _labelled(spark, 1200, 1)
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic")
    trained = T.train(docs, labels.where("doc_id < 800"))
    rows = T.score(docs, trained).join(labels, "doc_id").where("doc_id >= 800").collect()
    assert all(0 <= r.toxicity <= 1 for r in rows)
    assert sum((r.toxicity >= 0.5) == bool(r.toxic) for r in rows) > 0.97 * len(rows)


def test_odd_rows_and_missing_classes(spark, make_docs):
    docs = make_docs([None, "", "a b", "a b", "x " * 50000], toxicity="clash")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    one = spark.createDataFrame([(2, 0), (3, None), (99, 0)], "doc_id long, toxic int")
    for labels in (none, one):
        scores = [r.toxicity for r in T.score(docs, T.train(docs, labels)).collect()]
        assert len(scores) == 5 and all(0 <= s < 0.5 for s in scores)
    assert T.score(make_docs([]), T.train(make_docs([]), one)).collect() == []
