"""Language identification: forward-backward against brute force, and held-out accuracy."""

from __future__ import annotations

import itertools

import numpy as np

from commentsense.llm import language_id as L
from commentsense.llm.common import id_remainder, read_documents


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    lengths, moves = np.array([5, 3, 1]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(5, 3, 3))
    got, pairs = L.forward_backward(scores, lengths, moves)
    expected_pairs = np.zeros((3, 3))
    for s, length in enumerate(lengths):
        marginal, total, own = np.zeros((length, 3)), 0.0, np.zeros((3, 3))
        for path in itertools.product(range(3), repeat=int(length)):
            steps = list(zip(path, path[1:]))
            weight = np.exp(sum(scores[t, s, y] for t, y in enumerate(path)) + sum(moves[a, b] for a, b in steps))
            total += weight
            for t, y in enumerate(path):
                marginal[t, y] += weight
            for a, b in steps:
                own[a, b] += weight
        assert np.allclose(got[:length, s], marginal / total) and not got[length:, s].any()
        expected_pairs += own / total
    assert np.allclose(pairs, expected_pairs)


def test_held_out_accuracy_and_odd_rows(spark, data_root, make_docs):
    docs = read_documents(spark, f"{data_root}/sf0.01")
    held_out = id_remainder("doc_id", 4) == 2
    trained = L.train(docs.where(~held_out))
    rows = L.identify(docs.where(held_out), trained, out="source").select("lang", "source").collect()
    assert sum(r.lang == r.source.lang for r in rows) > 0.95 * len(rows)
    assert all(0 <= r.source.score <= 1 for r in rows)
    odd = [None, "", " 12 !! \n", "the of and that", "the " * 50000, "東京"]
    got = [r.language for r in L.identify(make_docs(odd, language=1), trained).orderBy("doc_id").collect()]
    assert [g.lang for g in got[:3]] == ["und"] * 3 and got[3].lang == got[4].lang == "en"
    assert got[5].lang != "und"


def test_mixed_text_is_labelled_word_by_word():
    texts = [["the", "of", "and"] * 20, ["le", "et", "une"] * 20]
    weights, moves = L.fit([[w.encode() for w in t] for t in texts * 20], [0, 1] * 20, 2)
    words = [w.encode() for w in ["the", "of", "and", "le", "une", "et"]]
    marginal, _ = L.forward_backward(L.emissions(weights, words)[:, None, :2], np.array([6]), moves)
    assert marginal[:, 0].argmax(1).tolist() == [0, 0, 0, 1, 1, 1]


def test_nothing_to_learn_from(make_docs):
    docs = make_docs(["some text"], lang=None)
    trained = L.train(docs.withColumn("lang", docs.lang.cast("string")))
    assert L.identify(docs, trained).first().language.lang == "und"
    assert L.identify(make_docs([]), trained).collect() == []
