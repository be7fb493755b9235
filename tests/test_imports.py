"""Imports of made-up dump files: any order, repeats and stopped runs give the same corpus."""

from __future__ import annotations

import itertools
import os
import shutil

import pytest

from commentsense.plans import imports
from commentsense.plans import jobs
from commentsense.plans import model as M

COMMENTS = "id string, link_id string, body string, author_flair_text string, created_utc long, gilded long, score long"


@pytest.fixture(scope="module")
def setting(spark):
    """Stored comments, threads, classifiers that know two words, and three dump files."""
    words = [("good", 1, 0), ("bad", 0, 1)] * 6
    rows = spark.createDataFrame([([w], p, n) for w, p, n in words], "terms array<string>, positive int, negative int")
    vocab = M.vocabulary_model(M.fit_vocabulary(rows))
    vectors = vocab.transform(rows)
    model = M.sentiment_pipeline(vocab, M.train_classifier(vectors, "positive"), M.train_classifier(vectors, "negative"))
    comments = spark.createDataFrame([("a", "t3_x", "good", "Ohio", 5, 0, 1), ("b", "t3_x", "bad", None, 90_000, 0, 1)], COMMENTS)
    threads = spark.createDataFrame([("x", "X", 1), ("y", "Y", 2)], "id string, title string, score long")
    line = lambda i, body, day: f'{{"id":"{i}","link_id":"t3_y","body":"{body}","created_utc":{day * 86_400}}}'
    files = {
        "one": [line("a", "good", 0), "{broken", "", line("q", "&gt quoted", 0)],
        "two": [line("c", "bad", 1), '{"id":"d","link_id":"t3_y","body":"good"}', '{"id":"e","link_id":"t3_none","body":"good"}'],
        "three": ["[]", line("f", "good bad", 3)],
    }
    tables = {
        name: spark.createDataFrame([(name, i, text) for i, text in enumerate(texts, 1)], "file_name string, line_no long, line string")
        for name, texts in files.items()
    }
    return comments, threads, model, tables


def report(spark, folder):
    return sorted((str(r.date), r.comments, r.imported, r.Positive, r.Negative) for r in imports.daily_report(imports.scored_comments(spark, folder)).collect())


def test_order_repeats_and_stops_do_not_matter(spark, setting, tmp_path):
    comments, threads, model, tables = setting
    scored = jobs.score_comments(comments, threads, model)

    def corpus(name, batches):
        folder = str(tmp_path / name)
        imports.start_corpus(scored, folder)
        for batch in batches:
            imports.import_lines(spark, batch, threads, model, folder)
        return folder

    one, two, three = tables.values()
    whole = corpus("whole", [one.unionByName(two).unionByName(three)])
    want = report(spark, whole)
    assert [r[:3] for r in want] == [("1970-01-01", 2, 1), ("1970-01-02", 2, 1), ("1970-01-04", 1, 1), ("None", 1, 1)]
    bad = sorted(tuple(r) for r in imports.bad_lines(spark, whole).collect())
    assert bad == [("one", 2, "{broken"), ("three", 1, "[]")]

    for i, order in enumerate(itertools.islice(itertools.permutations([one, two, three]), 0, 6, 5)):
        assert report(spark, corpus(f"order{i}", order)) == want
    again = corpus("again", [one.where("line_no < 3"), one, two, one, three.unionByName(two)])
    assert report(spark, again) == want
    assert sorted(tuple(r) for r in imports.bad_lines(spark, again).collect()) == bad

    # A run without its mark of success was stopped: its lines are read again.
    stopped = corpus("stopped", [one])
    runs = set(os.listdir(stopped))
    imports.import_lines(spark, two, threads, model, stopped)
    (last,) = set(os.listdir(stopped)) - runs
    shutil.copytree(f"{stopped}/{last}", f"{stopped}/run-half", ignore=shutil.ignore_patterns("_SUCCESS"))
    imports.import_lines(spark, three, threads, model, stopped)
    assert report(spark, stopped) == want
    assert report(spark, corpus("none", [])) == [("1970-01-01", 1, 0, *want[0][3:]), ("1970-01-02", 1, 0, *want[1][3:])]


def test_ledger_knows_single_lines(spark, setting, tmp_path):
    _, threads, model, _ = setting
    lines = spark.range(1, 70_001).selectExpr("'f' AS file_name", "id AS line_no", "'' AS line")
    folder = str(tmp_path / "ledger")
    imports.import_lines(spark, lines.where("line_no % 3 = 0 OR line_no = 32768"), threads, model, folder)
    left = imports.unread_lines(spark, lines, folder)
    assert left.count() == lines.where("line_no % 3 != 0 AND line_no != 32768").count()
    assert left.where("line_no % 3 = 0 OR line_no = 32768").isEmpty()
