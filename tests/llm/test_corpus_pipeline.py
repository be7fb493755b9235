"""The pipeline end to end on a small table."""

from __future__ import annotations

import numpy as np

import corpus_pipeline as P
from commentsense.llm.common import read_documents


def test_stages_keep_columns_and_remove_what_they_should(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = read_documents(spark, folder)
    counts, columns = [docs.count()], docs.columns
    for name, stage in P.STAGES[:-1]:
        docs = P.stored(stage(spark, docs, folder), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True)
    assert counts[1] > 0.97 * counts[0] and counts[-1] > 0.6 * counts[0]
    packed = P.pack_sequences(spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.select("doc_id").collect()}
    ends = sum(np.frombuffer(r.ids, "<u4")[-1] == 1 for r in packed if r.start + len(r.ids) // 4 == r.doc_tokens)
    assert ends == docs.count()


def test_texts_without_words_go_after_cutting_passages(spark, make_docs):
    docs = make_docs([None, "", " \n\t\n", "x" * 300, "two words\n", "é"], n_chars=1)
    rows = P.drop_repeated_passages(spark, docs, "").collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in rows} == {4: ("two words\n", 10), 5: ("é", 1)}
