"""Benchmark passages in documents, against a plain search over word windows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from commentsense.llm import decontamination
from commentsense.llm.decontamination import find_benchmark_passages


def plain(text, items, window=10):
    """(words, hit words, item keys) by comparing every window with every item."""
    split = lambda t: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words = split(text)
    hit, found = set(), set()
    for key, item in items:
        own = split(item)
        for at in range(max(1, len(own) - window + 1) if own else 0):
            part = own[at : at + window]
            for i in range(len(words) - len(part) + 1):
                if words[i : i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(key)
    return len(words), len(hit), sorted(found)


def test_equals_plain_search(spark, make_docs, monkeypatch):
    """Invented texts over few words, so windows repeat and overlap."""
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "É", "ß1", "C"])
    sentence = lambda n: "".join(word() + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, sentence(n)) for i, n in enumerate([3, 12, 14, 25, 10, 1100])]
    items += [(7, None), (8, " ?! "), (9, "zz top"), (1, items[1][1])]
    texts = [sentence(rng.randrange(60)) + items[rng.randrange(6)][1][: rng.randrange(80)] for _ in range(30)]
    texts += [None, "", "...", "Zz, TOP", items[5][1], items[3][1] * 3]
    docs = make_docs(texts, leaks="old", item_id=5)
    table = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 40)
    for words in (10**6, 400):
        got = find_benchmark_passages(docs, table, automaton_words=words).orderBy("doc_id").collect()
        assert len(got) == len(texts)
        for row, text in zip(got, texts):
            assert (row.leaks.n_words, row.leaks.n_hit, row.leaks["items"]) == plain(text, items)


def test_offsets_and_empty_tables(spark, make_docs):
    docs = make_docs(['Né: "One, TWO;  three" é', "one two"])
    items = spark.createDataFrame([(1, "one two three"), (None, "Né")], "item_id long, text string")
    row = find_benchmark_passages(docs, items).where("doc_id = 0").first()
    assert [row.text[s.start : s.end] for s in row.leaks.spans] == ['Né: "One, TWO;  three']
    assert row.leaks["items"] == [1]
    assert find_benchmark_passages(docs, items.limit(0)).agg(F.sum("leaks.n_hit")).first()[0] == 0
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
