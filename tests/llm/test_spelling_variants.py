"""Near words against a plain comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from commentsense.llm.spelling_variants import count_words, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    """Whether deleting or replacing one letter of the longer word gives the other."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


@pytest.fixture(scope="module")
def counts():
    """Invented words over few letters, long ones and one crowded group among them."""
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 8))) for _ in range(500)}
    words |= {"crowd" + chr(97 + i) + chr(97 + j) for i in range(12) for j in range(12)}
    long = "".join(rng.choice("xy") for _ in range(150))
    words |= {long, long[:70] + long[71:], long[:149], long[:20] + "é" + long[21:], long[:21] + "zz" + long[23:], "日本語です", "日本です"}
    return {word: rng.choice([1, 3, 3, 9, 40]) for word in sorted(words)}


def test_near_words_equal_all_pairs(spark, counts):
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = [(r.word, r.near) for r in near_words(table).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in counts for b in counts if a != b and one_edit(a, b)}


def test_forms_and_roots(spark, counts):
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, root string")
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in counts if w != word and one_edit(w, word)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    got = {r.word: r for r in spelling_variants(table).collect()}
    assert set(got) == set(counts)
    for word, row in got.items():
        assert (row.form, row.root, row.n, row.n_near) == (forms[word], root(word), counts[word], len(near[word]))
        assert row.form_n == (counts[forms[word]] if forms[word] else None)
    assert spelling_variants(table.limit(0)).count() == 0


def test_count_words(spark, make_docs):
    docs = make_docs(["Häuser häuser HÄUSER", "hÄuser, häuser-x2y", None, "", "häuser häuser\thouse"], n=1, word="w")
    got = {r.word: r.n for r in count_words(docs).collect()}
    assert got == {"häuser": 5}
    assert {r.word: r.n for r in count_words(docs, min_letters=1, min_count=1).collect()}["hÄuser"] == 2
