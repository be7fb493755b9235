"""Text preparation: hand-traced cases, rules and properties."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from commentsense.functions import text as T
from commentsense.functions.sql_functions import register_sql_functions
from commentsense.plans.corpus import sanitize_strings, with_text_forms

# (input, parsed text, unigrams, bigrams, trigrams), traced by hand from the rules.
CASES = [
    ("Hello, World! Nice day.", "hello , world ! nice day .", "hello world nice day", "nice_day", ""),
    ("I dont\tknow\nyet", "i don't know yet", "i don't know yet", "i_don't don't_know know_yet",
     "i_don't_know don't_know_yet"),
    ("read [this](https://ex.com/a) now", "read this now", "read this now", "read_this this_now",
     "read_this_now"),
    ("see [a](http://x.com) and (b) too", "see a too", "see a too", "see_a a_too", "see_a_too"),
    ("go to http://ex.com/p. then www.ex.org now", "go to . then now", "go to then now",
     "go_to then_now", ""),
    ("$100 (50%) u.s.a. e-mail", "100 50 u.s.a . e-mail", "100 50 u.s.a e-mail", "100_50 50_u.s.a",
     "100_50_u.s.a"),
    ("wait... what?!", "wait . . . what ? !", "wait what", "", ""),
    ("Café ok", "caf é ok", "caf é ok", "caf_é é_ok", "caf_é_ok"),
    ("&gt; quoted &amp; more", "gt ; quoted amp ; more", "gt quoted amp more", "quoted_amp", ""),
    ("well, we were ill", "we'll , we we're i'll", "we'll we we're i'll", "we_we're we're_i'll",
     "we_we're_i'll"),
    ("_a_ *b*", "_ a _ b", "_ a _ b", "__a a__ __b", "__a__ a___b"),
    ("one,two", "one,two", "one,two", "", ""),
    ("http://localhost wwwwwww", "http://localhost", "http://localhost", "", ""),
    ("[deleted]", "deleted", "deleted", "", ""),
    ("a\r\nb", "a b", "a b", "a_b", ""),
    ("***", "", "", "", ""),
]


def _forms(spark, bodies, greedy=True):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    out = with_text_forms(df, forms=("parsed_text", "unigrams", "bigrams", "trigrams"), greedy_links=greedy)
    return {r.i: r for r in out.collect()}


def test_hand_traced_cases(spark):
    got = _forms(spark, [c[0] for c in CASES])
    for i, (body, parsed, uni, bi, tri) in enumerate(CASES):
        r = got[i]
        assert r.parsed_text == parsed, body
        assert " ".join(r.unigrams) == uni, body
        assert " ".join(r.bigrams) == bi, body
        assert " ".join(r.trigrams) == tri, body


def test_each_link_rewrite_keeps_text_between_links(spark):
    df = spark.createDataFrame(
        [("see [a](http://x.com) and (b) too",), ("[a](https://x.io/1) [b](https://y.io/2)",),
         ("[a](ftp://x.y)",), (None,)],
        "body string",
    )
    out = [r[0] for r in df.select(T.unwrap_links_each(T.normalize_text("body"))).collect()]
    assert out == ["see a and (b) too", "a b", "[a](ftp://x.y)", None]


def test_greedy_rewrite_repeats_until_no_link(spark):
    df = spark.createDataFrame([("x [a](http://b.c) [d](https://e.f) y",)], "body string")
    assert df.select(T.unwrap_links_greedy("body")).first()[0] == "x a d y"


def test_null_body(spark):
    df = spark.createDataFrame([(None,)], "body string")
    r = with_text_forms(df, forms=("parsed_text", "unigrams", "bigrams", "terms", "clauses")).first()
    assert r.parsed_text is None and r.unigrams is None and r.bigrams is None and r.clauses is None
    assert r.terms == []


def test_contractions_whole_token_only(spark):
    df = spark.createDataFrame([(["dont", "dontt", "im", "oclock", "tis", "ol", "yall", "x"],)], "t array<string>")
    assert df.select(T.restore_contractions("t")).first()[0] == [
        "don't", "dontt", "i'm", "o'clock", "'tis", "'ol", "y'all", "x"
    ]


def test_url_tokens(spark):
    toks = ["http://localhost", "example.com", "www.example.com/1", "wwwwwww", "https://a.b", "xhttp://q.r"]
    df = spark.createDataFrame([(toks,)], "t array<string>")
    assert df.select(T.drop_url_tokens("t")).first()[0] == ["http://localhost", "example.com"]


def test_clauses_omit_empty(spark):
    df = spark.createDataFrame([([".", "a", "b", ",", ",", "c", "!"],)], "t array<string>")
    assert df.select(T.split_clauses("t")).first()[0] == [["a", "b"], ["c"]]


def test_feature_terms_never_empty_string(spark):
    got = _forms(spark, ["[deleted]", "***"])
    df = spark.createDataFrame([("[deleted]",), ("***",)], "body string")
    terms = [r.terms for r in with_text_forms(df, forms=("terms",)).collect()]
    assert terms == [["deleted"], []]
    assert got[0].parsed_text == "deleted"


def test_sql_function_matches_column_functions(spark):
    register_sql_functions(spark)
    bodies = [c[0] for c in CASES] + [None, "a [b](https://c.d) e, f g"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    df.createOrReplaceTempView("t_bodies")
    via_sql = {r.i: r.san for r in spark.sql("SELECT i, sanitize(body) AS san FROM t_bodies").collect()}
    forms = with_text_forms(df, forms=("unigrams", "bigrams"))
    direct = {r.i: r.san for r in forms.select("i", T.san_string("unigrams", "bigrams").alias("san")).collect()}
    assert via_sql == direct
    assert spark.sql("SELECT three('t3_abc'), three('ab'), three(NULL)").first() == ("abc", "", None)


def test_text_plan_has_no_python(spark):
    df = spark.createDataFrame([("a b",)], "body string")
    plan = sanitize_strings(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


words = st.text(alphabet=st.sampled_from(list("abcxyz.,;:?!'é_ -\t\n\r*[]()")), max_size=60)


@settings(max_examples=40, deadline=None)
@given(st.lists(words, min_size=1, max_size=8))
def test_properties(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    out = with_text_forms(df, forms=("tokens", "clauses", "unigrams", "bigrams", "trigrams")).collect()
    for r in out:
        for tok in r.tokens:
            assert tok != "" and " " not in tok
        assert sum(len(c) for c in r.clauses) == len(r.unigrams)
        assert len(r.bigrams) == sum(max(len(c) - 1, 0) for c in r.clauses)
        assert len(r.trigrams) == sum(max(len(c) - 2, 0) for c in r.clauses)
        for c in r.clauses:
            assert c and all(t not in (".", ",", ";", ":", "?", "!") for t in c)


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from commentsense.plans.corpus import sanitize_corpus
    from commentsense.sources.tables import read_comments

    c = read_comments(spark, sf001, ["id", "body"])
    one = sorted(sanitize_corpus(c.coalesce(1)).collect())
    many = sorted(sanitize_corpus(c.repartition(7)).collect())
    assert one == many


@pytest.mark.parametrize(
    "body,expected",
    [("a\u00a0b c", ["a\u00a0b", "c"]), ("\u00bdx", ["\u00bd", "x"]), ("caf\u00e9s", ["caf\u00e9s"]), ("caf\u00e9", ["caf", "\u00e9"])],
)
def test_unicode_edges(spark, body, expected):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(T.clean_tokens("body")).first()[0] == expected


link_bits = st.lists(
    st.sampled_from(["[", "]", "(", ")", "](http://", "](https://", ".", "a", "é", "_", " ", "x.y", ")."]),
    max_size=25,
).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(link_bits, min_size=1, max_size=10))
def test_linear_greedy_rewrite_equals_its_pattern(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(T.unwrap_links_greedy("t").alias("a"), T.unwrap_links_greedy_regex("t").alias("b")).collect()
    assert all(r.a == r.b for r in got)


def test_greedy_rewrite_is_fast_on_bracket_spam(spark):
    import time

    # Made-up spam comment for the test: many unclosed links, the worst case
    # for a backtracking pattern.
    spam = "[x](http://a.b" * 1000 + " c"
    df = spark.createDataFrame([(spam,)], "t string")
    start = time.time()
    assert df.select(T.unwrap_links_greedy("t")).first()[0] == spam
    assert time.time() - start < 30


def test_each_link_rewrite_is_fast_on_unclosed_targets(spark):
    import time

    # Made-up spam comment for the test: one link target with thousands of
    # dots and no closing parenthesis.
    spam = "[a](http://" + "x." * 20000 + "y z"
    df = spark.createDataFrame([(spam,)], "t string")
    start = time.time()
    assert df.select(T.unwrap_links_each("t")).first()[0] == spam
    assert time.time() - start < 5
