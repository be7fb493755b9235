"""Comment text preparation as Spark column expressions.

Every function maps a Column to a Column and stays inside the JVM: regular
expressions, ``translate`` and array higher-order functions. No Python runs per
row, so the whole chain is one narrow stage that scales with the partitions of
the comment table.

The steps, in order:

1. ``normalize_text``: lowercase, tab and line feed to a space.
2. ``unwrap_links_greedy`` / ``unwrap_links_each``: Markdown links to anchors.
3. ``tokenize``: one regular-expression extraction.
4. ``restore_contractions``: whole-token lookup in a map literal.
5. ``drop_url_tokens``: remove URL and ``www`` tokens.
6. ``parsed_text``, ``split_clauses``, ``unigrams``, ``bigrams``, ``trigrams``,
   ``feature_terms``: the output forms.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from commentsense.functions.lexicon import CLAUSE_MARKS, CONTRACTIONS

# A word character: a Unicode letter, digit or underscore.
WORD = r"[\p{L}\p{N}_]"

# One token: the span from the first to the last ASCII letter or digit of a
# space-separated chunk, or any single letter, digit, underscore or mark
# outside that span. Other characters are skipped.
TOKEN_PATTERN = r"[a-z0-9](?:[^ ]*[a-z0-9])?|[\p{L}\p{N}_:?!.,;]"

# The same with Unicode edges: the span runs from the first to the last
# Unicode letter or digit, so accented letters at a word's edge stay in it.
UNICODE_TOKEN_PATTERN = r"[\p{L}\p{N}](?:[^ ]*[\p{L}\p{N}])?|[\p{L}\p{N}_:?!.,;]"

# One step of the greedy link rewrite: keep what precedes the last usable
# "[", the anchor, and what follows the last ")". (?s) lets "." cross
# carriage returns and other line separators.
GREEDY_LINK_PATTERN = (
    r"(?s)^(.*)\[(.*)\]\(https?://" + WORD + r"+.*\." + WORD + r"+.*\)(.*)"
)

# A single Markdown link whose anchor has no brackets and whose target has
# no ")" or space, starts with http(s):// and a word character, and later
# holds a "." followed by a word character. The "later holds" condition is a
# lookahead and the rest of the target is matched possessively, so a long
# target without a closing ")" is scanned once instead of backtracked.
EACH_LINK_PATTERN = (
    r"\[([^\[\]]*)\]\(https?://" + WORD + r"(?=[^) ]*\." + WORD + r")[^) ]*+\)"
)

# Tokens removed as URLs: an http(s) address with a dotted host, or a token
# starting with "www", any character, word characters, any character and a
# word character. In the first pattern "one word character, then anything"
# matches exactly what "word characters, then anything" does, and it does not
# backtrack quadratically on a long token without a dot.
URL_TOKEN_PATTERN = r"(?s)https?://" + WORD + r".*\." + WORD
WWW_TOKEN_PATTERN = r"(?s)^www." + WORD + r"+." + WORD

# A standalone mark between two spaces, used to cut " a b . c " into clauses.
CLAUSE_CUT_PATTERN = r" [.,;:?!](?= )"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _contraction_map(mapping: dict[str, str] | None = None) -> Column:
    pairs = mapping if mapping is not None else CONTRACTIONS
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(pairs.items())])


def _is_mark(token: Column) -> Column:
    return token.isin(*CLAUSE_MARKS)


def normalize_text(body: Column | str) -> Column:
    """Lowercase and turn each tab and line feed into one space.

    Carriage returns, other spaces and HTML entities are left alone.
    """
    return F.translate(F.lower(_col(body)), "\t\n", "  ")


def _bind(value: Column, fn) -> Column:
    """Evaluate ``value`` once and pass it to ``fn`` (a one-element array transform)."""
    return F.element_at(F.transform(F.array(value), fn), 1)


def _last_start(s: Column, pattern: str) -> Column:
    """1-based start of the last match of a fixed-width ``pattern`` in ``s``; 0 if none.

    ``^(.*)X`` with a greedy ``.*`` and a fixed-width ``X`` backtracks once
    over the string, so this is linear in its length.
    """
    head = F.regexp_extract(s, "(?s)^(.*)" + pattern, 1)
    return F.when(s.rlike(pattern), F.length(head) + 1).otherwise(F.lit(0))


def _prefix(s: Column, end: Column) -> Column:
    """``s`` up to, not including, 1-based position ``end``."""
    return F.substring(s, F.lit(1), end - 1)


def greedy_link_step(cur: Column) -> Column:
    """One step of the greedy link rewrite, in linear time.

    The greedy pattern keeps the text before the last usable ``[``, the text
    between it and the last usable ``](http(s)://`` and the text after the
    last ``)``. "Usable" is decided by four positions, each found by one
    backward scan: the last ``)``; the last ``.`` followed by a word
    character before it; the last ``](http(s)://`` plus a word character
    that ends before that dot; the last ``[`` before that. This gives the
    same result as ``GREEDY_LINK_PATTERN`` without its nested backtracking,
    which can take minutes on long comments full of brackets.
    """
    link = r"\]\(https?://" + WORD

    def with_paren(lp):
        def with_dot(d):
            def with_link(q):
                def with_open(p):
                    rewritten = F.concat(
                        _prefix(cur, p),
                        F.substring(cur, p + 1, q - p - 1),
                        F.substring(cur, lp + 1, 2**31 - 1),
                    )
                    return F.when(p > 0, rewritten).otherwise(cur)

                return F.when(q > 0, _bind(_last_start(_prefix(cur, q), r"\["), with_open)).otherwise(cur)

            return F.when(d > 0, _bind(_last_start(_prefix(cur, d), link), with_link)).otherwise(cur)

        return F.when(lp > 0, _bind(_last_start(_prefix(cur, lp), r"\." + WORD), with_dot)).otherwise(cur)

    return _bind(_last_start(cur, r"\)"), with_paren)


def unwrap_links_greedy_regex(text: Column | str) -> Column:
    """The greedy rewrite by its defining regular expression (slow on adversarial text)."""
    t = _col(text)
    steps = F.array_repeat(F.lit(0), F.regexp_count(t, F.lit(r"\[")).cast("int"))

    def step(acc: Column, _x: Column) -> Column:
        done = (acc["cur"] == acc["prev"]) | ~acc["cur"].contains("](http")
        nxt = F.when(done, acc["cur"]).otherwise(
            F.regexp_replace(acc["cur"], GREEDY_LINK_PATTERN, "$1$2$3")
        )
        return F.struct(acc["cur"].alias("prev"), nxt.alias("cur"))

    start = F.struct(F.lit(None).cast("string").alias("prev"), t.alias("cur"))
    folded = F.aggregate(steps, start, step, lambda acc: acc["cur"])
    return F.when(t.contains("](http"), folded).otherwise(t)


def unwrap_links_greedy(text: Column | str) -> Column:
    """Rewrite Markdown links the greedy way until no link is left.

    Each step keeps the text before the last usable ``[``, the anchor, and
    the text after the last ``)``. Every step removes one ``[``, so the number
    of ``[`` bounds the steps; the fold stops rewriting once a step changes
    nothing or no ``](http`` is left. Rows without ``](http`` skip the
    regular expression entirely.
    """
    t = _col(text)
    steps = F.array_repeat(F.lit(0), F.regexp_count(t, F.lit(r"\[")).cast("int"))

    def step(acc: Column, _x: Column) -> Column:
        done = (acc["cur"] == acc["prev"]) | ~acc["cur"].contains("](http")
        nxt = F.when(done, acc["cur"]).otherwise(greedy_link_step(acc["cur"]))
        return F.struct(acc["cur"].alias("prev"), nxt.alias("cur"))

    start = F.struct(F.lit(None).cast("string").alias("prev"), t.alias("cur"))
    folded = F.aggregate(steps, start, step, lambda acc: acc["cur"])
    return F.when(t.contains("](http"), folded).otherwise(t)


def unwrap_links_each(text: Column | str) -> Column:
    """Replace each Markdown link by its anchor, one link at a time, left to right."""
    return F.regexp_replace(_col(text), EACH_LINK_PATTERN, "$1")


def tokenize(text: Column | str, unicode_edges: bool = False) -> Column:
    """Split cleaned text into word tokens and single-character punctuation tokens.

    By default a token spans from the first to the last ASCII letter or digit
    of a chunk, so an accented letter at a word's edge becomes its own token
    ("café" gives "caf", "é"). ``unicode_edges=True`` keeps such letters in
    the word.
    """
    pattern = UNICODE_TOKEN_PATTERN if unicode_edges else TOKEN_PATTERN
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def restore_contractions(
    tokens: Column | str, mapping: dict[str, str] | None = None
) -> Column:
    """Replace each token that is a contraction key by its apostrophe form.

    Membership is tested against a hash set first, so only the few tokens
    that are keys pay for the map lookup.
    """
    pairs = mapping if mapping is not None else CONTRACTIONS
    table = _contraction_map(pairs)
    keys = list(pairs)
    return F.transform(
        _col(tokens), lambda t: F.when(t.isin(*keys), F.try_element_at(table, t)).otherwise(t)
    )


def drop_url_tokens(tokens: Column | str) -> Column:
    """Remove URL and www tokens; neighbours close the gap.

    The regular expressions only run on tokens that hold ``://`` or start
    with ``www``; every other token is kept after two substring checks.
    """
    def is_url(t: Column) -> Column:
        return (t.contains("://") & t.rlike(URL_TOKEN_PATTERN)) | (
            t.startswith("www") & t.rlike(WWW_TOKEN_PATTERN)
        )

    return F.filter(_col(tokens), lambda t: ~is_url(t))


def clean_tokens(
    body: Column | str,
    greedy_links: bool = True,
    mapping: dict[str, str] | None = None,
    unicode_edges: bool = False,
) -> Column:
    """Steps 1 to 5 in one expression: the final token list of a body."""
    text = normalize_text(body)
    text = unwrap_links_greedy(text) if greedy_links else unwrap_links_each(text)
    return drop_url_tokens(restore_contractions(tokenize(text, unicode_edges), mapping))


def parsed_text(tokens: Column | str) -> Column:
    """Final tokens, marks included, joined by single spaces."""
    return F.array_join(_col(tokens), " ")


def split_clauses(tokens: Column | str) -> Column:
    """Cut tokens into clauses at standalone marks; empty clauses are omitted.

    Tokens never hold a space, so the clause cut is one split of the
    space-joined tokens at every mark that stands between two spaces.
    """
    t = _col(tokens)
    padded = F.concat(F.lit(" "), F.array_join(t, " "), F.lit(" "))
    pieces = F.transform(F.split(padded, CLAUSE_CUT_PATTERN, -1), lambda p: F.trim(p))
    kept = F.filter(pieces, lambda p: p != F.lit(""))
    return F.when(t.isNull(), F.lit(None)).otherwise(
        F.transform(kept, lambda p: F.split(p, " ", -1))
    )


def unigrams(tokens: Column | str) -> Column:
    """Tokens other than the six marks, order and repeats kept."""
    return F.filter(_col(tokens), lambda t: ~_is_mark(t))


def _ngrams_of_clause(clause: Column, n: int) -> Column:
    size = F.size(clause)
    length = F.greatest(size - (n - 1), F.lit(0))
    shifted = [F.slice(clause, i + 1, length) for i in range(n)]
    if n == 2:
        return F.zip_with(shifted[0], shifted[1], lambda a, b: F.concat_ws("_", a, b))
    pairs = F.zip_with(shifted[0], shifted[1], lambda a, b: F.concat_ws("_", a, b))
    return F.zip_with(pairs, shifted[2], lambda ab, c: F.concat_ws("_", ab, c))


def ngrams(clauses: Column | str, n: int) -> Column:
    """Adjacent n-grams (n = 2 or 3) inside each clause, joined by ``_``."""
    if n not in (2, 3):
        raise ValueError("n must be 2 or 3")
    return F.flatten(F.transform(_col(clauses), lambda c: _ngrams_of_clause(c, n)))


def bigrams(clauses: Column | str) -> Column:
    """Adjacent word pairs inside each clause, joined by ``_``."""
    return ngrams(clauses, 2)


def trigrams(clauses: Column | str) -> Column:
    """Adjacent word triples inside each clause, joined by ``_``."""
    return ngrams(clauses, 3)


def feature_terms(unigram_col: Column | str, bigram_col: Column | str) -> Column:
    """The model's input: unigrams then bigrams; a missing text gives ``[]``."""
    empty = F.array().cast("array<string>")
    return F.concat(F.coalesce(_col(unigram_col), empty), F.coalesce(_col(bigram_col), empty))


def san_string(unigram_col: Column | str, bigram_col: Column | str) -> Column:
    """Unigrams string, one space, bigrams string: the model input in string form."""
    return F.concat(
        F.array_join(_col(unigram_col), " "), F.lit(" "), F.array_join(_col(bigram_col), " ")
    )


def split_terms(san: Column | str) -> Column:
    """Split a string-form model input at every single space, keeping empty pieces."""
    return F.split(_col(san), " ", -1)
