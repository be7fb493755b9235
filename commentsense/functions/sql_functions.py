"""SQL-callable versions of the text and key functions.

``register_sql_functions`` creates session-scoped SQL functions whose bodies
are plain Spark SQL, so they expand into native expressions (no Python UDF)
and can be used anywhere SQL is, join conditions included:

* ``three(s)``: ``s`` from its fourth character on.
* ``sanitize(body)``: the model input in string form, unigrams then one
  space then bigrams, exactly as ``functions.text.san_string``.

The SQL text is generated from the same patterns and contraction table as
the column functions, so the two cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from commentsense.functions.lexicon import CONTRACTIONS
from commentsense.functions.text import (
    TOKEN_PATTERN,
    WORD,
    URL_TOKEN_PATTERN,
    WWW_TOKEN_PATTERN,
    CLAUSE_CUT_PATTERN,
)


def _str(s: str) -> str:
    """A Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def contraction_map_sql(mapping: dict[str, str] | None = None) -> str:
    """SQL map literal of the contraction table."""
    pairs = mapping if mapping is not None else CONTRACTIONS
    return "map(" + ", ".join(f"{_str(k)}, {_str(v)}" for k, v in pairs.items()) + ")"


def _last_start_sql(s: str, pattern: str) -> str:
    """SQL: 1-based start of the last match of a fixed-width pattern in ``s``; 0 if none."""
    return (
        f"CASE WHEN {s} RLIKE {_str(pattern)} "
        f"THEN length(regexp_extract({s}, {_str('(?s)^(.*)' + pattern)}, 1)) + 1 ELSE 0 END"
    )


def greedy_link_step_sql(cur: str) -> str:
    """SQL text of ``functions.text.greedy_link_step``: one linear-time greedy rewrite step."""
    link = r"\]\(https?://" + WORD

    def bind(value: str, var: str, body: str) -> str:
        return f"element_at(transform(array({value}), {var} -> {body}), 1)"

    rewritten = (
        f"concat(substring({cur}, 1, p - 1), substring({cur}, p + 1, q - p - 1), "
        f"substring({cur}, lp + 1))"
    )
    open_ = bind(_last_start_sql(f"substring({cur}, 1, q - 1)", r"\["), "p",
                 f"CASE WHEN p > 0 THEN {rewritten} ELSE {cur} END")
    link_ = bind(_last_start_sql(f"substring({cur}, 1, d - 1)", link), "q",
                 f"CASE WHEN q > 0 THEN {open_} ELSE {cur} END")
    dot = bind(_last_start_sql(f"substring({cur}, 1, lp - 1)", r"\." + WORD), "d",
               f"CASE WHEN d > 0 THEN {link_} ELSE {cur} END")
    return bind(_last_start_sql(cur, r"\)"), "lp", f"CASE WHEN lp > 0 THEN {dot} ELSE {cur} END")


def tokens_sql(body: str) -> str:
    """SQL expression: the final token list of ``body`` (greedy link rewrite)."""
    text = f"translate(lower({body}), {_str(chr(9) + chr(10))}, '  ')"
    step = (
        "(acc, x) -> named_struct('prev', acc.cur, 'cur', "
        f"CASE WHEN acc.cur = acc.prev OR NOT contains(acc.cur, '](http') THEN acc.cur "
        f"ELSE {greedy_link_step_sql('acc.cur')} END)"
    )
    folded = (
        f"aggregate(array_repeat(0, CAST(regexp_count(t, {_str(chr(92) + '[')}) AS INT)), "
        f"named_struct('prev', CAST(NULL AS STRING), 'cur', t), {step}, acc -> acc.cur)"
    )
    unwrapped = f"CASE WHEN contains(t, '](http') THEN {folded} ELSE t END"
    tokenized = f"regexp_extract_all({unwrapped}, {_str(TOKEN_PATTERN)}, 0)"
    keys = ", ".join(_str(k) for k in CONTRACTIONS)
    restored = (
        f"transform({tokenized}, w -> CASE WHEN w IN ({keys}) "
        f"THEN try_element_at({contraction_map_sql()}, w) ELSE w END)"
    )
    dropped = (
        f"filter({restored}, w -> NOT ((contains(w, '://') AND w RLIKE {_str(URL_TOKEN_PATTERN)}) "
        f"OR (startswith(w, 'www') AND w RLIKE {_str(WWW_TOKEN_PATTERN)})))"
    )
    # Bind the normalized text once through a one-element array.
    return f"element_at(transform(array({text}), t -> {dropped}), 1)"


def clauses_sql(tokens: str) -> str:
    """SQL expression: clauses of a token list, empty ones omitted."""
    padded = f"concat(' ', array_join({tokens}, ' '), ' ')"
    pieces = f"transform(split({padded}, {_str(CLAUSE_CUT_PATTERN)}, -1), p -> trim(p))"
    return f"transform(filter({pieces}, p -> p != ''), p -> split(p, ' ', -1))"


def bigrams_sql(clauses: str) -> str:
    """SQL expression: adjacent pairs inside each clause, joined by an underscore."""
    pairs = (
        "c -> zip_with(slice(c, 1, greatest(size(c) - 1, 0)), "
        "slice(c, 2, greatest(size(c) - 1, 0)), (a, b) -> concat_ws('_', a, b))"
    )
    return f"flatten(transform({clauses}, {pairs}))"


def sanitize_sql(body: str) -> str:
    """SQL expression: unigrams string, one space, bigrams string; NULL for NULL."""
    cl = clauses_sql(tokens_sql(body))
    inner = (
        "cl -> concat(array_join(flatten(cl), ' '), ' ', "
        f"array_join({bigrams_sql('cl')}, ' '))"
    )
    return f"CASE WHEN {body} IS NULL THEN NULL ELSE element_at(transform(array({cl}), {inner}), 1) END"


def register_sql_functions(spark: SparkSession) -> None:
    """Create the temporary SQL functions ``three`` and ``sanitize``."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION three(s STRING) RETURNS STRING "
        "RETURN substring(s, 4)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION sanitize(body STRING) RETURNS STRING "
        f"RETURN {sanitize_sql('body')}"
    )
