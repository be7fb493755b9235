"""Reference SQL (DuckDB dialect) for the jobs in ``table_jobs``.

Each constant states, in plain SQL over the tables registered as views under
their own names (``forum_comments``, ``forum_threads``, ``comment_labels``,
``comment_dump_lines``), what the job of the same name returns. The tests
run these in DuckDB and compare with the Spark jobs. They are a second,
independent statement of each result, not the implementation: the text SQL
walks token lists by index, and the greedy link rewrite is a recursive query.
"""

from __future__ import annotations

from commentsense.functions.lexicon import CLAUSE_MARKS, CONTRACTIONS
from commentsense.functions.text import (
    GREEDY_LINK_PATTERN,
    TOKEN_PATTERN,
    WWW_TOKEN_PATTERN,
)

# One Markdown link, and URL tokens, in their defining forms (DuckDB's engine
# does not backtrack, so these need no rewriting).
_EACH_LINK = r"\[([^\[\]]*)\]\(https?://[\p{L}\p{N}_][^) ]*\.[\p{L}\p{N}_][^) ]*\)"
_URL_TOKEN = r"(?s)https?://[\p{L}\p{N}_]+.*\.[\p{L}\p{N}_]+"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_MARKS = "(" + ", ".join(_q(m) for m in CLAUSE_MARKS) + ")"
_MAP = "MAP {" + ", ".join(f"{_q(k)}: {_q(v)}" for k, v in CONTRACTIONS.items()) + "}"
# A character that never occurs in a token, used to cut clauses.
_CUT = "chr(57344)"


# Unicode lowercasing as Java and Python apply it: a dotted capital I keeps
# its dot as a combining mark, and a capital sigma at the end of a word
# becomes a final sigma.
_LOWER = (
    "lower(regexp_replace(replace({x}, chr(304), 'i' || chr(775)), "
    "'([\\p{{L}}])\u03a3([^\\p{{L}}]|$)', '\\1\u03c2\\2', 'g'))"
)


def _text_ctes(source: str, id_col: str = "id", body: str = "body", extra: str = "") -> str:
    """CTEs ending in ``final(rid, <id_col>, body<extra>, t_norm, t_link, tk_raw, tk_con, ft)``."""
    cols = f"{id_col}, {body} AS body{extra}"
    return f"""
base AS (SELECT row_number() OVER () AS rid, {cols} FROM {source}),
norm AS (SELECT rid, translate({_LOWER.format(x="body")}, chr(9) || chr(10), '  ') AS t FROM base),
steps(rid, t, n) AS (
  SELECT rid, t, 0 FROM norm
  UNION ALL
  SELECT rid, regexp_replace(t, {_q(GREEDY_LINK_PATTERN)}, '\\1\\2\\3'), n + 1
  FROM steps WHERE regexp_matches(t, {_q(GREEDY_LINK_PATTERN)})
),
linked AS (SELECT rid, arg_max(t, n) AS t FROM steps GROUP BY rid),
raw_tokens AS (
  SELECT l.rid, l.t, regexp_extract_all(l.t, {_q(TOKEN_PATTERN)}) AS tk FROM linked l
),
restored AS (
  SELECT rid, t, tk, list_transform(tk, lambda w: coalesce({_MAP}[w], w)) AS tc FROM raw_tokens
),
final AS (
  SELECT b.*, n.t AS t_norm, r.t AS t_link, r.tk AS tk_raw, r.tc AS tk_con,
    list_filter(r.tc, lambda w: NOT regexp_matches(w, {_q(_URL_TOKEN)})
                             AND NOT regexp_matches(w, {_q(WWW_TOKEN_PATTERN)})) AS ft
  FROM base b JOIN norm n USING (rid) JOIN restored r USING (rid)
)"""


def _unigrams(ft: str) -> str:
    return f"list_filter({ft}, lambda w: w NOT IN {_MARKS})"


def _bigrams(ft: str) -> str:
    return (
        f"list_filter(list_transform(list_zip({ft}, {ft}[2:]), lambda z: CASE WHEN z[2] IS NOT NULL "
        f"AND z[1] NOT IN {_MARKS} AND z[2] NOT IN {_MARKS} THEN z[1] || '_' || z[2] END), "
        "lambda x: x IS NOT NULL)"
    )


def _trigrams(ft: str) -> str:
    return (
        f"list_filter(list_transform(list_zip({ft}, {ft}[2:], {ft}[3:]), lambda z: CASE WHEN z[3] IS NOT NULL "
        f"AND z[1] NOT IN {_MARKS} AND z[2] NOT IN {_MARKS} AND z[3] NOT IN {_MARKS} "
        "THEN z[1] || '_' || z[2] || '_' || z[3] END), lambda x: x IS NOT NULL)"
    )


def _clauses(ft: str) -> str:
    marked = f"list_transform({ft}, lambda w: CASE WHEN w IN {_MARKS} THEN {_CUT} ELSE w END)"
    pieces = f"string_split(array_to_string({marked}, ' '), {_CUT})"
    kept = f"list_filter(list_transform({pieces}, lambda p: trim(p, ' ')), lambda p: p <> '')"
    return f"CASE WHEN {ft} IS NULL THEN NULL ELSE list_transform({kept}, lambda p: string_split(p, ' ')) END"


def _terms(ft: str) -> str:
    return f"coalesce(list_concat({_unigrams(ft)}, {_bigrams(ft)}), [])"


_COMMENT_TEXT = _text_ctes("forum_comments")

NORMALIZED_TEXT_SQL = f"WITH RECURSIVE {_COMMENT_TEXT} SELECT id, t_norm AS text FROM final"

GREEDY_UNWRAPPED_TEXT_SQL = f"WITH RECURSIVE {_COMMENT_TEXT} SELECT id, t_link AS text FROM final"

EACH_UNWRAPPED_TEXT_SQL = (
    f"SELECT id, regexp_replace(translate({_LOWER.format(x='body')}, chr(9) || chr(10), '  '), "
    f"{_q(_EACH_LINK)}, '\\1', 'g') AS text FROM forum_comments"
)

BODY_TOKENS_SQL = f"WITH RECURSIVE {_COMMENT_TEXT} SELECT id, tk_raw AS tokens FROM final"

RESTORED_TOKENS_SQL = f"WITH RECURSIVE {_COMMENT_TEXT} SELECT id, tk_con AS tokens FROM final"

FINAL_TOKENS_SQL = f"WITH RECURSIVE {_COMMENT_TEXT} SELECT id, ft AS tokens FROM final"

PARSED_TEXT_SQL = (
    f"WITH RECURSIVE {_COMMENT_TEXT} SELECT id, array_to_string(ft, ' ') AS parsed_text FROM final"
)

CLAUSES_SQL = f"WITH RECURSIVE {_COMMENT_TEXT} SELECT id, {_clauses('ft')} AS clauses FROM final"

UNIGRAMS_SQL = f"WITH RECURSIVE {_COMMENT_TEXT} SELECT id, {_unigrams('ft')} AS unigrams FROM final"

BIGRAMS_SQL = (
    f"WITH RECURSIVE {_COMMENT_TEXT} "
    f"SELECT id, CASE WHEN ft IS NOT NULL THEN {_bigrams('ft')} END AS bigrams FROM final"
)

TRIGRAMS_SQL = (
    f"WITH RECURSIVE {_COMMENT_TEXT} "
    f"SELECT id, CASE WHEN ft IS NOT NULL THEN {_trigrams('ft')} END AS trigrams FROM final"
)

FEATURE_TERMS_SQL = f"WITH RECURSIVE {_COMMENT_TEXT} SELECT id, {_terms('ft')} AS terms FROM final"

SANITIZED_CORPUS_SQL = f"""WITH RECURSIVE {_COMMENT_TEXT}
SELECT id, array_to_string(ft, ' ') AS parsed_text,
  array_to_string({_unigrams('ft')}, ' ') AS unigrams,
  array_to_string({_bigrams('ft')}, ' ') AS bigrams,
  array_to_string({_trigrams('ft')}, ' ') AS trigrams
FROM final WHERE body IS NOT NULL"""

_SAN = (
    f"array_to_string({_unigrams('ft')}, ' ') || ' ' || array_to_string({_bigrams('ft')}, ' ')"
)

SPLIT_JOINED_TERMS_SQL = f"""WITH RECURSIVE {_COMMENT_TEXT}
SELECT id, {_SAN} AS san, string_split({_SAN}, ' ') AS terms FROM final"""

SANITIZE_FUNCTION_SQL = f"WITH RECURSIVE {_COMMENT_TEXT} SELECT id, {_SAN} AS san FROM final"

# ---------------------------------------------------------------- scans

COMMENTS_SQL = (
    "SELECT id, link_id, body, author_flair_text, created_utc, gilded, score FROM forum_comments"
)

THREADS_SQL = "SELECT id, title, score FROM forum_threads"

_GOOD_LINE = (
    "NOT regexp_matches(line, '^\\s*$') AND json_valid(line) AND json_type(line) = 'OBJECT'"
)


def _json_field(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if kind == "string":
        return f"CASE WHEN json_type(line, {path}) = 'VARCHAR' THEN json_extract_string(line, {path}) END AS {name}"
    return (
        f"CASE WHEN json_type(line, {path}) IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(line, {path}) AS BIGINT) END AS {name}"
    )


_DUMP_FIELDS = ", ".join(
    _json_field(n, k)
    for n, k in (
        ("id", "string"), ("link_id", "string"), ("body", "string"), ("author_flair_text", "string"),
        ("created_utc", "bigint"), ("score", "bigint"), ("gilded", "bigint"),
    )
)

DUMP_RECORDS_SQL = f"SELECT dump_line_id, {_DUMP_FIELDS} FROM comment_dump_lines WHERE {_GOOD_LINE}"

TOKENIZED_DUMP_SQL = f"""WITH RECURSIVE records AS ({DUMP_RECORDS_SQL}),
{_text_ctes("records", id_col="dump_line_id, id")}
SELECT dump_line_id, id, array_to_string(ft, ' ') AS parsed_text,
  array_to_string({_unigrams('ft')}, ' ') AS unigrams,
  array_to_string({_bigrams('ft')}, ' ') AS bigrams,
  array_to_string({_trigrams('ft')}, ' ') AS trigrams
FROM final WHERE body IS NOT NULL"""

LABEL_TEXT_SQL = "SELECT input_id AS id, label_code AS label FROM comment_labels"

# ---------------------------------------------------------------- relational

_LABEL_VALUE = (
    "TRY_CAST(nullif(regexp_extract(label_code, '^[ \\t\\n\\r\\f\\x0B]*([+-]?[0-9]+)"
    "[ \\t\\n\\r\\f\\x0B]*$', 1), '') AS DECIMAL(38,0))"
)
_POSITIVE = f"CAST(CASE WHEN {_LABEL_VALUE} = 1 THEN 1 ELSE 0 END AS INTEGER)"
_NEGATIVE = f"CAST(CASE WHEN {_LABEL_VALUE} = -1 THEN 1 ELSE 0 END AS INTEGER)"

RENAMED_REPORT_COLUMNS_SQL = """
SELECT c.id, c.author_flair_text AS state, c.created_utc AS time, c.gilded,
  c.score AS comment_score, l.label_code AS label
FROM forum_comments c JOIN comment_labels l ON c.id = l.input_id"""

LABELED_TARGETS_SQL = f"""
SELECT c.id, c.body, {_POSITIVE} AS positive, {_NEGATIVE} AS negative
FROM forum_comments c JOIN comment_labels l ON c.id = l.input_id"""

LABELED_COMMENTS_SQL = """
SELECT c.id, c.body, l.assignment_id, l.label_code
FROM forum_comments c JOIN comment_labels l ON c.id = l.input_id"""

COMMENTS_WITH_THREADS_SQL = """
SELECT c.id, c.author_flair_text AS state, c.created_utc AS time, c.gilded, t.title,
  t.score AS story_score, c.score AS comment_score
FROM forum_comments c JOIN forum_threads t ON t.id = substring(c.link_id, 4)"""

LABEL_TARGETS_SQL = (
    f"SELECT assignment_id, input_id AS id, {_POSITIVE} AS positive, {_NEGATIVE} AS negative "
    "FROM comment_labels"
)

UNQUOTED_COMMENTS_SQL = (
    "SELECT id, body FROM forum_comments WHERE body IS NOT NULL AND NOT starts_with(body, '&gt')"
)

UNMARKED_COMMENTS_SQL = (
    "SELECT id, body FROM forum_comments WHERE body IS NOT NULL AND NOT contains(body, '/s')"
)

COMMENTS_WITHOUT_S_SQL = (
    "SELECT id, body FROM forum_comments WHERE body IS NOT NULL AND NOT contains(body, 's')"
)

THREAD_KEYS_SQL = "SELECT id, link_id, substring(link_id, 4) AS thread_id FROM forum_comments"

CREATION_DAYS_SQL = (
    "SELECT id, created_utc, DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS date "
    "FROM forum_comments"
)

_HALF = (
    "CASE WHEN ('0x' || substr(md5(concat_ws('|', '42', {t}, c.id)), 1, 8))::BIGINT / 4294967296.0 < 0.5 "
    "THEN 'train' ELSE 'test' END"
)

TRAIN_TEST_HALVES_SQL = " UNION ALL ".join(
    f"SELECT c.id, l.assignment_id, '{t}' AS target, {_HALF.format(t=_q(t))} AS half "
    "FROM forum_comments c JOIN comment_labels l ON c.id = l.input_id"
    for t in ("positive", "negative")
)

_LABELED_TEXT = _text_ctes(
    "(SELECT c.id, c.body, l.assignment_id, l.label_code FROM forum_comments c "
    "JOIN comment_labels l ON c.id = l.input_id)",
    extra=", assignment_id, label_code",
)

LABELED_TRAINING_TERMS_SQL = f"""WITH RECURSIVE {_LABELED_TEXT}
SELECT id, assignment_id, {_terms('ft')} AS terms, {_POSITIVE} AS positive, {_NEGATIVE} AS negative
FROM final"""

VOCABULARY_SQL = f"""WITH RECURSIVE {_LABELED_TEXT},
present AS (SELECT rid, unnest(list_distinct({_terms('ft')})) AS term FROM final)
SELECT term, count(*) AS rows FROM present GROUP BY term HAVING count(*) >= 5"""

TERM_PRESENCE_SQL = f"""WITH RECURSIVE {_LABELED_TEXT},
present AS (SELECT rid, assignment_id, id, unnest(list_distinct({_terms('ft')})) AS term FROM final),
vocabulary AS (SELECT term FROM present GROUP BY term HAVING count(*) >= 5)
SELECT DISTINCT assignment_id, id, term FROM present WHERE term IN (SELECT term FROM vocabulary)"""

_ELIGIBLE_TEXT = _text_ctes(
    "(SELECT * FROM forum_comments WHERE body IS NOT NULL AND NOT starts_with(body, '&gt') "
    "AND NOT contains(body, '/s'))",
    extra=", link_id, author_flair_text, created_utc, gilded, score",
)

ENRICHED_CORPUS_SQL = f"""WITH RECURSIVE {_ELIGIBLE_TEXT}
SELECT f.id, f.author_flair_text AS state, f.created_utc AS time, f.gilded, t.title,
  t.score AS story_score, f.score AS comment_score, {_terms('f.ft')} AS terms
FROM final f JOIN forum_threads t ON t.id = substring(f.link_id, 4)"""

# ---------------------------------------------------------------- quality

LATEST_COMMENT_VERSIONS_SQL = """
SELECT id, arg_max(link_id, retrieved_on) AS link_id, arg_max(body, retrieved_on) AS body,
  arg_max(author_flair_text, retrieved_on) AS author_flair_text,
  arg_max(created_utc, retrieved_on) AS created_utc, max(retrieved_on) AS retrieved_on,
  arg_max(gilded, retrieved_on) AS gilded, arg_max(score, retrieved_on) AS score, count(*) AS versions
FROM forum_comments WHERE id IS NOT NULL GROUP BY id"""

LABEL_AGREEMENT_SQL = f"""
WITH t AS (SELECT input_id AS id, {_POSITIVE} AS positive, {_NEGATIVE} AS negative FROM comment_labels)
SELECT id, count(*) AS answers, CAST(sum(positive) AS BIGINT) AS positive_votes,
  CAST(sum(negative) AS BIGINT) AS negative_votes,
  min(positive * 2 + negative) = max(positive * 2 + negative) AS agree
FROM t GROUP BY id"""

SARCASM_SHARE_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS date, count(*) AS comments,
  CAST(sum(CASE WHEN contains(body, '/s') THEN 1 ELSE 0 END) AS BIGINT) AS tagged,
  100.0 * sum(CASE WHEN contains(body, '/s') THEN 1 ELSE 0 END) / count(*) AS share
FROM forum_comments WHERE body IS NOT NULL GROUP BY 1"""

WORKER_AGREEMENT_SQL = f"""
WITH t AS (SELECT worker_id, input_id AS id, {_POSITIVE} * 2 + {_NEGATIVE} AS pair FROM comment_labels),
c AS (SELECT id, count(DISTINCT worker_id) AS n, min(pair) = max(pair) AS agree FROM t GROUP BY id)
SELECT worker_id, count(*) AS answers, CAST(sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS shared_answers,
  CAST(sum(CASE WHEN n > 1 AND agree THEN 1 ELSE 0 END) AS BIGINT) AS unanimous_answers,
  CASE WHEN sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) > 0
    THEN 100.0 * sum(CASE WHEN n > 1 AND agree THEN 1 ELSE 0 END) / sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) END AS agreement
FROM t JOIN c USING (id) GROUP BY worker_id"""
