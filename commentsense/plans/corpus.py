"""Corpus builders: text forms of comment tables, training and scoring inputs.

Each text form is added as its own column in successive projections, so the
tokenizer runs once per row and every later form reads the token array
instead of recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentsense.functions import text as T
from commentsense.operators.filters import eligible_for_scoring
from commentsense.operators.joins import join_labels, join_submissions
from commentsense.operators.labels import label_targets


TEXT_FORMS = ("text", "tokens", "clauses", "parsed_text", "unigrams", "bigrams", "trigrams", "terms")


def with_text_forms(
    df: DataFrame,
    body: str = "body",
    forms: tuple[str, ...] = ("parsed_text", "unigrams", "bigrams", "trigrams"),
    greedy_links: bool = True,
    unicode_edges: bool = False,
    mapping: dict[str, str] | None = None,
) -> DataFrame:
    """Add the requested text forms of ``body`` as columns.

    Intermediate columns (normalized text, tokens, clauses) are added only as
    needed and dropped unless requested. A NULL body gives NULL forms, except
    ``terms``, which is an empty list.
    """
    unknown = set(forms) - set(TEXT_FORMS)
    if unknown:
        raise ValueError(f"unknown text forms: {sorted(unknown)}")
    need_ngrams = any(f in forms for f in ("bigrams", "trigrams", "terms", "clauses"))
    out = df.withColumn("_text", T.normalize_text(body))
    linked = T.unwrap_links_greedy("_text") if greedy_links else T.unwrap_links_each("_text")
    tokens = T.restore_contractions(T.tokenize(linked, unicode_edges), mapping)
    out = out.withColumn("_tokens", T.drop_url_tokens(tokens))
    if need_ngrams:
        out = out.withColumn("_clauses", T.split_clauses("_tokens"))
    made = {
        "text": F.col("_text"),
        "tokens": F.col("_tokens"),
        "clauses": F.col("_clauses") if need_ngrams else None,
        "parsed_text": T.parsed_text("_tokens"),
        "unigrams": T.unigrams("_tokens"),
        "bigrams": T.bigrams("_clauses") if need_ngrams else None,
        "trigrams": T.trigrams("_clauses") if need_ngrams else None,
    }
    if "terms" in forms:
        made["terms"] = T.feature_terms(T.unigrams("_tokens"), T.bigrams("_clauses"))
    kept = [c for c in df.columns if c not in forms]
    out = out.select(*kept, *[made[f].alias(f) for f in forms])
    return out


def with_terms(df: DataFrame, body: str = "body", out_col: str = "terms") -> DataFrame:
    """Add the model's input terms (unigrams then bigrams) of ``body``."""
    return with_text_forms(df, body, forms=("terms",)).withColumnRenamed("terms", out_col)


def sanitize_strings(df: DataFrame, body: str = "body") -> DataFrame:
    """The four space-joined text forms: parsed_text, unigrams, bigrams, trigrams."""
    forms = with_text_forms(df, body, forms=("parsed_text", "unigrams", "bigrams", "trigrams"))
    return forms.select(
        *[c for c in forms.columns if c not in ("unigrams", "bigrams", "trigrams")],
        F.array_join("unigrams", " ").alias("unigrams"),
        F.array_join("bigrams", " ").alias("bigrams"),
        F.array_join("trigrams", " ").alias("trigrams"),
    )


def sanitize_corpus(comments: DataFrame, id_col: str = "id", body: str = "body") -> DataFrame:
    """The four text forms of every comment that has a body."""
    present = comments.where(F.col(body).isNotNull()).select(id_col, body)
    return sanitize_strings(present, body).drop(body)


def training_rows(comments: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Labeled comments with their terms and two targets; no body filter.

    Columns: id, assignment_id, terms, positive, negative and the comment columns
    named in ``keep``. A comment labeled twice, or stored twice, gives one row
    per pairing.
    """
    left = comments.select("id", "body", *keep)
    right = labels.select("input_id", "assignment_id", "label_code")
    joined = join_labels(left, right)
    with_t = with_terms(joined.select("id", "assignment_id", "body", *keep, *label_targets("label_code")))
    return with_t.select("id", "assignment_id", "terms", "positive", "negative", *keep)


def scoring_rows(comments: DataFrame, marker: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Comments eligible for scoring, with their terms; still keyed by ``link_id``.

    The scoring filters run first (they reach the Parquet scan), then the
    tokenizer. The thread join comes after scoring, so only narrow rows are
    shuffled, never bodies. ``keep`` names further comment columns to carry.
    """
    kept = eligible_for_scoring(comments) if marker is None else eligible_for_scoring(comments, marker=marker)
    narrow = kept.select(
        "id",
        "link_id",
        F.col("author_flair_text").alias("state"),
        F.col("created_utc").alias("time"),
        "gilded",
        F.col("score").alias("comment_score"),
        *keep,
        "body",
    )
    return with_terms(narrow).drop("body")


def enrich_corpus(comments: DataFrame, threads: DataFrame) -> DataFrame:
    """Eligible comments joined to their threads, with the model terms of each body."""
    rows = scoring_rows(comments)
    joined = join_submissions(rows, threads)
    return joined.select(
        "id", "state", "time", "gilded", "title", "story_score", "comment_score", "terms"
    )
