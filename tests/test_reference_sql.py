"""Each table job equals its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from commentsense.plans import reference_sql as S
from commentsense.plans import table_jobs as Q

JOBS = {
    "scan_comments": (Q.scan_comments, S.COMMENTS_SQL),
    "scan_threads": (Q.scan_threads, S.THREADS_SQL),
    "scan_json_lines": (Q.scan_json_lines, S.DUMP_RECORDS_SQL),
    "tokenize_comment_dump": (Q.tokenize_comment_dump, S.TOKENIZED_DUMP_SQL),
    "sql_over_views": (Q.sql_over_views, S.LABELED_TARGETS_SQL),
    "project_rename": (Q.project_rename, S.RENAMED_REPORT_COLUMNS_SQL),
    "join_labels": (Q.join_labels_job, S.LABELED_COMMENTS_SQL),
    "join_submissions": (Q.join_submissions_job, S.COMMENTS_WITH_THREADS_SQL),
    "sql_strip_prefix": (Q.sql_strip_prefix, S.COMMENTS_WITH_THREADS_SQL),
    "binarize_labels": (Q.binarize_labels_job, S.LABEL_TARGETS_SQL),
    "filter_quoted": (Q.filter_quoted, S.UNQUOTED_COMMENTS_SQL),
    "filter_marker": (Q.filter_marker, S.UNMARKED_COMMENTS_SQL),
    "filter_marker_as_run": (Q.filter_marker_as_run, S.COMMENTS_WITHOUT_S_SQL),
    "strip_id_prefix": (Q.strip_id_prefix_job, S.THREAD_KEYS_SQL),
    "epoch_to_date": (Q.epoch_to_date_job, S.CREATION_DAYS_SQL),
    "train_test_split": (Q.train_test_split, S.TRAIN_TEST_HALVES_SQL),
    "normalize_text": (Q.normalize_text, S.NORMALIZED_TEXT_SQL),
    "unwrap_markdown_links": (Q.unwrap_markdown_links, S.GREEDY_UNWRAPPED_TEXT_SQL),
    "unwrap_markdown_links_each": (Q.unwrap_markdown_links_each, S.EACH_UNWRAPPED_TEXT_SQL),
    "tokenize_body": (Q.tokenize_body, S.BODY_TOKENS_SQL),
    "restore_contractions": (Q.restore_contractions, S.RESTORED_TOKENS_SQL),
    "drop_url_tokens": (Q.drop_url_tokens, S.FINAL_TOKENS_SQL),
    "parsed_text": (Q.parsed_text, S.PARSED_TEXT_SQL),
    "split_clauses": (Q.split_clauses, S.CLAUSES_SQL),
    "unigrams": (Q.unigrams, S.UNIGRAMS_SQL),
    "bigrams": (Q.bigrams, S.BIGRAMS_SQL),
    "trigrams": (Q.trigrams, S.TRIGRAMS_SQL),
    "feature_terms": (Q.feature_terms, S.FEATURE_TERMS_SQL),
    "sanitize_corpus": (Q.sanitize_corpus, S.SANITIZED_CORPUS_SQL),
    "split_join_tokens": (Q.split_join_tokens, S.SPLIT_JOINED_TERMS_SQL),
    "sql_sanitize": (Q.sql_sanitize, S.SANITIZE_FUNCTION_SQL),
    "labeled_training_terms": (Q.labeled_training_terms, S.LABELED_TRAINING_TERMS_SQL),
    "enrich_corpus": (Q.enrich_corpus, S.ENRICHED_CORPUS_SQL),
    "fit_vocabulary": (Q.fit_vocabulary, S.VOCABULARY_SQL),
    "vectorize_binary": (Q.vectorize_binary, S.TERM_PRESENCE_SQL),
    "stream_tokenize_dump": (Q.stream_tokenize_dump, S.TOKENIZED_DUMP_SQL),
    "latest_comment_versions": (Q.latest_comment_versions, S.LATEST_COMMENT_VERSIONS_SQL),
    "label_agreement": (Q.label_agreement, S.LABEL_AGREEMENT_SQL),
    "sarcasm_share": (Q.sarcasm_share, S.SARCASM_SHARE_SQL),
    "label_agreement_by_worker": (Q.label_agreement_by_worker, S.WORKER_AGREEMENT_SQL),
}

TABLES = ("forum_comments", "forum_threads", "comment_labels", "comment_dump_lines", "map_regions")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    job, sql = JOBS[name]
    got = Counter(tuple(_norm(x) for x in r) for r in job(spark, folder).collect())
    assert got == _duck(folder, sql)
