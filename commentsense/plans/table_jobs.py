"""Ready-to-run jobs over a folder of forum tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``forum_comments``, ``forum_threads``, ``comment_labels``,
``comment_dump_lines``, ``map_regions``) and returns a DataFrame. Jobs that
write (models, checkpoints, reports) put their files in a fresh folder under
the session's checkpoint folder (see ``commentsense.session``).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentsense.functions import text as T
from commentsense.functions.keys import epoch_to_date, strip_id_prefix
from commentsense.functions.sql_functions import register_sql_functions
from commentsense.operators import filters, studies
from commentsense.operators.joins import join_labels, join_submissions
from commentsense.operators.quality import label_agreement as agreement_of
from commentsense.operators.quality import latest_versions, worker_agreement
from commentsense.operators.reports import sentiment_by
from commentsense.operators.labels import binarize_labels
from commentsense.operators.split import half_of
from commentsense.plans import jobs
from commentsense.plans import model as M
from commentsense.plans.corpus import (
    enrich_corpus as build_enriched,
    sanitize_corpus as build_sanitized,
    sanitize_strings,
    scoring_rows,
    training_rows,
    with_text_forms,
)
from commentsense.session import fresh_dir, stored
from commentsense.sources import tables
from commentsense.sources.json_lines import parse_comment_lines, quarantine_lines
from commentsense.streaming.score_comments import read_comment_stream
from commentsense.streaming.score_comments import stream_score_comments as run_score_stream
from commentsense.streaming.tokenize_dump import read_line_stream
from commentsense.streaming.tokenize_dump import stream_tokenize_dump as run_dump_stream

# ---------------------------------------------------------------- scans


def scan_comments(spark: SparkSession, folder: str) -> DataFrame:
    """The seven comment columns, every row as stored."""
    return tables.read_comments(spark, folder)


def scan_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Thread key, title and score, every row as stored."""
    return tables.read_threads(spark, folder)


def scan_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed comment rows from raw JSON dump lines; bad lines go to a quarantine folder."""
    lines = tables.read_dump_lines(spark, folder)
    quarantine_lines(lines).write.mode("errorifexists").parquet(fresh_dir(spark, "quarantine"))
    return parse_comment_lines(lines, keep=["dump_line_id"])


def tokenize_comment_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The four text forms of every good dump line whose body is a JSON string, as written to Parquet."""
    lines = tables.read_dump_lines(spark, folder)
    quarantine_lines(lines).write.mode("errorifexists").parquet(fresh_dir(spark, "quarantine"))
    records = parse_comment_lines(lines, keep=["dump_line_id"]).where(F.col("body").isNotNull())
    forms = sanitize_strings(records.select("dump_line_id", "id", "body")).drop("body")
    columns = ("dump_line_id", "id", "parsed_text", "unigrams", "bigrams", "trigrams")
    return stored(forms.select(*columns), "text-forms")


# ---------------------------------------------------------------- text


def _text_form(spark: SparkSession, folder: str, form: str) -> DataFrame:
    comments = tables.read_comments(spark, folder, ["id", "body"])
    return with_text_forms(comments, forms=(form,)).select("id", form)


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """(id, text): each body lowercased, tabs and line feeds turned into spaces."""
    c = tables.read_comments(spark, folder, ["id", "body"])
    return c.select("id", T.normalize_text("body").alias("text"))


def unwrap_markdown_links(spark: SparkSession, folder: str) -> DataFrame:
    """(id, text): normalized bodies with Markdown links rewritten greedily to their anchors."""
    c = tables.read_comments(spark, folder, ["id", "body"])
    return c.select("id", T.unwrap_links_greedy(T.normalize_text("body")).alias("text"))


def unwrap_markdown_links_each(spark: SparkSession, folder: str) -> DataFrame:
    """(id, text): normalized bodies with each Markdown link replaced by its anchor alone."""
    c = tables.read_comments(spark, folder, ["id", "body"])
    return c.select("id", T.unwrap_links_each(T.normalize_text("body")).alias("text"))


def tokenize_body(spark: SparkSession, folder: str) -> DataFrame:
    """(id, tokens): word and punctuation tokens of the link-rewritten text."""
    c = tables.read_comments(spark, folder, ["id", "body"])
    return c.select("id", T.tokenize(T.unwrap_links_greedy(T.normalize_text("body"))).alias("tokens"))


def restore_contractions(spark: SparkSession, folder: str) -> DataFrame:
    """(id, tokens): tokens with apostrophe-less contractions restored."""
    c = tables.read_comments(spark, folder, ["id", "body"])
    text = T.unwrap_links_greedy(T.normalize_text("body"))
    return c.select("id", T.restore_contractions(T.tokenize(text)).alias("tokens"))


def drop_url_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(id, tokens): the final token list, URL and www tokens removed."""
    return _text_form(spark, folder, "tokens")


def parsed_text(spark: SparkSession, folder: str) -> DataFrame:
    """(id, parsed_text): final tokens joined by single spaces."""
    return _text_form(spark, folder, "parsed_text")


def split_clauses(spark: SparkSession, folder: str) -> DataFrame:
    """(id, clauses): final tokens cut at the six punctuation marks."""
    return _text_form(spark, folder, "clauses")


def unigrams(spark: SparkSession, folder: str) -> DataFrame:
    """(id, unigrams): final tokens other than the marks."""
    return _text_form(spark, folder, "unigrams")


def bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """(id, bigrams): adjacent pairs inside each clause, joined by an underscore."""
    return _text_form(spark, folder, "bigrams")


def trigrams(spark: SparkSession, folder: str) -> DataFrame:
    """(id, trigrams): adjacent triples inside each clause, joined by underscores."""
    return _text_form(spark, folder, "trigrams")


def feature_terms(spark: SparkSession, folder: str) -> DataFrame:
    """(id, terms): the model input, unigrams then bigrams; an empty list for a NULL body."""
    return _text_form(spark, folder, "terms")


def sanitize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The four text forms, each as one space-joined string, of every comment with a body."""
    return build_sanitized(tables.read_comments(spark, folder, ["id", "body"]))


def split_join_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The model input in its string form and split back at single spaces."""
    c = tables.read_comments(spark, folder, ["id", "body"])
    forms = with_text_forms(c, forms=("unigrams", "bigrams"))
    san = forms.select("id", T.san_string("unigrams", "bigrams").alias("san"))
    return san.select("id", "san", T.split_terms("san").alias("terms"))


def sql_sanitize(spark: SparkSession, folder: str) -> DataFrame:
    """``sanitize(body)`` called from SQL over a comments view."""
    register_sql_functions(spark)
    tables.read_comments(spark, folder, ["id", "body"]).createOrReplaceTempView("comments")
    return spark.sql("SELECT id, sanitize(body) AS san FROM comments")


# ---------------------------------------------------------------- relational


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Report columns of comments paired with their labels by id."""
    left = tables.read_comments(spark, folder).select(
        "id",
        F.col("author_flair_text").alias("state"),
        F.col("created_utc").alias("time"),
        "gilded",
        F.col("score").alias("comment_score"),
    )
    right = tables.read_labels(spark, folder).select(
        F.col("input_id").alias("id"), F.col("label_code").alias("label")
    )
    return left.join(right, "id", "inner")


def sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    """The labeled training rows and their two targets, selected in SQL over views."""
    tables.read_comments(spark, folder, ["id", "body"]).createOrReplaceTempView("comments")
    tables.read_labels(spark, folder).select(
        F.col("input_id").alias("id"), F.col("label_code").alias("label")
    ).createOrReplaceTempView("labeled")
    value = (
        "try_cast(nullif(regexp_extract(l.label, '^[ \\\\t\\\\n\\\\r\\\\f\\\\x0B]*([+-]?[0-9]+)"
        "[ \\\\t\\\\n\\\\r\\\\f\\\\x0B]*$', 1), '') AS DECIMAL(38,0))"
    )
    return spark.sql(
        "SELECT c.id, c.body, "
        f"CAST(CASE WHEN {value} = 1 THEN 1 ELSE 0 END AS INT) AS positive, "
        f"CAST(CASE WHEN {value} = -1 THEN 1 ELSE 0 END AS INT) AS negative "
        "FROM comments c JOIN labeled l ON c.id = l.id"
    )


def join_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """(id, body, assignment_id, label_code) for every pairing of a comment row and an answer."""
    comments = tables.read_comments(spark, folder, ["id", "body"])
    labels = tables.read_labels(spark, folder).select("input_id", "assignment_id", "label_code")
    return join_labels(comments, labels).select("id", "body", "assignment_id", "label_code")


def _submission_rows(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_comments(spark, folder).select(
        "id",
        "link_id",
        F.col("author_flair_text").alias("state"),
        F.col("created_utc").alias("time"),
        "gilded",
        F.col("score").alias("comment_score"),
    )


def join_submissions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Comments with their thread title and score through the key derived from link_id."""
    joined = join_submissions(_submission_rows(spark, folder), tables.read_threads(spark, folder))
    return joined.select("id", "state", "time", "gilded", "title", "story_score", "comment_score")


def sql_strip_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """The comment-to-thread join with ``three(link_id)`` as the SQL join condition."""
    register_sql_functions(spark)
    tables.read_comments(spark, folder).createOrReplaceTempView("comments")
    tables.read_threads(spark, folder).createOrReplaceTempView("submissions")
    return spark.sql(
        "SELECT c.id, c.author_flair_text AS state, c.created_utc AS time, c.gilded, "
        "s.title, s.score AS story_score, c.score AS comment_score "
        "FROM comments c JOIN submissions s ON s.id = three(c.link_id)"
    )


def binarize_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """(assignment_id, id, positive, negative): each crowd answer as two 0/1 targets."""
    labels = tables.read_labels(spark, folder)
    out = binarize_labels(labels, "label_code")
    return out.select("assignment_id", F.col("input_id").alias("id"), "positive", "negative")


def filter_quoted(spark: SparkSession, folder: str) -> DataFrame:
    """(id, body) of comments that have a body not starting with a quoted reply."""
    return filters.filter_quoted(tables.read_comments(spark, folder, ["id", "body"]))


def filter_marker(spark: SparkSession, folder: str) -> DataFrame:
    """(id, body) of comments that have a body without the sarcasm tag."""
    return filters.filter_marker(tables.read_comments(spark, folder, ["id", "body"]))


def filter_marker_as_run(spark: SparkSession, folder: str) -> DataFrame:
    """(id, body) of comments whose body has no lowercase s (the legacy filter)."""
    comments = tables.read_comments(spark, folder, ["id", "body"])
    return filters.filter_marker(comments, marker=filters.AS_RUN_MARKER)


def sample_with_replacement(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded sample of about 20% of the comment rows, with replacement, for trial runs."""
    return filters.sample_with_replacement(tables.read_comments(spark, folder), 0.2, seed=17)


def strip_id_prefix_job(spark: SparkSession, folder: str) -> DataFrame:
    """(id, link_id, thread_id): each comment's thread key, link_id minus three characters."""
    c = tables.read_comments(spark, folder, ["id", "link_id"])
    return c.select("id", "link_id", strip_id_prefix("link_id").alias("thread_id"))


def epoch_to_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """(id, created_utc, date): the UTC day each comment was posted."""
    c = tables.read_comments(spark, folder, ["id", "created_utc"])
    return c.select("id", "created_utc", epoch_to_date("created_utc").alias("date"))


def labeled_training_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The training input: labeled comments with their terms and two 0/1 targets."""
    return training_rows(tables.read_comments(spark, folder), tables.read_labels(spark, folder))


def enrich_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring input: eligible comments joined to their threads, with their terms."""
    return build_enriched(tables.read_comments(spark, folder), tables.read_threads(spark, folder))


def train_test_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Each labeled row's half under each target, hashed on the comment id."""
    rows = join_labels(
        tables.read_comments(spark, folder, ["id"]),
        tables.read_labels(spark, folder).select("input_id", "assignment_id"),
    )
    per_target = rows.select("id", "assignment_id", F.explode(F.array(*[F.lit(t) for t in M.TARGETS])).alias("target"))
    return per_target.withColumn("half", half_of(F.col("id"), F.col("target"), seed))


# ---------------------------------------------------------------- model


def _training_inputs(spark: SparkSession, folder: str):
    return tables.read_comments(spark, folder, ["id", "body"]), tables.read_labels(spark, folder)


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """(term, rows): terms found in at least five labeled rows."""
    comments, labels = _training_inputs(spark, folder)
    return M.fit_vocabulary(training_rows(comments, labels))


def vectorize_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (assignment, vocabulary term) pairs present in the labeled rows."""
    comments, labels = _training_inputs(spark, folder)
    out = fresh_dir(spark, "vectorize")
    training, _, _ = jobs.prepare_training(spark, comments, labels, out)
    vocabulary = spark.read.parquet(f"{out}/vocabulary").select("term")
    present = training.select("assignment_id", "id", F.explode(F.array_distinct("terms")).alias("term"))
    return present.join(vocabulary, "term", "left_semi").select("assignment_id", "id", "term").distinct()


def _vectorized_training(spark: SparkSession, folder: str):
    """The fitted vocabulary and the vectorized labeled rows (written to a fresh folder)."""
    comments, labels = _training_inputs(spark, folder)
    _, vocab, vectorized = jobs.prepare_training(spark, comments, labels, fresh_dir(spark, "train"))
    return vocab, vectorized


def train_classifier(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Per target, the weights of one plain fit on the training half."""
    vocab, vectorized = _vectorized_training(spark, folder)
    parts = []
    for target in M.TARGETS:
        train = jobs.split_halves(vectorized, target, seed).where(F.col("half") == "train")
        lr = M.train_classifier(train, target)
        parts.append(M.coefficients(spark, target, vocab, lr))
    return parts[0].unionByName(parts[1])


def cross_validate(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Mean fold AUC per target of the five-fold cross-validation on the training half."""
    _, vectorized = _vectorized_training(spark, folder)
    rows = []
    for target in M.TARGETS:
        train = jobs.split_halves(vectorized, target, seed).where(F.col("half") == "train")
        cv = M.cross_validate(train, target, folds=M.FOLDS, seed=seed)
        rows.append((target, M.REG_PARAM, M.FOLDS, cv.mean_auc))
    return spark.createDataFrame(rows, "target string, reg_param double, folds int, mean_auc double")


def score_corpus(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Both classifiers (plain fits on the training half) applied in one pass."""
    vocab, vectorized = _vectorized_training(spark, folder)
    fitted = {}
    for target in M.TARGETS:
        train = jobs.split_halves(vectorized, target, seed).where(F.col("half") == "train")
        fitted[target] = M.train_classifier(train, target)
    model = M.sentiment_pipeline(vocab, fitted["positive"], fitted["negative"])
    return _joined_probabilities(spark, folder, model)


def _joined_probabilities(spark: SparkSession, folder: str, model: PipelineModel) -> DataFrame:
    """Probabilities of eligible comments, one row per matching thread row.

    Scoring comes first, so only ids and numbers go through the thread join.
    """
    scored = M.probabilities(scoring_rows(tables.read_comments(spark, folder)), model)
    narrow = scored.select("id", "link_id", "p_pos", "p_neg")
    return join_submissions(narrow, tables.read_threads(spark, folder)).select("id", "p_pos", "p_neg")


def _trained(spark: SparkSession, folder: str, seed: int = 42) -> jobs.Training:
    comments, labels = _training_inputs(spark, folder)
    return jobs.train_sentiment_models(spark, comments, labels, fresh_dir(spark, "train"), seed=seed)


def train_sentiment_models(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Train both classifiers; one summary row per target (sizes, CV AUC, held-out AUC)."""
    return _trained(spark, folder, seed).summary(spark)


def evaluate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train, then per target: held-out rows, positives and exact AUC."""
    return jobs.evaluate(spark, _trained(spark, folder))


def holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train, then every held-out row's class-1 probability and label, per target."""
    return jobs.holdout_scores(spark, _trained(spark, folder))


def model_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of every scored row under the saved-and-reloaded classifiers."""
    trained = _trained(spark, folder)
    reloaded = M.load_model(trained.model_path)
    return _joined_probabilities(spark, folder, reloaded)


def score_whole_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save, then score every eligible comment with the saved model into Parquet."""
    trained = _trained(spark, folder)
    return jobs.score_whole_corpus(
        spark,
        tables.read_comments(spark, folder),
        tables.read_threads(spark, folder),
        trained.model_path,
        fresh_dir(spark, "scored"),
    )


def state_sentiment_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid state: comments and rates, with each classifier fitted once on all labels."""
    return jobs.state_sentiment_entry(
        spark,
        tables.read_comments(spark, folder),
        tables.read_threads(spark, folder),
        tables.read_labels(spark, folder),
        fresh_dir(spark, "entry"),
    )


def sentiment_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job (train, score, six reports, evaluation); returns the long-form report."""
    return jobs.sentiment_report_job(
        spark,
        tables.read_comments(spark, folder),
        tables.read_threads(spark, folder),
        tables.read_labels(spark, folder),
        fresh_dir(spark, "job"),
    )


# ---------------------------------------------------------------- quality and extra reports


def latest_comment_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per comment id, its latest fetch, with the number of stored versions."""
    comments = tables.read_comments(
        spark, folder, ["id", "link_id", "body", "author_flair_text", "created_utc", "retrieved_on", "gilded", "score"]
    )
    return latest_versions(comments)


def label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Crowd answers per labeled comment and whether they agree on both targets."""
    return agreement_of(tables.read_labels(spark, folder))


def label_agreement_by_worker(spark: SparkSession, folder: str) -> DataFrame:
    """Per crowd worker: answers, answers shared with other workers, unanimous ones and the rate."""
    return worker_agreement(tables.read_labels(spark, folder))


def sentiment_by_thread(spark: SparkSession, folder: str) -> DataFrame:
    """Per thread id: comments, Positive, Negative, with the classifiers fitted once.

    Unlike the title report, threads that share a title stay apart.
    """
    comments = tables.read_comments(spark, folder)
    threads = tables.read_threads(spark, folder)
    model = jobs.fit_once(spark, comments, tables.read_labels(spark, folder), fresh_dir(spark, "fit"))
    rows = M.apply_thresholds(M.probabilities(scoring_rows(comments), model))
    keyed = rows.withColumn("thread_id", strip_id_prefix("link_id"))
    # A semi-join: a thread stored twice still counts its comments once.
    joined = keyed.join(threads.select(F.col("id").alias("thread_id")), "thread_id", "left_semi")
    return sentiment_by(joined, "thread_id", with_count=True)


def _latest_report(spark: SparkSession, folder: str, report) -> DataFrame:
    """Fit both classifiers once on all labeled rows, then run a latest-version report."""
    comments = tables.read_comments(spark, folder, tables.COMMENT_COLUMNS + ["retrieved_on"])
    model = jobs.fit_once(spark, comments, tables.read_labels(spark, folder), fresh_dir(spark, "fit"))
    return report(comments, tables.read_threads(spark, folder), model)


def sentiment_by_day_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: comments, stored versions, Positive, Negative over each comment's latest fetch.

    The daily report counts every stored version of a re-fetched comment;
    this one counts each comment once, so the two show how much re-fetches
    move the rates. The classifiers are fitted once on all labeled rows.
    """
    return _latest_report(spark, folder, jobs.daily_sentiment_latest)


def sentiment_by_state_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid US state: comments, stored versions, Positive, Negative over each comment's latest fetch.

    The state is read from the latest version's flair; each comment counts once.
    The classifiers are fitted once on all labeled rows.
    """
    return _latest_report(spark, folder, jobs.state_sentiment_latest)


def sentiment_by_title_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Per thread title: comments, stored versions, Positive, Negative over each comment's latest fetch.

    Threads sharing a title merge. The classifiers are fitted once on all
    labeled rows.
    """
    return _latest_report(spark, folder, jobs.title_sentiment_latest)


def top_terms(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` highest- and lowest-weighted vocabulary terms of each classifier.

    Columns: target, direction ('up' or 'down'), rank (1 = strongest), term,
    weight. The classifiers are fitted once on all labeled rows.
    """
    comments, labels = _training_inputs(spark, folder)
    model = jobs.fit_once(spark, comments, labels, fresh_dir(spark, "fit"))
    vocab = model.stages[0]
    parts = [
        M.coefficients(spark, target, vocab, model.stages[1 + i]).where(F.col("term").isNotNull())
        for i, target in enumerate(M.TARGETS)
    ]
    weights = parts[0].unionByName(parts[1])
    up = Window.partitionBy("target").orderBy(F.col("weight").desc(), F.col("term"))
    down = Window.partitionBy("target").orderBy(F.col("weight").asc(), F.col("term"))
    ranked_up = weights.withColumn("rank", F.row_number().over(up)).where(F.col("rank") <= k)
    ranked_down = weights.withColumn("rank", F.row_number().over(down)).where(F.col("rank") <= k)
    return ranked_up.select("target", F.lit("up").alias("direction"), "rank", "term", "weight").unionByName(
        ranked_down.select("target", F.lit("down").alias("direction"), "rank", "term", "weight")
    )


def tune_sentiment_models(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated AUC of three regularization strengths per classifier, and the winner's test AUC."""
    comments, labels = _training_inputs(spark, folder)
    return jobs.tune_sentiment_models(spark, comments, labels, fresh_dir(spark, "tune"), jobs.REG_PARAMS)


def threshold_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and misses of each classifier on its held-out half, at thresholds from 5 to 95 percent."""
    return studies.threshold_report(holdout_scores(spark, folder), M.TARGETS)


def comment_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many comments each filter and join of the scoring job leaves."""
    columns = ["id", "link_id", "body", "author_flair_text"]
    return studies.comment_funnel(tables.read_comments(spark, folder, columns), tables.read_threads(spark, folder))


def day_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The ten terms that set each day's scored comments apart from the whole period."""
    comments = filters.eligible_for_scoring(tables.read_comments(spark, folder, ["created_utc", "body"]))
    return studies.day_terms(with_text_forms(comments, forms=("terms",)))


def sarcasm_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: comments with a body, those carrying the sarcasm tag, and their share in percent.

    These are the rows the scoring filter removes, so the report shows how
    much of each day the sentiment rates leave out.
    """
    comments = tables.read_comments(spark, folder, ["body", "created_utc"]).where(F.col("body").isNotNull())
    tagged = F.col("body").contains(filters.SARCASM_MARKER).cast("long")
    daily = comments.groupBy(epoch_to_date("created_utc").alias("date")).agg(
        F.count(F.lit(1)).alias("comments"), F.sum(tagged).alias("tagged")
    )
    return daily.withColumn("share", F.lit(100.0) * F.col("tagged") / F.col("comments"))


# ---------------------------------------------------------------- streaming


def stream_tokenize_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize dump lines as a stream; bad lines to quarantine; resumable."""
    out = fresh_dir(spark, "dump-stream")
    lines = read_line_stream(spark, tables.table_path(folder, "comment_dump_lines"))
    return run_dump_stream(lines, f"{out}/rows", f"{out}/quarantine", f"{out}/checkpoint")


def stream_score_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Score comments as a stream with the saved vocabulary and classifiers."""
    trained = _trained(spark, folder)
    out = fresh_dir(spark, "score-stream")
    comments = read_comment_stream(spark, tables.table_path(folder, "forum_comments"))
    threads = tables.read_threads(spark, folder)
    return run_score_stream(comments, threads, trained.model_path, f"{out}/rows", f"{out}/checkpoint")
