"""The sentiment job and its stages: train, score, report, evaluate.

Every stage reads tables, writes its result under an output folder and
returns DataFrames that read those files back, so each later stage starts
from a short lineage and a lost executor recomputes at most one stage.

Layout of a training folder::

    training/            labeled rows with terms and targets (Parquet)
    vocabulary/          (term, rows) (Parquet)
    model/               vocabulary + both classifiers (PipelineModel)
    train_positive/      training half per target, vectorized (Parquet)
    train_negative/
    test_positive/       held-out half per target (Parquet)
    test_negative/
    roc_positive/        held-out ROC points per target (Parquet)
    roc_negative/
    summary/             one row per target (Parquet)
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentsense.functions.keys import epoch_to_date, strip_id_prefix
from commentsense.operators.joins import join_submissions
from commentsense.operators.reports import REPORTS, rate, sentiment_by_state, six_reports
from commentsense.operators.roc import auc_from_points, curve_from_points, roc_auc, roc_points
from commentsense.operators.split import half_of
from commentsense.operators.states import is_valid_state
from commentsense.plans import model as M
from commentsense.plans.corpus import scoring_rows, training_rows
from commentsense.sources.csv_io import write_csv_folder

SCORED_COLUMNS = (
    "id", "state", "gilded", "time", "title", "comment_score", "story_score", "pos", "neg",
)

# Strengths of regularization to choose from.
REG_PARAMS = (0.01, 0.1, 1.0)


def _write_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class Training:
    """Where a training run left its outputs."""

    folder: str

    @property
    def model_path(self) -> str:
        return f"{self.folder}/model"

    def test_half(self, spark: SparkSession, target: str) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/test_{target}")

    def summary(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/summary")

    def roc_points(self, spark: SparkSession, target: str) -> DataFrame:
        """Held-out ROC points (threshold, fpr, tpr) of one target."""
        points = spark.read.parquet(f"{self.folder}/roc_{target}")
        totals = points.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).collect()[0]
        return curve_from_points(points, totals["p"] or 0, totals["n"] or 0)

    def model(self) -> PipelineModel:
        return M.load_model(self.model_path)


def prepare_training(
    spark: SparkSession, comments: DataFrame, labels: DataFrame, folder: str
) -> tuple[DataFrame, CountVectorizerModel, DataFrame]:
    """Labeled rows with terms, the fitted vocabulary, and the vectorized rows."""
    training = _write_read(training_rows(comments, labels), f"{folder}/training")
    vocabulary = _write_read(M.fit_vocabulary(training), f"{folder}/vocabulary")
    vocab = M.vocabulary_model(vocabulary)
    return training, vocab, vocab.transform(training)


def split_halves(vectorized: DataFrame, target: str, seed: int) -> DataFrame:
    """Add ``half`` ('train' or 'test') for one target, hashed on the comment id."""
    return vectorized.withColumn("half", half_of(F.col("id"), target, seed))


def train_sentiment_models(
    spark: SparkSession,
    comments: DataFrame,
    labels: DataFrame,
    folder: str,
    seed: int = 42,
    folds: int = M.FOLDS,
    vocabulary_from: str = "all",
) -> Training:
    """Vocabulary on all labeled rows, then per target a hashed 50/50 split,
    five-fold cross-validation on the training half, a refit on that half and
    its exact held-out AUC. Saves the vocabulary, both classifiers (one
    pipeline), the test halves, the held-out ROC points and a summary.

    The vocabulary uses no labels, so by default it is fitted on every labeled
    row, test halves included. ``vocabulary_from="train"`` fits it on the rows
    that are in the training half of both targets instead, so no held-out
    row shapes the features.
    """
    if vocabulary_from not in ("all", "train"):
        raise ValueError("vocabulary_from must be 'all' or 'train'")
    if vocabulary_from == "all":
        training, vocab, vectorized = prepare_training(spark, comments, labels, folder)
    else:
        training = _write_read(training_rows(comments, labels), f"{folder}/training")
        both_train = training.where(
            (half_of(F.col("id"), "positive", seed) == "train")
            & (half_of(F.col("id"), "negative", seed) == "train")
        )
        vocabulary = _write_read(M.fit_vocabulary(both_train), f"{folder}/vocabulary")
        vocab = M.vocabulary_model(vocabulary)
        vectorized = vocab.transform(training)

    def one_target(target: str):
        tagged = split_halves(vectorized, target, seed)
        train = _write_read(
            tagged.where(F.col("half") == "train").select("id", "assignment_id", "features", target),
            f"{folder}/train_{target}",
        )
        test = _write_read(
            tagged.where(F.col("half") == "test").select(
                "id", "assignment_id", "terms", F.col(target).cast("double").alias("label")
            ),
            f"{folder}/test_{target}",
        )
        cv = M.cross_validate(train, target, folds=folds, seed=seed)
        scores = M.class_one_probability(test, vocab, cv.model)
        points, p, n = roc_points(scores.select("score", "label"))
        points = _write_read(points, f"{folder}/roc_{target}")
        auc = auc_from_points(points, p, n).collect()[0]["auc"]
        row = (target, len(vocab.vocabulary), train.count(), test.count(), cv.mean_auc, auc)
        return cv.model, row

    # The two targets are independent; their Spark jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(M.TARGETS)) as pool:
        results = dict(zip(M.TARGETS, pool.map(one_target, M.TARGETS)))
    models = {t: results[t][0] for t in M.TARGETS}
    summary = [results[t][1] for t in M.TARGETS]
    M.save_model(M.sentiment_pipeline(vocab, models["positive"], models["negative"]), f"{folder}/model")
    spark.createDataFrame(
        summary,
        "target string, vocabulary_size bigint, train_rows bigint, test_rows bigint, "
        "cv_auc double, test_auc double",
    ).write.mode("errorifexists").parquet(f"{folder}/summary")
    return Training(folder)


def tune_sentiment_models(
    spark: SparkSession,
    comments: DataFrame,
    labels: DataFrame,
    folder: str,
    reg_params: tuple[float, ...],
    seed: int = 42,
) -> DataFrame:
    """Choose each classifier's regularization by cross-validated AUC and test the winner.

    Returns one row per target and value: target, reg_param, mean_auc, chosen,
    and test_auc of the chosen value refitted on the whole training half. The
    vocabulary and both chosen classifiers are saved under ``folder``/model.
    """
    _, vocab, vectorized = prepare_training(spark, comments, labels, folder)
    grid = [(value, M.MAX_ITER) for value in reg_params]

    def one_target(target: str):
        tagged = _write_read(
            split_halves(vectorized, target, seed).select("id", "features", "terms", target, "half"), f"{folder}/{target}"
        )
        cv = M.cross_validate(tagged.where("half = 'train'").drop("terms"), target, seed=seed, grid=grid)
        test = tagged.where("half = 'test'").select("terms", F.col(target).cast("double").alias("label"))
        auc = roc_auc(M.class_one_probability(test, vocab, cv.model).select("score", "label")).first()["auc"]
        chosen = [value == cv.reg_param for value in reg_params]
        return cv.model, [
            (target, value, mean_auc, won, auc if won else None)
            for value, mean_auc, won in zip(reg_params, cv.mean_aucs, chosen)
        ]

    with ThreadPoolExecutor(max_workers=len(M.TARGETS)) as pool:
        results = dict(zip(M.TARGETS, pool.map(one_target, M.TARGETS)))
    models = {target: model for target, (model, _) in results.items()}
    rows = [row for _, tried in results.values() for row in tried]
    M.save_model(M.sentiment_pipeline(vocab, models["positive"], models["negative"]), f"{folder}/model")
    return spark.createDataFrame(
        rows, "target string, reg_param double, mean_auc double, chosen boolean, test_auc double"
    )


def fit_once(spark: SparkSession, comments: DataFrame, labels: DataFrame, folder: str) -> PipelineModel:
    """Both classifiers fitted once on all labeled rows: no split, no cross-validation."""
    _, vocab, vectorized = prepare_training(spark, comments, labels, folder)
    pos = M.train_classifier(vectorized, "positive")
    neg = M.train_classifier(vectorized, "negative")
    return M.sentiment_pipeline(vocab, pos, neg)


def score_comments(comments: DataFrame, threads: DataFrame, model: PipelineModel) -> DataFrame:
    """Eligible comments scored by both classifiers, then joined to their threads.

    Scoring is a narrow map over the comment partitions (tokenize, vectorize
    against the broadcast vocabulary, two dot products). Only the narrow
    scored rows go through the thread join's shuffle. One output row per
    (eligible comment row, matching thread row).
    """
    rows = scoring_rows(comments)
    flagged = M.apply_thresholds(M.probabilities(rows, model)).drop("terms", "p_pos", "p_neg")
    joined = join_submissions(flagged, threads)
    return joined.select(*SCORED_COLUMNS)


def latest_version_scores(comments: DataFrame, threads: DataFrame, model: PipelineModel) -> DataFrame:
    """Scored rows with each comment counted once, by its most recently fetched version.

    Columns: id, thread_id, time, state, pos, neg, versions (stored rows of the id). When
    the latest version is not eligible (no body, quoted reply, sarcasm tag)
    the comment drops out, and so does a comment without a thread.

    Every version is scored in a narrow map first, so no body is shuffled.
    Copies (equal id and retrieved_on) are removed with a map-side partial
    aggregate, so a hot group of copies shrinks before its shuffle; the
    join to the latest fetch time per id (itself a partial aggregate) then
    reuses that (id, retrieved_on) partitioning for the scored side.
    """
    latest = comments.groupBy("id").agg(
        F.max("retrieved_on").alias("retrieved_on"), F.count(F.lit(1)).alias("versions")
    )
    scored = M.apply_thresholds(M.probabilities(scoring_rows(comments, keep=("retrieved_on",)), model))
    narrow = scored.select("id", "retrieved_on", "link_id", "time", "state", "pos", "neg")
    unique = narrow.dropDuplicates(["id", "retrieved_on"])
    current = unique.join(latest, ["id", "retrieved_on"], "inner")
    thread_ids = threads.select(F.col("id").alias("thread_id"))
    keyed = current.withColumn("thread_id", strip_id_prefix("link_id"))
    with_thread = keyed.join(thread_ids, "thread_id", "left_semi")
    return with_thread.select("id", "thread_id", "time", "state", "pos", "neg", "versions")


def _latest_rates(rows: DataFrame, key: Column) -> DataFrame:
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("comments"),
        F.sum("versions").alias("versions"),
        rate("pos").alias("Positive"),
        rate("neg").alias("Negative"),
    )


def daily_sentiment_latest(comments: DataFrame, threads: DataFrame, model: PipelineModel) -> DataFrame:
    """Per UTC day: date, comments (distinct ids), versions, Positive, Negative
    over the latest stored version of each comment (``latest_version_scores``)."""
    rows = latest_version_scores(comments, threads, model)
    return _latest_rates(rows, epoch_to_date("time").alias("date"))


def state_sentiment_latest(comments: DataFrame, threads: DataFrame, model: PipelineModel) -> DataFrame:
    """Per valid US state of the latest version's flair: state, comments,
    versions, Positive, Negative (``latest_version_scores``)."""
    rows = latest_version_scores(comments, threads, model).where(is_valid_state(F.col("state")))
    return _latest_rates(rows, F.col("state"))


def title_sentiment_latest(comments: DataFrame, threads: DataFrame, model: PipelineModel) -> DataFrame:
    """Per thread title: title, comments, versions, Positive, Negative over the
    latest stored version of each comment (``latest_version_scores``).

    Threads that share a title merge, as in the title report. A re-fetched
    thread counts each comment once; only a changed title lists it under both.
    """
    rows = latest_version_scores(comments, threads, model)
    titles = threads.select(F.col("id").alias("thread_id"), "title").distinct()
    return _latest_rates(rows.join(titles, "thread_id", "inner"), F.col("title"))


def score_whole_corpus(
    spark: SparkSession, comments: DataFrame, threads: DataFrame, model_path: str, out_path: str
) -> DataFrame:
    """Load the saved model, score every eligible comment, write Parquet, read it back."""
    model = M.load_model(model_path)
    return _write_read(score_comments(comments, threads, model), out_path)


def write_reports(report: DataFrame, folder: str, in_parts: tuple[str, ...] = ()) -> None:
    """Write the six reports as headered CSV folders.

    Folders: total, day, state, comment_score, story_score, gilded; the day
    report is sorted by date. Each folder holds one file, except that the
    reports named in ``in_parts`` are written by many tasks, one file each.
    Each write fails if its folder exists.
    """
    for name, dirname in REPORTS:
        part = report.where(F.col("report") == name).select(
            F.col("key").alias(name), "Positive", "Negative"
        )
        write_csv_folder(
            part,
            f"{folder}/{dirname}",
            sort_by=[name] if name == "date" else None,
            single_file=name not in in_parts,
        )


def evaluate(spark: SparkSession, training: Training, positive_class: int = 1) -> DataFrame:
    """Held-out evaluation per target: test_rows, test_positives and exact AUC.

    For class 1 the ROC points saved by the training are read, so nothing is
    scored again.
    """
    if positive_class == 1:
        return _evaluate_saved(spark, training)
    model = training.model()
    vocab = model.stages[0]
    rows = []
    for i, target in enumerate(M.TARGETS):
        lr = model.stages[1 + i]
        test = training.test_half(spark, target)
        pairs = M.class_one_probability(test, vocab, lr, positive_class).select("score", "label")
        stats = roc_auc(pairs).collect()[0]
        rows.append((target, stats["positives"] + stats["negatives"], stats["positives"], stats["auc"]))
    return spark.createDataFrame(
        rows, "target string, test_rows bigint, test_positives bigint, auc double"
    )


def _evaluate_saved(spark: SparkSession, training: Training) -> DataFrame:
    rows = []
    for target in M.TARGETS:
        points = spark.read.parquet(f"{training.folder}/roc_{target}")
        p, n = (x or 0 for x in points.agg(F.sum("pos"), F.sum("neg")).first())
        rows.append((target, p + n, p, auc_from_points(points, p, n).first()["auc"]))
    return spark.createDataFrame(
        rows, "target string, test_rows bigint, test_positives bigint, auc double"
    )


def holdout_scores(spark: SparkSession, training: Training, positive_class: int = 1) -> DataFrame:
    """(target, assignment_id, id, score, label) for every held-out row, distributed."""
    model = training.model()
    vocab = model.stages[0]
    parts = []
    for i, target in enumerate(M.TARGETS):
        lr = model.stages[1 + i]
        scored = M.class_one_probability(training.test_half(spark, target), vocab, lr, positive_class)
        parts.append(
            scored.select(F.lit(target).alias("target"), "assignment_id", "id", "score", "label")
        )
    return parts[0].unionByName(parts[1])


def sentiment_report_job(
    spark: SparkSession,
    comments: DataFrame,
    threads: DataFrame,
    labels: DataFrame,
    folder: str,
    seed: int = 42,
) -> DataFrame:
    """The whole job: train, score once, report six ways, evaluate.

    Writes under ``folder``: the training outputs (``train/``), the scored
    corpus (``scored/``), the long-form report (``report/``), six CSV report
    folders (``reports/<name>``) and the held-out evaluation (``evaluation/``).
    Returns the long-form report.
    """
    training = train_sentiment_models(spark, comments, labels, f"{folder}/train", seed=seed)
    scored = score_whole_corpus(spark, comments, threads, training.model_path, f"{folder}/scored")
    report = _write_read(six_reports(scored), f"{folder}/report")
    # There is no bound on the number of titles.
    write_reports(report, f"{folder}/reports", in_parts=("title",))
    evaluate(spark, training).write.mode("errorifexists").parquet(f"{folder}/evaluation")
    return report


def state_sentiment_entry(
    spark: SparkSession, comments: DataFrame, threads: DataFrame, labels: DataFrame, folder: str
) -> DataFrame:
    """Per valid state: comments, Positive, Negative, with classifiers fitted once."""
    model = fit_once(spark, comments, labels, f"{folder}/fit")
    scored = score_comments(comments, threads, model)
    return sentiment_by_state(scored, with_count=True)
